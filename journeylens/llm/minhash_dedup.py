"""Near copies by the Jaccard similarity of word shingles, found through their smallest hashes.

Shingles of long texts fall into ``CLASSES`` by their hash, and of each class a text
retains the ``KEPT`` smallest.  What two texts retain of a class is equal if none of it
is only in one of them, so that similar texts agree in many classes and others, which
share a phrase here and there, in none.  Short texts have too few shingles for that: one
common phrase, alone in its class, would bring all texts with it together.  They retain
``DRAWS`` draws of ``DRAWN`` shingles each, the smallest by one more hash function each.

Inverted lists of what is retained bring texts together, and their whole sets decide.
The ``SKETCH`` smallest hashes of two sets estimate their similarity first, since the
union of two sketches holds a sketch of the union.

Large groups of near copies make long lists.  There one text, the one with most in
common with the others, is compared with the whole list, and only texts that are
not linked to it are compared with the rest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField

from journeylens.llm.components import connected_components
from journeylens.llm.textarrays import LOWER_A_Z, NOT_WHITE, extend, mixed, ragged, row_chunks, span_hashes, text_buffers, window_hashes, word_spans
from journeylens.session import materialize

# Two texts with similarity 0.8 agree in a class with chance 0.8**3, and in none of 32 once in 10**10 pairs.
CLASSES, KEPT = 32, 3
SHORT = 8 * CLASSES  # shingles; a longer text has KEPT of nearly every class
# Two such short texts agree in a draw with chance 0.8**4, and in none of 40 once in 10**9 pairs.
DRAWS, DRAWN = 40, 4
# a hash times an odd number is a hash of its own
FACTORS = np.random.default_rng(0).integers(1 << 63, size=(DRAWS, DRAWN), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SKETCH = 64
# Of such texts, fewer than 30 of the 64 smallest hashes are shared once in 10**9 pairs.
LEAST = 29 / 64
BLOCK = 1 << 18  # shingles of a block of texts that are compared with others


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes of each row's word shingles in ascending order, end to end, and where each row begins.

    ASCII letters count as lower case; a row of fewer words is one shingle.
    """
    data = LOWER_A_Z[data]
    starts, ends, before = word_spans(data, offsets, NOT_WHITE)
    hashes = span_hashes(data, starts, ends)
    shingles = window_hashes(hashes, words)
    rows = []
    for a, b in zip(before[:-1].tolist(), before[1:].tolist()):
        if b - a >= words:
            own = np.sort(shingles[a : b - words + 1])
            rows.append(own[np.append(True, own[1:] != own[:-1])])
        else:
            rows.append(window_hashes(hashes[a:b], b - a)[: b - a and 1])
    edges = np.append(0, np.cumsum([len(r) for r in rows])).astype(np.int64)
    return np.concatenate(rows) if rows else np.zeros(0, np.uint64), edges


def _lists(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values.view(np.int64)))


def _sets_of(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_buffers(column)
    parts = [shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], words) for a, b in row_chunks(offsets)]
    sizes = np.concatenate([np.diff(edges) for _, edges in parts])
    return np.concatenate([values for values, _ in parts]), np.append(0, np.cumsum(sizes))


def _prints(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """A hash of each whole set."""
    sums = np.append(np.uint64(0), np.cumsum(mixed(values ^ np.uint64(SKETCH))))
    return mixed(sums[edges[1:]] - sums[edges[:-1]]).view(np.int64)


def _of_short(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For each set, which are all short but not empty, one hash of ``DRAWN`` of its values for each of ``DRAWS`` draws."""
    found = np.zeros((len(edges) - 1, DRAWS), np.uint64)
    for draw, factors in enumerate(FACTORS):
        for factor in factors:
            found[:, draw] = mixed(found[:, draw] ^ np.minimum.reduceat(values * factor, edges[:-1]))
    return found


def _of_long(values: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the ``KEPT`` smallest values of each class that a set has as many of, end to end, and the set of each."""
    sizes = np.diff(edges)
    group = np.repeat(np.arange(len(sizes)), sizes) * CLASSES + (values % np.uint64(CLASSES)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    group = group[order]
    leads = np.flatnonzero(np.append(True, group[1:] != group[:-1])[: len(group)])
    leads = leads[np.diff(np.append(leads, len(group))) >= KEPT]
    sums = mixed(values[order[leads[:, None] + np.arange(KEPT)]]).sum(axis=1, dtype=np.uint64)
    return mixed(sums), group[leads] // CLASSES


def retained(values: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes by which similar sets find each other, end to end, and where each set's begin.

    Sets of up to ``SHORT`` values have those of short sets, larger ones those of long sets, and
    those that may be similar to sets on either side have both.
    """
    sizes = np.diff(edges)
    # smaller sets are similar to equal ones only
    short = np.flatnonzero((sizes >= 4) & (sizes <= SHORT * 5 // 4))
    long = np.flatnonzero(sizes > SHORT)

    def of(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return values[ragged(edges[:-1][rows], sizes[rows])], np.append(0, np.cumsum(sizes[rows]))

    drawn = _of_short(*of(short)) if len(short) else np.zeros((0, DRAWS), np.uint64)
    kept, owner = _of_long(*of(long))
    rows = np.append(np.repeat(short, DRAWS), long[owner])
    order = np.argsort(rows, kind="stable")
    return np.append(drawn.ravel(), kept)[order], np.searchsorted(rows[order], np.arange(len(sizes) + 1))


def similar(query: np.ndarray, values: np.ndarray, edges: np.ndarray, sketches: np.ndarray, percent: int) -> np.ndarray:
    """Which sets have at least ``percent`` of the union with ``query`` in common; all are sorted."""
    own, held = query[:SKETCH], np.minimum(np.diff(edges), SKETCH)
    at = np.searchsorted(own, sketches)
    both = (own[np.minimum(at, len(own) - 1)] == sketches) & (np.arange(SKETCH) < held[:, None])
    # where a shared value stands in the sketch of the union
    place = np.arange(SKETCH) + at - (np.cumsum(both, axis=1) - both)
    union = np.minimum(len(own) + held - both.sum(1), SKETCH)
    maybe = np.flatnonzero((both & (place < SKETCH)).sum(1) > LEAST * union)
    sizes = np.diff(edges)[maybe]
    some = values[ragged(edges[:-1][maybe], sizes)]
    hit = query[np.minimum(np.searchsorted(query, some), len(query) - 1)] == some
    shared = np.diff(np.append(0, np.cumsum(hit))[np.append(0, np.cumsum(sizes))])
    return maybe[100 * shared >= percent * (len(query) + sizes - shared)]


def _families(sets: DataFrame) -> DataFrame:
    """``family`` and ``print``: the texts that share a list with the text that the family is named for, itself included."""
    # dealt once, for the count and the join alike
    values = sets.select("print", F.explode("retained").alias("value")).repartition("value")
    held = values.groupBy("value").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    weight = F.sum("held").over(Window.partitionBy("print")).alias("weight")
    listed = materialize(values.join(held, "value").select("print", "value", weight))
    tops = listed.groupBy("value").agg(F.max(F.struct("weight", "print")).alias("top"))
    return listed.join(tops, "value").select(F.col("top.print").alias("family"), "print").distinct()


def _compare(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``family``, ``a``, ``b`` from members that are ``asked`` about to others of their family: enough to connect all that are similar.

    Members are ``linked`` if they are known to be connected with each other.
    """
    share = F.col("size") / BLOCK
    grid = members.groupBy("family").agg(
        F.ceil(F.sum(share)).cast("int").alias("columns"), F.ceil(F.sum(F.when(F.col("asked"), share))).cast("int").alias("rows")
    )
    placed = members.join(grid.where("rows > 0"), "family")

    def dealt(texts: DataFrame, own: str, other: str) -> DataFrame:
        """Each text in its own block, once for every block of the other side."""
        every = F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1))
        cells = texts.withColumn(own, F.pmod(F.xxhash64("print"), F.col(f"{own}s")).cast("int")).withColumn(other, every)
        # both sides come from one table; new names for its columns tell them apart
        return cells.join(sets, "print").select(*[F.col(c).alias(c) for c in ("family", "row", "column", "print", "set", "linked")])

    def links(held: pa.Table, wanted: pa.Table) -> pa.Table:
        a, b = [], []
        if held.num_rows and wanted.num_rows:
            names = held["print"].to_numpy()
            values = pc.list_flatten(held["set"]).to_numpy().view(np.uint64)
            edges = np.append(0, np.cumsum(pc.list_value_length(held["set"]).to_numpy())).astype(np.int64)
            sketches = values[np.minimum(edges[:-1, None] + np.arange(SKETCH), len(values) - 1)]
            # one label for all that are connected so far
            label = np.where(held["linked"].to_numpy(), -1, np.arange(len(names)))
            for name, query in zip(wanted["print"].to_pylist(), wanted["set"]):
                near = similar(query.values.to_numpy().view(np.uint64), values, edges, sketches, percent)
                groups, one = np.unique(label[near], return_index=True)
                a += [name] * len(one)
                b += names[near[one]].tolist()
                if len(groups) > 1:
                    label[np.isin(label, groups)] = groups[0]
        family = [wanted["family"][0].as_py()] * len(a) if a else []
        return pa.table({name: pa.array(column, pa.int64()) for name, column in (("family", family), ("a", a), ("b", b))})

    cell = ["family", "row", "column"]
    cells = dealt(placed, "column", "row").groupBy(*cell).cogroup(dealt(placed.where("asked"), "row", "column").groupBy(*cell))
    return cells.applyInArrow(links, "family long, a long, b long")


def _links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links of all families: first to the text that each is named for, then from those that are not linked to it."""
    named = members.withColumns({"linked": F.lit(False), "asked": F.col("print") == F.col("family")})
    to_first = materialize(_compare(named, sets, percent))
    found = to_first.select("family", F.col("b").alias("print"), F.lit(True).alias("linked"))
    told = members.join(found, ["family", "print"], "left").withColumn("linked", F.coalesce("linked", F.lit(False)))
    return materialize(to_first.union(_compare(told.withColumn("asked", ~F.col("linked")), sets, percent)))


def _marks(key: str, text: str) -> list[Column]:
    """Two hashes that tell a row by its key and text, either of which may be null."""
    return [F.xxhash64(key, text).alias("_mark"), F.xxhash64(text, key).alias("_check")]


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row.

    A row's set are the distinct runs of ``words`` words of its text, divided by
    ASCII white space, A-Z as a-z; a shorter text is one run.  Two sets are
    linked if at least ``percent`` of their union is in both.  ``component_id``
    is the smallest key that links lead to.

    Null texts and those without words have an empty set and are linked with
    nothing.  Equal sets, those of repeated rows among them, are one node of the
    graph.  Rows without a key are linked like any other but name a component
    only if all its rows lack one: it is null then.  Texts of any length are used
    whole.  An empty table gives an empty result.  Shingles and sets are told
    apart by 64-bit hashes.
    """

    def smallest(column: pa.Array) -> list[pa.Array]:
        values, edges = _sets_of(column, words)
        return [pa.array(np.diff(edges)), pa.array(_prints(values, edges)), _lists(*retained(values, edges))]

    def whole(column: pa.Array) -> list[pa.Array]:
        values, edges = _sets_of(column, words)
        return [pa.array(_prints(values, edges)), _lists(values, edges)]

    source = docs.select(F.col(key).cast("long").alias("id"), *_marks(key, text), F.col(text).alias("text"))
    numbers = ArrayType(LongType())
    fields = [StructField("n_shingles", LongType()), StructField("print", LongType()), StructField("retained", numbers)]
    rows = materialize(extend(source, "text", fields, smallest, carry=["id", "_mark", "_check"]))
    filled = rows.where("n_shingles > 0")
    first = F.min(F.struct(F.col("id").isNull().alias("keyless"), "id", "_mark", "_check")).alias("first")
    sets = materialize(filled.groupBy("print").agg(first, *[F.first(c).alias(c) for c in ("n_shingles", "retained")]))
    members = materialize(_families(sets).join(sets.select("print", F.col("n_shingles").alias("size")), "print"))

    marks = members.select("print").distinct().join(sets.select("print", "first._mark", "first._check"), "print").select("_mark", "_check")
    # repeated rows fall away where the join has brought them together, before their sets are made
    texts = source.join(marks, ["_mark", "_check"], "left_semi").dropDuplicates(["_mark", "_check"])
    full = extend(texts, "text", [StructField("print", LongType()), StructField("set", numbers)], whole, carry=[])
    links = _links(members, materialize(full), percent)

    found = connected_components(links.select("a", "b"))
    groups = sets.select("print", "first").join(found, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("component", "print").alias("group"))
    lowest = groups.groupBy("group").agg(F.min("first").alias("lowest"))
    named = groups.join(lowest, "group").select("print", F.col("lowest.id").alias("component_id"))
    linked = filled.join(named, "print").select(F.col("id").alias(key), "n_shingles", "component_id")
    return linked.union(rows.where("n_shingles = 0").select("id", "n_shingles", "id"))
