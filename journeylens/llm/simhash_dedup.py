"""Near duplicates by SimHash fingerprints, found through a Gray-order hierarchical index.

Two fingerprints that differ in at most d bits agree in one of d + 1 blocks of
bits.  Spark brings those that share a block together; within a block they are
sorted by Gray rank, where neighbours differ in few bits.  Runs of neighbours
form nodes that hold the bits their members share, runs of nodes form nodes
above them.  Comparing two nodes on the bits both have settled gives the least
difference of all pairs below, so whole groups fall away at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.window import Window

from journeylens.llm.components import connected_components
from journeylens.llm.textarrays import LOWER_A_Z, NOT_WHITE, extend, row_chunks, text_buffers, word_spans
from journeylens.session import materialize

SEED = 42
FAN = 8  # members of a node
_AT_ONCE = 1 << 15  # node pairs opened together, and shingles hashed together


def fingerprints(data: np.ndarray, offsets: np.ndarray, words: int) -> np.ndarray:
    """SimHash of each row's word shingles; ASCII letters count as lower case."""
    data = LOWER_A_Z[data]
    starts, ends, before = word_spans(data, offsets, NOT_WHITE)
    keep = NOT_WHITE[data]
    keep[ends[ends < len(data)]] = True  # one blank after each word
    data = np.where(NOT_WHITE[data], data, 32).astype(np.uint8)
    moved = np.append(0, np.cumsum(keep))
    starts, ends, joined = moved[starts], moved[ends], data[keep].tobytes()

    in_row = np.diff(before)
    shingles = np.where(in_row < words, np.minimum(in_row, 1), in_row - words + 1)
    row = np.repeat(np.arange(len(in_row)), shingles)
    first = np.arange(len(row)) - np.repeat(np.cumsum(shingles) - shingles - before[:-1], shingles)
    last = np.minimum(first + words, before[1:][row]) - 1
    ones = np.zeros((len(in_row), 64), np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(row), _AT_ONCE):
        part = slice(i, i + _AT_ONCE)
        spans = zip(starts[first[part]].tolist(), ends[last[part]].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        rows = row[part]
        leads = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        ones[rows[leads]] += np.add.reduceat(bits, leads, axis=0, dtype=np.int32)
    majority = 2 * ones > shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view(np.uint64).reshape(-1)


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each 64-bit value in the order in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


def _find(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parent[nodes]
    while len(np.flatnonzero((above := parent[roots]) != roots)):
        roots = above
    parent[nodes] = roots
    return roots


def local_groups(prints: np.ndarray, block: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint the first one that links lead to among those of the same block.

    ``prints`` must be sorted by block and Gray rank within it.
    """
    count = len(prints)
    parent = np.arange(count)
    masks, patterns = np.full(count, 2**64 - 1, np.uint64), prints
    levels = []  # from the leaves up: masks, patterns, first child, number of children
    first, children = np.arange(count), np.zeros(count, np.int64)
    while True:
        levels.append((masks, patterns, first, children))
        starts = np.flatnonzero(np.append(True, block[1:] != block[:-1])[: len(block)])
        sizes = np.diff(np.append(starts, len(block)))
        if not len(sizes) or sizes.max() == 1:
            break
        place = np.arange(len(block)) - np.repeat(starts, sizes)
        first = np.flatnonzero(place % FAN == 0)
        children = np.diff(np.append(first, len(block)))
        every, some = np.bitwise_and.reduceat(patterns, first), np.bitwise_or.reduceat(patterns, first)
        masks = np.bitwise_and.reduceat(masks, first) & ~(every ^ some)
        patterns, block = every & masks, block[first]
    top = np.arange(len(block))
    open_ = [(len(levels) - 1, top, top)]
    while open_:
        level, a, b = open_.pop()
        if len(a) > _AT_ONCE:
            open_.append((level, a[_AT_ONCE:], b[_AT_ONCE:]))
            a, b = a[:_AT_ONCE], b[:_AT_ONCE]
        if level == 0:
            a, b = a[a < b], b[a < b]
            while len(a):
                roots = np.stack([_find(parent, a), _find(parent, b)])
                apart = roots[0] != roots[1]
                a, b = a[apart], b[apart]
                np.minimum.at(parent, roots.max(0)[apart], roots.min(0)[apart])
            continue
        _, _, first, children = levels[level]
        masks, patterns, _, _ = levels[level - 1]
        each = children[a] * children[b]
        pair = np.repeat(np.arange(len(a)), each)
        inside = np.arange(len(pair)) - np.repeat(np.cumsum(each) - each, each)
        left = first[a][pair] + inside // children[b][pair]
        right = first[b][pair] + inside % children[b][pair]
        least = np.bitwise_count((patterns[left] ^ patterns[right]) & masks[left] & masks[right])
        near = (least <= distance) & (left <= right)
        if near.any():
            open_.append((level - 1, left[near], right[near]))
    return _find(parent, np.arange(count))


def _links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints: enough to connect all that are near."""
    edges = [64 * i // (distance + 1) for i in range(distance + 2)]
    blocks = [
        F.struct(F.lit(i).alias("band"), F.shiftrightunsigned("print", low).bitwiseAND((1 << min(high - low, 63)) - 1).alias("block"))
        for i, (low, high) in enumerate(zip(edges, edges[1:]))
    ]
    spread = prints.select("print", F.explode(F.array(*blocks)).alias("key")).select("print", "key.band", "key.block")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (some := list(batches)):
            return
        value, band, block = (c.to_numpy() for c in pa.Table.from_batches(some).columns)
        value = value.astype(np.int64).view(np.uint64)
        order = np.lexsort((gray_rank(value), block, band))
        value = value[order]
        key = (band.astype(np.uint64)[order] << np.uint64(56)) ^ block.astype(np.uint64)[order]
        root = local_groups(value, key, distance)
        linked = root != np.arange(len(root))
        yield pa.RecordBatch.from_arrays([pa.array(value[x].view(np.int64)) for x in (linked, root[linked])], names=["a", "b"])

    schema = StructType([StructField("a", LongType()), StructField("b", LongType())])
    return spread.repartition("band", "block").mapInArrow(link, schema)


def _marks(key: str, text: str) -> list[Column]:
    """Two hashes that tell a row by its key and text, either of which may be null."""
    return [F.xxhash64(key, text).alias("_mark"), F.xxhash64(text, key).alias("_check")]


def _grouped(docs: DataFrame, key: str, text: str, words: int, distance: int) -> tuple[DataFrame, DataFrame]:
    """Each row's ``id`` and ``fingerprint``; and each fingerprint (``print``) with its ``group`` and ``first`` row, rows without a key last."""

    def compute(column: pa.Array) -> list[pa.Array]:
        data, offsets = text_buffers(column)
        parts = [fingerprints(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], words) for a, b in row_chunks(offsets)]
        return [pa.array(np.concatenate(parts).view(np.int64))]

    source = docs.select(F.col(key).cast("long").alias("id"), *_marks(key, text), F.col(text).alias("text"))
    fingerprint = [StructField("fingerprint", LongType())]
    rows = materialize(extend(source, "text", fingerprint, compute, carry=["id", "_mark", "_check"]))
    first = F.min(F.struct(F.col("id").isNull().alias("keyless"), "id", "_mark", "_check"))
    prints = rows.groupBy(F.col("fingerprint").alias("print")).agg(first.alias("first"))
    found = connected_components(_links(prints, distance))
    named = prints.join(found, prints["print"] == found.node, "left").select("print", "first", F.coalesce("component", "print").alias("group"))
    return rows, materialize(named)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, distance: int = 3) -> DataFrame:
    """``key``, ``fingerprint`` (long) and ``component_id`` of every row.

    A bit of the fingerprint is set if it is set in more than half of the XXH64
    hashes of the text's runs of ``words`` words, repeats included; a shorter
    text is one run.  Texts without words, null ones too, have fingerprint 0.
    Fingerprints that differ in at most ``distance`` bits are linked, and
    ``component_id`` is the smallest key that links lead to, null if no row there
    has a key.  Rows with equal fingerprints, repeated rows among them, are one
    node of that graph, however many they are.  Different texts under one key are
    linked only if their fingerprints are.
    """
    rows, prints = _grouped(docs, key, text, words, distance)
    lowest = prints.groupBy("group").agg(F.min("first").alias("lowest"))
    named = prints.join(lowest, "group").select("print", F.col("lowest.id").alias("component_id"))
    return rows.join(named, rows.fingerprint == named["print"]).select(F.col("id").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3, distance: int = 3) -> DataFrame:
    """``docs`` with one row for each group of near duplicates, that of the smallest key.

    Rows without a key stay only if no row of their group has one.  Of rows with
    the same key and text one stays.
    """
    _, prints = _grouped(docs, key, text, words, distance)
    kept = prints.groupBy("group").agg(F.min("first").alias("first")).select("first._mark", "first._check")
    # Repeated rows go before the texts are shuffled; the join then finds them in place.
    repeat = F.row_number().over(Window.partitionBy("_mark", "_check").orderBy(F.lit(0)))
    single = docs.select("*", *_marks(key, text)).withColumn("_repeat", repeat).where("_repeat = 1")
    return single.join(kept, ["_mark", "_check"], "left_semi").select(*docs.columns)
