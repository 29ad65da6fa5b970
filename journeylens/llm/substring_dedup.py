"""Removal of passages that an earlier document, or an earlier place in the same one, already has.

A suffix is the text from one word on.  Those that share their first ``width``
words meet in one inner node of the suffix tree, at that depth, and all but the
earliest of them begin a repeated passage.  One tree of all texts fits nowhere,
so it is built in parts, each from the suffixes with certain prefixes:

* In every stretch of ``width`` words, one run of ``SHORT`` words is picked by its
  hash.  A suffix's prefix reaches to the end of the first run picked in it, so
  its length varies, and equal stretches have equal prefixes.  A suffix whose
  picked run is found once has no copy and joins no tree.
* A prefix with more suffixes than a task should hold is lengthened to ``width``
  words.  Its suffixes then spread over as many tasks as they have continuations.
* Each group of prefixes grows its subtree from the root down.  A branch that is
  left with one suffix is a leaf and is read no further.

Documents are held in blocks of bounded size.  A block grows a tree of its own
first and hands on only the first suffix of each deep node, so a passage in a third
of all documents costs an entry for each block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from journeylens.llm.textarrays import NOT_WHITE, mixed, ragged, span_hashes, text_buffers, window_hashes, word_spans

BLOCK_BYTES = 8 << 20  # of text in a block
SHORT = 8  # words of a picked run
STEP = 4  # words by which a tree grows at once
CROWD = 1 << 14  # places of a picked run beyond which its prefixes are lengthened
_LAST = np.iinfo(np.int64).max


class _Block:
    """The documents of one block in the order of their keys, as word arrays."""

    def __init__(self, table: pa.Table, key: str, text: str):
        keys = pc.fill_null(table[key].cast(pa.int64()), _LAST).to_numpy()
        data, offsets = text_buffers(table[text])
        order = np.lexsort((span_hashes(data, offsets[:-1], offsets[1:]), keys))
        self.table, self.keys = table.take(pa.array(order)), keys[order]
        self.data, self.offsets = text_buffers(self.table[text])
        self.starts, self.ends, self.before = word_spans(self.data, self.offsets, NOT_WHITE)

    def passages(self, width: int) -> _Block:
        """Finds the run of ``SHORT`` words picked in each stretch of ``width`` words, and how often each is picked."""
        self.hashes = span_hashes(self.data, self.starts, self.ends)
        self.prefixes = window_hashes(self.hashes, min(SHORT, width))
        count, choices = max(0, len(self.hashes) - width + 1), max(1, width - SHORT + 1)
        row_end = np.repeat(self.before[1:], np.diff(self.before))[:count]
        self.whole = np.arange(count) + width <= row_end
        self.picked = self.prefixes[:count].copy()
        for i in range(1, choices):
            np.minimum(self.picked, self.prefixes[i : i + count], out=self.picked)
        here = np.zeros(len(self.prefixes), bool)
        for i in range(choices):
            here[i : i + count] |= self.whole & (self.prefixes[i : i + count] == self.picked)
        self.values, self.counts = np.unique(self.prefixes[here], return_counts=True)
        return self


def _by_group(hashes: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """For sorted hashes the groups that they fall in, and where each begins (with the end)."""
    group = ((hashes >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)
    leads = np.flatnonzero(np.append(True, group[1:] != group[:-1])[: len(group)])
    return group[leads], np.append(leads, len(group))


def _lists(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values))


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy()


def _repeat_each(values: np.ndarray, column: pa.ChunkedArray) -> np.ndarray:
    return np.repeat(values, pc.list_value_length(column).to_numpy())


def _to_blocks(block: np.ndarray, **columns: np.ndarray) -> pa.Table:
    """One row for each block, with lists of its values."""
    order = np.argsort(block, kind="stable")
    block = block[order]
    leads = np.flatnonzero(np.append(True, block[1:] != block[:-1])[: len(block)])
    edges = np.append(leads, len(block))
    lists = {name: _lists(values[order], edges) for name, values in columns.items()}
    return pa.table({"block": pa.array(block[leads], pa.int32()), **lists})


def _picked_runs(block: _Block, number: int, groups: int) -> pa.Table:
    """Each picked run of a block once, with the number of its places, by group."""
    group, edges = _by_group(block.values, groups)
    return pa.table({
        "group": pa.array(group, pa.int32()),
        "block": pa.array(np.full(len(group), number), pa.int32()),
        "runs": _lists(block.values.view(np.int64), edges),
        "counts": _lists(block.counts.astype(np.int32), edges),
    })


def _shared_runs(table: pa.Table, crowd: int) -> pa.Table:
    """Tells each block which of its picked runs other blocks have too, and which have more than ``crowd`` places."""
    runs, counts = _flat(table["runs"]), _flat(table["counts"])
    block = _repeat_each(table["block"].to_numpy(), table["runs"])
    order = np.argsort(runs)
    runs, block = runs[order], block[order]
    leads = np.flatnonzero(np.append(True, runs[1:] != runs[:-1])[: len(runs)])
    blocks = np.diff(np.append(leads, len(runs)))
    crowded = np.repeat(np.add.reduceat(counts[order].astype(np.int64), leads) > crowd, blocks)
    told = crowded | np.repeat(blocks > 1, blocks)
    return _to_blocks(block[told], runs=runs[told], crowded=crowded[told])


def _deep_nodes(words: np.ndarray, starts: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The inner nodes at ``depth`` words of the tree of the suffixes that begin at ``starts``.

    Returns the suffixes below such nodes (as positions in ``starts``), node by
    node and each in the given order, and the node of each.
    """
    suffix, node = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for level in range(0, depth, STEP):
        label = np.zeros(len(suffix), np.uint64)
        for i in range(level, min(level + STEP, depth)):
            label = mixed(label ^ words[starts[suffix] + i])
        order = np.lexsort((label, node)) if level else np.argsort(label, kind="stable")
        suffix, node, label = suffix[order], node[order], label[order]
        opens = np.append(True, (node[1:] != node[:-1]) | (label[1:] != label[:-1]))[: len(node)]
        inner = ~(opens & np.append(opens, True)[1:])
        suffix, node = suffix[inner], np.cumsum(opens)[inner]
    return suffix, node


def _not_first(suffix: np.ndarray, node: np.ndarray) -> np.ndarray:
    """The suffixes that others of their node come before."""
    return suffix[1:][node[1:] == node[:-1]]


def _branches(
    block: _Block, number: int, groups: int, depth: int, prefix: np.ndarray, place: np.ndarray, length: np.ndarray, words: np.ndarray, at: np.ndarray
) -> pa.Table:
    """Neighbouring suffixes with one prefix, by its group.

    ``length`` of them begin at ``place``; their words begin in ``words`` at ``at``
    and reach ``depth`` words into the last.
    """
    order = np.argsort(prefix)
    place, length, at = place[order], length[order], at[order]
    group, edges = _by_group(prefix[order], groups)
    reach = length + depth - 1
    return pa.table({
        "group": pa.array(group, pa.int32()),
        "depth": pa.array(np.full(len(group), depth), pa.int32()),
        "block": pa.array(np.full(len(group), number), pa.int32()),
        "words": _lists(words[ragged(at, reach)].view(np.int64), np.append(0, np.cumsum(reach))[edges]),
        "key": _lists(block.keys[np.searchsorted(block.before, place, side="right") - 1], edges),
        "place": _lists(place.astype(np.int32), edges),
        "length": _lists(length.astype(np.int32), edges),
        "again": _lists(np.zeros(0, np.int32), np.zeros(len(group) + 1, np.int64)),
    })


def _suffixes(block: _Block, shared: np.ndarray, crowded: np.ndarray, number: int, groups: int, width: int) -> pa.Table:
    """The suffixes that may repeat one of another block, and the places known to repeat an earlier one of this block."""
    place = np.zeros(0, np.int64)
    if len(block.values):
        repeated = (block.counts > 1) | np.isin(block.values, shared)
        at = np.minimum(np.searchsorted(block.values, block.picked), len(block.values) - 1)
        place = np.flatnonzero(block.whole & repeated[at])
    later = _not_first(*_deep_nodes(block.hashes, place, width))
    again, place = place[later], np.delete(place, later)

    full = np.isin(block.picked[place], crowded)
    long, place = place[full], place[~full]
    picked = block.picked[place]
    leads = np.flatnonzero(np.append(True, (np.diff(place) != 1) | (picked[1:] != picked[:-1]))[: len(place)])
    first, length = place[leads], np.diff(np.append(leads, len(place)))
    short = _branches(block, number, groups, width, picked[leads], first, length, block.hashes, first)

    # A prefix of full length leads to the deep node itself: two hashes of it stand for its words.
    whole = window_hashes(block.hashes, width)[long]
    both = np.column_stack([whole, block.prefixes[long]]).ravel()
    lengthened = _branches(block, number, groups, 2, whole, long, np.ones(len(long), np.int64), both, 2 * np.arange(len(long)))

    none = pa.array([[]])
    known = pa.table({
        "group": [number % groups], "depth": [width], "block": [number],
        "words": none, "key": none, "place": none, "length": none, "again": [again],
    }).cast(short.schema)
    return pa.concat_tables([short, lengthened, known])


def _later_places(table: pa.Table) -> pa.Table:
    """Grows the subtree of a group and tells each block which of its suffixes repeat an earlier one."""
    depth = table["depth"][0].as_py()
    words, key, place, length = (_flat(table[c]) for c in ("words", "key", "place", "length"))
    block = _repeat_each(table["block"].to_numpy(), table["place"])
    reach = length.astype(np.int64) + depth - 1
    order = np.lexsort((block, key))  # the earliest first
    begins, length = (np.cumsum(reach) - reach)[order], length[order]
    starts, places, block = ragged(begins, length), ragged(place[order], length), np.repeat(block[order], length)
    later = _not_first(*_deep_nodes(words.view(np.uint64), starts, depth))
    again = _repeat_each(table["block"].to_numpy(), table["again"])
    return _to_blocks(np.append(block[later], again), places=np.append(places[later], _flat(table["again"])).astype(np.int32))


def _cut(block: _Block, places: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes left and their row offsets, and the number of words removed from each row."""
    words = len(block.starts)
    marks = np.zeros(words + 1, np.int64)
    np.add.at(marks, places, 1)
    np.subtract.at(marks, places + width, 1)
    gone = np.cumsum(marks[:-1]) > 0
    row = np.searchsorted(block.before, np.flatnonzero(gone), side="right") - 1
    until = np.minimum(np.append(block.starts[1:], len(block.data))[gone], block.offsets[row + 1])
    keep = np.ones(len(block.data), bool)
    keep[ragged(block.starts[gone], until - block.starts[gone])] = False
    return block.data[keep], np.append(0, np.cumsum(keep))[block.offsets], np.bincount(row, minlength=len(block.keys))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", width: int = 20, crowd: int = CROWD) -> DataFrame:
    """``docs`` without the words of repeated passages, with ``n_words`` and ``n_removed``.

    A word goes if it lies in a run of ``width`` words that also begins earlier:
    in a document with a smaller key, or at an earlier place of the same one.
    Runs are judged on the texts as given, not on what is left of them.  Words
    are divided by ASCII white space and compared unchanged; the white space
    after a removed word goes with it, and a text without repeats stays as it is.

    ``crowd`` bounds the suffixes that one prefix may bring to a task; the result
    does not depend on it.

    Null and empty texts have no words and stay.  Rows that repeat a key count as
    parts that follow each other in a fixed order, so of equal rows one keeps its words.  Null
    keys come last.  An empty table gives an empty one.  Very long texts are read
    whole, each in one task.  Words are compared by hashes, four at a time.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    # Enough of both for an even spread over the shuffle's partitions, and none too large for a task.
    # A block sends a row to every group, so there are fewer groups: they hold less than the texts.
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(2 * partitions, -(-size // BLOCK_BYTES))
    groups = max(2 * partitions, blocks // 2)
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "n_removed")]
    # The text takes part, so that a key of very many rows, null among them, fills no block.
    block_of = F.pmod(F.xxhash64(key, text), F.lit(blocks)).cast("int")
    source = docs.select(*[F.col(f"`{c}`") for c in kept], block_of.alias("_block"))
    by_block = source.groupBy("_block")  # one shuffle of the texts serves all three passes
    result = StructType([*(source.schema[c] for c in kept), StructField("n_words", LongType()), StructField("n_removed", LongType())])

    def number(table: pa.Table) -> int:
        return table["_block"][0].as_py()

    def first_pass(table: pa.Table) -> pa.Table:
        return _picked_runs(_Block(table, key, text).passages(width), number(table), groups)

    def second_pass(table: pa.Table, answers: pa.Table) -> pa.Table:
        shared, crowded = _flat(answers["runs"]).view(np.uint64), pc.list_flatten(answers["crowded"]).to_numpy()
        return _suffixes(_Block(table, key, text).passages(width), shared, shared[crowded.astype(bool)], number(table), groups, width)

    def third_pass(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, key, text)
        data, offsets, removed = _cut(block, _flat(answers["places"]), width)
        left = pa.LargeStringArray.from_buffers(len(removed), pa.py_buffer(offsets), pa.py_buffer(data))
        column = pc.if_else(block.table[text].is_null(), None, left).cast(block.table[text].type)
        columns = {c: column if c == text else block.table[c] for c in kept}
        return pa.table({**columns, "n_words": pa.array(np.diff(block.before)), "n_removed": pa.array(removed)})

    runs = by_block.applyInArrow(first_pass, "group int, block int, runs array<long>, counts array<int>")
    shared = runs.groupBy("group").applyInArrow(lambda table: _shared_runs(table, crowd), "block int, runs array<long>, crowded array<boolean>")
    suffixes = by_block.cogroup(shared.groupBy("block")).applyInArrow(
        second_pass,
        "group int, depth int, block int, words array<long>, key array<long>, place array<int>, length array<int>, again array<int>",
    )
    places = suffixes.groupBy("group", "depth").applyInArrow(_later_places, "block int, places array<int>")
    return by_block.cogroup(places.groupBy("block")).applyInArrow(third_pass, result)
