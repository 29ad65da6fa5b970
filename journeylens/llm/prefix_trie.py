"""The trie of conversations that open with the same turns, built by peeling off last turns.

Conversations are sorted by the hashes of their openings, so that those that
share turns stand together, and read in sorted runs.  A run is peeled from its
greatest depth upwards: conversations that end at a depth join the nodes that
are left from below, the last turn of all is stripped, and what is then equal is
one node.  Each node is complete the moment it is formed.

Only nodes on the way to a run's first and last conversation can go on in
another run.  They are few; their parts are added up afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeylens.llm.textarrays import mixed
from journeylens.session import materialize

ROOT = 0  # the path of no turns
_NODE = "path long, depth long, parent long, first long, n_convs long, weight long, n_children long, n_leaves long, saved long, above array<long>"


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values of a list column and where each row's begin."""
    return pc.list_flatten(column).to_numpy(zero_copy_only=False), np.append(0, np.cumsum(pc.list_value_length(column).to_numpy(zero_copy_only=False))).astype(np.int64)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the hash of each turn by one of all turns up to it."""
    for batch in batches:
        turns, edges = _flat(batch.column(1))
        paths, depth = turns.view(np.uint64).copy(), np.diff(edges)
        last = np.zeros(len(depth), np.uint64)
        left = np.flatnonzero(depth)
        at = 0
        while len(left):
            here = edges[left] + at
            last[left] = paths[here] = mixed(mixed(last[left] + np.uint64(at + 1)) ^ paths[here])
            at += 1
            left = left[depth[left] > at]
        lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(paths.view(np.int64)))
        yield pa.RecordBatch.from_arrays([batch.column(0), lists, batch.column(2), pa.array(last.view(np.int64))], names=["id", "paths", "weights", "path"])


def peel(paths: np.ndarray, weights: np.ndarray, edges: np.ndarray, first: np.ndarray, count: np.ndarray) -> dict[str, np.ndarray]:
    """All nodes of a sorted run of distinct conversations, the deepest first.

    ``first`` and ``count`` are the smallest id and the number of conversations
    that each row stands for.  Nodes on the way to the first or last row are
    ``open``: their own turn and their being a leaf is left out of the sums.
    """
    depth, rows = np.diff(edges), len(first)
    ends = np.argsort(-depth, kind="stable")
    shorter = -depth[ends]
    at = 0
    node = {k: np.zeros(0, np.int64) for k in ("row", "first", "n_convs", "n_children", "n_leaves", "saved")}
    found = []
    for level in range(int(depth.max(initial=0)), -1, -1):
        upto = int(np.searchsorted(shorter, -level, side="right"))
        new, at = ends[at:upto], upto
        none = np.zeros(len(new), np.int64)
        ended = {"row": new, "first": first[new], "n_convs": count[new], "n_children": none, "n_leaves": none, "saved": none}
        both = {k: np.concatenate([node[k], ended[k]]) for k in node}
        order = np.argsort(both["row"], kind="stable")
        both = {k: v[order] for k, v in both.items()}
        row = both["row"]
        path = paths[edges[row] + level - 1] if level else np.full(len(row), ROOT)
        leads = np.flatnonzero(np.append(True, path[1:] != path[:-1]))
        merged = {k: np.add.reduceat(both[k], leads) for k in ("n_convs", "n_children", "n_leaves", "saved")}
        merged |= {"row": row[leads], "first": np.minimum.reduceat(both["first"], leads)}
        path = path[leads]
        last = edges[merged["row"]] + level - 1
        open_ = np.full(len(leads), not level)
        if level:
            for edge in (0, rows - 1):
                if depth[edge] >= level:
                    open_ |= path == paths[edges[edge] + level - 1]
        weight = weights[last] if level else np.zeros(1, np.int64)
        parent = paths[last - 1] if level > 1 else np.full(len(leads), ROOT)
        merged["n_leaves"] += ~open_ & (merged["n_children"] == 0)
        merged["saved"] += np.where(open_, 0, (merged["n_convs"] - 1) * weight)
        found.append({"path": path, "depth": np.full(len(leads), level), "parent": parent, "weight": weight, "open": open_, **merged})
        # stripped of its last turn, a node is one child of the node above; open ones are counted when their parts are together
        node = {k: merged[k] for k in node} | {"n_children": (~open_).astype(np.int64)}
    return {k: np.concatenate([level[k] for level in found]) for k in found[0]}


def _peel_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        paths, edges = _flat(batch.column(0))
        weights, _ = _flat(batch.column(1))
        nodes = peel(paths, weights, edges, batch.column(2).to_numpy(), batch.column(3).to_numpy())
        own = np.where(nodes["open"], nodes["depth"], 0)
        above = [paths[edges[r] : edges[r] + d] for r, d in zip(nodes["row"][nodes["open"]], own[nodes["open"]])]
        steps = pa.array(np.concatenate(above) if above else np.zeros(0, np.int64))
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(own)), pa.int32()), steps, mask=pa.array(~nodes["open"]))
        names = [field.split()[0] for field in _NODE.split(", ")]
        yield pa.RecordBatch.from_arrays([*(pa.array(nodes[n]) for n in names[:-1]), lists], names=names)


def _joined(parts: DataFrame) -> DataFrame:
    """Open nodes whole again: their parts added up, and what open nodes below them bring."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]
    alike = [F.first(c).alias(c) for c in ("depth", "parent", "weight", "above")]
    whole = materialize(parts.groupBy("path").agg(F.min("first").alias("first"), *sums, *alike))
    children = whole.where("depth > 0").groupBy(F.col("parent").alias("path")).agg(F.count(F.lit(1)).alias("more"))
    whole = whole.join(children, "path", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    steps = F.explode(F.concat(F.array(F.lit(ROOT).cast("long")), "above"))
    brought = whole.select(steps.alias("path"), (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("weight")).alias("own"))
    below = brought.groupBy("path").agg(F.sum("leaf").alias("leaf"), F.sum("own").alias("own"))
    return whole.join(below, "path").withColumns({"n_leaves": F.col("n_leaves") + F.col("leaf"), "saved": F.col("saved") + F.col("own")})


def prefix_trie(conversations: DataFrame, key: str = "conv_id", turns: str = "turns") -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and where each conversation ends in it.

    ``turns`` is an array of structs with ``role`` and ``text``.  Each distinct
    opening of conversations is a node, from the root, which has no turns.

    Nodes: ``path`` (a hash of the opening), ``depth``, ``key`` (the smallest of a
    conversation that opens so) and ``parent_<key>``, that of the node above;
    ``n_convs`` that open so, ``n_children``, ``n_leaves`` below or at it, and
    ``saved_tokens``: the characters that need not be read again if each shared
    turn below or at it is read once.  Ends: ``key`` and ``path``.

    A null role or text counts as empty.  Conversations without turns, null ones
    too, end at the root.  Repeated rows count each.  Rows without a key take no
    part.  An empty table has no nodes.  Openings are told apart by 64-bit hashes;
    those of one conversation are held in memory, its texts are not.
    """
    filled = F.coalesce(turns, F.array().cast(conversations.schema[turns].dataType))

    def text(turn: Column) -> Column:
        return F.coalesce(turn["text"], F.lit(""))

    hashes = F.transform(filled, lambda turn: F.xxhash64(F.coalesce(turn["role"], F.lit("")), F.lit(0), text(turn)))
    source = conversations.where(F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), hashes.alias("turns"), F.transform(filled, lambda turn: F.length(text(turn)).cast("long")).alias("weights")
    )
    pathed = materialize(source.mapInArrow(_paths, "id long, paths array<long>, weights array<long>, path long"))
    # equal conversations become one row before they are sorted, however many there are
    distinct = pathed.groupBy("path").agg(
        F.first("paths").alias("paths"), F.first("weights").alias("weights"), F.min("id").alias("first"), F.count(F.lit(1)).alias("count")
    )
    runs = distinct.select("paths", "weights", "first", "count").repartitionByRange("paths").sortWithinPartitions("paths")
    parts = materialize(runs.mapInArrow(_peel_runs, _NODE))
    columns = ["path", "depth", "parent", "first", "n_convs", "n_children", "n_leaves", "saved"]
    nodes = materialize(parts.where("above is null").select(*columns).union(_joined(parts.where("above is not null")).select(*columns)))
    above = nodes.select(F.col("path").alias("parent"), F.col("first").alias(f"parent_{key}"), F.lit(True).alias("real"))
    # the root is its own parent in the table, but has none
    linked = nodes.join(above, "parent").withColumn(f"parent_{key}", F.when(F.col("depth") > 0, F.col(f"parent_{key}")))
    result = linked.select("path", "depth", F.col("first").alias(key), f"parent_{key}", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"))
    return result, pathed.select(F.col("id").alias(key), "path")
