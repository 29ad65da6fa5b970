"""Exact top-k search by inner product over sorted lists, without random access.

Every dimension is a list of the candidates sorted by their component there.
For a query all lists are read from their better end in step.  What has been
read of a candidate bounds its score from below and above: an unread component
is no better than the list's current value and no worse than its last one.
Candidates whose upper bound is under the k-th best lower bound are out; when no
unread candidate can qualify either, the scores of those left are resolved.

Candidates and queries are dealt into cells of bounded size, in which the bounds
of all pairs come from a few matrix products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journeylens.llm.textarrays import ragged

CANDIDATES = 16_384  # rows of a cell
QUERIES = 1_024
DEPTHS = (0.05, 0.2, 0.5, 0.65, 0.8, 0.9, 1)  # shares of the lists read before each look at the bounds
FEW = 0.1  # reading goes on while more candidates than this share may qualify, as it rules them out faster than scoring


def able_to_qualify(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query the candidates that may be among its ``k`` best when the bounds let reading stop."""
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    worst, best = vectors.min(0), vectors.max(0)
    lists = np.sort(vectors, axis=0)
    own, past = (np.searchsorted(ids, query_ids, side) for side in ("left", "right"))
    own_row, own = np.repeat(np.arange(len(queries)), past - own), ragged(own, past - own)
    least = np.full(len(queries), -np.inf)  # the k-th best lower bound so far
    left: list[np.ndarray] = [np.arange(len(ids))] * len(queries)
    waiting = np.arange(len(queries))
    for depth in DEPTHS if k < len(ids) else ():
        read = min(len(ids) - 1, int(depth * len(ids)))
        high, low = lists[-1 - read], lists[read]
        # lists are read from the top for positive weights, from the bottom for negative ones
        unread_top, unread_low = vectors < high, vectors > low
        floor = up[waiting] @ np.where(unread_top, worst, vectors).T + down[waiting] @ np.where(unread_low, best, vectors).T
        mine = np.isin(own_row, waiting)
        floor[np.searchsorted(waiting, own_row[mine]), own[mine]] = -np.inf
        least[waiting] = np.maximum(least[waiting], np.partition(floor, -k, axis=1)[:, -k])
        ceiling = up[waiting] @ np.where(unread_top, high, vectors).T + down[waiting] @ np.where(unread_low, low, vectors).T
        outsider = up[waiting] @ high + down[waiting] @ low
        able = ceiling >= least[waiting, None]
        # once all is read, the bounds are the scores
        done = (outsider < least[waiting]) & (able.sum(1) <= max(k, FEW * len(ids))) | (depth == 1)
        for i in np.flatnonzero(done):
            left[waiting[i]] = np.flatnonzero(able[i])
        waiting = waiting[~done]
        if not len(waiting):
            break
    return left


def best_in_cell(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query row, candidate row and score of each query's ``k`` best, equal scores by smaller id.

    The arrays hold whole numbers as doubles; a candidate with a query's own id
    is left out.  ``vectors`` must be sorted by id.
    """
    rows, places, scores = [], [], []
    for i, some in enumerate(able_to_qualify(queries, query_ids, vectors, ids, k)):
        some = some[ids[some] != query_ids[i]]
        score = vectors[some] @ queries[i]
        if len(some) > k:
            over = np.flatnonzero(score >= np.partition(score, -k)[-k])
            some, score = some[over], score[over]
        order = np.lexsort((ids[some], -score))[:k]
        rows.append(np.full(len(order), i))
        places.append(some[order])
        scores.append(score[order])
    return np.concatenate(rows), np.concatenate(places), np.concatenate(scores)


def _matrix(table: pa.Table) -> np.ndarray:
    return pc.list_flatten(table["vector"]).to_numpy().reshape(table.num_rows, -1).astype(np.float64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with the vectors: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have a long ``id`` and a ``vector`` of whole numbers, all of one
    length.  A candidate with the query's own id takes no part; equal scores go
    to the smaller id.  Rows whose id or vector is null take no part, and equal
    rows count once.  Fewer than ``k`` candidates give fewer rows; an empty table
    on either side gives none.  Scores are exact below 2**53.
    """
    whole = "id is not null and vector is not null and not exists(vector, x -> x is null)"
    vectors, queries = (t.select("id", F.col("vector").cast("array<long>")).where(whole).distinct() for t in (vectors, queries))
    columns, rows = (max(1, -(-t.count() // n)) for t, n in ((vectors, CANDIDATES), (queries, QUERIES)))
    # every block of candidates meets every block of queries in a cell of its own
    mix = F.xxhash64("id", "vector")
    dealt = vectors.withColumn("column", F.pmod(mix, F.lit(columns))).withColumn("row", F.explode(F.sequence(F.lit(0), F.lit(rows - 1))))
    asked = queries.withColumn("row", F.pmod(mix, F.lit(rows)).cast("int")).withColumn("column", F.explode(F.sequence(F.lit(0), F.lit(columns - 1))))

    def search(candidates: pa.Table, wanted: pa.Table) -> pa.Table:
        if not candidates.num_rows or not wanted.num_rows:
            found = (np.zeros(0, np.int64),) * 3
            query_ids = ids = np.zeros(0, np.int64)
        else:
            candidates = candidates.sort_by("id")
            query_ids, ids = wanted["id"].to_numpy(), candidates["id"].to_numpy()
            found = best_in_cell(_matrix(wanted), query_ids, _matrix(candidates), ids, k)
        return pa.table({"query_id": query_ids[found[0]], "vec_id": ids[found[1]], "score": found[2].astype(np.int64)})

    cells = dealt.groupBy(F.col("column").cast("int"), "row").cogroup(asked.groupBy(F.col("column").cast("int"), "row"))
    near = cells.applyInArrow(search, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
