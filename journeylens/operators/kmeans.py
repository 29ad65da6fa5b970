"""K-means segmentation on z-scored features.

Two modes share one assignment rule (squared Euclidean distance, ties to the
lowest cluster id):

* ``kmeans_fixed_seeds``: seeds are the vectors of the k smallest user ids and
  Lloyd steps run until no assignment changes.  Fully deterministic.
* ``kmeans_restarts``: starting centroids from MLlib's k-means|| with successive
  seeds, refined with the same Lloyd steps; the fit with the lowest cost is kept.

Each Lloyd step is one pass over the checkpointed feature table: every partition
adds up the users of each cluster of each model, so any number of models advance
together; only their centroids reach the driver.  A step also gathers a signature of each cluster's
members.  Equal signatures in two steps mean that no assignment changed, so no
per-user state is carried between steps and the lineage never grows.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from journeylens.functions.columns import all_not_null
from journeylens.session import materialize

log = logging.getLogger(__name__)

Centroids = list[list[float] | None]


@dataclass
class KMeansFit:
    centroids: Centroids  # index = cluster id; None for a cluster that never had a seed
    assignments: int  # number of assignment passes run
    converged: bool


@dataclass
class ClusterTotals:
    users: int
    signature: tuple[float, ...]  # sums of three 20-bit parts of the members' hashes, exact in any order
    sums: list[float]  # of each feature
    distance_sq: float


VECTOR = "__v"
PARTITION_ROWS = 50_000
BLOCK = 1 << 17  # distances computed at once, which fit a processor's cache


def complete_vectors(zscores: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Users whose every feature is non-NULL, with the features also packed in one array column."""
    return (
        zscores.select("user_id", *columns)
        .filter(all_not_null(*columns))
        .withColumn(VECTOR, F.array(*[F.col(c).cast("double") for c in columns]))
    )


def clustering_input(zscores: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``complete_vectors`` checkpointed for the iterative fit."""
    return materialize(complete_vectors(zscores, columns))


@contextmanager
def in_memory(data: DataFrame) -> Iterator[DataFrame]:
    """Keeps ``data`` cached while a fit iterates over it."""
    data.persist()
    try:
        yield data
    finally:
        data.unpersist()


def in_few_tasks(data: DataFrame) -> DataFrame:
    """``data`` in no more partitions than its rows and the cores need.

    Every pass starts a task for each partition, which takes longer than comparing a few hundred users.
    """
    cores = data.sparkSession.sparkContext.defaultParallelism
    return data.coalesce(max(cores, data.count() // PARTITION_ROWS))


def nearest(centroids: Centroids) -> Column:
    """A struct of ``distance_sq`` and ``cluster``, the id of the centroid nearest the packed feature array.

    Ties go to the lowest cluster id; clusters without a centroid are skipped.
    """
    # one text literal, so plans stay small and the same from step to step
    listed = json.dumps([{"id": i, "at": [float(x) for x in c]} for i, c in enumerate(centroids) if c is not None])
    vec = F.col(VECTOR)

    def reach(c: Column) -> Column:
        squares = F.zip_with(vec, c["at"], lambda x, y: (x - y) * (x - y))
        return F.struct(F.aggregate(squares, F.lit(0.0), lambda acc, t: acc + t).alias("distance_sq"), c["id"].alias("cluster"))

    return F.array_min(F.transform(F.from_json(F.lit(listed), "array<struct<id: int, at: array<double>>>"), reach))


def _squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Of each vector (row) to each centre (column), summed feature by feature as ``nearest`` does, so both agree to the last bit."""
    total = np.zeros((len(vectors), len(centres)))
    for feature in range(vectors.shape[1]):
        apart = vectors[:, feature, None] - centres[:, feature]
        apart *= apart
        total += apart
    return total


def cluster_totals(data: DataFrame, models: list[Centroids]) -> list[dict[int, ClusterTotals]]:
    """For each model its clusters in use and what their users add up to, all in one pass over ``data``.

    Users are compared with the centroids of all models in blocks, and each
    partition gives one row for each cluster.
    """
    centres = [c for centroids in models for c in centroids if c is not None]
    if not centres:
        return [{} for _ in models]
    where = [(m, i) for m, centroids in enumerate(models) for i, c in enumerate(centroids) if c is not None]
    owner = np.array([m for m, _ in where])
    begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
    spans = list(zip(begins.tolist(), [*begins[1:].tolist(), len(owner)]))
    at = np.array(centres, dtype=float)
    width = at.shape[1]
    block = max(16, BLOCK // len(at))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # distance, users, three parts of the signature, features
        totals = np.zeros((len(at), 5 + width))
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            member = batch.column("member").to_numpy().view(np.uint64)
            parts = [(member >> np.uint64(shift) & np.uint64(0xFFFFF)).astype(float) for shift in (0, 20, 40)]
            figures = np.column_stack([np.ones(len(vectors)), *parts, vectors])
            for start in range(0, len(vectors), block):
                distances = _squared_distances(vectors[start : start + block], at)
                rows = np.arange(len(distances))
                picked = np.zeros(distances.shape)
                for a, b in spans:
                    picked[rows, a + distances[:, a:b].argmin(axis=1)] = 1  # the first of equals
                totals[:, 0] += (picked * distances).sum(axis=0)
                totals[:, 1:] += picked.T @ figures[start : start + block]
        used = np.flatnonzero(totals[:, 1])
        yield pa.RecordBatch.from_pydict({"centre": pa.array(used, pa.int32()), "totals": pa.array(totals[used].tolist(), pa.list_(pa.float64()))})

    vectors = data.select(F.col(VECTOR).alias("vector"), F.xxhash64("user_id").alias("member"))
    parts = vectors.mapInArrow(add_up, "centre int, totals array<double>")
    sums = parts.groupBy("centre").agg(*[F.sum(F.col("totals")[i]).alias(f"t{i}") for i in range(5 + width)])
    found: list[dict[int, ClusterTotals]] = [{} for _ in models]
    for centre, distance, users, *rest in sums.collect():  # one row for each cluster
        model, cluster = where[centre]
        found[model][cluster] = ClusterTotals(int(users), tuple(rest[:3]), rest[3:], distance)
    return found


def lloyd(data: DataFrame, seeds: list[Centroids], max_assignments: int) -> list[KMeansFit]:
    """Lloyd iterations of one model per entry of ``seeds``: assign, re-centre, until assignments stop changing.

    An empty cluster keeps its centroid.  The returned centroids are those the
    final assignment was made with, so every user is nearest its own centroid.
    """
    fits = [KMeansFit(centroids, 0, all(c is None for c in centroids)) for centroids in seeds]
    moving = {m: (fit.centroids, None) for m, fit in enumerate(fits) if not fit.converged}
    gathered = in_few_tasks(data)
    for step in range(1, max_assignments + 1):
        if not moving:
            break
        totals = cluster_totals(gathered, [centroids for centroids, _ in moving.values()])
        log.debug("lloyd step %d: %d models under way", step, len(moving))
        for (m, (centroids, before)), own in zip(list(moving.items()), totals):
            members = {cluster: (t.users, t.signature) for cluster, t in own.items()}
            fits[m] = KMeansFit(centroids, step, members == before)
            if members == before:
                del moving[m]
                continue
            centred = list(centroids)
            for cluster, t in own.items():
                centred[cluster] = [x / t.users for x in t.sums]
            moving[m] = (centred, members)
    return fits


def smallest_id_seeds(data: DataFrame, columns: tuple[str, ...], k: int) -> Centroids:
    """Vectors of the k smallest user ids, seed i for cluster i (a bounded top-k)."""
    rows = data.orderBy("user_id").limit(k).collect()
    seeds: Centroids = [[float(r[c]) for c in columns] for r in rows]
    return seeds + [None] * (k - len(seeds))


def assign(data: DataFrame, centroids: Centroids) -> DataFrame:
    """user_id, cluster, distance_sq for every row of ``data``."""
    if all(c is None for c in centroids):
        return data.select("user_id", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance_sq"))
    return data.select("user_id", nearest(centroids).alias("__best")).select("user_id", "__best.cluster", "__best.distance_sq")


def kmeans_fixed_seeds(data: DataFrame, columns: tuple[str, ...], ks: tuple[int, ...], max_assignments: int) -> list[KMeansFit]:
    """One fit for each k of ``ks``, all advanced together."""
    seeds = smallest_id_seeds(data, columns, max(ks))
    return lloyd(data, [seeds[:k] for k in ks], max_assignments)


def with_cohort_rows(zscores: DataFrame, assigned: DataFrame) -> DataFrame:
    """One row per user of ``zscores``; users left out of the fit get NULL cluster."""
    return zscores.select("user_id").join(assigned, "user_id", "left")


def inertias(data: DataFrame, models: list[Centroids]) -> list[float]:
    """Sum of squared distances to the nearest centroid for each model, in one pass."""
    return [float(sum(t.distance_sq for t in own.values())) for own in cluster_totals(data, models)]


def _filled_up(data: DataFrame, columns: tuple[str, ...], centroids: Centroids, max_assignments: int) -> Centroids:
    """Centroids refined after giving each empty cluster the user farthest from its centroid, one at a time."""
    while empty := set(range(len(centroids))) - set(cluster_totals(data, [centroids])[0]):
        far = data.select(nearest(centroids).alias("__best"), *columns).orderBy(F.desc("__best.distance_sq")).first()
        if far["__best"]["distance_sq"] == 0:
            break
        seeded = list(centroids)
        seeded[min(empty)] = [float(far[c]) for c in columns]
        # each new seed lowers the total distance, so this ends, and always on a refinement
        centroids = lloyd(data, [seeded], max_assignments)[0].centroids
    return centroids


def _spread_out(points: np.ndarray, weights: np.ndarray, k: int, seed: int) -> Centroids:
    """``k`` of the points, drawn one by one with a chance that grows with the distance to those before (k-means++)."""
    draw = np.random.default_rng([seed, k])
    chance, picked = weights.astype(float), []
    nearest_sq = np.full(len(points), np.inf)
    while len(picked) < k and chance.sum() > 0:
        picked.append(draw.choice(len(points), p=chance / chance.sum()))
        nearest_sq = np.minimum(nearest_sq, ((points - points[picked[-1]]) ** 2).sum(axis=1))
        chance = weights * nearest_sq
    return [points[i].tolist() for i in picked] + [None] * (k - len(picked))


def kmeans_restarts(data: DataFrame, columns: tuple[str, ...], ks: tuple[int, ...], restarts: int, max_iter: int) -> list[Centroids]:
    """For each k of ``ks`` the best of ``restarts`` randomised k-means fits (seeds 0..restarts-1), at a Lloyd fixed point.

    MLlib's k-means|| runs once per seed and finds twice as many centres as the
    largest k needs.  Starting centroids for every k are drawn from those, weighted by
    their users, and all models are then refined together in the same passes.

    A fit has k non-empty clusters whenever the data has k distinct vectors, else one
    per distinct vector.  Without data no cluster has a centroid.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    distinct = data.select(*columns).distinct().limit(max(ks)).count()
    if distinct == 0:
        return [[None] * k for k in ks]
    vectors = VectorAssembler(inputCols=list(columns), outputCol="__features").transform(data).select("__features").persist()

    def candidates(seed: int) -> tuple[np.ndarray, np.ndarray]:
        model = KMeans(k=max(2, 2 * max(ks)), seed=seed, maxIter=2, featuresCol="__features").fit(vectors)
        centres = np.array(model.clusterCenters())
        return centres, np.array(model.summary.clusterSizes)[: len(centres)]  # sizes of centres not found are 0

    # The runs are independent jobs; submitting them from several threads lets
    # Spark interleave their small stages instead of running them one by one.
    with ThreadPoolExecutor(max_workers=max(1, min(restarts, 4))) as pool:
        drawn = list(pool.map(candidates, range(restarts)))
    vectors.unpersist()
    sizes = [min(k, distinct) for k in ks]
    starts = [_spread_out(*drawn[seed], k, seed) for k in sizes for seed in range(restarts)]
    refined = [fit.centroids for fit in lloyd(data, starts, max_iter)]
    totals = cluster_totals(data, refined)
    costs = [sum(t.distance_sq for t in own.values()) for own in totals]
    best = [min(range(i, i + restarts), key=costs.__getitem__) for i in range(0, len(refined), restarts)]
    return [refined[i] if len(totals[i]) == k else _filled_up(data, columns, refined[i], max_iter) for i, k in zip(best, sizes)]


def renumber_by_smallest_user(assigned: DataFrame) -> DataFrame:
    """Relabel clusters so cluster 0 holds the smallest user_id, cluster 1 the
    smallest user_id outside cluster 0, and so on.  The mapping has one row
    per cluster and is broadcast."""
    firsts = assigned.filter(F.col("cluster").isNotNull()).groupBy("cluster").agg(F.min("user_id").alias("__first"))
    mapping = firsts.select(
        "cluster", (F.row_number().over(Window.orderBy("__first")) - 1).cast("int").alias("__new")
    )
    return (
        assigned.join(F.broadcast(mapping), "cluster", "left")
        .drop("cluster")
        .withColumnRenamed("__new", "cluster")
    )
