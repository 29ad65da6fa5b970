"""k-means: the deterministic mode against a brute-force numpy version of the same rule,
and the restarts mode against its invariants."""

from __future__ import annotations

import numpy as np
import pytest

from journeylens.operators import kmeans

COLS = ("x", "y", "z")


def brute_force_lloyd(ids, x, k, cap=300):
    order = np.argsort(ids)
    centres = [x[i].copy() for i in order[:k]]
    prev_assign = None
    for step in range(1, cap + 1):
        d = np.stack([((x - c) ** 2).sum(axis=1) for c in centres], axis=1)
        assign = d.argmin(axis=1)  # first minimum: lowest cluster id on ties
        if prev_assign is not None and (assign == prev_assign).all():
            return assign, d[np.arange(len(x)), assign], centres
        new = list(centres)
        for j in range(k):
            members = x[assign == j]
            if len(members):
                new[j] = members.mean(axis=0)
        prev_assign, centres = assign, new
    return assign, d[np.arange(len(x)), assign], centres


def _blobs(n=120, seed=3):
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0, 0], [5, 5, 0], [0, 5, 5], [5, 0, 5], [9, 9, 9]], dtype=float)
    x = np.concatenate([c + rng.normal(0, 1.0, (n // 5, 3)) for c in centres])
    ids = rng.permutation(10_000)[: len(x)] + 5_000_000_000
    return ids, x


def _frame(spark, ids, x, extra=()):
    rows = [(int(i), *map(float, v)) for i, v in zip(ids, x)] + list(extra)
    return spark.createDataFrame(rows, "user_id bigint, x double, y double, z double")


def test_fixed_seeds_match_brute_force(spark):
    ids, x = _blobs()
    # a user with a missing feature is left out of the fit (made-up row)
    df = _frame(spark, ids, x, extra=[(1, None, 0.0, 0.0)])
    data = kmeans.clustering_input(df, COLS)
    fit = kmeans.kmeans_fixed_seeds(data, COLS, (5,), 300)[0]
    got = {r.user_id: (r.cluster, r.distance_sq) for r in kmeans.with_cohort_rows(df, kmeans.assign(data, fit.centroids)).collect()}
    want_assign, want_dist, _ = brute_force_lloyd(ids, x, 5)
    assert fit.converged
    assert got[1] == (None, None)
    for i, a, d in zip(ids, want_assign, want_dist):
        assert got[int(i)][0] == a
        assert got[int(i)][1] == pytest.approx(d, rel=1e-9)


def test_fewer_distinct_vectors_than_k(spark):
    df = _frame(spark, [10, 11, 12, 13], np.array([[1.0, 1, 1], [1, 1, 1], [2, 2, 2], [2, 2, 2]]))
    data = kmeans.clustering_input(df, COLS)
    fit = kmeans.kmeans_fixed_seeds(data, COLS, (3,), 300)[0]
    assert kmeans.inertias(data, [fit.centroids]) == [pytest.approx(0.0)]
    clusters = {r.user_id: r.cluster for r in kmeans.assign(data, fit.centroids).collect()}
    assert clusters[10] == clusters[11] != clusters[12] == clusters[13]


def test_inertias_of_models_fitted_together(spark):
    ids, x = _blobs(50)
    data = kmeans.clustering_input(_frame(spark, ids, x), COLS)
    fits = kmeans.kmeans_fixed_seeds(data, COLS, (1, 2, 4), 300)
    got = kmeans.inertias(data, [fit.centroids for fit in fits])
    assert got[0] == pytest.approx(((x - x.mean(axis=0)) ** 2).sum(), rel=1e-9)
    assert got[1:] == pytest.approx([brute_force_lloyd(ids, x, k)[1].sum() for k in (2, 4)], rel=1e-9)


def test_totals_of_several_models_come_from_one_pass(spark):
    ids, x = _blobs(50)
    data = kmeans.clustering_input(_frame(spark, ids, x), COLS).repartition(3)
    models = [[x[0].tolist(), None, x[1].tolist(), x[0].tolist()], [None], [x[2].tolist()]]
    first, none, one = kmeans.cluster_totals(data, models)
    near = ((x - x[0]) ** 2).sum(axis=1) <= ((x - x[1]) ** 2).sum(axis=1)  # equal centroids: the lowest id has all users
    assert {c: t.users for c, t in first.items()} == {0: near.sum(), 2: (~near).sum()} and none == {}
    assert first[0].sums == pytest.approx(x[near].sum(axis=0)) and one[0].distance_sq == pytest.approx(((x - x[2]) ** 2).sum())


def test_restarts_give_k_clusters_each_user_nearest_own_mean(spark):
    ids, x = _blobs()
    df = _frame(spark, ids, x)
    data = kmeans.clustering_input(df, COLS)
    centroids = kmeans.kmeans_restarts(data, COLS, (5,), restarts=3, max_iter=50)[0]
    assigned = kmeans.renumber_by_smallest_user(kmeans.assign(data, centroids)).select("user_id", "cluster")
    rows = {r.user_id: r.cluster for r in assigned.collect()}
    labels = np.array([rows[int(i)] for i in ids])
    assert sorted(set(labels)) == [0, 1, 2, 3, 4]
    means = np.stack([x[labels == j].mean(axis=0) for j in range(5)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), labels]
    assert (own <= d.min(axis=1) * (1 + 1e-9) + 1e-12).all()
    # cluster 0 holds the smallest user id, cluster 1 the smallest outside cluster 0, ...
    firsts = [min(int(i) for i, l in zip(ids, labels) if l == j) for j in range(5)]
    assert firsts == sorted(firsts)


def test_restarts_of_several_k_are_fixed_points_at_least_as_good_as_fixed_seeds(spark):
    ids, x = _blobs()
    data = kmeans.clustering_input(_frame(spark, ids, x), COLS)
    ks = (1, 2, 5, 7)
    models = kmeans.kmeans_restarts(data, COLS, ks, restarts=5, max_iter=100)
    found = kmeans.inertias(data, models)
    assert found[0] == pytest.approx(((x - x.mean(axis=0)) ** 2).sum(), rel=1e-9)
    for k, centroids, inertia in zip(ks, models, found):
        distance = ((x[:, None] - np.array(centroids)[None]) ** 2).sum(axis=2)
        labels = distance.argmin(axis=1)
        assert sorted(set(labels)) == list(range(k))
        assert np.stack([x[labels == j].mean(axis=0) for j in range(k)]) == pytest.approx(np.array(centroids))
        assert inertia == pytest.approx(distance.min(axis=1).sum())
        assert inertia <= brute_force_lloyd(ids, x, k)[1].sum() * 1.05


def test_restarts_on_few_distinct_vectors_and_on_none(spark):
    few = kmeans.clustering_input(_frame(spark, [1, 2, 3, 4], np.array([[1.0, 1, 1], [1, 1, 1], [2, 2, 2], [9, 9, 9]])), COLS)
    assert [sorted(c) for c in kmeans.kmeans_restarts(few, COLS, (1, 3, 5), restarts=2, max_iter=20)[1:]] == [[[1.0] * 3, [2.0] * 3, [9.0] * 3]] * 2
    assert kmeans.kmeans_restarts(few.limit(0), COLS, (1, 2), restarts=2, max_iter=20) == [[None], [None, None]]
