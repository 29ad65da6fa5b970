"""Scaling, correlation and the redundancy screen on small made-up feature tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from journeylens.operators import correlation, features, trial

COLS = ("a", "b", "c", "d")


@pytest.fixture(scope="module")
def frame(spark):
    rng = np.random.default_rng(11)
    a = rng.normal(size=40)
    b = 2 * a + 1  # correlation +1 with a
    c = -a + rng.normal(0, 0.01, size=40)  # nearly -1
    d = np.full(40, 3.0)  # constant
    rows = [(i, float(a[i]), float(b[i]), float(c[i]), float(d[i])) for i in range(40)]
    return spark.createDataFrame(rows, "user_id bigint, a double, b double, c double, d double"), np.stack([a, b, c, d], axis=1)


def test_correlation_matches_numpy_and_constant_is_null(frame):
    df, x = frame
    got = {(r.feature_a, r.feature_b): r.corr for r in correlation.feature_correlation(df, COLS).collect()}
    assert len(got) == 16
    want = np.corrcoef(x[:, :3].T)
    for i, p in enumerate(COLS[:3]):
        for j, q in enumerate(COLS[:3]):
            assert got[(p, q)] == pytest.approx(want[i, j], abs=1e-12)
            assert got[(p, q)] == got[(q, p)]
        assert got[(p, p)] == 1.0
        assert got[(p, "d")] is None
    assert got[("d", "d")] is None


def test_high_pairs_ordered_and_thresholded(frame):
    df, _ = frame
    corr = correlation.feature_correlation(df, COLS)
    rows = correlation.high_correlation_pairs(corr, COLS, 0.8).collect()
    assert [(r.feature_a, r.feature_b) for r in rows][0] == ("a", "b")
    assert all(r.abs_corr > 0.8 for r in rows)
    assert [r.abs_corr for r in rows] == sorted((r.abs_corr for r in rows), reverse=True)
    assert {(r.feature_a, r.feature_b) for r in rows} == {("a", "b"), ("a", "c"), ("b", "c")}


def test_scalers(frame):
    df, x = frame
    mm = features.features_minmax(df, COLS).toPandas()
    z = features.features_zscore(df, COLS).toPandas()
    assert mm["scaled_a"].min() == 0 and mm["scaled_a"].max() == 1
    assert (mm["scaled_d"] == 0).all() and (z["d_zscaled"] == 0).all()
    assert z["a_zscaled"].mean() == pytest.approx(0, abs=1e-12)
    assert (z["a_zscaled"] ** 2).mean() == pytest.approx(1, rel=1e-12)
    params = {r.feature: r for r in features.feature_scaling_params(df, COLS).collect()}
    assert params["a"].position == 1 and params["d"].std_pop == 0
    assert params["a"].mean_value == pytest.approx(x[:, 0].mean())
    assert params["a"].std_pop == pytest.approx(x[:, 0].std())


def test_null_feature_values_stay_null(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, 3.0)], "user_id bigint, a double")
    z = {r.user_id: r.a_zscaled for r in features.features_zscore(df, ("a",)).collect()}
    mm = {r.user_id: r.scaled_a for r in features.features_minmax(df, ("a",)).collect()}
    assert z[2] is None and mm[2] is None
    assert z[1] == pytest.approx(-1) and mm[3] == 1


def test_a_constant_without_exact_binary_form_has_no_spread(spark):
    """Partial results of 0.1 from partitions of different size merge to a deviation that is not quite 0."""
    parts = [spark.createDataFrame([(i, 0.1, float(i)) for i in ids], "user_id long, same double, other double").coalesce(1) for ids in (range(38), range(38, 58))]
    rows = parts[0].union(parts[1])
    assert {r.same_zscaled for r in features.features_zscore(rows, ("same", "other")).collect()} == {0.0}
    stats = features.feature_statistics(rows, ("same",))
    others = spark.createDataFrame([(99, 0.4)], "user_id long, same double")
    assert [r.same_zscaled for r in features.features_zscore(others, ("same",), stats).collect()] == [0.0]
    found = {(r.feature_a, r.feature_b): r["corr"] for r in correlation.feature_correlation(rows, ("same", "other")).collect()}
    assert found == {("same", "same"): None, ("same", "other"): None, ("other", "same"): None, ("other", "other"): 1.0}
    groups = rows.select("user_id", F.lit(0).alias("cluster"), (F.col("user_id") % 2 == 0).alias("treated"))
    metrics = rows.select("user_id", F.col("same").alias("total_sessions"), F.col("same").alias("conversion_rate"), F.col("other").alias("total_usd_spent"))
    tested = {r.metric: r.p_value for r in trial.trial_report(groups, metrics).collect()}
    assert tested["total_sessions"] is None and tested["conversion_rate"] is None and tested["total_usd_spent"] is not None
