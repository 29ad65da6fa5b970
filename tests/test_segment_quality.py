"""Separation, discount lift and migration of segments, scoring by a fitted segmentation, and churn risk."""

from __future__ import annotations

import dataclasses
import datetime as dt

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from journeylens.operators import churn_risk, discount_lift, separation
from journeylens.params import DEFAULTS
from journeylens.plans import jobs
from journeylens.plans.stages import SegmentationRun
from journeylens.sources.tables import SiteTables
from tests.compare import assert_frames_match


@pytest.fixture(scope="module")
def run(spark, sf0001):
    return SegmentationRun(spark, sf0001)


# -- separation ------------------------------------------------------------------
def brute_force_silhouette(x, labels):
    """Means over all pairs of users, as the definition has it."""
    distance = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    found = []
    for i, own in enumerate(labels):
        others = [distance[i, labels == c].mean() for c in set(labels) - {own}]
        mates = (labels == own) & (np.arange(len(x)) != i)
        a, b = distance[i, mates].mean() if mates.any() else None, min(others, default=None)
        found.append(0.0 if a is None or b is None or max(a, b) == 0 else (b - a) / max(a, b))
    each = pd.DataFrame({"cluster": labels, "s": np.array(found)})
    return {c: (len(g), pytest.approx(g.s.mean(), abs=1e-9), int((g.s.round(9) < 0).sum())) for c, g in each.groupby("cluster")}


def _silhouette(spark, x, labels):
    rows = spark.createDataFrame([(i, *map(float, v)) for i, v in enumerate(x)] + [(-1, None, 1.0)], "user_id long, a double, b double")
    clusters = spark.createDataFrame([(i, int(c)) for i, c in enumerate(labels)] + [(-1, None)], "user_id long, cluster int")
    return {r.cluster: tuple(r)[1:] for r in separation.segment_silhouette(rows, clusters, ("a", "b")).collect()}


def test_silhouette_equals_the_mean_over_all_pairs(spark):
    rng = np.random.default_rng(5)
    labels = np.repeat([0, 1, 3, 4], [40, 25, 10, 1])  # cluster 2 is empty, cluster 4 holds one user
    x = rng.normal(0, 1, (len(labels), 2)) + labels[:, None]
    want = brute_force_silhouette(x, labels)
    assert _silhouette(spark, x, labels) == want
    assert sum(misplaced for _, _, misplaced in want.values()) > 0


@pytest.mark.parametrize("labels", [[0, 0, 0, 0], [0, 0, 1, 1]])
def test_silhouette_is_0_without_distance_or_without_another_segment(spark, labels):
    x = np.full((4, 2), 0.1) if len(set(labels)) > 1 else np.arange(8.0).reshape(4, 2)
    assert _silhouette(spark, x, labels) == {c: (labels.count(c), 0.0, 0) for c in set(labels)}


# -- discounts -------------------------------------------------------------------
def test_discount_lift_matches_sql(run, sf0001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW sessions AS SELECT * FROM read_parquet('{sf0001}/sessions.parquet')")
    con.register("clusters", run.clusters.toPandas())
    want = con.execute(discount_lift.SEGMENT_DISCOUNT_LIFT_SQL).fetchdf()
    assert_frames_match(discount_lift.segment_discount_lift(run.tables.sessions, run.clusters), want, ["cluster", "product"])


def test_discount_lift_compares_each_customer_with_itself(spark):
    # made-up sessions: user 1 books often and sees discounts often, user 2 does neither; neither reacts to discounts
    shown = [(1, True, True)] * 6 + [(1, False, True)] * 2 + [(2, True, False)] * 2 + [(2, False, False)] * 6 + [(1, None, True), (3, True, True)]
    sessions = spark.createDataFrame(
        [(str(i), u, False, offered, booked, None, False) for i, (u, offered, booked) in enumerate(shown)],
        "session_id string, user_id long, cancellation boolean, flight_discount boolean, flight_booked boolean, hotel_discount boolean, hotel_booked boolean",
    )
    clusters = spark.createDataFrame([(1, 0), (2, 0), (3, None), (4, 1)], "user_id long, cluster int")
    rows = {(r.cluster, r.product): tuple(r)[2:] for r in discount_lift.segment_discount_lift(sessions, clusters).collect()}
    assert rows[0, "flight"] == (8, 8, 0.75, 0.25, 0.0)
    assert rows[0, "hotel"] == rows[1, "flight"] == rows[1, "hotel"] == (0, 0, None, None, None)


# -- scoring and migration -------------------------------------------------------
def expected_clusters(run, sessions):
    """Nearest centroid of every user by ``sessions``, scaled in pandas by the cohort's bounds, means and deviations."""
    everyone = dataclasses.replace(DEFAULTS, more_than=-1)
    found = SegmentationRun(run.spark, run.base, everyone, run.tables.with_sessions(sessions)).enriched_stage.toPandas().set_index("user_id")
    cohort = run.enriched_stage.toPandas().set_index("user_id")

    def scaled(name):
        lo, hi = cohort[name].min(), cohort[name].max()
        return ((found[name] - lo) / (hi - lo)).fillna(0)

    found["hotel_hunter_index"] = scaled("ADS_hotel") * found["hotel_discount_proportion"] * found["average_hotel_discount"]
    found["flight_hunter_index"] = scaled("ads_per_km") * found["flight_discount_proportion"] * found["average_flight_discount"]
    names = list(DEFAULTS.features)
    past, base = found[names].astype(float), cohort[names].astype(float)
    z = ((past - base.mean()) / base.std(ddof=0)).dropna()
    own = ((base - base.mean()) / base.std(ddof=0)).join(run.clusters.toPandas().set_index("user_id")["cluster"]).dropna()
    centres = own.groupby("cluster")[names].mean()
    distance = ((z.to_numpy()[:, None] - centres.to_numpy()[None]) ** 2).sum(axis=2)
    return dict(zip(z.index, centres.index[distance.argmin(axis=1)].astype(int)))


def test_users_outside_the_cohort_get_the_nearest_centroid(run):
    want = expected_clusters(run, run.tables.sessions)
    got = {r.user_id: r.cluster for r in run.outside_cohort_clusters().collect()}
    assert len(got) > 20 and got == {user: want.get(user) for user in got}


def test_former_segments_follow_from_former_sessions(run):
    since = dt.datetime(2023, 2, 1)
    want = expected_clusters(run, run.tables.sessions.where(F.col("session_start") < F.lit("2023-02-01").cast("timestamp_ntz")))
    moves = {r.user_id: (r.from_cluster, r.to_cluster) for r in run.segment_moves(since).collect()}
    present = {r.user_id: r.cluster for r in run.clusters.collect() if r.cluster is not None}
    assert moves == {user: (want.get(user), cluster) for user, cluster in present.items()}
    assert any(a != b for a, b in moves.values())


def test_nobody_moves_after_the_last_session(spark, sf0001, tmp_path):
    late = dataclasses.replace(DEFAULTS, moved_since=dt.datetime(2024, 1, 1))
    rows = jobs.segment_migration_job(spark, sf0001, str(tmp_path), late).collect()
    assert rows and all(r.from_cluster == r.to_cluster and r.share == 1 for r in rows)


# -- churn risk ------------------------------------------------------------------
def test_churn_risk_ranks_and_is_calibrated(spark, sf001, tmp_path):
    scores = jobs.churn_risk_job(spark, sf001, str(tmp_path))
    rows = scores.toPandas()
    gone, stayed = (rows.churn_probability[rows.churned == c].to_numpy() for c in (True, False))
    pairs = np.sign(gone[:, None] - stayed[None])
    assert (pairs.mean() + 1) / 2 > 0.78
    assert churn_risk.ranked_rightly(scores) == pytest.approx((pairs.mean() + 1) / 2)
    assert rows.churn_probability.mean() == pytest.approx(rows.churned.mean(), abs=0.05)
    report = spark.read.parquet(f"{tmp_path}/score_report").toPandas()
    assert report.users.sum() == len(rows)

    sessions = duckdb.execute(f"SELECT DISTINCT s.user_id, session_start AS t FROM '{sf001}/sessions.parquet' s SEMI JOIN '{sf001}/users.parquet' u USING (user_id)").fetchdf()
    until = pd.Timestamp(2023, 7, 31)
    known = set(sessions.user_id[sessions.t < "2023-06-01"])
    back = set(sessions.user_id[(sessions.t >= "2023-06-01") & (sessions.t < until)])
    assert dict(zip(rows.user_id, rows.churned)) == {user: user not in back for user in known}


def test_later_sessions_change_no_churn_probability(spark, sf0001, tmp_path):
    from pyspark.ml import PipelineModel

    tables, now = SiteTables.read(spark, sf0001), DEFAULTS.risk_as_of
    past = tables.sessions.where(F.col("session_start") < F.lit(str(now)).cast("timestamp_ntz"))
    stored = {r.user_id: r.churn_probability for r in jobs.churn_risk_job(spark, sf0001, str(tmp_path)).collect()}
    known = churn_risk.risk_features(churn_risk.activity_at(tables.users, past, [now - dt.timedelta(60), now]))
    at = F.col("date") == F.lit(str(now)).cast("timestamp_ntz")
    for model in (churn_risk.fit_churn_risk(known.where(~at)), PipelineModel.load(f"{tmp_path}/model")):
        again = churn_risk.churn_scores(model, known.where(at)).collect()
        assert {r.user_id: pytest.approx(r.churn_probability, abs=1e-6) for r in again} == stored


def test_without_past_outcomes_everyone_has_an_even_chance(spark, sf0001):
    tables = SiteTables.read(spark, sf0001)
    known = churn_risk.risk_features(churn_risk.activity_at(tables.users, tables.sessions, [DEFAULTS.risk_as_of]))
    scores = churn_risk.churn_scores(churn_risk.fit_churn_risk(known.where("false")), known).collect()
    assert scores and all(r.churn_probability == pytest.approx(0.5) for r in scores)
