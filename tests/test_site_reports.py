"""Reports and jobs against reference SQL, hand-worked rows and laws between results."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from journeylens.operators import affinity, distance, perks, reconciliation, retention, segments, trial
from journeylens.params import DEFAULTS
from journeylens.plans import catalog
from journeylens.plans.stages import SegmentationRun
from journeylens.sources.tables import SiteTables
from tests.compare import assert_frames_match, duckdb_result
from tests.fixtures import worked_example

# Made-up members of two clusters; every expected figure below follows from them by hand.
MEMBERS = """cluster int, prefers_flights double, prefers_hotels double, prefers_both double, total_trips long,
    total_cancellations long, conversion_rate double, total_hotel_usd_spent double, total_flight_usd_spent double,
    total_usd_spent double, discount_responsiveness double, average_flight_discount double, average_hotel_discount double,
    age long, average_clicks double"""


@pytest.fixture(scope="module")
def members(spark):
    rows = [
        (0, 0.5, 0.25, 0.25, 4, 1, 0.5, 100.0, 200.0, 300.0, 0.1, 0.2, 0.3, 30, 10.0),
        (0, 1.0, 0.0, 0.0, 2, 0, 0.25, 0.0, 50.0, 50.0, 0.3, 0.0, 0.1, None, 20.0),
        (1, 0.0, 1.0, 0.0, 1, 1, 1.0, 80.0, 0.0, 80.0, 0.0, 0.0, 0.5, 41, None),
    ]
    return spark.createDataFrame(rows, MEMBERS)


@pytest.mark.parametrize(
    ("report", "expected"),
    [
        (segments.segment_preferences, [(0, 2, 1.5, 0.25, 0.25), (1, 1, 0.0, 1.0, 0.0)]),
        (segments.segment_behavior, [(0, 2, 6, 1, 0.75), (1, 1, 1, 1, 1.0)]),
        (segments.segment_spend, [(0, 2, 100.0, 250.0, 350.0), (1, 1, 80.0, 0.0, 80.0)]),
        (segments.segment_discounts, [(0, 2, 0.4, 0.2, 0.4), (1, 1, 0.0, 0.0, 0.5)]),
        (segments.segment_demographics, [(0, 1, 30.0), (1, 1, 41.0)]),
        (segments.segment_engagement, [(0, 0.75, 15.0), (1, 1.0, None)]),
    ],
)
def test_segment_reports(members, report, expected):
    got = sorted(tuple(r) for r in report(members).collect())
    assert [r[:-1] for r in got] == [pytest.approx(r[:-1]) for r in expected]
    assert [r[-1] for r in got] == [r[-1] if r[-1] is None else pytest.approx(r[-1]) for r in expected]


def test_rule_labels(spark):
    columns = "user_id long, scaled_total_sessions double, scaled_average_checked_bags double, scaled_conversion_rate double, scaled_total_hotel_usd_spent double"
    scaled = spark.createDataFrame([(1, 0.8, 0.5, 0.6, 0.7), (2, 0.7, 0.5, 0.6, 0.9), (3, 0.7, 0.5, 0.5, 0.7), (4, 1.0, 1.0, 1.0, 1.0)], columns)
    clusters = spark.createDataFrame([(1, 0), (2, 0), (3, 1), (4, None)], "user_id long, cluster int")
    labels = segments.segment_rule_labels(scaled, clusters)
    want = {0: "Cluster Type: High Activity, High Conversion, Hotel Lover", 1: "Cluster Type:"}
    assert {r.cluster: r.label for r in labels.collect()} == want
    assert {r.user_id: r.label for r in segments.user_rule_label(clusters, labels).collect()} == {1: want[0], 2: want[0], 3: want[1]}


def test_feature_means_and_headline_perks(spark):
    clusters = spark.createDataFrame([(1, 0), (2, 0), (3, None)], "user_id long, cluster int")
    scores = spark.createDataFrame([(1, 1.0), (2, -0.5), (3, 9.0)], "user_id long, age_zscaled double")
    assert [tuple(r) for r in segments.segment_feature_means(scores, clusters, ("age_zscaled",)).collect()] == [(0, 2, 0.25)]
    catalog_rows = spark.createDataFrame(
        [(7, " Free\tRide \n", 0, "luxury", True, None, False, None)],
        "perk_id int, perk_name string, cluster int, category string, flights boolean, hotels boolean, rentals boolean, extra_promotional boolean",
    )
    tribes = spark.createDataFrame([(0, "Walkers", 7)], "cluster int, tribe_name string, headline_perk_id int")
    rows = perks.user_primary_perk(clusters, tribes, perks.perk_catalog_normalized(catalog_rows)).collect()
    assert sorted((r.user_id, r.tribe_name) for r in rows if r.cluster is not None) == [(1, "Walkers"), (2, "Walkers")]
    assert all("Free\tRide" in tuple(r) for r in rows if r.cluster is not None)


def test_retention_and_reconciliation_match_sql(spark, sf0001):
    assert_frames_match(catalog.signup_retention(spark, sf0001), duckdb_result(sf0001, retention.SIGNUP_RETENTION_SQL), ["signup_month", "activity_month"])
    tables = SiteTables.read(spark, sf0001)
    issues = reconciliation.booking_issues(tables.sessions, tables.flights, tables.hotels)
    assert_frames_match(issues, duckdb_result(sf0001, reconciliation.BOOKING_ISSUES_SQL), ["trip_id", "issue"])


def test_perk_affinity_matches_sql(spark, sf0001):
    found = SegmentationRun(spark, sf0001).user_profile
    con = duckdb.connect()
    con.register("profile", found.select("user_id", *[column for _, column, _ in affinity.PERK_INDICATORS]).toPandas())
    assert_frames_match(affinity.user_perk_affinity(found), con.execute(affinity.USER_PERK_AFFINITY_SQL).fetchdf(), ["user_id"])


def test_distances(spark):
    tables = worked_example(spark)
    degree = 111.31949079327356  # one degree of longitude on the equator
    rows = {r.session_id: r.distance for r in distance.trip_geodesic_distance(tables, tables.users.where("user_id < 3")).collect()}
    assert rows == {"s1": None, "s2": pytest.approx(degree), "s3": pytest.approx(degree), "s4": None, "s5": None, "s6": None}
    assert [tuple(r) for r in distance.user_distance_flown(tables, tables.users).collect()] == [(1, pytest.approx(2 * degree))]
    route = distance.route_geodesic_distance(tables).collect()
    assert [(r.distance_km, r.flights) for r in route] == [(pytest.approx(degree), 1)]


def test_trial_statistics(spark):
    assert trial.two_sided_p(1.0, 1.0) == pytest.approx(0.5)
    assert trial.two_sided_p(2.0, 2.0) == pytest.approx(0.18350341907227397)
    assert trial.two_sided_p(0.0, 9.0) == pytest.approx(1.0)
    assert trial.two_sided_p(1.959963984540054, 1e9) == pytest.approx(0.05, rel=1e-5)
    clusters = spark.createDataFrame([(i, 0) for i in range(1, 7)] + [(9, 1), (10, None)], "user_id long, cluster int")
    groups = trial.trial_groups(clusters)
    assert {r.user_id: r.treated for r in groups.collect()} == {1: True, 2: False, 3: True, 4: False, 5: True, 6: False, 9: True}
    metrics = spark.createDataFrame([(i, i * i, 0.5, 1.0) for i in range(1, 6)], "user_id long, total_sessions long, conversion_rate double, total_usd_spent double")
    rows = {(r.cluster, r.metric): r for r in trial.trial_report(groups, metrics).collect()}
    one = rows[0, "total_sessions"]  # 1, 9, 25 against 4, 16, 0
    assert (one.treatment_mean, one.control_mean) == (pytest.approx(35 / 3), pytest.approx(20 / 3))
    assert one.t_statistic == pytest.approx(5 / ((448 / 3 + 208 / 3) / 3) ** 0.5)
    assert one.effect_size == pytest.approx(5 / ((448 / 3 + 208 / 3) / 2) ** 0.5)
    swapped = {(r.cluster, r.metric): r for r in trial.trial_report(groups.withColumn("treated", ~F.col("treated")), metrics).collect()}
    assert swapped[0, "total_sessions"].t_statistic == pytest.approx(-one.t_statistic)
    assert swapped[0, "total_sessions"].p_value == pytest.approx(one.p_value)
    assert rows[1, "total_sessions"].control_mean is None and rows[1, "total_sessions"].p_value is None


def test_months_of_a_segment_add_up_to_its_totals(spark, sf0001):
    run = SegmentationRun(spark, sf0001, DEFAULTS)
    monthly = segments.segment_monthly_review(run.tables, run.clusters, run.tribes)
    sums = monthly.groupBy("cluster").agg(F.sum("trips"), F.sum("total_usd_spent")).collect()
    totals = run.members.groupBy("cluster").agg(F.sum("total_trips"), F.sum("total_usd_spent")).collect()
    assert sorted(map(tuple, sums)) == [pytest.approx(tuple(r)) for r in sorted(totals)]
