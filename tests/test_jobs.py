"""Stored jobs: re-runs are idempotent, the CSV export is lossless, ingest partitions sessions."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from journeylens.operators import distance, profile_sql
from journeylens.plans import jobs
from journeylens.plans.stages import SegmentationRun
from journeylens.sources.tables import SiteTables, distinct_sessions, read_table
from tests.compare import assert_frames_match, duckdb_result


def test_profile_job_rerun_replaces_with_identical_rows(spark, sf0001):
    out = tempfile.mkdtemp(prefix="jobs-")
    first = jobs.user_profile_job(spark, sf0001, out).toPandas()
    second = jobs.user_profile_job(spark, sf0001, out)
    assert_frames_match(second, first, ["user_id"])


def test_csv_roundtrip_keeps_every_row(spark, sf0001):
    out = tempfile.mkdtemp(prefix="csv-")
    back = jobs.profile_csv_roundtrip(spark, sf0001, out)
    profile = SegmentationRun(spark, sf0001).enriched_profile
    assert profile.exceptAll(back).count() == back.exceptAll(profile).count() == 0


def test_raw_ingest_partitions_distinct_sessions(spark, sf0001):
    out = tempfile.mkdtemp(prefix="ingest-")
    clean = jobs.raw_ingest_validate(spark, sf0001, out)
    rejected = spark.read.parquet(os.path.join(out, "sessions")).where("status != 'kept'")
    distinct = distinct_sessions(read_table(spark, sf0001, "sessions")).count()
    assert clean.count() + rejected.count() == distinct
    assert clean.select("session_id").distinct().count() == clean.count()
    assert clean.filter(F.col("session_end") < F.col("session_start")).count() == 0
    users = read_table(spark, sf0001, "users")
    assert clean.join(users, "user_id", "left_anti").count() == 0


def test_perk_assignment_is_idempotent_and_matches_offers(spark, sf0001):
    out = tempfile.mkdtemp(prefix="perks-")
    first = jobs.perk_assignment_job(spark, sf0001, out).toPandas()
    second = jobs.perk_assignment_job(spark, sf0001, out)
    assert_frames_match(second, first, ["user_id", "perk_id"])
    assert second.select("user_id", "perk_id").distinct().count() == second.count()


def test_segment_report_sizes_add_up(spark, sf0001):
    out = tempfile.mkdtemp(prefix="report-")
    report = jobs.segment_report_job(spark, sf0001, out)
    run = SegmentationRun(spark, sf0001)
    clustered = run.clusters.filter(F.col("cluster").isNotNull()).count()
    assert report.agg(F.sum("users")).first()[0] == clustered
    matrix = spark.read.parquet(os.path.join(out, "segment_feature_matrix"))
    assert matrix.count() == 17


def test_enriched_profile_follows_from_profile_and_distances(spark, sf0001, tmp_path):
    stored = jobs.enriched_profile_job(spark, sf0001, str(tmp_path))
    want = duckdb_result(sf0001, profile_sql.USER_PROFILE_SQL).set_index("user_id")
    # discount value per kilometre, put together in pandas from single sessions
    tables = SiteTables.read(spark, sf0001)
    flown = distance.trip_geodesic_distance(tables, tables.users).toPandas().dropna(subset="distance").groupby("user_id")["distance"].sum()
    value = duckdb_result(
        sf0001,
        """SELECT user_id, sum(coalesce(flight_discount_amount, 0) * coalesce(base_fare_usd, 0))::DOUBLE AS usd
        FROM (SELECT DISTINCT session_id, user_id, trip_id, flight_discount_amount FROM sessions) LEFT JOIN flights USING (trip_id) GROUP BY user_id""",
    ).set_index("user_id")["usd"]
    per_km = (value / flown).reindex(want.index).fillna(0)
    want["scaled_ads_per_km"] = (per_km - per_km.min()) / (per_km.max() - per_km.min())
    want["flight_hunter_index"] = want["scaled_ads_per_km"] * want["flight_discount_proportion"] * want["average_flight_discount"]
    assert want["flight_hunter_index"].max() > 0
    assert_frames_match(stored, want.reset_index()[stored.columns], ["user_id"])
