"""Stored and streamed results after stops, and on tables that are folders of part files."""

from __future__ import annotations

import glob
import os
import shutil

from pyspark.sql import functions as F

from journeylens.operators.perks import perk_catalog_normalized
from journeylens.plans import catalog
from journeylens.plans.refresh import ProfileStore
from journeylens.plans.stages import SegmentationRun
from journeylens.sources.tables import SiteTables, distinct_sessions, read_table
from tests.compare import assert_frames_match


def _files(path):
    return set(glob.glob(os.path.join(path, "bucket=*", "*.parquet")))


def test_stream_reads_a_table_of_part_files_and_sees_new_input(spark, sf0001, tmp_path):
    sessions = read_table(spark, sf0001, "sessions")
    path = str(tmp_path / "sessions.parquet")
    for part in (sessions.limit(100), sessions):
        part.repartition(3).write.mode("overwrite").parquet(path)
        want = distinct_sessions(spark.read.parquet(path)).count()
        assert catalog.sessions_stream_ingest(spark, str(tmp_path)).count() == want
    assert catalog.sessions_stream_ingest(spark, sf0001).count() == distinct_sessions(sessions).count()


def test_profile_survives_a_stop_after_the_sessions_were_stored(spark, sf0001, tmp_path):
    tables = SiteTables.read(spark, sf0001)
    store = ProfileStore(spark, str(tmp_path), tables.users, tables.flights, tables.hotels)
    half = F.crc32("session_id") % 2 == 0
    store.apply(tables.sessions.where(half))
    rest = tables.sessions.where(~half)
    store.add_sessions(distinct_sessions(rest))  # stopped here
    want = SegmentationRun(spark, sf0001).user_profile.toPandas()
    assert_frames_match(store.apply(rest), want, ["user_id"])
    shutil.rmtree(os.path.join(store.metrics_path, "bucket=3"))  # stopped while the metrics were replaced
    one = rest.where(F.col("user_id") == rest.where(F.pmod(F.xxhash64("user_id"), F.lit(16)) != 3).first().user_id)
    before = _files(store.metrics_path)
    assert_frames_match(store.apply(one), want, ["user_id"])
    after = _files(store.metrics_path)
    assert len({os.path.dirname(f) for f in before ^ after}) == 2  # the lost bucket and that of the one user
    some = store.stored_sessions([3])
    assert 0 < some.count() < store.stored_sessions().count()
    assert "PartitionFilters: [isnotnull(bucket" in some._jdf.queryExecution().toString()


def test_a_batch_needs_only_the_trips_of_its_own_sessions(spark, sf0001, tmp_path):
    tables = SiteTables.read(spark, sf0001)
    half = F.crc32("session_id") % 2 == 0
    ProfileStore(spark, str(tmp_path), tables.users, tables.flights, tables.hotels).apply(tables.sessions.where(half))
    rest = tables.sessions.where(~half)
    flights, hotels = (t.join(rest.select("trip_id"), "trip_id", "left_semi") for t in (tables.flights, tables.hotels))
    found = ProfileStore(spark, str(tmp_path), tables.users, flights, hotels).apply(rest)
    assert_frames_match(found, SegmentationRun(spark, sf0001).user_profile.toPandas(), ["user_id"])


def test_perk_names_lose_all_outer_white_space(spark, sf0001):
    perks = read_table(spark, sf0001, "perks").withColumn("perk_name", F.concat(F.lit(" \t\n"), F.trim("perk_name"), F.lit("\n ")))
    names = [r.name for r in perk_catalog_normalized(perks).collect()]
    assert names and all(n == n.strip() for n in names)
