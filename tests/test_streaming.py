"""Streams over a feed folder equal the batch results, across restarts and re-deliveries."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from journeylens.plans.refresh import ProfileStore
from journeylens.plans.stages import SegmentationRun
from journeylens.sources.tables import SiteTables, distinct_sessions, read_table
from journeylens.streaming import inactivity
from journeylens.streaming import sessions as streams
from tests.compare import assert_frames_match, duckdb_result


def _drop_file(spark, df, feed, name):
    """Write ``df`` as one Parquet file named ``name`` inside ``feed``."""
    tmp = tempfile.mkdtemp(prefix="feed-part-")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(tmp, "p"))
    part = glob.glob(os.path.join(tmp, "p", "part-*.parquet"))[0]
    shutil.move(part, os.path.join(feed, name))


@pytest.fixture(scope="module")
def feed_parts(spark, sf0001):
    sessions = read_table(spark, sf0001, "sessions")
    # three deliveries: two halves, then a re-delivery of some rows from the first half
    first = sessions.filter(F.crc32("session_id") % 2 == 0)
    second = sessions.filter(F.crc32("session_id") % 2 == 1)
    again = first.filter(F.crc32("session_id") % 3 == 0)
    return sessions, [first, second, again]


def test_ingest_resumes_without_loss_or_duplicates(spark, feed_parts):
    sessions, parts = feed_parts
    feed, out = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="store-")
    store, ckpt = os.path.join(out, "store"), os.path.join(out, "ckpt")
    _drop_file(spark, parts[0], feed, "sessions-0.parquet")
    streams.sessions_stream_ingest(spark, feed, store, ckpt)
    # stop, then more files arrive (including copies of stored sessions) and the job restarts
    _drop_file(spark, parts[1], feed, "sessions-1.parquet")
    _drop_file(spark, parts[2], feed, "sessions-2.parquet")
    result = streams.sessions_stream_ingest(spark, feed, store, ckpt)
    assert result.count() == result.select("session_id").distinct().count()
    assert_frames_match(result, distinct_sessions(sessions).toPandas(), ["session_id"])


def test_profile_stream_equals_batch_profile(spark, sf0001, feed_parts):
    _, parts = feed_parts
    tables = SiteTables.read(spark, sf0001)
    feed, out = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="profile-")
    for i, p in enumerate(parts):
        _drop_file(spark, p, feed, f"sessions-{i}.parquet")
    store = ProfileStore(spark, os.path.join(out, "store"), tables.users, tables.flights, tables.hotels)
    streamed = streams.user_profile_stream(spark, feed, store, os.path.join(out, "ckpt"))
    batch = SegmentationRun(spark, sf0001).user_profile.toPandas()
    assert_frames_match(streamed, batch, ["user_id"])


def test_a_batch_logs_only_the_users_it_touches(spark, feed_parts):
    sessions, parts = feed_parts
    feed, out = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="latest-")
    table, ckpt = os.path.join(out, "l"), os.path.join(out, "ck")
    _drop_file(spark, parts[0], feed, "sessions-0.parquet")
    streams.user_latest_session_stream(spark, feed, table, ckpt)
    user = parts[1].agg(F.min("user_id")).first()[0]
    _drop_file(spark, parts[1].filter(F.col("user_id") == user), feed, "sessions-1.parquet")
    latest = streams.user_latest_session_stream(spark, feed, table, ckpt)
    assert [r.user_id for r in spark.read.parquet(os.path.join(table, "epoch=1")).collect()] == [user]
    want = sessions.filter(F.col("user_id") == user).select("session_id").distinct().count()
    assert [r.sessions for r in latest.filter(F.col("user_id") == user).collect()] == [want]


def test_a_backlog_of_small_files_is_read_in_few_batches(spark, feed_parts, tmp_path):
    sessions, _ = feed_parts
    feed, table = str(tmp_path / "feed"), str(tmp_path / "latest")
    sessions.repartition(12).write.parquet(feed)
    latest = streams.user_latest_session_stream(spark, feed, table, str(tmp_path / "ck"))
    assert latest.count() == sessions.select("user_id").distinct().count()
    assert len(glob.glob(os.path.join(table, "epoch=*"))) == 1


def test_a_backlog_is_ingested_in_few_batches(spark, feed_parts, tmp_path):
    sessions, _ = feed_parts
    feed, store = str(tmp_path / "feed"), str(tmp_path / "store")
    sessions.repartition(12).write.parquet(feed)
    stored = streams.sessions_stream_ingest(spark, feed, store, str(tmp_path / "ck"))
    assert stored.count() == sessions.select("session_id").distinct().count()
    assert len(glob.glob(str(tmp_path / "ck" / "commits" / "[0-9]*"))) == 1


def test_snapshots_spare_readers_the_log_before_them(spark, tmp_path):
    path = str(tmp_path / "log")
    write = streams._log_changes(path, snapshot_every=3)
    batches = [[(1, 1), (2, 1)], [(2, 2)], [(3, 1)], [(1, 2)], [], [(3, 5), (4, 1)], [(4, 2)]]
    for epoch, rows in [*enumerate(batches), (6, batches[6])]:  # the last one is replayed
        write(spark.createDataFrame(rows, "user_id long, session_count long"), epoch)
    changes = streams.read_changes(spark, path, 3)
    assert {r.epoch for r in changes.collect()} == {5, 6}
    assert {tuple(r) for r in streams.current_values(changes).collect()} == {(1, 2), (2, 2), (3, 5), (4, 2)}


def test_a_micro_batch_stores_only_what_it_changed_in_the_state(spark, feed_parts):
    _, parts = feed_parts
    feed, out = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="latest-")
    _drop_file(spark, parts[0], feed, "sessions-0.parquet")
    streams.user_latest_session_stream(spark, feed, os.path.join(out, "latest"), os.path.join(out, "ck"))
    assert glob.glob(os.path.join(out, "ck", "state", "*", "*", "1.changelog"))


def test_silences_equal_batch_after_late_sessions_and_a_restart(spark, sf0001, feed_parts):
    _, parts = feed_parts
    feed, out = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="silence-")
    table, ckpt = os.path.join(out, "activity"), os.path.join(out, "ck")
    _drop_file(spark, parts[0], feed, "sessions-0.parquet")
    early = inactivity.user_inactivity_stream(spark, feed, table, ckpt).count()
    _drop_file(spark, parts[1], feed, "sessions-1.parquet")
    _drop_file(spark, parts[2], feed, "sessions-2.parquet")
    found = inactivity.user_inactivity_stream(spark, feed, table, ckpt)
    want = duckdb_result(sf0001, inactivity.USER_INACTIVITY_SQL)
    assert early != len(want)  # later sessions split and withdrew some
    assert_frames_match(found, want, ["user_id", "silent_since"])


def test_activity_keeps_two_moments_of_each_stretch(spark, tmp_path):
    feed, table = str(tmp_path / "feed"), str(tmp_path / "activity")
    # made up: a session on each of 240 days, then one 60 days after the last of them
    days = F.when(F.col("id") == 240, 299).otherwise(F.col("id")).cast("int")
    start = F.lit("2023-01-01 12:00:00").cast("timestamp_ntz") + F.make_dt_interval(days=days)
    spark.range(241).select(F.lit(7).cast("long").alias("user_id"), start.alias("session_start")).write.parquet(feed)
    found = inactivity.user_inactivity_stream(spark, feed, table, str(tmp_path / "ck"))
    assert [tuple(map(str, r)) for r in found.collect()] == [("7", "2023-08-28 12:00:00", "2023-10-27 12:00:00")]
    kept = spark.read.parquet(table)
    assert kept.count() <= 6 and not [c for c, kind in kept.dtypes if kind.startswith("array")]


def test_spans_join_below_the_gap_only():
    begins, ends = inactivity.joined_spans(np.array([50, 0, 19, 9]), np.array([60, 5, 19, 9]), 11)
    assert begins.tolist() == [0, 50] and ends.tolist() == [19, 60]
    begins, ends = inactivity.joined_spans(np.array([0, 11]), np.array([0, 11]), 11)
    assert begins.tolist() == [0, 11]
