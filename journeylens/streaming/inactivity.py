"""Customers who fall silent, told from the session feed as it comes.

Time is cut into stretches as long as the silence asked for.  No silence fits between
two sessions of one stretch, so its first and last session are all that has to be
kept of it.  Joined where less than a silence lies between them, a user's stretches
are its spans of activity, and what lies between two spans is a silence.  A late
session widens a stretch or makes one of its own, so it shortens, splits or withdraws
a silence without any session being kept.  Stretches come out the same in any order
and however often a session is delivered.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from journeylens.functions.columns import ntz_literal
from journeylens.streaming.sessions import _log_changes, _run, current_values, read_changes, session_feed, use_rocksdb_state

EPOCH = dt.datetime(1970, 1, 1)
SILENCE = dt.timedelta(days=60)
_STRETCH = ("user_id", "stretch")


def joined_spans(begins: np.ndarray, ends: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Spans as one where less than ``gap`` lies between them."""
    order = np.argsort(begins, kind="stable")
    begins, ends = begins[order], np.maximum.accumulate(ends[order])
    apart = begins[1:] - ends[:-1] >= gap
    return begins[np.append(True, apart)], ends[np.append(apart, True)]


def follow_activity(feed: DataFrame, table: str, checkpoint: str, silence: dt.timedelta = SILENCE) -> StreamingQuery:
    """Keeps the first and last session of each user's stretches, and logs the stretches that a batch touched at ``table``."""
    use_rocksdb_state(feed.sparkSession)
    gap = F.lit(silence // dt.timedelta(microseconds=1))
    moment = F.timestamp_diff("MICROSECOND", ntz_literal(EPOCH), F.col("session_start")).alias("moment")
    stretch = (F.col("moment") - F.pmod("moment", gap)).alias("stretch")
    stretches = feed.select("user_id", moment).groupBy("user_id", stretch).agg(F.min("moment").alias("begin"), F.max("moment").alias("end"))
    return (
        stretches.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_log_changes(table, by=_STRETCH))
        .trigger(availableNow=True)
        .start()
    )


def silences(activity: DataFrame, silence: dt.timedelta = SILENCE) -> DataFrame:
    """``user_id``, ``silent_since`` and ``returned_at`` from a log of activity.

    Someone who has not come back is silent once the feed's latest session began
    that long after its last one.
    """
    gap = silence // dt.timedelta(microseconds=1)

    @F.pandas_udf("begins array<long>, ends array<long>")
    def spans(begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([joined_spans(b, e, gap) for b, e in zip(begins, ends)], columns=["begins", "ends"])

    stretches = current_values(activity, _STRETCH).groupBy("user_id").agg(F.collect_list(F.struct("begin", "end")).alias("all"))
    latest = stretches.select("user_id", spans("all.begin", "all.end").alias("now")).select("user_id", "now.*")
    clock = activity.agg(F.max("end").alias("clock"))  # one row
    # each end with the begin of the span after it, which the last one lacks
    pairs = F.arrays_zip(F.col("ends").alias("end"), F.slice("begins", 2, F.size("begins")).alias("next"))
    each = latest.select("user_id", F.explode(pairs).alias("gap")).crossJoin(F.broadcast(clock))

    def moment(micros: str) -> Column:
        seconds = F.col(micros).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
        return ntz_literal(EPOCH) + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))

    told = each.where(F.col("gap.next").isNotNull() | (F.col("clock") - F.col("gap.end") >= gap))
    return told.select("user_id", moment("gap.end").alias("silent_since"), moment("gap.next").alias("returned_at"))


def user_inactivity_stream(spark: SparkSession, feed_folder: str, table: str, checkpoint: str) -> DataFrame:
    """Run the stream over what has arrived and return all silences known by then."""
    _run(follow_activity(session_feed(spark, feed_folder), table, checkpoint))
    return silences(read_changes(spark, table))


# Reference SQL (DuckDB dialect, default parameters) for the tests.
USER_INACTIVITY_SQL = """
WITH moments AS (SELECT DISTINCT user_id, session_start FROM sessions),
each AS (SELECT user_id, session_start AS silent_since, lead(session_start) OVER (PARTITION BY user_id ORDER BY session_start) AS returned_at FROM moments)
SELECT * FROM each
WHERE coalesce(returned_at, (SELECT max(session_start) FROM sessions)) >= silent_since + INTERVAL 60 DAY
"""
