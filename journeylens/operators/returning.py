"""What a customer last booked before each session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeylens.functions.ordering import with_latest_before
from journeylens.sources.tables import distinct_sessions


def last_trip_before_session(sessions: DataFrame) -> DataFrame:
    """Each session with the trip that its user booked last before it began, and the whole days since.

    Of bookings that began at the same moment, the one with the smallest trip_id
    counts.  Sessions without an earlier booking have NULL for all three.
    """
    columns = ["session_id", "user_id", "session_start"]
    booked = F.when(F.col("trip_id").isNotNull() & ~F.col("cancellation"), F.col("trip_id"))
    each = distinct_sessions(sessions.select(*columns, booked.alias("trip_id")))
    # one booking for each moment, so that the latest one is also the greatest struct
    bookings = each.where("trip_id is not null").groupBy("user_id", "session_start").agg(F.min("trip_id").alias("trip_id"))
    booking = F.struct(F.col("session_start").alias("booked_at"), "trip_id").alias("booking")
    asked = each.select(*columns, F.lit(None).cast(bookings.select(booking).schema["booking"].dataType).alias("booking"))
    rows = asked.unionByName(bookings.select("user_id", "session_start", booking), allowMissingColumns=True)
    found = with_latest_before(rows, "user_id", "session_start", "booking", "last").where("session_id is not null")
    since = F.timestamp_diff("SECOND", F.col("last.booked_at"), F.col("session_start"))
    return found.select(
        *columns,
        F.col("last.trip_id").alias("last_trip_id"),
        F.col("last.booked_at").alias("last_booked_at"),
        F.floor(since / 86400).cast("long").alias("days_since_booking"),
    )


# Reference SQL (DuckDB dialect) for the tests.
LAST_TRIP_BEFORE_SESSION_SQL = """
WITH each AS (SELECT DISTINCT session_id, user_id, session_start, trip_id, cancellation FROM sessions),
bookings AS (SELECT user_id, session_start, min(trip_id) AS trip_id FROM each WHERE trip_id IS NOT NULL AND NOT cancellation GROUP BY ALL)
SELECT e.session_id, e.user_id, e.session_start, b.trip_id AS last_trip_id, b.session_start AS last_booked_at,
  floor(epoch(e.session_start - b.session_start) / 86400)::BIGINT AS days_since_booking
FROM each e LEFT JOIN bookings b ON b.user_id = e.user_id
  AND b.session_start = (SELECT max(session_start) FROM bookings c WHERE c.user_id = e.user_id AND c.session_start < e.session_start)
"""
