"""Booked trips checked against the flight and hotel records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def booking_issues(sessions: DataFrame, flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """One row per trip_id and issue, with the number of the trip's distinct sessions.

    The three tables are stacked and grouped by trip once, instead of being
    joined to each other.  A NULL time breaks no rule.
    """
    booked = sessions.select("trip_id", "session_id", "flight_booked", "hotel_booked")
    flown = flights.select("trip_id", F.lit(True).alias("has_flight"), (F.col("return_time") < F.col("departure_time")).alias("flight_dates"))
    stayed = hotels.select("trip_id", F.lit(True).alias("has_hotel"), (F.col("check_out_time") <= F.col("check_in_time")).alias("stay_dates"))
    stacked = booked.unionByName(flown, allowMissingColumns=True).unionByName(stayed, allowMissingColumns=True)
    flags = ("flight_booked", "hotel_booked", "has_flight", "has_hotel", "flight_dates", "stay_dates")
    trips = (
        stacked.where("trip_id is not null")
        .groupBy("trip_id")
        .agg(F.count_distinct("session_id").alias("sessions"), *[F.coalesce(F.bool_or(f), F.lit(False)).alias(f) for f in flags])
    )
    c = F.col
    issues = {
        "flight_missing": c("flight_booked") & ~c("has_flight"),
        "flight_unbooked": c("has_flight") & ~c("flight_booked"),
        "hotel_missing": c("hotel_booked") & ~c("has_hotel"),
        "hotel_unbooked": c("has_hotel") & ~c("hotel_booked"),
        "flight_dates": c("flight_dates"),
        "stay_dates": c("stay_dates"),
    }
    found = F.array_compact(F.array(*[F.when(applies, F.lit(name)) for name, applies in issues.items()]))
    return trips.select("trip_id", F.explode(found).alias("issue"), "sessions")


# Reference SQL (DuckDB dialect) for the tests.
BOOKING_ISSUES_SQL = """
WITH s AS (
  SELECT trip_id, count(DISTINCT session_id) AS sessions, bool_or(flight_booked) AS f, bool_or(hotel_booked) AS h
  FROM sessions WHERE trip_id IS NOT NULL GROUP BY trip_id
),
issues AS (
  SELECT trip_id, 'flight_missing' AS issue FROM s WHERE f AND trip_id NOT IN (SELECT trip_id FROM flights)
  UNION ALL SELECT trip_id, 'hotel_missing' FROM s WHERE h AND trip_id NOT IN (SELECT trip_id FROM hotels)
  UNION ALL SELECT trip_id, 'flight_unbooked' FROM flights WHERE trip_id NOT IN (SELECT trip_id FROM s WHERE f)
  UNION ALL SELECT trip_id, 'hotel_unbooked' FROM hotels WHERE trip_id NOT IN (SELECT trip_id FROM s WHERE h)
  UNION ALL SELECT trip_id, 'flight_dates' FROM flights WHERE return_time < departure_time
  UNION ALL SELECT trip_id, 'stay_dates' FROM hotels WHERE check_out_time <= check_in_time
)
SELECT i.trip_id, i.issue, coalesce(s.sessions, 0) AS sessions FROM issues i LEFT JOIN s ON s.trip_id = i.trip_id
"""
