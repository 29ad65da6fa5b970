"""Per-user booking, spend and discount metrics and the 30-column user profile.

All metrics come from one aggregate over the sessions of every user, each
joined to its trip.  Computing it for all users (and filtering to the cohort
afterwards) avoids joining the large, skewed session table to the cohort; the
same table also serves scoring of users outside the cohort.  Money is summed
as exact decimals and converted to double only after summing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeylens.functions.columns import as_double, mean_from, minmax_scaled, ratio_or_zero, zero_if_null
from journeylens.operators.trips import session_trip_rows
from journeylens.params import SegmentationParams
from journeylens.functions.columns import ntz_literal
from journeylens.sources.tables import SiteTables, distinct_sessions

PROFILE_COLUMNS = (
    "user_id",
    "birthdate",
    "gender",
    "married",
    "has_children",
    "home_country",
    "home_city",
    "latest_session",
    "total_trips",
    "total_cancellations",
    "total_sessions",
    "total_cancellation_rate",
    "average_checked_bags",
    "prefers_flights",
    "prefers_hotels",
    "prefers_both",
    "conversion_rate",
    "average_clicks",
    "total_clicks",
    "click_efficiency",
    "average_hotel_discount",
    "average_flight_discount",
    "flight_discount_proportion",
    "hotel_discount_proportion",
    "both_discount_proportion",
    "discount_responsiveness",
    "total_hotel_usd_spent",
    "total_flight_usd_spent",
    "total_usd_spent",
    "hotel_hunter_index",
)


SESSION_COLUMNS = (
    "session_id",
    "user_id",
    "session_start",
    "session_end",
    "flight_discount",
    "hotel_discount",
    "flight_discount_amount",
    "hotel_discount_amount",
)


def _session_figures(since: dt.datetime) -> list[Column]:
    """Sums and counts that need the columns of ``SESSION_COLUMNS`` only, no trip."""
    c = F.col
    fd, hd = c("flight_discount_amount"), c("hotel_discount_amount")
    return [
        F.count_if(c("session_start") >= ntz_literal(since)).alias("sessions_since"),
        F.count(F.lit(1)).alias("total_sessions"),
        F.max(F.to_date("session_end")).alias("latest_session"),
        F.sum(fd).alias("fd_sum"),
        F.count(fd).alias("fd_n"),
        F.sum(hd).alias("hd_sum"),
        F.count(hd).alias("hd_n"),
        F.count_if(c("flight_discount") & (fd > 0) & ~c("hotel_discount")).alias("flight_only_discounts"),
        F.count_if(c("hotel_discount") & (hd > 0) & ~c("flight_discount")).alias("hotel_only_discounts"),
        F.count_if(c("flight_discount") & (fd > 0) & c("hotel_discount") & (hd > 0)).alias("both_discounts"),
    ]


def _with_discount_metrics(activity: DataFrame) -> DataFrame:
    c = F.col
    n = c("total_sessions")
    return activity.withColumns(
        {
            "average_flight_discount": zero_if_null(mean_from(c("fd_sum"), c("fd_n"))),
            "average_hotel_discount": zero_if_null(mean_from(c("hd_sum"), c("hd_n"))),
            "flight_discount_proportion": ratio_or_zero(c("flight_only_discounts"), n),
            "hotel_discount_proportion": ratio_or_zero(c("hotel_only_discounts"), n),
            "both_discount_proportion": ratio_or_zero(c("both_discounts"), n),
        }
    )


def session_metrics(tables: SiteTables, since: dt.datetime) -> DataFrame:
    """Latest session and discount metrics of every user_id: sessions alone, no trip is looked up."""
    sessions = distinct_sessions(tables.sessions.select(*SESSION_COLUMNS))
    return _with_discount_metrics(sessions.groupBy("user_id").agg(*_session_figures(since)))


def user_activity(rows: DataFrame, since: dt.datetime, by: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """One row per user_id (or other columns ``by``) of ``rows`` (distinct sessions joined to trips): raw sums and counts.

    ``sessions_since`` counts sessions starting at or after ``since`` and
    decides cohort membership; every other figure uses all sessions.
    """
    c = F.col
    room_cost = c("hotel_per_room_usd") * c("rooms")
    has_trip = c("trip_id").isNotNull()
    fd, hd = c("flight_discount_amount"), c("hotel_discount_amount")
    return rows.groupBy(*by).agg(
        *_session_figures(since),
        F.count_if(has_trip & c("flight_booked") & ~c("hotel_booked")).alias("total_only_flights"),
        F.count_if(has_trip & ~c("flight_booked") & c("hotel_booked")).alias("total_only_hotels"),
        F.count_if(has_trip & c("flight_booked") & c("hotel_booked")).alias("total_together"),
        F.count("trip_id").alias("total_trips"),
        F.sum("page_clicks").cast("bigint").alias("total_clicks"),
        F.count("page_clicks").alias("clicks_n"),
        F.count_distinct(F.when(c("cancellation"), c("trip_id"))).alias("total_cancellations"),
        F.sum("checked_bags").alias("bags_sum"),
        F.count("checked_bags").alias("bags_n"),
        F.sum(room_cost).alias("hotel_spend"),
        F.sum("base_fare_usd").alias("flight_spend"),
        F.sum(room_cost + c("base_fare_usd")).alias("package_spend"),
        F.sum(hd * room_cost).alias("ads_sum"),
        F.count(hd * room_cost).alias("ads_n"),
        F.sum(F.coalesce(fd, F.lit(0)) * F.coalesce(c("base_fare_usd"), F.lit(0))).alias("fd_fare_sum"),
    )


def with_user_metrics(activity: DataFrame) -> DataFrame:
    """Derive the per-user metrics from ``user_activity`` sums and counts."""
    c = F.col
    n = c("total_sessions")
    trips = c("total_trips")
    df = _with_discount_metrics(activity).withColumns(
        {
            "ADS_hotel": mean_from(c("ads_sum"), c("ads_n")),
            "total_hotel_usd_spent": zero_if_null(as_double("hotel_spend")),
            "total_flight_usd_spent": zero_if_null(as_double("flight_spend")),
            "package_usd_spent": zero_if_null(as_double("package_spend")),
            "average_clicks": mean_from(c("total_clicks"), c("clicks_n")),
            "average_checked_bags": zero_if_null(mean_from(c("bags_sum"), c("bags_n"))),
        }
    )
    return df.withColumns(
        {
            "total_cancellation_rate": ratio_or_zero(c("total_cancellations"), trips),
            "engagement_index": ratio_or_zero(c("average_clicks") * trips, c("total_clicks")),
            "conversion_rate": ratio_or_zero(trips, n),
            "prefers_flights": ratio_or_zero(c("total_only_flights"), trips),
            "prefers_hotels": ratio_or_zero(c("total_only_hotels"), trips),
            "prefers_both": ratio_or_zero(c("total_together"), trips),
            "discount_responsiveness": ratio_or_zero(
                c("flight_discount_proportion") * c("total_only_flights")
                + c("hotel_discount_proportion") * c("total_only_hotels")
                + c("both_discount_proportion") * c("total_together"),
                trips,
            ),
            "click_efficiency": ratio_or_zero(c("total_clicks"), trips),
            "total_usd_spent": c("total_hotel_usd_spent") + c("total_flight_usd_spent"),
        }
    )


def all_user_metrics(tables: SiteTables, since: dt.datetime) -> DataFrame:
    """Metrics of every user_id that has sessions, with ``sessions_since`` kept for cohort tests."""
    rows = session_trip_rows(distinct_sessions(tables.sessions), tables.flights, tables.hotels)
    return with_user_metrics(user_activity(rows, since))


def cohort_from_metrics(metrics: DataFrame, users: DataFrame, more_than: int) -> DataFrame:
    """Rows of ``all_user_metrics`` for the active cohort (more than ``more_than``
    sessions since the cutoff and a users row), with the user attributes."""
    attributes = users.select(
        "user_id",
        "birthdate",
        F.coalesce("gender", F.lit("")).alias("gender"),
        "married",
        "has_children",
        F.coalesce("home_country", F.lit("")).alias("home_country"),
        F.coalesce("home_city", F.lit("")).alias("home_city"),
        "home_airport_lat",
        "home_airport_lon",
    )
    return metrics.filter(F.col("sessions_since") > more_than).join(attributes, "user_id", "inner")


def hotel_ads_bounds(metrics: DataFrame) -> DataFrame:
    """One row: min and max of ADS_hotel over ``metrics`` (NULLs ignored)."""
    return metrics.agg(F.min("ADS_hotel").alias("ads_lo"), F.max("ADS_hotel").alias("ads_hi"))


def with_hotel_hunter_index(metrics: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Add scaled_hotel_ads (ADS_hotel min-max scaled) and hotel_hunter_index.

    ``bounds`` (see ``hotel_ads_bounds``) defaults to those of ``metrics``
    itself; passing the cohort's bounds scales other users the same way.  The
    bounds are one row, broadcast to every partition.
    """
    bounds = hotel_ads_bounds(metrics) if bounds is None else bounds
    c = F.col
    scaled = metrics.crossJoin(F.broadcast(bounds)).withColumn(
        "scaled_hotel_ads", zero_if_null(minmax_scaled(c("ADS_hotel"), c("ads_lo"), c("ads_hi")))
    )
    return scaled.withColumn(
        "hotel_hunter_index",
        zero_if_null(c("scaled_hotel_ads"))
        * zero_if_null(c("hotel_discount_proportion"))
        * zero_if_null(c("average_hotel_discount")),
    ).drop("ads_lo", "ads_hi")


def user_spend_summary(stage: DataFrame) -> DataFrame:
    return stage.select(
        "user_id", "ADS_hotel", "total_hotel_usd_spent", "total_flight_usd_spent", "package_usd_spent"
    )


def user_scaled_hotel_ads(stage: DataFrame) -> DataFrame:
    return stage.select("user_id", "ADS_hotel", "scaled_hotel_ads")


def user_discount_metrics(stage: DataFrame) -> DataFrame:
    return stage.select(
        "user_id",
        "average_flight_discount",
        "average_hotel_discount",
        "flight_discount_proportion",
        "hotel_discount_proportion",
        "both_discount_proportion",
    )


def user_booking_metrics(stage: DataFrame) -> DataFrame:
    return stage.select(
        "user_id",
        "total_only_flights",
        "total_only_hotels",
        "total_together",
        "total_trips",
        "total_sessions",
        "average_clicks",
        "total_clicks",
        "total_cancellations",
        "average_checked_bags",
    )


def user_behavior_indices(stage: DataFrame) -> DataFrame:
    return stage.select(
        "user_id",
        "total_cancellation_rate",
        "engagement_index",
        "conversion_rate",
        "prefers_flights",
        "prefers_hotels",
        "prefers_both",
        "discount_responsiveness",
        "click_efficiency",
        "average_checked_bags",
    )


def user_latest_session(stage: DataFrame) -> DataFrame:
    return stage.select("user_id", "latest_session")


def hotel_hunter_index(stage: DataFrame) -> DataFrame:
    return stage.select("user_id", "hotel_hunter_index")
