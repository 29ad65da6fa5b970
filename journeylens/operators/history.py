"""Every past version of the user profiles, with the days on which each held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journeylens.operators.profile import PROFILE_COLUMNS, cohort_from_metrics, user_activity, with_user_metrics
from journeylens.operators.trips import session_trip_rows
from journeylens.params import DEFAULTS, SegmentationParams
from journeylens.sources.tables import SiteTables, distinct_sessions

# The hotel index is scaled over all users, so it changes without any session of the user.
VERSION_COLUMNS = ("user_id", "valid_from", "valid_to", *(c for c in PROFILE_COLUMNS if c not in ("user_id", "hotel_hunter_index")))


def profile_history(tables: SiteTables, params: SegmentationParams = DEFAULTS) -> DataFrame:
    """One row per user and day on which its profile changed: ``valid_from``, ``valid_to`` (NULL for the current one) and the profile.

    A profile follows from sums and counts, so those are taken once for each user
    and day and added up day by day.  A very active account has a row for each day
    at most, however many its sessions.  Users, flights and hotels are as they are
    today.
    """
    sessions = distinct_sessions(tables.sessions)
    rows = session_trip_rows(sessions, tables.flights, tables.hotels).withColumn("valid_from", F.to_date("session_start"))
    daily = user_activity(rows, params.since, ("user_id", "valid_from")).drop("total_cancellations")
    # a trip counts as cancelled from the first session on that cancels it
    cancelled = sessions.where("cancellation and trip_id is not null").groupBy("user_id", "trip_id").agg(F.min(F.to_date("session_start")).alias("valid_from"))
    cancelled = cancelled.groupBy("user_id", "valid_from").agg(F.count(F.lit(1)).alias("total_cancellations"))
    daily = daily.join(cancelled, ["user_id", "valid_from"], "left").withColumn("total_cancellations", F.coalesce("total_cancellations", F.lit(0)))

    own = Window.partitionBy("user_id").orderBy("valid_from")
    until = own.rowsBetween(Window.unboundedPreceding, 0)
    figures = [c for c in daily.columns if c not in ("user_id", "valid_from", "latest_session")]
    running = daily.select(
        "user_id",
        "valid_from",
        F.date_sub(F.lead("valid_from").over(own), 1).alias("valid_to"),
        F.max("latest_session").over(until).alias("latest_session"),
        *[F.sum(c).over(until).alias(c) for c in figures],
    )
    return cohort_from_metrics(with_user_metrics(running), tables.users, params.more_than).select(*VERSION_COLUMNS)


def merged_history(stored: DataFrame, tables: SiteTables, arrived: DataFrame, params: SegmentationParams = DEFAULTS) -> DataFrame:
    """A stored history brought up to date after sessions ``arrived``, late ones too, which ``tables`` already hold.

    Only the users that they belong to are computed anew; all other versions stay.
    """
    touched = arrived.select("user_id").distinct()
    fresh = profile_history(tables.with_sessions(tables.sessions.join(touched, "user_id", "left_semi")), params)
    return stored.join(touched, "user_id", "left_anti").unionByName(fresh)
