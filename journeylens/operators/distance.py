"""Geodesic distances flown and discount value per kilometre.

Distances depend only on the pair (home airport, destination airport), so each
distinct route is solved once and joined back.  Routes are bounded by the
number of airport pairs, not by the number of sessions; adaptive execution
broadcasts the route table when its measured size allows and falls back to a
skew-aware shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeylens.functions.columns import all_not_null, as_double, minmax_scaled, zero_if_null
from journeylens.functions.geodesic import with_geodesic_km
from journeylens.operators.trips import session_trip_rows
from journeylens.session import materialize
from journeylens.sources.tables import SiteTables, distinct_sessions

ROUTE_KEY = ("home_airport_lat", "home_airport_lon", "destination_airport_lat", "destination_airport_lon")


def _route_complete() -> F.Column:
    return all_not_null(*ROUTE_KEY)


def solve_routes(pairs: DataFrame) -> DataFrame:
    """Distinct complete routes of ``pairs`` (which carries the four ROUTE_KEY columns) with distance_km."""
    routes = pairs.select(*ROUTE_KEY).filter(_route_complete()).distinct()
    return with_geodesic_km(routes, *ROUTE_KEY, name="distance_km")


def route_geodesic_distance(tables: SiteTables) -> DataFrame:
    """Every distinct (home, destination) coordinate pair flown by a user with a users row.

    flights = distinct trip_ids flying that route.  Session copies and
    cancellation sessions do not add trips.
    """
    trips = (
        tables.sessions.filter(F.col("trip_id").isNotNull())
        .select("user_id", "trip_id")
        .distinct()
    )
    legs = (
        trips.join(tables.flights.select("trip_id", "destination_airport_lat", "destination_airport_lon"), "trip_id")
        .join(tables.users.select("user_id", "home_airport_lat", "home_airport_lon"), "user_id")
        .filter(_route_complete())
    )
    counted = legs.groupBy(*ROUTE_KEY).agg(F.count_distinct("trip_id").alias("flights"))
    return with_geodesic_km(counted, *ROUTE_KEY, name="distance_km").select(*ROUTE_KEY, "distance_km", "flights")


def trip_geodesic_distance(tables: SiteTables, users: DataFrame) -> DataFrame:
    """Every distinct session of ``users`` with the km from home to its flight's destination.

    ``distance`` is NULL without all four coordinates.  Only sessions with a
    complete route meet the route table; browsing ones, which would all share
    one key, go around it.  The narrow session rows are checkpointed, as both
    the routes and the result come from them.
    """
    sessions = distinct_sessions(tables.sessions.select("session_id", "user_id", "trip_id"))
    homed = users.select("user_id", "home_airport_lat", "home_airport_lon")
    placed = materialize(session_trip_rows(sessions, tables.flights, tables.hotels, ROUTE_KEY[2:], ()).join(homed, "user_id"))
    complete = F.coalesce(_route_complete(), F.lit(False))
    flown = placed.where(complete).join(solve_routes(placed), list(ROUTE_KEY), "left")
    rest = placed.where(~complete).withColumn("distance_km", F.lit(None).cast("double"))
    return flown.unionByName(rest).select(
        "session_id", "user_id", F.coalesce("trip_id", F.lit("")).alias("trip_id"), F.col("distance_km").alias("distance")
    )


def user_distance_flown(tables: SiteTables, users: DataFrame) -> DataFrame:
    """Per user of ``users``: sum of distances over its distinct sessions that have a flight.

    Sessions are first counted per (user, destination) so the join with the
    users' home airports and with the route table sees one row per user and
    destination, not one per session.  Columns: user_id, distance_sum
    (NULL when no session has a complete route).
    """
    legs = (
        distinct_sessions(tables.sessions.filter(F.col("trip_id").isNotNull()).select("session_id", "user_id", "trip_id"))
        .join(tables.flights.select("trip_id", "destination_airport_lat", "destination_airport_lon"), "trip_id")
        .groupBy("user_id", "destination_airport_lat", "destination_airport_lon")
        .agg(F.count(F.lit(1)).alias("legs"))
    )
    homed = legs.join(users.select("user_id", "home_airport_lat", "home_airport_lon"), "user_id")
    routes = solve_routes(homed)
    return (
        homed.join(routes, list(ROUTE_KEY), "left")
        .groupBy("user_id")
        .agg(F.sum(F.col("legs") * F.col("distance_km")).alias("distance_sum"))
    )


def with_ads_per_km(metrics: DataFrame, distance: DataFrame) -> DataFrame:
    """Add ads_per_km: exact sum of flight discount x fare over distance flown.

    ``metrics`` needs user_id and fd_fare_sum; ``distance`` is the output of
    ``user_distance_flown``.  0 when nothing with coordinates was flown.
    """
    c = F.col
    return metrics.join(distance, "user_id", "left").withColumn(
        "ads_per_km",
        F.when(c("distance_sum") > 0, as_double("fd_fare_sum") / c("distance_sum")).otherwise(F.lit(0.0)),
    )


def ads_per_km_bounds(df: DataFrame) -> DataFrame:
    return df.agg(F.min("ads_per_km").alias("apk_lo"), F.max("ads_per_km").alias("apk_hi"))


def with_scaled_ads_per_km(df: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """Add scaled_ads_per_km, min-max scaled by ``bounds`` (default: those of ``df``)."""
    bounds = ads_per_km_bounds(df) if bounds is None else bounds
    c = F.col
    return (
        df.crossJoin(F.broadcast(bounds))
        .withColumn("scaled_ads_per_km", zero_if_null(minmax_scaled(c("ads_per_km"), c("apk_lo"), c("apk_hi"))))
        .drop("apk_lo", "apk_hi")
    )


def with_flight_hunter_index(df: DataFrame) -> DataFrame:
    c = F.col
    return df.withColumn(
        "flight_hunter_index",
        c("scaled_ads_per_km") * c("flight_discount_proportion") * c("average_flight_discount"),
    )
