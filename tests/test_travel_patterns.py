"""Bookings over time: against reference SQL, brute force and held-out bookings."""

from __future__ import annotations

import datetime as dt
import itertools
import os

import pytest
from pyspark.sql import functions as F
from journeylens.operators import churn, nearby, patterns, returning, segments, stays
from journeylens.plans import catalog
from journeylens.sources import schemas
from journeylens.sources.tables import SiteTables
from tests.compare import assert_frames_match, duckdb_result

CASES = [
    ("user_churn_curve", churn.USER_CHURN_CURVE_SQL, ["days"]),
    ("overlapping_stays", stays.OVERLAPPING_STAYS_SQL, ["user_id", "trip_id"]),
    ("last_trip_before_session", returning.LAST_TRIP_BEFORE_SESSION_SQL, ["session_id"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql, key):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip("no odd tables next to the scale folders")
    assert_frames_match(getattr(catalog, name)(spark, base), duckdb_result(base, sql), key)


def test_churn_by_hand(spark):
    day = lambda d: dt.date(2023, 1, 1) + dt.timedelta(d)
    users = spark.createDataFrame([(1, day(0)), (2, day(0)), (3, day(0)), (4, day(0))], "user_id long, sign_up_date date")
    at = lambda d: dt.datetime(2023, 1, 1, 9) + dt.timedelta(d)
    sessions = spark.createDataFrame([(1, at(10)), (1, at(10)), (2, at(45)), (3, at(20))], "user_id long, session_start timestamp_ntz")
    # on day 100: user 4 left at 0, 1 at 10, 3 at 20; user 2 was last seen at 45
    rows = churn.user_churn_curve(users, sessions, day(100)).sort("days").collect()
    assert [tuple(r) for r in rows] == [(0, 4, 1, 0.75), (10, 3, 1, pytest.approx(0.5)), (20, 2, 1, pytest.approx(0.25))]


def test_nearby_over_the_date_line_and_the_pole(spark):
    # made-up places: two at the date line, two around the north pole, one at the equator twice
    places = {"AAA": (0.0, 179.0), "BBB": (0.0, -179.0), "CCC": (88.0, 0.0), "DDD": (88.0, 180.0), "EEE": (0.0, 10.0), "FFF": (0.0, 10.0), "GGG": (0.0, 12.0)}
    rows = [(code, *at) for code, at in places.items()] + [("AAA", 0.0, 179.0), ("AAA", 5.0, 5.0), ("HHH", None, 1.0), ("HHH", float("nan"), 1.0)]
    flights = spark.createDataFrame(rows, "destination_airport string, destination_airport_lat double, destination_airport_lon double")
    got = {(r.destination_airport, r.nearby_airport): (round(r.distance_km), r["rank"]) for r in nearby.nearby_destinations(flights).collect()}
    pairs = {("AAA", "BBB"): (223, 1), ("CCC", "DDD"): (447, 1), ("EEE", "FFF"): (0, 1), ("EEE", "GGG"): (223, 2), ("FFF", "GGG"): (223, 2)}
    assert got == pairs | {(b, a): (d, 1) for (a, b), (d, _) in pairs.items()}


def test_rules_equal_brute_force(spark, sf0001):
    tables = SiteTables.read(spark, sf0001)
    found = {(r.antecedent, r.consequent): (r.trips, r.confidence, r.lift) for r in patterns.booking_rules(tables.sessions, tables.flights, tables.hotels, 0.05, 0.3).collect()}
    trips = duckdb_result(sf0001, """
        SELECT s.trip_id, any_value(f.trip_id) IS NOT NULL AS "flight", any_value(h.trip_id) IS NOT NULL AS "hotel",
          bool_or(f.return_flight_booked) AS "return flight", max(f.checked_bags) > 0 AS "checked bags", max(f.seats) > 1 AS "several seats",
          max(h.rooms) > 1 AS "several rooms", bool_or(s.flight_discount) AS "flight discount", bool_or(s.hotel_discount) AS "hotel discount",
          bool_or(s.cancellation) AS "cancelled", any_value(f.trip_airline) AS airline, any_value(f.destination_airport) AS destination
        FROM sessions s LEFT JOIN flights f ON f.trip_id = s.trip_id LEFT JOIN hotels h ON h.trip_id = s.trip_id WHERE s.trip_id IS NOT NULL GROUP BY s.trip_id""")
    baskets = []
    for row in trips.drop(columns="trip_id").to_dict("records"):
        named = {f"{k}={row[k]}" for k in ("airline", "destination") if isinstance(row[k], str)}
        baskets.append(named | {k for k, v in row.items() if v is True})
    count = lambda items: sum(items <= b for b in baskets)
    alone = {i: count({i}) for i in set().union(*baskets)}
    often = sorted(i for i, n in alone.items() if n >= 0.05 * len(baskets))
    want = {}
    for size in range(2, len(often) + 1):
        some = {c: n for c in itertools.combinations(often, size) if (n := count(set(c))) >= 0.05 * len(baskets)}
        if not some:
            break
        for items, n in some.items():
            for last in items:
                rest = [i for i in items if i != last]
                if (confidence := n / count(set(rest))) >= 0.3:
                    want[", ".join(rest), last] = (n, pytest.approx(confidence), pytest.approx(confidence * len(baskets) / alone[last]))
    assert want and found == want


def test_sequences_by_hand(spark):
    day = lambda d: dt.datetime(2023, 1, 1) + dt.timedelta(d)
    # user, trip, day, airport; made up so that two of three travellers go A > B > A
    visits = [(1, "a", 1, "A"), (1, "b", 2, "B"), (1, "c", 3, "A"), (2, "d", 1, "A"), (2, "e", 5, "B"), (2, "f", 5, "C"), (2, "g", 9, "A"), (3, "h", 1, "B"), (3, "i", 2, "A"), (9, "j", 1, "A")]
    users = spark.createDataFrame([(i,) for i in (1, 2, 3, 4)], "user_id long")
    sessions = spark.createDataFrame([(u, t, t == "i") for u, t, _, _ in visits] + [(1, "a", False), (4, None, False)], "user_id long, trip_id string, cancellation boolean")
    flights = spark.createDataFrame([(t, day(d), a) for _, t, d, a in visits], "trip_id string, departure_time timestamp_ntz, destination_airport string")
    found = {r.sequence: (r.length, r.users, r.share) for r in patterns.destination_sequences(users, sessions, flights, 0.5).collect()}
    both = pytest.approx(2 / 3)
    assert found == {"A > B": (2, 2, both), "B > A": (2, 2, both), "A > A": (2, 2, both), "A > B > A": (3, 2, both)}


def test_price_quantiles_are_within_one_percent(spark, sf001):
    tables = SiteTables.read(spark, sf001)
    clusters = tables.users.select("user_id", F.when(F.col("user_id") % 5 < 4, F.col("user_id") % 2).cast("int").alias("cluster"))
    found = segments.segment_spend_quantiles(segments.segment_price_summaries(tables, clusters)).collect()
    prices = duckdb_result(sf001, """
        SELECT s.user_id % 2 AS cluster, date_trunc('month', session_start)::DATE AS month, coalesce(hotel_per_room_usd * rooms, 0) + coalesce(base_fare_usd, 0) AS price
        FROM (SELECT DISTINCT * FROM sessions) s JOIN users u ON u.user_id = s.user_id LEFT JOIN hotels h ON h.trip_id = s.trip_id LEFT JOIN flights f ON f.trip_id = s.trip_id
        WHERE s.user_id % 5 < 4 AND coalesce(hotel_per_room_usd * rooms, base_fare_usd) IS NOT NULL""")
    prices["price"] = prices["price"].astype(float)
    groups = {(c, m.date()): g["price"] for (c, m), g in prices.groupby(["cluster", "month"])} | {(c, None): g["price"] for c, g in prices.groupby("cluster")}
    assert {(r.cluster, r.month): r.trips for r in found} == {k: len(g) for k, g in groups.items()}
    for r in found:
        own = groups[r.cluster, r.month]
        for q, value in ((0.5, r.median_usd), (0.9, r.p90_usd), (0.99, r.p99_usd)):
            assert (own < value).sum() <= (q + 0.01) * len(own) + 1 and (own <= value).sum() >= (q - 0.01) * len(own) - 1


def test_stays_without_rows(spark):
    sessions, hotels = spark.createDataFrame([], schemas.SESSIONS), spark.createDataFrame([], schemas.HOTELS)
    assert stays.overlapping_stays(sessions, hotels).count() == returning.last_trip_before_session(sessions).count() == 0
