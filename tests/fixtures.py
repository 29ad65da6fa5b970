"""Small hand-built tables for worked examples (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from journeylens.sources import schemas
from journeylens.sources.tables import SiteTables


def _day(d: int) -> dt.datetime:
    return dt.datetime(2023, 1, d)


def worked_example(spark: SparkSession) -> SiteTables:
    """Four users; with since = 2023-01-04 and more_than = 1 users 1-3 are active.

    User 1 books trip A (flight and hotel), cancels it in a later session and
    books hotel B; user 2 books hotel C; user 3 only browses; user 4 has one
    session after the cutoff.
    """
    users = [
        (1, dt.date(1980, 1, 1), "F", True, False, "Home", "City", "AAA", 0.0, 0.0, dt.date(2022, 1, 1)),
        (2, dt.date(1990, 6, 1), None, None, None, None, None, "BBB", 10.0, 10.0, dt.date(2022, 1, 1)),
        (3, None, "M", False, True, "Home", "City", "CCC", 20.0, 20.0, dt.date(2022, 1, 1)),
        (4, dt.date(1970, 1, 1), "O", False, False, "Home", "City", "DDD", 30.0, 30.0, dt.date(2022, 1, 1)),
    ]
    D = Decimal
    # session_id, user_id, trip_id, start, end, f_disc, h_disc, f_amt, h_amt, f_booked, h_booked, clicks, cancel
    sessions = [
        ("s1", 1, None, _day(3), _day(3), True, False, D("0.10"), None, False, False, 10, False),
        ("s2", 1, "A", _day(4), _day(4), True, False, D("0.20"), None, True, True, 20, False),
        ("s3", 1, "A", _day(5), _day(5), True, True, None, None, True, True, 30, True),
        ("s4", 1, "B", _day(6), _day(6), False, True, None, D("0.10"), False, True, 40, False),
        ("s5", 2, "C", _day(4), _day(4), False, True, None, D("0.05"), False, True, 5, False),
        ("s6", 2, None, _day(5), _day(5), False, False, None, None, False, False, None, False),
        ("s7", 3, None, _day(4), _day(4), False, False, None, None, False, False, 0, False),
        ("s8", 3, None, _day(5), _day(5), False, False, None, None, False, False, 0, False),
        ("s9", 4, None, _day(3), _day(3), False, False, None, None, False, False, 1, False),
        ("s10", 4, None, _day(4), _day(4), False, False, None, None, False, False, 1, False),
        # a re-delivered copy of s2: must not count twice
        ("s2", 1, "A", _day(4), _day(4), True, False, D("0.20"), None, True, True, 20, False),
    ]
    flights = [
        ("A", "AAA", "Dest", "ZZZ", 1, True, _day(11), _day(18), 1, "Air", 0.0, 1.0, D("500.00")),
    ]
    hotels = [
        ("A", "Hotel A", 7, 2, _day(11), _day(18), D("100.00")),
        ("B", "Hotel B", 2, 1, _day(12), _day(14), D("150.00")),
        ("C", "Hotel C", 1, 1, _day(12), _day(13), D("100.00")),
    ]
    return SiteTables(
        users=spark.createDataFrame(users, schemas.USERS),
        sessions=spark.createDataFrame(sessions, schemas.SESSIONS),
        flights=spark.createDataFrame(flights, schemas.FLIGHTS),
        hotels=spark.createDataFrame(hotels, schemas.HOTELS),
    )
