"""Declared schemas of the raw site tables and of the stored stage tables.

Tables are always read under these schemas so a drifted file fails fast
instead of silently changing types downstream.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "double": T.DoubleType(),
    "timestamp_ntz": T.TimestampNTZType(),
}
_FIELD = re.compile(r"(\w+) (decimal\((\d+),(\d+)\)|\w+)")


def _struct(spec: str) -> T.StructType:
    """Schema from a ``name type, ...`` list (flat columns only), all nullable."""
    fields = []
    for name, typ, precision, scale in _FIELD.findall(spec):
        dtype = T.DecimalType(int(precision), int(scale)) if precision else _SIMPLE_TYPES[typ]
        fields.append(T.StructField(name, dtype, True))
    return T.StructType(fields)


USERS = _struct(
    "user_id bigint, birthdate date, gender string, married boolean, has_children boolean, "
    "home_country string, home_city string, home_airport string, home_airport_lat double, "
    "home_airport_lon double, sign_up_date date"
)

SESSIONS = _struct(
    "session_id string, user_id bigint, trip_id string, session_start timestamp_ntz, "
    "session_end timestamp_ntz, flight_discount boolean, hotel_discount boolean, "
    "flight_discount_amount decimal(3,2), hotel_discount_amount decimal(3,2), "
    "flight_booked boolean, hotel_booked boolean, page_clicks int, cancellation boolean"
)

FLIGHTS = _struct(
    "trip_id string, origin_airport string, destination string, destination_airport string, "
    "seats int, return_flight_booked boolean, departure_time timestamp_ntz, "
    "return_time timestamp_ntz, checked_bags int, trip_airline string, "
    "destination_airport_lat double, destination_airport_lon double, base_fare_usd decimal(12,2)"
)

HOTELS = _struct(
    "trip_id string, hotel_name string, nights int, rooms int, check_in_time timestamp_ntz, "
    "check_out_time timestamp_ntz, hotel_per_room_usd decimal(12,2)"
)

PERKS = _struct(
    "perk_id int, perk_name string, cluster int, category string, flights boolean, "
    "hotels boolean, rentals boolean, extra_promotional boolean"
)

TRIBES = _struct("cluster int, tribe_name string, headline_perk_id int")

RAW_TABLES: dict[str, T.StructType] = {
    "users": USERS,
    "sessions": SESSIONS,
    "flights": FLIGHTS,
    "hotels": HOTELS,
    "perks": PERKS,
    "tribes": TRIBES,
}

USER_PROFILE = _struct(
    "user_id bigint, birthdate date, gender string, married boolean, has_children boolean, "
    "home_country string, home_city string, latest_session date, total_trips bigint, "
    "total_cancellations bigint, total_sessions bigint, total_cancellation_rate double, "
    "average_checked_bags double, prefers_flights double, prefers_hotels double, "
    "prefers_both double, conversion_rate double, average_clicks double, total_clicks bigint, "
    "click_efficiency double, average_hotel_discount double, average_flight_discount double, "
    "flight_discount_proportion double, hotel_discount_proportion double, "
    "both_discount_proportion double, discount_responsiveness double, "
    "total_hotel_usd_spent double, total_flight_usd_spent double, total_usd_spent double, "
    "hotel_hunter_index double"
)

ENRICHED_PROFILE = T.StructType(
    USER_PROFILE.fields
    + [
        T.StructField("scaled_ads_per_km", T.DoubleType()),
        T.StructField("flight_hunter_index", T.DoubleType()),
    ]
)

SESSION_TRIP_DETAIL = _struct(
    "session_id string, user_id bigint, trip_id string, birthdate date, gender string, "
    "married boolean, has_children boolean, home_country string, home_city string, "
    "sign_up_date date, f_discount boolean, h_discount boolean, fd_amount decimal(3,2), "
    "hd_amount decimal(3,2), f_booked boolean, h_booked boolean, s_timestamp timestamp_ntz, "
    "cancelled boolean, page_clicks int, h_hotel string, h_rooms int, h_timespent bigint, "
    "hotel_per_room_usd decimal(12,2), f_destination string, f_return_booked boolean, "
    "f_timespent bigint, f_checked_bags int, home_airport_lat double, home_airport_lon double, "
    "destination_airport_lat double, destination_airport_lon double, base_fare_usd decimal(12,2)"
)

USER_PERKS = _struct(
    "user_id bigint, perk_id int, perk_code string, name string, category string, "
    "flights string, hotels string, rentals string, extra_promotional string"
)
