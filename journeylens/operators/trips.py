"""Sessions joined to the flight and hotel of their trip.

Browsing sessions (NULL trip_id) are the majority of rows.  A shuffle join
would hash every NULL key to one reducer, so those rows skip the join and are
appended with NULL trip columns; only booking and cancellation sessions are
shuffled by trip_id, once for both lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Trip columns the profile and distance stages read.
FLIGHT_COLUMNS = (
    "destination",
    "return_flight_booked",
    "departure_time",
    "return_time",
    "checked_bags",
    "destination_airport_lat",
    "destination_airport_lon",
    "base_fare_usd",
)
HOTEL_COLUMNS = ("hotel_name", "rooms", "check_in_time", "check_out_time", "hotel_per_room_usd")


def session_trip_rows(
    sessions: DataFrame,
    flights: DataFrame,
    hotels: DataFrame,
    flight_columns: tuple[str, ...] = FLIGHT_COLUMNS,
    hotel_columns: tuple[str, ...] = HOTEL_COLUMNS,
) -> DataFrame:
    """Every input session row with its trip's flight and hotel columns (NULL when absent).

    flights and hotels hold at most one row per trip_id, so the row count is
    that of ``sessions``.  Cancellation sessions repeat their trip's columns.
    """
    fl = flights.select("trip_id", *flight_columns)
    ho = hotels.select("trip_id", *hotel_columns)
    booked = (
        sessions.filter(F.col("trip_id").isNotNull())
        .join(fl, "trip_id", "left")
        .join(ho, "trip_id", "left")
    )
    trip_fields = {f.name: f.dataType for f in fl.schema.fields + ho.schema.fields if f.name != "trip_id"}
    browsing = sessions.filter(F.col("trip_id").isNull()).withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in trip_fields.items()}
    )
    return booked.unionByName(browsing)
