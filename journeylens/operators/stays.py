"""Hotel stays of one customer that collide with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeylens.functions.ordering import with_position

_ENDS = 1 << 32  # weight of a check-out beside that of a check-in, so that one running sum counts both


def overlapping_stays(sessions: DataFrame, hotels: DataFrame) -> DataFrame:
    """Stays that share a moment with another stay of the same user, and with how many.

    No two stays are ever joined.  Those that overlap a stay are the ones that
    begin before it ends, less those that end before it begins, less itself; so
    check-ins and check-outs are put in order and counted.  The count runs over
    all users at once: users before add as many check-ins as check-outs, which
    cancel.  An account with very many stays is therefore spread over tasks.

    Cancelled trips and stays that do not end after they begin are left out.
    """
    trips = sessions.where("trip_id is not null").groupBy("trip_id", "user_id").agg(F.max("cancellation").alias("cancelled"))
    cancelled = trips.where("cancelled").select("trip_id").distinct()
    stays = (
        hotels.where("check_out_time > check_in_time")
        .select("trip_id", "check_in_time", "check_out_time")
        .join(trips.select("trip_id", "user_id"), "trip_id")
        .join(cancelled, "trip_id", "left_anti")
    )
    # at the same moment check-outs come first: one stay may begin when another ends
    moments = F.array(
        F.struct(F.col("check_in_time").alias("moment"), F.lit(1).cast("long").alias("weight")),
        F.struct(F.col("check_out_time").alias("moment"), F.lit(-1).cast("long").alias("weight")),
    )
    events = stays.select("*", F.explode(moments).alias("event")).select(*stays.columns, "event.*")
    events = events.withColumns({"begins": F.col("weight") > 0, "weight": F.when(F.col("weight") > 0, 1).otherwise(_ENDS).cast("long")})
    counted = with_position(events, ["user_id", "moment", "begins"], "place", weight="weight")
    before = F.col("place") - 1
    begun = F.max(F.when(~F.col("begins"), before.bitwiseAND(_ENDS - 1)))
    ended = F.max(F.when(F.col("begins"), F.shiftright(before, 32)))
    overlaps = counted.groupBy(*stays.columns).agg((begun - ended - 1).alias("overlaps"))
    return overlaps.where("overlaps > 0").select("user_id", "trip_id", "check_in_time", "check_out_time", "overlaps")


# Reference SQL (DuckDB dialect) for the tests.
OVERLAPPING_STAYS_SQL = """
WITH stays AS (
  SELECT DISTINCT s.user_id, h.trip_id, h.check_in_time, h.check_out_time
  FROM hotels h JOIN sessions s ON s.trip_id = h.trip_id
  WHERE h.check_out_time > h.check_in_time
    AND h.trip_id NOT IN (SELECT trip_id FROM sessions WHERE cancellation AND trip_id IS NOT NULL)
)
SELECT a.user_id, a.trip_id, a.check_in_time, a.check_out_time, count(*) AS overlaps
FROM stays a JOIN stays b ON a.user_id = b.user_id AND a.trip_id <> b.trip_id
  AND a.check_in_time < b.check_out_time AND b.check_in_time < a.check_out_time
GROUP BY ALL
"""
