"""What customers book together, and in which order they travel."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeylens.session import materialize


def booking_rules(sessions: DataFrame, flights: DataFrame, hotels: DataFrame, min_share: float = 0.01, min_confidence: float = 0.1) -> DataFrame:
    """Rules of the form "trips with all of these also have that", with how often they hold.

    Each trip is a basket of attributes.  FP-growth finds the sets that at least
    ``min_share`` of all trips have; the rules with at least ``min_confidence``
    come with their lift, the gain over the share that any trip has.
    """
    trips = sessions.where("trip_id is not null").groupBy("trip_id").agg(*[F.max(c).alias(c) for c in ("flight_discount", "hotel_discount", "cancellation")])
    flown = flights.select(
        "trip_id", F.lit(True).alias("flight"), "return_flight_booked", "checked_bags", "seats", "trip_airline", "destination_airport"
    )
    joined = trips.join(flown, "trip_id", "left").join(hotels.select("trip_id", F.lit(True).alias("hotel"), "rooms"), "trip_id", "left")
    items = [
        F.when(F.col("flight"), "flight"),
        F.when(F.col("hotel"), "hotel"),
        F.when(F.col("return_flight_booked"), "return flight"),
        F.when(F.col("checked_bags") > 0, "checked bags"),
        F.when(F.col("seats") > 1, "several seats"),
        F.when(F.col("rooms") > 1, "several rooms"),
        F.when(F.col("flight_discount"), "flight discount"),
        F.when(F.col("hotel_discount"), "hotel discount"),
        F.when(F.col("cancellation"), "cancelled"),
        F.concat(F.lit("airline="), "trip_airline"),
        F.concat(F.lit("destination="), "destination_airport"),
    ]
    baskets = materialize(joined.select(F.array_compact(F.array(*items)).alias("items")))
    model = FPGrowth(minSupport=min_share, minConfidence=min_confidence).fit(baskets)
    return model.associationRules.select(
        F.array_join(F.array_sort("antecedent"), ", ").alias("antecedent"),
        F.col("consequent")[0].alias("consequent"),
        F.round(F.col("support") * baskets.count()).cast("long").alias("trips"),
        "confidence",
        "lift",
    )


def destination_sequences(users: DataFrame, sessions: DataFrame, flights: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Orders of two or more destinations that at least ``min_share`` of all travellers visited, with others in between or not.

    Trips that a session cancels are not visits.  Visits with the same departure
    have no order between them.
    """
    trips = sessions.where("trip_id is not null").groupBy("trip_id", "user_id").agg(F.max("cancellation").alias("cancelled"))
    visits = (
        trips.join(users.select("user_id"), "user_id", "left_semi")
        .join(trips.where("cancelled").select("trip_id").distinct(), "trip_id", "left_anti")
        .join(flights.select("trip_id", "departure_time", "destination_airport"), "trip_id")
    )
    together = visits.groupBy("user_id", "departure_time").agg(F.collect_set("destination_airport").alias("airports"))
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("departure_time", "airports"))), lambda v: v["airports"])
    travels = materialize(together.groupBy("user_id").agg(in_order.alias("sequence")).select("sequence"))
    longest = travels.agg(F.max(F.size("sequence"))).first()[0] or 1
    found = PrefixSpan(minSupport=min_share, maxPatternLength=longest).findFrequentSequentialPatterns(travels)
    single = F.forall("sequence", lambda airports: F.size(airports) == 1)  # several at one moment are no order
    return found.where(single & (F.size("sequence") > 1)).select(
        F.array_join(F.flatten("sequence"), " > ").alias("sequence"),
        F.size("sequence").alias("length"),
        F.col("freq").alias("users"),
        (F.col("freq") / travels.count()).alias("share"),
    )
