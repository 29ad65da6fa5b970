"""Per-segment reports over clustered users.

Each report is one ``groupBy('cluster')`` with map-side partial aggregation,
so even a segment holding most users costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journeylens.functions.columns import as_double, zero_if_null
from journeylens.operators.trips import session_trip_rows
from journeylens.sources.tables import SiteTables, distinct_sessions

# Rule-based cluster labels: (min-max scaled column, threshold, label), in the
# order they are appended.  A label applies when the cluster mean is strictly
# above its threshold.
LABEL_RULES: tuple[tuple[str, float, str], ...] = (
    ("scaled_total_sessions", 0.7, "High Activity"),
    ("scaled_average_checked_bags", 0.5, "Luggage Preferring"),
    ("scaled_conversion_rate", 0.5, "High Conversion"),
    ("scaled_total_hotel_usd_spent", 0.7, "Hotel Lover"),
)
LABEL_PREFIX = "Cluster Type: "

# Of the price sketches; ranks are then off by less than 0.2 % of the trips.
SKETCH_SIZE = 2000


def clustered(df: DataFrame, clusters: DataFrame) -> DataFrame:
    """Rows of ``df`` whose user has a non-NULL cluster, with that cluster."""
    return df.join(clusters.filter(F.col("cluster").isNotNull()).select("user_id", "cluster"), "user_id")


def _sums(df: DataFrame, columns: tuple[str, ...], with_users: bool = True) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("users")] if with_users else []
    aggs += [F.sum(c).alias(f"sum_{c}") for c in columns]
    return df.groupBy("cluster").agg(*aggs)


def segment_feature_means(zscores: DataFrame, clusters: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Per cluster: users and the mean of each z-scored column (the centroids in z-space)."""
    return clustered(zscores, clusters).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("users"), *[F.avg(c).alias(c) for c in columns]
    )


def segment_preferences(members: DataFrame) -> DataFrame:
    return _sums(members, ("prefers_flights", "prefers_hotels", "prefers_both"))


def segment_behavior(members: DataFrame) -> DataFrame:
    return _sums(members, ("total_trips", "total_cancellations", "conversion_rate"))


def segment_spend(members: DataFrame) -> DataFrame:
    return _sums(members, ("total_hotel_usd_spent", "total_flight_usd_spent", "total_usd_spent"))


def segment_discounts(members: DataFrame) -> DataFrame:
    return _sums(members, ("discount_responsiveness", "average_flight_discount", "average_hotel_discount"))


def segment_demographics(members_with_age: DataFrame) -> DataFrame:
    return members_with_age.groupBy("cluster").agg(
        F.count("age").alias("total_users"), F.avg("age").alias("mean_age")
    )


def segment_engagement(members: DataFrame) -> DataFrame:
    return (
        members.groupBy("cluster")
        .agg(F.sum("conversion_rate").alias("sum_conversion_rate"), F.avg("average_clicks").alias("mean_average_clicks"))
        .orderBy("cluster")
    )


def segment_sizes(clusters: DataFrame, k: int) -> DataFrame:
    """Users and share per cluster id 0..k-1, empty clusters included with 0."""
    spark = clusters.sparkSession
    counts = clusters.filter(F.col("cluster").isNotNull()).groupBy("cluster").agg(F.count(F.lit(1)).alias("users"))
    ids = spark.range(k).select(F.col("id").cast("int").alias("cluster"))
    sized = ids.join(F.broadcast(counts), "cluster", "left").withColumn("users", F.coalesce("users", F.lit(0)).cast("bigint"))
    total = sized.agg(F.sum("users").alias("__total"))
    return (
        sized.crossJoin(F.broadcast(total))
        .withColumn("share", F.when(F.col("__total") > 0, F.col("users") / F.col("__total")))
        .select("cluster", "users", "share")
    )


def segment_migration(moves: DataFrame) -> DataFrame:
    """Number of users for each former and present segment in ``moves``, and their share of the former one's users.

    Users who had no former segment (NULL) form a group of their own.
    """
    counts = moves.groupBy("from_cluster", "to_cluster").agg(F.count(F.lit(1)).alias("users"))  # a row per pair of segments
    return counts.withColumn("share", F.col("users") / F.sum("users").over(Window.partitionBy("from_cluster")))


def segment_monthly_review(tables: SiteTables, clusters: DataFrame, tribes: DataFrame) -> DataFrame:
    """Activity, conversion, cancellations and revenue of each segment in each calendar month.

    A cancellation session counts its trip and price again, as in the spend
    reports, so the months of a segment add up to those.
    """
    c = F.col
    sessions = distinct_sessions(tables.sessions.select("session_id", "user_id", "session_start", "trip_id", "cancellation"))
    rows = session_trip_rows(sessions, tables.flights, tables.hotels, ("base_fare_usd",), ("rooms", "hotel_per_room_usd"))
    reviewed = (
        clustered(rows, clusters)
        .groupBy(F.trunc(F.to_date("session_start"), "month").alias("month"), "cluster")
        .agg(
            F.count_distinct("user_id").alias("active_users"),
            F.count(F.lit(1)).alias("sessions"),
            F.count("trip_id").alias("trips"),
            F.count_distinct(F.when(c("cancellation"), c("trip_id"))).alias("cancellations"),
            zero_if_null(as_double(F.sum(c("hotel_per_room_usd") * c("rooms")))).alias("hotel_usd_spent"),
            zero_if_null(as_double(F.sum("base_fare_usd"))).alias("flight_usd_spent"),
        )
    )
    return reviewed.join(tribes.select("cluster", "tribe_name"), "cluster", "left").select(
        "month",
        "cluster",
        "tribe_name",
        "active_users",
        "sessions",
        "trips",
        (c("trips") / c("sessions")).alias("conversion_rate"),
        "cancellations",
        "hotel_usd_spent",
        "flight_usd_spent",
        (c("hotel_usd_spent") + c("flight_usd_spent")).alias("total_usd_spent"),
    )


def segment_price_summaries(tables: SiteTables, clusters: DataFrame) -> DataFrame:
    """Trip prices of each segment and month as a small sketch, with their number.

    Sketches merge, so any longer period follows from its months without the
    sessions.  A trip that is cancelled counts its price again, as in the spend
    reports; one without any known price is left out.
    """
    sessions = distinct_sessions(tables.sessions.where("trip_id is not null").select("session_id", "user_id", "session_start", "trip_id"))
    rows = session_trip_rows(sessions, tables.flights, tables.hotels, ("base_fare_usd",), ("rooms", "hotel_per_room_usd"))
    parts = as_double(F.col("hotel_per_room_usd") * F.col("rooms")), as_double("base_fare_usd")
    priced = rows.where(F.coalesce(*parts).isNotNull()).withColumn("price", zero_if_null(parts[0]) + zero_if_null(parts[1]))
    month = F.trunc(F.to_date("session_start"), "month").alias("month")
    return clustered(priced, clusters).groupBy("cluster", month).agg(F.count("price").alias("trips"), F.kll_sketch_agg_double("price", SKETCH_SIZE).alias("prices"))


def segment_spend_quantiles(summaries: DataFrame) -> DataFrame:
    """Median, 90 % and 99 % quantile of trip prices per segment and month, and per segment over all months (month NULL)."""
    merged = summaries.groupBy("cluster").agg(F.sum("trips").alias("trips"), F.kll_merge_agg_double("prices", SKETCH_SIZE).alias("prices"))
    both = summaries.unionByName(merged.withColumn("month", F.lit(None).cast("date")))
    quantiles = {"median_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}
    return both.select("cluster", "month", "trips", *[F.kll_sketch_get_quantile_double("prices", F.lit(q)).alias(name) for name, q in quantiles.items()])


def segment_rule_labels(minmax: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per cluster: mean of each rule column and the label built from LABEL_RULES."""
    means = clustered(minmax, clusters).groupBy("cluster").agg(
        *[F.avg(col).alias(f"mean_{col}") for col, _, _ in LABEL_RULES]
    )
    parts = [F.when(F.col(f"mean_{col}") > limit, F.lit(name)) for col, limit, name in LABEL_RULES]
    return means.withColumn("label", F.rtrim(F.concat(F.lit(LABEL_PREFIX), F.concat_ws(", ", *parts))))


def user_rule_label(clusters: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        clusters.filter(F.col("cluster").isNotNull())
        .select("user_id", "cluster")
        .join(F.broadcast(labels.select("cluster", "label")), "cluster", "left")
        .select("user_id", "cluster", "label")
    )
