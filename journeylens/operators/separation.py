"""How well segments are separated: the silhouette of each segment on squared distances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeylens.functions.columns import spread

# Distances of equal users differ from 0 by rounding only; real ones are far above this.
NO_DISTANCE = 1e-20


def segment_silhouette(zscores: DataFrame, clusters: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """cluster, users, mean_silhouette and misplaced_users (nearer on average to another segment than to their own).

    The mean squared distance from a user to all members of a segment is its
    squared distance to their mean plus the sum of their variances.  So no pair of
    users is formed: each user meets one row per segment, and the work grows with
    the number of users alone.  A user alone in its segment has silhouette 0, and so
    has everyone when there is only one segment.
    """
    members = zscores.join(clusters.where("cluster is not null").select("user_id", "cluster"), "user_id")
    shape = members.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.array(*[F.avg(c) for c in columns]).alias("centre"),
        sum((spread(F.var_pop, F.col(c)) for c in columns), F.lit(0.0)).alias("variance"),
    )
    segments = shape.agg(F.collect_list(F.struct("cluster", "size", "centre", "variance")).alias("segments"))

    def reach(s):
        squares = F.zip_with(F.array(*columns), s["centre"], lambda x, y: (x - y) * (x - y))
        return s["variance"] + F.aggregate(squares, F.lit(0.0), lambda total, square: total + square)

    met = members.crossJoin(F.broadcast(segments)).select(
        "cluster",
        # the mean over all members counts the user itself, at distance 0
        F.transform(F.filter("segments", lambda s: s["cluster"] == F.col("cluster")), lambda s: F.try_divide(reach(s) * s["size"], s["size"] - 1))[0].alias("own"),
        F.array_min(F.transform(F.filter("segments", lambda s: s["cluster"] != F.col("cluster")), reach)).alias("other"),
    )
    larger = F.greatest("own", "other")
    defined = F.col("own").isNotNull() & F.col("other").isNotNull() & (larger > NO_DISTANCE)
    each = met.select("cluster", F.when(defined, (F.col("other") - F.col("own")) / larger).otherwise(0.0).alias("silhouette"))
    return each.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("silhouette").alias("mean_silhouette"),
        F.count_if(F.round("silhouette", 9) < 0).alias("misplaced_users"),
    )
