"""Whether discounts make the customers of a segment book more."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeylens.functions.columns import mean_from
from journeylens.sources.tables import distinct_sessions

PRODUCTS = ("flight", "hotel")


def segment_discount_lift(sessions: DataFrame, clusters: DataFrame) -> DataFrame:
    """Sessions with and without a discount, their booked shares and the lift, per segment and product.

    Customers who see many discounts may book more anyway, so plain shares mislead.
    ``lift`` compares each customer with itself: the difference between its own two
    shares, weighted by how much its sessions can tell (Mantel-Haenszel weights).
    Customers who had only one kind of session have weight 0.  Cancelling sessions
    are left out, and so are those of which nobody knows whether a discount was shown.

    Sessions shrink to a row per user and product before they meet the segments.
    """
    flags = [f"{p}_{flag}" for p in PRODUCTS for flag in ("discount", "booked")]
    browsed = distinct_sessions(sessions.select("session_id", "user_id", "cancellation", *flags)).where("not cancellation")
    figures = []
    for p in PRODUCTS:
        offered, booked = F.col(f"{p}_discount"), F.col(f"{p}_booked")
        figures += [
            F.count_if(offered).alias(f"{p}_n1"),
            F.count_if(~offered).alias(f"{p}_n0"),
            F.count_if(offered & booked).alias(f"{p}_b1"),
            F.count_if(~offered & booked).alias(f"{p}_b0"),
        ]
    counts = browsed.groupBy("user_id").agg(*figures)
    rows = F.array(*[F.struct(F.lit(p).alias("product"), *[F.coalesce(f"{p}_{n}", F.lit(0)).alias(n) for n in ("n1", "n0", "b1", "b0")]) for p in PRODUCTS])
    each = clusters.where("cluster is not null").join(counts, "user_id", "left").select("cluster", F.inline(rows))
    n1, n0, b1, b0 = (F.col(n) for n in ("n1", "n0", "b1", "b0"))
    return (
        each.groupBy("cluster", "product")
        .agg(
            F.sum("n1").alias("offered_sessions"),
            F.sum("n0").alias("plain_sessions"),
            F.sum("b1").alias("b1"),
            F.sum("b0").alias("b0"),
            F.try_divide(F.sum(F.try_divide(b1 * n0 - b0 * n1, n1 + n0)), F.sum(F.try_divide(n1 * n0, n1 + n0))).alias("lift"),
        )
        .select(
            "cluster",
            "product",
            "offered_sessions",
            "plain_sessions",
            mean_from(b1, F.col("offered_sessions")).alias("offered_conversion"),
            mean_from(b0, F.col("plain_sessions")).alias("plain_conversion"),
            "lift",
        )
    )


# Reference SQL (DuckDB dialect) for the tests; ``clusters`` holds the segment of each user.
SEGMENT_DISCOUNT_LIFT_SQL = """
WITH s AS (SELECT DISTINCT session_id, user_id, flight_discount, hotel_discount, flight_booked, hotel_booked FROM sessions WHERE NOT cancellation),
long AS (
  SELECT user_id, 'flight' AS product, flight_discount AS offered, flight_booked AS booked FROM s
  UNION ALL SELECT user_id, 'hotel', hotel_discount, hotel_booked FROM s
), each AS (
  SELECT cluster, product, user_id, count(*) FILTER (WHERE offered) AS n1, count(*) FILTER (WHERE NOT offered) AS n0,
    count(*) FILTER (WHERE offered AND booked) AS b1, count(*) FILTER (WHERE NOT offered AND booked) AS b0
  FROM long JOIN clusters USING (user_id) WHERE cluster IS NOT NULL GROUP BY ALL
)
SELECT cluster, product, sum(n1)::BIGINT AS offered_sessions, sum(n0)::BIGINT AS plain_sessions,
  sum(b1) / nullif(sum(n1), 0) AS offered_conversion, sum(b0) / nullif(sum(n0), 0) AS plain_conversion,
  sum((b1 * n0 - b0 * n1) / nullif(n1 + n0, 0)) / nullif(sum(n1 * n0 / nullif(n1 + n0, 0)), 0) AS lift
FROM each GROUP BY cluster, product
"""
