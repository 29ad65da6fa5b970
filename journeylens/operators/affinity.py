"""Which headline perk each user's own behaviour points to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeylens.functions.ordering import with_position

# Perk, the profile column that speaks for it, and the name of its rank; in order of preference on ties.
PERK_INDICATORS: tuple[tuple[str, str, str], ...] = (
    ("Exclusive Discounts", "discount_responsiveness", "exclusive_discounts_rank"),
    ("1 Night Free Hotel With Flight", "prefers_both", "free_night_rank"),
    ("No Cancellation Fees", "total_cancellation_rate", "no_cancellation_fees_rank"),
    ("Free Hotel Meal", "prefers_hotels", "free_hotel_meal_rank"),
    ("Free Checked Bag", "average_checked_bags", "free_checked_bag_rank"),
)


def user_perk_affinity(profile: DataFrame) -> DataFrame:
    """Each user's rank among all for each perk's indicator, and the perk with the best rank.

    Equal indicators (to 9 decimals) share a rank; an indicator of 0 has none.
    Ranks are worked out on the distinct values and their numbers of users.
    """
    columns = [rank for _, _, rank in PERK_INDICATORS]
    indicators = profile.select("user_id", *[F.round(column, 9).alias(rank) for _, column, rank in PERK_INDICATORS])
    # zeros have no rank; joined by value, all of them would meet in one task
    long = indicators.unpivot("user_id", columns, "perk", "value").where("value > 0")
    values = long.groupBy("perk", "value").agg(F.count(F.lit(1)).alias("users"))
    ranked = with_position(values, [F.desc("value")], "rank", within="perk", weight="users")
    wide = (
        long.join(ranked.select("perk", "value", "rank"), ["perk", "value"])
        .groupBy("user_id")
        .agg(*[F.max(F.when(F.col("perk") == c, F.col("rank"))).alias(c) for c in columns])
    )
    best = F.least(*columns)
    perk = F.coalesce(*[F.when(F.col(rank) == best, F.lit(name)) for name, _, rank in PERK_INDICATORS])
    return profile.select("user_id").join(wide, "user_id", "left").select("user_id", *columns, perk.alias("best_perk"))


# Reference SQL (DuckDB dialect) over a view "profile" for the tests.
USER_PERK_AFFINITY_SQL = """
WITH ranks AS (
  SELECT user_id,
    CASE WHEN round(discount_responsiveness, 9) > 0 THEN rank() OVER (ORDER BY round(discount_responsiveness, 9) DESC) END AS exclusive_discounts_rank,
    CASE WHEN round(prefers_both, 9) > 0 THEN rank() OVER (ORDER BY round(prefers_both, 9) DESC) END AS free_night_rank,
    CASE WHEN round(total_cancellation_rate, 9) > 0 THEN rank() OVER (ORDER BY round(total_cancellation_rate, 9) DESC) END AS no_cancellation_fees_rank,
    CASE WHEN round(prefers_hotels, 9) > 0 THEN rank() OVER (ORDER BY round(prefers_hotels, 9) DESC) END AS free_hotel_meal_rank,
    CASE WHEN round(average_checked_bags, 9) > 0 THEN rank() OVER (ORDER BY round(average_checked_bags, 9) DESC) END AS free_checked_bag_rank
  FROM profile
),
best AS (
  SELECT *, least(exclusive_discounts_rank, free_night_rank, no_cancellation_fees_rank, free_hotel_meal_rank, free_checked_bag_rank) AS top FROM ranks
)
SELECT * EXCLUDE top, CASE top
  WHEN exclusive_discounts_rank THEN 'Exclusive Discounts' WHEN free_night_rank THEN '1 Night Free Hotel With Flight'
  WHEN no_cancellation_fees_rank THEN 'No Cancellation Fees' WHEN free_hotel_meal_rank THEN 'Free Hotel Meal'
  WHEN free_checked_bag_rank THEN 'Free Checked Bag' END AS best_perk
FROM best
"""
