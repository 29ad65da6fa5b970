"""The perk catalog, headline perks per segment and the user-perk offer table.

The catalog and the segment names are small dimension tables of fixed size
(one row per perk and per segment), so they are broadcast to the users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERK_CODE_BASE = 100


def _yes_no(flag: str) -> F.Column:
    return F.when(F.col(flag), F.lit("Yes")).otherwise(F.lit("No")).alias(flag)


def perk_catalog_normalized(perks: DataFrame) -> DataFrame:
    """One clean scalar per cell: id, cluster, trimmed name, PK code, capitalised category, Yes/No flags."""
    category = F.col("category")
    return perks.select(
        F.col("perk_id").alias("id"),
        "cluster",
        F.regexp_replace("perk_name", r"^\s+|\s+$", "").alias("name"),
        F.format_string("PK%d", F.col("perk_id") + PERK_CODE_BASE).alias("perk_code"),
        F.concat(F.upper(F.substring(category, 1, 1)), F.lower(F.substring(category, 2, 1 << 20))).alias("category"),
        _yes_no("flights"),
        _yes_no("hotels"),
        _yes_no("rentals"),
        _yes_no("extra_promotional"),
    )


def user_primary_perk(clusters: DataFrame, tribes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each clustered user with its segment name and the segment's headline perk."""
    heads = tribes.join(
        catalog.select(F.col("id").alias("headline_perk_id"), F.col("name").alias("perk_name"), "perk_code"),
        "headline_perk_id",
        "left",
    )
    return (
        clusters.filter(F.col("cluster").isNotNull())
        .select("user_id", "cluster")
        .join(F.broadcast(heads), "cluster", "left")
        .select("user_id", "cluster", "tribe_name", F.col("headline_perk_id").alias("perk_id"), "perk_name", "perk_code")
    )


def user_perk_offers(clusters: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per (clustered user, catalog perk meant for the user's cluster)."""
    return (
        clusters.filter(F.col("cluster").isNotNull())
        .select("user_id", "cluster")
        .join(F.broadcast(catalog), "cluster")
        .select(
            "user_id",
            F.col("id").alias("perk_id"),
            "perk_code",
            "name",
            "category",
            "flights",
            "hotels",
            "rentals",
            "extra_promotional",
        )
    )


def perk_offer_counts(offers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Users offered each catalog perk; perks offered to nobody get 0."""
    counts = offers.groupBy("perk_id").agg(F.count(F.lit(1)).alias("users"))
    return (
        catalog.select(F.col("id").alias("perk_id"), "perk_code", "cluster")
        .join(counts, "perk_id", "left")
        .select("perk_id", "perk_code", "cluster", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"))
    )


# Reference SQL (DuckDB dialect) for the tests.
PERK_CATALOG_NORMALIZED_SQL = """
SELECT perk_id AS id, cluster, trim(perk_name) AS name, 'PK' || CAST(perk_id + 100 AS VARCHAR) AS perk_code,
  upper(substr(category, 1, 1)) || lower(substr(category, 2)) AS category,
  CASE WHEN flights THEN 'Yes' ELSE 'No' END AS flights,
  CASE WHEN hotels THEN 'Yes' ELSE 'No' END AS hotels,
  CASE WHEN rentals THEN 'Yes' ELSE 'No' END AS rentals,
  CASE WHEN extra_promotional THEN 'Yes' ELSE 'No' END AS extra_promotional
FROM perks
"""
