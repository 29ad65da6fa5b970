"""Age and recency, the 17 segmentation features and their two scalings.

Every statistic of a scaling step is gathered in one aggregate (one pass over
the per-user table, map-side partial results) and the resulting single row is
broadcast back to the users.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeylens.functions.columns import minmax_scaled, ntz_literal, spread, zscored
from journeylens.params import FEATURES

# Length of the 365.25-day year used for age, in seconds.
SECONDS_PER_AGE_YEAR = 31557600


def with_age_recency(profile: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Add age (whole 365.25-day years from birthdate 00:00 to ``as_of``) and
    days_since_last_session (whole days from latest_session to the ``as_of`` date)."""
    now = ntz_literal(as_of)
    seconds = F.timestamp_diff("SECOND", F.col("birthdate").cast("timestamp_ntz"), now)
    return profile.withColumns(
        {
            "age": F.floor(seconds / F.lit(SECONDS_PER_AGE_YEAR)).cast("bigint"),
            "days_since_last_session": F.datediff(F.to_date(now), F.col("latest_session")).cast("bigint"),
        }
    )


def cohort_mean_age(age_recency: DataFrame) -> DataFrame:
    """One row: users_with_age and mean_age (NULL when nobody has an age)."""
    return age_recency.agg(
        F.count("age").alias("users_with_age"),
        F.avg("age").alias("mean_age"),
    )


def segmentation_features(enriched_with_age: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """user_id and the raw features in their fixed order, all double."""
    return enriched_with_age.select("user_id", *[F.col(f).cast("double").alias(f) for f in features])


def _stat_names(name: str) -> dict[str, str]:
    return {s: f"__{s}_{name}" for s in ("n", "min", "max", "mean", "std")}


def feature_statistics(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row holding count, min, max, mean and population deviation of each column."""
    aggs = []
    for name in columns:
        s = _stat_names(name)
        col = F.col(name)
        aggs += [
            F.count(col).alias(s["n"]),
            F.min(col).alias(s["min"]),
            F.max(col).alias(s["max"]),
            F.avg(col).alias(s["mean"]),
            spread(F.stddev_pop, col).alias(s["std"]),
        ]
    return df.agg(*aggs)


def features_minmax(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """user_id and scaled_<c> = (c - min) / (max - min) for each column; 0 when max = min."""
    stats = feature_statistics(df, columns)
    joined = df.crossJoin(F.broadcast(stats))
    out = [F.col("user_id")]
    for name in columns:
        s = _stat_names(name)
        out.append(minmax_scaled(F.col(name), F.col(s["min"]), F.col(s["max"])).alias(f"scaled_{name}"))
    return joined.select(*out)


def features_zscore(df: DataFrame, columns: tuple[str, ...], stats: DataFrame | None = None) -> DataFrame:
    """user_id and <c>_zscaled = (c - mean) / population deviation; 0 for a constant column.

    ``stats`` may carry constants fitted on another population (see
    ``feature_statistics``); by default they are fitted on ``df`` itself.
    """
    stats = feature_statistics(df, columns) if stats is None else stats
    joined = df.crossJoin(F.broadcast(stats))
    out = [F.col("user_id")]
    for name in columns:
        s = _stat_names(name)
        out.append(zscored(F.col(name), F.col(s["mean"]), F.col(s["std"])).alias(f"{name}_zscaled"))
    return joined.select(*out)


def feature_scaling_params(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """One row per feature: feature, position (1-based), non_null, min_value,
    max_value, mean_value, std_pop, so later users can be scaled the same way."""
    stats = feature_statistics(df, columns)
    entries = []
    for pos, name in enumerate(columns, start=1):
        s = _stat_names(name)
        entries.append(
            F.struct(
                F.lit(name).alias("feature"),
                F.lit(pos).cast("int").alias("position"),
                F.col(s["n"]).alias("non_null"),
                F.col(s["min"]).alias("min_value"),
                F.col(s["max"]).alias("max_value"),
                F.col(s["mean"]).alias("mean_value"),
                F.col(s["std"]).alias("std_pop"),
            )
        )
    return stats.select(F.inline(F.array(*entries)))
