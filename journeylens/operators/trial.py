"""Perk trials: treated and control users of each segment, compared by Welch's t-test."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeylens.functions.columns import spread
from journeylens.functions.ordering import with_position

TRIAL_METRICS = ("total_sessions", "conversion_rate", "total_usd_spent")


def trial_groups(clusters: DataFrame) -> DataFrame:
    """Clustered users in turn treated and not, by ascending user_id within their cluster."""
    users = clusters.where("cluster is not null").select("user_id", "cluster")
    return with_position(users, ["user_id"], "place", within="cluster").select("user_id", "cluster", (F.col("place") % 2 == 1).alias("treated"))


def _beta_share(x: float, a: float, b: float) -> float:
    """The regularised incomplete beta function, by its continued fraction evaluated from the far end."""
    if x > (a + 1) / (a + b + 2):
        return 1.0 - _beta_share(1.0 - x, b, a)
    if x <= 0:
        return 0.0
    fraction = 1.0
    for m in range(100 + int(5 * math.sqrt(max(a, b))), 0, -1):
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        fraction = 1.0 + even / (1.0 + odd / fraction)
    fraction = 1.0 - (a + b) * x / (a + 1) / fraction
    scale = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    return math.exp(scale) / (a * fraction)


def two_sided_p(t: float | None, freedom: float | None) -> float | None:
    """Probability of a t-statistic at least as far from 0 under Student's distribution."""
    if t is None or freedom is None:
        return None
    return _beta_share(freedom / (freedom + t * t), freedom / 2, 0.5)


def trial_report(groups: DataFrame, metrics: DataFrame) -> DataFrame:
    """Per cluster and metric: size and mean of both groups, effect size and significance.

    Users without a row in ``metrics`` count with 0.  The statistics are NULL
    when a group has fewer than two users or neither varies.
    """
    values = groups.join(metrics, "user_id", "left").select(
        "cluster", "treated", *[F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in TRIAL_METRICS]
    )
    long = values.unpivot(["cluster", "treated"], list(TRIAL_METRICS), "metric", "value")
    treated, control = F.when(F.col("treated"), F.col("value")), F.when(~F.col("treated"), F.col("value"))
    stats = long.groupBy("cluster", "metric").agg(
        F.count(treated).alias("treatment_users"),
        F.count(control).alias("control_users"),
        F.avg(treated).alias("treatment_mean"),
        F.avg(control).alias("control_mean"),
        spread(F.var_samp, treated).alias("v1"),
        spread(F.var_samp, control).alias("v2"),
    )
    n1, n2, v1, v2 = (F.col(c) for c in ("treatment_users", "control_users", "v1", "v2"))
    testable = (n1 > 1) & (n2 > 1) & (v1 + v2 > 0)
    difference, error = F.col("treatment_mean") - F.col("control_mean"), v1 / n1 + v2 / n2
    pooled = F.sqrt(((n1 - 1) * v1 + (n2 - 1) * v2) / (n1 + n2 - 2))
    freedom = error * error / ((v1 / n1) ** 2 / (n1 - 1) + (v2 / n2) ** 2 / (n2 - 1))
    tested = stats.withColumns(
        {
            "difference": difference,
            "effect_size": F.when(testable, difference / pooled),
            "t_statistic": F.when(testable, difference / F.sqrt(error)),
            "degrees_of_freedom": F.when(testable, freedom),
        }
    )
    p_value = F.udf(lambda t, freedom: two_sided_p(t, freedom), "double")  # three rows per cluster
    return tested.withColumn("p_value", p_value("t_statistic", "degrees_of_freedom")).select(
        "cluster", "metric", "treatment_users", "control_users", "treatment_mean", "control_mean",
        "difference", "effect_size", "t_statistic", "degrees_of_freedom", "p_value",
    )
