"""How many users of each sign-up month come back in later months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def signup_retention(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per sign-up month and later month of activity, months without activity included.

    Sessions shrink to one row per user and month before they meet the users,
    so repeated sessions and copies cost nothing further.  The months run from
    the first to the last session of known users.
    """
    signed = users.select("user_id", F.trunc("sign_up_date", "month").alias("signup_month"))
    months = sessions.select("user_id", F.trunc(F.to_date("session_start"), "month").alias("activity_month")).distinct()
    active = months.join(signed, "user_id").groupBy("signup_month", "activity_month").agg(F.count(F.lit(1)).alias("active_users"))
    span = active.agg(F.min("activity_month").alias("first"), F.max("activity_month").alias("last"))
    start = F.greatest("signup_month", "first")
    later = F.when(start <= F.col("last"), F.sequence(start, F.col("last"), F.expr("interval 1 month")))
    grid = (
        signed.where("signup_month is not null")
        .groupBy("signup_month")
        .agg(F.count(F.lit(1)).alias("cohort_users"))
        .crossJoin(F.broadcast(span))  # one row
        .select("signup_month", "cohort_users", F.explode(later).alias("activity_month"))
    )
    since = F.months_between("activity_month", "signup_month").cast("int")
    found = F.coalesce("active_users", F.lit(0))
    return grid.join(active, ["signup_month", "activity_month"], "left").select(
        "signup_month",
        "activity_month",
        since.alias("months_since"),
        "cohort_users",
        found.alias("active_users"),
        (found / F.col("cohort_users")).alias("retention"),
    )


# Reference SQL (DuckDB dialect) for the tests.
SIGNUP_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT s.user_id, date_trunc('month', u.sign_up_date)::DATE AS signup_month,
    date_trunc('month', s.session_start)::DATE AS activity_month
  FROM sessions s JOIN users u ON u.user_id = s.user_id
),
months AS (
  SELECT unnest(generate_series(min(activity_month), max(activity_month), INTERVAL 1 MONTH))::DATE AS activity_month FROM active
),
signed AS (SELECT date_trunc('month', sign_up_date)::DATE AS signup_month, count(*) AS cohort_users FROM users GROUP BY 1)
SELECT g.signup_month, m.activity_month, datediff('month', g.signup_month, m.activity_month)::INT AS months_since,
  g.cohort_users, count(a.user_id) AS active_users, count(a.user_id) / g.cohort_users AS retention
FROM signed g JOIN months m ON m.activity_month >= g.signup_month
LEFT JOIN active a ON a.signup_month = g.signup_month AND a.activity_month = m.activity_month
GROUP BY g.signup_month, m.activity_month, g.cohort_users
"""
