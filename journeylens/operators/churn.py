"""How long customers stay active: the survival curve of accounts since sign-up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def user_churn_curve(users: DataFrame, sessions: DataFrame, as_of: dt.date, silence_days: int = 60) -> DataFrame:
    """Kaplan-Meier estimate: days, at_risk, churned and still_active for each duration at which someone churned.

    A user was last active on the day of its latest session, or on sign-up, and
    has churned if that is ``silence_days`` before ``as_of``.  Others are still
    active as far as anyone can know: they count up to their duration and then
    leave the observation, instead of looking like a loss.

    Sessions shrink to one row per user before they meet the users.  The curve
    itself has a row per day at most, however many users there are.
    """
    last = sessions.groupBy("user_id").agg(F.to_date(F.max("session_start")).alias("last_session"))
    active = F.greatest("sign_up_date", "last_session")
    seen = users.select("user_id", "sign_up_date").join(last, "user_id", "left").select(
        F.datediff(active, "sign_up_date").alias("days"), (F.datediff(F.lit(as_of), active) >= silence_days).cast("long").alias("gone")
    )
    by_day = seen.groupBy("days").agg(F.count(F.lit(1)).alias("users"), F.sum("gone").alias("churned"))
    later = Window.orderBy(F.desc("days"))
    at_risk = by_day.withColumn("at_risk", F.sum("users").over(later)).where("churned > 0")
    kept = 1 - F.col("churned") / F.col("at_risk")
    return at_risk.select("days", "at_risk", "churned", F.product(kept).over(Window.orderBy("days")).alias("still_active"))


# Reference SQL (DuckDB dialect, default parameters) for the tests.
USER_CHURN_CURVE_SQL = """
WITH last AS (
  SELECT u.user_id, u.sign_up_date, greatest(u.sign_up_date, max(s.session_start)::DATE) AS last_active
  FROM users u LEFT JOIN sessions s ON s.user_id = u.user_id GROUP BY u.user_id, u.sign_up_date
), seen AS (SELECT last_active - sign_up_date AS days, DATE '2023-08-08' - last_active >= 60 AS gone FROM last),
steps AS (
  SELECT d.days, (SELECT count(*) FROM seen WHERE seen.days >= d.days) AS at_risk, d.churned
  FROM (SELECT days, count(*) FILTER (WHERE gone) AS churned FROM seen GROUP BY days) d WHERE d.churned > 0
)
SELECT days::INT AS days, at_risk, churned, product(1 - churned / at_risk) OVER (ORDER BY days) AS still_active FROM steps
"""
