"""How likely each customer is to fall silent, learned from who fell silent before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from journeylens.functions.columns import ntz_literal
from journeylens.sources.tables import distinct_sessions

RISK_FEATURES = ("pace", "recent_pace", "silence", "missed", "known_for", "booking")


def _days(later: Column, earlier: Column) -> Column:
    return F.timestamp_diff("SECOND", earlier, later) / F.lit(86400.0)


def activity_at(users: DataFrame, sessions: DataFrame, dates: list[dt.datetime], horizon: int = 60) -> DataFrame:
    """What was known of each user on each of ``dates``, and whether it ``churned``: no session in the ``horizon`` days from then on.

    Only users with an earlier session have a row.  All dates are counted in one
    pass over the sessions, which shrink to one row per user.
    """
    start = F.col("session_start")
    trips = F.col("trip_id").isNotNull() & ~F.col("cancellation")
    figures = []
    for i, date in enumerate(dates):
        now, before = ntz_literal(date), start < ntz_literal(date)
        figures.append(
            F.struct(
                now.alias("date"),
                F.count_if(before).alias("sessions"),
                F.count_if(before & (start >= ntz_literal(date - dt.timedelta(horizon)))).alias("recent"),
                F.count_if(before & trips).alias("trips"),
                F.min(F.when(before, start)).alias("first"),
                F.max(F.when(before, start)).alias("last"),
                (F.count_if(~before & (start < ntz_literal(date + dt.timedelta(horizon)))) == 0).alias("churned"),
            ).alias(f"at_{i}")
        )
    distinct = distinct_sessions(sessions.select("session_id", "user_id", "trip_id", "session_start", "cancellation"))
    counted = distinct.groupBy("user_id").agg(*figures)
    known = counted.join(users.select("user_id", "sign_up_date"), "user_id")
    return known.select("user_id", "sign_up_date", F.inline(F.array(*[f"at_{i}" for i in range(len(dates))]))).where("sessions > 0")


def risk_features(activity: DataFrame, horizon: int = 60) -> DataFrame:
    """``RISK_FEATURES`` of rows of ``activity_at``.

    A user's pace is its sessions per day since sign-up, or since the first session of
    anyone if the records begin later, so that figures of different dates compare.
    """
    opened = activity.agg(F.min("first").alias("opened"))
    activity = activity.crossJoin(F.broadcast(opened))
    seen = F.greatest(F.lit(1.0), _days(F.col("date"), F.greatest(F.col("sign_up_date").cast("timestamp_ntz"), "opened")))
    silence = _days(F.col("date"), F.col("last"))
    pace = (F.col("sessions") + 1) / (seen + horizon)
    return activity.withColumns(
        {
            "pace": F.log(pace),
            "recent_pace": F.log1p("recent"),
            "silence": F.log1p(silence),
            "missed": F.log1p(silence * pace),  # sessions that the silence would have held
            "known_for": F.log(seen),
            "booking": F.col("trips") / F.col("sessions"),
        }
    )


def fit_churn_risk(examples: DataFrame) -> PipelineModel:
    """Logistic regression of ``churned`` on ``RISK_FEATURES``.

    Two examples of hardly any weight, one for each outcome, are added.  So there is a
    model even without examples; it gives everyone the probability 0.5.
    """
    labelled = examples.select(*RISK_FEATURES, F.col("churned").cast("double").alias("label"), F.lit(1.0).alias("weight"))
    prior = examples.sparkSession.range(2).select(*[F.lit(0.0).alias(f) for f in RISK_FEATURES], F.col("id").cast("double").alias("label"), F.lit(0.01).alias("weight"))
    assembler = VectorAssembler(inputCols=list(RISK_FEATURES), outputCol="features")
    return Pipeline(stages=[assembler, LogisticRegression(regParam=1e-3, weightCol="weight")]).fit(labelled.unionByName(prior))


def churn_scores(model: PipelineModel, features: DataFrame) -> DataFrame:
    """user_id, churn_probability and churned."""
    return model.transform(features).select("user_id", vector_to_array("probability")[1].alias("churn_probability"), "churned")


def score_report(scores: DataFrame) -> DataFrame:
    """How well scores match the outcomes, by tenths of the probability: users, mean_probability and churned_share."""
    tenth = F.least(F.floor(F.col("churn_probability") * 10), F.lit(9)).cast("int")
    return scores.groupBy(tenth.alias("tenth")).agg(
        F.count(F.lit(1)).alias("users"), F.avg("churn_probability").alias("mean_probability"), F.avg(F.col("churned").cast("int")).alias("churned_share")
    )


def ranked_rightly(scores: DataFrame) -> float:
    """Share of pairs of a churned and a remaining user in which the churned one has the higher probability."""
    labelled = scores.select(F.col("churn_probability").alias("rawPrediction"), F.col("churned").cast("double").alias("label"))
    return BinaryClassificationEvaluator(numBins=0).evaluate(labelled)
