"""Batch jobs that write stage tables.

Each job reads the raw tables from ``base``, computes its stage and writes it
under ``out`` (replacing an earlier run, so re-running on the same input
leaves identical rows).  Jobs return the stored table read back.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from journeylens.functions.columns import ntz_literal
from journeylens.operators import churn_risk, detail, history, perks, profile, segments, suggestions, trial
from journeylens.operators.reconciliation import booking_issues
from journeylens.params import DEFAULTS, SegmentationParams
from journeylens.plans.refresh import read_if_present
from journeylens.plans.stages import SegmentationRun
from journeylens.session import checkpoint_dir, materialize
from journeylens.sources import csv_io, schemas
from journeylens.sources.tables import SiteTables, distinct_sessions, read_table


log = logging.getLogger(__name__)


def output_root(spark: SparkSession) -> str:
    """Where jobs store tables and stream checkpoints.

    ``spark.journeylens.output.dir`` when set, else a folder under the
    configured ``spark.checkpoint.dir`` (shared on a cluster).  Both are stable
    across applications, so a restarted stream finds its checkpoint.  Only a
    session with neither falls back to its own checkpoint folder.
    """
    configured = spark.conf.get("spark.journeylens.output.dir", None)
    if configured:
        return configured
    shared = spark.conf.get("spark.checkpoint.dir", None)
    return os.path.join(shared or checkpoint_dir(spark), "journeylens-tables")


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def user_profile_job(spark: SparkSession, base: str, out: str, params: SegmentationParams = DEFAULTS) -> DataFrame:
    """Raw tables to the stored 30-column profile, ordered by user_id within files."""
    run = SegmentationRun(spark, base, params)
    return _write(run.user_profile.sortWithinPartitions("user_id"), os.path.join(out, "user_profile"))


def session_extract_job(spark: SparkSession, base: str, out: str, params: SegmentationParams = DEFAULTS) -> DataFrame:
    """Write the cohort's session extract as a typed table and as headed CSV, and
    check that the CSV reads back to the same rows."""
    extract = detail.session_trip_detail(SiteTables.read(spark, base), params)
    table = _write(extract, os.path.join(out, "session_extract"))
    csv_io.csv_roundtrip(table, os.path.join(out, "session_extract_csv"), schemas.SESSION_TRIP_DETAIL)
    return table


def enriched_profile_job(spark: SparkSession, base: str, out: str, params: SegmentationParams = DEFAULTS) -> DataFrame:
    """Raw tables to the stored 32-column enriched profile; each route is solved once."""
    run = SegmentationRun(spark, base, params)
    return _write(run.enriched_profile.sortWithinPartitions("user_id"), os.path.join(out, "enriched_profile"))


def profile_csv_roundtrip(spark: SparkSession, base: str, out: str, params: SegmentationParams = DEFAULTS) -> DataFrame:
    """Export the enriched profile as headed CSV and read it back under the declared schema."""
    run = SegmentationRun(spark, base, params)
    return csv_io.csv_roundtrip(run.enriched_profile, os.path.join(out, "enriched_profile_csv"), schemas.ENRICHED_PROFILE)


def segment_report(run: SegmentationRun) -> DataFrame:
    """One row per non-empty cluster: size, summed behaviour, spend and discounts,
    demographics, engagement, the rule label and the tribe name."""
    members = run.members
    sums = (
        "prefers_flights",
        "prefers_hotels",
        "prefers_both",
        "total_trips",
        "total_cancellations",
        "conversion_rate",
        "total_hotel_usd_spent",
        "total_flight_usd_spent",
        "total_usd_spent",
        "discount_responsiveness",
        "average_flight_discount",
        "average_hotel_discount",
    )
    report = members.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("users"),
        *[F.sum(c).alias(f"sum_{c}") for c in sums],
        F.count("age").alias("total_users"),
        F.avg("age").alias("mean_age"),
        F.avg("average_clicks").alias("mean_average_clicks"),
    )
    labels = segments.segment_rule_labels(run.minmax, run.clusters).select("cluster", "label")
    names = run.tribes.select("cluster", "tribe_name")
    return (
        report.join(F.broadcast(names), "cluster", "left")
        .join(F.broadcast(labels), "cluster", "left")
        .select("cluster", "tribe_name", "users", *[f"sum_{c}" for c in sums], "total_users", "mean_age", "mean_average_clicks", "label")
    )


def segment_feature_matrix(run: SegmentationRun) -> DataFrame:
    """Mean z-score of each feature (rows) per segment name (columns): the
    centroid table transposed for reading.  Segments that share a name are told
    apart by their number."""
    means = segments.segment_feature_means(run.zscores, run.clusters, run.z_columns)
    long = means.unpivot("cluster", list(run.z_columns), "feature", "mean_z")
    names = {r.cluster: r.tribe_name for r in run.tribes.select("cluster", "tribe_name").collect()}  # one row per segment
    clusters = sorted(r.cluster for r in means.select("cluster").collect())
    matrix = long.groupBy("feature").pivot("cluster", clusters).agg(F.first("mean_z"))
    labels = [names.get(c) or f"cluster {c}" for c in clusters]
    return matrix.toDF("feature", *[n if labels.count(n) == 1 else f"{n} ({c})" for n, c in zip(labels, clusters)])


def segment_report_job(spark: SparkSession, base: str, out: str, params: SegmentationParams = DEFAULTS) -> DataFrame:
    run = SegmentationRun(spark, base, params)
    _write(segment_feature_matrix(run), os.path.join(out, "segment_feature_matrix"))
    return _write(segment_report(run), os.path.join(out, "segment_report"))


def segment_spend_quantiles_job(spark: SparkSession, base: str, out: str, params: SegmentationParams = DEFAULTS) -> DataFrame:
    """Store the price summaries of each segment and month, and read all quantiles from them."""
    run = SegmentationRun(spark, base, params)
    return segments.segment_spend_quantiles(_write(segments.segment_price_summaries(run.tables, run.clusters), os.path.join(out, "price_summaries")))


def profile_history_job(spark: SparkSession, base: str, out: str, params: SegmentationParams = DEFAULTS) -> DataFrame:
    """Store every version of each profile; sessions that came late since the last run correct past versions."""
    return _write(history.profile_history(SiteTables.read(spark, base), params), os.path.join(out, "profile_history"))


def destination_suggestions_job(spark: SparkSession, base: str, out: str, params: SegmentationParams = DEFAULTS) -> DataFrame:
    """Store ten suggestions for each user, and beside them a report of how many later bookings they
    foresaw (``learned``), next to the most booked destinations (``popular``)."""
    tables = SiteTables.read(spark, base)
    bookings = materialize(suggestions.first_bookings(tables.users, tables.sessions, tables.flights))
    learned, popular = suggestions.destination_suggestions(bookings, params.learn_until)
    stored = _write(learned, os.path.join(out, "suggestions"))
    shares = [suggestions.foreseen_share(s, bookings, params.learn_until).withColumn("by", F.lit(name)) for s, name in ((stored, "learned"), (popular, "popular"))]
    report = _write(shares[0].unionByName(shares[1]), os.path.join(out, "foreseen"))
    for row in report.collect():
        log.info("%s suggestions foresaw later bookings of %s of %d users", row["by"], row.foreseen, row.users)
    return stored


def churn_risk_job(spark: SparkSession, base: str, out: str, params: SegmentationParams = DEFAULTS) -> DataFrame:
    """Store for each user the chance that it falls silent, the model that tells it and a report on its scores.

    The model learns from the period just before: who, by what was known at its start,
    stayed away until its end.  So nothing from ``risk_as_of`` on has any influence.
    """
    tables, horizon, now = SiteTables.read(spark, base), params.silence_days, params.risk_as_of
    dates = [now - dt.timedelta(horizon), now]
    known = churn_risk.risk_features(materialize(churn_risk.activity_at(tables.users, tables.sessions, dates, horizon)), horizon)
    model = churn_risk.fit_churn_risk(known.where(F.col("date") < ntz_literal(now)))
    model.write().overwrite().save(os.path.join(out, "model"))
    scores = _write(churn_risk.churn_scores(model, known.where(F.col("date") == ntz_literal(now))), os.path.join(out, "scores"))
    _write(churn_risk.score_report(scores), os.path.join(out, "score_report"))
    if scores.select("churned").distinct().count() == 2:
        log.info("churn risk: %.3f of pairs ranked rightly", churn_risk.ranked_rightly(scores))
    return scores


def segment_migration_job(spark: SparkSession, base: str, out: str, params: SegmentationParams = DEFAULTS) -> DataFrame:
    """Store each user's former and present segment, and how many users made each move."""
    moves = _write(SegmentationRun(spark, base, params).segment_moves(params.moved_since), os.path.join(out, "segment_moves"))
    return _write(segments.segment_migration(moves), os.path.join(out, "segment_migration"))


def perk_assignment_job(spark: SparkSession, base: str, out: str, params: SegmentationParams = DEFAULTS) -> DataFrame:
    """Bring the stored user-perk table in line with the current segmentation.

    Offers still valid stay, in their current wording, new ones are inserted and offers of a user's old
    cluster (or of users no longer clustered) are deleted, keyed by
    (user_id, perk_id).  The merged table is checkpointed before it replaces
    the stored one, so the write never reads the files it overwrites.  Returns
    the stored table and logs how many offers were kept, inserted and deleted.
    """
    run = SegmentationRun(spark, base, params)
    catalog = perks.perk_catalog_normalized(read_table(spark, base, "perks"))
    offers = perks.user_perk_offers(run.clusters, catalog)
    path = os.path.join(out, "user_perks")
    key = ["user_id", "perk_id"]
    stored = read_if_present(spark, path, schemas.USER_PERKS)
    if stored is None:
        stored = spark.createDataFrame([], schemas.USER_PERKS)
    # Every row comes from the current offers, so a renamed perk reaches stored ones too.
    merged = materialize(offers.join(stored.select(*key, F.lit(True).alias("known")), key, "left"))
    kept, total = merged.agg(F.count("known"), F.count(F.lit(1))).first()
    log.info("user perks: %d kept, %d inserted, %d deleted", kept, total - kept, stored.count() - kept)
    return _write(merged.select(*offers.columns), path)


def segment_monthly_review_job(spark: SparkSession, base: str, out: str, params: SegmentationParams = DEFAULTS) -> DataFrame:
    """Store the month-by-month review of every segment."""
    run = SegmentationRun(spark, base, params)
    return _write(segments.segment_monthly_review(run.tables, run.clusters, run.tribes), os.path.join(out, "segment_monthly_review"))


def perk_trial_report_job(spark: SparkSession, base: str, out: str, params: SegmentationParams = DEFAULTS) -> DataFrame:
    """Split the users of every segment into two trial groups, store them, and store how the groups compare."""
    run = SegmentationRun(spark, base, params)
    groups = _write(trial.trial_groups(run.clusters), os.path.join(out, "trial_groups"))
    recent = run.tables.with_sessions(run.tables.sessions.where(F.col("session_start") >= ntz_literal(params.trial_since)))
    metrics = profile.all_user_metrics(recent, params.trial_since).select("user_id", *trial.TRIAL_METRICS)
    return _write(trial.trial_report(groups, metrics), os.path.join(out, "trial_report"))


def booking_reconciliation_job(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Store every trip whose records are missing, unbooked or impossible, and log the number of trips per issue."""
    tables = SiteTables.read(spark, base)
    stored = _write(booking_issues(tables.sessions, tables.flights, tables.hotels), os.path.join(out, "booking_issues"))
    for issue, trips in stored.groupBy("issue").count().collect():  # six issues at most
        log.info("%s: %d trips", issue, trips)
    return stored


def raw_ingest_validate(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Load the raw tables under declared schemas, collapse re-delivered sessions,
    quarantine invalid ones and write clean tables.

    A session is rejected when its user_id has no users row or it ends before
    it starts; NULL flags and amounts are kept as data.  All distinct sessions
    are written once, in folders by ``status`` ("kept" or the reason against
    them).  users, flights and hotels pass unchanged.  Returns the clean sessions.
    """
    tables = SiteTables.read(spark, base)
    known = tables.users.select("user_id", F.lit(True).alias("__known"))
    status = (
        F.when(F.col("__known").isNull(), F.lit("unknown_user"))
        .when(F.col("session_end") < F.col("session_start"), F.lit("ends_before_start"))
        .otherwise(F.lit("kept"))
    )
    checked = distinct_sessions(tables.sessions).join(known, "user_id", "left").withColumn("status", status)
    columns, path = schemas.SESSIONS.fieldNames(), os.path.join(out, "sessions")
    checked.select(*columns, "status").write.mode("overwrite").partitionBy("status").parquet(path)
    for name in ("users", "flights", "hotels"):
        _write(getattr(tables, name), os.path.join(out, name))
    stored = spark.read.schema(StructType([*schemas.SESSIONS.fields, StructField("status", StringType())])).parquet(path)
    _write(stored.groupBy("status").count().coalesce(1), os.path.join(out, "ingest_counts"))
    return stored.where("status = 'kept'").select(*columns)
