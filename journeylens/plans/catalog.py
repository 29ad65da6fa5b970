"""Entry points: one function per result, each taking (spark, base folder).

Every function reads the site tables from ``base`` (``<base>/<table>.parquet``)
with the default parameters and returns a lazy DataFrame; only the clustering
fits run eagerly.  Use ``SegmentationRun`` directly to share stages between
several results or to change parameters.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeylens.functions.columns import zero_if_null
from journeylens.operators import (
    affinity,
    churn,
    cohort,
    correlation,
    detail,
    discount_lift,
    distance,
    features,
    kmeans,
    nearby,
    patterns,
    perks,
    profile,
    retention,
    returning,
    segments,
    separation,
    stays,
)
from journeylens.params import CORRELATION_FEATURES, DEFAULTS
from journeylens.plans.stages import SegmentationRun
from journeylens.sources.tables import SiteTables, read_table


def _run(spark: SparkSession, base: str) -> SegmentationRun:
    return SegmentationRun(spark, base)


# -- cohort ------------------------------------------------------------------
def active_user_cohort(spark: SparkSession, base: str) -> DataFrame:
    sessions = read_table(spark, base, "sessions")
    return cohort.active_user_cohort(sessions, DEFAULTS.since, DEFAULTS.more_than)


def user_session_counts(spark: SparkSession, base: str) -> DataFrame:
    return cohort.user_session_counts(read_table(spark, base, "sessions"), DEFAULTS.since)


def active_user_count_approx(spark: SparkSession, base: str) -> DataFrame:
    return cohort.active_user_count_approx(read_table(spark, base, "sessions"), DEFAULTS.since)


# -- session extract ------------------------------------------------------------
def session_trip_detail(spark: SparkSession, base: str) -> DataFrame:
    return detail.session_trip_detail(SiteTables.read(spark, base), DEFAULTS)


def session_trip_page(spark: SparkSession, base: str) -> DataFrame:
    return detail.session_trip_page(session_trip_detail(spark, base), DEFAULTS.page_limit, DEFAULTS.page_offset)


def session_trip_page_after(spark: SparkSession, base: str) -> DataFrame:
    return detail.session_trip_pages(session_trip_detail(spark, base), DEFAULTS.page_limit)


def signup_retention(spark: SparkSession, base: str) -> DataFrame:
    return retention.signup_retention(read_table(spark, base, "users"), read_table(spark, base, "sessions"))


def user_churn_curve(spark: SparkSession, base: str) -> DataFrame:
    return churn.user_churn_curve(read_table(spark, base, "users"), read_table(spark, base, "sessions"), DEFAULTS.as_of.date())


# -- trips ------------------------------------------------------------------------
def last_trip_before_session(spark: SparkSession, base: str) -> DataFrame:
    return returning.last_trip_before_session(read_table(spark, base, "sessions"))


def overlapping_stays(spark: SparkSession, base: str) -> DataFrame:
    return stays.overlapping_stays(read_table(spark, base, "sessions"), read_table(spark, base, "hotels"))


def nearby_destinations(spark: SparkSession, base: str) -> DataFrame:
    return nearby.nearby_destinations(read_table(spark, base, "flights"))


def destination_sequences(spark: SparkSession, base: str) -> DataFrame:
    tables = SiteTables.read(spark, base)
    return patterns.destination_sequences(tables.users, tables.sessions, tables.flights)


def booking_rules(spark: SparkSession, base: str) -> DataFrame:
    tables = SiteTables.read(spark, base)
    return patterns.booking_rules(tables.sessions, tables.flights, tables.hotels)


# -- per-user metrics -----------------------------------------------------------
def user_spend_summary(spark: SparkSession, base: str) -> DataFrame:
    return profile.user_spend_summary(_run(spark, base).cohort_metrics)


def user_scaled_hotel_ads(spark: SparkSession, base: str) -> DataFrame:
    return profile.user_scaled_hotel_ads(_run(spark, base).profile_stage)


def user_discount_metrics(spark: SparkSession, base: str) -> DataFrame:
    return profile.user_discount_metrics(_run(spark, base).cohort_sessions)


def user_booking_metrics(spark: SparkSession, base: str) -> DataFrame:
    return profile.user_booking_metrics(_run(spark, base).cohort_metrics)


def user_behavior_indices(spark: SparkSession, base: str) -> DataFrame:
    return profile.user_behavior_indices(_run(spark, base).cohort_metrics)


def user_latest_session(spark: SparkSession, base: str) -> DataFrame:
    return profile.user_latest_session(_run(spark, base).cohort_sessions)


def hotel_hunter_index(spark: SparkSession, base: str) -> DataFrame:
    return profile.hotel_hunter_index(_run(spark, base).profile_stage)


def user_profile(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).user_profile


# -- distance -------------------------------------------------------------------
def trip_geodesic_distance(spark: SparkSession, base: str) -> DataFrame:
    tables = SiteTables.read(spark, base)
    return distance.trip_geodesic_distance(tables, detail.cohort_users(tables, DEFAULTS))


def user_distance_flown(spark: SparkSession, base: str) -> DataFrame:
    tables = SiteTables.read(spark, base)
    users = detail.cohort_users(tables, DEFAULTS)
    flown = distance.user_distance_flown(tables, tables.users)
    return users.join(flown, "user_id", "left").select("user_id", zero_if_null(F.col("distance_sum")).alias("distance_km"))


def route_geodesic_distance(spark: SparkSession, base: str) -> DataFrame:
    return distance.route_geodesic_distance(SiteTables.read(spark, base))


def user_ads_per_km(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).ads_stage.select("user_id", "ads_per_km", "scaled_ads_per_km")


def flight_hunter_index(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).enriched_profile


# -- features -------------------------------------------------------------------
def user_age_recency(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).age_recency


def cohort_mean_age(spark: SparkSession, base: str) -> DataFrame:
    return features.cohort_mean_age(_run(spark, base).age_recency)


def segmentation_features(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).segmentation_features


def features_minmax(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).minmax


def features_zscore(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).zscores


def feature_scaling_params(spark: SparkSession, base: str) -> DataFrame:
    return features.feature_scaling_params(_run(spark, base).segmentation_features, DEFAULTS.features)


def feature_correlation(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).correlation


def high_correlation_pairs(spark: SparkSession, base: str) -> DataFrame:
    run = _run(spark, base)
    return correlation.high_correlation_pairs(run.correlation, CORRELATION_FEATURES, DEFAULTS.correlation_threshold)


# -- clustering -----------------------------------------------------------------
def kmeans_segments(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).clusters


def kmeans_segments_mllib(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).clusters_mllib


def kmeans_elbow(spark: SparkSession, base: str) -> DataFrame:
    """Inertia for each k of the sweep; the models of all k advance in the same passes."""
    run = _run(spark, base)
    with kmeans.in_memory(run.clustering_input) as data:
        fits = kmeans.kmeans_fixed_seeds(data, run.z_columns, DEFAULTS.elbow_ks, DEFAULTS.max_assignments)
        found = kmeans.inertias(data, [fit.centroids for fit in fits])
    return spark.createDataFrame(list(zip(DEFAULTS.elbow_ks, found)), "k int, inertia double")


def kmeans_elbow_mllib(spark: SparkSession, base: str) -> DataFrame:
    """The same from randomised restarts."""
    run = _run(spark, base)
    with kmeans.in_memory(run.clustering_input) as data:
        models = kmeans.kmeans_restarts(data, run.z_columns, DEFAULTS.elbow_ks, DEFAULTS.restarts, DEFAULTS.max_assignments)
        found = kmeans.inertias(data, models)
    return spark.createDataFrame(list(zip(DEFAULTS.elbow_ks, found)), "k int, inertia double")


def segment_assign_new_users(spark: SparkSession, base: str) -> DataFrame:
    return _run(spark, base).outside_cohort_clusters()


# -- segment reports ------------------------------------------------------------
def segment_feature_means(spark: SparkSession, base: str) -> DataFrame:
    run = _run(spark, base)
    return segments.segment_feature_means(run.zscores, run.clusters, run.z_columns)


def segment_preferences(spark: SparkSession, base: str) -> DataFrame:
    return segments.segment_preferences(_run(spark, base).members)


def segment_behavior(spark: SparkSession, base: str) -> DataFrame:
    return segments.segment_behavior(_run(spark, base).members)


def segment_spend(spark: SparkSession, base: str) -> DataFrame:
    return segments.segment_spend(_run(spark, base).members)


def segment_discounts(spark: SparkSession, base: str) -> DataFrame:
    return segments.segment_discounts(_run(spark, base).members)


def segment_demographics(spark: SparkSession, base: str) -> DataFrame:
    return segments.segment_demographics(_run(spark, base).members)


def segment_engagement(spark: SparkSession, base: str) -> DataFrame:
    return segments.segment_engagement(_run(spark, base).members)


def segment_sizes(spark: SparkSession, base: str) -> DataFrame:
    return segments.segment_sizes(_run(spark, base).clusters, DEFAULTS.k)


def segment_silhouette(spark: SparkSession, base: str) -> DataFrame:
    run = _run(spark, base)
    return separation.segment_silhouette(run.zscores, run.clusters, run.z_columns)


def segment_discount_lift(spark: SparkSession, base: str) -> DataFrame:
    run = _run(spark, base)
    return discount_lift.segment_discount_lift(run.tables.sessions, run.clusters)


def segment_rule_labels(spark: SparkSession, base: str) -> DataFrame:
    run = _run(spark, base)
    return segments.segment_rule_labels(run.minmax, run.clusters)


def user_rule_label(spark: SparkSession, base: str) -> DataFrame:
    run = _run(spark, base)
    return segments.user_rule_label(run.clusters, segments.segment_rule_labels(run.minmax, run.clusters))


# -- perks ----------------------------------------------------------------------
def perk_catalog_normalized(spark: SparkSession, base: str) -> DataFrame:
    return perks.perk_catalog_normalized(read_table(spark, base, "perks"))


def user_primary_perk(spark: SparkSession, base: str) -> DataFrame:
    run = _run(spark, base)
    return perks.user_primary_perk(run.clusters, run.tribes, run.perk_catalog)


def user_perk_offers(spark: SparkSession, base: str) -> DataFrame:
    run = _run(spark, base)
    return perks.user_perk_offers(run.clusters, run.perk_catalog)


def perk_offer_counts(spark: SparkSession, base: str) -> DataFrame:
    run = _run(spark, base)
    return perks.perk_offer_counts(perks.user_perk_offers(run.clusters, run.perk_catalog), run.perk_catalog)


def user_perk_affinity(spark: SparkSession, base: str) -> DataFrame:
    return affinity.user_perk_affinity(_run(spark, base).user_profile)


# -- stored jobs ------------------------------------------------------------------
def _out(spark: SparkSession, job: str, base: str) -> str:
    """Output folder of ``job`` for the tables in ``base`` (one per input folder)."""
    import hashlib
    import os

    from journeylens.plans.jobs import output_root

    tag = hashlib.sha1(os.path.abspath(base).encode()).hexdigest()[:12]
    return os.path.join(output_root(spark), job, tag)


def user_profile_job(spark: SparkSession, base: str) -> DataFrame:
    from journeylens.plans import jobs

    return jobs.user_profile_job(spark, base, _out(spark, "user_profile_job", base))


def session_extract_job(spark: SparkSession, base: str) -> DataFrame:
    from journeylens.plans import jobs

    return jobs.session_extract_job(spark, base, _out(spark, "session_extract_job", base)).select(
        "session_id", "user_id", "trip_id"
    )


def enriched_profile_job(spark: SparkSession, base: str) -> DataFrame:
    from journeylens.plans import jobs

    return jobs.enriched_profile_job(spark, base, _out(spark, "enriched_profile_job", base))


def profile_csv_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    from journeylens.plans import jobs

    return jobs.profile_csv_roundtrip(spark, base, _out(spark, "profile_csv_roundtrip", base))


def segment_report_job(spark: SparkSession, base: str) -> DataFrame:
    from journeylens.plans import jobs

    return jobs.segment_report_job(spark, base, _out(spark, "segment_report_job", base))


def perk_assignment_job(spark: SparkSession, base: str) -> DataFrame:
    from journeylens.plans import jobs

    return jobs.perk_assignment_job(spark, base, _out(spark, "perk_assignment_job", base))


def segment_spend_quantiles(spark: SparkSession, base: str) -> DataFrame:
    from journeylens.plans import jobs

    return jobs.segment_spend_quantiles_job(spark, base, _out(spark, "segment_spend_quantiles", base))


def profile_history(spark: SparkSession, base: str) -> DataFrame:
    from journeylens.plans import jobs

    return jobs.profile_history_job(spark, base, _out(spark, "profile_history", base))


def user_destination_suggestions(spark: SparkSession, base: str) -> DataFrame:
    from journeylens.plans import jobs

    return jobs.destination_suggestions_job(spark, base, _out(spark, "user_destination_suggestions", base))


def churn_risk_job(spark: SparkSession, base: str) -> DataFrame:
    from journeylens.plans import jobs

    return jobs.churn_risk_job(spark, base, _out(spark, "churn_risk_job", base))


def segment_migration_job(spark: SparkSession, base: str) -> DataFrame:
    from journeylens.plans import jobs

    return jobs.segment_migration_job(spark, base, _out(spark, "segment_migration_job", base))


def segment_monthly_review_job(spark: SparkSession, base: str) -> DataFrame:
    from journeylens.plans import jobs

    return jobs.segment_monthly_review_job(spark, base, _out(spark, "segment_monthly_review_job", base))


def perk_trial_report_job(spark: SparkSession, base: str) -> DataFrame:
    from journeylens.plans import jobs

    return jobs.perk_trial_report_job(spark, base, _out(spark, "perk_trial_report_job", base))


def booking_reconciliation_job(spark: SparkSession, base: str) -> DataFrame:
    from journeylens.plans import jobs

    return jobs.booking_reconciliation_job(spark, base, _out(spark, "booking_reconciliation_job", base))


def segment_feature_matrix(spark: SparkSession, base: str) -> DataFrame:
    from journeylens.plans import jobs

    return jobs.segment_feature_matrix(_run(spark, base))


def raw_ingest_validate(spark: SparkSession, base: str) -> DataFrame:
    from journeylens.plans import jobs

    return jobs.raw_ingest_validate(spark, base, _out(spark, "raw_ingest_validate", base))


# -- streams (the session table's folder is the feed) ------------------------------
def _feed(base: str) -> str:
    """The session table, be it a file or a folder; a stream takes a single file only as a pattern."""
    return f"{base}/sessions.parque[t]"


def _stream_run(spark: SparkSession, job: str, base: str) -> str:
    """A folder for this run alone, as the checkpoint of another would hide changed input."""
    return f"{_out(spark, job, base)}/{uuid.uuid4().hex}"


def sessions_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    from journeylens.streaming import sessions

    out = _stream_run(spark, "sessions_stream_ingest", base)
    return sessions.sessions_stream_ingest(spark, _feed(base), f"{out}/store", f"{out}/checkpoint")


def active_user_cohort_stream(spark: SparkSession, base: str) -> DataFrame:
    from journeylens.streaming import sessions

    out = _stream_run(spark, "active_user_cohort_stream", base)
    return sessions.active_user_cohort_stream(spark, _feed(base), f"{out}/counts", f"{out}/checkpoint")


def user_latest_session_stream(spark: SparkSession, base: str) -> DataFrame:
    from journeylens.streaming import sessions

    out = _stream_run(spark, "user_latest_session_stream", base)
    return sessions.user_latest_session_stream(spark, _feed(base), f"{out}/latest", f"{out}/checkpoint")


def user_inactivity_stream(spark: SparkSession, base: str) -> DataFrame:
    from journeylens.streaming import inactivity

    out = _stream_run(spark, "user_inactivity_stream", base)
    return inactivity.user_inactivity_stream(spark, _feed(base), f"{out}/activity", f"{out}/checkpoint")


def user_profile_stream(spark: SparkSession, base: str) -> DataFrame:
    from journeylens.plans.refresh import ProfileStore
    from journeylens.streaming import sessions

    out = _stream_run(spark, "user_profile_stream", base)
    tables = SiteTables.read(spark, base)
    store = ProfileStore(spark, f"{out}/store", tables.users, tables.flights, tables.hotels)
    return sessions.user_profile_stream(spark, _feed(base), store, f"{out}/checkpoint")
