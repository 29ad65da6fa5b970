"""The chain of stages from raw tables to segments, built once per run.

``SegmentationRun`` holds lazily built DataFrames for each stage so that a job
needing several of them plans them from one place.  Only the clustering fit
runs eagerly (it iterates); its input is checkpointed first.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from journeylens.functions.columns import ntz_literal
from journeylens.operators import correlation, features, kmeans, profile, segments
from journeylens.operators.distance import (
    ads_per_km_bounds,
    user_distance_flown,
    with_ads_per_km,
    with_flight_hunter_index,
    with_scaled_ads_per_km,
)
from journeylens.params import CORRELATION_FEATURES, DEFAULTS, SegmentationParams
from journeylens.sources.schemas import ENRICHED_PROFILE
from journeylens.session import materialize
from journeylens.sources.tables import SiteTables, read_table

ENRICHED_COLUMNS = tuple(f.name for f in ENRICHED_PROFILE.fields)


class SegmentationRun:
    """Stages of one segmentation run over the tables in ``base``."""

    def __init__(self, spark: SparkSession, base: str, params: SegmentationParams = DEFAULTS, tables: SiteTables | None = None):
        self.spark = spark
        self.base = base
        self.params = params
        self.tables = tables if tables is not None else SiteTables.read(spark, base)

    # -- profile -------------------------------------------------------------
    @cached_property
    def all_metrics(self) -> DataFrame:
        """Per-user metrics of every user with sessions, from one pass over the sessions.

        Checkpointed: it is one row per user (far smaller than the sessions it
        summarises) and the cohort, the cohort-wide bounds and the scoring of
        users outside the cohort all read it.
        """
        return materialize(profile.all_user_metrics(self.tables, self.params.since))

    @cached_property
    def cohort_metrics(self) -> DataFrame:
        """Cohort users with all raw metrics and user attributes."""
        return profile.cohort_from_metrics(self.all_metrics, self.tables.users, self.params.more_than)

    @cached_property
    def cohort_sessions(self) -> DataFrame:
        """Cohort users with what sessions alone tell: latest session and discounts, planned without any trip."""
        metrics = profile.session_metrics(self.tables, self.params.since)
        return profile.cohort_from_metrics(metrics, self.tables.users, self.params.more_than)

    @cached_property
    def profile_stage(self) -> DataFrame:
        return profile.with_hotel_hunter_index(self.cohort_metrics)

    @cached_property
    def user_profile(self) -> DataFrame:
        return self.profile_stage.select(*profile.PROFILE_COLUMNS)

    # -- distance ------------------------------------------------------------
    @cached_property
    def distance_flown(self) -> DataFrame:
        """Distance sums for every user with a users row (not only the cohort), checkpointed."""
        return materialize(user_distance_flown(self.tables, self.tables.users))

    @cached_property
    def ads_stage(self) -> DataFrame:
        return with_scaled_ads_per_km(with_ads_per_km(self.profile_stage, self.distance_flown))

    @cached_property
    def enriched_stage(self) -> DataFrame:
        """Enriched profile plus age and recency, checkpointed as the input of every feature stage."""
        return materialize(features.with_age_recency(with_flight_hunter_index(self.ads_stage), self.params.as_of))

    @cached_property
    def enriched_profile(self) -> DataFrame:
        return self.enriched_stage.select(*ENRICHED_COLUMNS)

    # -- features ------------------------------------------------------------
    @cached_property
    def age_recency(self) -> DataFrame:
        return features.with_age_recency(self.cohort_sessions, self.params.as_of).select(
            "user_id", "age", "days_since_last_session"
        )

    @cached_property
    def segmentation_features(self) -> DataFrame:
        return features.segmentation_features(self.enriched_stage, self.params.features)

    @cached_property
    def feature_statistics(self) -> DataFrame:
        return features.feature_statistics(self.segmentation_features, self.params.features)

    @cached_property
    def zscores(self) -> DataFrame:
        return features.features_zscore(self.segmentation_features, self.params.features)

    @cached_property
    def minmax(self) -> DataFrame:
        with_sessions = self.enriched_stage.select(
            "user_id", *[F.col(f).cast("double").alias(f) for f in self.params.features], F.col("total_sessions").cast("double")
        )
        return features.features_minmax(with_sessions, self.params.features + ("total_sessions",))

    @property
    def z_columns(self) -> tuple[str, ...]:
        return tuple(f"{f}_zscaled" for f in self.params.features)

    @cached_property
    def correlation(self) -> DataFrame:
        return correlation.feature_correlation(self.segmentation_features, CORRELATION_FEATURES)

    # -- clustering ----------------------------------------------------------
    @cached_property
    def clustering_input(self) -> DataFrame:
        return kmeans.clustering_input(self.zscores, self.z_columns)

    @cached_property
    def fixed_seed_fit(self) -> kmeans.KMeansFit:
        with kmeans.in_memory(self.clustering_input) as data:
            return kmeans.kmeans_fixed_seeds(data, self.z_columns, (self.params.k,), self.params.max_assignments)[0]

    @cached_property
    def clusters(self) -> DataFrame:
        """user_id, cluster, distance_sq for every cohort user (NULL when left out of the fit)."""
        assigned = kmeans.assign(self.clustering_input, self.fixed_seed_fit.centroids)
        return kmeans.with_cohort_rows(self.zscores, assigned)

    @cached_property
    def clusters_mllib(self) -> DataFrame:
        p = self.params
        with kmeans.in_memory(self.clustering_input) as data:
            centroids = kmeans.kmeans_restarts(data, self.z_columns, (p.k,), p.restarts, p.max_assignments)[0]
        assigned = kmeans.assign(self.clustering_input, centroids)
        return kmeans.renumber_by_smallest_user(kmeans.with_cohort_rows(self.zscores, assigned)).select("user_id", "cluster")

    @cached_property
    def members(self) -> DataFrame:
        """Enriched profile (with age) of clustered users, with their cluster."""
        return segments.clustered(self.enriched_stage, self.clusters)

    # -- perks ---------------------------------------------------------------
    @cached_property
    def perk_catalog(self) -> DataFrame:
        from journeylens.operators.perks import perk_catalog_normalized

        return perk_catalog_normalized(read_table(self.spark, self.base, "perks"))

    @cached_property
    def tribes(self) -> DataFrame:
        return read_table(self.spark, self.base, "tribes")

    # -- scoring by the fitted segmentation -----------------------------------
    def scored_clusters(self, metrics: DataFrame, flown: DataFrame) -> DataFrame:
        """user_id and cluster of users with ``metrics`` and distances ``flown``, by the
        cohort's scaling constants and the fitted centroids."""
        p = self.params
        users = self.tables.users.select("user_id", "birthdate", "home_airport_lat", "home_airport_lon")
        hotel = profile.with_hotel_hunter_index(metrics.join(users, "user_id"), profile.hotel_ads_bounds(self.cohort_metrics))
        scaled = with_scaled_ads_per_km(with_ads_per_km(hotel, flown), ads_per_km_bounds(self.ads_stage))
        enriched = features.with_age_recency(with_flight_hunter_index(scaled), p.as_of)
        raw = features.segmentation_features(enriched, p.features)
        z = features.features_zscore(raw, p.features, stats=self.feature_statistics)
        data = kmeans.complete_vectors(z, self.z_columns)
        assigned = kmeans.assign(data, self.fixed_seed_fit.centroids)
        return z.select("user_id").join(assigned.select("user_id", "cluster"), "user_id", "left")

    def outside_cohort_clusters(self) -> DataFrame:
        """Users with sessions but outside the cohort, scored like its members."""
        return self.scored_clusters(self.all_metrics.filter(F.col("sessions_since") <= self.params.more_than), self.distance_flown)

    def segment_moves(self, since: dt.datetime) -> DataFrame:
        """user_id, from_cluster and to_cluster of every clustered user.

        ``from_cluster`` is the segment that the sessions before ``since`` alone
        would have given the user, NULL if there are none.
        """
        members = self.clusters.where("cluster is not null").select("user_id", F.col("cluster").alias("to_cluster"))
        earlier = self.tables.with_sessions(self.tables.sessions.where(F.col("session_start") < ntz_literal(since)))
        metrics = materialize(profile.all_user_metrics(earlier, self.params.since).join(members, "user_id", "left_semi"))
        former = self.scored_clusters(metrics, user_distance_flown(earlier, self.tables.users))
        return members.join(former.withColumnRenamed("cluster", "from_cluster"), "user_id", "left").select("user_id", "from_cluster", "to_cluster")
