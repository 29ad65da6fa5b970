"""Keeping the stored profile current as sessions arrive in batches.

Sessions and the metrics of their users are stored in the same buckets by user.
A batch of new session rows is applied in two steps:

1. drop copies within the batch and sessions already in the session store,
   and append the rest to the store (so re-applying a batch changes nothing);
2. add the figures of the new sessions to those of their users, and replace the
   buckets of the batch only.

A bucket whose figures cover fewer sessions than are stored, as a stop can leave it,
is computed anew from its stored sessions instead.

The profile is put together from the metrics when it is read: cohort filter,
user columns and the cohort-wide hotel scaling, whose bounds any batch may move.
So trips are looked up for the new sessions of a batch only, not for the whole history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from journeylens.operators import profile
from journeylens.operators.trips import session_trip_rows
from journeylens.params import DEFAULTS, SegmentationParams
from journeylens.session import materialize
from journeylens.sources import schemas
from journeylens.sources.tables import SiteTables, distinct_sessions


def read_if_present(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        df = reader.parquet(path)
        df.limit(1).count()
        return df
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or one without files
            raise
        return None


class ProfileStore:
    """Session store and per-user metrics kept under one folder, and the profile read from them."""

    def __init__(self, spark: SparkSession, root: str, users: DataFrame, flights: DataFrame, hotels: DataFrame,
                 params: SegmentationParams = DEFAULTS, buckets: int = 16):
        """``buckets`` divides both tables; it must stay the same for a store's whole life."""
        self.spark = spark
        self.root = root
        self.buckets = buckets
        self.users, self.flights, self.hotels = users, flights, hotels
        self.params = params

    @property
    def sessions_path(self) -> str:
        return os.path.join(self.root, "sessions")

    @property
    def metrics_path(self) -> str:
        return os.path.join(self.root, "user_metrics")

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(self.buckets)).cast("int"))

    def add_sessions(self, new: DataFrame) -> None:
        # the hint gathers each bucket into few files, but splits one that a busy account makes large
        self._with_bucket(new).hint("rebalance", "bucket").write.partitionBy("bucket").mode("append").parquet(self.sessions_path)

    def stored_sessions(self, buckets: list[int] | None = None) -> DataFrame:
        """The stored sessions, all or those of some buckets."""
        schema = StructType([*schemas.SESSIONS, StructField("bucket", IntegerType())])
        found = read_if_present(self.spark, self.sessions_path, schema)
        if found is None:
            return self.spark.createDataFrame([], schemas.SESSIONS)
        return (found if buckets is None else found.filter(F.col("bucket").isin(buckets))).drop("bucket")

    def _metrics_of(self, buckets: list[int]) -> DataFrame:
        """The metrics of all users of some buckets, from their stored sessions."""
        tables = SiteTables(self.users, self.stored_sessions(buckets), self.flights, self.hotels)
        return profile.all_user_metrics(tables, self.params.since)

    def _buckets_behind(self) -> set[int]:
        """Buckets whose metrics don't cover all of their stored sessions."""
        found = read_if_present(self.spark, self.metrics_path)
        covered = {} if found is None else dict(found.groupBy("bucket").agg(F.sum("total_sessions")).collect())
        stored = read_if_present(self.spark, self.sessions_path)
        counts = {} if stored is None else dict(stored.groupBy("bucket").count().collect())
        return {bucket for bucket, count in counts.items() if covered.get(bucket) != count}

    def _metrics_with(self, new: DataFrame, buckets: list[int]) -> DataFrame:
        """The metrics of all users of some buckets, from those stored and their ``new`` sessions, which are in the store already."""
        new = self._with_bucket(new).filter(F.col("bucket").isin(buckets)).drop("bucket")
        added = profile.user_activity(session_trip_rows(new, self.flights, self.hotels), self.params.since)
        known = read_if_present(self.spark, self.metrics_path)
        parts = added.drop("total_cancellations")
        if known is not None:
            parts = parts.unionByName(known.filter(F.col("bucket").isin(buckets)).select(parts.columns))
        # one trip may be cancelled in several batches but counts once
        cancelled = self.stored_sessions(buckets).filter("cancellation and trip_id is not null")
        cancelled = cancelled.groupBy("user_id").agg(F.count_distinct("trip_id").alias("total_cancellations"))
        figures = [
            (F.max(f.name) if f.name == "latest_session" else F.sum(f.name)).cast(f.dataType).alias(f.name)
            for f in added.drop("user_id", "total_cancellations").schema
        ]
        count = F.coalesce(F.sum("total_cancellations"), F.lit(0)).alias("total_cancellations")
        merged = parts.unionByName(cancelled, allowMissingColumns=True).groupBy("user_id").agg(*figures, count)
        return profile.with_user_metrics(merged.select(added.columns))

    def apply(self, batch: DataFrame) -> DataFrame:
        """Apply one batch of session rows and return the refreshed profile."""
        incoming = distinct_sessions(batch)
        buckets = {r.bucket for r in self._with_bucket(batch.select("user_id")).select("bucket").distinct().collect()}
        # Copies carry the same user_id, so only the stored sessions of the
        # batch's buckets can repeat one of its sessions.
        key = ["user_id", "session_id"]
        repeated = self.stored_sessions(list(buckets)).select(*key).join(batch.select(*key), key, "left_semi")
        new = materialize(incoming.join(repeated, key, "left_anti"))
        behind = self._buckets_behind()
        if new.limit(1).count():
            self.add_sessions(new)
        metrics = self._metrics_with(new, list(buckets - behind))
        if behind:
            metrics = metrics.unionByName(self._metrics_of(list(behind)))
        metrics = self._with_bucket(metrics).hint("rebalance", "bucket")
        metrics.write.partitionBy("bucket").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(self.metrics_path)
        return self.profile()

    def profile(self) -> DataFrame:
        """The profile of every active user as of the last batch; read it before the next one is applied."""
        metrics = read_if_present(self.spark, self.metrics_path)
        if metrics is None:
            metrics = self._metrics_of([])
        cohort = profile.cohort_from_metrics(metrics, self.users, self.params.more_than)
        return profile.with_hotel_hunter_index(cohort).select(*profile.PROFILE_COLUMNS)
