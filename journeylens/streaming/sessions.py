"""Streaming jobs over the session feed.

The feed is a folder that receives Parquet files of session rows (late rows
and re-delivered copies included).  Every job keeps its progress and state in
a checkpoint folder, so stopping and restarting it at any point neither loses
nor repeats a session.  Sessions are never dropped for lateness: the
de-duplication state is kept for every session id (RocksDB-backed, on disk)
rather than expired by a watermark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from journeylens.functions.columns import ntz_literal
from journeylens.params import DEFAULTS, SegmentationParams
from journeylens.plans.refresh import ProfileStore
from journeylens.sources import schemas

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ROCKSDB_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
SNAPSHOT_EVERY = 20  # micro-batches
BATCH_BYTES = 1 << 29  # of files in a micro-batch


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state on local disk instead of the JVM heap (only
    when no provider was chosen for the session).

    A micro-batch then stores what it changed instead of the whole state, and looks
    up no key merely to count the rows of the state, unless the session says otherwise.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)
    for name, value in ROCKSDB_CONF.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def session_feed(spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Session rows arriving as Parquet files in ``folder``, whatever their names, under the declared schema.

    A micro-batch takes files in their order up to ``batch_bytes``, but at least one.  Each
    has a fixed cost for its plan, commits and state, so a backlog of small files is read in few.
    A pattern that matches one file reads that file.
    """
    return (
        spark.readStream.schema(schemas.SESSIONS)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_sessions(feed: DataFrame, store: str, checkpoint: str) -> StreamingQuery:
    """Append each new session id to the Parquet session store exactly once.

    Copies are dropped by a de-duplication state keyed by session_id; the file
    sink and the checkpoint make the output exactly-once across restarts.
    """
    use_rocksdb_state(feed.sparkSession)
    return (
        feed.dropDuplicates(["session_id"])
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(store)
    )


def _log_changes(path: str, snapshot_every: int = SNAPSHOT_EVERY, by: tuple[str, ...] = ("user_id",)):
    """Writes the rows that a micro-batch changed to a folder of its own; a replayed batch writes the same one again.

    Every ``snapshot_every``-th folder holds the current rows of all users (or other
    keys ``by``), so readers need none of the folders before it.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        if (epoch + 1) % snapshot_every == 0:
            earlier = read_changes(batch.sparkSession, path, snapshot_every, before=epoch)
            batch = current_values(earlier.unionByName(batch.withColumn("epoch", F.lit(epoch).cast("int"))), by)
        batch.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")

    return write


def read_changes(spark: SparkSession, path: str, snapshot_every: int = SNAPSHOT_EVERY, before: int | None = None) -> DataFrame:
    """The log of changes from its last snapshot on, as it was ``before`` some micro-batch or is now."""
    log = spark.read.parquet(path)
    if before is not None:
        log = log.where(F.col("epoch") < before)
    snapshot = log.where((F.col("epoch") + 1) % snapshot_every == 0).agg(F.max("epoch")).first()[0]
    return log if snapshot is None else log.where(F.col("epoch") >= snapshot)


def current_values(changes: DataFrame, by: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """The current row of each user (or other keys ``by``) from a log of changes: the one of the last micro-batch that has any."""
    values = F.struct(*[c for c in changes.columns if c not in (*by, "epoch")])
    return changes.groupBy(*by).agg(F.max_by(values, "epoch").alias("now")).select(*by, "now.*")


def running_session_counts(feed: DataFrame, since: dt.datetime, table: str, checkpoint: str) -> StreamingQuery:
    """Per-user count of distinct sessions starting at or after ``since``.

    Copies count once however far apart they arrive.  Each micro-batch adds the
    new counts of the users it touched to the log at ``table``, and leaves all
    others alone; ``current_values`` reads the log.
    """
    use_rocksdb_state(feed.sparkSession)
    counts = (
        feed.filter(F.col("session_start") >= ntz_literal(since))
        .select("session_id", "user_id")
        .dropDuplicates(["session_id"])
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("session_count"))
    )
    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_log_changes(table))
        .trigger(availableNow=True)
        .start()
    )


def running_latest_session(feed: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Per-user last session-end date and distinct session count, logged like ``running_session_counts``."""
    use_rocksdb_state(feed.sparkSession)
    latest = (
        feed.select("session_id", "user_id", "session_end")
        .dropDuplicates(["session_id"])
        .groupBy("user_id")
        .agg(F.max(F.to_date("session_end")).alias("latest_session"), F.count(F.lit(1)).alias("sessions"))
    )
    return (
        latest.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_log_changes(table))
        .trigger(availableNow=True)
        .start()
    )


def maintain_profile(feed: DataFrame, store: ProfileStore, checkpoint: str) -> StreamingQuery:
    """Apply each micro-batch of sessions to the stored profile (see ``ProfileStore``).

    Applying a batch twice is harmless, so a batch replayed after a restart
    leaves the profile unchanged.
    """

    def apply(batch: DataFrame, _epoch: int) -> None:
        store.apply(batch)

    return (
        feed.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(apply)
        .trigger(availableNow=True)
        .start()
    )


def active_user_cohort_stream(spark: SparkSession, feed_folder: str, table: str, checkpoint: str,
                              params: SegmentationParams = DEFAULTS) -> DataFrame:
    """Run the running-count stream over what has arrived and return the active users."""
    _run(running_session_counts(session_feed(spark, feed_folder), params.since, table, checkpoint))
    return current_values(read_changes(spark, table)).filter(F.col("session_count") > params.more_than)


def user_latest_session_stream(spark: SparkSession, feed_folder: str, table: str, checkpoint: str) -> DataFrame:
    _run(running_latest_session(session_feed(spark, feed_folder), table, checkpoint))
    return current_values(read_changes(spark, table))


def sessions_stream_ingest(spark: SparkSession, feed_folder: str, store: str, checkpoint: str) -> DataFrame:
    _run(ingest_sessions(session_feed(spark, feed_folder), store, checkpoint))
    return spark.read.schema(schemas.SESSIONS).parquet(store)


def user_profile_stream(spark: SparkSession, feed_folder: str, store: ProfileStore, checkpoint: str) -> DataFrame:
    _run(maintain_profile(session_feed(spark, feed_folder), store, checkpoint))
    return store.profile()
