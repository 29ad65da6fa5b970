"""Loading the raw site tables under their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from journeylens.sources import schemas


def table_path(base: str, name: str) -> str:
    """Location of one table: ``<base>/<name>.parquet``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(base, name))


def distinct_sessions(sessions: DataFrame) -> DataFrame:
    """One row per session_id.

    Re-delivered sessions are exact copies (rows sharing a session_id are
    identical), so dropping duplicate rows is exact.  Whole-row ``distinct``
    plans as a hash aggregate with every column as key -- keeping "any row per
    session_id" would need a sort-based aggregate over the string columns.
    Each map task collapses its own copies before the shuffle, so even a
    session delivered millions of times moves one row per task.
    """
    return sessions.distinct()


@dataclass(frozen=True)
class SiteTables:
    """The four raw tables of the booking site."""

    users: DataFrame
    sessions: DataFrame
    flights: DataFrame
    hotels: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base: str) -> "SiteTables":
        return cls(
            users=read_table(spark, base, "users"),
            sessions=read_table(spark, base, "sessions"),
            flights=read_table(spark, base, "flights"),
            hotels=read_table(spark, base, "hotels"),
        )

    def with_sessions(self, sessions: DataFrame) -> "SiteTables":
        return SiteTables(self.users, sessions, self.flights, self.hotels)
