"""Bounded samples of labelled rows to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sample_each(rows: DataFrame, by: str, key: Column, size: int) -> DataFrame:
    """About ``size`` rows for each value of ``by`` (all, if there are fewer), picked by a hash of ``key``.

    The same rows come out every time.  The values of ``by`` must be few: they
    are counted and their shares broadcast.
    """
    shares = rows.groupBy(F.col(by).alias("_value")).agg((size / F.count(F.lit(1))).alias("_share"))
    chance = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    joined = rows.join(F.broadcast(shares), F.col(by) == F.col("_value"))
    return joined.where(chance < F.col("_share")).drop("_value", "_share")
