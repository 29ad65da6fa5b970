"""Shards of nearly equal size, cut at sampled splitters of a sorted key.

Records are ordered by a hash of their text and, among equal texts, by a hash of
their key.  A sample in which a record's chance grows with its size gives
splitters, so that the ranges between them hold about equal bytes; a range that
still has too many records is subdivided with a sample of its own.  One count
for each range tells where it begins in the whole order, and a running sum
inside it gives each record its exact place, without sorting everything in one
task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from journeylens.session import materialize

PER_RANGE = 32  # sampled records for each range
RANGE_ROWS = 2_000_000  # records of a range at most, where they can be told apart
_KEY_BITS = (1 << 24) - 1  # of the order; the other 40 are the text's


def _index(bounds: np.ndarray, values: Column) -> Column:
    """The number of bounds at or below each value."""

    @pandas_udf("int")
    def index(column: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, column, side="right").astype(np.int32))

    return index(values)


def _loads(rows: DataFrame, bounds: np.ndarray) -> tuple[DataFrame, pd.DataFrame]:
    ranged = rows.withColumn("range", _index(bounds, F.col("order")))
    loads = ranged.groupBy("range").agg(
        F.sum("size").alias("load"), F.count(F.lit(1)).alias("rows"), F.min("order").alias("low"), F.max("order").alias("high")
    )
    return ranged, loads.toPandas().sort_values("range", ignore_index=True)  # one row for each range


def _ranges(rows: DataFrame, total: int, count: int, ranges: int) -> tuple[DataFrame, pd.DataFrame]:
    """``rows`` with their ``range``, and the load of each range."""
    uniform = F.pmod(F.xxhash64("order", "key"), F.lit(1 << 40)) / float(1 << 40)
    # a record larger than the sample's step is drawn as many times as it holds steps
    draws = F.floor(F.col("size") * (PER_RANGE * ranges / total) + uniform).cast("int")
    drawn = rows.select("order", draws.alias("draws")).where("draws > 0").toPandas()
    sample = np.sort(np.repeat(drawn["order"].to_numpy(), drawn["draws"].to_numpy()))
    bounds = np.unique(sample[PER_RANGE::PER_RANGE])
    while True:
        ranged, loads = _loads(rows, bounds)
        over = loads[(loads["rows"] > 4 * count / ranges) & (loads["low"] < loads["high"])]
        if over.empty:
            return ranged, loads
        shares = np.zeros(len(bounds) + 1)
        shares[over["range"]] = PER_RANGE * ranges / count  # every record alike this time
        share = F.element_at(F.lit(shares.tolist()), F.col("range") + 1)
        drawn = ranged.where(uniform < share).select("range", "order").toPandas().sort_values(["range", "order"])
        inner = drawn[drawn.groupby("range").cumcount() % PER_RANGE == PER_RANGE // 2]["order"]
        finer = np.unique(np.concatenate([bounds, inner, over["high"]]))
        if len(finer) == len(bounds):
            return ranged, loads
        bounds = finer


def assign_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = 8, together: float = 0.02) -> DataFrame:
    """``key``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row; shards hold nearly equal bytes.

    ``size`` is the text's UTF-8 bytes plus 1.  Slots number a shard's rows from
    0 without gaps.  Equal texts lie side by side in the order that the shards
    are cut from.  Where a border meets such a group, it moves to the group's
    nearer end if that is within ``together`` of a shard's size; a larger group,
    such as a text that a third of all rows share, is cut.

    A null text counts as empty.  Equal rows get a slot each.  An empty table
    gives an empty result.
    """
    filled = F.coalesce(F.col(text), F.lit(""))
    by_key = F.coalesce(F.xxhash64(key), F.lit(0)).bitwiseAND(_KEY_BITS)
    rows = docs.select(
        F.col(key).alias("key"),
        (F.octet_length(filled) + 1).cast("long").alias("size"),
        F.crc32(filled).alias("text_crc32"),
        F.xxhash64(filled).bitwiseAND(~_KEY_BITS).bitwiseOR(by_key).alias("order"),
    )
    rows = materialize(rows)  # some bytes for each text, read several times below
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged, loads = _ranges(rows, max(total, 1), max(count, 1), max(4 * partitions, -(-count // RANGE_ROWS)))

    before = F.lit((loads["load"].cumsum() - loads["load"]).tolist() or [0]), F.lit((loads["rows"].cumsum() - loads["rows"]).tolist() or [0])
    numbers = np.zeros(int(loads["range"].max() if count else 0) + 1, np.int64)
    numbers[loads["range"]] = np.arange(len(loads)) + 1
    at = F.element_at(F.lit(numbers.tolist()), F.col("range") + 1).cast("int")
    inside = Window.partitionBy("range").orderBy("order", "key", "size", "text_crc32")
    placed = ranged.select(
        "key",
        "size",
        "text_crc32",
        F.col("order").bitwiseAND(~_KEY_BITS).alias("group"),
        (F.element_at(before[0], at) + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0))).alias("end"),
        (F.element_at(before[1], at) + F.row_number().over(inside) - 1).alias("number"),
    )
    placed = materialize(placed)
    borders = _borders(placed, total, shards, together)
    shard = F.lit(0)
    for border in borders:
        shard = shard + (F.col("end") - F.col("size") / 2 > border).cast("int")
    placed = placed.withColumn("shard", shard)
    first = {r.shard: r.first for r in placed.groupBy("shard").agg(F.min("number").alias("first")).collect()}
    slot = F.col("number") - F.element_at(F.lit([first.get(i, 0) for i in range(shards)]), F.col("shard") + 1)
    return placed.select(F.col("key").alias(key), "size", "text_crc32", "shard", slot.cast("long").alias("slot"))


def _borders(placed: DataFrame, total: int, shards: int, together: float) -> list[float]:
    """Where in the running size each shard but the last ends."""
    even = [total * i / shards for i in range(1, shards)]
    met = F.lit(False)
    for border in even:
        met = met | ((F.col("end") - F.col("size") < border) & (F.col("end") >= border))
    groups = placed.join(F.broadcast(placed.where(met).select("group").distinct()), "group")  # one for each border at most
    spans = groups.groupBy("group").agg(F.min(F.col("end") - F.col("size")).alias("low"), F.max("end").alias("high")).collect()
    borders = []
    for border in even:
        ends = [e for s in spans if s.low < border < s.high for e in (s.low, s.high)]
        nearest = min(ends, key=lambda e: abs(e - border), default=border)
        borders.append(nearest if abs(nearest - border) <= together * total / shards else border)
    return borders
