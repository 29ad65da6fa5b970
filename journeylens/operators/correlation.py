"""Pearson correlation of the segmentation features and the redundancy screen."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from journeylens.functions.columns import spread


def feature_correlation(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Long-form correlation matrix: feature_a, feature_b, corr for every ordered pair.

    MLlib's ``Correlation.corr`` accumulates the covariance matrix in one
    distributed tree aggregate with precompiled code; only the
    features x features matrix reaches the driver.  A constant column (zero
    population deviation) has no correlation (NULL); the diagonal is exactly
    1 otherwise and values are clamped to [-1, 1] against rounding.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    spark = df.sparkSession
    data = df.select(*[F.col(c).cast("double") for c in columns]).na.drop()
    deviations = data.agg(*[spread(F.stddev_pop, F.col(c)).alias(c) for c in columns]).first()
    rows = []
    if deviations is not None and data.limit(2).count() > 1:
        vectors = VectorAssembler(inputCols=list(columns), outputCol="__features").transform(data)
        matrix = Correlation.corr(vectors, "__features", "pearson").first()[0].toArray()
    else:
        matrix = None
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            varies = deviations is not None and (deviations[a] or 0) > 0 and (deviations[b] or 0) > 0
            if not varies or matrix is None:
                value = None
            elif i == j:
                value = 1.0
            else:
                raw = float(matrix[i][j])
                value = None if math.isnan(raw) else min(1.0, max(-1.0, raw))
            rows.append((a, b, value))
    return spark.createDataFrame(rows, "feature_a string, feature_b string, corr double")


def high_correlation_pairs(corr: DataFrame, columns: tuple[str, ...], threshold: float) -> DataFrame:
    """Unordered pairs of distinct features with |corr| > threshold, strongest first.

    feature_a is the earlier feature in ``columns``; ties are broken by
    feature order.  Features are reported, never dropped.
    """
    spark = corr.sparkSession
    order = spark.createDataFrame(list(enumerate(columns)), "pos int, name string")
    pa = F.broadcast(order.withColumnsRenamed({"pos": "pos_a", "name": "feature_a"}))
    pb = F.broadcast(order.withColumnsRenamed({"pos": "pos_b", "name": "feature_b"}))
    return (
        corr.join(pa, "feature_a")
        .join(pb, "feature_b")
        .filter((F.col("pos_a") < F.col("pos_b")) & F.col("corr").isNotNull() & (F.abs("corr") > threshold))
        .select("feature_a", "feature_b", F.abs("corr").alias("abs_corr"), "pos_a", "pos_b")
        .orderBy(F.desc("abs_corr"), "pos_a", "pos_b")
        .drop("pos_a", "pos_b")
    )
