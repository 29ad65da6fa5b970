"""Toxicity as a severity on an ordered scale, from sparse text features.

One weight for each telling word or word beginning serves all thresholds: the
chance of severity k or more is a logistic function of the text's weighted sum
less the k-th threshold.  The expected severity is the sum of these chances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField

from journeylens.llm.sampling import sample_each
from journeylens.llm.textarrays import LOWER_A_Z, WORD_BYTES, extend, row_chunks, span_hashes, text_buffers, word_spans

BEGINNINGS = (4, 5, 6)  # bytes of a word that count as features beside the whole word
_FILTER_BITS = 20


@dataclass(frozen=True)
class SeverityModel:
    """Sorted feature hashes with their weights, and the thresholds between the grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, sums: np.ndarray) -> np.ndarray:
        """For each text the chances of severity 1 or more, 2 or more, and so on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - sums[:, None], -50, 50)))


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row and hash of every word, then of the beginnings of longer words."""
    data = LOWER_A_Z[data]
    starts, ends, before = word_spans(data, offsets, WORD_BYTES)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    yield row, span_hashes(data, starts, ends)
    for size in BEGINNINGS:
        longer = ends - starts > size
        yield row[longer], span_hashes(data, starts[longer], starts[longer] + size) ^ np.uint64(size)


def _counted(data: np.ndarray, offsets: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, place in ``known`` and count of the known features of each row."""
    shift = np.uint64(64 - _FILTER_BITS)
    maybe = np.zeros(1 << _FILTER_BITS, bool)
    maybe[known >> shift] = True
    keys = []
    for row, hashes in _features(data, offsets):
        some = np.flatnonzero(maybe[hashes >> shift])
        at = np.minimum(np.searchsorted(known, hashes[some]), max(0, len(known) - 1))
        found = known[at] == hashes[some] if len(known) else np.zeros(0, bool)
        keys.append(row[some][found] * len(known) + at[found])
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    return keys // max(1, len(known)), keys % max(1, len(known)), counts


def _telling(sample: DataFrame, limit: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the features that toxic and clean texts differ most in, and the signs of the difference."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            data, offsets = text_buffers(batch.column(0))
            for a, b in row_chunks(offsets):
                found = list(_features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]))
                row, hashes = (np.concatenate(x) for x in zip(*found))
                order = np.lexsort((row, hashes))
                row, hashes = row[order], hashes[order]
                new = np.append(True, (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1]))[: len(row)]
                row, hashes = row[new], hashes[new]
                leads = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
                bad = toxic[a:b][row].astype(np.int64)
                counts = [np.add.reduceat(x, leads) if len(leads) else x for x in (bad, 1 - bad)]
                yield pa.RecordBatch.from_arrays([pa.array(hashes[leads].view(np.int64)), *map(pa.array, counts)], names=["feature", "toxic", "clean"])

    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    bad, good = sizes.get(True, 0), sizes.get(False, 0)
    if not bad or not good:
        return np.zeros(0, np.uint64), np.zeros(0)
    counts = sample.select("text", "toxic").mapInArrow(count, "feature long, toxic long, clean long").groupBy("feature").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
    share = (F.col("t") + F.col("c")) / (bad + good)
    score = (F.col("t") / bad - F.col("c") / good) / F.sqrt(share * (1 - share) * (1 / bad + 1 / good))
    top = counts.where(share < 1).select("feature", score.alias("score")).where(F.abs("score") >= least)
    rows = top.orderBy(F.desc(F.abs("score")), "feature").limit(limit).toPandas()
    features = rows["feature"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(features)
    return features[order], np.sign(rows["score"].to_numpy(float)[order])


def _fit(row: np.ndarray, column: np.ndarray, value: np.ndarray, grade: np.ndarray, columns: int, steps: int = 1200) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of least penalised loss, by adaptive gradient steps."""
    grades = int(grade.max())
    at_least = np.array([(grade >= k).mean() for k in range(1, grades + 1)])
    state = np.concatenate([np.zeros(columns), np.log((1 - at_least) / at_least)])
    mean, square = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        sums = np.bincount(row, state[column] * value, minlength=len(grade))
        edges = np.concatenate([[-np.inf], state[columns:], [np.inf]])
        with np.errstate(over="ignore"):
            upper, lower = (1 / (1 + np.exp(sums - edges[grade + i])) for i in (1, 0))
        inside = np.maximum(upper - lower, 1e-9)
        pull = (1 - upper - lower) / len(grade)
        slope = np.zeros_like(state)
        slope[:columns] = np.bincount(column, value * pull[row], minlength=columns) + 1e-5 * state[:columns]
        moves = np.bincount(grade + 1, -upper * (1 - upper) / inside, grades + 2) + np.bincount(grade, lower * (1 - lower) / inside, grades + 2)
        slope[columns:] = moves[1:-1] / len(grade)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        state = state - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        state[columns:].sort()
    return state[:columns], state[columns:]


def learn_severity(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    toxic: str = "toxic",
    key: str = "doc_id",
    grades: int = 3,
    sample_per_label: int = 4000,
    features: int = 2000,
) -> SeverityModel:
    """A model from the texts that ``labels`` calls toxic (1) or not (0) by their ``key``; null labels are left out.

    It learns from about ``sample_per_label`` texts of each label, copies left out
    so that their chance words don't look telling.  As the labels
    know no degrees, toxic texts are put into ``grades`` equal groups by how many
    telling words they have; clean texts are grade 0.  Without texts of both
    labels nothing can be learned and every text gets severity 0.
    """
    rows = labels.where(F.col(toxic).isNotNull()).select(F.col(key).alias("key"), (F.col(toxic) > 0).alias("toxic"))
    picked = F.broadcast(sample_each(rows, "toxic", F.col("key"), sample_per_label))  # of bounded size
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sample = texts.join(picked, "key").dropDuplicates(["text", "toxic"]).persist()
    known, signs = _telling(sample, features, least=5.0)
    if not len(known):
        sample.unpersist()
        return SeverityModel(known, np.zeros(0), np.full(grades, np.inf))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, column, counts = _counted(*text_buffers(batch.column(0)), known)
            per_row = np.append(0, np.cumsum(np.bincount(row, minlength=batch.num_rows)))
            lists = [pa.ListArray.from_arrays(pa.array(per_row, pa.int32()), pa.array(x, pa.int32())) for x in (column, counts)]
            yield pa.RecordBatch.from_arrays([batch.column(1), *lists], names=["toxic", "features", "counts"])

    table = sample.select("text", "toxic").mapInArrow(count, "toxic boolean, features array<int>, counts array<int>").toPandas()
    sample.unpersist()
    row = np.repeat(np.arange(len(table)), table["features"].map(len))
    column, counts = (np.concatenate(table[c].to_list()).astype(np.int64) for c in ("features", "counts"))
    bad = table["toxic"].to_numpy(bool)
    telling = np.bincount(row, counts * (signs[column] > 0), minlength=len(table))
    edges = np.unique(np.quantile(telling[bad], np.arange(1, grades) / grades))
    grade = np.where(bad, 1 + np.searchsorted(edges, telling, side="left"), 0)
    grade = np.unique(grade, return_inverse=True)[1]  # a grade that ties left empty is none
    weights, thresholds = _fit(row, column, np.log1p(counts), grade, len(known))
    return SeverityModel(known, weights, thresholds)


def grade_severity(docs: DataFrame, model: SeverityModel, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with the expected ``severity`` (double), the likeliest least ``grade`` and ``toxic``, whether that is 1 or more.

    The grade is the highest that the text reaches with a chance over one half.
    A null or empty text has the severity of a text without telling words.
    Repeated rows are graded alike, an empty table gives an empty one.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        data, offsets = text_buffers(column)
        sums = []
        for a, b in row_chunks(offsets):
            row, at, counts = _counted(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], model.features)
            sums.append(np.bincount(row, (model.weights[at] if len(at) else np.zeros(0)) * np.log1p(counts), minlength=b - a))
        chances = model.chances(np.concatenate(sums))
        grade = (chances > 0.5).sum(1)
        return [pa.array(chances.sum(1)), pa.array(grade, pa.int32()), pa.array(grade > 0)]

    fields = [StructField("severity", DoubleType()), StructField("grade", IntegerType()), StructField("toxic", BooleanType())]
    return extend(docs, text, fields, compute, carry)
