"""Whitening of embeddings by covariances from sums of squares alone.

The variance of a sum of two dimensions holds their covariance:
var(x + y) = var(x) + var(y) + 2 cov(x, y).  So squares of centred values, added up
for every dimension and every sum of two, give the whole covariance matrix.
Values are whole numbers and centred on the whole part of their mean, which keeps
all sums exact; what the mean has beyond that is taken off at the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

LEAST_SHARE = 1e-12  # of the variance; a component with less is only rounding


@dataclass(frozen=True)
class Whitening:
    """Means and components fitted on ``count`` vectors, components by falling variance."""

    count: int
    sums: tuple[int, ...]
    directions: np.ndarray  # one unit vector in each column
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def _matrix(column: pa.Array) -> np.ndarray:
    return pc.list_flatten(column).to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _exact(values: np.ndarray, power: int) -> np.ndarray:
    """The values, as whole numbers of any size where sums of their powers might not fit 64 bits."""
    most = int(np.abs(values).max(initial=0))
    return values if len(values) * most**power < 2**62 else values.astype(object)


def _squares(centred: np.ndarray) -> np.ndarray:
    """Sums of squares: for each dimension those of itself, then those of its sums with the later ones."""
    centred = _exact(2 * centred, 2) // 2
    own = [(centred[:, i : i + 1] ** 2).sum(0) for i in range(centred.shape[1])]
    pairs = [((centred[:, i : i + 1] + centred[:, i + 1 :]) ** 2).sum(0) for i in range(centred.shape[1])]
    return np.concatenate([part for both in zip(own, pairs) for part in both])


def _totals(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """What ``measure`` gives for each batch of vectors, added up exactly; few numbers, however many vectors."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                total = total + measure(_matrix(batch.column(0))).astype(object)
        entries = [str(t) for t in np.atleast_1d(total)] if np.ndim(total) else []
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(entries))), pa.array(entries, pa.string())], names=["at", "total"])

    parts = vectors.mapInArrow(add_up, "at long, total string")
    rows = parts.groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect()
    return [int(r.total) for r in sorted(rows)]


def fit_whitening(vectors: DataFrame, vector: str = "vector", components: int = 32) -> Whitening | None:
    """Means, components and variances of a column of arrays of whole numbers, all of one length.

    Null vectors and those with null entries take no part.  ``None`` without any
    vector.  Components whose variance is 0 but for rounding are left out, as
    nothing can be scaled to 1 there: equal vectors have none.
    """
    whole = vectors.select(F.col(vector).cast("array<long>").alias("vector")).where("vector is not null and not exists(vector, x -> x is null)")
    totals = _totals(whole, lambda x: np.append(_exact(x, 1).sum(0), len(x)))
    if not totals:
        return None
    *sums, count = totals
    dims = len(sums)
    middle = np.array([s // count for s in sums])
    square = _totals(whole, lambda x: _squares(x - middle))
    rest = [s % count for s in sums]
    variance: dict[tuple[int, int], int] = {}  # times the squared count
    for pair, (i, j) in enumerate((i, j) for i in range(dims) for j in range(i, dims)):
        beyond = rest[i] if i == j else rest[i] + rest[j]
        variance[i, j] = count * square[pair] - beyond**2
    covariance = np.zeros((dims, dims))
    for (i, j), value in variance.items():
        cross = Fraction(value) if i == j else Fraction(value - variance[i, i] - variance[j, j], 2)
        covariance[i, j] = covariance[j, i] = float(cross / count**2)

    values, directions = np.linalg.eigh(covariance)
    kept = np.flatnonzero(values > LEAST_SHARE * max(values.sum(), 0))[::-1][:components]
    values, directions = values[kept], directions[:, kept]
    scaled = directions / np.sqrt(values)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(kept))).max(initial=0.0)
    return Whitening(count, tuple(sums), directions, values, values / np.trace(covariance), float(error))


def whiten(vectors: DataFrame, model: Whitening, vector: str = "vector") -> DataFrame:
    """``vectors`` with ``whitened``, an array with the scaled value of each component, and ``deviation``.

    ``deviation`` is the squared distance from the mean times the squared number
    of fitted vectors, a whole number; null where it is beyond a long.  Vectors
    that are null or hold nulls get null for both.
    """
    count = model.count
    middle = np.array([s // count for s in model.sums])
    rest = np.array([s % count for s in model.sums])
    scaled = model.directions / np.sqrt(model.variances)
    kept = [c for c in vectors.columns if c.lower() not in ("whitened", "deviation")]
    usable = F.when(~F.exists(vector, lambda x: x.isNull()), F.col(vector).cast("array<long>"))
    source = vectors.select(*[F.col(f"`{c}`") for c in kept], usable.alias("_vector"))
    schema = source.drop("_vector").schema.add("whitened", ArrayType(DoubleType())).add("deviation", LongType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(len(kept))
            there = pc.is_valid(column).to_numpy(zero_copy_only=False)
            centred = _matrix(column.drop_null()) - middle if there.any() else np.zeros((0, len(middle)), np.int64)
            white = (centred - rest / count) @ scaled
            edges = np.append(0, np.cumsum(there)) * scaled.shape[1]
            lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(white.reshape(-1)), mask=pa.array(~there))
            far = ((count * centred.astype(float) - rest) ** 2).sum(1)
            exact = centred if far.max(initial=0) < 2**62 else centred.astype(object)
            squares = iter(((count * exact - rest) ** 2).sum(1).tolist())
            distance = [next(squares) if t else None for t in there]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(kept)], lists, pa.array([d if d is not None and d < 2**63 else None for d in distance], pa.int64())], names=[*kept, "whitened", "deviation"]
            )

    return source.mapInArrow(run, schema)
