"""Whitening against numpy's covariance, with odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from journeylens.llm.queries import whitened_embeddings
from journeylens.llm.whitening import fit_whitening, whiten

SCHEMA = "vec_id long, vector array<long>"


def _values(count=300, dims=6):
    random = np.random.default_rng(4)
    return np.floor(random.normal(size=(count, dims)) @ random.normal(size=(dims, dims)) * 40).astype(np.int64) + 1_000_000


@pytest.mark.parametrize("scale", [1, 10**9])
def test_whitened_values_have_unit_covariance(spark, scale):
    values = _values() * scale
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (901, [1, None, 1, 1, 1, 1])]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    model = fit_whitening(table, components=4)
    covariance = np.cov(values.T.astype(float), bias=True)
    assert model.count == 300 and model.sums == tuple(int(s) for s in values.astype(object).sum(0))
    assert np.allclose(model.variances, np.linalg.eigvalsh(covariance)[::-1][:4], rtol=1e-9)
    assert np.allclose(model.explained, model.variances / np.trace(covariance)) and model.identity_error < 1e-9
    found = {r.vec_id: r for r in whiten(table, model).collect()}
    assert len(found) == 302 and found[900].whitened is found[901].whitened is found[900].deviation is None
    white = np.array([found[i].whitened for i in range(300)])
    assert np.abs(np.cov(white.T, bias=True) - np.eye(4)).max() < 1e-9 and np.abs(white.mean(0)).max() < 1e-9
    sums = values.astype(object).sum(0)
    want = [int(((300 * v.astype(object) - sums) ** 2).sum()) for v in values]
    assert [found[i].deviation for i in range(300)] == [w if w < 2**63 else None for w in want]


def test_too_little_to_whiten(spark):
    assert fit_whitening(spark.createDataFrame([(1, None)], SCHEMA)) is None
    same = spark.createDataFrame([(1, [3, 4]), (1, [3, 4]), (2, [3, 4])], SCHEMA)
    model = fit_whitening(same)
    assert len(model.variances) == 0
    assert [(r.whitened, r.deviation) for r in whiten(same, model).collect()] == [([], 0)] * 3


def test_all_embeddings_get_all_components(spark, sf0001):
    found = whitened_embeddings(spark, sf0001).toPandas()
    wide = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert wide.shape[1] == 32 and len(wide) == found["n"].iloc[0]
    assert np.abs(np.cov(wide.T, bias=True) - np.eye(32)).max() < 1e-6
    assert found["identity_error"].nunique() == 1 and found["identity_error"].iloc[0] < 1e-6
