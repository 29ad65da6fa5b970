"""Invariants of the segmentation stages on the odd copy of the tables
(NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from journeylens.operators import perks, segments
from journeylens.plans.stages import SegmentationRun


@pytest.fixture(scope="module")
def run(spark, data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    return SegmentationRun(spark, odd)


def test_enriched_profile_ranges(run):
    pdf = run.enriched_profile.toPandas()
    assert pdf["user_id"].is_unique
    for col in ("scaled_ads_per_km", "flight_hunter_index", "hotel_hunter_index", "conversion_rate",
                "prefers_flights", "prefers_hotels", "prefers_both", "total_cancellation_rate"):
        assert pdf[col].notna().all(), col
        assert pdf[col].between(0, 1).all(), col
    shares = pdf["flight_discount_proportion"] + pdf["hotel_discount_proportion"] + pdf["both_discount_proportion"]
    assert (shares <= 1 + 1e-12).all()
    assert (pdf["total_usd_spent"] - pdf["total_hotel_usd_spent"] - pdf["total_flight_usd_spent"]).abs().max() < 1e-6


def test_scalers_on_real_features(run):
    mm = run.minmax.toPandas()
    z = run.zscores.toPandas()
    for col in mm.columns[1:]:
        values = mm[col].dropna()
        if values.max() > 0:
            assert values.min() == 0 and values.max() == pytest.approx(1.0)
    for col in z.columns[1:]:
        values = z[col].dropna()
        if values.abs().max() > 0:
            assert values.mean() == pytest.approx(0, abs=1e-9)
            assert (values**2).mean() == pytest.approx(1, rel=1e-9)


def test_every_user_nearest_its_own_centroid(run):
    cols = list(run.z_columns)
    joined = run.zscores.join(run.clusters, "user_id").filter(F.col("cluster").isNotNull()).toPandas()
    x = joined[cols].to_numpy(dtype=float)
    centres = np.stack([np.array(c) for c in run.fixed_seed_fit.centroids if c is not None])
    d = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), joined["cluster"].to_numpy()]
    assert (own <= d.min(axis=1) + 1e-9).all()
    assert np.allclose(own, joined["distance_sq"].to_numpy(), rtol=1e-9, atol=1e-12)


def test_sizes_and_offers_add_up(run):
    sizes = segments.segment_sizes(run.clusters, run.params.k).toPandas()
    assert sizes["share"].sum() == pytest.approx(1.0)
    offers = perks.user_perk_offers(run.clusters, run.perk_catalog)
    clustered = run.clusters.filter(F.col("cluster").isNotNull()).count()
    per_cluster = {r.cluster: r["count"] for r in run.perk_catalog.groupBy("cluster").count().collect()}
    expected = sum(per_cluster.get(int(c), 0) * int(n) for c, n in zip(sizes["cluster"], sizes["users"]))
    assert offers.count() == expected
    assert offers.select("user_id", "perk_id").distinct().count() == offers.count()
    counts = perks.perk_offer_counts(offers, run.perk_catalog).toPandas()
    assert len(counts) == 20 and counts["users"].sum() == offers.count()
    assert clustered == sizes["users"].sum()
