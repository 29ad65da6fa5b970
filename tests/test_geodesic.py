"""Geodesic distances: published values, edge cases and an independent Vincenty iteration."""

from __future__ import annotations

import math

import numpy as np
import pytest

from journeylens.functions.geodesic import WGS84_A, WGS84_B, WGS84_F, with_geodesic_km

PUBLISHED = [
    ((0.0, 0.0, 0.0, 1.0), 111.319491),  # one degree of equator
    ((0.0, 0.0, 90.0, 0.0), 10001.965729),  # quarter meridian
    ((-37.9510334167, 144.4248678889, -37.6528211389, 143.9264955278), 54.972271),  # Flinders Peak to Buninyong
    ((-30.0, 0.0, 29.9, 179.8), 19989.832828),  # nearly antipodal example from Karney (2013)
]


def vincenty_km(lat1, lon1, lat2, lon2, iterations=500):
    """Vincenty's inverse iteration; None when it does not converge (nearly antipodal points)."""
    u1 = math.atan((1 - WGS84_F) * math.tan(math.radians(lat1)))
    u2 = math.atan((1 - WGS84_F) * math.tan(math.radians(lat2)))
    big_l = math.radians(lon2 - lon1)
    lam = big_l
    for _ in range(iterations):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(math.cos(u2) * sl, math.cos(u1) * math.sin(u2) - math.sin(u1) * math.cos(u2) * cl)
        if ss == 0:
            return 0.0
        cs = math.sin(u1) * math.sin(u2) + math.cos(u1) * math.cos(u2) * cl
        sig = math.atan2(ss, cs)
        sa = math.cos(u1) * math.cos(u2) * sl / ss
        c2a = 1 - sa * sa
        c2sm = cs - 2 * math.sin(u1) * math.sin(u2) / c2a if c2a else 0.0
        c = WGS84_F / 16 * c2a * (4 + WGS84_F * (4 - 3 * c2a))
        prev = lam
        lam = big_l + (1 - c) * WGS84_F * sa * (sig + c * ss * (c2sm + c * cs * (-1 + 2 * c2sm**2)))
        if abs(lam - prev) < 1e-13:
            break
    else:
        return None
    usq = c2a * (WGS84_A**2 - WGS84_B**2) / WGS84_B**2
    a = 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq)))
    b = usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq)))
    ds = b * ss * (c2sm + b / 4 * (cs * (-1 + 2 * c2sm**2) - b / 6 * c2sm * (-3 + 4 * ss**2) * (-3 + 4 * c2sm**2)))
    return WGS84_B * a * (sig - ds) / 1000


def _distances(spark, rows):
    df = spark.createDataFrame(rows, "id int, a double, b double, c double, d double")
    out = with_geodesic_km(df, "a", "b", "c", "d", name="km").orderBy("id").collect()
    return [r.km for r in out]


def test_published_distances(spark):
    got = _distances(spark, [(i, *p) for i, (p, _) in enumerate(PUBLISHED)])
    for g, (_, want) in zip(got, PUBLISHED):
        assert g == pytest.approx(want, abs=1e-6)


def test_missing_and_coincident_points(spark):
    got = _distances(spark, [(0, None, 0.0, 1.0, 1.0), (1, 0.0, 0.0, 1.0, None), (2, 10.0, 20.0, 10.0, 20.0), (3, 0.0, 0.0, 0.0, 0.0)])
    assert got[0] is None and got[1] is None
    assert got[2] == 0.0 and got[3] == 0.0


def test_equator_and_meridian_edges(spark):
    got = _distances(spark, [(0, 0.0, 0.0, 0.0, 180.0), (1, 0.0, 0.0, 0.0, 179.5), (2, 0.0, 10.0, 0.0, -170.0), (3, 90.0, 0.0, -90.0, 0.0)])
    half_meridian = 20003.931458623585
    assert got[0] == pytest.approx(half_meridian, abs=1e-6)
    assert got[2] == pytest.approx(half_meridian, abs=1e-6)
    assert got[3] == pytest.approx(half_meridian, abs=1e-6)
    assert got[1] < half_meridian


def test_random_pairs_match_vincenty_and_are_symmetric(spark):
    rng = np.random.default_rng(7)
    pts = []
    for i in range(300):
        lat1, lat2 = rng.uniform(-90, 90, 2)
        lon1, lon2 = rng.uniform(-180, 180, 2)
        if i % 3 == 0:  # nearly antipodal pairs, where Vincenty's iteration can fail
            lat2 = float(np.clip(-lat1 + rng.normal(0, 0.3), -90, 90))
            lon2 = lon1 + 180 + rng.normal(0, 0.3)
        pts.append((float(lat1), float(lon1), float(lat2), float(lon2)))
    rows = [(i, *p) for i, p in enumerate(pts)] + [(1000 + i, p[2], p[3], p[0], p[1]) for i, p in enumerate(pts)]
    got = _distances(spark, rows)
    forward, backward = got[: len(pts)], got[len(pts) :]
    checked = 0
    for p, f, b in zip(pts, forward, backward):
        assert f == b
        assert 0 <= f <= 20003.94
        v = vincenty_km(*p)
        if v is not None:
            checked += 1
            assert f == pytest.approx(v, abs=1e-6)
    assert checked > 150
