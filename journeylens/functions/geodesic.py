"""Shortest distance between two points on the WGS-84 ellipsoid, as a Spark column.

The inverse geodesic problem is solved on the auxiliary sphere with
Vincenty's 1975 series for the longitude and length corrections.  Instead
of Vincenty's fixed-point iteration on the sphere longitude, which fails to
converge for nearly antipodal points, the start azimuth is found by bisection
(the approach of Karney, J. Geodesy 2013): after putting the two points in a
canonical position, the ellipsoid longitude reached at the target latitude is
non-decreasing in the start azimuth, so 64 halvings pin the azimuth to machine
precision for every pair of points.

The loop runs inside ``F.aggregate`` over a fixed sequence, so the whole solver
is one JVM expression; callers apply it to distinct routes only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# WGS-84 semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
WGS84_B = WGS84_A * (1 - WGS84_F)
BISECTION_STEPS = 64


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element transform).

    Inside the bisection loop this keeps each intermediate from being copied
    into every expression that uses it."""
    return F.transform(F.array(value), body)[0]


def _longitude_and_length(alpha1: Column, trig: dict[str, Column], sign: Column, with_length: bool):
    """Ellipsoid longitude difference (and, if asked, length in m) of the
    geodesic that leaves reduced latitude b1 with azimuth alpha1 and meets
    reduced latitude b2; ``trig`` holds the sines and cosines of b1 and b2.

    ``sign`` +1 takes the first crossing of b2 heading north, -1 the crossing
    heading south (needed only when both points lie on the equator).  Returns
    a struct with fields ``lon`` and ``length``.
    """
    f = WGS84_F
    sb1, cb1, sb2, cb2 = trig["sb1"], trig["cb1"], trig["sb2"], trig["cb2"]
    one, two = F.lit(1.0), F.lit(2.0)

    def stage1(a):
        sa1, ca1 = F.sin(a), F.cos(a)
        return F.struct(
            (sa1 * cb1).alias("salp0"),  # Clairaut's constant
            F.atan2(sb1, ca1 * cb1).alias("sig1"),
            (sign * F.sqrt(F.greatest(ca1 * cb1 * ca1 * cb1 + cb2 * cb2 - cb1 * cb1, F.lit(0.0)))).alias("x2"),
        )

    def stage2(p):
        salp0, sig1 = p["salp0"], p["sig1"]
        sig2 = F.atan2(sb2, p["x2"])
        calp0sq = one - salp0 * salp0
        return F.struct(
            salp0.alias("salp0"),
            calp0sq.alias("calp0sq"),
            (sig2 - sig1).alias("sig"),
            F.cos(sig1 + sig2).alias("c2sm"),
            (F.atan2(salp0 * F.sin(sig2), F.cos(sig2)) - F.atan2(salp0 * F.sin(sig1), F.cos(sig1))).alias("om12"),
            (F.lit(f / 16) * calp0sq * (F.lit(4.0) + F.lit(f) * (F.lit(4.0) - F.lit(3.0) * calp0sq))).alias("c"),
        )

    def stage3(q):
        salp0, sig, c2sm, c = q["salp0"], q["sig"], q["c2sm"], q["c"]
        lon = q["om12"] - (one - c) * F.lit(f) * salp0 * (
            sig + c * F.sin(sig) * (c2sm + c * F.cos(sig) * (F.lit(-1.0) + two * c2sm * c2sm))
        )
        if not with_length:
            return F.struct(lon.alias("lon"), F.lit(None).cast("double").alias("length"))
        usq = q["calp0sq"] * F.lit((WGS84_A**2 - WGS84_B**2) / WGS84_B**2)
        big_a = one + usq / 16384 * (F.lit(4096.0) + usq * (F.lit(-768.0) + usq * (F.lit(320.0) - F.lit(175.0) * usq)))
        big_b = usq / 1024 * (F.lit(256.0) + usq * (F.lit(-128.0) + usq * (F.lit(74.0) - F.lit(47.0) * usq)))
        ssig = F.sin(sig)
        dsig = big_b * ssig * (
            c2sm
            + big_b / 4 * (
                F.cos(sig) * (F.lit(-1.0) + two * c2sm * c2sm)
                - big_b / 6 * c2sm * (F.lit(-3.0) + F.lit(4.0) * ssig * ssig) * (F.lit(-3.0) + F.lit(4.0) * c2sm * c2sm)
            )
        )
        return F.struct(lon.alias("lon"), (F.lit(WGS84_B) * big_a * (sig - dsig)).alias("length"))

    return _let(alpha1, lambda a: _let(stage1(a), lambda p: _let(stage2(p), stage3)))


def canonical_parts(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> dict[str, Column]:
    """Reduced latitudes and longitude difference of the two points in canonical
    position: |lat1| >= |lat2|, lat1 <= 0, longitude difference in [0, pi].
    Distance is unchanged by these swaps and reflections, which also makes the
    result exactly symmetric in the two points."""
    f = WGS84_F
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlon = F.radians(lon2 - lon1)
    lam = F.abs(F.atan2(F.sin(dlon), F.cos(dlon)))
    swap = F.abs(p1) < F.abs(p2)
    q1 = F.when(swap, p2).otherwise(p1)
    q2 = F.when(swap, p1).otherwise(p2)
    flip = q1 > 0
    r1 = F.when(flip, -q1).otherwise(q1)
    r2 = F.when(flip, -q2).otherwise(q2)
    return {
        "b1": F.atan2(F.lit(1 - f) * F.sin(r1), F.cos(r1)),
        "b2": F.atan2(F.lit(1 - f) * F.sin(r2), F.cos(r2)),
        "lam": lam,
    }


def with_geodesic_km(
    df: DataFrame, lat1: str, lon1: str, lat2: str, lon2: str, name: str = "distance_km"
) -> DataFrame:
    """Add ``name``: geodesic distance in km between two (lat, lon) columns in degrees.

    NULL when any coordinate is NULL, 0 for coincident points, symmetric in the
    two points and correct for nearly antipodal pairs.  Each intermediate is a
    projected column so the bisection loop reads plain values and the solved
    azimuth is computed once per row.
    """
    parts = canonical_parts(F.col(lat1), F.col(lon1), F.col(lat2), F.col(lon2))
    # The solver is CPU-bound: spread the rows over every core instead of
    # letting adaptive execution pack a small route table into one task.
    df = df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    staged = df.withColumns({f"__geo_{k}": v for k, v in parts.items()})
    b1, b2, lam = F.col("__geo_b1"), F.col("__geo_b2"), F.col("__geo_lam")
    staged = staged.withColumns(
        {
            "__geo_eq": (b1 == 0) & (b2 == 0),
            "__geo_sb1": F.sin(b1),
            "__geo_cb1": F.cos(b1),
            "__geo_sb2": F.sin(b2),
            "__geo_cb2": F.cos(b2),
        }
    )
    trig = {k: F.col(f"__geo_{k}") for k in ("sb1", "cb1", "sb2", "cb2")}
    equatorial = F.col("__geo_eq")
    sign = F.when(equatorial, F.lit(-1.0)).otherwise(F.lit(1.0))
    start_hi = F.when(equatorial, F.lit(math.pi / 2)).otherwise(F.lit(math.pi))
    init = F.struct(F.lit(0.0).alias("lo"), start_hi.alias("hi"))

    def step(acc, _i):
        mid = (acc["lo"] + acc["hi"]) / 2
        lon_mid = _longitude_and_length(mid, trig, sign, with_length=False)["lon"]
        # Off the equator the reached longitude grows with the azimuth; on the
        # south-going equatorial branch it shrinks.
        move_up = F.when(equatorial, lon_mid > lam).otherwise(lon_mid < lam)
        return F.struct(
            F.when(move_up, mid).otherwise(acc["lo"]).alias("lo"),
            F.when(move_up, acc["hi"]).otherwise(mid).alias("hi"),
        )

    staged = staged.withColumn(
        "__geo_alpha", F.aggregate(F.sequence(F.lit(1), F.lit(BISECTION_STEPS)), init, step)["hi"]
    )
    length = _longitude_and_length(F.col("__geo_alpha"), trig, sign, with_length=True)["length"]
    f = WGS84_F
    metres = (
        F.when(b1.isNull() | b2.isNull() | lam.isNull(), F.lit(None).cast("double"))
        .when((lam == 0) & (b1 == b2), F.lit(0.0))
        .when(equatorial & (lam <= F.lit((1 - f) * math.pi)), F.lit(WGS84_A) * lam)
        .otherwise(length)
    )
    return staged.withColumn(name, metres / 1000.0).drop(
        *[c for c in staged.columns if c.startswith("__geo_")]
    )
