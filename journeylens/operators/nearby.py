"""Destinations within reach of each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from journeylens.functions.geodesic import WGS84_A, with_geodesic_km


def destination_places(flights: DataFrame) -> DataFrame:
    """Each destination with the coordinates that most of its flights have."""
    lat, lon = "destination_airport_lat", "destination_airport_lon"
    known = flights.where(f"{lat} is not null and {lon} is not null and not isnan({lat}) and not isnan({lon})")
    counted = known.groupBy("destination_airport", lat, lon).agg(F.count(F.lit(1)).alias("flights"))
    most = F.min(F.struct((-F.col("flights")).alias("order"), F.col(lat).alias("lat"), F.col(lon).alias("lon"))).alias("place")
    return counted.groupBy("destination_airport").agg(most).select("destination_airport", "place.lat", "place.lon")


def nearby_destinations(flights: DataFrame, radius_km: float = 1000.0) -> DataFrame:
    """Pairs of destinations at most ``radius_km`` apart, with their distance and rank by nearness.

    Places are put into cubes in space as wide as the radius, so that neighbours
    lie in the same cube or one next to it, at the poles and across the date line
    as anywhere.  Only those pairs are measured, each once.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    # a straight line is no longer than the way on the ground, and the ellipsoid lies within 0.4 % of this sphere
    width = radius_km * 1.01
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cubes = {name: F.floor(value * (WGS84_A / 1000 / width)).cast("int") for name, value in axes.items()}
    placed = destination_places(flights).withColumns(cubes)
    step = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    around = placed.select(F.col("destination_airport").alias("nearby_airport"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"), *cubes)
    for name in cubes:
        around = around.withColumn("step", F.explode(step)).withColumn(name, F.col(name) + F.col("step")).drop("step")
    pairs = placed.join(around, list(cubes)).where("destination_airport < nearby_airport").drop(*cubes)
    near = with_geodesic_km(pairs, "lat", "lon", "lat2", "lon2").where(F.col("distance_km") <= radius_km)
    ways = F.explode(F.array(*[F.struct(F.col(a).alias("destination_airport"), F.col(b).alias("nearby_airport")) for a, b in (("destination_airport", "nearby_airport"), ("nearby_airport", "destination_airport"))]))
    both = near.select(ways.alias("way"), "distance_km").select("way.*", "distance_km")
    nearest = Window.partitionBy("destination_airport").orderBy(F.round("distance_km", 6))
    return both.select("destination_airport", "nearby_airport", "distance_km", F.rank().over(nearest).alias("rank"))
