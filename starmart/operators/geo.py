"""Geographic helpers: location reduction per zip prefix and great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Bounding box of the country the marketplace ships in (inclusive), in degrees.
LAT_RANGE = (-35.0, 6.0)
LNG_RANGE = (-75.0, -33.0)


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column,
                 radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance between two points on a sphere, in kilometres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlng = p2 - p1, F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def zip_locations(geolocation: DataFrame) -> DataFrame:
    """One location per zip prefix: the mean of its distinct in-country observations.

    Exact repeated rows count once. The distinct step shuffles on all columns,
    so a prefix with very many observations is still spread over tasks; the
    mean is then a partial aggregate.
    """
    inside = (F.col("geolocation_lat").between(*LAT_RANGE)
              & F.col("geolocation_lng").between(*LNG_RANGE))
    points = geolocation.filter(inside).distinct()
    return (points.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_prefix"))
            .agg(F.avg("geolocation_lat").alias("lat"), F.avg("geolocation_lng").alias("lng"),
                 F.count(F.lit(1)).alias("points")))
