"""Distances between anonymous editors' countries and the locations of the articles they edit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editatlas.operators import PAGE_KEYS
from editatlas.operators.joins import prepare_lookup
from editatlas.operators.proximity import EARTH_RADIUS_KM
from editatlas.runtime import materialize

_GROUP_KEYS = ["wiki", "year"]
_HAVERSINE = """pow(sin(radians(double(lat) - home_lat) / 2), 2) + cos(radians(lat))
    * cos(radians(home_lat)) * pow(sin(radians(double(lon) - home_lon) / 2), 2)"""


def compute_country_centroids(countries: DataFrame) -> DataFrame:
    """Return ``(iso2, home_lon, home_lat)``, the planar centroid of each code's largest polygon."""
    edges_expr = """zip_with(
        slice(positions, 1, size(positions) - 1), slice(positions, 2, size(positions)),
        (a, b) -> struct(a[0] * b[1] - b[0] * a[1] AS swept, a[0] + b[0] AS x, a[1] + b[1] AS y))"""
    # Add the exterior ring and subtract holes, regardless of winding order.
    sign_expr = "sign(sum(swept)) * if(ring = 0, 1, -1)"
    return (
        countries.selectExpr(
            "iso_a2 AS iso2", "gid", "posexplode_outer(shape) AS (part, rings)"
        )
        .selectExpr("iso2", "gid", "part", "posexplode(rings) AS (ring, positions)")
        .selectExpr("iso2", "gid", "part", "ring", f"inline({edges_expr})")
        .groupBy("iso2", "gid", "part", "ring")
        .agg(
            F.expr(f"{sign_expr} * sum(swept) / 2 AS area"),
            *[
                F.expr(f"{sign_expr} * sum(swept * {axis}) / 6 AS {axis}")
                for axis in "xy"
            ],
        )
        .groupBy("iso2", "gid", "part")
        .agg(*[F.sum(name).alias(name) for name in ("area", "x", "y")])
        .filter("area > 0")
        .groupBy("iso2")
        .agg(
            F.expr(
                "min_by(array(x / area, y / area), struct(-area, gid, part)) AS home"
            )
        )
        .selectExpr("iso2", "home[0] AS home_lon", "home[1] AS home_lat")
    )


def editor_distance(
    anon_revisions: DataFrame, primary_tags: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute the mean, median and 90th percentile distance in kilometres per wiki and year.

    Percentiles are exact. Cumulative revision counts are computed across 1 km buckets, then
    within each bucket.
    """
    points = primary_tags.filter("abs(lat) <= 90 AND abs(lon) <= 180").select(
        *PAGE_KEYS, "lat", "lon"
    )
    distance_expr = (
        f"{2 * EARTH_RADIUS_KM}D * asin(sqrt(greatest(0D, least(1D, {_HAVERSINE}))))"
    )
    distances = materialize(
        anon_revisions.groupBy(*PAGE_KEYS, F.year("ts").alias("year"), "iso2")
        .count()
        .join(points, list(PAGE_KEYS))
        .join(
            prepare_lookup(compute_country_centroids(countries), row_bytes="64"), "iso2"
        )
        .groupBy(*_GROUP_KEYS, F.expr(distance_expr).alias("km"))
        .agg(F.sum("count").alias("edits"))
        .withColumn("band", F.floor("km"))
    )
    bucket_offset = F.sum("in_band").over(
        Window.partitionBy(*_GROUP_KEYS).orderBy("band")
    ) - F.col("in_band")
    buckets = (
        distances.groupBy(*_GROUP_KEYS, "band")
        .agg(F.sum("edits").alias("in_band"))
        .withColumns(
            {
                "nearer": bucket_offset,
                "total": F.sum("in_band").over(Window.partitionBy(*_GROUP_KEYS)),
            }
        )
    )
    bucket_running_total = F.sum("edits").over(
        Window.partitionBy(*_GROUP_KEYS, "band").orderBy("km")
    )
    return (
        distances.join(buckets, [*_GROUP_KEYS, "band"])
        .withColumn("reached", F.col("nearer") + bucket_running_total)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.expr("sum(edits) AS num_revisions"),
            F.expr("sum(edits * km) / sum(edits) AS mean_km"),
            F.expr("min(km) FILTER (WHERE 2 * reached >= total) AS median_km"),
            F.expr("min(km) FILTER (WHERE 10 * reached >= 9 * total) AS p90_km"),
        )
    )
