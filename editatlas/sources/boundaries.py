"""Boundary layers: countries, provinces and hexagon grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from editatlas.functions.geometry import parse_shape
from editatlas.runtime import materialize_with_metrics, ensure_parallelism

# ISO codes (alpha-2, alpha-3) for countries that lack them in the world map dataset.
COUNTRY_CODE_FIXES = {"France": ("FR", "FRA"), "Norway": ("NO", "NOR")}
# Sentinel value for an unknown code in the world map dataset.
UNKNOWN_CODE = "-99"

COUNTRY_ATTRIBUTES = "name string, iso_a2 string, iso_a3 string, pop_est bigint"
PROVINCE_ATTRIBUTES = "name string, country_name string"


def read_feature_files(
    spark: SparkSession, path: str, attributes: str = ""
) -> DataFrame:
    """Read line-delimited GeoJSON as ``gid``, the properties in ``attributes`` and ``geojson``.

    ``gid`` comes from the property of that name, falling back to the feature id. One is required.
    """
    properties = ", ".join(filter(None, ["gid bigint", attributes]))
    schema = f"id string, properties struct<{properties}>, geometry string"
    gid = "coalesce(gid, try_cast(id AS bigint), raise_error('a feature has no gid'))"
    return (
        spark.read.json(path, schema, mode="FAILFAST")
        .selectExpr("id", "properties.*", "geometry AS geojson")
        .withColumn("gid", F.expr(gid))
        .drop("id")
    )


def read_numbered_features(
    spark: SparkSession, path: str, attributes: str, order_by: str | None = None
) -> DataFrame:
    """Read line-delimited GeoJSON as ``gid``, a ``properties`` struct and ``geojson``.

    If any feature lacks a numeric id, all are numbered from 1, sorted by the ``order_by`` property
    (nulls last) and then by file order. Only the keys, not the geometries, are shuffled to a
    single partition.
    """
    schema = f"id string, properties struct<{attributes}>, geometry string"
    file_position = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id())"
    features, metrics = materialize_with_metrics(
        spark.read.json(path, schema, mode="FAILFAST").selectExpr(
            "try_cast(id AS long) AS gid",
            "properties",
            "geometry AS geojson",
            f"{file_position} AS place",
        ),
        unnumbered="count_if(gid IS NULL)",
    )
    if metrics["unnumbered"]:
        sort_keys = [F.col("properties")[order_by].asc_nulls_last()] if order_by else []
        gid = F.row_number().over(Window.orderBy(*sort_keys, "place")).cast("bigint")
        features = features.select("place", gid.alias("gid")).join(
            features.drop("gid"), "place"
        )
    return features.drop("place")


def parse_layer(features: DataFrame) -> DataFrame:
    """Parse ``geojson`` into ``shape``. Features without a usable geometry get a null shape."""
    return (
        ensure_parallelism(features, "gid")
        .withColumn("shape", parse_shape("geojson"))
        .drop("geojson")
    )


def fix_country_codes(
    countries: DataFrame, fixes: dict[str, tuple[str, str]] = COUNTRY_CODE_FIXES
) -> DataFrame:
    """Override ``iso_a2`` and ``iso_a3`` where the country name exactly matches a key in ``fixes``."""
    overrides = {}
    for index, column in enumerate(("iso_a2", "iso_a3")):
        code = F.col(column)
        for name, codes in fixes.items():
            code = F.when(F.col("name") == name, codes[index]).otherwise(code)
        overrides[column] = code
    return countries.withColumns(overrides)


def select_known_codes(countries: DataFrame) -> DataFrame:
    """Return ``(gid, iso_a2)`` for countries with a known ISO code."""
    return countries.filter(F.col("iso_a2") != UNKNOWN_CODE).select("gid", "iso_a2")


def describe_shapes(layer: DataFrame) -> DataFrame:
    """Replace ``shape`` with its part, ring and point counts and its bounding box."""
    bounds = {
        f"{bound}_{axis}": F.expr(
            f"array_{bound}(transform(positions, p -> p[{index}]))"
        )
        for bound in ("min", "max")
        for index, axis in enumerate(("lon", "lat"))
    }
    counts = {
        "num_parts": F.array_size("shape"),
        "num_rings": F.array_size(F.flatten("shape")),
        "num_points": F.array_size("positions"),
    }
    return (
        layer.withColumn("positions", F.flatten(F.flatten("shape")))
        .withColumns(counts | bounds)
        .drop("shape", "positions")
    )
