"""IP geolocation lookup data that maps CIDR blocks to countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editatlas.functions.addresses import IPV4_PREFIX_BITS, network_bounds, with_address
from editatlas.runtime import ensure_parallelism

# A network's prefix length in the 128-bit address space.
PREFIX_BITS = f"(prefix_len + if(family = 4, {IPV4_PREFIX_BITS}, 0))"


def read_block_files(spark: SparkSession, path: str) -> DataFrame:
    """Read IP blocks from CSV files whose header includes ``network`` and ``iso2``."""
    return spark.read.csv(path, header=True, mode="FAILFAST").select("network", "iso2")


def parse_networks(blocks: DataFrame) -> DataFrame:
    """Parse each CIDR block into inclusive address bounds ``lo`` and ``hi``; null if malformed."""
    networks = ensure_parallelism(blocks, "network").selectExpr(
        "network",
        "iso2",
        "if(contains(network, ':'), 6, 4) AS family",
        r"int(nullif(regexp_extract(network, r'^[^/]*/0*([0-9]{1,3})\z', 1), '')) AS prefix_len",
    )
    networks_with_base = networks.selectExpr(
        "*",
        f"CASE WHEN {PREFIX_BITS} <= 128 THEN substring_index(network, '/', 1) END AS base",
    )
    lo, hi = network_bounds("address", PREFIX_BITS)
    return with_address(networks_with_base, "base").select(
        "network", "family", "prefix_len", lo.alias("lo"), hi.alias("hi"), "iso2"
    )
