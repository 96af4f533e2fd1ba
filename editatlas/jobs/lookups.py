"""Set up the boundary layers and IP-to-country map required by every wiki load."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from editatlas.operators.containment import ShapeIndex
from editatlas.operators.geoip import IpCountryMap
from editatlas.operators.wikis import tagged_union, union_all
from editatlas.runtime import (
    run_concurrently,
    run_in_background,
    materialize_with_metrics,
)
from editatlas.sources.boundaries import describe_shapes, fix_country_codes, parse_layer
from editatlas.sources.ip_blocks import parse_networks
from editatlas.storage import layout
from editatlas.storage.store import Store

log = logging.getLogger(__name__)


def init_boundary_layers(
    store: Store, countries: DataFrame, provinces: DataFrame, hexbins: DataFrame
) -> None:
    """Parse the boundary layers, fix the country codes and overwrite the stored layers."""
    txn = store.update()
    run_concurrently(
        store.spark,
        lambda: txn.write(layout.COUNTRIES, fix_country_codes(parse_layer(countries))),
        lambda: txn.write(layout.PROVINCES, parse_layer(provinces)),
        lambda: txn.write(layout.HEXBINS, parse_layer(hexbins)),
    )
    txn.commit()


def describe_layers(store: Store) -> DataFrame:
    """Return every stored feature with its layer, name, codes, size and bounding box."""
    layers = {
        table.name: store.read(table) for table in (layout.COUNTRIES, layout.PROVINCES)
    }
    features = union_all([tagged_union(layers, "layer"), store.read(layout.HEXBINS)])
    return describe_shapes(
        features.select("layer", "gid", "name", "iso_a2", "iso_a3", "shape")
    )


def load_ip_blocks(store: Store, blocks: DataFrame) -> DataFrame:
    """Write valid networks as IP ranges and quarantine malformed ones in a separate table."""
    parsed, metrics = materialize_with_metrics(
        parse_networks(blocks), malformed="count_if(lo IS NULL)"
    )
    txn = store.update()
    ip_ranges, _ = run_concurrently(
        store.spark,
        lambda: txn.write(layout.IP_RANGES, parsed.filter("lo IS NOT NULL")),
        lambda: txn.write(layout.MALFORMED_NETWORKS, parsed.filter("lo IS NULL")),
    )
    txn.commit()
    if metrics["malformed"]:
        log.warning("ignored %d malformed networks", metrics["malformed"])
    return ip_ranges


class Lookups:
    """The IP map and the two spatial indexes, built in the background while dumps are parsed."""

    def __init__(
        self, ip_ranges: DataFrame, countries: DataFrame, provinces: DataFrame
    ):
        spark = ip_ranges.sparkSession
        self._ip_map = run_in_background(spark, lambda: IpCountryMap(ip_ranges))
        self._countries = run_in_background(spark, lambda: ShapeIndex(countries))
        self._provinces = run_in_background(spark, lambda: ShapeIndex(provinces))

    @classmethod
    def from_store(cls, store: Store) -> Lookups:
        """Build the lookups from an initialized store."""
        tables = (layout.IP_RANGES, layout.COUNTRIES, layout.PROVINCES)
        missing = [table.name for table in tables if not store.has(table)]
        if missing:
            raise ValueError(f"the store is not set up: it has no {', '.join(missing)}")
        return cls(*map(store.read, tables))

    @property
    def ip_map(self) -> IpCountryMap:
        return self._ip_map.result()

    @property
    def countries(self) -> ShapeIndex:
        return self._countries.result()

    @property
    def provinces(self) -> ShapeIndex:
        return self._provinces.result()
