"""Build the IP-to-country map from network blocks and a separate locations table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editatlas.jobs.lookups import load_ip_blocks
from editatlas.operators.geoip import IpCountryMap
from editatlas.operators.sequences import Ordering, with_neighbours
from editatlas.runtime import materialize
from editatlas.storage import layout
from editatlas.storage.store import Store

log = logging.getLogger(__name__)


def build_ip_map(
    store: Store, blocks_df: DataFrame, locations_df: DataFrame
) -> DataFrame:
    """Store ``(network, location_id)`` with the codes of ``(location_id, iso2)`` as the IP map.

    Gives the map as disjoint runs. A null or unknown location has no code; unknown ones and
    malformed networks are reported in tables of their own.
    """
    lookup_df = locations_df.groupBy("location_id").agg(
        F.min("iso2").alias("iso2"), F.lit(1).alias("known")
    )
    joined_df = blocks_df.select("network", "location_id").join(
        lookup_df, "location_id", "left"
    )
    unmatched_df = joined_df.filter("location_id IS NOT NULL AND known IS NULL")
    if count := store.replace(layout.UNKNOWN_LOCATIONS, unmatched_df).count():
        log.warning("%d networks have an unknown location", count)
    return store.replace(
        layout.IP_RUNS, flatten_ip_ranges(load_ip_blocks(store, joined_df))
    )


def flatten_ip_ranges(ranges: DataFrame) -> DataFrame:
    """Flatten nested ranges into maximal disjoint ``(lo, hi, iso2)`` ranges of one country each."""
    # Order by address, bucketed by /16 for IPv4 and by /32 for IPv6.
    ordering = Ordering(
        (), ("lo",), F.expr("left(lo, if(startswith(lo, '0000'), 28, 8))")
    )
    bounds_df = ranges.selectExpr(
        f"explode(array(lo, {_adjacent_address_sql('hi', +1)})) AS lo"
    ).dropna()
    ips_df = bounds_df.selectExpr(
        "lo", "regexp_replace(lo, '(.{4})(?!$)', '$1:') AS ip"
    )
    located_df = with_neighbours(
        IpCountryMap(ranges).locate(ips_df), ordering, before=["iso2"]
    )
    changes_df = materialize(
        located_df.filter("NOT iso2 <=> before.iso2").select("lo", "iso2")
    )
    hi_expr = (
        f"coalesce({_adjacent_address_sql('after.lo', -1)}, repeat('f', 32)) AS hi"
    )
    runs_df = with_neighbours(changes_df, ordering, after=["lo"]).selectExpr(
        "lo", hi_expr, "iso2"
    )
    return runs_df.filter("iso2 IS NOT NULL")


def _adjacent_address_sql(address: str, step: int) -> str:
    """Return SQL that increments or decrements an address by one; null on overflow or underflow."""
    carry_digit, pad_digit = ("f", "0") if step > 0 else ("0", "f")
    prefix = f"nullif(trim(TRAILING '{carry_digit}' FROM {address}), '')"
    digit = f"lower(hex(int(conv(right({prefix}, 1), 16, 10)) + {step}))"
    return f"rpad(left({prefix}, length({prefix}) - 1) || {digit}, 32, '{pad_digit}')"
