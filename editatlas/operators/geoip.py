"""IP-to-country lookup using a longest-prefix match implemented as a single equi-join.

Each network is keyed by the hexadecimal prefix (``_stem``) common to all of its addresses. At most
15 distinct networks share a key regardless of nesting, and wide networks never need expanding.
Each address is joined on its own prefix at every prefix length present in the map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editatlas.functions.addresses import IPV4_PREFIX, with_address
from editatlas.functions.text import quoted
from editatlas.operators.joins import skew_aware_join, can_broadcast
from editatlas.runtime import materialize_with_metrics
from editatlas.sources.ip_blocks import PREFIX_BITS

_RANGE_BYTES = 192

# Prefix lengths to probe, collected separately for IPv4 and all other addresses.
_WITHIN_IPV4 = f"startswith(_stem, '{IPV4_PREFIX}')"
_CONTAINS_IPV4 = f"startswith('{IPV4_PREFIX}', _stem)"
_IPV4_PREFIX_LENGTHS = (
    f"collect_set(if({_WITHIN_IPV4} OR {_CONTAINS_IPV4}, length(_stem), NULL))"
)
_IPV6_PREFIX_LENGTHS = f"collect_set(if({_WITHIN_IPV4}, NULL, length(_stem)))"


def _array_literal(values: Iterable[object], sql_type: str) -> str:
    return f"CAST(array({', '.join(map(quoted, values))}) AS array<{sql_type}>)"


class IpCountryMap:
    """A reusable country lookup table built from address ranges (see ``parse_networks``).

    Each range is ranked by specificity, then by lowest country code, with nulls last. The best
    match is selected with ``max``, which avoids a sort, and its code is decoded from the rank.
    """

    def __init__(self, ranges: DataFrame):
        prefix_expr = f"left(lo, int({PREFIX_BITS} DIV 4)) AS _stem"
        ranges, metrics = materialize_with_metrics(
            ranges.selectExpr(
                prefix_expr, f"{PREFIX_BITS} AS bits", "lo", "hi", "iso2"
            ),
            num_ranges="count(*)",
            codes="collect_set(iso2)",
            ipv4_lengths=_IPV4_PREFIX_LENGTHS,
            ipv6_lengths=_IPV6_PREFIX_LENGTHS,
        )
        self._stem_lengths = f"""CASE startswith(address, '{IPV4_PREFIX}')
            WHEN true THEN {_array_literal(sorted(metrics["ipv4_lengths"]), "int")}
            WHEN false THEN {_array_literal(sorted(metrics["ipv6_lengths"]), "int")} END"""
        self._codes = _array_literal(sorted(metrics["codes"], reverse=True), "string")
        self._code_slots = len(metrics["codes"]) + 1
        self._broadcast = can_broadcast(
            ranges.sparkSession, metrics["num_ranges"] * _RANGE_BYTES
        )

        rank = f"bits * {self._code_slots}L + coalesce(array_position({self._codes}, iso2), 0)"
        ranked = ranges.selectExpr(
            "_stem", "lo AS _lo", "hi AS _hi", f"{rank} AS _rank"
        )
        self._ranges = ranked.hint("broadcast" if self._broadcast else "merge")

    def locate(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` and replace ``ip`` with ``iso2``, which is null if unresolved."""
        return self.resolve(df).drop("ip", "is_valid_ip")

    def resolve(self, df: DataFrame) -> DataFrame:
        """Deduplicate ``df`` and add ``is_valid_ip`` and ``iso2``.

        When the map is broadcast, a single shuffle selects the best match and removes duplicates.
        Otherwise, the map is joined to the distinct addresses only.
        """
        if self._broadcast:
            return self._best_matches(df)
        addresses = self._best_matches(
            df.select("ip").filter("ip IS NOT NULL").distinct()
        )
        without_ip = (
            df.filter("ip IS NULL").distinct().withColumn("is_valid_ip", F.lit(False))
        )
        return (
            skew_aware_join(df.distinct(), addresses, ["ip"])
            .unionByName(without_ip, allowMissingColumns=True)
            .select(*df.columns, "is_valid_ip", "iso2")
        )

    def _best_matches(self, df: DataFrame) -> DataFrame:
        in_range = F.expr(
            "_stem = left(address, _length) AND address >= _lo AND address <= _hi"
        )
        country_code = F.expr(
            f"get({self._codes}, int(max(_rank) % {self._code_slots}) - 1)"
        )
        return (
            with_address(df, "ip")
            .selectExpr("*", f"explode_outer({self._stem_lengths}) AS _length")
            .join(self._ranges, in_range, "left")
            .groupBy(*df.columns)
            .agg(
                F.expr("bool_or(address IS NOT NULL) AS is_valid_ip"),
                country_code.alias("iso2"),
            )
        )
