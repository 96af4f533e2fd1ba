"""Normalize IPv4 and IPv6 addresses to 32-digit hex strings that preserve numeric ordering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# IPv4 addresses are represented as IPv4-mapped IPv6 addresses (::ffff:0:0/96).
IPV4_PREFIX = "00000000000000000000ffff"
IPV4_PREFIX_BITS = 96

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4_PATTERN = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_IPV6_GROUP = "[0-9a-fA-F]{1,4}"
_IPV6_GROUPS = f"{_IPV6_GROUP}(?::{_IPV6_GROUP}){{0,7}}"
_IPV6_COMPRESSED = f"(?:{_IPV6_GROUPS})?::(?:{_IPV6_GROUPS})?"


def with_address(df: DataFrame, ip_col: str) -> DataFrame:
    """Add an ``address`` column with the IP in ``ip_col`` as hex, or null if it is malformed.

    Accepts dotted-quad IPv4 without leading zeros, and any standard IPv6 notation without a zone
    id. Each parsing step uses a temporary column so that Spark evaluates it only once per row.
    """
    ipv4_int = " + ".join(f"bigint(_octets[{i}]) * {256 ** (3 - i)}" for i in range(4))
    temp_cols = {
        "_last": f"substring_index({ip_col}, ':', -1)",
        "_octets": rf"CASE WHEN _last RLIKE r'^{_IPV4_PATTERN}\z' THEN split(_last, r'\.') END",
        "_tail": f"lpad(hex({ipv4_int}), 8, '0')",
        "_groups": f"""CASE WHEN contains({ip_col}, ':') THEN coalesce(
            concat(left({ip_col}, length({ip_col}) - length(_last)), overlay(_tail, ':', 5, 0)),
            {ip_col}) END""",
        "_padded": rf"""CASE WHEN _groups RLIKE r'^(?:{_IPV6_GROUPS}|{_IPV6_COMPRESSED})\z' THEN
            regexp_replace(regexp_replace(_groups, '[^:]+', '000$0'), '[^:]*([^:]{{4}})', '$1')
            END""",
        "_missing": "32 - length(replace(_padded, ':', ''))",
    }
    address_expr = f"""lower(CASE
        WHEN _groups IS NULL THEN concat('{IPV4_PREFIX}', _tail)
        WHEN contains(_padded, '::') = (_missing > 0)
        THEN replace(replace(_padded, '::', repeat('0', _missing)), ':', '') END)"""
    for name, expr in (temp_cols | {"address": address_expr}).items():
        df = df.selectExpr("*", f"{expr} AS {name}")
    return df.drop(*temp_cols)


def network_bounds(address: str, prefix_len: str) -> tuple[Column, Column]:
    """Return the first and last address of the CIDR block ``address``/``prefix_len``."""
    prefix = f"left({address}, int({prefix_len} DIV 4))"
    nibble = f"int(conv(substr(concat({address}, '0'), int({prefix_len} DIV 4) + 1, 1), 16, 10))"
    host_mask = f"shiftright(15, {prefix_len} % 4)"
    return (
        F.expr(f"rpad(concat({prefix}, lower(hex({nibble} & ~{host_mask}))), 32, '0')"),
        F.expr(f"rpad(concat({prefix}, lower(hex({nibble} | {host_mask}))), 32, 'f')"),
    )


def mask_addresses(xml: str) -> Column:
    """Redact the content of ``ip`` elements and anything resembling an IP address in XML text."""
    masked_xml = F.regexp_replace(
        xml, r"(<(?:[\w.-]+:)?ip(?:\s[^>/]*)?>)[^<]+", "$1[address]"
    )
    ipv6_uncompressed = f"{_IPV6_GROUP}(?::{_IPV6_GROUP}){{7}}"
    return F.regexp_replace(
        F.regexp_replace(masked_xml, r"\d{1,3}(?:\.\d{1,3}){3}", "[address]"),
        f"{ipv6_uncompressed}|{_IPV6_COMPRESSED}",
        "[address]",
    )
