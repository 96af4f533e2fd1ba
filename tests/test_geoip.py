"""Tests for IP parsing, geolocation and masking. All addresses and networks are synthetic."""

import ipaddress
import random

import pytest

from editatlas.functions.addresses import mask_addresses, with_address
from editatlas.literals import small_table
from editatlas.operators.geoip import IpCountryMap
from editatlas.operators.joins import BROADCAST_LIMIT_SETTING
from editatlas.sources.ip_blocks import parse_networks
from tests import brute_force
from tests.support import assert_same_rows, table

EDGE_CASE_ADDRESSES = """0.0.0.0 255.255.255.255 256.1.1.1 01.2.3.4 1.2.3 1.2.3.4.5 192.0.2.xxx :: ::1 1::
    ::: : 1:2:3:4:5:6:7:8 1:2:3:4:5:6:7 1:2:3:4:5:6:7:: 1:2:3:4:5:6:7::8 ::1:2:3:4:5:6:7:8 1::2::3
    :1:2:3:4:5:6:7 12345:: g:: ::FFFF:192.0.2.1 ::ffff:c000:201 ::192.0.2.1 ::ffff:192.0.2.01
    1:2:3:4:5:6:1.2.3.4 1:2:3:4:5:6:7:1.2.3.4 1.2.3.4:: :1.2.3.4 fe80::1%eth0 １.2.3.4""".split()
EDGE_CASE_ADDRESSES += ["", " 1.2.3.4", "1.2.3.4\n", "::1\n", None]


def locate(spark, blocks, addresses):
    ip_map = IpCountryMap(parse_networks(table(spark, "ip_blocks", blocks)))
    return ip_map.locate(
        small_table(spark, [*enumerate(addresses)] * 2, "id int, ip string")
    )


def test_address_parsing_matches_standard_library(spark):
    rng = random.Random(1)
    parts = ["", "", "0", "1", "aB", "ffff", "00ff", "10.0.0.1"]
    random_addresses = [
        ":".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(4000)
    ]
    df = small_table(
        spark, [(ip,) for ip in EDGE_CASE_ADDRESSES + random_addresses], "ip string"
    )
    for ip, ip_hex in with_address(df, "ip").collect():
        assert (ip_hex and int(ip_hex, 16)) == brute_force.ip_to_int(ip), ip


def test_network_bounds_ignore_host_bits(spark):
    networks = [
        "192.0.2.77/26",
        "::/0",
        "2001:db8::1/128",
        "10.0.0.0/33",
        "10.0.0.0",
        "::/1/1",
    ]
    ranges = parse_networks(
        table(spark, "ip_blocks", [(network,) for network in networks])
    )
    assert_same_rows(
        ranges.filter("lo IS NOT NULL").select("family", "prefix_len", "lo", "hi"),
        [
            (
                4,
                26,
                "00000000000000000000ffffc0000240",
                "00000000000000000000ffffc000027f",
            ),
            (6, 0, "0" * 32, "f" * 32),
            (
                6,
                128,
                "20010db8000000000000000000000001",
                "20010db8000000000000000000000001",
            ),
        ],
    )


def test_uses_longest_prefix_match_even_with_null_country_code(spark):
    blocks = [
        ("192.0.2.0/24", "NA"),
        ("192.0.2.128/25", "FR"),
        ("192.0.2.192/26", None),
    ]
    blocks += [
        ("2001:db8::/32", "NO"),
        ("2001:DB8::1/32", "DE"),
        ("2001:db8:0::/32", None),
    ]
    expected = {
        "192.0.2.0": "NA",
        "192.0.2.127": "NA",
        "::ffff:192.0.2.128": "FR",
        "192.0.2.255": None,
        "2001:DB8:0:0:0:0:0:1": "DE",
        "192.0.3.0": None,
    }
    assert_same_rows(locate(spark, blocks, expected), enumerate(expected.values()))


@pytest.mark.parametrize("broadcast_limit", [10**9, 0])
def test_nested_networks_match_brute_force(spark, setting, broadcast_limit):
    setting(BROADCAST_LIMIT_SETTING, broadcast_limit)
    rng = random.Random(2)

    def generate_address(bits):
        ip_int = sum(1 << rng.randrange(bits - 1) for _ in range(2))
        return str(
            (ipaddress.IPv4Address if bits == 32 else ipaddress.IPv6Address)(ip_int)
        )

    networks = {
        f"{generate_address(n)}/{rng.randint(2, n + 1)}" for n in [32, 128] * 150
    }
    networks |= {"::/0", "::ffff:0:0/96", "::ffff:128.0.0.0/97", "bad/8"}
    blocks = [
        (network, rng.choice(["AA", "BB", "C'", None])) for network in sorted(networks)
    ]
    addresses = EDGE_CASE_ADDRESSES + [
        generate_address(bits) for bits in [32, 128] * 150
    ]
    expected = [brute_force.lookup_country(ip, blocks) for ip in addresses]
    assert_same_rows(locate(spark, blocks, addresses), enumerate(expected))


def test_empty_map_returns_null_countries(spark):
    assert_same_rows(locate(spark, [], ["192.0.2.1", None]), [(0, None), (1, None)])


def test_masking_redacts_addresses_and_preserves_times(spark):
    xml = "<t>12:30:45</t><c>by 192.0.2.1 and 2001:db8::7</c><ip>host.example</ip><ip>192.0."
    masked = (
        small_table(spark, [(xml,)], "xml string")
        .select(mask_addresses("xml"))
        .first()[0]
    )
    assert masked == (
        "<t>12:30:45</t><c>by [address] and [address]</c><ip>[address]</ip><ip>[address]"
    )
