"""Brute-force reference implementations of the library's logic, built with independent tools."""

from __future__ import annotations

import csv
import datetime as dt
import ipaddress
import itertools
import math
import re
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from xml.etree import ElementTree


def ip_to_int(text: str | None) -> int | None:
    try:
        address = ipaddress.ip_address(text)
    except ValueError:
        return None
    if "%" in text:
        return None
    return int(address) + (0xFFFF << 32 if address.version == 4 else 0)


def lookup_country(ip: str | None, blocks: list[tuple]) -> str | None:
    ip_int, matches = ip_to_int(ip), []
    for network, iso2 in blocks:
        base, _, prefix_length = network.partition("/")
        start = ip_to_int(base)
        if ip_int is None or start is None or not re.fullmatch("[0-9]+", prefix_length):
            continue
        host_bits = (128 if ":" in base else 32) - int(prefix_length)
        if host_bits >= 0 and start >> host_bits == ip_int >> host_bits:
            matches.append((host_bits, iso2 is None, iso2))
    return min(matches, key=lambda m: (m[0], m[1], m[2] or ""))[2] if matches else None


def reverts(editors: list[str], hashes: list[str | None]) -> list[tuple[int, int]]:
    """Return ``(reverting, reverted)`` pairs of revision indices."""
    pairs = []
    for i in range(1, len(editors)):
        earlier = [
            j for j in range(1, i) if hashes[i - 1] and hashes[j - 1] == hashes[i - 1]
        ]
        if earlier:
            pairs.append((i, earlier[-1]))
    return pairs


def controversy(editors: list[str], hashes: list[str | None]) -> int:
    counts = Counter((editors[i], editors[j]) for i, j in reverts(editors, hashes))
    pairs = [(a, b) for a, b in counts if a < b and counts[b, a]]
    weights = sorted(
        (counts[a, b] + counts[b, a], min(editors.count(a), editors.count(b)))
        for a, b in pairs
    )
    return len(set(itertools.chain(*pairs))) * sum(m * n for m, n in weights[:-1])


def editor(contributor: int | None, ip: str | None) -> str:
    return (ip or "") if contributor is None else str(contributor)


def contains(shape: list, x: float, y: float) -> bool:
    """Run a point-in-polygon test in exact arithmetic, excluding the boundary."""

    def locate_point(ring: list) -> str:
        inside = False
        for a, b in zip(ring, ring[1:]):
            x1, y1, x2, y2, px, py = map(Fraction, (*a, *b, x, y))
            collinear = (x2 - x1) * (py - y1) == (px - x1) * (y2 - y1)
            if collinear and (px - x1) * (px - x2) <= 0 and (py - y1) * (py - y2) <= 0:
                return "edge"
            if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
                inside = not inside
        return "in" if inside else "out"

    return any(
        locate_point(exterior) == "in"
        and all(locate_point(hole) == "out" for hole in holes)
        for exterior, *holes in shape
    )


def ring_distance(shape: list, x: float, y: float) -> float:
    def distance_to_edge(a: complex, b: complex, p: complex) -> float:
        projection = min(1, max(0, ((p - a) / (b - a)).real)) if a != b else 0
        return abs(p - a - projection * (b - a))

    edges = (
        edge for polygon in shape for ring in polygon for edge in zip(ring, ring[1:])
    )
    return min(
        distance_to_edge(complex(*a), complex(*b), complex(x, y)) for a, b in edges
    )


def haversine_km(a: tuple, b: tuple) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (*a, *b))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6371
        * math.asin(min(1, math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term)))
    )


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def pagerank(weights: dict[tuple, int], iterations: int = 20) -> dict:
    nodes = set(itertools.chain(*weights))
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(ranks[node] for node in nodes if not out_weights[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in weights.items():
            contributions[target] += ranks[source] * weight / out_weights[source]
        ranks = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}
    return ranks


def _parse_timestamp(text: str) -> dt.datetime:
    if len(text) != 20:
        raise ValueError(text)
    return dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%SZ")


def parse_page(text: str) -> tuple | None:
    """Return ``(ns, page, [(revision, contributor, ip, ts, sha1), ...])``, or None if malformed."""
    try:
        page = ElementTree.fromstring(text)
        revisions = []
        for element in page.findall("{*}revision"):
            user_id = element.findtext("{*}contributor/{*}id")
            revisions.append(
                (
                    int(element.findtext("{*}id")),
                    int(user_id) if user_id else None,
                    element.findtext("{*}contributor/{*}ip") or None,
                    _parse_timestamp(element.findtext("{*}timestamp")),
                    element.findtext("{*}sha1") or None,
                )
            )
        if page.tag.rpartition("}")[2] == "page":
            return int(page.findtext("{*}ns")), int(page.findtext("{*}id")), revisions
    except (ElementTree.ParseError, TypeError, ValueError):
        pass
    return None


_ESCAPES = {"0": "\0", "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a"}


def parse_insert(raw: bytes) -> list[tuple | None]:
    """Parse the rows of a SQL dump INSERT line, returning None for each malformed row."""
    text = raw.decode(errors="ignore")
    if not text.startswith("INSERT"):
        return []
    chars = iter(text.partition("VALUES")[2])
    rows = []
    fields = None
    for char in chars:
        if fields is None:
            fields = [""] if char == "(" else None
        elif char == "'":
            fields[-1] += "'"
            for quoted in itertools.takewhile(lambda c: c != "'", chars):
                if quoted == "\\":
                    quoted = next(chars, "")
                    quoted = _ESCAPES.get(
                        quoted, "\\" + quoted if quoted in "%_" else quoted
                    )
                fields[-1] += quoted
        elif char == ",":
            fields.append("")
        elif char == ")":
            rows.append(_parse_tag(fields))
            fields = None
        else:
            fields[-1] += char
    return rows + [None] * (fields is not None)


def _parse_tag(fields: list[str]) -> tuple | None:
    def unquote(field: str) -> str:
        return field[field.index("'", 0, 1) + 1 :]

    to_bool = {"0": False, "1": True}.__getitem__
    casts = [
        int,
        int,
        unquote,
        to_bool,
        Decimal,
        Decimal,
        int,
        unquote,
        unquote,
        unquote,
        unquote,
    ]
    try:
        tag = tuple(
            None if f == "NULL" else cast(f)
            for cast, f in zip(casts, fields, strict=True)
        )
    except (ValueError, KeyError, ArithmeticError):
        return None
    return (
        tag
        if None not in tag[:4] and all(abs(c or 0) < 1000 for c in tag[4:6])
        else None
    )


def parse_csv_line(line: str) -> tuple | str | None:
    """Return a revision's fields, ``"header"`` for a header line, or None if malformed."""
    fields = next(csv.reader([line]), [])
    if fields[:1] == ["ns"]:
        return "header"
    try:
        ns, page, revision, user_id, iso2, ts = fields
        user_id = int(user_id) if user_id else None
        return (
            int(ns),
            int(page),
            int(revision),
            user_id,
            iso2 or None,
            _parse_timestamp(ts),
        )
    except ValueError:
        return None
