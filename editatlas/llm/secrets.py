"""Detect and redact credentials by regex pattern and entropy, using only DataFrame functions.

Every step is a row-level expression, so a scan needs no shuffle or Python worker.
"""

from __future__ import annotations

import math
import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from editatlas.llm.documents import sanitize_text
from editatlas.llm.expressions import let, prefix_scan

ENTROPY_KIND = "entropy"

# Fixed-point unit for sums of count * log2(count), to avoid rounding drift as the window slides.
_MASS_UNIT = 2**-32

_BASE64_ALPHABET = string.ascii_letters + string.digits + "+/_=-"
# Matches paths, slugs and identifiers: delimited words, numbers, or words with a numeric suffix.
_WORD_LIKE_PATTERN = (
    r"^(?:(?>(?:[A-Z]?[a-z]{2,}+)++|[A-Z]++|[a-z]?)[0-9]*+(?:[+/_=-]|$))++$"
)


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule flagging leftmost matches with at least ``min_length`` chars in ``group``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule flagging runs of ``alphabet`` in which any ``window`` reaches ``min_bits``.

    Runs matching ``unless`` are skipped, but other classes may still flag them.
    """

    alphabet: str
    window: int
    min_bits: float
    unless: str = "(?!)"


@dataclass(frozen=True)
class SecretRules:
    """Secret detection rules. The ``allowed`` list applies to entropy checks, never ``forms``."""

    forms: tuple[SecretPattern, ...] = (
        SecretPattern(
            "assign",
            r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)",
            group=2,
            min_length=6,
        ),
        SecretPattern("access", r"AKIA[A-Z0-9]{16,}+"),
        SecretPattern("hex", r"[0-9a-f]{24,}+"),
    )
    # Hex, base32/base36 in either case, and base64. For 20-character windows, the threshold is the
    # entropy reached by 99% of random keys of that length, rounded down; longer keys score higher.
    # Word-like strings can reach it too, so the last class applies a stricter threshold to them.
    classes: tuple[CharacterClass, ...] = (
        CharacterClass(string.hexdigits, window=20, min_bits=2.9),
        CharacterClass(string.ascii_uppercase + string.digits, window=20, min_bits=3.3),
        CharacterClass(
            string.ascii_lowercase + string.digits,
            window=20,
            min_bits=3.3,
            unless=_WORD_LIKE_PATTERN,
        ),
        CharacterClass(
            _BASE64_ALPHABET, window=20, min_bits=3.6, unless=_WORD_LIKE_PATTERN
        ),
        CharacterClass(_BASE64_ALPHABET, window=24, min_bits=4.1),
    )
    # Allowlist: numbers, single-case words, camelCase, UUIDs, placeholders and sequential strings.
    allowed: tuple[str, ...] = (
        r"^[0-9+/_=-]++$",
        r"^[a-z+/_=-]++$",
        r"^[A-Z+/_=-]++$",
        r"^(?:[A-Z]?[a-z]{2,}+|[+/_=-])++$",
        r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
        r"(?i:example|placeholder|abcdefgh|12345678)",
    )


def scan_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Return ``(doc_id, spans)`` for each row, with one ``(kind, start, end)`` span per secret.

    Offsets are in code points, end exclusive. Spans may overlap and are sorted by start, then by
    rule order, with ``entropy`` last.

    Each row is scanned independently and in full, including rows with null or duplicate ids. Null
    and empty texts have no spans. Other columns are ignored, and empty input returns no rows.
    """
    return docs.select(
        "doc_id",
        let(sanitize_text(), lambda text: _find_secret_spans(text, rules)).alias(
            "spans"
        ),
    )


def redact_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), marker: str = "[SECRET]"
) -> DataFrame:
    """Replace each contiguous range of text flagged by ``scan_secrets`` with one ``marker``.

    All rows and columns are preserved. Texts without secrets, including nulls, are unchanged.
    """

    def redact(text: Column) -> Column:
        return let(
            _find_secret_spans(text, rules),
            lambda s: F.when(F.size(s) > 0, _replace_spans(text, s, marker)),
        )

    return docs.withColumn(
        "text", F.coalesce(let(sanitize_text(), redact), F.col("text"))
    )


def peak_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return a run's maximum sliding-window Shannon entropy, in bits per character.

    The result is null if the run is shorter than the window. A window's entropy is
    ``log2(w) - mass / w``, where mass is the sum of ``count * log2(count)`` over the alphabet.
    Each step changes only two counts, so the mass is updated incrementally.
    """
    window = char_class.window
    alphabet = char_class.alphabet
    masses = [
        round(count * math.log2(count or 1) / _MASS_UNIT) for count in range(window + 2)
    ]
    deltas = F.array(*(F.lit(b - a).cast("long") for a, b in zip(masses, masses[1:])))

    def make_state(counts: Column, mass: Column, min_mass: Column) -> Column:
        return F.struct(
            counts.alias("counts"), mass.alias("mass"), min_mass.alias("lowest")
        )

    def compute_min_mass(symbols: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            counts = acc["counts"]
            incoming = symbols[i]
            outgoing = F.get(symbols, i - window)
            removed = F.when(i >= window, deltas[counts[outgoing] - 1]).otherwise(0)
            change = F.when(incoming == outgoing, 0).otherwise(
                deltas[counts[incoming]] - removed
            )
            mass = acc["mass"] + change

            def update_count(count: Column, symbol: Column) -> Column:
                is_incoming = symbol == incoming
                is_outgoing = symbol.eqNullSafe(outgoing)
                return count + is_incoming.cast("int") - is_outgoing.cast("int")

            min_mass = F.least(acc["lowest"], F.when(i >= window - 1, mass))
            return make_state(F.transform(counts, update_count), mass, min_mass)

        initial = make_state(
            F.array_repeat(F.lit(0), len(alphabet)),
            F.lit(0).cast("long"),
            F.lit(None).cast("long"),
        )
        return F.aggregate(F.transform(symbols, lambda _, i: i), initial, slide_window)[
            "lowest"
        ]

    symbol_ids = F.transform(
        F.split(run, ""), lambda symbol: F.instr(F.lit(alphabet), symbol) - 1
    )
    return math.log2(window) - let(symbol_ids, compute_min_mass) * (_MASS_UNIT / window)


def _find_secret_spans(text: Column, rules: SecretRules) -> Column:
    matches_by_kind = [
        (rule.kind, _find_pattern_secrets(text, rule)) for rule in rules.forms
    ]
    if rules.classes:
        matches_by_kind.append((ENTROPY_KIND, _find_high_entropy_runs(text, rules)))

    def to_ranked_spans(rank: int, kind: str, matches: Column) -> Column:
        label = (F.lit(rank).alias("rank"), F.lit(kind).alias("kind"))
        return F.transform(
            matches,
            lambda m: F.struct(
                m["start"].alias("start"), *label, m["end"].alias("end")
            ),
        )

    spans = F.concat(
        *(to_ranked_spans(rank, *entry) for rank, entry in enumerate(matches_by_kind))
    )
    # Character classes overlap, so the same run can produce duplicate spans.
    deduped = let(F.sort_array(spans), _deduplicate_sorted_spans)
    return F.transform(
        deduped, lambda s: F.struct(*(s[n].alias(n) for n in ("kind", "start", "end")))
    )


def _deduplicate_sorted_spans(ordered: Column) -> Column:
    return F.filter(ordered, lambda span, i: ~span.eqNullSafe(F.get(ordered, i - 1)))


def _find_pattern_secrets(text: Column, rule: SecretPattern) -> Column:
    def meets_min_length(match: Column) -> Column:
        group = F.regexp_extract(match["value"], rule.pattern, rule.group)
        return F.length(group) >= rule.min_length

    return F.filter(_find_regex_matches(text, rule.pattern), meets_min_length)


def _find_high_entropy_runs(text: Column, rules: SecretRules) -> Column:
    allowlist = "|".join(f"(?:{pattern})" for pattern in rules.allowed) or "(?!)"

    def find_class_runs(char_class: CharacterClass) -> Column:
        def is_secret(run: Column) -> Column:
            is_high_entropy = (
                peak_entropy(run["value"], char_class) >= char_class.min_bits
            )
            return (
                ~run["value"].rlike(f"{allowlist}|(?:{char_class.unless})")
                & is_high_entropy
            )

        runs = _find_regex_matches(
            text, _run_pattern(char_class.alphabet, char_class.window)
        )
        return F.filter(runs, is_secret)

    # Few texts contain a long run of any class, so prefilter with one pass over all alphabets.
    alphabets = "".join(char_class.alphabet for char_class in rules.classes)
    has_run = text.rlike(_run_pattern(alphabets, min(c.window for c in rules.classes)))
    return F.when(has_run, F.concat(*map(find_class_runs, rules.classes))).otherwise(
        F.array()
    )


def _run_pattern(alphabet: str, min_length: int) -> str:
    char_pattern = f"[{re.escape(alphabet)}]"
    return f"(?<!{char_pattern}){char_pattern}{{{min_length},}}+"


def _find_regex_matches(text: Column, pattern: str) -> Column:
    """Return leftmost matches as ``(start, end, value)``, deriving offsets from gap lengths."""

    def to_spans(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_scan(
            F.zip_with(gaps, values, lambda gap, value: F.length(gap) + F.length(value))
        )
        spans = F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)


def _replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace spans with ``marker``. Uses UTF-32, as each UTF-8 slice would rescan the text."""

    def rebuild(utf32: Column, max_ends: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
            slice_bytes = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(b"\x00\x00\xfe\xff"), slice_bytes), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            segment = F.concat(decode_slice(prev_end, span["start"]), F.lit(marker))
            return F.when((i == 0) | (span["start"] > prev_end), segment)

        tail = decode_slice(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    ends = prefix_scan(F.transform(spans, lambda span: span["end"]), F.greatest)
    return let(
        F.encode(text, "UTF-32"), lambda utf32: let(ends, lambda e: rebuild(utf32, e))
    )
