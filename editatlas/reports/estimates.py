"""Approximate aggregations that shuffle mergeable sketches instead of raw values."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editatlas.functions.revisions import editor_identity, seconds_between
from editatlas.operators.edits import filter_article_revisions
from editatlas.operators.joins import build_edition_pairs
from editatlas.operators.sequences import time_order, with_neighbours

# Distinct-count sketches have 2**SKETCH_BITS entries, giving a standard error under 1%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
GAP_PERCENTS = (25, 50, 75, 90, 99)
# The top-k count error is at most a small multiple of a wiki's revisions / MAX_TRACKED_EDITORS.
MAX_TRACKED_EDITORS = 8000


def editor_sketches(revisions: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of known editors and count their revisions per wiki and year."""
    return (
        revisions.select("wiki", F.expr("year(ts) AS year"), editor_identity())
        .filter("editor != ''")
        .groupBy("wiki", "year")
        .agg(
            F.expr("count(*) AS num_revisions"),
            F.expr(f"hll_sketch_agg(editor, {SKETCH_BITS}) AS editors"),
        )
    )


def estimate_distinct_editors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct editors per wiki and year. Rows with a null year cover all years."""
    return sketches.groupingSets([["wiki", "year"], ["wiki"]], "wiki", "year").agg(
        F.expr("sum(num_revisions) AS num_revisions"),
        F.expr("hll_sketch_estimate(hll_union_agg(editors)) AS num_editors"),
    )


def estimate_edition_overlap(records: DataFrame) -> DataFrame:
    """Estimate IP address union and intersection sizes for each wiki pair with theta sketches."""
    sketches = (
        records.filter("ip != ''")
        .groupBy("wiki")
        .agg(F.expr(f"theta_sketch_agg(ip, {SKETCH_BITS}) AS addresses"))
    )
    estimate_size = "bigint(round(theta_sketch_estimate({})))".format
    return build_edition_pairs(sketches).selectExpr(
        "wiki_a",
        "wiki_b",
        f"{estimate_size(f'theta_union(a.addresses, b.addresses, {SKETCH_BITS})')} AS num_either",
        f"least({estimate_size('theta_intersection(a.addresses, b.addresses)')}, num_either) AS num_both",
    )


def estimate_edit_gap_quantiles(
    revisions: DataFrame, percentiles: tuple[int, ...] = GAP_PERCENTS
) -> DataFrame:
    """Estimate per-wiki quantiles of the seconds between consecutive revisions of an article."""
    percentiles_expr = f"array({', '.join(map(str, percentiles))})"
    probabilities = [percentile / 100 for percentile in percentiles]
    gap = seconds_between("before.ts", "ts")
    return (
        with_neighbours(
            filter_article_revisions(revisions), time_order(), before=["ts"]
        )
        .filter("before IS NOT NULL")
        .groupBy("wiki")
        .agg(
            F.expr("count(*) AS num_gaps"),
            F.percentile_approx(gap, probabilities, QUANTILE_ACCURACY).alias("gaps"),
        )
        .selectExpr("*", "posexplode(gaps) AS (level, gap_seconds)")
        .selectExpr(
            "wiki", f"{percentiles_expr}[level] AS percent", "num_gaps", "gap_seconds"
        )
    )


def estimate_frequent_editors(
    revisions: DataFrame, min_share: float = 0.01
) -> DataFrame:
    """Return every known editor with at least ``min_share`` of a wiki's revisions.

    Counts are approximate, so editors below ``min_share`` may appear, but none below half of it.
    """
    cutoff = 0.75 * min_share
    top_k_expr = f"approx_top_k(editor, {math.ceil(1 / cutoff)}, {MAX_TRACKED_EDITORS})"
    return (
        revisions.select("wiki", editor_identity())
        .groupBy("wiki")
        .agg(F.expr("count(*) AS wiki_revisions"), F.expr(f"{top_k_expr} AS leaders"))
        .selectExpr(
            "wiki", "inline(leaders) AS (editor, num_revisions)", "wiki_revisions"
        )
        .filter(f"editor != '' AND num_revisions >= {cutoff}D * wiki_revisions")
    )
