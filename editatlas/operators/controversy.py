"""Compute page controversy scores from mutual reverts.

A pair is two distinct editors who each reverted the other. Its weight is their total reverts in both
directions times the smaller of their edit counts on the page. The pair with the most reverts is
excluded, so a dispute between only two editors scores 0. The score is the sum of the remaining
weights, times the number of editors in any pair.

A page that fits into one segment is scored after a single shuffle. For longer pages, every step
after revert detection uses partial aggregation to combine rows before the shuffle. Both paths use
the same formula and produce the same results.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editatlas.functions.text import checked_bigint
from editatlas.operators import PAGE_KEYS
from editatlas.operators.joins import skew_aware_join
from editatlas.operators.reverts import (
    count_editor_edits,
    revert_events,
    short_page_reverts,
    with_edit_counts,
)
from editatlas.operators.sequences import Narrowing, split_by_length
from editatlas.runtime import materialize

# Minimum score for an article to be classified as controversial.
CONTROVERSIAL_SCORE = 1000

PAIR_KEYS = ("editor_a", "editor_b")


def _weight_expr(keys: Sequence[str]) -> str:
    return f"{checked_bigint('CAST(num_reverts AS decimal(19, 0)) * min_edits', keys)} AS weight"


def _aggregate_mutual_reverts(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        events.filter("reverter != reverted")
        .groupBy(
            *keys,
            F.expr("least(reverter, reverted) AS editor_a"),
            F.expr("greatest(reverter, reverted) AS editor_b"),
        )
        .agg(
            F.expr("count_if(reverter < reverted) AS by_a"),
            F.expr("count_if(reverter > reverted) AS by_b"),
        )
    )


def mutual_reverts(events: DataFrame, keys: Sequence[str] = PAGE_KEYS) -> DataFrame:
    """Return the pairs of editors who reverted each other, with their combined revert count."""
    return (
        _aggregate_mutual_reverts(events, keys)
        .filter("by_a > 0 AND by_b > 0")
        .selectExpr(*keys, *PAIR_KEYS, "by_a + by_b AS num_reverts")
    )


def pair_weights(
    mutual_pairs: DataFrame, edit_counts: DataFrame, keys: Sequence[str] = PAGE_KEYS
) -> DataFrame:
    """Add each pair's ``min_edits`` and ``weight``."""
    return (
        with_edit_counts(mutual_pairs, edit_counts, PAIR_KEYS, keys)
        .selectExpr(
            *mutual_pairs.columns, "least(editor_a_edits, editor_b_edits) AS min_edits"
        )
        .selectExpr("*", _weight_expr(keys))
    )


def score_pairs(
    weighted_pairs: DataFrame, keys: Sequence[str] = PAGE_KEYS
) -> DataFrame:
    """Compute ``num_pairs``, ``num_editors`` and ``controversy_score`` for each page with a pair.

    If pairs tie for the most reverts, the one with the larger ``min_edits`` is excluded, so the
    score never depends on editor names. A score that overflows 64 bits fails the job.
    """
    total_weight = "sum(CAST(if(side = 0, weight, 0) AS decimal(19, 0)))"
    remaining_weight = (
        f"{total_weight} - max(struct(num_reverts, min_edits, weight)).weight"
    )
    return (
        weighted_pairs.selectExpr(
            "*", "posexplode(array(editor_a, editor_b)) AS (side, editor)"
        )
        .groupBy(*keys)
        .agg(
            F.expr("count_if(side = 0) AS num_pairs"),
            F.expr("count(DISTINCT editor) AS num_editors"),
            F.expr(f"{remaining_weight} AS rest"),
        )
        .selectExpr(
            "* EXCEPT (rest)",
            f"{checked_bigint('try_multiply(rest, num_editors)', keys)} AS controversy_score",
        )
    )


def _pair_weights_by_page_length(
    history: DataFrame,
    keys: Sequence[str],
    lengths: DataFrame | None = None,
    narrow: Narrowing | None = None,
) -> Iterator[DataFrame]:
    """Yield ``pair_weights`` for short pages, then for long pages if there are any."""
    short_pages, long_pages = split_by_length(history, keys, lengths, narrow)
    # min_edits is constant across a pair's reverts, so it can be used as a grouping key.
    mutual_pairs = mutual_reverts(
        short_page_reverts(short_pages, keys), [*keys, "min_edits"]
    )
    yield mutual_pairs.selectExpr(
        *keys, *PAIR_KEYS, "num_reverts", "min_edits", _weight_expr(keys)
    )
    if long_pages is not None:
        # Four steps read these rows; materialize them so each does not rescan the full history.
        long_pages = materialize(long_pages)
        mutual_pairs = mutual_reverts(revert_events(long_pages, keys), keys)
        yield pair_weights(mutual_pairs, count_editor_edits(long_pages, keys), keys)


def compute_weighted_pairs(
    history: DataFrame, keys: Sequence[str] = PAGE_KEYS
) -> DataFrame:
    """Compute ``pair_weights`` directly from a revision history."""
    return reduce(DataFrame.unionByName, _pair_weights_by_page_length(history, keys))


def contested_pages(
    history: DataFrame,
    keys: Sequence[str] = PAGE_KEYS,
    lengths: DataFrame | None = None,
    narrow: Narrowing | None = None,
) -> DataFrame:
    """Compute ``score_pairs`` directly from a revision history.

    ``lengths`` and ``narrow`` each avoid one scan of the history; see ``split_by_length``.
    """
    pairs_by_length = _pair_weights_by_page_length(history, keys, lengths, narrow)
    return reduce(
        DataFrame.unionByName, (score_pairs(pairs, keys) for pairs in pairs_by_length)
    )


def with_scores(
    pages: DataFrame, scores: DataFrame, keys: Sequence[str] = PAGE_KEYS
) -> DataFrame:
    """Add ``controversy_score`` to ``pages``, defaulting to 0 for pages without a pair."""
    return pages.join(
        scores.select(*keys, "controversy_score"), list(keys), "left"
    ).selectExpr(*pages.columns, "coalesce(controversy_score, 0) AS controversy_score")


def resolve_page_namespaces(history: DataFrame, listed_pages: DataFrame) -> DataFrame:
    """Return one row per page in either input, with its listed ``ns`` or else its last revision's."""
    revision_ns = history.groupBy(*PAGE_KEYS).agg(
        F.expr("max_by(ns, struct(pos, revision)) AS last_ns")
    )
    listed_ns = listed_pages.groupBy(*PAGE_KEYS).agg(F.expr("max(ns) AS ns"))
    return listed_ns.join(revision_ns, list(PAGE_KEYS), "full").selectExpr(
        "wiki", "coalesce(ns, last_ns) AS ns", "page"
    )


def explain_pairs(weighted_pairs: DataFrame) -> DataFrame:
    """Add the page's ``num_editors`` and a ``dropped`` flag for the pair excluded from its score."""
    weighted_pairs = materialize(weighted_pairs)
    sort_key = "struct(-num_reverts AS m, -min_edits AS n, editor_a, editor_b)"
    page_stats = (
        weighted_pairs.selectExpr("*", "explode(array(editor_a, editor_b)) AS editor")
        .groupBy(*PAGE_KEYS)
        .agg(
            F.expr("count(DISTINCT editor) AS num_editors"),
            F.expr(f"min({sort_key}) AS top"),
        )
    )
    return skew_aware_join(weighted_pairs, page_stats, PAGE_KEYS).selectExpr(
        *weighted_pairs.columns, "num_editors", f"{sort_key} = top AS dropped"
    )


def scores_by_year(history: DataFrame) -> DataFrame:
    """Return each page's cumulative score, if positive, at the end of every year it was edited.

    Reverts are detected once. Counts are then collected into one short array per pair and per
    editor, with an element per year, so join cardinality does not grow with the number of years.
    """
    page_year_keys = (*PAGE_KEYS, "year")
    history = history.withColumn("year", F.year("ts"))
    yearly_edits = materialize(count_editor_edits(history, page_year_keys))
    edit_counts = yearly_edits.groupBy(*PAGE_KEYS, "editor").agg(
        F.expr("collect_list(struct(year, num_edits)) AS num_edits")
    )
    mutual_pairs = (
        _aggregate_mutual_reverts(revert_events(history, keep=["year"]), page_year_keys)
        .groupBy(*PAGE_KEYS, *PAIR_KEYS)
        .agg(
            F.expr("collect_list(struct(year, by_a + by_b AS num_reverts)) AS reverts"),
            F.expr("min(year) FILTER (WHERE by_a > 0) AS since_a"),
            F.expr("min(year) FILTER (WHERE by_b > 0) AS since_b"),
        )
        .filter("since_a IS NOT NULL AND since_b IS NOT NULL")
    )

    def cumulative_sum_sql(counts: str, field: str) -> str:
        return f"aggregate({counts}, 0L, (total, c) -> total + if(c.year <= year, c.{field}, 0))"

    edits_a, edits_b = (
        cumulative_sum_sql(f"{role}_edits", "num_edits") for role in PAIR_KEYS
    )
    weighted_pairs = (
        with_edit_counts(mutual_pairs, edit_counts, PAIR_KEYS)
        .withColumn("last_year", yearly_edits.select(F.max("year")).scalar())
        .selectExpr(
            "*", "explode(sequence(greatest(since_a, since_b), last_year)) AS year"
        )
        .selectExpr(
            *page_year_keys,
            *PAIR_KEYS,
            f"{cumulative_sum_sql('reverts', 'num_reverts')} AS num_reverts",
            f"least({edits_a}, {edits_b}) AS min_edits",
        )
        .selectExpr("*", _weight_expr(page_year_keys))
    )
    return (
        score_pairs(weighted_pairs, page_year_keys)
        .filter("controversy_score > 0")
        .join(
            yearly_edits.select(*page_year_keys).distinct(),
            list(page_year_keys),
            "left_semi",
        )
    )
