"""Detect reverts and restorations from the content hashes in a page's history.

``history`` has one row per revision, with the page's ``keys``, ``pos``, ``revision`` and whichever
of ``sha1``, ``contributor``, ``ip`` and ``ts`` the function requires.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editatlas.functions.revisions import content_hash, editor_identity, seconds_between
from editatlas.operators import PAGE_KEYS
from editatlas.operators.joins import skew_aware_join
from editatlas.operators.sequences import (
    document_order,
    find_previous_matches,
    with_neighbours,
)

# True if a revision changes the content and the next revision restores the previous content.
IS_UNDONE = "coalesce(before.sha1 = after.sha1 AND sha1 != after.sha1, false)"


def with_parent_hash(history: DataFrame, keys: Sequence[str] = PAGE_KEYS) -> DataFrame:
    """Add ``prev_sha1``: the content hash of the preceding revision, or null."""
    ordering = document_order(keys)
    hashed = history.withColumn("sha1", content_hash())
    return with_neighbours(hashed, ordering, before=["sha1"]).selectExpr(
        "* EXCEPT (before)", "before.sha1 AS prev_sha1"
    )


def revert_events(
    history: DataFrame, keys: Sequence[str] = PAGE_KEYS, keep: Sequence[str] = ()
) -> DataFrame:
    """Find reverts as defined by the controversy score, passing through the ``keep`` columns.

    A revision reverts the latest earlier revision with the same parent hash. Note that matching
    uses the preceding revision's hash, not the revision's own.
    """
    edits = history.select(*keys, "pos", "revision", "sha1", editor_identity(), *keep)
    ordering = document_order(keys)
    reverts = find_previous_matches(
        with_parent_hash(edits, keys), ordering, "prev_sha1", ["editor", "revision"]
    )
    return reverts.selectExpr(
        *keys,
        "revision",
        "editor AS reverter",
        "earlier.editor AS reverted",
        "earlier.revision AS reverted_revision",
        *keep,
    )


def short_page_reverts(
    history: DataFrame, keys: Sequence[str] = PAGE_KEYS
) -> DataFrame:
    """Return the editor pairs of ``revert_events`` with ``min_edits``, the lower edit count.

    Each page's history must fit in one task. The first window partitions by page, so the remaining
    windows and downstream per-page aggregations need no further shuffle.
    """
    # Sorting is fastest with a high-cardinality leading column, so put page before wiki.
    ordering = document_order(keys[::-1])
    editor = F.struct("editor", "num_edits")
    return (
        history.select(*keys, "pos", "revision", content_hash(), editor_identity())
        .select("*", F.lag("sha1").over(ordering.window()).alias("prev_sha1"))
        .withColumn(
            "num_edits", F.count("*").over(Window.partitionBy(*ordering.keys, "editor"))
        )
        .filter("prev_sha1 IS NOT NULL")
        .withColumn("earlier", F.lag(editor).over(ordering.window("prev_sha1")))
        .filter("earlier IS NOT NULL")
        .selectExpr(
            *keys,
            "editor AS reverter",
            "earlier.editor AS reverted",
            "least(num_edits, earlier.num_edits) AS min_edits",
        )
    )


def count_editor_edits(
    history: DataFrame, keys: Sequence[str] = PAGE_KEYS
) -> DataFrame:
    """Count revisions per page and editor as ``num_edits``, including reverts."""
    return history.groupBy(*keys, editor_identity()).agg(
        F.expr("count(*) AS num_edits")
    )


def with_edit_counts(
    pairs: DataFrame,
    edit_counts: DataFrame,
    roles: Sequence[str],
    keys: Sequence[str] = PAGE_KEYS,
) -> DataFrame:
    """Add ``<role>_edits`` for each of the editor columns named in ``roles``."""
    counts = [
        F.expr(f"max(num_edits) FILTER (WHERE editor = {r}) AS {r}_edits")
        for r in roles
    ]
    exploded = pairs.withColumn("editor", F.explode(F.array(*roles)))
    return (
        skew_aware_join(exploded, edit_counts, [*keys, "editor"])
        .groupBy(*pairs.columns)
        .agg(*counts)
    )


def aggregate_revert_pairs(events: DataFrame, edit_counts: DataFrame) -> DataFrame:
    """Build each page's directed revert graph, weighted by count and including self-reverts."""
    pairs = events.groupBy(*PAGE_KEYS, "reverter", "reverted").agg(
        F.expr("count(*) AS num_reverts")
    )
    return with_edit_counts(pairs, edit_counts, ["reverter", "reverted"])


def _find_restorations(versions: DataFrame, value_col: str) -> DataFrame:
    """Find restorations, adding the first undone revision's ``value_col`` as ``first_undone``."""
    ordering = document_order()
    numbered = with_neighbours(versions, ordering, after=[value_col], numbered=True)
    return (
        find_previous_matches(
            numbered, ordering, "sha1", ["revision", "ordinal", "after"]
        )
        .selectExpr(
            "*",
            "earlier.revision AS restored_revision",
            "ordinal - earlier.ordinal - 1 AS num_undone",
            f"earlier.after.{value_col} AS first_undone",
        )
        .filter("num_undone > 0")
    )


def find_content_restorations(history: DataFrame) -> DataFrame:
    """Find revisions that restore earlier content, with the number undone and time to restore."""
    versions = history.select(*PAGE_KEYS, "pos", "revision", "ts", content_hash())
    delay = seconds_between("first_undone", "ts").alias("seconds_to_restore")
    restorations = _find_restorations(versions, "ts")
    return restorations.select(
        *PAGE_KEYS, "revision", "restored_revision", "num_undone", delay
    )


def restoration_events(history: DataFrame) -> DataFrame:
    """Find conventional identity reverts, as an alternative to ``revert_events``.

    The editor who restores a version reverts the editor who first changed it. ``revert_events``
    reports the same reverted editor, but attributes the revert to the edit after the restoration.
    """
    versions = history.select(
        *PAGE_KEYS, "pos", "revision", editor_identity(), content_hash()
    )
    return _find_restorations(versions, "editor").selectExpr(
        *PAGE_KEYS, "revision", "editor AS reverter", "first_undone AS reverted"
    )


def with_undone_flag(history: DataFrame) -> DataFrame:
    """Add ``undone``: whether the immediately following revision reverted this one."""
    hashed = history.withColumn("sha1", content_hash())
    return with_neighbours(
        hashed, document_order(), before=["sha1"], after=["sha1"]
    ).selectExpr(*history.columns, f"{IS_UNDONE} AS undone")
