"""Detect bursts of rapid editing by multiple editors on a page."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editatlas.functions.revisions import editor_identity, epoch_hour
from editatlas.operators import PAGE_KEYS
from editatlas.operators.joins import skew_aware_join

MIN_REVISIONS = 5
MIN_EDITORS = 2

HOURLY_COLUMNS = """wiki string, page bigint, hour bigint, editor string, started_at timestamp_ntz,
    ended_at timestamp_ntz, num_revisions bigint"""

_AGGREGATIONS = {"started_at": F.min, "ended_at": F.max, "num_revisions": F.sum}


def hourly_activity(revisions: DataFrame) -> DataFrame:
    """Aggregate revisions by page, clock hour and editor, which is sufficient to detect bursts."""
    return revisions.groupBy(
        *PAGE_KEYS, epoch_hour().alias("hour"), editor_identity()
    ).agg(
        F.expr("min(ts) AS started_at"),
        F.expr("max(ts) AS ended_at"),
        F.expr("count(*) AS num_revisions"),
    )


def edit_bursts(
    activity: DataFrame,
    min_revisions: int = MIN_REVISIONS,
    min_editors: int = MIN_EDITORS,
) -> DataFrame:
    """Sessionize edits on gaps over an hour and return sessions with enough revisions and editors.

    ``activity`` may be a union of ``hourly_activity`` results. A clock hour never spans two sessions,
    so the sessionization window processes one row per hour, regardless of the page's edit volume.
    """
    agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in _AGGREGATIONS.items()]
    page_window = Window.partitionBy(*PAGE_KEYS).orderBy("hour")
    gap = F.col("started_at") - F.lag("ended_at").over(page_window)
    session_hours = (
        activity.groupBy(*PAGE_KEYS, "hour")
        .agg(*agg_exprs)
        .withColumn("is_start", gap > F.expr("INTERVAL 1 HOUR"))
        .withColumn("run", F.count_if("is_start").over(page_window))
        .withColumn(
            "size", F.sum("num_revisions").over(Window.partitionBy(*PAGE_KEYS, "run"))
        )
        .filter(f"size >= {min_revisions}")
        .select(*PAGE_KEYS, "hour", "run")
    )
    return (
        skew_aware_join(activity, session_hours, [*PAGE_KEYS, "hour"])
        .groupBy(*PAGE_KEYS, "run")
        .agg(*agg_exprs, F.expr("count(DISTINCT editor) AS num_editors"))
        .filter(f"num_editors >= {min_editors}")
        .drop("run")
    )
