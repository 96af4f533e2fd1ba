"""Approximate queries that accept a bounded error to reduce compute cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editatlas.operators.containment import approx_containment_join
from editatlas.operators.geotags import EARTH
from editatlas.plans.dataset import open_dataset, output_store
from editatlas.reports import estimates
from editatlas.storage import layout

# Geotags closer than this many degrees to a border may be assigned to either side.
BORDER_TOLERANCE = 0.05


def approx_distinct_editors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write editor sketches and estimate each edition's yearly and all-time distinct editors."""
    revisions = open_dataset(spark, data_dir).revisions("ts", "contributor", "ip")
    store = output_store(spark, out_dir)
    sketches = store.replace(
        layout.EDITOR_SKETCHES, estimates.editor_sketches(revisions)
    )
    return estimates.estimate_distinct_editors(sketches)


def approx_edition_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of anonymous editor IP addresses shared by each pair of editions."""
    return estimates.estimate_edition_overlap(open_dataset(spark, data_dir).records())


def approx_edit_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the time between consecutive edits to an article, per edition."""
    return estimates.estimate_edit_gap_quantiles(
        open_dataset(spark, data_dir).revisions("ns", "ts")
    )


def approx_frequent_editors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts and IP addresses that make roughly 1% or more of an edition's edits."""
    return estimates.estimate_frequent_editors(
        open_dataset(spark, data_dir).revisions("contributor", "ip")
    )


def approx_tag_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spatially join all Earth geotags to countries, allowing errors near borders."""
    dataset = open_dataset(spark, data_dir)
    tags = (
        dataset.table("geo_tags")
        .filter(f"gt_globe = '{EARTH}'")
        .selectExpr(
            "wiki", "gt_id", "gt_page_id AS page", "gt_lat AS lat", "gt_lon AS lon"
        )
    )
    tag_countries = approx_containment_join(
        tags, dataset.layer("countries"), BORDER_TOLERANCE
    )
    return tag_countries.select("wiki", "gt_id", "gid", "page")
