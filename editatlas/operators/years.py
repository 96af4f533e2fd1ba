"""Gap-filled yearly time series that include years with no activity.

All series end in the latest page creation year across all wikis.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from editatlas.operators import PAGE_KEYS


def get_creation_years(page_stats: DataFrame) -> DataFrame:
    """Return one row per page with the ``year`` of its earliest revision in any namespace."""
    return page_stats.groupBy(*PAGE_KEYS).agg(F.expr("year(min(created_at)) AS year"))


def last_year(creation_years: DataFrame) -> Column:
    """Return the series end year as a scalar subquery over the ``get_creation_years`` output."""
    return creation_years.select(F.max("year")).scalar()


def year_spine(page_stats: DataFrame) -> DataFrame:
    """Generate one row per year from the earliest to the latest page creation."""
    year_range = get_creation_years(page_stats).agg(
        F.expr("sequence(min(year), max(year)) AS years")
    )
    return year_range.selectExpr("explode(years) AS year")


def page_years(page_stats: DataFrame) -> DataFrame:
    """Generate one row per page and year since its creation, flagging the creation year."""
    creation_years = get_creation_years(page_stats)
    return (
        creation_years.select(
            *PAGE_KEYS,
            F.expr("year AS first_year"),
            last_year(creation_years).alias("last_year"),
        )
        .selectExpr("*", "explode(sequence(first_year, last_year)) AS year")
        .selectExpr("year", *PAGE_KEYS, "year = first_year AS is_first_year")
    )


def fill_yearly_series(
    counts: DataFrame,
    keys: Sequence[str],
    total_columns: Mapping[str, str],
    end_year: Column,
) -> DataFrame:
    """Fill missing years in ``counts`` with zeros, up to and including ``end_year``.

    ``total_columns`` maps count columns to the running total columns to add. ``years_idle`` is
    the number of years since the most recent input row. Each window partition holds only one row
    per year.
    """
    year_window = Window.partitionBy(*keys).orderBy("year")
    count_columns = [name for name in counts.columns if name not in (*keys, "year")]
    running_totals = {
        total: F.sum(count).over(year_window) for count, total in total_columns.items()
    }
    return (
        counts.withColumn("until", end_year)
        .withColumns(
            running_totals
            | {"until": F.least(F.lead("year").over(year_window) - 1, "until")}
        )
        .filter("year <= until")
        .selectExpr("*", "explode(sequence(0, until - year)) AS years_idle")
        .selectExpr(
            *keys,
            "year + years_idle AS year",
            *[f"if(years_idle = 0, {name}, 0) AS {name}" for name in count_columns],
            *total_columns.values(),
            "years_idle",
        )
    )
