"""Forecast a year of monthly revisions per edition and backtest on the last full year.

Each wiki's year-over-year growth is shrunk towards the pooled growth of all wikis, most strongly for
low-volume wikis. Its level is an exponentially weighted mean of its detrended daily rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editatlas.functions.revisions import month_of
from editatlas.runtime import materialize

HORIZON_MONTHS = 12
HALF_LIFE_MONTHS = 8
# Strength of the pooled growth prior, as a pseudo-count of a wiki's yearly revisions.
GROWTH_PRIOR_REVISIONS = 2000


def backtest_activity(revisions: DataFrame) -> DataFrame:
    """Return ``actual``, prior-year ``baseline`` and ``forecast`` for the months before the latest.

    ``step`` is the offset from the first test month; only negative steps are used for training.
    """
    monthly_counts = materialize(
        revisions.groupBy("wiki", month_of().alias("month")).count()
    )
    test_start = monthly_counts.select(
        F.add_months(F.max("month"), -HORIZON_MONTHS)
    ).scalar()
    series = materialize(
        monthly_counts.withColumn("start", test_start)
        .selectExpr("*", "int(months_between(month, start)) AS step")
        .groupBy("wiki", "start")
        .agg(
            F.expr("map_from_entries(collect_list(struct(step, count))) AS counts"),
            F.expr("min(step) AS first_step"),
            F.expr("sum(if(step BETWEEN -12 AND -1, count, 0)) AS last_year"),
            F.expr("sum(if(step BETWEEN -24 AND -13, count, 0)) AS year_before"),
        )
        .filter("first_step < 0")
    )
    pooled_growth = series.selectExpr(
        "(sum(last_year) + 1) / (sum(year_before) + 1)"
    ).scalar()
    prior_weight = GROWTH_PRIOR_REVISIONS
    growth = f"(last_year + {prior_weight} * pooled) / (year_before + {prior_weight})"

    def count_sql(step: str) -> str:
        return f"coalesce(counts[{step}], 0)"

    def scale_sql(step: str) -> str:
        return f"(pow(growth, {step} / 12) * day(last_day(add_months(start, {step}))))"

    def weighted_sum_sql(term: str) -> str:
        weight = f"pow(2, past / {HALF_LIFE_MONTHS})"
        return f"aggregate(sequence(first_step, -1), 0D, (s, past) -> s + {weight} * {term})"

    return (
        series.withColumn("pooled", pooled_growth)
        .selectExpr("*", f"{growth} AS growth")
        .selectExpr(
            "*",
            f"{weighted_sum_sql(count_sql('past'))} / {weighted_sum_sql(scale_sql('past'))} AS level",
        )
        .selectExpr("*", f"explode(sequence(0, {HORIZON_MONTHS - 1})) AS step")
        .selectExpr(
            "wiki",
            "add_months(start, step) AS month",
            f"{count_sql('step')} AS actual",
            f"{count_sql('step - 12')} AS baseline",
            f"level * {scale_sql('step')} AS forecast",
        )
    )
