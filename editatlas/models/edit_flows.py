"""Gravity model of anonymous edit flows, fitted for all wikis at once.

    ln(edits) = intercept + b_articles * ln(A) + b_origin * ln(O) + b_local * L

A is the wiki's article count for the country, O its total geolocated edits from the editors'
country, and L is 1 if the two countries match. Least squares needs only means and covariances, so
each wiki is aggregated to one row and its three normal equations are solved by Cramer's rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editatlas.reports.coverage import count_articles_per_edition
from editatlas.runtime import materialize

PREDICTORS = ("articles", "origin", "local")
MIN_OBSERVATIONS = 30
# Predictors are treated as collinear if the determinant of their correlation matrix is at most this.
COLLINEARITY_TOLERANCE = 1e-12
# Results below this magnitude are floating-point noise and are set to 0.
NOISE_TOLERANCE = 1e-9


def flow_observations(
    flows: DataFrame, article_country: DataFrame, countries: DataFrame
) -> DataFrame:
    """Build the response ``edits`` and the predictors per wiki, article country and editor country."""
    article_counts = count_articles_per_edition(article_country).withColumnRenamed(
        "num_articles", "size"
    )
    origin_edits = F.sum("num_revisions").over(
        Window.partitionBy("wiki", "editor_iso2")
    )
    return (
        flows.filter("editor_iso2 IS NOT NULL")
        .withColumnRenamed("country_gid", "gid")
        .join(article_counts, ["wiki", "gid"])
        .join(countries.select("gid", "iso_a2"), "gid")
        .select(
            "wiki",
            F.expr("ln(num_revisions) AS edits"),
            F.expr("ln(size) AS articles"),
            F.ln(origin_edits).alias("origin"),
            F.expr("double(editor_iso2 <=> iso_a2) AS local"),
        )
    )


def fit_flows(
    observations: DataFrame, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Return coefficients and RMSE for each wiki with enough observations and a unique solution."""
    observations = materialize(observations)
    variables = (*PREDICTORS, "edits")
    determinant = _determinant_sql(PREDICTORS)
    variance_product = " * ".join(f"cov_{name}_{name}" for name in PREDICTORS)
    slope_exprs = []
    for name in PREDICTORS:
        numerator_columns = [
            "edits" if other == name else other for other in PREDICTORS
        ]
        slope_exprs.append(
            f"{_determinant_sql(numerator_columns)} / {determinant} AS b_{name}"
        )
    coefficients = (
        observations.groupBy("wiki")
        .agg(
            F.expr("count(*) AS num_observations"),
            F.expr(" AND ".join(f"min({p}) < max({p})" for p in PREDICTORS)).alias(
                "all_vary"
            ),
            *[F.avg(name).alias(f"mean_{name}") for name in variables],
            *[
                F.covar_pop(a, b).alias(f"cov_{a}_{b}")
                for a in PREDICTORS
                for b in variables
            ],
        )
        .filter(f"num_observations >= {min_observations} AND all_vary")
        .filter(f"{determinant} > {COLLINEARITY_TOLERANCE} * {variance_product}")
        .selectExpr("*", *slope_exprs)
        .selectExpr(
            "*", f"mean_edits - ({_linear_combination_sql('mean_')}) AS intercept"
        )
    )
    coef_columns = ["intercept", *[f"b_{name}" for name in PREDICTORS]]
    return (
        observations.join(coefficients, "wiki")
        .groupBy("wiki", "num_observations", *coef_columns)
        .agg(
            F.expr(
                f"sqrt(avg(pow(edits - intercept - ({_linear_combination_sql('')}), 2))) AS rmse"
            )
        )
        .withColumns(
            {
                c: F.expr(f"if(abs({c}) < {NOISE_TOLERANCE}, 0D, {c})")
                for c in (*coef_columns, "rmse")
            }
        )
    )


def _linear_combination_sql(prefix: str) -> str:
    return " + ".join(f"b_{name} * {prefix}{name}" for name in PREDICTORS)


def _determinant_sql(columns: Sequence[str]) -> str:
    """Build SQL for the determinant of the 3x3 cross-covariance of the predictors and ``columns``."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [f"cov_{p}_{v}" for v in columns] for p in PREDICTORS
    )
    return f"""({a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g})
        + {c} * ({d} * {h} - {e} * {g}))"""
