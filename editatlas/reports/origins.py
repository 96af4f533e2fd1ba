"""Reports on anonymous editors' countries and how they relate to the articles edited.

``flows`` parameters take rows of ``country_anon_edits``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from editatlas.functions.revisions import IS_REGISTERED
from editatlas.operators import PAGE_KEYS
from editatlas.operators.edits import article_anon_revisions, filter_article_revisions
from editatlas.operators.geoip import IpCountryMap
from editatlas.operators.reverts import with_undone_flag
from editatlas.sources.boundaries import UNKNOWN_CODE, select_known_codes


def geoip_coverage(records: DataFrame, ip_map: IpCountryMap) -> DataFrame:
    """Count article revisions per wiki and year by geolocation status."""
    conditions = {
        "num_registered": IS_REGISTERED,
        "num_hidden": "ip IS NULL OR ip = ''",
        "num_malformed": "NOT is_valid_ip",
        "num_unlocated": "iso2 IS NULL",
        "num_located": "true",
    }
    when_clauses = " ".join(
        f"WHEN {cond} THEN '{reason}'" for reason, cond in conditions.items()
    )
    revisions = filter_article_revisions(records).selectExpr(
        *PAGE_KEYS, "revision", "year(ts) AS year", "contributor", "ip"
    )
    anon_count_expr = "num_hidden + num_malformed + num_unlocated + num_located"
    return (
        ip_map.resolve(revisions)
        .selectExpr("wiki", "year", f"CASE {when_clauses} END AS reason")
        .groupBy("wiki", "year")
        .agg(
            *[
                F.expr(f"count_if(reason = '{reason}') AS {reason}")
                for reason in conditions
            ]
        )
        .selectExpr("*", f"try_divide(num_located, {anon_count_expr}) AS share_located")
    )


def undone_edits_by_country(history: DataFrame, ip_map: IpCountryMap) -> DataFrame:
    """Compute the immediate undo rate of anonymous article edits per wiki and editor country."""
    counts_by_ip = (
        article_anon_revisions(with_undone_flag(history))
        .groupBy("wiki", "ip")
        .agg(F.expr("count(*) AS edits"), F.expr("count_if(undone) AS undone"))
    )
    return (
        ip_map.locate(counts_by_ip)
        .groupBy("wiki", "iso2")
        .agg(F.expr("sum(edits) AS num_revisions"), F.expr("sum(undone) AS num_undone"))
        .selectExpr("*", "num_undone / num_revisions AS share_undone")
    )


def local_edit_share(flows: DataFrame, countries: DataFrame) -> DataFrame:
    """Compute the domestic share of geolocated anonymous edits per wiki and article country."""
    local_edits_expr = f"if(iso_a2 != '{UNKNOWN_CODE}', if(editor_iso2 = iso_a2, num_revisions, 0), NULL)"
    return (
        flows.filter("editor_iso2 IS NOT NULL")
        .join(countries.selectExpr("gid AS country_gid", "iso_a2"), "country_gid")
        .groupBy("wiki", "country_gid", "iso_a2")
        .agg(
            F.expr("sum(num_revisions) AS num_located"),
            F.expr(f"sum({local_edits_expr}) AS num_local"),
        )
        .selectExpr("*", "num_local / num_located AS share_local")
    )


def country_edit_balance(
    anon_edits: DataFrame, article_country: DataFrame, countries: DataFrame
) -> DataFrame:
    """Return domestic, outgoing and incoming edit counts and the net balance per country code."""
    targets = (
        article_country.join(select_known_codes(countries), "gid")
        .select(*PAGE_KEYS, "iso_a2")
        .distinct()
    )
    unpivot_expr = """stack(2,
        origin, if(origin = iso_a2, edits, 0), if(origin = iso_a2, 0, edits), 0L,
        iso_a2, 0L, 0L, if(origin = iso_a2, 0, edits)) AS (iso2, domestic, outgoing, incoming)"""
    return (
        anon_edits.filter("iso2 IS NOT NULL")
        .selectExpr(*PAGE_KEYS, "iso2 AS origin", "num_revisions AS edits")
        .join(targets, list(PAGE_KEYS))
        .selectExpr(unpivot_expr)
        .groupBy("iso2")
        .agg(
            *[F.sum(flow).alias(flow) for flow in ("domestic", "outgoing", "incoming")]
        )
        .selectExpr("*", "outgoing - incoming AS balance")
    )


def top_editor_countries(flows: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top editor countries by anonymous edit count for each article country."""
    country_window = Window.partitionBy("country_gid")
    rank = F.row_number().over(
        country_window.orderBy(F.desc("num_revisions"), "editor_iso2")
    )
    share = F.col("num_revisions") / F.sum("num_revisions").over(country_window)
    return (
        flows.filter("editor_iso2 IS NOT NULL")
        .groupBy("country_gid", "editor_iso2")
        .agg(F.expr("sum(num_revisions) AS num_revisions"))
        .withColumns({"rank": rank, "share": share})
        .filter(f"rank <= {limit}")
        .select("country_gid", "rank", "editor_iso2", "num_revisions", "share")
    )


def editor_countries_by_year(revisions: DataFrame) -> DataFrame:
    """Compute each country's yearly and prior-year share of a wiki's geolocated anonymous edits."""
    year_window = Window.partitionBy("wiki").orderBy("year").rangeBetween(0, 0)
    prev_year_window = year_window.rangeBetween(-1, -1)
    country_prev_year_window = (
        Window.partitionBy("wiki", "iso2").orderBy("year").rangeBetween(-1, -1)
    )
    total_edits = F.sum("num_revisions")
    return (
        article_anon_revisions(revisions)
        .filter("iso2 IS NOT NULL")
        .groupBy("wiki", F.expr("year(ts) AS year"), "iso2")
        .agg(
            F.expr("count(*) AS num_revisions"),
            F.expr("count(DISTINCT page) AS num_articles"),
        )
        .withColumns(
            {
                "share": F.col("num_revisions") / total_edits.over(year_window),
                "prev_share": F.zeroifnull(total_edits.over(country_prev_year_window))
                / total_edits.over(prev_year_window),
            }
        )
    )
