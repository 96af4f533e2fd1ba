"""Cross-wiki layer over all stored editions: relations tagged by wiki, derived tables and sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editatlas.functions.text import is_language_edition, size_pretty
from editatlas.literals import small_table
from editatlas.operators import edits
from editatlas.operators.wikis import list_wikis, tagged_union, wiki_stats
from editatlas.operators.years import page_years
from editatlas.runtime import run_concurrently
from editatlas.storage import layout
from editatlas.storage.store import Store

_CROSS_WIKI_SOURCE_TABLES = (
    layout.PAGE_STATS,
    layout.PAGE_CONTROVERSY,
    layout.ARTICLE_GEOTAGS,
    layout.ARTICLE_GEOTAG_PRIMARY,
    layout.ARTICLE_COUNTRY,
    layout.ARTICLE_PROVINCE,
)
_QUERYABLE_TABLES = (
    *layout.WIKI_TABLES,
    *layout.CROSS_WIKI_TABLES,
    layout.COUNTRIES,
    layout.PROVINCES,
    layout.HEXBINS,
    layout.IP_RANGES,
    layout.IP_RUNS,
    layout.UNKNOWN_LOCATIONS,
    layout.MALFORMED_NETWORKS,
    layout.PAGE_CONTROVERSY_BY_DUMP,
    layout.GEO_TAGS_BY_DUMP,
    layout.DUMP_REPORTS,
    layout.HISTORY_QUARANTINE,
    layout.GEOTAG_QUARANTINE,
    layout.REVISION_CSV_QUARANTINE,
    layout.SCORE_CSV_QUARANTINE,
)


def stored_wikis(store: Store) -> DataFrame:
    """List the store's language editions and whether each has revisions, geotags and scores."""
    tables = (layout.PAGE_STATS, layout.GEO_TAGS, layout.PAGE_CONTROVERSY)
    return list_wikis({table.name: store.read(table) for table in tables})


def cross_wiki_relations(store: Store) -> dict[str, DataFrame]:
    """Return the seven relations covering all stored language editions, each as a single scan."""
    relations = {
        "view_article_revisions": edits.filter_article_revisions(
            store.read(layout.REVISIONS)
        )
    }
    relations |= {table.name: store.read(table) for table in _CROSS_WIKI_SOURCE_TABLES}
    return {name: df.filter(is_language_edition()) for name, df in relations.items()}


def build_cross_wiki_tables(store: Store) -> None:
    """Fully refresh the five derived tables, as reloading one wiki can add years to all others."""
    relations = cross_wiki_relations(store)
    revisions_df = store.read(layout.REVISIONS).filter(is_language_edition())
    stats = relations["page_stats"]
    update = store.update()

    def write_anon_edits() -> None:
        article_df = update.write(
            layout.ARTICLE_ANON_EDITS, edits.article_anon_edits(revisions_df)
        )
        country_df = edits.country_anon_edits(article_df, relations["article_country"])
        update.write(layout.COUNTRY_ANON_EDITS, country_df)

    def write_wiki_stats() -> None:
        df = wiki_stats(
            stats, relations["article_geotag_primary"], relations["page_controversy"]
        )
        update.write(layout.WIKI_STATS, df.join(wiki_sizes(store), "wiki"))

    run_concurrently(
        store.spark,
        write_anon_edits,
        write_wiki_stats,
        lambda: update.write(
            layout.ARTICLE_REG_EDITS, edits.article_reg_edits(revisions_df)
        ),
        lambda: update.write(layout.PAGE_YEARS, page_years(stats)),
    )
    update.commit()


def relation_sizes(store: Store) -> DataFrame:
    """Return the row count per wiki for each relation in the cross-wiki layer."""
    derived = {table.name: store.read(table) for table in layout.CROSS_WIKI_TABLES}
    dfs = {
        name: df.select("wiki")
        for name, df in (cross_wiki_relations(store) | derived).items()
    }
    union_df = tagged_union(dfs, "relname")
    return union_df.groupBy("relname", "wiki").agg(F.expr("count(*) AS num_rows"))


def table_sizes(store: Store) -> DataFrame:
    """Return each per-wiki table's number of wikis with rows, row count and size on disk."""
    return _compute_sizes(
        store,
        "relname",
        "count(DISTINCT wiki) AS num_wikis",
        "sum(num_rows) AS reltuples",
    )


def wiki_sizes(store: Store) -> DataFrame:
    """Return each wiki's number of non-empty tables, row count and size on disk."""
    return _compute_sizes(
        store,
        "wiki",
        "int(count(DISTINCT relname)) AS num_tables",
        "sum(num_rows) AS num_rows",
    )


def register_views(store: Store) -> list[str]:
    """Register the store's tables as temp views for ``spark.sql`` and return the view names.

    Views named after a table cover all wikis; ``cross_wiki_<name>`` covers language editions only.
    """
    views = {
        table.name.replace("/", "_"): store.read(table) for table in _QUERYABLE_TABLES
    }
    views |= {
        f"cross_wiki_{name}": df for name, df in cross_wiki_relations(store).items()
    }
    views |= {
        "view_article_revisions": edits.filter_article_revisions(views["revisions"]),
        "view_article_anon_revisions": edits.article_anon_revisions(views["revisions"]),
        "stored_wikis": stored_wikis(store),
        "table_sizes": table_sizes(store),
        "wiki_sizes": wiki_sizes(store),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


def _compute_sizes(store: Store, group_col: str, *count_exprs: str) -> DataFrame:
    """Aggregate counts and size on disk by ``group_col``.

    Sizes come from file system metadata, so a query that uses none of the counts scans no table.
    """
    files = {table.name: store.data_files(table) for table in layout.WIKI_TABLES}
    counts_df = (
        tagged_union(files, "relname").groupBy(group_col).agg(*map(F.expr, count_exprs))
    )
    size_rows = [
        (table.name, wiki, size)
        for table in layout.WIKI_TABLES
        for wiki, size in store.wiki_bytes(table).items()
    ]
    return (
        small_table(
            store.spark, size_rows, "relname string, wiki string, size_bytes bigint"
        )
        .groupBy(group_col)
        .agg(F.expr("sum(size_bytes) AS size_bytes"))
        .join(counts_df, group_col, "left")
        .select(*counts_df.columns, "size_bytes")
        .withColumn("size", size_pretty("size_bytes"))
    )
