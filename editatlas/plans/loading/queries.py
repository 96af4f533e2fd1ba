"""Queries that run a load job and return its output, plus input validation queries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from editatlas.functions.text import is_language_edition
from editatlas.jobs import cross_wiki, inventory, load, lookups
from editatlas.literals import small_table
from editatlas.operators import constraints, edits, wikis
from editatlas.operators.joins import prepare_lookup
from editatlas.plans.dataset import Dataset, open_dataset, output_store
from editatlas.reports import dump_diff
from editatlas.runtime import run_concurrently
from editatlas.sources.dumps import DumpTables
from editatlas.sources.editions import parse_editions
from editatlas.sources.history_xml import DUMP_KEYS, flatten_revisions, parse_pages
from editatlas.storage import layout
from editatlas.storage.store import Store

# Maximum number of per-date stores to load concurrently.
_MAX_CONCURRENT_DATES = 4


def init_boundary_layers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the country, province and hexagon layers, and describe every stored feature."""
    data = open_dataset(spark, data_dir)
    store = output_store(spark, out_dir)
    lookups.init_boundary_layers(
        store, *map(data.table, ("countries", "provinces", "hexbins"))
    )
    return lookups.describe_layers(store)


def ip_blocks_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the IP-to-country map as comparable ranges of IPv4 and IPv6 addresses."""
    blocks = open_dataset(spark, data_dir).table("ip_blocks")
    return lookups.load_ip_blocks(output_store(spark, out_dir), blocks)


def edition_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published edition list with numeric counts and each edition's wiki name."""
    return parse_editions(open_dataset(spark, data_dir).table("editions"))


def load_wiki(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load each valid dump into the store for its date, and summarise stored rows per page."""
    data = open_dataset(spark, data_dir)
    source = _get_dump_source(data)
    lookup_tables = _build_lookups(data)

    def load_for_date(store: Store, date: dt.date) -> DataFrame:
        load.load_wikis(store, source, date, lookup_tables)
        return inventory.page_inventory(store)

    return _load_per_date(source, output_store(spark, out_dir), load_for_date)


def load_all_wikis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all listed editions per date; return anonymous edits by article and editor country."""
    data = open_dataset(spark, data_dir)
    source = _get_dump_source(data)
    lookup_tables = _build_lookups(data)

    def load_for_date(store: Store, date: dt.date) -> DataFrame:
        load.load_all_wikis(store, source, data.table("editions"), date, lookup_tables)
        return store.read(layout.COUNTRY_ANON_EDITS).selectExpr(
            f"DATE '{date}' AS dump_date", "*"
        )

    return _load_per_date(source, output_store(spark, out_dir), load_for_date)


def reload_wikis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply all dumps to one store in date order, and summarise each wiki's final state."""
    data = open_dataset(spark, data_dir)
    store = output_store(spark, out_dir)
    load.reload_wikis(store, _get_dump_source(data), _build_lookups(data))
    return inventory.wiki_inventory(store)


def resume_load_all_wikis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Simulate a failure in the latest load's last batch, resume it, and return per-wiki stats."""
    data = open_dataset(spark, data_dir)
    store = output_store(spark, out_dir)
    source = _get_dump_source(data)
    lookup_tables = _build_lookups(data)

    def fail_on_last_batch(commits_left: int, table: str) -> None:
        if not commits_left:
            raise InterruptedError(f"stopped after writing {table}")

    latest_date = _list_dump_dates(source)[-1]
    run_load = partial(
        load.load_all_wikis,
        store,
        source,
        data.table("editions"),
        latest_date,
        lookup_tables,
    )
    with suppress(InterruptedError):
        run_load(commits=2, progress=fail_on_last_batch)
    run_load()
    return store.read(layout.WIKI_STATS).drop("size").orderBy("wiki")


def build_cross_wiki_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the revision records, build the cross-wiki tables, and count their rows per wiki."""
    store = _store_records(open_dataset(spark, data_dir), out_dir)
    cross_wiki.build_cross_wiki_tables(store)
    return cross_wiki.relation_sizes(store)


def table_sizes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the revision records, and return the size of each of the eight tables."""
    return cross_wiki.table_sizes(
        _store_records(open_dataset(spark, data_dir), out_dir)
    )


def wiki_sizes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the revision records, and return each wiki's storage usage."""
    return cross_wiki.wiki_sizes(_store_records(open_dataset(spark, data_dir), out_dir))


def list_wikis(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the editions that have history data, with their source formats."""
    data = open_dataset(spark, data_dir)
    tables = {
        "records": "revision_history",
        "xml": "history_xml",
        "csv": "revision_csv",
    }
    return wikis.list_wikis({fmt: data.table(name) for fmt, name in tables.items()})


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the records for duplicate keys, unknown pages and missing required values."""
    data = open_dataset(spark, data_dir)
    return constraints.check_records(
        data.records(), *map(data.table, ("wiki_pages", "geo_tags"))
    )


def history_dump_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages added, deleted, moved or modified between an edition's dumps."""
    pages, _ = parse_pages(open_dataset(spark, data_dir).table("history_xml"))
    return dump_diff.history_dump_diff(pages)


def _get_dump_source(data: Dataset) -> DumpTables:
    return DumpTables(data.table("history_xml"), data.table("geotag_sql"))


def _build_lookups(data: Dataset) -> lookups.Lookups:
    return lookups.Lookups(
        data.ip_ranges(), data.layer("countries"), data.layer("provinces")
    )


def _list_dump_dates(source: DumpTables) -> list[dt.date]:
    """Return the sorted history dump dates, or today's date (an empty load) if there are none."""
    return sorted({date for _, date in source.available()}) or [dt.date.today()]


def _load_per_date(
    source: DumpTables, parent: Store, load_fn: Callable[[Store, dt.date], DataFrame]
) -> DataFrame:
    """Load each dump date into a separate store and union the results."""
    spark = parent.spark
    tasks = [
        partial(load_fn, Store(spark, f"{parent.root}/{d}"), d)
        for d in _list_dump_dates(source)
    ]
    results = []
    for start in range(0, len(tasks), _MAX_CONCURRENT_DATES):
        results += run_concurrently(
            spark, *tasks[start : start + _MAX_CONCURRENT_DATES]
        )
    return wikis.union_all(results)


def _store_records(data: Dataset, out_dir: str | None) -> Store:
    store = output_store(data.spark, out_dir)
    lookup_tables = _build_lookups(data)
    scores = data.page_controversy()
    load.load_records(
        store, data.records(), data.table("geo_tags"), scores, lookup_tables
    )
    return store
