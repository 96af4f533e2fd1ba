"""Load Wikipedia editions into the eight per-wiki tables.

Each table is built with a single query plan, regardless of the number of wikis. The tables are
replaced atomically after all eight have been written, so a failed load leaves every wiki unchanged.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editatlas.jobs.cross_wiki import build_cross_wiki_tables
from editatlas.jobs.exports import located_revisions, page_scores
from editatlas.jobs.lookups import Lookups
from editatlas.jobs.validation import CheckedDumps, check_dumps, report_dumps
from editatlas.operators import edits, geotags
from editatlas.runtime import run_concurrently, run_in_background, scratch_scope
from editatlas.sources.dumps import DumpSource
from editatlas.sources.editions import parse_editions
from editatlas.sources.geotag_sql import select_valid_tags
from editatlas.storage import layout
from editatlas.storage.store import Store, Transaction

log = logging.getLogger(__name__)

# Called with the number of commits remaining after the current one and the name of the table just
# written. Raising an exception aborts the load; editions already committed stay loaded.
ProgressCallback = Callable[[int, str], None]


def _log_progress(commits_left: int, table: str) -> None:
    log.info("wrote %s; %d more groups of editions to load", table, commits_left)


def get_loaded_dump_dates(store: Store) -> dict[str, dt.date]:
    """Return the date of the dump that each wiki in the store was loaded from."""
    return {
        wiki: dt.date.fromisoformat(entry["dump_date"])
        for (wiki,), entry in store.origins(layout.REVISIONS).items()
        if "dump_date" in entry
    }


def load_wikis(
    store: Store,
    source: DumpSource,
    date: dt.date,
    lookups: Lookups,
    wikis: Collection[str] | None = None,
    commits: int = 1,
    progress: ProgressCallback = _log_progress,
) -> list[str]:
    """Load the valid dumps of ``wikis`` (default: all) for ``date`` and return the wikis loaded.

    With multiple ``commits``, an interruption only loses the work on one group of editions.
    """
    with scratch_scope(store.spark):
        dumps = check_dumps(
            store, source.history(wikis, date), source.geotags(wikis, date)
        )
        valid_wikis = [wiki for wiki, _ in dumps.sound]
        groups = [
            valid_wikis[start::commits]
            for start in range(min(commits, len(valid_wikis)))
        ]

        def load_groups() -> None:
            for group_number, group in enumerate(groups, start=1):
                txn = store.update()
                on_written = partial(progress, len(groups) - group_number)
                _write_wiki_tables(
                    txn,
                    _build_inputs_from_dumps(dumps, group, lookups),
                    lookups,
                    on_written,
                )
                txn.commit([(wiki,) for wiki in group], dump_date=str(date))

        expected_dumps = [(wiki, date) for wiki in wikis or ()]
        run_concurrently(
            store.spark, load_groups, lambda: report_dumps(store, dumps, expected_dumps)
        )
    return valid_wikis


def load_all_wikis(
    store: Store,
    source: DumpSource,
    editions: DataFrame,
    date: dt.date,
    lookups: Lookups,
    commits: int = 1,
    progress: ProgressCallback = _log_progress,
) -> list[str]:
    """Load the listed editions not yet loaded for ``date``, then build the cross-wiki tables.

    Rerunning after an interruption resumes from the last commit.
    """
    loaded_dates = get_loaded_dump_dates(store)
    listed_wikis = {
        row.wiki for row in parse_editions(editions).select("wiki").collect()
    }
    pending_wikis = sorted(
        wiki for wiki in listed_wikis if loaded_dates.get(wiki) != date
    )
    loaded_wikis = load_wikis(
        store, source, date, lookups, pending_wikis, commits, progress
    )
    build_cross_wiki_tables(store)
    return loaded_wikis


def reload_wikis(store: Store, source: DumpSource, lookups: Lookups) -> None:
    """Load, in date order, every dump that is newer than its wiki's currently loaded dump."""
    available_dumps = source.available()
    for date in sorted({date for _, date in available_dumps}):
        loaded_dates = get_loaded_dump_dates(store)
        wikis = [
            w
            for w, dump_date in available_dumps
            if dump_date == date > loaded_dates.get(w, dt.date.min)
        ]
        if wikis:
            load_wikis(store, source, date, lookups, wikis)


def load_records(
    store: Store,
    records: DataFrame,
    geo_tags: DataFrame,
    scores: DataFrame,
    lookups: Lookups,
) -> None:
    """Load editions from revision records, fully overwriting the per-wiki tables."""
    revisions = records.select(
        "wiki", "ns", "page", "revision", "contributor", "ip", "ts"
    )
    inputs = _WikiTableInputs(
        lookups.ip_map.locate(revisions), None, geo_tags.distinct(), scores
    )
    with scratch_scope(store.spark):
        txn = store.update()
        _write_wiki_tables(txn, inputs, lookups, partial(_log_progress, 0))
        txn.commit()


class _WikiTableInputs(NamedTuple):
    """Input DataFrames for building the eight tables for a group of wikis."""

    revisions: DataFrame
    # None if computing it would require a full revision scan; it is then derived from page stats.
    articles: DataFrame | None
    geo_tags: DataFrame
    scores: DataFrame


def _build_inputs_from_dumps(
    dumps: CheckedDumps, wikis: list[str], lookups: Lookups
) -> _WikiTableInputs:
    wiki_filter = F.col("wiki").isin(wikis)
    pages = dumps.history.rows.filter(wiki_filter)
    return _WikiTableInputs(
        located_revisions(pages, lookups.ip_map),
        edits.articles(pages.filter("num_revisions > 0")),
        select_valid_tags(dumps.geotags.rows.filter(wiki_filter)),
        page_scores(pages),
    )


def _write_wiki_tables(
    txn: Transaction,
    inputs: _WikiTableInputs,
    lookups: Lookups,
    on_written: Callable[[str], None],
) -> None:
    """Write the eight tables: independent ones concurrently, derived ones from stored output."""
    spark = inputs.revisions.sparkSession

    def write(table: layout.Table, df: DataFrame) -> DataFrame:
        stored = txn.write(table, df)
        on_written(table.name)
        return stored

    def write_history_tables() -> DataFrame:
        revisions = write(layout.REVISIONS, inputs.revisions)
        return write(layout.PAGE_STATS, edits.page_stats(revisions))

    stats_future = run_in_background(spark, write_history_tables)

    def write_geo_tables() -> None:
        articles = (
            edits.articles(stats_future.result())
            if inputs.articles is None
            else inputs.articles
        )
        article_tags = geotags.article_geotags(inputs.geo_tags, articles)
        stored_tags = write(layout.ARTICLE_GEOTAGS, article_tags)
        primary_tags = write(
            layout.ARTICLE_GEOTAG_PRIMARY, geotags.primary_tags(stored_tags)
        )
        reverse_geocode = partial(geotags.place_articles, primary_tags)
        run_concurrently(
            spark,
            lambda: write(layout.ARTICLE_COUNTRY, reverse_geocode(lookups.countries)),
            lambda: write(layout.ARTICLE_PROVINCE, reverse_geocode(lookups.provinces)),
        )

    run_concurrently(
        spark,
        stats_future.result,
        write_geo_tables,
        lambda: write(layout.GEO_TAGS, inputs.geo_tags),
        lambda: write(layout.PAGE_CONTROVERSY, inputs.scores),
    )
