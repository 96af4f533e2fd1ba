"""Test the load jobs on the provided dumps against reference Python parsers and SQL definitions."""

import gzip
from collections import Counter, defaultdict
from functools import cache

import pytest

from editatlas.plans.loading import queries
from editatlas.sources.history_xml import FRAGMENT_SETTING
from editatlas.storage.store import Store
from tests import brute_force
from tests.support import (
    SqlDefinitionEvaluator,
    assert_same_rows,
    connect_duckdb,
    create_input_table,
)


def count_duplicate_keys(keys):
    return sum(count > 1 for count in Counter(keys).values())


def score(revisions):
    editors = [brute_force.editor(account, ip) for _, account, ip, _, _ in revisions]
    return brute_force.controversy(editors, [revision[4] for revision in revisions])


class ParsedDumps:
    """Dumps from a data directory, parsed in pure Python to build expected results."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.pages = defaultdict(dict)
        self.tags = defaultdict(list)
        for *dump, seq, text in (
            connect_duckdb(data_dir).execute("FROM history_xml").fetchall()
        ):
            self.pages[tuple(dump)][seq] = brute_force.parse_page(text)
        for *dump, _, line in (
            connect_duckdb(data_dir).execute("FROM geotag_sql").fetchall()
        ):
            self.tags[tuple(dump)] += brute_force.parse_insert(line)
        self.report = [self._check(dump) for dump in {*self.pages, *self.tags}]
        self.sound = sorted(row[:2] for row in self.report if row[-1])
        self.readable = [
            dump for dump, pages in self.pages.items() if all(pages.values())
        ]
        self.as_records = cache(self._as_records)

    def _check(self, dump):
        pages = self.pages.get(dump, {})
        tags = self.tags.get(dump, [])
        revision_keys = [(row[5], row[6]) for row in self.flat([dump])]
        tag_ids = [tag[0] for tag in tags if tag]
        num_bad_pages = list(pages.values()).count(None)
        num_bad_tags = tags.count(None)
        num_errors = (
            num_bad_pages
            + count_duplicate_keys(revision_keys)
            + num_bad_tags
            + count_duplicate_keys(tag_ids)
        )
        history_stats = (
            len(pages),
            num_bad_pages,
            len(revision_keys),
            count_duplicate_keys(revision_keys),
        )
        is_valid = dump in self.pages and dump in self.tags and not num_errors
        return (
            *dump,
            *history_stats,
            len(tag_ids),
            num_bad_tags,
            count_duplicate_keys(tag_ids),
            is_valid,
        )

    def flat(self, dumps):
        return [
            (*dump, seq, pos, *page[:2], *revision)
            for dump in dumps
            for seq, page in self.pages.get(dump, {}).items()
            if page
            for pos, revision in enumerate(page[2])
        ]

    def located(self, dumps):
        country_by_ip = dict(
            self.as_records(tuple(self.pages)).rows("address_countries")
        )
        return [
            (*r[:2], *r[4:8], country_by_ip.get(r[8]), r[9]) for r in self.flat(dumps)
        ]

    def _as_records(self, dumps):
        """Return a SQL definition evaluator with the record tables populated from these dumps."""
        tables = {
            "revision_history": [
                (r[0], *r[4:6], r[3], *r[6:], r[1]) for r in self.flat(dumps)
            ],
            "geo_tags": [
                (d[0], *tag) for d in dumps for tag in self.tags.get(d, []) if tag
            ],
            "wiki_pages": [
                (d[0], p[1], p[0], "", None)
                for d in dumps
                for p in self.pages[d].values()
                if p
            ],
        }
        connection = connect_duckdb(self.data_dir)
        for name, rows in tables.items():
            connection.execute(f"DROP VIEW {name}")
            create_input_table(connection, name, rows)
        return SqlDefinitionEvaluator(connection)

    def by_date(self, listed_only=False):
        definitions = SqlDefinitionEvaluator(connect_duckdb(self.data_dir))
        listed_wikis = definitions.rows("edition_list_load", "SELECT wiki FROM {}")
        valid_dumps = [
            dump for dump in self.sound if not listed_only or dump[:1] in listed_wikis
        ]
        dates = sorted({date for _, date in valid_dumps})
        return {
            date: self.as_records(tuple(d for d in valid_dumps if d[1] == date))
            for date in dates
        }


@pytest.fixture(scope="module")
def dumps(small_data):
    return ParsedDumps(small_data)


@pytest.fixture(scope="module")
def exported(small_data):
    rows_by_wiki = defaultdict(list)
    for wiki, _, line in (
        connect_duckdb(small_data).execute("FROM revision_csv").fetchall()
    ):
        rows_by_wiki[wiki] += {brute_force.parse_csv_line(line)} - {"header"}
    valid_wikis = [
        w
        for w, rows in rows_by_wiki.items()
        if all(rows) and not count_duplicate_keys(r[1:3] for r in rows)
    ]
    assert 0 < len(valid_wikis) < len(rows_by_wiki)
    return [(wiki, *row) for wiki in valid_wikis for row in rows_by_wiki[wiki]]


@pytest.fixture(params=[10**9, 4000])
def whole_and_in_fragments(request, setting):
    setting(FRAGMENT_SETTING, request.param)


@pytest.mark.usefixtures("whole_and_in_fragments")
def test_history_dump_diff(spark, small_data, dumps):
    def build_snapshot(dump):
        pages = [page for _, page in sorted(dumps.pages[dump].items(), reverse=True)]
        return {
            page: (ns, {r[0]: r for r in reversed(revisions)})
            for ns, page, revisions in pages
        }

    expected = []
    sorted_dumps = sorted(dumps.readable)
    for earlier, later in zip(sorted_dumps, sorted_dumps[1:]):
        before = build_snapshot(earlier)
        after = build_snapshot(later)
        for page in {*before, *after} if earlier[0] == later[0] else ():
            (old_ns, old), (new_ns, new) = before.get(page, (None, {})), after.get(
                page, (None, {})
            )
            change_type = (
                "added"
                if old_ns is None
                else "deleted" if new_ns is None else "changed"
            )
            num_modified = sum(
                old[rev_id] != new[rev_id] for rev_id in old.keys() & new.keys()
            )
            counts = (len(new.keys() - old), len(old.keys() - new), num_modified)
            if (old_ns, old) != (new_ns, new):
                expected.append((*later, page, change_type, old_ns, new_ns, *counts))
    assert_same_rows(queries.history_dump_diff(spark, small_data), expected)


def test_load_all_wikis(spark, small_data, dumps):
    expected = [
        (date, *row)
        for date, definitions in dumps.by_date(listed_only=True).items()
        for row in definitions.rows("country_anon_edits")
    ]
    assert_same_rows(queries.load_all_wikis(spark, small_data), expected)


def test_resume_load_all_wikis(spark, small_data, dumps, tmp_path):
    _, definitions = max(dumps.by_date(listed_only=True).items())
    result_df = queries.resume_load_all_wikis(spark, small_data, str(tmp_path))
    assert_same_rows(result_df, definitions.rows("wiki_stats"))
    store = Store(spark, str(tmp_path))
    commits = [
        e["units"] for e in store.journal.entries() if "revisions" in e["tables"]
    ]
    assert len(commits) == 2 and not count_duplicate_keys(
        wiki for units in commits for wiki, in units
    )
    assert any("/revisions/" in path for path in store.unused_folders())


def count_rows_per_wiki(data_dir, relations):
    """Count each relation's rows per wiki. `relations` maps names to SQL definition names."""
    definitions = SqlDefinitionEvaluator(connect_duckdb(data_dir))
    return [
        (name, *row)
        for name, definition in relations.items()
        for row in definitions.rows(
            definition, "SELECT wiki, count(*) FROM {} GROUP BY wiki"
        )
    ]
