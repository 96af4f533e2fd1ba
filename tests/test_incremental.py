"""Test streaming and merge jobs with late data, duplicates, failures and reruns."""

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from editatlas.jobs.merges import ArticleEditTables, ScoreTable, TagHistoryTable
from editatlas.literals import small_table
from editatlas.operators.containment import ShapeIndex
from editatlas.operators.geoip import IpCountryMap
from editatlas.operators.sequences import SEGMENT_SETTING
from editatlas.plans.incremental import queries
from editatlas.sources.boundaries import parse_layer
from editatlas.sources.ip_blocks import parse_networks
from editatlas.sources.tables import SCHEMAS
from editatlas.storage.changes import BUCKETS_SETTING
from editatlas.streaming.geotags import ArticlePlacementStream
from editatlas.streaming.pages import DumpIngestStream
from editatlas.streaming.revisions import (
    ControversyStream,
    EditBurstStream,
    MonthlyCountryEditsStream,
)
from tests import brute_force
from tests.support import (
    START_TIME,
    assert_same_rows,
    make_rectangle_ring,
    connect_duckdb,
    make_insert_statement,
    make_revision_records,
    page_xml,
    make_polygon_geojson,
    table,
)

DELIVERY_DATES = [dt.date(year, 1, 20) for year in range(2020, 2025)]


@pytest.fixture(scope="module")
def ip_map(spark):
    return IpCountryMap(
        parse_networks(table(spark, "ip_blocks", [("192.0.2.0/24", "NA")]))
    )


def ingest_and_run(job, rows):
    """Append input rows, run the job from its checkpoint until caught up, and return its output."""
    input_dir = f"{job.root}/arrivals"
    table(job.spark, job.input_table, rows).write.mode("append").parquet(input_dir)
    job.follow(input_dir).awaitTermination()
    return job.table.read()


def test_late_revision_can_lower_score(spark, tmp_path):
    job = ControversyStream(spark, str(tmp_path))
    records = make_revision_records(1, "AABABDcB", "xxxxxxxx")
    late_record = records.pop(5)
    assert_same_rows(ingest_and_run(job, records), [("aawiki", 1, 7, 6)])
    assert_same_rows(
        ingest_and_run(job, [late_record, records[0]]), [("aawiki", 1, 8, 0)]
    )


def test_large_batches_store_each_revision_once(spark, tmp_path, monkeypatch):
    stored_ids = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        original_parquet(writer, path)
        if "revision" in writer._df.columns and not path.endswith("arrivals"):
            stored_ids.extend(
                row.revision for row in spark.read.parquet(path).collect()
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    job = ControversyStream(spark, str(tmp_path))
    records = make_revision_records(1, "AABABcB", "xxxxxxx")
    ingest_and_run(job, records[:4] * 2)
    assert_same_rows(ingest_and_run(job, records[2:] * 2), [("aawiki", 1, 7, 6)])
    assert sorted(stored_ids) == [record[4] for record in records]
    assert not (tmp_path / "progress" / "state").exists()


def test_batch_upserts_only_affected_pages(spark, tmp_path, setting):
    setting(BUCKETS_SETTING, 1)
    job = ControversyStream(spark, str(tmp_path))
    large = make_revision_records(1, "AABABcB", "xxxxxxx")
    small = make_revision_records(2, "AB", "xy")
    ingest_and_run(job, large[1:] + small)
    ingest_and_run(job, large[:2])
    assert_same_rows(
        ingest_and_run(job, small[:1]), [("aawiki", 1, 7, 6), ("aawiki", 2, 2, 0)]
    )
    changes_df = spark.read.parquet(f"{tmp_path}/page_controversy/w*")
    assert_same_rows(
        changes_df.select("_batch", "page"), [(0, 1), (0, 2), (1, 1), (2, 2)]
    )


@pytest.mark.parametrize("others", [1, 40])
def test_counts_accumulate_with_duplicates_nulls_and_long_pages(
    spark, tmp_path, setting, others
):
    setting(BUCKETS_SETTING, 1)
    setting(SEGMENT_SETTING, 6)
    job = ControversyStream(spark, str(tmp_path))
    edit_war = make_revision_records(1, "AABABcB", "xxxxxxx")
    unchanged = make_revision_records(2, "A" * others, "x" * others)
    # One revision has a null page; the other has only its wiki and page set.
    incomplete = [("aawiki", 0, None, 0, 1), ("aawiki", None, 3)]
    ingest_and_run(job, edit_war[:5] + unchanged + incomplete)
    expected = [("aawiki", 1, 7, 6), ("aawiki", 2, others, 0), ("aawiki", 3, 1, 0)]
    assert_same_rows(ingest_and_run(job, (edit_war[3:] + incomplete) * 2), expected)


def test_revisions_stored_by_failed_batch_are_counted_once(
    spark, tmp_path, monkeypatch
):
    def failing_upsert(*_):
        raise OSError("the job was lost")

    failing_job = ControversyStream(spark, str(tmp_path))
    monkeypatch.setattr(failing_job.table, "upsert", failing_upsert)
    with pytest.raises(StreamingQueryException):
        ingest_and_run(failing_job, make_revision_records(1, "AABABcB", "xxxxxxx"))
    job = ControversyStream(spark, str(tmp_path))
    assert_same_rows(ingest_and_run(job, []), [("aawiki", 1, 7, 6)])


def test_late_revision_merges_two_bursts(spark, tmp_path):
    minutes = [0, 1, 2, 3, 63, 183, 184, 185, 186, 187, 123, 247 + 1 / 60]
    records = [
        (*record[:7], START_TIME + dt.timedelta(minutes=minute), *record[8:])
        for record, minute in zip(
            make_revision_records(1, "ABABACCCCdAA", "x" * 12), minutes
        )
    ]
    job = EditBurstStream(spark, str(tmp_path))
    initial_df = ingest_and_run(
        job, records[:10] + make_revision_records(2, "AAAAA", "xxxxx")
    )
    assert_same_rows(
        initial_df.select("num_revisions", "num_editors"), [(5, 2), (5, 2)]
    )
    assert_same_rows(
        ingest_and_run(job, records[9:]),
        [("aawiki", 1, START_TIME, records[9][7], 11, 4)],
    )


def test_batch_updates_hourly_activity_without_staging_revisions(
    spark, tmp_path, monkeypatch
):
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path):
        if not path.endswith("arrivals"):
            written_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    records = make_revision_records(1, "ABABA", "xxxxx")
    # The input includes duplicates, a burst with a null page and a revision with a null timestamp.
    incomplete = [(*r[:2], None, *r[3:]) for r in records] + [("aawiki", 0, 1, 9, 9)]
    bursts_df = ingest_and_run(
        EditBurstStream(spark, str(tmp_path)), records * 2 + incomplete
    )
    assert_same_rows(bursts_df, [("aawiki", 1, START_TIME, records[-1][7], 5, 2)])
    assert not any("revision" in df.columns for df in written_dfs)
    assert written_dfs[0].sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"


@pytest.mark.parametrize("after_writing", [False, True])
def test_retried_burst_batch_preserves_deduplication_state(
    spark, tmp_path, after_writing
):
    def failing_replace(*args):
        if after_writing:
            original_replace(*args)
        raise OSError("the job was lost")

    records = make_revision_records(1, "ABABAc", "xxxxxx")
    failing_job = EditBurstStream(spark, str(tmp_path))
    original_replace, failing_job.table.replace = (
        failing_job.table.replace,
        failing_replace,
    )
    with pytest.raises(StreamingQueryException, match="the job was lost"):
        ingest_and_run(failing_job, records[:5])
    bursts_df = ingest_and_run(EditBurstStream(spark, str(tmp_path)), records[2:])
    assert_same_rows(bursts_df, [("aawiki", 1, START_TIME, records[-1][7], 6, 3)])


@pytest.mark.parametrize("job", [ControversyStream, EditBurstStream])
def test_backfill_leaves_no_ip_addresses_on_disk(spark, tmp_path, job):
    history_df = table(
        spark, "revision_history", make_revision_records(1, "cdcdAc", "xxxxxx")
    )
    assert job(spark, str(tmp_path)).backfill(history_df, deliveries=1).count() == 1
    stored = [pq.read_table(file).to_pylist() for file in tmp_path.rglob("*.parquet")]
    assert stored and "192.0.2" not in str(stored)


def test_state_distinguishes_editors_by_compact_keys(spark, tmp_path):
    editors = [
        (65, None),
        (65, "192.0.2.9"),
        (None, "65"),
        (None, "065"),
        (None, None),
        (None, ""),
    ]
    editors += [
        (None, ip) for ip in ("192.0.2.1", "192.0.2.1", "2001:db8::a", "2001:DB8::A")
    ]
    records = [
        (*record[:5], *editor, *record[7:])
        for record, editor in zip(
            make_revision_records(1, "A" * 10, "x" * 10), editors, strict=True
        )
    ]
    bursts_df = ingest_and_run(EditBurstStream(spark, str(tmp_path)), records)
    assert_same_rows(bursts_df.select("num_revisions", "num_editors"), [(10, 6)])
    (state_file,) = (tmp_path / "state").rglob("*.parquet")
    editor_keys = pq.read_table(state_file)["editor"].to_pylist()
    assert sorted(map(len, editor_keys)) == [0, 2, 3, 24, 24, 24]


@pytest.mark.parametrize("job", [ControversyStream, EditBurstStream])
def test_resume_fails_when_results_exist_without_state(spark, tmp_path, job):
    output_table = job(spark, str(tmp_path)).table
    output_table.upsert(output_table.read(), "batch-0")
    with pytest.raises(ValueError, match="missing or outdated"):
        job(spark, str(tmp_path))


def test_new_tags_update_and_delete_article_placements(spark, tmp_path):
    shapes = [
        (1, make_polygon_geojson(make_rectangle_ring(0, 0, 2, 2))),
        (2, make_polygon_geojson(make_rectangle_ring(2, 0, 4, 2))),
    ]
    countries = ShapeIndex(
        parse_layer(small_table(spark, shapes, "gid bigint, geojson string"))
    )
    articles_df = small_table(
        spark, [("aawiki", p) for p in range(4)], "wiki string, page bigint"
    )
    job = ArticlePlacementStream(spark, str(tmp_path), articles_df, countries)

    def make_tag(tag_id, page, lon, is_primary=False):
        return ("aawiki", tag_id, page, "earth", is_primary, 1, lon)

    initial_tags = [make_tag(page, page, 1) for page in range(5)] + [
        make_tag(tag_id, 0, 3) for tag_id in (10, 11, 12)
    ]
    assert ingest_and_run(job, initial_tags).count() == 4
    new_tags = [
        make_tag(20, 1, 3, True),
        make_tag(21, 2, 9, True),
        *[make_tag(tag_id, 3, 1) for tag_id in range(30, 34)],
    ]
    assert_same_rows(
        ingest_and_run(job, initial_tags + new_tags).select("page", "gid"),
        [(0, 1), (1, 2)],
    )


def test_late_older_dump_does_not_overwrite_newer_rows(spark, tmp_path, ip_map):
    job = DumpIngestStream(spark, str(tmp_path), ip_map)
    ingest_and_run(
        job,
        [
            (
                "aawiki",
                DELIVERY_DATES[1],
                0,
                page_xml(make_revision_records(0, "c", "x")),
            )
        ],
    )
    older_dump = [
        ("aawiki", DELIVERY_DATES[0], 5, page_xml(make_revision_records(0, "AB", "xy")))
    ]
    result_df = ingest_and_run(
        job, [*older_dump, ("aawiki", DELIVERY_DATES[0], 6, "<page>")]
    )
    assert_same_rows(
        result_df.select("revision", "dump_date", "contributor", "iso2"),
        [(0, DELIVERY_DATES[1], None, "NA"), (1, DELIVERY_DATES[0], ord("B"), None)],
    )
    assert_same_rows(
        job.quarantine.read().select("seq", "problem"), [(6, "malformed XML")]
    )


@pytest.mark.parametrize("after_writing", [False, True])
def test_failed_batch_is_counted_once_after_restart(
    spark, tmp_path, ip_map, after_writing
):
    class FailingStream(MonthlyCountryEditsStream):
        def apply(self, batch, label):
            if after_writing:
                super().apply(batch, label)
            raise OSError("the job was lost")

    placements_df = small_table(
        spark, [("aawiki", 1, 7)], "wiki string, page bigint, gid bigint"
    )
    records = make_revision_records(1, "cdAe", "wxyz")
    with pytest.raises(StreamingQueryException):
        ingest_and_run(
            FailingStream(spark, str(tmp_path), placements_df, ip_map), records[:3]
        )
    job = MonthlyCountryEditsStream(spark, str(tmp_path), placements_df, ip_map)
    assert_same_rows(
        ingest_and_run(job, records[1:]), [(START_TIME.date(), "aawiki", 7, "NA", 3)]
    )


def make_yearly_deliveries(spark, *deliveries):
    """Build a revision history DataFrame, giving each delivery the next yearly dump date."""
    rows = [
        (*record[:-1], date)
        for date, records in zip(DELIVERY_DATES, deliveries)
        for record in records
    ]
    return table(spark, "revision_history", rows)


def test_merge_applies_each_missed_delivery_once(spark, tmp_path, ip_map):
    records = make_revision_records(1, "ABc-" + "AD-", "x" * 7)
    tables = ArticleEditTables(spark, str(tmp_path))
    tables.catch_up(make_yearly_deliveries(spark, records[:4]), ip_map)
    for _ in range(2):
        tables.catch_up(
            make_yearly_deliveries(spark, records[:4], records[4:5], records[5:] * 2),
            ip_map,
        )
    assert_same_rows(
        tables.read().drop("wiki", "page"),
        [
            (ord("A"), None, 2, "updated"),
            (ord("B"), None, 1, "kept"),
            (ord("D"), None, 1, "inserted"),
            (None, "NA", 1, "kept"),
            (None, None, 2, "updated"),
        ],
    )


def test_repeated_rescoring_preserves_previous_score(spark, tmp_path):
    *earlier, latest = make_revision_records(
        2, "BABAcA", "yyyyyy"
    ) + make_revision_records(1, "AABABcB", "xxxxxxx")
    scores = ScoreTable(spark, str(tmp_path))
    scores.catch_up(make_yearly_deliveries(spark, earlier))
    for _ in range(2):
        scores.catch_up(
            make_yearly_deliveries(
                spark, earlier, [latest, *make_revision_records(3, "A", "x")]
            )
        )
    assert_same_rows(
        scores.read().drop("wiki"),
        [(1, 0, 6, True), (2, 6, 6, False), (3, None, 0, True)],
    )


def test_tag_history_tracks_inserts_updates_deletes_and_reinserts(spark, tmp_path):
    snapshots = [
        make_insert_statement(
            (1, 1, 0, 0), (2, 1, 0, 0), (3, 1, 0, 0), (4, 1, "NULL", 0)
        ),
        make_insert_statement((1, 1, 5, 0), (4, 1, "NULL", 0)),
        make_insert_statement((9, 1, 0, 0), (9, 1, 0, 0)),
        make_insert_statement((1, 1, 5, 0), (2, 1, 0, 0), (4, 1, "NULL", 0)),
    ]
    lines = [
        ("aawiki", date, 0, text.encode())
        for date, text in zip(DELIVERY_DATES, snapshots)
    ]
    lines += [
        ("bbwiki", DELIVERY_DATES[0], 0, make_insert_statement((7, 1, 0, 0)).encode())
    ]
    lines += [("bbwiki", DELIVERY_DATES[4], 0, b"-- no tags")]
    tags = TagHistoryTable(spark, str(tmp_path))
    for batch in (lines[:2], lines, lines):
        tags.merge(spark.createDataFrame(batch, SCHEMAS["geotag_sql"]))
    assert_same_rows(
        tags.table.read().selectExpr(
            "gt_id", "year(first_seen)", "year(last_changed)", "deleted"
        ),
        [
            (1, 2020, 2021, False),
            (2, 2020, 2023, False),
            (3, 2020, 2021, True),
            (4, 2020, 2020, False),
            (7, 2020, 2024, True),
        ],
    )


def test_merge_geo_tags_matches_reference_replay(spark, small_data):
    dumps = defaultdict(list)
    for wiki, date, _, line in (
        connect_duckdb(small_data).execute("FROM geotag_sql").fetchall()
    ):
        dumps[date, wiki] += brute_force.parse_insert(line)
    previous, expected = defaultdict(dict), {}
    for (date, wiki), tags in sorted(dumps.items()):
        current = {tag[0]: tag for tag in tags if tag}
        if len(current) < len(tags):
            continue
        for tag_id, tag in (previous[wiki] | current).items():
            if previous[wiki].get(tag_id) != current.get(tag_id):
                first_seen = (
                    expected[wiki, tag_id][5] if (wiki, tag_id) in expected else date
                )
                is_deleted = tag_id not in current
                expected[wiki, tag_id] = (
                    wiki,
                    *tag[:2],
                    *tag[4:6],
                    first_seen,
                    date,
                    is_deleted,
                )
        previous[wiki] = current
    assert_same_rows(queries.merge_geo_tags(spark, small_data), expected.values())
