"""Test the physical plans and file layouts needed to scale to large inputs."""

import re
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from editatlas.jobs.cross_wiki import build_cross_wiki_tables
from editatlas.jobs.load import load_records
from editatlas.jobs.lookups import Lookups
from editatlas.literals import empty_table
from editatlas.operators.controversy import contested_pages
from editatlas.operators.joins import BROADCAST_LIMIT_SETTING, prepare_lookup
from editatlas.operators.sequences import SEGMENT_SETTING
from editatlas.plans.conflict import queries as conflict
from editatlas.plans.editing import queries as editing
from editatlas.plans.geography import queries as geography
from editatlas.runtime import run_concurrently, materialize, scratch_scope
from editatlas.sources.boundaries import parse_layer
from editatlas.sources.ip_blocks import parse_networks
from editatlas.sources.tables import read_table
from editatlas.storage import layout
from editatlas.storage.store import Store
from editatlas.streaming.revisions import ControversyStream
from tests.support import assert_same_rows, make_revision_records, table


@pytest.fixture
def plan_of(setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.maxMetadataStringLength", 1000)
    return lambda df: re.sub(
        r"#\d+L?", "", df._jdf.queryExecution().executedPlan().toString()
    )


@pytest.fixture
def scans_in(spark, plan_of, monkeypatch):
    """Return a helper that runs a step and lists the file scans in its write and collect plans."""

    def capture_scans(step):
        plans = []

        def spy_on_action(cls, method_name, get_df):
            original_action = getattr(cls, method_name)

            def action_spy(self, *args, **kwargs):
                plans.append(plan_of(get_df(self)))
                return original_action(self, *args, **kwargs)

            patch.setattr(cls, method_name, action_spy)

        with monkeypatch.context() as patch:
            spy_on_action(DataFrameWriter, "parquet", lambda writer: writer._df)
            spy_on_action(DataFrameWriter, "save", lambda writer: writer._df)
            spy_on_action(type(spark.range(0)), "collect", lambda df: df)
            step()
        return re.findall(r"FileScan .*", "\n".join(plans))

    return capture_scans


def test_revision_geolocation_uses_pruned_scan_and_one_shuffle(
    spark, tiny_data, plan_of
):
    plan = plan_of(editing.article_anon_revisions(spark, tiny_data))
    assert (
        plan.count("Exchange hashpartitioning") == plan.count("BroadcastHashJoin") == 1
    )
    assert "EqualTo(ns,0)" in plan and "IsNull(contributor)" in plan
    assert "sha1" not in plan


def test_long_history_is_not_shuffled_into_one_partition(
    spark, tiny_data, plan_of, setting
):
    setting(SEGMENT_SETTING, 50)
    for query in (conflict.revert_pairs, editing.undone_edits_by_country):
        plan = plan_of(query(spark, tiny_data))
        assert not re.search(
            r"hashpartitioning\(wiki, (page, )?\d+\)|SinglePartition", plan
        )
        assert "hashpartitioning(wiki, page, _segment" in plan


def test_final_scoring_job_scans_short_histories_at_most_twice(
    spark, tiny_data, plan_of
):
    plan = plan_of(conflict.page_controversy(spark, tiny_data))
    assert plan.count("revision_history.parquet") <= 2


@pytest.mark.parametrize(
    "query, scans", [(conflict.page_controversy, 1), (editing.wiki_stats, 3)]
)
def test_history_scan_count_across_all_jobs(
    spark, tiny_data, plan_of, monkeypatch, query, scans
):
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, *args, **kwargs):
        plans.append(plan_of(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    plans.append(plan_of(query(spark, tiny_data)))
    assert "".join(plans).count("revision_history.parquet") == scans


def test_long_page_histories_are_extracted_once(
    spark, tmp_path, plan_of, setting, monkeypatch
):
    setting(SEGMENT_SETTING, 3)
    records = make_revision_records(1, "AABABcB", "xxxxxxx") + make_revision_records(
        2, "AB", "xy"
    )
    table(spark, "revision_history", records).write.parquet(
        f"{tmp_path}/revision_history.parquet"
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        plans.append(plan_of(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    scores_df = contested_pages(read_table(spark, str(tmp_path), "revision_history"))
    assert "".join([*plans, plan_of(scores_df)]).count("revision_history.parquet") == 3
    assert_same_rows(scores_df.select("page", "controversy_score"), [(1, 6)])


def test_batch_counts_histories_once_and_prunes_buckets_for_long_histories(
    spark, tmp_path, setting, scans_in
):
    setting(SEGMENT_SETTING, 6)
    pages = [make_revision_records(1, "AABABcB", "xxxxxxx")]
    pages += [make_revision_records(page, "AB", "xy") for page in range(2, 6)]
    job = ControversyStream(spark, str(tmp_path))
    job.apply(
        table(spark, "revision_history", [r for page in pages for r in page[1:]]),
        "first",
    )
    late_df = table(spark, "revision_history", [page[0] for page in pages])
    scans = [
        scan
        for scan in scans_in(lambda: job.apply(late_df, "late"))
        if "/state/" in scan
    ]
    # Existing and newly appended rows are each counted once and scored once.
    assert (
        sum("ReadSchema: struct<wiki:string,page:bigint>" in scan for scan in scans)
        == 2
    )
    full_row_scans = [scan for scan in scans if "sha1" in scan]
    assert len(full_row_scans) == 3 and re.search(
        r"PartitionFilters: [^]]*bucket = \d+", full_row_scans[0]
    )
    expected = [(1, 7, 6), *[(page, 2, 0) for page in range(2, 6)]]
    assert_same_rows(job.table.read().drop("wiki"), expected)


def test_store_build_avoids_extra_scans_for_articles_and_sizes(
    spark, tmp_path, scans_in
):
    # An article with duplicate revisions, a talk page, a moved page, and revisions with null keys.
    records = make_revision_records(1, "Ac", "xy") * 2 + make_revision_records(
        2, "A", "x", ns=1
    )
    records += (
        make_revision_records(3, "A", "x", ns=1)
        + make_revision_records(3, "AB", "xy")[1:]
    )
    records += [("aawiki", 0, None, 0, 1), ("aawiki", None, 4, 0, 2)]
    table(spark, "revision_history", records).write.parquet(
        f"{tmp_path}/revision_history.parquet"
    )
    tags = [
        ("aawiki", tag_id, page, "earth", True)
        for tag_id, page in enumerate([None, 1, 2, 3, 4, 5])
    ]
    layer = parse_layer(table(spark, "countries", []))
    lookups = Lookups(parse_networks(table(spark, "ip_blocks", [])), layer, layer)
    store = Store(spark, f"{tmp_path}/store")
    history_df = read_table(spark, str(tmp_path), "revision_history")
    scores_df = empty_table(spark, layout.PAGE_CONTROVERSY.columns)

    def build_store():
        load_records(
            store, history_df, table(spark, "geo_tags", tags * 2), scores_df, lookups
        )
        build_cross_wiki_tables(store)

    scans = "".join(scans_in(build_store))
    assert scans.count("revision_history.parquet") == 1
    # One scan each for page statistics, registered edits and anonymous edits.
    assert scans.count("/store/revisions/") == 3
    assert "/store/geo_tags/" not in scans
    assert_same_rows(store.read(layout.ARTICLE_GEOTAGS).select("page"), [(1,), (3,)])
    assert store.read(layout.WIKI_STATS).first().size.endswith((" bytes", " kB"))


def test_scoring_short_histories_uses_one_shuffle(spark, tiny_data, plan_of):
    plan = plan_of(contested_pages(read_table(spark, tiny_data, "revision_history")))
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_top_articles_limit_is_applied_before_shuffle(spark, tiny_data, plan_of):
    plan = plan_of(conflict.top_controversial_articles(spark, tiny_data))
    assert re.search(r"WindowGroupLimit \[wiki\].*Partial", plan)


@pytest.mark.parametrize(
    "limit, join", [(800, "BroadcastHashJoin"), (799, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, setting, plan_of, limit, join
):
    setting(BROADCAST_LIMIT_SETTING, limit)
    assert join in plan_of(
        spark.range(5).join(prepare_lookup(spark.range(100), row_bytes="8"), "id")
    )


def test_article_geotags_writes_one_sorted_file_per_partition(
    spark, small_data, tmp_path
):
    geography.article_geotags(spark, small_data, str(tmp_path))
    files = list(tmp_path.glob("article_geotags/*/wiki=*/*.parquet"))
    assert len(files) == len({file.parent for file in files}) > 1
    for file in files:
        keys = [(row["page"], row["id"]) for row in pq.read_table(file).to_pylist()]
        assert keys == sorted(keys)


def test_scratch_scope_removes_only_its_own_intermediate_files(spark):
    def input_files_exist(df):
        return all(Path(urlparse(file).path).exists() for file in df.inputFiles())

    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        assert input_files_exist(scoped_df)
    assert input_files_exist(outer_df) and not input_files_exist(scoped_df)
