import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pytest

from editatlas import runtime
from editatlas.literals import small_table
from editatlas.storage import layout
from editatlas.storage.changes import BUCKETS_SETTING, BucketedTable, KeyedTable
from editatlas.storage.store import Store
from tests.support import assert_same_rows

ARTICLE_COUNTRY_TABLE = layout.ARTICLE_COUNTRY
SCHEMA = "key string, value int"


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def replace_wiki_partitions(store, rows, wikis=None):
    partitions = wikis and [(wiki,) for wiki in wikis]
    store.replace(
        ARTICLE_COUNTRY_TABLE,
        small_table(store.spark, rows, ARTICLE_COUNTRY_TABLE.columns),
        partitions,
    )


def test_replace_overwrites_or_clears_only_target_partitions(spark, store):
    assert store.read(ARTICLE_COUNTRY_TABLE).isEmpty()
    replace_wiki_partitions(store, [("aa", 1, 1), ("bb", 2, 2), ("cc", 3, 3)])
    replace_wiki_partitions(store, [("aa", 4, 4)], wikis=["aa", "bb"])
    assert_same_rows(
        Store(spark, store.root).read(ARTICLE_COUNTRY_TABLE),
        [("aa", 4, 4), ("cc", 3, 3)],
    )
    replace_wiki_partitions(store, [], wikis=["aa"])
    assert_same_rows(store.read(ARTICLE_COUNTRY_TABLE), [("cc", 3, 3)])
    replace_wiki_partitions(store, [("dd", 5, 5)])
    assert_same_rows(store.read(ARTICLE_COUNTRY_TABLE), [("dd", 5, 5)])
    assert len(store.unused_folders()) == 3


def test_uncommitted_update_is_not_visible_to_readers(spark, store):
    replace_wiki_partitions(store, [("aa", 1, 1)])
    store.update().write(
        ARTICLE_COUNTRY_TABLE,
        small_table(spark, [("aa", 2, 2)], ARTICLE_COUNTRY_TABLE.columns),
    )
    assert_same_rows(store.read(ARTICLE_COUNTRY_TABLE), [("aa", 1, 1)])


def test_edge_case_wiki_names_round_trip_as_partition_values(store):
    names = ["007", "a/b", "a=b c", "é%20", "", "null"]
    replace_wiki_partitions(store, [(name, 1, 1) for name in names], wikis=names)
    assert_same_rows(
        store.read(ARTICLE_COUNTRY_TABLE).select("wiki"), [(name,) for name in names]
    )


def test_wiki_filter_prunes_partitions_and_file_stats_are_accurate(store):
    replace_wiki_partitions(
        store, [("aa", 1, 1), ("aa", 2, 1), ("bb", 2, 2)], wikis=["aa", "bb"]
    )
    plan = (
        store.read(ARTICLE_COUNTRY_TABLE)
        .filter("wiki = 'aa'")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "DataFilters: []" in plan
    for file in store.data_files(ARTICLE_COUNTRY_TABLE).collect():
        assert Path(unquote(urlparse(file.path).path)).stat().st_size == file.size_bytes
        assert file.num_rows == {"aa": 2, "bb": 1}[file.wiki]


def test_wiki_bytes_matches_live_file_sizes(store):
    assert store.wiki_bytes(ARTICLE_COUNTRY_TABLE) == {}
    names = [None, "007", "a/b", "a=b c+", "é%20", "null", "replaced", "emptied"]
    replace_wiki_partitions(store, [(name, 1, 1) for name in names * 2])
    new_rows = [("replaced", page, 1) for page in range(50)] + [("unnamed", 1, 1)]
    replace_wiki_partitions(store, new_rows, wikis=["replaced", "emptied"])
    scanned_sizes = (
        store.data_files(ARTICLE_COUNTRY_TABLE)
        .groupBy("wiki")
        .sum("size_bytes")
        .collect()
    )
    assert store.wiki_bytes(ARTICLE_COUNTRY_TABLE) == dict(scanned_sizes)
    assert set(dict(scanned_sizes)) == {"", *names[1:-1]}


@pytest.mark.parametrize("batches_per_snapshot", [1, 2, 24])
def test_keyed_table_upsert_replace_and_lookup(spark, tmp_path, batches_per_snapshot):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), SCHEMA, ["key"], (), batches_per_snapshot
        )

    def make_df(*rows):
        return small_table(spark, rows, SCHEMA)

    open_table().upsert(make_df(("a", 1), ("a", 2), ("b", 3), (None, 4)), "first")
    open_table().upsert(make_df(("a", 5), (None, 6), ("c", 7)), "second")
    open_table().upsert(make_df(("a", 99)), "second")
    open_table().replace(
        make_df(("b", 0), ("c", 0)), make_df(("c", 8), ("c", 9)), "third"
    )
    assert_same_rows(open_table().read(), [("a", 5), (None, 6), ("c", 8), ("c", 9)])
    assert_same_rows(open_table().lookup(make_df((None, 0), ("b", 0))), [(None, 6)])
    assert open_table().labels() == {"first", "second", "third"}


def test_upsert_precedence_overrides_arrival_order(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], precedence=["value"]
    )
    for batch_id, batch in enumerate([[("a", 2), ("b", 1)], [("a", 1), ("b", 1)]]):
        keyed_table.upsert(small_table(spark, batch, SCHEMA), str(batch_id))
    assert_same_rows(keyed_table.read(), [("a", 2), ("b", 1)])


def test_batches_are_compacted_and_lookup_reads_one_bucket(
    spark, tmp_path, setting, capsys
):
    def open_table():
        return BucketedTable(
            spark, str(tmp_path), SCHEMA, ["key"], batches_per_snapshot=3
        )

    keys_df = small_table(spark, [("a",)], "key string")
    assert open_table().lookup(keys_df).isEmpty()
    folder_counts = []
    for batch_id in range(10):
        setting(BUCKETS_SETTING, 4 + batch_id)
        batch_df = small_table(spark, [(key, batch_id) for key in "abcdefgh"], SCHEMA)
        for _ in range(2):
            open_table().append(batch_df, f"batch-{batch_id}")
        matched_df = open_table().lookup(keys_df)
        matched_df.explain()
        plan = capsys.readouterr().out
        (bucket,) = re.findall(r"PartitionFilters: [^]]*bucket#\d+ = (\d+)", plan)
        folder_counts.append(
            len({Path(file).parent.parent for file in matched_df.inputFiles()})
        )
    assert folder_counts == [1, 2, 3, 1, 2, 3, 1, 2, 3, 1]
    assert 1 < len({folder.name for folder in tmp_path.glob("*/bucket=*")}) <= 4
    open_table().append(batch_df.limit(0), "empty")
    assert_same_rows(
        open_table().lookup(batch_df),
        [(key, n) for key in "abcdefgh" for n in range(10)],
    )
    assert open_table().lookup(keys_df.limit(0)).isEmpty()

    # Deliberately corrupt the other buckets so the lookup fails if it reads any of them.
    for file in tmp_path.glob("*/bucket=*/*.parquet"):
        if file.parent.name != f"bucket={bucket}":
            file.write_bytes(b"not a table")
    assert_same_rows(open_table().lookup(keys_df), [("a", n) for n in range(10)])


def test_materialize_writes_to_shared_folder(spark, tmp_path, setting):
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    setting(runtime.SHARED_FOLDER_SETTING, tmp_path)
    assert all(
        str(tmp_path) in file
        for file in runtime.materialize(spark.range(5)).inputFiles()
    )


def test_cluster_requires_shared_folder_setting():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.SHARED_FOLDER_SETTING):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
