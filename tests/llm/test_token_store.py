from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from editatlas.llm import perfect_hash
from editatlas.llm.queries import stored_token_ids
from editatlas.llm.token_store import TokenStore, write_token_store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    unpack_token_ids,
    compute_checksum,
    documents,
    encode,
    read_parquet_rows,
    generate_sentence,
)


@pytest.mark.parametrize("size", [1, 2, 3, 7, 100, 50_000])
def test_perfect_hash_maps_keys_to_unique_slots(size):
    keys = (np.arange(size) - size // 2) << 40
    pilots = perfect_hash.find_pilots(keys)
    slots = perfect_hash.slot_indices(
        keys, pilots[perfect_hash.bucket_indices(keys, size)], size
    )
    assert sorted(slots) == list(range(size))


def test_edge_case_rows_round_trip_via_shards_get_and_fetch(spark, tmp_path):
    texts = dict(enumerate(EDGE_CASE_TEXTS)) | {
        n * 1000: generate_sentence(n, abs(n)) for n in range(-40, 40) if n
    }
    texts |= {-(2**63): "least", 2**63 - 1: generate_sentence(0, 50_000), 7: "zebra"}
    docs = documents(spark, [*texts.items(), (7, "zebra"), (7, "ant"), (None, "no id")])
    store_dir = tmp_path / "a store"
    write_token_store(docs, str(store_dir), 2, shard_text_bytes=4000, keys_per_part=16)
    expected = {doc_id: [*encode(texts[doc_id]), 2] for doc_id in sorted(texts)}

    shards = sorted((store_dir / "payload").iterdir())
    token_stream = np.concatenate([np.fromfile(shard, "<u2") for shard in shards])
    assert len(shards) > 3 and token_stream.tolist() == [
        i for ids in expected.values() for i in ids
    ]

    store = TokenStore.open(str(store_dir))
    assert {doc_id: store.get(doc_id).tolist() for doc_id in texts} == expected
    assert [store.get(doc_id) for doc_id in range(100, 200)] == [None] * 100

    offsets = dict(zip(expected, accumulate(map(len, expected.values()), initial=0)))
    requested_ids = [doc_id for n, doc_id in enumerate(expected) if n % 3]
    keys = documents(
        spark,
        [(doc_id, None) for doc_id in [*requested_ids, *requested_ids, 123, None]],
    )
    fetched = sorted(
        (row.doc_id, row.start, unpack_token_ids(row.ids))
        for row in store.fetch(keys).collect()
    )
    assert fetched == [
        (doc_id, offsets[doc_id], expected[doc_id]) for doc_id in requested_ids
    ]

    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(docs, str(store_dir), 2)


def test_supports_token_ids_above_uint16_and_empty_store(spark, tmp_path):
    wide_store = write_token_store(
        documents(spark, [(1, "one")]), str(tmp_path / "wide"), 70_000
    )
    assert wide_store.get(1).tolist() == [*encode("one"), 70_000]
    empty_store = write_token_store(documents(spark, []), str(tmp_path / "empty"), 2)
    assert (
        empty_store.get(1) is None
        and empty_store.fetch(wide_store.catalog(spark)).collect() == []
    )


def test_query_reads_back_every_document_in_order(spark, small_data, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    offset, expected = 0, []
    for doc in sorted(
        read_parquet_rows(small_data, "documents"), key=lambda doc: doc["doc_id"]
    ):
        ids = [*encode(doc["text"]), 2]
        expected.append((doc["doc_id"], offset, len(ids), compute_checksum(ids)))
        offset += len(ids)
    assert sorted(stored_token_ids(spark, small_data).collect()) == expected
