import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from editatlas.runtime import materialize
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    unpack_token_ids,
    documents,
    encode,
    generate_sentence,
)


def test_pipeline_applies_every_stage(spark, tmp_path):
    # The insult, benchmark item and password are synthetic test data.
    item = "Which river flows through the invented town of Osmark, and why does it?"
    clean = {n: generate_sentence(n, 40) for n in range(100)} | {100: None, 101: ""}
    toxic = {n: f"{generate_sentence(n, 40)} dimwit dimwit" for n in range(200, 215)}
    texts = (
        clean
        | toxic
        | {
            300: clean[1],
            301: f"{clean[2]} more",
            302: f"{generate_sentence(302, 9)} {item}",
        }
    )
    texts[303] = "my password=hunter22 is safe"
    rows = [*texts.items(), (5, clean[5]), (None, "no id")]
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, "other") | {"n_chars": 0}
    tables = {
        "documents": [
            {"doc_id": doc_id, "text": text} | extra_columns for doc_id, text in rows
        ],
        "labels": [
            {"doc_id": doc_id, "toxic": int(doc_id in toxic)}
            for doc_id in clean | toxic
        ],
        "benchmark": [{"item_id": 0, "text": item}],
    }
    for name, table in tables.items():
        pq.write_table(pa.Table.from_pylist(table), tmp_path / f"{name}.parquet")

    ids_by_doc = {}
    for piece in sorted(
        corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda p: p.start
    ):
        ids_by_doc.setdefault(piece.doc_id, []).extend(unpack_token_ids(piece.ids))
    expected_texts = clean | {303: "my [SECRET] is safe", None: "no id"}
    assert ids_by_doc == {
        doc_id: [*encode(text), 1] for doc_id, text in expected_texts.items()
    }


def test_stages_preserve_schema_on_empty_input(spark, tiny_data):
    docs_df = documents(spark, [])
    expected_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, tiny_data))
    assert docs_df.collect() == []
