import pyarrow as pa
import pyarrow.compute as pc

from editatlas.llm import batches

TEXT_BYTES = 100_000


def long_texts(spark):
    return spark.range(150, numPartitions=1).selectExpr(
        f"repeat('x', {TEXT_BYTES} - int(id)) text"
    )


def test_limits_arrow_batch_size_without_dropping_rows(spark):
    def measure_batches(batch_iter):
        for batch in batch_iter:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    session = spark.newSession()
    batches.limit_batch_bytes(session)
    batch_stats = (
        long_texts(session)
        .mapInArrow(measure_batches, "rows long, bytes long")
        .collect()
    )
    assert sum(batch.rows for batch in batch_stats) == 150
    assert (
        max(batch.bytes for batch in batch_stats) < batches.CHUNK_BYTES + 2 * TEXT_BYTES
    )


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(batches.BATCH_BYTES_CONFIG_KEY, "1000")
    batches.limit_batch_bytes(session)
    assert session.conf.get(batches.BATCH_BYTES_CONFIG_KEY) == "1000"


def test_texts_exceeding_batch_size_are_not_truncated(spark, setting):
    setting(batches.BATCH_BYTES_CONFIG_KEY, 1000)
    length_udf = batches.make_chunked_text_udf(
        lambda texts: pc.binary_length(texts), "int"
    )
    actual = long_texts(spark).select(length_udf("text")).collect()
    assert [row[0] for row in actual] == [TEXT_BYTES - i for i in range(150)]
