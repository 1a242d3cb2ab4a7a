"""Tests that Arrow batches sent to Python workers are limited in bytes, with no rows dropped or truncated."""

import pyarrow as pa
import pyarrow.compute as pc

from fleetlens.llm.chunks import BATCH_BYTES_CONFIG_KEY, CHUNK_BYTES, map_chunks


def text_lengths(df):
    return map_chunks(
        df, lambda chunk: [pc.binary_length(chunk["text"])], "length long"
    )


def test_limits_arrow_batches_to_chunk_size(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10000"})
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    df = spark.range(0, 4000, 1, 1).selectExpr("repeat('x', 4000) AS text")

    def get_max_batch_bytes() -> int:
        sizes_df = df.mapInArrow(
            lambda batches: (
                pa.record_batch({"n": [batch.nbytes]}) for batch in batches
            ),
            "n long",
        )
        return max(sizes_df.collect()).n

    assert get_max_batch_bytes() > 4 * CHUNK_BYTES
    assert text_lengths(df).collect() == [(4000,)] * 4000
    assert CHUNK_BYTES / 2 < get_max_batch_bytes() <= CHUNK_BYTES


def test_preserves_configured_batch_size_and_does_not_truncate_oversized_text(
    spark, settings
):
    settings({BATCH_BYTES_CONFIG_KEY: "1000"})
    configured_size = spark.conf.get(BATCH_BYTES_CONFIG_KEY)
    df = spark.range(0, 3, 1, 1).selectExpr(
        f"repeat('x', int(id * {CHUNK_BYTES})) AS text"
    )
    assert text_lengths(df).collect() == [(0,), (CHUNK_BYTES,), (2 * CHUNK_BYTES,)]
    assert spark.conf.get(BATCH_BYTES_CONFIG_KEY) == configured_size
