"""Stores a corpus's token IDs as ORC files, giving trainers random access by stripe or by document.

A store is a directory with two ORC tables:

``tokens``
    One row per document, sorted by ``doc_id`` ascending within and across files. ``ids`` is an integer array,
    which ORC stores with run-length encoding (RLE v2). Every stripe has a row index with statistics and a
    Bloom filter on ``doc_id``, so lookups skip irrelevant files, stripes and row groups.
``shards``
    One row per file with its ``doc_id`` range and global token offset. This table is written last, so its
    presence marks the store as complete.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.llm.arrays import RaggedArray
from fleetlens.llm.chunks import Columns, map_chunks, map_partitions
from fleetlens.llm.expressions import text_or_empty
from fleetlens.llm.tokenization import TokenizerSpec

_ENCODED_SCHEMA = "doc_id long, start_in_shard long, n_tokens long, ids array<int>"
_TOKENS_SCHEMA = f"{_ENCODED_SCHEMA}, shard int"
_SHARDS_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_documents long, n_tokens long, shard_start long"
# At this limit, the broadcast shard offsets take tens of megabytes.
_MAX_BROADCAST_SHARDS = 2_000_000


def write_token_store(
    documents: DataFrame,
    folder: str,
    tokenizer: TokenizerSpec,
    *,
    stripe_bytes: int = 16 * 2**20,
    rows_per_index_entry: int = 1000,
) -> None:
    """Tokenize each text without truncation and write a store to ``folder``, which must not already contain one.

    A null or empty text is encoded as just the end token. All rows are stored: null ``doc_id`` values sort first,
    and duplicates are ordered by text hash. Other columns are ignored, and empty input yields an empty store.
    Texts are sorted before tokenization, so the token IDs are never shuffled.
    """
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        documents.select("doc_id", text_or_empty())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )

    def encode_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        token_offset = 0
        for chunk in chunks:
            ids = tokenizer.encode(chunk["text"])
            yield [
                chunk["doc_id"],
                token_offset + ids.offsets[:-1],
                ids.lengths,
                ids.to_lists(),
            ]
            token_offset += len(ids.values)

    options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": rows_per_index_entry,
        "orc.create.index": True,
        "orc.row.index.stride": rows_per_index_entry,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded = map_partitions(sorted_docs, encode_partition, _ENCODED_SCHEMA).withColumn(
        "shard", F.spark_partition_id()
    )
    encoded.write.options(**options).orc(f"{folder}/tokens")
    _get_shard_index(
        documents.sparkSession.read.schema(_TOKENS_SCHEMA).orc(f"{folder}/tokens")
    ).write.orc(f"{folder}/shards")


def read_token_store(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read a store, optionally filtered to ``doc_ids``.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``. Spark splits the files at
    stripe boundaries and pushes ``doc_id`` predicates down to the ORC indexes.
    """
    tokens = spark.read.schema(_TOKENS_SCHEMA).orc(f"{folder}/tokens")
    if doc_ids is not None:
        tokens = tokens.where(F.col("doc_id").isin(list(doc_ids)))
    offsets = (
        spark.read.schema(_SHARDS_SCHEMA)
        .orc(f"{folder}/shards")
        .select("shard", "shard_start")
    )
    if offsets.count() <= _MAX_BROADCAST_SHARDS:
        offsets = F.broadcast(offsets)
    return tokens.join(offsets, "shard").selectExpr(
        "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "ids"
    )


def with_binary_ids(tokens: DataFrame) -> DataFrame:
    """Serialize the ``ids`` from :func:`read_token_store` as little-endian uint32, the format data loaders expect."""

    def serialize_chunk(chunk: pa.RecordBatch) -> Columns:
        id_lists = chunk["ids"]
        ids = RaggedArray.of_lengths(
            id_lists.flatten().to_numpy().astype("<u4"),
            id_lists.value_lengths().to_numpy(),
        )
        return [chunk["doc_id"], chunk["start"], ids.lengths, ids.to_binary()]

    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_chunks(tokens.select("doc_id", "start", "ids"), serialize_chunk, schema)


def _get_shard_index(tokens: DataFrame) -> DataFrame:
    """Aggregate to one row per file without reading ``ids``. The unpartitioned window runs over only these rows."""
    shards = tokens.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return shards.withColumn(
        "shard_start",
        F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens"),
    )
