"""Packs documents into fixed-length training sequences using bounded-space online best-fit bin packing.

Documents are split only if they exceed the sequence length. The pieces are hash-partitioned into shards, and each shard
is streamed in id order through a packer that keeps a bounded number of sequences open. A piece goes to the open
sequence with the tightest fit. If none has room and the open-sequence limit is reached, the fullest one is closed.

Pieces are processed in small batches, longest first within each batch. This wastes far less space than packing in
arrival order, while memory stays bounded to one batch plus the open sequences.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import RaggedArray
from fleetlens.llm.chunks import Columns, map_chunks
from fleetlens.llm.expressions import text_or_empty
from fleetlens.llm.tokenization import TokenizerSpec, release_encoder
from fleetlens.shipping import ship_package

SEQUENCE_LENGTH = 2048
_IDS_PER_SHARD = 2**32


def split_into_pieces(
    documents: DataFrame, tokenizer: TokenizerSpec, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize ``documents`` and split them into pieces of ``capacity`` tokens; only the last piece may be shorter.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). Null or empty text yields only the end-of-text token. Every row is
    tokenized, even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """

    def split_batch(batch: pa.RecordBatch) -> Columns:
        token_ids = tokenizer.encode(batch["text"])
        piece_indices = RaggedArray.of_ranges(
            np.zeros(len(token_ids), np.int64), (token_ids.lengths - 1) // capacity + 1
        )
        starts = piece_indices.values * capacity
        pieces = RaggedArray(
            token_ids.values,
            np.append(
                token_ids.offsets[piece_indices.owners] + starts, len(token_ids.values)
            ),
        )
        return [
            batch["doc_id"].take(piece_indices.owners),
            piece_indices.values,
            starts,
            pieces.lengths,
            pieces.to_binary(),
        ]

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_chunks(documents.select("doc_id", text_or_empty()), split_batch, schema)


def compute_shard_count(documents: DataFrame, documents_per_shard: int = 16384) -> int:
    """Derive the number of shards from the document count, since each document has at most one partial piece."""
    return documents.count() // documents_per_shard + 1


def pack_pieces(
    pieces: DataFrame,
    n_shards: int,
    capacity: int = SEQUENCE_LENGTH,
    open_bins: int = 128,
    batch_size: int = 512,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (contiguous from 0) to pieces with ``doc_id``, ``piece`` and ``length``.

    Other columns are passed through, so drop ``ids`` first if only the packing plan is needed. Existing ``sequence_id``
    and ``offset`` columns are replaced. Length ties are broken by ``doc_id`` and ``piece``, so the result is independent
    of input order and partitioning. Duplicate rows are packed separately, and empty input gives an empty result.
    """
    # Until a piece is packed, its sequence_id holds the first sequence id of its shard.
    sorted_pieces = (
        pieces.drop("sequence_id", "offset")
        .withColumn(
            "sequence_id",
            F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_shards)) * _IDS_PER_SHARD,
        )
        .repartitionById(n_shards, F.expr(f"int(sequence_id div {_IDS_PER_SHARD})"))
        .sortWithinPartitions("sequence_id", "doc_id", "piece", "length")
    )

    @F.arrow_udf("array<long>")
    def pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_encoder()
        current_shard = packer = None
        for batch in _rebatch(
            map(pa.RecordBatch.from_struct_array, batches), batch_size
        ):
            (shard_base_ids, lengths), placements = batch.to_pydict().values(), [
                None
            ] * len(batch)
            for i in sorted(
                range(len(batch)), key=lambda i: (shard_base_ids[i], -lengths[i])
            ):
                if shard_base_ids[i] != current_shard:
                    current_shard = shard_base_ids[i]
                    packer = BestFitPacker(capacity, open_bins, shard_base_ids[i])
                placements[i] = packer.place(lengths[i])
            yield pa.array(placements, pa.list_(pa.int64()))

    # Only shard ids and lengths are sent to Python. Each placement depends on the preceding rows, so the UDF is marked
    # nondeterministic to stop Spark from reordering or skipping any.
    ship_package(pieces.sparkSession)
    packed = sorted_pieces.withColumn(
        "offset", pack.asNondeterministic()(F.struct("sequence_id", "length"))
    )
    return packed.withColumns(
        {"sequence_id": F.col("offset")[0], "offset": F.col("offset")[1]}
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence.

    Returns ``sequence_id``, ``ids``, and the ``doc_ids`` and ``offsets`` needed for attention masks. The number of
    pieces collected per sequence is bounded by its token count.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


class BestFitPacker:
    """An online best-fit bin packer with at most ``open_bins`` open bins, numbered from ``first_bin_id``.

    Bit ``n`` of a bitset is set when some open bin has exactly ``n`` free slots. The best fit for an item is
    therefore the lowest set bit at or above its length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, open_bins: int, first_bin_id: int = 0) -> None:
        if open_bins < 1:
            raise ValueError(f"open_bins must be positive, got {open_bins}")
        self._capacity = capacity
        self._may_open = open_bins
        self._next_bin = first_bin_id
        self._free_spaces = 0
        self._bins_by_space: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Permanently assign an item to a bin, and return the bin id and the item's offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of length {length} cannot go in a sequence of {self._capacity}."
            )
        if fit_mask := self._free_spaces >> length:
            free_space = length + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space = self._capacity
            bin_id = self._next_bin
            self._next_bin += 1
        if free_space > length:
            self._keep_open(bin_id, free_space - length)
        return bin_id, self._capacity - free_space

    def _keep_open(self, bin_id: int, free_space: int) -> None:
        if not self._may_open:
            self._take(_lowest_set_bit(self._free_spaces))
        self._bins_by_space[free_space].append(bin_id)
        self._free_spaces |= 1 << free_space
        self._may_open -= 1

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self._may_open += 1
        return bins.pop()


def _rebatch(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``batch_size``, regardless of Spark's batch boundaries. The last may be smaller."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        *full_batches, last_batch = (
            rows.slice(start, batch_size) for start in range(0, len(rows), batch_size)
        )
        yield from full_batches
        pending = [last_batch]
    yield from pending


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
