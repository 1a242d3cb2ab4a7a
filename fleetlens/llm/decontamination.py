"""Detects documents that contain much of a benchmark item, even if it is fragmented or reordered.

A seed is an n-gram of ``min_match`` tokens. Documents and items are joined on their seeds, and pairs that share enough
seeds are aligned with greedy string tiling. The fraction of the item covered by tiles determines contamination.
Candidate generation has no false negatives, because every token in a tile belongs to a shared seed.

The corpus is scanned once and its text is never shuffled. A size-capped Bloom filter drops seeds that occur in no
item, and each document is reduced to the tokens covered by its remaining seeds. Benchmarks of any size are supported;
a very large one only lets more false positives through to the join.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import RaggedArray, rolling_hashes
from fleetlens.llm.chunks import Columns, map_chunks
from fleetlens.llm.expressions import text_or_empty
from fleetlens.llm.tiling import greedy_string_tiling
from fleetlens.llm.words import split_lowercase_words
from fleetlens.primitives.joins import lookup_join
from fleetlens.storage import materialize, release

# Tokens are runs of letters and digits, or single characters in scripts written without spaces.
_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+|([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"
_FILTER_BITS_PER_SEED = 64
_MOST_FILTER_BITS = 2**28
# Each Bloom filter probe derives its bit index by right-shifting the seed hash by one of these amounts.
_BLOOM_HASH_SHIFTS = (0, 18, 36)
# A seed that occurs more often than this across items is treated as part of a template.
_TEMPLATE_ITEM_THRESHOLD = 16
_TILES_SCHEMA = "array<struct<item_start: long, doc_start: long, length: long>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    min_match: int = 4,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Check each row of ``documents`` against all items in ``benchmark`` (``item_id``, ``text``).

    A document is ``contaminated`` if tiles of at least ``min_match`` tokens cover at least ``min_coverage`` of any
    item's tokens, ignoring case and punctuation. Returns ``doc_id``, ``contaminated``, ``n_items`` (the number of
    matched items), and the ``item_id``, ``coverage`` and ``tiles`` of the item with the highest coverage. Ties go to
    the lowest id, and these three columns are null for a clean document.

    Null, empty and too-short texts on either side never match, and long texts are not truncated. Items with identical
    tokens are deduplicated, keeping the lowest id. The output has one row per document row, including duplicates. If
    the benchmark is empty, all documents are clean. Other columns are ignored.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            f"Need min_match >= 1 and 0 < min_coverage <= 1, got {min_match} and {min_coverage}"
        )
    items = materialize(
        _deduplicate_items(benchmark, min_match).withColumn(
            "item", F.monotonically_increasing_id()
        )
    )
    item_seeds = items.select(
        "item", "n_tokens", F.posexplode("seeds").alias("place", "seed")
    )
    excerpts = _extract_candidate_excerpts(
        documents, _build_bloom_filter(item_seeds), min_match
    )
    excerpts = materialize(excerpts.withColumn("row", F.monotonically_increasing_id()))

    document_seeds = excerpts.select(
        "row", F.explode(F.array_distinct("seeds")).alias("seed")
    )
    shared_seeds = lookup_join(
        document_seeds, _build_seed_index(item_seeds, min_match, min_coverage), ["seed"]
    )
    pairs = (
        shared_seeds.groupBy("row", "item", "needed")
        .count()
        .where(F.col("count") * min_match >= F.col("needed"))
    )
    pairs = lookup_join(
        pairs.select("row", "item"),
        items.select("item", "item_id", "item_tokens"),
        ["item"],
    )
    pairs = lookup_join(
        pairs,
        excerpts.where("size(seeds) > 0").select("row", "tokens", "places"),
        ["row"],
    )

    # Bitwise NOT reverses the id order like negation, but cannot overflow.
    sort_key = F.struct("coverage", F.bitwise_not("item_id"))
    best_match = F.max_by(F.struct("item_id", "coverage", "tiles"), sort_key).alias(
        "best"
    )
    matches = _compute_tiles(pairs, min_match).where(F.col("coverage") >= min_coverage)
    match_summary = materialize(
        matches.groupBy("row").agg(F.count("*").alias("n_items"), best_match)
    )
    release(items)
    results = (
        excerpts.select("row", "doc_id")
        .join(match_summary, "row", "left")
        .fillna(0, "n_items")
    )
    return results.selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "best.*"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """Drop every row that shares a ``doc_id`` with a contaminated row, keeping all columns. Null ids compare equal."""
    contaminated_ids = (
        find_contamination(documents, benchmark, **settings)
        .where("contaminated")
        .select("doc_id")
        .distinct()
    )
    ids_to_drop = materialize(contaminated_ids)
    return documents.join(
        ids_to_drop, documents["doc_id"].eqNullSafe(ids_to_drop["doc_id"]), "left_anti"
    )


def _tokens(chunk: pa.RecordBatch) -> RaggedArray:
    return split_lowercase_words(chunk["text"], _SEPARATOR).hashed()


def _to_signed_lists(hashes: RaggedArray) -> pa.Array:
    return hashes.holding(hashes.values.view(np.int64)).to_lists()


def _deduplicate_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    def tokenize(chunk: pa.RecordBatch) -> Columns:
        tokens = _tokens(chunk)
        return [
            chunk["item_id"],
            tokens.lengths,
            tokens.to_binary(),
            _to_signed_lists(rolling_hashes(tokens, min_match)),
        ]

    schema = "item_id long, n_tokens long, item_tokens binary, seeds array<long>"
    items = map_chunks(benchmark.select("item_id", text_or_empty()), tokenize, schema)
    return items.groupBy("n_tokens", "item_tokens", "seeds").agg(
        F.min("item_id").alias("item_id")
    )


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of all item seeds, as bytes. Spark sets the bits; only nonzero 64-bit words are collected."""
    n_bits = min(
        2 ** (item_seeds.count() * _FILTER_BITS_PER_SEED + 64).bit_length(),
        _MOST_FILTER_BITS,
    )
    probes = F.array(
        *[
            F.shiftrightunsigned("seed", shift).bitwiseAND(n_bits - 1)
            for shift in _BLOOM_HASH_SHIFTS
        ]
    )
    by_word = item_seeds.select(F.explode(probes).alias("bit")).groupBy(
        F.expr("bit div 64 AS word")
    )
    nonzero_words = by_word.agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits")
    ).toArrow()
    words = np.zeros(n_bits // 64, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint8)


def _extract_candidate_excerpts(
    documents: DataFrame, bloom_filter: np.ndarray, min_match: int
) -> DataFrame:
    """Return each document's seeds that pass the filter, the ``tokens`` they cover and their positions (``places``)."""
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_excerpts(chunk: pa.RecordBatch) -> Columns:
        tokens = _tokens(chunk)
        seeds = rolling_hashes(tokens, min_match)
        starts = tokens.window_starts(min_match)
        for shift in _BLOOM_HASH_SHIFTS:
            bit_index = (seeds.values >> np.uint64(shift)).view(np.int64) & (
                8 * len(broadcast_filter.value) - 1
            )
            is_set = (
                broadcast_filter.value[bit_index >> 3]
                >> (bit_index & 7).astype(np.uint8)
                & 1
            )
            seeds = seeds.where(is_set)
            starts = starts.where(is_set)
        is_covered = np.zeros(len(tokens.values), bool)
        is_covered[starts.values[:, None] + np.arange(min_match)] = True
        positions = tokens.holding(tokens.places).where(is_covered)
        return [
            chunk["doc_id"],
            _to_signed_lists(seeds),
            tokens.where(is_covered).to_binary(),
            positions.to_binary(),
        ]

    schema = "doc_id long, seeds array<long>, tokens binary, places binary"
    return map_chunks(
        documents.select("doc_id", text_or_empty()), extract_excerpts, schema
    )


def _build_seed_index(
    item_seeds: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Build an inverted index from seed to item. ``needed`` is the number of tokens the shared seeds must cover.

    Template seeds would join every item that uses the template to every document that quotes it. If they cannot reach
    ``min_coverage`` of an item on their own, any match must share other seeds too, so they are excluded from the index
    and assumed to match.
    """
    template_seeds = (
        item_seeds.groupBy("seed")
        .count()
        .where(F.col("count") > _TEMPLATE_ITEM_THRESHOLD)
    )
    required_tokens = F.col("n_tokens") * min_coverage - 1e-9
    flagged = lookup_join(item_seeds, template_seeds, ["seed"], "left").withColumn(
        "required", required_tokens
    )
    covered_position = F.explode(
        F.sequence("place", F.col("place") + (min_match - 1))
    ).alias("token")
    template_coverage = (
        flagged.where("count IS NOT NULL")
        .select("item", "required", covered_position)
        .groupBy("item", "required")
        .agg(F.count_distinct("token").alias("assumed"))
        .where("assumed < required")
    )
    indexed = lookup_join(
        flagged, template_coverage.drop("required"), ["item"], "left"
    ).where("count IS NULL OR assumed IS NULL")
    return indexed.selectExpr(
        "seed", "item", "required - coalesce(assumed, 0) AS needed"
    )


def _compute_tiles(pairs: DataFrame, min_match: int) -> DataFrame:
    def tile_pairs(chunk: pa.RecordBatch) -> Columns:
        items, documents = (
            RaggedArray.of_binary(chunk[name], "<u8")
            for name in ("item_tokens", "tokens")
        )
        positions = RaggedArray.of_binary(chunk["places"], "<i8")
        tilings = [
            greedy_string_tiling(items[i], documents[i], positions[i], min_match)
            for i in range(len(items))
        ]
        n_covered = np.array([sum(tile.length for tile in tiles) for tiles in tilings])
        return [chunk["row"], chunk["item_id"], n_covered / items.lengths, tilings]

    return map_chunks(
        pairs,
        tile_pairs,
        f"row long, item_id long, coverage double, tiles {_TILES_SCHEMA}",
    )
