"""Clusters near-duplicate documents with Order MinHash, and verifies every edge by banded alignment.

A text is the sequence of its lower-cased words. The similarity of two texts is the matched fraction of their best
alignment: ``matched / (matched + unmatched in either)``, where a word can match only if it is covered by a shingle
present in both texts. As a result, an edit costs one word rather than all its shingles, frequent words do not match by
chance, and a moved passage counts as changed. Clusters are the connected components of the similarity graph.

Exact duplicates are collapsed first. Texts that share an LSH band key form a bucket, and buckets are never truncated:

1. Each member is aligned with the bucket's most central member. This resolves a cluster of near duplicates of any
   size with about one alignment per text.
2. The remaining hot (oversized) buckets around one cluster are combined into a merged bucket. Members that share a
   rare shingle are compared in a small bucket for that shingle. All other pairs can only match on words covered by
   common shingles, so only those words are compared, and members with too few of them are pruned. This handles
   templates or boilerplate shared by many different texts, even if each of them has near duplicates of its own.
3. Members still outside the largest cluster of their bucket are compared with all its members using parity bitmaps.
   Small buckets emit the few candidate pairs that pass this filter, for later alignment. Merged buckets emit no
   candidates: they are aligned in place, in bounded-size blocks, and emit only edges that connect separate clusters.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.actions import run_concurrently
from fleetlens.llm import order_minhash
from fleetlens.llm.arrays import (
    RaggedArray,
    isin_sorted,
    cumulative_count,
    mix64,
    rolling_hashes,
)
from fleetlens.llm.chunks import Columns, map_chunks
from fleetlens.llm.expressions import unique_column_name, text_or_empty
from fleetlens.llm.words import EncodedWords, split_words
from fleetlens.primitives.components import connected_components
from fleetlens.primitives.joins import lookup_join
from fleetlens.primitives.ranking import top_n_per_group
from fleetlens.storage import materialize, release

_WORD_HASH_DTYPE = "<u4"
# When sizing blocks, a text counts as one member per this many words, rounded up.
_WORDS_PER_MEMBER = 512


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts whose shingles have Jaccard similarity ``j`` share a band key with probability about ``j ** minima``.
    With the defaults, the probability of sharing no key is about 1e-10 at ``j = 0.8``, 1e-4 if 5% of the words are
    replaced at random, and 0.5% if enough words are replaced to reach the threshold.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    minima: int = 3
    # A bucket with more members than this is hot; a shingle with more occurrences in merged buckets is common.
    rare_count: int = 32
    # Approximate size of the blocks in which merged buckets are compared.
    block_size: int = 1024

    def shingles(self, words: RaggedArray) -> RaggedArray:
        return rolling_hashes(words, self.shingle_words)

    def covered(self, shingle_mask: np.ndarray) -> np.ndarray:
        return order_minhash.covered_word_mask(shingle_mask, self.shingle_words)

    def within(self, texts: RaggedArray, shingle_mask: np.ndarray) -> RaggedArray:
        """Return the words covered by a selected shingle. The mask spans the flattened shingles of all texts."""
        start_mask = np.zeros(len(texts.values), bool)
        start_mask[texts.window_starts(self.shingle_words).values] = shingle_mask
        return texts.where(self.covered(start_mask)[: len(start_mask)])

    def holds(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_shingles: np.ndarray,
        right_shingles: np.ndarray,
    ) -> bool:
        """Return whether two texts meet the similarity threshold."""
        total = len(left) + len(right)
        left = left[self.covered(isin_sorted(left_shingles, np.sort(right_shingles)))]
        right = right[self.covered(isin_sorted(right_shingles, np.sort(left_shingles)))]
        return order_minhash.is_within_edit_budget(
            left, right, self.budget(total) - (total - len(left) - len(right))
        )

    def budget(
        self, total_words: Column | np.ndarray | int
    ) -> Column | np.ndarray | float:
        """Return the maximum number of unmatched words allowed for two texts with this combined length."""
        return total_words * ((1 - self.threshold) / (1 + self.threshold)) + 1e-9


def find_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id`` (the minimum id in its cluster) and ``is_duplicate`` flag.

    Null text is treated as empty. A text shorter than one shingle matches only the same word sequence, and long texts
    are never truncated. Rows with a null id are skipped. For duplicate ids, the text with the smallest digest is used.
    Other columns are ignored, and empty input gives an empty result.
    """
    texts = documents.where("doc_id IS NOT NULL").select(
        "doc_id", _text_digest().alias("digest"), text_or_empty()
    )
    sketches = materialize(_compute_sketches(texts, similarity))
    unique_texts = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("keys").alias("keys")
    )
    profiles = materialize(
        _build_comparison_profiles(
            texts, _find_bucket_candidates(unique_texts, similarity), similarity
        )
    )

    centre_edges = materialize(
        _aligned(_pair_with_bucket_centres(profiles, similarity), profiles, similarity)
    )
    small_members, merged_members = _find_unresolved_members(
        profiles, centre_edges, similarity
    )
    edges = centre_edges.union(
        _aligned(_find_candidate_pairs(small_members, similarity), profiles, similarity)
    )
    roots = connected_components(
        edges.select("node", "partner").union(
            _links_in_crowds(merged_members, similarity)
        )
    )
    release(profiles, centre_edges, small_members, merged_members)

    clusters = unique_texts.join(roots, "node", "left").selectExpr(
        "digest", "coalesce(root, node) AS class_id"
    )
    clustered_docs = lookup_join(
        sketches.select("doc_id", "digest"), clusters, ["digest"]
    )
    return clustered_docs.selectExpr(
        "doc_id", "class_id", "doc_id != class_id AS is_duplicate"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the row with the minimum id in each cluster, with all its columns. Rows with a null id are dropped."""
    retained_ids = (
        find_near_duplicates(documents, similarity)
        .where("NOT is_duplicate")
        .select("doc_id")
    )
    row_number_col = unique_column_name(documents, "copy")
    ranked = documents.join(
        materialize(retained_ids), "doc_id", "left_semi"
    ).withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy("doc_id").orderBy(_text_digest())),
    )
    return ranked.where(F.col(row_number_col) == 1).to(documents.schema)


def _text_digest() -> Column:
    return F.substring(F.unhex(F.sha2(text_or_empty(), 256)), 1, 16)


def _hash_words(batch: pa.RecordBatch, similarity: SimilaritySettings) -> RaggedArray:
    vocabulary, codes = split_words(batch["text"])
    hashes = EncodedWords(pc.utf8_lower(vocabulary), codes).hashed()
    return order_minhash.pad_to_shingle_size(
        hashes.holding(hashes.values.astype(_WORD_HASH_DTYPE)), similarity.shingle_words
    )


def _compute_parity_bitmaps(words: RaggedArray) -> pa.Array:
    labelled = order_minhash.with_occurrence_labels(
        words.holding(mix64(words.values.astype(np.uint64)))
    )
    return order_minhash.parity_bitmaps(labelled).to_binary()


def _compute_sketches(texts: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        labelled = order_minhash.with_occurrence_labels(
            similarity.shingles(_hash_words(batch, similarity))
        )
        keys = order_minhash.compute_band_keys(
            labelled, similarity.bands, similarity.minima
        )
        key_lists = RaggedArray.of_lengths(
            keys.ravel(), np.full(len(keys), similarity.bands)
        ).to_lists()
        return [batch["doc_id"], batch["digest"], key_lists]

    sketches = map_chunks(
        texts, sketch_batch, "doc_id long, digest binary, keys array<long>"
    )
    return (
        sketches.groupBy("doc_id")
        .agg(F.min(F.struct("digest", "keys")).alias("least"))
        .select("doc_id", "least.*")
    )


def _find_bucket_candidates(
    unique_texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the texts that share a bucket, with those buckets. ``centrality`` is the sum of the bucket sizes."""
    memberships = unique_texts.select("node", F.explode("keys").alias("bucket"))
    collisions = lookup_join(
        memberships,
        memberships.groupBy("bucket").count().where("count > 1"),
        ["bucket"],
    )
    is_hot = F.col("count") > similarity.rare_count
    candidates = collisions.groupBy("node").agg(
        F.sum("count").alias("centrality"),
        F.collect_list(F.when(~is_hot, F.col("bucket"))).alias("small_buckets"),
        F.collect_list(F.when(is_hot, F.col("bucket"))).alias("crowded_buckets"),
    )
    return candidates.join(unique_texts.select("node", "digest"), "node")


def _build_comparison_profiles(
    texts: DataFrame, candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Add the comparison features to ``candidates``: word count, parity bitmap and word hashes."""
    passthrough = candidates.drop("digest")

    def profile_batch(batch: pa.RecordBatch) -> Columns:
        words = _hash_words(batch, similarity)
        return [
            *batch.columns[:-1],
            words.lengths,
            _compute_parity_bitmaps(words),
            words.to_binary(),
        ]

    with_text = candidates.join(
        texts.withColumnRenamed("doc_id", "node"), ["node", "digest"]
    )
    schema = f"{passthrough.schema.toNullable().toDDL()}, size long, parity binary, words binary"
    return map_chunks(
        with_text.select(*passthrough.columns, "text"), profile_batch, schema
    )


def _pair_with_bucket_centres(
    profiles: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Pair each text with the most central member of each of its buckets, unless their lengths rule out a match.

    Centrality ties go to the shortest text, since it has the least content that the others lack.
    """
    members = profiles.withColumn(
        "bucket", F.explode(F.concat("small_buckets", "crowded_buckets"))
    )
    centres = members.groupBy("bucket").agg(
        F.expr("max(struct(centrality, -size, node, size)) AS centre")
    )
    has_similar_length = F.expr("abs(size - centre.size)") <= similarity.budget(
        F.expr("size + centre.size")
    )
    paired = lookup_join(
        members.select("bucket", "node", "size"), centres, ["bucket"]
    ).where(has_similar_length)
    return (
        paired.selectExpr("node", "centre.node AS partner")
        .where("node != partner")
        .distinct()
    )


def _aligned(
    pairs: DataFrame, profiles: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the (``node``, ``partner``) pairs that alignment confirms as similar, with the partner's ``centrality``."""
    partners = profiles.selectExpr(
        "node AS partner", "centrality", "words AS partner_words"
    )
    pairs_with_words = lookup_join(
        lookup_join(pairs, partners, ["partner"]),
        profiles.select("node", "words"),
        ["node"],
    )

    def verify_pairs(batch: pa.RecordBatch) -> Columns:
        texts = [
            RaggedArray.of_binary(batch[name], _WORD_HASH_DTYPE)
            for name in ("words", "partner_words")
        ]
        is_similar = list(
            map(similarity.holds, *texts, *map(similarity.shingles, texts))
        )
        return (
            batch.select(["node", "partner", "centrality"]).filter(is_similar).columns
        )

    return map_chunks(
        pairs_with_words, verify_pairs, "node long, partner long, centrality long"
    )


def _find_rare_shingles(
    hot_texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the occurrences (``uses``) of each rare shingle in ``hot_texts``, as ``node`` and position (``place``)."""

    def list_occurrences(batch: pa.RecordBatch) -> Columns:
        shingles = similarity.shingles(
            RaggedArray.of_binary(batch["words"], _WORD_HASH_DTYPE)
        )
        # rare_count + 1 occurrences are enough to show that a shingle is common.
        within_limit = cumulative_count(shingles.values) <= similarity.rare_count
        nodes = batch["node"].take(shingles.owners[within_limit])
        return [
            shingles.values[within_limit].view(np.int64),
            nodes,
            shingles.places[within_limit],
        ]

    occurrences = map_chunks(
        hot_texts.select("node", "words"),
        list_occurrences,
        "shingle long, node long, place int",
    )
    capped = top_n_per_group(
        occurrences, ["shingle"], ["node", "place"], similarity.rare_count + 1
    )
    by_shingle = capped.groupBy("shingle").agg(
        F.collect_list(F.struct("node", "place")).alias("uses")
    )
    return by_shingle.where(F.size("uses") <= similarity.rare_count).select("uses")


def _compute_rare_shingle_features(
    hot_texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the positions (``places``) of each text's rare shingles and the ``rare_buckets`` derived from them.

    Shingles shared by the same set of texts map to the same bucket.
    """
    nodes_expr = "sort_array(array_distinct(uses.node))"
    bucket_expr = f"IF(array_min(uses.node) < array_max(uses.node), xxhash64({nodes_expr}), NULL) AS bucket"
    occurrences = (
        _find_rare_shingles(hot_texts, similarity)
        .selectExpr(bucket_expr, "uses")
        .selectExpr("bucket", "inline(uses)")
    )
    return occurrences.groupBy("node").agg(
        F.collect_list("place").alias("places"),
        F.collect_set("bucket").alias("rare_buckets"),
    )


def _with_common_word_features(
    hot_texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Replace ``words`` with ``rare_buckets``, ``common_parity`` and ``beyond``.

    ``common_parity`` is the parity bitmap of the words covered by common shingles, and ``beyond`` counts the rest.
    A text keeps its merged buckets (``crowds``) only if it has enough common words to match a best-case partner.
    """
    with_rare_features = hot_texts.join(
        _compute_rare_shingle_features(hot_texts, similarity), "node", "left"
    )
    passthrough = with_rare_features.drop("words", "places")

    def compute_features(batch: pa.RecordBatch) -> Columns:
        words = RaggedArray.of_binary(batch["words"], _WORD_HASH_DTYPE)
        positions = batch["places"]
        rare_positions = RaggedArray.of_lengths(
            positions.flatten().to_numpy(),
            positions.value_lengths().fill_null(0).to_numpy(),
        )
        starts = words.window_starts(similarity.shingle_words)
        is_common = np.ones(len(starts.values), bool)
        is_common[starts.offsets[rare_positions.owners] + rare_positions.values] = False
        common_words = similarity.within(words, is_common)
        return [
            *batch.columns[:-2],
            words.lengths - common_words.lengths,
            _compute_parity_bitmaps(common_words),
        ]

    schema = (
        f"{passthrough.schema.toNullable().toDDL()}, beyond long, common_parity binary"
    )
    features = map_chunks(
        with_rare_features.select(*passthrough.columns, "words", "places"),
        compute_features,
        schema,
    )
    common_count = F.expr("size - beyond")
    total_words = F.col("size") + F.greatest(common_count, "smallest")
    can_match = total_words - 2 * common_count <= similarity.budget(total_words)
    return features.withColumn("crowds", F.when(can_match, F.col("crowds")))


def _find_unresolved_members(
    profiles: DataFrame, edges: DataFrame, similarity: SimilaritySettings
) -> list[DataFrame]:
    """Return the members of the small buckets and of the merged buckets not yet known to be fully connected.

    A text's ``anchor`` is the most central text it is linked to. Texts with the same anchor are connected.
    """
    anchors = edges.groupBy("node").agg(
        F.expr("max(struct(centrality, partner)).partner AS partner")
    )
    anchored = profiles.drop("words").join(anchors, "node", "left")
    texts = materialize(anchored.withColumn("anchor", F.coalesce("partner", "node")))
    merged_buckets = (
        _explode_unresolved_buckets(texts, "crowded_buckets")
        .groupBy("node", "anchor")
        .agg(F.collect_set("main").alias("crowds"), F.min("smallest").alias("smallest"))
    )
    hot_texts = materialize(
        profiles.select("node", "size", "parity", "words").join(merged_buckets, "node")
    )
    features = materialize(_with_common_word_features(hot_texts, similarity))

    base_cols = ["node", "anchor", "size"]
    full_text_cols = ["0L AS beyond", "parity"]
    small_df = texts.selectExpr(*base_cols, *full_text_cols, "small_buckets").union(
        features.selectExpr(*base_cols, *full_text_cols, "rare_buckets")
    )
    merged_df = features.selectExpr(
        *base_cols, "beyond", "common_parity AS parity", "crowds"
    )
    members = run_concurrently(
        profiles.sparkSession,
        lambda: materialize(_explode_unresolved_buckets(small_df, "small_buckets")),
        lambda: materialize(
            _explode_unresolved_buckets(merged_df, "crowds").join(
                hot_texts.select("node", "words"), "node"
            )
        ),
    )
    release(texts, hot_texts, features)
    return members


def _explode_unresolved_buckets(texts: DataFrame, buckets: str) -> DataFrame:
    """Explode the ``buckets`` column, keep the buckets with multiple anchors, and add per-bucket statistics.

    ``main`` is the bucket's most common anchor. Members with any other anchor are ``loose``.
    """
    members = texts.withColumn("bucket", F.explode(buckets)).drop(buckets)
    weighted_count = F.expr(f"sum((size - 1) div {_WORDS_PER_MEMBER} + 1) AS count")
    anchor_stats = members.groupBy("bucket", "anchor").agg(
        weighted_count, F.min("size").alias("size")
    )
    agg_exprs = [
        "sum(count) AS n_members",
        "sum(count) - max(count) AS n_loose",
        "max(struct(count, anchor)).anchor AS main",
        "min(size) AS smallest",
    ]
    return lookup_join(
        members,
        anchor_stats.groupBy("bucket")
        .agg(*map(F.expr, agg_exprs))
        .where("n_loose > 0"),
        ["bucket"],
    )


def _find_candidate_pairs(
    members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the pairs within small buckets that are not yet connected and may be similar."""

    def generate_pairs(batch: pa.RecordBatch) -> Columns:
        nodes = batch["cell"].flatten().field("node").to_numpy()
        pairs = [np.empty((0, 2), np.int64)]
        for probe, candidates in _iter_candidate_matches(batch["cell"], similarity):
            pairs.append(
                np.column_stack(
                    [
                        np.maximum(nodes[candidates], nodes[probe]),
                        np.minimum(nodes[candidates], nodes[probe]),
                    ]
                )
            )
        return np.concatenate(pairs).T

    return map_chunks(
        _cells(members, similarity), generate_pairs, "node long, partner long"
    ).distinct()


def _links_in_crowds(members: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Return a subset of the similar pairs within merged buckets that yields the same connected components."""

    def find_edges(batch: pa.RecordBatch) -> Columns:
        entries, edges = batch["cell"].flatten(), []
        nodes, cluster_ids = (
            np.array(entries.field(name)) for name in ("node", "anchor")
        )
        words = RaggedArray.of_binary(entries.field("words"), _WORD_HASH_DTYPE)
        for probe, candidates in _iter_candidate_matches(batch["cell"], similarity):
            candidates = candidates[cluster_ids[candidates] != cluster_ids[probe]]
            probe_words = words.take(np.array([probe]))
            candidate_words = words.take(candidates)
            probe_shingles = similarity.shingles(probe_words).values
            shingles = similarity.shingles(candidate_words)
            totals = candidate_words.lengths + len(probe_words.values)
            max_matches = similarity.within(
                candidate_words, isin_sorted(shingles.values, np.sort(probe_shingles))
            ).lengths
            slack = similarity.budget(totals) - (totals - 2 * max_matches)
            for i in np.argsort(-slack, kind="stable")[: (slack >= 0).sum()]:
                candidate = candidates[i]
                if cluster_ids[candidate] != cluster_ids[probe] and similarity.holds(
                    probe_words[0], candidate_words[i], probe_shingles, shingles[i]
                ):
                    cluster_ids[cluster_ids == cluster_ids[probe]] = cluster_ids[
                        candidate
                    ]
                    edges.append((nodes[probe], nodes[candidate]))
        return np.array(edges, np.int64).reshape(-1, 2).T

    return map_chunks(
        _cells(members, similarity, "words"), find_edges, "node long, partner long"
    )


def _cells(members: DataFrame, similarity: SimilaritySettings, *more: str) -> DataFrame:
    """Split each bucket into a grid for a block nested-loop self-join, with one row per ``cell``.

    A cell pairs a block of ``loose`` members (the probe side, flagged by ``asks``) with a block of all members (the
    build side). ``more`` lists extra columns to include in each entry.
    """
    fields = ", ".join(
        ["node", "anchor", "size", "beyond", "parity", "anchor != main AS loose", *more]
    )

    def block_count_expr(count_col: str) -> str:
        return f"(({count_col} - 1) div {similarity.block_size} + 1)"

    def assign_to_cells(
        df: DataFrame, row_expr: str, column_expr: str, is_probe: bool
    ) -> DataFrame:
        entry_expr = f"struct({fields}, {is_probe} AS asks) AS entry"
        return df.selectExpr(
            "bucket",
            f"{row_expr} AS block_row",
            f"{column_expr} AS block_column",
            entry_expr,
        )

    hashed_block = {
        count_col: f"pmod(xxhash64(node), {block_count_expr(count_col)})"
        for count_col in ("n_loose", "n_members")
    }
    all_blocks = {
        count_col: f"explode(sequence(0, {block_count_expr(count_col)} - 1))"
        for count_col in ("n_loose", "n_members")
    }
    probe_side = assign_to_cells(
        members.where("anchor != main"),
        hashed_block["n_loose"],
        all_blocks["n_members"],
        is_probe=True,
    )
    build_side = assign_to_cells(
        members, all_blocks["n_loose"], hashed_block["n_members"], is_probe=False
    )
    by_cell = probe_side.union(build_side).groupBy(
        "bucket", "block_row", "block_column"
    )
    return by_cell.agg(F.collect_list("entry").alias("cell")).select("cell")


def _iter_candidate_matches(
    cells: pa.ListArray, similarity: SimilaritySettings
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield probe indices, each with the build-side entries in its cell that have another anchor and may be similar."""
    entries = cells.flatten()
    nodes, anchors, sizes, excluded_counts, is_loose, is_probe = (
        entries.field(name).to_numpy(zero_copy_only=False)
        for name in ("node", "anchor", "size", "beyond", "loose", "asks")
    )
    parity = RaggedArray.of_binary(entries.field("parity"), "<u8")
    widths = parity.lengths
    for cell in RaggedArray.of_lengths(
        np.arange(len(entries)), cells.value_lengths().to_numpy()
    ):
        # Compare each pair at the narrower of its two bitmap widths.
        for width in set(widths[cell].tolist()):
            eligible = cell[widths[cell] >= width]
            folded = np.stack(
                [
                    np.bitwise_xor.reduce(parity[entry].reshape(-1, width))
                    for entry in eligible
                ]
            )
            build_rows = eligible[~is_probe[eligible]]
            build_bitmaps = folded[~is_probe[eligible]]
            for probe, probe_bitmap in zip(
                eligible[is_probe[eligible]], folded[is_probe[eligible]]
            ):
                mask = (anchors[build_rows] != anchors[probe]) & (
                    np.minimum(widths[build_rows], widths[probe]) == width
                )
                mask &= ~is_loose[build_rows] | (nodes[build_rows] < nodes[probe])
                min_unmatched = (
                    np.bitwise_count(build_bitmaps[mask] ^ probe_bitmap).sum(axis=1)
                    + excluded_counts[build_rows[mask]]
                    + excluded_counts[probe]
                )
                if len(
                    candidates := build_rows[mask][
                        min_unmatched
                        <= similarity.budget(sizes[build_rows[mask]] + sizes[probe])
                    ]
                ):
                    yield probe, candidates
