"""Scores documents with a neural language model that is trained on the corpus itself.

Spark counts every training word. The most frequent words get dedicated tokens in a log-bilinear model. The rest are
hashed into shared buckets, so every word has trained input and output embeddings while the model size stays fixed.
Words in a bucket split its probability in proportion to their exact counts, with one pseudocount reserved for unseen
words that hash to it. The text is scanned twice: once to count and once to encode.

Training runs for one epoch. Documents are hash-partitioned into shards of a fixed target size; in each round, a
subset of the shards each train a model replica, and Spark averages the replicas to initialise the next round.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.arrays import RaggedArray
from fleetlens.llm.chunks import Columns, map_chunks, map_partitions
from fleetlens.llm.expressions import text_or_empty
from fleetlens.llm.log_bilinear import LogBilinearModel
from fleetlens.llm.words import EncodedWords, split_words, hash_words
from fleetlens.primitives.joins import lookup_join
from fleetlens.primitives.ranking import with_global_row_number
from fleetlens.storage import materialize, release

_TOKEN_DTYPE = "<u2"
_REPLICA_SCHEMA = "tokens long, state binary"
_REPLICAS_PER_TASK = 8


@dataclass(frozen=True)
class ModelSettings:
    """Model hyperparameters, and limits on broadcast size and per-task work."""

    # Number of words with a dedicated token, and number of hash buckets shared by all other words.
    model_words: int = 8191
    shared_tokens: int = 8192
    classes: int = 128
    dimensions: int = 32
    context_size: int = 2
    cycles: int = 4
    shard_tokens: int = 2_500_000
    # Broadcast the counts of this many top words and join the rest. Words over the byte limit are always joined.
    broadcast_words: int = 200_000
    broadcast_word_bytes: int = 64

    def __post_init__(self) -> None:
        if not 0 < self.shared_tokens < np.iinfo(_TOKEN_DTYPE).max - self.model_words:
            raise ValueError(
                "Tokens are 16-bit numbers, and at least one of them must be shared."
            )
        if self.broadcast_words < self.model_words:
            raise ValueError(
                "The model's own words must be among those that are broadcast."
            )


@dataclass(frozen=True)
class _Vocabulary:
    """The most frequent ``words``, sorted by descending ``counts``, and corpus totals.

    Slots are assigned in order: the end-of-text token, the top ``modelled`` words, then ``n_shared`` hash buckets.
    """

    words: pa.Array
    counts: np.ndarray
    modelled: int
    n_shared: int
    n_documents: int
    n_tokens: int
    n_distinct: int
    slot_counts: np.ndarray | None = None

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's slot and count. The count is 0 for words outside the broadcast vocabulary."""
        ranks = (
            pc.index_in(words, value_set=self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        hash_slots = self.modelled + (hash_words(words) % self.n_shared).astype(
            np.int64
        )
        return (
            1 + np.where(ranks < self.modelled, ranks, hash_slots),
            np.append(self.counts, 0)[ranks],
        )

    @property
    def tokens(self) -> np.ndarray:
        """The token ID of each slot. IDs are assigned by descending frequency, as the model requires."""
        return np.argsort(np.argsort(-self.slot_counts, kind="stable")).astype(
            _TOKEN_DTYPE
        )


def score_documents(
    documents: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on the documents that are not ``held_out``, then score all documents.

    Each text is tokenized into ASCII-lowercased words plus an end-of-text token. Returns ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability under an
    add-one smoothed unigram baseline), ``score`` (log10 probability under the model) and the model's ``perplexity``.

    Null text is treated as empty, so it has only the end-of-text token. Long texts are never truncated. Rows where
    ``held_out`` is null are held out. Duplicate rows are all counted and scored, and extra columns are ignored. With no
    training documents every word is out of vocabulary, and empty input gives empty output. Count ties are broken
    lexicographically, so results do not depend on input order or partitioning.
    """
    texts_df = documents.select(
        "doc_id", F.coalesce(held_out, F.lit(True)).alias("held_out"), text_or_empty()
    )
    train_df = texts_df.where("NOT held_out")
    counts = materialize(_count_words(train_df))
    vocabulary = _build_vocabulary(counts, train_df.count(), settings)
    encoded = materialize(
        _encode(texts_df, vocabulary).withColumn("row", F.monotonically_increasing_id())
    )
    model = _train(encoded.where("NOT held_out"), vocabulary, settings)

    rare_words_df = lookup_join(
        encoded.select("row", F.explode("other_words").alias("word")), counts, ["word"]
    )
    rare_stats_df = rare_words_df.groupBy("row").agg(
        F.count("*").alias("more_known"),
        F.sum(F.log10(F.col("n") + 1)).alias("more_base"),
        F.sum(F.log10("n")).alias("more_rare"),
    )
    joined_df = (
        _score(encoded, model)
        .join(rare_stats_df, "row", "left")
        .fillna(0, rare_stats_df.columns[1:])
    )
    log_normalizer = math.log10(vocabulary.n_tokens + vocabulary.n_distinct + 1)
    scores_df = joined_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        F.expr("known + more_known AS n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (F.expr("base + more_base") - F.col("n_tokens") * log_normalizer).alias(
            "base_score"
        ),
        F.expr("modelled + rare + more_rare AS score"),
    )
    scores_df = materialize(
        scores_df.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
    )
    release(counts, encoded)
    return scores_df


def _tokenize_chunk(chunk: pa.RecordBatch) -> EncodedWords:
    return split_words(pc.ascii_lower(chunk["text"]))


def _count_words(df: DataFrame) -> DataFrame:
    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        words = _tokenize_chunk(chunk)
        return [words.distinct, words.counts()]

    return (
        map_chunks(df.select("text"), count_chunk, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )


def _build_vocabulary(
    counts: DataFrame, n_documents: int, settings: ModelSettings
) -> _Vocabulary:
    n_words, n_occurrences = counts.select(
        F.count("*"), F.expr("coalesce(sum(n), 0)")
    ).first()
    short_words_df = counts.where(
        F.octet_length("word") <= settings.broadcast_word_bytes
    )
    top_words = _get_top_words(short_words_df, settings.broadcast_words)
    n_model_words = min(len(top_words), settings.model_words)
    vocabulary = _Vocabulary(
        words=top_words["word"].combine_chunks(),
        counts=top_words["n"].to_numpy(),
        modelled=n_model_words,
        n_shared=min(n_words - n_model_words + 1, settings.shared_tokens),
        n_documents=n_documents,
        n_tokens=n_documents + n_occurrences,
        n_distinct=n_words + (n_documents > 0),
    )
    broadcast_vocab = counts.sparkSession.sparkContext.broadcast(vocabulary)

    def assign_slots(chunk: pa.RecordBatch) -> Columns:
        return [broadcast_vocab.value.look_up(chunk["word"])[0], chunk["n"]]

    # Each hash bucket gets a pseudocount of 1 for unseen words, as does the end-of-text token if it was never seen.
    slot_counts = np.repeat(
        [max(n_documents, 1), 0, 1], [1, n_model_words, vocabulary.n_shared]
    )
    for slot, total in (
        map_chunks(counts, assign_slots, "slot long, n long")
        .groupBy("slot")
        .sum("n")
        .collect()
    ):
        slot_counts[slot] += total
    return replace(vocabulary, slot_counts=slot_counts)


def _get_top_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return the exact top ``limit`` words by count, then word. A count histogram prunes most words before sorting."""
    histogram = (
        counts.groupBy(F.floor(16 * F.log2("n")))
        .agg(F.min("n"), F.count("*"))
        .collect()
    )
    min_count = remaining = limit
    for _, min_count, n_words in sorted(histogram, reverse=True):
        if (remaining := remaining - n_words) <= 0:
            break
    ranked_df = with_global_row_number(
        counts.where(F.col("n") >= min_count), [F.desc("n"), "word"], "rank"
    )
    return ranked_df.where(F.col("rank") <= limit).toArrow().sort_by("rank")


def _encode(texts_df: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """Encode each text as token IDs, with partial scores for its end-of-text token and broadcast words.

    Words outside the broadcast vocabulary are returned in ``other_words`` so that their counts can be joined later.
    """
    broadcast_vocab = texts_df.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_chunk(chunk: pa.RecordBatch) -> Columns:
        vocab = broadcast_vocab.value
        words = _tokenize_chunk(chunk)
        (slots, counts), slot_to_token = vocab.look_up(words.distinct), vocab.tokens
        tokens = words.mapped(slot_to_token[slots]).ended_by(slot_to_token[0])
        other_codes = words.codes.where(words.mapped(counts == 0).values)
        within_slot_probs = np.maximum(counts, 1) / vocab.slot_counts[slots]
        return [
            chunk["doc_id"],
            chunk["held_out"],
            words.codes.lengths - other_codes.lengths + (vocab.n_documents > 0),
            words.mapped(np.log10(counts + 1)).sums()
            + math.log10(vocab.n_documents + 1),
            words.mapped(np.log10(within_slot_probs)).sums(),
            tokens.to_binary(),
            pa.ListArray.from_arrays(
                pa.array(other_codes.offsets, pa.int32()),
                words.distinct.take(other_codes.values),
            ),
        ]

    stats_schema = "doc_id long, held_out boolean, known long, base double, rare double"
    return map_chunks(
        texts_df,
        encode_chunk,
        f"{stats_schema}, tokens binary, other_words array<string>",
    )


def _train(
    encoded: DataFrame, vocabulary: _Vocabulary, settings: ModelSettings
) -> LogBilinearModel:
    counts = np.sort(vocabulary.slot_counts)[::-1]
    model = LogBilinearModel.from_counts(
        counts, settings.classes, settings.dimensions, settings.context_size
    )
    grad_sq_sums = np.zeros(len(model.weights), np.float32)
    n_shards = (
        vocabulary.n_tokens // max(settings.cycles * settings.shard_tokens, 1) + 1
    )
    hashed_df = encoded.select(F.xxhash64("doc_id").alias("lot"), "tokens")
    for cycle in range(settings.cycles):
        sharded_df = (
            hashed_df.where(f"pmod(lot, {settings.cycles}) = {cycle}")
            .repartitionById(n_shards, F.expr(f"int(pmod(lot >> 16, {n_shards}))"))
            .sortWithinPartitions("lot", "tokens")
        )
        model, grad_sq_sums = _train_round(sharded_df, n_shards, model, grad_sq_sums)
    return model


def _train_round(
    sharded_df: DataFrame,
    n_partitions: int,
    model: LogBilinearModel,
    grad_sq_sums: np.ndarray,
) -> tuple[LogBilinearModel, np.ndarray]:
    """Train a replica on each partition, then average the replicas with a tree reduction to bound per-task fan-in."""
    broadcast_state = sharded_df.sparkSession.sparkContext.broadcast(
        (model, grad_sq_sums)
    )

    def train_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        (replica, local_sq_sums), n_tokens = broadcast_state.value, 0
        for chunk in chunks:
            sequences = RaggedArray.of_binary(chunk["tokens"], _TOKEN_DTYPE)
            replica, local_sq_sums = replica.trained(
                sequences, local_sq_sums, seed=abs(chunk["lot"][0].as_py())
            )
            n_tokens += len(sequences.values)
        if n_tokens:
            yield [
                [n_tokens],
                [np.column_stack([replica.weights, local_sq_sums]).tobytes()],
            ]

    replicas_df = map_partitions(sharded_df, train_partition, _REPLICA_SCHEMA)
    while n_partitions > 1:
        n_partitions = math.ceil(n_partitions / _REPLICAS_PER_TASK)
        indexed_df = replicas_df.withColumn("copy", F.spark_partition_id())
        replicas_df = map_partitions(
            indexed_df.repartitionById(n_partitions, "copy"),
            _average_replicas,
            _REPLICA_SCHEMA,
        )
    for _, state in replicas_df.collect():
        averaged = np.frombuffer(state, np.float32).reshape(len(grad_sq_sums), -1)
        model = replace(model, weights=averaged[:, :-1].copy())
        grad_sq_sums = averaged[:, -1].copy()
    broadcast_state.destroy()
    return model, grad_sq_sums


def _average_replicas(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Average a partition's replicas, weighted by the number of tokens each was trained on."""
    weighted_sum, n_tokens = 0.0, 0
    for chunk in chunks:
        counts = chunk["tokens"].to_numpy()
        states = RaggedArray.of_binary(chunk["state"], "<f4")
        weighted_sum = weighted_sum + counts @ states.values.reshape(len(states), -1)
        n_tokens = n_tokens + counts.sum()
    if n_tokens:
        yield [[n_tokens], [(weighted_sum / n_tokens).astype(np.float32).tobytes()]]


def _score(encoded: DataFrame, model: LogBilinearModel) -> DataFrame:
    """Replace each text's tokens with their count (``n_tokens``) and total log10 probability (``modelled``)."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)
    stats_df = encoded.drop("tokens", "other_words")

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        texts = RaggedArray.of_binary(chunk["tokens"], _TOKEN_DTYPE)
        return [
            *chunk.columns[:-1],
            texts.lengths,
            broadcast_model.value.log_probabilities(texts).sums() / math.log(10),
        ]

    schema = f"{stats_df.schema.toDDL()}, n_tokens long, modelled double"
    return map_chunks(encoded.select(*stats_df.columns, "tokens"), score_chunk, schema)
