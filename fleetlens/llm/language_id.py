"""Identifies the language of a text as the one whose character model gives the lowest cross-entropy.

Spark counts the character n-grams of all labelled texts and fits an interpolated Kneser-Ney model per language.
Only lowercased letters are used and contexts end at word boundaries, so each distinct word is scored once per batch.

A small holdout set is first scored by calibration models trained without it. This sets each language's
cross-entropy threshold, above which a text is rejected, and the temperature that converts the margin over other
languages into a confidence score. The final models are fitted on all counts.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.llm.arrays import RaggedArray, isin_sorted, rolling_hashes
from fleetlens.llm.chunks import Columns, map_chunks, map_partitions
from fleetlens.llm.expressions import unique_column_name, text_or_empty
from fleetlens.llm.kneser_ney import (
    UNIFORM_BITS_PER_CHAR,
    KneserNeyModel,
    estimate_terms,
    lookup_keys,
)
from fleetlens.llm.words import EncodedWords, split_lowercase_words
from fleetlens.primitives.joins import lookup_join
from fleetlens.primitives.ranking import top_n_per_group
from fleetlens.storage import materialize, release

UNDETERMINED = "und"
_SEPARATOR = r"[^\p{L}\p{M}]+()"
_TEMPERATURES = np.geomspace(0.5, 50, 41)


@dataclass(frozen=True)
class LanguageModels:
    """Sorted ``languages``, each with its model and its cross-entropy rejection threshold in ``limits``.

    ``models`` hold the terms for ``frequent_keys`` and are broadcast. Any remaining terms are in the ``tail`` table.
    """

    order: int
    languages: tuple[str, ...]
    models: tuple[KneserNeyModel, ...]
    frequent_keys: np.ndarray
    tail: DataFrame | None
    limits: np.ndarray
    temperature: float = 1.0


def fit_language_models(
    labelled_df: DataFrame,
    *,
    order: int = 4,
    broadcast_terms: int = 2_000_000,
    max_languages: int = 500,
    calibration_texts: int = 500,
    false_rejection_rate: float = 0.02,
) -> LanguageModels:
    """Fit models on ``text`` and ``lang``, using all rows with a non-null language and at least one letter.

    Texts are not truncated, n-grams are not pruned, and duplicate rows are counted each time. Other columns are
    ignored, and empty input yields no languages. At most ``broadcast_terms`` of the most frequent terms are broadcast
    and the rest are joined, which does not affect the results.

    Calibration uses at most ``calibration_texts`` distinct texts per language. A language with too few of them
    to guarantee ``false_rejection_rate`` never rejects a text.
    """
    texts_df = labelled_df.where("lang IS NOT NULL").select(
        F.col("lang").cast("string"), text_or_empty()
    )
    lang_counts = texts_df.groupBy("lang").count().limit(max_languages + 1).collect()
    if len(lang_counts) > max_languages:
        raise ValueError(
            f"The column lang has more than {max_languages} different values."
        )
    holdout_fractions = F.map_from_arrays(
        F.lit([lang for lang, _ in lang_counts]).cast("array<string>"),
        F.lit([min(0.2, calibration_texts / count) for _, count in lang_counts]).cast(
            "array<double>"
        ),
    )
    sample_key = F.pmod(F.xxhash64("text"), F.lit(2**40)) / 2**40
    texts_df = texts_df.withColumn("lot", sample_key).withColumn(
        "set_aside", F.col("lot") < holdout_fractions[F.col("lang")]
    )

    counts_df = materialize(_count_ngrams(texts_df, order))
    stacked_df = counts_df.selectExpr(
        "lang", "gram", "stack(2, true, n_early, false, n) AS (early, n)"
    ).where("n > 0")
    terms_df = estimate_terms(stacked_df, ["early", "lang"], order)
    calibration_models, final_models = _build_models(terms_df, order, broadcast_terms)
    release(counts_df, terms_df)

    scored_df = _score_calibration_texts(
        texts_df.where("set_aside"), calibration_models
    )
    holdout_scores = top_n_per_group(
        scored_df, ["lang"], ["lot"], calibration_texts
    ).toArrow()
    return _calibrate_models(final_models, holdout_scores, false_rejection_rate)


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Score each ``text`` in full and replace it with these columns. Other columns are kept unless their names clash:

    ``lang_pred``, ``cross_entropy``
        The language with the fewest bits per character, with ties broken alphabetically, and that value.
    ``score``
        The calibrated probability, from 0 to 1, that the prediction is correct among the trained languages.
    ``rejected``
        Whether the cross-entropy exceeds that language's threshold, as is typical for languages not seen in training.

    If a text is null or has no letters, or no languages were trained, the result is ``und`` and rejected, with score 0
    and null cross-entropy. Rows are processed independently without deduplication, and empty input yields empty output.
    """
    scored_df, entropies, length = _compute_cross_entropies(
        documents.withColumn("text", text_or_empty()), models
    )
    min_entropy = F.array_min(entropies)
    best_index = F.array_position(entropies, min_entropy).cast("int") - 1
    odds = F.transform(
        entropies,
        lambda entropy: F.exp(
            (min_entropy - entropy) * F.sqrt(length) / models.temperature
        ),
    )
    prediction_cols = {
        "lang_pred": F.coalesce(
            F.get(_languages_lit(models.languages), best_index), F.lit(UNDETERMINED)
        ),
        "score": F.coalesce(
            1 / F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x), F.lit(0.0)
        ),
        "cross_entropy": min_entropy,
        "rejected": F.coalesce(
            min_entropy > F.get(F.lit(models.limits), best_index), F.lit(True)
        ),
    }
    passthrough_cols = [
        f"`{name.replace('`', '``')}`"
        for name in documents.drop("text", *prediction_cols).columns
    ]
    return scored_df.select(
        *passthrough_cols,
        *[value.alias(name) for name, value in prediction_cols.items()],
    )


def _compute_cross_entropies(
    texts_df: DataFrame, models: LanguageModels
) -> tuple[DataFrame, Column, Column]:
    """Return the rows without ``text``, the bits per character by language, and the length including word endings.

    The cross-entropy column is null if the text has no letters or there are no languages.
    """
    order = models.order
    has_tail = models.tail is not None
    broadcast_models = texts_df.sparkSession.sparkContext.broadcast(
        (models.models, models.frequent_keys)
    )
    bits_col, length_col, rare_keys_col, row_id_col = (
        unique_column_name(texts_df, name)
        for name in ("bits", "length", "rare_keys", "row")
    )

    def score_batch(batch: pa.RecordBatch) -> Columns:
        (head_models, frequent_keys), words = (
            broadcast_models.value,
            split_lowercase_words(batch["text"], _SEPARATOR),
        )
        ngrams, word_ngrams = _extract_char_ngrams(words, order)
        keys = lookup_keys(ngrams)
        lengths = words.mapped(word_ngrams.lengths).sums()
        total_bits = (
            np.zeros((len(batch), len(head_models)))
            + UNIFORM_BITS_PER_CHAR * lengths[:, None]
        )
        for column, model in zip(total_bits.T, head_models):
            column += words.mapped(
                word_ngrams.holding(model.sums(keys)[word_ngrams.values]).sums()
            ).sums()
        rare_keys = pa.nulls(len(batch))
        if has_tail:
            is_rare = ~isin_sorted(keys, frequent_keys)
            rare_keys = words.codes.expand(
                word_ngrams.expand(
                    RaggedArray.of_lengths(keys[is_rare], is_rare.sum(1))
                )
            ).to_lists()
        has_letter = pc.match_substring_regex(batch["text"], r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        bits_by_language = RaggedArray.of_lengths(
            total_bits.ravel(), np.full(len(batch), len(head_models))
        ).to_lists()
        return [
            *batch.drop_columns(["text"]).columns,
            bits_by_language,
            lengths * has_letter,
            rare_keys,
        ]

    added_fields = StructType.fromDDL(
        f"{bits_col} array<double>, {length_col} double, {rare_keys_col} array<long>"
    )
    schema = StructType([*texts_df.drop("text").schema, *added_fields])
    # Rename columns by position, since Spark cannot pass a column with a dot in its name to Python.
    renamed_df = texts_df.toDF(
        *[name if name == "text" else str(i) for i, name in enumerate(texts_df.columns)]
    )
    scored_df = map_partitions(
        renamed_df, lambda batches: map(score_batch, batches), schema
    )
    if has_tail:
        scored_df = materialize(
            scored_df.withColumn(row_id_col, F.monotonically_increasing_id())
        )
        tail_bits_df = _sum_rare_terms(
            scored_df.select(row_id_col, F.explode(rare_keys_col)).toDF("row", "key"),
            models,
        ).toDF(row_id_col, rare_keys_col)
        combined_bits = F.coalesce(
            F.zip_with(bits_col, rare_keys_col, lambda head, tail: head + tail),
            bits_col,
        )
        scored_df = (
            scored_df.drop(rare_keys_col)
            .join(tail_bits_df, row_id_col, "left")
            .withColumn(bits_col, combined_bits)
        )
    is_scorable = (F.col(length_col) > 0) & F.lit(bool(models.languages))
    return (
        scored_df,
        F.when(
            is_scorable, F.transform(bits_col, lambda total: total / F.col(length_col))
        ),
        F.col(length_col),
    )


def _sum_rare_terms(rare_keys_df: DataFrame, models: LanguageModels) -> DataFrame:
    """Sum the terms of each ``row``'s rare keys by language. Keys missing from every model contribute zero."""
    matched_df = lookup_join(
        rare_keys_df.groupBy("row", "key").count(), models.tail, ["key"]
    ).selectExpr("row", "count", "inline(terms)")
    sums_df = matched_df.groupBy("row", "number").agg(
        F.expr("sum(count * bits) AS bits")
    )
    by_row_df = sums_df.groupBy("row").agg(
        F.map_from_entries(F.collect_list(F.struct("number", "bits"))).alias("sums")
    )
    return by_row_df.selectExpr(
        "row",
        f"transform(sequence(0, {len(models.languages) - 1}), n -> coalesce(sums[n], 0))",
    )


def _languages_lit(languages: tuple[str, ...]) -> Column:
    return F.lit(list(languages)).cast("array<string>")


def _extract_char_ngrams(
    words: EncodedWords, order: int
) -> tuple[np.ndarray, RaggedArray]:
    """Return the distinct n-grams as rows of code points, and the n-gram ids of each distinct word.

    A word has one n-gram per letter, plus one for the end of the word.
    """
    padded = pc.binary_join_element_wise(
        " " * (order - 1), words.distinct.cast(pa.string()), " ", ""
    )
    code_points = np.frombuffer(
        "".join(padded.to_numpy(zero_copy_only=False)).encode("utf-32-le"), "<u4"
    )
    word_chars = RaggedArray.of_lengths(code_points, pc.utf8_length(padded).to_numpy())
    encoded = pa.array(rolling_hashes(word_chars, order).values).dictionary_encode()
    ngram_ids = encoded.indices.to_numpy()
    starts = word_chars.window_starts(order)
    start_by_id = np.empty(len(encoded.dictionary), np.int64)
    start_by_id[ngram_ids] = starts.values
    return code_points[start_by_id[:, None] + np.arange(order)], starts.holding(
        ngram_ids
    )


def _count_ngrams(texts_df: DataFrame, order: int) -> DataFrame:
    """Count n-grams per language: ``n`` over all texts, and ``n_early`` excluding the holdout set."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words = split_lowercase_words(batch["text"], _SEPARATOR)
        ngrams, word_ngrams = _extract_char_ngrams(words, order)
        languages = batch["lang"].dictionary_encode()
        group_ids = 2 * languages.indices.to_numpy() + batch["set_aside"].to_numpy(
            zero_copy_only=False
        )
        word_group_ids = np.repeat(group_ids, words.codes.lengths)
        group_counts = []
        for group_id in np.unique(group_ids):
            word_counts = np.bincount(
                words.codes.values[word_group_ids == group_id],
                minlength=len(word_ngrams),
            )
            counts = np.bincount(
                word_ngrams.values, np.repeat(word_counts, word_ngrams.lengths)
            ).astype(np.int64)
            ngram_ids = np.flatnonzero(counts)
            group_counts.append(
                [np.full(len(ngram_ids), group_id), ngram_ids, counts[ngram_ids]]
            )
        group_id, ngram_ids, counts = np.hstack(group_counts)
        code_points = RaggedArray.of_lengths(
            ngrams[ngram_ids].ravel(), np.full(len(ngram_ids), order)
        )
        return [
            languages.dictionary.take(group_id // 2),
            code_points.to_binary(),
            counts,
            counts * (1 - group_id % 2),
        ]

    partial_counts_df = map_chunks(
        texts_df.drop("lot"),
        count_batch,
        "lang string, gram binary, n long, n_early long",
    )
    return partial_counts_df.groupBy("lang", "gram").agg(
        F.sum("n").alias("n"), F.sum("n_early").alias("n_early")
    )


def _build_models(
    terms_df: DataFrame, order: int, max_broadcast_terms: int
) -> tuple[LanguageModels, LanguageModels]:
    """Build the calibration (``early``) and final models. A key's terms are broadcast for all languages or for none."""
    languages = tuple(
        sorted(row.lang for row in terms_df.select("lang").distinct().collect())
    )
    lang_index = (
        F.array_position(_languages_lit(languages), F.col("lang")).cast("int") - 1
    ).alias("number")
    frequency_band = F.floor(4 * F.log2(F.sum("uses")))
    term_list = F.collect_list(F.struct(lang_index, "bits"))
    by_key_df = materialize(
        terms_df.groupBy("early", "key").agg(
            frequency_band.alias("band"), term_list.alias("terms")
        )
    )
    band_sizes = sorted(
        by_key_df.groupBy("band", "early")
        .agg(F.sum(F.size("terms")).alias("size"))
        .collect(),
        reverse=True,
    )

    def build_variant(early: bool) -> LanguageModels:
        variant_df = by_key_df.where(F.col("early") == early)
        variant_bands = [row for row in band_sizes if row.early == early]
        cumulative_sizes = np.cumsum([row.size for row in variant_bands])
        tail_bands = [
            row.band
            for row, total in zip(variant_bands, cumulative_sizes)
            if total > max_broadcast_terms
        ]
        is_rare = F.col("band") <= max(tail_bands, default=-1)
        head_table = (
            variant_df.where(~is_rare)
            .selectExpr("key", "inline(terms)")
            .toArrow()
            .sort_by("key")
        )
        keys, lang_indices, bits = (column.to_numpy() for column in head_table.columns)
        models = tuple(
            KneserNeyModel(keys[lang_indices == i], bits[lang_indices == i])
            for i in range(len(languages))
        )
        tail_df = (
            variant_df.where(is_rare).select("key", "terms") if tail_bands else None
        )
        return LanguageModels(
            order,
            languages,
            models,
            np.unique(keys),
            tail_df,
            np.full(len(languages), np.inf),
        )

    return build_variant(early=True), build_variant(early=False)


def _score_calibration_texts(texts_df: DataFrame, models: LanguageModels) -> DataFrame:
    """Return each distinct text's cross-entropy under its true language (``own``) and the best other (``rival``)."""
    scored_df, entropies, length = _compute_cross_entropies(texts_df, models)
    label_index = (
        F.array_position(_languages_lit(models.languages), F.col("lang")).cast("int")
        - 1
    )
    min_other_entropy = F.coalesce(
        F.array_min(F.filter(entropies, lambda _, i: i != label_index)), F.lit(math.inf)
    )
    metrics = {
        "length": length,
        "own": F.get(entropies, label_index),
        "rival": min_other_entropy,
    }
    by_text = scored_df.where(length > 0).withColumns(metrics).groupBy("lang", "lot")
    return by_text.agg(*[F.min(name).alias(name) for name in metrics])


def _calibrate_models(
    models: LanguageModels, holdout_scores: pa.Table, false_rejection_rate: float
) -> LanguageModels:
    """Set per-language thresholds to conformal quantiles of the holdout scores, and fit the temperature by log loss."""
    if not len(holdout_scores):
        return models
    languages, lengths, label_entropies, other_entropies = (
        holdout_scores[name].to_numpy() for name in ("lang", "length", "own", "rival")
    )
    thresholds = []
    for language in models.languages:
        sorted_entropies = np.append(
            np.sort(label_entropies[languages == language]), np.inf
        )
        thresholds.append(
            sorted_entropies[
                math.ceil(len(sorted_entropies) * (1 - false_rejection_rate)) - 1
            ]
        )

    def log_loss(temperature: float) -> float:
        return -np.log(
            _language_probabilities(
                np.column_stack([label_entropies, other_entropies]),
                lengths,
                temperature,
            )[:, 0]
            + 1e-9
        ).sum()

    return replace(
        models,
        limits=np.array(thresholds),
        temperature=float(min(_TEMPERATURES, key=log_loss)),
    )


def _language_probabilities(
    entropies: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    """Return a softmax over languages. Logits scale with sqrt(length) because characters are far from independent."""
    odds = np.exp(
        (entropies.min(axis=1, keepdims=True) - entropies)
        * np.sqrt(lengths)[:, None]
        / temperature
    )
    return odds / odds.sum(axis=1, keepdims=True)
