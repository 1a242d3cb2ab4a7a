"""Group spelling variants using an exact search for words at edit distance 1 in a variable-length gram index.

1. Count grams over the whole vocabulary, one length at a time, extending only the frequent ones.
2. Decompose each word using that dictionary, and compute the maximum number of its grams that one edit can affect.
3. Merge the posting lists of each word's grams: a candidate may be missing from at most that many lists.
4. Verify the remaining candidates.

The dictionary keeps every posting list short, so common stems and suffixes do not cause skew. It affects only
performance: any dictionary yields the same pairs.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.chunks import Columns, map_chunks
from fleetlens.llm.expressions import text_or_empty
from fleetlens.llm.variable_grams import (
    GramDictionary,
    CyclicWordHasher,
    differ_by_one_edit,
)
from fleetlens.primitives.joins import lookup_join
from fleetlens.storage import materialize, release

LETTERS = "A-Za-zÀ-ÿ"


@dataclass(frozen=True)
class GramPruningSettings:
    """Limits for the gram dictionary. A gram is frequent if it occurs in more than ``list_size`` words.

    The dictionary is sent to every task, so it is capped at ``grams_per_length`` grams per length, at eight bytes each.
    If the vocabulary could exceed that cap, only the most frequent grams are included and the rest are joined to
    their words.
    """

    list_size: int = 24
    grams_per_length: int = 2**20


def extract_words(documents: DataFrame) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for each maximal run of ``LETTERS`` in the full ``text``, lowercasing A-Z.

    Null and empty texts produce no rows, duplicate rows produce duplicate words, and other columns are ignored.
    """
    tokens = F.explode(
        F.regexp_extract_all(text_or_empty(), F.lit(f"[{LETTERS}]+"), 0)
    ).alias("run")
    # lower() and translate() are equivalent on ASCII, where lower() is many times faster.
    lowercased = F.when(
        F.octet_length("run") == F.length("run"), F.lower("run")
    ).otherwise(F.translate("run", string.ascii_uppercase, string.ascii_lowercase))
    return documents.select("doc_id", tokens).select("doc_id", lowercased.alias("word"))


def group_spelling_variants(
    words: DataFrame,
    *,
    min_length: int = 6,
    min_count: int = 5,
    dominance: int = 5,
    pruning: GramPruningSettings = GramPruningSettings(),
) -> DataFrame:
    """Map each ``word`` with at least ``min_length`` code points and ``min_count`` rows to its canonical spelling.

    Returns ``word``, ``form``, ``root``, ``n`` (its row count), ``n_near`` (the number of qualifying words at
    Levenshtein distance 1, in code points) and ``form_n``. ``form`` is the most frequent of these neighbours, with
    ties broken by ascending code point order, if it is at least ``dominance`` times as frequent as the word;
    otherwise it is null. ``root`` is the word reached by following ``form`` transitively.

    Null and empty words are dropped, words are compared in full regardless of length, and other columns are ignored.
    Empty input gives empty output.
    """
    if dominance <= 1:
        raise ValueError(
            f"dominance must be above 1, or forms could lead in a circle; got {dominance}"
        )
    eligible_words = words.select(text_or_empty("word")).where(
        F.length("word") >= max(min_length, 1)
    )
    word_counts = eligible_words.groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = materialize(
        word_counts.where(F.col("n") >= min_count).withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    pairs = _find_one_edit_pairs(vocabulary, pruning)
    symmetric_pairs = pairs.selectExpr(
        "stack(2, word, partner, partner_n, partner, word, n) AS (word, near, near_n)"
    )
    neighbour_stats = symmetric_pairs.groupBy("word").agg(
        F.count("*").alias("n_near"),
        F.expr("min(struct(-near_n, near, near_n)) AS best"),
    )
    is_dominated = F.col("best.near_n") >= F.col("n") * dominance
    forms = materialize(
        vocabulary.join(neighbour_stats, "word", "left").select(
            "word",
            F.when(is_dominated, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_dominated, F.col("best.near_n")).alias("form_n"),
        )
    )
    release(vocabulary)
    with_roots = forms.join(_roots(forms), "word", "left")
    return with_roots.selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def _find_one_edit_pairs(
    vocabulary: DataFrame, pruning: GramPruningSettings
) -> DataFrame:
    """Return each pair at edit distance 1 once, longer word first: ``word``, ``n``, ``partner``, ``partner_n``."""
    candidates = _merge_posting_lists(
        _build_inverted_index(
            *_build_gram_dictionary(vocabulary.select("id", "word"), pruning)
        )
    )
    partners = vocabulary.selectExpr(
        "id AS partner_id", "word AS partner", "n AS partner_n"
    )
    word_pairs = lookup_join(
        lookup_join(candidates, vocabulary, ["id"]), partners, ["partner_id"]
    ).drop("id", "partner_id")

    def verify_pairs(chunk: pa.RecordBatch) -> Columns:
        return chunk.filter(differ_by_one_edit(chunk["word"], chunk["partner"])).columns

    return map_chunks(
        word_pairs, verify_pairs, "word string, n long, partner string, partner_n long"
    )


def _build_gram_dictionary(
    words: DataFrame, pruning: GramPruningSettings
) -> tuple[DataFrame, GramDictionary]:
    """Count the extensions of the frequent grams in one pass per length, until no extension is frequent.

    Returns the words and the dictionary. The ``listed`` column holds each word's frequent grams that are not in
    the dictionary.
    """
    num_positions = words.select(F.sum(F.length("word") + 1)).first()[0] or 0
    dictionary_threshold = num_positions // pruning.grams_per_length
    dictionary = []
    words = words.withColumn("listed", F.array().cast("array<long>"))
    materialized = []

    def count_extensions(chunk: pa.RecordBatch) -> Columns:
        return np.unique(_rings(chunk).extensions(dictionary).gram, return_counts=True)

    while True:
        gram_counts = (
            map_chunks(words, count_extensions, "gram long, words long")
            .groupBy("gram")
            .agg(F.sum("words").alias("words"))
        )
        frequent = gram_counts.where(F.col("words") > pruning.list_size)
        has_overflow = False
        to_release = []
        if dictionary_threshold > pruning.list_size:
            frequent = materialize(frequent)
            to_release.append(frequent)
            overflow_grams = frequent.where(F.col("words") <= dictionary_threshold)
            if has_overflow := not overflow_grams.isEmpty():
                words = materialize(
                    _with_frequent_grams(words, dictionary, overflow_grams)
                )
                to_release = to_release + materialized
                materialized = [words]
        dictionary_grams = (
            frequent.where(F.col("words") > dictionary_threshold)
            .select("gram")
            .toArrow()["gram"]
            .to_numpy()
        )
        release(*to_release)
        if not len(dictionary_grams) and not has_overflow:
            return words, dictionary
        dictionary.append(np.sort(dictionary_grams))


def _with_frequent_grams(
    words: DataFrame, dictionary: GramDictionary, grams: DataFrame
) -> DataFrame:
    """Append to each word's ``listed`` array the ``grams`` of the next length that it contains."""

    def extend_grams(chunk: pa.RecordBatch) -> Columns:
        postings = _rings(chunk).extensions(dictionary)
        return [chunk["id"].take(postings.word), postings.gram]

    matches = lookup_join(
        map_chunks(words, extend_grams, "id long, gram long"),
        grams.select("gram"),
        ["gram"],
        "left_semi",
    )
    joined = words.join(
        matches.groupBy("id").agg(F.collect_list("gram").alias("more")), "id", "left"
    )
    return joined.selectExpr(
        "id", "word", "concat(listed, coalesce(more, array())) AS listed"
    )


def _rings(chunk: pa.RecordBatch) -> CyclicWordHasher:
    return CyclicWordHasher(chunk["word"], chunk["listed"])


def _build_inverted_index(words: DataFrame, dictionary: GramDictionary) -> DataFrame:
    """Return one posting per word and distinct gram. ``must_share`` is the minimum gram overlap for a match."""

    def decompose(chunk: pa.RecordBatch) -> Columns:
        (word_index, gram, first, last), max_affected = _rings(chunk).decompose(
            dictionary
        )
        min_overlap = np.bincount(word_index) - max_affected
        return [
            gram,
            chunk["id"].take(word_index),
            pc.utf8_length(chunk["word"]).take(word_index),
            first,
            last,
            min_overlap[word_index],
        ]

    return map_chunks(
        words,
        decompose,
        "gram long, id long, length int, first int, last int, must_share int",
    )


def _merge_posting_lists(postings: DataFrame) -> DataFrame:
    """Return candidate pairs that share enough grams, at lengths and positions consistent with one edit."""
    join_condition = """own.gram = other.gram
        AND (own.length = other.length + 1 OR own.length = other.length AND own.id > other.id)
        AND own.last >= other.first AND own.first - other.last <= own.length - other.length"""
    # For words of equal length the edit is symmetric, so both overlap bounds apply.
    min_overlap = "IF(own.length = other.length, greatest(own.must_share, other.must_share), own.must_share) AS must_share"
    matches = postings.alias("own").join(
        postings.alias("other").hint("merge"), F.expr(join_condition)
    )
    grouped = matches.selectExpr(
        "own.id", "other.id AS partner_id", min_overlap
    ).groupBy("id", "partner_id", "must_share")
    return grouped.count().where("count >= must_share").select("id", "partner_id")


def _roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each word that has a ``form`` by pointer jumping.

    Few passes are needed: each doubles the distance covered, and word counts grow geometrically along a chain.
    """
    roots = materialize(
        forms.where("form IS NOT NULL").selectExpr(
            "word", "form AS root", "true AS has_moved"
        )
    )
    while not roots.where("has_moved").isEmpty():
        joined = lookup_join(
            roots, roots.selectExpr("word AS root", "root AS beyond"), ["root"], "left"
        )
        updated = joined.selectExpr(
            "word", "coalesce(beyond, root) AS root", "beyond IS NOT NULL AS has_moved"
        )
        previous, roots = roots, materialize(updated)
        release(previous)
    return roots.drop("has_moved")
