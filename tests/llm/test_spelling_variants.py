"""Test the n-gram index against brute-force edit enumeration. All misspellings are synthetic."""

import re
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetlens.llm.spelling_variants import (
    GramPruningSettings,
    _build_gram_dictionary,
    _build_inverted_index,
    group_spelling_variants,
    extract_words,
)
from fleetlens.llm.variable_grams import CyclicWordHasher, differ_by_one_edit
from tests.compare import assert_same_rows
from tests.llm.plain_spellings import is_one_deletion, reference_spelling_groups
from tests.llm.texts import EDGE_CASE_TEXTS

WORDS = st.lists(
    st.text("ab😀", min_size=1, max_size=9), min_size=1, max_size=40, unique=True
)


@pytest.fixture
def occurrences(spark):
    def make_occurrences(counts: dict):
        counts_df = spark.createDataFrame(list(counts.items()), "word string, n int")
        return counts_df.selectExpr("*", "explode(sequence(1, n)) AS id")

    return make_occurrences


def build_gram_dictionary(
    hasher: CyclicWordHasher, max_postings: int
) -> list[np.ndarray]:
    dictionary = []
    while True:
        grams, counts = np.unique(
            hasher.extensions(dictionary).gram, return_counts=True
        )
        if not (counts > max_postings).any():
            return dictionary
        dictionary.append(grams[counts > max_postings])


@given(WORDS, st.integers(0, 4))
def test_single_edit_respects_affected_gram_bound_and_leaves_a_shared_gram(
    base_words, max_postings
):
    edited = {
        word[:i] + char + word[i + 1 :]
        for word in base_words[:3]
        for i in range(10)
        for char in ("", "a")
    }
    words = sorted({*base_words, *edited} - {""})
    hasher = CyclicWordHasher(pa.array(words))
    postings, max_affected = hasher.decompose(
        build_gram_dictionary(hasher, max_postings)
    )
    grams = [
        set(postings.gram[postings.word == word_id]) for word_id in range(len(words))
    ]
    for (i, longer), (j, shorter) in product(enumerate(words), repeat=2):
        if is_one_deletion(longer, shorter):
            assert len(grams[i] & grams[j]) >= max(len(grams[i]) - max_affected[i], 1)


@given(WORDS)
def test_edit_verification_matches_brute_force(words):
    pairs = [
        (left, right)
        for left, right in product(words, repeat=2)
        if len(left) - len(right) in (0, 1)
    ]
    assert differ_by_one_edit(*map(pa.array, zip(*pairs))).tolist() == [
        is_one_deletion(*pair) for pair in pairs
    ]


def test_posting_lists_are_bounded_with_long_common_prefix_and_suffix():
    words = [
        "internationali" * 3 + "".join(middle) + "sation"
        for middle in product("abcdefgh", repeat=4)
    ]
    hasher = CyclicWordHasher(pa.array(words))
    postings, _ = hasher.decompose(build_gram_dictionary(hasher, 24))
    assert np.unique(postings.gram, return_counts=True)[1].max() <= 24


def test_posting_lists_are_bounded_when_gram_dictionary_overflows(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("fleetlens.storage.shared_folder", lambda _: str(tmp_path))
    spellings = ["pre" + "".join(middle) for middle in product("abcdefgh", repeat=3)]
    words_df = spark.createDataFrame(list(enumerate(spellings)), "id long, word string")
    annotated_df, dictionary = _build_gram_dictionary(
        words_df, GramPruningSettings(list_size=8, grams_per_length=20)
    )
    assert (
        max(map(len, dictionary)) <= 20
        and not annotated_df.where("size(listed) > 0").isEmpty()
    )
    assert len(list(tmp_path.rglob("scratch-*"))) == 1

    hasher = CyclicWordHasher(pa.array(spellings))
    expected, _ = hasher.decompose(build_gram_dictionary(hasher, 8))
    postings = (
        _build_inverted_index(annotated_df, dictionary).select("id", "gram").collect()
    )
    assert sorted(postings) == sorted(
        zip(expected.word.tolist(), expected.gram.tolist())
    )


@pytest.mark.parametrize(
    "pruning",
    [
        GramPruningSettings(list_size=3),
        GramPruningSettings(list_size=500),
        GramPruningSettings(list_size=12, grams_per_length=64),
    ],
    ids=["fine", "coarse", "joined"],
)
def test_finds_all_variants_in_dense_vocabulary_regardless_of_pruning(
    occurrences, pruning
):
    rng = Random(5)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 8))) for _ in range(2000)]
    counts = {word: rng.choice([1, 2, 2, 10, 10, 50]) for word in words}
    variants_df = group_spelling_variants(
        occurrences(counts), min_length=1, min_count=2, pruning=pruning
    )
    assert_same_rows(variants_df.collect(), reference_spelling_groups(counts, 1, 2))


def test_chains_ties_thresholds_and_very_long_words(occurrences):
    long_word = "ab" * 50_000
    counts = {
        "recieve": 5,
        "receve": 25,
        "receive": 125,
        "received": 625,
        "deceived": 3125,
        "coloor": 5,
        "colour": 30,
    }
    counts |= {
        "colorr": 30,
        "coloer": 4,
        "color": 99,
        long_word: 25,
        long_word[:777] + long_word[778:]: 5,
        None: 9,
        "": 9,
    }
    assert_same_rows(
        group_spelling_variants(occurrences(counts)).collect(),
        [
            ("recieve", "receve", "deceived", 5, 1, 25),
            ("receve", "receive", "deceived", 25, 2, 125),
            ("receive", "received", "deceived", 125, 2, 625),
            ("received", "deceived", "deceived", 625, 2, 3125),
            ("deceived", None, "deceived", 3125, 1, None),
            ("coloor", "colorr", "colorr", 5, 2, 30),
            ("colour", None, "colour", 30, 2, None),
            ("colorr", None, "colorr", 30, 2, None),
            (long_word, None, long_word, 25, 1, None),
            (long_word[:777] + long_word[778:], long_word, long_word, 5, 1, 25),
        ],
    )


def test_extract_words_lowercases_only_ascii_letters(documents):
    texts = [*EDGE_CASE_TEXTS, "ÉCOLE Éa×B, naïve-Straße ĀB ÿĀ"]
    words = [
        (doc_id, word)
        for doc_id, text in enumerate(texts)
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]
    expected = [
        (doc_id, re.sub("[A-Z]", lambda match: match[0].lower(), word))
        for doc_id, word in words
    ]
    assert Counter(map(tuple, extract_words(documents(texts)).collect())) == Counter(
        expected
    )


def test_empty_input_returns_no_rows(occurrences):
    assert group_spelling_variants(occurrences({})).collect() == []
