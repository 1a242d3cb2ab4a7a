"""Test near-duplicate classes against all-pairs alignment, and properties of the Order MinHash sketch."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetlens.llm import near_duplicates, order_minhash
from fleetlens.llm.arrays import RaggedArray, mix64
from fleetlens.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.texts import EDGE_CASE_TEXTS, random_words, split_words


def lcs_length(left, right) -> int:
    right, row = np.asarray(right), np.zeros(len(right) + 1, np.int64)
    for element in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == element))
        )
    return row[-1]


def reference_classes(texts: list) -> list[int]:
    words = [[hash(word.lower()) for word in split_words(text)] for text in texts]
    words = [doc_words + [0] * (5 - len(doc_words)) for doc_words in words]
    shingles = [
        [tuple(doc_words[i : i + 5]) for i in range(len(doc_words) - 4)]
        for doc_words in words
    ]

    def get_covered_words(doc_id: int, shared: set) -> list[int]:
        positions = {
            i + offset
            for i, shingle in enumerate(shingles[doc_id])
            if shingle in shared
            for offset in range(5)
        }
        return [words[doc_id][i] for i in sorted(positions)]

    classes = list(range(len(texts)))
    for (a, left), (b, right) in combinations(enumerate(words), 2):
        if classes[a] != classes[b] and (shared := set(shingles[a]) & set(shingles[b])):
            matched = lcs_length(
                get_covered_words(a, shared), get_covered_words(b, shared)
            )
            if 5 * matched >= 4 * (len(left) + len(right) - matched):
                low, high = sorted((classes[a], classes[b]))
                classes = [
                    low if class_id == high else class_id for class_id in classes
                ]
    return classes


def apply_random_edits(rng: Random, words: list, num_edits: int) -> list:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            rng.randrange(10**9)
        ] * rng.randrange(2)
    return words


def make_labelled_tokens(*texts: list[int]) -> RaggedArray:
    values = mix64(np.concatenate(texts).astype(np.uint64) + np.uint64(1000))
    return order_minhash.with_occurrence_labels(
        RaggedArray.of_lengths(values, np.array([len(text) for text in texts]))
    )


@pytest.mark.parametrize("seed", range(30))
def test_banded_alignment_matches_full_alignment(seed):
    rng = Random(seed)
    left = rng.choices(range(rng.choice([2, 10, 1000])), k=rng.randrange(100, 700))
    rotation = rng.choice([0, rng.randrange(len(left))])
    right = apply_random_edits(
        rng, left[rotation:] + left[:rotation], rng.randrange(90)
    )
    indel_distance = len(left) + len(right) - 2 * lcs_length(left, right)
    assert order_minhash.is_within_edit_budget(
        np.array(left), np.array(right), indel_distance
    )
    assert not order_minhash.is_within_edit_budget(
        np.array(left), np.array(right), indel_distance - 1
    )


@given(*[st.lists(st.integers(0, 30), min_size=1, max_size=80)] * 2)
def test_parity_bitmaps_give_lower_bound_on_symmetric_difference(left, right):
    texts = make_labelled_tokens(left, right)
    bitmaps = order_minhash.parity_bitmaps(texts)
    folded_xor = np.bitwise_xor.reduce(
        bitmaps.values.reshape(-1, bitmaps.lengths.min())
    )
    difference_size = sum(
        abs(left.count(value) - right.count(value)) for value in {*left, *right}
    )
    assert (
        np.bitwise_count(folded_xor).sum()
        <= difference_size
        == len(np.setxor1d(texts[0], texts[1]))
    )


def test_sketches_are_sensitive_to_order_and_repetition():
    text = list(range(900))
    variants = [
        text,
        text[:800] + list(range(1000, 1100)),
        text[::-1],
        text[450:] + text[:450],
        text * 3,
    ]
    keys = order_minhash.compute_band_keys(
        make_labelled_tokens(text, *variants), bands=1000, minima=4
    )
    assert (keys[1:] == keys[0]).mean(axis=1) == pytest.approx(
        [1, 0.8**4, 0, 2 * 0.5**4, 1 / 3**4], abs=0.05
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilaritySettings(rare_count=4, block_size=4), SimilaritySettings()],
    ids=["crowded", "usual"],
)
def test_classes_match_brute_force(documents, similarity):
    rng = Random(1)
    base = random_words(1, 120)
    quoted = random_words(2, 100)
    texts = [apply_random_edits(rng, base, rng.randrange(9)) for _ in range(60)]
    texts += [quoted + random_words(10 + i, rng.randrange(5, 60)) for i in range(30)]
    for _ in range(15):
        texts.append(apply_random_edits(rng, texts[-1], 2))
    texts += [
        base[60:] + base[:60],
        base[:10] * 12,
        apply_random_edits(rng, base[:10] * 12, 1),
        base[:3],
        base[:4],
    ]
    texts = (
        [" ".join(map(str, words)) for words in texts]
        + EDGE_CASE_TEXTS
        + ["\n".join(base).upper()] * 40
    )
    rng.shuffle(texts)
    results = sorted(find_near_duplicates(documents(texts), similarity).collect())
    assert results == [
        (doc_id, class_id, class_id != doc_id)
        for doc_id, class_id in enumerate(reference_classes(texts))
    ]


@pytest.fixture
def alignments(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each alignment step."""
    original_aligned = near_duplicates._aligned
    pair_counts = []

    def spy_aligned(pairs, *args):
        pair_counts.append(pairs.count())
        return original_aligned(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_aligned", spy_aligned)
    return pair_counts


def test_large_groups_need_few_alignments_per_document(documents, alignments):
    base = random_words(1, 150)
    quoted = random_words(2, 70)
    copies = [[*base[: i % 150], f"edit{i}", *base[i % 150 :]] for i in range(1500)]
    quoting_docs = [quoted + random_words(10 + i, 30) for i in range(1500)]
    results = find_near_duplicates(
        documents(map(" ".join, copies + quoting_docs)),
        SimilaritySettings(block_size=100),
    ).collect()
    assert {row.class_id for row in results} == {0, *range(1500, 3000)}
    assert sum(alignments) < 6 * len(results)


def test_hot_buckets_straddling_threshold_yield_at_most_one_edge_per_document(
    documents, monkeypatch
):
    original_find_edges = near_duplicates._links_in_crowds
    edge_counts = []

    def spy_find_edges(*args):
        edges_df = original_find_edges(*args)
        edge_counts.append(edges_df.count())
        return edges_df

    monkeypatch.setattr(near_duplicates, "_links_in_crowds", spy_find_edges)
    rng, vocabulary = Random(3), random_words(0, 300)
    base = random_words(1, 150)
    quoted = random_words(2, 200)
    copies = [apply_random_edits(rng, base, rng.randrange(30)) for _ in range(700)]
    prefix_sizes = [4 + i % 90 for i in range(700)]
    quoting_docs = [
        [*rng.choices(vocabulary, k=size - 1), doc_id, *quoted]
        for doc_id, size in enumerate(prefix_sizes)
    ]
    texts = [" ".join(map(str, words)) for words in quoting_docs + copies]
    classes = [
        row.class_id for row in sorted(find_near_duplicates(documents(texts)).collect())
    ]
    # The 200 shared words allow up to 50 unmatched words per pair, of which the shortest document contributes four.
    assert classes[:700] == [
        0 if size <= 46 else doc_id for doc_id, size in enumerate(prefix_sizes)
    ]
    assert 0 < edge_counts[0] < len(texts)


def test_detects_duplicates_with_five_percent_of_words_replaced(documents):
    rng = Random(7)
    originals = [random_words(seed, 300) for seed in range(100)]
    edit_positions = [set(rng.sample(range(300), 15)) for _ in originals]
    copies = [
        ["x" if i in positions else word for i, word in enumerate(words)]
        for words, positions in zip(originals, edit_positions)
    ]
    results = find_near_duplicates(
        documents(map(" ".join, originals + copies))
    ).collect()
    assert all(row.class_id == row.doc_id % 100 for row in results)


def test_avoids_all_pairs_comparison_of_templated_pages_with_duplicates(
    documents, monkeypatch
):
    original_cells = near_duplicates._cells
    comparison_counts = []

    def spy_cells(members, *args):
        comparison_counts.append(
            members.selectExpr("coalesce(sum(n_loose), 0)").first()[0]
        )
        return original_cells(members, *args)

    monkeypatch.setattr(near_duplicates, "_cells", spy_cells)
    # Each page also shares half of its non-template words with the next, which stays below the similarity threshold.
    pages = [
        random_words(0, 70) + random_words(seed, 15) + random_words(seed + 1, 15)
        for seed in range(1, 1001)
    ]
    duplicates = [[*page[:50], "today", *page[50:]] for page in pages]
    results = find_near_duplicates(
        documents(map(" ".join, pages + duplicates)), SimilaritySettings(block_size=50)
    ).collect()
    assert all(row.class_id == row.doc_id % 1000 for row in results)
    assert sum(comparison_counts) < 50 * len(results)


def test_deduplication_keeps_one_row_per_class_with_all_columns(spark):
    text = " ".join(random_words(1, 100))
    rows = [
        ("x", 7, text),
        ("y", 3, f"{text} more"),
        ("y", 3, f"{text} more"),
        ("z", 5, None),
        ("n", None, "no id"),
    ]
    deduplicated_df = drop_near_duplicates(
        spark.createDataFrame(rows, "copy string, doc_id long, text string")
    )
    assert sorted(deduplicated_df.collect()) == [rows[1], rows[3]]
