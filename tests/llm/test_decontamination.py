"""Test greedy string tiling against brute force, and detection of injected benchmark passages."""

from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetlens.llm import decontamination
from fleetlens.llm.decontamination import find_contamination
from fleetlens.llm.tiling import greedy_string_tiling
from tests.llm.texts import EDGE_CASE_TEXTS, random_words, random_prose


def reference_tiles(item: list, document: list, min_match: int) -> list[tuple]:
    item = list(item)
    document = list(document)
    tiles = []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(document)):
                length = 0
                while (
                    length < min(len(item) - i, len(document) - j)
                    and item[i + length] == document[j + length]
                ):
                    length += 1
                best = max(best, (i, j, length), key=lambda tile: tile[2])
        i, j, length = best
        if length < min_match:
            return tiles
        tiles.append(best)
        item[i : i + length], document[j : j + length] = ["struck"] * length, [
            "covered"
        ] * length


def collect_contamination(documents, texts: list, items: list, **settings) -> list:
    benchmark_df = documents(items).withColumnRenamed("doc_id", "item_id")
    return sorted(
        find_contamination(documents(texts), benchmark_df, **settings).collect()
    )


@given(
    st.lists(st.integers(0, 2), max_size=20),
    st.lists(st.integers(0, 2), max_size=30),
    st.integers(1, 4),
)
def test_tiles_match_brute_force(item, document, min_match):
    arrays = np.array(item, np.uint64), np.array(document, np.uint64)
    assert greedy_string_tiling(
        *arrays, np.arange(len(document)), min_match
    ) == reference_tiles(item, document, min_match)


def test_detects_reordered_and_reformatted_passages(documents):
    words = random_words(1, 24)
    a, b, c = (" ".join(words[start : start + 8]) for start in (0, 8, 16))
    texts = [
        f"{random_prose(2, 50)} {a} {b} {c} {random_prose(3, 50)}",
        f"“{c.upper()}” — then {a.replace(' ', ', ')}; and\n{b}!",
        " ".join(words[:12]),
        " ".join(words[:11]) * 3,
        " ".join(
            word
            for start in range(0, 24, 3)
            for word in (*words[start : start + 3], "gap")
        ),
        random_prose(4, 200),
        "请问：天下没有不散的筵席。",
    ]
    results = collect_contamination(
        documents,
        texts + EDGE_CASE_TEXTS,
        [None, f"{a} {b}. {c}", f"{a} {b} {c}", "one", "天下没有不散的筵席"],
    )
    assert [
        (row.doc_id, row.item_id, row.coverage, row.tiles)
        for row in results
        if row.contaminated
    ] == [
        (0, 1, 1.0, [(0, 50, 24)]),
        (1, 1, 1.0, [(0, 9, 8), (8, 18, 8), (16, 0, 8)]),
        (2, 1, 0.5, [(0, 0, 12)]),
        (6, 4, 1.0, [(0, 2, 9)]),
    ]
    assert len(results) == len(texts + EDGE_CASE_TEXTS) and results[3] == (
        3,
        False,
        0,
        None,
        None,
        None,
    )


@pytest.mark.parametrize("filter_bits", [64, 2**28])
def test_finds_all_pairs_despite_templates_or_saturated_filter(
    documents, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "_MOST_FILTER_BITS", filter_bits)
    rng = Random(5)
    template = "which of these is".split()
    items = sorted(
        {(*template, *rng.choices("abcd", k=rng.randrange(2, 12))) for _ in range(40)}
    )
    texts = [
        rng.choice([[], template]) + rng.choices("abcd", k=rng.randrange(25))
        for _ in range(60)
    ]
    expected = []
    for text in texts:
        coverages = [
            sum(tile[2] for tile in reference_tiles(item, text, 3)) / len(item)
            for item in items
        ]
        hits = sum(coverage >= 0.6 for coverage in coverages)
        expected.append(
            (hits, coverages.index(max(coverages)), max(coverages))
            if hits
            else (0, None, None)
        )
    results = collect_contamination(
        documents,
        map(" ".join, texts),
        map(" ".join, items),
        min_match=3,
        min_coverage=0.6,
    )
    assert [(row.n_items, row.item_id, row.coverage) for row in results] == expected
