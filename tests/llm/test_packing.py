"""Test best-fit packing against a list-based reference, and document round trips through packed sequences."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetlens.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
)
from fleetlens.llm.queries import packed_pieces
from fleetlens.llm.tokenization import TokenizerSpec
from tests.llm.texts import EDGE_CASE_TEXTS, random_prose


@given(st.lists(st.integers(1, 10)), st.integers(1, 4))
def test_places_items_in_best_fit_bin_and_closes_fullest_bin_first(lengths, open_bins):
    packer, open_loads, loads = BestFitPacker(10, open_bins), [], defaultdict(int)
    for length in lengths:
        best_load = max((load for load in open_loads if load + length <= 10), default=0)
        if best_load:
            open_loads.remove(best_load)
        if best_load + length < 10:
            open_loads = [*sorted(open_loads)[: open_bins - 1], best_load + length]
        bin_id, offset = packer.place(length)
        assert offset == best_load == loads[bin_id]
        loads[bin_id] += length


def test_raises_when_piece_exceeds_sequence_capacity():
    with pytest.raises(ValueError, match="cannot go"):
        BestFitPacker(10, 1).place(11)


def test_documents_round_trip_through_packed_sequences(
    documents, tokenizer_file, plain_ids
):
    rng, capacity = Random(1), 64
    texts = (
        [random_prose(seed, rng.randrange(50)) for seed in range(300)]
        + EDGE_CASE_TEXTS
        + ["a " * 63, "a " * 64]
    )
    pieces_df = split_into_pieces(
        documents(texts), TokenizerSpec.load(tokenizer_file, 0), capacity
    )
    packed_df = pack_pieces(pieces_df, 2, capacity)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }

    reconstructed = defaultdict(list)
    for row in sorted(packed_df.collect()):
        assert row.start == row.piece * capacity == len(reconstructed[row.doc_id])
        reconstructed[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ].tolist()
    assert list(reconstructed.values()) == [[*plain_ids(text), 0] for text in texts]
    lengths = [len(ids) for ids in sequences.values()]
    assert max(lengths) == capacity and sum(lengths) == sum(
        map(len, reconstructed.values())
    )


def test_sample_corpus_packs_into_near_optimal_sequence_count(spark, sample_dir):
    packed_df = packed_pieces(spark, sample_dir)
    num_sequences, num_tokens = packed_df.selectExpr(
        "count(DISTINCT sequence_id)", "sum(length)"
    ).first()
    assert num_sequences <= 1.005 * num_tokens / 2048


def test_default_open_bin_limit_closes_sequences_that_later_pieces_would_fit(spark):
    pieces_df = spark.range(1024).selectExpr(
        "id AS doc_id", "0 AS piece", "IF(id < 512, 1500, 500) AS length"
    )
    sizes = (
        pack_pieces(pieces_df, 1)
        .groupBy("sequence_id")
        .count()
        .select("count")
        .collect()
    )
    # Only the 128 sequences still open receive a short piece. The remaining short pieces are packed four per sequence.
    assert Counter(size for (size,) in sizes) == {
        1: 512 - 128,
        2: 128,
        4: (512 - 128) // 4,
    }


def test_tie_breaking_is_independent_of_input_order(spark):
    pieces_df = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id % 3 AS length", "'old' AS offset"
    )
    first_df, second_df = (
        pack_pieces(df, 5, capacity=8, open_bins=3)
        for df in (pieces_df, pieces_df.repartition(3))
    )
    assert sorted(first_df.collect()) == sorted(second_df.collect())


def test_downstream_filters_and_joins_do_not_change_placement(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + pmod(hash(id), 2048) AS length"
    )
    packed_df = pack_pieces(pieces_df, 2)
    filtered_df = packed_df.where("length > 1000").join(
        pieces_df.select("doc_id"), "doc_id"
    )
    assert sorted(filtered_df.collect()) == sorted(
        row for row in packed_df.collect() if row.length > 1000
    )
