"""Tests of the grammar and transfer matrices against a dynamic programming reference. All chat turns are synthetic."""

import hashlib
import re
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetlens.llm.arrays import RaggedArray
from fleetlens.llm.conversation_repair import repair_conversations
from fleetlens.llm.re_pair import compress
from fleetlens.llm.transfer_matrices import (
    END_SYMBOL,
    FAULTS,
    ROLES,
    START,
    Alphabet,
    EditCosts,
    MatrixProducts,
)
from tests.compare import assert_same_rows
from tests.llm.plain_repairs import (
    find_min_cost_repair,
    find_faults,
    sort_turns,
    reference_report,
)

SCHEMA = "conv_id long, turn long, role string, text string"


def make_ragged(sequences: list[list[int]]) -> RaggedArray:
    return RaggedArray.of_lengths(
        np.concatenate(sequences), np.array([len(sequence) for sequence in sequences])
    )


def random_conversation(rng: Random, length: int) -> list[tuple]:
    roles = ["user", "assistant"] * 4 + ["system", "agent", "User", "", None]
    texts = [None, "", " \t\x0b", "Yes.", "Yes.", "Why?\r\n", "cut o", "é。", " "]
    return [
        (
            rng.choice([i, i, i, i, i + 1, 2 * i, None]),
            rng.choice(roles),
            rng.choice(texts) if rng.random() < 0.4 else f"Line {i}!",
        )
        for i in range(length)
    ]


def assert_repairs_match_reference(
    spark, conversations: dict, extra_columns: tuple = (), **repair_options
) -> None:
    rows = [
        (conv_id, *row) for conv_id, turns in conversations.items() for row in turns
    ]
    Random(0).shuffle(rows)
    turns_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", *[f"7 AS {name}" for name in extra_columns]
    )
    repairs = repair_conversations(turns_df, **repair_options)
    expected_reports = [
        (conv_id, *reference_report(turns)) for conv_id, turns in conversations.items()
    ]
    assert_same_rows(
        repairs.report().collect(), [report[:-1] for report in expected_reports]
    )
    empty_digest = hashlib.sha256().hexdigest()
    assert_same_rows(
        repairs.digests().collect(),
        [(row[0], row[-1]) for row in expected_reports if row[-1] != empty_digest],
    )
    repaired_turns = {
        conv_id: find_min_cost_repair(sort_turns(turns))[2]
        for conv_id, turns in conversations.items()
    }
    expected = [
        (conv_id, position, *row)
        for conv_id, turns in repaired_turns.items()
        for position, row in enumerate(turns)
    ]
    assert_same_rows(repairs.turns().collect(), expected)


@given(
    st.lists(
        st.lists(st.integers(0, 2), min_size=1, max_size=60), min_size=1, max_size=8
    )
)
def test_grammar_expands_to_original_sequences(sequences):
    grammar, expansions = compress(make_ragged(sequences), 3), [[0], [1], [2]]
    for rules in grammar.levels:
        expansions += [expansions[left] + expansions[right] for left, right in rules]
    assert [expansions[root] for root in grammar.roots] == sequences


def test_repetitive_conversations_compress_to_few_shared_rules():
    grammar = compress(make_ragged([[0, 1] * 4096, *[[2, 0, 1, 0, 1]] * 1000]), 3)
    assert sum(map(len, grammar.levels)) <= 16 and len(set(grammar.roots)) == 2


def test_reference_repair_matches_brute_force_minimum():
    inserted_roles = [
        [],
        ["user"],
        ["assistant"],
        ["user", "assistant"],
        ["assistant", "user"],
    ]
    for seed in range(40):
        rows = sort_turns(random_conversation(Random(seed), 2))
        valid_repairs = []
        choices = []
        for (_, role, _), fault in zip(rows, find_faults(rows)):
            penalty = 5 * (fault == "truncated")
            retaining_edits = [
                (penalty, "K", role[:1] or "?"),
                (penalty + 1, "R", "u"),
                (penalty + 1, "R", "a"),
            ]
            choices += [
                None,
                [
                    (2, "D", ""),
                    *([] if fault in ("blank", "duplicate") else retaining_edits),
                ],
            ]
        insertions = [
            (5 * len(roles), "I" * len(roles), "".join(role[0] for role in roles))
            for roles in inserted_roles
        ]
        for edits in product(*[choice or insertions for choice in [*choices, None]]):
            costs, edit_codes, role_initials = zip(*edits)
            if re.fullmatch("(s?(ua)+)?", "".join(role_initials)):
                valid_repairs.append((sum(costs), "".join(edit_codes)))
        assert find_min_cost_repair(rows)[:2] == min(valid_repairs)


def test_matrices_match_reference_cost_and_audit_for_all_short_conversations():
    turn_templates = [(role, text) for role in ROLES for text in ("{}.", "{}")] + [
        ("u", "")
    ]
    conversations = [
        [(i, role, text.format(i)) for i, (role, text) in enumerate(rows)]
        for length in range(5)
        for rows in product(turn_templates, repeat=length)
    ]

    def encode_symbol(row: tuple, fault: str | None) -> int:
        return len(FAULTS) * ROLES.index(row[1]) + FAULTS.index((fault or "-")[0])

    symbols = make_ragged(
        [
            [*map(encode_symbol, rows, find_faults(rows)), END_SYMBOL]
            for rows in conversations
        ]
    )
    alphabet = Alphabet.of(EditCosts())
    boundary_states = np.full(len(symbols), START)
    products = MatrixProducts(symbols, alphabet.matrices)
    audits = symbols.holding(
        products.paths(boundary_states, boundary_states) @ [16, 4, 1]
    ).expand(alphabet.audits)
    actual = zip(
        products.matrices["cost"][:, START, START],
        (audit.tobytes().decode() for audit in audits),
    )
    assert list(actual) == [find_min_cost_repair(rows)[:2] for rows in conversations]


def test_repairs_example_conversation(spark):
    rows = [
        (0, "system", "Be brief."),
        (1, "user", "Hello?"),
        *[(2, "user", "Hi!")] * 2,
        (5, "user", "An"),
    ]
    repairs = repair_conversations(
        spark.createDataFrame([(1, *row) for row in rows], SCHEMA)
    )
    assert repairs.report().collect() == [(1, 2, 0, 1, 1, 3, 5, "KKRDD")]
    assert repairs.turns().orderBy("position").tail(1) == [
        (1, 2, 2, "assistant", "Hi!", "R")
    ]


def test_custom_edit_costs_change_repairs(spark):
    turns_df = spark.createDataFrame(
        [(1, 0, "system", "Be brief."), (2, 0, "assistant", "Hi!")], SCHEMA
    )
    repairs = repair_conversations(turns_df, EditCosts(rerole=9, delete=20, insert=1))
    assert sorted(repairs.report().select("cost", "audit").collect()) == [
        (1, "IK"),
        (2, "KII"),
    ]
    assert [
        row[2:] for row in repairs.turns().orderBy("conv_id", "position").collect()
    ] == [
        (0, "system", "Be brief.", "K"),
        (None, "user", "", "I"),
        (None, "assistant", "", "I"),
        (None, "user", "", "I"),
        (0, "assistant", "Hi!", "K"),
    ]


@pytest.mark.parametrize("segment_rows", [256, 4])
def test_edge_case_repairs_match_reference_with_and_without_segmentation(
    spark, segment_rows
):
    rng = Random(3)
    conversations = {
        conv_id: random_conversation(rng, rng.randint(1, 14))
        for conv_id in [None, *range(150)]
    }
    conversations[-1] = random_conversation(rng, 200)
    conversations[-2] = [(None, "user", "Again.")] * 30
    conversations[-3] = [
        (0, "user", "long " * 400_000 + "."),
        (2**62, "assistant", "long " * 400_000 + "!"),
    ]
    extra_columns = (
        "position",
        "segment",
        "count",
        "digest",
        "cost",
        "turns",
        "origin",
    )
    assert_repairs_match_reference(
        spark, conversations, extra_columns, segment_rows=segment_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert_repairs_match_reference(spark, {})
