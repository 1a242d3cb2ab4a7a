"""Test token counts against brute force, and the language model's normalisation and training."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import lm_scoring
from fleetlens.llm.arrays import RaggedArray
from fleetlens.llm.lm_scoring import ModelSettings, score_documents
from fleetlens.llm.log_bilinear import LogBilinearModel
from fleetlens.llm.words import hash_words
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, split_words

# Small enough that words fall on both sides of every limit and model replicas are averaged in two stages.
TINY_MODEL_SETTINGS = ModelSettings(
    model_words=12, classes=5, broadcast_words=25, cycles=2, shard_tokens=100
)


def generate_markov_tokens(rng: Random, length: int, vocab_size: int = 40) -> list[int]:
    """Generate a sequence in which most tokens are determined by the token two positions earlier."""
    tokens = [rng.randrange(vocab_size), rng.randrange(vocab_size)]
    while len(tokens) < length:
        tokens.append(
            (7 * tokens[-2] + 3) % vocab_size
            if rng.random() < 0.8
            else rng.randrange(vocab_size)
        )
    return tokens


def to_ragged_tokens(rows: list[list[int]]) -> RaggedArray:
    return RaggedArray.of_lengths(
        np.concatenate(rows).astype(np.uint16), np.array([len(row) for row in rows])
    )


def reference_log10_probability(model: LogBilinearModel, tokens: np.ndarray) -> float:
    inputs, outputs, classes, positions = model._parts(model.weights.astype(float))
    history = [len(outputs)] * model.context_size
    total = 0.0
    for token in tokens:
        predicted = sum(
            weight * inputs[context_token]
            for weight, context_token in zip(positions, reversed(history))
        )
        predicted[-1] = 1
        class_id = np.searchsorted(model.class_starts, token, side="right") - 1
        exp_logits = np.exp(outputs @ predicted)
        class_exp_logits = np.exp(classes @ predicted)
        in_class_prob = (
            exp_logits[token]
            / exp_logits[
                model.class_starts[class_id] : model.class_starts[class_id + 1]
            ].sum()
        )
        total += math.log10(
            class_exp_logits[class_id] / class_exp_logits.sum() * in_class_prob
        )
        history.append(token)
    return total


@pytest.fixture(scope="module")
def trained() -> LogBilinearModel:
    texts = to_ragged_tokens(
        [generate_markov_tokens(Random(seed), 200) for seed in range(600)]
    )
    model = LogBilinearModel.from_counts(
        np.bincount(texts.values), classes=6, dimensions=32, context_size=2
    )
    return model.trained(texts, np.zeros(len(model.weights), np.float32), seed=0)[0]


@pytest.mark.parametrize("context", [[], [3], [9, 30]])
def test_next_token_probabilities_sum_to_one(trained, context):
    log_probs = trained.log_probabilities(
        to_ragged_tokens([[*context, token] for token in range(40)])
    )
    assert sum(math.exp(log_probs[row][-1]) for row in range(40)) == pytest.approx(
        1, abs=1e-5
    )


def test_noise_contrastive_training_learns_from_full_context(trained):
    held_out = to_ragged_tokens(
        [generate_markov_tokens(Random(-seed), 200) for seed in range(1000, 1020)]
    )
    # Perplexity is 40 for a uniform model and about 3.4 for the true distribution.
    assert math.exp(-trained.log_probabilities(held_out).values.mean()) < 5


@pytest.mark.parametrize("length", [1, 15, 16, 17, 199])
def test_trains_on_all_examples_including_partial_groups(length):
    model = LogBilinearModel.from_counts(
        np.ones(200), classes=4, dimensions=8, context_size=1
    )
    text = to_ragged_tokens([[*range(1, length + 1)]])
    zero_accumulator = np.zeros(len(model.weights), np.float32)
    # Context gradients are zero until a first pass has updated the zero-initialised output embeddings.
    _, squared_grads = model.trained(text, zero_accumulator, seed=0)[0].trained(
        text, zero_accumulator, seed=1
    )
    # Each example has a unique context token: 200 is the start-of-text token, and padding uses 0.
    assert np.flatnonzero(squared_grads[:201]).tolist() == [*range(1, length), 200]


def test_counts_are_exact_and_scores_are_independent_of_partitioning(documents):
    rng = Random(2)
    texts = [
        " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(40))
        for _ in range(130)
    ] + EDGE_CASE_TEXTS * 3
    tokens = [
        [*(word.encode().lower() for word in split_words(text)), None] for text in texts
    ]
    counts = Counter(
        token
        for doc_id, doc_tokens in enumerate(tokens)
        if doc_id % 3
        for token in doc_tokens
    )
    total = counts.total()
    expected = [
        (
            doc_id,
            doc_id % 3 == 0,
            len(doc_tokens),
            sum(counts[token] > 0 for token in doc_tokens),
            total,
        )
        + (
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in doc_tokens
            ),
        )
        for doc_id, doc_tokens in enumerate(tokens)
    ]
    scored, repartitioned = (
        sorted(
            score_documents(df, F.col("doc_id") % 3 == 0, TINY_MODEL_SETTINGS).collect()
        )
        for df in (documents(texts), documents(texts).repartition(3))
    )
    assert_same_rows([row[:6] for row in scored], expected)
    assert [row.score for row in repartitioned] == pytest.approx(
        [row.score for row in scored], rel=1e-5
    )


def test_probabilities_sum_to_one_over_vocabulary_and_one_unseen_word_per_bucket(
    documents,
):
    words = [f"w{i}" for i in range(40)]
    training_text = " ".join(
        word for i, word in enumerate(words) for _ in range(1 + i // 2)
    )
    # With no training cycles the model ignores context, so P(word) = P(one-word text) / P(end of text).
    settings = ModelSettings(
        model_words=12, shared_tokens=3, broadcast_words=25, cycles=0
    )
    unseen = [f"unseen{i}" for i in range(30)]
    unseen_per_bucket = dict(zip(hash_words(pa.array(unseen)) % 3, unseen)).values()
    df = documents([training_text, "", *unseen_per_bucket, *words])
    scored = sorted(score_documents(df, F.col("doc_id") > 0, settings).collect())
    end_score = scored[1].score
    assert 10**end_score + sum(
        10 ** (row.score - end_score) for row in scored[2:]
    ) == pytest.approx(1, abs=1e-5)


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(documents):
    rows = [generate_markov_tokens(Random(seed), 200) for seed in range(401)]
    texts = [
        " ".join(map(str, row)) for row in (*rows, Random(0).sample(rows[-1], 200))
    ]
    *_, original, shuffled = sorted(
        score_documents(documents(texts), F.col("doc_id") >= 400).collect()
    )
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < original.base_score < original.score - 50


def test_context_distinguishes_equally_frequent_words_without_dedicated_tokens(
    documents, monkeypatch
):
    original_train, captured = lm_scoring._train, []

    def spy_train(encoded, vocabulary, settings):
        captured.extend([vocabulary, original_train(encoded, vocabulary, settings)])
        return captured[-1]

    monkeypatch.setattr(lm_scoring, "_train", spy_train)
    pairs = [f"a{i} {'z' * 70}{i}" for i in range(20)]
    texts = [" ".join(Random(seed).sample(pairs, 20)) for seed in range(1000)] + [
        pairs[1],
        f"a1 {'z' * 70}2",
    ]
    settings = ModelSettings(model_words=5, classes=6, broadcast_words=19)
    *_, seen_pair, unseen_pair = sorted(
        score_documents(documents(texts), F.col("doc_id") >= 1000, settings).collect()
    )
    assert (
        seen_pair.base_score == unseen_pair.base_score
        and seen_pair.score > unseen_pair.score + 1
    )

    vocabulary, model = captured
    # More words tie for the highest count than are broadcast; dedicated tokens are assigned in lexicographic order.
    assert vocabulary.words[: vocabulary.modelled].to_pylist() == [
        "a0",
        "a1",
        "a10",
        "a11",
        "a12",
    ]
    slots = [*vocabulary.look_up(pa.array(pairs[1].split()))[0], 0]
    in_slot_log_prob = sum(
        math.log10(1000 / vocabulary.slot_counts[slot]) for slot in slots
    )
    assert seen_pair.score == pytest.approx(
        reference_log10_probability(model, vocabulary.tokens[slots]) + in_slot_log_prob,
        abs=1e-4,
    )
