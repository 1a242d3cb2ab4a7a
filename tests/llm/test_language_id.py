"""Test the character model against the Kneser-Ney formula, and predictions on held-out text in synthetic languages."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from fleetlens.llm.kneser_ney import UNIFORM_BITS_PER_CHAR, NUM_CODE_POINTS, lookup_keys
from fleetlens.llm.language_id import fit_language_models, identify_languages

SYLLABLES = {
    "aa": "ka to mi ra su ne o".split(),
    "bb": "ka to schl ung ver ei ß".split(),
    "cc": "да не ст ов при я".split(),
}


def random_sentence(rng: Random, syllables: list[str], num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 1 / NUM_CODE_POINTS
    backoff_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not successor_counts:
        return backoff_prob
    n1, n2 = (list(counts.values()).count(frequency) for frequency in (1, 2))
    discount = min(max(n1 / max(n1 + 2 * n2, 1), 0.1), 0.9)
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * backoff_prob
    ) / sum(successor_counts)


def to_code_points(ngrams) -> np.ndarray:
    return np.array([list(map(ord, ngram)) for ngram in ngrams], np.uint32)


def extract_ngrams(text: str) -> list[str]:
    return [
        f"   {word} "[start : start + 4]
        for word in text.split()
        for start in range(len(word) + 1)
    ]


@pytest.fixture
def two_languages(spark):
    texts = {
        lang: random_sentence(Random(3), SYLLABLES[lang], 200) for lang in ("aa", "bb")
    }
    counts = {lang: Counter(extract_ngrams(text)) for lang, text in texts.items()}
    return spark.createDataFrame(texts.items(), "lang string, text string"), counts


def test_probabilities_match_reference_and_sum_to_one(two_languages):
    labelled_df, counts = two_languages
    fitted = fit_language_models(labelled_df)
    assert fitted.languages == tuple(counts) and fitted.tail is None
    for lang_counts, model in zip(counts.values(), fitted.models, strict=True):
        for context in {ngram[:-1] for ngram in lang_counts} | {"ßka", "qka", "qqq"}:
            ngrams = [context + char for char in [*set("".join(lang_counts)), "😀"]]
            *seen, unseen = 2 ** -(
                UNIFORM_BITS_PER_CHAR + model.sums(lookup_keys(to_code_points(ngrams)))
            )
            assert [*seen, unseen] == pytest.approx(
                [reference_probability(lang_counts, ngram) for ngram in ngrams]
            )
            assert sum(seen) + unseen * (NUM_CODE_POINTS - len(seen)) == pytest.approx(
                1
            )


@pytest.mark.parametrize("broadcast_terms", [0, 300, 1_000_000])
def test_cross_entropy_uses_all_ngrams_regardless_of_broadcast_limit(
    two_languages, documents, broadcast_terms
):
    labelled_df, counts = two_languages
    fitted = fit_language_models(labelled_df, broadcast_terms=broadcast_terms)
    assert sum(len(model.keys) for model in fitted.models) <= broadcast_terms
    texts = [
        random_sentence(Random(seed), syllables, 8)
        for seed in range(3)
        for syllables in SYLLABLES.values()
    ]
    name_collision_df = documents([*texts, None]).selectExpr(
        "*", "1 AS bits", "2 AS row", "3 AS `a.b`", "4 AS Score"
    )
    *predictions, empty = sorted(
        identify_languages(name_collision_df, fitted).collect()
    )
    assert empty[1:] == (1, 2, 3, "und", 0.0, None, True)
    for text, row in zip(texts, predictions, strict=True):
        probs_by_lang = {
            lang: [
                reference_probability(lang_counts, ngram)
                for ngram in extract_ngrams(text)
            ]
            for lang, lang_counts in counts.items()
        }
        entropy, lang = min(
            (-np.log2(probs).mean(), lang) for lang, probs in probs_by_lang.items()
        )
        assert (row.lang_pred, row.cross_entropy) == (lang, pytest.approx(entropy))


def test_identifies_known_languages_and_rejects_unknown(spark, documents):
    rng = Random(2)
    rows = [
        (random_sentence(rng, SYLLABLES[lang], 20), lang)
        for lang in list(SYLLABLES) * 400
    ]
    rows += [(None, "aa"), ("123", "digits"), ("unlabelled", None)]
    models = fit_language_models(
        spark.createDataFrame(rows, "text string, lang string")
    )
    assert models.languages == ("aa", "bb", "cc")

    expected_langs = list(SYLLABLES) * 100
    texts = [
        random_sentence(rng, SYLLABLES[lang], 20).capitalize() + "."
        for lang in expected_langs
    ]
    texts += ["The quick brown fox jumps over the lazy dog", None, "", "12 + 3 \u0301"]
    *known, unknown, null, empty, digits = sorted(
        identify_languages(documents(texts), models).collect()
    )
    assert [row.lang_pred for row in known] == expected_langs
    assert all(0.9 < row.score <= 1 for row in known)
    assert sum(row.rejected for row in known) < 0.06 * len(known)
    assert unknown.rejected and unknown.lang_pred in SYLLABLES
    assert null[1:] == empty[1:] == digits[1:] == ("und", 0.0, None, True)


def test_fits_on_single_text_and_breaks_ties_alphabetically(spark, documents):
    models = fit_language_models(
        spark.createDataFrame(
            [("same", "y"), ("same", "x")], "text string, lang string"
        )
    )
    prediction = identify_languages(documents(["same"]), models).first()
    assert (prediction.lang_pred, prediction.score, prediction.rejected) == (
        "x",
        0.5,
        False,
    )


def test_raises_when_label_cardinality_exceeds_max_languages(spark):
    with pytest.raises(ValueError, match="more than 3"):
        fit_language_models(
            spark.range(4).selectExpr("'a' AS text", "id AS lang"), max_languages=3
        )
