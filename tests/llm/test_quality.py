"""Test quality metrics against a brute-force reference and line rules on handwritten cases. Noisy text is synthetic."""

import re
import textwrap
from collections import Counter
from random import Random

from fleetlens.llm.quality import QualityRules, assess_quality
from tests.llm.texts import EDGE_CASE_TEXTS, random_words, random_prose, split_words
from tests.plans import get_physical_plan


def collect_quality(df) -> list:
    return [row.quality for row in assess_quality(df).orderBy("doc_id").collect()]


def reference_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_quality_metrics_match_brute_force(documents):
    rng = Random(1)
    fragments = ["a", "b", "A", "c#", "😀", " ", " ", " ", "\n", "\r\n", "\t", "\u00a0"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(100)
    ] + EDGE_CASE_TEXTS
    # This many distinct trigrams cause 32-bit hash collisions, which must not count as repetition.
    texts += [" ".join(random_words(2, 200_000)), "to be or not\n" * 20_000]
    assert [quality[:6] for quality in collect_quality(documents(texts))] == [
        reference_quality_metrics(text) for text in texts
    ]


def test_base_thresholds_are_exclusive(documents):
    texts = [
        random_prose(1, 49),
        random_prose(1, 50),
        random_prose(1, 30) + " x" * 30,
        random_prose(1, 30) + " x" * 31,
    ]
    assert [quality.kept for quality in collect_quality(documents(texts))] == [
        False,
        True,
        True,
        False,
    ]


def test_each_rule_removes_matching_lines_and_preserves_prose(documents):
    body = random_prose(1, 120)
    cases = {
        "Home | News | About us.": "navigation",
        "« Back to top.": "navigation",
        "This site uses cookies.": "boilerplate",
        "Copyright 2020 Nobody. ALL RIGHTS RESERVED.": "boilerplate",
        "cheap deals best price": "punctuation",
        "BUY!! IT!! NOW!!": "punctuation",
        "win$$$ big### prizes***.": "punctuation",
        body.split("\n")[0]: "repetition",
        "": None,
        "She asked: “Is 5% & more enough?”": None,
        "It needs these things:": None,
        "これは文です。": None,
        "They had to sign in before they could read more.": None,
    }
    for (line, rule), quality in zip(
        cases.items(), collect_quality(documents(f"{body}\n{line}" for line in cases))
    ):
        assert quality.kept and quality.broken_rules == [rule] * bool(rule), line
        assert quality.clean_text == (body if rule else f"{body}\n{line}")


def test_hard_wrapped_prose_is_preserved(documents):
    sentences = [
        " ".join(random_words(seed, 30)).capitalize() + "." for seed in range(5)
    ]
    texts = [textwrap.fill(" ".join(sentences), width) for width in (50, 72, 100)]
    assert [
        (quality.kept, quality.clean_text)
        for quality in collect_quality(documents(texts))
    ] == [(True, t) for t in texts]


def reference_cleaning(text: str) -> tuple:
    rules = QualityRules()
    lines = text.split("\n")
    violations = []
    for i, (line, next_line) in enumerate(zip(lines, [*lines[1:], ""])):
        short_line_lower = line.lower() * (len(line) <= 200)
        next_word = next_line.split(" ")[0]
        is_menu = len(re.split(" [|»›·•>/] ", line)) >= max(3, len(line) / 30)
        noise_chars = len("".join(re.findall("[#*$%&|<>^~]+|[!?]{2,}", line)))
        is_wrapped = (
            40 <= len(line) <= 120
            and next_word
            and len(line + next_word) >= len(next_line)
        )
        is_continued = is_wrapped and (next_word[0].islower() or line.endswith(" in"))
        rule_matches = {
            "navigation": is_menu
            or re.fullmatch(
                rf"\W*({'|'.join(rules.navigation_phrases)})\W*", short_line_lower
            ),
            "boilerplate": re.search(
                rf"\b({'|'.join(rules.boilerplate_phrases)})", short_line_lower
            ),
            "punctuation": noise_chars > max(2, len(line) / 10)
            or not (re.search(r"[.!?](\s|$)|:$", line) or is_continued),
            "repetition": line in lines[:i] and len(line) >= 20,
        }
        violations.append(
            next(
                (name for name, matched in rule_matches.items() if matched and line),
                None,
            )
        )
    removed = [line for line, rule in zip(lines, violations) if rule]
    clean_text = "\n".join(line for line, rule in zip(lines, violations) if not rule)
    return (
        len(removed),
        sorted({*violations} - {None}),
        len("".join(removed)) / max(len("".join(lines)), 1),
        clean_text,
    )


def test_line_rules_match_brute_force(documents):
    rng, fragments = Random(2), [
        *random_words(3, 12),
        "End.",
        "so:",
        "|",
        "|",
        "###",
        "Sign in",
        "privacy policy",
    ]
    lines = [
        " ".join(rng.choices(fragments, k=rng.choice([0, 1, 3, 8, 8, 40])))
        for _ in range(60)
    ]
    texts = ["\n".join(rng.choices(lines, k=12)) for _ in range(100)]
    assert [quality[7:] for quality in collect_quality(documents(texts))] == [
        reference_cleaning(text) for text in texts
    ]


def test_rejects_document_when_removed_fraction_exceeds_limit(documents):
    body = "".join(random_prose(1, 60).split("\n"))[:479] + "."
    at_limit, over_limit = collect_quality(
        documents(f"{body}\n{'x' * length}" for length in (320, 321))
    )
    assert (at_limit.lost_share, at_limit.kept) == (0.4, True)
    assert not over_limit.base_failed and not over_limit.kept


def test_quality_filter_is_evaluated_once_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    plan = get_physical_plan(
        assess_quality(spark.read.parquet(f"{sample_dir}/documents.parquet")).where(
            "quality.kept"
        )
    )
    assert plan.count("lorem ipsum") == 1
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
