"""Synthetic text data for tests."""

import re
from random import Random

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Tab\tand\x0bform\x0cfeed\r\nno\u00a0break\u2028separator\x1cand\x85more\u3000wide",
    "İSTANBUL ΟΔΥΣΣΕΥΣ Straße e\u0301 \u0301x 😀 漢字 it's 12345 <|endoftext|> a\x00b",
    "same same same same same same",
    "x" * 3000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(seed: int, num_words: int) -> list[str]:
    """Generate random seven-letter words with a low probability of duplicates."""
    rng = Random(seed)
    return ["".join(rng.choices("bdfgklmnprstaeiou", k=7)) for _ in range(num_words)]


def random_prose(seed: int, num_words: int) -> str:
    """Generate random text with ten words per sentence and three sentences per line."""
    words = random_words(seed, num_words)
    sentences = [
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )
