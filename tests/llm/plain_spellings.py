"""Brute-force reference implementation of spelling groups that tries every single-character edit of every word."""

from collections import defaultdict
from collections.abc import Mapping


def is_one_deletion(longer: str, shorter: str) -> bool:
    if len(longer) == len(shorter):
        return sum(left != right for left, right in zip(longer, shorter)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def reference_spelling_groups(
    counts: Mapping[str, int], min_length: int = 6, min_count: int = 5
) -> list[tuple]:
    counts = {
        word: count
        for word, count in counts.items()
        if len(word) >= min_length and count >= min_count
    }
    replacements = {"", *"".join(counts)}
    neighbors = defaultdict(set)
    for word in counts:
        candidates = {
            word[:i] + replacement + word[i + 1 :]
            for i in range(len(word))
            for replacement in replacements
        }
        for neighbor in (candidates - {word}) & counts.keys():
            neighbors[word].add(neighbor)
            neighbors[neighbor].add(word)
    top_neighbors = {
        word: min(variants, key=lambda variant: (-counts[variant], variant))
        for word, variants in neighbors.items()
    }
    canonical_forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(canonical_forms[word]) if word in canonical_forms else word

    return [
        (
            word,
            canonical_forms.get(word),
            find_root(word),
            count,
            len(neighbors[word]),
            counts.get(canonical_forms.get(word)),
        )
        for word, count in counts.items()
    ]
