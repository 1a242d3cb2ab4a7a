"""Re-Pair compression (Larsson and Moffat, 1999) of many sequences into one shared grammar."""

from typing import NamedTuple

import numpy as np

from fleetlens.llm.arrays import RaggedArray


class Grammar(NamedTuple):
    """Binary production rules and the root symbol of each sequence.

    Rule ids follow the terminal ids and are assigned level by level. A rule refers only to earlier levels.
    """

    levels: list[np.ndarray]
    roots: np.ndarray


def compress(sequences: RaggedArray, num_terminals: int) -> Grammar:
    """Repeatedly replace the most frequent adjacent pairs with new symbols. Sequences must be non-empty.

    Once no pair occurs twice, the remaining symbols of each sequence are merged pairwise.
    """
    levels, num_symbols = [], num_terminals
    sequences = sequences.holding(sequences.values.astype(np.int64))
    while len(starts := sequences.window_starts(2).values):
        values = sequences.values
        pairs = values[starts] * num_symbols + values[starts + 1]
        selected = _select_frequent_pairs(pairs, starts, len(values))
        if not selected.any():
            selected = sequences.places[starts] % 2 == 0
        rules, rule_indices = np.unique(pairs[selected], return_inverse=True)
        levels.append(np.column_stack(np.divmod(rules, num_symbols)))
        values[starts[selected]] = num_symbols + rule_indices
        values[starts[selected] + 1] = -1
        sequences = sequences.where(values >= 0)
        num_symbols = num_symbols + len(rules)
    return Grammar(levels, sequences.values)


def _select_frequent_pairs(
    pairs: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the pair occurrences to replace in one pass.

    Replacing one pair at a time would require a pass per rule, so all pairs with more than half the maximum count
    are replaced together. Where two occurrences overlap, the more frequent pair takes priority.
    """
    _, pair_indices, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    is_frequent = counts > max(counts.max() // 2, 1)
    priorities = np.zeros(length + 1, np.int64)
    priorities[starts] = np.where(
        is_frequent, counts * len(counts) + np.arange(len(counts)), 0
    )[pair_indices]
    # Within a run of identical symbols, select every second pair to avoid overlaps.
    positions = np.arange(length + 1)
    run_starts = np.maximum.accumulate(
        np.where(np.diff(priorities, prepend=-1), positions, 0)
    )
    adjacent_priorities = np.maximum(priorities[starts - 1], priorities[starts + 1])
    return (priorities[starts] >= np.maximum(adjacent_priorities, 1)) & (
        (starts - run_starts[starts]) % 2 == 0
    )
