"""Greedy string tiling with running Karp-Rabin matching, based on Wise (1993).

The longest common run of tokens in two texts becomes a tile and its tokens are removed from both. This repeats until
no run meets the minimum match length. Tiles never overlap and can be in any order, so reordered passages still match.
"""

from typing import NamedTuple

import numpy as np

from fleetlens.llm.arrays import HASH_BASE

_INVERSE_BASE = pow(HASH_BASE, -1, 2**64)


class Tile(NamedTuple):
    """A match of ``length`` tokens, with its start positions in the test item and the document."""

    item_start: int
    doc_start: int
    length: int


def greedy_string_tiling(
    item: np.ndarray, document: np.ndarray, places: np.ndarray, min_match: int
) -> list[Tile]:
    """Tile two arrays of token hashes, longest match first, breaking ties by earliest item, then document position.

    ``places`` holds the ascending positions of the document's tokens, so callers can omit tokens that cannot match.
    """
    left = _Unmarked(item, np.arange(len(item)))
    right = _Unmarked(document, places)
    tiles: list[Tile] = []
    max_length = min(len(item), len(document))
    while match := _find_longest_match(left, right, min_match, max_length):
        left_start, right_start, max_length = match
        tiles.append(
            Tile(
                int(left.places[left_start]), int(right.places[right_start]), max_length
            )
        )
        left = left.without(left_start, max_length)
        right = right.without(right_start, max_length)
    return tiles


class _Unmarked:
    """Tokens not yet covered by a tile, with prefix sums for hashing any window in constant time."""

    def __init__(self, tokens: np.ndarray, places: np.ndarray) -> None:
        self.tokens, self.places = tokens, places
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(
            tokens * np.cumprod(np.full(len(tokens), HASH_BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._unshift = np.cumprod(np.full(len(tokens), _INVERSE_BASE, np.uint64))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and Karp-Rabin hashes of all contiguous windows of ``length`` tokens."""
        end_positions = self.places[length - 1 :]
        starts = np.flatnonzero(
            end_positions - self.places[: len(end_positions)] == length - 1
        )
        return (
            starts,
            (self._sums[starts + length] - self._sums[starts]) * self._unshift[starts],
        )

    def without(self, start: int, length: int) -> "_Unmarked":
        marked = slice(start, start + length)
        return _Unmarked(np.delete(self.tokens, marked), np.delete(self.places, marked))


def _find_longest_match(
    left: _Unmarked, right: _Unmarked, min_length: int, max_length: int
) -> tuple[int, int, int] | None:
    """Find the longest match by binary search over the match length."""
    best = None
    max_length = min(max_length, len(left.tokens), len(right.tokens))
    length = max_length
    while min_length <= max_length:
        if match := _find_first_match(left, right, length):
            best, min_length = (*match, length), length + 1
        else:
            max_length = length - 1
        length = (min_length + max_length) // 2
    return best


def _find_first_match(
    left: _Unmarked, right: _Unmarked, length: int
) -> tuple[int, int] | None:
    (left_starts, left_hashes), (right_starts, right_hashes) = left.windows(
        length
    ), right.windows(length)
    is_shared = np.isin(left_hashes, right_hashes, kind="sort")
    for i, window_hash in zip(left_starts[is_shared], left_hashes[is_shared]):
        for j in right_starts[right_hashes == window_hash]:
            if np.array_equal(
                left.tokens[i : i + length], right.tokens[j : j + length]
            ):
                return i, j
    return None
