"""Variable-length grams, based on Li, Wang and Yang, "VGRAM" (2007).

The gram at each position of a word is the shortest one that the dictionary does not list as frequent. Common
substrings therefore get long grams, rare ones get short grams, and no gram is shared by many words.

Here each word is treated as a cyclic string: its code points, a boundary marker, and its code points again. Grams can
wrap past the marker, so even a common suffix gets a rare gram. If a gram is still frequent at the full cycle length,
the position gets two grams: the full cycle, and the cycle without its last element. These are shared only by words
that differ in that one element.

A gram depends only on its own elements. After substituting or deleting a code point, every gram that does not cover
it is therefore still a gram of the new word, and the next position always has such a gram.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlens.llm.arrays import HASH_BASE, RaggedArray, isin_sorted, mix64

# The sorted hashes of the frequent grams, one array per gram length in ascending order.
GramDictionary = Sequence[np.ndarray]

_MIN_GRAM_LENGTH = 3
_BOUNDARY_MARKER = 0x110000


class Postings(NamedTuple):
    """One entry per distinct (``word``, ``gram``) pair, with the gram's ``first`` and ``last`` start position."""

    word: np.ndarray
    gram: np.ndarray
    first: np.ndarray
    last: np.ndarray


def iter_gram_lengths() -> Iterator[int]:
    """Yield the allowed gram lengths. They grow by about 25%, so even very long common substrings need few steps."""
    length = _MIN_GRAM_LENGTH
    while True:
        yield length
        length += max(1, length // 4)


def to_code_points(words: pa.Array) -> RaggedArray:
    text = RaggedArray.of_binary(words, "u1").values.tobytes().decode()
    return RaggedArray.of_lengths(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), pc.utf8_length(words).to_numpy()
    )


class CyclicWordHasher:
    """Hashes any cyclic substring of a batch of non-empty words in constant time."""

    def __init__(
        self, words: pa.Array, extra_frequent: pa.ListArray | None = None
    ) -> None:
        """``extra_frequent`` holds each word's frequent grams that are not in the dictionary."""
        self._listed = (
            np.empty(0, np.int64)
            if extra_frequent is None
            else np.unique(extra_frequent.flatten().to_numpy())
        )
        self._rings = to_code_points(words).ended_by(_BOUNDARY_MARKER)
        self._owners, self._places = self._rings.owners, self._rings.places
        self._sizes = self._rings.lengths[self._owners]
        doubled = self._rings.take(np.repeat(np.arange(len(words)), 2)).values.astype(
            np.uint64
        ) + np.uint64(1)
        self._starts = 2 * self._rings.offsets[self._owners] + self._places
        self._sums = np.insert(
            np.cumsum(doubled * _powers(HASH_BASE, len(doubled))), 0, 0
        )
        self._unshift = _powers(pow(HASH_BASE, -1, 2**64), len(doubled))[self._starts]

    def extensions(self, dictionary: GramDictionary) -> Postings:
        """Return the grams of the first length not in ``dictionary``, at positions where all shorter ones are frequent."""
        *_, (positions, length) = self._walk(dictionary)
        return self._postings(positions[self._sizes[positions] > length], length)

    def decompose(self, dictionary: GramDictionary) -> tuple[Postings, np.ndarray]:
        """Return the words' grams and, per word, the maximum number of grams that a single edit can affect."""
        lengths = np.empty(len(self._owners), np.int64)
        for positions, length in self._walk(dictionary):
            lengths[positions] = length
        full_cycles = np.flatnonzero(lengths >= self._sizes)
        positions = np.concatenate([np.arange(len(lengths)), full_cycles])
        lengths = np.concatenate(
            [np.minimum(lengths, self._sizes), self._sizes[full_cycles] - 1]
        )

        starts = self._starts[positions]
        n_bins = len(self._sums)
        coverage = np.cumsum(
            np.bincount(starts, minlength=n_bins)
            - np.bincount(starts + lengths, minlength=n_bins)
        )
        affected = (coverage[self._starts] + coverage[self._starts + self._sizes]) * (
            self._rings.values != _BOUNDARY_MARKER
        )
        return self._postings(positions, lengths), np.maximum.reduceat(
            affected, self._rings.offsets[:-1]
        )

    def _walk(self, dictionary: GramDictionary) -> Iterator[tuple[np.ndarray, int]]:
        """Yield (positions, length) for each gram length, with the positions whose gram is at least that long."""
        positions = np.arange(len(self._owners))
        lengths = iter_gram_lengths()
        for frequent, length in zip(dictionary, lengths):
            yield positions, length
            positions = positions[self._sizes[positions] > length]
            grams = self._hashes(positions, length)
            positions = positions[
                isin_sorted(grams, frequent) | isin_sorted(grams, self._listed)
            ]
        yield positions, next(lengths)

    def _hashes(self, positions: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        starts = self._starts[positions]
        return mix64(
            (self._sums[starts + lengths] - self._sums[starts])
            * self._unshift[positions]
        ).view(np.int64)

    def _postings(self, positions: np.ndarray, lengths: np.ndarray | int) -> Postings:
        grams = self._hashes(positions, lengths)
        order = np.lexsort((positions, grams))
        words = self._owners[positions[order]]
        grams = grams[order]
        starts = self._places[positions[order]]
        is_boundary = np.ones(len(order) + 1, bool)
        is_boundary[1:-1] = (words[1:] != words[:-1]) | (grams[1:] != grams[:-1])
        return Postings(
            words[is_boundary[:-1]],
            grams[is_boundary[:-1]],
            starts[is_boundary[:-1]],
            starts[is_boundary[1:]],
        )


def differ_by_one_edit(longer: pa.Array, shorter: pa.Array) -> np.ndarray:
    """Check whether each pair differs by one substitution or deletion. ``shorter`` is at most one code point shorter."""
    long = to_code_points(longer)
    short = to_code_points(shorter)
    rows = short.owners
    positions = short.places
    length_diff = long.lengths - short.lengths
    aligned = long.offsets[rows] + positions
    differs = long.values[aligned] != short.values
    # The edit is at the first mismatch, and the remaining suffixes must be equal.
    edit_pos = np.minimum.reduceat(
        np.where(differs, positions, short.lengths[rows]), short.offsets[:-1]
    )
    suffix_differs = (positions + length_diff[rows] > edit_pos[rows]) & (
        long.values[aligned + length_diff[rows]] != short.values
    )
    return (edit_pos < long.lengths) & ~np.logical_or.reduceat(
        suffix_differs, short.offsets[:-1]
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
