"""Splits a chunk of texts into dictionary-encoded words, so downstream work runs once per distinct word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from fleetlens.llm.arrays import RaggedArray


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts: the ``distinct`` words, and each text as ``codes`` that index into them."""

    distinct: pa.Array
    codes: RaggedArray

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each distinct word."""
        return np.bincount(self.codes.values, minlength=len(self.distinct))

    def mapped(self, lookup: np.ndarray) -> RaggedArray:
        """Replace each word in the texts with its value in ``lookup``, which has one entry per distinct word."""
        return self.codes.holding(lookup[self.codes.values])

    def hashed(self) -> RaggedArray:
        """Replace each word in the texts with its 64-bit hash."""
        return self.mapped(hash_words(self.distinct))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace, dropping empty words. Texts must not be null."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    offsets = parts.offsets.to_numpy().astype(np.int64)
    non_empty = np.flatnonzero(pc.binary_length(words).to_numpy())
    if len(non_empty) < len(words):
        words = words.take(non_empty)
        offsets = np.searchsorted(non_empty, offsets)
    encoded = words.dictionary_encode()
    return EncodedWords(
        encoded.dictionary, RaggedArray(encoded.indices.to_numpy(), offsets)
    )


def split_lowercase_words(texts: pa.Array, separator: str) -> EncodedWords:
    """Split into lowercase words, then on the ``separator`` regex, keeping its first capture group as a word."""
    raw = split_words(texts)
    parts = split_words(
        pc.replace_substring_regex(pc.utf8_lower(raw.distinct), separator, r" \1 ")
    )
    return EncodedWords(parts.distinct, raw.codes.expand(parts.codes))
