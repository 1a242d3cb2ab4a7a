"""Encodes texts as token IDs with a pretrained tokenizer from the ``tokenizers`` library."""

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleetlens.llm.arrays import RaggedArray
from fleetlens.llm.chunks import release_unused_memory
from fleetlens.llm.words import split_words

# Size limits for each worker's cache of encoded words: 88 MB in total.
_MEMO_WORDS = 2 * 2**20
_CACHE_MAX_IDS = 10 * 2**20
_CACHE_MAX_TEXT_BYTES = 40 * 2**20
# Per-call overhead exceeds the cost of encoding a word, so words are batched, each followed by a separator.
_WORDS_PER_CALL = 64
_SEPARATOR = "^"
_WHITESPACE_PROBE = " It's  a\tprobe,\r\n\n of 12 3 . . (white space) "


@dataclass(frozen=True)
class TokenizerSpec:
    """A tokenizer's JSON ``definition`` and end-of-document token ID. Serialized and sent to the executors."""

    definition: str
    end_id: int

    @classmethod
    def load(cls, tokenizer_file: str, end_id: int) -> Self:
        return cls(Path(tokenizer_file).read_text(encoding="utf-8"), end_id)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode untruncated texts as little-endian uint32 IDs. The only special token added is ``end_id``."""
        return _get_worker_encoder(self.definition).encode(texts).ended_by(self.end_id)


def release_encoder() -> None:
    """Free this worker's tokenizer and cache. Workers are reused and would otherwise keep them in memory."""
    _get_worker_encoder.cache_clear()
    release_unused_memory()


class _Encoder:
    """Wraps a tokenizer. If it only splits on and discards whitespace, each word is encoded once and cached."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._drops_white_space = self._ids_of(_WHITESPACE_PROBE) == [
            *chain(*map(self._ids_of, _WHITESPACE_PROBE.split()))
        ]
        self._separator_ids = self._ids_of(_SEPARATOR)
        self._memo = _TokenCache()

    def encode(self, texts: pa.Array) -> RaggedArray:
        if not self._drops_white_space:
            return self._encode_each(texts)
        words = split_words(texts.cast(pa.string()))
        cache_hits, cached_ids = self._memo.recall(words.distinct)
        cache_misses = np.delete(np.arange(len(words.distinct)), cache_hits)
        new_words = words.distinct.take(cache_misses)
        new_ids = self._encode_words(new_words)
        self._memo.remember(new_words, new_ids)

        row_indices = np.empty(len(words.distinct), np.int32)
        row_indices[np.concatenate([cache_hits, cache_misses])] = np.arange(
            len(row_indices)
        )
        return words.mapped(row_indices).expand(cached_ids.followed_by(new_ids))

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        """Encode words in batches. A batch falls back to one call per word if any word yields the separator ID."""
        if len(self._separator_ids) != 1:
            return self._encode_each(words)
        word_list, (separator_id,) = (
            words.to_numpy(zero_copy_only=False).tolist(),
            self._separator_ids,
        )
        encoded_batches = [np.empty(0, np.int64)]
        for start in range(0, len(word_list), _WORDS_PER_CALL):
            batch = word_list[start : start + _WORDS_PER_CALL]
            ids = np.array(self._ids_of(f" {_SEPARATOR} ".join([*batch, ""])))
            ids[ids == separator_id] = -1
            if np.count_nonzero(ids < 0) != len(batch):
                ids = np.array(
                    [
                        token_id
                        for word in batch
                        for token_id in (*self._ids_of(word), -1)
                    ]
                )
            encoded_batches.append(ids)
        ids = np.concatenate(encoded_batches)
        return RaggedArray(
            ids.astype("<u4"), np.append(0, np.flatnonzero(ids < 0))
        ).where(ids >= 0)

    def _encode_each(self, texts: pa.Array) -> RaggedArray:
        ids = [self._ids_of(text) for text in texts.to_pylist()]
        return RaggedArray.of_lengths(
            np.fromiter(chain.from_iterable(ids), "<u4"),
            np.fromiter(map(len, ids), np.int64),
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


class _TokenCache:
    """Per-worker cache of token IDs by word. Its buffers have a fixed size and are never copied."""

    def __init__(self) -> None:
        self._ids = RaggedArray(
            np.empty(_CACHE_MAX_IDS, "<u4"), np.zeros(_MEMO_WORDS + 1, np.int32)
        )
        self._words = pa.chunked_array([], pa.string())

    def recall(self, words: pa.Array) -> tuple[np.ndarray, RaggedArray]:
        """Look up distinct ``words``, returning the indices of the cache hits and their token IDs in the same order."""
        positions = pc.index_in(self._words, value_set=words)
        cache_rows = np.flatnonzero(positions.is_valid().to_numpy())
        return positions.drop_null().to_numpy(), self._ids.take(cache_rows)

    def remember(self, words: pa.Array, ids: RaggedArray) -> None:
        """Add new words to the cache, or clear it if they would exceed its capacity."""
        start_row = len(self._words)
        end_row = len(self._words) + len(words)
        offsets = self._ids.offsets[start_row] + ids.offsets
        if (
            end_row > _MEMO_WORDS
            or offsets[-1] > _CACHE_MAX_IDS
            or self._words.nbytes + words.nbytes > _CACHE_MAX_TEXT_BYTES
        ):
            self._words = pa.chunked_array([], pa.string())
        elif len(words):
            self._ids.offsets[start_row : end_row + 1] = offsets
            self._ids.values[offsets[0] : offsets[-1]] = ids.values
            self._words = pa.chunked_array([*self._words.chunks, words])


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> _Encoder:
    # Spark allocates one core per task, so tokenizer threads would only compete with other tasks.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _Encoder(definition)
