"""NumPy kernels for near-duplicate detection: shingles, Order MinHash sketches, parity bitmaps and alignment.

The sketch follows Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).
"""

import numpy as np

from fleetlens.llm.arrays import RaggedArray, mix64

_HIGH_BITS_MASK = np.uint64(0xFFFFFFFF00000000)
_SELECTED_SENTINEL = np.iinfo(np.uint64).max
_PARITY_BITS_PER_VALUE = 4
_MAX_PARITY_BITS = 2**17
_INITIAL_BAND_WIDTH = 32
_ROWS_PER_STEP = 128


def pad_to_shingle_size(words: RaggedArray, shingle_size: int) -> RaggedArray:
    """Zero-pad each text shorter than ``shingle_size`` words so that it forms exactly one shingle."""
    padding = np.maximum(shingle_size - words.lengths, 0)
    return RaggedArray.of_lengths(
        np.insert(words.values, np.repeat(words.offsets[1:], padding), 0),
        words.lengths + padding,
    )


def covered_word_mask(shingle_mask: np.ndarray, shingle_size: int) -> np.ndarray:
    """Return a mask of the words covered by at least one shingle selected in ``shingle_mask``."""
    covered = np.zeros(len(shingle_mask) + shingle_size - 1, bool)
    for shift in range(shingle_size):
        covered[shift : shift + len(shingle_mask)] |= shingle_mask
    return covered


def with_occurrence_labels(texts: RaggedArray) -> RaggedArray:
    """Make repeated shingles or words unique within each text by mixing in their occurrence index."""
    keys = texts.values + texts.owners.astype(np.uint64)
    order = np.argsort(keys)
    adjacent_duplicates = np.flatnonzero(np.diff(keys[order]) == 0)
    duplicate_idx = np.union1d(
        order[adjacent_duplicates], order[adjacent_duplicates + 1]
    )
    duplicate_idx = duplicate_idx[np.argsort(keys[duplicate_idx], kind="stable")]
    prior_counts = np.arange(len(duplicate_idx)) - np.searchsorted(
        keys[duplicate_idx], keys[duplicate_idx]
    )
    labelled = texts.values.copy()
    labelled[duplicate_idx] ^= mix64(prior_counts.astype(np.uint64))
    return texts.holding(labelled)


def compute_band_keys(labelled: RaggedArray, bands: int, minima: int) -> np.ndarray:
    """Compute one LSH key per text and band by hashing the band's ``minima`` lowest-ranked shingles in text order.

    Two texts share a key only if they contain those shingles in the same order.
    """
    starts = labelled.offsets[:-1]
    lengths = labelled.lengths
    positions = np.arange(len(labelled.values), dtype=np.uint64)
    keys = np.empty((len(labelled), bands), np.uint64)
    for band, multiplier in enumerate(
        mix64(np.arange(1, bands + 1, dtype=np.uint64)) | np.uint64(1)
    ):
        # Pack the rank into the high bits and the position into the low bits, so the minimum also gives the argmin.
        ranks = labelled.values * multiplier
        ranks &= _HIGH_BITS_MASK
        ranks |= positions
        selected = np.empty((minima, len(labelled)), np.int64)
        for i, row in enumerate(selected):
            min_positions = np.minimum.reduceat(ranks, starts) & ~_HIGH_BITS_MASK
            row[:] = np.where(i < lengths, min_positions.view(np.int64), starts)
            ranks[row] = _SELECTED_SENTINEL
        key = np.full(len(labelled), multiplier)
        for row in np.sort(selected, axis=0):
            key = mix64(key ^ labelled.values[row])
        keys[:, band] = key
    return keys.view(np.int64)


def parity_bitmaps(labelled: RaggedArray) -> RaggedArray:
    """Build a bitmap per text in which each labelled value flips one bit. Its length in uint64s is a power of two.

    Shared values cancel out, so the Hamming distance of two bitmaps folded to the same width is a lower bound on the
    number of differing values. This filters out most dissimilar pairs, with no false negatives.
    """
    target_bits = np.clip(
        labelled.lengths * _PARITY_BITS_PER_VALUE, 64, _MAX_PARITY_BITS
    )
    widths = 2 ** np.ceil(np.log2(target_bits)).astype(np.int64)
    bitmaps = RaggedArray.of_lengths(
        np.zeros(widths.sum() // 64, np.uint64), widths // 64
    )
    text_idx = labelled.owners
    bit_idx = labelled.values.view(np.int64) & (widths[text_idx] - 1)
    np.bitwise_xor.at(
        bitmaps.values,
        bitmaps.offsets[text_idx] + (bit_idx >> 6),
        np.uint64(1) << (bit_idx & 63).view(np.uint64),
    )
    return bitmaps


def is_within_edit_budget(left: np.ndarray, right: np.ndarray, budget: float) -> bool:
    """Return whether two sequences can be aligned with at most ``budget`` unmatched elements.

    Such an alignment stays within a band around the diagonal. Narrow bands are tried first, since they are enough for
    most true duplicates.
    """
    if len(left) > len(right):
        left, right = right, left
    length_diff = len(right) - len(left)
    max_band_width = int((budget - length_diff) // 2)
    band_width = _INITIAL_BAND_WIDTH
    while max_band_width >= 0:
        if (
            len(left)
            + len(right)
            - 2 * _banded_lcs_length(left, right, min(band_width, max_band_width))
            <= budget
        ):
            return True
        if band_width >= max_band_width:
            break
        band_width *= 4
    return False


def _banded_lcs_length(rows: np.ndarray, columns: np.ndarray, band_width: int) -> int:
    """Return the length of a common subsequence at least as long as the LCS within ``band_width`` of the diagonals.

    Uses the bit-parallel algorithm of Crochemore et al. (2001): one row of the DP table is stored as the bits of an
    integer, with a zero wherever the match count increases. The integer covers a sliding window over the band.
    """
    length_diff, matches = len(columns) - len(rows), 0
    increments = window_start = 0
    for row_start in range(0, len(rows), _ROWS_PER_STEP):
        shift = max(row_start - band_width, 0) - window_start
        matches += (increments & ((1 << shift) - 1)).bit_count()
        window_start += shift
        window = columns[
            window_start : row_start + _ROWS_PER_STEP + length_diff + band_width
        ]
        window_mask = (1 << len(window)) - 1
        state = window_mask ^ (increments >> shift)
        match_bits = np.packbits(
            rows[row_start : row_start + _ROWS_PER_STEP, None] == window,
            axis=1,
            bitorder="little",
        )
        match_masks = match_bits.tobytes()
        bytes_per_row = match_bits.shape[1]
        for start in range(0, len(match_masks), bytes_per_row):
            matched = state & int.from_bytes(
                match_masks[start : start + bytes_per_row], "little"
            )
            state = (state + matched) | (state - matched)
        increments = ~state & window_mask
    return matches + increments.bit_count()
