"""Wu-Manber multi-pattern search for equal-length patterns in a sequence of word IDs.

See Wu and Manber, "A Fast Algorithm for Multi-Pattern Searching" (1994).
"""

from __future__ import annotations

import numpy as np

from eventfeat.llm.common.batches import slice_by_size, concat_ranges

BLOCK_WORDS = 2

# The scan is vectorized: each chunk of this length has a cursor, and all cursors advance together.
_SCAN_CHUNK_SIZE = 512
_MAX_COMPARISONS_PER_BATCH = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """Matcher with a shift table and suffix buckets built from `patterns` (one pattern per row)."""

    def __init__(self, patterns: np.ndarray) -> None:
        self._patterns = patterns
        num_patterns, self.length = patterns.shape
        self._block = min(BLOCK_WORDS, self.length)
        self._table_bits = max(12, (16 * num_patterns).bit_length())

        # A block's shift is its minimum distance from the end of any pattern.
        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            1 << self._table_bits, max_shift, np.min_scalar_type(max_shift)
        )
        words = patterns.ravel()
        starts = np.arange(num_patterns) * self.length
        for offset in range(max_shift):
            self._shifts[self._block_hashes(words, starts + offset)] = (
                max_shift - 1 - offset
            )

        keys = self._bucket_keys(words, starts)
        self._by_key = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._by_key]

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and pattern indices of all matches, including overlaps."""
        starts = self._unskippable(words)
        keys = self._bucket_keys(words, starts)
        bucket_starts = np.searchsorted(self._keys, keys)
        bucket_sizes = np.searchsorted(self._keys, keys, "right") - bucket_starts
        matches = [np.empty((2, 0), np.int64)]
        for batch_slice in slice_by_size(bucket_sizes, _MAX_COMPARISONS_PER_BATCH):
            positions = np.repeat(starts[batch_slice], bucket_sizes[batch_slice])
            pattern_ids = self._by_key[
                concat_ranges(bucket_starts[batch_slice], bucket_sizes[batch_slice])
            ]
            for offset in range(self.length):
                is_match = (
                    words[positions + offset] == self._patterns[pattern_ids, offset]
                )
                positions = positions[is_match]
                pattern_ids = pattern_ids[is_match]
            matches.append(np.stack([positions, pattern_ids]))
        return tuple(np.concatenate(matches, axis=1))

    def _unskippable(self, words: np.ndarray) -> np.ndarray:
        """Return candidate match starts: scanned positions whose suffix block has a zero shift."""
        num_positions = len(words) - self.length + 1
        cursors = np.arange(0, num_positions, _SCAN_CHUNK_SIZE)
        chunk_ends = np.minimum(cursors + _SCAN_CHUNK_SIZE, num_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._block_hashes(words, cursors + self.length - self._block)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < chunk_ends
            cursors = cursors[is_active]
            chunk_ends = chunk_ends[is_active]
        return np.concatenate(candidates)

    def _bucket_keys(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build bucket keys from the suffix hash, plus the prefix hash to split common suffixes."""
        suffix_hashes = self._block_hashes(words, starts + self.length - self._block)
        return suffix_hashes << self._table_bits | self._block_hashes(words, starts)

    def _block_hashes(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(self._block):
            hashes = (
                hashes + words[starts + offset].astype(np.uint64)
            ) * _HASH_MULTIPLIER
        return (hashes >> np.uint64(64 - self._table_bits)).astype(np.int64)
