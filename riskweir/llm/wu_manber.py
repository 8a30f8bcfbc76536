"""Multi-pattern search over integer sequences using block shifts (Wu and Manber, 1994)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskweir.llm.batches import concat_ranges

BLOCK = 2
# The text is split into lanes of this length. Each vectorized step advances one cursor per lane.
LANE = 64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PatternSet:
    """A searchable set of equal-length patterns, given as rows of an unsigned integer matrix."""

    def __init__(self, patterns: np.ndarray) -> None:
        self.patterns = patterns
        self.length = patterns.shape[1]
        self._block = min(BLOCK, self.length)
        self._bits = len(patterns).bit_length() + 4
        # Map each block to the shift that aligns it with its rightmost occurrence in any pattern.
        max_shift = self.length - self._block + 1
        self._shifts = np.full(2**self._bits, max_shift, np.min_scalar_type(max_shift))
        for end in range(self._block, self.length + 1):
            self._shifts[self._slots(patterns[:, end - self._block : end])] = (
                self.length - end
            )
        keys = self._bucket_keys(patterns)
        self._order = np.argsort(keys)
        self._keys = keys[self._order]

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern row index of every match."""
        if len(text) < self.length:
            return np.empty(0, int), np.empty(0, int)
        windows = sliding_window_view(text, self.length)
        candidates = self._stops(windows[:, -self._block :])
        keys = self._bucket_keys(windows[candidates])
        lo, hi = (np.searchsorted(self._keys, keys, side) for side in ("left", "right"))
        starts = np.repeat(candidates, hi - lo)
        pattern_indices = self._order[concat_ranges(lo, hi)]
        is_match = (windows[starts] == self.patterns[pattern_indices]).all(axis=1)
        return starts[is_match], pattern_indices[is_match]

    def _stops(self, last_blocks: np.ndarray) -> np.ndarray:
        """Return candidate match positions: the visited windows whose shift is zero."""
        cursors = np.arange(0, len(last_blocks), LANE)
        lane_ends = np.minimum(cursors + LANE, len(last_blocks))
        candidates = []
        while len(cursors):
            shifts = self._shifts[self._slots(last_blocks[cursors])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < lane_ends
            cursors = cursors[in_bounds]
            lane_ends = lane_ends[in_bounds]
        return np.concatenate(candidates)

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return _hash(blocks) >> (64 - self._bits)

    def _bucket_keys(self, rows: np.ndarray) -> np.ndarray:
        """Build sort keys that bucket rows by their last block, then order them by prefix hash."""
        return (
            self._slots(rows[:, -self._block :]) << 32
            | _hash(rows[:, : -self._block]) >> 32
        )


def _hash(rows: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.T:
        hashes = (hashes + column) * _HASH_MULTIPLIER
    return hashes
