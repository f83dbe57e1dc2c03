"""Minimal perfect hashing with cascading bit arrays (BBHash; Limasset et al., SEA 2017)."""

import numpy as np

from bannercast.llm.arrays import mix64, lengths_to_offsets

_BITS_PER_KEY = 2


class PerfectHash:
    """Maps ``n`` distinct 128-bit keys, given as two 64-bit halves, one-to-one onto ``0 .. n - 1``.

    Each level hashes the remaining keys into a bit array and sets the bits hit by exactly one key.
    Colliding keys are rehashed at the next level. A key's index is the rank of its bit (the number
    of set bits before it). Keys are not stored, so an unknown key maps to an arbitrary index or -1.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        self._sizes: list[int] = []
        levels = [np.zeros(0, bool)]
        while len(high):
            size = 64 * (len(high) * _BITS_PER_KEY // 64 + 1)
            bits = _bit_positions(high, low, len(self._sizes), size)
            is_singleton = np.bincount(bits, minlength=size) == 1
            if not is_singleton.any() and len({*zip(high, low)}) < len(high):
                raise ValueError("the keys of a perfect hash must be distinct")
            self._sizes.append(size)
            levels.append(is_singleton)
            high = high[~is_singleton[bits]]
            low = low[~is_singleton[bits]]
        self._words = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.uint32
        )

    def numbers(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        indices = np.full(len(high), -1)
        pending = np.arange(len(high))
        level_start = 0
        for level, size in enumerate(self._sizes):
            bits = level_start + _bit_positions(
                high[pending], low[pending], level, size
            )
            word_idx, bit_offset = np.divmod(bits, 64)
            bit_mask = np.uint64(1) << bit_offset.astype(np.uint64)
            words = self._words[word_idx]
            rank = self._ones_before[word_idx] + np.bitwise_count(
                words & (bit_mask - 1)
            )
            is_set = (words & bit_mask) > 0
            indices[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            level_start = level_start + size
        return indices


def _bit_positions(
    high: np.ndarray, low: np.ndarray, level: int, size: int
) -> np.ndarray:
    return (
        mix64(mix64(low.view(np.uint64) + level) ^ high.view(np.uint64)) % size
    ).view(np.int64)
