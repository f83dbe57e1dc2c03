"""NumPy utilities for ragged arrays and hashing.

A ragged array is a flat array with ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# SplitMix64 constants: the state increment and the finalizer multipliers.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_SHORT_SPAN_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Short spans are vectorized, eight bytes per step."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    first_block = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(lengths.astype(np.uint64) * GOLDEN_RATIO ^ first_block)
    offset = 8
    pending = np.flatnonzero((lengths > 8) & (lengths <= _SHORT_SPAN_BYTES))
    while len(pending):
        remaining = lengths[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        offset = offset + 8
        pending = pending[remaining > 8]
    for span in np.flatnonzero(lengths > _SHORT_SPAN_BYTES):
        hashes[span] = xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes, indexed by start position."""
    count = max(len(hashes) - width + 1, 0)
    windows = hashes[:count]
    for step in range(1, width):
        windows = mix64(windows) + hashes[step : step + count]
    return windows


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return sorted distinct values. For integers, sorting is faster than hash-based ``unique``."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def find_sorted_matches(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of all matches in a sorted array, and the match count per query."""
    starts = np.searchsorted(sorted_values, queries)
    counts = np.searchsorted(sorted_values, queries, "right") - starts
    return concat_ranges(starts, counts), counts


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list array, which must not contain nulls."""
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten().to_numpy(), offsets - offsets[0]


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must have no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy Arrow binary array of each row's bytes."""
    buffers = [None, pa.py_buffer(offsets * data.itemsize), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class HashTable:
    """A read-only map from distinct 64-bit hashes to non-negative integers.

    Backed by two flat arrays with a load factor of at most 0.5, using vectorized linear probing.
    """

    ABSENT = -1

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        capacity = 2 << max(len(keys) - 1, 1).bit_length()
        self._keys = np.zeros(capacity, np.uint64)
        self._values = np.full(capacity, self.ABSENT, np.int32)
        slots = self._slots(keys)
        while len(keys):
            is_free = self._values[slots] == self.ABSENT
            self._keys[slots[is_free]] = keys[is_free]
            inserted = is_free & (self._keys[slots] == keys)
            self._values[slots[inserted]] = values[inserted]
            keys = keys[~inserted]
            values = values[~inserted]
            slots = self._slots(slots[~inserted] + 1)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or ``ABSENT`` if the key is missing."""
        slots = self._slots(keys)
        values = self._values[slots]
        pending = np.flatnonzero((values != self.ABSENT) & (self._keys[slots] != keys))
        slots = slots[pending]
        while len(pending):
            slots = self._slots(slots + 1)
            values[pending] = self._values[slots]
            is_collision = (values[pending] != self.ABSENT) & (
                self._keys[slots] != keys[pending]
            )
            pending = pending[is_collision]
            slots = slots[is_collision]
        return values

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return (values & (len(self._keys) - 1)).view(np.int64)
