"""K-d trees over the letter counts of words.

Count vectors are unary encoded: one bit for "has an a", one for "has a second a", and so on.
The L1 distance between two vectors then equals their Hamming distance. The corners of a bounding
box are the bitwise AND and OR of its vectors, and the distance to a box takes two popcounts.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa

from bannercast.llm.arrays import (
    distinct,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    row_numbers,
)
from bannercast.llm.text import to_code_points

LETTER_BITS = 21
NO_LETTER = -1


class WordBatch:
    """A batch of words flattened into ``letters``, with each letter's row and position."""

    def __init__(self, words: pa.Array):
        letters, self.offsets = to_code_points(words.to_pylist())
        self.letters = letters.astype(np.int64)
        self.lengths = np.diff(self.offsets)
        self.rows, self.places = row_numbers(self.offsets), concat_ranges(
            0, self.lengths
        )

    def __len__(self) -> int:
        return len(self.lengths)

    @cached_property
    def levels(self) -> np.ndarray:
        """Each letter packed with its occurrence index within its word, ordered by row."""
        sorted_keys = np.sort(self.rows << LETTER_BITS | self.letters)
        counts = np.diff(
            np.flatnonzero(run_start_mask(sorted_keys)), append=len(sorted_keys)
        )
        return concat_ranges(0, counts) << LETTER_BITS | sorted_keys % (
            1 << LETTER_BITS
        )


class Axes:
    """Letter count encoder with one bit per (letter, occurrence) pair. Unseen pairs are ignored."""

    def __init__(self, *words: WordBatch):
        self._levels = distinct(np.concatenate([batch.levels for batch in words]))

    def vectors(self, words: WordBatch) -> np.ndarray:
        bits = np.minimum(
            np.searchsorted(self._levels, words.levels), len(self._levels) - 1
        )
        is_known = self._levels[bits] == words.levels
        vectors = np.zeros((len(words), len(self._levels) // 64 + 1), np.uint64)
        np.add.at(
            vectors,
            (words.rows[is_known], bits[is_known] // 64),
            _bit_masks(bits[is_known]),
        )
        return vectors

    def letter_of(self, vectors: np.ndarray) -> np.ndarray:
        """Decode one-hot vectors to letters, returning ``NO_LETTER`` for all-zero vectors."""
        block_idx = vectors.argmax(axis=1)
        value = vectors.max(axis=1)
        levels = self._levels.take(
            64 * block_idx + np.bitwise_count(value - 1), mode="clip"
        )
        return np.where(value > 0, levels % (1 << LETTER_BITS), NO_LETTER)


class KdTree:
    """K-d tree that splits vectors on one letter count at a time, down to ``leaf_size``.

    Each node stores the minimum bounding box of its vectors. With ``covers_space``, it instead
    stores the full region defined by its ancestors' splits, so any vector lies in exactly one leaf.
    """

    def __init__(
        self, vectors: np.ndarray, leaf_size: int = 1, covers_space: bool = False
    ):
        bits = np.unpackbits(vectors.view(np.uint8), axis=1, bitorder="little")
        rows = np.arange(len(vectors))
        sizes = np.array([len(vectors)])
        lower = np.zeros_like(vectors[:1])
        upper = ~np.zeros_like(vectors[:1])
        levels, num_nodes = [], 0
        while len(sizes):
            starts = lengths_to_offsets(sizes)[:-1]
            bbox_min = np.bitwise_and.reduceat(vectors[rows], starts)
            bbox_max = np.bitwise_or.reduceat(vectors[rows], starts)
            should_split = (sizes > leaf_size) & (bbox_min != bbox_max).any(axis=1)
            num_nodes += len(sizes)
            children = np.where(
                should_split, num_nodes + 2 * np.cumsum(should_split) - 2, 0
            )
            box = (lower, upper) if covers_space else (bbox_min, bbox_max)
            levels.append((*box, children, rows[starts]))

            rows = rows[np.repeat(should_split, sizes)]
            sizes = sizes[should_split]
            bit_counts = np.add.reduceat(
                bits[rows], lengths_to_offsets(sizes)[:-1], dtype=np.int32
            )
            axes = np.abs(2 * bit_counts - sizes[:, None].astype(np.int32)).argmin(
                axis=1
            )
            node = row_numbers(lengths_to_offsets(sizes))
            child = 2 * node + bits[rows, axes[node]]
            rows = rows[np.argsort(child)]
            sizes = np.bincount(child)
            lower, upper = _split_boxes(lower[should_split], upper[should_split], axes)
        lower, upper, self._children, self.first_vector = map(
            np.concatenate, zip(*levels)
        )
        self._lower = np.ascontiguousarray(lower.T)
        self._upper = np.ascontiguousarray(upper.T)

    def search(
        self, queries: np.ndarray, surplus: int, deficit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, leaf) indices for the leaves whose bounding box is in range of a query.

        A query may have up to ``surplus`` extra and ``deficit`` missing letters relative to a box.
        All queries traverse the tree together, breadth first.
        """
        rows = np.arange(len(queries))
        nodes = np.zeros(len(queries), np.int64)
        matches = []
        while len(rows) or not matches:
            num_extra, num_missing = np.zeros((2, len(rows)), np.int32)
            for block, lower, upper in zip(queries.T, self._lower, self._upper):
                counts = block[rows]
                num_extra += np.bitwise_count(counts & ~upper[nodes])
                num_missing += np.bitwise_count(lower[nodes] & ~counts)
            in_range = np.flatnonzero((num_extra <= surplus) & (num_missing <= deficit))
            rows, nodes = rows[in_range], nodes[in_range]
            children = self._children[nodes]
            is_leaf = children == 0
            matches.append((rows[is_leaf], nodes[is_leaf]))
            rows = rows[~is_leaf]
            children = children[~is_leaf]
            rows = np.concatenate([rows, rows])
            nodes = np.concatenate([children, children + 1])
        return tuple(map(np.concatenate, zip(*matches)))


def _split_boxes(
    lower: np.ndarray, upper: np.ndarray, axes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split each box on its axis: first the half with the bit unset, then the half with it set."""
    lower = lower.repeat(2, axis=0)
    upper = upper.repeat(2, axis=0)
    left = 2 * np.arange(len(axes))
    upper[left, axes // 64] &= ~_bit_masks(axes)
    lower[left + 1, axes // 64] |= _bit_masks(axes)
    return lower, upper


def _bit_masks(bits: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (bits % 64).astype(np.uint64)
