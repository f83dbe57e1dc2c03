"""A BM25 inverted index with block-max WAND search (Ding and Suel, SIGIR 2011)."""

from typing import NamedTuple

import numpy as np

from bannercast.llm.arrays import distinct, run_start_mask, concat_ranges, row_numbers

# Standard BM25 parameters for term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75
_TERM_BITS = 32


class CollectionStats(NamedTuple):
    """BM25 collection statistics: item count, total term count and per-term document frequency."""

    items: int
    terms: int
    holders: np.ndarray


def bm25_weights(
    terms: np.ndarray, offsets: np.ndarray, stats: CollectionStats | None = None
) -> np.ndarray:
    """Return the BM25 score contribution of each term in each item.

    If the items are a subset of a larger collection, pass its ``stats`` to get global weights.
    """
    items = row_numbers(offsets)
    lengths = np.diff(offsets)
    postings, posting_indices, counts = np.unique(
        terms * len(lengths) + items, return_inverse=True, return_counts=True
    )
    if stats is None:
        stats = CollectionStats(
            len(lengths), len(terms), np.bincount(postings // len(lengths))
        )
    doc_freqs = stats.holders[terms]
    term_freqs = counts[posting_indices]
    idf = np.log1p((stats.items - doc_freqs + 0.5) / (doc_freqs + 0.5))
    length_norm = _K1 * (1 - _B + _B * lengths[items] / (stats.terms / stats.items))
    return idf * term_freqs * (_K1 + 1) / (term_freqs + length_norm)


class InvertedIndex:
    """Per-term posting lists sorted by item, with the maximum weight of each block.

    Each item has its own score threshold. Weights are normalized by it, so the search always
    compares against 1. All posting lists share one sorted array of ``term * stride + item`` keys,
    and each is terminated by the sentinel item ``end``.
    """

    def __init__(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        weights: np.ndarray,
        thresholds: np.ndarray,
        block_size: int = 8,
    ):
        items = row_numbers(offsets)
        self._thresholds = thresholds
        self._end = len(thresholds)
        self._stride = len(thresholds) + 1
        self._no_term = int(terms.max(initial=-1)) + 1
        sentinel_keys = np.arange(self._no_term + 1) * self._stride + self._end
        keys = np.concatenate([terms * self._stride + items, sentinel_keys])
        norm_weights = np.concatenate(
            [weights / thresholds[items], np.zeros(len(sentinel_keys))]
        )
        self._keys, first_indices = np.unique(keys, return_index=True)
        self._shares = norm_weights[first_indices]

        positions = concat_ranges(0, np.bincount(self._keys // self._stride))
        block_starts = np.flatnonzero(positions % block_size == 0)
        all_terms, first_items = np.divmod(self._keys[positions == 0], self._stride)
        self._list_starts = first_items << _TERM_BITS | all_terms
        self._list_max = np.maximum.reduceat(
            self._shares, np.flatnonzero(positions == 0)
        )
        self._block_max = np.maximum.reduceat(self._shares, block_starts)
        self._block_last = np.maximum.reduceat(self._keys, block_starts)

    def search(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query, item and score arrays for all matches that meet the item's threshold.

        The inputs are parallel arrays of (query, term) pairs. Negative terms are out of vocabulary.

        All queries advance in lockstep, each with one cursor per posting list. The pivot is the
        first item whose score upper bound, summed from the list maxima, meets the threshold. It is
        scored only if its block-max bound does too; otherwise the cursors skip to the nearest end
        of those blocks.
        """
        queries, cursors = self._first_cursors(queries, terms)
        matches = [(queries[:0], queries[:0], np.zeros(0))]
        while len(queries):
            cursors.sort(axis=1)
            meets_threshold = (
                np.cumsum(self._list_max.take(_unpack_term(cursors)), axis=1) >= 1
            )
            pivots = (
                cursors[np.arange(len(queries)), meets_threshold.argmax(axis=1)]
                >> _TERM_BITS
            )
            active = meets_threshold[:, -1] & (pivots < self._end)
            queries = queries[active]
            cursors = cursors[active]
            pivots = pivots[active]
            norm_scores = self._step(cursors, pivots)
            hit = norm_scores >= 1
            matches.append(
                (
                    queries[hit],
                    pivots[hit],
                    norm_scores[hit] * self._thresholds[pivots[hit]],
                )
            )
        return tuple(map(np.concatenate, zip(*matches)))

    def _first_cursors(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Build the initial row of cursors for each query, padded with exhausted cursors.

        A cursor packs its item (high bits) and term (low bits) into one integer.
        """
        in_vocabulary = terms >= 0
        pairs = distinct(queries[in_vocabulary] << _TERM_BITS | terms[in_vocabulary])
        queries = pairs >> _TERM_BITS
        terms = _unpack_term(pairs)
        starts = np.flatnonzero(run_start_mask(queries))
        lengths = np.diff(starts, append=len(pairs))
        width = lengths.max(initial=0) + 1
        cursors = np.full((len(starts), width), self._end << _TERM_BITS | self._no_term)
        cursors[np.arange(width) < lengths[:, None]] = self._list_starts[terms]
        return queries[starts], cursors

    def _step(self, cursors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Advance the cursors past each pivot and return its normalized score, or 0 if skipped."""
        leading = cursors < (pivots[:, None] + 1) << _TERM_BITS
        counts = leading.argmin(axis=1)
        starts = np.cumsum(counts) - counts
        terms = _unpack_term(cursors[leading])
        base_keys = terms * self._stride
        pivot_keys = base_keys + np.repeat(pivots, counts)

        blocks = np.searchsorted(self._block_last, pivot_keys)
        is_candidate = np.add.reduceat(self._block_max[blocks], starts) >= 1
        next_block_items = (
            np.minimum.reduceat(self._block_last[blocks] - base_keys, starts) + 1
        )
        next_cursor_items = cursors[np.arange(len(pivots)), counts] >> _TERM_BITS
        targets = np.where(
            is_candidate, pivots, np.minimum(next_block_items, next_cursor_items)
        )

        postings = np.searchsorted(self._keys, base_keys + np.repeat(targets, counts))
        scored = self._keys[postings] == pivot_keys
        cursors[leading] = (
            self._keys[postings + scored] - base_keys
        ) << _TERM_BITS | terms
        return np.add.reduceat(self._shares[postings] * scored, starts)


def _unpack_term(packed: np.ndarray) -> np.ndarray:
    return packed & ((1 << _TERM_BITS) - 1)
