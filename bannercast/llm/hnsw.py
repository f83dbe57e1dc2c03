"""Hierarchical navigable small world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Inserts and queries are processed in batches so that graph traversal is vectorized with NumPy.
"""

from collections.abc import Iterator

import numpy as np

from bannercast.llm.arrays import concat_ranges

_BATCH_SIZE = 512
_MAX_VISITED_CELLS = 32 << 20
# A beam entry packs a distance, a node ID and an "expanded" flag (the lowest bit) into a uint64.
_EMPTY_SLOT = np.uint64(0x7F800000_00000001)


class HnswIndex:
    """Approximate nearest neighbour index over unit vectors, which must be in random order.

    Each layer holds the first ``1 / degree`` of the nodes of the layer below, so node 0 is the
    entry point. A layer is a matrix of adjacency lists, with unused slots padded by self-loops.
    """

    def __init__(
        self, vectors: np.ndarray, degree: int = 16, ef_construction: int = 48
    ):
        self.vectors, self._degree = vectors, degree
        self._layers = [_init_adjacency(len(vectors), 2 * degree)]
        while len(self._layers[0]) >= 2 * degree:
            self._layers.insert(
                0, _init_adjacency(len(self._layers[0]) // degree, degree)
            )
        self._batch = int(np.clip(_MAX_VISITED_CELLS // len(vectors), 1, _BATCH_SIZE))
        for start in range(0, len(vectors), self._batch):
            self._insert(
                np.arange(start, min(start + self._batch, len(vectors))),
                ef_construction,
            )

    def within(
        self, queries: np.ndarray, min_cosine: float, beam_width: int
    ) -> Iterator[np.ndarray]:
        """Yield 2 x N arrays of (query index, node) for beam results that meet ``min_cosine``."""
        for start in range(0, len(queries), self._batch):
            batch = queries[start : start + self._batch]
            entry_points = np.zeros(len(batch), np.int64)
            for layer in self._layers[:-1]:
                entry_points = self._search(layer, batch, entry_points, 1)[0][:, 0]
            nodes, cosines = self._search(
                self._layers[-1], batch, entry_points, beam_width
            )
            rows, cols = np.nonzero(cosines >= min_cosine)
            yield np.stack([start + rows, nodes[rows, cols]])

    def edges(self, min_cosine: float) -> Iterator[np.ndarray]:
        """Yield 2 x N arrays of (node, neighbour) for base layer edges that meet ``min_cosine``."""
        for start in range(0, len(self.vectors), self._batch):
            neighbours = self._layers[-1][start : start + self._batch]
            cosines = self._cosines(
                self.vectors[start : start + self._batch], neighbours
            )
            rows, cols = np.nonzero(cosines >= min_cosine)
            yield np.stack([start + rows, neighbours[rows, cols]])

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]

    def _search(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first beam search on one layer and return each query's nodes and cosines."""
        beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
        visited = np.zeros(len(queries) * len(layer), bool)
        active = np.arange(len(queries))
        frontier = entry_points[:, None]
        while len(active):
            visited_idx = active[:, None] * len(layer) + frontier
            distances = (2 - self._cosines(queries[active], frontier)).view(np.uint32)
            candidates = (
                distances.astype(np.uint64) << 32 | frontier.astype(np.uint64) << 1
            )
            candidates[visited[visited_idx]] = _EMPTY_SLOT
            visited[visited_idx] = True
            beams[active] = best = np.sort(np.hstack([beams[active], candidates]))[
                :, :beam_width
            ]

            is_unexpanded = (best & 1) == 0
            has_unexpanded = is_unexpanded.any(axis=1)
            active = active[has_unexpanded]
            slots = is_unexpanded.argmax(axis=1)[has_unexpanded]
            beams[active, slots] |= 1
            frontier = layer[beams[active, slots].astype(np.uint32) >> 1]
        nodes = (beams.astype(np.uint32) >> 1).astype(np.int64)
        return nodes, 2 - (beams >> 32).astype(np.uint32).view(np.float32)

    def _insert(self, nodes: np.ndarray, beam_width: int) -> None:
        """Insert a batch, also comparing its nodes pairwise since search cannot reach them yet."""
        entry_points = np.zeros(len(nodes), np.int64)
        for layer in self._layers:
            new_nodes = nodes[nodes < len(layer)]
            width = beam_width if len(new_nodes) else 1
            nearest, cosines = self._search(
                layer, self.vectors[nodes], entry_points, width
            )
            entry_points = nearest[:, 0]
            if len(new_nodes):
                is_existing = (np.isfinite(cosines) & (nearest < new_nodes[0]))[
                    : len(new_nodes)
                ]
                batch_nearest = np.argsort(
                    -self.vectors[new_nodes] @ self.vectors[new_nodes].T
                )[:, : self._degree + 1]
                existing = np.where(
                    is_existing, nearest[: len(new_nodes)], new_nodes[:, None]
                )
                candidates = np.hstack([existing, new_nodes[batch_nearest]])
                self._choose_neighbours(layer, new_nodes, candidates, self._degree)
                self._link_back(layer, new_nodes)

    def _choose_neighbours(
        self,
        layer: np.ndarray,
        nodes: np.ndarray,
        candidates: np.ndarray,
        max_neighbours: int,
    ) -> None:
        """Select neighbours nearest first, deferring any closer to a selected one than to the node.

        This keeps edge directions diverse, so a search can leave a cluster of near-duplicates.
        """
        cosines = self._cosines(self.vectors[nodes], candidates)
        cosines[candidates == nodes[:, None]] = -np.inf
        order = np.argsort(-cosines)
        candidates, cosines = (
            np.take_along_axis(arr, order, 1) for arr in (candidates, cosines)
        )
        vectors = self.vectors.take(candidates, axis=0)
        occludes = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        deferred = np.isinf(cosines)
        for rank in range(candidates.shape[1]):
            deferred[:, rank + 1 :] |= (
                occludes[:, rank, rank + 1 :] & ~deferred[:, rank, None]
            )
        selected = np.take_along_axis(
            candidates, np.argsort(deferred, kind="stable")[:, :max_neighbours], 1
        )
        layer[nodes] = nodes[:, None]
        layer[nodes, : selected.shape[1]] = selected

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray) -> None:
        """Add reverse edges for new nodes, pruning overflowing adjacency lists below capacity."""
        capacity = layer.shape[1]
        sources = layer[new_nodes].ravel()
        targets = np.repeat(new_nodes, capacity)
        edge_idx = np.flatnonzero(sources != targets)
        edge_idx = edge_idx[
            ~(layer[sources[edge_idx]] == targets[edge_idx, None]).any(axis=1)
        ]
        edge_idx = edge_idx[np.argsort(sources[edge_idx], kind="stable")]
        nodes, rows, counts = np.unique(
            sources[edge_idx], return_inverse=True, return_counts=True
        )
        slots = (layer[nodes] != nodes[:, None]).sum(axis=1)[rows] + concat_ranges(
            0, counts
        )

        candidates = np.hstack(
            [layer[nodes], np.repeat(nodes[:, None], capacity, axis=1)]
        )
        in_bounds = slots < 2 * capacity
        candidates[rows[in_bounds], slots[in_bounds]] = targets[edge_idx[in_bounds]]
        layer[nodes] = candidates[:, :capacity]
        overflowing = np.flatnonzero(candidates[:, capacity] != nodes)
        for start in range(0, len(overflowing), self._batch):
            batch = overflowing[start : start + self._batch]
            self._choose_neighbours(
                layer, nodes[batch], candidates[batch], capacity * 3 // 4
            )


def _init_adjacency(num_nodes: int, capacity: int) -> np.ndarray:
    return np.repeat(np.arange(num_nodes, dtype=np.int32)[:, None], capacity, axis=1)
