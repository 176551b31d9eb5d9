"""Hierarchical navigable small world (HNSW) index (Malkov and Yashunin 2020) over the vectors of one shard.

Insertions and searches process vectors in batches, so that each step is a single array operation.
"""

from typing import Self

import numpy as np

# Each beam entry is packed into one sortable integer. From high to low bits: distance, node ID, expanded flag.
_EMPTY_SLOT = np.iinfo(np.int64).max
_VECTOR_BATCH_SIZE = 512


class HnswIndex:
    """HNSW graph stored as one adjacency array per layer, with rows of neighbor IDs padded with -1.

    ``layers[0]`` has a row for every vector, and each higher layer covers a prefix of the vectors. The vectors must
    be L2-normalized and randomly ordered, since their order determines which ones appear in the higher layers.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> Self:
        """Link each vector to up to ``degree`` of its ``beam`` nearest neighbors, allowing ``2 * degree`` edges in total."""
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > 1:
            layer_sizes.append(-(-layer_sizes[-1] // degree))
        graph = cls(vectors, [np.full((1, 2 * degree), -1, np.int32)])
        for size in reversed(layer_sizes[:-1]):
            # The nodes of the layer above are a prefix of this layer, so their edges can be copied as a starting point.
            n_inserted = len(graph.layers[0])
            graph.layers.insert(
                0,
                np.pad(
                    graph.layers[0],
                    ((0, size - n_inserted), (0, 0)),
                    constant_values=-1,
                ),
            )
            while n_inserted < size:
                nodes = np.arange(
                    n_inserted,
                    min(size, n_inserted + min(n_inserted, _VECTOR_BATCH_SIZE)),
                )
                graph._insert(nodes, degree, beam)
                n_inserted += len(nodes)
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return one row per query with its ``beam`` approximate nearest neighbors, nearest first, padded with -1."""
        neighbors = np.empty((len(queries), beam), np.int32)
        for start in range(0, len(queries), _VECTOR_BATCH_SIZE):
            batch = queries[start : start + _VECTOR_BATCH_SIZE].astype(np.float32)
            entry_points = np.zeros((len(batch), 1), np.int32)
            for layer in reversed(self.layers[1:]):
                entry_points = self._search_layer(layer, batch, entry_points, 1)
            neighbors[start : start + len(batch)] = self._search_layer(
                self.layers[0], batch, entry_points, beam
            )
        return neighbors

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        candidates: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        beams = np.full((len(queries), beam_width), _EMPTY_SLOT)
        # The padding value -1 indexes the extra last column, so it always counts as visited.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, -1] = True
        active = np.arange(len(queries))
        while len(active):
            distances = (
                (2 - self._closeness(queries[active], candidates)) * (1 << 28)
            ).astype(np.int64)
            entries = np.where(
                visited[active[:, None], candidates],
                _EMPTY_SLOT,
                distances << 32 | candidates << 1,
            )
            visited[active[:, None], candidates] = True
            beams[active] = best = np.sort(np.hstack([beams[active], entries]))[
                :, :beam_width
            ]

            is_unexpanded = best & 1 == 0
            has_unexpanded = is_unexpanded.any(axis=1)
            active = active[has_unexpanded]
            nearest_unexpanded = is_unexpanded[has_unexpanded].argmax(axis=1)
            beams[active, nearest_unexpanded] |= 1
            candidates = layer[_decode_node_ids(beams[active, nearest_unexpanded])]
        return _decode_node_ids(beams)

    def _closeness(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return (self.vectors.take(nodes, axis=0) @ queries[:, :, None])[..., 0]

    def _insert(self, nodes: np.ndarray, degree: int, beam: int) -> None:
        """Link new nodes to the graph and to each other, then add reverse edges from their neighbors."""
        layer = self.layers[0]
        vectors = self.vectors[nodes]
        batch_neighbors = nodes[np.argsort(-(vectors @ vectors.T))[:, : degree + 1]]
        batch_neighbors[batch_neighbors == nodes[:, None]] = -1
        layer[nodes, :degree] = self._diverse(
            nodes, np.hstack([self.search(vectors, beam), batch_neighbors]), degree
        )

        rows, columns = np.nonzero(layer[nodes] >= 0)
        sources = nodes[rows]
        targets = layer[nodes[rows], columns]
        order = np.flatnonzero((layer[targets] != sources[:, None]).all(axis=1))
        order = order[np.lexsort([columns[order], targets[order]])]
        targets, group_starts, rows = np.unique(
            targets[order], return_index=True, return_inverse=True
        )
        slots = np.arange(len(order)) - group_starts[rows]
        reverse_neighbors = np.full((len(targets), slots.max(initial=0) + 1), -1)
        reverse_neighbors[rows, slots] = sources[order]

        candidates = np.hstack([layer[targets], reverse_neighbors[:, :degree]])
        needs_pruning = (candidates >= 0).sum(axis=1) > 2 * degree
        layer[targets] = _first_selected_nodes(candidates, candidates >= 0, 2 * degree)
        layer[targets[needs_pruning]] = self._diverse(
            targets[needs_pruning], candidates[needs_pruning], 2 * degree
        )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, limit: int
    ) -> np.ndarray:
        """Select each node's nearest candidates, pruning any closer to an already selected neighbor than to the node."""
        selected = np.empty((len(nodes), limit), np.int32)
        for start in range(0, len(nodes), _VECTOR_BATCH_SIZE):
            rows = slice(start, start + _VECTOR_BATCH_SIZE)
            similarity = self._closeness(self.vectors[nodes[rows]], candidates[rows])
            order = np.argsort(-similarity)
            ranked, similarity = (
                np.take_along_axis(values, order, 1)
                for values in (candidates[rows], similarity)
            )
            candidate_vectors = self.vectors.take(ranked, axis=0)
            occludes = (
                candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
                > similarity[:, None, :]
            )
            is_selected = ranked >= 0
            for rank in range(ranked.shape[1] - 1):
                is_selected[:, rank + 1 :] &= ~(
                    occludes[:, rank, rank + 1 :] & is_selected[:, rank, None]
                )
            selected[rows] = _first_selected_nodes(ranked, is_selected, limit)
        return selected


def _decode_node_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def _first_selected_nodes(
    nodes: np.ndarray, is_selected: np.ndarray, limit: int
) -> np.ndarray:
    """Return the first ``limit`` selected nodes of each row, padded with -1."""
    selected = np.take_along_axis(
        np.where(is_selected, nodes, -1),
        np.argsort(~is_selected, kind="stable")[:, :limit],
        1,
    )
    return np.pad(
        selected, ((0, 0), (0, limit - selected.shape[1])), constant_values=-1
    )
