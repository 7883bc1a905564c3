"""Hierarchical navigable small-world (HNSW) index for one shard (Malkov and Yashunin, 2018).

Inserts and searches are batched so that each step is a single vectorized operation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

NO_NODE = -1

_BATCH_SIZE = 512

# Nodes and cosine similarities for each query in a batch, nearest first, padded with `NO_NODE`.
Beam = tuple[np.ndarray, np.ndarray]


class HnswGraph:
    """An HNSW graph over unit vectors, stored as per-layer neighbour lists, bottom layer first.

    Vectors are expected in random order, so each layer is simply a prefix of the layer below.
    Node 0 is the entry point.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.layers = layers
        self._vectors = vectors.astype(np.float32)

    @classmethod
    def build(
        cls,
        vectors: np.ndarray,
        duplicate_threshold: float,
        degree: int = 16,
        beam: int = 48,
    ) -> tuple[HnswGraph, np.ndarray]:
        """Insert all vectors and return the graph and each vector's representative node.

        A vector whose cosine similarity to a node is at least `duplicate_threshold` is assigned to
        that node instead of being inserted. Otherwise a large cluster of duplicates would fill its
        members' neighbour lists and trap any search that enters it.
        """
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > degree:
            layer_sizes.append(layer_sizes[-1] // degree)
        graph = cls(
            vectors,
            [np.full((size, 2 * degree), NO_NODE, np.int32) for size in layer_sizes],
        )
        node_of, start = np.arange(len(vectors), dtype=np.int32), 1
        while start < len(vectors):
            height = sum(size > start for size in layer_sizes)
            batch = np.arange(
                start, min(start + min(start, _BATCH_SIZE), layer_sizes[height - 1])
            )
            beams = graph._descend(graph._vectors[batch], beam, height)
            _assign_duplicates(
                vectors, batch, beams[0][0][:, 0], node_of, duplicate_threshold
            )
            is_new = node_of[batch] == batch
            if is_new.any():
                for layer, (nodes, cosines) in zip(graph.layers[:height], beams):
                    graph._connect(
                        layer, batch[is_new], (nodes[is_new], cosines[is_new])
                    )
            start += len(batch)
        return graph, node_of

    def search(
        self, queries: np.ndarray, beam: int
    ) -> Iterator[tuple[np.ndarray, Beam]]:
        """Yield batches of query indices with the `beam` approximate nearest neighbours of each."""
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = np.arange(start, min(start + _BATCH_SIZE, len(queries)))
            yield batch, self._descend(queries[batch].astype(np.float32), beam, 1)[0]

    def _descend(self, queries: np.ndarray, width: int, height: int) -> list[Beam]:
        """Search top-down: beam search in the bottom `height` layers, greedy search above them."""
        beam = np.zeros((len(queries), 1), np.int32), queries @ self._vectors[:1].T
        beams = []
        for level, layer in reversed(list(enumerate(self.layers))):
            beam = self._walk(layer, queries, beam, width if level < height else 1)
            beams.append(beam)
        return beams[::-1]

    def _walk(
        self, layer: np.ndarray, queries: np.ndarray, entry_points: Beam, width: int
    ) -> Beam:
        """Search one layer, expanding each beam's nearest unexpanded node until none remain."""
        padding = ((0, 0), (0, width - entry_points[0].shape[1]))
        nodes = np.pad(entry_points[0], padding, constant_values=NO_NODE)
        cosines = np.pad(entry_points[1], padding, constant_values=-np.inf)
        in_frontier = nodes != NO_NODE
        is_seen = np.zeros((len(queries), len(layer) + 1), bool)
        np.put_along_axis(is_seen, nodes, True, axis=1)
        is_seen[:, NO_NODE] = True
        while len(active := np.flatnonzero(in_frontier.any(axis=1))):
            best = in_frontier[active].argmax(axis=1)
            in_frontier[active, best] = False
            neighbours = layer[nodes[active, best]]
            is_new = ~is_seen[active[:, None], neighbours]
            is_seen[active[:, None], neighbours] = True
            neighbours = np.where(is_new, neighbours, NO_NODE)
            merged_cosines = np.hstack(
                [cosines[active], self._cosines(queries[active], neighbours)]
            )
            top_k = np.argsort(-merged_cosines, axis=1)[:, :width]
            top_k += np.arange(len(active))[:, None] * merged_cosines.shape[1]
            cosines[active] = merged_cosines.take(top_k)
            nodes[active] = np.hstack([nodes[active], neighbours]).take(top_k)
            in_frontier[active] = np.hstack([in_frontier[active], is_new]).take(top_k)
        return nodes, cosines

    def _connect(
        self, layer: np.ndarray, new_nodes: np.ndarray, candidates: Beam
    ) -> None:
        """Link new nodes to their best candidates, including each other, and add reverse edges."""
        batch_cosines = self._vectors[new_nodes] @ self._vectors[new_nodes].T
        is_earlier = np.tri(len(new_nodes), k=-1, dtype=bool)
        cosines = np.hstack(
            [candidates[1], np.where(is_earlier, batch_cosines, -np.inf)]
        )
        nodes = np.hstack([candidates[0], np.where(is_earlier, new_nodes, NO_NODE)])
        nearest = np.argsort(-cosines, axis=1)[:, : candidates[0].shape[1]]
        max_degree = layer.shape[1]
        degree = layer.shape[1] // 2
        selected = self._select(
            new_nodes, np.take_along_axis(nodes, nearest, axis=1), degree
        )
        layer[new_nodes, :degree] = selected

        edges = np.flatnonzero(selected != NO_NODE)
        edges = edges[np.argsort(selected.take(edges))]
        targets, starts, row_idx = np.unique(
            selected.take(edges), return_index=True, return_inverse=True
        )
        col_idx = np.arange(len(edges)) - starts[row_idx]
        incoming = np.full((len(targets), col_idx.max() + 1), NO_NODE)
        incoming[row_idx, col_idx] = new_nodes[edges // degree]
        merged = -np.sort(-np.hstack([layer[targets], incoming]), axis=1)[
            :, : max_degree + degree
        ]
        layer[targets] = merged[:, :max_degree]
        overflow_rows = np.flatnonzero(merged[:, max_degree] != NO_NODE)
        for rows in np.array_split(
            overflow_rows, len(overflow_rows) // _BATCH_SIZE + 1
        ):
            layer[targets[rows]] = self._select(targets[rows], merged[rows], max_degree)

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select near neighbours, preferring those closer to the node than to any selected one."""
        cosines = self._cosines(self._vectors[nodes], candidates)
        order = np.argsort(-cosines, axis=1)
        candidates, cosines = (
            np.take_along_axis(a, order, axis=1) for a in (candidates, cosines)
        )
        vectors = self._vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > cosines[:, None, :]
        is_dominated = candidates == NO_NODE
        for i in range(candidates.shape[1]):
            is_dominated[:, i + 1 :] |= (
                dominates[:, i, i + 1 :] & ~is_dominated[:, i, None]
            )
        selected_idx = np.argsort(is_dominated, axis=1, stable=True)[:, :count]
        return np.take_along_axis(candidates, selected_idx, axis=1)

    def _cosines(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = (self._vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, -np.inf, cosines)


def _assign_duplicates(
    vectors: np.ndarray,
    batch: np.ndarray,
    nearest: np.ndarray,
    node_of: np.ndarray,
    threshold: float,
) -> None:
    """Assign each near-duplicate to its nearest node or to an earlier node in the same batch."""
    is_duplicate = (vectors[batch] * vectors[nearest]).sum(axis=1) >= threshold
    node_of[batch[is_duplicate]] = nearest[is_duplicate]
    is_similar = np.tril(vectors[batch] @ vectors[batch].T >= threshold, -1)
    for i in np.flatnonzero(is_similar.any(axis=1) & ~is_duplicate):
        if len(earlier_nodes := batch[is_similar[i] & (node_of[batch] == batch)]):
            node_of[batch[i]] = earlier_nodes[0]
