"""Per-shard Vamana graph index (Subramanya et al., 2019) with batched build and search.

Nodes are row indices. Node lists are padded with NO_NEIGHBOUR, which indexes a final sentinel row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from quayside.llm.common.arrays import ranges, runs

NO_NEIGHBOUR = -1
_PRUNE_BATCH_SIZE = 256
_EXPANSION_BATCH_SIZE = 64


class NeighbourGraph:
    """Unit vectors and their adjacency lists."""

    def __init__(self, points: np.ndarray, neighbours: np.ndarray) -> None:
        self.size = len(points)
        self.points = np.vstack([points, np.zeros(points.shape[1])]).astype(np.float32)
        self.neighbours = neighbours
        self.medoid = int((points @ points.mean(axis=0)).argmax())

    @classmethod
    def build(
        cls, points: np.ndarray, max_degree: int, beam_width: int, alpha: float
    ) -> NeighbourGraph:
        """Insert nodes in growing batches: search for candidates, prune, and add reverse edges."""
        graph = cls(points, np.full((len(points), max_degree), NO_NEIGHBOUR))
        pending = np.delete(np.arange(len(points)), graph.medoid)
        np.random.default_rng(0).shuffle(pending)
        while len(pending):
            batch, pending = np.split(pending, [1 + (len(points) - len(pending)) // 2])
            candidates = graph.search(graph.points[batch], beam_width)
            graph.neighbours[batch] = graph.pruned(batch, candidates, alpha)
            graph._link_back(batch, alpha)
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Run beam search from the medoid until the top `beam_width` candidates are all expanded."""
        rows = np.arange(len(queries))
        candidates = np.full((len(queries), beam_width), NO_NEIGHBOUR)
        similarities = np.full(candidates.shape, -np.inf, np.float32)
        candidates[:, 0], similarities[:, 0] = (
            self.medoid,
            queries @ self.points[self.medoid],
        )
        expanded = np.zeros((len(queries), self.size + 1), bool)
        expanded[:, NO_NEIGHBOUR] = True
        seen = expanded.copy()
        seen[:, self.medoid] = True
        while len(rows):
            unexpanded = ~expanded[rows[:, None], candidates[rows]]
            is_active = unexpanded.any(axis=1)
            rows = rows[is_active]
            best = candidates[rows, unexpanded[is_active].argmax(axis=1)]
            expanded[rows, best] = True
            neighbours = self.neighbours[best]
            neighbours = np.where(
                seen[rows[:, None], neighbours], NO_NEIGHBOUR, neighbours
            )
            seen[rows[:, None], neighbours] = True
            scores = np.hstack(
                [similarities[rows], self._nearness(queries[rows], neighbours)]
            )
            top_k = np.argsort(-scores, axis=1, kind="stable")[:, :beam_width]
            candidates[rows] = np.take_along_axis(
                np.hstack([candidates[rows], neighbours]), top_k, axis=1
            )
            similarities[rows] = np.take_along_axis(scores, top_k, axis=1)
        return candidates

    def range_search(
        self, queries: np.ndarray, entry_points: np.ndarray, min_cosine: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, node) indices of matches, expanding breadth-first from `entry_points`.

        The search stops when no new node meets `min_cosine`. Edges are treated as undirected
        because pruning can leave nodes in a dense cluster with no incoming edges.
        """
        sources, targets = self.edges()
        tails = np.concatenate([sources, targets])
        heads = np.concatenate([targets, sources])
        heads = heads[np.argsort(tails, kind="stable")]
        degrees = np.bincount(tails, minlength=self.size)
        offsets = np.cumsum(degrees) - degrees
        for start in range(0, len(queries), _EXPANSION_BATCH_SIZE):
            batch = entry_points[start : start + _EXPANSION_BATCH_SIZE]
            reached = np.zeros((len(batch), self.size + 1), bool)
            np.put_along_axis(reached, batch, True, axis=1)
            visited = np.zeros_like(reached)
            visited[:, NO_NEIGHBOUR] = True
            while (frontier := reached & ~visited).any():
                visited |= frontier
                rows, nodes = np.nonzero(frontier)
                cosines = np.einsum(
                    "ij,ij->i", queries[start + rows], self.points[nodes]
                )
                rows = rows[cosines >= min_cosine]
                nodes = nodes[cosines >= min_cosine]
                yield start + rows, nodes
                neighbours = heads[ranges(offsets[nodes], degrees[nodes])]
                reached[np.repeat(rows, degrees[nodes]), neighbours] = True

    def pruned(
        self, nodes: np.ndarray, candidates: np.ndarray, alpha: float
    ) -> np.ndarray:
        """Select each node's neighbours from its candidates, nearest first, using RobustPrune.

        A candidate is dropped if it is `alpha` times closer to a selected one than to the node.
        """
        max_degree = self.neighbours.shape[1]
        result = np.full((len(nodes), max_degree), NO_NEIGHBOUR)
        for start in range(0, len(nodes), _PRUNE_BATCH_SIZE):
            batch = slice(start, start + _PRUNE_BATCH_SIZE)
            similarities = self._nearness(self.points[nodes[batch]], candidates[batch])
            order = np.argsort(-similarities, axis=1)
            ranked = np.take_along_axis(candidates[batch], order, axis=1)
            distances = 1 - np.take_along_axis(similarities, order, axis=1)
            vectors = self.points[ranked]
            not_occluded = (
                alpha**2 * (1 - vectors @ vectors.transpose(0, 2, 1))
                > distances[:, None, :]
            )
            keep_mask = ranked != NO_NEIGHBOUR
            for i in range(ranked.shape[1] - 1):
                keep_mask[:, i + 1 :] &= (
                    not_occluded[:, i, i + 1 :] | ~keep_mask[:, i, None]
                )
            rows, cols = np.nonzero(keep_mask)
            result[batch] = to_padded_matrix(
                rows, ranked[rows, cols], len(ranked), max_degree
            )
        return result

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        sources, cols = np.nonzero(self.neighbours != NO_NEIGHBOUR)
        return sources, self.neighbours[sources, cols]

    def _nearness(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        cosines = (self.points[nodes] @ queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NEIGHBOUR, np.float32(-np.inf), cosines)

    def _link_back(self, batch: np.ndarray, alpha: float) -> None:
        """Add reverse edges to the new nodes, keeping the nearest per neighbour, then re-prune."""
        rows, cols = np.nonzero(self.neighbours[batch] != NO_NEIGHBOUR)
        sources = batch[rows]
        targets = self.neighbours[batch[rows], cols]
        cosines = np.einsum("ij,ij->i", self.points[sources], self.points[targets])
        order = np.lexsort((-cosines, targets))
        unique_targets, rows = np.unique(targets[order], return_inverse=True)
        reverse_neighbours = to_padded_matrix(
            rows, sources[order], len(unique_targets), self.neighbours.shape[1]
        )
        candidates = np.hstack([self.neighbours[unique_targets], reverse_neighbours])
        self.neighbours[unique_targets] = self.pruned(unique_targets, candidates, alpha)


def to_padded_matrix(
    rows: np.ndarray, values: np.ndarray, n_rows: int, width: int | None = None
) -> np.ndarray:
    """Pack values sorted by row into a padded matrix, truncating each row to `width` if given."""
    starts, sizes = runs(rows)
    cols = np.arange(len(rows)) - np.repeat(starts, sizes)
    matrix = np.full((n_rows, width or sizes.max(initial=1)), NO_NEIGHBOUR)
    in_bounds = cols < matrix.shape[1]
    matrix[rows[in_bounds], cols[in_bounds]] = values[in_bounds]
    return matrix
