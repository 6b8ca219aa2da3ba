"""A vantage-point tree for batched maximum inner product search.

The inner product is not a metric, so the vectors are scaled into the unit ball and lifted onto the
unit sphere by adding one coordinate. For a unit-length query with zero in that coordinate, the
nearest neighbor is then the vector with the largest inner product.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from pingrid.llm.vectors import normalize_rows

NO_NEIGHBOR_ID = np.iinfo(np.int64).max
LEAF_ROWS = 32

# Allow for rounding error in lifted distances and cosines, so that ties are never pruned.
_DISTANCE_TOLERANCE = 1e-6
_COSINE_TOLERANCE = 1e-11

_PAIR_BATCH_SIZE = 4_096


def _distances(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


@dataclass(frozen=True)
class _Node:
    """A node whose ``rows`` lie between ``near`` and ``far`` from the parent's vantage point."""

    rows: np.ndarray
    near: float
    far: float
    vantage: np.ndarray | None = None
    halves: tuple["_Node", ...] = ()


class _TopKSearch:
    """The current top-k results for each query, sorted by descending score."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> None:
        self.queries, self.own_ids = queries, query_ids
        self.lifted = np.pad(normalize_rows(queries), ((0, 0), (0, 1)))
        self.ids = np.full((len(queries), k), NO_NEIGHBOR_ID)
        self.scores = np.full((len(queries), k), -np.inf)
        self.cosines = np.full((len(queries), k), -np.inf)
        self.home = np.zeros(len(queries), np.intp)

    def offer(self, query_indices: np.ndarray, *candidates: np.ndarray) -> None:
        """Merge candidate ids, scores and lifted cosines, one per query index, into the top k."""
        updated_queries = np.unique(query_indices)
        k = self.ids.shape[1]
        current = (self.ids, self.scores, self.cosines)
        query_keys = np.concatenate([np.repeat(updated_queries, k), query_indices])
        ids, scores, cosines = (
            np.append(old[updated_queries], new)
            for old, new in zip(current, candidates)
        )
        order = np.lexsort((ids, -scores, query_keys))
        top_k = order[
            np.searchsorted(query_keys[order], updated_queries)[:, None] + np.arange(k)
        ]
        for old, merged in zip(current, (ids, scores, cosines)):
            old[updated_queries] = merged[top_k]

    def may_gain(
        self,
        query_indices: np.ndarray,
        node: _Node,
        vantage_distances: np.ndarray,
        relaxation: float,
    ) -> np.ndarray:
        """Return a mask of queries whose relaxed bound for a node is within their k-th best distance.

        The triangle inequality gives a lower bound on the distance, and ``relaxation`` scales it.
        However, tightly clustered rows (as all rows are next to a much longer vector) are almost
        equidistant from a query, and scaling the whole distance would prune them all. The scaled
        portion is therefore capped at what distinguishes rows: the smaller of the node's radial
        width and the spread of the current top-k distances.
        """
        lower_bound = np.maximum(
            node.near - vantage_distances, vantage_distances - node.far
        ).clip(0)
        best_distance, kth_distance = (
            _distances(self.cosines[query_indices, rank]) for rank in (0, -1)
        )
        # Real distances are at most 2, but an unfilled top-k slot has infinite distance.
        scaled_portion = np.minimum(
            lower_bound, kth_distance - np.minimum(best_distance, 2)
        ).clip(0, node.far - node.near)
        return (
            lower_bound + (relaxation - 1) * scaled_portion
            <= kth_distance + _DISTANCE_TOLERANCE
        )


class VantageTree:
    """A tree over one or more non-zero vectors. ``compared`` counts the pairs scored in leaves."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_ROWS
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._leaf_rows = leaf_size
        scaled = vectors / np.abs(vectors).max()
        scaled /= np.linalg.norm(scaled, axis=1).max()
        extra_coordinate = np.sqrt(
            np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0)
        )
        self._lifted = np.hstack([scaled, extra_coordinate])
        self._root = self._grow(np.arange(len(ids)), 0.0, 2.0)
        self.compared = 0

    def _grow(
        self, rows: np.ndarray, min_distance: float, max_distance: float
    ) -> _Node:
        """Build a subtree by splitting the rows at their median distance from a vantage point.

        The vantage point is the row farthest from the parent's vantage point.
        """
        if len(rows) <= self._leaf_rows:
            return _Node(rows, min_distance, max_distance)
        vantage = self._lifted[rows[-1]]
        distances = _distances(self._lifted[rows] @ vantage)
        halves = np.array_split(np.argsort(distances, kind="stable"), 2)
        children = (
            self._grow(rows[half], *distances[half[[0, -1]]]) for half in halves
        )
        return _Node(rows, min_distance, max_distance, vantage, tuple(children))

    def search(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        k: int,
        relaxation: float = 1.0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and inner products of each query's top ``k`` rows, excluding its own id.

        Results are padded with ``NO_NEIGHBOR_ID``. Each query first scans the leaf it falls into.
        It then visits only the nodes whose triangle-inequality bound, scaled by ``relaxation``, is
        within its ``k``-th best distance.
        """
        state = _TopKSearch(queries, query_ids, k)
        all_indices = np.arange(len(queries))
        for leaf, query_indices in self._home_leaves(self._root, state, all_indices):
            state.home[query_indices] = leaf.rows[0]
            self._scan(leaf, state, query_indices)
        self._visit(self._root, state, all_indices, relaxation)
        return state.ids, state.scores

    def _home_leaves(
        self, node: _Node, state: _TopKSearch, query_indices: np.ndarray
    ) -> Iterator[tuple[_Node, np.ndarray]]:
        if not node.halves:
            yield node, query_indices
        elif len(query_indices):
            inner, outer = node.halves
            is_inner = (
                _distances(state.lifted[query_indices] @ node.vantage) <= inner.far
            )
            yield from self._home_leaves(inner, state, query_indices[is_inner])
            yield from self._home_leaves(outer, state, query_indices[~is_inner])

    def _visit(
        self,
        node: _Node,
        state: _TopKSearch,
        query_indices: np.ndarray,
        relaxation: float,
    ) -> None:
        if not node.halves:
            self._scan(
                node, state, query_indices[state.home[query_indices] != node.rows[0]]
            )
        elif len(query_indices):
            distances = _distances(state.lifted[query_indices] @ node.vantage)
            for child in node.halves:
                active_indices = query_indices[
                    state.may_gain(query_indices, child, distances, relaxation)
                ]
                self._visit(child, state, active_indices, relaxation)

    def _scan(self, leaf: _Node, state: _TopKSearch, query_indices: np.ndarray) -> None:
        """Prefilter a leaf with one matrix product, then score each candidate pair individually.

        Unlike the matrix product, a pair's score does not depend on its position, so ties are
        preserved.
        """
        cosines = state.lifted[query_indices] @ self._lifted[leaf.rows].T
        self.compared += cosines.size
        thresholds = state.cosines[query_indices, -1]
        num_excess = len(leaf.rows) - state.ids.shape[1] - 1
        if num_excess > 0 and (is_unfilled := np.isinf(thresholds)).any():
            thresholds[is_unfilled] = np.partition(cosines[is_unfilled], num_excess)[
                :, num_excess
            ]
        query_pos, row_pos = np.nonzero(
            cosines >= thresholds[:, None] - _COSINE_TOLERANCE
        )
        query_indices = query_indices[query_pos]
        rows = leaf.rows[row_pos]
        non_self_pairs = np.flatnonzero(self._ids[rows] != state.own_ids[query_indices])
        for start in range(0, len(non_self_pairs), _PAIR_BATCH_SIZE):
            batch = non_self_pairs[start : start + _PAIR_BATCH_SIZE]
            scores = (
                state.queries[query_indices[batch]] * self._vectors[rows[batch]]
            ).sum(axis=1)
            lifted_cosines = cosines[query_pos[batch], row_pos[batch]]
            state.offer(
                query_indices[batch], self._ids[rows[batch]], scores, lifted_cosines
            )
