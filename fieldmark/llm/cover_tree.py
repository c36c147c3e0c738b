"""Cover trees and dual-tree maximum inner product search over blocks of queries and data.

For balls of radii ``a`` and ``b`` around a query ``q`` and a data point ``d``, no inner product
exceeds ``q.d + a|d| + b|q| + ab`` (Curtin and Ram, 2014). A pair of nodes is pruned when that bound
is below the lowest k-th score among the query node's points.
"""

import numpy as np

from fieldmark.llm.batches import concat_ranges, run_starts

# Children cover their parent with balls that are smaller by this factor. Distances concentrate in
# high dimensions, where the usual base of 2 would make every point a child of the root.
BASE = 1.1
MAX_CHILDREN = 32

_LONG = np.iinfo(np.int64)
_LEAVES_PER_BATCH = 256

# Bounds are computed in floating point. This tolerance keeps rounding error from pruning a tie.
_TOLERANCE = 1e-6


class CoverTree:
    """A cover tree over the rows of an integer matrix, in flat arrays with one entry per node.

    A node's first child shares its centre. The other children's centres are chosen farthest first
    until the smaller balls cover the node, so they are also separated by that radius. A node's
    points are ``order[start : start + size]``, and its ``radius`` covers them exactly.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.points = points
        self.real = points.astype(np.float64)
        self.norms = np.linalg.norm(self.real, axis=1)
        self.order = np.arange(len(points))
        spans, nodes = [(0, len(points))], []
        for start, size in spans:
            members = self.order[start : start + size]
            offsets = self.real[members] - self.real[members[0]]
            sq_dists = np.einsum("ij,ij->i", offsets, offsets)
            child_sizes = (
                self._split(members, offsets, sq_dists) if size > leaf_size else []
            )
            nodes.append(
                (
                    len(spans),
                    len(child_sizes),
                    sq_dists.max(),
                    self.norms[members].max(),
                )
            )
            spans.extend(zip(start + np.cumsum(child_sizes) - child_sizes, child_sizes))
        self.start, self.size = np.array(spans).T
        self.first_child, self.children, sq_dists, self.longest = map(
            np.array, zip(*nodes)
        )
        self.radius = np.sqrt(sq_dists)
        self.centre = self.order[self.start]

    def members(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the points under ``nodes``."""
        return self.order[concat_ranges(self.start[nodes], self.size[nodes])]

    def children_of(self, nodes: np.ndarray) -> np.ndarray:
        """Return the indices of the children of ``nodes``."""
        return concat_ranges(self.first_child[nodes], self.children[nodes])

    @staticmethod
    def _split(
        members: np.ndarray, offsets: np.ndarray, sq_dists: np.ndarray
    ) -> np.ndarray:
        """Sort ``members`` in place by child, each child's centre first, and return child sizes."""
        min_sq_dists = sq_dists.copy()
        child_ids = np.zeros(len(members), int)
        centres = [0]
        sq_radius = sq_dists.max() / BASE**2
        if not sq_radius:
            return np.array([len(members) // 2, len(members) - len(members) // 2])
        while (
            min_sq_dists[farthest := min_sq_dists.argmax()] > sq_radius
            and len(centres) < MAX_CHILDREN
        ):
            new_sq_dists = (
                sq_dists - 2 * (offsets @ offsets[farthest]) + sq_dists[farthest]
            )
            child_ids[new_sq_dists < min_sq_dists] = len(centres)
            np.minimum(min_sq_dists, new_sq_dists, out=min_sq_dists)
            centres.append(farthest)
        min_sq_dists[centres] = -np.inf
        members[:] = members[np.lexsort((min_sq_dists, child_ids))]
        return np.bincount(child_ids)


class DualTreeSearch:
    """Find the top ``k`` inner products for each query, breaking ties by lowest data index.

    ``scores`` and ``places`` (data indices) hold each query's current top k, best first; an index
    of -1 marks an empty slot. Data points with the same id as the query are excluded.
    """

    def __init__(
        self,
        queries: CoverTree,
        query_ids: np.ndarray,
        data: CoverTree,
        ids: np.ndarray,
        k: int,
    ):
        self.queries = queries
        self.query_ids = query_ids
        self.data = data
        self.ids = ids
        self.k = k
        self.scores = np.full((len(query_ids), k), _LONG.min)
        self.places = np.full((len(query_ids), k), -1)
        self.pairs_scored = 0
        # Lower bound on each query's final k-th score.
        self._floor = np.full(len(query_ids), _LONG.min)
        self._seed_floors()
        self._descend(0, np.array([0]))

    def _seed_floors(self) -> None:
        """Score each query leaf against a few promising data leaves so pruning can start early."""
        leaves = np.flatnonzero(self.data.children == 0)
        centres = self.data.real[self.data.centre[leaves]]
        for node in np.flatnonzero(self.queries.children == 0):
            leaf_order = np.argsort(
                centres @ -self.queries.real[self.queries.centre[node]]
            )
            query_idx = self.queries.members(np.array([node]))
            self._score(query_idx, self.data.members(leaves[leaf_order[: self.k + 1]]))

    def _descend(self, node: int, frontier: np.ndarray) -> None:
        """Search the data nodes in ``frontier`` for a query node, expanding the larger ball."""
        query_idx = self.queries.members(np.array([node]))
        children = self.queries.children_of(np.array([node]))
        radius = self.queries.radius[node] if len(children) else -1
        unexpanded = []
        while len(frontier):
            frontier = frontier[
                self._bounds(node, frontier) >= self._floor[query_idx].min()
            ]
            expand_mask = (self.data.children[frontier] > 0) & (
                self.data.radius[frontier] > radius
            )
            unexpanded.append(frontier[~expand_mask])
            frontier = self.data.children_of(frontier[expand_mask])
        frontier = np.concatenate([frontier, *unexpanded])
        for child in children:
            self._descend(child, frontier)
        if not len(children):
            self._scan(query_idx, frontier, self._bounds(node, frontier))

    def _bounds(self, node: int, frontier: np.ndarray) -> np.ndarray:
        queries, data = self.queries, self.data
        query = queries.centre[node]
        centres = data.centre[frontier]
        query_radius = queries.radius[node]
        radii = data.radius[frontier]
        ball_bound = data.real[centres] @ queries.real[query]
        ball_bound += (
            query_radius * data.norms[centres]
            + radii * queries.norms[query]
            + query_radius * radii
        )
        norm_bound = queries.longest[node] * data.longest[frontier]
        return np.maximum(
            np.minimum(ball_bound, norm_bound) + _TOLERANCE * norm_bound, _LONG.min
        )

    def _scan(
        self, query_idx: np.ndarray, leaves: np.ndarray, bounds: np.ndarray
    ) -> None:
        """Score a query leaf against data leaves, best bound first, until the rest are pruned."""
        order = np.argsort(-bounds)
        for start in range(0, len(order), _LEAVES_PER_BATCH):
            batch = order[start : start + _LEAVES_PER_BATCH]
            batch = batch[bounds[batch] >= self._floor[query_idx].min()]
            if not len(batch):
                return
            self._keep_best(
                query_idx, *self._score(query_idx, self.data.members(leaves[batch]))
            )

    def _score(
        self, query_idx: np.ndarray, data_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Update the lower bounds; return row, data index and score of the pairs that meet them."""
        max_magnitude = (
            self.queries.norms[query_idx].max() * self.data.norms[data_idx].max()
        )
        if max_magnitude < 2.0**52:
            scores = (self.queries.real[query_idx] @ self.data.real[data_idx].T).astype(
                np.int64
            )
        else:
            dtype = np.int64 if max_magnitude < 2.0**62 else object
            scores = (
                self.queries.points[query_idx].astype(dtype)
                @ self.data.points[data_idx].T
            )
            scores = np.clip(scores, _LONG.min, _LONG.max).astype(np.int64)
        self.pairs_scored += scores.size
        is_self_match = self.query_ids[query_idx, None] == self.ids[data_idx]
        scores[is_self_match] = _LONG.min
        if len(data_idx) >= self.k:
            kth_scores = np.partition(scores, -self.k, axis=1)[:, -self.k]
            self._floor[query_idx] = np.maximum(self._floor[query_idx], kth_scores)
        row, column = np.nonzero(
            (scores >= self._floor[query_idx, None]) & ~is_self_match
        )
        return row, data_idx[column], scores[row, column]

    def _keep_best(
        self,
        query_idx: np.ndarray,
        row: np.ndarray,
        data_idx: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        row = np.concatenate([row, np.repeat(np.arange(len(query_idx)), self.k)])
        data_idx = np.concatenate([data_idx, self.places[query_idx].ravel()])
        scores = np.concatenate([scores, self.scores[query_idx].ravel()])
        order = np.lexsort((data_idx, data_idx < 0, ~scores, row))
        top_k = order[run_starts(row[order])[:, None] + np.arange(self.k)]
        self.places[query_idx], self.scores[query_idx] = data_idx[top_k], scores[top_k]
        self._floor[query_idx] = np.maximum(
            self._floor[query_idx], self.scores[query_idx, -1]
        )
