"""A stored decision tree represented as flat arrays for vectorized traversal.

Written as nested CASE expressions, an ensemble's few thousand nodes exceed the JVM's method size
limit and disable code generation. Array traversal is faster and keeps query plans small.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Row

from fieldmark.layout import FEATURES


class Tree:
    """The nodes reachable from one root, stored as arrays in breadth-first order."""

    def __init__(self, root: Row, nodes_by_id: Mapping[int, Row]):
        nodes = [root]
        parent = [-1]
        depth = [0]
        transitions = []
        for node_idx, node in enumerate(nodes):
            if len(nodes) > len(nodes_by_id):
                raise ValueError(f"The tree under node {root.node_id} has a cycle")
            for child_id in (node.right_id, node.left_id):
                # A missing child becomes a self-loop, so traversal stops at this node.
                if node.feature_slot is None or child_id not in nodes_by_id:
                    transitions.append(node_idx)
                    continue
                transitions.append(len(nodes))
                nodes.append(nodes_by_id[child_id])
                parent.append(node_idx)
                depth.append(depth[node_idx] + 1)

        self.node_id = np.array([node.node_id for node in nodes], np.int64)
        self.prediction = np.array([node.prediction for node in nodes], float)
        self.weight = np.array([node.tree_weight for node in nodes], float)
        self.slot = np.array([node.feature_slot or 0 for node in nodes], np.intp)
        self.parent = np.array(parent, np.intp)
        self.depth = np.array(depth, np.int32)
        self._moves = np.array(transitions, np.intp)

        # Categorical splits get a NaN threshold: ``<= NaN`` is always false, so categories decide.
        self._threshold = np.array(
            [node.threshold if node.categories is None else None for node in nodes],
            float,
        )
        categories = [np.array(node.categories or [], float) for node in nodes]
        self._codes = np.unique(np.concatenate(categories))
        self._has_codes = np.array([len(codes) > 0 for codes in categories])
        self._lists_code = np.zeros((len(nodes), len(self._codes)), bool)
        for node_idx in np.flatnonzero(self._has_codes):
            self._lists_code[node_idx] = np.isin(self._codes, categories[node_idx])

    def leaves(self, features: np.ndarray) -> np.ndarray:
        """Return the terminal node index for each row of ``features``."""
        return self.walk(
            features, np.arange(len(features)), np.zeros(len(features), np.intp)
        )

    def walk(
        self, features: np.ndarray, row_idx: np.ndarray, node_idx: np.ndarray
    ) -> np.ndarray:
        """Return the terminal node index for each row in ``row_idx``, starting at ``node_idx``."""
        values = features.reshape(-1)
        row_offsets = row_idx * features.shape[1]
        max_depth = self.depth[-1]
        for _ in range(max_depth - self.depth[node_idx].min(initial=max_depth)):
            node_idx = self._step(node_idx, values[row_offsets + self.slot[node_idx]])
        return node_idx

    def _step(self, node_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
        goes_left = values <= self._threshold[node_idx]
        if len(self._codes):
            categorical = np.flatnonzero(self._has_codes[node_idx])
            goes_left[categorical] = self._is_listed(
                node_idx[categorical], values[categorical]
            )
        return self._moves[2 * node_idx + goes_left]

    def _is_listed(self, node_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
        code_idx = np.searchsorted(self._codes[:-1], values)
        return (self._codes[code_idx] == values) & self._lists_code[node_idx, code_idx]

    def path(self, node_idx: int) -> list[int]:
        """Return the node indices on the path from the root to ``node_idx``."""
        return [*self.path(self.parent[node_idx]), node_idx] if node_idx >= 0 else []

    def detours(self, slot: int, value: float) -> np.ndarray:
        """Find where the path to each node diverges when feature ``slot`` is set to ``value``.

        Returns the index of the first node off the original path, or -1 if the path is unchanged.
        """
        node_idx = np.arange(len(self.slot))
        next_idx = np.where(
            self.slot == slot, self._step(node_idx, np.full(len(node_idx), value)), -1
        )
        divergence = np.full(len(node_idx), -1)
        for depth in range(1, self.depth[-1] + 1):
            level = node_idx[self.depth == depth]
            inherited = divergence[self.parent[level]]
            branch = next_idx[self.parent[level]]
            divergence[level] = np.where(
                (inherited >= 0) | (branch == level), inherited, branch
            )
        # A traversal that stopped at a missing child may now continue to the other child.
        return np.where(
            (divergence >= 0) | (next_idx == node_idx), divergence, next_idx
        )

    def credits(self) -> np.ndarray:
        """Return each feature's cumulative contribution to the weighted prediction, per node."""
        contributions = np.zeros((len(self.slot), len(FEATURES)))
        for node_idx, parent in enumerate(self.parent[1:], 1):
            contributions[node_idx] = contributions[parent]
            delta = self.prediction[node_idx] - self.prediction[parent]
            contributions[node_idx, self.slot[parent]] += self.weight[parent] * delta
        return contributions
