"""A forest of random-projection spill trees.

Each node splits its vectors by a random hyperplane through the origin, and vectors near the plane
go to both children. The plane is selected by hashing the node id, so the trees need no storage at
any depth, and every task routes a vector to the same leaves.
"""

import math
from dataclasses import dataclass, field
from statistics import NormalDist

import numpy as np

from fieldmark.llm.batches import splitmix64

_DIRECTIONS_PER_LEVEL = 256


@dataclass(frozen=True)
class ProjectionForest:
    """A forest of ``trees`` spill trees, each with ``depth`` levels of splits.

    A unit vector's projection is standard normal. The vector is routed to both children if its
    projection is within ``spill`` of 0.
    """

    trees: int
    depth: int
    spill: float
    seed: int = 42
    _directions: dict[int, np.ndarray] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def sized_for(
        cls,
        num_vectors: int,
        threshold: float,
        recall: float,
        leaf_size: int,
        spill: float,
        seed: int,
    ) -> "ProjectionForest":
        """Create a forest with the depth for ``leaf_size`` and enough trees to reach ``recall``.

        The target applies to pairs with cosine similarity equal to ``threshold``. More similar
        pairs have higher recall.
        """
        normal = NormalDist()
        child_fraction = normal.cdf(spill)
        depth = max(
            1, math.ceil(math.log(max(num_vectors, 1) / leaf_size, 1 / child_fraction))
        )
        # A split separates a pair only if its projections lie on opposite sides of the spill band.
        distance = math.sqrt(max(2 - 2 * threshold, 1e-12))
        band_width = 2 * spill / distance
        expected_excess = normal.pdf(band_width) - band_width * (
            1 - normal.cdf(band_width)
        )
        collision_prob = (
            1 - min(2 * normal.pdf(0) * distance * expected_excess, 0.5)
        ) ** depth
        num_trees = math.ceil(
            math.log(1 - recall) / math.log(max(1 - collision_prob, 0.1))
        )
        return cls(num_trees, depth, spill, seed)

    def leaves(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (row indices, leaf ids) for unit vectors, with at least one leaf per tree each."""
        num_vectors, dim = unit_vectors.shape
        # Vectors of different dimensions get separate root nodes.
        roots = splitmix64(np.arange(self.trees, dtype=np.uint64) + dim * self.trees)
        rows = np.tile(np.arange(num_vectors), self.trees)
        nodes = np.repeat(roots, num_vectors)
        for directions in self._directions_by_level(dim):
            projections = np.einsum(
                "ij,ij->i",
                unit_vectors[rows],
                directions[nodes % _DIRECTIONS_PER_LEVEL],
            )
            left_mask = projections < self.spill
            right_mask = projections >= -self.spill
            rows = np.concatenate([rows[left_mask], rows[right_mask]])
            nodes = splitmix64(
                np.concatenate([nodes[left_mask] + 1, nodes[right_mask] + 2])
            )
        return rows, nodes.view(np.int64)

    def _directions_by_level(self, dim: int) -> np.ndarray:
        if dim not in self._directions:
            shape = self.depth, _DIRECTIONS_PER_LEVEL, dim
            self._directions[dim] = np.random.default_rng(self.seed).standard_normal(
                shape
            )
        return self._directions[dim]
