"""Detect large cliques of similar vectors, whose members need no pairwise comparison.

By the triangle inequality, vectors within half the threshold angle of a centroid are all similar.
Centroids come from a small sample, which captures any cluster with a significant share of the rows.
The sample only affects performance: vectors outside every clique are compared as usual.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from fieldmark.llm.vectors import group_indices_by_length, l2_normalize

NO_CLIQUE = -1
SAMPLE_ROWS = 2048
MIN_SAMPLED_MEMBERS = 8

# Prevents rounding error from admitting a vector that is just too far from the centroid.
_EPSILON = 1e-9


def with_cliques(vectors: DataFrame, threshold: float) -> DataFrame:
    """Add a ``clique`` column for each valid ``vector``: an id below 256, or ``NO_CLIQUE``."""
    sample = vectors.select("vector").orderBy(xxhash64("vector")).limit(SAMPLE_ROWS)
    centroids = _find_centroids(sample.toArrow()["vector"].combine_chunks(), threshold)
    if not centroids:
        return vectors.withColumn("clique", lit(NO_CLIQUE))
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _EPSILON

    @arrow_udf("int")
    def assign_clique(batch: pa.Array) -> pa.Array:
        clique_ids = np.full(len(batch), NO_CLIQUE, np.int32)
        for indices in group_indices_by_length(batch):
            unit_vectors = l2_normalize(batch.take(indices))
            for clique_id, centroid in reversed(list(enumerate(centroids))):
                if len(centroid) == unit_vectors.shape[1]:
                    clique_ids[
                        indices[unit_vectors @ centroid >= half_angle_cosine]
                    ] = clique_id
        return pa.array(clique_ids)

    return vectors.withColumn("clique", assign_clique("vector"))


def _find_centroids(sample: pa.Array, threshold: float) -> list[np.ndarray]:
    """Return the unit centroids of the sample's clusters of similar vectors, largest first."""
    centroids = []
    for indices in group_indices_by_length(sample):
        unit_vectors = l2_normalize(sample.take(indices))
        adjacency = unit_vectors @ unit_vectors.T >= threshold
        while (degrees := adjacency.sum(axis=1)).max() >= MIN_SAMPLED_MEMBERS:
            members = np.flatnonzero(adjacency[degrees.argmax()])
            vector_sum = unit_vectors[members].sum(axis=0)
            centroids.append(vector_sum / np.linalg.norm(vector_sum))
            adjacency[members] = adjacency[:, members] = False
    return centroids
