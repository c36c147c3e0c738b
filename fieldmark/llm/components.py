"""Distributed connected components of an edge table. No component has to fit in a single task.

Edges always point from a node to a smaller one. Each iteration redirects every edge to its parent's
lowest parent, repartitions the edges by node, and contracts each partition into stars.
This is the alternating large-star/small-star algorithm of Kiveris et al. (2014), with the
small-star step extended to a union-find over the task's edges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull

from fieldmark.llm.batches import rebatch_by_key
from fieldmark.llm.lookups import join_lookup
from fieldmark.sources.scratch import materialize

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_CONTRACTION = 1_000_000


def find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's component, given edges ``left`` to ``right``."""
    root = np.arange(num_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        unmerged = root[left] != root[right]
        left = root[left[unmerged]]
        right = root[right[unmerged]]
    return root


def contract_to_stars(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Contract each component into a star, with one edge to its lowest node from every other."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = nodes[
        find_component_roots(len(nodes), indices[: len(left)], indices[len(left) :])
    ]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "parent": roots[nodes != roots]}
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its component's root (the lowest node) as ``parent``.

    ``edges`` must be stars, as from ``contract_to_stars``, so each node has at most one edge per
    batch.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "node", EDGES_PER_CONTRACTION):
            yield contract_to_stars(
                table["node"].to_numpy(), table["parent"].to_numpy()
            )

    while True:
        by_node = edges.repartition("node").sortWithinPartitions("node")
        edges = materialize(by_node.mapInArrow(contract_partition, EDGE_SCHEMA))
        unconverged = materialize(_find_unconverged_nodes(edges))
        if unconverged.isEmpty():
            return edges
        joined = join_lookup(edges, unconverged, tangled=col("parent"))
        edges = joined.select(
            "node", coalesce("lowest_parent", "parent").alias("parent")
        )


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each ``node`` in ``edges`` its component's minimum ``label`` from ``nodes``."""
    members = connected_components(edges)
    roots = members.select(col("parent").alias("node"), "parent").distinct()
    members = materialize(
        members.unionByName(roots).join(nodes.select("node", "label"), "node")
    )
    min_labels = materialize(
        members.groupBy("parent").agg(F.min("label").alias("label"))
    )
    return join_lookup(members, min_labels, parent=col("parent")).select(
        "node", "label"
    )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that have a parent and also occur in another edge. Disjoint stars have none."""
    endpoints = edges.selectExpr(
        "stack(2, node, parent, parent, NULL) AS (tangled, own_parent)"
    )
    return (
        endpoints.groupBy("tangled")
        .agg(F.min("own_parent").alias("lowest_parent"), count("*").alias("links"))
        .filter(isnotnull("lowest_parent") & (col("links") > 1))
        .drop("links")
    )
