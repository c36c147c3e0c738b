"""Cluster near-duplicate embeddings by comparing them within random projection forest leaves.

Pairs are never materialized as rows. A pair may share many leaves and is counted in the one with
the lowest id, which a task can derive from the two vectors alone. Each task therefore emits only a
count per vector, and enough edges to connect the pairs it has verified.

Identical vectors are deduplicated before indexing. An oversized leaf that no split could shrink is
divided into blocks that are compared pairwise. Edges within a large clique are counted without
being computed, so a clique takes time linear in its size.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    signum,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fieldmark.llm.batches import run_starts, rebatch_by_key
from fieldmark.llm.cliques import NO_CLIQUE, with_cliques
from fieldmark.llm.components import label_components, find_component_roots
from fieldmark.llm.lookups import join_lookup
from fieldmark.llm.projection_forest import ProjectionForest
from fieldmark.llm.vectors import group_indices_by_length, is_finite, l2_normalize
from fieldmark.sources.scratch import materialize

_ROUTING_BATCH_ELEMENTS = 1 << 15


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    key: str = "vec_id",
    vector: str = "embedding",
    recall: float = 0.999,
    leaf_size: int = 512,
    spill: float = 0.1,
    block_rows: int = 1024,
    seed: int = 42,
) -> DataFrame:
    """Return ``key``, ``n_links``, ``component_id`` and a ``kept`` flag for each input row.

    Vectors of the same dimension are linked if they share a leaf and their double-precision cosine
    similarity is at least ``threshold``. The forest is sized to find such a pair with probability
    ``recall``. ``component_id`` is the lowest key in the component; rows with that key are kept.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Duplicate rows are all returned and are linked to each other. Sharing a key does not link rows,
    and ``component_id`` is null only if every key in the component is null. Empty input returns no
    rows, and other columns are ignored.
    """
    vector_col = col(vector)
    is_valid = is_finite(vector_col) & exists(vector_col, lambda x: x != 0)
    rows = vectors.select(
        col(key).alias("key"),
        vector_col.alias("vector"),
        when(is_valid, md5(vector_col.cast("string"))).alias("digest"),
    )
    distinct = materialize(
        rows.filter(isnotnull("digest"))
        .groupBy("digest", "vector")
        .agg(F.min("key").alias("label"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id())
    )
    forest = ProjectionForest.sized_for(
        distinct.count(), threshold, recall, leaf_size, spill, seed
    )
    nodes = with_cliques(distinct.select("node", "copies", "vector"), threshold)
    leaf_edges = _find_leaf_edges(nodes, forest, threshold, block_rows)
    all_edges = materialize(leaf_edges.unionByName(_build_clique_edges(nodes)))
    edges = all_edges.filter(col("node") != col("parent")).select("node", "parent")

    exact_links = distinct.select(
        "node", "label", "digest", (col("copies") - 1).alias("links")
    )
    results = materialize(
        exact_links.unionByName(
            all_edges.select("node", "links"), allowMissingColumns=True
        )
        .unionByName(label_components(distinct, edges), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("digest").alias("digest"),
            F.sum("links").alias("links"),
            F.min("label").alias("label"),
        )
    )
    component_id = coalesce("label", "key")
    return join_lookup(rows.drop("vector"), results, digest=col("digest")).select(
        col("key").alias(key),
        coalesce("links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("key")).alias("kept"),
    )


def _build_clique_edges(nodes: DataFrame) -> DataFrame:
    """Return each clique ``node``, the clique's ``parent`` and its in-clique ``links`` count."""
    clique_members = nodes.filter(col("clique") != NO_CLIQUE)
    cliques = clique_members.groupBy("clique").agg(
        F.min("node").alias("parent"), F.sum("copies").alias("rows")
    )
    link_count = (col("rows") - col("copies")).alias("links")
    return clique_members.join(broadcast(cliques), "clique").select(
        "node", "parent", link_count
    )


def _find_leaf_edges(
    nodes: DataFrame, forest: ProjectionForest, threshold: float, block_rows: int
) -> DataFrame:
    """Return, per tile, each linked ``node``, its ``parent`` and its in-tile ``links`` count."""

    def route_to_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in map(batch.take, group_indices_by_length(batch["vector"])):
                step = max(1, _ROUTING_BATCH_ELEMENTS // len(group["vector"][0]))
                for chunk in (
                    group[start : start + step] for start in range(0, len(group), step)
                ):
                    row_idx, leaves = forest.leaves(l2_normalize(chunk["vector"]))
                    yield chunk.take(row_idx).append_column("leaf", pa.array(leaves))

    def compare_within_tiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, "tile"):
            starts = run_starts(table["tile"].to_numpy())
            tiles = (
                table[start:end]
                for start, end in zip(starts, [*starts[1:], len(table)])
            )
            yield pa.concat_batches(
                [_find_tile_edges(tile, forest, threshold) for tile in tiles]
            )

    routed = nodes.mapInArrow(
        route_to_leaves, nodes.withColumn("leaf", col("node")).schema
    )
    by_tile = (
        _assign_tiles(routed, block_rows)
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )
    return by_tile.mapInArrow(
        compare_within_tiles, "node long, parent long, links long"
    )


def _assign_tiles(routed: DataFrame, block_rows: int) -> DataFrame:
    """Add ``tile`` and ``side``. A tile is a whole leaf, or one or two blocks of an oversized leaf.

    The largest clique in an oversized leaf is its ``core``. It gets separate blocks, which are
    paired with every non-core block but never with each other.
    """

    def count_blocks(row_count: Column) -> Column:
        return ceil(row_count / block_rows).cast("int")

    largest_clique = F.max(when(col("clique") != NO_CLIQUE, struct("count", "clique")))
    core_rows = zeroifnull(largest_clique["count"])
    oversized_leaves = (
        routed.groupBy("leaf", "clique")
        .count()
        .groupBy("leaf")
        .agg(
            F.sum("count").alias("rows"),
            largest_clique["clique"].alias("core"),
            count_blocks(core_rows).alias("core_blocks"),
            count_blocks(F.sum("count") - core_rows).alias("other_blocks"),
        )
        .filter(col("rows") > block_rows)
    )

    num_core = zeroifnull("core_blocks")
    num_other = greatest("other_blocks", lit(1))
    in_core = col("clique") == col("core")
    salt = F.hash("node")
    block = when(in_core, num_other + pmod(salt, num_core)).otherwise(
        pmod(salt, num_other)
    )
    num_partners = when(in_core, num_other).otherwise(num_other + num_core)
    partner = col("partner")
    return (
        join_lookup(routed, materialize(oversized_leaves), leaf=col("leaf"))
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .select(
            *routed.columns,
            xxhash64("leaf", least(block, partner), greatest(block, partner)).alias(
                "tile"
            ),
            signum(block - partner).cast("byte").alias("side"),
        )
    )


def _find_tile_edges(
    tile: pa.Table, forest: ProjectionForest, threshold: float
) -> pa.RecordBatch:
    """Verify pairs within one block (``side`` is 0) or across two blocks. Nodes must be sorted."""
    nodes, copies, clique, side = map(
        np.array, tile.select(["node", "copies", "clique", "side"])
    )
    unit_vectors = l2_normalize(tile["vector"])
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & (
        (clique[:, None] != clique) | (clique == NO_CLIQUE)
    )
    np.fill_diagonal(adjacency, False)
    if side[0]:
        adjacency &= side[:, None] != side
    matched = np.flatnonzero(adjacency.any(axis=1))
    nodes = nodes[matched]
    copies = copies[matched]
    adjacency = adjacency[np.ix_(matched, matched)]

    if len(matched):
        row_idx, leaves = forest.leaves(unit_vectors[matched])
        is_earlier = leaves < tile["leaf"][0].as_py()
        leaf_ids, column_idx = np.unique(leaves[is_earlier], return_inverse=True)
        in_earlier_leaf = np.zeros((len(matched), len(leaf_ids)), np.float32)
        in_earlier_leaf[row_idx[is_earlier], column_idx] = 1
        adjacency &= in_earlier_leaf @ in_earlier_leaf.T == 0

    degree = adjacency @ copies
    parents = nodes[find_component_roots(len(matched), *np.nonzero(np.triu(adjacency)))]
    return pa.record_batch({"node": nodes, "parent": parents, "links": degree}).filter(
        degree > 0
    )
