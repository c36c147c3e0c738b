"""Tests for projection forest deduplication against a brute-force all-pairs comparison."""

from collections import Counter

import numpy as np

from fieldmark.frames import create_local_df
from fieldmark.llm.cliques import NO_CLIQUE, with_cliques
from fieldmark.llm.embedding_dedup import find_near_duplicate_vectors
from fieldmark.llm.projection_forest import ProjectionForest
from fieldmark.llm.queries import embedding_duplicates
from tests.llm.corpus import get_component_min_ids, write_table


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_neighbor_counts_and_components_match_brute_force(spark):
    """A third of the rows form one cluster with a dense core, which must be split into blocks."""
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(500, 32))
    near_duplicates = base_vectors[:150] + rng.normal(size=(150, 32)) * 0.25
    cluster = base_vectors[200] + rng.normal(size=(330, 32)) * rng.uniform(
        0.02, 0.3, (330, 1)
    )
    vectors = np.concatenate(
        [base_vectors, near_duplicates, cluster, base_vectors[:5], cluster[:5] * 3]
    )
    ids = rng.permutation(len(vectors)).tolist()
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    np.fill_diagonal(adjacency, False)
    components = get_component_min_ids(ids, np.argwhere(adjacency))

    df = create_local_df(
        spark, zip(ids, vectors.tolist()), "vec_id long, embedding array<double>"
    )
    result = find_near_duplicate_vectors(
        df, recall=1 - 1e-9, leaf_size=64, block_rows=100
    )
    expected = zip(
        ids,
        adjacency.sum(axis=1).tolist(),
        components,
        np.equal(ids, components).tolist(),
    )
    assert sorted(map(tuple, result.collect())) == sorted(expected)


def test_dense_cluster_forms_single_clique(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(9000, 32))
    vectors[:3000] = vectors[0] + vectors[:3000] * 0.05
    df = create_local_df(
        spark, enumerate(vectors.tolist()), "id int, vector array<double>"
    )
    cliques = dict(with_cliques(df, 0.95).select("id", "clique").collect())
    assert cliques == {row: 0 if row < 3000 else NO_CLIQUE for row in range(9000)}


def test_deep_forest_recall_at_similarity_threshold():
    rng = np.random.default_rng(2)
    vectors = normalize_vectors(rng.normal(size=(400, 64)))
    noise = rng.normal(size=(400, 64))
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    neighbors = 0.95 * vectors + np.sqrt(1 - 0.95**2) * orthogonal
    forest = ProjectionForest.sized_for(
        10**8, 0.95, 0.99, leaf_size=512, spill=0.1, seed=1
    )
    shared_leaves = set(zip(*forest.leaves(vectors))) & set(
        zip(*forest.leaves(neighbors))
    )
    assert len({row for row, _ in shared_leaves}) / 400 >= 0.97


def test_handles_edge_case_vectors_and_ids(spark, tmp_path):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [3e38, 0.0]),
        (21, [1e-40, 0.0]),
        (None, [1.0, 0.1]),
    ]
    rows += [(22, [1.0, 0.0, 0.0]), (23, [0.0, 1.0]), (23, [0.0, 1.0])]
    tables_dir = write_table(
        tmp_path, "embeddings", rows, ("digest", "node", "kept", "key")
    )
    expected = [(n, 0, n, True) for n in (*range(12), 22)] + [(23, 1, 23, True)] * 2
    expected += [(20, 2, 20, True), (21, 2, 20, False), (None, 2, 20, False)]
    assert Counter(
        map(tuple, embedding_duplicates(spark, tables_dir).collect())
    ) == Counter(expected)
