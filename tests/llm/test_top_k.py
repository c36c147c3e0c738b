"""Test dual-tree top-k search against brute-force pairwise scoring."""

import math
from itertools import combinations

import numpy as np
import pytest

from fieldmark.frames import create_local_df
from fieldmark.llm import queries_sql
from fieldmark.llm.cover_tree import BASE, CoverTree, DualTreeSearch
from fieldmark.llm.queries import nearest_embeddings
from fieldmark.llm.top_k import top_k_by_inner_product
from tests.comparing import assert_matches_sql
from tests.llm.corpus import read_rows, write_table


def compute_reference_top_k(queries, data, k):
    def clamped_dot(left, right):
        return max(-(2**63), min(2**63 - 1, sum(x * y for x, y in zip(left, right))))

    rows = []
    for query_id, query in queries:
        candidates = (
            (vec_id, vector)
            for vec_id, vector in data
            if vec_id != query_id and len(vector) == len(query)
        )
        top_k = sorted(
            (-clamped_dot(query, vector), vec_id) for vec_id, vector in candidates
        )[:k]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, 1)
        ]
    return sorted(rows)


def generate_clustered_vectors(seed, num_rows, spread):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-1000, 1000, (40, 8))
    return centres[rng.integers(0, 40, num_rows)] + rng.integers(
        -spread, spread + 1, (num_rows, 8)
    )


def test_cover_tree_nesting_covering_and_separation_invariants():
    tree = CoverTree(generate_clustered_vectors(1, 2000, 50), leaf_size=8)
    assert sorted(tree.order) == list(range(2000))
    for node in np.arange(len(tree.size))[:, None]:
        offsets = tree.real[tree.members(node)] - tree.real[tree.centre[node]]
        assert np.linalg.norm(offsets, axis=1).max() == pytest.approx(
            tree.radius[node[0]]
        )
        if len(children := tree.children_of(node)):
            centres = tree.real[tree.centre[children]]
            min_separation = min(math.dist(*pair) for pair in combinations(centres, 2))
            assert tree.centre[children[0]] == tree.centre[node[0]]
            assert min_separation >= tree.radius[node[0]] / BASE


@pytest.mark.parametrize("spread", [0, 1, 30])
def test_pruning_skips_most_pairs_without_changing_results(spread):
    data = generate_clustered_vectors(2, 6000, spread)
    ids = np.arange(6000)
    search = DualTreeSearch(
        CoverTree(data[:600], 8), ids[:600], CoverTree(data, 16), ids, 10
    )
    scores = data[:600] @ data.T
    np.fill_diagonal(scores, -(2**62))
    assert (search.places == np.argsort(-scores, axis=1, kind="stable")[:, :10]).all()
    assert search.pairs_scored < 0.25 * scores.size


def test_merged_block_results_match_brute_force(spark):
    data = list(enumerate(generate_clustered_vectors(3, 600, 1).tolist()))
    embeddings_df = create_local_df(spark, data, "vec_id long, embedding array<long>")
    result_df = top_k_by_inner_product(
        embeddings_df.filter("vec_id < 250"), embeddings_df, k=4, block_rows=100
    )
    assert sorted(map(tuple, result_df.collect())) == compute_reference_top_k(
        data[:250], data, 4
    )


def test_nearest_embeddings_matches_reference_sql(spark, large_tables):
    result_df = nearest_embeddings(spark, large_tables)
    assert_matches_sql(result_df, queries_sql.NEAREST_EMBEDDINGS, large_tables)


def test_nearest_embeddings_handles_edge_case_vectors(spark, small_tables, tmp_path):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_rows(small_tables, "embeddings")
    ]
    rows += [
        rows[100],
        rows[7],
        (1000, [0.0] * 64),
        (-100, rows[0][1]),
        (1001, [2.0**40] * 64),
    ]
    rows += [
        (1100, [2.0**40, -0.25]),
        (1101, [2.0**40, 0.0]),
        (1102, [-(2.0**40), 0.0]),
    ]
    rows += [(1200, [])]
    invalid_rows = [
        (1300, None),
        (1400, [None, 1.0]),
        (1500, [math.nan, 1.0]),
        (None, [1.0, 1.0]),
    ]
    tables = write_table(
        tmp_path, "embeddings", rows + invalid_rows, ("score", "rank", "id", "row")
    )
    data = [(vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in rows]
    expected = compute_reference_top_k(
        [row for row in data if row[0] % 100 == 0], data, 10
    )
    assert sorted(map(tuple, nearest_embeddings(spark, tables).collect())) == expected
