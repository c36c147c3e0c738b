"""Tests for connected components on worst-case graph shapes spread across many tasks."""

import numpy as np

from fieldmark.frames import create_local_df
from fieldmark.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    find_component_roots,
)
from fieldmark.session import settings
from tests.llm.corpus import get_component_min_ids


def test_local_component_roots_match_reference():
    for seed in range(20):
        left, right = np.random.default_rng(seed).integers(0, 200, (2, 30 + 10 * seed))
        expected = get_component_min_ids(list(range(200)), zip(left, right))
        assert find_component_roots(200, left, right).tolist() == expected


def test_finds_path_and_star_components_across_partitions(spark):
    shuffled = (300 + np.random.default_rng(1).permutation(300)).tolist()
    edges = [*zip(range(299), range(1, 300)), *zip(shuffled, shuffled[1:])]
    edges += [(999, leaf) for leaf in range(600, 999)]
    edges_df = create_local_df(
        spark, ((max(edge), min(edge)) for edge in edges), EDGE_SCHEMA
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = sorted(map(tuple, connected_components(edges_df).collect()))
    expected_roots = get_component_min_ids(list(range(1000)), edges)
    assert actual == [
        (node, root) for node, root in enumerate(expected_roots) if node != root
    ]
