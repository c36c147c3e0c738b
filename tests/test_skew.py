"""Test skew handling for hot keys and large groups, and the physical plans of core jobs."""

import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from fieldmark.frames import localize_if_small, create_local_df
from fieldmark.operators import joins, neighbors, records
from fieldmark.operators.deliveries import latest_deliveries
from fieldmark.operators.ordering import with_running_totals
from fieldmark.operators.pair_counts import count_pairs
from fieldmark.plans import (
    exploration,
    exploration_sql,
    prediction,
    preparation,
    preparation_sql,
)
from fieldmark.session import settings
from fieldmark.sources.tables import read_table
from tests.comparing import assert_matches_sql, get_physical_plan

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
LOCATIONS_SCHEMA = "layer int, lat double, lon double, n bigint"


@pytest.fixture
def no_room_to_broadcast(monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)


def test_large_lookup_join_balances_hot_and_null_keys_across_partitions(
    spark, no_room_to_broadcast
):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    skewed_df = spark.range(9000).selectExpr("id", key_expr)
    lookup_df = spark.range(5000).selectExpr("id AS key", "id * 2 AS double_key")
    with settings(spark, NO_COALESCE_CONF):
        joined_df = joins.join_lookup(skewed_df, lookup_df, ["key"], ["id"])
        assert sorted(joined_df.collect(), key=lambda row: row.id) == sorted(
            skewed_df.join(lookup_df, "key", "left").collect(), key=lambda row: row.id
        )
        partition_sizes = dict(
            joined_df.groupBy(spark_partition_id()).count().collect()
        )
    assert max(partition_sizes.values()) < 9000 / 8 * 1.3


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (preparation.attach_site_covariates, preparation_sql.SITE_COVARIATES),
        (exploration.site_history_baseline, exploration_sql.SITE_HISTORY),
        (exploration.nearby_presence_baseline, exploration_sql.NEARBY_PRESENCE),
    ],
    ids=["sites", "history", "nearby"],
)
def test_salted_joins_match_sql(spark, awkward_tables, no_room_to_broadcast, job, sql):
    assert_matches_sql(job(spark, awkward_tables), sql, awkward_tables)


def test_running_totals_continue_across_range_partitions(spark):
    df = spark.range(3000).selectExpr(
        "if(id < 10, 'few', 'many') AS kind", "id", "id % 7 AS n"
    )
    with settings(spark, NO_COALESCE_CONF):
        actual = (
            with_running_totals(df, "kind", ["id"], ["n"]).toPandas().sort_values("id")
        )
    assert actual.n_so_far.tolist() == actual.groupby("kind").n.cumsum().tolist()
    assert actual.n_total.tolist() == actual.groupby("kind").n.transform("sum").tolist()


def test_counts_pairs_in_small_and_large_itemsets(spark):
    rng = np.random.default_rng(3)
    sizes = [*rng.integers(0, 9, 5000), 0, 40, 120, 120]
    itemsets = [rng.choice(120, size, replace=False).tolist() for size in sizes]
    expected = Counter(
        pair
        for items in itemsets
        for pair in itertools.combinations_with_replacement(sorted(items), 2)
    )
    actual_df = count_pairs(
        create_local_df(spark, zip(itemsets), "items array<int>").coalesce(2), 120
    )
    assert {(a, b): count for a, b, count in actual_df.collect()} == expected


def test_radius_sums_are_exact_in_dense_clusters(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "SPARSE_CELL_POINTS", 12)
    monkeypatch.setattr(neighbors, "DISTANCES_PER_LEVEL", 0)
    rng = np.random.default_rng(8)
    # A large cluster with a dense hotspot, a cluster on the antimeridian and a ring around the pole.
    clusters = [(40, -80, 0.15, 900), (40.1, -80.1, 1e-7, 100)]
    clusters += [(0, 180, 0.2, 150), (89.8, 0, 0.03, 50)]
    coords = np.concatenate(
        [rng.normal((lat, lon), stddev, (n, 2)) for lat, lon, stddev, n in clusters]
    )
    coords[-50:, 1] = rng.uniform(-180, 180, 50)
    coords[:, 1] = (coords[:, 1] + 180) % 360 - 180
    layers = rng.integers(0, 2, len(coords))
    counts = rng.integers(1, 9, len(coords))
    rows = zip(layers.tolist(), *coords.T.tolist(), counts.tolist())
    points_df = create_local_df(
        spark, rows, "layer int, lat double, lon double, n bigint"
    )

    lat, lon = np.radians(coords).T[:, :, None]
    haversines = np.sin((lat - lat.T) / 2) ** 2
    haversines += np.cos(lat) * np.cos(lat.T) * np.sin((lon - lon.T) / 2) ** 2
    is_neighbor = (2 * 6371 * np.arcsin(np.sqrt(haversines)) <= 25) & (
        layers[:, None] == layers
    )
    actual = neighbors.sum_within_radius(
        points_df, points_df, 25, "layer", ["n"]
    ).collect()
    assert {(row.lat, row.lon): row.n for row in actual} == dict(
        zip(map(tuple, coords), is_neighbor @ counts)
    )


def create_location_cluster_case(spark, size):
    """Return a DataFrame of clustered points and the expected sum of ``n`` within 25 km of each."""
    rng = np.random.default_rng(size)
    coords = rng.normal((40, -80), 0.15, (size, 2))
    counts = rng.integers(0, 9, size)
    lat, lon = np.radians(coords).T
    expected = {}
    for point, y, x in zip(map(tuple, coords), lat, lon):
        haversines = (
            np.sin((lat - y) / 2) ** 2
            + np.cos(lat) * np.cos(y) * np.sin((lon - x) / 2) ** 2
        )
        expected[point] = counts[2 * 6371 * np.arcsin(np.sqrt(haversines)) <= 25].sum()
    rows = zip(itertools.repeat(1), *coords.T.tolist(), counts.tolist())
    return create_local_df(spark, rows, LOCATIONS_SCHEMA), expected


def test_radius_search_does_not_materialize_point_pairs(spark, monkeypatch):
    original_materialize = neighbors.materialize
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(neighbors, "materialize", materialize_spy)
    points_df, expected = create_location_cluster_case(spark, 6000)
    actual_df = neighbors.sum_within_radius(points_df, points_df, 25, "layer", ["n"])
    assert {(row.lat, row.lon): row.n for row in actual_df.collect()} == expected
    assert max(df.count() for df in materialized_dfs) <= 2 * 6000
    assert "POWER" not in get_physical_plan(actual_df)


@pytest.mark.parametrize(
    "limit, value",
    [("TARGETS_PER_SEARCH", 40), ("DISTANCES_AT_ONCE", 0), ("SPARSE_CELL_POINTS", 12)],
)
def test_radius_sums_are_independent_of_search_limits(spark, monkeypatch, limit, value):
    monkeypatch.setattr(neighbors, limit, value)
    points_df, expected = create_location_cluster_case(spark, 300)
    actual_df = neighbors.sum_within_radius(points_df, points_df, 25, "layer", ["n"])
    assert {(row.lat, row.lon): row.n for row in actual_df.collect()} == expected


def test_radius_search_handles_nulls_duplicates_and_empty_inputs(spark):
    def compute_sums(targets, points):
        input_dfs = (
            create_local_df(spark, rows, LOCATIONS_SCHEMA) for rows in (targets, points)
        )
        return set(
            map(
                tuple,
                neighbors.sum_within_radius(*input_dfs, 25, "layer", ["n"]).collect(),
            )
        )

    rows_with_nulls = [(1, None, None, 1), (1, 40.0, None, 1), (None, 40.0, -80.0, 7)]
    points = [
        (1, 40.0, -80.0, 2),
        (1, 40.0, -80.0, 2),
        (1, 40.01, -80.0, None),
        *rows_with_nulls,
    ]
    points += [(1, 40.6, -80.0, 0), (3, 40.0, -80.0, 5)]
    targets = [
        (layer, lat, -80.0, None) for layer in (1, 2) for lat in (40.0, 40.3, 40.6)
    ] + rows_with_nulls
    assert compute_sums(targets, points) == {
        (1, 40, -80, 4),
        (1, 40.6, -80, 0),
        (None, 40, -80, 7),
    }
    assert compute_sums(targets, []) == compute_sums([], points) == set()


def test_deliveries_are_partially_deduplicated_before_shuffle(spark, small_tables):
    plan = get_physical_plan(
        latest_deliveries(read_table(spark, small_tables, "checklists"))
    )
    assert "row_number(), 1, Partial" in plan


def test_example_preparation_parses_once_without_shuffle_or_python_udfs(
    spark, small_tables
):
    lines_df = read_table(spark, small_tables, "labeled_lines")
    plan = get_physical_plan(
        records.filter_example_lines(records.classify_lines(lines_df))
    )
    assert "Exchange" not in plan
    assert "Python" not in plan
    fast_path_marker = "as array<double>)"
    full_parse_marker = "[eE]"
    assert plan.count(fast_path_marker) == plan.count(full_parse_marker) == 1


def test_stored_model_prediction_prunes_columns_and_traverses_trees_once(
    spark, small_tables
):
    plan = get_physical_plan(prediction.predict_boosted_trees(spark, small_tables))
    assert "Exchange" not in plan
    assert "species_counts" not in plan
    assert "county" not in plan
    assert plan.count("walk_trees(") == 1


@pytest.mark.parametrize(
    "rows, chars, fits", [(0, 1, True), (50, 10, True), (50, 100_000, False)]
)
def test_summary_size_is_checked_before_collecting(
    spark, monkeypatch, rows, chars, fits
):
    summary_df = spark.range(rows).selectExpr(
        "id AS `a.b`", f"repeat('x', {chars}) AS row"
    )
    original_to_arrow = type(summary_df).toArrow
    collected_tables = []

    def to_arrow_spy(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(summary_df), "toArrow", to_arrow_spy)
    monkeypatch.setattr("fieldmark.frames.SMALL_TABLE_BYTES", 10_000)
    actual_df = localize_if_small(summary_df)
    assert actual_df.isLocal() == fits
    assert sum(table.nbytes for table in collected_tables) <= 10_000
    assert (
        actual_df.schema == summary_df.schema
        and sorted(actual_df.collect()) == summary_df.collect()
    )
