"""Tests that lookup joins return the same rows with and without broadcasting."""

import pytest
from pyspark.sql.functions import col

from fieldmark.frames import create_local_df
from fieldmark.llm import lookups
from tests.comparing import get_physical_plan


@pytest.mark.parametrize(
    ("room", "join"), [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_threshold(spark, monkeypatch, room, join):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", room)
    lookup_df = create_local_df(
        spark, [(1, "one"), (None, "none")], "key int, name string"
    )
    df = create_local_df(spark, zip([1, 1, 2, None]), "id int")
    df = df.selectExpr("id", "'old' AS Name", "7 AS key", "8 AS _match_0")
    joined_df = lookups.join_lookup(df, lookup_df, key=col("id"))
    assert join in get_physical_plan(joined_df)
    expected = [(None, "none"), (1, "one"), (1, "one"), (2, None)]
    assert joined_df.orderBy("id").collect() == [(*row, 7, 8) for row in expected]


def test_full_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(lookups, "FILTER_WORDS", 64)
    candidates = lookups.apply_bloom_filter(
        spark.range(9000), spark.range(500), "id"
    ).collect()
    assert {row.id for row in candidates} >= set(range(500)) and len(candidates) < 1500
