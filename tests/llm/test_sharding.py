"""Test shard assignment against a reference based on a global cumulative sum."""

import re
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from fieldmark.llm import queries_sql
from fieldmark.llm.queries import document_shards
from fieldmark.llm.sharding import assign_shards, write_shards
from fieldmark.session import settings
from tests.comparing import assert_matches_sql, get_physical_plan
from tests.llm.corpus import read_rows, write_table

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def read_slots_by_file(shard_dir):
    files = sorted(shard_dir.glob("*.parquet"))
    return [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]


def test_shards_are_balanced_and_slots_are_contiguous(spark, medium_tables):
    with settings(spark, NO_COALESCE_CONF):
        result_df = document_shards(spark, medium_tables)
        result_pdf = result_df.toPandas()
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))
    assert sorted(result_pdf.shard.unique()) == list(range(40))
    for _, shard in result_pdf.groupby("shard"):
        assert (
            abs(shard["size"].sum() - result_pdf["size"].sum() / 40)
            <= result_pdf["size"].max()
        )
        assert sorted(shard.slot) == list(range(len(shard)))


def test_edge_case_rows_match_reference_sql(spark, small_tables, tmp_path):
    rows = [
        (row["doc_id"], row["text"]) for row in read_rows(small_tables, "documents")
    ]
    rows += [
        (None, "é😀"),
        (-1, None),
        (-2, ""),
        (-3, "long " * 50_000),
        *[rows[5]] * 100,
    ]
    tables = write_table(tmp_path, "documents", rows, ("size", "shard", "slot"))
    with settings(spark, NO_COALESCE_CONF):
        result_df = document_shards(spark, tables).drop("text_crc32")
        assert_matches_sql(result_df, queries_sql.DOCUMENT_SHARDS, tables)


def test_duplicate_rows_are_sharded_evenly_and_written_in_order(spark, tmp_path):
    df = spark.range(1200).selectExpr(
        "7 AS key", "'x' AS shard", "'y' AS _part_0", "1 AS `a.b`"
    )
    with settings(spark, NO_COALESCE_CONF):
        sharded_df = assign_shards(df, 6, lit(10**15), ["key"])
        written_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert Counter(map(tuple, written_df.select("shard", "_part_0").collect())) == {
        (shard, "y"): 200 for shard in range(6)
    }
    assert sum(read_slots_by_file(tmp_path / "shards" / "shard=3"), []) == list(
        range(200)
    )


def test_large_shard_is_written_by_multiple_tasks(spark, tmp_path):
    with settings(spark, NO_COALESCE_CONF):
        write_shards(
            assign_shards(spark.range(4000), 1, lit(1), ["id"]), str(tmp_path / "all")
        )
    slots_by_file = read_slots_by_file(tmp_path / "all" / "shard=0")
    assert sum(slots_by_file, []) == list(range(4000))
    assert max(map(len, slots_by_file)) < 1000
