"""Exact top-k inner product search using cover trees over blocks of queries and data.

Both sides are hash-partitioned into blocks of bounded size, so neither is broadcast or collected.
Each pair of blocks runs one dual-tree search that emits ``k`` rows per query, and a ranking window
merges the results.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from fieldmark.llm.batches import lists_to_matrix
from fieldmark.llm.cover_tree import CoverTree, DualTreeSearch
from fieldmark.sources.scratch import materialize

DATA_LEAF_SIZE = 128
QUERY_LEAF_SIZE = 64

_HITS_SCHEMA = pa.schema(
    dict.fromkeys(("query_row", "query_id", "id", "score"), pa.int64())
)


def top_k_by_inner_product(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    block_rows: int = 8192,
) -> DataFrame:
    """Return the top ``k`` rows of ``data`` per query: ``query_id``, ``rank``, ``key``, ``score``.

    Both tables need an integer ``key`` and an integer ``vector``. Ranks start at 1, ties go to the
    smaller key, and a query with fewer than ``k`` candidates gets them all. Rows with the query's
    own key or a different vector length are excluded. Scores are clamped to the long range.

    Rows with a null key, vector or vector component are skipped. Duplicate data rows are ranked
    separately, and duplicate queries each get their own results. Empty input returns no rows, and
    other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def prepare_vectors(df: DataFrame) -> tuple[DataFrame, int]:
        df = df.select(
            col(key).cast("long").alias("id"),
            col(vector).cast("array<long>").alias("vector"),
        )
        valid_df = df.filter(isnotnull("id") & forall("vector", isnotnull))
        indexed_df = materialize(
            valid_df.withColumn("row", monotonically_increasing_id())
        )
        return indexed_df, max(1, math.ceil(indexed_df.count() / block_rows))

    def assign_block(num_blocks: int) -> Column:
        return pmod(xxhash64("row"), lit(num_blocks)).cast("int")

    def explode_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0), lit(num_blocks - 1)))

    def group_by_block_pair(df: DataFrame, query_block: Column, data_block: Column):
        group_keys = {
            "query_block": query_block,
            "data_block": data_block,
            "length": size("vector"),
        }
        return df.withColumns(group_keys).groupBy(*group_keys)

    def search_block_pair(query_table: pa.Table, data_table: pa.Table) -> pa.Table:
        if not len(query_table) or not len(data_table):
            return _HITS_SCHEMA.empty_table()
        data_table = data_table.sort_by("id")
        result = DualTreeSearch(
            CoverTree(lists_to_matrix(query_table["vector"]), QUERY_LEAF_SIZE),
            query_table["id"].to_numpy(),
            CoverTree(lists_to_matrix(data_table["vector"]), DATA_LEAF_SIZE),
            data_table["id"].to_numpy(),
            k,
        )
        hit_indices = np.nonzero(result.places >= 0)
        query_columns = query_table.select(["row", "id"]).take(hit_indices[0]).columns
        hit_columns = [
            data_table["id"].take(result.places[hit_indices]),
            result.scores[hit_indices],
        ]
        return pa.table([*query_columns, *hit_columns], _HITS_SCHEMA)

    (queries, num_query_blocks), (data, num_data_blocks) = prepare_vectors(
        queries
    ), prepare_vectors(data)
    hits = (
        group_by_block_pair(
            queries, assign_block(num_query_blocks), explode_blocks(num_data_blocks)
        )
        .cogroup(
            group_by_block_pair(
                data, explode_blocks(num_query_blocks), assign_block(num_data_blocks)
            )
        )
        .applyInArrow(
            search_block_pair, ", ".join(f"{name} long" for name in _HITS_SCHEMA.names)
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_row").orderBy(desc("score"), "id")
    )
    ranked = hits.select("query_id", rank.alias("rank"), col("id").alias(key), "score")
    return ranked.filter(col("rank") <= k)
