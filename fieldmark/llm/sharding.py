"""Split rows into contiguous shards of nearly equal byte size using a global prefix sum.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    greatest,
    least,
    lit,
    octet_length,
)

from fieldmark.llm.lookups import unique_column_name
from fieldmark.llm.prefix_sums import with_prefix_sums
from fieldmark.sources.folders import publish_table
from fieldmark.sources.scratch import materialize

RECORD_OVERHEAD_BYTES = 16


def record_bytes(text: Column) -> Column:
    """Return a document's stored size: its UTF-8 byte length (0 if null) plus a fixed overhead."""
    return coalesce(octet_length(text), lit(0)).cast("long") + RECORD_OVERHEAD_BYTES


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's consecutive index within its shard, both zero-based.

    Rows are sorted by ``order_by`` and split at evenly spaced byte offsets. Each row goes to the
    shard containing its midpoint, so no shard deviates from the target size by more than the
    largest row. With very few or very large rows, some shards stay empty.

    Null sizes count as 0 and null keys sort first. Tied and duplicate rows each get their own slot
    and may be split across shards. Empty input returns no rows. All columns are carried through
    two shuffles, so pass only those that are needed. Existing ``shard`` and ``slot`` columns are
    overwritten.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    size_col, offset_col, index_col, min_slot_col = (
        unique_column_name(df, s) for s in ("own", "offset", "index", "first")
    )
    with_sizes = materialize(
        df.withColumn(size_col, coalesce(size.cast("long"), lit(0)))
    )
    with_offsets = with_prefix_sums(
        with_sizes, order_by, **{offset_col: col(size_col), index_col: lit(1)}
    )

    # Double the offsets to keep midpoints integral. Use decimal, as bytes * shards may overflow.
    midpoint = (2 * col(offset_col)["before"] + col(size_col)).cast("decimal(20, 0)")
    end_offset = greatest(2 * col(offset_col)["total"], lit(1))
    shard = call_function("div", midpoint * num_shards, end_offset)
    sharded = with_offsets.withColumns(
        {
            "shard": least(shard, lit(num_shards - 1)).cast("int"),
            "slot": col(index_col)["before"],
        }
    )
    min_slot_by_shard = sharded.groupBy("shard").agg(F.min("slot").alias(min_slot_col))
    return (
        sharded.join(broadcast(min_slot_by_shard), "shard")
        .withColumn("slot", col("slot") - col(min_slot_col))
        .drop(size_col, offset_col, index_col, min_slot_col)
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Publish the output of ``assign_shards`` as Parquet, partitioned by shard.

    Reading a partition's files in filename order yields its slots in order. Tasks write equal
    ranges of slots, so a shard may be larger than any one task could write.
    """
    sorted_df = sharded.orderBy("shard", "slot")
    return publish_table(sorted_df, path, partition_by="shard")
