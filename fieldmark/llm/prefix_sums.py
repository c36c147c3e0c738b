"""Compute exact global prefix sums without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from fieldmark.llm.lookups import unique_column_name
from fieldmark.sources.scratch import materialize


def with_prefix_sums(
    rows: DataFrame, order_by: Sequence[Column | str], **value_cols: Column
) -> DataFrame:
    """Add a struct per value column with its exclusive prefix sum (``before``) and ``total``.

    Rows are range-partitioned evenly on ``order_by``, splitting runs of equal keys if needed. Each
    prefix sum is the total of the preceding partitions plus a running sum within the partition.
    Range partitioning samples ``rows`` to choose boundaries, so the input should be materialized.
    """
    tiebreak_col, partition_col, sums_col = (
        unique_column_name(rows, prefix) for prefix in ("tie", "part", "sums")
    )
    partitioned_df = materialize(
        rows.withColumns({**value_cols, tiebreak_col: monotonically_increasing_id()})
        .repartitionByRange(*order_by, tiebreak_col)
        .withColumn(partition_col, spark_partition_id())
    )

    def exclusive_sum(name: str, window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(name).over(running_window) - col(name)

    # One row per partition, so the session's partition count bounds this window and the broadcast.
    offset_window = Window.orderBy(partition_col)
    total_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals_df = partitioned_df.groupBy(partition_col).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets_df = totals_df.select(
        partition_col,
        struct(
            *(
                exclusive_sum(name, offset_window).alias(f"before_{name}")
                for name in value_cols
            ),
            *(
                F.sum(name).over(total_window).alias(f"total_{name}")
                for name in value_cols
            ),
        ).alias(sums_col),
    )

    def prefix_sum(name: str) -> Column:
        local_sum = exclusive_sum(
            name, Window.partitionBy(partition_col).orderBy(*order_by, tiebreak_col)
        )
        return struct(
            (col(sums_col)[f"before_{name}"] + local_sum).alias("before"),
            col(sums_col)[f"total_{name}"].alias("total"),
        )

    return (
        partitioned_df.join(broadcast(offsets_df), partition_col)
        .withColumns({name: prefix_sum(name) for name in value_cols})
        .drop(tiebreak_col, partition_col, sums_col)
    )
