"""Exact running totals over groups that are too large for a single window partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from fieldmark.frames import broadcast_if_small
from fieldmark.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    group_column: str,
    order_by: Sequence[str],
    sum_columns: Sequence[str],
) -> DataFrame:
    """Add the inclusive running total ``<column>_so_far`` and ``<column>_total`` for each group.

    ``order_by`` must be unique within a group. Rows are range-partitioned and each partition is
    summed independently, so the group-wide window only processes one subtotal row per partition.
    Range partitioning samples ``df``, so it should be materialized or the output of a shuffle.
    """
    partitioned = materialize(
        df.repartitionByRange(group_column, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(group_column)
    offset_window = group_window.orderBy("_range")
    running_window = (
        Window.partitionBy(group_column, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    subtotals = partitioned.groupBy(group_column, "_range").agg(
        *(F.sum(name).alias(name) for name in sum_columns)
    )
    offsets = subtotals.select(
        group_column,
        "_range",
        *(
            (F.sum(name).over(offset_window) - col(name)).alias(f"_{name}")
            for name in sum_columns
        ),
        *(
            F.sum(name).over(group_window).alias(f"{name}_total")
            for name in sum_columns
        ),
    )
    return (
        partitioned.withColumns(
            {f"{name}_so_far": F.sum(name).over(running_window) for name in sum_columns}
        )
        .join(broadcast_if_small(offsets), [group_column, "_range"])
        .withColumns(
            {
                f"{name}_so_far": col(f"{name}_so_far") + col(f"_{name}")
                for name in sum_columns
            }
        )
        .drop("_range", *(f"_{name}" for name in sum_columns))
    )
