"""DataFrame utilities shared by sources, operators and models."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SMALL_TABLE_ROWS = 100_000
SMALL_TABLE_BYTES = 32 << 20


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def named_struct(**columns: Column | str | int | float) -> Column:
    """Build a struct with the given fields. Non-Column values are treated as literals."""
    return struct(*(lit(value).alias(name) for name, value in columns.items()))


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, evaluating each expensive expression only once per row.

    During predicate pushdown, Catalyst inlines projected expressions into the filter, so filtering
    on a parsed value would repeat the parsing for every reference. Generator output cannot be
    inlined, so the columns are wrapped in a generator that yields exactly one row.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    generator = f"inline(array(struct({', '.join(map(quoted, columns))})))"
    return rows.withColumns(columns).selectExpr(
        *map(quoted, passthrough_columns), generator
    )


@contextmanager
def cached(
    rows: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost cache blocks are recomputed."""
    try:
        yield rows.persist(level)
    finally:
        rows.unpersist()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small local relation, which gives the planner a known size and launches no tasks."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a model. Raise ``ValueError`` above ``max_rows`` rows."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise ValueError(f"The {description} has more than {max_rows:,} rows")
    return collected


def localize_if_small(df: DataFrame) -> DataFrame:
    """Materialize a small DataFrame, such as a per-file summary, as a local relation.

    A DataFrame over the size limits is returned unchanged and stays distributed. Row count and byte
    size are checked on an executor, so data is sent to the driver only if it is within the limits.
    """
    if df.isLocal():
        return df
    limited_df = df.limit(SMALL_TABLE_ROWS + 1).selectExpr("struct(*) AS row")
    within_limits = f"""count(*) OVER () <= {SMALL_TABLE_ROWS}
        AND sum(octet_length(to_json(row))) OVER () <= {SMALL_TABLE_BYTES}"""
    size_checked_df = limited_df.selectExpr(f"if({within_limits}, row, NULL) AS row")
    arrow_table = size_checked_df.selectExpr(
        "row IS NULL AS withheld", "row.*"
    ).toArrow()
    if arrow_table.column(0).to_numpy().any():
        return df
    return df.sparkSession.createDataFrame(arrow_table.remove_column(0), df.schema)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small. Larger ones fall back to shuffle joins."""
    df = localize_if_small(df)
    return broadcast(df) if df.isLocal() else df
