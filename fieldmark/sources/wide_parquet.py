"""Write very wide, flat DataFrames as standard Parquet files.

Spark's Parquet writer calls every column's encoder for every row. With over a thousand columns the
encoders no longer fit in the CPU cache, and writing dominates load time. Here each task uses Arrow
to encode column by column instead. Spark still writes and commits the bytes, so any supported file
system works and task retries cannot duplicate rows.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from fieldmark.frames import quoted, create_local_df
from fieldmark.sources.folders import Location

# Each task buffers one unencoded row group and one encoded file in memory.
ROW_GROUP_BYTES = 96 << 20
FILE_BYTES = 16 << 20

# Parquet's trailing magic bytes. The text writer appends them as each file's only line separator.
_PARQUET_MAGIC = "PAR1"


def write_wide_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` to the new directory ``path``, readable by ``spark.read.parquet``."""
    spark = df.sparkSession
    schema = to_arrow_schema(df.schema)
    names_by_type = {}
    for name, dtype in df.dtypes:
        names_by_type.setdefault(dtype, []).append(name)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_groups = _iter_row_groups(batches, names_by_type, schema)
        for first_group in row_groups:
            yield pa.record_batch(
                {
                    "file": [
                        _serialize_next_file(chain([first_group], row_groups), schema)
                    ]
                }
            )

    # One array per data type transfers to Python much faster than individual columns.
    packed_df = df.selectExpr(
        *(
            f"array({', '.join(map(quoted, names))}) AS {quoted(dtype)}"
            for dtype, names in names_by_type.items()
        )
    )
    # The first task always writes a file, so give it a valid schema-only one.
    schema_only_df = create_local_df(
        spark, [(_serialize_next_file([], schema),)], "file binary"
    )
    files_df = schema_only_df.union(
        packed_df.mapInArrow(encode_partition, "file binary")
    )
    writer = files_df.select(col("file").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(str(path), compression="none", lineSep=_PARQUET_MAGIC)
    for name in Location(spark, path).entries():
        if name.endswith(".txt"):
            Location(spark, f"{path}/{name}").rename(
                f"{name.removesuffix('.txt')}.parquet"
            )


def _iter_row_groups(
    batches: Iterable[pa.RecordBatch],
    names_by_type: Mapping[str, Sequence[str]],
    schema: pa.Schema,
) -> Iterator[pa.Table]:
    """Unpack per-type arrays into columns and yield tables of about ``ROW_GROUP_BYTES``."""
    buffered_batches, buffered_bytes = [], 0
    for batch in filter(len, batches):
        row_count, columns = len(batch), {}
        for dtype, names in names_by_type.items():
            values = batch[dtype].flatten()
            column_major = values.take(
                np.arange(len(values)).reshape(row_count, -1).T.ravel()
            )
            for index, name in enumerate(names):
                columns[name] = column_major.slice(index * row_count, row_count)
        buffered_batches.append(
            pa.record_batch([columns[name] for name in schema.names], schema=schema)
        )
        buffered_bytes += batch.nbytes
        if buffered_bytes >= ROW_GROUP_BYTES:
            yield pa.Table.from_batches(buffered_batches)
            buffered_batches, buffered_bytes = [], 0
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def _serialize_next_file(row_groups: Iterable[pa.Table], schema: pa.Schema) -> bytes:
    """Serialize row groups to Parquet until ``FILE_BYTES`` is reached, omitting trailing magic."""
    sink = pa.BufferOutputStream()
    with pq.ParquetWriter(
        sink, schema, compression="zstd", store_schema=False
    ) as writer:
        for row_group in row_groups:
            writer.write_table(row_group)
            if sink.tell() >= FILE_BYTES:
                break
    return sink.getvalue()[: -len(_PARQUET_MAGIC)].to_pybytes()
