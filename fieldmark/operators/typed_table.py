"""Convert wide-format files to a Parquet table with one named, typed column per field."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, make_valid_utf8, try_divide, when

from fieldmark.frames import quoted, create_local_df, union_all
from fieldmark.functions.lines import is_record
from fieldmark.functions.values import parse_doubles_arrow, is_missing, to_exact_int
from fieldmark.sources.dictionary import Field

# Spark assembles rows one value at a time, which is slow once the columns exceed the CPU cache.
COLUMNS_PER_SCAN = 128

_PARTIAL_SUMMARY_SCHEMA = "field_no int, rows bigint, values bigint, lowest double, highest double, total double"


def parse_typed_records(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse each record into a typed row. Missing values and values of the wrong type become null.

    Numeric parsing is vectorized over each batch of lines. One parsing expression per column would
    take longer to compile than most inputs take to load, and a loop over the fields is interpreted.
    """
    string_positions = [
        field.position for field in fields if field.data_type == "string"
    ]
    string_indices = {
        position: index for index, position in enumerate(string_positions)
    }

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_parse_line_batch(batch["line"], string_positions) for batch in batches)

    def extract_int_or_string(field: Field) -> Column:
        if field.data_type == "int":
            return to_exact_int(get("_numbers", field.position))
        text = get("_texts", string_indices[field.position])
        return when(~is_missing(text), text)

    records = lines.filter(is_record("line")).select(
        make_valid_utf8("line").alias("line")
    )
    non_double_columns = {
        f"_{f.position}": extract_int_or_string(f)
        for f in fields
        if f.data_type != "double"
    }
    schema = "_numbers array<double>, _texts array<string>"
    parsed_df = records.mapInArrow(parse_batches, schema).withColumns(
        non_double_columns
    )

    def build_select_expr(field: Field) -> str:
        template = "get(_numbers, {})" if field.data_type == "double" else "_{}"
        return f"{template.format(field.position)} AS {quoted(field.column)}"

    # Build the projection in one SQL statement to avoid thousands of calls into the JVM.
    columns = (
        ", ".join(map(build_select_expr, fields)).replace("{", "{{").replace("}", "}}")
    )
    return lines.sparkSession.sql(f"SELECT {columns} FROM {{parsed}}", parsed=parsed_df)


def _parse_line_batch(
    lines: pa.Array, string_positions: Sequence[int]
) -> pa.RecordBatch:
    """Parse each line's fields as numbers, and extract the raw values at ``string_positions``."""
    split_lines = pc.split_pattern(lines, ",")
    offsets = split_lines.offsets.to_numpy()
    # About 80% of fields are "0", so dictionary-encode to parse each distinct value only once.
    encoded = split_lines.values.dictionary_encode()
    numbers = parse_doubles_arrow(encoded.dictionary).take(encoded.indices)

    indices = offsets[:-1, None] + np.array(string_positions, np.int64)
    is_out_of_bounds = indices >= offsets[1:, None]
    strings = split_lines.values.take(
        pa.array(indices.ravel(), mask=is_out_of_bounds.ravel())
    )
    string_offsets = np.arange(len(offsets), dtype=np.int32) * len(string_positions)
    return pa.record_batch(
        {
            "_numbers": pa.ListArray.from_arrays(offsets, numbers),
            "_texts": pa.ListArray.from_arrays(string_offsets, strings),
        }
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile each column of a wide table: row and non-null counts, and min/max/mean if numeric."""
    columns_df = create_local_df(
        df.sparkSession,
        [(position, *column) for position, column in enumerate(df.dtypes)],
        "field_no int, column_name string, data_type string",
    )
    aggregates = {
        "min_value": F.min("lowest"),
        "max_value": F.max("highest"),
        "mean_value": try_divide(F.sum("total"), F.sum("values")),
    }
    summary_df = (
        union_all(_partial_summaries(df))
        .groupBy("field_no")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("values").alias("filled"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
    )
    is_numeric = col("data_type") != "string"
    return (
        columns_df.join(summary_df, "field_no", "left")
        .fillna(0, ["row_count", "filled"])
        .withColumns({name: when(is_numeric, col(name)) for name in aggregates})
    )


def _partial_summaries(df: DataFrame) -> Iterator[DataFrame]:
    """Yield per-partition statistics for each chunk of columns. Each column is read only once."""
    # Represent strings by their length, which is numeric and preserves nulls.
    exprs = [
        (
            f"double(octet_length({quoted(name)}))"
            if dtype == "string"
            else f"double({quoted(name)})"
        )
        for name, dtype in df.dtypes
    ]
    for start in range(0, len(exprs), COLUMNS_PER_SCAN):
        chunk_sql = ", ".join(exprs[start : start + COLUMNS_PER_SCAN])
        yield (
            df.selectExpr(f"array({chunk_sql}) AS cells")
            .mapInArrow(_summarize_partition, _PARTIAL_SUMMARY_SCHEMA)
            .withColumn("field_no", col("field_no") + start)
        )


def _summarize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Summarize a partition as one row per column. As in Spark, NaN is the largest value."""
    row_count, non_null_counts, mins, maxes, sums = 0, 0, np.nan, -np.inf, 0.0
    for batch in filter(len, batches):
        flattened = batch["cells"].flatten()
        values, is_not_null = (
            array.to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            for array in (flattened, flattened.is_valid())
        )
        row_count += len(batch)
        non_null_counts += is_not_null.sum(axis=0)
        mins = np.fmin(mins, np.fmin.reduce(values, axis=0))
        with np.errstate(over="ignore", invalid="ignore"):
            maxes = np.maximum(
                maxes, values.max(axis=0, where=is_not_null, initial=-np.inf)
            )
            sums += values.sum(axis=0, where=is_not_null)
    if row_count:
        stats = {"lowest": mins, "highest": maxes, "total": sums}
        yield pa.record_batch(
            {
                "field_no": np.arange(len(non_null_counts), dtype=np.int32),
                "rows": np.full(len(non_null_counts), row_count),
                "values": non_null_counts,
                **{
                    name: pa.array(stat, mask=non_null_counts == 0)
                    for name, stat in stats.items()
                },
            }
        )
