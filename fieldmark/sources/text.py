"""Read and write text files as ``(file_name, line_no, line)`` DataFrames.

Spark writes each logical file as a directory of ordered ``part-*`` files. The reader treats that
directory as a single file, so neither writing nor scoring needs to coalesce to one partition.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substr,
    translate,
    url_decode,
    when,
)

from fieldmark.frames import broadcast_if_small, localize_if_small, create_local_df
from fieldmark.layout import EVENT_ID, HEADER_TOKEN
from fieldmark.sources.folders import Location
from fieldmark.sources.scratch import materialize
from fieldmark.sources.tables import LINES_SCHEMA

INPUT_FORMATS = ("text", "parquet")
RESULT_HEADER = f"{HEADER_TOKEN},PREDICTION"

_NAME_PREFIX = "file_name="
_SCHEME_AND_HOST = r"^[\w+.-]+:(//[^/]*)?"

# Markers, checksums, and temporary or backup paths that writers create next to their output.
_METADATA_PATH_PATTERN = re.compile(
    r"(/_SUCCESS|/_temporary|\.crc|\.moving|\.(staging|replaced)-\w+)$"
)


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read all text files under ``path``, compressed or not, into a single ``line`` column."""
    return (
        spark.read.schema("line string")
        .option("recursiveFileLookup", True)
        .text(str(path))
    )


def read_lines(
    spark: SparkSession,
    path: str,
    input_format: str = "text",
    parse: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Scan ``path`` once and materialize its lines with their file names and line numbers.

    ``input_format`` is one of:

    * ``text``: plain text lines, numbered from 1.
    * ``parquet``: a table of ``line_no``, ``line`` and ``file_name`` (optional for a single file).

    ``parse`` may replace ``line`` with only the fields the caller needs, to reduce the materialized
    size. It must preserve every row and all other columns.
    """
    if input_format not in INPUT_FORMATS:
        raise ValueError(
            f"The input form must be one of {', '.join(INPUT_FORMATS)}, not {input_format!r}"
        )
    root = Location(spark, path)
    if input_format == "parquet":
        lines_df = spark.read.schema(LINES_SCHEMA).parquet(str(path))
        return materialize(parse(lines_df.fillna({"file_name": root.name})))
    raw_df = scan_text(spark, path).select(
        col("_metadata.file_path").alias("_path"),
        col("_metadata.file_block_start").alias("_start"),
        monotonically_increasing_id().alias("_row"),
        "line",
    )
    return _assign_line_numbers(materialize(parse(raw_df)), root)


def find_empty_and_hidden_files(
    spark: SparkSession, path: str
) -> tuple[DataFrame, list[str]]:
    """Return a ``file_name`` DataFrame of empty files and a list of hidden paths.

    ``read_lines`` silently omits both. Spark skips files whose names start with ``_`` or a dot.
    """
    root = Location(spark, path)
    skipped = [(uri, size) for uri, size in root.walk() if not size]
    empty_files_df = create_local_df(
        spark, [(uri,) for uri, size in skipped if size == 0], "uri string"
    )
    hidden_paths = [
        uri
        for uri, size in skipped
        if size is None and not _METADATA_PATH_PATTERN.search(uri)
    ]
    return (
        empty_files_df.select(_logical_file_name(col("uri"), root).alias("file_name")),
        hidden_paths,
    )


def _assign_line_numbers(lines_df: DataFrame, root: Location) -> DataFrame:
    """Assign line numbers from cumulative row counts per file split, without sorting the lines."""
    part_no = regexp_extract("_path", r"/part-(\d+)[^/]*$", 1).try_cast("bigint")
    cumulative_window = Window.partitionBy("file_name").orderBy(
        part_no, "_path", "_start"
    )
    line_offset = F.sum("lines").over(cumulative_window) - col("lines")
    splits_df = localize_if_small(
        lines_df.groupBy("_path", "_start")
        .agg(count("*").alias("lines"), F.min("_row").alias("first_row"))
        .withColumn("file_name", _logical_file_name(col("_path"), root))
        .withColumn("_shift", line_offset + 1 - col("first_row"))
        .drop("lines", "first_row")
    )
    numbered_df = lines_df.join(
        broadcast_if_small(splits_df), ["_path", "_start"]
    ).select(
        "file_name",
        (col("_row") + col("_shift")).alias("line_no"),
        *lines_df.drop("_path", "_start", "_row").columns,
    )
    # With too many splits to broadcast, materialize the join so its shuffle runs only once.
    return numbered_df if splits_df.isLocal() else materialize(numbered_df)


def _logical_file_name(uri: Column, root: Location) -> Column:
    """Map a physical file URI to its logical file name, relative to ``root``."""
    root_path = regexp_replace(lit(str(root)), _SCHEME_AND_HOST, "")
    path = _unescape(
        regexp_replace(uri, rf"{_SCHEME_AND_HOST}|/part-(\w-)?\d{{5}}[^/]*$", "")
    )
    relative_path = substr(path, length(root_path) + 2)
    partition_value = _unescape(substr(relative_path, lit(len(_NAME_PREFIX) + 1)))
    return (
        when(path == root_path, root.name)
        .when(~path.startswith(root_path), path)
        .when(relative_path.startswith(_NAME_PREFIX), partition_value)
        .otherwise(relative_path)
    )


def _unescape(text: Column) -> Column:
    return url_decode(replace(text, lit("+"), lit("%2B")))


def _sanitize_line() -> Column:
    """Return ``line`` with nulls replaced by empty strings and line breaks by spaces."""
    text = coalesce("line", lit(""))
    has_line_break = text.contains("\n") | text.contains("\r")
    return when(has_line_break, translate(text, "\r\n", "  ")).otherwise(text)


def write_text(lines_df: DataFrame, path: str, compression: str = "none") -> None:
    """Write the ``line`` column as text files, with no shuffle and no ordering guarantee."""
    lines_df.select(_sanitize_line()).write.text(str(path), compression)


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write one logical text file per ``file_name``, readable by ``read_lines``.

    File names become partition directory names, so they must not be empty or too long.
    """
    sorted_df = lines_df.orderBy("file_name", "line_no").select(
        "file_name", _sanitize_line()
    )
    sorted_df.write.partitionBy("file_name").text(str(path))


def write_result_file(
    predictions_df: DataFrame,
    path: str,
    sort_cols: Sequence[str],
    prediction_col: str = "prediction",
) -> None:
    """Write a header and one ``id,prediction`` line per row, as part files sorted by ``sort_cols``.

    Predictions are written as integers because the scorer compares them as strings.
    """
    line = concat_ws(",", EVENT_ID, col(prediction_col).cast("int"))
    body_df = predictions_df.select(
        lit(1).alias("section"), *sort_cols, line.alias("line")
    )
    header_df = predictions_df.sparkSession.range(0, 1, 1, 1).select(
        lit(0).alias("section"), lit(RESULT_HEADER).alias("line")
    )
    output_df = body_df.unionByName(header_df, allowMissingColumns=True)
    output_df.orderBy("section", *sort_cols).select("line").write.text(str(path))
