"""Load wide text files into a typed Parquet table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldmark.frames import localize_if_small
from fieldmark.operators.typed_table import describe_columns, parse_typed_records
from fieldmark.session import settings
from fieldmark.sources.dictionary import Field
from fieldmark.sources.folders import publishing, require_path
from fieldmark.sources.text import scan_text
from fieldmark.sources.wide_parquet import write_wide_parquet

# Column names may differ only in case, and the default Arrow batch size of 10,000 rows would use
# 130 MB per task.
_WIDE_TABLE_SETTINGS = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
}


def load_files(
    spark: SparkSession,
    input_path: str,
    fields: Sequence[Field],
    output: str,
    *,
    replace: bool = False,
) -> DataFrame:
    """Load the comma-separated files under ``input_path``. See ``load_lines``."""
    require_path(spark, input_path, "Input")
    return load_lines(scan_text(spark, input_path), fields, output, replace=replace)


def load_lines(
    lines_df: DataFrame, fields: Sequence[Field], output: str, *, replace: bool = False
) -> DataFrame:
    """Write the records as typed Parquet, then read the table back and return a column summary.

    The table is published in full and never appended to, so a rerun cannot duplicate rows.
    """
    spark = lines_df.sparkSession
    with settings(spark, _WIDE_TABLE_SETTINGS):
        typed_df = parse_typed_records(lines_df, fields)
        with publishing(spark, output, replace) as staging_dir:
            write_wide_parquet(typed_df, staging_dir)
        return localize_if_small(describe_columns(spark.read.parquet(str(output))))
