"""Input table schemas and readers. Each table is a file or directory ``<dir>/<name>.parquet``."""

import math

from pyspark.sql import DataFrame, SparkSession

from fieldmark.layout import CLIMATE_FEATURES, COVER_YEARS, FEATURES, EVENT_COLUMNS
from fieldmark.sources.folders import Location

LINES_SCHEMA = "file_name string, line_no bigint, line string"

_SITE_COLUMNS = (
    "loc_id",
    "latitude",
    "longitude",
    "pop00_sqmi",
    "housing_density",
    "housing_percent_vacant",
    "elev_gt",
    "elev_ned",
    "bcr",
    "bailey_ecoregion",
    "omernik_l3_ecoregion",
    "subnational2_code",
)

SCHEMAS = {
    "checklists": ", ".join(
        [
            "delivery_id bigint, received_at timestamp",
            *(f"{name} string" for name in EVENT_COLUMNS),
            "species_counts array<struct<species_no: int, tally: string>>",
            *(f"{name} string" for name in FEATURES if name not in EVENT_COLUMNS),
        ]
    ),
    "site_covariates": ", ".join(
        [
            *(f"{name} string" for name in _SITE_COLUMNS),
            *(f"cover_{year} array<string>" for year in COVER_YEARS),
            *(f"{name}_months array<string>" for name in CLIMATE_FEATURES),
        ]
    ),
    "labeled_lines": LINES_SCHEMA,
    "unlabeled_lines": LINES_SCHEMA,
    "result_lines": LINES_SCHEMA,
    "observed_lines": "line_no bigint, line string",
    "dictionary_lines": "file_no bigint, line_no bigint, line string",
    "model_nodes": (
        "node_id bigint, model_name string, tree_no int, tree_weight double, is_root boolean, "
        "feature_slot int, threshold double, categories array<double>, left_id bigint, "
        "right_id bigint, prediction double"
    ),
    "model_weights": "model_name string, feature_slot int, weight double",
}

_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 192 << 10


def table_path(tables_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``tables_dir``."""
    return f"{tables_dir}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read an input table, applying ``repartition_small_file`` if ``spread`` is set."""
    path = table_path(tables_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return repartition_small_file(df, path) if spread else df


def repartition_small_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` if its source is one small Parquet file that would leave most cores idle.

    Intended for jobs whose per-row compute cost far exceeds the shuffle cost. Larger inputs are
    returned without a shuffle.
    """
    spark = df.sparkSession
    if (source := Location(spark, path)).is_folder():
        return df
    size_bytes = source.size()
    scan_tasks = min(source.row_groups(), math.ceil(size_bytes / _MIN_SPLIT_BYTES))
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    return df.repartition(num_partitions) if num_partitions > 2 * scan_tasks else df


def stream_table(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    path = table_path(tables_dir, name)
    # The file stream source requires a directory or glob, so match a single file with a glob.
    source = (
        path
        if Location(spark, path).is_folder()
        else table_path(tables_dir, f"{{{name}}}")
    )
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    return reader.parquet(source)
