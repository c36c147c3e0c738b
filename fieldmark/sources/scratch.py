"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

import logging
import tempfile
import uuid
import warnings

from pyspark.sql import DataFrame, SparkSession

from fieldmark.sources.folders import Location

log = logging.getLogger(__name__)

# Per-process fallback directory name, used in local mode when no checkpoint directory is set.
_APP_FOLDER = f"fieldmark-{uuid.uuid4().hex}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if sc.master.startswith("local"):
        return (shared_dir or f"file:{tempfile.gettempdir()}/{_APP_FOLDER}").rstrip("/")
    if not shared_dir:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    if shared_dir.startswith("file:"):
        warnings.warn(
            f"Every machine of the cluster must have {shared_dir} mounted", stacklevel=1
        )
    return shared_dir.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir``, defaulting to a unique, persistent path in the shared directory."""
    if output_dir is None:
        output_dir = f"{get_shared_folder(spark)}/fieldmark-output/{job_name}-{uuid.uuid4().hex[:12]}"
        log.info("Writing the output of %s to %s", job_name, output_dir)
    return str(output_dir)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory that is deleted on application exit."""
    scratch_dir = f"{get_shared_folder(spark)}/fieldmark-scratch/{uuid.uuid4().hex}"
    Location(spark, scratch_dir).create_folder(temporary=True)
    return f"{scratch_dir}/data"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``rows`` to a shared Parquet table and return a DataFrame that reads from it.

    This truncates the lineage: recovering from executor loss rereads narrow columns instead of
    rescanning the raw input, and all downstream actions see identical rows. ``compression``
    overrides the session's Parquet codec.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)
