"""Read corpus tables from ``<folder>/<name>.parquet``, either a Parquet file or a directory."""

from pyspark.sql import DataFrame, SparkSession

from fieldmark.sources.tables import repartition_small_file, table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings``, partitioned to use all cores."""
    path = table_path(tables_dir, name)
    return repartition_small_file(spark.read.parquet(path), path)
