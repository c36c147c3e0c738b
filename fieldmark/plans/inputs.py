"""Readers for the two views of the checklist feed that most jobs use as input."""

from pyspark.sql import DataFrame, SparkSession

from fieldmark.operators.examples import build_examples, filter_usable_rows
from fieldmark.sources.tables import read_table


def read_examples(
    spark: SparkSession, tables: str, species: int, spread: bool = False
) -> DataFrame:
    """Read the checklists that have usable ``features`` and a ``label`` for the species."""
    return build_examples(read_table(spark, tables, "checklists", spread), species)


def read_usable(spark: SparkSession, tables: str, spread: bool = False) -> DataFrame:
    """Read the checklists that have usable ``features``, whether or not they are labeled."""
    return filter_usable_rows(read_table(spark, tables, "checklists", spread))
