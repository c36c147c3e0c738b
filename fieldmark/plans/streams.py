"""Streaming jobs over a folder of tables.

Each job processes the available files, stops, and returns its stored result. Rerunning with the
same ``output`` resumes the stream and processes only new files. To run a job continuously, start
it from ``fieldmark.streaming`` with a trigger interval.
"""

from pyspark.sql import DataFrame, SparkSession

from fieldmark.layout import DEFAULT_SPECIES
from fieldmark.models.stored import StoredEnsemble
from fieldmark.sources.scratch import resolve_output_folder
from fieldmark.sources.tables import stream_table
from fieldmark.streaming import examples, predictions, presence, scores


def stream_prepare_examples(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    species: int = DEFAULT_SPECIES,
) -> DataFrame:
    """Incrementally build the examples table from incoming wide lines, parsing each only once."""
    lines = stream_table(spark, tables, "labeled_lines")
    output = resolve_output_folder(spark, output, "example-stream")
    return examples.prepare_examples(lines, output, species).finish()


def stream_predict_checklists(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    species: int = DEFAULT_SPECIES,
) -> DataFrame:
    """Predict presence for incoming checklists and flag sightings that no model predicted."""
    checklists = stream_table(spark, tables, "checklists")
    ensemble = StoredEnsemble.read(spark, tables)
    output = resolve_output_folder(spark, output, "prediction-stream")
    return predictions.predict_checklists(
        checklists, ensemble, output, species
    ).finish()


def stream_accuracy_monitor(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    species: int = DEFAULT_SPECIES,
) -> DataFrame:
    """Monitor stored ensemble accuracy over a four-week sliding window to show when to retrain."""
    checklists = stream_table(spark, tables, "checklists")
    ensemble = StoredEnsemble.read(spark, tables)
    output = resolve_output_folder(spark, output, "accuracy-stream")
    return predictions.monitor_accuracy(checklists, ensemble, output, species).finish()


def stream_daily_presence(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    species: int = DEFAULT_SPECIES,
) -> DataFrame:
    """Maintain daily presence counts per region, handling late checklists and corrections."""
    checklists = stream_table(spark, tables, "checklists")
    output = resolve_output_folder(spark, output, "presence-stream")
    return presence.daily_presence(checklists, output, species).finish()


def stream_score_results(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain a running score per result file as result and ground truth lines arrive."""
    streams = (
        stream_table(spark, tables, name) for name in ("result_lines", "observed_lines")
    )
    return scores.score_results(
        *streams, resolve_output_folder(spark, output, "score-stream")
    ).finish()
