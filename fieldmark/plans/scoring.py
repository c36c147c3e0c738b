"""Jobs that validate, score, compare and combine result files."""

from pyspark.sql import DataFrame, SparkSession

from fieldmark.layout import EVENT_ID
from fieldmark.operators import breakdown, comparison, scoring
from fieldmark.operators.scoring import ResultFiles
from fieldmark.sources.folders import publishing
from fieldmark.sources.scratch import materialize, resolve_output_folder
from fieldmark.sources.tables import read_table
from fieldmark.sources.text import write_result_file


def _read_results_and_truth(
    spark: SparkSession, tables: str
) -> tuple[ResultFiles, ResultFiles]:
    return (
        ResultFiles(read_table(spark, tables, "result_lines")),
        ResultFiles.truth(read_table(spark, tables, "observed_lines")),
    )


def score_results(spark: SparkSession, tables: str) -> DataFrame:
    """Score each result file against the ground truth by line position, rejecting invalid files."""
    return scoring.score_in_step(
        *(files.renumbered() for files in _read_results_and_truth(spark, tables))
    )


def score_results_by_id(spark: SparkSession, tables: str) -> DataFrame:
    """Score result files by joining to the ground truth on event id, regardless of line order."""
    return scoring.score_by_id(*_read_results_and_truth(spark, tables))


def align_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Join each file's predictions to the ground truth on ids that are unique on both sides."""
    return scoring.matched_ids(*_read_results_and_truth(spark, tables))


def score_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each file's accuracy over its aligned predictions, comparing values as strings."""
    counts = (
        align_predictions(spark, tables)
        .groupBy("file_name")
        .agg(*scoring.score_counts())
    )
    return scoring.with_accuracy(counts)


def check_field_count(spark: SparkSession, tables: str) -> DataFrame:
    """Return all result and ground truth lines without exactly two fields, not just the first."""
    return scoring.malformed_lines(*_read_results_and_truth(spark, tables))


def check_id_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Return the missing, unknown and duplicate event ids for each result file."""
    return scoring.mismatched_ids(*_read_results_and_truth(spark, tables))


def confusion_by_result_file(spark: SparkSession, tables: str) -> DataFrame:
    """Rank result files by F1, with confusion matrices to show error types that accuracy hides."""
    return scoring.compute_confusion_matrix(*_read_results_and_truth(spark, tables))


def vote_result_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Combine all result files by mean vote and write the predictions as a result file."""
    with publishing(
        spark, resolve_output_folder(spark, output, "voted-results")
    ) as staging:
        results = ResultFiles(read_table(spark, tables, "result_lines"))
        predictions = materialize(comparison.vote_files(results))
        write_result_file(predictions, staging, [EVENT_ID])
    return predictions


def compare_result_files(spark: SparkSession, tables: str) -> DataFrame:
    """Compare result files pairwise on shared events to test for a significant difference."""
    return comparison.compare_files(*_read_results_and_truth(spark, tables))


def select_ensemble_members(spark: SparkSession, tables: str) -> DataFrame:
    """Greedily select the four result files whose combined vote best matches the ground truth."""
    return comparison.select_members(*_read_results_and_truth(spark, tables))


def accuracy_by_state_month(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each result file's accuracy by the state and month of the predicted events."""
    events = read_table(spark, tables, "unlabeled_lines")
    return breakdown.accuracy_by_state_month(align_predictions(spark, tables), events)


def bootstrap_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each file's accuracy by resampling whole sites."""
    events = read_table(spark, tables, "unlabeled_lines")
    return breakdown.bootstrap_by_site(align_predictions(spark, tables), events)
