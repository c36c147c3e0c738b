"""Score text files of ``id,value`` lines against a ground truth file."""

import sys
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from fieldmark.frames import localize_if_small
from fieldmark.operators import scoring
from fieldmark.operators.scoring import ResultFiles
from fieldmark.session import run_concurrently
from fieldmark.sources.folders import require_path
from fieldmark.sources.text import find_empty_and_hidden_files, read_lines

_ERROR_MESSAGES = {
    "field_count": "a line lacks exactly two fields",
    "id_mismatch": "the event ids differ",
}


def score_by_position(
    spark: SparkSession, result_path: str, truth_path: str, *, form: str = "text"
) -> DataFrame:
    """Score each file under ``result_path`` line by line, and return one row per file.

    Prints a report line for each accepted file. For each rejected file, prints the offending result
    and ground truth lines to stderr.
    """
    results, truth = _read_results_and_truth(spark, result_path, truth_path, form)
    if form == "parquet":
        results = results.renumbered()
        truth = truth.renumbered()
    scores_df = localize_if_small(scoring.score_in_step(results, truth))
    is_accepted = col("status") == "ok"
    _print_reports(
        localize_if_small(scores_df.filter(is_accepted)),
        named=len(scores_df.take(2)) > 1,
    )
    if not scores_df.filter(~is_accepted).isEmpty():
        for error in _iter_by_file_name(
            scoring.find_offending_lines(scores_df, results, truth)
        ):
            print(
                f"{error.file_name}: rejected at line {error.line_no}, {_ERROR_MESSAGES[error.status]}",
                f"  result: {error.result_line}",
                f"  truth:  {error.truth_line}",
                sep="\n",
                file=sys.stderr,
            )
    return scores_df


def score_by_id(
    spark: SparkSession,
    result_path: str,
    truth_path: str,
    *,
    form: str = "text",
    strict: bool = False,
) -> DataFrame:
    """Score files under ``result_path`` by event id, print reports and return one row per file.

    With ``strict``, raises ``ValueError`` on a malformed line, an unmatched id or an unreadable
    file.
    """
    results_and_truth = _read_results_and_truth(
        spark, result_path, truth_path, form, strict
    )
    scores_df = localize_if_small(scoring.score_by_id(*results_and_truth))
    invalid_df = scores_df.filter(
        (col("malformed_lines") > 0) | (col("skipped_ids") > 0)
    )
    if strict and (row := invalid_df.orderBy("file_name").first()):
        raise ValueError(
            f"{row.file_name} has {row.malformed_lines} malformed lines "
            f"and {row.skipped_ids} ids that cannot be matched"
        )
    _print_reports(scores_df, named=len(scores_df.take(2)) > 1)
    return scores_df


def read_results(
    spark: SparkSession, path: str, form: str = "text", strict: bool = False
) -> ResultFiles:
    """Read a result file or a directory of result files, including empty ones.

    Hidden files, which Spark skips, are reported on stderr, or raise ``ValueError`` if ``strict``.
    """
    empty_files, hidden_uris = (
        find_empty_and_hidden_files(spark, path) if form == "text" else (None, [])
    )
    for uri in hidden_uris:
        message = f"{uri} cannot be read, because its name starts with '_' or '.'"
        if strict:
            raise ValueError(message)
        print(message, file=sys.stderr)
    return ResultFiles(read_lines(spark, path, form), empty_files)


def read_truth(spark: SparkSession, path: str, form: str = "text") -> ResultFiles:
    """Read the ground truth, which must be a single file."""
    truth = read_results(spark, path, form)
    if len(truth.names().take(2)) > 1:
        raise ValueError(f"The truth must be one file, but there are several in {path}")
    return truth


def _read_results_and_truth(
    spark: SparkSession,
    result_path: str,
    truth_path: str,
    form: str,
    strict: bool = False,
) -> tuple[ResultFiles, ResultFiles]:
    require_path(spark, result_path, "Result path")
    require_path(spark, truth_path, "Truth path")
    readers = (
        partial(read_results, spark, result_path, form, strict),
        partial(read_truth, spark, truth_path, form),
    )
    return tuple(run_concurrently(spark, lambda reader: reader(), readers).values())


def _iter_by_file_name(df: DataFrame) -> Iterable[Row]:
    """Return rows sorted by ``file_name``, fetching distributed data one partition at a time."""
    if df.isLocal():
        return sorted(df.collect(), key=lambda row: row.file_name)
    return df.orderBy("file_name").toLocalIterator()


def _print_reports(scores_df: DataFrame, named: bool) -> None:
    for row in _iter_by_file_name(scores_df):
        report = row.report or "Nothing to score"
        print(f"{row.file_name}: {report}" if named else report)
