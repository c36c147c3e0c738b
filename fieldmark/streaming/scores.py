"""Incrementally score result files against the ground truth as both stream in."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fieldmark.functions.metrics import sum_if
from fieldmark.layout import EVENT_ID
from fieldmark.operators.scoring import parse_entries, with_accuracy
from fieldmark.sources.versions import VersionedTable
from fieldmark.streaming.runner import RunningStream, drain, large_state_conf, start

# Consecutive line numbers are bucketed to share one state entry and one Python UDF call.
LINES_PER_STATE_GROUP = 256

_OUTCOME_COUNTS_SCHEMA = (
    "file_name string, outcome string, lines bigint, first_line_no bigint"
)

# Ground truth lines have a null file name. Malformed lines have a null ID and value.
_LINE_COLUMN_TYPES = {
    "file_name": "string",
    "line_no": "bigint",
    EVENT_ID: "string",
    "value": "string",
}


def score_results(
    results_df: DataFrame,
    truth_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> RunningStream:
    """Join the two streams on line number and maintain per-file scores in ``<output_dir>/scores``.

    Result files can arrive arbitrarily late, so ground truth lines stay in state indefinitely.
    Result lines are evicted once matched. Headers cannot be identified until the end, since a lower
    line number may still arrive. A small ``ledger`` table therefore tracks the count and minimum
    line number per file and outcome, and headers are excluded when scores are computed.
    """
    spark = results_df.sparkSession
    outcome_counts_df = (
        parse_entries(results_df.unionByName(truth_df, allowMissingColumns=True))
        .select(
            expr(f"line_no div {LINES_PER_STATE_GROUP} AS stretch"), *_LINE_COLUMN_TYPES
        )
        .groupBy("stretch")
        .applyInPandasWithState(
            _pair_lines,
            _OUTCOME_COUNTS_SCHEMA,
            ", ".join(
                f"{name} array<{dtype}>" for name, dtype in _LINE_COLUMN_TYPES.items()
            ),
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    counts_table = VersionedTable(spark, f"{output_dir}/ledger", _OUTCOME_COUNTS_SCHEMA)
    scores_table = VersionedTable(
        spark, f"{output_dir}/scores", _aggregate_scores(counts_table.read([])).schema
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if counts_table.has(batch_id):
            drain(batch_df)
        counts_table.supersede(
            batch_id,
            batch_df.unionByName(counts_table.latest(before=batch_id))
            .groupBy("file_name", "outcome")
            .agg(
                F.sum("lines").alias("lines"),
                F.min("first_line_no").alias("first_line_no"),
            ),
        )
        scores_table.supersede(
            batch_id, _aggregate_scores(counts_table.read([batch_id]))
        )

    writer = outcome_counts_df.writeStream.foreachBatch(merge_batch)
    query = start(spark, writer, output_dir, interval, large_state_conf(spark))
    return RunningStream(query, scores_table.latest)


def _pair_lines(
    stretch: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Yield outcome counts for incoming lines and newly matched pairs in one line number bucket."""
    incoming = pd.concat([pdf[list(_LINE_COLUMN_TYPES)] for pdf in arrivals])
    lines = (
        pd.concat([incoming, pd.DataFrame(dict(zip(_LINE_COLUMN_TYPES, state.get)))])
        if state.exists
        else incoming
    )
    truth_lines = lines[lines.file_name.isna()]
    is_matched = lines.file_name.notna() & lines.line_no.isin(truth_lines.line_no)
    state.update(
        tuple(lines[name][~is_matched].tolist() for name in _LINE_COLUMN_TYPES)
    )

    pairs = lines[is_matched].merge(truth_lines, on="line_no", suffixes=("", "_truth"))
    result_id = pairs[EVENT_ID]
    truth_id = pairs[f"{EVENT_ID}_truth"]
    outcome = np.select(
        [
            result_id.isna() | truth_id.isna(),
            result_id != truth_id,
            pairs.value == pairs.value_truth,
        ],
        ["field_fault", "id_fault", "correct"],
        "wrong",
    )
    line_type = np.where(incoming.file_name.isna(), "truth_line", "result_line")
    outcome_rows = pd.concat(
        [incoming.assign(outcome=line_type), pairs.assign(outcome=outcome)]
    )
    by_outcome = outcome_rows.groupby(
        ["file_name", "outcome"], dropna=False, as_index=False
    )
    yield by_outcome.agg(lines=("line_no", "size"), first_line_no=("line_no", "min"))


def _aggregate_scores(counts_df: DataFrame) -> DataFrame:
    """Aggregate outcome counts into per-file scores, excluding headers.

    A pair with a header on either side has the lowest line number for its outcome, so it is
    subtracted from that outcome's count.
    """
    outcome = col("outcome")
    first_line_no = col("first_line_no")
    truth_header = (
        counts_df.where(outcome == "truth_line").agg(F.min(first_line_no)).scalar()
    )
    file_header = F.min(first_line_no).over(Window.partitionBy("file_name"))
    has_header = (first_line_no == col("file_header")) | (first_line_no == truth_header)
    return with_accuracy(
        counts_df.withColumn("file_header", file_header)
        .where(~outcome.isin("result_line", "truth_line"))
        .withColumn("pairs", col("lines") - has_header.cast("int"))
        .where(col("pairs") > 0)
        .groupBy("file_name")
        .agg(
            sum_if("pairs", outcome == "field_fault").alias("field_faults"),
            sum_if("pairs", outcome == "id_fault").alias("id_faults"),
            sum_if("pairs", outcome.isin("correct", "wrong")).alias("total"),
            sum_if("pairs", outcome == "correct").alias("correct"),
        )
    )
