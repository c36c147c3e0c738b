"""Score result files against the ground truth.

Both inputs are DataFrames of lines. A file's first line is always treated as its header. An *entry*
is a later line with exactly two fields, an event id and a value, both compared as exact strings.
A file's *matched ids* have exactly one entry in that file and exactly one in the ground truth.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc_nulls_last,
    explode,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    map_filter,
    map_from_entries,
    map_keys,
    pmod,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
)

from fieldmark.frames import (
    broadcast_if_small,
    localize_if_small,
    with_columns_evaluated_once,
)
from fieldmark.functions.lines import result_fields
from fieldmark.functions.metrics import accuracy_report, precision_and_recall, sum_if
from fieldmark.layout import EVENT_ID
from fieldmark.operators.ordering import with_running_totals
from fieldmark.sources.scratch import materialize

TRUTH_FILE = "truth"
FILES_PER_ROSTER = 1000


def parse_entries(lines: DataFrame) -> DataFrame:
    """Add each line's ``field_count`` and, for two-field lines, the event id and ``value``."""
    is_entry = size("fields") == 2
    return with_columns_evaluated_once(lines, fields=result_fields("line")).select(
        *lines.columns,
        size("fields").alias("field_count"),
        when(is_entry, get("fields", 0)).alias(EVENT_ID),
        when(is_entry, get("fields", 1)).alias("value"),
    )


class ResultFiles:
    """A collection of ``id,value`` files, represented as ``(file_name, line_no, line)`` rows.

    ``empty_files`` holds the ``file_name`` of additional files, which may have no lines.
    """

    def __init__(self, lines: DataFrame, empty_files: DataFrame | None = None):
        self.lines = lines
        line_keys = lines.select("file_name", "line_no")
        if empty_files is not None:
            line_keys = line_keys.unionByName(empty_files, allowMissingColumns=True)
        headers = localize_if_small(
            line_keys.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
        )
        self._headers = headers if headers.isLocal() else materialize(headers)

    @classmethod
    def truth(cls, lines: DataFrame) -> "ResultFiles":
        """Create an instance for the single ground truth file from ``(line_no, line)`` rows."""
        return cls(lines.select(lit(TRUTH_FILE).alias("file_name"), "line_no", "line"))

    def names(self) -> DataFrame:
        """Return one row per file name, including header-only files."""
        return self._headers.select("file_name")

    def body(self) -> DataFrame:
        """Return all lines except each file's header."""
        headers = broadcast(self._headers) if self._headers.isLocal() else self._headers
        return self.lines.join(headers, ["file_name", "line_no"], "left_anti")

    def renumbered(self) -> "ResultFiles":
        """Return a copy with each file's lines numbered consecutively from 1."""
        unit_counts = self.lines.withColumn("lines", lit(1))
        running_counts = with_running_totals(
            unit_counts, "file_name", ["line_no"], ["lines"]
        )
        lines = running_counts.select(
            "file_name", col("lines_so_far").alias("line_no"), "line"
        )
        return ResultFiles(materialize(lines), self.names())

    def parsed(self) -> DataFrame:
        """Parse the non-header lines with ``parse_entries``."""
        return parse_entries(self.body())

    def claims(self, with_malformed: bool = False) -> DataFrame:
        """Return the number of ``entries`` per file and id, and the ``value`` if there is only one.

        ``with_malformed`` adds a null-id row that counts a file's malformed lines. Duplicates are
        aggregated before the shuffle, so downstream joins see at most one row per file and id.
        """
        lines = self.parsed()
        if not with_malformed:
            lines = lines.filter(col("field_count") == 2)
        return lines.groupBy("file_name", EVENT_ID).agg(
            F.count("*").alias("entries"),
            when(F.count("*") == 1, F.max("value")).alias("value"),
        )


def aggregate_truth_by_id(truth: ResultFiles) -> DataFrame:
    """Return the ``truth_entries`` count per id, and the ``truth`` value if that count is 1."""
    return truth.claims().select(
        EVENT_ID, col("entries").alias("truth_entries"), col("value").alias("truth")
    )


def matched_ids(results: ResultFiles, truth: ResultFiles) -> DataFrame:
    """Return one row per result file and matched id, with its ``value`` and ``truth``."""
    return (
        results.claims()
        .join(aggregate_truth_by_id(truth), EVENT_ID)
        .filter(isnotnull("value") & isnotnull("truth"))
        .select("file_name", EVENT_ID, "value", "truth")
    )


def is_correct() -> Column:
    """Check whether ``value`` equals ``truth`` as a string, so ``1.0`` does not match ``1``."""
    return col("value") == col("truth")


def score_counts() -> list[Column]:
    """Return aggregates for the ``total`` number of non-null pairs and the number ``correct``."""
    return [
        F.count(is_correct()).alias("total"),
        count_if(is_correct()).alias("correct"),
    ]


def with_accuracy(counts: DataFrame, report: bool = False) -> DataFrame:
    """Add ``accuracy`` and, optionally, a ``report`` line, based on ``correct`` and ``total``."""
    scores = counts.withColumn("accuracy", try_divide("correct", "total"))
    return (
        scores.withColumn("report", accuracy_report("correct", "total"))
        if report
        else scores
    )


def score_in_step(results: ResultFiles, truth: ResultFiles) -> DataFrame:
    """Score each file against the ground truth by line number, or reject it at its first error.

    Lines with no matching line number, such as the tail of the longer file, are ignored.
    """
    truth_df = truth.parsed().select(
        "line_no", col(EVENT_ID).alias("truth_id"), col("value").alias("truth")
    )
    ids_match = col(EVENT_ID) == col("truth_id")
    counts = (
        results.parsed()
        .join(truth_df, "line_no")
        .groupBy("file_name")
        .agg(
            F.min(when(ids_match.isNull(), col("line_no"))).alias("first_malformed"),
            F.min(when(~ids_match, col("line_no"))).alias("first_mismatch"),
            *score_counts(),
        )
    )
    error_line_no = least("first_malformed", "first_mismatch")
    status = (
        when(error_line_no.isNull(), "ok")
        .when(error_line_no == col("first_malformed"), "field_count")
        .otherwise("id_mismatch")
    )
    status_df = (
        results.names()
        .join(counts, "file_name", "left")
        .fillna(0, ["total", "correct"])
        .select(
            "file_name",
            status.alias("status"),
            error_line_no.alias("fault_line_no"),
            *(
                when(error_line_no.isNull(), col(name)).alias(name)
                for name in ("total", "correct")
            ),
        )
    )
    return with_accuracy(status_df, report=True)


def find_offending_lines(
    scores: DataFrame, results: ResultFiles, truth: ResultFiles
) -> DataFrame:
    """Return the ``result_line`` and ``truth_line`` where ``score_in_step`` rejected each file."""
    errors = broadcast_if_small(
        scores.filter(col("status") != "ok").select(
            "file_name", "status", col("fault_line_no").alias("line_no")
        )
    )
    result_lines = results.lines.join(errors, ["file_name", "line_no"])
    truth_lines = truth.lines.drop("file_name").join(errors, "line_no")
    return result_lines.withColumnRenamed("line", "result_line").join(
        truth_lines.select("file_name", col("line").alias("truth_line")), "file_name"
    )


def score_by_id(
    results: ResultFiles, truth: ResultFiles, *extra_aggs: Column
) -> DataFrame:
    """Score each file on its matched ids, regardless of line order.

    ``extra_aggs`` are additional aggregates over ``value`` and ``truth``. Each of those columns is
    null unless the id has exactly one entry on that side.
    """
    truth_df = aggregate_truth_by_id(truth)
    is_unknown_id = isnotnull(EVENT_ID) & isnull("truth_entries")
    counts = (
        results.claims(with_malformed=True)
        .join(truth_df, EVENT_ID, "left")
        .unionByName(results.names(), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            sum_if("entries", isnull(EVENT_ID)).alias("malformed_lines"),
            count_if(is_unknown_id).alias("skipped_ids"),
            *score_counts(),
            *extra_aggs,
        )
    )
    unmatched_truth_count = truth_df.agg(F.count("*")).scalar() - col("total")
    skipped_count = col("skipped_ids") + unmatched_truth_count
    return with_accuracy(counts.withColumn("skipped_ids", skipped_count), report=True)


def malformed_lines(results: ResultFiles, truth: ResultFiles) -> DataFrame:
    """Return the non-header lines of either input that do not have exactly two fields."""
    parsed_dfs = [
        files.parsed().select(
            lit(side).alias("side"), "file_name", "line_no", "field_count", "line"
        )
        for side, files in (("result", results), ("truth", truth))
    ]
    return parsed_dfs[0].unionByName(parsed_dfs[1]).filter(col("field_count") != 2)


def mismatched_ids(results: ResultFiles, truth: ResultFiles) -> DataFrame:
    """Return each file's missing, unknown and duplicate ids, compared with the ground truth.

    To avoid a cross join of files and ids, the files containing each id are collected into a map,
    and only those with a mismatch are exploded. Files are hashed into buckets (``roster``) to
    limit the size of these collections. There is usually only one bucket.
    """
    num_buckets = results.names().count() // FILES_PER_ROSTER + 1
    bucket = pmod(F.hash("file_name"), lit(num_buckets)).alias("roster")
    files_by_bucket = (
        results.names().groupBy(bucket).agg(collect_list("file_name").alias("files"))
    )
    results_df = results.claims().select(
        EVENT_ID, bucket, struct("file_name", "entries").alias("claim")
    )
    truth_df = aggregate_truth_by_id(truth).select(
        EVENT_ID,
        explode(lit(list(range(num_buckets)))).alias("roster"),
        "truth_entries",
    )
    counts_by_id = (
        results_df.unionByName(truth_df, allowMissingColumns=True)
        .groupBy(EVENT_ID, "roster")
        .agg(
            map_from_entries(collect_list("claim")).alias("claims"),
            coalesce(F.max("truth_entries"), lit(0)).alias("truth_entries"),
        )
        .join(broadcast_if_small(files_by_bucket), "roster")
    )
    truth_count = col("truth_entries")
    result_count = col("result_entries")
    single_entry_files = map_keys(map_filter("claims", lambda _, count: count == 1))
    mismatched_files = (
        when(truth_count == 0, map_keys("claims"))
        .when(truth_count == 1, array_except("files", single_entry_files))
        .otherwise(col("files"))
    )
    entry_count = coalesce(try_element_at("claims", "file_name"), lit(0))
    problem = (
        when(result_count == 0, "missing")
        .when(truth_count == 0, "unknown")
        .otherwise("repeated")
    )
    return (
        counts_by_id.withColumn("file_name", explode(mismatched_files))
        .withColumn("result_entries", entry_count)
        .select(
            "file_name", EVENT_ID, result_count, truth_count, problem.alias("problem")
        )
    )


def compute_confusion_matrix(results: ResultFiles, truth: ResultFiles) -> DataFrame:
    """Compute each file's confusion matrix on its matched ids, and rank the files by F1."""
    outcomes = {
        "true_pos": ("1", "1"),
        "false_pos": ("1", "0"),
        "false_neg": ("0", "1"),
        "true_neg": ("0", "0"),
    }
    predicted, actual = col("value"), col("truth")
    counts = (
        matched_ids(results, truth)
        .unionByName(results.names(), allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            *(
                count_if(
                    (predicted == predicted_label) & (actual == actual_label)
                ).alias(name)
                for name, (predicted_label, actual_label) in outcomes.items()
            ),
            count_if(~(predicted.isin("0", "1") & actual.isin("0", "1"))).alias(
                "unreadable"
            ),
        )
    )
    twice_true_pos = 2 * col("true_pos")
    f1 = try_divide(
        twice_true_pos, twice_true_pos + col("false_pos") + col("false_neg")
    )
    # The window is unpartitioned, but it only ranks one row per file.
    rank = F.rank().over(Window.orderBy(desc_nulls_last("f1")))
    return counts.withColumns({**precision_and_recall(), "f1": f1}).withColumn(
        "place", when(isnotnull("f1"), rank)
    )
