"""Data quality checks that catch invalid input before a long training job starts."""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_count,
    split,
    when,
)

from fieldmark.frames import named_struct, create_local_df, with_columns_evaluated_once
from fieldmark.functions import lines as wide
from fieldmark.functions.metrics import sum_if
from fieldmark.functions.values import is_missing, parse_double, trim_text, to_exact_int
from fieldmark.layout import (
    BLOCK_STARTS,
    CATEGORY_ARITY,
    DEFAULT_SPECIES,
    EVENT_ID,
    RECORD_WIDTH,
)
from fieldmark.operators.examples import feature
from fieldmark.operators.records import (
    LINE_KEY_COLUMNS,
    classify_lines,
    is_kind,
    extract_records,
)
from fieldmark.sources.dictionary import Field


def audit_files(lines: DataFrame, species: int = DEFAULT_SPECIES) -> DataFrame:
    """Count each file's lines by category in a single pass over the input.

    Lines are pre-aggregated by file and event id to handle skew: the window that detects duplicate
    ids sees at most one row per file, even for an id that makes up a third of the input.
    """
    is_record = wide.is_record("line")
    has_expected_width = wide.has_field("line", RECORD_WIDTH - 1) & ~wide.has_field(
        "line", RECORD_WIDTH
    )
    annotated_df = lines.withColumns(
        {
            "record_id": when(is_record, wide.first_field("line")),
            "is_off_width": is_record & ~has_expected_width,
        }
    )
    conditions = {
        "line_count": lit(True),
        "headers": is_kind("header"),
        "unlabeled": is_kind("unlabeled"),
        "present": is_kind("example") & (col("label") == 1),
        "absent": is_kind("example") & (col("label") == 0),
        "broken": is_kind("broken"),
        "off_width": col("is_off_width"),
    }
    id_occurrences = F.sum("line_count").over(Window.partitionBy("record_id"))
    return (
        classify_lines(annotated_df, species)
        .groupBy("file_name", "record_id")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .withColumn("is_repeated", isnotnull("record_id") & (id_occurrences > 1))
        .groupBy("file_name")
        .agg(
            *(F.sum(name).alias(name) for name in conditions),
            sum_if("line_count", col("is_repeated")).alias("repeated_ids"),
        )
    )


def misaligned_blocks(lines: DataFrame) -> DataFrame:
    """Return one row per covariate block not starting with its record's event id and site id."""
    blocks = array(
        *(
            named_struct(
                block=block, start=start, ids=wide.field_array("line", start, start + 1)
            )
            for block, start in BLOCK_STARTS.items()
        )
    )
    records = extract_records(lines).withColumn("loc_id", wide.field("line", 1))
    event_id = col("ids")[0]
    loc_id = col("ids")[1]
    # Fields past the end of a line read as empty, so only count delimiters when loc_id is empty.
    is_truncated = (loc_id == "") & (regexp_count("line", lit(",")) <= col("start"))
    finding = (
        when(
            is_truncated,
            named_struct(problem="cut_off", found=lit(None).cast("string")),
        )
        .when(
            event_id != col(EVENT_ID), named_struct(problem="event_id", found=event_id)
        )
        .when(loc_id != col("loc_id"), named_struct(problem="loc_id", found=loc_id))
    )
    return (
        with_columns_evaluated_once(
            records.select("*", inline(blocks)), finding=finding
        )
        .filter(isnotnull("finding"))
        .select(*LINE_KEY_COLUMNS, "block", EVENT_ID, "finding.*")
    )


def type_failures(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per field that has unparseable values or codes not in the data dictionary."""
    rules = create_local_df(
        lines.sparkSession,
        [
            (f.position, f.name, f.allowed)
            for f in fields
            if f.declared_type != "string"
        ],
        "field_no int, declared_name string, allowed array<string>",
    )
    categorical_positions = [field.position for field in fields if field.allowed]
    matches_valid_pattern = concat("line", lit(",")).rlike(
        _build_valid_line_pattern(fields)
    )
    is_valid_value = coalesce(
        array_contains("allowed", trim_text("text")), parse_double("text").isNotNull()
    )
    return (
        with_columns_evaluated_once(
            extract_records(lines), is_plain=matches_valid_pattern
        )
        .filter(~col("is_plain"))
        .select(posexplode(split("line", ",")).alias("field_no", "text"))
        .filter((col("text") != "0") | col("field_no").isin(categorical_positions))
        .groupBy("field_no", "text")
        .count()
        .join(broadcast(rules), "field_no")
        .filter(~is_missing("text") & ~is_valid_value)
        .groupBy("field_no", "declared_name")
        .agg(
            F.sum("count").alias("failures"),
            count_distinct(trim_text("text")).alias("distinct_values"),
            F.min(trim_text("text")).alias("smallest_value"),
        )
    )


def _build_valid_line_pattern(fields: Sequence[Field]) -> str:
    """Build a regex that matches only valid lines, as a fast path to avoid splitting most lines."""

    def build_field_pattern(field: Field) -> str:
        if field.declared_type == "string":
            return "[^,]*+,"
        if field.declared_type == "continuous":
            return r"(?:0,|[ \t]*+(?:-?+\d{1,99}+(?:\.\d*+)?+(?:e[-+]\d\d)?+|[?X]?+)[ \t]*+,)"
        codes = [code for code in field.allowed if code.isalnum()]
        return rf"(?:{'|'.join(codes)}|\?),"

    runs = groupby(map(build_field_pattern, fields))
    return "^" + "".join(f"(?>{pattern}){{{len(list(run))}}}+" for pattern, run in runs)


def categorical_ranges(examples: DataFrame) -> DataFrame:
    """Compare each categorical feature's values with the arity declared for the decision tree."""
    spark = examples.sparkSession
    declared_df = create_local_df(
        spark, CATEGORY_ARITY.items(), "feature string, arity int"
    )
    values = array(
        *(
            named_struct(
                feature=name,
                value=feature(name),
                code=to_exact_int(feature(name), range(arity)),
            )
            for name, arity in CATEGORY_ARITY.items()
        )
    )
    counts = {
        "codes_used": count_distinct("code"),
        "zero_rows": count_if(col("value") == 0),
        "invalid_rows": count_if(isnull("code")),
    }
    observed_df = (
        examples.select(inline(values))
        .groupBy("feature")
        .agg(
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *(count.alias(name) for name, count in counts.items()),
        )
    )
    return declared_df.join(observed_df, "feature", "left").fillna(0, list(counts))
