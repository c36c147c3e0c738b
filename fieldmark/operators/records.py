"""Parse and classify raw wide-format lines for model input.

Every line is exactly one of four kinds: a ``header``, an ``unlabeled`` record (its tally for the
target species is ``?`` or ``X``), a labeled ``example``, or ``broken`` (malformed).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from fieldmark.frames import with_columns_evaluated_once
from fieldmark.functions import lines as wide
from fieldmark.functions.values import presence_label
from fieldmark.layout import (
    DEFAULT_SPECIES,
    EVENT_ID,
    FEATURE_FIELDS,
    SPECIES_POSITIONS,
    PRESENT_UNCOUNTED,
    UNKNOWN,
    check_species,
)
from fieldmark.operators.examples import (
    has_valid_features,
    first_invalid_slot,
    parse_features,
)

LINE_KEY_COLUMNS = ("file_name", "line_no")
ERROR_COLUMNS = ("reason", "field_no", "raw_value")

# The features occupy two short field ranges, one before and one after the species tallies.
_OUTING_FIELDS = [
    position for position in FEATURE_FIELDS.values() if position < SPECIES_POSITIONS[0]
]
_SITE_FIELDS = [
    position for position in FEATURE_FIELDS.values() if position > SPECIES_POSITIONS[-1]
]


def extract_records(lines: DataFrame) -> DataFrame:
    """Filter out header and blank lines, and add the event id column."""
    return lines.filter(wide.is_record("line")).withColumn(
        EVENT_ID, wide.first_field("line")
    )


def with_tally(lines: DataFrame, species: int = DEFAULT_SPECIES) -> DataFrame:
    """Add ``tally``, the raw value of the given species' field."""
    return with_columns_evaluated_once(
        lines, tally=wide.field("line", check_species(species))
    )


def is_unlabeled() -> Column:
    """Check whether ``tally`` exactly matches a sentinel. Unlike features, it is not trimmed."""
    return col("tally").isin(UNKNOWN, PRESENT_UNCOUNTED)


def with_feature_texts(lines: DataFrame) -> DataFrame:
    """Add ``feature_texts``, the 16 raw feature values. Fields past the line's end are empty."""
    field_groups = {"_outing": _OUTING_FIELDS, "_site": _SITE_FIELDS}
    slices = {
        name: wide.field_array("line", group[0], group[-1])
        for name, group in field_groups.items()
    }
    exprs = (
        f"{name}[{position - group[0]}]"
        for name, group in field_groups.items()
        for position in group
    )
    raw_features = expr(f"array({', '.join(exprs)})")
    return (
        lines.withColumns(slices)
        .withColumn("feature_texts", raw_features)
        .drop(*field_groups)
    )


def parse_usable_records(lines: DataFrame, missing: float | None = 0.0) -> DataFrame:
    """Return the records whose features are valid, with their event id and ``features``."""
    return parse_features(with_feature_texts(extract_records(lines)), missing).filter(
        has_valid_features()
    )


def with_species_labels(
    lines: DataFrame, species: range = SPECIES_POSITIONS
) -> DataFrame:
    """Add the ``present`` and ``unknown`` arrays, which hold indices into ``species``."""
    tallies = wide.field_array(
        "line", check_species(species[0]), check_species(species[-1])
    )

    def to_indexed_label(tally: Column, index: Column) -> Column:
        label = presence_label(tally)
        return when(tally != "0", struct(index.alias("place"), label.alias("label")))

    return (
        with_columns_evaluated_once(
            lines, _marks=array_compact(transform(tallies, to_indexed_label))
        )
        .withColumn(
            "present", F.filter("_marks", lambda entry: entry["label"] == 1)["place"]
        )
        .withColumn(
            "unknown",
            F.filter("_marks", lambda entry: entry["label"].isNull())["place"],
        )
        .drop("_marks")
    )


def classify_lines(
    lines: DataFrame, species: int | None = DEFAULT_SPECIES, missing: float | None = 0.0
) -> DataFrame:
    """Parse and classify every line, without dropping any.

    Adds the event id, ``label``, ``features`` and ``kind``. A malformed line also gets the first
    applicable ``reason`` and, for a field-level error, the ``field_no`` and ``raw_value``.

    With ``species=None`` the tallies are ignored, and every valid record is ``unlabeled``.
    """
    if species is None:
        tally_df = lines.withColumn("tally", lit(None).cast("string"))
        unlabeled = bad_target = truncated = lit(False)
    else:
        tally_df = with_tally(lines, species)
        unlabeled = is_unlabeled()
        bad_target = isnull("label")
        truncated = ~wide.has_field("line", species)
    shape = (
        when(wide.is_header("line"), "header")
        .when(wide.is_blank("line"), "blank")
        .when(truncated, "short")
        .otherwise("full")
    )
    annotated_df = tally_df.withColumns(
        {
            EVENT_ID: wide.first_field("line"),
            "shape": shape,
            "label": presence_label("tally"),
        }
    )
    parsed_df = parse_features(with_feature_texts(annotated_df), missing)
    shape, reason = col("shape"), col("reason")
    validated_df = with_columns_evaluated_once(
        parsed_df,
        reason=when((shape == "header") | unlabeled, None)
        .when(shape != "full", shape)
        .when(bad_target, "bad_target")
        .when(~has_valid_features(), "bad_feature"),
    )
    invalid_field_no = get(lit(list(FEATURE_FIELDS.values())), first_invalid_slot())
    invalid_value = get("feature_texts", first_invalid_slot())
    is_target_error = reason == "bad_target"
    is_feature_error = reason == "bad_feature"
    return validated_df.withColumns(
        {
            "kind": when(shape == "header", "header")
            .when(reason.isNotNull(), "broken")
            .when(isnull("label"), "unlabeled")
            .otherwise("example"),
            "field_no": when(is_target_error, species).when(
                is_feature_error, invalid_field_no
            ),
            "raw_value": when(is_target_error, col("tally")).when(
                is_feature_error, invalid_value
            ),
        }
    ).drop("shape", "tally", "feature_texts")


def is_kind(kind: str) -> Column:
    """Check whether a row from ``classify_lines`` has the given kind."""
    return col("kind") == kind


def clear_valid_line_text(classified: DataFrame) -> DataFrame:
    """Set ``line`` to null unless it is malformed, which makes a row about 30 times smaller."""
    return classified.withColumn("line", when(is_kind("broken"), col("line")))


def classify_requests(lines: DataFrame) -> DataFrame:
    """Classify prediction input lines, keeping the raw text only for malformed ones."""
    return clear_valid_line_text(classify_lines(lines, species=None))


def filter_example_lines(classified: DataFrame) -> DataFrame:
    """Return the labeled examples from the classified lines."""
    return classified.filter(is_kind("example")).select(
        *LINE_KEY_COLUMNS, EVENT_ID, "label", "features"
    )


def broken_lines(classified: DataFrame) -> DataFrame:
    """Return the malformed lines with their raw text and error details.

    The result is rebalanced to avoid writing many small files, as each task has only a few rows.
    """
    malformed_df = classified.filter(isnotnull("reason"))
    return malformed_df.select(*LINE_KEY_COLUMNS, *ERROR_COLUMNS, "line").hint(
        "rebalance"
    )
