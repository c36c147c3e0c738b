"""Normalize wide-format lines into a checklists table and a sites table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_repeat,
    col,
    concat_ws,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    md5,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from fieldmark.frames import with_columns_evaluated_once
from fieldmark.functions.values import is_missing
from fieldmark.layout import (
    BLOCK_STARTS,
    COVER_CLASSES,
    EVENT_ID,
    FEATURE_FIELDS,
    MONTHS,
    EVENT_COLUMNS,
    RECORD_WIDTH,
    SITE_FIELD_RANGES,
    SNOWLESS_MONTHS,
    SPECIES_POSITIONS,
    UNKNOWN,
)
from fieldmark.operators.joins import join_lookup
from fieldmark.operators.records import LINE_KEY_COLUMNS, extract_records
from fieldmark.sources.tables import SCHEMAS


def normalize_records(lines: DataFrame) -> DataFrame:
    """Parse each record into a ``checklist`` struct and a ``site_text`` string.

    A record is rejected if its field count is wrong or a covariate block's ids differ from its own.
    Rejected records carry the raw ``line`` and a ``reason`` instead. ``site_text`` holds the
    comma-separated values of a ``site_covariates`` row.
    """

    def slice_fields(first: int, last: int) -> Column:
        return F.slice("fields", first + 1, last - first + 1)

    def to_species_count(tally: Column, index: Column) -> Column:
        entry = struct(
            (index + SPECIES_POSITIONS[0]).alias("species_no"), tally.alias("tally")
        )
        return when(tally != "0", entry)

    id_mismatches = (
        slice_fields(start, start + 1) != slice_fields(0, 1)
        for start in BLOCK_STARTS.values()
    )
    reason = when(size("fields") != RECORD_WIDTH, "width").when(
        greatest(*id_mismatches), "ids"
    )
    positions = {
        name: position for position, name in enumerate(EVENT_COLUMNS)
    } | FEATURE_FIELDS
    checklist = struct(
        *(get("fields", position).alias(name) for name, position in positions.items()),
        array_compact(
            transform(
                slice_fields(SPECIES_POSITIONS[0], SPECIES_POSITIONS[-1]),
                to_species_count,
            )
        ).alias("species_counts"),
    )
    *leading_slices, autumn_snow = (
        slice_fields(*field_range) for field_range in SITE_FIELD_RANGES
    )
    summer_snow = array_repeat(lit(UNKNOWN), len(SNOWLESS_MONTHS))
    site_text = concat_ws(",", *leading_slices, summer_snow, autumn_snow)

    split_records = with_columns_evaluated_once(
        extract_records(lines), fields=split("line", ",")
    )
    is_valid = isnull("reason")
    return split_records.withColumn("reason", reason).select(
        *LINE_KEY_COLUMNS,
        "reason",
        when(~is_valid, col("line")).alias("line"),
        when(is_valid, checklist).alias("checklist"),
        when(is_valid, site_text).alias("site_text"),
    )


def extract_checklists(normalized: DataFrame) -> DataFrame:
    """Return each valid checklist with its line key and the MD5 hash of its source site row."""
    site_hash = md5("site_text").alias("own_site_md5")
    return normalized.filter(isnull("reason")).select(
        *LINE_KEY_COLUMNS, "checklist.*", site_hash
    )


def extract_sites(normalized: DataFrame) -> DataFrame:
    """Deduplicate sites to their most frequent row, breaking ties by smallest ``site_text``."""
    most_frequent_text = F.min(struct(-col("count"), "site_text"))["site_text"]
    deduplicated = (
        normalized.filter(~is_missing("checklist.loc_id"))
        .groupBy("checklist.loc_id", "site_text")
        .count()
        .groupBy("loc_id")
        .agg(split(most_frequent_text, ",").alias("values"))
    )
    columns, offset = [], 0
    for field in StructType.fromDDL(SCHEMAS["site_covariates"]):
        if isinstance(field.dataType, ArrayType):
            width = COVER_CLASSES if field.name.startswith("cover_") else len(MONTHS)
            columns.append(F.slice("values", offset + 1, width).alias(field.name))
        else:
            width = 1
            columns.append(get("values", offset).alias(field.name))
        offset += width
    return deduplicated.select(*columns)


def extract_rejected_records(normalized: DataFrame) -> DataFrame:
    """Return the rejected records with their raw line and rejection reason."""
    return (
        normalized.filter(isnotnull("reason"))
        .select(*LINE_KEY_COLUMNS, "reason", "line")
        .hint("rebalance")
    )


def build_import_report(checklists: DataFrame, sites: DataFrame) -> DataFrame:
    """Report each stored checklist's species counts and the hash of its stored site row.

    ``site_conflict`` flags checklists whose source site row differs from the stored one.
    """
    site_hashes = sites.select(
        "loc_id", md5(concat_ws(",", *sites.columns)).alias("site_md5")
    )
    tallies = transform(
        "species_counts", lambda e: concat_ws(":", e["species_no"], e["tally"])
    )
    summaries = checklists.select(
        *LINE_KEY_COLUMNS,
        EVENT_ID,
        "loc_id",
        array_join(tallies, ",").alias("tallies"),
        "own_site_md5",
    )
    return join_lookup(summaries, site_hashes, ["loc_id"], LINE_KEY_COLUMNS).select(
        *summaries.drop("own_site_md5").columns,
        "site_md5",
        (col("own_site_md5") != col("site_md5")).alias("site_conflict"),
    )
