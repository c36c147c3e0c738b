"""Jobs that load, validate, join and convert the raw data."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, md5, size

from fieldmark.jobs.loader import load_lines
from fieldmark.layout import DEFAULT_SPECIES, EVENT_ID
from fieldmark.operators import records, sites, validation, wide_import
from fieldmark.operators.deliveries import CurrentDeliveries
from fieldmark.operators.examples import feature_columns, with_split
from fieldmark.operators.species import merge_groups, extract_species_reports
from fieldmark.plans.inputs import read_examples
from fieldmark.sources.dictionary import read_dictionary
from fieldmark.sources.folders import publish_table, publishing
from fieldmark.sources.scratch import materialize, resolve_output_folder
from fieldmark.sources.tables import read_table, table_path

# Gzip files are not splittable, so cap their size to limit the data a single task must read.
LINES_PER_FILE = 100_000


def prepare_labeled_examples(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    species: int = DEFAULT_SPECIES,
) -> DataFrame:
    """Parse raw wide-format lines into examples with a presence label and 16 numeric features.

    A single pass writes examples to the ``kind=example`` partition and quarantines malformed lines
    in ``kind=broken``.
    """
    classified = records.classify_lines(
        read_table(spark, tables, "labeled_lines"), species
    )
    filtered = records.clear_valid_line_text(classified).filter(
        col("kind").isin("example", "broken")
    )
    published = publish_table(
        filtered, resolve_output_folder(spark, output, "examples"), partition_by="kind"
    )
    examples = records.filter_example_lines(published)
    return examples.select(
        *records.LINE_KEY_COLUMNS, EVENT_ID, "label", *feature_columns()
    )


def quarantine_broken_lines(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    species: int = DEFAULT_SPECIES,
) -> DataFrame:
    """Quarantine lines the trainer cannot parse, with their raw text and rejection reason.

    Return the quarantined records without the ``line`` column.
    """
    classified = records.classify_lines(
        read_table(spark, tables, "labeled_lines"), species
    )
    output = resolve_output_folder(spark, output, "quarantine")
    return publish_table(records.broken_lines(classified), output).drop("line")


def audit_input_files(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Count each training file's lines by category, plus wrong field counts and duplicate ids."""
    return validation.audit_files(read_table(spark, tables, "labeled_lines"), species)


def check_dictionary_types(spark: SparkSession, tables: str) -> DataFrame:
    """Find wide-format fields whose values violate the types declared in the data dictionaries."""
    lines = read_table(spark, tables, "labeled_lines", spread=True)
    return validation.type_failures(lines, read_dictionary(spark, tables))


def check_block_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """Find records whose covariate blocks are misaligned or belong to another event."""
    return validation.misaligned_blocks(read_table(spark, tables, "labeled_lines"))


def check_categorical_ranges(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Check the four categorical features against the arities that the decision tree declares."""
    examples = read_examples(spark, tables, species)
    return validation.categorical_ranges(examples)


def split_and_folds(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Deterministically split examples 80/20 into train/test, with four folds for training rows."""
    examples = read_examples(spark, tables, species)
    return with_split(examples).select(
        "delivery_id", EVENT_ID, "label", "subset", "fold"
    )


def load_typed_table(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write wide-format lines as a table with the data dictionary schema; return column stats."""
    return load_lines(
        read_table(spark, tables, "labeled_lines", spread=True),
        read_dictionary(spark, tables),
        resolve_output_folder(spark, output, "typed-table"),
    )


def unpivot_species_counts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Unpivot the 934 species fields and write them as a long-format table of reports."""
    lines = read_table(spark, tables, "labeled_lines", spread=True)
    reports = extract_species_reports(lines, read_dictionary(spark, tables))
    return publish_table(reports, resolve_output_folder(spark, output, "reports"))


def import_wide_files(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Normalize wide-format lines into ``checklists`` and ``site_covariates``; report conflicts.

    Both tables and the ``quarantine`` are published together. A rerun backs up and replaces the
    previous output.
    """
    output = resolve_output_folder(spark, output, "imported")
    with publishing(spark, output, replace=True) as staging:
        lines = read_table(spark, tables, "labeled_lines", spread=True)
        normalized = materialize(wide_import.normalize_records(lines))
        wide_import.extract_checklists(normalized).write.parquet(
            table_path(staging, "checklists")
        )
        wide_import.extract_sites(normalized).write.parquet(
            table_path(staging, "site_covariates")
        )
        wide_import.extract_rejected_records(normalized).write.parquet(
            f"{staging}/quarantine"
        )
    checklists = spark.read.parquet(table_path(output, "checklists"))
    return wide_import.build_import_report(
        checklists, read_table(spark, output, "site_covariates")
    )


def attach_site_covariates(spark: SparkSession, tables: str) -> DataFrame:
    """Enrich each checklist with its site's elevation and land cover as of the observation year."""
    return sites.attach_covariates(
        read_table(spark, tables, "checklists"),
        read_table(spark, tables, "site_covariates"),
    )


def assemble_trainer_input(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    compression: str = "gzip",
) -> DataFrame:
    """Write checklists and their sites as wide-format text; return each line's length and MD5.

    The lines are mostly zeros, so the files are compressed unless ``compression`` is ``none``. The
    trainer reads both compressed and uncompressed files.
    """
    inputs = (
        read_table(spark, tables, name) for name in ("checklists", "site_covariates")
    )
    with publishing(
        spark, resolve_output_folder(spark, output, "trainer-input")
    ) as staging:
        lines = materialize(sites.assemble_lines(*inputs), compression="zstd")
        writer = lines.select("line").write.option("maxRecordsPerFile", LINES_PER_FILE)
        writer.text(staging, compression)
    return lines.select(
        "delivery_id", length("line").alias("line_chars"), md5("line").alias("line_md5")
    )


def merge_group_checklists(spark: SparkSession, tables: str) -> DataFrame:
    """Merge each group's checklists into one species list that shows where they disagree."""
    return merge_groups(read_table(spark, tables, "checklists"))


def upsert_checklists(
    spark: SparkSession, tables: str, output: str | None = None, batches: int = 2
) -> DataFrame:
    """Upsert the feed in consecutive batches into a table of each event's current checklist.

    Each batch is committed separately, and merging a batch is idempotent.
    """
    feed = read_table(spark, tables, "checklists")
    target = CurrentDeliveries(
        spark, resolve_output_folder(spark, output, "checklists"), feed.schema
    )
    min_id, max_id = feed.agg(F.min("delivery_id"), F.max("delivery_id")).first()
    if min_id is not None:
        batch_bounds = [
            min_id + (max_id + 1 - min_id) * i // batches for i in range(batches + 1)
        ]
        for start, end in pairwise(batch_bounds):
            target.merge(feed.filter(col("delivery_id").between(start, end - 1)))
    return target.read().select(
        EVENT_ID,
        "delivery_id",
        "received_at",
        "loc_id",
        "effort_hrs",
        size("species_counts").alias("species_listed"),
    )
