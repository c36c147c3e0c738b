"""Aggregations across all 934 species.

Species counts are sparse: a checklist lists only the species it reports. These operators process
only those entries and derive the implicit zeros by subtraction.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    concat,
    count_if,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    posexplode,
    try_divide,
    when,
    xxhash64,
    year,
)

from fieldmark.frames import named_struct, create_local_df, with_columns_evaluated_once
from fieldmark.functions import lines as wide
from fieldmark.functions.metrics import sum_if
from fieldmark.functions.values import (
    is_missing,
    parse_observation_date,
    parse_species_count,
)
from fieldmark.layout import EVENT_ID, SPECIES_POSITIONS, PRESENT_UNCOUNTED
from fieldmark.operators.deliveries import latest_deliveries
from fieldmark.operators.pair_counts import count_pairs
from fieldmark.operators.places import degree_cell, filter_valid_coordinates_and_month
from fieldmark.operators.records import LINE_KEY_COLUMNS, extract_records
from fieldmark.sources.dictionary import Field

# Sentinel species number used to count all checklists in a group.
ALL_CHECKLISTS = -1
ALL_YEARS = 0

# 2^14 registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def species_names(spark: SparkSession, fields: Sequence[Field]) -> DataFrame:
    """Return one row per species with its name from the data dictionary, if any."""
    names = {field.position: field.name for field in fields}
    rows = [(species, names.get(species)) for species in SPECIES_POSITIONS]
    return create_local_df(spark, rows, "species_no int, species_name string")


def present_species() -> Column:
    """Return the species with a positive count on a checklist."""
    return F.filter(
        "species_counts", lambda entry: parse_species_count(entry["tally"]) > 0
    )["species_no"]


def uncounted_species() -> Column:
    """Return the species listed on a checklist without a count, which therefore have no label."""
    uncounted = F.filter(
        "species_counts", lambda entry: parse_species_count(entry["tally"]).isNull()
    )
    return uncounted["species_no"]


def extract_species_reports(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per record and species that has a positive count or is marked as present."""
    tallies = wide.field_array("line", SPECIES_POSITIONS[0], SPECIES_POSITIONS[-1])
    return (
        extract_records(lines)
        .select(
            *LINE_KEY_COLUMNS, EVENT_ID, posexplode(tallies).alias("offset", "tally")
        )
        .filter(col("tally") != "0")
        .withColumns(
            {
                "species_no": col("offset") + SPECIES_POSITIONS[0],
                "individuals": parse_species_count("tally"),
            }
        )
        .filter((col("tally") == PRESENT_UNCOUNTED) | (col("individuals") > 0))
        .join(broadcast(species_names(lines.sparkSession, fields)), "species_no")
        .select(
            *LINE_KEY_COLUMNS, "species_no", "species_name", EVENT_ID, "individuals"
        )
    )


def compute_prevalence(checklists: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Compute the class distribution and majority-class baseline accuracy for each species."""
    count = col("count")
    is_uncounted = col("tally").eqNullSafe(PRESENT_UNCOUNTED)
    aggregates = {
        "present": count_if(count > 0),
        "uncounted": count_if(is_uncounted),
        "unreadable": count_if(count.isNull() & ~is_uncounted),
        "individuals": sum_if(count, count > 0),
    }
    species_stats = (
        checklists.select(inline("species_counts"))
        .withColumn("count", parse_species_count("tally"))
        .groupBy("species_no")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    present = col("present")
    absent = col("absent")
    total_checklists = checklists.agg(F.count("*")).scalar()
    return (
        species_names(checklists.sparkSession, fields)
        .join(species_stats, "species_no", "left")
        .fillna(0, list(aggregates))
        .withColumn(
            "absent", total_checklists - present - col("uncounted") - col("unreadable")
        )
        .select(
            "species_no",
            "species_name",
            "present",
            "absent",
            "uncounted",
            "unreadable",
            "individuals",
            try_divide(greatest(present, absent), present + absent).alias(
                "majority_accuracy"
            ),
        )
    )


def aggregate_tallies(checklists: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the species tallies of each group of checklists in a single scan.

    Returns one row per group and listed species, plus one for ``ALL_CHECKLISTS``, with the group's
    number of ``checklists``, how many are ``labeled`` for the species, how many have it
    ``present``, and the ``largest`` count. Aggregation runs before the window function, so each
    window partition has one row per species.
    """
    sentinel_entry = named_struct(species_no=ALL_CHECKLISTS, tally="0")
    count, listed = col("count"), col("listed")
    group_size = F.max(when(col("species_no") == ALL_CHECKLISTS, listed))
    return (
        checklists.select(
            *keys, inline(concat("species_counts", array(sentinel_entry)))
        )
        .withColumn("count", parse_species_count("tally"))
        .groupBy(*keys, "species_no")
        .agg(
            F.count("*").alias("listed"),
            F.count(count).alias("counted"),
            count_if(count > 0).alias("present"),
            F.max(count).alias("largest"),
        )
        .withColumn("checklists", group_size.over(Window.partitionBy(*keys)))
        .withColumn("labeled", col("checklists") - listed + col("counted"))
        .drop("listed", "counted")
    )


def compute_presence_grid(checklists: DataFrame) -> DataFrame:
    """Compute each species' reporting rate in every one-degree cell and month where it occurs."""
    keys = ("cell_lat", "cell_lon", "obs_month")
    return (
        aggregate_tallies(
            filter_valid_coordinates_and_month(checklists).withColumns(degree_cell()),
            keys,
        )
        .filter(col("present") > 0)
        .select("species_no", *keys, "labeled", "present")
        .withColumn("reporting_rate", col("present") / col("labeled"))
    )


def merge_groups(checklists: DataFrame) -> DataFrame:
    """Merge each group's checklists into one species list, using their latest deliveries."""
    # A correction can remove a checklist from its group, so deduplicate across all deliveries
    # before filtering. Null out the tallies of ungrouped deliveries to reduce the shuffle size.
    deliveries = checklists.withColumn(
        "group_id", when(~is_missing("group_id"), col("group_id"))
    ).withColumn("species_counts", when(isnotnull("group_id"), col("species_counts")))
    members = latest_deliveries(deliveries).filter(isnotnull("group_id"))
    return (
        aggregate_tallies(members, ["group_id"])
        .filter(col("present") > 0)
        .select(
            "group_id",
            "species_no",
            col("checklists").alias("members"),
            col("present").alias("present_on"),
            (col("labeled") - col("present")).alias("absent_on"),
            col("largest").alias("individuals"),
        )
    )


def compute_cooccurrence(checklists: DataFrame, min_pair_count: int = 5) -> DataFrame:
    """Compute Jaccard similarity and lift for species pairs on at least ``min_pair_count`` checklists."""
    species_a = col("species_a")
    species_b = col("species_b")
    pair_count = col("together")
    present_a = col("present_a")
    present_b = col("present_b")
    marginal_count = F.max(when(species_a == species_b, pair_count))
    total_checklists = checklists.agg(F.count("*")).scalar()
    return (
        count_pairs(
            checklists.select(present_species().alias("items")), SPECIES_POSITIONS.stop
        )
        .toDF("species_a", "species_b", "together")
        .filter(pair_count >= min_pair_count)
        .withColumn("present_a", marginal_count.over(Window.partitionBy(species_a)))
        .withColumn("present_b", marginal_count.over(Window.partitionBy(species_b)))
        .filter(species_a < species_b)
        .withColumn("jaccard", pair_count / (present_a + present_b - pair_count))
        .withColumn("lift", pair_count / present_a * total_checklists / present_b)
    )


def estimate_reach(checklists: DataFrame) -> DataFrame:
    """Count reports and estimate distinct sites and observers per species and year.

    Only HyperLogLog sketches are shuffled. The yearly sketches are merged to produce an additional
    ``ALL_YEARS`` row per species.
    """
    id_columns = {"sites": "loc_id", "observers": "observer_id"}
    dated_df = with_columns_evaluated_once(
        checklists,
        obs_year=year(parse_observation_date("obs_year", "obs_day")),
        **{
            name: when(~is_missing(key), xxhash64(key))
            for name, key in id_columns.items()
        },
    ).filter(isnotnull("obs_year"))
    return (
        dated_df.select("obs_year", *id_columns, inline("species_counts"))
        .filter(parse_species_count("tally") > 0)
        .groupBy("species_no", "obs_year")
        .agg(
            F.count("*").alias("reports"),
            *(hll_sketch_agg(name, SKETCH_BITS).alias(name) for name in id_columns),
        )
        .withColumn("obs_year", explode(array("obs_year", lit(ALL_YEARS))))
        .groupBy("species_no", "obs_year")
        .agg(
            F.sum("reports").alias("reports"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in id_columns
            ),
        )
    )
