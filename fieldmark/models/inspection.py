"""Inspection of stored models: feature attribution, sensitivity analysis and node coverage."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    get,
    lit,
    posexplode,
    try_divide,
)

from fieldmark.frames import create_local_df, with_columns_evaluated_once
from fieldmark.functions.votes import MEMBER_NAMES, ensemble_prediction
from fieldmark.layout import CLIMATE_FEATURES, FEATURES, MONTHS, FEATURE_INDEX
from fieldmark.models.stored import StoredEnsemble, StoredTrees
from fieldmark.operators.examples import month_or_zero
from fieldmark.operators.features import feature_slots
from fieldmark.operators.places import degree_cell, filter_valid_coordinates
from fieldmark.operators.sites import parse_numbers_or_zeros

EFFORT_MINUTES = (15, 30, 60, 120, 240, 480)
STANDARD_EFFORT = {
    "effort_hrs": 1,
    "effort_distance_km": 1,
    "effort_area_ha": 0,
    "number_observers": 1,
}


def _vote_summary(votes_col: str, rows: str, present: str) -> list[Column]:
    return [
        count("*").alias(rows),
        F.sum(ensemble_prediction(votes_col)).alias(present),
        (avg(votes_col) / len(MEMBER_NAMES)).alias("mean_vote"),
    ]


def range_map(sites: DataFrame, ensemble: StoredEnsemble) -> DataFrame:
    """Score each site at mid-month with standard effort; aggregate by one-degree cell and month."""
    mid_month_days = [
        datetime.date(2001, month, 15).timetuple().tm_yday for month in MONTHS
    ]
    month = col("obs_month")
    scenario = {
        "obs_month": month,
        "obs_day": get(lit(mid_month_days), month - 1),
        **{name: lit(value) for name, value in STANDARD_EFFORT.items()},
        **{name: get(f"{name}_months", month - 1) for name in CLIMATE_FEATURES},
    }
    raw_features = array(
        *(scenario.get(name, col(name)).cast("string") for name in FEATURES)
    )
    site_features = [name for name in FEATURES if name not in scenario]
    distinct_sites = sites.select(
        "loc_id", *site_features, *(f"{name}_months" for name in CLIMATE_FEATURES)
    ).distinct()
    site_months = filter_valid_coordinates(distinct_sites).withColumn(
        "obs_month", explode(lit(list(MONTHS)))
    )
    return (
        ensemble.predict(
            with_columns_evaluated_once(
                site_months, features=parse_numbers_or_zeros(raw_features)
            )
        )
        .withColumns(degree_cell())
        .groupBy("cell_lat", "cell_lon", "obs_month")
        .agg(*_vote_summary("votes", rows="sites", present="present_sites"))
    )


def effort_response(
    rows: DataFrame, ensemble: StoredEnsemble, minutes: Sequence[int] = EFFORT_MINUTES
) -> DataFrame:
    """Summarize votes by month with every row's effort set to each of the given durations."""
    overrides = [(FEATURE_INDEX["effort_hrs"], duration / 60) for duration in minutes]
    return (
        ensemble.what_if(
            rows.select(month_or_zero().alias("obs_month"), "features"), overrides
        )
        .groupBy(get(lit(list(minutes)), "change_no").alias("minutes"), "obs_month")
        .agg(
            *_vote_summary(
                "changed_votes", rows="row_count", present="predicted_present"
            )
        )
    )


def missing_sensitivity(examples: DataFrame, ensemble: StoredEnsemble) -> DataFrame:
    """Count, per feature, the predictions that flip when it is missing and imputed as zero."""
    baseline = ensemble.predict(examples).select("label", "features", "prediction")
    before = col("prediction")
    after = ensemble_prediction("changed_votes")
    conditions = {
        "changed_rows": get("features", "change_no") != 0,
        "to_present": after > before,
        "to_absent": after < before,
        "correct": after == col("label"),
    }
    counts = (
        ensemble.what_if(baseline, [(slot, 0.0) for slot in FEATURE_INDEX.values()])
        .groupBy(col("change_no").alias("feature_slot"))
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    slots = feature_slots(examples.sparkSession)
    return slots.join(counts, "feature_slot", "left").fillna(0, list(conditions))


def explain_scores(rows: DataFrame, trees: StoredTrees) -> DataFrame:
    """Compute each feature's mean contribution to the boosted score, by month."""
    return (
        rows.select(
            month_or_zero().alias("obs_month"), trees.credits().alias("credits")
        )
        .select("obs_month", posexplode("credits").alias("feature_slot", "credit"))
        .groupBy("obs_month", "feature_slot")
        .agg(
            count("*").alias("row_count"),
            avg("credit").alias("mean_credit"),
            avg(F.abs("credit")).alias("mean_abs_credit"),
        )
    )


def node_coverage(examples: DataFrame, nodes: DataFrame) -> DataFrame:
    """Count the examples that reach each node by rolling leaf counts up to their ancestors."""
    trees = StoredTrees(nodes)
    paths = create_local_df(
        nodes.sparkSession,
        [
            (int(leaf_id), tree.node_id[tree.path(node_idx)].tolist())
            for tree in trees.all_trees()
            for node_idx, leaf_id in enumerate(tree.node_id)
        ],
        "leaf_id bigint, path array<bigint>",
    )
    counts = (
        examples.select("label", trees.leaf_ids().alias("leaf_ids"))
        .select("label", explode("leaf_ids").alias("leaf_id"))
        .groupBy("leaf_id")
        .agg(count("*").alias("examples"), F.sum("label").alias("present"))
        .join(paths, "leaf_id")
        .withColumn("node_id", explode("path"))
        .groupBy("node_id")
        .agg(F.sum("examples").alias("examples"), F.sum("present").alias("present"))
    )
    return (
        nodes.select("node_id", "model_name", "tree_no")
        .join(counts, "node_id", "left")
        .fillna(0, ["examples", "present"])
        .withColumn("present_share", try_divide("present", "examples"))
    )
