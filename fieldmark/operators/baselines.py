"""Heuristic baselines that trained models are expected to outperform."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, unix_date, when, zeroifnull

from fieldmark.frames import with_columns_evaluated_once
from fieldmark.functions.values import is_missing, parse_observation_date
from fieldmark.functions.votes import majority_vote
from fieldmark.operators.examples import is_test, is_train
from fieldmark.operators.joins import join_lookup
from fieldmark.operators.neighbors import sum_within_radius
from fieldmark.operators.places import filter_valid_coordinates_and_month
from fieldmark.sources.scratch import materialize


def predict_from_site_history(
    examples: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Predict each example by majority vote of its site's labels in the prior ``lookback_days``.

    The window runs over daily aggregates, so even a heavily skewed site has at most one row per day.
    """
    dated = with_columns_evaluated_once(
        examples.filter(~is_missing("loc_id")),
        day=unix_date(parse_observation_date("obs_year", "obs_day")),
    ).filter(isnotnull("day"))
    visits = materialize(dated.select("delivery_id", "label", "loc_id", "day"))

    site_window = Window.partitionBy("loc_id").orderBy("day")
    lookback_window = site_window.rangeBetween(-lookback_days, -1)
    history_window = site_window.rowsBetween(Window.unboundedPreceding, -1)
    last_present_day = F.max(when(col("present") > 0, col("day"))).over(history_window)
    history = materialize(
        visits.groupBy("loc_id", "day")
        .agg(count("*").alias("rows"), F.sum("label").alias("present"))
        .select(
            "loc_id",
            "day",
            zeroifnull(F.sum("rows").over(lookback_window)).alias("prior_rows"),
            zeroifnull(F.sum("present").over(lookback_window)).alias("prior_present"),
            (col("day") - last_present_day).alias("days_since_present"),
        )
    )
    return join_lookup(visits, history, ["loc_id", "day"], ["delivery_id"]).select(
        "delivery_id",
        "label",
        "prior_rows",
        "prior_present",
        majority_vote("prior_present", "prior_rows").alias("prediction"),
        "days_since_present",
    )


def predict_from_nearby_presence(
    split_examples: DataFrame, radius_km: float = 25.0
) -> DataFrame:
    """Predict each test row from the training rows of the same month within ``radius_km``.

    The radius search runs on distinct locations, so its cost is independent of the rows per site.
    """
    join_keys = ["obs_month", "lat", "lon"]
    count_cols = ["neighbors", "neighbors_present"]
    valid_df = materialize(
        filter_valid_coordinates_and_month(split_examples).select(
            "delivery_id", "label", "subset", *join_keys
        )
    )
    train_counts = (
        valid_df.filter(is_train())
        .groupBy(*join_keys)
        .agg(count("*").alias("neighbors"), F.sum("label").alias("neighbors_present"))
    )
    test_df = valid_df.filter(is_test())
    neighbor_counts = sum_within_radius(
        test_df.select(*join_keys).distinct(),
        train_counts,
        radius_km,
        "obs_month",
        count_cols,
    )
    return (
        join_lookup(test_df, materialize(neighbor_counts), join_keys, ["delivery_id"])
        .fillna(0, count_cols)
        .select("delivery_id", "label", *count_cols)
        .withColumn("prediction", majority_vote("neighbors_present", "neighbors"))
    )
