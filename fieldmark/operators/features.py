"""Statistics for the 16 features. Each pass over the data processes all features together."""

import math
from collections.abc import Callable
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    get,
    isnan,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    signum,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from fieldmark.frames import create_local_df
from fieldmark.layout import FEATURES
from fieldmark.operators.ordering import with_running_totals

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Threshold and scale factor for computing moments of values whose squares could overflow.
_HUGE, _HUGE_UNIT = 1e100, 2.0**600


def feature_slots(spark: SparkSession) -> DataFrame:
    """Return one row per ``feature_slot``, so reports can list every feature even without data."""
    return create_local_df(
        spark, [(slot,) for slot in range(len(FEATURES))], "feature_slot int"
    )


def profile_features(df: DataFrame) -> DataFrame:
    """Compute missing, invalid and zero counts and summary statistics per feature and label.

    In ``features``, missing values must be null and invalid values NaN.
    """
    parsed, value = col("parsed"), col("value")

    def compute_moment(agg_func: Callable[[Column], Column]) -> Column:
        rescaled = agg_func(value / _HUGE_UNIT) * _HUGE_UNIT
        return when(F.max(F.abs(value)) > _HUGE, rescaled).otherwise(agg_func(value))

    return (
        df.select("label", posexplode("features").alias("slot", "parsed"))
        .withColumn("value", when(~isnan(parsed), parsed))
        .groupBy("slot", "label")
        .agg(
            count_if(parsed.isNull()).alias("missing"),
            count_if(isnan(parsed)).alias("junk"),
            count(value).alias("numbers"),
            count_if(value == 0).alias("zeros"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            compute_moment(avg).alias("mean_value"),
            compute_moment(stddev_pop).alias("std_value"),
        )
        .select(get(lit(list(FEATURES)), "slot").alias("feature"), "*")
        .drop("slot")
    )


def compute_correlations(examples: DataFrame) -> DataFrame:
    """Compute Pearson correlations among the features and the label, which takes the last slot."""
    slots = range(len(FEATURES) + 1)
    values = [col("features")[slot] for slot in slots[:-1]]
    # Correlation is scale-invariant, so divide by a power of two near the max to avoid overflow.
    max_abs_values = examples.agg(*(F.max(F.abs(value)) for value in values)).first()
    scaled = (
        value / 2.0 ** (math.frexp(max_abs or 1)[1] - 1)
        for value, max_abs in zip(values, max_abs_values)
    )
    variables = examples.select(
        array(*scaled, col("label").cast("double")).alias("variables")
    )
    # Rounding can give a constant a tiny variance, so detect constants by comparing min and max.
    stddev = when(F.min("value") < F.max("value"), stddev_pop("value"))
    covariances = array(
        *(expr(f"covar_pop(value, variables[{slot}])") for slot in slots)
    )
    slot_a, slot_b = col("slot_a"), col("slot_b")
    stddev_b = F.max(when(slot_a == slot_b, col("deviation"))).over(
        Window.partitionBy(slot_b)
    )
    raw_correlation = try_divide("covariance", col("deviation") * stddev_b)
    correlations = (
        variables.select("variables", posexplode("variables").alias("slot_a", "value"))
        .groupBy("slot_a")
        .agg(
            count("*").alias("examples"),
            stddev.alias("deviation"),
            covariances.alias("covariances"),
        )
        .select("*", posexplode("covariances").alias("slot_b", "covariance"))
        .withColumn("ratio", raw_correlation)
        .withColumn(
            "correlation",
            when(F.abs("ratio") > 1, signum("ratio")).otherwise(col("ratio")),
        )
    )
    pairs = create_local_df(
        examples.sparkSession, combinations(slots, 2), "slot_a int, slot_b int"
    )
    return pairs.join(correlations, ["slot_a", "slot_b"], "left").select(
        slot_a, slot_b, zeroifnull("examples").alias("examples"), "correlation"
    )


def compute_quantiles(examples: DataFrame, bins: int = 32) -> DataFrame:
    """Estimate the inner edges of ``bins`` equal-frequency bins per feature with quantile sketches."""
    probabilities = expr(
        f"array({', '.join(f'{edge / bins}D' for edge in range(1, bins))})"
    )
    return (
        examples.select(posexplode("features").alias("feature_slot", "value"))
        .groupBy("feature_slot")
        .agg(
            count("*").alias("examples"),
            percentile_approx("value", probabilities, QUANTILE_ACCURACY).alias("edges"),
        )
        .select(
            "feature_slot", "examples", posexplode("edges").alias("place", "edge_value")
        )
        .select(
            "feature_slot",
            (col("place") + 1).alias("edge_no"),
            "examples",
            "edge_value",
        )
    )


def compute_drift(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between two datasets for each feature.

    In ``features``, missing values must be null. They are counted, and compared as zeros.
    """
    is_new = col("is_new")
    is_missing = isnull("parsed")
    conditions = {
        "old_rows": ~is_new,
        "new_rows": is_new,
        "old_missing": ~is_new & is_missing,
        "new_missing": is_new & is_missing,
    }
    histogram = (
        old_df.select(lit(False).alias("is_new"), "features")
        .unionByName(new_df.select(lit(True).alias("is_new"), "features"))
        .select("is_new", posexplode("features").alias("feature_slot", "parsed"))
        .groupBy("feature_slot", zeroifnull("parsed").alias("value"))
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )
    count_columns = ("old_rows", "new_rows")
    old_cdf, new_cdf = (
        try_divide(f"{name}_so_far", f"{name}_total") for name in count_columns
    )
    drift = (
        with_running_totals(histogram, "feature_slot", ["value"], count_columns)
        .groupBy("feature_slot")
        .agg(
            *(F.sum(name).alias(name) for name in conditions),
            F.max(F.abs(old_cdf - new_cdf)).alias("max_gap"),
        )
    )
    slots = feature_slots(old_df.sparkSession)
    return slots.join(drift, "feature_slot", "left").fillna(0, list(conditions))
