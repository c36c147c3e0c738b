"""Fit families of logistic regressions: one model per species, region or feature set.

Each function returns a report. The per-species and per-region fits also return model weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    try_divide,
)

from fieldmark.frames import create_local_df, with_columns_evaluated_once
from fieldmark.functions.values import to_exact_int
from fieldmark.layout import FEATURES, REGIONS, SPECIES_POSITIONS
from fieldmark.models.newton import (
    LogisticModels,
    fit_logistic_models,
    shared_label_columns,
)
from fieldmark.operators.examples import feature, is_test, is_train, with_split
from fieldmark.operators.sites import HABITAT_FEATURES, with_habitat_features
from fieldmark.operators.species import present_species, uncounted_species
from fieldmark.sources.scratch import materialize

COMMON_PERCENT = 5
MIN_ROWS_PER_LABEL = 20
FEATURE_SETS = {"base": len(FEATURES), "habitat": len(FEATURES) + HABITAT_FEATURES}


def _evaluate_models(models: LogisticModels, df: DataFrame) -> DataFrame:
    """Compute each model's training loss and test accuracy."""
    join_keys = ["group", "target"]
    train_metrics = models.measure(df.filter(is_train())).select(
        *join_keys,
        col("rows").alias("fit_rows"),
        col("present").alias("fit_present"),
        try_divide("loss", "rows").alias("log_loss"),
    )
    test_metrics = models.measure(df.filter(is_test())).select(
        *join_keys,
        col("rows").alias("test_rows"),
        try_divide("correct", "rows").alias("accuracy"),
    )
    model_keys = [model[:2] for model in models.table()]
    return (
        create_local_df(df.sparkSession, model_keys, "group int, target int")
        .join(train_metrics, join_keys, "left")
        .join(test_metrics, join_keys, "left")
        .fillna(0, ["fit_rows", "fit_present", "test_rows"])
    )


def _to_target_indices(species_col: str, target_species: Sequence[int]) -> Column:
    """Map an array of species to their indices in ``target_species``, dropping other species."""
    lookup = {species: index for index, species in enumerate(target_species)}
    indices = ", ".join(
        str(lookup.get(species, -1)) for species in range(SPECIES_POSITIONS.stop)
    )
    return expr(
        f"array_remove(transform({species_col}, no -> array({indices})[no]), -1)"
    )


def fit_per_common_species(valid_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit a model without an intercept for each species present in at least 5% of rows."""
    spark = valid_df.sparkSession
    split_df = materialize(
        with_split(valid_df).select(
            lit(0).alias("group"),
            "subset",
            "features",
            present_species().alias("present"),
            uncounted_species().alias("unknown"),
        )
    )
    counts = (
        split_df.select(explode("present").alias("species_no"))
        .groupBy("species_no")
        .count()
    )
    is_common = col("count") * 100 >= split_df.count() * COMMON_PERCENT
    common_species = sorted(
        row.species_no for row in counts.filter(is_common).collect()
    )

    df = split_df.withColumns(
        {
            name: _to_target_indices(name, common_species)
            for name in ("present", "unknown")
        }
    )
    models = fit_logistic_models(
        df.filter(is_train()), [0], [len(FEATURES)] * len(common_species)
    )
    report = _evaluate_models(models, df).select(
        get(lit(common_species).cast("array<int>"), "target").alias("species_no"),
        "fit_rows",
        "fit_present",
        "test_rows",
        "log_loss",
        "accuracy",
    )
    weights = [
        (common_species[target], coefs) for _, target, _, coefs in models.table()
    ]
    return report, create_local_df(
        spark, weights, "species_no int, weights array<double>"
    )


def fit_per_region(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit a model with an intercept for each region with enough training rows of both classes."""
    spark = examples.sparkSession
    region_df = with_columns_evaluated_once(
        with_split(examples), group=to_exact_int(feature("bcr"), REGIONS)
    )
    df = materialize(
        region_df.filter(isnotnull("group"))
        .select("group", "subset", "label", "features")
        .sortWithinPartitions("group")
    ).select("*", *shared_label_columns(col("label")))
    counts = df.groupBy("group").agg(
        count_if(is_train()).alias("fit_rows"),
        count_if(is_train() & (col("label") == 1)).alias("fit_present"),
        count_if(is_test()).alias("test_rows"),
    )
    region_counts = counts.collect()
    eligible_regions = [
        region.group
        for region in region_counts
        if min(region.fit_present, region.fit_rows - region.fit_present)
        >= MIN_ROWS_PER_LABEL
    ]

    models = fit_logistic_models(
        df.filter(is_train()), eligible_regions, [len(FEATURES)], intercept=True
    )
    report = (
        create_local_df(spark, region_counts, counts.schema)
        .join(
            _evaluate_models(models, df).select("group", "log_loss", "accuracy"),
            "group",
            "left",
        )
        .withColumnRenamed("group", "region")
    )
    weights = [
        (region, intercept, coefs) for region, _, intercept, coefs in models.table()
    ]
    schema = "region int, intercept double, weights array<double>"
    return report, create_local_df(spark, weights, schema)


def compare_habitat_features(examples: DataFrame, sites: DataFrame) -> DataFrame:
    """Compare no-intercept models on the 16 base features, with and without habitat features."""
    base_df = with_split(examples).select(
        "delivery_id", "loc_id", "subset", "label", "features"
    )
    enriched_df = materialize(
        with_habitat_features(base_df, sites).drop("delivery_id", "loc_id")
    )
    df = enriched_df.select(
        "*",
        lit(0).alias("group"),
        *shared_label_columns(col("label"), len(FEATURE_SETS)),
    )
    models = fit_logistic_models(
        df.filter(is_train()), [0], list(FEATURE_SETS.values())
    )
    feature_set = get(lit(list(FEATURE_SETS)), "target").alias("feature_set")
    return _evaluate_models(models, df).select(
        feature_set, "fit_rows", "test_rows", "log_loss", "accuracy"
    )
