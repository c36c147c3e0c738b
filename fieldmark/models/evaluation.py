"""Evaluation metrics. Inputs are examples with their ``label`` and the models' outputs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    least,
    lit,
    rint,
    row_number,
    try_divide,
    when,
    zeroifnull,
)

from fieldmark.frames import named_struct, create_local_df, with_columns_evaluated_once
from fieldmark.functions.metrics import precision_and_recall, sigmoid, sum_if
from fieldmark.functions.values import fill_missing
from fieldmark.functions.votes import (
    PREDICTION_COLUMNS,
    VOTE_COLUMNS,
    explode_predictions,
)
from fieldmark.layout import UNKNOWN
from fieldmark.operators.ordering import with_running_totals
from fieldmark.sources.scratch import materialize

# Round scores before ranking so that floating-point summation order cannot break ties.
SCORE_DECIMALS = 9
SEGMENT_DIMENSIONS = ("obs_year", "bcr", "count_type")
CUTOFF_PERCENTS = range(1, 100)


def accuracy_by_model(predictions: DataFrame) -> DataFrame:
    """Compute the accuracy of each member and the ensemble in a single pass, one row per model."""
    label = col("label")
    correct_counts = (
        named_struct(model=model, correct=count_if(col(column) == label))
        for model, column in PREDICTION_COLUMNS.items()
    )
    return (
        predictions.agg(
            count("*").alias("test_rows"),
            count_if(label == 1).alias("test_present"),
            array(*correct_counts).alias("hits"),
        )
        .select("test_rows", "test_present", inline("hits"))
        .select("model", "test_rows", "test_present", "correct")
        .withColumn("accuracy", try_divide("correct", "test_rows"))
    )


def accuracy_by_segment(predictions: DataFrame) -> DataFrame:
    """Compute each model's accuracy overall and by year, region and protocol.

    Examples are pre-aggregated so that only the counts are exploded by segment and model.
    """
    segments = array(
        named_struct(dimension="all", segment="all"),
        *(
            named_struct(dimension=name, segment=fill_missing(name, UNKNOWN))
            for name in SEGMENT_DIMENSIONS
        ),
    )
    label = col("label")
    predicted = col("predicted")
    return (
        predictions.groupBy("label", *SEGMENT_DIMENSIONS, *PREDICTION_COLUMNS.values())
        .count()
        .select("*", inline(segments))
        .select("dimension", "segment", "label", "count", explode_predictions())
        .groupBy("model", "dimension", "segment")
        .agg(
            F.sum("count").alias("examples"),
            sum_if("count", label == 1).alias("present"),
            sum_if("count", predicted == 1).alias("predicted_present"),
            sum_if("count", predicted == label).alias("correct"),
        )
        .withColumn("accuracy", col("correct") / col("examples"))
    )


def vote_patterns(predictions: DataFrame) -> DataFrame:
    """Compute the frequency and prediction accuracy of each combination of votes."""
    return predictions.groupBy(*VOTE_COLUMNS, "prediction").agg(
        count("*").alias("examples"),
        F.sum("label").alias("present"),
        (count_if(col("label") == col("prediction")) / count("*")).alias("accuracy"),
    )


def roc_auc(predictions: DataFrame) -> DataFrame:
    """Compute each model's exact ROC AUC, using running totals to avoid pairwise comparisons."""
    score_cols = {
        "tree": col("tree_vote"),
        "forest": col("forest_score"),
        "boosted": F.round("boosted_score", SCORE_DECIMALS),
        "logistic": F.round("logistic_score", SCORE_DECIMALS),
        "ensemble": col("votes"),
    }
    scores = (
        named_struct(model=name, score=c.cast("double"))
        for name, c in score_cols.items()
    )
    histogram = (
        predictions.select("label", inline(array(*scores)))
        .groupBy("model", "score")
        .agg(F.sum("label").alias("present"), F.sum(1 - col("label")).alias("absent"))
    )
    zero_counts = create_local_df(
        predictions.sparkSession,
        [(model, 0, 0) for model in score_cols],
        "model string, present bigint, absent bigint",
    )
    negatives_below = col("absent_so_far") - col("absent") / 2
    pair_count = F.sum("present").cast("double") * F.sum("absent")
    return (
        with_running_totals(histogram, "model", ["score"], ["absent"])
        .unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("model")
        .agg(
            F.sum("present").alias("present"),
            F.sum("absent").alias("absent"),
            try_divide(F.sum(col("present") * negatives_below), pair_count).alias(
                "auc"
            ),
        )
    )


def threshold_sweep(scored: DataFrame) -> DataFrame:
    """Compute the confusion matrix of a logistic ``score`` at each cutoff from 1% to 99%.

    Each example is binned once, under the highest cutoff that it exceeds.
    """
    prob = col("chance")
    rounded = rint(prob * 100)
    cutoff_bin = least(
        when(prob > rounded / 100, rounded).otherwise(rounded - 1), lit(99)
    )
    cutoffs = create_local_df(
        scored.sparkSession, zip(CUTOFF_PERCENTS), "cutoff_percent int"
    )
    histogram = (
        with_columns_evaluated_once(scored, chance=sigmoid("score"))
        .select(cutoff_bin.cast("int").alias("cutoff_percent"), "label")
        .unionByName(cutoffs, allowMissingColumns=True)
        .groupBy("cutoff_percent")
        .agg(*(count_if(col("label") == n).alias(f"label_{n}") for n in (0, 1)))
    )
    # Unpartitioned windows are safe here because there is only one row per cutoff.
    by_cutoff = Window.orderBy("cutoff_percent")
    above_cutoff = by_cutoff.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    below_cutoff = by_cutoff.rowsBetween(Window.unboundedPreceding, -1)
    correct = expr("true_pos + true_neg")
    errors = expr("false_pos + false_neg")
    return (
        histogram.select(
            "cutoff_percent",
            F.sum("label_1").over(above_cutoff).alias("true_pos"),
            F.sum("label_0").over(above_cutoff).alias("false_pos"),
            zeroifnull(F.sum("label_1").over(below_cutoff)).alias("false_neg"),
            zeroifnull(F.sum("label_0").over(below_cutoff)).alias("true_neg"),
        )
        .filter(col("cutoff_percent") >= CUTOFF_PERCENTS[0])
        .withColumns(
            {
                **precision_and_recall(),
                "accuracy": try_divide(correct, correct + errors),
            }
        )
        .withColumn(
            "best", row_number().over(Window.orderBy(-correct, "cutoff_percent")) == 1
        )
    )


def calibration(scored: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare predicted and observed presence in exact quantile bins of the logistic ``score``."""
    df = materialize(
        scored.select(
            lit("logistic").alias("model"),
            F.round("score", SCORE_DECIMALS).alias("rank_score"),
            sigmoid("score").alias("chance"),
            "delivery_id",
            "label",
            lit(1).alias("rows"),
        )
    )
    decile = expr(f"int((rows_so_far - 1) * {num_bins} div rows_total) + 1")
    return (
        with_running_totals(df, "model", ["rank_score", "delivery_id"], ["rows"])
        .groupBy(decile.alias("decile"))
        .agg(
            count("*").alias("examples"),
            F.sum("label").alias("present"),
            avg("chance").alias("mean_probability"),
            avg((col("chance") - col("label")) ** 2).alias("brier"),
        )
    )
