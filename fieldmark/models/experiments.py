"""Experiments that fit the classifiers repeatedly for evaluation and hyperparameter tuning.

``build_training_table`` materializes the parsed examples once. Independent fits run concurrently.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    least,
    lit,
    posexplode,
    size,
    try_divide,
    when,
)

from fieldmark.frames import create_local_df, union_all
from fieldmark.functions.metrics import log_loss, sum_if
from fieldmark.functions.sampling import FOLDS
from fieldmark.functions.values import parse_observation_date, to_exact_int
from fieldmark.layout import FEATURES, REGIONS
from fieldmark.models.classifiers import (
    max_concurrent_fits,
    laid_out,
    continuous_vector,
)
from fieldmark.models.ensemble import (
    ALL_MEMBERS,
    BOOSTED,
    FOREST,
    LOGISTIC,
    TREE,
    Ensemble,
    EnsembleMember,
)
from fieldmark.models.evaluation import accuracy_by_model
from fieldmark.models.export import load_node_table
from fieldmark.models.stored import StoredTrees
from fieldmark.operators.examples import (
    feature,
    is_test,
    is_train,
    leave_fold_out,
    with_split,
)
from fieldmark.session import run_concurrently
from fieldmark.sources.scratch import materialize, new_scratch_path

TREE_DEPTHS = (3, 5, 7, 9, 11, 13)
DATA_PERCENTS = (5, 10, 20, 40, 80)
REGION_GROUPS = 4


def build_training_table(examples: DataFrame, *extra_cols: Column) -> DataFrame:
    """Split checklist examples and materialize only the training columns and ``extra_cols``."""
    columns = [
        "delivery_id",
        "label",
        "features",
        "bucket",
        "subset",
        "fold",
        *extra_cols,
    ]
    split_df = materialize(with_split(examples).select(*columns))
    return split_df.withColumn("row_key", col("delivery_id"))


def logistic_report(model: Model, df: DataFrame) -> DataFrame:
    """Report the weights, log loss and test accuracy of the ensemble's logistic regression."""
    in_train_folds = col("fold") != LOGISTIC.spare_fold
    is_correct = col("logistic_vote") == col("label")
    weights = lit(model.coefficients.toArray().tolist())
    metrics = {
        "fit_rows": count_if(in_train_folds),
        "test_rows": count_if(is_test()),
        "log_loss": avg(when(in_train_folds, log_loss("logistic_score", "label"))),
        "accuracy": try_divide(count_if(is_test() & is_correct), count_if(is_test())),
    }
    feature_name = get(lit(list(FEATURES)), "feature_slot").alias("feature")
    return (
        LOGISTIC.apply(model, df)
        .agg(*(metric.alias(column) for column, metric in metrics.items()))
        .select(posexplode(weights).alias("feature_slot", "weight"), *metrics)
        .select("feature_slot", feature_name, "weight", *metrics)
    )


def cross_validate(df: DataFrame) -> DataFrame:
    """Run k-fold cross-validation and report per-fold accuracy for each member and the ensemble."""

    def fit_member(task: tuple[EnsembleMember, int]) -> Model:
        member, fold = task
        return member.fit(train_data.without_fold(fold))

    def evaluate_fold(fold: int) -> DataFrame:
        ensemble = Ensemble(
            spark, {member: models[member, fold] for member in ALL_MEMBERS}
        )
        return accuracy_by_model(
            ensemble.predict(df.filter(col("fold") == fold))
        ).select(
            lit(fold).alias("fold"),
            "model",
            lit(train_data.without_fold(fold).count()).cast("bigint").alias("fit_rows"),
            col("test_rows").alias("check_rows"),
            col("test_present").alias("check_present"),
            "correct",
            "accuracy",
        )

    spark = df.sparkSession
    slowest_first = (BOOSTED, LOGISTIC, FOREST, TREE)
    with laid_out(df.filter(is_train())) as train_data:
        parallelism = max_concurrent_fits(spark, train_data.count())
        models = run_concurrently(
            spark, fit_member, product(slowest_first, range(FOLDS)), parallelism
        )
    return union_all(run_concurrently(spark, evaluate_fold, range(FOLDS)).values())


def backtest(examples: DataFrame) -> DataFrame:
    """Report the ensemble's accuracy on the latest year after training on all earlier years."""
    year = col("year")
    df = build_training_table(
        examples, F.year(parse_observation_date("obs_year", "obs_day")).alias("year")
    )
    first_year, last_year = df.agg(F.min(year), F.max(year)).first()
    if first_year == last_year:
        schema = (
            "model string, test_year int, fit_rows bigint, test_rows bigint, "
            "test_present bigint, correct bigint, accuracy double"
        )
        return create_local_df(df.sparkSession, [], schema)
    train_df = df.filter(year < last_year)
    metrics = accuracy_by_model(
        Ensemble.fit(train_df).predict(df.filter(year == last_year))
    )
    return metrics.select(
        "model",
        lit(last_year).alias("test_year"),
        lit(train_df.count()).cast("bigint").alias("fit_rows"),
        *metrics.drop("model").columns,
    )


def _evaluate_forest(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Fit a forest and return one row of test metrics. Accuracy is null if either set is empty."""
    train_count = train_df.count()
    correct_count = count_if(col("forest_vote") == col("label"))
    return (
        FOREST.apply(FOREST.fit(train_df), test_df)
        .agg(
            lit(train_count).cast("bigint").alias("fit_rows"),
            count("*").alias("test_rows"),
            count_if(col("label") == 1).alias("test_present"),
            when((count("*") > 0) & (train_count > 0), correct_count).alias("correct"),
        )
        .withColumn("accuracy", try_divide("correct", "test_rows"))
    )


def learning_curve(df: DataFrame, percents: Sequence[int] = DATA_PERCENTS) -> DataFrame:
    """Report the forest's test accuracy after training on nested samples of increasing size."""

    def run_trial(percent: int) -> DataFrame:
        result = _evaluate_forest(
            df.filter(col("bucket") < percent), df.filter(is_test())
        )
        return result.select(lit(percent).alias("data_percent"), "*").drop(
            "test_present"
        )

    parallelism = max_concurrent_fits(df.sparkSession, df.count())
    return union_all(
        run_concurrently(df.sparkSession, run_trial, percents, parallelism).values()
    )


def cross_validate_by_region(df: DataFrame) -> DataFrame:
    """Report the forest's accuracy on each region group after training on all other regions."""
    region = to_exact_int(feature("bcr"), REGIONS)
    group = region % REGION_GROUPS
    group_sizes = dict(
        df.filter(region.isNotNull())
        .groupBy(group)
        .agg(count_distinct(region))
        .collect()
    )

    def run_trial(held_out: int) -> DataFrame:
        return _evaluate_forest(
            df.filter(group != held_out), df.filter(group == held_out)
        ).select(
            lit(held_out).alias("region_group"),
            lit(group_sizes[held_out]).alias("regions"),
            "*",
        )

    schema = (
        "region_group int, regions bigint, fit_rows bigint, test_rows bigint, "
        "test_present bigint, correct bigint, accuracy double"
    )
    parallelism = max_concurrent_fits(df.sparkSession, df.count())
    trials = run_concurrently(
        df.sparkSession, run_trial, group_sizes, parallelism
    ).values()
    return union_all([create_local_df(df.sparkSession, [], schema), *trials])


def feature_importance(df: DataFrame) -> DataFrame:
    """Fit a random forest and rank the features by normalized Gini importance."""
    train_df = df.filter(is_train())
    importances = FOREST.fit(train_df).featureImportances.toArray().tolist()
    train_count = train_df.count()
    ranking = sorted(range(len(FEATURES)), key=lambda index: -importances[index])
    return create_local_df(
        df.sparkSession,
        [
            (index, FEATURES[index], train_count, importances[index], rank)
            for rank, index in enumerate(ranking, 1)
        ],
        "feature_slot int, feature string, fit_rows bigint, importance double, place int",
    )


def boosting_losses(df: DataFrame, trees: int = 20) -> DataFrame:
    """Report the mean training and validation log loss after each boosting iteration."""
    splits = {
        "fit": leave_fold_out(df, BOOSTED.spare_fold),
        "check": df.filter(col("fold") == BOOSTED.spare_fold),
    }
    model = BOOSTED.fit(splits["fit"], maxIter=trees)

    def evaluate_split(split: str) -> tuple[int, list[float | None]]:
        row_count = splits[split].count()
        if row_count == 0:
            return 0, [None] * trees
        vector_df = (
            splits[split].select("label", continuous_vector()).toDF("label", "features")
        )
        # Spark's loss is twice the natural-log loss.
        return row_count, [loss / 2 for loss in model.evaluateEachIteration(vector_df)]

    counts, losses = zip(
        *run_concurrently(df.sparkSession, evaluate_split, splits).values()
    )
    return create_local_df(
        df.sparkSession,
        [
            (iteration, *counts, *loss_pair)
            for iteration, loss_pair in enumerate(zip(*losses), 1)
        ],
        "round_no int, fit_rows bigint, check_rows bigint, fit_loss double, check_loss double",
    )


def tune_depth(
    df: DataFrame, depths: Sequence[int] = TREE_DEPTHS
) -> tuple[DataFrame, Model]:
    """Return correct training and validation prediction counts per depth, and the best tree.

    Trees grow greedily, so a shallow tree is a truncation of a deeper one. Only the deepest tree
    is fitted for the comparison, and all its truncations are scored in a single pass.
    """
    spark = df.sparkSession
    train_df = leave_fold_out(df, TREE.spare_fold)
    deepest_model = TREE.fit(train_df, maxDepth=max(depths))
    model_path = new_scratch_path(spark)
    TREE.save(deepest_model, model_path)
    stored_trees = StoredTrees(load_node_table(spark, model_path, TREE))
    (tree,) = stored_trees.all_trees()
    path_predictions = create_local_df(
        spark,
        [
            (int(leaf_id), tree.prediction[tree.path(index)].tolist())
            for index, leaf_id in enumerate(tree.node_id)
        ],
        "leaf_id bigint, predictions array<double>",
    )

    is_validation = col("is_check")
    effective_depth = least("max_depth", size("predictions") - 1)
    is_correct = get("predictions", effective_depth) == col("label")
    trials = (
        df.filter(is_train())
        .withColumn("is_check", col("fold") == TREE.spare_fold)
        .select(stored_trees.leaf()["leaf_id"].alias("leaf_id"), "is_check", "label")
        .groupBy("leaf_id", "is_check", "label")
        .count()
        .join(path_predictions, "leaf_id")
        .withColumn("max_depth", explode(lit(list(depths))))
        .unionByName(
            create_local_df(spark, zip(depths), "max_depth int"),
            allowMissingColumns=True,
        )
        .groupBy("max_depth")
        .agg(
            sum_if("count", ~is_validation).alias("fit_rows"),
            sum_if("count", is_validation).alias("check_rows"),
            sum_if("count", ~is_validation & is_correct).alias("fit_correct"),
            sum_if("count", is_validation & is_correct).alias("check_correct"),
        )
    )
    results = trials.collect()
    best_depth = min(
        results, key=lambda trial: (-trial.check_correct, trial.max_depth)
    ).max_depth
    report = create_local_df(spark, results, trials.schema)
    best_model = (
        deepest_model
        if best_depth == max(depths)
        else TREE.fit(train_df, maxDepth=best_depth)
    )
    return report.withColumn("chosen", col("max_depth") == best_depth), best_model
