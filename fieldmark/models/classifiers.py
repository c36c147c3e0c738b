"""Fit and apply the four Spark ML presence classifiers.

Training requires ``label``, ``features`` and a unique ``row_key``. Scoring requires only
``features``. Hyperparameters are set explicitly so that changes to Spark's defaults do not affect
them.
"""

import logging
import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.common import _py2java
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, explode, lit, unwrap_udt

from fieldmark.frames import cached, create_local_df
from fieldmark.functions.sampling import SEED
from fieldmark.functions.votes import total
from fieldmark.layout import CATEGORY_ARITY, FEATURES, FEATURE_INDEX
from fieldmark.models.newton import fit_logistic_models, shared_label_columns
from fieldmark.operators.examples import leave_fold_out, zero_invalid_codes
from fieldmark.session import MAX_CONCURRENT_JOBS

log = logging.getLogger(__name__)

TREE_SETTINGS = {"impurity": "gini", "maxDepth": 9, "maxBins": 4000, "seed": SEED}
FOREST_SETTINGS = {
    "numTrees": 10,
    "bootstrap": True,
    "featureSubsetStrategy": "sqrt",
    "impurity": "gini",
    "maxDepth": 10,
    "maxBins": 32,
    "seed": 4000,
}
BOOSTED_SETTINGS = {
    "maxIter": 5,
    "lossType": "logistic",
    "stepSize": 0.1,
    "maxDepth": 9,
    "maxBins": 32,
    "seed": SEED,
}
LOGISTIC_SETTINGS = {
    "family": "binomial",
    "fitIntercept": False,
    "regParam": 0.0,
    "standardization": True,
    "maxIter": 100,
    "tol": 1e-6,
}

MAX_SINGLE_TASK_ROWS = 2_500
MAX_ROWS_PER_TASK = 2_000_000

# Each running fit caches its own copy of the data (~200 bytes/row). This many rows saturate a core.
FIT_ROWS_PER_CORE = 2_000_000


def continuous_vector() -> Column:
    """Convert ``features`` to a Spark ML ``vector`` with all features treated as continuous."""
    metadata = {"ml_attr": {"num_attrs": len(FEATURES)}}
    return array_to_vector(F.col("features")).alias("vector", metadata=metadata)


def categorical_vector() -> Column:
    """Convert ``features`` to a ``vector`` with categorical metadata. Invalid codes become 0."""
    attributes = {"numeric": [], "nominal": []}
    for name, index in FEATURE_INDEX.items():
        if arity := CATEGORY_ARITY.get(name):
            attributes["nominal"].append(
                {"idx": index, "name": name, "num_vals": arity}
            )
        else:
            attributes["numeric"].append({"idx": index, "name": name})
    metadata = {"ml_attr": {"num_attrs": len(FEATURES), "attrs": attributes}}
    return array_to_vector(zero_invalid_codes()).alias("vector", metadata=metadata)


def num_fit_partitions(row_count: int) -> int:
    """Return the number of partitions for an iterative fit on ``row_count`` rows.

    Random sampling depends on partitioning, so this must not depend on the cluster. Each task sends
    a full set of statistics per iteration, so partition size and count grow at the same rate.
    """
    balanced_count = math.sqrt(row_count / MAX_SINGLE_TASK_ROWS)
    return math.ceil(max(1, balanced_count, row_count / MAX_ROWS_PER_TASK))


def max_concurrent_fits(spark: SparkSession, row_count: int) -> int:
    """Return how many fits on ``row_count`` rows to run concurrently. Results are unaffected.

    Small fits must run concurrently to use all cores. Large concurrent fits would evict each
    other's cached data and reread it from disk on every iteration.
    """
    row_capacity = spark.sparkContext.defaultParallelism * FIT_ROWS_PER_CORE
    return max(1, min(MAX_CONCURRENT_JOBS, row_capacity // max(1, row_count)))


@dataclass(frozen=True)
class FitRows:
    """Training data cached by ``laid_out``, with row counts per fold."""

    rows: DataFrame
    in_fold: Mapping[int | None, int]

    def count(self) -> int:
        """Return the row count without scanning the data."""
        return sum(self.in_fold.values())

    def without_fold(self, fold: int) -> "FitRows":
        """Exclude ``fold``, reusing the same partitioning, row order and cache."""
        fold_counts = {
            fold_id: count for fold_id, count in self.in_fold.items() if fold_id != fold
        }
        return FitRows(leave_fold_out(self.rows, fold), fold_counts)


@contextmanager
def laid_out(rows: DataFrame | FitRows) -> Iterator[FitRows]:
    """Repartition, sort and cache rows for reuse across fits. ``FitRows`` pass through unchanged.

    Bootstrap sampling depends on row order within each partition. A deterministic order keeps fits
    reproducible, even when a partition is recomputed after executor loss. Features are cached as
    a ``vector`` to avoid converting them on every scan.

    If only one fit can run at a time, the cache is disk-only. A fit scans it just a few times, but
    reads its own copy of the data on every iteration, and that copy is far more costly to reload.
    """
    if isinstance(rows, FitRows):
        yield rows
        return
    if "fold" not in rows.columns:
        rows = rows.withColumn("fold", lit(0))
    fold_counts = dict(rows.groupBy("fold").count().collect())
    row_count = sum(fold_counts.values())
    shuffled = rows.repartition(num_fit_partitions(row_count), "row_key")
    ordered = shuffled.sortWithinPartitions("row_key").select(
        "fold", "label", continuous_vector()
    )
    use_memory = max_concurrent_fits(rows.sparkSession, row_count) > 1
    level = StorageLevel.MEMORY_AND_DISK_DESER if use_memory else StorageLevel.DISK_ONLY
    with cached(ordered, level) as cached_df:
        yield FitRows(cached_df, fold_counts)


def _with_features(vector_df: DataFrame) -> DataFrame:
    """Add ``features`` by unwrapping the dense ``vector``, which avoids a conversion."""
    return vector_df.withColumn("features", unwrap_udt("vector")["values"])


def _fit(
    estimator: Estimator, given: DataFrame | FitRows, vector: Column, min_rows: int = 1
) -> Model:
    with laid_out(given) as train_data:
        rows, row_count = train_data.rows, train_data.count()
        if row_count == 0:
            name = type(estimator).__name__
            log.warning(
                'There are no rows to fit the %s on; it will always say "absent"', name
            )
            negative_row = (0, [0.0] * len(FEATURES))
            schema = "label int, features array<double>"
            rows = create_local_df(rows.sparkSession, [negative_row], schema)
            rows, row_count = rows.select("label", continuous_vector()), 1
        if row_count < min_rows:
            # Replicating all rows equally leaves impurities, and therefore splits, unchanged.
            copies = array_repeat(lit(0), math.ceil(min_rows / row_count))
            rows = rows.withColumn("copy", explode(copies))
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
        label = F.col("label").cast("double").alias("label", metadata=label_metadata)
        return estimator.fit(
            _with_features(rows).select(label, vector).toDF("label", "features")
        )


def fit_tree(rows: DataFrame | FitRows, **overrides) -> DecisionTreeClassificationModel:
    """Fit the decision tree, treating month, day and the region codes as unordered categories."""
    estimator = DecisionTreeClassifier(**TREE_SETTINGS | overrides)
    # Spark requires at least as many rows as any feature has categories.
    return _fit(
        estimator, rows, categorical_vector(), min_rows=max(CATEGORY_ARITY.values())
    )


def fit_forest(
    rows: DataFrame | FitRows, **overrides
) -> RandomForestClassificationModel:
    """Fit the random forest."""
    return _fit(
        RandomForestClassifier(**FOREST_SETTINGS | overrides), rows, F.col("vector")
    )


def fit_boosted(rows: DataFrame | FitRows, **overrides) -> GBTClassificationModel:
    """Fit the gradient-boosted trees."""
    return _fit(GBTClassifier(**BOOSTED_SETTINGS | overrides), rows, F.col("vector"))


def fit_logistic(rows: DataFrame | FitRows) -> LogisticRegressionModel:
    """Fit the logistic regression. A constant feature gets weight 0.

    Spark scales features by their standard deviation, so a single outlier can dominate and cause
    premature convergence. Newton's method verifies the optimum or continues until it is reached.
    """
    with laid_out(rows) as train_data:
        model = _fit(
            LogisticRegression(**LOGISTIC_SETTINGS), train_data, F.col("vector")
        )
        initial = np.r_[model.coefficients.toArray(), 0]
        train_df = _with_features(train_data.rows).select(
            "features", lit(0).alias("group"), *shared_label_columns(F.col("label"))
        )
        weights = fit_logistic_models(
            train_df, [0], [len(FEATURES)], start=initial
        ).weights[0, 0]
    if np.array_equal(weights, initial):
        return model
    return _build_logistic_model(train_data.rows.sparkSession, model.uid, weights[:-1])


def _build_logistic_model(
    spark: SparkSession, uid: str, weights: np.ndarray
) -> LogisticRegressionModel:
    """Build a model from ``weights`` using the JVM constructor, which PySpark does not expose."""
    coefficients = _py2java(spark.sparkContext, Vectors.dense(weights))
    jvm_class = spark._jvm.org.apache.spark.ml.classification.LogisticRegressionModel
    model = LogisticRegressionModel(jvm_class(uid, coefficients, 0.0))
    return model.copy(
        {model.getParam(name): value for name, value in LOGISTIC_SETTINGS.items()}
    )


def _apply_model(model: Model, vector_df: DataFrame, **output_cols: str) -> DataFrame:
    """Transform with only the named output columns, so that several models can be chained."""
    disabled_cols = {"predictionCol": "", "rawPredictionCol": "", "probabilityCol": ""}
    params = {"featuresCol": "vector", **disabled_cols, **output_cols}
    return model.transform(
        vector_df, {model.getParam(name): col for name, col in params.items()}
    )


def apply_tree(model: DecisionTreeClassificationModel, rows: DataFrame) -> DataFrame:
    """Add each row's leaf index, ``leaf_no``, and predicted class, ``tree_vote``."""
    vector_df = rows.select("*", categorical_vector())
    return (
        _apply_model(model, vector_df, predictionCol="tree_vote", leafCol="leaf_no")
        .withColumn("leaf_no", F.col("leaf_no").cast("bigint"))
        .withColumn("tree_vote", F.col("tree_vote").cast("int"))
        .drop("vector")
    )


def apply_forest(model: RandomForestClassificationModel, rows: DataFrame) -> DataFrame:
    """Add ``forest_score``, the number of trees predicting 1, and ``forest_vote`` (0 on a tie).

    Each tree is applied separately because the forest's own transform averages probabilities.
    """
    df = rows.select("*", continuous_vector())
    vote_cols = []
    for tree in model.trees:
        vote_cols.append(f"_ballot_{len(vote_cols)}")
        df = _apply_model(tree, df, predictionCol=vote_cols[-1])
    return df.select(
        *rows.columns, total(vote_cols).cast("int").alias("forest_score")
    ).withColumn(
        "forest_vote", (2 * F.col("forest_score") > len(vote_cols)).cast("int")
    )


def _apply_margin(model: Model, rows: DataFrame, name: str) -> DataFrame:
    scored = _apply_model(
        model, rows.select("*", continuous_vector()), rawPredictionCol="_margins"
    )
    score = vector_to_array(F.col("_margins"))[1]
    return scored.select(*rows.columns, score.alias(f"{name}_score")).withColumn(
        f"{name}_vote", (F.col(f"{name}_score") > 0).cast("int")
    )


def apply_boosted(model: GBTClassificationModel, rows: DataFrame) -> DataFrame:
    """Add ``boosted_score``, the weighted sum of the tree predictions, and ``boosted_vote``."""
    return _apply_margin(model, rows, "boosted")


def apply_logistic(model: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """Add ``logistic_score``, the log odds of presence, and ``logistic_vote``."""
    return _apply_margin(model, rows, "logistic")
