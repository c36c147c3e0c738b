"""Jobs that apply, evaluate and explain the stored models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fieldmark.functions.metrics import sigmoid
from fieldmark.functions.votes import MEMBER_NAMES, VOTE_COLUMNS, mean_vote, total
from fieldmark.jobs.trainer import write_predictions
from fieldmark.layout import DEFAULT_SPECIES
from fieldmark.models import evaluation, inspection
from fieldmark.models.stored import StoredEnsemble, StoredLogistic, StoredTrees
from fieldmark.operators.records import classify_requests
from fieldmark.plans.inputs import read_examples, read_usable
from fieldmark.sources.folders import publishing
from fieldmark.sources.scratch import materialize, resolve_output_folder
from fieldmark.sources.tables import read_table


def _read_trees(spark: SparkSession, tables: str) -> StoredTrees:
    return StoredTrees(read_table(spark, tables, "model_nodes"))


def _with_logistic_score(rows: DataFrame, tables: str) -> DataFrame:
    model = StoredLogistic(read_table(rows.sparkSession, tables, "model_weights"))
    return rows.withColumn("score", model.score())


def _predict_examples(spark: SparkSession, tables: str, species: int) -> DataFrame:
    return StoredEnsemble.read(spark, tables).predict(
        read_examples(spark, tables, species)
    )


def predict_decision_tree(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the stored decision tree to every usable checklist."""
    leaf = _read_trees(spark, tables).leaf()
    return (
        read_usable(spark, tables)
        .withColumn("leaf", leaf)
        .select("delivery_id", "leaf.*")
    )


def predict_random_forest(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the stored random forest to every usable checklist using hard majority voting."""
    outputs = _read_trees(spark, tables).outputs("forest")
    scored = read_usable(spark, tables).withColumn("forest", outputs)
    return scored.select(
        "delivery_id",
        col("forest.forest_score").cast("int").alias("votes"),
        col("forest.forest_vote").alias("prediction"),
    )


def predict_boosted_trees(spark: SparkSession, tables: str) -> DataFrame:
    """Apply the stored boosted trees to every usable checklist."""
    outputs = _read_trees(spark, tables).outputs("boosted")
    scored = read_usable(spark, tables).withColumn("boosted", outputs)
    return scored.select(
        "delivery_id",
        col("boosted.boosted_score").alias("score"),
        col("boosted.boosted_vote").alias("prediction"),
    )


def predict_logistic(spark: SparkSession, tables: str) -> DataFrame:
    """Predict presence probability for every usable checklist with the stored logistic model."""
    return _with_logistic_score(read_usable(spark, tables), tables).select(
        "delivery_id",
        "score",
        sigmoid("score").alias("probability"),
        (col("score") > 0).cast("int").alias("prediction"),
    )


def predict_ensemble(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Apply the stored ensemble to unlabeled wide-format lines and write the predictions file."""
    with publishing(
        spark, resolve_output_folder(spark, output, "predictions")
    ) as staging:
        requests = materialize(
            classify_requests(read_table(spark, tables, "unlabeled_lines"))
        )
        predictions = write_predictions(
            StoredEnsemble.read(spark, tables), requests, staging
        )
    vote_fraction = mean_vote(total(VOTE_COLUMNS), lit(len(MEMBER_NAMES))).alias(
        "mean_vote"
    )
    return predictions.select(
        *predictions.drop("prediction").columns, vote_fraction, "prediction"
    )


def predict_range_map(spark: SparkSession, tables: str) -> DataFrame:
    """Map the stored ensemble's predicted presence by grid cell and month at standard effort."""
    sites = read_table(spark, tables, "site_covariates")
    return inspection.range_map(sites, StoredEnsemble.read(spark, tables))


def effort_response_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the partial dependence of the ensemble's predictions on observation duration."""
    checklists = read_usable(spark, tables, spread=True)
    return inspection.effort_response(checklists, StoredEnsemble.read(spark, tables))


def missing_feature_sensitivity(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Measure zero-imputation sensitivity by counting prediction flips per zeroed feature."""
    examples = read_examples(spark, tables, species, spread=True)
    return inspection.missing_sensitivity(examples, StoredEnsemble.read(spark, tables))


def explain_boosted_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each feature's contribution to the stored boosted model's score by month."""
    return inspection.explain_scores(
        read_usable(spark, tables), _read_trees(spark, tables)
    )


def tree_node_coverage(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Count the examples that reach each stored node to find unused branches and stale leaves."""
    nodes = read_table(spark, tables, "model_nodes")
    return inspection.node_coverage(read_examples(spark, tables, species), nodes)


def ensemble_accuracy_by_segment(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Compute the stored models' accuracy by year, region and protocol for error analysis."""
    return evaluation.accuracy_by_segment(_predict_examples(spark, tables, species))


def vote_patterns(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Tabulate the stored models' vote combinations to evaluate breaking ties as present."""
    return evaluation.vote_patterns(_predict_examples(spark, tables, species))


def model_roc_auc(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Compute each stored model's ROC AUC for a threshold-independent comparison."""
    return evaluation.roc_auc(_predict_examples(spark, tables, species))


def threshold_sweep(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Compute the stored logistic model's precision, recall and accuracy at each threshold."""
    scored = _with_logistic_score(read_examples(spark, tables, species), tables)
    return evaluation.threshold_sweep(scored)


def calibration_by_decile(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Compare the stored logistic model's probabilities with observed presence by score decile."""
    scored = _with_logistic_score(read_examples(spark, tables, species), tables)
    return evaluation.calibration(scored)
