"""Model training jobs."""

from pyspark.ml import Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from fieldmark.jobs import trainer
from fieldmark.layout import DEFAULT_SPECIES, EVENT_ID, FEATURES
from fieldmark.models import experiments, families
from fieldmark.models.ensemble import BOOSTED, FOREST, LOGISTIC, TREE, EnsembleMember
from fieldmark.models.habitats import cluster_sites
from fieldmark.models.store import ModelStore, retrain_and_promote
from fieldmark.models.stored import MODEL_TABLES
from fieldmark.operators import occupancy
from fieldmark.operators.deliveries import RECENCY_COLUMNS, latest_deliveries
from fieldmark.operators.examples import (
    leave_fold_out,
    species_label,
    filter_usable_rows,
    used_as,
)
from fieldmark.plans.inputs import read_examples, read_usable
from fieldmark.sources.folders import publish_table, publishing
from fieldmark.sources.scratch import resolve_output_folder
from fieldmark.sources.tables import read_table, table_path


def _build_training_table(spark: SparkSession, tables: str, species: int) -> DataFrame:
    return experiments.build_training_table(read_examples(spark, tables, species))


def _fit_and_save(member: EnsembleMember, rows: DataFrame, output: str | None) -> Model:
    spark = rows.sparkSession
    with publishing(
        spark, resolve_output_folder(spark, output, member.name)
    ) as staging:
        model = member.fit(leave_fold_out(rows, member.spare_fold))
        member.save(model, staging)
    return model


def _train_member(
    member: EnsembleMember, rows: DataFrame, output: str | None, detail_col: Column
) -> DataFrame:
    return member.apply(_fit_and_save(member, rows, output), rows).select(
        "delivery_id",
        "label",
        used_as(member.spare_fold).alias("used_as"),
        detail_col,
        col(f"{member.name}_vote").alias("prediction"),
    )


def train_ensemble(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    species: int = DEFAULT_SPECIES,
) -> DataFrame:
    """Fit four classifiers on the wide lines, save them and report their holdout accuracy."""
    labeled_path = table_path(tables, "labeled_lines")
    output = resolve_output_folder(spark, output, "models")
    return trainer.train(spark, labeled_path, output, species, form="parquet")


def predict_unlabeled(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    species: int = DEFAULT_SPECIES,
) -> DataFrame:
    """Train and save the ensemble, then predict on the unlabeled events with the saved models."""
    output = resolve_output_folder(spark, output, "prediction-run")
    models_path = f"{output}/models"
    unlabeled_path = table_path(tables, "unlabeled_lines")
    train_ensemble(spark, tables, models_path, species)
    return trainer.predict(
        spark, models_path, unlabeled_path, f"{output}/predictions", form="parquet"
    )


def train_predict_score(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    species: int = DEFAULT_SPECIES,
) -> DataFrame:
    """Train, write each model's result file and score those files, in one restartable run."""
    paths = (
        table_path(tables, f"{prefix}_lines")
        for prefix in ("labeled", "unlabeled", "observed")
    )
    output = resolve_output_folder(spark, output, "scored-run")
    return trainer.train_predict_score(spark, *paths, output, species, form="parquet")


def refresh_stored_models(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    species: int = DEFAULT_SPECIES,
) -> DataFrame:
    """Retrain on the latest version of each checklist and promote the new models if they are better.

    ``output`` is the model store path. A new store is seeded with the models in ``tables``.
    """
    store = ModelStore(spark, resolve_output_folder(spark, output, "model-store"))
    if store.current() is None:
        seed_tables = (read_table(spark, tables, name) for name in MODEL_TABLES)
        store.promote(store.add("given", *seed_tables))
    checklists = read_table(spark, tables, "checklists")
    projected = checklists.select(
        EVENT_ID, *RECENCY_COLUMNS, *FEATURES, species_label(species).alias("label")
    )
    examples = filter_usable_rows(
        latest_deliveries(projected).filter(isnotnull("label"))
    )
    return retrain_and_promote(store, experiments.build_training_table(examples))


def train_decision_tree(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    species: int = DEFAULT_SPECIES,
) -> DataFrame:
    """Fit and save a decision tree with four categorical features, then predict on all examples."""
    return _train_member(
        TREE, _build_training_table(spark, tables, species), output, col("leaf_no")
    )


def train_random_forest(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    species: int = DEFAULT_SPECIES,
) -> DataFrame:
    """Fit and save a ten-tree random forest, then predict on all examples by hard majority vote."""
    votes = col("forest_score").alias("votes")
    return _train_member(
        FOREST, _build_training_table(spark, tables, species), output, votes
    )


def train_boosted_trees(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    species: int = DEFAULT_SPECIES,
) -> DataFrame:
    """Fit and save five gradient-boosted trees, then predict on all examples."""
    score = col("boosted_score").alias("score")
    return _train_member(
        BOOSTED, _build_training_table(spark, tables, species), output, score
    )


def train_logistic(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    species: int = DEFAULT_SPECIES,
) -> DataFrame:
    """Fit and save a logistic regression, then report its weights, loss and accuracy."""
    rows = _build_training_table(spark, tables, species)
    return experiments.logistic_report(_fit_and_save(LOGISTIC, rows, output), rows)


def cross_validate_models(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Run four-fold cross-validation of the classifiers and ensemble, excluding the test set."""
    return experiments.cross_validate(_build_training_table(spark, tables, species))


def tune_tree_depth(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    species: int = DEFAULT_SPECIES,
) -> DataFrame:
    """Tune the decision tree's depth on its holdout fold and save the best model."""
    with publishing(
        spark, resolve_output_folder(spark, output, "tuned-tree")
    ) as staging:
        report, tree = experiments.tune_depth(
            _build_training_table(spark, tables, species)
        )
        TREE.save(tree, staging)
    return report


def boosting_round_losses(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Report the loss over twenty boosting rounds to check whether five trees are enough."""
    return experiments.boosting_losses(_build_training_table(spark, tables, species))


def learning_curve(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Report the random forest's accuracy by training set size."""
    return experiments.learning_curve(_build_training_table(spark, tables, species))


def backtest_latest_year(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Backtest the ensemble by training on earlier years and evaluating on the latest year."""
    return experiments.backtest(read_examples(spark, tables, species))


def validate_across_regions(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Cross-validate the random forest on held-out regions.

    A random split puts frequently visited sites in both sets, masking errors on unseen regions.
    """
    return experiments.cross_validate_by_region(
        _build_training_table(spark, tables, species)
    )


def rank_feature_importance(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Fit a random forest and rank the 16 features by importance."""
    return experiments.feature_importance(_build_training_table(spark, tables, species))


def train_common_species(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Fit and save a logistic regression for every commonly reported species, all in one run."""
    report, weights = families.fit_per_common_species(read_usable(spark, tables))
    publish_table(weights, resolve_output_folder(spark, output, "species-weights"))
    return report


def train_regional_models(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    species: int = DEFAULT_SPECIES,
) -> DataFrame:
    """Fit and save a logistic regression per region, since season and effort effects vary."""
    report, weights = families.fit_per_region(read_examples(spark, tables, species))
    publish_table(weights, resolve_output_folder(spark, output, "regional-weights"))
    return report


def habitat_feature_gain(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Measure whether the site covariates that the ensemble ignores would improve a model."""
    sites = read_table(spark, tables, "site_covariates")
    return families.compare_habitat_features(
        read_examples(spark, tables, species), sites
    )


def fit_occupancy(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate site occupancy and detection probabilities for each species."""
    return occupancy.fit_occupancy(read_table(spark, tables, "checklists"))


def cluster_habitats(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster the sites into eight habitat types by land cover."""
    return cluster_sites(read_table(spark, tables, "site_covariates"))
