"""Fit, apply, save and load the voting ensemble of the four classifiers."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.ml import Model, classification
from pyspark.sql import DataFrame, SparkSession

from fieldmark.functions.votes import VOTE_COLUMNS, ensemble_prediction, total
from fieldmark.models import classifiers
from fieldmark.operators.examples import is_train
from fieldmark.session import run_concurrently
from fieldmark.sources.folders import is_published


@dataclass(frozen=True)
class EnsembleMember:
    """A classifier type with its held-out fold and model directory."""

    name: str
    spare_fold: int
    folder: str
    model_class: type[Model]
    fit: Callable[..., Model]
    apply: Callable[[Model, DataFrame], DataFrame]

    def save(self, model: Model, path: str) -> None:
        """Save ``model`` in Spark ML format to this member's directory under ``path``."""
        model.save(f"{path}/{self.folder}")

    def load(self, path: str) -> Model:
        """Load the model from this member's directory under ``path``."""
        return self.model_class.load(f"{path}/{self.folder}")


TREE = EnsembleMember(
    name="tree",
    spare_fold=0,
    folder="DecisionTreeModel",
    model_class=classification.DecisionTreeClassificationModel,
    fit=classifiers.fit_tree,
    apply=classifiers.apply_tree,
)
FOREST = EnsembleMember(
    name="forest",
    spare_fold=1,
    folder="RandomForestModel",
    model_class=classification.RandomForestClassificationModel,
    fit=classifiers.fit_forest,
    apply=classifiers.apply_forest,
)
BOOSTED = EnsembleMember(
    name="boosted",
    spare_fold=2,
    folder="GradientBoostModel",
    model_class=classification.GBTClassificationModel,
    fit=classifiers.fit_boosted,
    apply=classifiers.apply_boosted,
)
LOGISTIC = EnsembleMember(
    name="logistic",
    spare_fold=3,
    folder="LogisticRegressionModel",
    model_class=classification.LogisticRegressionModel,
    fit=classifiers.fit_logistic,
    apply=classifiers.apply_logistic,
)
ALL_MEMBERS = (TREE, FOREST, BOOSTED, LOGISTIC)


class Ensemble:
    """A voting ensemble that predicts presence if at least two of its four models do."""

    def __init__(self, spark: SparkSession, models: Mapping[EnsembleMember, Model]):
        self._spark = spark
        self.models = dict(models)

    @classmethod
    def fit(cls, rows: DataFrame) -> "Ensemble":
        """Fit all members concurrently on the same rows."""
        spark = rows.sparkSession
        with classifiers.laid_out(rows) as train_data:
            parallelism = classifiers.max_concurrent_fits(spark, train_data.count())
            models = run_concurrently(
                spark, lambda m: m.fit(train_data), ALL_MEMBERS, parallelism
            )
        return cls(spark, models)

    @classmethod
    def fit_on_folds(cls, split_df: DataFrame) -> "Ensemble":
        """Fit each member on the training set minus its held-out fold, to decorrelate errors."""

        def fit_member(member: EnsembleMember) -> Model:
            return member.fit(train_data.without_fold(member.spare_fold))

        spark = split_df.sparkSession
        with classifiers.laid_out(split_df.filter(is_train())) as train_data:
            parallelism = classifiers.max_concurrent_fits(spark, train_data.count())
            return cls(
                spark, run_concurrently(spark, fit_member, ALL_MEMBERS, parallelism)
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Ensemble":
        """Load the four models from their directories under ``path``."""
        if not is_published(spark, path):
            raise FileNotFoundError(f"There is no complete set of models at {path}")
        return cls(spark, run_concurrently(spark, lambda m: m.load(path), ALL_MEMBERS))

    def save(self, path: str) -> None:
        """Save the four models to their directories under ``path``."""
        models = self.models
        run_concurrently(self._spark, lambda m: m.save(models[m], path), models)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add each member's vote and the ensemble's ``prediction`` to rows with ``features``."""
        scored = rows
        for member, model in self.models.items():
            scored = member.apply(model, scored)
        prediction = ensemble_prediction(total(VOTE_COLUMNS)).alias("prediction")
        return scored.select(*rows.columns, *VOTE_COLUMNS, prediction)
