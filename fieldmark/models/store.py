"""A registry of model sets, with champion/challenger retraining and promotion."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from fieldmark.frames import create_local_df
from fieldmark.models.ensemble import Ensemble
from fieldmark.models.export import load_model_tables
from fieldmark.models.stored import MODEL_TABLES, StoredEnsemble
from fieldmark.operators.examples import is_test
from fieldmark.sources.folders import publishing
from fieldmark.sources.scratch import materialize, new_scratch_path
from fieldmark.sources.tables import table_path
from fieldmark.sources.versions import VersionedTable


class ModelStore:
    """Stores sets of four models under ``sets`` and a versioned pointer to one under ``current``.

    A set is a directory of tables that the prediction jobs can read. Sets are immutable and never
    deleted, and promotion is a single pointer commit, so the current set is complete even after a
    crash.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, str(path)
        self._notes = VersionedTable(spark, f"{path}/current", "name string")

    def add(self, prefix: str, nodes: DataFrame, weights: DataFrame) -> str:
        """Store a model set without promoting it, and return its name."""
        name = f"{prefix}-{uuid.uuid4().hex[:12]}"
        with publishing(self._spark, self.folder(name)) as staging_dir:
            for table, df in zip(MODEL_TABLES, (nodes, weights)):
                df.write.parquet(table_path(staging_dir, table))
        return name

    def promote(self, name: str) -> None:
        """Make a stored model set the current one."""
        version = max(self._notes.versions(), default=-1) + 1
        self._notes.commit(
            version, create_local_df(self._spark, [(name,)], "name string")
        )

    def current(self) -> str | None:
        """Return the name of the current model set, or None if none has been promoted."""
        pointer = self._notes.latest().first()
        return pointer and pointer.name

    def folder(self, name: str) -> str:
        """Return the directory that holds a model set's tables."""
        return f"{self._path}/sets/{name}"

    def read(self, name: str) -> StoredEnsemble:
        """Load a model set as an ensemble."""
        return StoredEnsemble.read(self._spark, self.folder(name))


def retrain_and_promote(store: ModelStore, training_df: DataFrame) -> DataFrame:
    """Fit candidate models and promote them if they beat the current models' test accuracy.

    ``training_df`` is the output of ``build_training_table``. Returns each test row's predictions
    from the previous models, the candidates, and whichever set is current afterwards.
    """

    def with_predictions(
        examples: DataFrame, set_name: str, **aliases: str
    ) -> DataFrame:
        renamed = (col(column).alias(alias) for alias, column in aliases.items())
        return (
            store.read(set_name).predict(examples).select(*examples.columns, *renamed)
        )

    def count_correct(prediction_col: str) -> Column:
        return count_if(col(prediction_col) == col("label"))

    model_path = new_scratch_path(training_df.sparkSession)
    Ensemble.fit_on_folds(training_df).save(model_path)
    candidate = store.add(
        "candidates", *load_model_tables(training_df.sparkSession, model_path)
    )

    test_df = training_df.filter(is_test()).select("delivery_id", "label", "features")
    test_df = with_predictions(test_df, store.current(), old_prediction="prediction")
    test_df = with_predictions(
        test_df, candidate, new_votes="votes", new_prediction="prediction"
    )
    test_df = materialize(test_df)
    if promoted := test_df.agg(
        count_correct("new_prediction") > count_correct("old_prediction")
    ).first()[0]:
        store.promote(candidate)
    results = test_df.withColumn("promoted", lit(promoted))
    return with_predictions(
        results, store.current(), live_prediction="prediction"
    ).drop("features")
