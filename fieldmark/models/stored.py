"""Inference with models stored in the ``model_nodes`` and ``model_weights`` tables.

A model is read once, checked for size and shipped with the tasks. Scoring is then a narrow map
over ``features``, with no join and no shuffle, and works on streams as well.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, get, lit, posexplode

from fieldmark.frames import collect_bounded
from fieldmark.functions.votes import VOTE_COLUMNS, ensemble_prediction, total
from fieldmark.layout import FEATURES
from fieldmark.models.arrays import matrix_to_lists, lists_to_matrix
from fieldmark.models.trees import Tree
from fieldmark.sources.tables import read_table

MAX_NODES = 500_000
MODEL_TABLES = ("model_nodes", "model_weights")
TREE_MODELS = ("tree", "forest", "boosted")


def _apply_features_udf(
    kernel: Callable[[np.ndarray], pa.Array], return_type: str
) -> Column:
    """Apply a NumPy function to batches of ``features``."""

    @arrow_udf(return_type)
    def walk_trees(features: pa.Array) -> pa.Array:
        return kernel(lists_to_matrix(features, len(FEATURES)))

    return walk_trees("features")


def _to_struct_array(**fields: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class StoredTrees:
    """Tree models loaded from a node table. Methods return columns computed from ``features``."""

    def __init__(self, nodes: DataFrame):
        rows = collect_bounded(nodes, MAX_NODES, "table of model nodes")
        nodes_by_id = {row.node_id: row for row in rows}
        self.models: dict[str, list[Tree]] = {}
        for root in sorted(
            (row for row in rows if row.is_root), key=lambda row: row.tree_no
        ):
            self.models.setdefault(root.model_name, []).append(Tree(root, nodes_by_id))

    def all_trees(self) -> list[Tree]:
        """Return the trees of all models as a flat list."""
        return [tree for trees in self.models.values() for tree in trees]

    def outputs(self, *models: str) -> Column:
        """Return a struct with ``<model>_score`` and ``<model>_vote`` for each named model."""
        self._require(models)

        def kernel(features: np.ndarray) -> pa.Array:
            fields = {}
            for model in models:
                leaves = [tree.leaves(features) for tree in self.models[model]]
                fields[f"{model}_score"], fields[f"{model}_vote"] = self._judge(
                    model, leaves
                )
            return _to_struct_array(**fields)

        schema = ", ".join(
            f"{model}_score double, {model}_vote int" for model in models
        )
        return _apply_features_udf(kernel, schema)

    def votes_if(self, overrides: Sequence[tuple[int, float]]) -> Column:
        """Count the tree models that vote 1 under each ``(slot, value)`` feature override.

        A row's baseline leaf determines whether and where the override changes its decision path,
        so only the affected rows are traversed again, starting where the path diverges.
        """
        self._require(TREE_MODELS)
        divergences = {
            (model, override): [tree.detours(*override) for tree in self.models[model]]
            for model in TREE_MODELS
            for override in overrides
        }

        def kernel(features: np.ndarray) -> pa.Array:
            votes = np.zeros((len(features), len(overrides)), np.int32)
            perturbed = features.copy()
            for model in TREE_MODELS:
                trees = self.models[model]
                baseline_leaves = [tree.leaves(features) for tree in trees]
                for override_idx, (slot, value) in enumerate(overrides):
                    perturbed[:, slot] = value
                    leaves = [leaf_idx.copy() for leaf_idx in baseline_leaves]
                    for tree, divergence, leaf_idx in zip(
                        trees, divergences[model, (slot, value)], leaves
                    ):
                        rows = np.flatnonzero(divergence[leaf_idx] >= 0)
                        leaf_idx[rows] = tree.walk(
                            perturbed, rows, divergence[leaf_idx[rows]]
                        )
                    votes[:, override_idx] += self._judge(model, leaves)[1]
                    perturbed[:, slot] = features[:, slot]
            return matrix_to_lists(votes)

        return _apply_features_udf(kernel, "array<int>")

    def leaf(self, model: str = "tree") -> Column:
        """Return a struct of ``leaf_id``, ``steps_taken`` and ``prediction`` for a single tree."""
        self._require([model])
        (tree,) = self.models[model]

        def kernel(features: np.ndarray) -> pa.Array:
            leaf_idx = tree.leaves(features)
            return _to_struct_array(
                leaf_id=tree.node_id[leaf_idx],
                steps_taken=tree.depth[leaf_idx],
                prediction=tree.prediction[leaf_idx].astype(np.int32),
            )

        return _apply_features_udf(
            kernel, "leaf_id bigint, steps_taken int, prediction int"
        )

    def leaf_ids(self) -> Column:
        """Return the ID of the terminal node reached in every tree of every model."""
        trees = self.all_trees()

        def kernel(features: np.ndarray) -> pa.Array:
            ids = [tree.node_id[tree.leaves(features)] for tree in trees]
            return matrix_to_lists(np.column_stack(ids))

        return _apply_features_udf(kernel, "array<bigint>")

    def credits(self, model: str = "boosted") -> Column:
        """Return each feature's contribution to the model's score, relative to its root nodes."""
        self._require([model])
        contributions = [(tree, tree.credits()) for tree in self.models[model]]

        def kernel(features: np.ndarray) -> pa.Array:
            return matrix_to_lists(
                sum(lookup[tree.leaves(features)] for tree, lookup in contributions)
            )

        return _apply_features_udf(kernel, "array<double>")

    def _judge(
        self, model: str, leaves: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute a model's score and vote: by weighted sum if boosted, else by strict majority."""
        tree_leaves = list(zip(self.models[model], leaves))
        if model == "boosted":
            score = sum(
                (tree.weight * tree.prediction)[idx] for tree, idx in tree_leaves
            )
            threshold = 0
        else:
            score = sum(
                (tree.prediction == 1).astype(float)[idx] for tree, idx in tree_leaves
            )
            threshold = len(tree_leaves) / 2
        return score, (score > threshold).astype(np.int32)

    def _require(self, models: Sequence[str]) -> None:
        if missing := set(models) - set(self.models):
            raise ValueError(
                f"The node table has no model named {', '.join(sorted(missing))}"
            )


class StoredLogistic:
    """A logistic regression loaded from a weight table, with no intercept or feature scaling."""

    def __init__(self, weights: DataFrame):
        logistic_df = weights.filter(col("model_name") == "logistic").select(
            "feature_slot", "weight"
        )
        self.weights = sorted(
            collect_bounded(logistic_df, len(FEATURES), "logistic model")
        )

    def score(self, value_sql: str = "features[{slot}]") -> Column:
        """Return the weighted sum of the features, reading each via the ``value_sql`` template."""
        terms = [
            f"double('{weight!r}') * {value_sql.format(slot=slot)}"
            for slot, weight in self.weights
        ]
        return expr(" + ".join(terms) or "0D")


class StoredEnsemble:
    """A voting ensemble of the four stored models."""

    def __init__(self, nodes: DataFrame, weights: DataFrame):
        self.trees = StoredTrees(nodes)
        self.logistic = StoredLogistic(weights)

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "StoredEnsemble":
        """Load the ensemble from a directory of model tables."""
        return cls(*(read_table(spark, tables_dir, name) for name in MODEL_TABLES))

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add each model's score and vote, the positive ``votes`` count and the ``prediction``."""
        return (
            rows.withColumns(
                {
                    "trees": self.trees.outputs(*TREE_MODELS),
                    "logistic_score": self.logistic.score(),
                }
            )
            .select("*", "trees.*")
            .withColumn("logistic_vote", (col("logistic_score") > 0).cast("int"))
            .withColumn("votes", total(VOTE_COLUMNS))
            .withColumn("prediction", ensemble_prediction("votes"))
            .drop("trees")
        )

    def what_if(
        self, rows: DataFrame, overrides: Sequence[tuple[int, float]]
    ) -> DataFrame:
        """Emit each row per ``(slot, value)`` override, with ``change_no`` and ``changed_votes``."""
        slots, values = ([*items] for items in zip(*overrides))
        changed_score = self.logistic.score(
            "if(_slot = {slot}, _value, features[{slot}])"
        )
        return (
            rows.withColumn("_tree_votes", self.trees.votes_if(overrides))
            .select(
                *rows.columns,
                posexplode("_tree_votes").alias("change_no", "_tree_votes"),
            )
            .withColumn("_slot", get(lit(slots), "change_no"))
            .withColumn("_value", get(lit(values), "change_no"))
            .withColumn(
                "changed_votes", col("_tree_votes") + (changed_score > 0).cast("int")
            )
            .drop("_tree_votes", "_slot", "_value")
        )
