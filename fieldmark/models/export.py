"""Convert saved Spark ML models to the ``model_nodes`` and ``model_weights`` tables.

This lets every stored-model report run against a newly trained ensemble.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    get,
    lit,
    sequence,
    shiftleft,
    when,
)

from fieldmark.frames import create_local_df, union_all
from fieldmark.models.ensemble import (
    ALL_MEMBERS,
    BOOSTED,
    FOREST,
    LOGISTIC,
    TREE,
    EnsembleMember,
)
from fieldmark.sources.tables import SCHEMAS


def load_model_tables(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Load the node and weight tables for the four models saved under ``path``."""
    nodes = union_all(
        load_node_table(spark, path, member) for member in (TREE, FOREST, BOOSTED)
    )
    return nodes, load_weight_table(spark, path)


def load_node_table(
    spark: SparkSession, path: str, member: EnsembleMember
) -> DataFrame:
    """Load the nodes of one tree-based model saved under ``path``."""
    model_dir = f"{path}/{member.folder}"
    model_df = spark.read.parquet(f"{model_dir}/data")
    if member is TREE:
        nodes = model_df.withColumns({"treeID": lit(0), "weights": lit(1.0)})
    else:
        trees = spark.read.parquet(f"{model_dir}/treesMetadata").toDF(
            "treeID", "settings", "weights"
        )
        nodes = model_df.select("treeID", "nodeData.*").join(trees, "treeID")

    def to_global_id(id_col: str) -> Column:
        tree_id = col("treeID").cast("bigint") * len(ALL_MEMBERS) + ALL_MEMBERS.index(
            member
        )
        return when(col(id_col) >= 0, shiftleft(tree_id, 32) + col(id_col))

    is_split = col("leftChild") >= 0
    is_categorical = col("split.numCategories") > 0
    split_values = col("split.leftCategoriesOrThreshold")
    # Fitted trees treat invalid codes as 0, while stored trees route them to the right child.
    # Invert every split whose left categories include 0 so that both predict the same.
    is_inverted = is_categorical & array_contains(split_values, 0.0)
    all_codes = sequence(lit(0), col("split.numCategories") - 1).cast("array<double>")
    categories = when(is_inverted, array_except(all_codes, split_values)).when(
        is_categorical, split_values
    )
    left = to_global_id("leftChild")
    right = to_global_id("rightChild")
    return nodes.select(
        to_global_id("id").alias("node_id"),
        lit(member.name).alias("model_name"),
        col("treeID").alias("tree_no"),
        col("weights").alias("tree_weight"),
        (col("id") == 0).alias("is_root"),
        when(is_split, col("split.featureIndex")).alias("feature_slot"),
        when(is_split & ~is_categorical, get(split_values, 0)).alias("threshold"),
        categories.alias("categories"),
        when(is_inverted, right).otherwise(left).alias("left_id"),
        when(is_inverted, left).otherwise(right).alias("right_id"),
        "prediction",
    )


def load_weight_table(spark: SparkSession, path: str) -> DataFrame:
    """Load the weights of the logistic regression saved under ``path``."""
    weights = LOGISTIC.load(path).coefficients.toArray()
    rows = [
        (LOGISTIC.name, index, weight) for index, weight in enumerate(weights.tolist())
    ]
    return create_local_df(spark, rows, SCHEMAS["model_weights"])
