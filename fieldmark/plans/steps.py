"""Jobs that expose each trainer and scorer step as a separate table.

Use these to trace a row through the pipeline when debugging a prediction or score.
"""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    transform,
)

from fieldmark.frames import named_struct, with_columns_evaluated_once
from fieldmark.functions import lines as text
from fieldmark.functions import values, votes
from fieldmark.layout import (
    CATEGORY_ARITY,
    DEFAULT_SPECIES,
    EVENT_ID,
    FEATURES,
    FEATURE_INDEX,
)
from fieldmark.models.classifiers import categorical_vector, continuous_vector
from fieldmark.models.ensemble import ALL_MEMBERS, Ensemble
from fieldmark.models.evaluation import accuracy_by_model
from fieldmark.models.experiments import build_training_table
from fieldmark.models.stored import StoredEnsemble
from fieldmark.operators import examples, records
from fieldmark.operators.records import LINE_KEY_COLUMNS
from fieldmark.plans.inputs import read_examples, read_usable
from fieldmark.plans.scoring import score_results_by_id
from fieldmark.sources.folders import publishing
from fieldmark.sources.scratch import resolve_output_folder
from fieldmark.sources.tables import read_table


def _read_labeled_records(spark: SparkSession, tables: str, species: int) -> DataFrame:
    lines = read_table(spark, tables, "labeled_lines")
    return records.with_tally(records.extract_records(lines), species).filter(
        ~records.is_unlabeled()
    )


def _predict_with_stored_ensemble(spark: SparkSession, tables: str) -> DataFrame:
    valid_checklists = read_usable(spark, tables)
    return StoredEnsemble.read(spark, tables).predict(valid_checklists)


def drop_header_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Drop header rows from the wide lines, wherever they appear in a file."""
    lines = read_table(spark, tables, "labeled_lines").filter(~text.is_header("line"))
    return lines.select(*LINE_KEY_COLUMNS, text.first_field("line").alias(EVENT_ID))


def drop_unlabeled(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Return the records whose tally for the species is neither ``?`` nor ``X``."""
    return _read_labeled_records(spark, tables, species).select(
        *LINE_KEY_COLUMNS, EVENT_ID, "tally"
    )


def select_features(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Extract the raw tally and the 16 raw feature fields from each labeled record."""
    raw_features = records.with_feature_texts(
        _read_labeled_records(spark, tables, species)
    )
    return raw_features.withColumnRenamed("feature_texts", "features").select(
        *LINE_KEY_COLUMNS, "tally", *examples.feature_columns()
    )


def presence_label(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Convert each labeled record's tally to a binary label, or null if it is not a valid count."""
    label = values.presence_label("tally").alias("label")
    return _read_labeled_records(spark, tables, species).select(
        *LINE_KEY_COLUMNS, "tally", label
    )


def impute_sentinels(spark: SparkSession, tables: str) -> DataFrame:
    """Trim each checklist's raw features and impute missing values with ``0``."""
    imputed = transform(array(*FEATURES), lambda field: values.fill_missing(field, "0"))
    checklists = with_columns_evaluated_once(
        read_table(spark, tables, "checklists"), features=imputed
    )
    return checklists.select("delivery_id", *examples.feature_columns())


def cast_features(spark: SparkSession, tables: str) -> DataFrame:
    """Cast features to doubles, with null for the unparseable values that invalidate a checklist."""
    parsed = examples.with_features(read_table(spark, tables, "checklists"))
    nullable_features = examples.nans_to_nulls("features")
    return with_columns_evaluated_once(parsed, features=nullable_features).select(
        "delivery_id", *examples.feature_columns()
    )


def prepare_labeled(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Convert the checklist feed to examples with a presence label and 16 numeric features."""
    return read_examples(spark, tables, species).select(
        "delivery_id", EVENT_ID, "label", *examples.feature_columns()
    )


def assemble_features(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Assemble each example's Spark ML feature vector and return one column per element."""
    vectors = read_examples(spark, tables, species).select("*", continuous_vector())
    feature_cols = (
        col("slots")[index].alias(f"slot_{index}") for index in FEATURE_INDEX.values()
    )
    unpacked = with_columns_evaluated_once(
        vectors, slots=vector_to_array(col("vector"))
    )
    return unpacked.select("delivery_id", "label", *feature_cols)


def declare_categoricals(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Return each example's four categorical features as encoded in the decision tree's vector."""
    vectors = read_examples(spark, tables, species).select(
        "delivery_id", categorical_vector()
    )
    category_cols = (
        col("slots")[FEATURE_INDEX[name]].cast("int").alias(name)
        for name in CATEGORY_ARITY
    )
    unpacked = with_columns_evaluated_once(
        vectors, slots=vector_to_array(col("vector"))
    )
    return unpacked.select("delivery_id", *category_cols)


def train_test_split(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Assign each example a hash bucket and its subset in the 80/20 train/test split."""
    split = examples.with_split(read_examples(spark, tables, species))
    return split.select("delivery_id", "bucket", "subset")


def assign_folds(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Assign each training example to a fold from 0 to 3."""
    split = examples.with_split(read_examples(spark, tables, species))
    return split.filter(examples.is_train()).select("delivery_id", "fold")


def leave_fold_out(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Return each ensemble member's training examples, excluding its holdout fold."""
    members = array(
        *(named_struct(model=m.name, spare_fold=m.spare_fold) for m in ALL_MEMBERS)
    )
    return (
        assign_folds(spark, tables, species)
        .select("*", inline(members))
        .filter(col("fold") != col("spare_fold"))
        .select("model", "delivery_id", "fold")
    )


def mean_vote(spark: SparkSession, tables: str) -> DataFrame:
    """Average the four stored models' votes for each valid checklist."""
    avg_vote = votes.mean_vote("votes", lit(len(votes.MEMBER_NAMES)))
    return _predict_with_stored_ensemble(spark, tables).select(
        "delivery_id", avg_vote.alias("mean_vote")
    )


def ensemble_vote(spark: SparkSession, tables: str) -> DataFrame:
    """Return the stored models' votes and the ensemble prediction for each valid checklist.

    A 2-2 tie is predicted as present.
    """
    return _predict_with_stored_ensemble(spark, tables).select(
        "delivery_id", *votes.PREDICTION_COLUMNS.values()
    )


def holdout_accuracy(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Compute the accuracy of each stored model and the ensemble on the 20% holdout set."""
    test_df = examples.with_split(read_examples(spark, tables, species)).filter(
        examples.is_test()
    )
    return accuracy_by_model(StoredEnsemble.read(spark, tables).predict(test_df))


def accuracy_report(
    spark: SparkSession, tables: str, species: int = DEFAULT_SPECIES
) -> DataFrame:
    """Return a formatted accuracy line for each stored model and result file."""
    model_reports = holdout_accuracy(spark, tables, species).select(
        lit("model"),
        "model",
        concat(lit("Accuracy = "), col("accuracy").cast("string")),
    )
    file_reports = score_results_by_id(spark, tables).select(
        lit("file"), "file_name", "report"
    )
    return model_reports.union(file_reports).toDF("subject", "name", "report")


def save_models(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    species: int = DEFAULT_SPECIES,
) -> DataFrame:
    """Fit the ensemble on the feed, save it and count the predictions that match after reloading."""
    output = resolve_output_folder(spark, output, "models")
    with publishing(spark, output) as staging:
        rows = build_training_table(read_examples(spark, tables, species))
        ensemble = Ensemble.fit_on_folds(rows)
        ensemble.save(staging)
    original_predictions = ensemble.predict(rows).select(
        "features", struct(*votes.VOTE_COLUMNS).alias("before")
    )
    checks = (
        named_struct(
            model=member.name,
            folder=member.folder,
            examples=count("*"),
            same_votes=count_if(col(column) == col("before")[column]),
        )
        for member, column in zip(ALL_MEMBERS, votes.VOTE_COLUMNS)
    )
    reloaded_predictions = Ensemble.load(spark, output).predict(original_predictions)
    return reloaded_predictions.agg(array(*checks).alias("checks")).select(
        inline("checks")
    )


def strip_whitespace(spark: SparkSession, tables: str) -> DataFrame:
    """Remove all ASCII whitespace from each result line, as the scorer does."""
    lines = read_table(spark, tables, "result_lines")
    return lines.withColumn("line", text.strip_whitespace("line"))


def split_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Explode each result line into one row per field, dropping trailing empty fields."""
    fields = posexplode(text.result_fields("line")).alias("field_no", "value")
    return read_table(spark, tables, "result_lines").select(*LINE_KEY_COLUMNS, fields)
