"""Train the ensemble on wide files and run batch inference with the saved models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count_if,
    isnotnull,
    lit,
    regexp_extract,
    when,
    xxhash64,
    zeroifnull,
)

from fieldmark.frames import localize_if_small, create_local_df
from fieldmark.functions.sampling import SEED
from fieldmark.functions.votes import PREDICTION_COLUMNS
from fieldmark.jobs.scorer import read_results, read_truth
from fieldmark.layout import (
    DEFAULT_SPECIES,
    EVENT_ID,
    FEATURES,
    SPECIES_POSITIONS,
    check_species,
)
from fieldmark.models.ensemble import ALL_MEMBERS, Ensemble
from fieldmark.models.evaluation import accuracy_by_model
from fieldmark.models.export import load_model_tables
from fieldmark.models.stored import MODEL_TABLES, StoredEnsemble
from fieldmark.operators import records
from fieldmark.operators.examples import is_test, is_train, with_split
from fieldmark.operators.scoring import score_by_id
from fieldmark.session import run_concurrently
from fieldmark.sources.folders import (
    is_published,
    publish_table,
    list_published_entries,
    publishing,
    require_path,
)
from fieldmark.sources.scratch import materialize
from fieldmark.sources.tables import table_path
from fieldmark.sources.text import read_lines, write_result_file

# ``unfitted`` lists the members that had no training rows and always predict "absent".
_SETTINGS_SCHEMA = (
    "species int, seed bigint, features array<string>, unfitted array<string>"
)
_METRICS_SCHEMA = (
    "model string, fit_rows bigint, test_rows bigint, test_present bigint, correct bigint, "
    "accuracy double"
)


def train(
    spark: SparkSession,
    input_path: str,
    output: str,
    species: int = DEFAULT_SPECIES,
    *,
    form: str = "text",
    replace: bool = False,
    strict: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save the four models for one species, and print the ensemble's holdout accuracy.

    The input is read once. ``output`` is published only when complete. It contains one directory
    per model, ``settings``, ``metrics`` (also returned), and the malformed lines in ``quarantine``.
    With ``strict``, a malformed line fails the job instead.
    """
    check_species(species)
    require_path(spark, input_path, "Input")

    def parse_lines(lines_df: DataFrame) -> DataFrame:
        return with_split(
            records.clear_valid_line_text(records.classify_lines(lines_df, species)),
            seed,
        )

    with publishing(spark, output, replace) as staging_dir:
        parsed_df = read_lines(spark, input_path, form, parse_lines)
        malformed_df = records.broken_lines(parsed_df)
        if strict and (
            error := malformed_df.orderBy(*records.LINE_KEY_COLUMNS).first()
        ):
            raise ValueError(
                f"Line {error.line_no} of {error.file_name} is broken: {error.reason}"
            )
        malformed_df.write.parquet(f"{staging_dir}/quarantine")

        metrics_df = _fit_and_save(
            parsed_df.filter(records.is_kind("example")), staging_dir, species, seed
        )

    accuracy = metrics_df.filter(col("model") == "ensemble").first().accuracy
    print(f"Accuracy = {'NaN' if accuracy is None else accuracy}")
    return metrics_df


def _fit_and_save(
    labeled_df: DataFrame, folder: str, species: int, seed: int
) -> DataFrame:
    row_key = xxhash64(*records.LINE_KEY_COLUMNS).alias("row_key")
    examples = labeled_df.select(row_key, "label", "features", "subset", "fold")
    ensemble = Ensemble.fit_on_folds(examples)
    metrics_df = localize_if_small(_holdout_metrics(ensemble, examples))
    ensemble.save(folder)
    metrics_df.coalesce(1).write.json(f"{folder}/metrics")
    fit_rows = {row.model: row.fit_rows for row in metrics_df.collect()}
    settings = (
        species,
        seed,
        FEATURES,
        [m.name for m in ALL_MEMBERS if not fit_rows[m.name]],
    )
    create_local_df(labeled_df.sparkSession, [settings], _SETTINGS_SCHEMA).write.json(
        f"{folder}/settings"
    )
    return metrics_df


def _holdout_metrics(ensemble: Ensemble, examples: DataFrame) -> DataFrame:
    fold_sizes = dict(examples.filter(is_train()).groupBy("fold").count().collect())
    excluded_count = coalesce(
        *(
            when(col("model") == m.name, fold_sizes.get(m.spare_fold, 0))
            for m in ALL_MEMBERS
        ),
        lit(0),
    )
    scores_df = accuracy_by_model(ensemble.predict(examples.filter(is_test())))
    fit_rows = (sum(fold_sizes.values()) - excluded_count).cast("bigint")
    return scores_df.select(
        "model", fit_rows.alias("fit_rows"), *scores_df.drop("model").columns
    )


def train_all_species(
    spark: SparkSession,
    input_path: str,
    output: str,
    species: range = SPECIES_POSITIONS,
    *,
    form: str = "text",
    replace: bool = False,
    seed: int = SEED,
) -> DataFrame:
    """Train an ensemble for each position in ``species``, as in ``train``, and return all metrics.

    The input is parsed once. Each species is published to ``output/<position>`` on completion, and
    a rerun skips published species unless ``replace`` is set. Lines with invalid features are
    written to ``output/quarantine``.
    """
    require_path(spark, input_path, "Input")

    def parse_lines(lines_df: DataFrame) -> DataFrame:
        return with_split(
            records.classify_requests(records.with_species_labels(lines_df, species)),
            seed,
        )

    def train_species(position: int) -> None:
        index = species.index(position)
        valid_df = parsed_df.filter(
            records.is_kind("unlabeled") & ~array_contains("unknown", index)
        )
        labeled_df = valid_df.withColumn(
            "label", array_contains("present", index).cast("int")
        )
        with publishing(spark, f"{output}/{position}", replace) as staging_dir:
            _fit_and_save(labeled_df, staging_dir, position, seed)

    published = set() if replace else set(list_published_entries(spark, output))
    if pending := [position for position in species if str(position) not in published]:
        parsed_df = read_lines(spark, input_path, form, parse_lines)
        if "quarantine" not in published:
            publish_table(
                records.broken_lines(parsed_df), f"{output}/quarantine", replace
            )
        run_concurrently(spark, train_species, pending)

    metrics_df = spark.read.json(
        [f"{output}/{pos}/metrics" for pos in species], _METRICS_SCHEMA
    )
    position = regexp_extract("_metadata.file_path", r"(\d+)/metrics/[^/]+$", 1).cast(
        "int"
    )
    return metrics_df.select(position.alias("species_no"), "*")


def predict(
    spark: SparkSession,
    model_path: str,
    input_path: str,
    output: str,
    *,
    form: str = "text",
    replace: bool = False,
    every_model: bool = False,
) -> DataFrame:
    """Apply saved models to each valid record in the wide files and return the predictions.

    Under ``output``, writes the result file ``results/ensemble`` in input order, and the malformed
    lines to ``quarantine``. With ``every_model``, also writes a result file for each member.
    """
    require_path(spark, input_path, "Input")
    with publishing(spark, output, replace) as staging_dir:
        ensemble = Ensemble.load(spark, model_path)
        parsed_df = read_lines(spark, input_path, form, records.classify_requests)
        return write_predictions(ensemble, parsed_df, staging_dir, every_model)


def write_predictions(
    ensemble: Ensemble | StoredEnsemble,
    parsed_df: DataFrame,
    folder: str,
    every_model: bool = False,
) -> DataFrame:
    """Run inference on materialized, classified lines and write the result and quarantine files."""
    records.broken_lines(parsed_df).write.parquet(f"{folder}/quarantine")
    valid_df = parsed_df.filter(records.is_kind("unlabeled"))
    predictions_df = materialize(
        ensemble.predict(valid_df).select(
            *records.LINE_KEY_COLUMNS, EVENT_ID, *PREDICTION_COLUMNS.values()
        )
    )

    def write_results(model: str) -> None:
        path = f"{folder}/results/{model}"
        write_result_file(
            predictions_df, path, records.LINE_KEY_COLUMNS, PREDICTION_COLUMNS[model]
        )

    run_concurrently(
        parsed_df.sparkSession,
        write_results,
        PREDICTION_COLUMNS if every_model else ["ensemble"],
    )
    return predictions_df


def train_predict_score(
    spark: SparkSession,
    labeled_path: str,
    unlabeled_path: str,
    truth_path: str,
    output: str,
    species: int = DEFAULT_SPECIES,
    *,
    form: str = "text",
) -> DataFrame:
    """Train, write a result file per model and score those files. Return one row per model.

    Each stage is published under ``output`` on completion. Rerunning an interrupted job skips the
    stages that are already published.
    """
    require_path(spark, unlabeled_path, "Input to predict")
    require_path(spark, truth_path, "Truth")
    model_path = f"{output}/models"
    predictions_path = f"{output}/predictions"
    if not is_published(spark, model_path):
        train(spark, labeled_path, model_path, species, form=form)
    elif (saved_species := trained_species(spark, model_path)) != species:
        raise ValueError(
            f"The models in {model_path} are for species {saved_species}, not {species}"
        )
    if not is_published(spark, predictions_path):
        predict(
            spark,
            model_path,
            unlabeled_path,
            predictions_path,
            form=form,
            every_model=True,
        )

    scores_df = score_by_id(
        read_results(spark, f"{predictions_path}/results"),
        read_truth(spark, truth_path, form),
        zeroifnull(F.sum("entries")).alias("written"),
        count_if(isnotnull("value") & (col("truth") == "1")).alias("truth_present"),
    )
    model = col("file_name").alias("model")
    return scores_df.select(
        model, "written", "total", "truth_present", "correct", "accuracy"
    )


def trained_species(spark: SparkSession, model_path: str) -> int:
    """Return the species that the saved models were trained on."""
    return (
        spark.read.schema(_SETTINGS_SCHEMA)
        .json(f"{model_path}/settings")
        .first()
        .species
    )


def export_tables(
    spark: SparkSession, model_path: str, tables: str, replace: bool = False
) -> None:
    """Export saved models as the ``model_nodes`` and ``model_weights`` tables under ``tables``."""
    require_path(spark, model_path, "Model folder")
    for name, df in zip(MODEL_TABLES, load_model_tables(spark, model_path)):
        publish_table(df, table_path(tables, name), replace)
