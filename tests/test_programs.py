"""End-to-end tests for the CLI (raw text files to scores) and the resumable pipeline."""

import io
import shutil
from collections import defaultdict
from contextlib import redirect_stdout

import pytest

from fieldmark import cli
from fieldmark.functions.votes import PREDICTION_COLUMNS
from fieldmark.jobs import trainer
from fieldmark.models.ensemble import ALL_MEMBERS, Ensemble
from fieldmark.models.stored import StoredEnsemble
from fieldmark.operators.examples import filter_usable_rows
from fieldmark.plans import prediction, prediction_sql, streams_sql, training
from fieldmark.sources.tables import read_table
from fieldmark.sources.text import RESULT_HEADER
from tests.builders import read_arrow_table, read_part_file_lines
from tests.comparing import run_sql


def run_cli(*args) -> int:
    return cli.main(list(map(str, args)))


@pytest.fixture(scope="module")
def raw(medium_tables, tmp_path_factory):
    """Recreate the raw text files from the sample tables and return their directory."""
    raw_dir = tmp_path_factory.mktemp("raw")
    for dataset in ("labeled", "unlabeled", "observed"):
        lines_by_file = defaultdict(list)
        for row in (
            read_arrow_table(medium_tables, f"{dataset}_lines")
            .sort_by("line_no")
            .to_pylist()
        ):
            lines_by_file[row.get("file_name", "truth.csv")].append(row["line"] or "")
        (raw_dir / dataset).mkdir()
        for name, lines in lines_by_file.items():
            (raw_dir / dataset / name).write_text("\n".join(lines) + "\n")
    return raw_dir


@pytest.fixture(scope="module")
def trained(spark, raw):
    """Run the train command and return its output directory and captured stdout."""
    with redirect_stdout(io.StringIO()) as stdout:
        assert run_cli("train", raw / "labeled", raw / "models", 26) == 0
    return raw / "models", stdout.getvalue()


def test_training_saves_four_models_and_reports_their_accuracy(
    spark, medium_tables, trained
):
    models_dir, stdout = trained
    assert {path.name for path in models_dir.iterdir()} == {
        "DecisionTreeModel",
        "RandomForestModel",
        "GradientBoostModel",
        "LogisticRegressionModel",
        "metrics",
        "quarantine",
        "settings",
    }
    metrics = {
        row.model: row for row in spark.read.json(str(models_dir / "metrics")).collect()
    }
    assert stdout == f"Accuracy = {metrics['ensemble'].accuracy}\n"

    examples = run_sql(streams_sql.SPLIT_LINE_EXAMPLES, medium_tables).to_pandas()
    train, test = (examples[examples.subset == subset] for subset in ("train", "test"))
    holdout_folds = {member.name: member.spare_fold for member in ALL_MEMBERS}
    for model, row in metrics.items():
        assert row.fit_rows == (train.fold != holdout_folds.get(model)).sum()
        assert (row.test_rows, row.test_present) == (len(test), test.label.sum())
        assert row.accuracy >= {"tree": 0.66, "ensemble": 0.77}.get(model, 0.72)


def test_invalid_input_exits_with_code_one(spark, raw, trained, tmp_path, capsys):
    assert run_cli("train", raw / "labeled", trained[0], 26) == 1
    assert run_cli("train", raw / "absent", tmp_path / "out", 26) == 1
    assert run_cli("train", raw / "labeled", tmp_path / "out", 26, "--strict") == 1
    assert run_cli("predict", raw / "absent", raw / "unlabeled", tmp_path / "out") == 1
    assert run_cli("run", "species_prevalence", raw, "--species", 30) == 1
    stderr = capsys.readouterr().err
    for reason in (
        "already exists",
        "does not exist",
        "is broken",
        "no complete set",
        "takes no",
    ):
        assert reason in stderr
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(
    "arguments",
    ["", "train in out", "train in out 5", "train in out x", "score a", "run what x"],
)
def test_invalid_arguments_exit_with_code_two(arguments):
    with pytest.raises(SystemExit) as exc_info:
        run_cli(*arguments.split())
    assert exc_info.value.code == 2


def test_predict_output_is_valid_scorer_input(spark, raw, trained, tmp_path, capsys):
    assert run_cli("predict", trained[0], raw / "unlabeled", tmp_path / "out") == 0
    results_dir = tmp_path / "out" / "results"
    assert run_cli("score-by-id", results_dir, raw / "observed") == 0
    assert float(capsys.readouterr().out.removeprefix("Accuracy= ")) >= 0.75
    assert run_cli("score", results_dir, results_dir) == 0
    assert capsys.readouterr().out == "Accuracy= 1.000000\n"


def test_exported_tables_match_saved_model_predictions(
    spark, awkward_tables, trained, tmp_path
):
    assert run_cli("export", trained[0], tmp_path) == 0
    usable_df = filter_usable_rows(read_table(spark, awkward_tables, "checklists"))
    saved_predictions, exported_predictions = (
        sorted(
            ensemble.predict(usable_df)
            .select("delivery_id", *PREDICTION_COLUMNS.values())
            .collect()
        )
        for ensemble in (
            Ensemble.load(spark, trained[0]),
            StoredEnsemble.read(spark, tmp_path),
        )
    )
    assert saved_predictions == exported_predictions


def test_pipeline_resumes_from_saved_models(spark, raw, trained, tmp_path, monkeypatch):
    shutil.copytree(trained[0], tmp_path / "models")
    monkeypatch.setattr(
        trainer, "train", lambda *args, **kwargs: pytest.fail("trained again")
    )
    paths = (raw / "labeled", raw / "unlabeled", raw / "observed", tmp_path)
    scores = trainer.train_predict_score(spark, *paths).collect()
    assert {row.model for row in scores} == set(PREDICTION_COLUMNS)
    for row in scores:
        assert (
            row.written
            == len(
                read_part_file_lines(tmp_path / "predictions" / "results" / row.model)
            )
            - 1
        )
        assert 0 < row.truth_present < row.total <= row.written
        assert row.accuracy >= {"tree": 0.61, "ensemble": 0.75}.get(row.model, 0.7)
    with pytest.raises(ValueError, match="are for species 26"):
        trainer.train_predict_score(spark, *paths, species=27)


def test_pipeline_runs_on_line_tables(spark, medium_tables, trained, tmp_path):
    shutil.copytree(trained[0], tmp_path / "models")
    scores = training.train_predict_score(spark, medium_tables, tmp_path).collect()
    assert len(scores) == 5
    for row in scores:
        assert row.accuracy >= {"tree": 0.61, "ensemble": 0.75}.get(row.model, 0.7)


def test_pipeline_validates_all_paths_before_training(spark, raw, tmp_path):
    paths = raw / "labeled", raw / "absent", raw / "observed", tmp_path
    with pytest.raises(FileNotFoundError, match="Input to predict"):
        trainer.train_predict_score(spark, *paths)
    assert list(tmp_path.iterdir()) == []


@pytest.mark.parametrize(
    ("job", "folder"),
    [(prediction.predict_ensemble, "."), (training.predict_unlabeled, "predictions")],
    ids=["stored", "fresh"],
)
def test_result_files_list_usable_records_in_order(
    spark, awkward_tables, tmp_path, job, folder
):
    predictions = sorted(job(spark, awkward_tables, tmp_path / "out").collect())
    expected = run_sql(prediction_sql.ENSEMBLE_PREDICTIONS, awkward_tables).to_pylist()
    assert [row[:3] for row in predictions] == sorted(
        tuple(row.values())[:3] for row in expected
    )
    assert all(row.prediction == (sum(row[3:7]) >= 2) for row in predictions)
    assert read_part_file_lines(tmp_path / "out" / folder / "results" / "ensemble") == [
        RESULT_HEADER,
        *(f"{row.sampling_event_id},{row.prediction}" for row in predictions),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / folder / "quarantine"))
    assert {row.reason for row in quarantine_df.collect()} == {"blank", "bad_feature"}


def test_load_applies_schema_from_dictionary_files(spark, tmp_path):
    files = {
        "b.names": "ID: string.\r\n\r\n",
        "a.names": "ID: continuous.",
        "wide": "S1,2.5\nS2,?",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    dictionary_paths = (tmp_path / "b.names", tmp_path / "a.names")
    assert (
        run_cli(
            "load",
            tmp_path / "wide",
            tmp_path / "out",
            "--dictionary",
            *dictionary_paths,
        )
        == 0
    )
    loaded_df = spark.read.parquet(str(tmp_path / "out"))
    assert loaded_df.dtypes == [("ID", "string"), ("ID_2", "double")]
    assert sorted(loaded_df.collect()) == [("S1", 2.5), ("S2", None)]


def test_any_job_can_be_run_by_name(spark, small_tables, tmp_path):
    options = ("--species", 19, "--result", tmp_path / "out")
    assert run_cli("run", "check_categorical_ranges", small_tables, *options) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4
