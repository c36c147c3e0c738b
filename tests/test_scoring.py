"""Test the scorer on text files and check reports without a SQL reference against brute force."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from fieldmark.frames import create_local_df
from fieldmark.jobs import scorer
from fieldmark.operators import breakdown, comparison
from fieldmark.operators.scoring import ResultFiles
from fieldmark.plans import scoring, scoring_sql, shared_sql
from fieldmark.sources.tables import table_path
from fieldmark.sources.text import RESULT_HEADER
from tests.builders import make_lines_df, read_part_file_lines
from tests.comparing import assert_matches_sql, run_sql

# Ground truth and the result files scored against it; several are deliberately malformed.
GROUND_TRUTH_LINES = ["S1,1", "S2,0"]
PREDICTION_LINES_BY_CASE = {
    "half": ["S1,1", "S2,1"],
    "padded": ["S 1 , 1", "S2,0,"],
    "decimal": ["S1,1.0", "S2,0.0"],
    "short": ["S1,1"],
    "long": ["S1,1", "S2,0", "anything"],
    "empty": [],
    "swapped": ["S2,0", "S1,1"],
    "one_field": ["S1,1", "S2,"],
    "two_faults": ["S1,1,x", "S9,0"],
    "repeated": ["S1,1", "S1,1", "S2,0"],
}


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("scorer")
    (base_dir / "results").mkdir()
    for name, lines in PREDICTION_LINES_BY_CASE.items():
        (base_dir / "results" / name).write_text("\n".join(["id,guess", *lines]))
    (base_dir / "truth.csv").write_text("\n".join(["whatever", *GROUND_TRUTH_LINES]))
    return base_dir / "results", base_dir / "truth.csv"


def test_scoring_by_position(spark, files, capsys):
    scores = scorer.score_by_position(spark, *files).collect()
    assert {
        row.file_name: (row.status, row.fault_line_no, row.accuracy) for row in scores
    } == {
        "half": ("ok", None, 0.5),
        "padded": ("ok", None, 1.0),
        "decimal": ("ok", None, 0.0),
        "short": ("ok", None, 1.0),
        "long": ("ok", None, 1.0),
        "empty": ("ok", None, None),
        "swapped": ("id_mismatch", 2, None),
        "one_field": ("field_count", 3, None),
        "two_faults": ("field_count", 2, None),
        "repeated": ("id_mismatch", 3, None),
    }
    captured = capsys.readouterr()
    assert "half: Accuracy= 0.500000\n" in captured.out
    assert "swapped" not in captured.out
    assert "swapped: rejected at line 2" in captured.err
    assert "  result: S1,1,x\n  truth:  S1,1\n" in captured.err


def test_scoring_by_id(spark, files):
    scores = {
        row.file_name: tuple(row)[1:5]
        for row in scorer.score_by_id(spark, *files).collect()
    }
    assert scores["swapped"] == (0, 0, 2, 2)
    assert scores["empty"] == (0, 2, 0, 0)
    assert scores["two_faults"] == (1, 3, 0, 0)
    assert scores["repeated"] == (0, 1, 1, 1)


def test_strict_scoring_accepts_only_complete_files(spark, files):
    results_dir, truth_path = files
    assert (
        scorer.score_by_id(spark, results_dir / "swapped", truth_path, strict=True)
        .first()
        .accuracy
        == 1
    )
    with pytest.raises(ValueError, match="1 ids that cannot be matched"):
        scorer.score_by_id(spark, results_dir / "short", truth_path, strict=True)


def test_empty_files_are_scored_and_hidden_files_are_reported(
    spark, files, tmp_path, capsys
):
    _, truth_path = files
    for name, text in {
        "a.csv": truth_path.read_text(),
        "empty ü%.csv": "",
        "_SUCCESS": "",
    }.items():
        (tmp_path / name).write_text(text)
    with pytest.raises(
        ValueError, match="empty ü%.csv has 0 malformed lines and 2 ids"
    ):
        scorer.score_by_id(spark, tmp_path, truth_path, strict=True)

    (tmp_path / "_b.csv").write_text(truth_path.read_text())
    scores_df = scorer.score_by_position(spark, tmp_path, truth_path).select(
        "file_name", "total"
    )
    assert dict(scores_df.collect()) == {"a.csv": 2, "empty ü%.csv": 0}
    stderr = capsys.readouterr().err
    assert "_b.csv cannot be read" in stderr and "_SUCCESS" not in stderr
    with pytest.raises(ValueError, match="_b.csv cannot be read"):
        scorer.score_by_id(spark, tmp_path, truth_path, strict=True)


def test_prints_all_reports_above_small_table_limit(spark, files, capsys, monkeypatch):
    monkeypatch.setattr("fieldmark.frames.SMALL_TABLE_ROWS", 2)
    scorer.score_by_id(spark, *files)
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == sorted(PREDICTION_LINES_BY_CASE)


def test_compares_over_a_thousand_files(spark):
    predictions = np.array(["1", "0", "?"])[np.arange(1001) % 3]
    lines_by_file = {
        f"{i:04d}": ["h", f"S1,{prediction}", "S2,0"]
        for i, prediction in enumerate(predictions)
    }
    truth = ResultFiles.truth(make_lines_df(spark, {"t": ["h", *GROUND_TRUTH_LINES]}))
    actual = comparison.compare_files(
        ResultFiles(make_lines_df(spark, lines_by_file)), truth
    ).toArrow()
    actual = actual.sort_by(
        [("file_a", "ascending"), ("file_b", "ascending")]
    ).to_pandas()
    a, b = np.triu_indices(1001, 1)
    is_correct = predictions == "1"
    assert (actual.file_a.astype(int) == a).all() and (
        actual.file_b.astype(int) == b
    ).all()
    assert (actual.shared == 2).all() and (
        actual.same_value == 1 + (predictions[a] == predictions[b])
    ).all()
    assert (actual.only_a == (is_correct[a] & ~is_correct[b])).all()
    assert (actual.only_b == (~is_correct[a] & is_correct[b])).all()


def test_scorer_validates_input_paths(spark, files):
    results_dir, truth_path = files
    with pytest.raises(FileNotFoundError, match="Result path"):
        scorer.score_by_position(spark, results_dir / "absent", truth_path)
    with pytest.raises(FileNotFoundError, match="Truth path"):
        scorer.score_by_id(spark, results_dir, results_dir / "absent")
    with pytest.raises(ValueError, match="must be one file"):
        scorer.score_by_position(spark, truth_path, results_dir)


def test_scorer_reads_parquet_line_tables(spark, awkward_tables):
    paths = [
        table_path(awkward_tables, name) for name in ("result_lines", "observed_lines")
    ]
    scores_df = scorer.score_by_position(spark, *paths, form="parquet")
    assert_matches_sql(scores_df, scoring_sql.SCORES_BY_POSITION, awkward_tables)
    scores_df = scorer.score_by_id(spark, *paths, form="parquet")
    assert_matches_sql(scores_df, scoring_sql.SCORES_BY_ID, awkward_tables)


def test_majority_vote_is_written_as_result_file(spark, small_tables, tmp_path):
    predictions = sorted(
        scoring.vote_result_files(spark, small_tables, tmp_path / "out").collect()
    )
    lines = [f"{row.sampling_event_id},{row.prediction}" for row in predictions]
    assert read_part_file_lines(tmp_path / "out") == [RESULT_HEADER, *lines]


def test_id_mismatch_check_matches_sql_above_broadcast_limit(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr("fieldmark.frames.SMALL_TABLE_ROWS", 2)
    monkeypatch.setattr("fieldmark.operators.scoring.FILES_PER_ROSTER", 4)
    mismatches_df = scoring.check_id_mismatch(spark, awkward_tables)
    assert_matches_sql(mismatches_df, scoring_sql.MISMATCHED_IDS, awkward_tables)


def test_ensemble_selection_matches_greedy_reference(spark, awkward_tables):
    sql = f"""
        WITH {shared_sql.RESULTS}
        SELECT * FROM claims WHERE entries = 1 AND value IN ('0', '1')"""
    votes = defaultdict(dict)
    for row in run_sql(sql, awkward_tables).to_pylist():
        votes[row["file_name"]][row["sampling_event_id"]] = int(row["value"])
    truth = votes.pop("truth")
    file_names = run_sql("SELECT DISTINCT file_name FROM result_lines", awkward_tables)[
        0
    ].to_pylist()

    def count_correct(members):
        event_votes = {
            event: [votes[f][event] for f in members if event in votes[f]]
            for event in truth
        }
        return sum(
            int(bool(v) and np.mean(v) >= 0.5) == truth[event]
            for event, v in event_votes.items()
        )

    ensemble, expected = [], []
    for step in range(1, 5):
        ensemble.append(
            max(
                sorted(set(file_names) - set(ensemble)),
                key=lambda name: count_correct([*ensemble, name]),
            )
        )
        expected.append(
            (
                step,
                ensemble[-1],
                len(truth),
                count_correct(ensemble),
                count_correct(ensemble) / len(truth),
            )
        )
    assert (
        sorted(scoring.select_ensemble_members(spark, awkward_tables).collect())
        == expected
    )


def test_ensemble_selection_exhausts_candidates_even_if_accuracy_drops(spark):
    results = ResultFiles(
        make_lines_df(spark, {"wrong": ["h", "S1,0", "S2,1"], "mute": ["h"]})
    )
    truth = ResultFiles.truth(make_lines_df(spark, {"t": ["h", *GROUND_TRUTH_LINES]}))
    steps = comparison.select_members(results, truth).collect()
    assert [(step.file_name, step.correct) for step in steps] == [
        ("mute", 1),
        ("wrong", 0),
    ]


@pytest.mark.parametrize("kinds_per_block", [5000, 8])
def test_bootstrap_intervals_match_numpy_resampling(
    spark, monkeypatch, kinds_per_block
):
    monkeypatch.setattr(breakdown, "KINDS_PER_BLOCK", kinds_per_block)
    rng = np.random.default_rng(5)
    # One site holds a third of the ids and has much lower accuracy than the others.
    site_ids = np.where(rng.random(600) < 1 / 3, 0, rng.integers(1, 60, 600))
    is_correct = rng.random(600) < np.where(site_ids == 0, 0.5, 0.9)
    matched_rows = [
        ("many", f"S{i}", "1", str(int(correct)))
        for i, correct in enumerate(is_correct)
    ]
    matched_rows += [("no site", "unknown", "1", "1"), ("no site", "bare", "1", "0")]
    event_lines = [f"S{i},L{site},x" for i, site in enumerate(site_ids)] + [
        "S0,Z",
        "bare",
        None,
    ]
    schema = "file_name string, sampling_event_id string, value string, truth string"
    inputs = create_local_df(spark, matched_rows, schema), make_lines_df(
        spark, {"events": event_lines}
    )

    multi_site_row, no_site_row = sorted(breakdown.bootstrap_by_site(*inputs).collect())
    assert no_site_row == ("no site", 2, 1, 0.5, 0.5, 0.5)
    total_counts = Counter(site_ids)
    correct_counts = Counter(site_ids[is_correct])
    site_counts = np.array(
        [(total_counts[site], correct_counts[site]) for site in total_counts]
    )
    assert multi_site_row[1:4] == (600, len(site_counts), is_correct.mean())
    resampled = site_counts[
        rng.integers(len(site_counts), size=(20_000, len(site_counts)))
    ].sum(axis=1)
    percentiles = np.percentile(resampled[:, 1] / resampled[:, 0], [1, 4.5, 95.5, 99])
    assert percentiles[0] <= multi_site_row.low <= percentiles[1]
    assert percentiles[2] <= multi_site_row.high <= percentiles[3]
    repartitioned_df = breakdown.bootstrap_by_site(inputs[0].repartition(3), inputs[1])
    assert min(repartitioned_df.collect()) == multi_site_row
    single_file_df = breakdown.bootstrap_by_site(
        inputs[0].where("file_name = 'many'"), inputs[1]
    )
    duplicate_df = inputs[0].replace("many", "twin")
    with_duplicate_df = breakdown.bootstrap_by_site(
        inputs[0].union(duplicate_df), inputs[1]
    )
    assert single_file_df.first() == min(with_duplicate_df.collect()) == multi_site_row


def test_sample_file_accuracies_are_within_confidence_intervals(spark, medium_tables):
    intervals = scoring.bootstrap_accuracy(spark, medium_tables).collect()
    assert len(intervals) == 10
    assert all(row.low <= row.accuracy <= row.high < row.low + 0.3 for row in intervals)
