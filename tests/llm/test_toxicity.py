"""Test the held-out accuracy and risk objective of the positive-unlabelled toxicity model."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from fieldmark.frames import create_local_df
from fieldmark.llm import toxicity
from fieldmark.llm.positive_unlabelled import risk_gradient, sigmoid
from fieldmark.llm.queries import toxicity_scores
from fieldmark.llm.word_features import extract_features
from tests.llm.corpus import generate_text, read_rows, write_table


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_precision_and_recall(spark, large_tables):
    label_by_id = {
        row["doc_id"]: row["toxic"] for row in read_rows(large_tables, "labels")
    }
    rows = toxicity_scores(spark, large_tables).filter("held_out").collect()
    labels_and_predictions = [
        (label_by_id[row.doc_id], row.predicted)
        for row in rows
        if row.doc_id in label_by_id
    ]
    y_true, y_pred = np.array(labels_and_predictions).T
    assert (y_true & y_pred).sum() / y_pred.sum() >= 0.9
    assert (y_true & y_pred).sum() / y_true.sum() >= 0.9


def test_handles_edge_case_rows_and_ignores_held_out_labels(spark, tmp_path):
    """Words starting with "grulb" are synthetic toxic terms. All held-out labels are flipped."""
    docs = [
        (n, generate_text(n) + f" Grulb{generate_text(-n, 1)}!" * (n % 4 == 0))
        for n in range(400)
    ]
    labels = [(n, 1, int((n % 4 == 0) != is_held_out(n))) for n in range(200)]
    labels += [(None, 1, 1), (4, 1, 1), (201, 1, None), (10**6, 1, 1)]
    long_text = generate_text(1, 100_000)
    docs += [
        (401, None),
        (402, ""),
        (403, long_text),
        (404, f"{long_text} “GRULBS”"),
        docs[8],
    ]
    write_table(tmp_path, "labels", labels, ("text",))
    tables = write_table(
        tmp_path, "documents", [*docs, (None, "grulb")], ("score", "toxic")
    )

    rows = toxicity_scores(spark, tables).collect()
    assert len(rows) == len(docs) + 1
    for row in rows:
        assert row.predicted == ((row.doc_id or 0) % 4 == 0) == (0.5 <= row.score <= 1)
        assert row.held_out == (row.doc_id is not None and is_held_out(row.doc_id))


def test_duplicate_documents_do_not_change_scores(spark, tmp_path_factory):
    """Duplicate one toxic and one non-toxic text. The synthetic toxic term is "grulb"."""

    def compute_scores(seeds):
        tables_dir = tmp_path_factory.mktemp("tables")
        docs = [
            (doc_id, generate_text(n) + " grulb" * (n % 4 == 0))
            for doc_id, n in enumerate(seeds)
        ]
        write_table(
            tables_dir,
            "labels",
            [(doc_id, 1, int(n % 4 == 0)) for doc_id, n in enumerate(seeds)],
        )
        scored_df = toxicity_scores(spark, write_table(tables_dir, "documents", docs))
        return dict(
            scored_df.filter("doc_id < 200").select("doc_id", "score").collect()
        )

    baseline_scores = compute_scores(range(200))
    assert all((score >= 0.5) == (n % 4 == 0) for n, score in baseline_scores.items())
    assert compute_scores([*range(200), *[4] * 200, *[5] * 2_000]) == baseline_scores


def test_keeps_all_features_with_sufficient_support(spark, monkeypatch):
    """The synthetic toxic terms are 25,000 numbers in 250 groups that never co-occur in a text."""
    groups = [
        " ".join(f"{n:04x}" for n in range(start, 25_000, 250)) for start in range(250)
    ]
    toxic_texts = [f"{group} {suffix}" for group in groups for suffix in "vwxyz"]
    positives_df = create_local_df(spark, zip(toxic_texts), "text string").selectExpr(
        "0L AS doc_id", "text"
    )
    negatives_df = spark.range(19 * len(toxic_texts)).selectExpr(
        "id", "concat('plain', id)"
    )
    # Stub the fit: the real one gives redundant features zero weight, hiding which were selected.
    monkeypatch.setattr(
        toxicity, "fit_weights", lambda *args, **_: np.ones(args[1].max() + 1)
    )
    model = toxicity.ToxicityModel.fit(
        positives_df, positives_df.union(negatives_df), prior=0.05
    )
    expected = (
        next(extract_features(pa.array([" ".join(toxic_texts)]))).flatten().to_pylist()
    )
    assert len(model.features) > 20_000
    assert model.features.tolist() == expected


def test_scores_are_zero_without_positive_labels(spark, tmp_path):
    write_table(tmp_path, "labels", [(1, 1, 0)])
    tables = write_table(tmp_path, "documents", [(1, generate_text(1)), (2, None)])
    assert [row[2:] for row in toxicity_scores(spark, tables).collect()] == [
        (0.0, 0)
    ] * 2


def test_features_are_independent_of_adjacent_words_and_rows():
    texts = pa.array(["a", "Longerword", None, "", "--a, LONGERWORD a", "é"])
    short, long, null, empty, combined, non_ascii = next(
        extract_features(texts)
    ).to_pylist()
    assert (null, empty) == ([], [])
    assert combined == sorted(short + long)
    assert len(short) == len(non_ascii) == 1 and len(long) == 7


@pytest.mark.parametrize("memorised", [False, True])
def test_corrected_risk_gradient_matches_finite_differences(memorised):
    positive = np.array([0.5, 0.5, 0, 0])
    unlabelled = np.array([0, 0, 0.5, 0.5])
    prior = 0.3
    margins = (
        np.array([3.0, 2.0, -4.0, -3.0])
        if memorised
        else np.array([0.5, -1.0, 0.2, -0.3])
    )

    def objective(logits):
        negative_risk = unlabelled @ sigmoid(logits) - prior * positive @ sigmoid(
            logits
        )
        assert (negative_risk < 0) == memorised
        return (
            -negative_risk
            if memorised
            else prior * positive @ sigmoid(-logits) + negative_risk
        )

    numerical_gradient = [
        (objective(margins + step) - objective(margins)) / 1e-6
        for step in np.eye(4) * 1e-6
    ]
    assert risk_gradient(margins, positive, unlabelled, prior) == pytest.approx(
        numerical_gradient, abs=1e-6
    )
