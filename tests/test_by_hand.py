"""Test reports against hand-computed results, using four checklists and minimal models.

The logistic score is ln(3) * latitude, so latitudes -1, 0, 0 and 1 give
probabilities 1/4, 1/2, 1/2 and 3/4. Their labels are 0, 1, 0 and 1.
"""

import math
from itertools import product

import pytest

from fieldmark.frames import create_local_df
from fieldmark.operators import comparison, features
from fieldmark.operators.scoring import ResultFiles
from fieldmark.plans import exploration, prediction
from tests.builders import (
    make_checklist,
    append_table_file,
    create_input_df,
    make_lines_df,
    make_wide_line,
)


def make_tree_node(node_id, model_name, value, is_root=True, **split_fields):
    common_fields = {"tree_no": 0, "tree_weight": 0.5, "is_root": is_root}
    return {
        "node_id": node_id,
        "model_name": model_name,
        "prediction": value,
        **common_fields,
        **split_fields,
    }


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    observations = [("-1", "0"), ("0", "1"), ("0", "0"), ("1", "1")]
    rows_by_table = {
        "checklists": [
            make_checklist(i, {26: count}, latitude=lat)
            for i, (lat, count) in enumerate(observations)
        ],
        "model_weights": [
            {"model_name": "logistic", "feature_slot": 0, "weight": math.log(3)}
        ],
        "model_nodes": [
            make_tree_node(1, "tree", 0.0),
            make_tree_node(2, "forest", 1.0),
            make_tree_node(
                3, "boosted", 1.0, feature_slot=0, threshold=0.5, left_id=4, right_id=5
            ),
            make_tree_node(4, "boosted", -1.0, is_root=False),
            make_tree_node(5, "boosted", 5.0, is_root=False),
        ],
    }
    tables_dir = tmp_path_factory.mktemp("by-hand")
    for name, rows in rows_by_table.items():
        append_table_file(
            tables_dir, name, create_input_df(spark, name, rows).toArrow()
        )
    return tables_dir


def test_roc_auc_counts_ties_as_half(spark, tables):
    auc_by_model = dict(
        prediction.model_roc_auc(spark, tables).select("model", "auc").collect()
    )
    assert auc_by_model == dict(
        tree=0.5, forest=0.5, boosted=0.75, logistic=0.875, ensemble=0.75
    )


def test_threshold_sweep_uses_exclusive_cutoff(spark, tables):
    sweep = {
        row.cutoff_percent: row
        for row in prediction.threshold_sweep(spark, tables).collect()
    }
    assert sweep[24][1:8] == (2, 2, 0, 0, 0.5, 1.0, 0.5)
    assert sweep[49][1:8] == (2, 1, 0, 1, 2 / 3, 1.0, 0.75)
    assert sweep[50][1:8] == (1, 0, 1, 2, 1.0, 0.5, 0.75)
    assert sweep[76][1:8] == (0, 0, 2, 2, None, 0.0, 0.5)


def test_calibration_assigns_four_examples_to_four_deciles(spark, tables):
    deciles = sorted(prediction.calibration_by_decile(spark, tables).collect())
    assert [row[:3] for row in deciles] == [(1, 1, 0), (3, 1, 1), (6, 1, 0), (8, 1, 1)]
    assert [row.mean_probability for row in deciles] == pytest.approx(
        [0.25, 0.5, 0.5, 0.75]
    )
    assert [row.brier for row in deciles] == pytest.approx(
        [1 / 16, 1 / 4, 1 / 4, 1 / 16]
    )


def test_contribution_is_attributed_to_split_feature(spark, tables):
    """The split contributes 0.5 * (-1 - 1) for three rows and 0.5 * (5 - 1) for the fourth."""
    latitude, *others = sorted(
        prediction.explain_boosted_scores(spark, tables).collect()
    )
    assert latitude == (5, 0, 4, -0.25, 1.25)
    assert [row[3:] for row in others] == [(0, 0)] * 15


def test_drift_equals_kolmogorov_smirnov_statistic(spark, tmp_path):
    """At latitude 2, the empirical CDF is 3/4 for the labeled data and 0 for the unlabeled data."""
    for name, latitudes in {"labeled_lines": "?124", "unlabeled_lines": "34"}.items():
        lines = [make_wide_line(changes={2: latitude}) for latitude in latitudes]
        append_table_file(
            tmp_path, name, make_lines_df(spark, {"wide": lines}).toArrow()
        )
    latitude, longitude, *_ = sorted(
        exploration.feature_drift(spark, tmp_path).collect()
    )
    assert (latitude, longitude) == ((0, 4, 2, 1, 0, 0.75), (1, 4, 2, 0, 0, 0.0))


def test_compare_files_uses_only_shared_ids(spark):
    def make_lines(values):
        return ["header", *(f"S{i},{value}" for i, value in enumerate(values))]

    results = ResultFiles(
        make_lines_df(spark, {"b": make_lines("1000100"), "a": make_lines("111100?1")})
    )
    ground_truth = ResultFiles.truth(
        make_lines_df(spark, {"truth": make_lines("11111111")})
    )
    assert comparison.compare_files(results, ground_truth).collect() == [
        ("a", "b", 7, 2, 3, 1, 1.0)
    ]


def test_feature_statistics_do_not_overflow(spark):
    rows = product(
        (0, 1), ([sign * 1.5e308, sign * 2.0, *[0.0] * 14] for sign in (1, -1))
    )
    df = create_local_df(spark, rows, "label int, features array<double>")
    profile = features.profile_features(df).filter("feature = 'latitude'").first()
    assert (profile.mean_value, profile.std_value) == pytest.approx((0, 1.5e308))
    correlations = {
        row[:2]: row.correlation for row in features.compute_correlations(df).collect()
    }
    assert [correlations[0, slot] for slot in (1, 2, 16)] == pytest.approx([1, None, 0])
