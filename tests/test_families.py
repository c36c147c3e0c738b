"""Tests for multi-model training: grouped logistic regressions and per-species ensembles."""

import numpy as np
import pytest
from pyspark.sql.functions import col, size

from fieldmark.frames import create_local_df
from fieldmark.jobs import trainer
from fieldmark.layout import FEATURE_INDEX
from fieldmark.models import newton
from fieldmark.models.newton import fit_logistic_models, shared_label_columns
from fieldmark.plans import shared_sql, training
from tests.builders import make_wide_line
from tests.comparing import (
    compute_min_log_loss,
    mean_log_loss,
    load_parsed_checklists,
    run_sql,
)


def test_newton_handles_constant_duplicate_and_separating_features(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(900, 2)) * (1, 1e6)
    features = np.c_[base, base[:, 0], np.full(900, 3.0)]
    groups = np.arange(900) % 3
    labels = base[:, 0] > np.where(groups == 0, rng.logistic(size=900), 0)
    df = create_local_df(
        spark,
        zip((groups * 10).tolist(), features.tolist(), labels.astype(int).tolist()),
        "group int, features array<double>, label int",
    ).select("*", *shared_label_columns(col("label")))

    models = fit_logistic_models(df, [0, 10, 99], widths=[4])
    noisy, separable = sorted(models.measure(df).collect())
    min_loss = compute_min_log_loss(features[groups == 0], labels[groups == 0])
    assert noisy.loss / noisy.rows == pytest.approx(min_loss, abs=1e-4)
    assert separable.correct == separable.rows == 300
    assert separable.loss / separable.rows < 1e-3
    assert not models.weights[:, :, 3:].any()
    assert not models.weights[2].any()


def test_single_outlier_does_not_stop_newton_early(spark, monkeypatch):
    """An outlier adds no loss if it fits the trend; otherwise it zeroes its feature's weight."""
    rng = np.random.default_rng(8)
    features = rng.normal(size=(400, 3)) + 1
    labels = (features @ (2, -1, -1) > rng.logistic(size=400)).astype(int)
    cases = [
        (value, label) for value in (-999999.0, 1e9, -1e9, 1e200) for label in (0, 1)
    ]
    data = [
        (group, *row)
        for group, (value, label) in enumerate(cases)
        for row in [
            ([value, 1.0, 1.0], label),
            *zip(features.tolist(), labels.tolist()),
        ]
    ]
    df = create_local_df(
        spark, data, "group int, features array<double>, label int"
    ).coalesce(1)
    df = df.select("*", *shared_label_columns(col("label")))

    report = sorted(
        fit_logistic_models(df, range(len(cases)), [3]).measure(df).collect()
    )
    for (value, label), row in zip(cases, report, strict=True):
        usable_features = features if (value > 0) == label else features[:, 1:]
        assert row.loss / 400 == pytest.approx(
            compute_min_log_loss(usable_features, labels), abs=1e-4
        )
    monkeypatch.setattr(newton, "MAX_PASSES", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_logistic_models(df, [0], [3])


def test_feature_scales_are_accurate_and_independent_of_partitioning(spark):
    rng = np.random.default_rng(5)
    features = np.zeros((6000, 5))
    groups = np.arange(6000) % 2
    features[:, 0] = rng.lognormal(0, 9, 6000) * rng.choice([-1, 0, 1], 6000)
    features[:, 1] = 1 + 1e-12 * rng.integers(2, size=6000)
    features[:, 2] = -3
    features[:4, 3] = 1, 1, -1e200, 1e200
    data = zip(groups.tolist(), features.tolist())
    df = create_local_df(spark, data, "group int, features array<double>")

    scales, repartitioned_scales = (
        newton._feature_scales(df.repartition(n), [0, 1], 5) for n in (1, 7)
    )
    assert np.array_equal(np.hstack(scales), np.hstack(repartitioned_scales))
    for group, (varies, median_abs, max_abs) in enumerate(zip(*scales)):
        assert varies.tolist() == [True, True, False, True, False]
        for feature_idx, values in enumerate(features[groups == group].T):
            magnitudes = sorted(np.abs(values[values != 0])) or [1]
            assert median_abs[feature_idx] == pytest.approx(
                magnitudes[(len(magnitudes) - 1) // 2], rel=1 / 64
            )
            assert max_abs[feature_idx] == magnitudes[-1]


def test_fits_optimal_model_for_each_common_species(spark, awkward_tables, tmp_path):
    report = training.train_common_species(
        spark, awkward_tables, tmp_path / "out"
    ).collect()
    weights = dict(spark.read.parquet(str(tmp_path / "out")).collect())
    checklists = load_parsed_checklists(awkward_tables, "usable")
    labels_sql = f"""
        SELECT delivery_id, e.species_no,
               coalesce(({shared_sql.count("e.tally")} > 0)::INT, -1) AS y
        FROM (SELECT delivery_id, unnest(species_counts) AS e FROM checklists)"""
    labels = (
        run_sql(labels_sql, awkward_tables)
        .to_pandas()
        .set_index(["delivery_id", "species_no"])
    )
    labels = labels.y.unstack().reindex(checklists.delivery_id).fillna(0)

    common_species = set(labels.columns[(labels == 1).mean() >= 0.05])
    assert {row.species_no for row in report} == set(weights) == common_species
    features = np.stack(checklists.v)
    for row in report:
        label = labels[row.species_no].to_numpy()
        scores = features @ weights[row.species_no]
        is_train = (label >= 0) & (checklists.bucket < 80)
        is_test = (label >= 0) & (checklists.bucket >= 80)
        assert row[1:4] == (is_train.sum(), label[is_train].sum(), is_test.sum())
        assert row.log_loss == pytest.approx(
            mean_log_loss(scores[is_train], label[is_train])
        )
        assert (
            row.log_loss
            <= compute_min_log_loss(features[is_train], label[is_train]) + 1e-4
        )
        assert row.accuracy == pytest.approx(((scores > 0) == label)[is_test].mean())


def test_fits_optimal_model_for_regions_with_enough_rows(
    spark, awkward_tables, tmp_path
):
    report = training.train_regional_models(
        spark, awkward_tables, tmp_path / "out"
    ).collect()
    models = {
        row.region: row for row in spark.read.parquet(str(tmp_path / "out")).collect()
    }
    examples = load_parsed_checklists(awkward_tables)
    features = np.stack(examples.v)
    labels = examples.label.to_numpy()
    regions = features[:, FEATURE_INDEX["bcr"]]

    assert {row.region for row in report} == set(regions) & set(range(1, 38))
    assert 0 < len(models) < len(report)
    for row in report:
        is_train = (regions == row.region) & (examples.bucket < 80)
        assert (row.fit_rows, row.fit_present) == (
            is_train.sum(),
            labels[is_train].sum(),
        )
        if min(row.fit_present, row.fit_rows - row.fit_present) < 20:
            assert row.log_loss is row.accuracy is models.get(row.region) is None
            continue
        scores = (
            features[is_train] @ models[row.region].weights
            + models[row.region].intercept
        )
        assert row.log_loss == pytest.approx(
            mean_log_loss(scores, labels[is_train]), abs=1e-9
        )
        assert (
            row.log_loss
            <= compute_min_log_loss(
                features[is_train], labels[is_train], intercept=True
            )
            + 1e-3
        )
        is_test = (regions == row.region) & (examples.bucket >= 80)
        predictions = (
            features[is_test] @ models[row.region].weights
            + models[row.region].intercept
            > 0
        )
        assert row.accuracy == pytest.approx((predictions == labels[is_test]).mean())


def test_habitat_features_are_joined_and_fitted(spark, awkward_tables):
    sql = f"""
        SELECT DISTINCT loc_id, [coalesce({shared_sql.try_double("t")}, 0) FOR t IN
            [elev_ned, housing_density] || [cover_2006[n] FOR n IN range(1, 17)]] AS habitat
        FROM site_covariates"""
    habitat_by_site = dict(zip(*run_sql(sql, awkward_tables).to_pydict().values()))
    train = load_parsed_checklists(awkward_tables).query("bucket < 80")
    base_features = np.stack(train.v)
    habitat_features = np.c_[
        base_features, [habitat_by_site.get(site, [0] * 18) for site in train.loc_id]
    ]

    report = sorted(training.habitat_feature_gain(spark, awkward_tables).collect())
    assert [row[:2] for row in report] == [
        ("base", len(train)),
        ("habitat", len(train)),
    ]
    for row, features in zip(report, (base_features, habitat_features)):
        assert row.log_loss == pytest.approx(
            compute_min_log_loss(features, train.label.values), abs=1e-3
        )
        assert row.accuracy >= 0.72


def test_each_species_is_published_independently(spark, tmp_path):
    """One species is always present, one is always absent, and one is never counted."""
    lines = [
        make_wide_line(f"S{i}", {2: str(i), 19: "1", 21: "X"}) for i in range(1, 60)
    ]
    input_path = tmp_path / "wide.csv"
    output_dir = tmp_path / "out"
    input_path.write_text("\n".join([*lines, "", make_wide_line(changes={2: "junk"})]))
    trainer.train_all_species(spark, input_path, output_dir, range(19, 20))
    published_paths = set((output_dir / "19").rglob("*"))

    report_df = trainer.train_all_species(spark, input_path, output_dir, range(19, 22))
    present, absent, uncounted = sorted(report_df.where("model = 'ensemble'").collect())
    assert set((output_dir / "19").rglob("*")) == published_paths
    assert present.test_present == present.test_rows == absent.test_rows > 0
    assert (present.accuracy, absent.accuracy, uncounted.accuracy) == (1, 1, None)
    assert spark.read.parquet(str(output_dir / "quarantine")).count() == 2
    unfitted_counts_df = spark.read.json(f"{output_dir}/*/settings").select(
        "species", size("unfitted")
    )
    assert dict(unfitted_counts_df.collect()) == {19: 0, 20: 0, 21: 4}
