"""Test the four classifiers and their experiments using held-out accuracy and recomputed results."""

import threading

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, when

from fieldmark.frames import create_local_df
from fieldmark.layout import FEATURE_INDEX
from fieldmark.models import classifiers, experiments
from fieldmark.models.classifiers import laid_out
from fieldmark.models.ensemble import BOOSTED, FOREST, LOGISTIC, TREE, Ensemble
from fieldmark.operators.examples import build_examples, leave_fold_out
from fieldmark.plans import steps, training
from fieldmark.sources.tables import read_table
from tests.builders import make_checklist, create_input_df
from tests.comparing import compute_min_log_loss, mean_log_loss, load_parsed_checklists


@pytest.fixture(scope="module")
def examples(medium_tables):
    return load_parsed_checklists(medium_tables)


@pytest.fixture(scope="module")
def awkward_rows(spark, awkward_tables):
    return experiments.build_training_table(
        build_examples(read_table(spark, awkward_tables, "checklists"))
    )


def get_fold_training_examples(examples, fold):
    return examples[(examples.bucket < 80) & (examples.fold != fold)]


def validate_predictions(result_df, examples, spare_fold, least_accuracy):
    actual = result_df.toPandas().sort_values("delivery_id", ignore_index=True)
    is_test = examples.bucket >= 80
    is_held_out_fold = examples.fold == spare_fold
    expected_splits = np.select([is_test, is_held_out_fold], ["test", "spare"], "fit")
    assert actual.delivery_id.tolist() == examples.delivery_id.tolist()
    assert actual.label.tolist() == examples.label.tolist()
    assert actual.used_as.tolist() == expected_splits.tolist()
    assert (actual.label == actual.prediction)[
        expected_splits == "test"
    ].mean() >= least_accuracy
    return actual


def create_monthly_examples_df(spark, month_label_pairs):
    rows = []
    for month, label in month_label_pairs:
        features = [0.0] * len(FEATURE_INDEX)
        features[FEATURE_INDEX["obs_month"]] = float(month)
        rows.append((len(rows), label, features))
    return create_local_df(
        spark, rows, "row_key bigint, label int, features array<double>"
    )


def test_tree_leaves_predict_majority_class(spark, medium_tables, examples, tmp_path):
    result_df = training.train_decision_tree(spark, medium_tables, tmp_path / "out")
    predictions = validate_predictions(
        result_df, examples, spare_fold=0, least_accuracy=0.74
    )
    leaf_means = (
        predictions[predictions.used_as == "fit"]
        .groupby("leaf_no")[["label", "prediction"]]
        .mean()
    )
    assert set(leaf_means.index) == set(predictions.leaf_no)
    assert ((leaf_means.label - leaf_means.prediction).abs() <= 0.5).all()
    saved_model = TREE.load(tmp_path / "out")
    assert (saved_model.depth, saved_model.getMaxBins(), saved_model.getImpurity()) == (
        9,
        4000,
        "gini",
    )


def test_tree_uses_categorical_splits_with_few_rows(spark):
    labels = [(month, month % 2) for month in range(13)]
    tree = TREE.fit(create_monthly_examples_df(spark, labels))
    assert tree.depth == 1
    with_invalid_codes_df = create_monthly_examples_df(
        spark, [*labels, (13, 0), (-1, 0), (1.5, 0)]
    )
    assert all(
        row.tree_vote == row.label
        for row in TREE.apply(tree, with_invalid_codes_df).collect()
    )


def test_forest_uses_hard_voting(spark, medium_tables, examples, tmp_path):
    result_df = training.train_random_forest(spark, medium_tables, tmp_path / "out")
    predictions = validate_predictions(
        result_df, examples, spare_fold=1, least_accuracy=0.81
    )
    assert set(predictions.votes) == set(range(11))
    assert (predictions.prediction == (predictions.votes > 5)).all()
    saved_model = FOREST.load(tmp_path / "out")
    assert (
        saved_model.getMaxDepth(),
        saved_model.getMaxBins(),
        saved_model.getSeed(),
    ) == (10, 32, 4000)
    trees = saved_model.trees
    for i in predictions.groupby("votes").head(1).index:
        assert (
            sum(tree.predict(Vectors.dense(examples.v[i])) for tree in trees)
            == predictions.votes[i]
        )


def test_boosted_trees_predict_by_sign_of_weighted_sum(
    spark, medium_tables, examples, tmp_path
):
    result_df = training.train_boosted_trees(spark, medium_tables, tmp_path / "out")
    predictions = validate_predictions(
        result_df, examples, spare_fold=2, least_accuracy=0.79
    )
    assert (predictions.prediction == (predictions.score > 0)).all()
    saved_model = BOOSTED.load(tmp_path / "out")
    assert saved_model.treeWeights == [1, 0.1, 0.1, 0.1, 0.1]
    leaf_values = [
        tree.predict(Vectors.dense(examples.v[0])) for tree in saved_model.trees
    ]
    assert predictions.score[0] == pytest.approx(
        np.dot(saved_model.treeWeights, leaf_values)
    )


def test_logistic_regression_converges_to_minimum_loss(spark, awkward_tables, tmp_path):
    report = training.train_logistic(spark, awkward_tables, tmp_path / "out").toPandas()
    weights = report.sort_values("feature_slot").weight.to_numpy()
    examples = load_parsed_checklists(awkward_tables)
    train = get_fold_training_examples(examples, 3)
    test = examples[examples.bucket >= 80]
    features = np.stack(train.v)
    labels = train.label.to_numpy()

    assert (report.fit_rows[0], report.test_rows[0]) == (len(train), len(test))
    assert report.log_loss[0] == pytest.approx(
        mean_log_loss(features @ weights, labels)
    )
    assert report.log_loss[0] <= compute_min_log_loss(features, labels) + 0.002
    assert report.accuracy[0] == ((np.stack(test.v) @ weights > 0) == test.label).mean()
    assert LOGISTIC.load(tmp_path / "out").intercept == 0


def test_outlier_does_not_increase_saved_logistic_model_loss(spark, tmp_path):
    rng = np.random.default_rng(3)
    features = rng.normal(size=(500, len(FEATURE_INDEX)))
    labels = (2 * features[:, 0] - features[:, 1] > rng.logistic(size=500)).astype(int)
    min_loss = compute_min_log_loss(features[1:], labels[1:])
    features[0, 0], labels[0] = -999999, 0
    rows = zip(range(500), labels.tolist(), features.tolist())
    df = create_local_df(spark, rows, "row_key long, label int, features array<double>")
    LOGISTIC.save(LOGISTIC.fit(df), tmp_path)
    saved_model = LOGISTIC.load(tmp_path)
    assert (
        mean_log_loss(features @ saved_model.coefficients.toArray(), labels) <= min_loss
    )
    assert not saved_model.getFitIntercept()


def test_forest_is_independent_of_core_count(spark, monkeypatch):
    def fit_forest(num_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        df = spark.range(0, 60_000, 1, num_cores).selectExpr(
            "id AS row_key",
            "transform(sequence(1, 16), slot -> double(hash(id, slot))) AS features",
            "int(features[0] + features[1] > hash(id)) AS label",
        )
        return FOREST.fit(df, maxDepth=2).toDebugString.partition("\n")[2]

    assert fit_forest(2) == fit_forest(16)


def test_ensemble_members_share_cached_training_data(awkward_rows):
    with laid_out(awkward_rows.where("subset = 'train'")) as train_data:
        for fold in range(4):
            with laid_out(train_data.without_fold(fold)) as member_data:
                plan = (
                    member_data.rows._jdf.queryExecution()
                    .optimizedPlan()
                    .toString()
                    .splitlines()
                )
                assert plan[0].startswith("Filter") and "InMemoryRelation" in plan[1]
                assert member_data.count() == leave_fold_out(awkward_rows, fold).count()


def test_training_data_caches_assembled_vectors(awkward_rows):
    with laid_out(awkward_rows) as train_data:
        assert train_data.rows.is_cached and train_data.rows.columns == [
            "fold",
            "label",
            "vector",
        ]
        vectors = sorted(
            row.vector.toArray().tolist() for row in train_data.rows.collect()
        )
    assert vectors == sorted(row.features for row in awkward_rows.collect())


def test_large_training_data_is_persisted_to_disk_only(awkward_rows, monkeypatch):
    def persist_and_fit_forest():
        with laid_out(awkward_rows) as train_data:
            forest = FOREST.fit(train_data, maxDepth=2).toDebugString.partition("\n")[2]
            assert train_data.rows.storageLevel.useDisk
            return train_data.rows.storageLevel.useMemory, forest

    in_memory, forest = persist_and_fit_forest()
    assert in_memory
    monkeypatch.setattr(classifiers, "FIT_ROWS_PER_CORE", 1)
    assert persist_and_fit_forest() == (False, forest)


def test_fits_run_sequentially_when_cores_are_saturated(spark, monkeypatch):
    def record_thread_and_fit(*args, **kwargs):
        thread_ids.add(threading.get_ident())
        return original_fit(*args, **kwargs)

    assert [
        classifiers.max_concurrent_fits(spark, count) for count in (0, 1000, 10**12)
    ] == [8, 8, 1]
    original_fit, thread_ids = classifiers._fit, set()
    monkeypatch.setattr(classifiers, "_fit", record_thread_and_fit)
    monkeypatch.setattr(classifiers, "FIT_ROWS_PER_CORE", 1)
    Ensemble.fit(
        create_monthly_examples_df(
            spark, [(3, 1)] * spark.sparkContext.defaultParallelism
        )
    )
    assert len(thread_ids) == 1


def test_model_depends_only_on_training_rows(awkward_rows):
    flipped_holdout_df = awkward_rows.withColumn(
        "label", when(col("fold") != 1, col("label")).otherwise(1 - col("label"))
    ).repartition(5)
    expected, actual = (
        FOREST.fit(leave_fold_out(df, 1), maxDepth=4).toDebugString.partition("\n")[2]
        for df in (awkward_rows, flipped_holdout_df)
    )
    assert expected == actual


@pytest.mark.parametrize(("labels", "expected"), [([], 0), ([(3, 1), (4, 1)], 1)])
def test_ensemble_handles_empty_or_single_class_input(spark, labels, expected):
    ensemble = Ensemble.fit(create_monthly_examples_df(spark, labels))
    (row,) = ensemble.predict(create_monthly_examples_df(spark, [(5, 0)])).collect()
    assert tuple(row)[-5:] == (expected,) * 5


def test_save_and_load_preserves_model_predictions(spark, small_tables):
    checks = steps.save_models(spark, small_tables).collect()
    assert len(checks) == 4
    assert all(check.same_votes == check.examples > 0 for check in checks)


def test_cross_validation(spark, medium_tables, examples):
    report = training.cross_validate_models(spark, medium_tables).collect()
    assert len({(row.fold, row.model) for row in report}) == len(report) == 20
    for row in report:
        validation = examples[examples.fold == row.fold]
        assert row[2:5] == (
            len(get_fold_training_examples(examples, row.fold)),
            len(validation),
            validation.label.sum(),
        )
        assert (
            (0.8 if row.model in ("forest", "ensemble") else 0.74) <= row.accuracy < 0.9
        )


def test_backtest_holds_out_latest_year(spark, medium_tables, examples):
    dated = examples[examples.obs_date.notna()]
    latest = dated[dated.year_no == dated.year_no.max()]
    report = training.backtest_latest_year(spark, medium_tables).collect()
    assert len(report) == 5
    for row in report:
        assert row[1:4] == (dated.year_no.max(), len(dated) - len(latest), len(latest))
        assert row.accuracy >= (0.8 if row.model in ("forest", "ensemble") else 0.73)


def test_backtest_requires_two_years(spark):
    checklists_df = create_input_df(
        spark,
        "checklists",
        [make_checklist(1), make_checklist(2, obs_year="2013", obs_day="366")],
    )
    assert experiments.backtest(build_examples(checklists_df)).collect() == []


def test_learning_curve(spark, medium_tables, examples):
    curve = sorted(training.learning_curve(spark, medium_tables).collect())
    expected_sizes = [
        (percent, (examples.bucket < percent).sum()) for percent in (5, 10, 20, 40, 80)
    ]
    assert [(row.data_percent, row.fit_rows) for row in curve] == expected_sizes
    assert 0.75 <= curve[0].accuracy < curve[-1].accuracy
    assert min(row.accuracy for row in curve) >= 0.75 and curve[-1].accuracy >= 0.81


def test_regions_are_held_out_in_groups(spark, medium_tables, examples):
    regions = np.stack(examples.v)[:, FEATURE_INDEX["bcr"]]
    regions = regions[np.isin(regions, range(1, 38))]
    report = training.validate_across_regions(spark, medium_tables).collect()
    assert len(report) == 4
    for row in report:
        held_out = regions[regions % 4 == row.region_group]
        assert row[1:4] == (
            len(set(held_out)),
            len(regions) - len(held_out),
            len(held_out),
        )
        assert row.accuracy >= 0.68


def test_single_region_group_has_null_metrics(spark):
    checklists = [
        make_checklist(i, bcr=bcr) for i, bcr in enumerate(["1", "5", "38", "?"])
    ]
    df = experiments.build_training_table(
        build_examples(create_input_df(spark, "checklists", checklists))
    )
    assert experiments.cross_validate_by_region(df).collect() == [
        (1, 2, 0, 2, 0, None, None)
    ]


def test_season_and_climate_have_high_feature_importance(spark, medium_tables):
    ranking = (
        training.rank_feature_importance(spark, medium_tables)
        .toPandas()
        .sort_values("place")
    )
    importance = ranking.set_index("feature_slot").importance
    assert ranking.place.tolist() == list(range(1, 17))
    assert importance.is_monotonic_decreasing
    assert importance.sum() == pytest.approx(1)
    assert importance[[2, 3, 11, 12, 13, 15]].sum() > 0.4
    assert importance[[6, 7]].sum() < 0.05


def test_training_loss_decreases_over_twenty_boosting_rounds(spark, medium_tables):
    losses = sorted(training.boosting_round_losses(spark, medium_tables).collect())
    assert [row.round_no for row in losses] == list(range(1, 21))
    assert (np.diff([row.fit_loss for row in losses]) < 0).all()
    assert losses[-1].fit_loss < losses[-1].check_loss < 0.48


def test_depth_tuning_saves_best_tree(spark, medium_tables, tmp_path):
    trials = training.tune_tree_depth(spark, medium_tables, tmp_path / "out").toPandas()
    trials = trials.sort_values("max_depth")
    assert trials.max_depth.tolist() == [3, 5, 7, 9, 11, 13]
    assert (trials.check_correct >= 0.73 * trials.check_rows).all()
    assert (
        trials.fit_correct.is_monotonic_increasing and trials.fit_correct.nunique() > 1
    )
    assert [TREE.load(tmp_path / "out").getMaxDepth()] == trials.max_depth[
        trials.chosen
    ].tolist()


def test_boosting_losses_match_models_with_fewer_iterations(awkward_rows):
    losses = sorted(experiments.boosting_losses(awkward_rows, trees=3).collect())
    assert losses[0].fit_loss > losses[1].fit_loss > losses[2].fit_loss
    two_tree_model = BOOSTED.fit(leave_fold_out(awkward_rows, 2), maxIter=2)
    validation = BOOSTED.apply(
        two_tree_model, awkward_rows.where("fold = 2")
    ).toPandas()
    assert losses[1].check_rows == len(validation)
    expected = mean_log_loss(2 * validation.boosted_score, validation.label)
    assert losses[1].check_loss == pytest.approx(expected)


def test_truncated_tree_scores_match_trees_fitted_to_same_depth(awkward_rows):
    report_df, best_model = experiments.tune_depth(awkward_rows, depths=(2, 4, 6))
    trials = sorted(report_df.collect())
    for trial in trials:
        tree = TREE.fit(leave_fold_out(awkward_rows, 0), maxDepth=trial.max_depth)
        correct = TREE.apply(tree, awkward_rows).where("tree_vote = label").toPandas()
        assert trial[3:5] == ((correct.fold > 0).sum(), (correct.fold == 0).sum())
    best_trial = max(trials, key=lambda trial: trial.check_correct)
    assert [trial.chosen for trial in trials] == [
        trial is best_trial for trial in trials
    ]
    assert best_model.getMaxDepth() == best_trial.max_depth
