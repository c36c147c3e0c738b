"""Test every job with an exact result against DuckDB reference SQL on the same edge-case tables."""

import pytest

from fieldmark.plans import (
    exploration,
    exploration_sql,
    prediction,
    prediction_sql,
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
    steps,
    steps_sql,
)
from tests.comparing import assert_matches_sql, get_physical_plan

REFERENCE_SQL_BY_JOB = {
    preparation.load_typed_table: preparation_sql.TYPED_COLUMNS,
    preparation.prepare_labeled_examples: preparation_sql.LABELED_EXAMPLES,
    preparation.quarantine_broken_lines: preparation_sql.BROKEN_LINES,
    preparation.audit_input_files: preparation_sql.FILE_AUDIT,
    preparation.check_dictionary_types: preparation_sql.TYPE_FAILURES,
    preparation.check_block_alignment: preparation_sql.MISALIGNED_BLOCKS,
    preparation.check_categorical_ranges: preparation_sql.CATEGORICAL_RANGES,
    preparation.split_and_folds: preparation_sql.SPLIT_EXAMPLES,
    preparation.unpivot_species_counts: preparation_sql.SPECIES_REPORTS,
    preparation.import_wide_files: preparation_sql.IMPORTED_CHECKLISTS,
    preparation.attach_site_covariates: preparation_sql.SITE_COVARIATES,
    preparation.assemble_trainer_input: preparation_sql.ASSEMBLED_LINE_DIGESTS,
    preparation.merge_group_checklists: preparation_sql.GROUP_SPECIES_LISTS,
    preparation.upsert_checklists: preparation_sql.CURRENT_CHECKLISTS,
    prediction.predict_decision_tree: prediction_sql.TREE_PREDICTIONS,
    prediction.predict_random_forest: prediction_sql.FOREST_PREDICTIONS,
    prediction.predict_boosted_trees: prediction_sql.BOOSTED_PREDICTIONS,
    prediction.predict_logistic: prediction_sql.LOGISTIC_PREDICTIONS,
    prediction.predict_ensemble: prediction_sql.ENSEMBLE_PREDICTIONS,
    prediction.predict_range_map: prediction_sql.RANGE_MAP,
    prediction.effort_response_curve: prediction_sql.EFFORT_RESPONSE,
    prediction.missing_feature_sensitivity: prediction_sql.MISSING_SENSITIVITY,
    prediction.explain_boosted_scores: prediction_sql.BOOSTED_CONTRIBUTIONS,
    prediction.tree_node_coverage: prediction_sql.NODE_COVERAGE,
    prediction.ensemble_accuracy_by_segment: prediction_sql.SEGMENT_ACCURACY,
    prediction.vote_patterns: prediction_sql.VOTE_PATTERNS,
    prediction.model_roc_auc: prediction_sql.ROC_AUC,
    prediction.threshold_sweep: prediction_sql.CUTOFF_OUTCOMES,
    prediction.calibration_by_decile: prediction_sql.CALIBRATION,
    scoring.score_results: scoring_sql.SCORES_BY_POSITION,
    scoring.score_results_by_id: scoring_sql.SCORES_BY_ID,
    scoring.align_predictions: scoring_sql.MATCHED_IDS,
    scoring.score_accuracy: scoring_sql.MATCHED_ACCURACY,
    scoring.check_field_count: scoring_sql.MALFORMED_LINES,
    scoring.check_id_mismatch: scoring_sql.MISMATCHED_IDS,
    scoring.confusion_by_result_file: scoring_sql.CONFUSION,
    scoring.vote_result_files: scoring_sql.VOTED_RESULTS,
    scoring.compare_result_files: scoring_sql.FILE_COMPARISONS,
    scoring.accuracy_by_state_month: scoring_sql.STATE_MONTH_ACCURACY,
    exploration.species_prevalence: exploration_sql.PREVALENCE,
    exploration.presence_grid_by_month: exploration_sql.PRESENCE_GRID,
    exploration.species_cooccurrence: exploration_sql.COOCCURRENCE,
    exploration.feature_profile: exploration_sql.FEATURE_PROFILE,
    exploration.feature_correlations: exploration_sql.CORRELATIONS,
    exploration.feature_drift: exploration_sql.DRIFT,
    exploration.site_history_baseline: exploration_sql.SITE_HISTORY,
    exploration.nearby_presence_baseline: exploration_sql.NEARBY_PRESENCE,
    steps.drop_header_rows: steps_sql.LINES_WITHOUT_HEADERS,
    steps.drop_unlabeled: steps_sql.LABELED_RECORDS,
    steps.select_features: steps_sql.FEATURE_TEXTS,
    steps.presence_label: steps_sql.PRESENCE_LABELS,
    steps.impute_sentinels: steps_sql.IMPUTED_TEXTS,
    steps.cast_features: steps_sql.FEATURE_VALUES,
    steps.prepare_labeled: steps_sql.FEED_EXAMPLES,
    steps.assemble_features: steps_sql.VECTOR_SLOTS,
    steps.declare_categoricals: steps_sql.CATEGORY_CODES,
    steps.train_test_split: steps_sql.SPLIT_BUCKETS,
    steps.assign_folds: steps_sql.TRAINING_FOLDS,
    steps.leave_fold_out: steps_sql.MEMBER_FIT_ROWS,
    steps.mean_vote: steps_sql.MEAN_VOTES,
    steps.ensemble_vote: steps_sql.ENSEMBLE_VOTES,
    steps.holdout_accuracy: steps_sql.HOLDOUT_ACCURACY,
    steps.accuracy_report: steps_sql.REPORT_LINES,
    steps.strip_whitespace: steps_sql.STRIPPED_LINES,
    steps.split_fields: steps_sql.RESULT_FIELDS,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, awkward_tables, job):
    result_df = job(spark, awkward_tables)
    assert_matches_sql(result_df, REFERENCE_SQL_BY_JOB[job], awkward_tables)
    plan = get_physical_plan(result_df)
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )
