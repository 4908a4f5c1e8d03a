"""Check each query that has a SQL equivalent against that SQL, on both typical and edge-case tables."""

import pytest

from quartercast.plans import (
    families,
    families_sql,
    feature_table,
    feature_table_sql,
    fold_scores,
    fold_scores_sql,
    labels,
    labels_sql,
    monitoring,
    monitoring_sql,
    panels,
    panels_sql,
    quarantine,
    quarantine_sql,
    run_logs,
    run_logs_sql,
    sampling,
    sampling_sql,
)
from tests.helpers import assert_matches_sql

SQL_BY_QUERY = {
    families.asset_features: families_sql.ASSET_FEATURES,
    families.deposit_features: families_sql.DEPOSIT_FEATURES,
    families.deposit_window_stats: families_sql.DEPOSIT_WINDOW_STATS,
    families.behaviour_features: families_sql.BEHAVIOUR_FEATURES,
    families.milestone_features: families_sql.MILESTONE_FEATURES,
    families.profile_features: families_sql.PROFILE_FEATURES,
    feature_table.customer_feature_table: feature_table_sql.TRAINING_TABLE,
    feature_table.model_inputs: feature_table_sql.MODEL_INPUTS,
    panels.latest_snapshot: panels_sql.LATEST_SNAPSHOT,
    panels.last_row_per_customer: panels_sql.LAST_ROW_PER_CUSTOMER,
    panels.monthly_changes: panels_sql.MONTHLY_CHANGES,
    panels.step_changes: panels_sql.STEP_CHANGES,
    panels.rolling_behaviour_stats: panels_sql.ROLLING_BEHAVIOUR_STATS,
    panels.quarter_activity: panels_sql.QUARTER_ACTIVITY,
    panels.monthly_customer_view: panels_sql.MONTHLY_CUSTOMER_VIEW,
    panels.order_panel_features: panels_sql.ORDER_PANEL_FEATURES,
    quarantine.quarantine_bad_rows: quarantine_sql.QUARANTINED_ROWS,
    labels.label_transitions: labels_sql.LABEL_TRANSITIONS,
    sampling.stratified_split: sampling_sql.STRATIFIED_SPLIT,
    sampling.stratified_kfold: sampling_sql.STRATIFIED_KFOLD,
    sampling.balanced_class_weights: sampling_sql.BALANCED_CLASS_WEIGHTS,
    sampling.prior_label_baseline: sampling_sql.PRIOR_LABEL_BASELINE,
    fold_scores.average_fold_probabilities: fold_scores_sql.AVERAGE_FOLD_PROBABILITIES,
    fold_scores.fold_score_audit: fold_scores_sql.FOLD_SCORE_AUDIT,
    fold_scores.level2_table: fold_scores_sql.LEVEL2_TABLE,
    fold_scores.confusion_matrix: fold_scores_sql.CONFUSION_MATRIX,
    fold_scores.cohen_kappa: fold_scores_sql.COHEN_KAPPA,
    fold_scores.multiclass_log_loss: fold_scores_sql.MULTICLASS_LOG_LOSS,
    fold_scores.best_candidate_by_scorer: fold_scores_sql.BEST_CANDIDATE_BY_SCORER,
    fold_scores.probability_calibration: fold_scores_sql.PROBABILITY_CALIBRATION,
    fold_scores.kappa_by_segment: fold_scores_sql.KAPPA_BY_SEGMENT,
    run_logs.early_stopping_round: run_logs_sql.EARLY_STOPPING_ROUND,
    run_logs.mean_learning_curve: run_logs_sql.MEAN_LEARNING_CURVE,
    monitoring.feature_profile: monitoring_sql.FEATURE_PROFILE,
    monitoring.feature_drift: monitoring_sql.FEATURE_DRIFT,
    monitoring.redundant_features: monitoring_sql.REDUNDANT_FEATURES,
    monitoring.segment_outcomes: monitoring_sql.SEGMENT_OUTCOMES,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), SQL_BY_QUERY[query], tables)
