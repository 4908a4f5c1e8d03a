"""Registry of the reports available from the CLI. Each takes a SparkSession and a directory of landed tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quartercast.plans import (
    audits,
    families,
    feature_store,
    feature_table,
    fold_scores,
    labels,
    meta_model,
    monitoring,
    panels,
    quarantine,
    run_logs,
    sampling,
    scoring,
    studies,
    training,
)

REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    report.__name__: report
    for report in (
        training.train_and_evaluate,
        training.train_any_classes,
        scoring.batch_score,
        families.asset_features,
        families.deposit_features,
        families.behaviour_features,
        families.milestone_features,
        families.profile_features,
        families.deposit_window_stats,
        feature_table.customer_feature_table,
        feature_table.model_inputs,
        feature_store.feature_backfill,
        panels.latest_snapshot,
        panels.last_row_per_customer,
        panels.monthly_changes,
        panels.step_changes,
        panels.rolling_behaviour_stats,
        panels.quarter_activity,
        panels.monthly_customer_view,
        panels.order_panel_features,
        audits.key_audit,
        audits.feature_input_report,
        audits.date_audit,
        audits.category_audit,
        audits.cohort_coverage,
        quarantine.quarantine_bad_rows,
        sampling.stratified_split,
        sampling.stratified_kfold,
        sampling.approx_stratified_split,
        sampling.balanced_class_weights,
        sampling.prior_label_baseline,
        labels.label_transitions,
        fold_scores.average_fold_probabilities,
        fold_scores.fold_score_audit,
        fold_scores.level2_table,
        fold_scores.confusion_matrix,
        fold_scores.cohen_kappa,
        fold_scores.multiclass_log_loss,
        fold_scores.best_candidate_by_scorer,
        fold_scores.probability_calibration,
        fold_scores.kappa_by_segment,
        fold_scores.kappa_interval,
        meta_model.meta_learner,
        meta_model.meta_grid_search,
        meta_model.stacked_predict,
        run_logs.early_stopping_round,
        run_logs.mean_learning_curve,
        monitoring.segment_outcomes,
        monitoring.feature_profile,
        monitoring.feature_drift,
        monitoring.redundant_features,
        monitoring.approx_feature_quantiles,
        monitoring.approx_active_customers,
        monitoring.approx_hot_customers,
        studies.boosted_classifier_a,
        studies.boosted_classifier_b,
        studies.learning_curve,
        studies.out_of_fold_probabilities,
        studies.base_model_search,
        studies.custom_base_learner,
        studies.stacking_gain,
        studies.quarter_backtest,
        studies.feature_importance,
    )
}
