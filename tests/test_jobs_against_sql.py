"""Every job with a reference SQL query matches that query on both typical and edge-case data."""

import pytest

from evenlend.plans import (
    audits,
    audits_sql,
    exploration,
    exploration_sql,
    intake,
    intake_sql,
    monitoring,
    monitoring_sql,
    panel,
    panel_sql,
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_table, run_sql

SQL_BY_JOB = {
    intake.card_export_status: intake_sql.CARD_EXPORT_STATUS,
    intake.mortgage_archive_status: intake_sql.MORTGAGE_ARCHIVE_STATUS,
    intake.validate_account_domains: intake_sql.VALIDATE_ACCOUNT_DOMAINS,
    intake.derive_account_features: intake_sql.DERIVE_ACCOUNT_FEATURES,
    intake.derive_application_features: intake_sql.DERIVE_APPLICATION_FEATURES,
    panel.statements_to_panel: panel_sql.STATEMENTS_TO_PANEL,
    panel.merge_account_panel: panel_sql.MERGE_ACCOUNT_PANEL,
    exploration.compare_datasets: exploration_sql.COMPARE_DATASETS,
    exploration.missingness_profile: exploration_sql.MISSINGNESS_PROFILE,
    exploration.numeric_histograms: exploration_sql.NUMERIC_HISTOGRAMS,
    exploration.target_correlations: exploration_sql.TARGET_CORRELATIONS,
    exploration.correlation_matrix: exploration_sql.CORRELATION_MATRIX,
    exploration.group_default_rates: exploration_sql.GROUP_DEFAULT_RATES,
    exploration.describe_numeric: exploration_sql.DESCRIBE_NUMERIC,
    exploration.describe_categorical: exploration_sql.DESCRIBE_CATEGORICAL,
    exploration.lender_affordability_profile: exploration_sql.LENDER_AFFORDABILITY_PROFILE,
    exploration.run_eda_report: exploration_sql.RUN_EDA_REPORT,
    exploration.run_mortgage_eda_report: exploration_sql.RUN_MORTGAGE_EDA_REPORT,
    preparation.fit_preprocessor: preparation_sql.FIT_PREPROCESSOR,
    preparation.apply_preprocessor: preparation_sql.APPLY_PREPROCESSOR,
    preparation.preprocess_applications: preparation_sql.PREPROCESS_APPLICATIONS,
    preparation.class_balance_weights: preparation_sql.CLASS_BALANCE_WEIGHTS,
    preparation.reweigh_by_sex: preparation_sql.REWEIGH_BY_SEX,
    preparation.reweigh_joint: preparation_sql.REWEIGH_JOINT,
    preparation.reweighing_independence_check: preparation_sql.REWEIGHING_INDEPENDENCE_CHECK,
    audits.fairness_by_group: audits_sql.FAIRNESS_BY_GROUP,
    audits.fairness_summary: audits_sql.FAIRNESS_SUMMARY,
    audits.mitigation_effect: audits_sql.MITIGATION_EFFECT,
    audits.accuracy_fairness_tradeoff: audits_sql.ACCURACY_FAIRNESS_TRADEOFF,
    audits.intersectional_audit: audits_sql.INTERSECTIONAL_AUDIT,
    audits.fairness_threshold_sweep: audits_sql.FAIRNESS_THRESHOLD_SWEEP,
    audits.selection_gap_ztests: audits_sql.SELECTION_GAP_ZTESTS,
    audits.lender_pricing_disparity: audits_sql.LENDER_PRICING_DISPARITY,
    audits.group_roc_hulls: audits_sql.GROUP_ROC_HULLS,
    audits.fit_equalized_odds: audits_sql.FIT_EQUALIZED_ODDS,
    audits.decision_table: audits_sql.DECISION_TABLE,
    scoring.score_linear_model: scoring_sql.SCORE_LINEAR_MODEL,
    scoring.score_tree_model: scoring_sql.SCORE_TREE_MODEL,
    scoring.score_additive_model: scoring_sql.SCORE_ADDITIVE_MODEL,
    scoring.linear_attributions: scoring_sql.LINEAR_ATTRIBUTIONS,
    scoring.additive_shape_functions: scoring_sql.ADDITIVE_SHAPE_FUNCTIONS,
    monitoring.periodic_reaudit: monitoring_sql.PERIODIC_REAUDIT,
    monitoring.branch_model_metrics: monitoring_sql.BRANCH_MODEL_METRICS,
    monitoring.population_drift: monitoring_sql.POPULATION_DRIFT,
    monitoring.manual_review_queue: monitoring_sql.MANUAL_REVIEW_QUEUE,
    streams.stream_fairness_monitor: streams_sql.STREAM_FAIRNESS_MONITOR,
    streams.stream_parity_alerts: streams_sql.STREAM_PARITY_ALERTS,
    streams.stream_outcome_join: streams_sql.STREAM_OUTCOME_JOIN,
    streams.stream_calibration_monitor: streams_sql.STREAM_CALIBRATION_MONITOR,
    streams.stream_score_accounts: streams_sql.STREAM_SCORE_ACCOUNTS,
    streams.stream_account_features: streams_sql.STREAM_ACCOUNT_FEATURES,
}


@pytest.mark.parametrize("job", SQL_BY_JOB)
@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, folder, job):
    data_dir = request.getfixturevalue(folder)
    assert_same_table(job(spark, data_dir), run_sql(data_dir, SQL_BY_JOB[job]))
