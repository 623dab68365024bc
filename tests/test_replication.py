"""Tests for the replication study, which checks whether a mitigation generalizes across models."""

import json
import math

import pytest
from evenlend.plans.audits_sql import FAIRNESS_SUMMARY
from evenlend.plans.evaluation_sql import COMPARE_MODELS
from evenlend.plans.mitigation import run_replication_study
from tests.support import assert_shared_columns_equal, read_report, run_sql

LABELLED_ACCOUNTS_CLAUSE = (
    "FROM card_accounts WHERE default_payment_next_month IN (0, 1)"
)


def test_replication_report_matches_metrics_recomputed_from_scores(
    spark, data_dir, tmp_path, recompute
):
    report = run_replication_study(spark, data_dir, str(tmp_path)).toPandas()
    scores = read_report(spark, tmp_path / "test_scores.parquet")
    marriage_audit = recompute(
        FAIRNESS_SUMMARY, scores.assign(sex=scores["marriage"])
    ).query("attribute == 'sex'")
    model_metrics = recompute(COMPARE_MODELS, scores)
    for audit in (
        recompute(FAIRNESS_SUMMARY, scores),
        marriage_audit.assign(attribute="marriage"),
    ):
        expected = audit.assign(flagged=audit["dp_ratio"] < 0.9).merge(model_metrics)
        assert_shared_columns_equal(
            report[report["attribute"].isin(audit["attribute"])], expected
        )
    assert len(report) == 24 and report["roc_auc"].min() >= 0.62
    assert set(report["n_test"]) == {
        math.ceil(len(run_sql(data_dir, LABELLED_ACCOUNTS_CLAUSE)) / 4)
    }

    preprocessors = [
        json.loads(path.read_text())["preprocessor"]
        for path in tmp_path.glob("models/*/model.json")
    ]
    assert [
        [encoding["column"] for encoding in preprocessor["categorical"]]
        for preprocessor in preprocessors
    ] == [["education"]] * 8
    assert (
        json.loads((tmp_path / "summary.json").read_text())["settings"][
            "mitigation_attribute"
        ]
        == "age_group"
    )


def test_replication_applies_settings_file(spark, odd_dir, tmp_path):
    settings_path = tmp_path / "settings.json"
    settings_path.write_text(
        json.dumps(
            {"protected_attributes": ["sex"], "test_share": 0.5, "favorable_label": 1}
        )
    )
    report = run_replication_study(
        spark, odd_dir, str(tmp_path), str(settings_path)
    ).toPandas()
    assert set(report["n_test"]) == {
        math.ceil(len(run_sql(odd_dir, LABELLED_ACCOUNTS_CLAUSE)) / 2)
    }
    scores = read_report(spark, tmp_path / "test_scores.parquet").eval(
        "chosen = score >= 0.5"
    )
    selection_rates = scores.pivot_table("chosen", ["model_name", "stage"], "sex")
    assert_shared_columns_equal(
        report,
        (selection_rates.min(axis=1) / selection_rates.max(axis=1))
        .reset_index(name="dp_ratio")
        .assign(attribute="sex"),
    )
