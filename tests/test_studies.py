"""End-to-end study tests. Reported metrics are recomputed in SQL from the scores each study writes or returns."""

import json
import math
import shutil

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from evenlend.models.scorer import Scorer
from evenlend.plans.audits_sql import FAIRNESS_BY_GROUP, FAIRNESS_SUMMARY
from evenlend.plans.evaluation_sql import COMPARE_MODELS
from evenlend.plans.exploration import run_eda_report
from evenlend.plans.exploration_sql import (
    CORRELATION_MATRIX,
    NUMERIC_HISTOGRAMS,
    TARGET_CORRELATIONS,
)
from evenlend.plans.inputs import load_study_accounts
from evenlend.plans.intake_sql import USABLE_MORTGAGES
from evenlend.plans.mitigation import (
    joint_reweighing_refit,
    run_mitigation_study,
    run_mortgage_pricing_audit,
)
from evenlend.plans.runs import write_run_summary, get_or_create_run
from evenlend.sources.sinks import Outputs
from tests.support import (
    assert_shared_columns_equal,
    read_report,
    run_sql,
    read_stored_table,
)


def test_eda_report_writes_all_tables(spark, odd_dir, tmp_path):
    summary = run_eda_report(spark, odd_dir, str(tmp_path)).toPandas()
    assert_shared_columns_equal(
        read_report(spark, tmp_path / "profile_summary.json"), summary
    )
    report_queries = {
        "histograms": NUMERIC_HISTOGRAMS,
        "label_correlations": TARGET_CORRELATIONS,
    }
    for name, sql in (
        report_queries | {"correlation_matrix": CORRELATION_MATRIX}
    ).items():
        assert_shared_columns_equal(
            read_report(spark, tmp_path / f"{name}.csv"),
            run_sql(odd_dir, sql).to_pandas(),
        )
    ids = sorted(read_stored_table(odd_dir, "card_accounts")["id"].to_pylist())
    assert read_report(spark, tmp_path / "preview.csv")["id"].tolist() == ids[:8]
    assert read_report(spark, tmp_path / "label_balance.csv")[
        "share"
    ].sum() == pytest.approx(1)
    assert len(read_report(spark, tmp_path / "missingness.csv")) == 20
    assert set(read_report(spark, tmp_path / "group_rates.csv")["attribute"]) == {
        "sex",
        "age_group",
    }


def test_cached_run_is_reused_only_for_same_accounts(spark, tiny_dir, odd_dir):
    job_calls = []

    def spy_job(spark, data_dir, output_dir):
        job_calls.append(data_dir)
        write_run_summary(
            Outputs(spark, output_dir), load_study_accounts(spark, data_dir), {}
        )

    for data_dir in (tiny_dir, odd_dir, tiny_dir):
        get_or_create_run(
            spark, spy_job, data_dir, load_study_accounts(spark, data_dir), None
        )
    assert job_calls == [tiny_dir, odd_dir]


def test_mitigation_study_audits_both_models_on_same_rows(
    spark, odd_dir, tmp_path, recompute
):
    scores = run_mitigation_study(spark, odd_dir, str(tmp_path)).toPandas()
    assert (scores["weight"].isna() == scores["is_test"]).all()
    assert scores["weight"].mean() == pytest.approx(1)
    weight_sums = scores.pivot_table("weight", "sex", "defaulted", "sum")
    assert (weight_sums[1] / weight_sums[0])["Male"] == pytest.approx(
        (weight_sums[1] / weight_sums[0])["Female"]
    )
    assert not np.allclose(scores["score_before"], scores["score_after"])

    long_df = pd.wide_to_long(
        scores[scores["is_test"]], "score", "id", "stage", "_", r"\w+"
    ).reset_index()
    long_df["model_name"] = "boosted"
    assert_shared_columns_equal(
        read_report(spark, tmp_path / "audit_by_group.csv"),
        recompute(FAIRNESS_BY_GROUP, long_df),
    )
    assert_shared_columns_equal(
        read_report(spark, tmp_path / "audit_summary.json"),
        recompute(FAIRNESS_SUMMARY, long_df),
    )


def test_joint_refit_uses_same_split_and_weights_for_all_model_families(
    spark, odd_dir, tmp_path, recompute
):
    scores = joint_reweighing_refit(spark, odd_dir, str(tmp_path)).toPandas()
    assert (scores.value_counts(["id", "is_test", "weight"], dropna=False) == 4).all()
    assert scores["weight"].mean() == pytest.approx(1)
    weight_sums = (
        scores.dropna()
        .pivot_table("weight", "joint_group", "defaulted", "sum")
        .dropna()
    )
    assert np.ptp(weight_sums[1] / weight_sums[0]) < 1e-9
    holdout_df = scores[scores["is_test"]].assign(stage="joint")
    assert_shared_columns_equal(
        read_report(spark, tmp_path / "model_comparison.csv"),
        recompute(COMPARE_MODELS, holdout_df),
    )
    assert len(list((tmp_path / "models").iterdir())) == 4


def test_pricing_audit_excludes_protected_and_leakage_features(
    spark, odd_dir, tmp_path, recompute
):
    audit = run_mortgage_pricing_audit(spark, odd_dir, str(tmp_path)).toPandas()
    features = pd.Series(
        Scorer.load(
            Outputs(spark, str(tmp_path / "models/boosted_baseline"))
        ).model.features
    )
    assert not features.str.contains(
        "^(?:num|cat)__(?:derived_|rate_spread|hoepa|record_id|high_cost)"
    ).any()

    loans = run_sql(odd_dir, USABLE_MORTGAGES).to_pandas()
    groups = loans.melt(
        "high_cost_flag", ["derived_race", "derived_sex"], "attribute", "group_value"
    )
    groups = groups.groupby(["attribute", "group_value"])["high_cost_flag"].agg(
        n_loans="size", high_cost_rate="mean"
    )
    assert_shared_columns_equal(audit, groups.reset_index())

    attribute_mapping = {"derived_sex": "sex", "derived_race": "age_group"}
    scores = read_report(spark, tmp_path / "test_scores.parquet").rename(
        columns=attribute_mapping
    )
    expected = recompute(FAIRNESS_BY_GROUP, scores).merge(
        recompute(FAIRNESS_SUMMARY, scores)
    )
    expected = expected.assign(
        n_test=expected["n"], roc_auc=recompute(COMPARE_MODELS, scores)["roc_auc"][0]
    )
    assert_shared_columns_equal(
        audit[audit["n_test"] > 0].replace(attribute_mapping), expected
    )
