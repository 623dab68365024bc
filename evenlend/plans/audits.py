"""Fairness audits of holdout scores and mortgage pricing, and comparison of bias mitigation techniques."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from evenlend.features.accounts import PROTECTED_ATTRIBUTES
from evenlend.features.mortgages import MORTGAGE_ATTRIBUTES, MORTGAGE_LABEL, label_loans
from evenlend.operators import equalized_odds, fairness
from evenlend.operators.decisions import (
    before_and_after,
    compare_techniques,
    tradeoff_points,
)
from evenlend.operators.metrics import predict
from evenlend.operators.significance import extreme_gap_tests, group_versus_rest_tests
from evenlend.plans.inputs import MODEL_AND_STAGE, holdout_scores, load_usable_mortgages
from evenlend.settings import DECISION_THRESHOLD, MIN_GROUP_SIZE
from evenlend.sources.sinks import Outputs
from evenlend.sources.tables import table_path

UNMITIGATED_STAGE = "tuned"
MITIGATED_STAGES = ("reweighed", "joint")
RULES_TABLE = "equalized_odds_rules"


def _audit_holdout_groups(
    spark: SparkSession, data_dir: str, threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    scores = holdout_scores(spark, data_dir)
    prediction = predict(threshold=threshold)
    return fairness.audit_groups(
        scores, "defaulted", prediction, PROTECTED_ATTRIBUTES, MODEL_AND_STAGE
    )


def fairness_by_group(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute approval and error rates for each protected group, model and stage."""
    return Outputs.of(spark, "fairness_by_group", output_dir).report(
        _audit_holdout_groups(spark, data_dir, threshold),
        "audit_by_group",
        "csv",
        partition_by=[*MODEL_AND_STAGE, "attribute"],
    )


def fairness_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Audit every model and stage for demographic parity, equalized odds and the four-fifths rule."""
    summary = fairness.audit_summary(
        _audit_holdout_groups(spark, data_dir, threshold), MODEL_AND_STAGE
    )
    return Outputs.of(spark, "fairness_summary", output_dir).report(
        summary, "audit_summary", "json"
    )


def mitigation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's fairness and ROC-AUC before and after reweighing, and flag whether the goal was met."""
    scores = holdout_scores(spark, data_dir)
    return before_and_after(
        scores, "defaulted", PROTECTED_ATTRIBUTES, UNMITIGATED_STAGE, MITIGATED_STAGES
    )


def accuracy_fairness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stage's ROC-AUC and minimum parity ratio, and flag the stages on each model's Pareto frontier."""
    return tradeoff_points(
        holdout_scores(spark, data_dir), "defaulted", PROTECTED_ATTRIBUTES
    )


def intersectional_audit(
    spark: SparkSession, data_dir: str, min_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Audit combinations of sex and age group. Undersized groups are reported but excluded from parity metrics."""
    scores = holdout_scores(spark, data_dir)
    return fairness.audit_intersections(
        scores, "defaulted", predict(), PROTECTED_ATTRIBUTES, MODEL_AND_STAGE, min_size
    )


def fairness_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the audit at 99 thresholds to show the trade-off between approval rate, accuracy and parity."""
    scores = holdout_scores(spark, data_dir)
    return fairness.threshold_sweep(
        scores, "defaulted", "score", PROTECTED_ATTRIBUTES, MODEL_AND_STAGE
    )


def selection_gap_ztests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alternative: str = "two-sided",
) -> DataFrame:
    """Run two-proportion z-tests between the groups with the highest and lowest approval rates."""
    ztests = extreme_gap_tests(
        _audit_holdout_groups(spark, data_dir), MODEL_AND_STAGE, alternative
    )
    return Outputs.of(spark, "selection_gap_ztests", output_dir).report(
        ztests, "selection_gap_ztests", "json"
    )


def lender_pricing_disparity(
    spark: SparkSession, data_dir: str, min_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Test, per lender, whether each race or sex group has a higher high-cost loan rate than the other borrowers."""
    loans = label_loans(load_usable_mortgages(spark, data_dir), keep=["respondent_id"])
    ztests = group_versus_rest_tests(
        loans, MORTGAGE_LABEL, MORTGAGE_ATTRIBUTES, ["respondent_id"], min_size
    )
    return ztests.withColumnRenamed("rate", "high_cost_rate")


def group_roc_hulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the candidate thresholds for each sex: the vertices of its ROC curve's upper convex hull."""
    scores = holdout_scores(spark, data_dir).where(col("sex").isNotNull())
    hulls = equalized_odds.roc_hulls(
        scores, "defaulted", "score", [*MODEL_AND_STAGE, "sex"]
    )
    return hulls.drop("positives", "negatives")


def _fit_rules(scores: DataFrame) -> DataFrame:
    return equalized_odds.fit_rules(
        scores, "defaulted", "score", "sex", MODEL_AND_STAGE
    )


def _apply_rules(scores: DataFrame, rules: DataFrame) -> DataFrame:
    return equalized_odds.apply_rules(
        scores, rules, "case_id", "score", "sex", MODEL_AND_STAGE
    )


def fit_equalized_odds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the most accurate randomised thresholds that equalize error rates between the sexes."""
    rules = _fit_rules(holdout_scores(spark, data_dir))
    return Outputs.of(spark, "fit_equalized_odds", output_dir).store(rules, RULES_TABLE)


def apply_equalized_odds(
    spark: SparkSession, data_dir: str, rules_dir: str | None = None
) -> DataFrame:
    """Convert scores to reproducible randomised decisions that equalize error rates between the sexes.

    Load the rules saved by ``fit_equalized_odds`` from ``rules_dir`` if given; otherwise fit them on these scores.
    """
    scores = holdout_scores(spark, data_dir)
    rules = (
        spark.read.parquet(table_path(rules_dir, RULES_TABLE))
        if rules_dir
        else _fit_rules(scores)
    )
    return _apply_rules(scores, rules).select(
        "case_id", *MODEL_AND_STAGE, "p_default", "predicted"
    )


def decision_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare mitigation techniques on accuracy and fairness, and recommend one per model."""
    scores = holdout_scores(spark, data_dir)
    thresholded = scores.where(
        col("stage").isin(UNMITIGATED_STAGE, *MITIGATED_STAGES)
    ).withColumns({"technique": col("stage"), "predicted": predict()})
    unmitigated = scores.where(col("stage") == UNMITIGATED_STAGE)
    randomised = _apply_rules(unmitigated, _fit_rules(unmitigated)).withColumns(
        {"technique": lit("equalized_odds"), "predicted": col("p_default")}
    )
    decisions = thresholded.unionByName(
        randomised.drop("score"), allowMissingColumns=True
    )
    comparison = compare_techniques(
        decisions, "defaulted", PROTECTED_ATTRIBUTES, ["model_name"]
    ).drop("n")
    return Outputs.of(spark, "decision_table", output_dir).report(
        comparison, "decision_table", "csv", "json"
    )
