"""Jobs that train and audit models with and without bias mitigation."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, explode, lit, try_divide

from evenlend.features.accounts import PROTECTED_ATTRIBUTES
from evenlend.features.mortgages import MORTGAGE_ATTRIBUTES, MORTGAGE_LABEL, label_loans
from evenlend.functions.categories import joint_group
from evenlend.models.matrices import map_vectors
from evenlend.models.scorer import Scorer, score_all
from evenlend.operators.decisions import with_parity_gains
from evenlend.operators.fairness import unpivot_attributes
from evenlend.plans.assessment import assess
from evenlend.plans.inputs import (
    MODEL_AND_STAGE,
    build_account_dataset,
    load_study_accounts,
    load_usable_mortgages,
)
from evenlend.plans.runs import collect_records, write_run_summary
from evenlend.plans.studies import TEST_SCORES, StudyOptions, model_folder
from evenlend.runtime import run_concurrently, materialize
from evenlend.settings import MAX_LOG_ODDS_GAP
from evenlend.sources import files
from evenlend.sources.sinks import Outputs
from evenlend.training.dataset import LABEL, Dataset
from evenlend.training.families import BOOSTED, FAMILIES, LOGISTIC, ModelFamily
from evenlend.training.parity_constraint import add_parity_constraint
from evenlend.training.training_set import TrainingSet

COMPARISON_STAGES = ("before", "after")
PACKAGED_SETTINGS = resources.files("evenlend.plans") / "replication.json"


def run_mitigation_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a boosted model with and without reweighing on sex, and audit both on the same held-out accounts.

    Returns both models' scores for every labelled account.
    """
    outputs = Outputs.of(spark, "run_mitigation_study", output_dir)
    dataset = build_account_dataset(load_study_accounts(spark, data_dir)).reweighed(
        col("sex")
    )
    training_set = TrainingSet.whole(dataset)
    scorers = BOOSTED.train(
        training_set,
        BOOSTED.fit_of(training_set),
        BOOSTED.fit_of(training_set, reweighed=True),
    )
    return _compare_baseline_and_mitigated(
        dataset, scorers, PROTECTED_ATTRIBUTES, outputs
    )


def run_constrained_training_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    attribute: str = "age_group",
    max_gap: float = MAX_LOG_ODDS_GAP,
) -> DataFrame:
    """Train the logistic scorecard with and without a parity constraint, and audit both models.

    On the training set, the mean log-odds of any two groups of ``attribute`` may differ by at most ``max_gap``.
    This does not guarantee equal approval rates on held-out accounts; the audit outputs show the remaining disparity.
    Returns both models' scores for every labelled account, along with each model's final objective value.
    """
    outputs = Outputs.of(spark, "run_constrained_training_study", output_dir)
    dataset = build_account_dataset(load_study_accounts(spark, data_dir))
    training_set = TrainingSet.whole(dataset)
    baseline_fit = LOGISTIC.fit_of(training_set)
    scorers = LOGISTIC.train(
        training_set,
        baseline_fit,
        add_parity_constraint(baseline_fit, training_set, attribute, max_gap),
    )
    objectives = {
        f"objective_{stage}": lit(scorer.model.objective)
        for stage, scorer in zip(COMPARISON_STAGES, scorers)
    }
    attributes = list(dict.fromkeys([*PROTECTED_ATTRIBUTES, attribute]))
    return (
        _compare_baseline_and_mitigated(dataset, scorers, attributes, outputs)
        .drop("weight")
        .withColumns(objectives)
    )


def _compare_baseline_and_mitigated(
    dataset: Dataset,
    scorers: Sequence[Scorer],
    attributes: Sequence[str],
    outputs: Outputs,
) -> DataFrame:
    """Save and reload the baseline and mitigated models, score all rows, and evaluate both on the test set."""

    def save_and_reload(stage: str, scorer: Scorer) -> Scorer:
        scorer.save(model_folder(outputs, scorer.family, stage))
        return Scorer.load(model_folder(outputs, scorer.family, stage))

    reloaded_scorers = run_concurrently(
        outputs.spark,
        *(partial(save_and_reload, *pair) for pair in zip(COMPARISON_STAGES, scorers)),
    )
    models = [scorer.model for scorer in reloaded_scorers]
    scores = map_vectors(
        dataset.rows,
        [dataset.key, LABEL, *attributes, "is_test", "weight"],
        reloaded_scorers[0].preprocessor.vector(),
        lambda x: [model.score(x) for model in models],
        dict.fromkeys(COMPARISON_STAGES, "double"),
    )
    scores = materialize(scores)
    test_scores = scores.where("is_test").unpivot(
        [LABEL, *attributes], list(COMPARISON_STAGES), "stage", "score"
    )
    assess(
        test_scores.withColumn("model_name", lit(reloaded_scorers[0].family)),
        attributes,
        outputs,
    )
    return scores.withColumnsRenamed(
        {stage: f"score_{stage}" for stage in COMPARISON_STAGES}
    )


def run_replication_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings_file: str | None = None,
) -> DataFrame:
    """Test whether the same reweighing strategy improves parity consistently across all four model families.

    ``settings_file`` is a JSON file and defaults to the packaged ``replication.json``. Each family is trained with its
    baseline hyperparameters, with and without reweighing, using the same weights and split. Returns one row per model,
    stage and protected attribute, with the model's parity ratio gain and the spread of gains across families.
    """
    settings = (
        files.read_document(spark, settings_file)
        if settings_file
        else json.loads(PACKAGED_SETTINGS.read_text())
    )
    options = StudyOptions.from_settings(settings)
    outputs = Outputs.of(spark, "run_replication_study", output_dir)
    accounts = load_study_accounts(spark, data_dir)
    dataset = build_account_dataset(
        accounts, options.seed, options.test_share, options.attributes
    )
    training_set = TrainingSet.whole(dataset.reweighed(col(options.reweigh_on)))

    def train_stages(family: ModelFamily) -> dict[tuple[str, str], Scorer]:
        fits = {
            "baseline": family.fit_of(training_set),
            "reweighed": family.fit_of(training_set, reweighed=True),
        }
        stage_scorers = {
            (family.name, stage): scorer
            for stage, scorer in zip(fits, family.train(training_set, *fits.values()))
        }
        run_concurrently(
            spark,
            *(
                partial(scorer.save, model_folder(outputs, *key))
                for key, scorer in stage_scorers.items()
            ),
        )
        return stage_scorers

    family_scorers = run_concurrently(
        spark, *(partial(train_stages, family) for family in FAMILIES.values())
    )
    scorers = {
        key: scorer
        for stage_scorers in family_scorers
        for key, scorer in stage_scorers.items()
    }
    scores = score_all(
        dataset.test, scorers, MODEL_AND_STAGE, ["id", LABEL, *options.attributes]
    )
    scores = outputs.store(scores, TEST_SCORES)
    assessment = assess(
        scores,
        options.attributes,
        outputs,
        favorable=options.favorable_label,
        floor=options.parity_floor,
    )

    attribute = explode(lit(list(options.attributes))).alias("attribute")
    audits = (
        assessment.metrics.select(
            *MODEL_AND_STAGE, attribute, col("n").alias("n_test"), "roc_auc"
        )
        .join(
            assessment.parity.drop("n_groups"), [*MODEL_AND_STAGE, "attribute"], "left"
        )
        .fillna(False, "flagged")
    )
    report = outputs.report(
        with_parity_gains(audits, "baseline", "reweighed"), "replication", "csv"
    )
    write_run_summary(
        outputs,
        accounts,
        {"settings": options.to_settings(), "replication": collect_records(report)},
    )
    return report


def joint_reweighing_refit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit all four model families with joint reweighing on sex and age to test whether the mitigation generalises."""
    outputs = Outputs.of(spark, "joint_reweighing_refit", output_dir)
    group = joint_group(PROTECTED_ATTRIBUTES)
    dataset = build_account_dataset(load_study_accounts(spark, data_dir)).reweighed(
        group
    )
    training_set = TrainingSet.whole(dataset)

    def refit(family: ModelFamily) -> Scorer:
        (scorer,) = family.train(
            training_set, family.fit_of(training_set, reweighed=True)
        )
        scorer.save(model_folder(outputs, family.name, "joint"))
        return scorer

    refitted_scorers = run_concurrently(
        spark, *(partial(refit, family) for family in FAMILIES.values())
    )
    scorers = {(scorer.family, "joint"): scorer for scorer in refitted_scorers}
    passthrough_columns = ["id", LABEL, *PROTECTED_ATTRIBUTES, "is_test", "weight"]
    scores = outputs.store(
        score_all(dataset.rows, scorers, MODEL_AND_STAGE, passthrough_columns), "scores"
    )
    assess(scores.where("is_test"), PROTECTED_ATTRIBUTES, outputs)
    return scores.select(
        "model_name",
        "id",
        LABEL,
        group.alias("joint_group"),
        "is_test",
        "weight",
        "score",
    )


def run_mortgage_pricing_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a boosted high-cost pricing model on all usable mortgages and audit its test predictions by race and sex.

    Race and sex are excluded from the features, and the prepared loans contain no columns that leak the label.
    """
    outputs = Outputs.of(spark, "run_mortgage_pricing_audit", output_dir)
    loans = label_loans(load_usable_mortgages(spark, data_dir), keep=["record_id"])
    loans = loans.withColumn("loan_income_ratio", try_divide("loan_amount", "income"))
    dataset = Dataset.split(loans, "record_id", MORTGAGE_LABEL, MORTGAGE_ATTRIBUTES)
    (scorer,) = BOOSTED.train(TrainingSet.whole(dataset))
    model_key = (BOOSTED.name, "baseline")
    scorer.save(model_folder(outputs, *model_key))

    scores = score_all(
        dataset.test,
        {model_key: scorer},
        MODEL_AND_STAGE,
        ["record_id", LABEL, *MORTGAGE_ATTRIBUTES],
    )
    assessment = assess(
        outputs.store(scores, "test_scores"), MORTGAGE_ATTRIBUTES, outputs
    )
    group_keys = ["attribute", "group_value"]
    test_metrics = assessment.groups.select(
        *group_keys, col("n").alias("n_test"), "selection_rate", "tpr", "fpr"
    )
    return (
        unpivot_attributes(dataset.rows, MORTGAGE_ATTRIBUTES, LABEL)
        .groupBy(*group_keys)
        .agg(count("*").alias("n_loans"), avg(LABEL).alias("high_cost_rate"))
        .join(test_metrics, group_keys, "left")
        .fillna(0, "n_test")
        .join(
            assessment.parity.select(
                "attribute", "dp_ratio", "eo_difference", "flagged"
            ),
            "attribute",
            "left",
        )
        .withColumn("roc_auc", lit(assessment.metrics.first().roc_auc).cast("double"))
    )
