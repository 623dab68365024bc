"""Parity-constrained training satisfies the Karush-Kuhn-Tucker (KKT) optimality conditions."""

from itertools import combinations, permutations

import numpy as np
import pandas as pd
import pytest

from evenlend.models.matrices import sigmoid
from evenlend.models.scorer import Scorer
from evenlend.plans.audits_sql import FAIRNESS_BY_GROUP
from evenlend.plans.evaluation_sql import COMPARE_MODELS
from evenlend.plans.inputs import build_account_dataset, load_study_accounts
from evenlend.plans.mitigation import run_constrained_training_study
from evenlend.sources.sinks import Outputs
from evenlend.training.families import LOGISTIC
from evenlend.training.parity_constraint import (
    project_onto_gap_constraints,
    add_parity_constraint,
)
from evenlend.training.training_set import TrainingSet
from tests.support import assert_shared_columns_equal, compute_pairwise_auc, read_report


@pytest.fixture(scope="module")
def training(spark, data_dir):
    return TrainingSet.whole(
        build_account_dataset(load_study_accounts(spark, data_dir))
    )


def find_min_shift_brute_force(levels, slopes, max_gap):
    """Return the minimum-norm feasible shift by enumerating active sets of pairwise gap constraints."""
    pairs = [a - b for a, b in permutations(np.eye(len(levels)), 2)]
    shifts = [np.zeros(slopes.shape[1])]
    for size in range(1, len(levels)):
        for active_set in map(np.array, combinations(pairs, size)):
            shifts.append(
                np.linalg.lstsq(active_set @ slopes, max_gap - active_set @ levels)[0]
            )
    return min(
        (
            shift
            for shift in shifts
            if np.ptp(levels + slopes @ shift) <= max_gap + 1e-9
        ),
        key=np.linalg.norm,
    )


@pytest.mark.parametrize("max_gap", [0.0, 0.05, 1.0])
@pytest.mark.parametrize("width", [1, 2, 6])
def test_projection_returns_minimum_norm_shift(width, max_gap):
    rng = np.random.default_rng(width)
    for _ in range(20):
        slopes = rng.normal(size=(8, width))[rng.integers(8, size=4)]
        levels = slopes @ rng.normal(size=width)
        expected = find_min_shift_brute_force(levels, slopes, max_gap)
        assert project_onto_gap_constraints(levels, slopes, max_gap) == pytest.approx(
            expected, abs=1e-7
        )


@pytest.mark.parametrize("max_gap", [0.0, 0.05])
def test_projection_handles_more_groups_than_features(max_gap):
    rng = np.random.default_rng(0)
    slopes = rng.normal(size=(2_000, 30))
    levels = slopes @ rng.normal(size=30)
    assert np.ptp(
        levels + slopes @ project_onto_gap_constraints(levels, slopes, max_gap)
    ) == pytest.approx(max_gap, abs=1e-7)


def test_constrained_scorecard_is_optimal_within_max_gap(
    spark, data_dir, training, tmp_path, recompute
):
    scores = run_constrained_training_study(spark, data_dir, str(tmp_path)).toPandas()
    (unconstrained,) = LOGISTIC.train(training)
    baseline_df = unconstrained.score(
        training.dataset.rows, ["id", "is_test"]
    ).withColumnRenamed("score", "score_before")
    assert_shared_columns_equal(scores, baseline_df.toPandas())

    saved_scorer = Scorer.load(Outputs(spark, str(tmp_path / "models/logistic_after")))
    train_pdf = (
        training.dataset.training.select(
            "id", saved_scorer.preprocessor.vector().alias("x")
        )
        .toPandas()
        .merge(scores)
    )
    x = np.stack(train_pdf["x"])
    y = train_pdf["defaulted"].to_numpy()
    beta = np.array(saved_scorer.model.coefficients)
    margin = saved_scorer.model.intercept + x @ beta
    weights = len(y) / (2 * np.bincount(y))[y]
    assert train_pdf["score_after"].tolist() == pytest.approx(sigmoid(margin).tolist())
    objective = weights @ (np.logaddexp(0, margin) - y * margin) + beta @ beta / 2
    assert scores["objective_after"].unique().tolist() == pytest.approx([objective])
    assert (scores["objective_before"] < objective).all()

    # At the minimum, positive Lagrange multipliers on the highest- and lowest-margin groups cancel the gradient.
    group_means = pd.DataFrame(x).groupby(train_pdf["age_group"]).mean().to_numpy()
    group_margins = group_means @ beta
    residuals = weights * (sigmoid(margin) - y)
    assert np.ptp(group_margins) == pytest.approx(0.05, abs=1e-6)
    constraint_signs = (group_margins > group_margins.max() - 1e-6).astype(int) - (
        group_margins < group_margins.min() + 1e-6
    )
    normals = (
        np.c_[np.ones(len(group_means)), group_means] * constraint_signs[:, None]
    )[constraint_signs != 0]
    gradient = np.r_[residuals.sum(), residuals @ x + beta]
    multipliers = np.linalg.lstsq(normals.T, -gradient)[0]
    assert (
        multipliers.min() > 0
        and np.abs(gradient + multipliers @ normals).max() < 0.05
        and abs(gradient[0]) < 0.05
    )

    test_scores = scores[scores["is_test"]]
    assert (
        compute_pairwise_auc(test_scores["defaulted"], test_scores["score_after"])
        >= 0.62
    )
    long_scores = (
        pd.wide_to_long(test_scores, "score", "id", "stage", "_", r"\w+")
        .reset_index()
        .assign(model_name="logistic")
    )
    assert_shared_columns_equal(
        read_report(spark, tmp_path / "audit_by_group.csv"),
        recompute(FAIRNESS_BY_GROUP, long_scores),
    )
    assert_shared_columns_equal(
        read_report(spark, tmp_path / "model_comparison.csv"),
        recompute(COMPARE_MODELS, long_scores),
    )


def test_protected_attribute_and_max_gap_are_configurable(training):
    fit = LOGISTIC.fit_of(training)
    unconstrained, loose, tight = LOGISTIC.train(
        training,
        fit,
        *(add_parity_constraint(fit, training, "sex", gap) for gap in (9.0, 0.0)),
    )
    assert loose.model.coefficients == pytest.approx(unconstrained.model.coefficients)
    scores = (
        tight.score(training.dataset.training, ["sex"])
        .toPandas()
        .eval("margin = log(score / (1 - score))")
    )
    assert np.ptp(scores.groupby("sex")["margin"].mean()) < 1e-6
    with pytest.raises(ValueError, match="max_gap"):
        add_parity_constraint(fit, training, "sex", -0.1)
