"""Test bootstrap resampling, z-tests and randomized equalized-odds decisions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import avg
from evenlend.operators.resampling import draws, build_poisson_lookup
from evenlend.plans.audits import apply_equalized_odds, selection_gap_ztests
from evenlend.plans.audits_sql import EQUALIZED_ODDS_PROBABILITIES
from tests.support import run_sql, read_stored_table


def compute_resampled_auc_differences(cases, weights):
    """Return the pairwise ROC-AUC of `a` minus that of `b` per weighted resample, skipping single-class resamples."""
    is_positive = cases["y"].to_numpy() == 1
    a, b = (
        np.sign(
            cases[name].to_numpy()[is_positive, None]
            - cases[name].to_numpy()[~is_positive]
        )
        for name in "ab"
    )
    positive_weights = weights[:, is_positive].astype(float)
    negative_weights = weights[:, ~is_positive].astype(float)
    n_pairs = positive_weights.sum(axis=1) * negative_weights.sum(axis=1)
    return (positive_weights @ ((a - b) / 2) * negative_weights).sum(axis=1)[
        n_pairs > 0
    ] / n_pairs[n_pairs > 0]


def make_tied_cases(n, n_positive):
    rng = np.random.default_rng(2)
    y = (np.arange(n) < n_positive).astype(int)
    return pd.DataFrame(
        {
            "id": np.arange(n),
            "y": y,
            "a": (rng.random(n) + y / 8).round(1),
            "b": rng.random(n),
        }
    )


@pytest.mark.parametrize("job", [selection_gap_ztests])
def test_rejects_unknown_alternative_hypothesis(spark, tiny_dir, job):
    with pytest.raises(ValueError, match="alternative"):
        job(spark, tiny_dir, alternative="greater")


def test_one_sided_selection_gap_p_values_are_complementary(spark, tiny_dir):
    p_two_sided, p_larger, p_smaller = (
        selection_gap_ztests(spark, tiny_dir, alternative=alternative)
        .orderBy("z_statistic")
        .toPandas()["p_value"]
        for alternative in ("two-sided", "larger", "smaller")
    )
    np.testing.assert_allclose(
        [2 * p_larger, 1 - p_smaller], [p_two_sided, p_larger], atol=2e-6
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_equalized_odds_decisions_match_expected_probabilities(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = (
        run_sql(data_dir, EQUALIZED_ODDS_PROBABILITIES)
        .to_pandas()
        .rename(columns={"p_default": "chance"})
    )
    decisions = (
        apply_equalized_odds(spark, data_dir).toPandas().merge(expected, validate="1:1")
    )
    assert len(decisions) == len(expected)
    np.testing.assert_allclose(decisions["p_default"], decisions["chance"], atol=1e-9)
    for probability, predicted in decisions.groupby("p_default")["predicted"]:
        tolerance = 5 * np.sqrt(
            len(predicted) * probability * (1 - probability)
        ) + 2 * (0 < probability < 1)
        assert abs(predicted.sum() - probability * len(predicted)) <= tolerance


def test_equalized_odds_gives_equal_error_rates_across_sexes(spark, data_dir):
    scores_df = spark.createDataFrame(read_stored_table(data_dir, "holdout_scores"))
    decisions_df = apply_equalized_odds(spark, data_dir).join(
        scores_df, ["case_id", "model_name", "stage"]
    )
    rates_df = (
        decisions_df.groupBy("model_name", "stage", "defaulted")
        .pivot("sex", ["Male", "Female"])
        .agg(avg("p_default"))
    )
    assert all(row.Male == pytest.approx(row.Female) for row in rates_df.collect())
