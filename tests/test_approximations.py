"""Test that approximate jobs stay within their documented error bounds."""

import math

import numpy as np
import pandas as pd
import pytest

from evenlend.features.mortgages import MORTGAGE_MEASURES
from evenlend.operators import metrics
from evenlend.plans.exploration import describe_numeric_approx
from evenlend.plans.preparation import impute_median_approx
from tests.support import read_stored_table

METRIC_TOLERANCES = {
    "n": 0,
    "n_positive": 0,
    "roc_auc": 0.001,
    "pr_auc": 0.005,
    "ks_statistic": 0.005,
}


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_near_quantile(estimate, values, quantile):
    sorted_values, n = np.sort(values), len(values)
    min_rank, max_rank = np.clip(
        [math.floor((quantile - 0.001) * n), math.ceil((quantile + 0.001) * n) + 1],
        1,
        n,
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def assert_close_metrics(estimated, exact, sort_keys):
    estimated = estimated.sort_values(sort_keys)
    exact = exact.sort_values(sort_keys)
    for name, tolerance in METRIC_TOLERANCES.items():
        np.testing.assert_allclose(
            estimated[name], exact[name], rtol=0, atol=tolerance, err_msg=name
        )


def test_yearly_profile_is_within_tolerance(spark, folder):
    loans = read_stored_table(folder, "mortgage_loans").to_pandas()
    profile = describe_numeric_approx(spark, folder).collect()
    assert len(profile) == 9 * loans["archive_year"].nunique()
    for row in profile:
        values = loans[row.column_name][
            loans["archive_year"] == row.archive_year
        ].dropna()
        assert row.n == len(values)
        assert abs(row.n_distinct - values.nunique()) <= max(0.05 * values.nunique(), 2)
        if row.n:
            assert (row.mean_value, row.min_value, row.max_value) == pytest.approx(
                values.agg(["mean", "min", "max"])
            )
            for estimate, quantile in (
                (row.q25, 0.25),
                (row.q50, 0.5),
                (row.q75, 0.75),
            ):
                assert_near_quantile(estimate, values, quantile)


def test_median_imputation(spark, folder):
    loans = (
        read_stored_table(folder, "mortgage_loans")
        .to_pandas()
        .set_index("record_id")[list(MORTGAGE_MEASURES)]
    )
    imputed = (
        impute_median_approx(spark, folder)
        .toPandas()
        .set_index("record_id")
        .loc[loans.index]
    )
    assert (imputed["n_imputed"] == loans.isna().sum(axis=1)).all()
    for name, values in loans.items():
        (fill_value,) = set(imputed[name][values.isna()])
        assert_near_quantile(fill_value, values.dropna(), 0.5)
        assert (imputed[name] == values.fillna(fill_value)).all()


@pytest.mark.parametrize("max_broadcast_bytes", [metrics.MAX_BROADCAST_BYTES, 0])
def test_ranking_metrics_are_within_tolerance_for_clustered_scores(
    spark, max_broadcast_bytes
):
    rng = np.random.default_rng(11)
    probs = rng.random(40_000)
    labels = (rng.random(40_000) < probs).astype(int)
    scores_by_model = {
        "narrow": 0.3 + probs * 1e-9,
        "near zero": probs**40,
        "half tied": np.minimum(probs, 0.5),
    }
    scores_df = spark.createDataFrame(
        pd.DataFrame({"y": labels, **scores_by_model}).melt("y", var_name="model")
    )
    estimated = metrics.evaluate_approx(
        scores_df, "y", "value", ["model"], max_broadcast_bytes
    ).toPandas()
    assert_close_metrics(
        estimated,
        metrics.evaluate(scores_df, "y", "value", ["model"]).toPandas(),
        ["model"],
    )


def test_approximate_metrics_are_independent_of_group_count(spark):
    group_expr = "if(id < 20000, 0, id div 2) AS group"
    scores_df = spark.range(22_002).selectExpr(
        group_expr, "int(id % 2) AS y", "abs(hash(id)) / 3e9 AS score"
    )
    all_groups = (
        metrics.evaluate_approx(scores_df, "y", "score", ["group"])
        .orderBy("group")
        .collect()
    )
    single_group = metrics.evaluate_approx(
        scores_df.where("group = 0"), "y", "score", ["group"]
    ).first()
    assert len(all_groups) == 1_002 and tuple(all_groups[0]) == pytest.approx(
        tuple(single_group), abs=1e-12
    )
