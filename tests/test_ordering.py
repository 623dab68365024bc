"""Running totals, ranks, quantiles and lookups are exact regardless of partitioning."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from evenlend.functions.values import double_array_literal
from evenlend.operators.joins import hot_keys, look_up
from evenlend.operators.ordering import (
    compute_range_boundaries,
    with_running_totals,
    with_mean_ranks,
    with_range_bucket,
)
from evenlend.operators.quantiles import (
    unpivot_to_series,
    compute_group_quantiles,
    summarize_series,
)
from evenlend.operators.selection import compute_coarse_buckets, find_order_statistics
from evenlend.runtime import create_small_df
from tests.support import NAN

HOT_VALUE = 0.25


@pytest.fixture(scope="module")
def skewed():
    """Return skewed data with one dominant group, one null group and a third of all values tied."""
    rng = np.random.default_rng(3)
    values = np.where(
        rng.random(6_000) < 1 / 3, HOT_VALUE, rng.normal(size=6_000).round(3)
    )
    groups = rng.choice(["large", "small", None], 6_000, p=[0.9, 0.01, 0.09])
    return pd.DataFrame({"id": np.arange(6_000), "team": groups, "x": values})


@pytest.mark.parametrize(
    "cuts", [[], [HOT_VALUE], [-9.0, -0.5, 0.0, 0.001, HOT_VALUE, 1.5, 9.0]]
)
@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_are_independent_of_range_boundaries(
    spark, skewed, cuts, descending
):
    counts_df = spark.createDataFrame(skewed).groupBy("team", "x").count()
    actual = with_running_totals(
        counts_df, "x", {"rows": col("count")}, ["team"], cuts, descending
    ).toPandas()
    actual = actual.sort_values("x", ascending=not descending)
    by_team = actual.groupby("team", dropna=False)["count"]
    assert actual["count"].sum() == len(skewed)
    assert (actual["running_rows"] == by_team.cumsum()).all()
    assert (actual["total_rows"] == by_team.transform("sum")).all()


def test_range_boundaries_isolate_hot_value_and_balance_other_buckets(spark, skewed):
    df = spark.createDataFrame(skewed)
    boundaries = compute_range_boundaries(df, "x", slices=30)
    bucketed = (
        with_range_bucket(
            df, "x", double_array_literal(boundaries), len(boundaries), "slice_no"
        )
        .toPandas()
        .sort_values("x")
    )
    assert bucketed["slice_no"].is_monotonic_increasing
    assert HOT_VALUE in boundaries
    assert (bucketed["x"].isin(boundaries) == (bucketed["slice_no"] % 2 == 1)).all()
    assert (
        bucketed[bucketed["x"] != HOT_VALUE]["slice_no"].value_counts().max()
        < 2 * len(skewed) / 30
    )


def test_tied_values_share_their_mean_rank(spark, skewed):
    actual = (
        with_mean_ranks(spark.createDataFrame(skewed), ["x"], ["team"], "id")
        .toPandas()
        .sort_values("id")
    )
    assert (
        actual["x_rank"].tolist()
        == skewed.groupby("team", dropna=False)["x"].rank().tolist()
    )


def test_group_quantiles_interpolate_exactly(spark, skewed):
    for team, *quartiles in compute_group_quantiles(
        spark.createDataFrame(skewed), "x", ["team"]
    ).collect():
        values = skewed["x"][skewed["team"].isin([team])]
        assert quartiles == pytest.approx(np.quantile(values, [0.25, 0.5, 0.75]))


def test_summaries_are_exact_for_edge_case_distributions(spark):
    rng, n = np.random.default_rng(5), 20_000
    pdf = pd.DataFrame(
        {
            "heavy_tails": rng.standard_cauchy(n) ** 9,
            "narrow": 1e9 + rng.integers(0, 50, n) * 2.0**-22,
            "narrow_with_outlier": np.r_[1.001, 1 + rng.random(n - 1) * 1e-11],
            "mostly_zero": rng.choice([0.0, -0.0, 5e-324, -1.0], n),
            "constant": np.full(n, 0.1),
            "one_value": np.r_[7.0, np.full(n - 1, NAN)],
            "empty": np.full(n, NAN),
        }
    )
    probabilities = [0.0, 0.25, 0.5, 0.999, 1.0]
    summaries = summarize_series(
        unpivot_to_series(spark.createDataFrame(pdf), list(pdf)), probabilities
    )
    assert sorted(summaries) == list(range(6))
    for series, summary in summaries.items():
        values = pdf.iloc[:, series].dropna()
        assert (summary.n, summary.lowest, summary.highest) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert summary.quantiles == pytest.approx(
            np.quantile(values, probabilities), rel=1e-15, abs=0
        )
        assert summary.mean == pytest.approx(values.mean())
    assert summaries[4].squares == 0


def test_order_statistics_preserve_bigint_precision(spark):
    values_df = spark.range(5_000).select(
        lit(0).alias("series"), (2**62 + col("id") * col("id")).alias("value")
    )
    target_ranks = [(0, 0), (0, 1), (0, 2), (0, 2_500), (0, 4_999)]
    assert find_order_statistics(
        values_df, compute_coarse_buckets(values_df), target_ranks
    ) == {key: 2**62 + key[1] ** 2 for key in target_ranks}


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 0])
def test_lookup_join_is_null_safe_with_and_without_broadcast(
    spark, skewed, max_broadcast_bytes
):
    lookup_df = create_small_df(
        spark, [("large", 1), (None, 2), ("absent", 3)], "team string, code int"
    )
    actual = look_up(
        spark.createDataFrame(skewed), lookup_df, ["team"], max_broadcast_bytes
    ).collect()
    assert len(actual) == len(skewed)
    assert {(row.team, row.code) for row in actual} == {
        ("large", 1),
        (None, 2),
        ("small", None),
    }


def test_hot_keys_returns_high_frequency_keys(spark, skewed):
    assert hot_keys(spark.createDataFrame(skewed), "x") == [HOT_VALUE]
