"""Test feature attributions and the reports derived from them against reference implementations."""

import math
from collections import defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from evenlend.models.explanations import importance_rank_correlation
from evenlend.models.trees import TreeEnsemble
from evenlend.plans import scoring
from evenlend.plans.intake_sql import DERIVE_ACCOUNT_FEATURES
from evenlend.plans.scoring_sql import (
    ACCOUNT_BINS,
    LINEAR_ATTRIBUTIONS,
    SCORE_TREE_MODEL,
)
from evenlend.runtime import create_small_df
from evenlend.sources.tables import SCHEMAS, to_ddl
from tests.support import append_table_file, read_report, run_sql, read_stored_table


def compute_shapley_brute_force(
    tree: pd.DataFrame, accounts: pd.DataFrame
) -> dict[str, np.ndarray]:
    """Compute one tree's Shapley values for all accounts by evaluating every feature coalition."""
    nodes = {node.node_id: node for node in tree.itertuples()}
    (root,) = (node for node in nodes.values() if node.node_depth == 0)
    features = sorted(set(tree["feature"][~tree["is_leaf"]]))
    values = {name: accounts[name].to_numpy(float) for name in features}

    def evaluate_node(node, coalition):
        if node.is_leaf:
            return node.leaf_value
        left = nodes[node.left_id]
        right = nodes[node.right_id]
        if node.feature not in coalition:
            return (
                left.cover * evaluate_node(left, coalition)
                + right.cover * evaluate_node(right, coalition)
            ) / node.cover
        goes_left = (values[node.feature] < node.threshold) | (
            np.isnan(values[node.feature]) & node.missing_left
        )
        return np.where(
            goes_left, evaluate_node(left, coalition), evaluate_node(right, coalition)
        )

    coalitions = (
        frozenset(subset)
        for size in range(len(features) + 1)
        for subset in combinations(features, size)
    )
    coalition_values = {
        coalition: evaluate_node(root, coalition) for coalition in coalitions
    }
    return {
        name: sum(
            (coalition_values[coalition | {name}] - value)
            / (len(features) * math.comb(len(features) - 1, len(coalition)))
            for coalition, value in coalition_values.items()
            if name not in coalition
        )
        for name in features
    }


@pytest.fixture(scope="module")
def expected(odd_dir):
    """Return one row per account and feature with the feature value, Shapley value and account score."""
    accounts = run_sql(odd_dir, DERIVE_ACCOUNT_FEATURES).to_pandas().set_index("id")
    attributions = defaultdict(float)
    for _, tree in (
        read_stored_table(odd_dir, "tree_nodes").to_pandas().groupby("tree_no")
    ):
        for name, attribution in compute_shapley_brute_force(tree, accounts).items():
            attributions[name] += attribution
    long_pdf = pd.concat(
        pd.DataFrame(
            {
                "feature": name,
                "feature_value": accounts[name],
                "attribution": attribution,
            }
        )
        for name, attribution in attributions.items()
    )
    return long_pdf.reset_index().merge(run_sql(odd_dir, SCORE_TREE_MODEL).to_pandas())


def assert_same_frame(actual, expected, sort_keys):
    actual, expected = (
        pdf.sort_values(sort_keys, ignore_index=True)
        for pdf in (actual, expected[actual.columns])
    )
    pd.testing.assert_frame_equal(
        actual, expected, check_dtype=False, rtol=1e-9, atol=1e-9
    )


def test_tree_attributions_are_exact_and_sum_to_margin(spark, odd_dir, expected):
    actual = scoring.tree_attributions(spark, odd_dir).toPandas()
    base_value = expected["margin"] - expected.groupby("id")["attribution"].transform(
        "sum"
    )
    assert_same_frame(actual, expected.assign(base_value=base_value), ["id", "feature"])


def test_score_breakdown_is_sorted_by_absolute_attribution(spark, odd_dir, expected):
    ranked_by_account = expected.sort_values(
        "attribution", key=np.abs, ascending=False
    ).groupby("id")
    for row in scoring.tree_score_breakdown(spark, odd_dir).collect():
        top_rows = ranked_by_account.get_group(row.id)[:15]
        assert row.top_features == top_rows["feature"].tolist()
        assert [row.margin, *row.top_effects] == pytest.approx(
            [top_rows["margin"].iloc[0], *top_rows["attribution"]]
        )


def test_attributions_are_summarized_by_decile(spark, odd_dir, expected):
    def assign_deciles(values):
        return (
            np.searchsorted(np.nanquantile(values, np.arange(1, 10) / 10), values) + 1
        )

    deciles = (
        expected.groupby("feature")["feature_value"]
        .transform(assign_deciles)
        .where(expected["feature_value"].notna(), 0)
    )
    summary = expected.assign(band_no=deciles).groupby(
        ["feature", "band_no"], as_index=False
    )
    summary = summary.agg(
        n=("id", "size"),
        lowest_value=("feature_value", "min"),
        highest_value=("feature_value", "max"),
        mean_attribution=("attribution", "mean"),
        lowest_attribution=("attribution", "min"),
        highest_attribution=("attribution", "max"),
    )
    assert_same_frame(
        scoring.attributions_by_value(spark, odd_dir).toPandas(),
        summary,
        ["feature", "band_no"],
    )


def test_declined_accounts_get_top_adverse_action_reasons(
    spark, odd_dir, expected, tmp_path
):
    adverse_factors = expected.query("predicted == 1 and attribution > 0").sort_values(
        "attribution", ascending=False
    )
    reasons = adverse_factors.assign(
        reason_no=adverse_factors.groupby("id").cumcount() + 1
    ).query("reason_no <= 4")
    actual = scoring.adverse_action_reasons(spark, odd_dir, str(tmp_path)).toPandas()
    assert_same_frame(actual, reasons, ["id", "reason_no"])
    decisions = read_report(spark, tmp_path / "decisions.parquet")
    assert sorted(decisions["id"]) == sorted(set(expected["id"]))
    assert set(decisions.query("decision == 'declined'")["id"]) == set(actual["id"])


def test_declined_account_without_reasons_is_included(spark, tiny_dir, tmp_path):
    nodes = [
        (0, 0, 0, False, "pay_0", 1.0, False, 1, 2, 0.0, 4),
        (1, 0, 1, True, "leaf", 0.0, False, 1, 1, 1.0, 3),
        (2, 0, 1, True, "leaf", 0.0, False, 2, 2, 2.0, 1),
    ]
    append_table_file(
        create_small_df(spark, nodes, to_ddl(SCHEMAS["tree_nodes"])).toArrow(),
        tmp_path,
        "tree_nodes",
    )
    append_table_file(
        read_stored_table(tiny_dir, "card_accounts"), tmp_path, "card_accounts"
    )
    actual = scoring.adverse_action_reasons(spark, str(tmp_path)).collect()
    assert len(actual) == len(read_stored_table(tiny_dir, "card_accounts"))
    assert {(row.reason_no, row.feature) for row in actual} == {(0, None), (1, "pay_0")}
    assert all((row.attribution is None) == (row.reason_no == 0) for row in actual)


def test_constant_feature_has_zero_attribution(spark, tiny_dir, tmp_path):
    accounts = read_stored_table(tiny_dir, "card_accounts")
    append_table_file(
        accounts.filter(accounts["pay_0"].to_numpy() == 0), tmp_path, "card_accounts"
    )
    append_table_file(
        read_stored_table(tiny_dir, "linear_terms"), tmp_path, "linear_terms"
    )
    actual = (
        scoring.linear_attributions(spark, str(tmp_path))
        .where("feature = 'pay_0'")
        .collect()
    )
    assert {row.attribution for row in actual} == {0.0}


def test_feature_importance_and_rank_correlation_match_reference(
    spark, odd_dir, expected, tmp_path
):
    contributions = {
        "trees": expected,
        "linear": run_sql(odd_dir, LINEAR_ATTRIBUTIONS).to_pandas(),
        "additive": run_sql(odd_dir, ACCOUNT_BINS)
        .to_pandas()
        .rename(columns={"effect": "attribution"}),
    }
    means = {
        name: rows["attribution"].abs().groupby(rows["feature"]).mean()
        for name, rows in contributions.items()
    }
    importances = pd.concat(means, names=["model_name"]).reset_index(name="importance")
    importances["rank_no"] = importances.groupby("model_name")["importance"].rank(
        method="first", ascending=False
    )
    keys = ["model_name", "feature"]
    assert_same_frame(
        scoring.global_feature_importance(spark, odd_dir, str(tmp_path)).toPandas(),
        importances,
        keys,
    )
    assert_same_frame(
        read_report(spark, tmp_path / "feature_importance.csv"), importances, keys
    )

    agreements = scoring.importance_agreement(spark, odd_dir).collect()
    assert {row.model_name for row in agreements} == {"trees", "linear"}
    for row in agreements:
        common = pd.concat(
            [means[row.model_name], means["additive"]], axis=1, join="inner"
        )
        assert (row.n_common, row.spearman_r) == pytest.approx(
            (len(common), common.rank().corr().iloc[0, 1])
        )


def test_rank_correlation_requires_three_common_features_with_varying_importance(spark):
    importances = {
        "benchmark": [1, 2, 3],
        "reversed": [3, 2, 1],
        "flat": [1, 1, 1],
        "short": [1, 2],
    }
    rows = [
        (name, "abc"[i], float(value))
        for name, values in importances.items()
        for i, value in enumerate(values)
    ]
    df = create_small_df(
        spark,
        [*rows, ("apart", "z", 1.0)],
        "model_name string, feature string, importance double",
    )
    assert {
        name: stats
        for name, *stats in importance_rank_correlation(df, "benchmark").collect()
    } == {
        "reversed": [3, pytest.approx(-1), 0],
        "flat": [3, None, None],
        "short": [2, None, None],
        "apart": [0, None, None],
    }


def test_scores_and_explains_tree_of_depth_twenty(spark):
    def make_node(
        node_id, feature="leaf", threshold=0.0, children=None, value=0.0, cover=1
    ):
        left, right = children or (node_id, node_id)
        return (
            node_id,
            0,
            (node_id + 1) // 2,
            not children,
            feature,
            threshold,
            False,
            left,
            right,
            value,
            cover,
        )

    splits = [
        make_node(2 * k, "abcde"[k % 5], k, (2 * k + 1, 2 * k + 2), cover=21 - k)
        for k in range(20)
    ]
    leaves = [make_node(min(2 * k + 1, 40), value=k) for k in range(21)]
    nodes_df = create_small_df(spark, splits + leaves, to_ddl(SCHEMAS["tree_nodes"]))
    model = TreeEnsemble.from_table(nodes_df)
    accounts = pd.DataFrame(
        np.random.default_rng(1).uniform(10, 25, (300, 5)), columns=list("abcde")
    )
    x = accounts.to_numpy().T
    assert model.margin(x).tolist() == [
        next((k for k in range(20) if row[k % 5] < k), 20) for row in x.T
    ]
    np.testing.assert_allclose(
        model.contributions(x),
        list(compute_shapley_brute_force(nodes_df.toPandas(), accounts).values()),
    )
