"""Test that Shapley values for deep trees are exact and computed over a small set of split patterns at a time."""

import math
from itertools import product

import numpy as np
import pytest

from evenlend.models import trees
from evenlend.models.shapley import answer_patterns

N_FEATURES = 7


def build_full_tree(rng, depth):
    n_splits = 2**depth - 1
    nodes = np.arange(2 ** (depth + 1) - 1)
    children = np.where(
        nodes[:, None] < n_splits, 2 * nodes[:, None] + [1, 2], nodes[:, None]
    )
    cover = rng.integers(1, 50, len(nodes))
    for node in reversed(range(n_splits)):
        cover[node] = cover[children[node]].sum()
    return trees.TreeEnsemble(
        tuple(map(str, range(N_FEATURES))),
        tree_no=np.zeros(len(nodes), int),
        depth=np.log2(nodes + 1).astype(int),
        slot=rng.integers(0, N_FEATURES, len(nodes)),
        threshold=rng.random(len(nodes)),
        missing_left=np.zeros(len(nodes), bool),
        children=children,
        value=rng.normal(size=len(nodes)),
        cover=cover,
    )


def expected_value(tree, x, coalition_mask, node=0):
    left, right = tree.children[node]
    if left == node:
        return tree.value[node]
    child_values = [
        expected_value(tree, x, coalition_mask, child) for child in (left, right)
    ]
    if coalition_mask[tree.slot[node]]:
        return np.where(x[tree.slot[node]] < tree.threshold[node], *child_values)
    return (
        child_values[0] * tree.cover[left] + child_values[1] * tree.cover[right]
    ) / tree.cover[node]


def test_deep_tree_attributions_are_exact_and_computed_per_pattern(monkeypatch):
    rng, pattern_counts = np.random.default_rng(0), []
    tree = build_full_tree(rng, depth=7)
    x = rng.random((N_FEATURES, 10_000))

    def spy_on_patterns(split_outcomes):
        pattern_ids, representative_indices = answer_patterns(split_outcomes)
        pattern_counts.append(len(representative_indices))
        return pattern_ids, representative_indices

    monkeypatch.setattr(trees, "answer_patterns", spy_on_patterns)
    actual = tree.contributions(x)
    expected = np.zeros((N_FEATURES, 50))
    for coalition_mask in product((False, True), repeat=N_FEATURES):
        value = expected_value(tree, x[:, :50], coalition_mask)
        for feature_index, in_coalition in enumerate(coalition_mask):
            weight = 1 / (
                N_FEATURES
                * math.comb(N_FEATURES - 1, sum(coalition_mask) - in_coalition)
            )
            expected[feature_index] += value * (weight if in_coalition else -weight)
    np.testing.assert_allclose(actual[:, :50], expected, atol=1e-12)
    assert max(pattern_counts) < 1_000


@pytest.mark.parametrize("n_questions", [1, 16, 17, 70])
def test_records_share_pattern_only_if_all_split_outcomes_match(n_questions):
    split_outcomes = np.random.default_rng(0).random((n_questions, 2_000)) < 0.03
    pattern_ids, representative_indices = answer_patterns(list(split_outcomes))
    np.testing.assert_array_equal(
        split_outcomes[:, representative_indices[pattern_ids]], split_outcomes
    )
    assert len(representative_indices) == np.unique(split_outcomes, axis=1).shape[1]
