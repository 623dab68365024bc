"""Scoring a batch of records does not allocate a Python object per ensemble node."""

import tracemalloc
from dataclasses import replace

import numpy as np

from tests.test_explanation_cost import N_FEATURES, build_full_tree


def test_large_ensemble_is_scored_without_per_node_objects():
    rng = np.random.default_rng(0)
    tree = build_full_tree(rng, depth=15)
    x = rng.random((N_FEATURES, 40))
    tree = replace(
        tree,
        threshold=tree.threshold.round(1),
        missing_left=rng.random(len(tree.slot)) < 0.5,
    )
    x[rng.random(x.shape) < 0.2] = np.nan
    node = np.zeros(40, int)
    for _ in range(15):
        value = x[tree.slot[node], np.arange(40)]
        goes_right = np.where(
            np.isnan(value), ~tree.missing_left[node], value >= tree.threshold[node]
        )
        node = tree.children[node, goes_right.astype(int)]

    tracemalloc.start()
    margin = tree.margin(x)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    np.testing.assert_array_equal(margin, tree.value[node])
    assert peak_bytes < 64 * len(tree.slot)
