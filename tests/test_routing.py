"""Tree traversal matches a naive implementation without allocating a record bitset per leaf."""

import tracemalloc

import numpy as np
import pytest

from evenlend.models.routing import traverse_tree


def build_tree_children(n_splits, choose_leaf):
    """Build a tree's child index array, using ``choose_leaf`` to pick the index of the next leaf to split."""
    children = np.arange(2 * n_splits + 1).repeat(2).reshape(-1, 2)
    leaves = [0]
    for left in range(1, 2 * n_splits, 2):
        children[leaves.pop(choose_leaf(len(leaves)))] = left, left + 1
        leaves += [left, left + 1]
    return children


@pytest.mark.parametrize("n_splits", [0, 1, 40, 600])
@pytest.mark.parametrize("shape", ["full", "chain", "random"])
def test_leaf_assignments_match_naive_traversal(n_splits, shape):
    rng = np.random.default_rng(0)
    children = build_tree_children(
        n_splits,
        {"full": lambda n: 0, "chain": lambda n: n - 1, "random": rng.integers}[shape],
    )
    goes_right = rng.random((len(children), 999)) < (0.97 if shape == "chain" else 0.5)
    nodes = np.arange(len(children))
    expected = np.zeros(999, int)
    for _ in range(n_splits):
        expected = children[expected, goes_right[expected, np.arange(999)].astype(int)]
    np.testing.assert_array_equal(
        traverse_tree(np.packbits(goes_right, axis=1), 999, nodes, children).look_up(
            nodes
        ),
        expected,
    )


def test_traversal_does_not_allocate_bitset_per_leaf():
    children = build_tree_children(255, lambda n: 0)
    split_bitsets = np.zeros((1, 5_000), np.uint8)
    tracemalloc.start()
    traverse_tree(split_bitsets, 40_000, np.zeros(len(children), int), children)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.5 * 256 * split_bitsets.nbytes
