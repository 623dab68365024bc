"""Building a tree node's histograms takes one addition per row for each pair of columns."""

import numpy as np
import pytest

from evenlend.training.row_cells import HistogramIndex


@pytest.mark.parametrize(
    "n_columns, n_bins",
    [(1, 2), (1, 256), (2, 16), (7, 32), (128, 32), (129, 32), (4, 300)],
)
@pytest.mark.parametrize("n_places", [0, 5, 3_000])
def test_histograms_match_per_column_bincount(n_columns, n_bins, n_places):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, n_bins, (n_columns, 4_000)).astype(
        np.min_scalar_type(n_bins - 1)
    )
    weights = rng.integers(-9, 9, 4_000) / 4
    row_indices = rng.permutation(4_000)[:n_places]
    expected = [
        np.bincount(column_bins[row_indices], weights[row_indices], n_bins)
        for column_bins in bins
    ]
    np.testing.assert_array_equal(
        HistogramIndex(bins, n_bins).histograms(row_indices, weights), expected
    )


def test_small_node_aggregates_columns_in_pairs(monkeypatch):
    index = HistogramIndex(np.ones((30, 1_000), np.uint8), 32)
    input_sizes = []
    original_bincount = np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda *args: input_sizes.append(len(args[0])) or original_bincount(*args),
    )
    index.histograms(np.arange(300), np.ones(1_000))
    assert input_sizes == [300 * 15]
