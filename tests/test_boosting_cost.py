"""Test that boosting processes only sampled rows and builds all node histograms of a level together."""

import numpy as np
import pytest

from evenlend.training import boosting, tree_settings
from evenlend.training.binning import BinnedFeatureLayout
from evenlend.training.families import BOOSTED
from evenlend.training.gradients import log_loss_slopes
from evenlend.training.row_cells import HistogramIndex
from evenlend.training.scans import Chunk
from evenlend.training.teams import BarrierWorker
from evenlend.training.training_set import FitSpec

N_ROWS = 20_000


def fit_single_tree_splits(sync_dir, **settings):
    rng = np.random.default_rng(0)
    fit_spec = FitSpec(BOOSTED.settings(**settings), 0, (1.0, 1.0))
    candidate_features = np.tile(np.arange(4), (1, fit_spec.settings.max_depth, 1))
    booster = boosting.Booster(
        fit_spec, BinnedFeatureLayout([np.arange(1, 8)] * 4, [], 8), candidate_features
    )
    bins = rng.integers(0, 8, (4, N_ROWS), np.uint8)
    keys = rng.integers(0, 2**62, N_ROWS)
    label = (rng.random(N_ROWS) < bins.sum(axis=0) / 28).astype(int)
    partition = [Chunk(0, keys, label, np.ones(N_ROWS), bins, np.zeros((1, N_ROWS)))]
    return dict(
        boosting._boost_partition(
            [booster], 0, BarrierWorker(sync_dir, 0, 1), partition
        )
    )[0, 0, boosting.SPLITS]


def test_gradients_are_computed_only_for_sampled_rows(tmp_path, monkeypatch):
    batch_sizes = []

    def spy_on_gradients(margin, label):
        batch_sizes.append(len(margin))
        return log_loss_slopes(margin, label)

    monkeypatch.setattr(tree_settings, "log_loss_slopes", spy_on_gradients)
    fit_single_tree_splits(tmp_path, row_share=0.5)
    assert sum(batch_sizes) == pytest.approx(N_ROWS / 2, rel=0.05)


def test_passes_per_level_do_not_scale_with_node_count(tmp_path, monkeypatch):
    pass_sizes, bincount = [], np.bincount
    monkeypatch.setattr(
        np, "bincount", lambda *args: pass_sizes.append(len(args[0])) or bincount(*args)
    )
    splits = fit_single_tree_splits(
        tmp_path, max_depth=8, row_share=1.0, min_leaf_weight=1, leaf_penalty=0.0
    )
    assert np.count_nonzero(splits[1]) > 200 and len(pass_sizes) < 30


@pytest.mark.parametrize(
    "n_columns, n_bins", [(1, 2), (2, 16), (7, 32), (3, 256), (4, 300)]
)
@pytest.mark.parametrize("n_nodes", [1, 2, 8, 300])
@pytest.mark.parametrize("n_places", [0, 5, 9_000])
def test_node_histograms_match_naive_sums(n_columns, n_bins, n_nodes, n_places):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, n_bins, (n_columns, 10_000)).astype(
        np.min_scalar_type(n_bins - 1)
    )
    weights = rng.integers(-9, 9, 10_000) / 4
    row_indices = rng.permutation(10_000)[:n_places]
    node_ids = rng.integers(0, n_nodes, n_places)
    expected = np.zeros((n_nodes, n_columns, n_bins))
    for column, column_bins in enumerate(bins):
        np.add.at(
            expected[:, column],
            (node_ids, column_bins[row_indices]),
            weights[row_indices],
        )
    np.testing.assert_array_equal(
        HistogramIndex(bins, n_bins).node_histograms(
            row_indices, node_ids, n_nodes, weights
        ),
        expected,
    )
