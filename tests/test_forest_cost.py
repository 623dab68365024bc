"""Test that each tree level makes one pass per column pair and that a forest bins its rows only once."""

from dataclasses import asdict, replace

import numpy as np
import pytest

from evenlend.training import trees
from evenlend.training.binning import BinnedFeatureLayout
from evenlend.training.families import ENSEMBLE
from evenlend.training.gradients import PackedGradients
from evenlend.training.saplings import BinnedRows, GrowingTree
from tests.training_support import count_started_jobs, make_random_folds


@pytest.mark.parametrize("n_columns, n_passes", [(1, 1), (5, 3), (6, 3)])
def test_builds_per_column_histograms_in_one_pass_per_column_pair(
    monkeypatch, n_columns, n_passes
):
    rng = np.random.default_rng(0)
    pass_sizes = []
    bincount = np.bincount
    x = rng.integers(0, 8, (6, 2_000))
    gradients = rng.integers([[-4], [0]], 5, (2, 2_000)) / 4
    rows = BinnedRows.of(BinnedFeatureLayout([np.arange(1, 8)] * 6, [], 8), x)
    columns = rng.permutation(6)[:n_columns]
    tree = GrowingTree(np.array([columns, columns])).deepened(np.array([[2], [3]]))
    expected = np.zeros((2, n_columns, 2, 8))
    for component, i in np.ndindex(2, n_columns):
        np.add.at(
            expected[component, i],
            ((x[2] >= 3).astype(int), x[columns[i]]),
            gradients[component],
        )

    monkeypatch.setattr(
        np, "bincount", lambda *args: pass_sizes.append(len(args[0])) or bincount(*args)
    )
    np.testing.assert_array_equal(
        tree.level_histograms(rows, PackedGradients.of(gradients)), expected
    )
    assert pass_sizes == [2_000] * n_passes


def test_rows_are_binned_once_for_all_levels(spark):
    folds = make_random_folds(spark, n_rows=600, n_folds=2, n_tasks=2)
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(chunk):
        rows_processed.add(len(chunk.label))
        return chunk

    tracked_folds = replace(folds, rows=folds.rows.viewed(count_rows))
    ENSEMBLE.train(
        tracked_folds,
        *(
            ENSEMBLE.fit_of(tracked_folds, {"n_trees": 2, "max_depth": 3}, part=part)
            for part in (0, 1)
        ),
    )
    assert rows_processed.value == 600


@pytest.fixture(scope="module")
def folds(spark):
    return make_random_folds(spark, n_rows=6_000, n_folds=2, n_tasks=2)


def test_forest_does_not_run_one_job_per_level(spark, folds):
    folds.distributions(0)
    jobs_before = count_started_jobs(spark)
    (scorer,) = ENSEMBLE.train(
        folds, ENSEMBLE.fit_of(folds, {"n_trees": 5, "max_depth": 9})
    )
    assert count_started_jobs(spark) - jobs_before < 5 and scorer.model.depth.max() == 9


@pytest.mark.parametrize("histogram_bytes", [1, trees.HISTOGRAM_BYTES_PER_TASK])
def test_barrier_and_scan_training_build_identical_forests(
    folds, monkeypatch, histogram_bytes
):
    fit_specs = [
        ENSEMBLE.fit_of(
            folds,
            {"n_trees": 2, "max_depth": 4, "min_leaf_weight": 200},
            reweighed=True,
        ),
        ENSEMBLE.fit_of(
            folds, {"n_trees": 3, "max_depth": 1, "row_share": 1.0}, part=1
        ),
    ]
    monkeypatch.setattr(trees, "MAX_UNSTORED_TREES", 2)
    barrier_scorers = ENSEMBLE.train(folds, *fit_specs)
    monkeypatch.setattr(trees, "ROW_BYTES_PER_TASK", 1)
    monkeypatch.setattr(trees, "HISTOGRAM_BYTES_PER_TASK", histogram_bytes)
    monkeypatch.delattr(trees, "boost")
    for barrier_scorer, scan_scorer in zip(
        barrier_scorers, ENSEMBLE.train(folds, *fit_specs), strict=True
    ):
        np.testing.assert_equal(asdict(barrier_scorer.model), asdict(scan_scorer.model))
