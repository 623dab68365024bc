"""Test that barrier-mode boosting runs few Spark jobs and builds the same trees as per-level scans."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, replace
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark import TaskContext

from evenlend.runtime import materialize
from evenlend.training import boosting, scans, teams, trees
from evenlend.training.binning import BinnedFeatureLayout
from evenlend.training.families import BOOSTED
from evenlend.training.scans import Chunk
from evenlend.training.teams import BarrierWorker, team_slots
from evenlend.training.training_set import FitSpec
from tests.training_support import count_started_jobs, make_random_folds


@pytest.fixture(scope="module")
def folds(spark):
    return make_random_folds(spark, n_rows=9_000, n_folds=2, n_tasks=3)


def test_boosting_does_not_run_one_job_per_tree(spark, folds):
    folds.distributions(0)
    jobs_before = count_started_jobs(spark)
    (scorer,) = BOOSTED.train(folds, BOOSTED.fit_of(folds, {"n_trees": 20}))
    assert count_started_jobs(spark) - jobs_before < 10
    assert len(set(scorer.model.tree_no)) == 20


def test_barrier_and_scan_training_build_identical_trees(folds, monkeypatch):
    deep_settings = {
        "n_trees": 3,
        "max_depth": 5,
        "feature_share": 0.8,
        "min_leaf_weight": 2,
        "min_gain": 0.5,
    }
    fit_specs = [
        BOOSTED.fit_of(folds, deep_settings | {"learning_rate": 0.3}),
        BOOSTED.fit_of(folds, deep_settings | {"row_share": 1.0}, part=1),
        BOOSTED.fit_of(folds, {"n_trees": 5}, reweighed=True),
        BOOSTED.fit_of(folds, {"n_trees": 1, "min_gain": 1e9}, part=1),
        BOOSTED.fit_of(folds, {"n_trees": 2, "max_bins": 300}),
    ]
    monkeypatch.setattr(trees, "MAX_UNSTORED_TREES", 3)
    barrier_scorers = BOOSTED.train(folds, *fit_specs)
    monkeypatch.setattr(trees, "ROW_BYTES_PER_TASK", 1)
    monkeypatch.delattr(trees, "boost")
    for barrier_scorer, scan_scorer in zip(
        barrier_scorers, BOOSTED.train(folds, *fit_specs), strict=True
    ):
        np.testing.assert_equal(asdict(barrier_scorer.model), asdict(scan_scorer.model))


def test_worker_with_no_rows_does_not_change_model(folds):
    fit_spec = BOOSTED.fit_of(folds, {"n_trees": 2, "feature_share": 1.0})
    skewed_folds = replace(
        folds,
        rows=replace(folds.rows, frame=materialize(folds.rows.frame.repartition(1))),
    )
    np.testing.assert_equal(
        *(
            asdict(BOOSTED.train(dataset, fit_spec)[0].model)
            for dataset in (folds, skewed_folds)
        )
    )


def test_worker_failure_retries_only_failed_job(spark, folds, tmp_path):
    def increment_margins(worker, partition):
        if worker.number == 0:
            (tmp_path / f"run-{TaskContext.get().taskAttemptId()}").touch()
        for chunk in partition:
            chunk.margins[0] += 1
        yield (0,), worker.total(
            np.array([sum(chunk.margins.sum() for chunk in partition)], float)
        )

    def increment_then_fail_once(worker, partition):
        yield from increment_margins(worker, partition)
        if worker.number == 0 and not (tmp_path / "failed").exists():
            (tmp_path / "failed").touch()
            raise RuntimeError("lost for the test")
        worker.total(np.zeros(1))

    rows = folds.rows.viewed(
        lambda chunk: chunk._replace(margins=np.zeros((1, len(chunk.label))))
    )
    totals = rows.dealt_out(min(2, team_slots(spark))).run_team(
        [increment_margins, increment_then_fail_once, increment_margins]
    )
    assert len(list(tmp_path.glob("run-*"))) == 4 and totals[(0,)].tolist() == [
        3 * folds.rows.n_rows
    ]
    assert not list(
        Path(urlsplit(spark.sparkContext.getCheckpointDir()).path).glob("team-*")
    )


@pytest.mark.parametrize("n_items", [1, 3, 8])
def test_every_worker_receives_all_reduced_results(tmp_path, n_items):
    partial_sums = (
        np.random.default_rng(0).integers(0, 99, (3, n_items, 4)).astype(float)
    )

    def run_worker(rank):
        return BarrierWorker(tmp_path, rank, 3).decide(
            partial_sums[rank], lambda total: total.T[:2]
        )

    with ThreadPoolExecutor(3) as pool:
        np.testing.assert_array_equal(
            list(pool.map(run_worker, range(3))), [partial_sums.sum(axis=0).T[:2]] * 3
        )


def test_worker_times_out_waiting_for_peers(tmp_path, monkeypatch):
    monkeypatch.setattr(teams, "MAX_WAIT_SECONDS", 0.05)
    with pytest.raises(TimeoutError, match="1 of 2 tasks"):
        BarrierWorker(tmp_path, 0, 2).total(np.zeros(1))


def test_workers_synchronize_once_per_level_of_shallow_tree(tmp_path):
    fit_spec = FitSpec(BOOSTED.settings(), 0, (1.0, 1.0))
    layout = BinnedFeatureLayout([np.arange(1, 8)] * 4, [], 8)
    booster = boosting.Booster(fit_spec, layout, np.tile(np.arange(4), (1, 3, 1)))

    def run_worker(rank):
        rng = np.random.default_rng(rank)
        worker = BarrierWorker(tmp_path, rank, 2)
        bins = rng.integers(0, 8, (4, 5_000), np.uint8)
        keys = rng.integers(0, 2**62, 5_000)
        label = (rng.random(5_000) < bins.sum(axis=0) / 28).astype(int)
        partition = [Chunk(0, keys, label, np.ones(5_000), bins, np.zeros((1, 5_000)))]
        return (
            dict(boosting._boost_partition([booster], 0, worker, partition)),
            worker.step,
        )

    with ThreadPoolExecutor(2) as pool:
        (first_result, n_syncs), (second_result, _) = pool.map(run_worker, range(2))
    np.testing.assert_equal(first_result, second_result)
    assert (
        np.count_nonzero(first_result[0, 0, boosting.SPLITS][1]) == 7
        and n_syncs == 3 + 1
    )


def test_rows_are_binned_once_for_all_worker_groups(spark, folds):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(chunk):
        rows_processed.add(len(chunk.label))
        return chunk

    tracked_folds = replace(folds, rows=folds.rows.viewed(count_rows))
    BOOSTED.train(
        tracked_folds,
        *(
            BOOSTED.fit_of(tracked_folds, {"n_trees": 2}, part=part)
            for part in (0, 0, 1, 1)
        ),
    )
    assert rows_processed.value == folds.rows.n_rows


def test_short_fit_does_not_take_task_slots_from_long_fits(folds, monkeypatch):
    for module in (trees, scans):
        monkeypatch.setattr(module, "team_slots", lambda spark: 8, raising=False)
    fit_specs = [
        BOOSTED.fit_of(folds, {"n_trees": n_trees}) for n_trees in (10, 100, 100)
    ]
    states = [
        trees._EnsembleState(
            i, fit_spec, BinnedFeatureLayout([np.arange(1, 8)], [], 8), 0
        )
        for i, fit_spec in enumerate(fit_specs)
    ]
    groups = trees._plan_worker_groups(
        replace(folds.rows, n_rows=400_000, n_tasks=8), states
    )
    assert [
        (group.size, [state.number for state in group.growths]) for group in groups
    ] == [(4, [1, 0]), (4, [2])]
