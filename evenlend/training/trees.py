"""Histogram-based training of tree ensembles on all training rows.

Trees grow one level per scan, as in PLANET (Panda et al. 2009), and a final scan computes their leaf values. Boosted
trees are trained sequentially. Random forest trees are independent, so many are trained in parallel. Each scan is
shared by all active fits.

With scans alone, boosting would need thousands of Spark jobs, and a forest would resample and reroute its rows at every
level. When the session supports it, groups of barrier workers instead keep their partitions in memory and train many
trees in one job. Sums are exact, so the trees depend on neither the execution mode nor the partitioning.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np

from evenlend.models.trees import Forest, TreeEnsemble
from evenlend.operators.resampling import draws
from evenlend.runtime import run_concurrently
from evenlend.training.binning import BinnedFeatureLayout
from evenlend.training.boosting import Booster, boost
from evenlend.training.gradients import PackedGradients, quantize
from evenlend.training.saplings import (
    NO_SPLITS,
    BinnedRows,
    GrowingTree,
    best_splits,
    leaf_values_and_covers,
)
from evenlend.training.scans import Chunk, DecisionFn, Key, KeyedArrays, TrainingRows
from evenlend.training.teams import ROW_BYTES_PER_TASK, team_slots
from evenlend.training.training_set import FitSpec, TrainingSet

# Per-task memory budget for the histograms of all growing trees. Other trees are queued; models are unaffected.
HISTOGRAM_BYTES_PER_TASK = 512 * 2**20

# A worker's fixed overhead per tree level, mostly synchronization, expressed as an equivalent row count.
ALLREDUCE_COST = 40_000

# Tasks add recently finished trees to the checkpointed margins on the fly, until a new checkpoint becomes cheaper.
# A barrier job ends at the same limit, which bounds the work lost with an executor and frees cores for other jobs.
MAX_UNSTORED_TREES = 100


class _ScanStep(NamedTuple):
    """The work for one fit in one scan. ``unstored`` lists the finished trees not yet in its checkpointed margins."""

    number: int
    fit: FitSpec
    layout: BinnedFeatureLayout
    growing: dict[int, GrowingTree]
    unstored: list[tuple[GrowingTree, np.ndarray]]

    def margin(self, stored_margin: np.ndarray, rows: BinnedRows) -> np.ndarray:
        return sum(
            (tree.routes(rows).look_up(values) for tree, values in self.unstored),
            start=stored_margin,
        )

    def samples(self, chunk: Chunk, margin: np.ndarray) -> Iterator[_GradientSample]:
        """Yield the chunk's gradients and per-row sample counts for each growing tree."""
        settings = self.fit.settings
        gradients = quantize(
            self.fit.row_weights(chunk) * settings.slopes(margin, chunk.label)
        )
        count_lookup = settings.copies_by_draw()
        packed = PackedGradients.of(gradients, max_copies=int(count_lookup.max()))
        for tree_draws in draws(chunk.key, min(self.growing), len(self.growing)):
            yield _GradientSample(gradients, packed, count_lookup.take(tree_draws))

    def measure(
        self, rows: BinnedRows, samples: Iterator[_GradientSample]
    ) -> KeyedArrays:
        for (tree_idx, tree), sample in zip(self.growing.items(), samples):
            if tree.is_grown:
                yield (self.number, tree_idx), tree.leaf_sums(
                    tree.routes(rows), sample.slopes * sample.copies
                )
            elif tree.n_open:
                yield (self.number, tree_idx), tree.level_histograms(
                    rows, sample.packed.times(sample.copies)
                )

    def deciders(self) -> dict[Key, DecisionFn]:
        def make_decision_fn(tree: GrowingTree) -> DecisionFn:
            if tree.is_grown:
                return partial(leaf_values_and_covers, self.fit.settings)
            return partial(
                best_splits,
                self.fit.settings,
                tree.candidates[tree.depth],
                len(self.layout.edges),
            )

        return {
            (self.number, tree_idx): make_decision_fn(tree)
            for tree_idx, tree in self.growing.items()
        }


class _GradientSample(NamedTuple):
    """Gradients for a batch of rows, and the number of times each row appears in a tree's sample."""

    slopes: np.ndarray
    packed: PackedGradients
    copies: np.ndarray


class _EnsembleState:
    """Training state of one fit's trees between scans."""

    def __init__(
        self, fit_idx: int, fit: FitSpec, layout: BinnedFeatureLayout, seed: int
    ) -> None:
        self.number = fit_idx
        self.fit = fit
        self.layout = layout
        settings = fit.settings
        n_candidates = settings.columns_per_level(layout.n_columns)
        random_keys = np.random.default_rng(seed).random(
            (settings.n_trees, settings.max_depth, layout.n_columns)
        )
        self.trees = list(
            map(GrowingTree, random_keys.argsort()[..., :n_candidates].astype(np.int16))
        )
        self.bytes_per_tree = (
            2 ** (settings.max_depth - 1) * n_candidates * layout.n_bins * 16
        )
        self.n_levels = settings.n_trees * settings.max_depth
        self.n_started = 0
        self.leaves: list[np.ndarray] = []
        self.unstored: list[tuple[GrowingTree, np.ndarray]] = []

    @property
    def is_done(self) -> bool:
        return len(self.leaves) == len(self.trees)

    @property
    def n_growing(self) -> int:
        return self.n_started - len(self.leaves)

    def start_trees(self, max_new_trees: int) -> None:
        n_ready = (
            len(self.leaves) + 1
            if self.fit.settings.learns_from_margin
            else len(self.trees)
        )
        self.n_started = min(self.n_started + max_new_trees, n_ready)

    def step(self) -> _ScanStep:
        growing = {
            tree_idx: self.trees[tree_idx]
            for tree_idx in range(len(self.leaves), self.n_started)
        }
        return _ScanStep(self.number, self.fit, self.layout, growing, self.unstored)

    def advance(self, decisions: Mapping[Key, np.ndarray]) -> None:
        """Add a level to each growing tree, or finalize its leaves if it is fully grown."""
        for tree_idx in range(len(self.leaves), self.n_started):
            tree = self.trees[tree_idx]
            decision = decisions.get((self.number, tree_idx), NO_SPLITS)
            if not tree.is_grown:
                self.trees[tree_idx] = tree.deepened(decision)
                continue
            self.leaves.append(decision)
            if self.fit.settings.learns_from_margin:
                self.unstored.append((tree, decision[0]))

    def booster(self) -> Booster:
        return Booster(
            self.fit, self.layout, np.array([tree.candidates for tree in self.trees])
        )

    def adopt(self, trained_trees: Sequence[tuple[GrowingTree, np.ndarray]]) -> None:
        """Replace all trees and their leaves with those trained by a worker group."""
        self.trees, self.leaves = map(list, zip(*trained_trees))
        self.n_started = len(trained_trees)

    def model(self, features: tuple[str, ...]) -> TreeEnsemble:
        node_counts = [tree.n_nodes for tree in self.trees]
        columns, split_bins, children = map(
            np.concatenate, zip(*(tree.nodes() for tree in self.trees))
        )
        is_internal = split_bins > 0
        children = (
            children
            + np.repeat(np.cumsum(node_counts) - node_counts, node_counts)[:, None]
        )
        (value, cover), depth = np.hstack(self.leaves, dtype=float), np.zeros(
            len(split_bins), np.int32
        )
        for _ in range(self.fit.settings.max_depth):
            depth[children[is_internal]] = depth[is_internal, None] + 1
            cover[is_internal] = cover[children[is_internal]].sum(axis=1)
        feature_idx, threshold = self.layout.decode(columns, split_bins)
        return (TreeEnsemble if self.fit.settings.learns_from_margin else Forest)(
            features,
            tree_no=np.repeat(np.arange(len(node_counts), dtype=np.int32), node_counts),
            depth=depth,
            slot=feature_idx,
            threshold=threshold,
            missing_left=np.zeros(len(split_bins), bool),
            children=children,
            value=value,
            cover=cover.astype(int),
        )


def train_trees(training: TrainingSet, fits: Sequence[FitSpec]) -> list[TreeEnsemble]:
    """Train one ensemble per fit. Each fit's settings must be ``BoostingSettings`` or ``ForestSettings``."""

    def build_layout(fit: FitSpec) -> BinnedFeatureLayout:
        preprocessor = training.parts[fit.part].preprocessor
        return BinnedFeatureLayout.of(
            preprocessor, training.distributions(fit.part), fit.settings.max_bins
        )

    states = [
        _EnsembleState(fit_idx, fit, build_layout(fit), training.dataset.seed)
        for fit_idx, fit in enumerate(fits)
    ]
    states_by_config = defaultdict(list)
    for state in states:
        states_by_config[
            state.fit.settings.learns_from_margin, state.layout.n_bins
        ].append(state)
    for (is_boosted, _), config_states in states_by_config.items():
        if worker_groups := _plan_worker_groups(training.rows, config_states):
            _train_in_worker_groups(
                _bin_rows(training.rows, config_states), worker_groups
            )
        elif not is_boosted:
            # Materialize the binned rows once for all scans, in large chunks, since each tree has per-chunk overhead.
            _train_with_shared_scans(
                _bin_rows(training.rows, config_states).packed().stored(),
                config_states,
                is_binned=True,
            )
    _train_with_shared_scans(training.rows, states)
    return [
        state.model(training.parts[state.fit.part].preprocessor.features)
        for state in states
    ]


def _train_in_worker_groups(rows: TrainingRows, groups: Sequence[_WorkerGroup]) -> None:
    """Train each worker group's fits to completion. The rows are binned once and shared by all groups."""
    if len(groups) > 1:
        rows = rows.packed().stored()

    def run_group(group: _WorkerGroup) -> None:
        boosters = [state.booster() for state in group.growths]
        for state, trained_trees in zip(
            group.growths, boost(rows, boosters, group.size, MAX_UNSTORED_TREES)
        ):
            state.adopt(trained_trees)

    run_concurrently(
        rows.frame.sparkSession, *(partial(run_group, group) for group in groups)
    )


class _WorkerGroup(NamedTuple):
    """A group of ``size`` barrier tasks and the fits it trains sequentially."""

    size: int
    growths: list[_EnsembleState]

    @property
    def n_levels(self) -> int:
        return sum(state.n_levels for state in self.growths)


def _plan_worker_groups(
    rows: TrainingRows, states: Sequence[_EnsembleState]
) -> list[_WorkerGroup]:
    """Assign all fits to worker groups, or return an empty list if the rows exceed the available task memory.

    Smaller groups have less synchronization overhead, while fewer groups balance uneven fits better.
    """
    layouts = {state.fit.part: state.layout for state in states}.values()
    # Per-row memory: bins, key, label and weight for each subset, a margin for each fit, and one fit's working memory.
    row_bytes = sum(
        layout.n_columns * layout.bin_type.itemsize + 20 for layout in layouts
    ) + 8 * len(states)
    row_bytes += max(state.booster().row_bytes for state in states)
    if not (group_sizes := rows.team_sizes(ROW_BYTES_PER_TASK / row_bytes)):
        return []
    n_slots = max(team_slots(rows.frame.sparkSession), group_sizes[-1])

    def assign_fits(n_groups: int) -> list[_WorkerGroup]:
        groups = [
            _WorkerGroup(min(n_slots // n_groups, group_sizes[-1]), [])
            for _ in range(n_groups)
        ]
        for state in sorted(states, key=lambda s: -s.n_levels):
            min(groups, key=lambda group: group.n_levels).growths.append(state)
        return groups

    def estimate_duration(groups: Sequence[_WorkerGroup]) -> float:
        max_row_fraction = math.ceil(rows.n_tasks / groups[0].size) / rows.n_tasks
        return max(group.n_levels for group in groups) * (
            rows.n_rows * max_row_fraction + ALLREDUCE_COST
        )

    return min(
        map(assign_fits, range(1, min(n_slots // group_sizes[0], len(states)) + 1)),
        key=estimate_duration,
    )


def _bin_rows(rows: TrainingRows, states: Sequence[_EnsembleState]) -> TrainingRows:
    layouts = {state.fit.part: state.layout for state in states}

    def bin_chunk(chunk: Chunk) -> Chunk:
        return chunk._replace(
            x=layouts[chunk.part].encode(chunk.x).astype(layouts[chunk.part].bin_type)
        )

    return rows.of_parts(layouts).viewed(bin_chunk)


def _train_with_shared_scans(
    rows: TrainingRows, states: Sequence[_EnsembleState], is_binned: bool = False
) -> None:
    while active := [state for state in states if not state.is_done]:
        if any(len(state.unstored) >= MAX_UNSTORED_TREES for state in active):
            rows = rows.with_margins(
                partial(_compute_current_margins, [state.step() for state in active]),
                len(states),
            )
            for state in active:
                state.unstored = []
        for state in active:
            used_bytes = sum(s.n_growing * s.bytes_per_tree for s in active)
            state.start_trees(
                max(
                    (HISTOGRAM_BYTES_PER_TASK - used_bytes) // state.bytes_per_tree,
                    0 if used_bytes else 1,
                )
            )

        steps = [state.step() for state in active if state.n_growing]
        decision_fns = {
            key: decision_fn
            for step in steps
            for key, decision_fn in step.deciders().items()
        }
        decisions = rows.of_parts(step.fit.part for step in steps).scan(
            partial(_compute_chunk_stats, steps, is_binned), decision_fns
        )
        for state in active:
            state.advance(decisions)


def _iter_chunk_steps(
    chunk: Chunk, steps: Sequence[_ScanStep], is_binned: bool
) -> Iterator[tuple[_ScanStep, BinnedRows, np.ndarray]]:
    """Yield each step that trains on the chunk's subset, with the binned rows and their current margins."""
    matching_steps = [step for step in steps if step.fit.part == chunk.part]
    layouts = {step.layout.n_bins: step.layout for step in matching_steps}
    to_binned_rows = BinnedRows.of_bins if is_binned else BinnedRows.of
    binned = {
        n_bins: to_binned_rows(layout, chunk.x) for n_bins, layout in layouts.items()
    }
    for step in matching_steps:
        rows = binned[step.layout.n_bins]
        yield step, rows, step.margin(chunk.margin_of(step.number), rows)


def _compute_current_margins(steps: Sequence[_ScanStep], chunk: Chunk) -> KeyedArrays:
    return (
        ((step.number,), margin)
        for step, _, margin in _iter_chunk_steps(chunk, steps, is_binned=False)
    )


def _compute_chunk_stats(
    steps: Sequence[_ScanStep], is_binned: bool, chunk: Chunk
) -> KeyedArrays:
    for step, rows, margin in _iter_chunk_steps(chunk, steps, is_binned):
        yield from step.measure(rows, step.samples(chunk, margin))
