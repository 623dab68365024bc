"""Boost many trees in one Spark job, using barrier tasks that each hold a partition of the rows.

Rows are binned once and each task caches their margins and node assignments, so a level costs little more than
building its histograms. Splits and leaf values are computed from sums aggregated across all tasks. A forest is
trained the same way, except that its margins stay 0.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial, reduce
from itertools import batched
from operator import iadd
from typing import NamedTuple

import numpy as np

from evenlend.models.routing import DecisionPaths
from evenlend.operators.resampling import draws
from evenlend.training.binning import BinnedFeatureLayout
from evenlend.training.gradients import CURVATURE, PackedGradients, quantize
from evenlend.training.row_cells import HistogramIndex
from evenlend.training.saplings import GrowingTree, best_splits, leaf_values_and_covers
from evenlend.training.scans import Chunk, KeyedArrays, TrainingRows
from evenlend.training.teams import BarrierWorker
from evenlend.training.training_set import FitSpec

SPLITS, LEAVES = 0, 1

# Up to this many nodes, computing all splits on every worker is faster than exchanging the results.
SMALL_LEVEL_NODES = 8

# Size of a task's split bitmask cache, in full trees: each tree allows as many entries as it has leaves.
MAX_CACHED_TREES = 4


class Booster(NamedTuple):
    """A fit spec with its bin layout and the candidate columns for each tree and depth."""

    fit: FitSpec
    layout: BinnedFeatureLayout
    candidates: np.ndarray

    @property
    def sums_all(self) -> bool:
        """Whether to build histograms for all columns so the next level can reuse them. True if most are candidates."""
        return 2 * self.candidates.shape[2] > self.layout.n_columns

    @property
    def n_answers(self) -> int:
        return min(
            MAX_CACHED_TREES * 2 ** self.candidates.shape[1],
            self.layout.n_columns * self.layout.n_bins,
        )

    @property
    def row_bytes(self) -> int:
        """Bytes a task holds per row during this fit: gradients, Hessians, cell indices and one bit per bitmask."""
        cell_bytes = (
            self.layout.n_columns * self.layout.bin_type.itemsize
            if self.sums_all
            else 0
        )
        return (
            60
            + cell_bytes
            + (self.n_answers + 2 ** (self.candidates.shape[1] - 1)) // 8
        )


def boost(
    rows: TrainingRows, boosters: Sequence[Booster], n_workers: int, trees_per_job: int
) -> list[list[tuple[GrowingTree, np.ndarray]]]:
    """Train each booster and return its trees and leaves. The rows' ``x`` must be binned in their booster's layout."""
    n_margins = (
        len(boosters) if any(b.fit.settings.learns_from_margin for b in boosters) else 0
    )

    def with_margins(chunk: Chunk) -> Chunk:
        return chunk._replace(margins=np.zeros((n_margins, len(chunk.label))))

    def make_job(first: int) -> partial:
        job_boosters = [
            b._replace(candidates=b.candidates[first : first + trees_per_job])
            for b in boosters
        ]
        return partial(_boost_partition, job_boosters, first)

    jobs = list(
        map(
            make_job,
            range(
                0, max(len(booster.candidates) for booster in boosters), trees_per_job
            ),
        )
    )
    results = (
        rows.of_parts(b.fit.part for b in boosters)
        .viewed(with_margins)
        .dealt_out(n_workers)
        .run_team(jobs)
    )
    return [
        [
            (
                GrowingTree(candidates, results[i, tree_idx, SPLITS], len(candidates)),
                results[i, tree_idx, LEAVES],
            )
            for tree_idx, candidates in enumerate(booster.candidates)
        ]
        for i, booster in enumerate(boosters)
    ]


class _ChunkState:
    """A chunk's training state across the trees of one fit. ``arrivals`` holds a row bitmask for each open node."""

    def __init__(
        self, booster: Booster, chunk: Chunk, margin: np.ndarray, tree_indices: range
    ) -> None:
        self.settings = booster.fit.settings
        self.layout = booster.layout
        self.label = chunk.label.astype(np.int8)
        self.weights = booster.fit.row_weights(chunk)
        self.margin = margin
        self.bins, self.cells = chunk.x, (
            HistogramIndex(chunk.x, self.layout.n_bins) if booster.sums_all else None
        )
        self.answer = lru_cache(booster.n_answers)(
            partial(_right_child_bitmask, chunk.x, len(self.layout.edges))
        )
        self.draws = (
            draw
            for batch in batched(tree_indices, 4)
            for draw in draws(chunk.key, batch[0], len(batch))
        )
        self.fixed_slopes = None

    def start_tree(self, copies_by_draw: np.ndarray, max_copies: int) -> None:
        """Sample the rows for a tree. Only sampled rows, indexed by ``places``, get gradients and Hessians."""
        copies = copies_by_draw.take(next(self.draws), mode="wrap")
        (self.places,), self.sampled = copies.astype(
            bool, copy=False
        ).nonzero(), np.packbits(copies)
        self.slopes, self.sample = self._sample_slopes(max_copies)
        if max_copies > 1:
            self.sample = self.sample.times(
                copies := self._of_sample(copies).astype(float)
            )
            self.slopes *= copies
        if self.cells:
            self.amounts = np.zeros(len(self.label))
            self.amounts[self.places] = self.sample.amounts
        self.routes, self.arrivals = DecisionPaths.at(0, len(self.label)), [
            np.full_like(self.sampled, 255)
        ]

    def split(self, splits: np.ndarray, children: np.ndarray, goes_on: bool) -> None:
        """Route the rows down one level, using the split column and cut of each open node."""
        node_masks, self.arrivals, goes_right = (
            self.arrivals,
            [],
            np.zeros_like(self.sampled),
        )
        for node_mask, column, cut in zip(node_masks, *splits.tolist()):
            if cut:
                right_mask = node_mask & self.answer(column, cut)
                goes_right |= right_mask
                if goes_on:
                    node_mask ^= right_mask
                    self.arrivals += [node_mask, right_mask]
        self.routes = self.routes.turned(children, goes_right)

    def candidate_histograms(self, tree: GrowingTree) -> np.ndarray:
        """Build the sample's histograms, indexed by open node, gradient or Hessian, candidate column and bin."""
        bins = np.array(
            [
                self._of_sample(self.bins[column])
                for column in tree.candidates[tree.depth].tolist()
            ]
        )
        sums = tree.histograms_along(
            self.routes.of(self.places), bins, self.layout.n_bins, self.sample
        )
        return sums.transpose(2, 0, 1, 3)

    def root_histograms(self) -> np.ndarray:
        return self.sample.apart(self.cells.histograms(None, self.amounts))[None]

    def sibling_histograms(self, first: int, selected: np.ndarray) -> np.ndarray:
        """Build all columns' histograms for one node per sibling pair. ``first`` is the first open node's index."""
        row_mask = (
            reduce(np.bitwise_or, (self.arrivals[i] for i in selected.tolist()))
            & self.sampled
        )
        (indices,) = np.unpackbits(row_mask).view(bool).nonzero()
        parent = ((self.routes.ends - first) // 2).take(
            self.routes.paths.take(indices, mode="wrap"), mode="wrap"
        )
        sums = self.cells.node_histograms(indices, parent, len(selected), self.amounts)
        return self.sample.apart(sums).swapaxes(0, 1)

    def leaf_sums(self, tree: GrowingTree) -> np.ndarray:
        return tree.leaf_sums(self.routes, self.slopes, self.places)

    def finish_tree(self, leaf_values: np.ndarray) -> None:
        if self.settings.learns_from_margin:
            self.margin += self.routes.look_up(leaf_values)

    def _sample_slopes(self, max_copies: int) -> tuple[np.ndarray, PackedGradients]:
        """Return gradients and Hessians for the leaves and for the histograms. A forest reuses them in every tree."""

        def compute(
            margin: np.ndarray, label: np.ndarray, weights: np.ndarray
        ) -> tuple[np.ndarray, PackedGradients]:
            grad_hess = self.settings.slopes(margin, label)
            grad_hess *= weights
            quantize(grad_hess, out=grad_hess)
            return grad_hess, PackedGradients.of(grad_hess, max_copies)

        if self.settings.learns_from_margin:
            return compute(
                *map(self._of_sample, (self.margin, self.label, self.weights))
            )
        grad_hess, packed = self.fixed_slopes = self.fixed_slopes or compute(
            self.margin, self.label, self.weights
        )
        return self._of_sample(grad_hess), PackedGradients(
            self._of_sample(packed.amounts), packed.unit
        )

    def _of_sample(self, row_values: np.ndarray) -> np.ndarray:
        return row_values.take(self.places, axis=-1, mode="wrap")


def _right_child_bitmask(
    bins: np.ndarray, n_numeric: int, column: int, cut: int
) -> np.ndarray:
    return np.packbits(
        bins[column] >= cut if column < n_numeric else bins[column] == cut
    )


def _boost_partition(
    boosters: Sequence[Booster],
    first: int,
    member: BarrierWorker,
    share: Sequence[Chunk],
) -> KeyedArrays:
    for i, booster in enumerate(boosters):
        if not len(booster.candidates):
            continue
        fit, tree_indices = booster.fit, range(first, first + len(booster.candidates))
        states = [
            _ChunkState(booster, c, c.margin_of(i), tree_indices)
            for c in share
            if c.part == fit.part
        ]
        copies_by_draw = fit.settings.copies_by_draw()
        max_copies = int(copies_by_draw.max())
        for tree_idx, candidates in zip(tree_indices, booster.candidates):
            for state in states:
                state.start_tree(copies_by_draw, max_copies)
            tree = _grow_tree(booster, member, states, GrowingTree(candidates))
            sums = _sum_in_place(
                (state.leaf_sums(tree) for state in states), (3, tree.n_nodes)
            )
            leaves = leaf_values_and_covers(fit.settings, member.total(sums))
            for state in states:
                state.finish_tree(leaves[0])
            yield (i, tree_idx, SPLITS), tree.splits
            yield (i, tree_idx, LEAVES), leaves


def _grow_tree(
    booster: Booster,
    member: BarrierWorker,
    states: Sequence[_ChunkState],
    tree: GrowingTree,
) -> GrowingTree:
    """Grow a tree level by level, routing every row to its leaf."""
    settings = booster.fit.settings
    n_numeric = len(booster.layout.edges)
    parents = None

    def find_splits(candidates: np.ndarray, by_node: np.ndarray) -> np.ndarray:
        return best_splits(
            settings, candidates, n_numeric, by_node.transpose(1, 2, 0, 3)
        )

    while tree.n_open and not tree.is_grown:
        candidates, sums = tree.candidates[tree.depth], _build_histograms(
            booster, states, tree, parents
        )
        by_node, split_fn = (
            sums.take(candidates, axis=2) if booster.sums_all else sums
        ), partial(find_splits, candidates)
        splits = (
            split_fn(member.total(by_node))
            if len(by_node) <= SMALL_LEVEL_NODES
            else member.decide(by_node, split_fn)
        )
        tree = tree.deepened(splits)
        split_nodes = np.flatnonzero(splits[1])
        if len(split_nodes):
            *_, children = tree.nodes()
            for state in states:
                state.split(splits, children, goes_on=not tree.is_grown)
        if booster.sums_all and not tree.is_grown:
            parents = sums[split_nodes], splits[:, split_nodes]
    return tree


def _build_histograms(
    booster: Booster,
    states: Sequence[_ChunkState],
    tree: GrowingTree,
    parents: tuple[np.ndarray, np.ndarray] | None,
) -> np.ndarray:
    """Build one task's histograms for the nodes of a level.

    If ``parents`` provides the parent histograms and splits, the heavier sibling is derived by histogram subtraction.
    """
    layout = booster.layout
    if not booster.sums_all:
        shape = (tree.n_open, 2, tree.candidates.shape[1], layout.n_bins)
        return _sum_in_place(
            (state.candidate_histograms(tree) for state in states), shape
        )
    if parents is None:
        return _sum_in_place(
            (state.root_histograms() for state in states),
            (1, 2, layout.n_columns, layout.n_bins),
        )
    parent_sums, (columns, cuts) = parents
    parent_idx = np.arange(len(parent_sums))
    cut_offset = np.arange(layout.n_bins) - cuts[:, None]
    goes_right = np.where(
        columns[:, None] < len(layout.edges), cut_offset >= 0, cut_offset == 0
    )
    lighter = 2 * parent_idx + (
        (parent_sums[parent_idx, CURVATURE, columns] * (goes_right - 0.5)).sum(axis=1)
        < 0
    )
    lighter_sums = _sum_in_place(
        (state.sibling_histograms(tree.splits.shape[1], lighter) for state in states),
        parent_sums.shape,
    )
    sums = np.empty((2 * len(parent_sums), *parent_sums.shape[1:]))
    sums[lighter], sums[lighter ^ 1] = lighter_sums, parent_sums - lighter_sums
    return sums


def _sum_in_place(sums: Iterator[np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """Accumulate per-chunk sums into the first array, or return zeros if there are none."""
    return (
        np.zeros(shape)
        if (first := next(sums, None)) is None
        else reduce(iadd, sums, first)
    )
