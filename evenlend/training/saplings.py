"""Row routing, histogram building and split selection for a single tree during training."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from evenlend.models.routing import DecisionPaths, traverse_tree
from evenlend.training.binning import BinnedFeatureLayout
from evenlend.training.gradients import EPSILON, PackedGradients, split_gain
from evenlend.training.tree_settings import TreeSettings

NO_SPLITS = np.zeros((2, 0), np.int16)


class BinnedRows(NamedTuple):
    """Bin indices by column, plus a bitmask of the rows routed to the right child for every column and cut.

    A numeric split routes bins at or above the cut to the right; a categorical split routes only the matching bin.
    """

    bins: np.ndarray
    answers: np.ndarray
    n_bins: int

    @classmethod
    def of(cls, layout: BinnedFeatureLayout, x: np.ndarray) -> BinnedRows:
        return cls.of_bins(layout, layout.encode(x).astype(layout.bin_type))

    @classmethod
    def of_bins(cls, layout: BinnedFeatureLayout, bins: np.ndarray) -> BinnedRows:
        cuts = np.arange(layout.n_bins).astype(bins.dtype)[:, None]
        n_numeric = len(layout.edges)
        goes_right = (
            values >= cuts if column < n_numeric else values == cuts
            for column, values in enumerate(bins)
        )
        right_masks = np.vstack([np.packbits(flags, axis=1) for flags in goes_right])
        return cls(bins, right_masks, layout.n_bins)


class GrowingTree(NamedTuple):
    """A tree in training. Nodes are numbered breadth-first, so split k (zero-based) has children 2k + 1 and 2k + 2.

    ``candidates`` lists the candidate columns at each depth. ``splits`` holds the column and cut of every node
    evaluated so far, with cut 0 for a leaf; the remaining nodes are *open*.
    """

    candidates: np.ndarray
    splits: np.ndarray = NO_SPLITS
    depth: int = 0

    @property
    def n_nodes(self) -> int:
        return 1 + 2 * np.count_nonzero(self.splits[1])

    @property
    def n_open(self) -> int:
        return self.n_nodes - self.splits.shape[1]

    @property
    def is_grown(self) -> bool:
        return self.depth == len(self.candidates)

    def deepened(self, splits: np.ndarray) -> GrowingTree:
        return self._replace(
            splits=np.hstack([self.splits, splits.astype(np.int16)]),
            depth=self.depth + 1,
        )

    def nodes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the column, cut and two children of every node. A node without a split is its own child."""
        columns, cuts = np.concatenate(
            [self.splits, np.zeros((2, self.n_open), int)], axis=1
        )
        children = np.arange(len(cuts)).repeat(2).reshape(-1, 2)
        children[cuts > 0] = np.arange(1, len(cuts)).reshape(-1, 2)
        return columns, cuts, children

    def routes(self, rows: BinnedRows) -> DecisionPaths:
        columns, cuts, children = self.nodes()
        return traverse_tree(
            rows.answers, rows.bins.shape[1], columns * rows.n_bins + cuts, children
        )

    def level_histograms(self, rows: BinnedRows, packed: PackedGradients) -> np.ndarray:
        """Sum gradients and Hessians by candidate column, open node and bin."""
        return self.histograms_along(
            self.routes(rows),
            rows.bins[self.candidates[self.depth]],
            rows.n_bins,
            packed,
        )

    def histograms_along(
        self,
        routes: DecisionPaths,
        bins: np.ndarray,
        n_bins: int,
        packed: PackedGradients,
    ) -> np.ndarray:
        """Build ``level_histograms`` from precomputed decision paths and the candidate columns' ``bins``."""
        n_open = int(self.n_open)
        if len(routes.ends) == n_open == 2**self.depth:
            # No path has reached a leaf yet, so path indices match open node indices.
            return packed.node_histograms(routes.paths, n_open, bins, n_bins)
        # Nodes that were already evaluated share histogram 0, which is dropped below.
        histogram_idx = np.maximum(
            np.arange(self.n_nodes) - self.splits.shape[1] + 1, 0
        ).astype(np.uint32)
        return packed.node_histograms(
            routes.look_up(histogram_idx), n_open + 1, bins, n_bins
        )[:, :, 1:]

    def leaf_sums(
        self,
        routes: DecisionPaths,
        grad_hess: np.ndarray,
        indices: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return per-leaf gradient sums, Hessian sums and row counts. Row ``indices`` restrict only the sums."""
        paths = (routes if indices is None else routes.of(indices)).paths.astype(
            np.intp
        )
        path_sums = [
            np.bincount(paths, values, len(routes.ends)) for values in grad_hess
        ]
        path_sums.append(np.bincount(routes.paths, None, len(routes.ends)))
        return np.array(
            [np.bincount(routes.ends, sums, self.n_nodes) for sums in path_sums]
        )


def best_splits(
    settings: TreeSettings, columns: np.ndarray, n_numeric: int, histograms: np.ndarray
) -> np.ndarray:
    """Find each open node's best column and cut from aggregated ``level_histograms``; cut 0 if the gain is too low."""
    right = np.empty(histograms.shape)
    is_categorical = columns >= n_numeric
    parent = (
        histograms[..., ::-1]
        .cumsum(axis=3, out=right[..., ::-1])[:, :1, :, -1:]
        .repeat(right.shape[3], axis=3)
    )
    right[:, is_categorical] = histograms[:, is_categorical]
    gain = split_gain(
        parent - right, right, settings.min_leaf_weight, settings.leaf_penalty, parent
    )
    node_gains = gain[..., 1:].swapaxes(0, 1).reshape(histograms.shape[2], -1)
    candidate_idx, cut = np.divmod(node_gains.argmax(axis=1), histograms.shape[3] - 1)
    return np.array([columns[candidate_idx], cut + 1]) * (
        node_gains.max(axis=1) > settings.min_gain + EPSILON
    )


def leaf_values_and_covers(settings: TreeSettings, sums: np.ndarray) -> np.ndarray:
    """Compute each leaf's value and cover (row count) from aggregated ``leaf_sums``."""
    return np.array([settings.leaf_values(sums[:2]), sums[2]])
