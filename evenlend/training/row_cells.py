"""Build histograms of all columns for any subset of a chunk's rows, using precomputed cell indices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from evenlend.training.gradients import MAX_TABLE_CELLS

# Up to this many cell indices, all histograms are built in one pass, because per-call overhead would dominate.
SMALL_HISTOGRAM_CELLS = 2**14


class HistogramIndex:
    """Each row's cell index in every column's histogram and in the joint histograms of paired columns."""

    def __init__(self, bins: np.ndarray, n_bins: int) -> None:
        self.bins = bins
        self.n_bins = n_bins
        self.pairs = None
        n_pairs = (len(bins) + 1) // 2
        if n_bins**2 <= MAX_TABLE_CELLS:
            # With an odd column count, the last is paired with the first, whose duplicate histogram is dropped.
            second_bins = bins.take(range(n_pairs, 2 * n_pairs), 0, mode="wrap")
            self.pairs = bins[:n_pairs].astype(np.uint16) * n_bins + second_bins

    def histograms(
        self, row_indices: np.ndarray | None, weights: np.ndarray
    ) -> np.ndarray:
        """Sum ``weights`` by column and bin over the given rows, or over all rows if ``row_indices`` is None."""
        return self.node_histograms(row_indices, np.zeros(1, int), 1, weights)[0]

    def node_histograms(
        self,
        row_indices: np.ndarray | None,
        node_ids: np.ndarray,
        n_nodes: int,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Like ``histograms``, but grouped by node. ``node_ids`` holds the node of each selected row."""
        n_bins = self.n_bins
        weights = (
            weights if row_indices is None else weights.take(row_indices, mode="wrap")
        )
        # Use joint histograms only if there are enough rows to amortize computing their marginals.
        is_paired = n_nodes * n_bins**2 <= min(4 * len(weights), MAX_TABLE_CELLS)
        cells, width = (self.pairs, n_bins**2) if is_paired else (self.bins, n_bins)
        if row_indices is not None:
            cells = cells.take(row_indices, axis=1, mode="wrap")
        if n_nodes > 1:
            cells = (
                cells + node_ids.astype(np.min_scalar_type(n_nodes * width - 1)) * width
            )
        sums = np.empty((1 + is_paired, len(cells), n_nodes, n_bins))
        ones = np.ones(n_bins)
        for column_slice, tables in _tables(cells, weights, n_nodes * width):
            if is_paired:
                sums[1, column_slice] = ones @ tables.reshape(
                    -1, n_nodes, n_bins, n_bins
                )
                tables = tables.reshape(-1, n_bins) @ ones
            sums[0, column_slice] = tables.reshape(-1, n_nodes, n_bins)
        return sums.reshape(-1, n_nodes, n_bins)[: len(self.bins)].swapaxes(0, 1)


def _tables(
    cells: np.ndarray, weights: np.ndarray, n_cells: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield slices along the first axis of ``cells``, each with its flattened weighted histograms."""
    if cells.size <= SMALL_HISTOGRAM_CELLS:
        offset_cells = cells + np.arange(len(cells))[:, None] * n_cells
        yield slice(None), np.bincount(
            offset_cells.ravel(), np.tile(weights, len(cells)), len(cells) * n_cells
        )
        return
    for i, cell_indices in enumerate(cells):
        yield slice(i, i + 1), np.bincount(cell_indices, weights, n_cells)
