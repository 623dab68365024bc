"""Gradient and Hessian utilities shared by the trainers.

Arrays named ``grad_hess`` or ``slopes`` hold the loss's gradient and Hessian (curvature) along their first axis,
either per row or summed over rows.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from evenlend.models.matrices import sigmoid

GRADIENT, CURVATURE = 0, 1

# Avoids division by zero when the Hessian is summed over no rows.
EPSILON = 1e-9

FINE_STEP = 2.0**-14
HISTOGRAM_STEP = 2.0**-10

# Two columns share a joint histogram only if it fits in the CPU cache.
MAX_TABLE_CELLS = 2**15


def quantize(
    values: np.ndarray, step: float = FINE_STEP, out: np.ndarray | None = None
) -> np.ndarray:
    """Round values to the nearest multiple of ``step``, a power of two.

    Sums of quantized values are exact, so they don't depend on partitioning or task completion order.
    A model that makes discrete choices from them is therefore reproducible across runs and data layouts.
    """
    scaled = np.multiply(values, 1 / step, out=out)
    return np.multiply(np.rint(scaled, out=scaled), step, out=scaled)


def log_loss(margin: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Return each row's natural-log loss. ``np.logaddexp`` uses the same formula but is several times slower."""
    abs_margin = np.abs(margin)
    return (margin + abs_margin) / 2 + np.log1p(np.exp(-abs_margin)) - label * margin


def log_loss_slopes(margin: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Return the gradient and Hessian of each row's log loss with respect to its margin."""
    probability = sigmoid(margin)
    grad_hess = np.empty((2, *margin.shape))
    np.subtract(probability, label, out=grad_hess[GRADIENT])
    np.subtract(1, probability, out=grad_hess[CURVATURE])
    grad_hess[CURVATURE] *= probability
    return grad_hess


class PackedGradients(NamedTuple):
    """Each row's gradient and Hessian packed into one float, so that a single pass over the rows sums both.

    The gradient is stored in multiples of ``unit``, which exceeds the sum of all Hessians. For a chunk of
    rows whose weights average about 1, both sums fit into the 53-bit significand of a double.
    """

    amounts: np.ndarray
    unit: float

    @classmethod
    def of(cls, grad_hess: np.ndarray, max_copies: int = 1) -> PackedGradients:
        gradient, hessian = quantize(grad_hess, HISTOGRAM_STEP)
        unit = 2.0 ** int(hessian.sum() * max_copies).bit_length()
        gradient *= unit / HISTOGRAM_STEP
        return cls(gradient + hessian, unit)

    def times(self, copies: np.ndarray) -> PackedGradients:
        """Scale each row by its count in the sample, which must not exceed ``max_copies``."""
        return PackedGradients(self.amounts * copies, self.unit)

    def histograms(self, cells: Iterable[np.ndarray], n_cells: int) -> np.ndarray:
        """Build gradient and Hessian histograms for each array of per-row cell indices in ``cells``."""
        return self.apart(self._sums(cells, n_cells))

    def node_histograms(
        self, node_ids: np.ndarray, n_nodes: int, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        """Sum gradients and Hessians by column, node and bin. Node and bin indices must be unsigned.

        If there are enough rows to amortize a joint histogram, each pass covers two columns.
        """
        n_cells = n_nodes * n_bins
        n_pairs = (
            len(bins) // 2
            if n_cells * n_bins <= min(len(node_ids), MAX_TABLE_CELLS)
            else 0
        )
        cells = bins.astype(
            np.min_scalar_type(n_cells * n_bins if n_pairs else n_cells)
        )
        cells[n_pairs:] += node_ids.astype(cells.dtype) * n_bins
        sums = self._sums(cells[2 * n_pairs :], n_cells)
        pairs = cells[n_pairs : 2 * n_pairs]
        if n_pairs:
            pairs *= n_bins
            pairs += cells[:n_pairs]
            joint_sums = self._sums(pairs, n_cells * n_bins)
            ones = np.ones(n_bins)
            marginals = (
                ones @ joint_sums.reshape(-1, n_bins, n_bins),
                joint_sums.reshape(-1, n_bins) @ ones,
            )
            sums = np.concatenate([*marginals, sums], axis=None)
        return self.apart(sums.reshape(len(bins), n_nodes, n_bins))

    def apart(self, packed_sums: np.ndarray) -> np.ndarray:
        """Unpack sums of ``amounts`` into gradient and Hessian sums."""
        gradient, hessian = grad_hess = np.empty((2, *packed_sums.shape))
        np.floor(np.multiply(packed_sums, 1 / self.unit, out=hessian), out=gradient)
        hessian -= gradient
        hessian *= self.unit
        gradient *= HISTOGRAM_STEP
        return grad_hess

    def _sums(self, cells: Iterable[np.ndarray], n_cells: int) -> np.ndarray:
        return np.array(
            [np.bincount(cell_indices, self.amounts, n_cells) for cell_indices in cells]
        )


def newton_step(grad_hess: np.ndarray, l2_penalty: float = 0.0) -> np.ndarray:
    """Return the margin update that minimises the loss to second order, given gradient and Hessian sums."""
    return -grad_hess[GRADIENT] / (grad_hess[CURVATURE] + (l2_penalty + EPSILON))


def split_gain(
    left: np.ndarray,
    right: np.ndarray,
    min_hessian: float,
    l2_penalty: float = 0.0,
    parent: np.ndarray | None = None,
) -> np.ndarray:
    """Return the loss reduction from splitting ``parent``, or 0 if either child's Hessian sum is too small."""

    def score(grad_hess: np.ndarray) -> np.ndarray:
        return grad_hess[GRADIENT] ** 2 / (
            grad_hess[CURVATURE] + (l2_penalty + EPSILON)
        )

    meets_min_hessian = np.minimum(left[CURVATURE], right[CURVATURE]) >= max(
        min_hessian, EPSILON
    )
    parent_score = score(left + right if parent is None else parent)
    return np.where(
        meets_min_hessian, (score(left) + score(right) - parent_score) * 0.5, 0.0
    )
