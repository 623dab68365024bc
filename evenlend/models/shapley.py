"""Numerical routines for exact Shapley values of tree models (TreeSHAP)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache
from itertools import batched

import numpy as np
import pandas as pd


def answer_patterns(masks: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Group records that match on every mask. Return each record's group ID and one representative index per group."""
    first_batch, *other_batches = batched(masks, 16)
    pattern_ids = _to_bitmask(first_batch)
    n_patterns = 2 ** len(first_batch)
    for batch in other_batches:
        pattern_ids, unique_patterns = pd.factorize(
            pattern_ids << 16 | _to_bitmask(batch), size_hint=1_024
        )
        n_patterns = len(unique_patterns)
    sample_idx = np.full(n_patterns, -1)
    sample_idx[pattern_ids] = np.arange(len(pattern_ids))
    is_observed = sample_idx >= 0
    return (is_observed.cumsum() - 1).take(pattern_ids), sample_idx.compress(
        is_observed
    )


def _to_bitmask(masks: Sequence[np.ndarray]) -> np.ndarray:
    """Pack up to 16 boolean masks into one integer per record."""
    bitmask = np.zeros(len(masks[0]), np.uint16)
    for mask in masks:
        bitmask += bitmask
        bitmask += mask.view(np.uint8)
    return bitmask.astype(np.intp)


def leaf_shapley_values(
    values: np.ndarray,
    cover_ratios: np.ndarray,
    off_path: np.ndarray,
    max_features: int,
) -> np.ndarray:
    """Return Shapley values summed over a set of leaves, with shape ``(n_features, n_records)``.

    A leaf's contribution depends on a record only through which features send the record off the leaf's path (Yang
    2021). ``off_path`` holds these flags by leaf, feature and record. ``cover_ratios`` is indexed by leaf and feature,
    with 1 for a feature that is not on the path. No path has more than ``max_features`` features.

    A Shapley value is the integral over t from 0 to 1 of a feature's marginal contribution when each other feature is
    present with probability t. Here the integrand is a polynomial of degree ``max_features - 1``, which Gauss-Legendre
    quadrature integrates exactly.
    """
    (t, weights), off_path = _quadrature((max_features + 1) // 2), off_path.astype(
        float
    )
    off_path_factor = cover_ratios[..., None] * (1 - t)
    on_path_factor = off_path_factor + t
    leaf_terms = np.exp(np.log(off_path_factor / on_path_factor).mT @ off_path)
    leaf_terms *= (values[:, None] * weights * on_path_factor.prod(axis=1))[..., None]
    on_path_effect = (1 - cover_ratios)[..., None] / on_path_factor
    off_path_delta = (-1 / (1 - t) - on_path_effect) @ leaf_terms
    return np.tensordot(on_path_effect, leaf_terms, ((0, 2), (0, 1))) + np.einsum(
        "lfr,lfr->fr", off_path, off_path_delta
    )


@cache
def _quadrature(n_points: int) -> tuple[np.ndarray, np.ndarray]:
    points, weights = np.polynomial.legendre.leggauss(n_points)
    return (points + 1) / 2, weights / 2
