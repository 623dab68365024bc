"""Detect pairwise feature interactions and fit their 2D lookup tables (Lou et al. 2013)."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

import numpy as np

from evenlend.models.additive import AdditiveModel
from evenlend.models.matrices import assign_bins
from evenlend.models.pair_terms import PairedModel, PairTerm
from evenlend.training.additive import MIN_PIECE_WEIGHT, boost_tables
from evenlend.training.binning import BinnedFeatureLayout
from evenlend.training.gradients import (
    CURVATURE,
    EPSILON,
    PackedGradients,
    log_loss_slopes,
    newton_step,
)
from evenlend.training.scans import Chunk, KeyedArrays, TrainingRows
from evenlend.training.training_set import FitSpec, TrainingSet

# Maximum number of bins per feature in a pair's lookup table.
PAIR_GRID_SIZE = 16

# Masks of the bins on the first side of each cut: all bins up to and including it if numeric, one bin if categorical.
UP_TO_CUT = np.tri(PAIR_GRID_SIZE)
ONE_CATEGORY = np.diag(np.arange(PAIR_GRID_SIZE) > 0).astype(float)


def add_pair_terms(
    training: TrainingSet, fit: FitSpec, main_effects: AdditiveModel, n_pairs: int
) -> PairedModel:
    """Rank all feature pairs in one scan by their gain on the main-effect residuals, then boost the top ``n_pairs``."""
    edges = [
        distribution.edges(PAIR_GRID_SIZE)
        for distribution in training.distributions(fit.part)
    ]

    def bin_features(chunk: Chunk) -> Chunk:
        return chunk._replace(x=assign_bins(chunk.x, edges))

    rows = training.rows.of_parts([fit.part]).viewed(
        lambda c: c._replace(margins=main_effects.margin(c.x)[None])
    )
    layout = BinnedFeatureLayout.of(
        training.parts[fit.part].preprocessor,
        training.distributions(fit.part),
        PAIR_GRID_SIZE,
    )
    gains = _compute_interaction_gains(rows, fit, layout)
    top_pairs = sorted(gains, key=lambda pair: (-gains[pair], pair))[:n_pairs]
    if not top_pairs:
        return PairedModel(main_effects, ())

    def encode_pair_cells(chunk: Chunk) -> Chunk:
        pair_cells = [chunk.x[a] * PAIR_GRID_SIZE + chunk.x[b] for a, b in top_pairs]
        return chunk._replace(
            x=np.array(pair_cells, np.min_scalar_type(PAIR_GRID_SIZE**2))
        )

    cells = rows.viewed(bin_features).viewed(encode_pair_cells)
    ((shift, tables),) = boost_tables(
        cells,
        [fit],
        [(len(top_pairs), PAIR_GRID_SIZE**2)],
        [_compute_best_quadrant_steps],
    )
    pair_terms = (
        PairTerm(
            (a, b),
            (edges[a], edges[b]),
            table[: len(edges[a]) + 1, : len(edges[b]) + 1],
            gains[a, b],
        )
        for (a, b), table in zip(
            top_pairs, tables.reshape(-1, PAIR_GRID_SIZE, PAIR_GRID_SIZE)
        )
    )
    return PairedModel(
        replace(main_effects, base_value=main_effects.base_value + shift),
        tuple(pair_terms),
    )


def _compute_interaction_gains(
    rows: TrainingRows, fit: FitSpec, layout: BinnedFeatureLayout
) -> dict[tuple[int, int], float]:
    """Return the best nonzero gain per pair of feature slots. A categorical input's slots share their histograms."""
    cut_masks = np.array(
        [UP_TO_CUT] * len(layout.edges) + [ONE_CATEGORY] * len(layout.bundles)
    )

    def compute_gains(column: int, slopes: np.ndarray) -> np.ndarray:
        return _evaluate_quadrant_splits(
            slopes, cut_masks[column], cut_masks[column + 1 :]
        )[0]

    gain_fns = {
        (column,): partial(compute_gains, column)
        for column in range(layout.n_columns - 1)
    }
    gains: dict[tuple[int, int], float] = {}
    for (column,), gain in rows.scan(
        partial(_build_pair_histograms, fit, layout), gain_fns
    ).items():
        offset, first_cut, second_cut = nonzero_indices = np.nonzero(gain)
        slots = (
            layout.decode(column, first_cut)[0].tolist(),
            layout.decode(column + 1 + offset, second_cut)[0].tolist(),
        )
        for pair, value in zip(zip(*slots), gain[nonzero_indices].tolist()):
            gains[pair] = max(value, gains.get(pair, 0.0))
    return gains


def _build_pair_histograms(
    fit: FitSpec, layout: BinnedFeatureLayout, chunk: Chunk
) -> KeyedArrays:
    """Yield each column's joint histograms with every subsequent column."""
    packed = PackedGradients.of(
        fit.row_weights(chunk) * log_loss_slopes(chunk.margins[0], chunk.label)
    )
    bins = layout.encode(chunk.x).astype(np.intp)
    for column, row_start in enumerate(bins[:-1] * PAIR_GRID_SIZE):
        yield (column,), packed.histograms(
            (row_start + other for other in bins[column + 1 :]), PAIR_GRID_SIZE**2
        )


def _evaluate_quadrant_splits(
    slopes: np.ndarray, masks_a: np.ndarray, masks_b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the interaction gain and the four quadrants' Newton steps for each pair and combination of cuts.

    Only the contrast between the two diagonals counts as gain, because main effects could explain the rest.
    """
    cells = slopes.reshape(2, -1, PAIR_GRID_SIZE, PAIR_GRID_SIZE)
    quadrants = np.stack(
        [
            a @ cells @ b.mT
            for a in (masks_a, 1 - masks_a)
            for b in (masks_b, 1 - masks_b)
        ],
        1,
    )
    steps = newton_step(quadrants)
    hessian = quadrants[CURVATURE]
    contrast = steps[0] - steps[1] - steps[2] + steps[3]
    variance = (1 / (hessian + EPSILON)).sum(axis=0)
    return (
        np.where(
            hessian.min(axis=0) >= MIN_PIECE_WEIGHT, contrast**2 / variance / 2, 0.0
        ),
        steps,
    )


def _compute_best_quadrant_steps(slopes: np.ndarray) -> np.ndarray:
    """Return each pair's per-cell Newton steps, splitting both features once to maximise the interaction gain."""
    gain, steps = _evaluate_quadrant_splits(slopes, UP_TO_CUT, UP_TO_CUT)
    gain = gain.reshape(-1, PAIR_GRID_SIZE**2)
    first_cut, second_cut = np.divmod(
        gain.argmax(axis=1, keepdims=True), PAIR_GRID_SIZE
    )
    first_bin, second_bin = np.divmod(np.arange(PAIR_GRID_SIZE**2), PAIR_GRID_SIZE)
    quadrant = 2 * (first_bin > first_cut) + (second_bin > second_cut)
    pair = np.arange(len(gain))[:, None]
    return steps[quadrant, pair, first_cut, second_cut] * (
        gain.max(axis=1, keepdims=True) > 0
    )
