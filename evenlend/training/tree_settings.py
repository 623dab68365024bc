"""Hyperparameters for gradient boosting and random forests, which differ in their training targets and leaf values."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from evenlend.operators.resampling import build_bernoulli_lookup, build_poisson_lookup
from evenlend.training.gradients import log_loss_slopes, newton_step


@dataclass(frozen=True)
class BoostingSettings:
    """Stochastic gradient boosting with log loss and Newton leaf values (Friedman 2002; Chen and Guestrin 2016).

    Each tree's splits and leaves correct the errors of all preceding trees. Candidate split points are the edges of
    ``max_bins`` quantile bins.
    """

    n_trees: int = 400
    max_depth: int = 3
    learning_rate: float = 0.03
    row_share: float = 0.5
    feature_share: float = 0.3
    min_leaf_weight: int = 10
    min_gain: float = 0.0
    leaf_penalty: float = 5.0
    max_bins: int = 32

    learns_from_margin = True

    def columns_per_level(self, n_columns: int) -> int:
        return math.ceil(self.feature_share * n_columns)

    def copies_by_draw(self) -> np.ndarray:
        return build_bernoulli_lookup(self.row_share)

    def slopes(self, margin: np.ndarray, label: np.ndarray) -> np.ndarray:
        return log_loss_slopes(margin, label)

    def leaf_values(self, gradients: np.ndarray) -> np.ndarray:
        return self.learning_rate * newton_step(gradients, self.leaf_penalty)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest (Breiman 2001): independent trees on bootstrap samples, each predicting its leaf's default rate."""

    n_trees: int = 400
    max_depth: int = 7
    row_share: float = 0.8
    min_leaf_weight: int = 20
    max_bins: int = 32

    learns_from_margin = False
    min_gain = 0.0
    leaf_penalty = 0.0

    def columns_per_level(self, n_columns: int) -> int:
        return math.ceil(math.sqrt(n_columns))

    def copies_by_draw(self) -> np.ndarray:
        return build_poisson_lookup(self.row_share)

    def slopes(self, margin: np.ndarray, label: np.ndarray) -> np.ndarray:
        """Return squared-error gradients and Hessians, so split gain is the Gini impurity decrease. Margins stay 0."""
        return np.array([margin - label, np.ones(len(label))])

    def leaf_values(self, gradients: np.ndarray) -> np.ndarray:
        return newton_step(gradients) / self.n_trees


TreeSettings = BoostingSettings | ForestSettings
