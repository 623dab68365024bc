"""The four model families, each with its trainer, class weighting and hyperparameter search space."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple

import numpy as np

from evenlend.models.scorer import Scorer
from evenlend.operators.weights import ClassBalance
from evenlend.training.additive import AdditiveSettings, train_additive
from evenlend.training.logistic import LogisticSettings, train_logistic
from evenlend.training.training_set import FitSpec, TrainingSet
from evenlend.training.tree_settings import BoostingSettings, ForestSettings
from evenlend.training.trees import train_trees

# One dimension of a search space: ordered grid points, each setting one or more hyperparameters.
SearchAxis = Sequence[Mapping[str, Any]]


class SearchBudget(NamedTuple):
    """The number of trials and cross-validation folds in a hyperparameter search."""

    n_trials: int
    n_folds: int


@dataclass(frozen=True)
class ModelFamily:
    """A model type with baseline hyperparameters ``settings()``. A search picks one point per axis of ``space``.

    Each batch of ``trials_at_once`` trials shares its scans, and its models are held in memory together.
    """

    name: str
    settings: type
    trainer: Callable[[TrainingSet, Sequence[FitSpec]], list]
    class_weights: Callable[[ClassBalance], tuple[float, float]]
    space: Sequence[SearchAxis]
    budgets: Mapping[str, SearchBudget]
    trials_at_once: int = 10

    def fit_of(
        self,
        training: TrainingSet,
        overrides: Mapping[str, Any] | None = None,
        reweighed: bool = False,
        part: int = 0,
    ) -> FitSpec:
        """Build a fit spec by applying ``overrides`` to the baseline settings.

        If ``reweighed``, its class weights are multiplied by the dataset's weights.
        """
        return FitSpec(
            self.settings(**overrides or {}),
            part,
            self.class_weights(training.parts[part].classes),
            reweighed,
        )

    def train(self, training: TrainingSet, *fits: FitSpec) -> list[Scorer]:
        """Train the fits together using shared scans. If none are given, train the baseline."""
        fits = fits or (self.fit_of(training),)
        return [
            Scorer(
                self.name,
                asdict(fit.settings),
                training.parts[fit.part].preprocessor,
                model,
            )
            for fit, model in zip(fits, self.trainer(training, fits))
        ]

    def budget(self, name: str) -> SearchBudget:
        if name not in self.budgets:
            raise ValueError(
                f"the budget must be one of {', '.join(self.budgets)}, not {name!r}"
            )
        return self.budgets[name]


def _make_axis(**values: Iterable) -> SearchAxis:
    return [dict(zip(values, point)) for point in zip(*values.values(), strict=True)]


def _linear_grid(low: float, high: float, count: int = 41) -> list[float]:
    return np.linspace(low, high, count).round(6).tolist()


def _log_grid(low: float, high: float, count: int = 50) -> list[float]:
    return np.geomspace(low, high, count).tolist()


_TREE_COUNTS = range(150, 601, 50)
_TREE_DEPTHS = range(3, 10)

LOGISTIC = ModelFamily(
    "logistic",
    LogisticSettings,
    train_logistic,
    ClassBalance.balanced,
    space=[_make_axis(c_value=_log_grid(0.001, 100))],
    budgets={"quick": SearchBudget(4, 3), "full": SearchBudget(15, 5)},
    trials_at_once=25,
)
BOOSTED = ModelFamily(
    "boosted",
    BoostingSettings,
    train_trees,
    ClassBalance.positives_raised,
    space=[
        _make_axis(n_trees=_TREE_COUNTS),
        _make_axis(learning_rate=_log_grid(0.01, 0.3)),
        _make_axis(max_depth=_TREE_DEPTHS),
        _make_axis(row_share=_linear_grid(0.6, 1)),
        _make_axis(feature_share=_linear_grid(0.6, 1)),
        _make_axis(min_leaf_weight=range(1, 11)),
        _make_axis(min_gain=_linear_grid(0, 5)),
    ],
    budgets={"quick": SearchBudget(5, 3), "full": SearchBudget(25, 5)},
)
ENSEMBLE = ModelFamily(
    "ensemble",
    ForestSettings,
    train_trees,
    ClassBalance.balanced,
    space=[
        _make_axis(n_trees=_TREE_COUNTS),
        _make_axis(max_depth=_TREE_DEPTHS),
        _make_axis(row_share=_linear_grid(0.6, 1)),
    ],
    budgets={"quick": SearchBudget(4, 3), "full": SearchBudget(20, 5)},
)
ADDITIVE = ModelFamily(
    "additive",
    AdditiveSettings,
    train_additive,
    ClassBalance.balanced,
    space=[
        _make_axis(max_bins=(128, 256, 512)),
        _make_axis(max_leaves=range(2, 5)),
        _make_axis(learning_rate=_log_grid(0.01, 0.1)),
        _make_axis(n_bags=range(2, 5)),
    ],
    budgets={"quick": SearchBudget(3, 2), "full": SearchBudget(6, 2)},
)

FAMILIES = {family.name: family for family in (LOGISTIC, BOOSTED, ENSEMBLE, ADDITIVE)}
