"""Train the scorecard so that protected groups have approximately equal mean log-odds.

A group's mean log-odds are the log-odds of its mean feature vector. One aggregation therefore turns parity into linear
constraints on the coefficients, and each Newton step is projected onto them without additional scans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql.functions import col, isnotnull

from evenlend.models.matrices import group_mean_vectors
from evenlend.training.logistic import LogisticSettings
from evenlend.training.training_set import FitSpec, TrainingSet

# A gap may exceed its limit by this much, in log-odds.
GAP_TOLERANCE = 1e-8

# A constraint is linearly dependent on others if at most this fraction of its squared norm lies outside their span.
LINEAR_DEPENDENCE_TOLERANCE = 1e-20


@dataclass(frozen=True, kw_only=True)
class ParitySettings(LogisticSettings):
    """Settings that limit the log-odds gap between any two ``group_means`` of ``attribute`` to ``max_gap``."""

    attribute: str
    max_gap: float
    group_means: Mapping[str, Sequence[float]]

    def correction(self, coefficients: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        if not self.group_means:
            return super().correction(coefficients, hessian)
        # The intercept is the same for all groups and cancels out of their gaps.
        means = np.array([[0.0, *mean] for mean in self.group_means.values()])
        chol = np.linalg.cholesky(hessian)
        return np.linalg.solve(
            chol.T,
            project_onto_gap_constraints(
                means @ coefficients, np.linalg.solve(chol, means.T).T, self.max_gap
            ),
        )


def add_parity_constraint(
    fit: FitSpec, training: TrainingSet, attribute: str, max_gap: float
) -> FitSpec:
    """Add the parity constraint to a scorecard's fit spec. Rows with a null group only contribute to the objective."""
    if not max_gap >= 0:
        raise ValueError(f"max_gap must be 0 or more, not {max_gap}")
    part = training.parts[fit.part]
    df = training.dataset.training.where(part.member & isnotnull(attribute))
    means = dict(
        sorted(
            group_mean_vectors(
                df, part.preprocessor.vector(), col(attribute).cast("string")
            ).items()
        )
    )
    settings = ParitySettings(
        **asdict(fit.settings), attribute=attribute, max_gap=max_gap, group_means=means
    )
    return fit._replace(settings=settings)


def project_onto_gap_constraints(
    scores: np.ndarray, jacobian: np.ndarray, max_gap: float
) -> np.ndarray:
    """Return the minimum-norm ``delta`` for which the range of ``scores + jacobian @ delta`` is at most ``max_gap``.

    Uses the dual active-set method of Goldfarb and Idnani (1983). It adds one violated constraint at a time,
    here the gap between the highest and lowest score, so the pairs of groups are never enumerated.
    """
    delta = np.zeros(jacobian.shape[1])
    active, multipliers = np.empty((0, len(delta))), np.empty(0)
    while (
        violation := np.ptp(adjusted_scores := scores + jacobian @ delta) - max_gap
    ) > GAP_TOLERANCE:
        normal = jacobian[adjusted_scores.argmax()] - jacobian[adjusted_scores.argmin()]
        new_multiplier = 0.0
        while True:
            dual_dir = np.linalg.lstsq(active.T, normal)[0]
            primal_dir = normal - dual_dir @ active
            sq_norm = primal_dir @ primal_dir
            full_step = (
                violation / sq_norm
                if sq_norm > LINEAR_DEPENDENCE_TOLERANCE * (normal @ normal)
                else np.inf
            )
            partial_steps = np.divide(
                multipliers,
                dual_dir,
                out=np.full(len(multipliers), np.inf),
                where=dual_dir > 0,
            )
            if (step := partial_steps.min(initial=full_step)) == np.inf:
                raise ArithmeticError("the gaps between the groups can't be closed")
            delta, multipliers = (
                delta - step * primal_dir,
                multipliers - step * dual_dir,
            )
            violation = violation - step * sq_norm
            new_multiplier = new_multiplier + step
            if step == full_step:
                break
            active, multipliers = (
                np.delete(array, partial_steps.argmin(), axis=0)
                for array in (active, multipliers)
            )
        active, multipliers = np.vstack([active, normal]), np.append(
            multipliers, new_multiplier
        )
    return delta
