"""Additive model with pairwise interaction terms."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from evenlend.models.additive import AdditiveModel
from evenlend.models.matrices import assign_bins, sigmoid
from evenlend.models.preprocessing import Preprocessor
from evenlend.runtime import collect_bounded, create_small_df

TERM_SCHEMA = (
    "term string, kind string, feature_a string, edges_a array<double>, feature_b string, edges_b array<double>,"
    " effects array<array<double>>, interaction_gain double"
)
STORED_SCHEMA = "term_no int, slots array<int>, edges array<array<double>>, effects array<double>, gain double"
MAX_TERMS = 100_000


@dataclass(frozen=True)
class PairTerm:
    """A lookup table of effects indexed by two features' bins, with the interaction's estimated loss reduction."""

    slots: tuple[int, int]
    edges: tuple[np.ndarray, np.ndarray]
    effects: np.ndarray
    interaction_gain: float


@dataclass(frozen=True)
class PairedModel:
    """An additive model with pairwise interactions. Contributions list the main effects first."""

    singles: AdditiveModel
    pairs: tuple[PairTerm, ...]

    table_name = "additive_terms"

    @property
    def features(self) -> tuple[str, ...]:
        """The name of each term."""
        names = self.singles.features
        return (
            *names,
            *(" & ".join(names[slot] for slot in pair.slots) for pair in self.pairs),
        )

    @property
    def base_value(self) -> float:
        return self.singles.base_value

    def contributions(self, x: np.ndarray) -> np.ndarray:
        interactions = (
            pair.effects[tuple(assign_bins(x[list(pair.slots)], pair.edges))]
            for pair in self.pairs
        )
        return np.vstack([self.singles.contributions(x), *interactions])

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.base_value + self.contributions(x).sum(axis=0))

    def table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as one row per term. The intercept is stored as a term with no slots."""
        main_effects = enumerate(zip(self.singles.edges, self.singles.effects))
        terms = [
            ((), (), self.singles.base_value, None),
            *(
                ((slot,), (edges,), effects, None)
                for slot, (edges, effects) in main_effects
            ),
            *(
                (pair.slots, pair.edges, pair.effects, pair.interaction_gain)
                for pair in self.pairs
            ),
        ]
        rows = [
            (
                term_no,
                slots,
                [feature_edges.tolist() for feature_edges in edges],
                np.ravel(effects).tolist(),
                gain,
            )
            for term_no, (slots, edges, effects, gain) in enumerate(terms)
        ]
        return create_small_df(spark, rows, STORED_SCHEMA)

    @classmethod
    def from_table(cls, terms_df: DataFrame, features: Sequence[str]) -> PairedModel:
        intercept, *terms = sorted(
            collect_bounded(terms_df, MAX_TERMS, "additive terms")
        )
        edges, effects = zip(
            *(
                (np.array(term.edges[0]), np.array(term.effects))
                for term in terms[: len(features)]
            )
        )
        pairs = (
            PairTerm(
                tuple(slots),
                tuple(map(np.array, axes)),
                np.reshape(flat_effects, (len(axes[0]) + 1, -1)),
                gain,
            )
            for _, slots, axes, flat_effects, gain in terms[len(features) :]
        )
        return cls(
            AdditiveModel(intercept.effects[0], tuple(features), edges, effects),
            tuple(pairs),
        )

    def terms(self, spark: SparkSession, preprocessor: Preprocessor) -> DataFrame:
        """Return one row per term with its effects table and its bin edges in the original column units."""
        names = self.singles.features

        def describe_axis(slot: int, edges: np.ndarray) -> tuple[str, list[float]]:
            return names[slot], preprocessor.in_own_units(slot, edges).tolist()

        main_rows = [
            (
                "single",
                *describe_axis(slot, edges),
                None,
                None,
                effects[1:, None].tolist(),
                None,
            )
            for slot, (edges, effects) in enumerate(
                zip(self.singles.edges, self.singles.effects)
            )
        ]
        pair_rows = [
            (
                "pair",
                *chain(*map(describe_axis, pair.slots, pair.edges)),
                pair.effects.tolist(),
                pair.interaction_gain,
            )
            for pair in self.pairs
        ]
        return create_small_df(
            spark,
            [(term, *row) for term, row in zip(self.features, main_rows + pair_rows)],
            TERM_SCHEMA,
        )
