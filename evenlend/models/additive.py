"""A generalized additive model whose log-odds are an intercept plus one step function per feature (Lou et al. 2012)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from evenlend.models.linear import INTERCEPT
from evenlend.models.matrices import assign_bins, sigmoid
from evenlend.runtime import collect_bounded, create_small_df
from evenlend.sources.tables import SCHEMAS, to_ddl

MAX_STORED_BINS = 1_000_000
STEP_SCHEMA = (
    "feature string, bin_no int, lower_edge double, upper_edge double, effect double"
)


@dataclass(frozen=True)
class AdditiveModel:
    """Stores each feature's inclusive lower ``edges`` for bins 2, 3, ... and ``effects`` for bins 0, 1, 2, ...

    Bin 0 holds missing values, and bin 1 holds all values below the first edge.
    """

    base_value: float
    features: tuple[str, ...]
    edges: tuple[np.ndarray, ...]
    effects: tuple[np.ndarray, ...]

    table_name = "additive_bins"

    def bins(self, x: np.ndarray) -> np.ndarray:
        return (assign_bins(x, self.edges) + 1) * ~np.isnan(x)

    def contributions(self, x: np.ndarray) -> np.ndarray:
        """Return the effect of each record's bin for every feature."""
        return np.reshape(
            [effects.take(bins) for effects, bins in zip(self.effects, self.bins(x))],
            x.shape,
        )

    def margin(self, x: np.ndarray) -> np.ndarray:
        return self.base_value + self.contributions(x).sum(axis=0)

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.margin(x))

    def table(self, spark: SparkSession) -> DataFrame:
        min_float = float(np.finfo(float).min)
        rows = [
            (name, bin_no, edge, effect)
            for name, edges, effects in zip(self.features, self.edges, self.effects)
            for bin_no, (edge, effect) in enumerate(
                zip([0.0, min_float, *edges.tolist()], effects.tolist())
            )
        ]
        return create_small_df(
            spark,
            [(INTERCEPT, 0, 0.0, self.base_value), *rows],
            to_ddl(SCHEMAS[self.table_name]),
        )

    def steps(self, spark: SparkSession) -> DataFrame:
        """Return the step functions for inspection, one row per bin. Unbounded or inapplicable edges are null."""
        rows = [
            (name, bin_no, *bounds, effect)
            for name, edges, effects in zip(
                self.features, map(np.ndarray.tolist, self.edges), self.effects
            )
            for bin_no, (*bounds, effect) in enumerate(
                zip([None, None, *edges], [None, *edges, None], effects)
            )
        ]
        return create_small_df(spark, rows, STEP_SCHEMA)

    @classmethod
    def from_table(
        cls, bins: DataFrame, features: Sequence[str] | None = None
    ) -> AdditiveModel:
        """Load a model from a table of bins, ordered by ``features`` if given and by feature name otherwise."""
        bins_by_feature = defaultdict(list)
        for row in sorted(
            collect_bounded(bins, MAX_STORED_BINS, "bins"), key=lambda row: row.bin_no
        ):
            bins_by_feature[row.feature].append(row)
        base_value = bins_by_feature.pop(INTERCEPT)[0].effect
        features = tuple(features or sorted(bins_by_feature))
        return cls(
            base_value,
            features,
            tuple(
                np.array([row.lower_edge for row in bins_by_feature[name][2:]])
                for name in features
            ),
            tuple(
                np.array([row.effect for row in bins_by_feature[name]])
                for name in features
            ),
        )
