"""Quantile binning for histogram-based trainers.

Every value is counted in logarithmic buckets around its feature's median. Unlike a sample or an adaptive sketch,
these counts are exact, so the bins are deterministic and independent of partitioning and row order.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from evenlend.functions.values import double_array_literal, present
from evenlend.models.matrices import assign_bins
from evenlend.models.preprocessing import Preprocessor, Scaling
from evenlend.operators.quantiles import unpivot_to_series
from evenlend.operators.selection import compute_coarse_buckets


class FeatureDistribution(NamedTuple):
    """A feature's histogram: row counts for the non-empty buckets and the scaled midpoints between them."""

    counts: np.ndarray
    borders: np.ndarray

    def edges(self, max_bins: int) -> np.ndarray:
        """Return the inclusive lower edge of every bin except the first."""
        if len(self.counts) <= max_bins:
            return self.borders
        midpoint_cdf = (np.cumsum(self.counts) - self.counts / 2) / self.counts.sum()
        return self.borders[np.diff(np.floor(midpoint_cdf * max_bins)) > 0]


ONE_HOT_DISTRIBUTION = FeatureDistribution(np.ones(2), np.array([0.5]))


def compute_feature_distributions(
    df: DataFrame,
    numeric_cols: Sequence[str],
    subsets: Sequence[Column],
    preprocessors: Sequence[Preprocessor],
) -> list[list[FeatureDistribution]]:
    """Compute the distribution of every preprocessed feature for each row subset, in a single scan."""
    subset_scalings = [
        {
            i * len(numeric_cols) + numeric_cols.index(scaling.column): scaling
            for scaling in preprocessor.numeric
        }
        for i, preprocessor in enumerate(preprocessors)
    ]
    medians = {
        series: scaling.fill_value
        for scalings in subset_scalings
        for series, scaling in scalings.items()
    }
    median = double_array_literal(
        medians.get(series, 0.0) for series in range(len(subsets) * len(numeric_cols))
    )[col("series")]
    deviation = coalesce(present("value") - median, lit(0.0))
    histograms = compute_coarse_buckets(
        unpivot_to_series(df, numeric_cols, subsets=subsets).withColumn(
            "value", deviation
        )
    )

    def build_distribution(
        buckets: pd.DataFrame, scaling: Scaling
    ) -> FeatureDistribution:
        midpoints = (
            buckets["high"].to_numpy()[:-1] + buckets["low"].to_numpy()[1:]
        ) / 2
        return FeatureDistribution(
            buckets["n"].to_numpy(),
            (midpoints + scaling.fill_value - scaling.center) / scaling.spread,
        )

    return [
        [
            build_distribution(histograms[series], scaling)
            for series, scaling in scalings.items()
        ]
        + [ONE_HOT_DISTRIBUTION] * (len(preprocessor.features) - len(scalings))
        for scalings, preprocessor in zip(subset_scalings, preprocessors)
    ]


class BinnedFeatureLayout(NamedTuple):
    """Mapping from features to the bin index columns used for tree training.

    Each numeric feature gets its own column. A categorical input's one-hot slots are mutually exclusive, so they are
    bundled into a column with one bin per category and bin 0 for "none of these". This avoids a histogram per category.
    """

    edges: list[np.ndarray]
    bundles: list[range]
    n_bins: int

    @classmethod
    def of(
        cls,
        preprocessor: Preprocessor,
        distributions: Sequence[FeatureDistribution],
        n_bins: int,
    ) -> BinnedFeatureLayout:
        start, bundles = len(preprocessor.numeric), []
        for encoding in preprocessor.categorical:
            slots = range(start, start + len(encoding.categories))
            bundles += [
                slots[offset : offset + n_bins - 1]
                for offset in range(0, len(slots), n_bins - 1)
            ]
            start = slots.stop
        return cls(
            [dist.edges(n_bins) for dist in distributions[: len(preprocessor.numeric)]],
            bundles,
            n_bins,
        )

    @property
    def n_columns(self) -> int:
        return len(self.edges) + len(self.bundles)

    @property
    def bin_type(self) -> np.dtype:
        return np.min_scalar_type(self.n_bins - 1)

    def encode(self, x: np.ndarray) -> np.ndarray:
        """Convert a feature matrix to bin indices."""
        category_bins = [
            np.arange(1, len(slots) + 1) @ x[slots.start : slots.stop]
            for slots in self.bundles
        ]
        return np.vstack([assign_bins(x, self.edges), *category_bins])

    def decode(
        self, columns: np.ndarray, split_bins: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each split on a binned column back to its feature slot and threshold."""
        slots = np.zeros((self.n_columns, self.n_bins), int)
        thresholds = np.zeros((self.n_columns, self.n_bins))
        for column, edges in enumerate(self.edges):
            slots[column], thresholds[column, 1 : len(edges) + 1] = column, edges
        for column, bundle in enumerate(self.bundles, len(self.edges)):
            slots[column, 1 : len(bundle) + 1], thresholds[column, 1:] = bundle, 0.5
        return slots[columns, split_bins], thresholds[columns, split_bins]
