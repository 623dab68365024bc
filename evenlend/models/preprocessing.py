"""Imputation, scaling and one-hot encoding, fitted on training rows and applied to any DataFrame."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    isnull,
    lit,
    transform,
)

from evenlend.functions.rowwise import row_count_if
from evenlend.functions.values import sum_terms, present, quote_identifier
from evenlend.operators.quantiles import (
    ColumnSummary,
    unpivot_to_series,
    summarize_series,
)
from evenlend.runtime import collect_bounded, run_concurrently, create_small_df

# A column with higher cardinality is likely free text or an identifier, and unsuitable for one-hot encoding.
MAX_CATEGORIES = 20_000

PARAMETER_SCHEMA = "feature string, slot int, fill_value double, center double, spread double, is_fill boolean"


@dataclass(frozen=True)
class Scaling:
    """Imputation and scaling parameters for a numeric column. The defaults leave non-missing values unchanged."""

    column: str
    fill_value: float = 0.0
    center: float = 0.0
    spread: float = 1.0

    @classmethod
    def from_summary(cls, column: str, summary: ColumnSummary, n_rows: int) -> Scaling:
        """Fit median imputation and standardization, deriving the imputed column's moments from the observed ones."""
        (median,) = summary.quantiles
        missing_rate = 1 - summary.n / n_rows
        shift = median - summary.mean
        variance = (
            summary.squares / n_rows + missing_rate * (1 - missing_rate) * shift**2
        )
        return cls(
            column,
            median,
            summary.mean + missing_rate * shift,
            math.sqrt(variance) or 1.0,
        )

    def centered(self) -> Column:
        """Return the imputed value minus the center."""
        imputed_sql = f"nanvl(coalesce(double({quote_identifier(self.column)}), {self.fill_value}D), {self.fill_value}D)"
        return expr(f"{imputed_sql} - ({self.center}D)")

    def scaled(self) -> Column:
        """Return the imputed and scaled value."""
        return self.centered() / self.spread


@dataclass(frozen=True)
class Encoding:
    """One-hot encoding parameters for a column: its categories in slot order and the fill value for nulls."""

    column: str
    categories: tuple[str, ...]
    fill_value: str

    @classmethod
    def from_counts(cls, column: str, counts: Mapping[str, int]) -> Encoding:
        """Fit an encoding that imputes the most frequent category. Ties go to the first in sort order."""
        categories = tuple(sorted(counts))
        return cls(column, categories, max(categories, key=counts.get))

    def is_unseen(self) -> Column:
        """Return whether the row has a category that was not seen during fitting."""
        return ~array_contains(lit(list(self.categories)), self._filled())

    def one_hot(self) -> Column:
        """Return the one-hot vector for the row's category."""
        return transform(
            lit(list(self.categories)),
            lambda category: (category == self._filled()).cast("double"),
        )

    def _filled(self) -> Column:
        return coalesce(col(self.column).cast("string"), lit(self.fill_value))


@dataclass(frozen=True)
class Preprocessor:
    """Assembles a row into an imputed feature vector: the scaled numeric columns, then one slot per category."""

    numeric: tuple[Scaling, ...]
    categorical: tuple[Encoding, ...]

    @property
    def features(self) -> tuple[str, ...]:
        """The feature name of each vector slot."""
        return tuple(name for name, *_ in self._parameters())

    def vector(self) -> Column:
        """Return the feature vector as an ``array<double>`` without nulls or NaN."""
        scaled = array(*(scaling.scaled() for scaling in self.numeric)).cast(
            "array<double>"
        )
        return concat(scaled, *(encoding.one_hot() for encoding in self.categorical))

    def unscaled_vector(self) -> Column:
        """Return the feature vector with imputation and encoding applied, but no scaling."""
        impute_only = tuple(
            Scaling(scaling.column, scaling.fill_value) for scaling in self.numeric
        )
        return Preprocessor(impute_only, self.categorical).vector()

    def in_own_units(self, slot: int, values: np.ndarray) -> np.ndarray:
        """Convert a slot's scaled values back to their original units. One-hot slots are returned unchanged."""
        return (
            values * self.numeric[slot].spread + self.numeric[slot].center
            if slot < len(self.numeric)
            else values
        )

    def n_imputed(self) -> Column:
        """Count the imputed inputs in each row."""
        n_missing_numeric = sum_terms(
            isnull(present(scaling.column)).cast("int") for scaling in self.numeric
        )
        return n_missing_numeric + row_count_if(
            [encoding.column for encoding in self.categorical], "IS NULL"
        )

    def n_unseen(self) -> Column:
        """Count the categories in each row that were not seen during fitting."""
        return sum_terms(
            encoding.is_unseen().cast("int") for encoding in self.categorical
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters, one row per slot."""
        rows = [
            (name, slot, *params)
            for slot, (name, *params) in enumerate(self._parameters())
        ]
        return create_small_df(spark, rows, PARAMETER_SCHEMA)

    def _parameters(self) -> list[tuple]:
        numeric_rows = [
            (f"num__{s.column}", s.fill_value, s.center, s.spread, False)
            for s in self.numeric
        ]
        return numeric_rows + [
            (
                f"cat__{encoding.column}_{category}",
                None,
                None,
                None,
                category == encoding.fill_value,
            )
            for encoding in self.categorical
            for category in encoding.categories
        ]

    def to_document(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_document(cls, document: Mapping[str, Any]) -> Preprocessor:
        return cls(
            tuple(Scaling(**spec) for spec in document["numeric"]),
            tuple(
                Encoding(**spec | {"categories": tuple(spec["categories"])})
                for spec in document["categorical"]
            ),
        )


def fit_preprocessors(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    subsets: Sequence[Column] | None = None,
) -> list[Preprocessor]:
    """Fit one preprocessor per row subset, or a single one on all rows by default. All subsets share the same scans.

    Medians are exact. A column that is entirely missing in a subset is omitted from that subset's preprocessor.
    """
    subsets = subsets or [lit(True)]
    subset_sizes, summaries, category_counts = run_concurrently(
        df.sparkSession,
        lambda: df.agg(*map(count_if, subsets)).first(),
        lambda: summarize_series(
            unpivot_to_series(df, numeric, "double", subsets), [0.5]
        ),
        lambda: _count_categories(
            unpivot_to_series(df, categorical, "string", subsets),
            MAX_CATEGORIES * len(subsets),
        ),
    )

    def get_stats(
        columns: Sequence[str], subset_idx: int, stats: Mapping[int, Any]
    ) -> list[tuple[str, Any]]:
        indexed_columns = enumerate(columns, subset_idx * len(columns))
        return [
            (name, stats[series_id])
            for series_id, name in indexed_columns
            if series_id in stats
        ]

    return [
        Preprocessor(
            tuple(
                Scaling.from_summary(*entry, n_rows)
                for entry in get_stats(numeric, subset_idx, summaries)
            ),
            tuple(
                Encoding.from_counts(*entry)
                for entry in get_stats(categorical, subset_idx, category_counts)
            ),
        )
        for subset_idx, n_rows in enumerate(subset_sizes)
    ]


def _count_categories(df: DataFrame, limit: int) -> dict[int, dict[str, int]]:
    counts = defaultdict(dict)
    for series_id, category, n in collect_bounded(
        df.dropna().groupBy("series", "value").count(), limit, "categories"
    ):
        counts[series_id][category] = n
    return counts


def fill_approximate_medians(
    df: DataFrame, columns: Sequence[str], relative_error: float = 0.0005
) -> DataFrame:
    """Cast the columns to double, impute missing values with single-pass approximate medians and add ``n_imputed``."""
    numeric_df = df.withColumns({name: present(name) for name in columns})
    medians = numeric_df.approxQuantile(list(columns), [0.5], relative_error)
    imputed_cols = {
        name: coalesce(name, lit(median[0]))
        for name, median in zip(columns, medians)
        if median
    }
    return numeric_df.withColumns(
        imputed_cols | {"n_imputed": row_count_if(columns, "IS NULL")}
    )
