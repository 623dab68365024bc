"""Logistic scorecard model, with log-odds linear in the features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from evenlend.functions.values import sum_terms
from evenlend.models.matrices import sigmoid
from evenlend.models.preprocessing import Scaling
from evenlend.runtime import collect_bounded, create_small_df
from evenlend.sources.tables import SCHEMAS, to_ddl

INTERCEPT = "intercept"
MAX_TERMS = 100_000

# Features derived from huge amounts can overflow. Clipping to this bound stops opposite-sign terms summing to NaN.
MAX_INPUT = 1e150


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per scaled input. ``objective`` is set on models fitted by this package."""

    intercept: float
    inputs: tuple[Scaling, ...]
    coefficients: tuple[float, ...]
    objective: float | None = None

    table_name = "linear_terms"

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(scaling.column for scaling in self.inputs)

    @property
    def base_value(self) -> float:
        """The log-odds of a record whose contributions are all 0."""
        return self.intercept

    def centered_on(self, means: Sequence[float]) -> LinearModel:
        """Return an equivalent model whose contributions are relative to ``means``, given in scaled units."""
        input_means = zip(self.inputs, means, strict=True)
        inputs = tuple(
            replace(scaling, center=scaling.center + mean * scaling.spread)
            for scaling, mean in input_means
        )
        return replace(
            self,
            intercept=self.intercept + float(np.dot(self.coefficients, means)),
            inputs=inputs,
        )

    def margin_column(self) -> Column:
        """Return an expression that computes the log-odds from the feature columns."""
        terms = (
            scaling.centered() * (coef / scaling.spread)
            for scaling, coef in zip(self.inputs, self.coefficients)
        )
        return self.intercept + sum_terms(terms)

    def contributions(self, x: np.ndarray) -> np.ndarray:
        """Return each feature's contribution to the log-odds."""
        terms = [
            coef
            * (np.where(np.isnan(values), scaling.fill_value, values) - scaling.center)
            / scaling.spread
            for coef, scaling, values in zip(
                self.coefficients, self.inputs, x.clip(-MAX_INPUT, MAX_INPUT)
            )
        ]
        return np.reshape(terms, x.shape)

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.intercept + self.contributions(x).sum(axis=0))

    def table(self, spark: SparkSession) -> DataFrame:
        terms = [
            (*astuple(scaling), coef)
            for scaling, coef in zip(self.inputs, self.coefficients)
        ]
        return create_small_df(
            spark,
            [(INTERCEPT, 1.0, 0.0, 1.0, self.intercept), *terms],
            to_ddl(SCHEMAS[self.table_name]),
        )

    @classmethod
    def from_table(
        cls, terms_df: DataFrame, features: Sequence[str] | None = None
    ) -> LinearModel:
        """Load a model from a table of terms, ordered by ``features`` if given and by name otherwise."""
        rows = {
            row.feature: row
            for row in collect_bounded(terms_df, MAX_TERMS, "linear terms")
        }
        intercept = rows.pop(INTERCEPT).coefficient
        ordered_rows = [rows[name] for name in features or sorted(rows)]
        inputs = tuple(
            Scaling(row.feature, row.fill_value, row.center, row.spread)
            for row in ordered_rows
        )
        return cls(intercept, inputs, tuple(row.coefficient for row in ordered_rows))
