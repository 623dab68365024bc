"""Missing-value handling and safe arithmetic. NaN is treated as null throughout the library."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, expr, lit, split, try_divide


def quote_identifier(column: str) -> str:
    """Quote and escape a column name for use in SQL."""
    return "`" + column.replace("`", "``") + "`"


def present(column: str) -> Column:
    """Cast a numeric or boolean column to double, converting NaN to null."""
    return expr(f"nanvl(double({quote_identifier(column)}), NULL)")


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return df.withColumns(
        {
            name: present(name)
            for name, dtype in df.dtypes
            if dtype in ("double", "float")
        }
    )


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def sum_terms(terms: Iterable[Column]) -> Column:
    """Sum the terms from left to right, returning 0 if there are none."""
    terms = list(terms)
    return reduce(operator.add, terms) if terms else lit(0)


def double_array_literal(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal. Values are sent as one string to avoid a Py4J call per element."""
    serialized = ",".join(repr(float(value)) for value in values)
    return (split(lit(serialized), ",") if serialized else array()).cast(
        "array<double>"
    )
