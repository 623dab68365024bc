"""Row-wise statistics across multiple columns, ignoring nulls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, sqrt, try_divide, when

from evenlend.functions.values import sum_terms, quote_identifier


def _sum_columns(columns: Sequence[str], template: str) -> Column:
    """Substitute each column for ``{}`` in a SQL template and sum the resulting expressions."""
    return expr(
        " + ".join(template.format(quote_identifier(name)) for name in columns) or "0"
    )


def row_count_if(columns: Sequence[str], condition: str) -> Column:
    """Count the columns that satisfy a SQL condition such as ``> 0``. The result is never null."""
    return _sum_columns(columns, f"if({{}} {condition}, 1, 0)")


def row_mean(columns: Sequence[str]) -> Column:
    """Return the mean of the non-null values, or null if there are none."""
    return try_divide(
        _sum_columns(columns, "coalesce({}, 0D)"), row_count_if(columns, "IS NOT NULL")
    )


def row_stddev(columns: Sequence[str], mean: Column) -> Column:
    """Return the sample standard deviation around ``mean``, or null if fewer than two values are non-null."""
    sum_of_squares = sum_terms(
        coalesce((col(name) - mean) ** 2, lit(0.0)) for name in columns
    )
    count = row_count_if(columns, "IS NOT NULL")
    return when(count > 1, sqrt(try_divide(sum_of_squares, count - 1)))
