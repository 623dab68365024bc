"""Exact, linearly interpolated quantiles, computed without collecting a group's values in one task or on the driver."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    expr,
    floor,
    lit,
    posexplode,
    var_pop,
    when,
)

from evenlend.functions.values import quote_identifier
from evenlend.operators.ordering import compute_range_boundaries, with_running_totals
from evenlend.operators.selection import compute_coarse_buckets, find_order_statistics

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def compute_group_quantiles(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    probabilities: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return one row per group that has non-missing values, with a quantile column for each named probability.

    Supports many groups and skewed group sizes.
    """

    def build_quantile_expr(p: float) -> Column:
        position = p * (col("total_n") - 1)
        running_count = col("running_n")
        lower = F.min(when(running_count > floor(position), col(column)))
        upper = F.min(when(running_count > ceil(position), col(column)))
        return lower + (upper - lower) * F.max(position - floor(position))

    values_df = df.dropna(subset=column)
    counts_df = values_df.groupBy(*by, column).agg(count("*").alias("n"))
    cumulative_df = with_running_totals(
        counts_df,
        column,
        {"n": col("n")},
        by,
        compute_range_boundaries(values_df, column),
    )
    return cumulative_df.groupBy(*by).agg(
        *(build_quantile_expr(p).alias(name) for name, p in probabilities.items())
    )


def unpivot_to_series(
    df: DataFrame,
    columns: Sequence[str],
    dtype: str = "double",
    subsets: Sequence[Column] | None = None,
) -> DataFrame:
    """Unpivot to ``(series, value)`` rows, keeping missing values. The series ID is the column's index in ``columns``.

    With ``subsets``, a row is emitted for each subset it matches, and subset k's IDs start at ``k * len(columns)``.
    """
    values = array(
        *(expr(f"CAST({quote_identifier(name)} AS {dtype})") for name in columns)
    ).cast(f"array<{dtype}>")
    memberships = posexplode(array(*subsets or [lit(True)])).alias(
        "subset_no", "belongs"
    )
    return (
        df.select(*columns, memberships)
        .where("belongs")
        .select("subset_no", posexplode(values).alias("place", "value"))
        .select(
            (col("subset_no") * len(columns) + col("place")).alias("series"), "value"
        )
    )


@dataclass(frozen=True)
class ColumnSummary:
    """Exact statistics of a column's non-missing values. ``squares`` is their sum of squared deviations."""

    n: int
    mean: float
    squares: float
    lowest: float
    highest: float
    quantiles: tuple[float, ...]

    @classmethod
    def pool(cls, buckets: pd.DataFrame, quantiles: Sequence[float]) -> ColumnSummary:
        """Merge per-bucket moments into a column summary."""
        counts, means = buckets["n"], buckets["mean"]
        n = int(counts.sum())
        min_value = float(buckets["low"].min())
        max_value = float(buckets["high"].max())
        if min_value == max_value:
            return cls(n, min_value, 0.0, min_value, max_value, tuple(quantiles))
        mean = math.fsum(counts * means) / n
        sum_of_squares = math.fsum(counts * (buckets["variance"] + (means - mean) ** 2))
        return cls(n, mean, sum_of_squares, min_value, max_value, tuple(quantiles))


def summarize_series(
    series_df: DataFrame, probabilities: Sequence[float]
) -> dict[int, ColumnSummary]:
    """Summarize each series from ``unpivot_to_series`` that has a non-missing value.

    The quantile for probability p is interpolated at position ``p * (n - 1)``.
    """
    series_df = series_df.dropna(subset="value")
    buckets = compute_coarse_buckets(
        series_df, also=[avg("value").alias("mean"), var_pop("value").alias("variance")]
    )
    series_positions = {
        series: [p * (int(stats["n"].sum()) - 1) for p in probabilities]
        for series, stats in buckets.items()
    }
    targets = {
        (series, round_fn(pos))
        for series, positions in series_positions.items()
        for pos in positions
        for round_fn in (math.floor, math.ceil)
    }
    order_stats = find_order_statistics(series_df, buckets, targets)

    def interpolate(series: int, position: float) -> float:
        lower = order_stats[series, math.floor(position)]
        upper = order_stats[series, math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    return {
        series: ColumnSummary.pool(
            buckets[series], [interpolate(series, position) for position in positions]
        )
        for series, positions in series_positions.items()
    }
