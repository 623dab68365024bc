"""Exact order statistics, computed by iterative histogram refinement instead of sorting.

The first scan counts values in logarithmic buckets to locate the bucket containing each target position. Each later
scan subdivides only those buckets by a factor of 4,096. This takes two or three scans for a million values and about
five for a trillion, and only counts are shuffled.

The input has a ``series`` ID and a ``value``, which must be a double or bigint and never null or NaN. Intended for a
small number of series, such as the columns of a table; for many groups see ``quantiles.compute_group_quantiles``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    log,
    rint,
    signum,
    struct,
)

from evenlend.runtime import fetch_bounded, create_small_df

# A coarse bucket's width is 1/64, or 1.6%, of the magnitude of its values.
BUCKETS_PER_LOG_UNIT = 64
REFINEMENT_BUCKETS = 4_096
MAX_BUCKETS = 10_000_000


class _ValueRange(NamedTuple):
    """An inclusive value range ``[low, high]`` within a series."""

    series: int
    low: float
    high: float


def compute_coarse_buckets(
    series_df: DataFrame, also: Sequence[Column] = ()
) -> dict[int, pd.DataFrame]:
    """Return each series' non-empty logarithmic buckets in value order.

    Each bucket has ``n``, ``low``, ``high`` and any extra aggregates given in ``also``.
    """
    bucket_keys = [
        signum("value"),
        rint(log(F.abs(col("value").cast("double"))) * BUCKETS_PER_LOG_UNIT),
    ]
    return _collect_bucket_stats(series_df, "series", bucket_keys, also)


def find_order_statistics(
    series_df: DataFrame,
    buckets: Mapping[int, pd.DataFrame],
    targets: Iterable[tuple[int, int]],
) -> dict[tuple[int, int], float]:
    """Find the value at each 0-based ``(series, position)`` target. Get ``buckets`` from ``compute_coarse_buckets``."""
    candidates = {
        (series, position): _narrow_range(series, buckets[series], position)
        for series, position in targets
    }
    while unresolved_ranges := sorted(
        {bounds for bounds, _ in candidates.values() if bounds.low < bounds.high}
    ):
        refined_buckets = _refine_buckets(series_df, unresolved_ranges)
        for target, (bounds, position) in candidates.items():
            if bounds in refined_buckets:
                candidates[target] = _narrow_range(
                    bounds.series, refined_buckets[bounds], position
                )
    return {target: bounds.low for target, (bounds, _) in candidates.items()}


def _narrow_range(
    series: int, buckets: pd.DataFrame, position: int
) -> tuple[_ValueRange, int]:
    """Return the narrowest known value range for ``position`` and the position's offset within its bucket."""
    cumulative_counts = buckets["n"].to_numpy().cumsum()
    bucket_index = cumulative_counts.searchsorted(position, "right")
    n, low, high = (
        buckets[name].iat[bucket_index].item() for name in ("n", "low", "high")
    )
    offset = position - int(cumulative_counts[bucket_index]) + n
    return (
        _ValueRange(
            series, high if offset == n - 1 else low, low if offset == 0 else high
        ),
        offset,
    )


def _refine_buckets(
    series_df: DataFrame, ranges: Sequence[_ValueRange]
) -> dict[_ValueRange, pd.DataFrame]:
    dtype = dict(series_df.dtypes)["value"]
    range_rows = [(range_no, *bounds) for range_no, bounds in enumerate(ranges)]
    ranges_df = create_small_df(
        series_df.sparkSession,
        range_rows,
        f"range_no int, series int, low {dtype}, high {dtype}",
    )
    value = col("value")
    low = col("low")
    high = col("high")
    # Safe to broadcast: there is at most one range per target position.
    in_range_df = series_df.join(broadcast(ranges_df), "series").where(
        value.between(low, high)
    )
    buckets_by_range = _collect_bucket_stats(
        in_range_df,
        "range_no",
        [floor((value - low) / (high - low) * REFINEMENT_BUCKETS)],
    )
    return {ranges[range_no]: buckets for range_no, buckets in buckets_by_range.items()}


def _collect_bucket_stats(
    series_df: DataFrame,
    group_col: str,
    bucket_keys: Sequence[Column],
    also: Sequence[Column] = (),
) -> dict[int, pd.DataFrame]:
    agg_exprs = [
        count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        *also,
    ]
    stats_df = (
        series_df.groupBy(group_col, *bucket_keys)
        .agg(struct(*agg_exprs).alias("bucket"))
        .select(group_col, "bucket.*")
    )
    sorted_stats = (
        fetch_bounded(stats_df, MAX_BUCKETS, "buckets")
        .to_pandas()
        .sort_values([group_col, "low"])
    )
    return {
        int(group_id): buckets for group_id, buckets in sorted_stats.groupby(group_col)
    }
