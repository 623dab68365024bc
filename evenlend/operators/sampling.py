"""Deterministic samples, splits and folds. Assignment depends on the row key, never on row order or partitioning."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from evenlend.functions.draws import random_bits, uniform
from evenlend.functions.values import sum_terms
from evenlend.operators.selection import compute_coarse_buckets, find_order_statistics
from evenlend.settings import SEED, TEST_SHARE

ClassSizes = Mapping[int, int]
SplitSizes = dict[int, list[int]]


def bernoulli_sample(
    df: DataFrame, key: str, fraction: float, seed: int | Column = SEED
) -> DataFrame:
    """Sample each row with probability ``fraction``. Pass a Column as ``seed`` for independent draws per stratum."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"the sampling fraction must lie between 0 and 1, not {fraction}"
        )
    return df if fraction == 1 else df.where(uniform("sample", seed, key) < fraction)


def fixed_size_sample(
    df: DataFrame, key: str, size: int, name: str = "sample", seed: int = SEED
) -> DataFrame:
    """Sample exactly ``size`` rows, or all rows if there are fewer. Samples with different names are independent."""
    return df.orderBy(random_bits(name, seed, key), key).limit(size)


def stratified_holdout_flag(
    df: DataFrame,
    key: str,
    label: str,
    test_fraction: Fraction = TEST_SHARE,
    seed: int = SEED,
) -> Column:
    """Flag exactly ``ceil(n * test_fraction)`` rows of ``df`` as the test set, allocated proportionally by class."""

    def compute_holdout_sizes(class_sizes: ClassSizes) -> SplitSizes:
        n = sum(class_sizes.values())
        n_test = math.ceil(n * test_fraction)
        test_sizes = {y: size * n_test // n for y, size in class_sizes.items()}
        classes_by_remainder = sorted(
            class_sizes, key=lambda y: -(class_sizes[y] * n_test % n)
        )
        for y in classes_by_remainder[: n_test - sum(test_sizes.values())]:
            test_sizes[y] += 1
        return {
            y: [test_sizes[y], size - test_sizes[y]] for y, size in class_sizes.items()
        }

    return (
        _assign_stratified_splits(
            df, random_bits("split", seed, key), label, compute_holdout_sizes
        )
        == 0
    )


def assign_stratified_folds(
    df: DataFrame, key: str, label: str, n_folds: int = 5, seed: int = SEED
) -> Column:
    """Assign each row of ``df`` a 0-based fold index. Fold sizes differ by at most 1, overall and within each class."""
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")

    def compute_fold_sizes(class_sizes: ClassSizes) -> SplitSizes:
        # Distribute remainder rows round-robin, continuing from the fold where the previous class stopped.
        offsets = accumulate(class_sizes.values(), initial=0)
        return {
            y: [
                size // n_folds + ((fold - offset) % n_folds < size % n_folds)
                for fold in range(n_folds)
            ]
            for (y, size), offset in zip(class_sizes.items(), offsets)
        }

    return _assign_stratified_splits(
        df, random_bits("folds", seed, key), label, compute_fold_sizes
    )


def _assign_stratified_splits(
    df: DataFrame,
    sort_key: Column,
    label: str,
    split_sizes_fn: Callable[[ClassSizes], SplitSizes],
) -> Column:
    """Assign each row a split index, dividing each class into the given sizes in random ``sort_key`` order.

    Only the sort key at each split boundary is looked up, so rows are never sorted or shuffled, and the result is a
    simple comparison against those boundaries. Labels must be non-null integers.
    """
    series_df = df.select(col(label).alias("series"), sort_key.alias("value"))
    buckets = compute_coarse_buckets(series_df)
    class_sizes = {y: int(stats["n"].sum()) for y, stats in buckets.items()}
    split_starts = [
        (y, position)
        for y, split_sizes in split_sizes_fn(class_sizes).items()
        for position in accumulate(split_sizes[:-1])
        if position < class_sizes[y]
    ]
    boundaries = find_order_statistics(series_df, buckets, split_starts)
    return sum_terms(
        ((col(label) == y) & (sort_key >= boundaries[y, position])).cast("int")
        for y, position in split_starts
    )
