"""Deterministic pseudorandom values derived from a row's key.

``rand(seed)`` depends on partitioning and can change when a task is retried. These functions hash the key instead,
so a row gets the same value on every run. Different ``salt`` strings produce independent draws.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    cos,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)


def random_bits(salt: str, seed: int | Column, *key: Column | str) -> Column:
    """Hash the key to 64 pseudorandom bits. For a single bigint key this is a permutation, with no collisions."""
    return xxhash64(lit(salt), lit(seed).cast("long"), *key)


def uniform(salt: str, seed: int | Column, *key: Column | str) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (shiftrightunsigned(random_bits(salt, seed, *key), 12) + 0.5) / 2.0**52


def normal(salt: str, seed: int | Column, *key: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = sqrt(-2 * log(uniform(f"{salt} radius", seed, *key)))
    return radius * cos(math.tau * uniform(f"{salt} angle", seed, *key))


def choice(draw: Column, probabilities: Mapping[str, float]) -> Column:
    """Map a uniform draw to a label according to the given probabilities."""
    *labels, last_label = probabilities
    cutoffs = accumulate(probabilities[label] for label in labels)
    return coalesce(
        *(when(draw < cutoff, label) for label, cutoff in zip(labels, cutoffs)),
        lit(last_label),
    )
