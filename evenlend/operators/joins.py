"""Join helpers for inputs whose size and key skew are not known in advance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

from evenlend.runtime import collect_bounded, materialize

MAX_BROADCAST_BYTES = 32 * 2**20
LOOKUP_SALTS = 32


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left-join a lookup table that has one row per key, using null-safe key equality.

    The lookup table is broadcast if its estimated size is within ``max_broadcast_bytes``. Otherwise a salted shuffle
    join is used, because a single hot key may account for a large fraction of the rows.
    """
    lookup_df = materialize(
        lookup_df.withColumn("_key", struct(*join_keys)).drop(*join_keys)
    )
    estimated_bytes = (
        lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    keyed_df = df.withColumn("_key", struct(*join_keys))
    if estimated_bytes <= max_broadcast_bytes:
        return keyed_df.join(broadcast(lookup_df), "_key", "left").drop("_key")

    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), lit(LOOKUP_SALTS - 1)))
    )
    salted_df = keyed_df.withColumn(
        "_salt", pmod(F.hash(*df.columns), lit(LOOKUP_SALTS))
    )
    return salted_df.join(replicated_df, ["_key", "_salt"], "left").drop(
        "_key", "_salt"
    )


def hot_keys(
    df: DataFrame, key: str, min_fraction: float = 0.01, min_rows: int = 1_000
) -> list:
    """Return the keys whose row count exceeds both ``min_fraction`` of all rows and ``min_rows``.

    At most ``1 / min_fraction`` keys can qualify.
    """
    hot_keys_df = (
        df.groupBy(key)
        .count()
        .where(col("count") > max(min_fraction * df.count(), min_rows))
    )
    return sorted(
        row[key]
        for row in collect_bounded(hot_keys_df, int(1 / min_fraction), "hot keys")
    )
