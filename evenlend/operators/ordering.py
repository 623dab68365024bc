"""Running totals and ranks over groups of any size.

A window partitioned only by group sends each whole group to one task. These operators split the values into range
buckets of similar size, run windows within each bucket, and add offsets from a small table of bucket totals. The
bucket boundaries (``cuts``) only affect load balancing: results are exact for any boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_first,
    first,
    get,
    lit,
    pmod,
    posexplode,
    rank,
    sort_array,
    struct,
    when,
    xxhash64,
)

from evenlend.functions.values import double_array_literal
from evenlend.runtime import SHUFFLE_PARTITIONS
from evenlend.settings import SEED

# Buckets are hash-partitioned, so several are needed per task to balance the load.
SLICES_PER_TASK = 4
SAMPLES_PER_BUCKET = 40

# Caps the collected sample and the boundaries in a query plan. Beyond this limit, buckets grow and their sorts spill.
MAX_RANGE_BUCKETS = 2**15


def get_range_bucket_count(spark: SparkSession) -> int:
    """Return the number of range buckets needed to keep every shuffle task busy."""
    n_tasks = max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism
    )
    return SLICES_PER_TASK * n_tasks


def compute_range_boundaries(
    df: DataFrame,
    column: str,
    slices: int | None = None,
    min_rows: int = 200,
    max_rows: int = 5_000_000,
) -> list[float]:
    """Compute boundaries that split the column into range buckets of roughly equal size.

    A value too frequent to fit in one bucket becomes a boundary. The requested bucket count, ``slices``, is adjusted
    to keep bucket sizes between ``min_rows`` and ``max_rows``. As with ``repartitionByRange``, the boundaries come
    from a fixed number of randomly sampled values per bucket.
    """
    n_rows = df.count()
    slices = max(
        min(slices or get_range_bucket_count(df.sparkSession), n_rows // min_rows),
        n_rows // max_rows + 1,
    )
    n_samples = SAMPLES_PER_BUCKET * min(slices, MAX_RANGE_BUCKETS)
    sample_df = (
        df.select(col(column).cast("double"))
        .sample(n_samples / max(n_rows, n_samples), SEED)
        .dropna()
    )
    sorted_samples = np.sort(sample_df.toArrow()[0].to_numpy())
    return np.unique(sorted_samples[SAMPLES_PER_BUCKET::SAMPLES_PER_BUCKET]).tolist()


def with_range_bucket(
    df: DataFrame, column: str, cuts: Column, max_cuts: int, output: str
) -> DataFrame:
    """Add each row's range bucket ID, by binary search in a sorted array of at most ``max_cuts`` boundaries.

    IDs follow value order. Each boundary value has its own odd-numbered bucket, and the open intervals around the
    boundaries are even-numbered. All rows in an odd bucket are therefore tied and can be spread across many tasks.
    """
    value = col(column).cast("double")
    index = col(output)
    df = df.withColumn(output, lit(0))
    for power in reversed(range(max_cuts.bit_length())):
        stride = 1 << power
        df = df.withColumn(
            output,
            index + when(get(cuts, index + (stride - 1)) <= value, stride).otherwise(0),
        )
    return df.withColumn(
        output, 2 * index - when(get(cuts, index - 1) == value, 1).otherwise(0)
    )


def tie_salt(bucket_id: Column, row_key: Column, n_salts: int | Column) -> Column:
    """Return a salt that spreads the tied rows of an odd bucket across tasks. The salt is 0 in even buckets."""
    return pmod(xxhash64(row_key), lit(n_salts)) * (bucket_id % 2)


def with_running_totals(
    df: DataFrame,
    order_col: str,
    measures: Mapping[str, Column],
    by: Sequence[str],
    cuts: Sequence[float],
    descending: bool = False,
) -> DataFrame:
    """Add the inclusive cumulative sum ``running_<name>`` and the group total ``total_<name>`` for each measure.

    ``order_col`` must be non-null and unique within a group, so aggregate ties first. Get ``cuts`` from
    ``compute_range_boundaries``; pass an empty sequence only if every group is known to be small.
    """
    direction = desc_nulls_first if descending else asc_nulls_first
    bucket_keys = ["_slice", *by]
    running_cols = {name: f"running_{name}" for name in measures}
    bucketed_df = with_range_bucket(
        df, order_col, double_array_literal(cuts), len(cuts), "_slice"
    )
    bucketed_df = bucketed_df.withColumns(
        {running_cols[name]: measure for name, measure in measures.items()}
    )

    # Prepend an offset row to each bucket, holding the sum of the group's preceding buckets.
    group_window = Window.partitionBy(*by).orderBy(direction("_slice"))
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(*(F.sum(column).alias(column) for column in running_cols.values()))
        .withColumns(
            {
                column: F.sum(column).over(preceding_window)
                for column in running_cols.values()
            }
            | {
                f"total_{name}": F.sum(column).over(full_window)
                for name, column in running_cols.items()
            }
        )
    )
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(direction(order_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumns(
            {
                column: F.sum(column).over(running_window)
                for column in running_cols.values()
            }
            | {
                f"total_{name}": first(f"total_{name}").over(running_window)
                for name in running_cols
            }
        )
        .where(col(order_col).isNotNull())
        .drop("_slice")
    )


def with_mean_ranks(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], row_key: str
) -> DataFrame:
    """Add ``<column>_rank`` for each non-null column, ascending from 1 per group. Ties get their average rank."""
    n_salts = get_range_bucket_count(df.sparkSession)
    bucket_id = col("_slice")
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(bucket_id)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A struct join key makes the join null-safe on the group columns.
    join_key = struct(bucket_id, *by).alias("_piece")

    ranked_df = df
    for column in columns:
        cuts = compute_range_boundaries(df, column)
        bucket_sizes_df = (
            with_range_bucket(
                df, column, double_array_literal(cuts), len(cuts), "_slice"
            )
            .groupBy(bucket_id, *by)
            .agg(count("*").alias("_size"))
            .select(
                join_key,
                "_size",
                coalesce(F.sum("_size").over(preceding_window), lit(0)).alias(
                    "_before"
                ),
            )
        )
        rank_window = Window.partitionBy(bucket_id, "_salt", *by).orderBy(column)
        local_rank = when(bucket_id % 2 == 1, (col("_size") + 1) / 2).otherwise(
            col("_inside")
        )
        ranked_df = (
            with_range_bucket(
                ranked_df, column, double_array_literal(cuts), len(cuts), "_slice"
            )
            .withColumn("_salt", tie_salt(bucket_id, col(row_key), n_salts))
            .select(
                "*",
                join_key,
                ((count("*").over(rank_window) + rank().over(rank_window)) / 2).alias(
                    "_inside"
                ),
            )
            .join(bucket_sizes_df, "_piece")
            .select(
                *ranked_df.columns,
                (col("_before") + local_rank).alias(f"{column}_rank"),
            )
        )
    return ranked_df


def get_top_k(
    df: DataFrame, sort_keys: Sequence[Column], k: int | None = None
) -> DataFrame:
    """Return the first ``k`` rows in ascending ``sort_keys`` order, with a 1-based ``rank_no``.

    Each task keeps only its local top ``k``. Omit ``k`` only for a fixed-size table, such as one with a row per column.
    """
    aliased_keys = [
        key.alias(f"_order{position}") for position, key in enumerate(sort_keys)
    ]
    top_df = df if k is None else df.orderBy(*sort_keys).limit(k)
    sorted_df = top_df.agg(
        sort_array(collect_list(struct(*aliased_keys, *df.columns))).alias("_rows")
    )
    return sorted_df.select(posexplode("_rows").alias("_position", "_row")).select(
        *(col("_row")[name].alias(name) for name in df.columns),
        (col("_position") + 1).alias("rank_no"),
    )


def get_top_k_per_group(
    df: DataFrame, by: Sequence[str], sort_keys: Sequence[Column], k: int, rank_col: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1.

    Spark applies a rank limit of up to 1,000 before the shuffle, so a skewed group shuffles only ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*sort_keys))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)
