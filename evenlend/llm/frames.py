"""DataFrame utilities for corpus-sized tables: compressed intermediate storage and joins on skewed keys."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from evenlend.operators.joins import look_up
from evenlend.operators.ordering import compute_range_boundaries, with_running_totals
from evenlend.runtime import (
    SHUFFLE_PARTITIONS,
    configured,
    materialize,
    resolve_output_dir,
)

# Delete a write's shuffle files as soon as it finishes instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A single row can be several megabytes, so Parquet must check its buffer sizes from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.page.size.row.check.min": "1",
}

# Spark's default limit, hard-coded because a table must be read with the bucket count it was written with.
MAX_BUCKETS = 100_000


def write_table(df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``df`` as compressed Parquet and read it back. ``output_dir`` must not already exist."""
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_PARQUET_OPTIONS).parquet(output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir)


def store(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as a new compressed table in the shared directory, so it survives executor loss."""
    return write_table(df, resolve_output_dir(df.sparkSession, name))


@contextmanager
def store_briefly(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``store``, but the new table is deleted at the end of the ``with`` block."""
    spark = df.sparkSession
    output_dir = resolve_output_dir(spark, name)
    try:
        yield write_table(df, output_dir)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(output_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def write_bucketed(
    df: DataFrame, output_dir: str, key: str, n_buckets: int
) -> DataFrame:
    """Like ``write_table``, but bucketed by ``key`` so that grouping or joining on it avoids a shuffle."""
    writer = (
        df.write.format("parquet")
        .options(**_PARQUET_OPTIONS)
        .bucketBy(min(n_buckets, MAX_BUCKETS), key)
    )
    with configured(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return _load_external_table(
            df.sparkSession,
            output_dir,
            lambda table, path: writer.saveAsTable(table, path=path),
        )


def read_bucketed(
    spark: SparkSession, table_dir: str, schema: str, key: str, n_buckets: int
) -> DataFrame:
    """Read a table written by ``write_bucketed`` in any session. ``key`` and ``n_buckets`` must match the write."""
    ddl = f"({schema}) USING parquet CLUSTERED BY ({key}) INTO {min(n_buckets, MAX_BUCKETS)} BUCKETS"
    return _load_external_table(
        spark,
        table_dir,
        lambda table, path: spark.sql(
            f"CREATE TABLE {table} {ddl} LOCATION {{path}}", path=path
        ),
    )


def _load_external_table(
    spark: SparkSession, table_dir: str, create_table: Callable[[str, str], object]
) -> DataFrame:
    """Load a table through a temporary catalog entry, since Spark only reads bucketing metadata from the catalog."""
    table = f"evenlend_{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(table_dir)
    # Qualify the path, as the catalog resolves relative paths against the warehouse directory.
    create_table(
        table,
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString(),
    )
    df = spark.table(table)
    # Dropping an external table removes its catalog entry but keeps the data files.
    spark.sql(f"DROP TABLE {table}")
    return df


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join on a potentially skewed key, distributing ``skewed_df`` across tasks with a salt hashed from ``spread_by``.

    Rows of ``lookup_df`` are replicated only for the salts that occur with their key, so rare keys add no overhead.
    """
    n_salts = int(skewed_df.sparkSession.conf.get(SHUFFLE_PARTITIONS))
    salted_df = skewed_df.withColumn("_salt", hash_bucket(n_salts, spread_by))
    replicated_df = lookup_df.join(
        salted_df.select(join_key, "_salt").distinct(), join_key
    )
    # Repartition explicitly, or Spark could reuse the replicated side's existing partitioning on the join key alone.
    return salted_df.join(
        replicated_df.repartition(join_key, "_salt"), [join_key, "_salt"], how
    ).drop("_salt")


def with_prefix_sum(
    df: DataFrame,
    partition_col: str,
    value: Column,
    by: Sequence[str] = (),
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add ``earlier``: the sum of ``value`` over rows in the same group with a smaller ``partition_col``.

    Pass ``counted`` to compute the sums from a DataFrame that has the same rows but is cheaper to read.
    """
    sizes = materialize(
        (df if counted is None else counted)
        .groupBy(*by, partition_col)
        .agg(F.sum(value).alias("size"))
    )
    totals = with_running_totals(
        sizes,
        partition_col,
        {"size": col("size")},
        by,
        compute_range_boundaries(sizes, partition_col),
    )
    prefix_sum = (col("running_size") - col("size")).alias("earlier")
    return look_up(
        df, totals.select(*by, partition_col, prefix_sum), [*by, partition_col]
    )


def hash_bucket(n_buckets: int | Column, *columns: Column | str) -> Column:
    """Hash the columns to a deterministic bucket id in ``[0, n_buckets)``."""
    return pmod(xxhash64(*columns), lit(n_buckets))


def choose_num_partitions(
    spark: SparkSession, total_size: int, max_partition_size: int
) -> int:
    """Return a partition count large enough to stay within ``max_partition_size`` and use every core."""
    return max(
        math.ceil(total_size / max_partition_size),
        spark.sparkContext.defaultParallelism,
    )


def total_text_bytes(df: DataFrame) -> int:
    """Return the total size of the ``text`` column in bytes."""
    return df.agg(F.sum(octet_length("text"))).first()[0] or 0
