"""Helpers for reading tables as streams and running streaming jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from evenlend.runtime import (
    SHUFFLE_PARTITIONS,
    STATE_DEFAULTS,
    configured,
    is_local,
    materialize,
)
from evenlend.sources import files
from evenlend.sources.keyed_table import KeyedTable
from evenlend.sources.tables import SCHEMAS, to_ddl, read_table, table_path

MAX_ROWS_PER_FEED_FILE = 50_000
MAX_BATCH_BYTES_PER_CORE = 128 * 2**20


def read_parquet_stream(
    spark: SparkSession, path: str, table: str, bytes_per_batch: int
) -> DataFrame:
    """Stream existing and new Parquet files from a directory, using the table's declared schema."""
    return (
        spark.readStream.schema(to_ddl(SCHEMAS[table]))
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(path)
    )


def read_table_stream(
    spark: SparkSession, data_dir: str, table: str, job_dir: str, n_batches: int
) -> DataFrame:
    """Stream a table's backlog in about ``n_batches`` micro-batches, or more if they would exceed the size limit.

    A directory is streamed in place, so later runs pick up only new files. A single file cannot be a streaming
    source, so its rows are first staged in the job directory.
    """
    path = table_path(data_dir, table)
    if not files.is_folder(spark, path):
        path = f"{job_dir}/deliveries/{table}"
        _stage_new_rows(read_table(spark, data_dir, table), path, n_batches)
    max_bytes = MAX_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return read_parquet_stream(
        spark,
        path,
        table,
        min(files.total_bytes(spark, path) // n_batches + 1, max_bytes),
    )


def _stage_new_rows(df: DataFrame, path: str, n_batches: int) -> None:
    """Stage a file's rows in their stored order on the first run, then append only new rows when the file changes.

    Raises ValueError if staged rows have been removed from the source, because a stream cannot retract them.
    """
    spark = df.sparkSession
    fingerprint_path = f"{path}.json"
    fingerprint = files.fingerprint_files(spark, df.inputFiles())
    if (
        files.exists(spark, fingerprint_path)
        and files.read_document(spark, fingerprint_path) == fingerprint
    ):
        return
    if files.exists(spark, path):
        staged_df = spark.read.schema(df.schema).parquet(path)
        if not staged_df.exceptAll(df).isEmpty():
            raise ValueError(
                f"rows that were delivered to {path} have left their table; start a new output folder"
            )
        df = materialize(df.exceptAll(staged_df))
    rows_per_file = min(math.ceil(df.count() / n_batches), MAX_ROWS_PER_FEED_FILE)
    df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(path)
    files.write_document(spark, fingerprint_path, fingerprint)


def deduplicate_within_partitions(stream: DataFrame, key: str) -> DataFrame:
    """Drop duplicate keys within each Arrow batch, since streaming deduplication has no map-side step.

    This removes most duplicates before the shuffle, so a heavily redelivered key does not overload a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key, however late duplicates arrive. Retains one small state entry per key."""
    return deduplicate_within_partitions(stream, key).dropDuplicates([key])


def append_to_parquet(stream: DataFrame, path: str, job_dir: str) -> DataStreamWriter:
    """Append every row exactly once to a Parquet table."""
    return stream.writeStream.format("parquet").options(
        path=path, checkpointLocation=f"{job_dir}/checkpoint"
    )


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, str], None], job_dir: str
) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch of new or updated rows and a batch name that is stable across replays."""
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{job_dir}/checkpoint"
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: handler(batch_df, f"batch {batch_id}")
    )


def upsert_into(
    stream: DataFrame,
    table: KeyedTable,
    job_dir: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Apply ``transform`` to the updated rows of a streaming aggregation and upsert them into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        if not table.upsert(transform(batch_df), batch_name):
            # A replayed batch must still be evaluated, or the query's state store would not advance.
            batch_df.write.format("noop").mode("append").save()

    return for_each_batch(stream, upsert_batch, job_dir)


def run_until_caught_up(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all available data, then stop the query. To run continuously, call ``writer.start()`` instead."""
    settings = {
        name: value
        for name, value in STATE_DEFAULTS.items()
        if spark.conf.get(name, None) is None
    }
    if is_local(spark):
        # Spark keeps a state store per shuffle partition and never coalesces them. Local mode needs only one per core.
        cores = spark.sparkContext.defaultParallelism
        settings[SHUFFLE_PARTITIONS] = min(
            int(spark.conf.get(SHUFFLE_PARTITIONS)), cores
        )
    with configured(spark, settings):
        query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
