"""Spark session setup and utilities for running jobs safely on a cluster."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

logger = logging.getLogger(__name__)

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# The streaming jobs accept arbitrarily late data, so their state is unbounded and must be stored off-heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SESSION_DEFAULTS = {
    **STATE_DEFAULTS,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile larger methods, and whole-stage codegen for a wide projection can exceed this size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a session with this library's defaults. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("evenlend").config(
        map={**SESSION_DEFAULTS, **(conf or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and not spark.sparkContext.getConf().contains(
        SHUFFLE_PARTITIONS
    ):
        spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, Any]) -> Iterator[None]:
    """Override session configuration inside a ``with`` block and restore it on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir:
        if urlsplit(checkpoint_dir).path.rstrip("/") + "/" not in (
            sc.getCheckpointDir() or ""
        ):
            sc.setCheckpointDir(checkpoint_dir)
        return checkpoint_dir.rstrip("/")
    if sc.getCheckpointDir() is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="evenlend-"))
    return sc.getCheckpointDir()


def get_job_dir(spark: SparkSession, job_name: str) -> str:
    """Return the parent directory for this application's runs of a job that have no explicit output directory."""
    return f"{get_checkpoint_dir(spark)}/evenlend/{spark.sparkContext.applicationId}/{job_name}"


def resolve_output_dir(
    spark: SparkSession, job_name: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, otherwise a new timestamped path that sorts after those of earlier runs."""
    if output_dir:
        return output_dir.rstrip("/")
    run_dir = f"{get_job_dir(spark, job_name)}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"
    logger.info("The outputs of %s go to %s", job_name, run_dir)
    return run_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, truncating its lineage. The result survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def collect_bounded(df: DataFrame, limit: int, what: str) -> list[Row]:
    """Collect all rows to the driver. Raise ``ValueError`` instead of truncating if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {what}")
    return rows


def fetch_bounded(df: DataFrame, limit: int, what: str) -> pa.Table:
    """Like ``collect_bounded``, but return an Arrow table."""
    table = df.limit(limit + 1).toArrow()
    if len(table) > limit:
        raise ValueError(f"expected at most {limit:,} {what}")
    return table


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small set of in-memory rows, such as fitted parameters."""
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [()] * len(struct)
    return spark.createDataFrame(
        pa.table([list(column) for column in columns], to_arrow_schema(struct)), struct
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` for expensive per-row work, but only if its input files would leave most cores idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if not 0 < len(df.inputFiles()) < parallelism:
        return df
    non_empty_partitions = df.select(spark_partition_id()).distinct().head(parallelism)
    return (
        df
        if 2 * len(non_empty_partitions) >= parallelism
        else df.repartition(parallelism)
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Submit the Spark jobs of independent steps concurrently and return the results in input order."""
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
