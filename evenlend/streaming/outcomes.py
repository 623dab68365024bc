"""Streaming jobs that join live scores with outcome reports and monitor calibration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    make_interval,
    pmod,
    sequence,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from evenlend.features.requests import (
    deduplicate_requests,
    has_valid_score,
    is_decided,
    get_latest_reports,
)
from evenlend.functions.periods import month_start
from evenlend.operators.metrics import predict
from evenlend.runtime import materialize
from evenlend.sources import files
from evenlend.sources.keyed_table import KeyedTable
from evenlend.sources.tables import to_ddl
from evenlend.streaming.feeds import (
    append_to_parquet,
    deduplicate_stream,
    for_each_batch,
    deduplicate_within_partitions,
)

MAX_REPORT_DELAY_HOURS = 60 * 24
HOT_REQUEST_SALTS = 64
SCORE_BANDS = 10

REDELIVERED_SCORES_DIR = "redelivered_scores"
HOT_REQUESTS_FILE = f"{REDELIVERED_SCORES_DIR}/_busy_requests.json"

PAIR_COLUMNS = {
    "outcome_id": "bigint",
    "request_id": "bigint",
    "model_name": "string",
    "scored_at": "timestamp",
    "reported_at": "timestamp",
    "score": "double",
    "defaulted": "int",
    "correct": "boolean",
}
REPORT_COLUMNS = {
    "request_id": "bigint",
    "report": "struct<reported_at: timestamp, outcome_id: bigint, defaulted: int>",
}
BAND_KEYS = {"month_start": "date", "model_name": "string", "band_no": "int"}
BAND_SUMS = {
    "n": "bigint",
    "score_sum": "double",
    "n_defaults": "bigint",
    "squared_error": "double",
}


def salt_hot_requests(
    stored_log: DataFrame, request_ids: Sequence[int], job_dir: str
) -> None:
    """Permanently mark requests as hot keys, so the join salts their reports across tasks from its next start.

    Each salt needs a copy of the score. The stream may have already consumed it, so it is redelivered.
    """
    spark = stored_log.sparkSession
    existing_ids = _read_hot_requests(spark, job_dir)
    if new_ids := sorted(set(request_ids) - set(existing_ids)):
        scores = stored_log.where(
            has_valid_score() & col("request_id").isin(new_ids)
        ).dropDuplicates(["request_id"])
        scores.write.mode("append").parquet(f"{job_dir}/{REDELIVERED_SCORES_DIR}")
        files.write_document(
            spark, f"{job_dir}/{HOT_REQUESTS_FILE}", [*existing_ids, *new_ids]
        )


def _read_hot_requests(spark: SparkSession, job_dir: str) -> list[int]:
    path = f"{job_dir}/{HOT_REQUESTS_FILE}"
    if not files.exists(spark, path):
        files.write_document(spark, path, [])
    return files.read_document(spark, path)


def join_scores_with_outcomes(
    log: DataFrame, reports: DataFrame, job_dir: str
) -> DataStreamWriter:
    """Join scores to decided outcomes reported in the next 60 days and append the pairs. Either may arrive first."""
    spark = log.sparkSession
    n_salts = when(
        col("request_id").isin(_read_hot_requests(spark, job_dir)), HOT_REQUEST_SALTS
    ).otherwise(1)
    log = log.union(
        spark.readStream.schema(log.schema).parquet(
            f"{job_dir}/{REDELIVERED_SCORES_DIR}"
        )
    )

    valid_df = log.where(has_valid_score()).select(
        "request_id", "model_name", "scored_at", "score"
    )
    salted_df = deduplicate_within_partitions(valid_df, "request_id").withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    scores = salted_df.dropDuplicates(["request_id", "salt"])
    outcomes = deduplicate_stream(reports.where(is_decided()), "outcome_id")
    deadline = col("scored_at") + make_interval(hours=lit(MAX_REPORT_DELAY_HOURS))
    pairs = (
        scores.join(
            outcomes.withColumn("salt", pmod(F.hash("outcome_id"), n_salts)),
            ["request_id", "salt"],
        )
        .where(col("reported_at").between(col("scored_at"), deadline))
        .withColumn("correct", predict() == col("defaulted"))
    )
    return append_to_parquet(pairs.select(*PAIR_COLUMNS), f"{job_dir}/pairs", job_dir)


def read_scored_outcomes(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the score-outcome pairs written by ``join_scores_with_outcomes``."""
    return spark.read.schema(to_ddl(PAIR_COLUMNS)).parquet(f"{job_dir}/pairs")


def _get_calibration_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    return KeyedTable(
        spark,
        f"{job_dir}/calibration",
        BAND_KEYS | BAND_SUMS,
        list(BAND_KEYS),
        n_buckets=1,
    )


def monitor_calibration(
    log: DataFrame, reports: DataFrame, job_dir: str
) -> DataStreamWriter:
    """Maintain running sums per month, model and score band from a stream of reports and the static ``log``.

    The latest report for each request is also stored, so that a correction can retract the previous label.
    """
    calibration_table = _get_calibration_table(log.sparkSession, job_dir)
    report_table = KeyedTable(
        log.sparkSession, f"{job_dir}/counted_reports", REPORT_COLUMNS, ["request_id"]
    )

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        keys = batch_df.select("request_id")
        # The range predicate is pushed down to the log scan, which skips files and row groups outside it.
        pruned_log = log.where(
            col("request_id").between(
                *keys.agg(F.min("request_id"), F.max("request_id")).first()
            )
        )
        requests = deduplicate_requests(
            pruned_log.where(has_valid_score()).join(keys, "request_id", "semi"),
            "score",
            "model_name",
            "scored_at",
        )
        changes = materialize(
            requests.join(get_latest_reports(batch_df), "request_id")
            .join(
                report_table.read(matching=keys).withColumnRenamed(
                    "report", "previous"
                ),
                "request_id",
                "left",
            )
            .where(col("previous").isNull() | (col("report") > col("previous")))
        )
        # Upsert the sums first, because they depend on the state of the report table before this batch.
        calibration_table.upsert(
            _apply_band_deltas(calibration_table.read(), changes), batch_name
        )
        report_table.upsert(changes, batch_name)

    return for_each_batch(reports, upsert_batch, job_dir)


def _apply_band_deltas(stored_df: DataFrame, changes: DataFrame) -> DataFrame:
    score = col("score")
    label = col("report.defaulted")
    old_label = col("previous.defaulted")
    is_new = old_label.isNull().cast("long")
    deltas = changes.select(
        month_start("scored_at").alias("month_start"),
        "model_name",
        least(floor(score * SCORE_BANDS), lit(SCORE_BANDS - 1))
        .cast("int")
        .alias("band_no"),
        is_new.alias("n"),
        (is_new * score).alias("score_sum"),
        (label - coalesce(old_label, lit(0))).alias("n_defaults"),
        ((score - label) ** 2 - coalesce((score - old_label) ** 2, lit(0.0))).alias(
            "squared_error"
        ),
    )
    return (
        stored_df.unionByName(deltas)
        .groupBy(*BAND_KEYS)
        .agg(*(F.sum(name).alias(name) for name in BAND_SUMS))
    )


def read_calibration(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the calibration table updated by ``monitor_calibration``, converting its sums to means."""
    means = {
        "mean_score": "score_sum",
        "default_rate": "n_defaults",
        "brier_score": "squared_error",
    }
    sums = _get_calibration_table(spark, job_dir).read()
    return sums.select(
        *BAND_KEYS,
        "n",
        *((col(total) / col("n")).alias(name) for name, total in means.items()),
    )
