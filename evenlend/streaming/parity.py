"""Approval rates and parity alerts from the live scoring stream.

Requests are aggregated by the week they were scored, however late they arrive, so no watermark is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_sub,
    explode,
    inline,
    lit,
    struct,
    try_divide,
)
from pyspark.sql.streaming import DataStreamWriter

from evenlend.features.accounts import PROTECTED_ATTRIBUTES, SEX_LABELS
from evenlend.features.requests import has_valid_score, with_protected_groups
from evenlend.functions.categories import AGE_BANDS
from evenlend.functions.periods import week_start
from evenlend.operators.fairness import (
    below_parity_floor,
    unpivot_attributes,
    parity_ratio,
)
from evenlend.operators.metrics import predict
from evenlend.operators.significance import extreme_gap_tests
from evenlend.settings import SIGNIFICANCE_LEVEL
from evenlend.sources.keyed_table import KeyedTable
from evenlend.streaming.feeds import deduplicate_stream, upsert_into

WINDOW_WEEKS = 4

WEEKLY_KEYS = {
    "week_start": "date",
    "model_name": "string",
    "attribute": "string",
    "group_value": "string",
}
WEEKLY_VALUES = {"n": "bigint", "n_approved": "bigint", "selection_rate": "double"}

ALERT_KEYS = {"window_start": "date", "model_name": "string", "attribute": "string"}
ALERT_VALUES = {
    "n": "bigint",
    "dp_ratio": "double",
    "ratio_alert": "boolean",
    "group_min": "string",
    "z_statistic": "double",
    "p_value": "double",
    "significance_alert": "boolean",
}


def get_weekly_rates_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the approval rate table updated by ``monitor_weekly_rates``."""
    return KeyedTable(
        spark,
        f"{job_dir}/weekly_rates",
        WEEKLY_KEYS | WEEKLY_VALUES,
        list(WEEKLY_KEYS),
        n_buckets=1,
    )


def get_alerts_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the alerts table updated by ``monitor_parity``."""
    return KeyedTable(
        spark,
        f"{job_dir}/parity_alerts",
        ALERT_KEYS | ALERT_VALUES,
        list(ALERT_KEYS),
        n_buckets=1,
    )


def _explode_decisions_by_group(log: DataFrame) -> DataFrame:
    """Deduplicate requests with valid scores and return one row per request and protected group it belongs to."""
    requests = with_protected_groups(log.where(has_valid_score())).select(
        "request_id",
        week_start("scored_at").alias("week_start"),
        "model_name",
        (predict() == 0).alias("approved"),
        *PROTECTED_ATTRIBUTES,
    )
    deduplicated_df = deduplicate_stream(requests, "request_id")
    return unpivot_attributes(
        deduplicated_df, PROTECTED_ATTRIBUTES, "week_start", "model_name", "approved"
    )


def monitor_weekly_rates(log: DataFrame, job_dir: str) -> DataStreamWriter:
    """Maintain weekly approval rates per model and protected group."""
    rates = (
        _explode_decisions_by_group(log)
        .groupBy(*WEEKLY_KEYS)
        .agg(count("*").alias("n"), count_if("approved").alias("n_approved"))
        .withColumn("selection_rate", col("n_approved") / col("n"))
    )
    return upsert_into(
        rates, get_weekly_rates_table(log.sparkSession, job_dir), job_dir
    )


def monitor_parity(log: DataFrame, job_dir: str) -> DataStreamWriter:
    """Maintain parity alerts over four-week sliding windows starting each Monday. Late data can clear an alert.

    Reports both the four-fifths ratio, for the size of a gap, and a z-test, for its statistical significance.
    """
    window_starts = array(
        *(date_sub("week_start", 7 * weeks) for weeks in range(WINDOW_WEEKS))
    )
    # All groups in a window share one state row, so an update to any group emits them all.
    group_counts = [
        struct(
            lit(group).alias("group_value"),
            count_if(col("group_value") == group).alias("n"),
            count_if((col("group_value") == group) & col("approved")).alias(
                "n_approved"
            ),
        )
        for group in (*SEX_LABELS.values(), *AGE_BANDS)
    ]
    windows = (
        _explode_decisions_by_group(log)
        .withColumn("window_start", explode(window_starts))
        .groupBy(*ALERT_KEYS)
        .agg(array(*group_counts).alias("groups"))
    )
    return upsert_into(
        windows,
        get_alerts_table(log.sparkSession, job_dir),
        job_dir,
        _compute_window_status,
    )


def _compute_window_status(windows: DataFrame) -> DataFrame:
    groups = windows.select(*ALERT_KEYS, inline("groups")).where(col("n") > 0)
    test_results = extreme_gap_tests(
        groups.withColumn("selection_rate", try_divide("n_approved", "n")),
        ["window_start", "model_name"],
        also=[
            F.sum("n").alias("n"),
            parity_ratio().alias("dp_ratio"),
            below_parity_floor().alias("ratio_alert"),
        ],
    )
    return test_results.withColumn(
        "significance_alert", col("p_value") < SIGNIFICANCE_LEVEL
    )
