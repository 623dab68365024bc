"""Streaming jobs. Each processes all available input, then returns the output table it maintains.

``output_dir`` holds a job's tables and checkpoints. Rerun the job with the same directory to resume it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from evenlend.models.linear import LinearModel
from evenlend.operators.joins import hot_keys
from evenlend.runtime import run_concurrently, resolve_output_dir
from evenlend.sources.tables import read_table
from evenlend.streaming import accounts, outcomes, parity
from evenlend.streaming.feeds import run_until_caught_up, read_table_stream

BATCHES = 3


def stream_fairness_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain weekly approval rates per model and protected group from the live scoring stream."""
    job_dir = resolve_output_dir(spark, "stream_fairness_monitor", output_dir)
    scoring_log = read_table_stream(spark, data_dir, "scoring_log", job_dir, batches)
    run_until_caught_up(spark, parity.monitor_weekly_rates(scoring_log, job_dir))
    return parity.get_weekly_rates_table(spark, job_dir).read()


def stream_parity_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Monitor sliding four-week windows for four-fifths rule violations and significant approval rate gaps."""
    job_dir = resolve_output_dir(spark, "stream_parity_alerts", output_dir)
    scoring_log = read_table_stream(spark, data_dir, "scoring_log", job_dir, batches)
    run_until_caught_up(spark, parity.monitor_parity(scoring_log, job_dir))
    return parity.get_alerts_table(spark, job_dir).read()


def stream_outcome_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Run a stream-stream join of live scores with the outcomes reported within the following 60 days."""
    job_dir = resolve_output_dir(spark, "stream_outcome_join", output_dir)
    scoring_log, outcome_reports, hot_request_ids = run_concurrently(
        spark,
        lambda: read_table_stream(spark, data_dir, "scoring_log", job_dir, batches),
        lambda: read_table_stream(
            spark, data_dir, "repayment_outcomes", job_dir, batches
        ),
        lambda: hot_keys(
            read_table(spark, data_dir, "repayment_outcomes"), "request_id"
        ),
    )
    outcomes.salt_hot_requests(
        read_table(spark, data_dir, "scoring_log"), hot_request_ids, job_dir
    )
    run_until_caught_up(
        spark, outcomes.join_scores_with_outcomes(scoring_log, outcome_reports, job_dir)
    )
    return outcomes.read_scored_outcomes(spark, job_dir)


def stream_calibration_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain each live model's calibration and accuracy metrics from a stream of outcomes and corrections."""
    job_dir = resolve_output_dir(spark, "stream_calibration_monitor", output_dir)
    outcome_reports = read_table_stream(
        spark, data_dir, "repayment_outcomes", job_dir, batches
    )
    run_until_caught_up(
        spark,
        outcomes.monitor_calibration(
            read_table(spark, data_dir, "scoring_log"), outcome_reports, job_dir
        ),
    )
    return outcomes.read_calibration(spark, job_dir)


def stream_score_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Parse, validate and score incoming account files with the saved linear model."""
    job_dir = resolve_output_dir(spark, "stream_score_accounts", output_dir)
    model = LinearModel.from_table(read_table(spark, data_dir, "linear_terms"))
    lines = read_table_stream(spark, data_dir, "card_export_lines", job_dir, batches)
    run_until_caught_up(spark, accounts.score_export_stream(lines, model, job_dir))
    return accounts.read_decisions(spark, job_dir).drop("unreadable_text")


def stream_account_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain each account's six-month repayment features from a stream of statements and restatements."""
    job_dir = resolve_output_dir(spark, "stream_account_features", output_dir)
    statements = read_table_stream(spark, data_dir, "card_statements", job_dir, batches)
    run_until_caught_up(spark, accounts.maintain_features(statements, job_dir))
    return accounts.get_feature_table(spark, job_dir).read().drop("history")
