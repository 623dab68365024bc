"""Streaming jobs that score incoming account files and update repayment features from new statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from evenlend.features.accounts import (
    recode_accounts,
    repayment_features,
    with_account_features,
)
from evenlend.features.statements import (
    HISTORY_TYPE,
    merge_histories,
    build_histories,
    with_panel_columns,
)
from evenlend.functions.distributions import logistic
from evenlend.models.linear import LinearModel
from evenlend.operators.metrics import predict
from evenlend.sources.card_exports import GOOD, parse_lines
from evenlend.sources.keyed_table import KeyedTable
from evenlend.sources.tables import to_ddl
from evenlend.streaming.feeds import append_to_parquet, for_each_batch

DECISION_COLUMNS = {
    "file_name": "string",
    "line_no": "bigint",
    "id": "bigint",
    "score": "double",
    "decision": "string",
    "unreadable_text": "string",
}
FEATURE_COLUMNS = {
    "account_id": "bigint",
    "latest_month": "date",
    "n_months": "int",
    **dict.fromkeys(
        ("avg_bill_amt", "avg_pay_amt", "pay_to_bill_ratio", "mean_delinquency"),
        "double",
    ),
    "max_delinquency": "int",
    "months_delinquent": "int",
    "history": HISTORY_TYPE,
}


def score_export_stream(
    lines: DataFrame, model: LinearModel, job_dir: str
) -> DataStreamWriter:
    """Append a decision for every data line. Malformed lines are kept with their raw text and never fail the stream."""
    is_valid = col("verdict") == GOOD
    accounts = with_account_features(recode_accounts(parse_lines(lines)))
    decisions = accounts.withColumn(
        "score", logistic(model.margin_column())
    ).withColumns(
        {
            "id": when(is_valid, col("id")),
            "score": when(is_valid, col("score")),
            "decision": when(~is_valid, "unreadable")
            .when(predict() == 1, "declined")
            .otherwise("approved"),
            "unreadable_text": when(~is_valid, col("line_text")),
        }
    )
    return append_to_parquet(
        decisions.select(*DECISION_COLUMNS), f"{job_dir}/decisions", job_dir
    )


def read_decisions(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the decisions written by ``score_export_stream``."""
    return spark.read.schema(to_ddl(DECISION_COLUMNS)).parquet(f"{job_dir}/decisions")


def get_feature_table(spark: SparkSession, job_dir: str) -> KeyedTable:
    """Return the feature table updated by ``maintain_features``."""
    return KeyedTable(
        spark, f"{job_dir}/account_features", FEATURE_COLUMNS, ["account_id"]
    )


def maintain_features(statements: DataFrame, job_dir: str) -> DataStreamWriter:
    """Upsert features for the accounts in each micro-batch. The table's six-month histories are the only state."""
    table = get_feature_table(statements.sparkSession, job_dir)
    features = repayment_features()

    def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
        stored_df = table.read(matching=batch_df.select("account_id")).select(
            "account_id", "history"
        )
        merged_df = merge_histories(build_histories(batch_df), stored_df, "account_id")
        table.upsert(with_panel_columns(merged_df).withColumns(features), batch_name)

    return for_each_batch(statements, upsert_batch, job_dir)
