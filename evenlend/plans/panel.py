"""Jobs that build the six-month account panel from statement deliveries."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from evenlend.features.statements import (
    HISTORY_TYPE,
    merge_histories,
    build_histories,
    with_panel_columns,
)
from evenlend.functions.periods import month_start
from evenlend.functions.values import nan_to_null
from evenlend.runtime import collect_bounded
from evenlend.sources.keyed_table import KeyedTable
from evenlend.sources.sinks import Outputs
from evenlend.sources.tables import ACCOUNT_LABEL, SCHEMAS, read_table

HOLDER_COLUMNS = ("limit_bal", "sex", "education", "marriage", "age")
STORED_COLUMNS = SCHEMAS["card_accounts"] | {
    "latest_month": "date",
    "merge_result": "string",
    "history": HISTORY_TYPE,
}
MAX_DELIVERIES = 12_000


def statements_to_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the long-format statement history, with restatements applied, to the models' six-month wide format."""
    return with_panel_columns(
        build_histories(read_table(spark, data_dir, "card_statements"))
    ).drop("history")


def merge_account_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries_per_commit: int = 6,
) -> DataFrame:
    """Incrementally merge statements into the persisted account table, with one delivery per month of receipt.

    Rerun on the same ``output_dir`` to resume: only new or changed deliveries are merged. Each commit reads all
    affected buckets, so a backlog is processed in batches of several deliveries.
    """
    outputs = Outputs.of(spark, "merge_account_panel", output_dir)
    panel = AccountPanel(spark, outputs.path("account_panel"))
    panel.start_from(read_table(spark, data_dir, "card_accounts"))
    panel.merge(
        _partition_statements_by_month(
            read_table(spark, data_dir, "card_statements"), outputs
        ),
        deliveries_per_commit,
    )
    return panel.read()


class AccountPanel:
    """Persisted account table that retains statement history so late-arriving restatements merge correctly."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(spark, folder, STORED_COLUMNS, ["id"])

    def start_from(self, accounts: DataFrame) -> None:
        """Initialise the table from the raw accounts. Does nothing if it is already initialised."""
        initial_values = {
            "latest_month": lit(None).cast("date"),
            "merge_result": lit("kept"),
            "history": lit(None).cast(HISTORY_TYPE),
        }
        self.table.upsert(
            nan_to_null(accounts).withColumns(initial_values), "initial accounts"
        )

    def merge(
        self, deliveries: Mapping[str, DataFrame], deliveries_per_commit: int = 1
    ) -> None:
        """Merge the named statement deliveries in order, skipping any that have already been applied."""
        applied = set(self.table.applied())
        for batch in batched(
            (name for name in deliveries if name not in applied), deliveries_per_commit
        ):
            statements = reduce(
                DataFrame.unionByName, (deliveries[name] for name in batch)
            )
            self.table.upsert(self._changed_accounts(statements), *batch)

    def _changed_accounts(self, statements: DataFrame) -> DataFrame:
        """Build the account rows to upsert. Labels are set to null because the next month's outcome is unknown."""
        account_ids = statements.select(col("account_id").alias("id"))
        existing_accounts = self.table.read(matching=account_ids).select(
            "id", *HOLDER_COLUMNS, "merge_result", "history"
        )
        merged = merge_histories(
            build_histories(statements).withColumnRenamed("account_id", "id"),
            existing_accounts,
            "id",
        )
        column_updates = {
            ACCOUNT_LABEL: lit(None).cast("int"),
            "merge_result": when(
                col("merge_result") != "inserted", "updated"
            ).otherwise("inserted"),
        }
        return with_panel_columns(merged).withColumns(column_updates)

    def read(self) -> DataFrame:
        """Return the current accounts without the history column."""
        return self.table.read().drop("history")


def _partition_statements_by_month(
    statements: DataFrame, outputs: Outputs
) -> dict[str, DataFrame]:
    """Partition statements by month of receipt in one scan. Delivery names include a checksum for change detection."""
    spark = statements.sparkSession
    with_month_df = statements.withColumn("month", month_start("received_at"))
    outputs.write(
        with_month_df.hint("rebalance", "month"), "deliveries", partition_by=["month"]
    )
    partitioned_df = spark.read.schema(with_month_df.schema).parquet(
        outputs.path("deliveries.parquet")
    )
    monthly_checksums = partitioned_df.groupBy("month").agg(
        F.sum(xxhash64("statement_id").cast("decimal(20,0)"))
    )
    return {
        f"{month:%Y-%m} checksum {checksum}": partitioned_df.where(
            col("month") == month
        )
        for month, checksum in sorted(
            collect_bounded(monthly_checksums, MAX_DELIVERIES, "months of deliveries")
        )
    }
