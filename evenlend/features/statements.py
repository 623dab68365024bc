"""Convert long-format monthly statements, including restatements, to the six-month wide format used by the models.

An account's *history* is an array holding the latest version of each statement in the six calendar months ending at
its newest statement, sorted newest first. Merging histories is commutative, associative and idempotent, so the result
does not depend on how the input is batched, ordered or replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    month,
    sort_array,
    struct,
    year,
)

from evenlend.functions.values import nan_to_null
from evenlend.sources.tables import BILL_COLUMNS, PAYMENT_COLUMNS, STATUS_COLUMNS

HISTORY_MONTHS = 6

# Field order defines sort precedence: within a month, the maximum struct is the latest version of the statement.
HISTORY_TYPE = (
    "array<struct<month_no: int, statement_month: date, received_at: timestamp, statement_id: bigint,"
    " pay_status: int, bill_amt: double, pay_amt: double>>"
)
PANEL_COLUMNS = {
    "pay_status": STATUS_COLUMNS,
    "bill_amt": BILL_COLUMNS,
    "pay_amt": PAYMENT_COLUMNS,
}


def _with_history(df: DataFrame, statements: Column) -> DataFrame:
    """Set ``history`` to the latest statement for each month in the lookback window, sorted newest first."""
    latest_per_month_sql = f"""filter(history, (statement, place) ->
        history[0].month_no - statement.month_no < {HISTORY_MONTHS}
        AND (place = 0 OR history[place - 1].month_no > statement.month_no))"""
    with_sorted_history = df.withColumn("history", sort_array(statements, asc=False))
    return with_sorted_history.withColumn("history", expr(latest_per_month_sql))


def build_histories(statements: DataFrame) -> DataFrame:
    """Aggregate statements into one ``(account_id, history)`` row per account.

    Statements are deduplicated before ``collect_list``, so the array size is bounded by the number of months even
    for accounts with many restatements.
    """
    month_no = (year("statement_month") * 12 + month("statement_month")).alias(
        "month_no"
    )
    version = struct(
        month_no, "statement_month", "received_at", "statement_id", *PANEL_COLUMNS
    )
    monthly = (
        nan_to_null(statements)
        .groupBy("account_id", "statement_month")
        .agg(F.max(version).alias("valid"))
    )
    return _with_history(
        monthly.groupBy("account_id").agg(collect_list("valid").alias("history")),
        col("history"),
    )


def merge_histories(incoming: DataFrame, stored: DataFrame, join_key: str) -> DataFrame:
    """Merge each incoming history with the account's stored history, preserving the stored row's other columns."""
    joined = incoming.join(
        stored.withColumnRenamed("history", "stored_history"), join_key, "left"
    )
    return _with_history(
        joined, concat("history", coalesce("stored_history", array()))
    ).drop("stored_history")


def with_panel_columns(df: DataFrame) -> DataFrame:
    """Add ``latest_month``, ``n_months`` and the 18 wide columns from ``history``. Missing months are null."""
    lag_exprs = (
        f"get(history, int(array_position(history.month_no, history[0].month_no - {lag})) - 1) AS lag{lag}"
        for lag in range(HISTORY_MONTHS)
    )
    wide = (
        f"lag{lag}.{field} AS {name}"
        for field, names in PANEL_COLUMNS.items()
        for lag, name in enumerate(names)
    )
    return df.selectExpr("*", *lag_exprs).selectExpr(
        *df.columns,
        "history[0].statement_month AS latest_month",
        "size(history) AS n_months",
        *wide,
    )
