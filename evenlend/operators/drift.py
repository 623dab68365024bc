"""Distribution drift between live data and a model's training baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from evenlend.operators.fairness import unpivot_attributes
from evenlend.runtime import materialize


def _category_shares(
    df: DataFrame, fields: Sequence[str], by: Sequence[str], share_col: str
) -> DataFrame:
    category = coalesce("group_value", lit("missing")).alias("category")
    counts_df = (
        unpivot_attributes(df, fields, *by, keep_null=True)
        .groupBy(*by, col("attribute").alias("field_name"), category)
        .agg(count("*").alias("n"))
    )
    return counts_df.withColumn(
        share_col, col("n") / F.sum("n").over(Window.partitionBy(*by, "field_name"))
    )


def category_drift(
    live_df: DataFrame, baseline_df: DataFrame, fields: Sequence[str], period_col: str
) -> DataFrame:
    """Compare each category's share per period with its baseline, and compute each field's total variation distance.

    A category found on only one side gets a share of 0 on the other. Nulls are mapped to the category 'missing'.
    """
    observed_df = materialize(
        _category_shares(live_df, fields, [period_col], "live_share")
    )
    periods_df = observed_df.select(period_col, "field_name").distinct()
    expected_df = periods_df.join(
        _category_shares(baseline_df, fields, [], "baseline_share").drop("n"),
        "field_name",
    )
    abs_diff = F.abs(col("live_share") - col("baseline_share"))
    return (
        observed_df.join(expected_df, [period_col, "field_name", "category"], "full")
        .fillna(0, ["n", "live_share", "baseline_share"])
        .withColumn(
            "drift",
            F.sum(abs_diff).over(Window.partitionBy(period_col, "field_name")) / 2,
        )
    )
