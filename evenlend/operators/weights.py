"""Sample weights that correct class imbalance or make a protected attribute independent of the label."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    lit,
    try_divide,
    when,
)

from evenlend.operators.joins import look_up
from evenlend.runtime import materialize


def filter_labelled(df: DataFrame, label: str) -> DataFrame:
    """Return the rows whose label is 0 or 1."""
    return df.where(col(label).isin(0, 1))


@dataclass(frozen=True)
class ClassBalance:
    """Binary class counts, with class weights that give both classes the same total weight."""

    negatives: int
    positives: int

    @classmethod
    def of(cls, df: DataFrame, label: str) -> ClassBalance:
        return cls(
            *df.agg(count_if(col(label) == 0), count_if(col(label) == 1)).first()
        )

    def balanced(self) -> tuple[float, float]:
        """Return weights for labels 0 and 1, normalized to a mean row weight of 1."""
        n = self.negatives + self.positives
        return n / (2 * max(self.negatives, 1)), n / (2 * max(self.positives, 1))

    def positives_raised(self) -> tuple[float, float]:
        """Return weights for labels 0 and 1 that scale the positive class and keep the negative class at 1."""
        return 1.0, self.negatives / max(self.positives, 1)


def class_weight(label: str, weights: tuple[float, float]) -> Column:
    """Return the class weight for each row's label."""
    return when(col(label) == 1, weights[1]).otherwise(weights[0])


def compute_reweighing_weights(df: DataFrame, label: str, group_col: str) -> DataFrame:
    """Compute Kamiran-Calders weights: one row per group with ``n_0``, ``n_1``, ``weight_0`` and ``weight_1``.

    Each (group, label) pair gets P(group) P(label) / P(group, label), normalized to a mean row weight of 1; pairs
    with no rows get null. Rows with a null group contribute only to P(label) and have weight 1 before normalization.
    """
    counts_df = materialize(
        df.groupBy(group_col).agg(
            *(count_if(col(label) == y).alias(f"n_{y}") for y in (0, 1))
        )
    )
    counts = [col("n_0"), col("n_1")]
    has_group = col(group_col).isNotNull()
    group_size = counts[0] + counts[1]

    def sum_or_zero(expr: Column) -> Column:
        return coalesce(F.sum(expr), lit(0))

    n_grouped, class_sizes, covered_sizes = counts_df.agg(
        sum_or_zero(when(has_group, group_size)),
        array(*(sum_or_zero(count) for count in counts)),
        array(
            *(
                sum_or_zero(when(has_group & (count > 0), group_size))
                for count in counts
            )
        ),
    ).first()
    n = sum(class_sizes)
    grouped_weight = sum(
        n_class * n_covered for n_class, n_covered in zip(class_sizes, covered_sizes)
    ) / max(n_grouped, 1)
    mean_weight = (grouped_weight + n - n_grouped) / n if n else 1.0

    def build_weight_expr(y: int) -> Column:
        expected = group_size * (class_sizes[y] / max(n_grouped, 1))
        return when(
            counts[y] > 0,
            when(has_group, try_divide(expected, counts[y])).otherwise(1.0)
            / mean_weight,
        )

    return counts_df.withColumns({f"weight_{y}": build_weight_expr(y) for y in (0, 1)})


def with_reweighing_weights(
    df: DataFrame,
    label: str,
    group_col: str,
    learn_from: Column | None = None,
    output: str = "weight",
) -> DataFrame:
    """Add each labelled row's reweighing weight.

    If ``learn_from`` is given, weights are fitted only on matching rows, and all other rows get null.
    """
    learn_from = lit(True) if learn_from is None else learn_from
    weights_df = compute_reweighing_weights(df.where(learn_from), label, group_col)
    lookup_df = weights_df.select(
        group_col, array("weight_0", "weight_1").alias("_weights")
    )
    return (
        look_up(df, lookup_df, [group_col])
        .withColumn(output, when(learn_from, get("_weights", col(label))))
        .drop("_weights")
    )


def check_independence(df: DataFrame, label: str, group_col: str) -> DataFrame:
    """Compute each group's positive rate before and after reweighing.

    After reweighing, only single-class groups still differ from the overall rate.
    """
    weighted_counts = [
        coalesce(col(f"n_{y}") * col(f"weight_{y}"), lit(0.0)) for y in (0, 1)
    ]
    group_size = col("n_0") + col("n_1")
    return compute_reweighing_weights(
        filter_labelled(df, label), label, group_col
    ).select(
        group_col,
        group_size.alias("n"),
        (col("n_1") / group_size).alias("raw_rate"),
        "weight_0",
        "weight_1",
        (weighted_counts[1] / (weighted_counts[0] + weighted_counts[1])).alias(
            "weighted_rate"
        ),
    )
