"""Group fairness audits: approval and error rates, demographic parity, equalized odds and the four-fifths rule.

Audits treat the favorable outcome as the positive class: a row is *approved* if that outcome is predicted and
*good* if it is the true label. All models and attributes are counted in one scan, and only the counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from evenlend.functions.categories import joint_group
from evenlend.functions.values import safe_ratio
from evenlend.runtime import materialize
from evenlend.settings import FAVORABLE_LABEL, MIN_GROUP_SIZE, PARITY_FLOOR


def unpivot_attributes(
    df: DataFrame,
    attributes: Sequence[str],
    *keep: Column | str,
    keep_null: bool = False,
) -> DataFrame:
    """Unpivot attributes into ``(*keep, attribute, group_value)`` rows, dropping null groups unless ``keep_null``."""
    memberships = array(
        *(
            struct(
                lit(name).alias("attribute"),
                col(name).cast("string").alias("group_value"),
            )
            for name in attributes
        )
    )
    long_df = df.select(*keep, inline(memberships))
    return long_df if keep_null else long_df.where(col("group_value").isNotNull())


def _with_rates(counts_df: DataFrame) -> DataFrame:
    n, n_approved, n_good, tp = (
        col(name) for name in ("n", "n_approved", "n_good", "n_good_approved")
    )
    return counts_df.withColumns(
        {
            "selection_rate": safe_ratio(n_approved, n),
            "accuracy": safe_ratio(tp + (n - n_good) - (n_approved - tp), n),
            "tpr": safe_ratio(tp, n_good),
            "fpr": safe_ratio(n_approved - tp, n - n_good),
            "fnr": safe_ratio(n_good - tp, n_good),
        }
    )


def audit_groups(
    df: DataFrame,
    label_col: str,
    prediction: Column,
    attributes: Sequence[str],
    by: Sequence[str] = (),
    favorable: int = FAVORABLE_LABEL,
    parity_floor: Fraction = PARITY_FLOOR,
) -> DataFrame:
    """Compute approval and error rates per group. A rate with a zero denominator is 0.

    ``prediction`` is the predicted label (0 or 1) or, for a randomized rule, the probability of predicting 1.
    """
    approved = prediction if favorable == 1 else 1 - prediction
    long_df = unpivot_attributes(
        df,
        attributes,
        *by,
        approved.alias("approved"),
        (col(label_col) == favorable).alias("good"),
    )
    counts_df = long_df.groupBy(*by, "attribute", "group_value").agg(
        count("*").alias("n"),
        F.sum("approved").alias("n_approved"),
        count_if("good").alias("n_good"),
        F.sum(col("approved") * col("good").cast("int")).alias("n_good_approved"),
    )
    required_rate = float(parity_floor) * F.max("selection_rate").over(
        Window.partitionBy(*by, "attribute")
    )
    return (
        _with_rates(counts_df)
        .drop("n_good", "n_good_approved")
        .withColumn("four_fifths_line", required_rate)
    )


def _gap(rate_col: str) -> Column:
    return F.max(rate_col) - F.min(rate_col)


def parity_ratio() -> Column:
    """Return an aggregate of the lowest group selection rate divided by the highest; null if no rows are approved."""
    return try_divide(F.min("selection_rate"), F.max("selection_rate"))


def below_parity_floor(floor: Fraction = PARITY_FLOOR) -> Column:
    """Return an aggregate that checks whether the groups' parity ratio is below ``floor``, using exact counts."""
    counts = struct(
        *(col(name).cast("decimal(18,0)").alias(name) for name in ("n_approved", "n"))
    )
    worst = min_by(counts, "selection_rate")
    best = max_by(counts, "selection_rate")
    return (
        worst["n_approved"] * best["n"] * floor.denominator
        < best["n_approved"] * worst["n"] * floor.numerator
    )


def _parity_gaps() -> list[Column]:
    return [
        _gap("selection_rate").alias("dp_difference"),
        parity_ratio().alias("dp_ratio"),
        greatest(_gap("tpr"), _gap("fpr")).alias("eo_difference"),
    ]


def audit_summary(
    groups_df: DataFrame,
    by: Sequence[str] = (),
    floor: Fraction = PARITY_FLOOR,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Summarize ``audit_groups`` as parity and equalized-odds metrics per attribute, plus the ``also`` aggregates."""
    return groups_df.groupBy(*by, "attribute").agg(
        count("*").cast("int").alias("n_groups"),
        *_parity_gaps(),
        below_parity_floor(floor).alias("flagged"),
        *also,
    )


def audit_intersections(
    df: DataFrame,
    label_col: str,
    prediction: Column,
    attributes: Sequence[str],
    by: Sequence[str] = (),
    min_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Audit intersectional groups. Groups smaller than ``min_size`` are reported but excluded from parity metrics."""
    joint_df = df.withColumn("joint_group", joint_group(attributes))
    groups_df = materialize(
        audit_groups(joint_df, label_col, prediction, ["joint_group"], by)
    )
    groups_df = groups_df.withColumns(
        {"is_stable": col("n") >= min_size, "audit": struct(*by, "attribute")}
    )
    parity_df = groups_df.where("is_stable").groupBy("audit").agg(*_parity_gaps())
    return groups_df.join(parity_df, "audit", "left").select(
        *by,
        col("group_value").alias("joint_group"),
        *(
            "n",
            "selection_rate",
            "tpr",
            "fpr",
            "is_stable",
            "dp_ratio",
            "eo_difference",
        ),
    )


def threshold_sweep(
    df: DataFrame,
    label_col: str,
    score_col: str,
    attributes: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Run the audit at every threshold from 1% to 99%, approving scores strictly below the threshold.

    Each row is counted once, in the bucket of the lowest threshold that approves it. Cumulative sums over at most 100
    buckets per group then cover all thresholds. Approval rate, accuracy and F1 include rows with a null group.
    """
    # Rounding only gives a candidate threshold. Comparing the score against it matches the decision rule exactly.
    nearest_pct = F.floor(col(score_col) * 100 + 0.5)
    min_approving_pct = nearest_pct + (col(score_col) >= nearest_pct / 100).cast("int")
    bucket = least(greatest(min_approving_pct, lit(1)), lit(100)).cast("int")
    long_df = unpivot_attributes(
        df, attributes, *by, label_col, bucket.alias("start"), keep_null=True
    )
    counts_df = long_df.groupBy(*by, "attribute", "group_value", "start").agg(
        count("*").alias("rows"), count_if(col(label_col) == 0).alias("good_rows")
    )

    group_window = Window.partitionBy(*by, "attribute", "group_value")
    cumulative_window = group_window.orderBy("start")
    # A group's first bucket also covers the lower thresholds, at which no rows are approved.
    range_start = when(row_number().over(cumulative_window) == 1, 1).otherwise(
        col("start")
    )
    range_end = lead("start", 1, 101).over(cumulative_window) - 1
    has_approvals = (col("threshold_pct") >= col("start")).cast("int")
    sweep_df = (
        counts_df.withColumns(
            {
                "n": F.sum("rows").over(group_window),
                "n_good": F.sum("good_rows").over(group_window),
                "n_approved": F.sum("rows").over(cumulative_window),
                "n_good_approved": F.sum("good_rows").over(cumulative_window),
                "thresholds": sequence(range_start, range_end),
            }
        )
        .withColumn("threshold_pct", explode("thresholds"))
        .where(col("threshold_pct") < 100)
        .withColumns(
            {
                name: col(name) * has_approvals
                for name in ("n_approved", "n_good_approved")
            }
        )
    )

    has_group = col("group_value").isNotNull()
    rates_df = _with_rates(sweep_df).withColumns(
        {r: when(has_group, col(r)) for r in ("selection_rate", "tpr", "fpr")}
    )
    n, n_approved, n_good, tp = (
        F.sum(name) for name in ("n", "n_approved", "n_good", "n_good_approved")
    )
    tn = (n - n_good) - (n_approved - tp)
    return (
        rates_df.groupBy(*by, "attribute", "threshold_pct")
        .agg(
            safe_ratio(n_approved, n).alias("approval_rate"),
            safe_ratio(tp + tn, n).alias("accuracy"),
            safe_ratio(2 * tn, (n - n_approved) + (n - n_good)).alias("f1"),
            *_parity_gaps(),
        )
        .where(col("dp_difference").isNotNull())
    )
