"""Exact, tie-aware ranking and calibration metrics, computed for any number of models at once.

Metrics are derived from one table with a row per group and distinct score. Label 1 is the positive class, and scores
must be neither null nor NaN.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    desc_nulls_last,
    inline,
    lit,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
)

from evenlend.functions.values import sum_terms, double_array_literal, safe_ratio
from evenlend.operators.joins import MAX_BROADCAST_BYTES, look_up
from evenlend.operators.ordering import (
    compute_range_boundaries,
    with_running_totals,
    with_range_bucket,
)
from evenlend.runtime import materialize
from evenlend.settings import DECISION_THRESHOLD

CURVE_MEASURES = ("tp", "fp", "tpr", "fpr", "precision_rate")
RANKING_METRICS = ("n", "n_positive", "roc_auc", "pr_auc", "ks_statistic")

# At most 1/4,000 + 2/20,000 of a group's positives fall between two adjacent bucket boundaries.
APPROXIMATION_CUTS = 4_000
APPROXIMATION_ACCURACY = 20_000


def _count_by_score(
    df: DataFrame, label: str, score: str, by: Sequence[str], cuts: Sequence[float]
) -> DataFrame:
    """Count positives and negatives per distinct score, with group totals and running totals by descending score."""
    counts_df = df.groupBy(*by, col(score).cast("double").alias("threshold")).agg(
        count_if(col(label) == 1).alias("pos"), count_if(col(label) == 0).alias("neg")
    )
    return with_running_totals(
        counts_df,
        "threshold",
        {"pos": col("pos"), "neg": col("neg")},
        by,
        cuts,
        descending=True,
    )


def compute_threshold_metrics(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str],
    cuts: Sequence[float] | None = None,
) -> DataFrame:
    """Compute confusion counts and rates per group, using each distinct score as an inclusive threshold."""
    counts_df = _count_by_score(
        df,
        label,
        score,
        by,
        compute_range_boundaries(df, score) if cuts is None else cuts,
    )
    return counts_df.withColumnsRenamed(
        {"running_pos": "tp", "running_neg": "fp"}
    ).withColumns(
        {
            "tpr": try_divide("tp", "total_pos"),
            "fpr": try_divide("fp", "total_neg"),
            "precision_rate": try_divide("tp", col("tp") + col("fp")),
        }
    )


def compute_curves(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the full ROC and precision-recall curves, with one point per distinct score."""
    return compute_threshold_metrics(df, label, score, by).select(
        *by, "threshold", *CURVE_MEASURES
    )


def _ranking_metrics() -> list[Column]:
    pos, neg = col("pos"), col("neg")
    positives, negatives = F.sum(pos), F.sum(neg)
    concordant_pairs = F.sum(neg * (col("tp") - pos / 2))
    return [
        (positives + negatives).alias("n"),
        positives.alias("n_positive"),
        try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
            "roc_auc"
        ),
        when(
            negatives > 0, try_divide(F.sum(pos * col("precision_rate")), positives)
        ).alias("pr_auc"),
        F.max(F.abs(col("tpr") - col("fpr"))).alias("ks_statistic"),
    ]


def decision_metrics(pos: Column, neg: Column, prediction: Column) -> list[Column]:
    """Build aggregate expressions for F1, precision, recall and accuracy.

    Each row represents ``pos`` positive and ``neg`` negative cases, predicted as 1 with probability ``prediction``.
    """
    positives, negatives = F.sum(pos), F.sum(neg)
    tp = F.sum(pos * prediction)
    fp = F.sum(neg * prediction)
    return [
        safe_ratio(2 * tp, tp + fp + positives).alias("f1"),
        safe_ratio(tp, tp + fp).alias("precision_rate"),
        safe_ratio(tp, positives).alias("recall_rate"),
        safe_ratio(tp + negatives - fp, positives + negatives).alias("accuracy"),
    ]


def predict(score: str = "score", threshold: float = DECISION_THRESHOLD) -> Column:
    """Return 1 for a score at or above the threshold, otherwise 0."""
    return (col(score) >= threshold).cast("int")


def evaluate(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    """Compute all evaluation metrics per group.

    ``roc_auc`` gives ties half credit, ``pr_auc`` is the step-wise average precision and ``ks_statistic`` is the
    maximum absolute difference between TPR and FPR. All three are null when either class is absent.
    """
    pos = col("pos")
    neg = col("neg")
    value = col("threshold")
    n = F.sum(pos + neg)
    return (
        compute_threshold_metrics(df, label, score, by)
        .groupBy(*by)
        .agg(
            *_ranking_metrics(),
            try_divide(
                F.sum(pos * (1 - value) * (1 - value) + neg * value * value), n
            ).alias("brier_score"),
            *decision_metrics(pos, neg, predict("threshold", threshold)),
            try_divide(F.sum((pos + neg) * value), n).alias("mean_score"),
        )
    )


def evaluate_approx(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Approximate the ranking metrics without sorting the scores.

    Each group's scores are bucketed at quantiles of its positives, and both classes are counted exactly at and
    between the boundaries. Only the order within each open interval is lost, and an interval holds at most a fraction
    d = 0.00035 of the positives. For any score distribution, the error is therefore bounded by d/2 for ROC-AUC, d for
    the KS statistic and about d ln(n)/4 for average precision. If the boundaries are too large to broadcast, a
    shuffle join gives the same result.
    """
    keyed_df = df.select(struct(*by).alias("group"), label, score)
    probabilities = double_array_literal(
        i / APPROXIMATION_CUTS for i in range(APPROXIMATION_CUTS + 1)
    )
    boundaries_df = (
        keyed_df.where(col(label) == 1)
        .groupBy("group")
        .agg(
            array_distinct(
                percentile_approx(score, probabilities, APPROXIMATION_ACCURACY)
            ).alias("cuts")
        )
    )
    joined_df = look_up(keyed_df, boundaries_df, ["group"], max_broadcast_bytes)
    bucketed_df = with_range_bucket(
        joined_df, score, col("cuts"), APPROXIMATION_CUTS + 1, "slice_no"
    )
    thresholds_df = compute_threshold_metrics(
        bucketed_df, label, "slice_no", ["group"], cuts=[]
    )
    return (
        thresholds_df.groupBy("group")
        .agg(*_ranking_metrics())
        .select("group.*", *RANKING_METRICS)
    )


def is_best(metric: str, by: Sequence[str], *tie_breakers: Column | str) -> Column:
    """Flag the single row with the highest non-null metric in each group. Intended for small groups."""
    window = Window.partitionBy(*by).orderBy(desc_nulls_last(metric), *tie_breakers)
    return col(metric).isNotNull() & (row_number().over(window) == 1)


def confusion_matrix(
    df: DataFrame, label: str, prediction: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return the four cells of each group's confusion matrix, including zero counts."""
    cells = [
        struct(
            lit(actual).alias(label),
            lit(predicted).alias("predicted"),
            count_if((col(label) == actual) & (prediction == predicted)).alias("n"),
        )
        for actual in (0, 1)
        for predicted in (0, 1)
    ]
    return (
        df.groupBy(*by).agg(array(*cells).alias("cells")).select(*by, inline("cells"))
    )


def _with_bins(thresholds_df: DataFrame, n_bins: int) -> DataFrame:
    n = col("total_pos") + col("total_neg")
    rows_below = n - col("tp") - col("fp")
    # Bin edge k is the score at position floor(k(n-1)/n_bins). It is below a score if that position < rows_below.
    edges_below = (
        (rows_below * n_bins > k * (n - 1)).cast("int") for k in range(1, n_bins)
    )
    return thresholds_df.withColumn("bin_no", sum_terms(edges_below))


def _bin_rates(binned_df: DataFrame, by: Sequence[str]) -> DataFrame:
    n_rows = col("pos") + col("neg")
    return binned_df.groupBy(*by, "bin_no").agg(
        F.sum(n_rows).alias("n"),
        (F.sum(n_rows * col("threshold")) / F.sum(n_rows)).alias("mean_score"),
        (F.sum("pos") / F.sum(n_rows)).alias("default_rate"),
    )


def calibration(
    df: DataFrame, label: str, score: str, by: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute the mean score and observed positive rate per quantile bin.

    Tied scores share a bin, so bins may be uneven or absent.
    """
    return _bin_rates(
        _with_bins(compute_threshold_metrics(df, label, score, by), n_bins), by
    )


@dataclass(frozen=True)
class Diagnostics:
    """Curves, calibration and AUCs for each group.

    All are derived from one materialized ``compute_threshold_metrics`` result, so the scores are sorted only once.
    """

    steps: DataFrame
    by: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, label: str, score: str, by: Sequence[str], n_bins: int = 10
    ) -> Diagnostics:
        return cls(
            materialize(
                _with_bins(compute_threshold_metrics(df, label, score, by), n_bins)
            ),
            by,
        )

    @property
    def curves(self) -> DataFrame:
        return self.steps.select(*self.by, "threshold", *CURVE_MEASURES)

    @property
    def calibration(self) -> DataFrame:
        return _bin_rates(self.steps, self.by)

    def points(self) -> DataFrame:
        """Return every curve point, joined with its calibration bin and its group's row count ``n`` and AUCs."""
        bin_aliases = {
            name: f"bin_{name}" for name in ("n", "mean_score", "default_rate")
        }
        points_df = look_up(
            self.steps,
            self.calibration.withColumnsRenamed(bin_aliases),
            [*self.by, "bin_no"],
        )
        points_df = look_up(
            points_df, self.steps.groupBy(*self.by).agg(*_ranking_metrics()), self.by
        )
        summary_cols = ("bin_no", *bin_aliases.values(), "roc_auc", "pr_auc")
        return points_df.select(
            *self.by, "threshold", "n", *CURVE_MEASURES, *summary_cols
        )
