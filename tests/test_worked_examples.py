"""Check each metric against hand-calculated values on small datasets."""

import pytest
from pyspark.sql.functions import col
from evenlend.operators.fairness import audit_groups, audit_summary
from evenlend.operators.metrics import calibration, evaluate
from evenlend.operators.weights import with_reweighing_weights
from evenlend.runtime import create_small_df

# In descending order, the distinct scores have 1, 1, 0, 1 and 0 positives, and 0, 1, 1, 0 and 2 negatives.
SCORES = [(1, 0.9), (1, 0.7), (0, 0.7), (0, 0.5), (1, 0.4), (0, 0.1), (0, 0.1)]


def make_rows_from_counts(row_counts):
    """Expand a mapping of row tuples to counts into a list of repeated rows."""
    return [row for row, count in row_counts.items() for _ in range(count)]


def test_metrics_with_ties_and_score_at_threshold(spark):
    actual = (
        evaluate(create_small_df(spark, SCORES, "y int, score double"), "y", "score")
        .first()
        .asDict()
    )
    expected = {
        "roc_auc": (4 + 3.5 + 2) / 12,
        "pr_auc": (1 + 2 / 3 + 3 / 5) / 3,
        "ks_statistic": 1 - 2 / 4,
        "brier_score": (0.01 + 0.09 + 0.49 + 0.25 + 0.36 + 0.01 + 0.01) / 7,
        "precision_rate": 2 / 4,
        "recall_rate": 2 / 3,
        "f1": 4 / 7,
        "accuracy": 4 / 7,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_perfect_separation(spark):
    scores = create_small_df(
        spark, [(0, 0.2), (0, 0.3), (1, 0.6), (1, 0.95)], "y int, score double"
    )
    assert evaluate(scores, "y", "score").select(
        "roc_auc", "pr_auc", "ks_statistic", "f1"
    ).first() == (1, 1, 1, 1)


def test_calibration_bins_keep_ties_together(spark):
    bins = calibration(
        create_small_df(spark, SCORES, "y int, score double"), "y", "score", n_bins=3
    )
    expected = [(0, 3, 0.2, 1 / 3), (1, 3, 1.9 / 3, 1 / 3), (2, 1, 0.9, 1.0)]
    assert [tuple(row) for row in sorted(bins.collect())] == list(
        map(pytest.approx, expected)
    )


@pytest.mark.parametrize(
    "good_women_approved, ratio, eo, flagged",
    [(3, 4 / 5, 0.2, False), (2, 3 / 5, 0.4, True)],
)
def test_parity_at_and_below_four_fifths(
    spark, good_women_approved, ratio, eo, flagged
):
    male_counts = {("M", 0, 0): 4, ("M", 0, 1): 1, ("M", 1, 0): 1, ("M", 1, 1): 4}
    female_counts = {
        ("F", 0, 0): good_women_approved,
        ("F", 0, 1): 5 - good_women_approved,
        ("F", 1, 0): 1,
        ("F", 1, 1): 4,
    }
    df = create_small_df(
        spark,
        make_rows_from_counts(male_counts | female_counts),
        "sex string, y int, predicted int",
    )
    actual = audit_summary(audit_groups(df, "y", col("predicted"), ["sex"])).first()
    assert (
        actual.dp_difference,
        actual.dp_ratio,
        actual.eo_difference,
    ) == pytest.approx(((1 - ratio) / 2, ratio, eo))
    assert actual.flagged == flagged


def test_reweighing_upweights_underrepresented_group_label_pairs(spark):
    df = create_small_df(
        spark,
        make_rows_from_counts({("M", 0): 4, ("M", 1): 1, ("F", 0): 2, ("F", 1): 3}),
        "sex string, y int",
    )
    weights = {
        (row.sex, row.y): row.weight
        for row in with_reweighing_weights(df, "y", "sex").collect()
    }
    assert weights == pytest.approx(
        {("M", 0): 3 / 4, ("M", 1): 2, ("F", 0): 3 / 2, ("F", 1): 2 / 3}
    )
