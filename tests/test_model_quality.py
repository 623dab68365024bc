"""Model ranking quality, measured on datasets large enough for a reliable estimate."""

from evenlend.plans.mitigation import run_mortgage_pricing_audit


def test_mortgage_auc_is_high_without_suggesting_label_leakage(spark, large_dir):
    assert 0.70 < run_mortgage_pricing_audit(spark, large_dir).first().roc_auc < 0.95
