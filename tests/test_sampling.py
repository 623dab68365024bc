import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from evenlend.operators.sampling import (
    bernoulli_sample,
    assign_stratified_folds,
    stratified_holdout_flag,
)
from evenlend.plans.intake import (
    generate_synthetic_accounts,
    sample_accounts_fixed_size,
    sample_mortgages_by_year,
)
from evenlend.plans.preparation import stratified_folds, stratified_split
from evenlend.sources.synthetic import CATEGORY_SHARES, generate_accounts
from evenlend.sources.tables import (
    ACCOUNT_LABEL,
    BILL_COLUMNS,
    PAYMENT_COLUMNS,
    STATUS_COLUMNS,
)
from tests.support import assert_same_table, append_table_file, read_stored_table


@pytest.fixture(scope="module")
def reordered_dir(data_dir, tmp_path_factory):
    """Write the same accounts in reverse order across several files, plus a single year of mortgages."""
    output_dir = tmp_path_factory.mktemp("reordered")
    accounts = read_stored_table(data_dir, "card_accounts")
    loans = read_stored_table(data_dir, "mortgage_loans")
    for start in range(3):
        append_table_file(
            accounts.take(np.arange(start, len(accounts), 3)[::-1].copy()),
            output_dir,
            "card_accounts",
        )
    append_table_file(
        loans.filter(loans["archive_year"].to_numpy() == 2012),
        output_dir,
        "mortgage_loans",
    )
    return str(output_dir)


def create_binary_label_df(spark, n, n_positive):
    return spark.range(n).withColumn("y", (col("id") < n_positive).cast("int"))


@pytest.mark.parametrize(
    ("n", "n_positive"), [(0, 0), (1, 1), (7, 1), (9, 0), (1_003, 221)]
)
def test_stratified_split_has_exact_sizes(spark, n, n_positive):
    df = create_binary_label_df(spark, n, n_positive)
    holdout_labels = [
        row.y for row in df.where(stratified_holdout_flag(df, "id", "y")).collect()
    ]
    assert len(holdout_labels) == math.ceil(n / 5)
    assert abs(sum(holdout_labels) - n_positive * len(holdout_labels) / max(n, 1)) < 1


@pytest.mark.parametrize(("n", "n_positive"), [(3, 1), (8, 4), (1_004, 222)])
def test_fold_sizes_differ_by_at_most_one_row(spark, n, n_positive):
    df = create_binary_label_df(spark, n, n_positive)
    sizes = np.zeros((2, 5))
    for y, fold in df.select("y", assign_stratified_folds(df, "id", "y")).collect():
        sizes[y, fold] += 1
    assert np.ptp([*sizes, sizes.sum(axis=0)], axis=1).max() <= 1


def test_split_and_folds_are_uncorrelated_with_ids_and_each_other(spark, data_dir):
    assignments = stratified_split(spark, data_dir).join(
        stratified_folds(spark, data_dir), ["id", "defaulted"]
    )
    assignments = assignments.toPandas().sort_values("id")
    assert 0.15 < assignments["is_test"][: len(assignments) // 2].mean() < 0.25
    assert assignments.groupby("fold_no")["is_test"].mean().between(0.15, 0.25).all()
    assert (
        (assignments["fold_no"].diff() % 5)
        .value_counts(normalize=True)
        .between(0.15, 0.25)
        .all()
    )


@pytest.mark.parametrize(
    "job", [stratified_split, stratified_folds, sample_accounts_fixed_size]
)
def test_sampling_is_independent_of_row_order_and_file_layout(
    spark, data_dir, reordered_dir, job
):
    assert_same_table(job(spark, data_dir), job(spark, reordered_dir))


def test_fixed_size_samples_are_exact_and_uniform(spark, data_dir, tiny_dir):
    median_id = np.median(read_stored_table(data_dir, "card_accounts")["id"])
    samples = (
        sample_accounts_fixed_size(spark, data_dir)
        .toPandas()
        .groupby("sample_name")["id"]
    )
    assert samples.nunique().to_dict() == {"background": 200, "explain": 500}
    assert samples.agg(lambda ids: (ids < median_id).mean()).between(0.3, 0.7).all()
    full_sample_df = sample_accounts_fixed_size(
        spark, tiny_dir, n_background=0, n_explain=10_000
    )
    assert full_sample_df.count() == len(read_stored_table(tiny_dir, "card_accounts"))


def test_each_year_is_sampled_independently(spark, data_dir, reordered_dir):
    sample_df = sample_mortgages_by_year(spark, data_dir, fraction=0.1)
    total_counts = (
        read_stored_table(data_dir, "mortgage_loans")["archive_year"]
        .to_pandas()
        .value_counts()
    )
    sampled_counts = (
        sample_df.toPandas()["archive_year"]
        .value_counts()
        .reindex(total_counts.index, fill_value=0)
    )
    assert (
        (sampled_counts - 0.1 * total_counts).abs()
        <= 5 * np.sqrt(0.09 * total_counts) + 1
    ).all()
    assert_same_table(
        sample_df.where("archive_year = 2012"),
        sample_mortgages_by_year(spark, reordered_dir, fraction=0.1),
    )


def test_invalid_sampling_arguments_are_rejected(spark):
    df = create_binary_label_df(spark, 10, 5)
    with pytest.raises(ValueError, match="fraction"):
        bernoulli_sample(df, "id", 1.5)
    with pytest.raises(ValueError, match="two folds"):
        assign_stratified_folds(df, "id", "y", n_folds=1)


@pytest.fixture(scope="module")
def stand_ins(spark):
    return generate_accounts(spark, 40_000).toPandas()


def test_synthetic_accounts_stay_within_expected_ranges(stand_ins):
    bills = stand_ins[list(BILL_COLUMNS)].to_numpy()
    payments = stand_ins[list(PAYMENT_COLUMNS)].to_numpy()
    assert stand_ins["id"].tolist() == list(range(1, 40_001))
    assert stand_ins.notna().all(axis=None)
    assert stand_ins["limit_bal"].isin(range(10_000, 1_000_001, 1_000)).all()
    assert set(stand_ins["age"]) == set(range(21, 80))
    assert stand_ins[list(STATUS_COLUMNS)].isin(range(-2, 9)).all(axis=None)
    assert np.quantile(bills[:, 1:] / bills[:, :-1], [0, 0.5, 1]) == pytest.approx(
        [0.85, 0.975, 1.1], abs=0.002
    )
    assert np.quantile(payments / bills, [0, 0.5, 1]) == pytest.approx(
        [0, 0.2, 0.4], abs=0.002
    )
    assert (bills == bills.round(2)).all()
    for column, shares in CATEGORY_SHARES.items():
        assert stand_ins[column].value_counts(
            normalize=True
        ).to_dict() == pytest.approx(shares, abs=0.012)


def test_synthetic_accounts_contain_injected_bias(stand_ins):
    def compute_default_rate_gap(group_mask):
        return (
            stand_ins[ACCOUNT_LABEL][group_mask].mean()
            - stand_ins[ACCOUNT_LABEL][~group_mask].mean()
        )

    assert stand_ins[ACCOUNT_LABEL].mean() == pytest.approx(0.215, abs=0.015)
    assert compute_default_rate_gap(stand_ins["sex"] == "Male") == pytest.approx(
        0.029, abs=0.015
    )
    assert compute_default_rate_gap(stand_ins["age"] <= 35) == pytest.approx(
        0.023, abs=0.015
    )
    assert compute_default_rate_gap(stand_ins["pay_0"] > 0) > 0.1


def test_synthetic_account_depends_only_on_id_and_seed(spark, tiny_dir, stand_ins):
    subset = generate_synthetic_accounts(spark, tiny_dir).toPandas()
    pd.testing.assert_frame_equal(
        subset, stand_ins[: len(read_stored_table(tiny_dir, "card_accounts"))]
    )
    assert (
        not generate_synthetic_accounts(spark, tiny_dir, seed=1)
        .toPandas()
        .equals(subset)
    )
