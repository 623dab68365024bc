"""Exploratory profiles of the card, application and mortgage data."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
)

from evenlend.features.accounts import (
    PROTECTED_ATTRIBUTES,
    UNKNOWN_LABEL,
    recode_accounts,
)
from evenlend.features.applications import APPLICATION_LABEL
from evenlend.features.mortgages import (
    MORTGAGE_ATTRIBUTES,
    MORTGAGE_LABEL,
    MORTGAGE_MEASURES,
    high_cost_flag,
    label_loans,
)
from evenlend.operators import profile
from evenlend.operators.correlation import full_matrix, strongest_correlations
from evenlend.operators.quantiles import compute_group_quantiles
from evenlend.operators.weights import filter_labelled
from evenlend.plans.inputs import (
    load_account_features,
    load_labelled_accounts,
    load_usable_mortgages,
)
from evenlend.runtime import run_concurrently, spread
from evenlend.sources.sinks import Outputs
from evenlend.sources.tables import ACCOUNT_LABEL, read_table

HISTOGRAM_COLUMNS = 12
PREVIEW_ROWS = 8
DEMOGRAPHICS = (*PROTECTED_ATTRIBUTES, "education", "marriage")


def compare_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare size, duplicates, missing values and class balance across the three raw datasets."""
    labels = {
        "card_accounts": col(ACCOUNT_LABEL),
        "loan_applications": col(APPLICATION_LABEL),
        "mortgage_loans": high_cost_flag(),
    }

    def summarize_table(name: str) -> DataFrame:
        df = read_table(spark, data_dir, name)
        return profile.summarize_dataset(df, df.columns[0], labels[name]).select(
            lit(name).alias("dataset"), "*"
        )

    return reduce(DataFrame.union, map(summarize_table, labels))


def missingness_profile(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """List the application columns with the highest fraction of missing values."""
    return profile.profile_missing_values(
        read_table(spark, data_dir, "loan_applications"), top
    )


def numeric_histograms(
    spark: SparkSession, data_dir: str, n_bins: int = 30
) -> DataFrame:
    """Compute equal-width histograms for the first twelve numeric account columns."""
    accounts = recode_accounts(read_table(spark, data_dir, "card_accounts"))
    numeric_cols, _ = profile.split_columns_by_type(accounts, [ACCOUNT_LABEL])
    return profile.histograms(accounts, numeric_cols[:HISTOGRAM_COLUMNS], n_bins)


def target_correlations(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """Find the numeric account columns most strongly correlated with default."""
    return _compute_label_correlations(
        load_account_features(spark, data_dir), ACCOUNT_LABEL, top
    )


def correlation_matrix(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """Compute the correlation matrix of the label and the account columns most strongly correlated with it."""
    accounts = load_account_features(spark, data_dir)
    return _compute_top_feature_matrix(
        accounts,
        _compute_label_correlations(accounts, ACCOUNT_LABEL, top),
        ACCOUNT_LABEL,
    )


def group_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate per demographic group, with each attribute's largest rate gap and smallest group."""
    return profile.compute_group_rates(
        load_labelled_accounts(spark, data_dir), "defaulted", DEMOGRAPHICS
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for each numeric account feature."""
    accounts = load_account_features(spark, data_dir)
    numeric_cols, _ = profile.split_columns_by_type(accounts, ["id", ACCOUNT_LABEL])
    return profile.describe(accounts, numeric_cols)


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric mortgage columns per year in one scan, with approximate quartiles and distinct counts."""
    loans = spread(read_table(spark, data_dir, "mortgage_loans"))
    return profile.describe_approx(
        loans, [*MORTGAGE_MEASURES, "rate_spread"], by=["archive_year"]
    )


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and proportion of each category in the mortgage data, excluding free-text notes."""
    loans = read_table(spark, data_dir, "mortgage_loans")
    _, categorical_cols = profile.split_columns_by_type(loans, ["edit_note"])
    return profile.profile_categories(loans, categorical_cols)


def lender_affordability_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each lender's loan and state counts, high-cost rate and loan-to-income ratios, with exact quartiles."""
    loans = load_usable_mortgages(spark, data_dir).withColumn(
        "ratio", try_divide("loan_amount_000s", "applicant_income_000s")
    )
    lender_stats = loans.groupBy("respondent_id").agg(
        count("*").alias("n_loans"),
        count_distinct("state_abbr").alias("n_states"),
        avg(high_cost_flag()).alias("high_cost_rate"),
        count("ratio").alias("n_ratios"),
        avg("ratio").alias("mean_ratio"),
    )
    return lender_stats.join(
        compute_group_quantiles(loans, "ratio", ["respondent_id"]),
        "respondent_id",
        "left",
    )


def run_eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full EDA report for the account features and return its single-row summary."""
    unknown_counts = [
        count_if(col(c) == UNKNOWN_LABEL).alias(f"n_unknown_{c}")
        for c in ("education", "marriage")
    ]
    outputs = Outputs.of(spark, "run_eda_report", output_dir)
    accounts = load_account_features(spark, data_dir)
    return write_profile(
        accounts, "id", ACCOUNT_LABEL, PROTECTED_ATTRIBUTES, outputs, unknown_counts
    )


def run_mortgage_eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the EDA report for the usable mortgages, with high-cost rates by race and sex, and return its summary."""
    loans = label_loans(load_usable_mortgages(spark, data_dir), keep=["record_id"])
    outputs = Outputs.of(spark, "run_mortgage_eda_report", output_dir)
    return write_profile(
        loans,
        "record_id",
        MORTGAGE_LABEL,
        MORTGAGE_ATTRIBUTES,
        outputs,
        rate="high_cost_rate",
    )


def write_profile(
    df: DataFrame,
    key: str,
    label: str,
    attributes: Sequence[str],
    outputs: Outputs,
    also: Sequence[Column] = (),
    rate: str = "default_rate",
) -> DataFrame:
    """Write the profile tables for a labelled DataFrame as CSV and return the summary.

    ``also`` lists extra aggregates to append to the summary. ``rate`` is the output column name for the label mean.
    """
    numeric_cols, categorical_cols = profile.split_columns_by_type(df, [label])
    group_rates = profile.compute_group_rates(
        filter_labelled(df, label), label, attributes
    ).withColumnRenamed("default_rate", rate)

    def write_summary() -> DataFrame:
        aggregates = df.agg(avg(label).alias(rate), *also)
        overview = profile.summarize_dataset(df, key, col(label)).withColumnRenamed(
            "n_duplicates", "n_duplicates_without_id"
        )
        summary = profile.cross_join_aggregates(
            overview, aggregates, profile.count_duplicates(df)
        ).select(
            *("n_rows", "n_columns", "n_duplicates", "n_duplicates_without_id", rate),
            *("n_missing_cells", "n_missing_columns", *aggregates.columns[1:]),
        )
        return outputs.report(summary, "profile_summary", "json")

    def write_correlations() -> None:
        top_correlations = outputs.report(
            _compute_label_correlations(df, label), "label_correlations", "csv"
        )
        outputs.write(
            _compute_top_feature_matrix(df, top_correlations, label),
            "correlation_matrix",
            "csv",
        )

    return run_concurrently(
        df.sparkSession,
        write_summary,
        write_correlations,
        lambda: outputs.write(
            profile.compute_class_distribution(df, label), "label_balance", "csv"
        ),
        lambda: outputs.write(profile.profile_missing_values(df), "missingness", "csv"),
        lambda: outputs.write(
            profile.histograms(df, numeric_cols[:HISTOGRAM_COLUMNS]),
            "histograms",
            "csv",
        ),
        lambda: outputs.write(
            profile.profile_categories(df, categorical_cols), "category_shares", "csv"
        ),
        lambda: outputs.write(group_rates, "group_rates", "csv"),
        lambda: outputs.write(df.orderBy(key).limit(PREVIEW_ROWS), "preview", "csv"),
    )[0]


def _compute_label_correlations(df: DataFrame, label: str, top: int = 15) -> DataFrame:
    numeric_cols, _ = profile.split_columns_by_type(df, [label])
    return strongest_correlations(df, numeric_cols, label, top)


def _compute_top_feature_matrix(
    df: DataFrame, leaders: DataFrame, label: str
) -> DataFrame:
    return full_matrix(
        spread(df), [*(row.column_name for row in leaders.collect()), label]
    )
