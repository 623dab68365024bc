"""Ingestion jobs: input validation, sampling, synthetic data generation and feature engineering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, when

from evenlend.features.accounts import DOCUMENTED_RANGES
from evenlend.features.applications import APPLICATION_KEY, with_application_features
from evenlend.features.mortgages import high_cost_flag
from evenlend.operators.profile import count_domain_violations
from evenlend.operators.sampling import bernoulli_sample, fixed_size_sample
from evenlend.plans.inputs import load_account_features
from evenlend.runtime import create_small_df, spread
from evenlend.settings import SEED
from evenlend.sources.card_exports import file_status, prepare_exports
from evenlend.sources.mortgage_archives import (
    READ,
    prepare_archives,
    get_archive_status,
)
from evenlend.sources.synthetic import generate_accounts
from evenlend.sources.tables import read_table


def prepare_card_exports(
    spark: SparkSession, export_dir: str, output_dir: str
) -> DataFrame:
    """Convert a directory of raw export files into the prepared account CSV, quarantining malformed lines.

    ``output_dir`` can then be used as the data directory for the studies.
    """
    return prepare_exports(spark, export_dir, output_dir)


def prepare_mortgage_archives(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str,
    output_dir: str,
    fraction: float = 0.01,
    multi_line: bool = False,
) -> DataFrame:
    """Sample the valid yearly mortgage files and combine them into one labelled CSV with sequential IDs.

    Files are read from ``<archive_dir>/archive_year=<year>``, and the mortgage_archives manifest in ``data_dir``
    determines which are valid. Set ``multi_line`` if quoted fields contain line breaks; each file is then read by a
    single task.
    """
    manifest = read_table(spark, data_dir, "mortgage_archives")
    return prepare_archives(
        archive_dir, manifest, output_dir, fraction, multi_line=multi_line
    )


def card_export_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export file's header validity and its counts of valid and rejected lines, by rejection reason."""
    return file_status(spread(read_table(spark, data_dir, "card_export_lines")))


def mortgage_archive_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mortgage archive status and the number of loans used for each expected year."""
    status_by_year = get_archive_status(
        read_table(spark, data_dir, "mortgage_archives")
    )
    yearly_stats = (
        read_table(spark, data_dir, "mortgage_loans")
        .where(col("archive_year").isin(*status_by_year))
        .groupBy("archive_year")
        .agg(count("*").alias("n_found"), avg(high_cost_flag()).alias("rate"))
    )
    is_read = col("status") == READ
    return (
        create_small_df(
            spark, status_by_year.items(), "archive_year int, status string"
        )
        .join(yearly_stats, "archive_year", "left")
        .fillna(0, "n_found")
        .withColumn("n_used", when(is_read, col("n_found")).otherwise(0))
        .withColumn("high_cost_rate", when(is_read, col("rate")))
        .drop("rate")
    )


def validate_account_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw account columns against the data dictionary and count missing and out-of-range values."""
    return count_domain_violations(
        read_table(spark, data_dir, "card_accounts"), DOCUMENTED_RANGES
    )


def generate_synthetic_accounts(
    spark: SparkSession, data_dir: str, n_rows: int | None = None, seed: int = SEED
) -> DataFrame:
    """Generate synthetic accounts with a known sex and age bias. ``n_rows`` defaults to the real account count."""
    if n_rows is None:
        n_rows = read_table(spark, data_dir, "card_accounts").count()
    return generate_accounts(spark, n_rows, seed)


def sample_mortgages_by_year(
    spark: SparkSession, data_dir: str, fraction: float = 0.01
) -> DataFrame:
    """Draw a deterministic sample of the mortgages. Each year's sample is independent of the other years present."""
    loans = read_table(spark, data_dir, "mortgage_loans").select(
        "record_id",
        "archive_year",
        "respondent_id",
        "state_abbr",
        "loan_amount_000s",
        "applicant_income_000s",
        "rate_spread",
    )
    return bernoulli_sample(loans, "record_id", fraction, seed=col("archive_year"))


def sample_accounts_fixed_size(
    spark: SparkSession,
    data_dir: str,
    n_background: int = 200,
    n_explain: int = 500,
    seed: int = SEED,
) -> DataFrame:
    """Draw two independent, deterministic, fixed-size samples: background accounts and accounts to explain."""
    accounts = read_table(spark, data_dir, "card_accounts")

    def draw_sample(name: str, size: int) -> DataFrame:
        tagged_accounts = accounts.select(
            lit(name).alias("sample_name"), "id", "limit_bal", "pay_0"
        )
        return fixed_size_sample(tagged_accounts, "id", size, name, seed)

    return draw_sample("background", n_background).union(
        draw_sample("explain", n_explain)
    )


def derive_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode the accounts and derive age group, utilisation, repayment and delinquency features."""
    return load_account_features(spark, data_dir)


def derive_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null out the employment sentinel and derive age, affordability and external-score features for applications."""
    applications = read_table(spark, data_dir, "loan_applications")
    unchanged_columns = (
        name
        for name in applications.columns
        if name not in (APPLICATION_KEY, "days_employed")
    )
    return with_application_features(applications).drop(*unchanged_columns)
