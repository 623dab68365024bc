"""Shared loaders that read and prepare job inputs from a data directory."""

from __future__ import annotations

from collections.abc import Collection
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from evenlend.features.accounts import (
    PROTECTED_ATTRIBUTES,
    recode_accounts,
    with_account_features,
)
from evenlend.functions.categories import age_band
from evenlend.operators.weights import filter_labelled
from evenlend.settings import SEED, TEST_SHARE
from evenlend.sources import files
from evenlend.sources.accounts import PREPARED_NAME, LoadedAccounts, load_accounts
from evenlend.sources.mortgage_archives import get_usable_years, get_archive_status
from evenlend.sources.tables import ACCOUNT_LABEL, read_table, table_path
from evenlend.training.dataset import Dataset

# Key columns that identify each score set in the holdout_scores table.
MODEL_AND_STAGE = ("model_name", "stage")


def load_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and recode all accounts, and add their derived features."""
    return with_account_features(
        recode_accounts(read_table(spark, data_dir, "card_accounts"))
    )


def load_labelled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and recode the labelled accounts, add ``age_group`` and rename the label to ``defaulted``."""
    accounts = recode_accounts(
        filter_labelled(read_table(spark, data_dir, "card_accounts"), ACCOUNT_LABEL)
    )
    return accounts.withColumnRenamed(ACCOUNT_LABEL, "defaulted").withColumn(
        "age_group", age_band(col("age"))
    )


def load_usable_mortgages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw loans for years with intact archives. The year filter is pushed down to the scan."""
    years = get_usable_years(
        get_archive_status(read_table(spark, data_dir, "mortgage_archives"))
    )
    return read_table(spark, data_dir, "mortgage_loans").where(
        col("archive_year").isin(years)
    )


def holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the scores for each holdout case, model and stage."""
    return read_table(spark, data_dir, "holdout_scores")


def load_study_accounts(spark: SparkSession, data_dir: str) -> LoadedAccounts:
    """Load recoded accounts for training from the ``card_accounts`` table, falling back to ``load_accounts``."""
    if files.exists(spark, table_path(data_dir, "card_accounts")):
        return LoadedAccounts(
            recode_accounts(read_table(spark, data_dir, "card_accounts")), "table"
        )
    if not files.exists(spark, data_dir):
        raise FileNotFoundError(f"there is no data folder {data_dir}")
    return load_accounts(spark, data_dir)


def load_real_accounts(spark: SparkSession, data_dir: str) -> LoadedAccounts:
    """Load accounts like ``load_study_accounts``, but raise instead of falling back to synthetic data.

    Use this for jobs that make decisions about real people.
    """
    source_paths = (
        table_path(data_dir, "card_accounts"),
        f"{data_dir}/{PREPARED_NAME}.csv",
    )
    if not any(files.exists(spark, path) for path in source_paths):
        raise FileNotFoundError(f"there are no accounts in {data_dir}")
    return load_study_accounts(spark, data_dir)


def build_account_dataset(
    loaded: LoadedAccounts,
    seed: int = SEED,
    test_share: Fraction = TEST_SHARE,
    excluded_cols: Collection[str] = (),
) -> Dataset:
    """Split the labelled accounts into train and test sets.

    Protected attributes and ``excluded_cols`` are not used as features.
    """
    accounts = with_account_features(loaded.accounts)
    return Dataset.split(
        accounts,
        "id",
        ACCOUNT_LABEL,
        {*PROTECTED_ATTRIBUTES, *excluded_cols},
        seed,
        test_share,
    )
