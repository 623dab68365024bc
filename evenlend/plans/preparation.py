"""Training data preparation jobs: preprocessing, train/test splits, cross-validation folds and sample weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from evenlend.features.accounts import PROTECTED_ATTRIBUTES
from evenlend.features.applications import (
    APPLICATION_KEY,
    APPLICATION_LABEL,
    clean_applications,
)
from evenlend.features.mortgages import (
    MORTGAGE_ATTRIBUTES,
    MORTGAGE_LABEL,
    MORTGAGE_MEASURES,
    label_loans,
)
from evenlend.functions.categories import joint_group
from evenlend.models.preprocessing import (
    Preprocessor,
    fill_approximate_medians,
    fit_preprocessors,
)
from evenlend.operators.profile import split_columns_by_type
from evenlend.operators.sampling import assign_stratified_folds, stratified_holdout_flag
from evenlend.operators.weights import (
    ClassBalance,
    class_weight,
    check_independence,
    filter_labelled,
    with_reweighing_weights,
)
from evenlend.plans.inputs import (
    load_account_features,
    load_labelled_accounts,
    load_usable_mortgages,
)
from evenlend.settings import SEED
from evenlend.sources.sinks import Outputs
from evenlend.sources.tables import ACCOUNT_LABEL, read_table


def _fit_preprocessor(
    df: DataFrame, label: str, excluded_columns: list[str]
) -> Preprocessor:
    (preprocessor,) = fit_preprocessors(
        filter_labelled(df, label),
        *split_columns_by_type(df, [label, *excluded_columns]),
    )
    return preprocessor


def _fit_and_save_preprocessor(accounts: DataFrame, outputs: Outputs) -> Preprocessor:
    preprocessor = _fit_preprocessor(
        accounts, ACCOUNT_LABEL, ["id", *PROTECTED_ATTRIBUTES]
    )
    outputs.write_document(preprocessor.to_document(), "preprocessor")
    return preprocessor


def fit_preprocessor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit median/mode imputation, scaling and one-hot encoding on the labelled accounts, and save the parameters."""
    outputs = Outputs.of(spark, "fit_preprocessor", output_dir)
    return _fit_and_save_preprocessor(
        load_account_features(spark, data_dir), outputs
    ).table(spark)


def apply_preprocessor(
    spark: SparkSession, data_dir: str, preprocessor_dir: str | None = None
) -> DataFrame:
    """Transform every account, including new ones, into a feature vector with no missing values.

    Uses the parameters that ``fit_preprocessor`` saved in ``preprocessor_dir``, fitting them only if none exist.
    """
    accounts = load_account_features(spark, data_dir)
    outputs = Outputs.of(spark, "fit_preprocessor", preprocessor_dir)
    if not outputs.has_document("preprocessor"):
        _fit_and_save_preprocessor(accounts, outputs)
    preprocessor = Preprocessor.from_document(outputs.read_document("preprocessor"))
    return accounts.select("id", preprocessor.vector().alias("features"))


def preprocess_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, scale and encode the sparse application table, fitting on labelled rows only."""
    applications = clean_applications(read_table(spark, data_dir, "loan_applications"))
    preprocessor = _fit_preprocessor(
        applications, APPLICATION_LABEL, [APPLICATION_KEY, "code_gender"]
    )
    return applications.select(
        APPLICATION_KEY,
        preprocessor.vector().alias("features"),
        preprocessor.n_imputed().alias("n_imputed"),
        preprocessor.n_unseen().alias("n_unseen"),
    )


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in the full mortgage table with approximate medians."""
    loans = read_table(spark, data_dir, "mortgage_loans").select(
        "record_id", *MORTGAGE_MEASURES
    )
    return fill_approximate_medians(loans, MORTGAGE_MEASURES)


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Create the deterministic, stratified 80/20 split of the labelled accounts that all training jobs use."""
    accounts = load_labelled_accounts(spark, data_dir).select("id", "defaulted")
    return accounts.withColumn(
        "is_test", stratified_holdout_flag(accounts, "id", "defaulted", seed=seed)
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, n_folds: int = 5, seed: int = SEED
) -> DataFrame:
    """Assign the labelled accounts to shuffled, stratified cross-validation folds."""
    accounts = load_labelled_accounts(spark, data_dir).select("id", "defaulted")
    return accounts.withColumn(
        "fold_no", assign_stratified_folds(accounts, "id", "defaulted", n_folds, seed)
    )


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced and positive-class weights for each labelled account to offset class imbalance."""
    accounts = load_labelled_accounts(spark, data_dir).select("id", "defaulted")
    class_balance = ClassBalance.of(accounts, "defaulted")
    return accounts.withColumns(
        {
            "balanced_weight": class_weight("defaulted", class_balance.balanced()),
            "positive_weight": class_weight(
                "defaulted", class_balance.positives_raised()
            ),
        }
    )


def reweigh_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the accounts so that sex and default are independent in the weighted data."""
    accounts = load_labelled_accounts(spark, data_dir).select(
        "id", col("sex").alias("group_value"), "defaulted"
    )
    return with_reweighing_weights(accounts, "defaulted", "group_value")


def reweigh_joint(
    spark: SparkSession,
    data_dir: str,
    attributes: tuple[str, ...] = PROTECTED_ATTRIBUTES,
) -> DataFrame:
    """Weight the accounts so that default is independent of a combination of two or more attributes."""
    group = joint_group(attributes).alias("joint_group")
    accounts = load_labelled_accounts(spark, data_dir).select("id", group, "defaulted")
    return with_reweighing_weights(accounts, "defaulted", "joint_group")


def reweighing_independence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that reweighing on race and sex equalises the mortgage high-cost rate, and report where it cannot."""
    loans = label_loans(load_usable_mortgages(spark, data_dir)).withColumn(
        "joint_group", joint_group(MORTGAGE_ATTRIBUTES)
    )
    return check_independence(loans, MORTGAGE_LABEL, "joint_group").withColumnRenamed(
        "n", "n_loans"
    )
