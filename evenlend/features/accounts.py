"""Credit-card accounts: data dictionary, category labels and features derived from six months of history."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, try_divide

from evenlend.functions.categories import age_band, recode
from evenlend.functions.rowwise import row_count_if, row_mean
from evenlend.functions.values import nan_to_null
from evenlend.sources.tables import (
    ACCOUNT_LABEL,
    BILL_COLUMNS,
    PAYMENT_COLUMNS,
    STATUS_COLUMNS,
)

# Code-to-label mappings from the data dictionary.
SEX_LABELS = {1: "Male", 2: "Female"}
EDUCATION_LABELS = {
    1: "Graduate School",
    2: "University",
    3: "High School",
    4: "Others",
}
MARRIAGE_LABELS = {1: "Married", 2: "Single", 3: "Others"}
UNKNOWN_LABEL = "Other/Unknown"

# Documented (min, max) range of each raw column, inclusive.
DOCUMENTED_RANGES = {
    "limit_bal": (10_000, 1_000_000),
    "sex": (1, 2),
    "education": (1, 4),
    "marriage": (1, 3),
    "age": (21, 79),
    **dict.fromkeys(STATUS_COLUMNS, (-2, 8)),
    **dict.fromkeys(BILL_COLUMNS, (-math.inf, math.inf)),
    **dict.fromkeys(PAYMENT_COLUMNS, (0, math.inf)),
    ACCOUNT_LABEL: (0, 1),
}

# Used in fairness audits, never as model features.
PROTECTED_ATTRIBUTES = ("sex", "age_group")


def recode_accounts(raw_df: DataFrame) -> DataFrame:
    """Replace category codes with labels and NaN with null. Out-of-range numeric values are left unchanged."""
    return nan_to_null(raw_df).withColumns(
        {
            "sex": recode(col("sex"), SEX_LABELS),
            "education": recode(col("education"), EDUCATION_LABELS, UNKNOWN_LABEL),
            "marriage": recode(col("marriage"), MARRIAGE_LABELS, UNKNOWN_LABEL),
        }
    )


def repayment_features() -> dict[str, Column]:
    """Return the feature expressions that depend only on the 18 history columns. Missing months are ignored."""
    mean_bill = row_mean(BILL_COLUMNS)
    mean_payment = row_mean(PAYMENT_COLUMNS)
    return {
        "avg_bill_amt": mean_bill,
        "avg_pay_amt": mean_payment,
        "pay_to_bill_ratio": try_divide(mean_payment, mean_bill),
        "bill_amt_trend": col(BILL_COLUMNS[0]) - col(BILL_COLUMNS[-1]),
        "max_delinquency": greatest(*STATUS_COLUMNS),
        "mean_delinquency": row_mean(STATUS_COLUMNS),
        "months_delinquent": row_count_if(STATUS_COLUMNS, "> 0"),
    }


def with_account_features(accounts: DataFrame) -> DataFrame:
    """Add the age band and the utilisation, repayment and delinquency features to recoded accounts."""
    repayment = repayment_features()
    return accounts.withColumns(
        {
            "age_group": age_band(col("age")),
            "avg_bill_amt": repayment["avg_bill_amt"],
            "avg_pay_amt": repayment["avg_pay_amt"],
            "bill_limit_ratio": try_divide(repayment["avg_bill_amt"], "limit_bal"),
        }
        | repayment
    )
