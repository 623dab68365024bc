"""Synthetic card accounts with a known bias, for running the studies when real data is unavailable."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    exp,
    floor,
    greatest,
    least,
    lit,
    log1p,
    rint,
    sequence,
    transform,
    when,
)

from evenlend.features.accounts import UNKNOWN_LABEL
from evenlend.functions import draws
from evenlend.functions.distributions import logistic
from evenlend.settings import SEED
from evenlend.sources.tables import (
    ACCOUNT_LABEL,
    BILL_COLUMNS,
    PAYMENT_COLUMNS,
    SCHEMAS,
    STATUS_COLUMNS,
)

# The share of accounts in each category.
CATEGORY_SHARES = {
    "sex": {"Male": 0.4, "Female": 0.6},
    "education": {
        "Graduate School": 0.35,
        "University": 0.47,
        "High School": 0.16,
        "Others": 0.01,
        UNKNOWN_LABEL: 0.01,
    },
    "marriage": {
        "Married": 0.45,
        "Single": 0.53,
        "Others": 0.015,
        UNKNOWN_LABEL: 0.005,
    },
}


def generate_accounts(spark: SparkSession, n_rows: int, seed: int = SEED) -> DataFrame:
    """Generate accounts with IDs 1 to ``n_rows`` in the prepared schema. Each row depends only on its ID and the seed.

    A latent risk factor drives each account's payment statuses and label. Being male or aged 35 or under further
    raises the odds of default, giving audits a known disparity to detect.
    """
    limit = col("limit_bal")
    history = {}
    balance = limit * col("utilisation")
    for month, (status, bill, payment) in enumerate(
        zip(STATUS_COLUMNS, BILL_COLUMNS, PAYMENT_COLUMNS)
    ):
        balance = balance * col("growth")[month]
        paid = balance * col("paid_share")[month]
        history |= {
            status: col("statuses")[month],
            bill: _round_to_cents(balance),
            payment: _round_to_cents(paid),
        }

    credit_effect = -0.25 * log1p(limit / 100_000) + 0.1 * log1p(
        col(BILL_COLUMNS[0]) / (limit + 1)
    )
    bias = when(col("sex") == "Male", 0.1).otherwise(-0.1) + when(
        col("age") <= 35, 0.12
    ).otherwise(-0.04)
    default_prob = logistic(
        -1.4
        + 0.9 * col("risk")
        + credit_effect
        + bias
        + 0.5 * draws.normal("luck", seed, "id")
    )
    defaulted = (draws.uniform("default", seed, "id") < default_prob).cast("int")
    accounts = _with_synthetic_attributes(spark.range(1, n_rows + 1), seed).withColumns(
        history
    )
    return accounts.withColumn(ACCOUNT_LABEL, defaulted).select(
        *SCHEMAS["card_accounts"]
    )


def _with_synthetic_attributes(ids: DataFrame, seed: int) -> DataFrame:
    """Add randomly sampled cardholder attributes, latent risk and monthly card usage."""

    def sample_uniform(
        salt: str, low: float, high: float, *extra_keys: Column
    ) -> Column:
        return low + (high - low) * draws.uniform(salt, seed, "id", *extra_keys)

    def sample_status(month: Column) -> Column:
        return _clip(
            rint(1.3 * col("risk") - 1 + draws.normal("status", seed, "id", month)),
            -2,
            8,
        ).cast("int")

    months = sequence(lit(1), lit(len(STATUS_COLUMNS)))
    limit = exp(11.6 + 0.7 * draws.normal("limit", seed, "id"))
    return ids.withColumn("risk", draws.normal("risk", seed, "id")).withColumns(
        {
            "limit_bal": _clip(rint(limit / 1000) * 1000, 10_000, 1_000_000),
            "age": floor(sample_uniform("age", 21, 80)).cast("int"),
            **{
                name: draws.choice(sample_uniform(name, 0, 1), shares)
                for name, shares in CATEGORY_SHARES.items()
            },
            "statuses": transform(months, sample_status),
            "utilisation": sample_uniform("utilisation", 0.05, 0.75),
            "growth": transform(
                months, lambda month: sample_uniform("growth", 0.85, 1.1, month)
            ),
            "paid_share": transform(
                months, lambda month: sample_uniform("payment", 0, 0.4, month)
            ),
        }
    )


def _clip(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))


def _round_to_cents(amount: Column) -> Column:
    return rint(amount * 100) / 100
