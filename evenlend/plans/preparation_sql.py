"""Preprocessing and sample weights in DuckDB SQL."""

from collections.abc import Sequence

from evenlend.plans.intake_sql import (
    DERIVE_ACCOUNT_FEATURES,
    LABELLED_ACCOUNTS,
    USABLE_MORTGAGES,
    nan_to_null_sql,
)
from evenlend.sources.tables import (
    BILL_COLUMNS,
    PAYMENT_COLUMNS,
    SCHEMAS,
    STATUS_COLUMNS,
)


def _preprocessing_ctes(
    table: str, key: str, label: str, numeric: Sequence[str], categorical: Sequence[str]
) -> str:
    """Build the preprocessing CTEs ``parameters`` (one row per feature index) and ``vectors`` (one row per key)."""
    return f"""
WITH numbers AS (
    SELECT * FROM (
        SELECT {key}, {label} IN (0, 1) AS learn, {", ".join(f"{name}::DOUBLE AS {name}" for name in numeric)}
        FROM ({table})
    ) UNPIVOT INCLUDE NULLS (x FOR source IN ({", ".join(numeric)}))
), texts AS (
    SELECT {key}, {label} IN (0, 1) AS learn, source, given
    FROM ({table}) UNPIVOT INCLUDE NULLS (given FOR source IN ({", ".join(categorical)}))
), scalings AS (
    SELECT 'num__' || source AS feature, source, fill_value, avg(coalesce(x, fill_value)) AS center,
        CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(coalesce(x, fill_value)) END AS spread, false AS is_fill
    FROM numbers JOIN (SELECT source, median(x) AS fill_value FROM numbers WHERE learn GROUP BY source) USING (source)
    WHERE learn AND fill_value IS NOT NULL GROUP BY source, fill_value
), encodings AS (
    SELECT 'cat__' || source || '_' || given AS feature, source, given AS category,
        row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, given) = 1 AS is_fill
    FROM texts WHERE learn AND given IS NOT NULL GROUP BY source, given
), parameters AS (
    SELECT *,
        (row_number() OVER (ORDER BY list_position({[*numeric, *categorical]}, source), category) - 1)::INT AS slot
    FROM (FROM scalings UNION ALL BY NAME FROM encodings)
), elements AS (
    SELECT {key}, source, slot, (coalesce(x, fill_value) - center) / spread AS element,
        x IS NULL AS filled, true AS seen
    FROM numbers JOIN parameters USING (source)
    UNION ALL
    SELECT {key}, source, slot, coalesce(given = category, is_fill)::DOUBLE, given IS NULL,
        coalesce(given = category, true)
    FROM texts JOIN parameters USING (source)
), vectors AS (
    SELECT {key}, list(element ORDER BY slot) AS features, (count(DISTINCT source) FILTER (filled))::INT AS n_imputed,
        (count(DISTINCT source) - count(DISTINCT source) FILTER (seen))::INT AS n_unseen
    FROM elements GROUP BY {key}
)"""


_ACCOUNTS = _preprocessing_ctes(
    DERIVE_ACCOUNT_FEATURES,
    "id",
    "default_payment_next_month",
    [
        *("limit_bal", "age", *STATUS_COLUMNS, *BILL_COLUMNS, *PAYMENT_COLUMNS),
        *(
            "avg_bill_amt",
            "avg_pay_amt",
            "bill_limit_ratio",
            "pay_to_bill_ratio",
            "bill_amt_trend",
        ),
        *("max_delinquency", "mean_delinquency", "months_delinquent"),
    ],
    ["education", "marriage"],
)

FIT_PREPROCESSOR = f"{_ACCOUNTS} SELECT feature, slot, fill_value, center, spread, is_fill FROM parameters"

APPLY_PREPROCESSOR = f"{_ACCOUNTS} SELECT id, features FROM vectors"

_APPLICATION_INPUTS = {
    name: dtype
    for name, dtype in SCHEMAS["loan_applications"].items()
    if name not in ("sk_id_curr", "target_flag", "code_gender")
}
_APPLICATIONS = _preprocessing_ctes(
    f"SELECT * REPLACE (nullif(days_employed, 365243) AS days_employed) FROM {nan_to_null_sql('loan_applications')}",
    "sk_id_curr",
    "target_flag",
    [name for name, dtype in _APPLICATION_INPUTS.items() if dtype != "string"],
    [name for name, dtype in _APPLICATION_INPUTS.items() if dtype == "string"],
)

PREPROCESS_APPLICATIONS = f"{_APPLICATIONS} SELECT * FROM vectors"

CLASS_BALANCE_WEIGHTS = f"""
SELECT id, defaulted, count(*) OVER () / (2 * count(*) OVER (PARTITION BY defaulted)) AS balanced_weight,
    CASE WHEN defaulted = 1 THEN sum(1 - defaulted) OVER () / sum(defaulted) OVER () ELSE 1 END AS positive_weight
FROM ({LABELLED_ACCOUNTS})
"""


def _reweighing_sql(source_sql: str, group: str, label: str) -> str:
    return f"""
SELECT * EXCLUDE (raw), raw / avg(raw) OVER () AS weight FROM (
    SELECT *, CASE WHEN {group} IS NULL THEN 1
        ELSE count(*) OVER (PARTITION BY {group}) / count({group}) OVER ()
            * count(*) OVER (PARTITION BY {label}) / count(*) OVER (PARTITION BY {group}, {label}) END AS raw
    FROM ({source_sql})
)
"""


REWEIGH_BY_SEX = _reweighing_sql(
    f"SELECT id, sex AS group_value, defaulted FROM ({LABELLED_ACCOUNTS})",
    "group_value",
    "defaulted",
)

JOINT_GROUP = "coalesce(sex, 'nan') || '_' || coalesce(age_group, 'nan')"

REWEIGH_JOINT = _reweighing_sql(
    f"SELECT id, {JOINT_GROUP} AS joint_group, defaulted FROM ({LABELLED_ACCOUNTS})",
    "joint_group",
    "defaulted",
)

_WEIGHTED_LOANS = _reweighing_sql(
    f"SELECT derived_race || '_' || derived_sex AS joint_group, high_cost_flag AS y FROM ({USABLE_MORTGAGES})",
    "joint_group",
    "y",
)

REWEIGHING_INDEPENDENCE_CHECK = f"""
SELECT joint_group, count(*) AS n_loans, avg(y) AS raw_rate, max(weight) FILTER (y = 0) AS weight_0,
    max(weight) FILTER (y = 1) AS weight_1, sum(weight * y) / sum(weight) AS weighted_rate
FROM ({_WEIGHTED_LOANS}) GROUP BY joint_group
"""
