"""The exploratory profiles in DuckDB SQL."""

from evenlend.plans.intake_sql import (
    DERIVE_ACCOUNT_FEATURES,
    LABELLED_ACCOUNTS,
    PREPARED_MORTGAGE_LOANS,
    USABLE_MORTGAGES,
    nan_to_null_sql,
)
from evenlend.sources.tables import SCHEMAS

# Unpivot the numeric account columns to (account, column_name, x) rows, including nulls.
ACCOUNT_VALUES = f"""
SELECT * FROM (
    SELECT id AS account, COLUMNS(* EXCLUDE (sex, education, marriage, age_group))::DOUBLE
    FROM ({DERIVE_ACCOUNT_FEATURES})
) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (account))))
"""

PEARSON = "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END"


def _null_counts_sql(relation: str) -> str:
    return f"""(SELECT * FROM (SELECT count(*) - count(COLUMNS(*)) FROM {relation})
        UNPIVOT (n_missing FOR column_name IN (COLUMNS(*))))"""


def _overview_sql(table_name: str, label: str) -> str:
    relation = nan_to_null_sql(table_name)
    null_counts = _null_counts_sql(relation)
    return f"""
SELECT '{table_name}' AS dataset, count(*) AS n_rows, (SELECT count(*)::INT FROM {null_counts}) AS n_columns,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE ({next(iter(SCHEMAS[table_name]))}) FROM {relation}))
        AS n_duplicates,
    (SELECT sum(n_missing)::BIGINT FROM {null_counts}) AS n_missing_cells,
    (SELECT count(*)::INT FROM {null_counts} WHERE n_missing > 0) AS n_missing_columns,
    count(*) FILTER ({label} = 1) AS n_positive, count(*) FILTER ({label} = 0) AS n_negative,
    n_rows - n_positive - n_negative AS n_unlabelled, n_positive / nullif(n_positive + n_negative, 0) AS positive_rate
FROM {relation}
"""


COMPARE_DATASETS = " UNION ALL ".join(
    [
        _overview_sql("card_accounts", "default_payment_next_month"),
        _overview_sql("loan_applications", "target_flag"),
        _overview_sql("mortgage_loans", "(rate_spread IS NOT NULL)::INT"),
    ]
)

MISSINGNESS_PROFILE = f"""
SELECT column_name, row_number() OVER (ORDER BY n_missing DESC, column_name)::INT AS rank_no, n_missing,
    n_missing / (SELECT count(*) FROM loan_applications) AS missing_fraction
FROM {_null_counts_sql(nan_to_null_sql("loan_applications"))} WHERE n_missing > 0 QUALIFY rank_no <= 20
"""

NUMERIC_HISTOGRAMS = f"""
WITH cells AS (
    SELECT * FROM ({ACCOUNT_VALUES})
    WHERE x IS NOT NULL AND column_name SIMILAR TO 'id|limit_bal|age|pay_[0-6]|bill_amt[1-3]'
), ranges AS (
    SELECT column_name, min(x) AS lo, max(x) AS hi FROM cells GROUP BY column_name
), counts AS (
    SELECT column_name, CASE WHEN lo = hi THEN 0 WHEN x = hi THEN 29 ELSE floor(30 * (x - lo) / (hi - lo)) END::INT
        AS bin_no, count(*) AS n
    FROM cells JOIN ranges USING (column_name) GROUP BY ALL
), bins AS (
    SELECT *, unnest(range(CASE WHEN lo = hi THEN 1 ELSE 30 END))::INT AS bin_no FROM ranges
)
SELECT column_name, bin_no, lo + bin_no * (hi - lo) / 30 AS lower_edge,
    lo + (bin_no + 1) * (hi - lo) / 30 AS upper_edge, coalesce(n, 0) AS n
FROM bins LEFT JOIN counts USING (column_name, bin_no)
"""

TARGET_CORRELATIONS = f"""
WITH correlations AS (
    SELECT column_name, count(*) AS n_pairs, {PEARSON} AS pearson_r
    FROM ({ACCOUNT_VALUES}) JOIN (SELECT id AS account, default_payment_next_month AS y FROM card_accounts)
        USING (account)
    WHERE x IS NOT NULL AND y IS NOT NULL AND column_name <> 'default_payment_next_month' GROUP BY column_name
)
SELECT column_name, row_number() OVER (ORDER BY abs(pearson_r) DESC, column_name)::INT AS rank_no, n_pairs, pearson_r
FROM correlations WHERE pearson_r IS NOT NULL QUALIFY rank_no <= 15
"""

CORRELATION_MATRIX = f"""
WITH cells AS (
    SELECT * FROM ({ACCOUNT_VALUES})
    WHERE column_name = 'default_payment_next_month' OR column_name IN (SELECT column_name FROM ({TARGET_CORRELATIONS}))
), pairs AS (
    SELECT a.column_name AS column_a, b.column_name AS column_b,
        CASE WHEN b.x IS NOT NULL THEN a.x END AS x, CASE WHEN a.x IS NOT NULL THEN b.x END AS y
    FROM cells a JOIN cells b USING (account)
)
SELECT column_a, column_b, count(x) AS n_pairs, {PEARSON} AS pearson_r FROM pairs GROUP BY ALL
"""

GROUP_DEFAULT_RATES = f"""
WITH rates AS (
    SELECT attribute, group_value, count(*) AS n, avg(defaulted) AS default_rate
    FROM ({LABELLED_ACCOUNTS}) UNPIVOT (group_value FOR attribute IN (sex, age_group, education, marriage))
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY attribute ORDER BY default_rate DESC, group_value)::INT AS rank_no,
    max(default_rate) OVER (PARTITION BY attribute) - min(default_rate) OVER (PARTITION BY attribute) AS rate_gap,
    row_number() OVER (PARTITION BY attribute ORDER BY n, group_value) = 1 AS is_smallest
FROM rates
"""

_QUARTILES = "quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75"

DESCRIBE_NUMERIC = f"""
SELECT column_name, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    {_QUARTILES}, max(x) AS max_value
FROM ({ACCOUNT_VALUES}) WHERE column_name NOT IN ('id', 'default_payment_next_month') GROUP BY column_name
"""

_CATEGORICAL = (
    name
    for name, dtype in SCHEMAS["mortgage_loans"].items()
    if dtype == "string" and name != "edit_note"
)

DESCRIBE_CATEGORICAL = f"""
WITH counts AS (
    SELECT column_name, category, count(*) AS n
    FROM mortgage_loans UNPIVOT (category FOR column_name IN ({", ".join(_CATEGORICAL)})) GROUP BY ALL
)
SELECT *, n / (SELECT count(*) FROM mortgage_loans) AS row_share,
    sum(n) OVER (PARTITION BY column_name)::BIGINT AS n_filled,
    count(*) OVER (PARTITION BY column_name) AS n_categories,
    row_number() OVER (PARTITION BY column_name ORDER BY n DESC, category) = 1 AS is_top
FROM counts
"""

LENDER_AFFORDABILITY_PROFILE = f"""
SELECT respondent_id, count(*) AS n_loans, count(DISTINCT state_abbr) AS n_states,
    avg(high_cost_flag) AS high_cost_rate, count(x) AS n_ratios, avg(x) AS mean_ratio, {_QUARTILES}
FROM (SELECT *, loan_amount_000s / nullif(applicant_income_000s, 0) AS x FROM ({USABLE_MORTGAGES}))
GROUP BY respondent_id
"""


def _profile_summary_sql(
    source_query: str, key: str, rate_expr: str, *extra_aggs: str
) -> str:
    return f"""
WITH profiled AS ({source_query}), missing AS {_null_counts_sql("profiled")}
SELECT count(*) AS n_rows, (SELECT count(*)::INT FROM missing) AS n_columns,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM profiled)) AS n_duplicates,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE ({key}) FROM profiled)) AS n_duplicates_without_id,
    {rate_expr},
    (SELECT sum(n_missing)::BIGINT FROM missing) AS n_missing_cells,
    (SELECT count(*)::INT FROM missing WHERE n_missing > 0) AS {", ".join(["n_missing_columns", *extra_aggs])}
FROM profiled
"""


RUN_EDA_REPORT = _profile_summary_sql(
    DERIVE_ACCOUNT_FEATURES,
    "id",
    "avg(default_payment_next_month) AS default_rate",
    "count(*) FILTER (education = 'Other/Unknown') AS n_unknown_education",
    "count(*) FILTER (marriage = 'Other/Unknown') AS n_unknown_marriage",
)

RUN_MORTGAGE_EDA_REPORT = _profile_summary_sql(
    nan_to_null_sql(
        f"({PREPARED_MORTGAGE_LOANS})", "minority_population", "tract_to_msamd_income"
    ),
    "loan_id",
    "avg(high_cost_flag) AS high_cost_rate",
)
