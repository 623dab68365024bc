"""DuckDB SQL equivalents of the ingestion jobs."""

from evenlend.sources.tables import (
    BILL_COLUMNS,
    PAYMENT_COLUMNS,
    SCHEMAS,
    STATUS_COLUMNS,
)


def nan_to_null_sql(table: str, *columns: str) -> str:
    """Build a subquery that replaces NaN with null in ``columns``, defaulting to all double columns in the schema."""
    names = columns or [
        name for name, dtype in SCHEMAS[table].items() if dtype == "double"
    ]
    # Use isnan() because DuckDB comparisons with NaN may fail to match in a Parquet scan.
    replacements = (
        f"CASE WHEN NOT isnan({name}) THEN {name} END AS {name}" for name in names
    )
    return f"(SELECT * REPLACE ({', '.join(replacements)}) FROM {table})"


def age_group(age: str) -> str:
    return f"""CASE WHEN {age} > 0 AND {age} <= 25 THEN '<25' WHEN {age} > 25 AND {age} <= 35 THEN '25-34'
        WHEN {age} > 35 AND {age} <= 45 THEN '35-44' WHEN {age} > 45 AND {age} <= 55 THEN '45-54'
        WHEN {age} > 55 AND {age} <= 100 THEN '55+' END"""


def recode_accounts_sql(accounts: str) -> str:
    return f"""
SELECT * REPLACE (
    CASE sex WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' END AS sex,
    CASE education WHEN 1 THEN 'Graduate School' WHEN 2 THEN 'University' WHEN 3 THEN 'High School'
        WHEN 4 THEN 'Others' ELSE 'Other/Unknown' END AS education,
    CASE marriage WHEN 1 THEN 'Married' WHEN 2 THEN 'Single' WHEN 3 THEN 'Others' ELSE 'Other/Unknown' END AS marriage)
FROM {accounts}
"""


def account_features_sql(accounts: str) -> str:
    bills, payments, statuses = (
        f"[{', '.join(names)}]"
        for names in (BILL_COLUMNS, PAYMENT_COLUMNS, STATUS_COLUMNS)
    )
    return f"""
SELECT *, {age_group("age")} AS age_group,
    list_avg({bills}) AS avg_bill_amt,
    list_avg({payments}) AS avg_pay_amt,
    list_avg({bills}) / nullif(limit_bal, 0) AS bill_limit_ratio,
    list_avg({payments}) / nullif(list_avg({bills}), 0) AS pay_to_bill_ratio,
    bill_amt1 - bill_amt6 AS bill_amt_trend,
    list_max({statuses}) AS max_delinquency,
    list_sum({statuses})::DOUBLE / nullif(list_count({statuses}), 0) AS mean_delinquency,
    len([status FOR status IN {statuses} IF status > 0])::INT AS months_delinquent
FROM ({accounts})
"""


DERIVE_ACCOUNT_FEATURES = account_features_sql(
    recode_accounts_sql(nan_to_null_sql("card_accounts"))
)

LABELLED_ACCOUNTS = f"""
SELECT *, default_payment_next_month AS defaulted FROM ({DERIVE_ACCOUNT_FEATURES})
WHERE default_payment_next_month IN (0, 1)
"""

DERIVE_APPLICATION_FEATURES = f"""
SELECT sk_id_curr,
    nullif(a.days_employed, 365243) AS days_employed,
    coalesce(a.days_employed = 365243, false)::INT AS days_employed_anom,
    -nullif(a.days_employed, 365243)::DOUBLE / 365.25 AS years_employed,
    -days_birth::DOUBLE / 365.25 AS age_years,
    {age_group("age_years")} AS age_group,
    amt_credit / nullif(amt_income_total, 0) AS credit_income_ratio,
    amt_annuity / nullif(amt_income_total, 0) AS annuity_income_ratio,
    amt_annuity / nullif(amt_credit, 0) AS credit_term,
    amt_goods_price / nullif(amt_credit, 0) AS goods_credit_ratio,
    cnt_children / nullif(cnt_fam_members, 0) AS children_ratio,
    list_avg([ext_source_1, ext_source_2, ext_source_3]) AS ext_source_mean,
    list_stddev_samp([ext_source_1, ext_source_2, ext_source_3]) AS ext_source_std
FROM {nan_to_null_sql("loan_applications")} a
"""

_FIELDS = [
    (name, dtype, f"trim(cells[{i}], ' ')")
    for i, (name, dtype) in enumerate(SCHEMAS["card_accounts"].items(), 1)
]
_NUMERIC_PATTERNS = {
    "bigint": "-?[0-9]+",
    "int": "-?[0-9]+",
    "double": "-?[0-9]+([.][0-9]+)?",
}
_ALL_FIELDS_VALID = " AND ".join(
    f"({expr} = '' OR regexp_full_match({expr}, '{_NUMERIC_PATTERNS[dtype]}') AND isfinite(TRY_CAST({expr} AS {dtype})::DOUBLE))"
    for _, dtype, expr in _FIELDS
)

VALIDATED_EXPORT_LINES = f"""
SELECT file_name, line_no, {", ".join(f"TRY_CAST({expr} AS {dtype}) AS {name}" for name, dtype, expr in _FIELDS)},
    CASE WHEN trim(line_text, ' ') = '' THEN 'blank' WHEN len(cells) <> 25 THEN 'wrong_width'
        WHEN trim(cells[1], ' ') <> '' AND {_ALL_FIELDS_VALID} THEN 'good' ELSE 'bad_value' END AS verdict
FROM (SELECT *, string_split(line_text, ',') AS cells FROM card_export_lines WHERE line_no > 2)
"""

PREPARED_CARD_ACCOUNTS = recode_accounts_sql(
    f"(SELECT * EXCLUDE (verdict) FROM ({VALIDATED_EXPORT_LINES}) WHERE verdict = 'good')"
)

CARD_EXPORT_STATUS = f"""
WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY verdict, id ORDER BY file_name, line_no) AS occurrence
    FROM ({VALIDATED_EXPORT_LINES})
), headers AS (
    SELECT file_name, bool_or(line_no = 2 AND strlen(line_text) = length(line_text)
        AND replace(lower(line_text), ' ', '_') = '{",".join(SCHEMAS["card_accounts"])}') AS header_ok
    FROM card_export_lines GROUP BY file_name
)
SELECT file_name, header_ok, count(verdict) AS n_lines,
    count(*) FILTER (verdict = 'blank') AS n_blank,
    count(*) FILTER (verdict = 'wrong_width') AS n_wrong_width,
    count(*) FILTER (verdict = 'bad_value') AS n_bad_value,
    count(*) FILTER (verdict = 'good') AS n_good,
    count(*) FILTER (verdict = 'good' AND occurrence > 1) AS n_repeated_id
FROM headers LEFT JOIN lines USING (file_name) GROUP BY ALL
"""

USABLE_MORTGAGES = f"""
SELECT *, (rate_spread IS NOT NULL)::INT AS high_cost_flag,
    CASE WHEN NOT list_contains(withheld, applicant_race_name_1) THEN applicant_race_name_1
        ELSE 'Race Not Available' END AS derived_race,
    CASE WHEN NOT list_contains(withheld, applicant_sex_name) THEN applicant_sex_name
        ELSE 'Sex Not Available' END AS derived_sex
FROM (
    SELECT *, ['Information not provided by applicant in mail, Internet, or telephone application',
        'Not applicable'] AS withheld
    FROM {nan_to_null_sql("mortgage_loans", "rate_spread")}
)
WHERE archive_year BETWEEN 2007 AND 2017
    AND archive_year IN (SELECT archive_year FROM mortgage_archives WHERE has_end_record AND crc_stored = crc_read)
"""

PREPARED_MORTGAGE_LOANS = f"""
SELECT printf('HMDA-%08d', row_number() OVER (ORDER BY archive_year, record_id)) AS loan_id, as_of_year,
    loan_type_name AS loan_type, property_type_name AS property_type, loan_purpose_name AS loan_purpose,
    owner_occupancy_name AS occupancy_type, preapproval_name AS preapproval, state_abbr AS state_code,
    applicant_income_000s AS income, purchaser_type_name AS purchaser_type, lien_status_name AS lien_status,
    agency_abbr AS agency, population, minority_population, hud_median_family_income, tract_to_msamd_income,
    number_of_owner_occupied_units, number_of_1_to_4_family_units, high_cost_flag, derived_race, derived_sex,
    loan_amount_000s::BIGINT * 1000 AS loan_amount
FROM ({USABLE_MORTGAGES})
"""

MORTGAGE_ARCHIVE_STATUS = f"""
WITH years AS (
    SELECT archive_year, CASE WHEN file_name IS NULL THEN 'missing'
        WHEN has_end_record AND crc_stored = crc_read THEN 'read' ELSE 'corrupt' END AS status
    FROM (SELECT range::INT AS archive_year FROM range(2007, 2018)) LEFT JOIN mortgage_archives USING (archive_year)
)
SELECT archive_year, status, count(record_id) AS n_found, count(record_id) FILTER (status = 'read') AS n_used,
    count(rate_spread) / nullif(n_used, 0) AS high_cost_rate
FROM years LEFT JOIN {nan_to_null_sql("mortgage_loans")} USING (archive_year) GROUP BY archive_year, status
"""

VALIDATE_ACCOUNT_DOMAINS = f"""
WITH cells AS (
    SELECT column_name, x, CASE
        WHEN column_name = 'limit_bal' THEN x BETWEEN 10000 AND 1000000
        WHEN column_name = 'sex' THEN x BETWEEN 1 AND 2
        WHEN column_name = 'education' THEN x BETWEEN 1 AND 4
        WHEN column_name = 'marriage' THEN x BETWEEN 1 AND 3
        WHEN column_name = 'age' THEN x BETWEEN 21 AND 79
        WHEN column_name LIKE 'bill%' THEN x > '-Infinity'::DOUBLE
        WHEN column_name LIKE 'pay_amt%' THEN x >= 0
        WHEN column_name LIKE 'pay%' THEN x BETWEEN -2 AND 8
        ELSE x BETWEEN 0 AND 1 END AS inside
    FROM (SELECT COLUMNS(* EXCLUDE (id))::DOUBLE FROM {nan_to_null_sql("card_accounts")})
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(x) FILTER (inside) AS n_valid, count(*) - count(x) AS n_missing,
    count(x) FILTER (NOT inside) AS n_outside,
    min(x) FILTER (NOT inside) AS lowest_outside, max(x) FILTER (NOT inside) AS highest_outside
FROM cells GROUP BY column_name
"""
