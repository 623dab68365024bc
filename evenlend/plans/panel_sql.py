"""DuckDB SQL equivalents of the account panel jobs."""

from evenlend.plans.intake_sql import nan_to_null_sql
from evenlend.sources.tables import BILL_COLUMNS, PAYMENT_COLUMNS, STATUS_COLUMNS

_PIVOT_EXPRESSIONS = {
    name: f"max({field}) FILTER (months_back = {lag}) AS {name}"
    for field, names in (
        ("pay_status", STATUS_COLUMNS),
        ("bill_amt", BILL_COLUMNS),
        ("pay_amt", PAYMENT_COLUMNS),
    )
    for lag, name in enumerate(names)
}

STATEMENTS_TO_PANEL = f"""
WITH valid AS (
    SELECT *, date_diff('month', statement_month, max(statement_month) OVER (PARTITION BY account_id)) AS months_back
    FROM {nan_to_null_sql("card_statements")}
    QUALIFY row_number() OVER (
        PARTITION BY account_id, statement_month ORDER BY received_at DESC, statement_id DESC) = 1
)
SELECT account_id, max(statement_month) AS latest_month, count(*)::INT AS n_months, {", ".join(_PIVOT_EXPRESSIONS.values())}
FROM valid WHERE months_back < 6 GROUP BY account_id
"""

MERGE_ACCOUNT_PANEL = f"""
SELECT *, NULL::DATE AS latest_month, 'kept' AS merge_result
FROM {nan_to_null_sql("card_accounts")} WHERE id NOT IN (SELECT account_id FROM card_statements)
UNION ALL
SELECT account_id, limit_bal, sex, education, marriage, age, {", ".join(f"panel.{name}" for name in _PIVOT_EXPRESSIONS)}, NULL,
    latest_month, CASE WHEN id IS NULL THEN 'inserted' ELSE 'updated' END
FROM ({STATEMENTS_TO_PANEL}) panel LEFT JOIN {nan_to_null_sql("card_accounts")} ON id = account_id
"""
