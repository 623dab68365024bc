"""Expected output of each streaming job after processing all available input, in DuckDB SQL."""

from evenlend.plans.audits_sql import gap_ztests_sql, group_rates_sql, parity
from evenlend.plans.evaluation_sql import unpivot_groups_sql
from evenlend.plans.intake_sql import PREPARED_CARD_ACCOUNTS, account_features_sql
from evenlend.plans.monitoring_sql import LABELLED_REQUESTS, SCORED_REQUESTS
from evenlend.plans.panel_sql import STATEMENTS_TO_PANEL
from evenlend.plans.scoring_sql import LINEAR_INTERCEPT, SCALED_VALUE

STREAM_FAIRNESS_MONITOR = f"""
SELECT week_start, model_name, attribute, group_value, count(*) AS n, count(*) FILTER (score < 0.5) AS n_approved,
    n_approved / n AS selection_rate
FROM {unpivot_groups_sql(f"({SCORED_REQUESTS})")} GROUP BY week_start, model_name, attribute, group_value
"""

_WINDOW = "window_start, model_name"

STREAM_PARITY_ALERTS = f"""
WITH windowed AS (
    SELECT *, week_start - unnest([0, 7, 14, 21]) AS window_start, NULL::INT AS defaulted FROM ({SCORED_REQUESTS})
), cells AS ({group_rates_sql(unpivot_groups_sql("windowed"), _WINDOW)})
SELECT {_WINDOW}, attribute, n, dp_ratio, flagged AS ratio_alert, group_min, z_statistic, p_value,
    p_value < 0.05 AS significance_alert
FROM (SELECT {_WINDOW}, attribute, sum(n)::BIGINT AS n FROM cells GROUP BY ALL)
JOIN ({parity("FROM cells", _WINDOW)}) USING ({_WINDOW}, attribute)
JOIN ({gap_ztests_sql("FROM cells", _WINDOW)}) USING ({_WINDOW}, attribute)
"""

STREAM_OUTCOME_JOIN = f"""
SELECT DISTINCT outcome_id, request_id, model_name, scored_at, reported_at, score, defaulted,
    (score >= 0.5) = (defaulted = 1) AS correct
FROM repayment_outcomes JOIN ({SCORED_REQUESTS}) USING (request_id)
WHERE defaulted IN (0, 1) AND epoch_us(reported_at) - epoch_us(scored_at) BETWEEN 0 AND 60 * 24 * 3600000000
"""

STREAM_CALIBRATION_MONITOR = f"""
SELECT month_start, model_name, least(floor(score * 10), 9)::INT AS band_no, count(*) AS n, avg(score) AS mean_score,
    avg(defaulted) AS default_rate, avg((score - defaulted) ** 2) AS brier_score
FROM ({LABELLED_REQUESTS}) GROUP BY ALL
"""

STREAM_SCORE_ACCOUNTS = f"""
WITH cells AS (
    SELECT * FROM (
        SELECT file_name, line_no, id,
            COLUMNS(* EXCLUDE (file_name, line_no, id, sex, education, marriage, age_group))::DOUBLE
        FROM ({account_features_sql(PREPARED_CARD_ACCOUNTS)})
    ) UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (file_name, line_no, id))))
), scored AS (
    SELECT file_name, line_no, id, 1 / (1 + exp(-{LINEAR_INTERCEPT} - sum(coefficient * {SCALED_VALUE}))) AS score
    FROM cells JOIN linear_terms USING (feature) GROUP BY file_name, line_no, id
)
SELECT file_name, line_no, id, score,
    CASE WHEN score IS NULL THEN 'unreadable' WHEN score >= 0.5 THEN 'declined' ELSE 'approved' END AS decision
FROM card_export_lines LEFT JOIN scored USING (file_name, line_no) WHERE line_no > 2
"""

STREAM_ACCOUNT_FEATURES = f"""
SELECT account_id, latest_month, n_months, avg_bill_amt, avg_pay_amt, pay_to_bill_ratio, mean_delinquency,
    max_delinquency, months_delinquent
FROM ({account_features_sql(f"SELECT *, NULL::INT AS age, NULL::DOUBLE AS limit_bal FROM ({STATEMENTS_TO_PANEL})")})
"""
