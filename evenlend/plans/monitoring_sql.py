"""DuckDB SQL equivalents of the monitoring jobs."""

from evenlend.plans.audits_sql import group_rates_sql, parity
from evenlend.plans.evaluation_sql import unpivot_groups_sql, metrics
from evenlend.plans.intake_sql import LABELLED_ACCOUNTS, age_group

_REQUESTS = f"""
SELECT DISTINCT request_id, scored_at, branch_id, model_name, score, pay_0,
    CASE lower(trim(sex, ' ')) WHEN 'male' THEN 'Male' WHEN 'female' THEN 'Female' END AS sex,
    {age_group("age")} AS age_group,
    date_trunc('week', make_timestamp(epoch_us(scored_at)))::DATE AS week_start,
    date_trunc('month', make_timestamp(epoch_us(scored_at)))::DATE AS month_start
FROM scoring_log
"""

SCORED_REQUESTS = (
    f"SELECT * FROM ({_REQUESTS}) WHERE score BETWEEN 0 AND 1 AND NOT isnan(score)"
)

LABELLED_REQUESTS = f"""
SELECT * FROM ({SCORED_REQUESTS}) JOIN (
    SELECT request_id, last(defaulted ORDER BY reported_at, outcome_id) AS defaulted
    FROM repayment_outcomes WHERE defaulted IN (0, 1) GROUP BY request_id
) USING (request_id)
"""

_MONTH_KEYS = "month_start, model_name"

PERIODIC_REAUDIT = f"""
WITH requests AS ({LABELLED_REQUESTS}), cells AS ({group_rates_sql(unpivot_groups_sql("requests"), _MONTH_KEYS)})
SELECT {_MONTH_KEYS}, attribute, sizes.n, dp_difference, dp_ratio, eo_difference, flagged, roc_auc, ks_statistic, brier_score
FROM (SELECT {_MONTH_KEYS}, attribute, sum(n)::BIGINT AS n FROM cells GROUP BY ALL) sizes
JOIN ({parity("FROM cells", _MONTH_KEYS)}) USING ({_MONTH_KEYS}, attribute)
JOIN ({metrics("requests", _MONTH_KEYS)}) USING ({_MONTH_KEYS})
"""

BRANCH_MODEL_METRICS = f"""
SELECT * EXCLUDE (precision_rate, recall_rate, accuracy, mean_score)
FROM ({metrics(f"({LABELLED_REQUESTS})", "branch_id, model_name")})
"""


def _category_shares_sql(source_query: str, group_keys: str) -> str:
    return f"""
SELECT {group_keys}, coalesce(given, 'missing') AS category, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY {group_keys}) AS portion
FROM (SELECT * REPLACE (pay_0::VARCHAR AS pay_0) FROM ({source_query}))
UNPIVOT INCLUDE NULLS (given FOR field_name IN (pay_0, sex, age_group)) GROUP BY {group_keys}, category
"""


POPULATION_DRIFT = f"""
WITH live AS ({_category_shares_sql(_REQUESTS, "month_start, field_name")}),
baseline AS ({_category_shares_sql(LABELLED_ACCOUNTS, "field_name")}), cells AS (
    SELECT month_start, field_name, category FROM live
    UNION
    SELECT month_start, field_name, baseline.category FROM live JOIN baseline USING (field_name)
)
SELECT month_start, field_name, category, coalesce(live.n, 0) AS n, coalesce(live.portion, 0) AS live_share,
    coalesce(baseline.portion, 0) AS baseline_share,
    sum(abs(live_share - baseline_share)) OVER (PARTITION BY month_start, field_name) / 2 AS drift
FROM cells LEFT JOIN live USING (month_start, field_name, category) LEFT JOIN baseline USING (field_name, category)
"""

MANUAL_REVIEW_QUEUE = f"""
SELECT branch_id, week_start,
    row_number() OVER (PARTITION BY branch_id, week_start ORDER BY abs(score - 0.5), request_id)::INT AS queue_no,
    request_id, model_name, score, abs(score - 0.5) AS distance
FROM ({SCORED_REQUESTS}) QUALIFY queue_no <= 20
"""
