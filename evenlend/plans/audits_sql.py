"""The fairness audits in DuckDB SQL."""

from evenlend.plans.evaluation_sql import (
    COMPARE_MODELS,
    unpivot_groups_sql,
    decision_metrics_sql,
)
from evenlend.plans.intake_sql import USABLE_MORTGAGES
from evenlend.plans.preparation_sql import JOINT_GROUP

_MODEL_KEYS = "model_name, stage"

_PARITY_METRICS = """max(selection_rate) - min(selection_rate) AS dp_difference,
    min(selection_rate) / nullif(max(selection_rate), 0) AS dp_ratio,
    greatest(max(tpr) - min(tpr), max(fpr) - min(fpr)) AS eo_difference"""


def group_rates_sql(
    relation: str, keys: str, approved: str = "(score < 0.5)::INT"
) -> str:
    return f"""
SELECT {keys}, attribute, group_value, count(*) AS n, sum({approved})::BIGINT AS n_approved,
    sum({approved}) / count(*) AS selection_rate, avg(abs({approved} - defaulted)) AS accuracy,
    coalesce(avg({approved}) FILTER (defaulted = 0), 0) AS tpr,
    coalesce(avg({approved}) FILTER (defaulted = 1), 0) AS fpr,
    coalesce(avg(1 - {approved}) FILTER (defaulted = 0), 0) AS fnr
FROM {relation} GROUP BY {keys}, attribute, group_value
"""


def parity(rates_query: str, keys: str) -> str:
    return f"""
SELECT {keys}, attribute, count(*)::INT AS n_groups, {_PARITY_METRICS},
    5::HUGEINT * first(n_approved ORDER BY selection_rate, n) * last(n ORDER BY selection_rate, n)
        < 4::HUGEINT * last(n_approved ORDER BY selection_rate, n) * first(n ORDER BY selection_rate, n) AS flagged
FROM ({rates_query}) GROUP BY {keys}, attribute
"""


def _normal_tail_sql(z: str) -> str:
    """Build SQL for the standard normal upper-tail probability as a power series. Beyond 7 the tail is far below 1e-6."""
    terms = f"[exp((2 * k + 1) * ln(abs({z})) + k * ln(2) + lgamma(k + 1) - lgamma(2 * k + 2)) FOR k IN range(150)]"
    return f"""CASE WHEN {z} = 0 THEN 0.5 WHEN {z} > 7 THEN 0 WHEN {z} < -7 THEN 1
        ELSE 0.5 - sign({z}) * list_sum({terms}) * exp(-{z} * {z} / 2) / sqrt(2 * pi()) END"""


def gap_ztests_sql(rates_query: str, keys: str) -> str:
    order_desc = "ORDER BY selection_rate DESC, group_value"
    order_asc = "ORDER BY selection_rate, group_value"
    return f"""
SELECT * EXCLUDE (p), round(2 * {_normal_tail_sql("z_statistic")}, 6) AS p_value FROM (
    SELECT *, coalesce((rate_max - rate_min) / nullif(sqrt(p * (1 - p) * (1 / n_max + 1 / n_min)), 0), 0) AS z_statistic
    FROM (
        SELECT {keys}, attribute, first(group_value {order_desc}) AS group_max, first(group_value {order_asc}) AS group_min,
            first(n {order_desc}) AS n_max, first(n {order_asc}) AS n_min,
            max(selection_rate) AS rate_max, min(selection_rate) AS rate_min,
            (first(n_approved {order_desc}) + first(n_approved {order_asc})) / (n_max + n_min) AS p
        FROM ({rates_query}) GROUP BY {keys}, attribute
    )
)
"""


_GROUP_RATES = group_rates_sql(unpivot_groups_sql("holdout_scores"), _MODEL_KEYS)

FAIRNESS_BY_GROUP = f"""
SELECT *, 0.8 * max(selection_rate) OVER (PARTITION BY {_MODEL_KEYS}, attribute) AS four_fifths_line FROM ({_GROUP_RATES})
"""

FAIRNESS_SUMMARY = parity(_GROUP_RATES, _MODEL_KEYS)

SELECTION_GAP_ZTESTS = gap_ztests_sql(_GROUP_RATES, _MODEL_KEYS)

MITIGATION_EFFECT = f"""
WITH stages AS (SELECT * FROM ({FAIRNESS_SUMMARY}) JOIN ({COMPARE_MODELS}) USING ({_MODEL_KEYS}))
SELECT model_name, later.stage, attribute, tuned.dp_ratio AS dp_ratio_before, later.dp_ratio AS dp_ratio_after,
    tuned.eo_difference AS eo_difference_before, later.eo_difference AS eo_difference_after,
    tuned.roc_auc AS auc_before, later.roc_auc AS auc_after, auc_before - auc_after AS auc_cost,
    coalesce(later.dp_ratio IS NOT NULL AND NOT later.flagged AND auc_cost <= 0.05, false) AS goal_met
FROM stages tuned JOIN stages later USING (model_name, attribute)
WHERE tuned.stage = 'tuned' AND later.stage IN ('reweighed', 'joint')
"""

ACCURACY_FAIRNESS_TRADEOFF = f"""
WITH worst AS (
    SELECT {_MODEL_KEYS}, min(dp_ratio) AS min_dp_ratio, first(attribute ORDER BY dp_ratio, attribute) AS worst_attribute
    FROM ({FAIRNESS_SUMMARY}) GROUP BY {_MODEL_KEYS} HAVING count(dp_ratio) = 2
), points AS (
    SELECT {_MODEL_KEYS}, roc_auc, min_dp_ratio, worst_attribute FROM ({COMPARE_MODELS}) LEFT JOIN worst USING ({_MODEL_KEYS})
)
SELECT *, roc_auc + min_dp_ratio IS NOT NULL AND NOT EXISTS (
    FROM points rival WHERE rival.model_name = own.model_name
        AND rival.roc_auc >= own.roc_auc AND rival.min_dp_ratio >= own.min_dp_ratio
        AND (rival.roc_auc > own.roc_auc OR rival.min_dp_ratio > own.min_dp_ratio)) AS on_frontier
FROM points own
"""

_JOINT_ROWS = f"(SELECT *, 'joint' AS attribute, {JOINT_GROUP} AS group_value FROM holdout_scores)"

INTERSECTIONAL_AUDIT = f"""
WITH cells AS ({group_rates_sql(_JOINT_ROWS, _MODEL_KEYS)})
SELECT {_MODEL_KEYS}, group_value AS joint_group, n, selection_rate, tpr, fpr, n >= 30 AS is_stable, dp_ratio, eo_difference
FROM cells LEFT JOIN ({parity("SELECT * FROM cells WHERE n >= 30", _MODEL_KEYS)}) USING ({_MODEL_KEYS})
"""

FAIRNESS_THRESHOLD_SWEEP = f"""
WITH decided AS (
    SELECT *, (score < threshold_pct / 100)::INT AS approved
    FROM (SELECT *, unnest(range(1, 100))::INT AS threshold_pct FROM holdout_scores)
), overall AS (
    SELECT {_MODEL_KEYS}, threshold_pct, avg(approved) AS approval_rate, {decision_metrics_sql("(1 - approved)")}
    FROM decided GROUP BY ALL
), gaps AS (
    SELECT {_MODEL_KEYS}, threshold_pct, attribute, {_PARITY_METRICS}
    FROM ({group_rates_sql(unpivot_groups_sql("decided"), f"{_MODEL_KEYS}, threshold_pct", "approved")}) GROUP BY ALL
)
SELECT {_MODEL_KEYS}, attribute, threshold_pct, approval_rate, accuracy, f1, dp_difference, dp_ratio, eo_difference
FROM gaps JOIN overall USING ({_MODEL_KEYS}, threshold_pct)
"""

LENDER_PRICING_DISPARITY = f"""
WITH loans AS ({USABLE_MORTGAGES}), lenders AS (
    SELECT respondent_id, count(*) AS n_all, sum(high_cost_flag) AS hits_all, avg(high_cost_flag) AS p
    FROM loans GROUP BY respondent_id
), cells AS (
    SELECT respondent_id, attribute, group_value, count(*) AS n, sum(high_cost_flag) AS hits
    FROM loans UNPIVOT (group_value FOR attribute IN (derived_race, derived_sex)) GROUP BY ALL
), tests AS (
    SELECT respondent_id, attribute, group_value, n, hits / n AS high_cost_rate, n_all - n AS n_rest,
        (hits_all - hits) / nullif(n_rest, 0) AS rest_rate,
        CASE WHEN n >= 30 AND n_rest >= 30 THEN
            coalesce((high_cost_rate - rest_rate) / nullif(sqrt(p * (1 - p) * (1 / n + 1 / n_rest)), 0), 0)
        END AS z_statistic
    FROM cells JOIN lenders USING (respondent_id)
)
SELECT *, round({_normal_tail_sql("z_statistic")}, 6) AS p_value FROM tests
"""

# Build the upper convex hull by iteratively removing points not strictly above the line between their neighbours.
_HULL_VERTICES = f"""
WITH RECURSIVE points AS (
    SELECT DISTINCT {_MODEL_KEYS}, sex, score AS threshold,
        sum(1 - defaulted) OVER downwards AS fp, sum(defaulted) OVER downwards AS tp,
        sum(1 - defaulted) OVER whole AS negatives, sum(defaulted) OVER whole AS positives
    FROM holdout_scores WHERE sex IS NOT NULL
    WINDOW whole AS (PARTITION BY {_MODEL_KEYS}, sex), downwards AS (PARTITION BY {_MODEL_KEYS}, sex ORDER BY score DESC)
), passes AS (
    SELECT *, false AS settled
    FROM (FROM points UNION SELECT {_MODEL_KEYS}, sex, NULL, 0, 0, negatives, positives FROM points)
    WHERE positives > 0 AND negatives > 0
    UNION ALL
    SELECT * EXCLUDE (stays) FROM (
        SELECT *, bool_and(stays) OVER (PARTITION BY {_MODEL_KEYS}, sex) FROM (
            SELECT * EXCLUDE (settled), coalesce((tp - lag(tp) OVER along) * (lead(fp) OVER along - fp)
                > (lead(tp) OVER along - tp) * (fp - lag(fp) OVER along), true) AS stays
            FROM passes WHERE NOT settled WINDOW along AS (PARTITION BY {_MODEL_KEYS}, sex ORDER BY fp + tp)
        )
    ) WHERE stays
)
SELECT {_MODEL_KEYS}, sex, (row_number() OVER (PARTITION BY {_MODEL_KEYS}, sex ORDER BY fp + tp) - 1)::INT AS corner_no,
    threshold, fp / negatives AS fpr, tp / positives AS tpr, negatives, positives
FROM passes WHERE settled
"""

GROUP_ROC_HULLS = f"SELECT * EXCLUDE (negatives, positives) FROM ({_HULL_VERTICES})"

FIT_EQUALIZED_ODDS = f"""
WITH corners AS ({_HULL_VERTICES}), grid AS (
    SELECT {_MODEL_KEYS}, sex, k / 1000 AS x, max(corner_no) FILTER (fpr <= k / 1000) AS left_no, max(corner_no) AS last_no
    FROM (SELECT *, unnest(range(1001)) AS k FROM corners) GROUP BY {_MODEL_KEYS}, sex, k
), heights AS (
    SELECT {_MODEL_KEYS}, sex, x, l.negatives, l.positives, l.threshold AS left_threshold, r.threshold AS right_threshold,
        CASE WHEN left_no = last_no THEN 0 ELSE (x - l.fpr) / (r.fpr - l.fpr) END AS p_right,
        (1 - p_right) * l.tpr + p_right * r.tpr AS height
    FROM grid JOIN corners l USING ({_MODEL_KEYS}, sex) JOIN corners r USING ({_MODEL_KEYS}, sex)
    WHERE l.corner_no = left_no AND r.corner_no = least(left_no + 1, last_no)
), candidates AS (
    SELECT {_MODEL_KEYS}, x, min(height) AS y,
        (sum(positives) * y + sum(negatives) * (1 - x)) / sum(positives + negatives) AS accuracy
    FROM heights GROUP BY {_MODEL_KEYS}, x
), chosen AS (
    SELECT * FROM (FROM candidates QUALIFY accuracy >= max(accuracy) OVER (PARTITION BY {_MODEL_KEYS}) - 1e-12)
    QUALIFY x = min(x) OVER (PARTITION BY {_MODEL_KEYS})
)
SELECT {_MODEL_KEYS}, sex, x AS target_fpr, y AS target_tpr, accuracy, left_threshold, right_threshold, p_right,
    CASE WHEN height - y < 1e-12 THEN 0 ELSE (height - y) / (height - x) END AS p_ignore
FROM heights JOIN chosen USING ({_MODEL_KEYS}, x)
"""

EQUALIZED_ODDS_PROBABILITIES = f"""
SELECT holdout_scores.*, coalesce(p_ignore * target_fpr + (1 - p_ignore) * (
        (1 - p_right) * coalesce(score >= left_threshold, false)::INT
        + p_right * coalesce(score >= right_threshold, false)::INT), (score >= 0.5)::INT) AS p_default
FROM holdout_scores LEFT JOIN ({FIT_EQUALIZED_ODDS}) USING ({_MODEL_KEYS}, sex)
"""

DECISION_TABLE = f"""
WITH decided AS (
    SELECT *, (score >= 0.5)::DOUBLE AS p_default FROM holdout_scores WHERE stage IN ('tuned', 'reweighed', 'joint')
    UNION ALL
    SELECT * REPLACE ('equalized_odds' AS stage) FROM ({EQUALIZED_ODDS_PROBABILITIES}) chances WHERE chances.stage = 'tuned'
), gaps AS (
    SELECT * REPLACE (CASE WHEN eo_difference < 1e-9 THEN 0 ELSE eo_difference END AS eo_difference)
    FROM ({parity(group_rates_sql(unpivot_groups_sql("decided"), _MODEL_KEYS, "(1 - p_default)"), _MODEL_KEYS)})
), techniques AS (
    SELECT model_name, stage AS technique, roc_auc, f1, accuracy,
        sex.dp_ratio AS dp_ratio_sex, age.dp_ratio AS dp_ratio_age_group,
        sex.eo_difference AS eo_difference_sex, age.eo_difference AS eo_difference_age_group,
        CASE WHEN sex.dp_ratio + age.dp_ratio IS NOT NULL THEN least(sex.dp_ratio, age.dp_ratio) END AS min_dp_ratio,
        coalesce(min_dp_ratio >= 0.8 - 1e-12, false) AS passes
    FROM (SELECT {_MODEL_KEYS}, {decision_metrics_sql("p_default")} FROM decided GROUP BY ALL)
    LEFT JOIN (SELECT {_MODEL_KEYS}, roc_auc FROM ({COMPARE_MODELS})) USING ({_MODEL_KEYS})
    LEFT JOIN (FROM gaps WHERE attribute = 'sex') sex USING ({_MODEL_KEYS})
    LEFT JOIN (FROM gaps WHERE attribute = 'age_group') age USING ({_MODEL_KEYS})
)
SELECT *, passes AND roc_auc IS NOT NULL AND row_number() OVER (
    PARTITION BY model_name, passes
    ORDER BY roc_auc DESC NULLS LAST, greatest(eo_difference_sex, eo_difference_age_group), technique
) = 1 AS recommended
FROM techniques
"""
