"""Model evaluation in DuckDB SQL."""

from evenlend.plans.exploration_sql import (
    GROUP_DEFAULT_RATES,
    PEARSON,
    TARGET_CORRELATIONS,
)


def unpivot_groups_sql(relation: str) -> str:
    """Build a subquery that unpivots the protected attributes to long format, dropping null groups."""
    return f"(SELECT * FROM {relation} UNPIVOT (group_value FOR attribute IN (sex, age_group)))"


def mean_rank_sql(column: str, keys: str) -> str:
    return f"rank() OVER (PARTITION BY {keys} ORDER BY {column}) + (count(*) OVER (PARTITION BY {keys}, {column}) - 1) / 2"


def decision_metrics_sql(predicted: str) -> str:
    true_positives = f"sum({predicted} * defaulted)"
    return f"""coalesce(2 * {true_positives} / nullif(sum({predicted}) + sum(defaulted), 0), 0) AS f1,
    coalesce({true_positives} / nullif(sum({predicted}), 0), 0) AS precision_rate,
    coalesce({true_positives} / nullif(sum(defaulted), 0), 0) AS recall_rate,
    avg(1 - abs({predicted} - defaulted)) AS accuracy"""


def metrics(relation: str, keys: str) -> str:
    """Build a query that computes all evaluation metrics, grouped by ``keys``.

    ROC-AUC uses the rank-sum formula, and PR-AUC is computed as average precision.
    """
    return f"""
SELECT {keys}, count(*) AS n, sum(defaulted)::BIGINT AS n_positive,
    (sum(place * defaulted) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * (n - n_positive), 0) AS roc_auc,
    CASE WHEN n_positive < n THEN avg(tp / (tp + fp)) FILTER (defaulted = 1) END AS pr_auc,
    max(abs(tp / nullif(positives, 0) - fp / nullif(negatives, 0))) AS ks_statistic,
    avg((score - defaulted) ** 2) AS brier_score, {decision_metrics_sql("(score >= 0.5)::INT")}, avg(score) AS mean_score
FROM (
    SELECT *, {mean_rank_sql("score", keys)} AS place,
        sum(defaulted) OVER downwards AS tp, sum(1 - defaulted) OVER downwards AS fp,
        sum(defaulted) OVER whole AS positives, sum(1 - defaulted) OVER whole AS negatives
    FROM {relation}
    WINDOW whole AS (PARTITION BY {keys}), downwards AS (PARTITION BY {keys} ORDER BY score DESC)
) GROUP BY {keys}
"""


COMPARE_MODELS = f"""
SELECT * EXCLUDE (mean_score), roc_auc IS NOT NULL
    AND row_number() OVER (PARTITION BY stage ORDER BY roc_auc DESC NULLS LAST, model_name) = 1 AS is_best
FROM ({metrics("holdout_scores", "model_name, stage")})
"""

METRICS_BY_PROTECTED_GROUP = f"""
SELECT * EXCLUDE (precision_rate, recall_rate, accuracy)
FROM ({metrics(unpivot_groups_sql("holdout_scores"), "model_name, stage, attribute, group_value")})
"""

SCORE_CURVES = """
SELECT DISTINCT model_name, stage, score AS threshold,
    (sum(defaulted) OVER downwards)::BIGINT AS tp, (sum(1 - defaulted) OVER downwards)::BIGINT AS fp,
    tp / nullif(sum(defaulted) OVER whole, 0) AS tpr, fp / nullif(sum(1 - defaulted) OVER whole, 0) AS fpr,
    tp / (tp + fp) AS precision_rate
FROM holdout_scores
WINDOW whole AS (PARTITION BY model_name, stage), downwards AS (PARTITION BY model_name, stage ORDER BY score DESC)
"""

CONFUSION_MATRIX = """
SELECT model_name, stage, (cell // 2)::INT AS defaulted, (cell % 2)::INT AS predicted,
    count(*) FILTER (cell = 2 * actual + (score >= 0.5)::INT) AS n
FROM (SELECT model_name, stage, score, defaulted AS actual, unnest(range(4)) AS cell FROM holdout_scores)
GROUP BY model_name, stage, cell
"""

CALIBRATION_CURVE = """
WITH deciles AS (
    SELECT model_name, stage, [ordered[k * (len(ordered) - 1) // 10 + 1] FOR k IN range(1, 10)] AS cuts
    FROM (SELECT model_name, stage, list(score ORDER BY score) AS ordered FROM holdout_scores GROUP BY ALL)
)
SELECT model_name, stage, bin_no, count(*) AS n, avg(score) AS mean_score, avg(defaulted) AS default_rate
FROM (
    SELECT *, len([cut FOR cut IN cuts IF cut < score])::INT AS bin_no
    FROM holdout_scores JOIN deciles USING (model_name, stage)
) GROUP BY ALL
"""

_MODEL_PAIR_KEYS = "stage, model_a, model_b"

SCORE_RANK_AGREEMENT = f"""
WITH shared AS (
    SELECT stage, a.model_name AS model_a, b.model_name AS model_b, a.score AS score_a, b.score AS score_b
    FROM holdout_scores a JOIN holdout_scores b USING (stage, case_id) WHERE a.model_name < b.model_name
)
SELECT {_MODEL_PAIR_KEYS}, count(*) AS n_common, CASE WHEN count(*) >= 3 THEN {PEARSON} END AS spearman_r
FROM (SELECT {_MODEL_PAIR_KEYS}, {mean_rank_sql("score_a", _MODEL_PAIR_KEYS)} AS x, {mean_rank_sql("score_b", _MODEL_PAIR_KEYS)} AS y FROM shared)
GROUP BY {_MODEL_PAIR_KEYS}
"""

# Standard normal quantiles at 0.975, 0.95 and 0.8.
_TWO_SIDED = "1.959963984540054e0"
_ONE_SIDED = "1.6448536269514722e0"
_POWER = "0.8416212335729143e0"

SAMPLE_SIZE_PLAN = f"""
WITH rates AS (
    SELECT 'rate_gap' AS kind, attribute AS subject, max(default_rate) AS p, min(default_rate) AS q, {_TWO_SIDED} AS z
    FROM ({GROUP_DEFAULT_RATES}) GROUP BY attribute
    UNION ALL
    SELECT 'auc_gap', 'baseline', max(roc_auc) FILTER (model_name <> 'logistic'),
        max(roc_auc) FILTER (model_name = 'logistic'), {_ONE_SIDED}
    FROM ({COMPARE_MODELS}) WHERE stage = 'baseline'
), needs AS (
    SELECT kind, subject, abs(2 * asin(sqrt(p)) - 2 * asin(sqrt(q))) AS effect,
        2 * ceil(((z + {_POWER}) / effect) ** 2) AS required_n
    FROM rates
    UNION ALL
    SELECT 'correlation', column_name, atanh(abs(pearson_r)) AS effect,
        ceil((({_TWO_SIDED} + {_POWER}) / effect) ** 2 + 3)
    FROM (SELECT column_name, pearson_r FROM ({TARGET_CORRELATIONS}) UNION ALL SELECT 'pilot', 0.5)
)
SELECT *, row_number() OVER (ORDER BY required_n DESC, kind, subject) = 1 AS governs
FROM needs WHERE effect > 0 AND isfinite(effect)
"""

DECISION_SWAP_SETS = """
WITH shared AS (
    SELECT c.model_name, c.stage, s.defaulted, 'all' AS "all", s.sex, s.age_group,
        c.score < 0.5 AND s.score >= 0.5 AS swaps_in, c.score >= 0.5 AND s.score < 0.5 AS swaps_out
    FROM holdout_scores s JOIN holdout_scores c USING (case_id)
    WHERE s.model_name = 'logistic' AND s.stage = 'tuned' AND (c.model_name <> 'logistic' OR c.stage <> 'tuned')
)
SELECT model_name, stage, attribute, group_value, count(*) AS n_common,
    count(*) FILTER (swaps_in AND defaulted = 0) AS good_in, count(*) FILTER (swaps_in AND defaulted = 1) AS bad_in,
    count(*) FILTER (swaps_out AND defaulted = 0) AS good_out, count(*) FILTER (swaps_out AND defaulted = 1) AS bad_out,
    bad_out - bad_in AS fewer_missed_defaults, good_in - good_out AS fewer_good_declined,
    (good_in + bad_in + good_out + bad_out) / n_common AS swap_rate
FROM shared UNPIVOT (group_value FOR attribute IN ("all", sex, age_group))
GROUP BY model_name, stage, attribute, group_value
"""
