"""Scoring with the saved models in DuckDB SQL."""

from evenlend.plans.exploration_sql import ACCOUNT_VALUES

_FEATURE_VALUES = (
    f"(SELECT account AS id, column_name AS feature, x FROM ({ACCOUNT_VALUES}))"
)
_DECISION = "1 / (1 + exp(-margin)) AS score, (score >= 0.5)::INT AS predicted"

LINEAR_INTERCEPT = "(SELECT coefficient FROM linear_terms WHERE feature = 'intercept')"
SCALED_VALUE = "(coalesce(x, fill_value) - center) / spread"

SCORE_LINEAR_MODEL = f"""
SELECT *, {_DECISION} FROM (
    SELECT id, {LINEAR_INTERCEPT} + sum(coefficient * {SCALED_VALUE}) AS margin
    FROM {_FEATURE_VALUES} JOIN linear_terms USING (feature) GROUP BY id
)
"""

LINEAR_ATTRIBUTIONS = f"""
SELECT id, feature, {SCALED_VALUE} AS scaled_value,
    coefficient * (scaled_value - avg(scaled_value) OVER (PARTITION BY feature)) AS attribution,
    (SELECT avg(margin) FROM ({SCORE_LINEAR_MODEL})) AS base_value
FROM {_FEATURE_VALUES} JOIN linear_terms USING (feature)
"""

SCORE_TREE_MODEL = f"""
WITH RECURSIVE cells AS MATERIALIZED {_FEATURE_VALUES}, visits AS (
    SELECT id, unnest((SELECT list(node_id) FROM tree_nodes WHERE node_depth = 0)) AS node_id FROM card_accounts
    UNION ALL
    SELECT id, CASE WHEN coalesce(x < threshold, missing_left) THEN left_id ELSE right_id END
    FROM visits JOIN tree_nodes USING (node_id) JOIN cells USING (id, feature) WHERE NOT is_leaf
)
SELECT *, {_DECISION}
FROM (SELECT id, sum(leaf_value) AS margin FROM visits JOIN tree_nodes USING (node_id) WHERE is_leaf GROUP BY id)
"""

_ADDITIVE_BINS = """
SELECT feature, bin_no, CASE WHEN bin_no > 1 THEN lower_edge END AS lower_edge,
    CASE WHEN bin_no > 0 THEN lead(bins.lower_edge) OVER (PARTITION BY feature ORDER BY bin_no) END AS upper_edge,
    effect
FROM additive_bins bins WHERE feature <> 'intercept'
"""

ACCOUNT_BINS = f"""
SELECT id, feature, bin_no, effect FROM {_FEATURE_VALUES} JOIN ({_ADDITIVE_BINS}) USING (feature)
WHERE CASE WHEN x IS NULL THEN bin_no = 0
    ELSE bin_no > 0 AND coalesce(x >= lower_edge, true) AND coalesce(x < upper_edge, true) END
"""

SCORE_ADDITIVE_MODEL = f"""
SELECT id, base_value, base_value + total AS margin, {_DECISION}, top_features, top_effects FROM (
    SELECT id, (SELECT effect FROM additive_bins WHERE feature = 'intercept') AS base_value, sum(effect) AS total,
        list(feature ORDER BY abs(effect) DESC, feature)[1:15] AS top_features,
        list(effect ORDER BY abs(effect) DESC, feature)[1:15] AS top_effects
    FROM ({ACCOUNT_BINS}) GROUP BY id
)
"""

ADDITIVE_SHAPE_FUNCTIONS = f"""
WITH placed AS ({ACCOUNT_BINS}), leaders AS (
    SELECT feature, avg(abs(effect)) AS importance,
        row_number() OVER (ORDER BY importance DESC, feature)::INT AS rank_no
    FROM placed GROUP BY feature QUALIFY rank_no <= 4
), counts AS (
    SELECT feature, bin_no, count(*) AS n,
        avg(default_payment_next_month) FILTER (default_payment_next_month IN (0, 1)) AS default_rate
    FROM placed JOIN card_accounts USING (id) GROUP BY ALL
)
SELECT feature, bin_no, rank_no, importance, lower_edge, upper_edge, effect, coalesce(n, 0) AS n_accounts, default_rate
FROM ({_ADDITIVE_BINS}) JOIN leaders USING (feature) LEFT JOIN counts USING (feature, bin_no)
"""
