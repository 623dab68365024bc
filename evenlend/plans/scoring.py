"""Batch scoring and explanation jobs that apply the three saved models to the full card portfolio."""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    lit,
    posexplode,
    transform,
    try_divide,
    when,
)

from evenlend.functions.distributions import logistic
from evenlend.models import explanations
from evenlend.models.additive import AdditiveModel
from evenlend.models.explanations import top_k_slots, slot_to_feature_name, raw_vector
from evenlend.models.linear import LinearModel
from evenlend.models.matrices import map_vectors
from evenlend.models.trees import TreeEnsemble
from evenlend.operators.metrics import predict
from evenlend.operators.ordering import get_top_k
from evenlend.plans.inputs import load_account_features
from evenlend.runtime import run_concurrently, materialize, spread
from evenlend.sources.sinks import Outputs
from evenlend.sources.tables import ACCOUNT_LABEL, read_table


def _load_scoring_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(load_account_features(spark, data_dir))


def _load_model(spark: SparkSession, data_dir: str, kind: type):
    return kind.from_table(read_table(spark, data_dir, kind.table_name))


def _with_predictions(margins: DataFrame) -> DataFrame:
    return margins.withColumn("score", logistic(col("margin"))).withColumn(
        "predicted", predict()
    )


def score_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every account with the saved linear model and its saved preprocessing."""
    margin = _load_model(spark, data_dir, LinearModel).margin_column()
    return _with_predictions(
        load_account_features(spark, data_dir).select("id", margin.alias("margin"))
    )


def _score_with_trees(
    accounts: DataFrame, model: TreeEnsemble, *keep: Column | str
) -> DataFrame:
    vector = raw_vector(model.features)
    return _with_predictions(
        map_vectors(
            accounts, keep, vector, lambda x: [model.margin(x)], {"margin": "double"}
        )
    )


def score_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every account with the saved tree ensemble."""
    return _score_with_trees(
        _load_scoring_accounts(spark, data_dir),
        _load_model(spark, data_dir, TreeEnsemble),
        "id",
    )


def _score_with_breakdown(
    accounts: DataFrame, model: AdditiveModel | TreeEnsemble, top: int
) -> DataFrame:
    def explain_batch(x: np.ndarray) -> list[np.ndarray]:
        effects = model.contributions(x)
        top_indices = top_k_slots(np.abs(effects), top)
        return [
            model.base_value + effects.sum(axis=0),
            top_indices,
            np.take_along_axis(effects, top_indices, axis=0),
        ]

    schema = {"margin": "double", "slots": "array<int>", "top_effects": "array<double>"}
    return _with_predictions(
        map_vectors(accounts, ["id"], raw_vector(model.features), explain_batch, schema)
    ).select(
        "id",
        lit(model.base_value).alias("base_value"),
        *("margin", "score", "predicted"),
        transform(
            "slots", lambda slot: slot_to_feature_name(model.features, slot)
        ).alias("top_features"),
        "top_effects",
    )


def score_additive_model(
    spark: SparkSession, data_dir: str, top: int = 15
) -> DataFrame:
    """Score every account with the saved additive model and list its top contributions by absolute value."""
    return _score_with_breakdown(
        _load_scoring_accounts(spark, data_dir),
        _load_model(spark, data_dir, AdditiveModel),
        top,
    )


def tree_score_breakdown(
    spark: SparkSession, data_dir: str, top: int = 15
) -> DataFrame:
    """Return each account's tree-ensemble score and top Shapley values by magnitude, for a waterfall chart."""
    return _score_with_breakdown(
        _load_scoring_accounts(spark, data_dir),
        _load_model(spark, data_dir, TreeEnsemble),
        top,
    )


def _compute_linear_attributions(accounts: DataFrame, model: LinearModel) -> DataFrame:
    scaled_vector = array(*(feature.scaled() for feature in model.inputs))
    return explanations.linear_attributions(
        accounts, ["id"], scaled_vector, model, background=accounts
    )


def linear_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each account's linear score into per-feature attributions relative to the average account."""
    attributions = _compute_linear_attributions(
        load_account_features(spark, data_dir),
        _load_model(spark, data_dir, LinearModel),
    )
    return attributions.withColumnRenamed("feature_value", "scaled_value")


def tree_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each account's tree-ensemble score into exact per-feature Shapley values."""
    model = _load_model(spark, data_dir, TreeEnsemble)
    return explanations.compute_attributions(
        _load_scoring_accounts(spark, data_dir),
        ["id"],
        raw_vector(model.features),
        model,
    )


def attributions_by_value(
    spark: SparkSession, data_dir: str, n_bands: int = 10
) -> DataFrame:
    """Summarize tree-ensemble attributions by feature value band, like a beeswarm plot aggregated over the portfolio."""
    model = _load_model(spark, data_dir, TreeEnsemble)
    return explanations.summarize_by_value_band(
        _load_scoring_accounts(spark, data_dir), model, n_bands
    )


def _compute_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    accounts = _load_scoring_accounts(spark, data_dir)

    def compute_linear() -> DataFrame:
        return explanations.compute_importances(
            _compute_linear_attributions(
                accounts, _load_model(spark, data_dir, LinearModel)
            ),
            "linear",
        )

    def compute_for_model(kind: type, model_name: str) -> DataFrame:
        model = _load_model(spark, data_dir, kind)
        return explanations.model_importances(
            accounts, raw_vector(model.features), model, model_name
        )

    importance_dfs = run_concurrently(
        spark,
        compute_linear,
        lambda: compute_for_model(TreeEnsemble, "trees"),
        lambda: compute_for_model(AdditiveModel, "additive"),
    )
    return reduce(DataFrame.union, importance_dfs)


def global_feature_importance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank the features of the three saved models by mean absolute contribution across the portfolio."""
    outputs = Outputs.of(spark, "global_feature_importance", output_dir)
    return outputs.report(
        _compute_feature_importances(spark, data_dir),
        "feature_importance",
        "csv",
        partition_by=["model_name"],
    )


def importance_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank correlation between post-hoc feature importances and the additive model's intrinsic ones."""
    return explanations.importance_rank_correlation(
        materialize(_compute_feature_importances(spark, data_dir)), "additive"
    )


def additive_shape_functions(
    spark: SparkSession, data_dir: str, top: int = 4
) -> DataFrame:
    """Return the shape functions of the additive model's top features, with each bin's count and default rate."""
    model = _load_model(spark, data_dir, AdditiveModel)
    accounts = _load_scoring_accounts(spark, data_dir)
    vector = raw_vector(model.features)
    label = when(col(ACCOUNT_LABEL).isin(0, 1), col(ACCOUNT_LABEL)).alias("label")
    bin_stats = (
        map_vectors(
            accounts, [label], vector, lambda x: [model.bins(x)], {"bins": "array<int>"}
        )
        .select("label", posexplode("bins").alias("slot", "bin_no"))
        .groupBy("slot", "bin_no")
        .agg(count("*").alias("n_accounts"), avg("label").alias("default_rate"))
        .withColumn("feature", slot_to_feature_name(model.features, col("slot")))
    )
    bins = materialize(
        model.steps(spark)
        .join(bin_stats, ["feature", "bin_no"], "left")
        .fillna(0, "n_accounts")
    )
    importance = try_divide(
        F.sum(F.abs("effect") * col("n_accounts")), F.sum("n_accounts")
    ).alias("importance")
    top_features = get_top_k(
        bins.groupBy("feature").agg(importance),
        [-col("importance"), col("feature")],
        top,
    )
    return bins.join(broadcast(top_features), "feature").select(
        *("feature", "bin_no", "rank_no", "importance"),
        *("lower_edge", "upper_edge", "effect", "n_accounts", "default_rate"),
    )


def adverse_action_reasons(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_reasons: int = 4,
) -> DataFrame:
    """Score all accounts with the saved tree ensemble and return the top adverse action reasons for each decline.

    A reason is a feature that increases the predicted default risk. A declined account with no reasons gets one row
    with ``reason_no`` 0. Attribution is far more expensive than scoring, so it runs only on declined accounts.
    """
    model = _load_model(spark, data_dir, TreeEnsemble)
    outputs = Outputs.of(spark, "adverse_action_reasons", output_dir)
    is_declined = col("predicted") == 1
    scored = _score_with_trees(
        _load_scoring_accounts(spark, data_dir),
        model,
        "id",
        raw_vector(model.features).alias("x"),
    )
    scored = materialize(scored.withColumn("x", when(is_declined, col("x"))))
    decisions = scored.select(
        "id",
        "score",
        when(is_declined, "declined").otherwise("approved").alias("decision"),
    )

    top_reasons = explanations.reasons(
        scored.where(is_declined), ["id", "score"], col("x"), model, max_reasons
    )
    reasons = top_reasons.select(
        "id", "reason_no", "score", "feature", "feature_value", "attribution"
    )
    outputs.write(decisions, "decisions")
    return outputs.store(reasons, "reasons")
