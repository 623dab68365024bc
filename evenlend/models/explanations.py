"""Model explanations: feature attributions, reason codes, feature importances and their rank correlations."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    desc,
    lit,
    posexplode,
    rank,
    transform,
    when,
)

from evenlend.functions.distributions import correlation_p_value
from evenlend.functions.values import sum_terms, double_array_literal, present
from evenlend.models.additive import AdditiveModel
from evenlend.models.linear import LinearModel
from evenlend.models.matrices import as_matrix, chunks, map_vectors, mean_vector
from evenlend.models.pair_terms import PairedModel
from evenlend.models.scorer import Scorer
from evenlend.models.trees import TreeEnsemble
from evenlend.operators.correlation import pearson
from evenlend.operators.metrics import predict
from evenlend.operators.ordering import get_top_k
from evenlend.operators.quantiles import unpivot_to_series, summarize_series
from evenlend.operators.significance import P_VALUE_DECIMALS
from evenlend.settings import DECISION_THRESHOLD

# Round Shapley values so that floating-point noise cannot produce a spurious reason or break a tie.
SHAPLEY_DECIMALS = 12


def raw_vector(features: Sequence[str]) -> Column:
    """Assemble the named columns into a vector, with null for missing values."""
    return array(*map(present, features))


def slot_to_feature_name(features: Sequence[str], slot: Column) -> Column:
    return lit(list(features))[slot]


def _explode_by_slot(
    df: DataFrame,
    keep: Sequence[str],
    vector: Column,
    model: TreeEnsemble | AdditiveModel,
) -> DataFrame:
    output_types = dict.fromkeys(("feature_value", "attribution"), "array<double>")
    wide_df = map_vectors(
        df, keep, vector, lambda x: [x, model.contributions(x)], output_types
    )
    long_df = wide_df.select(
        *keep, "feature_value", posexplode("attribution").alias("slot", "attribution")
    )
    return long_df.withColumn("feature_value", col("feature_value")[col("slot")])


def compute_attributions(
    df: DataFrame,
    keep: Sequence[str],
    vector: Column,
    model: TreeEnsemble | AdditiveModel,
) -> DataFrame:
    """Return one attribution per input row and feature. A row's attributions and ``base_value`` sum to its margin."""
    return _explode_by_slot(df, keep, vector, model).select(
        *keep,
        slot_to_feature_name(model.features, col("slot")).alias("feature"),
        "feature_value",
        "attribution",
        lit(model.base_value).alias("base_value"),
    )


def summarize_by_value_band(
    df: DataFrame, model: TreeEnsemble | AdditiveModel, n_bands: int
) -> DataFrame:
    """Compute the range and mean of the attributions per quantile band of each feature column in ``df``.

    Bands start at 1, and missing values form band 0. Equal values share a band, so bands may be uneven or absent.
    """
    quantile_levels = [step / n_bands for step in range(1, n_bands)]
    summaries = summarize_series(unpivot_to_series(df, model.features), quantile_levels)
    edges = [
        summaries[slot].quantiles if slot in summaries else quantile_levels
        for slot in range(len(model.features))
    ]
    slot = col("slot")
    value = col("feature_value")
    n_edges_below = sum_terms(
        (double_array_literal(edge_by_slot)[slot] < value).cast("int")
        for edge_by_slot in zip(*edges)
    )
    bands_df = (
        _explode_by_slot(df, [], raw_vector(model.features), model)
        .groupBy(
            slot, when(value.isNull(), 0).otherwise(n_edges_below + 1).alias("band_no")
        )
        .agg(
            count("*").alias("n"),
            F.min(value).alias("lowest_value"),
            F.max(value).alias("highest_value"),
            avg("attribution").alias("mean_attribution"),
            F.min("attribution").alias("lowest_attribution"),
            F.max("attribution").alias("highest_attribution"),
        )
    )
    return bands_df.select(
        slot_to_feature_name(model.features, slot).alias("feature"),
        *bands_df.columns[1:],
    )


def linear_attributions(
    df: DataFrame,
    keep: Sequence[str],
    scaled_vector: Column,
    model: LinearModel,
    background: DataFrame,
) -> DataFrame:
    """Return each linear term minus its ``background`` mean, with the same schema as ``compute_attributions``."""
    exploded_values = posexplode(scaled_vector).alias("slot", "feature_value")
    means = mean_vector(background, scaled_vector, len(model.features))
    slot = col("slot")
    return df.select(*keep, exploded_values).select(
        *keep,
        slot_to_feature_name(model.features, slot).alias("feature"),
        "feature_value",
        (
            double_array_literal(model.coefficients)[slot]
            * (col("feature_value") - double_array_literal(means)[slot])
        ).alias("attribution"),
        lit(model.centered_on(means).base_value).alias("base_value"),
    )


def top_k_slots(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each record's top ``k`` feature slots by descending score, breaking ties by ascending slot."""
    return np.argsort(-scores.T, axis=1, kind="stable")[:, :k].T.astype(np.int32)


def reasons(
    df: DataFrame,
    keep: Sequence[str],
    vector: Column,
    model: LinearModel | TreeEnsemble | AdditiveModel | PairedModel,
    max_reasons: int,
    to_display_values: Callable[
        [int, np.ndarray], np.ndarray
    ] = lambda slot, values: values,
) -> DataFrame:
    """Return the features that most increase each row's default risk, ranked by ``reason_no`` starting at 1.

    A row with no positive attribution gets ``reason_no`` 0. ``to_display_values`` converts a slot's values to the
    reported ``feature_value``. Pairwise interaction terms have no ``feature_value``.
    """

    def select_top_contributions(x: np.ndarray) -> list[np.ndarray]:
        contributions = model.contributions(x)
        slots = top_k_slots(contributions, max_reasons)
        values = np.full(contributions.shape, np.nan)
        values[: len(x)] = [
            to_display_values(slot, slot_values) for slot, slot_values in enumerate(x)
        ]
        return [
            slots,
            np.take_along_axis(values, slots, axis=0),
            np.take_along_axis(contributions, slots, axis=0),
        ]

    output_types = {
        "slot": "array<int>",
        "value": "array<double>",
        "share": "array<double>",
    }
    is_reason = col("push.share") > 0
    return (
        map_vectors(df, keep, vector, select_top_contributions, output_types)
        .select(*keep, posexplode(arrays_zip(*output_types)).alias("place", "push"))
        .where(is_reason | (col("place") == 0))
        .select(
            *keep,
            when(is_reason, col("place") + 1).otherwise(0).alias("reason_no"),
            when(
                is_reason, slot_to_feature_name(model.features, col("push.slot"))
            ).alias("feature"),
            when(is_reason, col("push.value")).alias("feature_value"),
            when(is_reason, col("push.share")).alias("attribution"),
        )
    )


def decline_reasons(
    scorer: Scorer, df: DataFrame, key: str, max_reasons: int = 4
) -> DataFrame:
    """Return ``reasons`` for the rows a trained model declines, with feature values in their original units."""
    model = scorer.model
    vectors_df = df.select(key, scorer.preprocessor.vector().alias("x"))

    def filter_declined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score and filter in one Python pass, so that only declined rows are serialized back to the JVM."""
        for chunk in chunks(batches):
            score = model.score(as_matrix(chunk["x"]))
            yield chunk.append_column("score", pa.array(score)).filter(
                score >= DECISION_THRESHOLD
            )

    declined_df = vectors_df.mapInArrow(
        filter_declined, vectors_df.schema.toNullable().add("score", "double")
    )
    return reasons(
        declined_df,
        [key, "score"],
        col("x"),
        model,
        max_reasons,
        scorer.preprocessor.in_own_units,
    )


def score_with_attributions(
    scorer: Scorer, df: DataFrame, keep: Sequence[str], max_reasons: int = 4
) -> DataFrame:
    """Return each row's score and decision, with its ``feature_values`` and exact ``attributions`` in slot order.

    The attributions and ``base_value`` sum to the log-odds or, for a forest, to the score. For declined rows,
    ``reasons`` lists the features with the largest positive attributions, with ties broken by name. Needs no shuffle.
    """
    model = scorer.model
    preprocessor = scorer.preprocessor
    slots_by_name = np.array(
        sorted(range(len(model.features)), key=model.features.__getitem__), np.int32
    )

    def explain(x: np.ndarray) -> list[np.ndarray]:
        contributions = model.contributions(x)
        if isinstance(model, TreeEnsemble):
            contributions = contributions.round(SHAPLEY_DECIMALS)
        return [
            model.score(x),
            contributions,
            slots_by_name[top_k_slots(contributions[slots_by_name], max_reasons)],
        ]

    output_types = {
        "score": "double",
        "attributions": "array<double>",
        "leaders": "array<int>",
    }
    values = preprocessor.unscaled_vector().alias("feature_values")
    is_declined = predict() == 1
    reason_slots = F.filter(
        "leaders", lambda slot: is_declined & (col("attributions")[slot] > 0)
    )
    return map_vectors(
        df, [*keep, values], preprocessor.vector(), explain, output_types
    ).select(
        *keep,
        "score",
        is_declined.alias("declined"),
        lit(model.base_value).alias("base_value"),
        "feature_values",
        "attributions",
        transform(
            reason_slots, lambda slot: slot_to_feature_name(model.features, slot)
        ).alias("reasons"),
    )


def _rank_importances(importances_df: DataFrame, model_name: str) -> DataFrame:
    ranked_df = get_top_k(importances_df, [-col("importance"), col("feature")])
    return ranked_df.select(lit(model_name).alias("model_name"), "*")


def compute_importances(attributions_df: DataFrame, model_name: str) -> DataFrame:
    """Return each feature's mean absolute attribution and its 1-based rank, with ties broken by name."""
    return _rank_importances(
        attributions_df.groupBy("feature").agg(
            avg(F.abs("attribution")).alias("importance")
        ),
        model_name,
    )


def model_importances(
    df: DataFrame, vector: Column, model: TreeEnsemble | AdditiveModel, model_name: str
) -> DataFrame:
    """Return the same result as ``compute_importances`` on ``compute_attributions``, using map-side aggregation."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            totals = np.abs(model.contributions(as_matrix(chunk[0]))).sum(axis=1)
            yield pa.record_batch(
                {
                    "feature": model.features,
                    "total": totals,
                    "n": [len(chunk)] * len(totals),
                }
            )

    partial_sums_df = df.select(vector.alias("x")).mapInArrow(
        compute_partial_sums, "feature string, total double, n bigint"
    )
    return _rank_importances(
        partial_sums_df.groupBy("feature").agg(
            (F.sum("total") / F.sum("n")).alias("importance")
        ),
        model_name,
    )


def scorer_importances(
    scorer: Scorer, train_df: DataFrame, test_df: DataFrame
) -> DataFrame:
    """Compute feature importances on the training set for additive models, and on the test set for all others."""
    model = scorer.model
    vector = scorer.preprocessor.vector()
    if isinstance(model, LinearModel):
        return compute_importances(
            linear_attributions(test_df, [], vector, model, background=train_df),
            scorer.family,
        )
    return model_importances(
        train_df if isinstance(model, AdditiveModel) else test_df,
        vector,
        model,
        scorer.family,
    )


def with_common_ranks(importances_df: DataFrame, benchmark: str) -> DataFrame:
    """Join every other model's importances to the benchmark's, and re-rank both over their common features.

    Rank 1 is the most important, and ties get their average rank.
    """
    is_benchmark = col("model_name") == benchmark
    benchmark_df = importances_df.where(is_benchmark).select(
        "feature", col("importance").alias("benchmark")
    )
    joined_df = importances_df.where(~is_benchmark).join(benchmark_df, "feature")

    def mean_rank(column: str) -> Column:
        window = Window.partitionBy("model_name").orderBy(desc(column))
        return (rank().over(window) + count("*").over(window)) / 2

    return joined_df.withColumns(
        {f"{name}_rank": mean_rank(name) for name in ("importance", "benchmark")}
    )


def importance_rank_correlation(importances_df: DataFrame, benchmark: str) -> DataFrame:
    """Compute the Spearman correlation and p-value between the benchmark's importances and every other model's."""
    n = count("*")
    correlations_df = (
        with_common_ranks(importances_df, benchmark)
        .groupBy("model_name")
        .agg(
            n.cast("int").alias("n_common"),
            when(n >= 3, pearson("importance_rank", "benchmark_rank")).alias(
                "spearman_r"
            ),
        )
    )
    models_df = (
        importances_df.select("model_name")
        .where(col("model_name") != benchmark)
        .distinct()
    )
    return (
        models_df.join(correlations_df, "model_name", "left")
        .fillna(0, "n_common")
        .withColumn(
            "p_value",
            F.round(
                correlation_p_value(col("spearman_r"), col("n_common")),
                P_VALUE_DECIMALS,
            ),
        )
    )
