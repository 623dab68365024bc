"""Convert a dataset into the preprocessed rows that trainers scan."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property, partial
from threading import Lock
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    floor,
    lit,
)

from evenlend.functions.draws import random_bits, uniform
from evenlend.functions.values import present
from evenlend.models.preprocessing import Preprocessor, fit_preprocessors
from evenlend.operators.sampling import assign_stratified_folds
from evenlend.operators.weights import ClassBalance
from evenlend.runtime import run_concurrently, materialize
from evenlend.training.binning import FeatureDistribution, compute_feature_distributions
from evenlend.training.dataset import LABEL, Dataset
from evenlend.training.scans import Chunk, TrainingRows

# Every task shuffles its partial sums on every scan, so it needs enough rows to amortize that overhead.
MIN_ROWS_PER_TASK = 8_000
MAX_ROWS_PER_TASK = 1_000_000

NO_FOLD = -1


class FitSpec(NamedTuple):
    """Specification of one model to train: its hyperparameters, training subset and row weighting."""

    settings: Any
    part: int
    class_weights: tuple[float, float]
    reweighed: bool = False

    def row_weights(self, chunk: Chunk) -> np.ndarray:
        weights = np.take(self.class_weights, chunk.label)
        return weights * chunk.weight if self.reweighed else weights


class TrainingSubset(NamedTuple):
    """The training rows matching the ``member`` predicate, with a class balance and preprocessor fit on them alone."""

    member: Column
    classes: ClassBalance
    preprocessor: Preprocessor


@dataclass(frozen=True)
class TrainingSet:
    """One or more subsets of a dataset's training rows. ``rows`` stores each row once, even if subsets overlap."""

    dataset: Dataset
    parts: Sequence[TrainingSubset]
    rows: TrainingRows
    _lock: Lock = field(default_factory=Lock, repr=False, compare=False)

    @classmethod
    def whole(cls, dataset: Dataset) -> TrainingSet:
        """Build a training set with a single subset containing all training rows."""
        return cls._build(dataset, lit(NO_FOLD), 1)

    @classmethod
    def folds(cls, dataset: Dataset, n_folds: int) -> TrainingSet:
        """Build a cross-validation training set in which subset k contains the training rows outside fold k."""
        fold = assign_stratified_folds(
            dataset.training, dataset.key, LABEL, n_folds, dataset.seed
        )
        return cls._build(
            replace(dataset, rows=dataset.rows.withColumn("_fold", fold)),
            col("_fold"),
            n_folds,
        )

    def distributions(self, part: int) -> Sequence[FeatureDistribution]:
        """Return a subset's feature distributions. The first call computes them for all subsets in one scan."""
        with self._lock:
            return self._distributions[part]

    @cached_property
    def _distributions(self) -> list[list[FeatureDistribution]]:
        predicates, _, preprocessors = zip(*self.parts)
        return compute_feature_distributions(
            self.dataset.training, self.dataset.numeric, predicates, preprocessors
        )

    @classmethod
    def _build(cls, dataset: Dataset, fold: Column, n_subsets: int) -> TrainingSet:
        train_df = dataset.training
        predicates = [fold != fold_idx for fold_idx in range(n_subsets)]
        count_exprs = (
            array(*(count_if(predicate & (col(LABEL) == y)) for y in (0, 1)))
            for predicate in predicates
        )
        (n_rows, *class_counts), preprocessors = run_concurrently(
            train_df.sparkSession,
            train_df.agg(count("*"), *count_exprs).first,
            lambda: fit_preprocessors(
                train_df, dataset.numeric, dataset.categorical, predicates
            ),
        )
        if not all(map(all, class_counts)):
            raise ValueError("a model needs training rows of both classes")
        subsets = list(
            map(
                TrainingSubset,
                predicates,
                (ClassBalance(*pair) for pair in class_counts),
                preprocessors,
            )
        )
        return cls(dataset, subsets, _store_rows(dataset, fold, preprocessors, n_rows))


def _store_rows(
    dataset: Dataset, fold: Column, preprocessors: Sequence[Preprocessor], n_rows: int
) -> TrainingRows:
    """Checkpoint the rows as evenly partitioned raw vectors. Categories get 1-based indices shared by all subsets."""
    categories: dict[str, list[str]] = {}
    for encoding in (
        feature
        for preprocessor in preprocessors
        for feature in preprocessor.categorical
    ):
        categories[encoding.column] = sorted(
            {*categories.get(encoding.column, ()), *encoding.categories}
        )
    category_indices = (
        array_position(lit(values), col(name).cast("string"))
        for name, values in categories.items()
    )
    train_df = dataset.training.select(
        fold.cast("int").alias("fold"),
        random_bits("resampling", dataset.seed, dataset.key).alias("key"),
        col(LABEL).cast("int").alias("label"),
        "weight",
        array(*map(present, dataset.numeric), *category_indices)
        .cast("array<double>")
        .alias("x"),
        array().cast("array<double>").alias("margins"),
    )
    n_cores = dataset.rows.sparkSession.sparkContext.defaultParallelism
    workload = n_rows * len(preprocessors)
    n_waves = math.ceil(workload / (n_cores * MAX_ROWS_PER_TASK))
    n_tasks = min(max(n_rows // MIN_ROWS_PER_TASK, 1), n_cores * n_waves)
    partition_id = floor(uniform("task", dataset.seed, "key") * n_tasks).cast("int")
    view = partial(_preprocess_chunk, dataset.numeric, categories, preprocessors)
    checkpointed_df = materialize(train_df.repartitionById(n_tasks, partition_id))
    return TrainingRows(
        checkpointed_df, n_rows, n_tasks, range(len(preprocessors)), view
    )


def _preprocess_chunk(
    numeric: Sequence[str],
    categories: Mapping[str, list[str]],
    preprocessors: Sequence[Preprocessor],
    chunk: Chunk,
) -> Chunk:
    """Impute, scale and one-hot encode a chunk's raw values, matching ``Preprocessor.vector`` for its subset."""
    preprocessor = preprocessors[chunk.part]
    raw = dict(zip([*numeric, *categories], chunk.x))

    def impute(column: str, fill_value: float) -> np.ndarray:
        return np.where(np.isnan(raw[column]), fill_value, raw[column])

    features = [
        (impute(feature.column, feature.fill_value) - feature.center) / feature.spread
        for feature in preprocessor.numeric
    ]
    for feature in preprocessor.categorical:
        category_to_index = {
            category: index
            for index, category in enumerate(categories[feature.column], 1)
        }
        values = impute(feature.column, category_to_index[feature.fill_value])
        features += [
            values == category_to_index[category] for category in feature.categories
        ]
    return chunk._replace(x=np.array(features, float).reshape(-1, len(chunk.label)))
