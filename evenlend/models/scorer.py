"""Scoring and persistence for a trained model and its preprocessor."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from evenlend.models.additive import AdditiveModel
from evenlend.models.linear import LinearModel
from evenlend.models.matrices import map_vectors
from evenlend.models.pair_terms import PairedModel
from evenlend.models.preprocessing import Preprocessor
from evenlend.models.trees import Forest, TreeEnsemble
from evenlend.sources.sinks import Outputs

MODEL_KINDS = {
    model_cls.__name__: model_cls
    for model_cls in (LinearModel, TreeEnsemble, Forest, AdditiveModel, PairedModel)
}


@dataclass(frozen=True)
class Scorer:
    """A model with its preprocessor and training settings. Predicts the probability of default from raw features."""

    family: str
    settings: Mapping[str, Any]
    preprocessor: Preprocessor
    model: LinearModel | TreeEnsemble | AdditiveModel | PairedModel

    def score(self, df: DataFrame, keep: Sequence[Column | str]) -> DataFrame:
        """Score each row and return the ``keep`` columns plus ``score``."""
        model = self.model
        return map_vectors(
            df,
            keep,
            self.preprocessor.vector(),
            lambda x: [model.score(x)],
            {"score": "double"},
        )

    def step_functions(self, spark: SparkSession) -> DataFrame:
        """Return an additive model's step functions, with bin edges in the original column units."""
        raw_edges = tuple(
            self.preprocessor.in_own_units(slot, edges)
            for slot, edges in enumerate(self.model.edges)
        )
        return replace(self.model, edges=raw_edges).steps(spark).coalesce(1)

    def save(self, outputs: Outputs) -> None:
        """Write the model as a Parquet table. The metadata is written last, so it serves as a success marker."""
        outputs.write(
            self.model.table(outputs.spark).coalesce(1), self.model.table_name
        )
        metadata = {
            "family": self.family,
            "kind": type(self.model).__name__,
            "settings": self.settings,
            "preprocessor": self.preprocessor.to_document(),
        }
        outputs.write_document(metadata, "model")

    @classmethod
    def load(cls, outputs: Outputs) -> Scorer:
        metadata = outputs.read_document("model")
        model_cls = MODEL_KINDS[metadata["kind"]]
        preprocessor = Preprocessor.from_document(metadata["preprocessor"])
        model = model_cls.from_table(
            outputs.read(model_cls.table_name), preprocessor.features
        )
        return cls(metadata["family"], metadata["settings"], preprocessor, model)


def score_all(
    df: DataFrame,
    scorers: Mapping[tuple, Scorer],
    key_names: Sequence[str],
    keep: Sequence[Column | str],
) -> DataFrame:
    """Return one row ``(*key_names, *keep, score)`` per input row and scorer, with the scorer's key in ``key_names``.

    Scorers with the same preprocessing share one scan, and a model listed under several keys is evaluated once.
    """
    models_by_preprocessor = defaultdict(dict)
    for key, scorer in scorers.items():
        models_by_preprocessor[scorer.preprocessor][key] = scorer.model

    def score_group(
        preprocessor: Preprocessor, models: Mapping[tuple, Any]
    ) -> DataFrame:
        by_id = {id(model): model for model in models.values()}
        unique_models = list(by_id.values())
        indices = [list(by_id).index(id(model)) for model in models.values()]
        wide_df = map_vectors(
            df,
            keep,
            preprocessor.vector(),
            lambda x: [np.array([model.score(x) for model in unique_models])[indices]],
            {"scores": "array<double>"},
        )
        long_df = wide_df.select("*", posexplode("scores").alias("place", "score"))
        key_cols = (
            lit(list(values))[col("place")].alias(name)
            for name, values in zip(key_names, zip(*models))
        )
        return long_df.select(*key_cols, *wide_df.columns[:-1], "score")

    return reduce(
        DataFrame.union,
        (score_group(*group) for group in models_by_preprocessor.items()),
    )
