"""A labelled table, split into training and test rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from evenlend.operators.profile import split_columns_by_type
from evenlend.operators.sampling import stratified_holdout_flag
from evenlend.operators.weights import filter_labelled, with_reweighing_weights
from evenlend.runtime import materialize, spread
from evenlend.settings import SEED, TEST_SHARE

LABEL = "defaulted"


@dataclass(frozen=True)
class Dataset:
    """Labelled rows with ``defaulted``, ``is_test`` and ``weight`` columns, plus the feature column names.

    The rows are materialized, so every scan in a study reads the same snapshot.
    """

    rows: DataFrame
    key: str
    numeric: Sequence[str]
    categorical: Sequence[str]
    seed: int = SEED

    @classmethod
    def unsplit(
        cls,
        df: DataFrame,
        key: str,
        label: str,
        excluded: Collection[str] = (),
        seed: int = SEED,
    ) -> Dataset:
        """Use all labelled rows for training. All columns except the key, the label and ``excluded`` are features."""
        added_columns = {"is_test": lit(False), "weight": lit(1.0)}
        if conflicts := ({LABEL, *added_columns} - {label}) & set(df.columns):
            raise ValueError(
                f"a dataset needs these column names for itself: {', '.join(sorted(conflicts))}"
            )
        labelled_df = materialize(
            filter_labelled(spread(df), label).withColumnRenamed(label, LABEL)
        )
        return cls(
            labelled_df.withColumns(added_columns),
            key,
            *split_columns_by_type(labelled_df, {key, LABEL, *excluded}),
            seed,
        )

    @classmethod
    def split(
        cls,
        df: DataFrame,
        key: str,
        label: str,
        excluded: Collection[str] = (),
        seed: int = SEED,
        test_fraction: Fraction = TEST_SHARE,
    ) -> Dataset:
        """Like ``unsplit``, but hold out a stratified fraction of the rows for testing."""
        dataset = cls.unsplit(df, key, label, excluded, seed)
        is_test = stratified_holdout_flag(dataset.rows, key, LABEL, test_fraction, seed)
        return replace(dataset, rows=dataset.rows.withColumn("is_test", is_test))

    @property
    def training(self) -> DataFrame:
        return self.rows.where(~col("is_test"))

    @property
    def test(self) -> DataFrame:
        return self.rows.where("is_test")

    def reweighed(self, group: Column) -> Dataset:
        """Set ``weight`` so that group and label are independent in the training rows. Test rows get null."""
        weighted_df = with_reweighing_weights(
            self.rows.withColumn("_group", group),
            LABEL,
            "_group",
            learn_from=~col("is_test"),
        )
        return replace(self, rows=weighted_df.drop("_group"))
