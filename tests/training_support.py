"""Synthetic training data for trainer performance tests."""

from dataclasses import replace

import numpy as np
import pandas as pd
from pyspark.sql.functions import col

from evenlend.runtime import materialize
from evenlend.training.dataset import Dataset
from evenlend.training.training_set import TrainingSet


def make_random_folds(spark, n_rows, n_folds, n_tasks):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.normal(size=(n_rows, 6)), columns=list("abcdef"))
    pdf["kind"] = rng.choice(list("pqrs"), n_rows)
    risk = (
        pdf["a"] * pdf["b"] + pdf["c"] + (pdf["kind"] == "q") + rng.normal(size=n_rows)
    )
    pdf = pdf.assign(id=np.arange(n_rows), y=(risk > 1).astype(int))
    dataset = Dataset.unsplit(spark.createDataFrame(pdf), "id", "y").reweighed(
        col("c") > 0
    )
    folds = TrainingSet.folds(dataset, n_folds)
    repartitioned_df = materialize(folds.rows.frame.repartition(n_tasks))
    return replace(
        folds, rows=replace(folds.rows, frame=repartitioned_df, n_tasks=n_tasks)
    )


def count_started_jobs(spark):
    return 1 + max(spark.sparkContext.statusTracker().getJobIdsForGroup(), default=-1)
