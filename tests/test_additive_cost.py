"""Test that the additive trainer preprocesses each row once, regardless of the number of scans."""

from dataclasses import replace

import numpy as np
import pytest
from evenlend.training.families import ADDITIVE
from evenlend.training.gradients import log_loss
from tests.training_support import make_random_folds


def test_rows_are_preprocessed_once_for_all_scans(spark):
    folds = make_random_folds(spark, n_rows=600, n_folds=2, n_tasks=2)
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(chunk):
        rows_processed.add(len(chunk.label))
        return chunk

    tracked_folds = replace(folds, rows=folds.rows.viewed(count_rows))
    ADDITIVE.train(
        tracked_folds,
        *(
            ADDITIVE.fit_of(tracked_folds, {"max_scans": 3}, part=part)
            for part in (0, 1)
        )
    )
    assert rows_processed.value == 600


@pytest.mark.parametrize("label", [0, 1])
def test_log_loss_is_numerically_stable(label):
    margin = np.array([-1e300, -800, -30, -1e-9, 0, 0.5, 30, 800, 1e300])
    np.testing.assert_allclose(
        log_loss(margin, label), np.logaddexp(0, margin) - label * margin, rtol=1e-14
    )
