"""Test decisions and explanations from the models saved by a study."""

import json

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from evenlend.models.explanations import score_with_attributions
from evenlend.models.linear import LinearModel
from evenlend.models.preprocessing import Preprocessor, Scaling
from evenlend.models.scorer import Scorer

LINE_KEY_COLUMNS = ["file_name", "line_no"]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("deployment")


def test_sorts_tied_reasons_by_name_and_scores_infinite_features(spark):
    preprocessor = Preprocessor(tuple(map(Scaling, "zaB")), ())
    model = LinearModel(
        0.0, tuple(map(Scaling, preprocessor.features)), (1.0, 1.0, 1.0)
    )
    rows = [
        (1, 1.0, 1.0, 1.0),
        (2, 2.0, None, 1.0),
        (3, 1.0, -5.0, 0.0),
        (4, 0.0, 0.0, 0.0),
        (5, np.inf, -np.inf, 1.0),
    ]
    df = spark.createDataFrame(rows, "id long, z double, a double, B double")
    actual = sorted(
        score_with_attributions(
            Scorer("logistic", {}, preprocessor, model), df, ["id"]
        ).collect()
    )
    assert ["".join(name[-1] for name in row.reasons) for row in actual] == [
        "Baz",
        "zB",
        "",
        "",
        "zB",
    ]
    assert [row.declined for row in actual] == [True, True, False, True, True]
