"""Decline reasons reuse one feature vector per row for both the score and its explanation."""

import pytest

from evenlend.models.explanations import decline_reasons
from evenlend.models.linear import LinearModel
from evenlend.models.preprocessing import Encoding, Preprocessor, Scaling
from evenlend.models.scorer import Scorer
from evenlend.runtime import materialize, create_small_df

PREPROCESSOR = Preprocessor((Scaling("debt"),), (Encoding("kind", ("p",), "p"),))
SCORER = Scorer(
    "logistic",
    {},
    PREPROCESSOR,
    LinearModel(0.0, tuple(map(Scaling, PREPROCESSOR.features)), (1.0, 0.0)),
)


def get_decline_reasons(spark, debts):
    rows = [(row_id, debt, "p") for row_id, debt in enumerate(debts)]
    return decline_reasons(
        SCORER,
        materialize(
            create_small_df(spark, rows, "id bigint, debt double, kind string")
        ),
        "id",
    )


def test_feature_vector_is_built_once_for_score_and_reasons(spark, capsys):
    get_decline_reasons(spark, [1.0]).explain()
    assert capsys.readouterr().out.count("transform(") == 1


@pytest.mark.parametrize(
    "debts, expected",
    [
        ([-1.0], []),
        ([-1.0, 0.0, None, 2.0], [(1, 0, None), (2, 0, None), (3, 1, "num__debt")]),
    ],
)
def test_rows_at_or_above_threshold_are_declined(spark, debts, expected):
    actual = get_decline_reasons(spark, debts).collect()
    assert sorted((row.id, row.reason_no, row.feature) for row in actual) == expected
