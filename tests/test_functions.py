import math
from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import array, col

from evenlend.functions import draws
from evenlend.functions.categories import age_band, joint_group, recode, relabel
from evenlend.functions.distributions import correlation_p_value, normal_tail
from evenlend.functions.periods import month_start, week_start
from evenlend.functions.rowwise import row_count_if, row_mean, row_stddev
from evenlend.functions.values import double_array_literal, nan_to_null
from evenlend.operators import resampling
from evenlend.runtime import create_small_df
from tests.support import NAN


def evaluate(spark, expression, schema, rows):
    return [
        value
        for (value,) in create_small_df(spark, rows, schema)
        .select(expression)
        .collect()
    ]


def test_age_bands_include_upper_bound(spark):
    bands = {
        None: None,
        -1: None,
        0: None,
        1: "<25",
        25: "<25",
        26: "25-34",
        55: "45-54",
        100: "55+",
        101: None,
    }
    assert evaluate(spark, age_band(col("age")), "age int", zip(bands)) == list(
        bands.values()
    )


def test_recode_uses_default_for_unmapped_and_null_codes(spark):
    codes = [(1,), (7,), (None,)]
    assert evaluate(spark, recode(col("code"), {1: "one"}), "code int", codes) == [
        "one",
        None,
        None,
    ]
    assert evaluate(spark, recode(col("code"), {1: "one"}, "?"), "code int", codes) == [
        "one",
        "?",
        "?",
    ]


def test_relabelling_matches_exactly(spark):
    texts = zip(["n/a", "N/A", None])
    assert evaluate(
        spark, relabel(col("text"), ["n/a"], "-"), "text string", texts
    ) == ["-", "N/A", "-"]


def test_joint_group_formats_nulls_as_nan(spark):
    rows = [("Female", "25-34"), (None, "55+"), (None, None)]
    groups = evaluate(spark, joint_group(["a", "b"]), "a string, b string", rows)
    assert groups == ["Female_25-34", "nan_55+", "nan_nan"]


def test_joint_group_requires_two_attributes():
    with pytest.raises(ValueError, match="two attributes"):
        joint_group(["sex"])


def test_row_statistics_skip_missing_values(spark):
    columns = ["a", "b", "c"]
    df = create_small_df(
        spark,
        [(1.0, NAN, 3.0), (None, -4.0, None), (None, NAN, None)],
        "a double, b double, c double",
    )
    stats_df = nan_to_null(df).select(
        row_mean(columns),
        row_stddev(columns, row_mean(columns)),
        row_count_if(columns, "> 0"),
    )
    assert list(map(tuple, stats_df.collect())) == [
        (2.0, math.sqrt(2), 2),
        (-4.0, None, 0),
        (None, None, 0),
    ]


def test_double_array_literal_preserves_full_precision(spark):
    values = [0.1 + 0.2, -5e-324, 1.7976931348623157e308, math.inf, -math.inf]
    assert tuple(
        spark.range(1)
        .select(double_array_literal(values), double_array_literal([]))
        .first()
    ) == (values, [])


def test_periods_use_utc_regardless_of_session_time_zone(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    timestamps = zip(
        [datetime(2024, 3, 31, 23, 59, tzinfo=UTC), datetime(2024, 4, 1, tzinfo=UTC)]
    )
    actual = evaluate(
        session, array(week_start("at"), month_start("at")), "at timestamp", timestamps
    )
    assert actual == [
        [date(2024, 3, 25), date(2024, 3, 1)],
        [date(2024, 4, 1), date(2024, 4, 1)],
    ]


def test_normal_tail_matches_erfc(spark):
    z_scores = [*np.linspace(-9, 9, 73).tolist(), 60.0, -1e6]
    actual = evaluate(spark, normal_tail(col("z")), "z double", zip(z_scores))
    assert actual == pytest.approx(
        [math.erfc(z / math.sqrt(2)) / 2 for z in z_scores], abs=1e-14
    )


def test_correlation_p_values_match_numerical_integration(spark):
    def compute_reference_p_value(r, n):
        def integrate_from(start):
            angles = np.linspace(start, math.pi / 2, 200_001)
            return np.trapezoid(np.cos(angles) ** (n - 3), angles)

        return integrate_from(math.asin(abs(r))) / integrate_from(0)

    cases = [
        (r, n) for r in (0.0, 0.004, -0.3, 0.9, 1.0) for n in (3, 4, 5, 26, 27, 200_000)
    ]
    actual = evaluate(
        spark,
        correlation_p_value(col("r"), col("n")),
        "r double, n int",
        [*cases, (0.5, 2)],
    )
    assert actual == pytest.approx(
        [*(compute_reference_p_value(*case) for case in cases), None], abs=1e-6
    )


def test_random_columns_have_expected_moments_and_are_uncorrelated(spark):
    columns = [
        draws.uniform("a", 1, "id"),
        draws.uniform("b", 1, "id"),
        draws.uniform("a", 2, "id"),
    ]
    samples = (
        spark.range(40_000)
        .select("id", *columns, draws.normal("a", 1, "id"))
        .toPandas()
        .to_numpy()
    )
    assert samples.mean(axis=0)[1:] == pytest.approx([0.5, 0.5, 0.5, 0], abs=0.02)
    assert samples.var(axis=0)[1:] == pytest.approx(
        [1 / 12, 1 / 12, 1 / 12, 1], rel=0.04
    )
    assert np.corrcoef(samples.T) == pytest.approx(np.eye(5), abs=0.025)


def test_resampling_draws_depend_only_on_key_and_resample_index():
    keys = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 20_000)
    samples = resampling.draws(keys, 0, 11)
    assert (resampling.draws(keys[5:9], 3, 6) == samples[3:9, 5:9]).all()
    poisson_weights = resampling.build_poisson_lookup().take(samples)
    assert (poisson_weights.mean(), poisson_weights.var()) == pytest.approx(
        (1, 1), abs=0.02
    )
    assert np.corrcoef(poisson_weights) == pytest.approx(np.eye(11), abs=0.035)
    assert resampling.build_bernoulli_lookup(1.0).all()
