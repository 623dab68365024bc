"""Probability functions missing from Spark SQL, implemented as native column expressions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asin,
    exp,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    when,
)

# Hart's (1968) rational approximation of the normal tail, highest power first. Its absolute error is about 1e-16.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)


def _polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    return reduce(
        lambda acc, coefficient: acc * x + coefficient,
        coefficients[1:],
        lit(coefficients[0]),
    )


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-log_odds))


def normal_tail(z: Column) -> Column:
    """Return the standard normal survival function P(Z > z). Pass a plain column: ``z`` is referenced many times."""
    x = F.abs(z)
    upper_tail = (
        exp(-x * x / 2)
        * _polynomial(x, _TAIL_NUMERATOR)
        / _polynomial(x, _TAIL_DENOMINATOR)
    )
    return when(z < 0, 1 - upper_tail).otherwise(upper_tail)


def correlation_p_value(r: Column, n: Column) -> Column:
    """Return the two-sided p-value of a correlation over ``n`` pairs (t-test with ``n - 2`` degrees of freedom).

    For integer degrees of freedom, the t distribution is a finite series in ``1 - r**2`` (Abramowitz and Stegun
    26.7.3-4).
    """
    dof = n - 2
    parity = dof % 2
    sine = least(F.abs(r), lit(1.0))
    cosine_squared = 1 - sine * sine

    n_terms = floor(dof / 2)
    series = aggregate(
        F.filter(sequence(n_terms, lit(0)), lambda k: k > 0),
        lit(0.0),
        lambda acc, k: 1
        + acc * cosine_squared * (2 * k - 1 + parity) / (2 * k + parity),
    )
    central_prob_odd = (asin(sine) + sine * sqrt(cosine_squared) * series) * (
        2 / math.pi
    )
    p_value = greatest(
        1 - when(parity == 1, central_prob_odd).otherwise(sine * series), lit(0.0)
    )
    return when(r.isNotNull() & (dof > 0), p_value)
