"""Tail probabilities of common distributions as column expressions, from series whose terms are all positive.

Each is right to about 1e-12 for degrees of freedom up to a billion. Where a bound on the tail shows that it is below
1e-25, the result is 0 or 1 without a series, so that the number of terms grows only with the root of the degrees.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Exponent beyond which a tail counts as empty.
_FAR = 60.0


def _stirling_rest(z: Column) -> Column:
    """What Stirling's formula for the logarithm of the gamma function leaves out; for z of 8 or more."""
    return 1 / (12 * z) - 1 / (360 * z ** 3) + 1 / (1260 * z ** 5) - 1 / (1680 * z ** 7)


def _sum_to(last: int, term: Callable[[int], Column]) -> Column:
    total = term(0)
    for i in range(1, last):
        total = total + term(i)
    return total


def log_gamma(a: Column) -> Column:
    """Natural logarithm of the gamma function for a above 0."""
    z = a + 8
    return ((z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + _stirling_rest(z) - _sum_to(8, lambda i: F.log(a + i)))


def _log_gamma_step(b: Column, a: Column) -> Column:
    """log_gamma(b + a) - log_gamma(b), also where both are so large that their difference would lose its digits."""
    z = b + 8
    return (a * F.log(z) + (z + a - 0.5) * F.log1p(a / z) - a + _stirling_rest(z + a) - _stirling_rest(z)
            - _sum_to(8, lambda i: F.log1p(a / (b + i))))


def _series(terms: Column, ratio: Callable[[Column], Column]) -> Column:
    """1 + r(1) + r(1) r(2) + ... with this number of terms."""
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def step(state: Column, n: Column) -> Column:
        term = state["term"] * ratio(n.cast("double"))
        return F.struct(term.alias("term"), (state["sum"] + term).alias("sum"))

    return F.aggregate(F.sequence(F.lit(1), terms.cast("int")), start, step, lambda state: state["sum"])


def chi_square_tail(statistic: Column, df: Column) -> Column:
    """Probability that a chi-square variable with ``df`` degrees of freedom is at least ``statistic``."""
    a, t = df.cast("double") / 2, statistic.cast("double") / 2
    far = t - a - a * F.log(t / a)  # by Chernoff's bound, the farther tail is below exp(-far)
    terms = F.greatest(t - a, F.lit(0.0)) + 12 * F.sqrt(F.greatest(t, a)) + 100
    below = F.exp(a * F.log(t) - t - log_gamma(a + 1)) * _series(terms, lambda n: t / (a + n))
    return F.when(t <= 0, 1.0).when(far > _FAR, F.when(t > a, 0.0).otherwise(1.0)).otherwise(
        F.greatest(F.lit(0.0), 1 - below))


def _beta_below(y: Column, rest: Column, a: Column, b: Column) -> Column:
    """Probability that a beta variable (a, b) is below ``y``, which is at most one half; ``rest`` is 1 - y."""
    terms = 2 * F.greatest(y * (a + b) - a, F.lit(0.0)) + 24 * F.sqrt(a + F.greatest(y * (a + b), F.lit(0.0))) + 100
    front = F.exp(a * F.log(y) + b * F.log(rest) + _log_gamma_step(b, a) - log_gamma(a + 1))
    return front * _series(terms, lambda n: y * (a + b + n - 1) / (a + n))


def f_tail(statistic: Column, df1: Column, df2: Column) -> Column:
    """Probability that an F variable with these degrees of freedom is at least ``statistic``."""
    a, b = df1.cast("double") / 2, df2.cast("double") / 2
    scaled = statistic.cast("double") * a
    y, rest = scaled / (scaled + b), b / (scaled + b)
    mean = a / (a + b)
    far = (a + b) * (mean * F.log(mean / y) + (1 - mean) * (F.log1p(-mean) - F.log(rest)))
    return (F.when(scaled <= 0, 1.0).when(far > _FAR, F.when(y > mean, 0.0).otherwise(1.0))
            .when(y <= 0.5, F.greatest(F.lit(0.0), 1 - _beta_below(y, rest, a, b)))
            .otherwise(F.least(F.lit(1.0), _beta_below(rest, y, b, a))))


def correlation_tail(r: Column, n: Column) -> Column:
    """Two-sided probability of a Pearson correlation at least as far from 0 over ``n`` rows of unrelated normal values."""
    df = n - 2
    return F.when(F.abs(r) >= 1, 0.0).otherwise(f_tail(r * r * df / (1 - r * r), F.lit(1), df))
