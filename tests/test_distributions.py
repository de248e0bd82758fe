"""Tail probabilities against published critical values and numerical integration."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vlepulse.functions.distributions import chi_square_tail, correlation_tail, f_tail


def integral(density, start, end):
    """Gauss-Legendre quadrature over many short stretches."""
    x, w = np.polynomial.legendre.leggauss(30)
    edges = np.linspace(start, end, 4001)
    half = np.diff(edges)[:, None] / 2
    return float((density(edges[:-1, None] + half * (x + 1)) * w * half).sum())


def chi_square_reference(t, df):
    log_c = -df / 2 * math.log(2) - math.lgamma(df / 2)
    return integral(lambda x: np.exp(log_c + (df / 2 - 1) * np.log(x) - x / 2), t, max(t, df) + 60 * math.sqrt(df) + 200)


def f_reference(t, a, b):
    log_c = math.lgamma((a + b) / 2) - math.lgamma(a / 2) - math.lgamma(b / 2)
    # In terms of an angle: the beta variable a t / (a t + b) is its squared sine.
    start = math.atan(math.sqrt(a * t / b))
    end = min(math.pi / 2, start + (30 + math.sqrt(a)) / math.sqrt(b))
    return integral(lambda v: 2 * np.exp(log_c + (a - 1) * np.log(np.sin(v)) + (b - 1) * np.log(np.cos(v))), start, end)


def test_published_critical_values(spark):
    row = spark.range(1).select(
        chi_square_tail(F.lit(3.841458820694124), F.lit(1)).alias("a"), chi_square_tail(F.lit(18.307038053275146), F.lit(10)).alias("b"),
        f_tail(F.lit(161.4476387975881), F.lit(1), F.lit(1)).alias("c"), f_tail(F.lit(3.708264820604063), F.lit(3), F.lit(10)).alias("d"),
        correlation_tail(F.lit(0.6318968), F.lit(10)).alias("e"), chi_square_tail(F.lit(0.0), F.lit(3)).alias("f")).first()
    assert list(row)[:4] == pytest.approx([0.05] * 4, abs=1e-10)
    assert row["e"] == pytest.approx(0.05, abs=1e-6) and row["f"] == 1


def test_tails_equal_numerical_integrals(spark):
    chi = [(x * df, df) for df in (2, 3, 7, 40, 501, 20000) for x in (0.01, 0.5, 0.97, 1.0, 1.03, 1.5, 4.0)]
    rows = spark.createDataFrame([(float(t), d) for t, d in chi], "t DOUBLE, df INT").select("t", "df", chi_square_tail(F.col("t"), F.col("df")).alias("p"))
    for r in rows.collect():
        assert r.p == pytest.approx(chi_square_reference(r.t, r.df), abs=1e-10), r
    cases = [(t, a, b) for a in (2, 3, 12, 300) for b in (1, 2, 5, 60, 28000) for t in (0.02, 0.6, 1.0, 1.2, 3.0, 40.0)]
    rows = spark.createDataFrame(cases, "t DOUBLE, a INT, b INT").select("*", f_tail(F.col("t"), F.col("a"), F.col("b")).alias("p"))
    for r in rows.collect():
        assert r.p == pytest.approx(f_reference(r.t, r.a, r.b), abs=1e-9), r


def test_f_tends_to_chi_square(spark):
    row = spark.range(1).select(f_tail(F.lit(2.5), F.lit(3), F.lit(2_000_000_000)).alias("f"),
                                chi_square_tail(F.lit(7.5), F.lit(3)).alias("chi")).first()
    assert row["f"] == pytest.approx(row["chi"], abs=1e-8)
