"""Association tests against tables worked by hand."""

import numpy as np
import pytest

from vlepulse.operators.association import association_tests


def by_variable(df, *args):
    return {r["variable"]: r for r in association_tests(df, *args).collect()}


def test_worked_example(spark):
    """A made-up two-by-two table (20, 30; 30, 20) and groups 1 2 3, 2 3 4 and 5 6 7."""
    table = [("a", "p")] * 20 + [("a", "q")] * 30 + [("b", "p")] * 30 + [("b", "q")] * 20
    rows = [(x, y, None, "same") for x, y in table] + [(None, "p", None, "same"), ("a", None, 9.0, "same")]
    got = by_variable(spark.createDataFrame(rows, "x STRING, y STRING, v DOUBLE, one STRING"), ["x", "one"], ["v"], "y")
    assert tuple(got["x"])[1:] == ("chi_square", 100, pytest.approx(4.0), 1, None, pytest.approx(0.0455002639, abs=1e-9))
    assert tuple(got["one"])[1:] == ("chi_square", 101, None, 0, None, None)
    assert tuple(got["v"])[1:] == ("anova", 0, None, 0, 0, None)
    groups = {"p": [1, 2, 3], "q": [2, 3, 4], "r": [5, 6, 7]}
    rows = [(float(v), 1.0 if g == "p" else 2.0, g) for g, values in groups.items() for v in values]
    got = by_variable(spark.createDataFrame(rows, "v DOUBLE, fixed DOUBLE, y STRING"), ["y"], ["v", "fixed"], "y")
    assert tuple(got["v"])[1:] == ("anova", 9, pytest.approx(13.0), 2, 6, pytest.approx((1 + 13 / 3) ** -3, abs=1e-12))
    assert tuple(got["fixed"])[1:] == ("anova", 9, None, 2, 6, None)
    assert got["y"]["statistic"] == pytest.approx(18) and got["y"]["df1"] == 4  # a column tells all about itself


def test_unrelated_columns_and_renamed_levels(spark):
    rng = np.random.default_rng(2)
    rows = [(int(a), int(b), float(v)) for a, b, v in zip(rng.integers(0, 5, 4000), rng.integers(0, 3, 4000), rng.normal(size=4000))]
    df = spark.createDataFrame(rows, "a INT, y INT, v DOUBLE")
    got = by_variable(df, ["a"], ["v"], "y")
    assert all(0.001 < r["p_value"] < 1 for r in got.values())
    renamed = by_variable(df.selectExpr("concat('level ', 9 - a) a", "concat('r', 7 - y) y", "v"), ["a"], ["v"], "y")
    for name in ("a", "v"):
        assert (renamed[name]["statistic"], renamed[name]["p_value"]) == pytest.approx((got[name]["statistic"], got[name]["p_value"]))
