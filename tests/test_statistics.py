"""Quantiles, box statistics, histograms, correlations, cleaning edge cases."""

import pytest
from pyspark.sql import functions as F

from vlepulse.functions.columns import period_semester, period_year
from vlepulse.operators import cleaning, stats
from vlepulse.operators.quantiles import box_stats, exact_quantiles


def test_cap_interpolates(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,), (None,)], "x DOUBLE")
    caps = cleaning.caps_dict(cleaning.quantile_caps(df, ["x"], 0.98))
    assert caps["x"] == pytest.approx(92.32)
    capped = [r[0] for r in cleaning.apply_caps(df, caps).orderBy(F.col("x").asc_nulls_last()).collect()]
    assert capped[:5] == pytest.approx([1, 2, 3, 4, 92.32]) and capped[5] is None


def test_exact_quantiles_match_numpy(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    vals = rng.integers(0, 500, 3000).astype(float)
    df = spark.createDataFrame([(int(i % 3), float(v)) for i, v in enumerate(vals)], "g INT, v DOUBLE")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", [0.1, 0.5, 0.98]).collect()}
    for g in range(3):
        sub = vals[np.arange(len(vals)) % 3 == g]
        for p in (0.1, 0.5, 0.98):
            assert got[g][f"q_{str(p).replace('.', '_')}"] == pytest.approx(np.quantile(sub, p))


def test_quantiles_from_narrow_brackets(spark):
    """Low accuracy makes brackets that leave most values out; ranks must stay exact, at group edges and with ties too."""
    import numpy as np

    rng = np.random.default_rng(3)
    groups = {0: rng.normal(size=20000), 1: np.repeat([1.0, 2.0, 7.0], [5000, 1, 4999]), 2: rng.normal(size=2),
              3: np.array([5.0]), 4: rng.integers(0, 50, 9000).astype(float), 5: rng.normal(size=7)}
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals] + [(6, None), (5, None)]
    df = spark.createDataFrame(rows, "g INT, v DOUBLE").repartition(6)
    probs = [0.0, 0.01, 0.25, 0.5, 0.501, 0.98, 1.0]
    for few in (True, False):
        got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, few_groups=few, accuracy=200).collect()}
        assert set(got) == set(groups)
        for g, vals in groups.items():
            assert got[g]["n"] == len(vals)
            assert list(got[g])[2:] == pytest.approx([np.quantile(vals, p) for p in probs], rel=1e-12)


def test_box_stats_example(spark):
    df = spark.createDataFrame([("a", float(v)) for v in (1, 2, 3, 4, 100)], "g STRING, v DOUBLE")
    r = box_stats(df, ["g"], "v").first()
    assert (r["q1"], r["median"], r["q3"]) == (2, 3, 4)
    assert (r["whisker_low"], r["whisker_high"], r["n_outliers"], r["n"]) == (1, 4, 1, 5)


def test_histogram_closed_last_bin_and_constant(spark):
    df = spark.createDataFrame([(float(i), 5.0) for i in range(11)], "x DOUBLE, c DOUBLE")
    rows = {(r["column_name"], r["bin"]): r for r in stats.histogram(df, ["x", "c"]).collect()}
    assert [rows[("x", b)]["count"] for b in range(10)] == [1] * 9 + [2]
    assert sum(rows[("c", b)]["count"] for b in range(10)) == 11
    assert rows[("c", 0)]["lower"] == 4.5 and rows[("c", 9)]["upper"] == pytest.approx(5.5)


def test_correlation_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0), (2.0, 4.0, 3.0), (3.0, 7.0, 3.0)], "a DOUBLE, b DOUBLE, c DOUBLE")
    r = {(x["x"], x["y"]): x["r"] for x in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert r[("a", "c")] is None and r[("a", "a")] == pytest.approx(1.0)
    assert r[("a", "b")] == pytest.approx(r[("b", "a")])


def test_period_code_split_strips_all_whitespace(spark):
    df = spark.createDataFrame([("\t2013J\n",), (None,)], "p STRING")
    rows = df.select(period_year(F.col("p")).alias("y"), period_semester(F.col("p")).alias("s")).collect()
    assert (rows[0]["y"], rows[0]["s"]) == ("2013", "J")
    assert (rows[1]["y"], rows[1]["s"]) == (None, None)


def test_zero_fill_then_dedupe(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, 0, "a")], "k INT, v INT, s STRING")
    filled = cleaning.zero_fill(df)
    assert filled.distinct().count() == 1
    assert cleaning.duplicate_count(filled).first()["duplicates"] == 1


def test_empty_table_keeps_columns(spark):
    df = spark.createDataFrame([], "a INT, b STRING")
    assert cleaning.empty_columns(df) == []


def test_duplicate_columns(spark):
    df = spark.createDataFrame([(0, 0.0, "0", None, 1), (0, 0.0, "0", None, 2)],
                               "a INT, b DOUBLE, c STRING, d DOUBLE, e INT")
    got = {r["column_name"]: r["same_as"] for r in cleaning.duplicate_columns(df).collect()}
    assert got == {"b": "a"}


def test_crosstab_shares_sum_to_one(spark):
    df = spark.createDataFrame([("x", "P"), ("x", "F"), ("y", "P")], "c STRING, final_result STRING")
    rows = stats.crosstab_share(df, ["c"], "final_result").collect()
    assert len(rows) == 4
    by = {}
    for r in rows:
        by.setdefault(r["value"], 0.0)
        by[r["value"]] += r["share"]
    assert by == {"x": pytest.approx(1.0), "y": pytest.approx(1.0)}
