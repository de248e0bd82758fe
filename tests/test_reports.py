"""Statistics, encodings and features that reports and models are made of, on small tables worked by hand."""

import pytest
from pyspark.sql import functions as F

from vlepulse.functions.columns import binarize, lenient_number
from vlepulse.operators import profiling, stats
from vlepulse.operators.activity import activity_features_by_assessment
from vlepulse.operators.encoding import apply_codes, book_to_dict, code_book, one_hot
from vlepulse.plans.outcome import summary_points
from vlepulse.schemas import raw_schema


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_codes_follow_sorted_order_for_many_levels(spark):
    levels = spark.range(150_000).select(F.format_string("%06d", "id").alias("name"), (F.col("id") % 3).cast("string").alias("kind"))
    book = code_book(levels, ["name", "kind"])
    unknown = spark.createDataFrame([(None, "9")], "name STRING, kind STRING")
    coded = apply_codes(levels.unionByName(unknown), book, ["name", "kind"])
    assert coded.columns == ["name", "kind"]
    assert coded.where("name % 3 <> kind").count() == 0 and coded.where("name is null and kind is null").count() == 1
    assert coded.agg(F.count("name"), F.max("name"), F.count_distinct("name")).first()[:] == (150_000, 149_999, 150_000)


def test_unseen_levels_become_null_and_borrowed_codes_apply(spark):
    seen = spark.createDataFrame([("b",), ("a",), ("é",), ("B",), (None,)], "x STRING")
    book = code_book(seen, ["x"])
    assert book_to_dict(book) == {"x": {"B": 0, "a": 1, "b": 2, "é": 3}}
    other = spark.createDataFrame([(1, "b", "q"), (2, "new", "a"), (3, None, "é")], "id INT, y STRING, x STRING")
    assert rows_of(apply_codes(other, book, {"y": "x"})) == [(1, 2, "q"), (2, None, "a"), (3, None, "é")]
    assert rows_of(one_hot(other.select("id", "x"), book_to_dict(book))) == [
        (1, "q", 0, 0, 0), (2, "a", 1, 0, 0), (3, "é", 0, 0, 1)]


def test_clicks_count_for_every_assessment_due_next(spark):
    """Made-up course: two assessments share a deadline, the exam has none; student 2 submits without clicking."""
    make = lambda rows, name: spark.createDataFrame(rows, raw_schema(name))
    assessments = make([("A", "P", i, "TMA", day, 1.0) for i, day in ((1, 10), (2, 20), (3, 20), (4, None))], "assessments")
    courses = make([("A", "P", 30)], "courses")
    sites = make([(7, "A", "P", "quiz", None, None), (8, "A", "P", "url", None, None)], "vle")
    clicks = make([("A", "P", 1, s, d, c) for s, d, c in ((7, -5, 1), (7, 10, 3), (8, 11, 5), (7, 20, 2), (8, 21, 4), (8, 31, 9))], "student_vle")
    submitted = make([(i, 1, 0, 0, 50.0) for i in (1, 2, 3, 4)] + [(2, 2, 0, 0, None)], "student_assessment")
    got = activity_features_by_assessment(clicks, sites, assessments, courses, submitted, ["quiz", "url"])
    assert got.columns == ["code_module", "code_presentation", "id_student", "id_assessment", "n_days_quiz", "n_days_url",
                           "avg_sum_clicks_quiz", "avg_sum_clicks_url", "total_n_days", "avg_total_sum_clicks"]
    assert rows_of(got.drop("code_module", "code_presentation")) == [
        (1, 1, 2, None, 2.0, None, 2, 2.0), (1, 2, 1, 1, 2.0, 5.0, 2, 3.5), (1, 3, 1, 1, 2.0, 5.0, 2, 3.5),
        (1, 4, None, 1, None, 4.0, 1, 4.0), (2, 2, None, None, None, None, 0, None)]


def test_summary_points_carry_the_rank_of_their_feature(spark):
    values = spark.createDataFrame(
        [(0, "P", s, f, v, phi) for s, f, v, phi in ((1, "a", 1.0, 0.1), (2, "a", None, -0.3), (1, "b", 4.0, 0.5), (2, "b", 5.0, 0.0),
                                                     (1, "c", 0.0, 0.01), (2, "c", 0.0, 0.0))],
        "code_module INT, code_presentation STRING, id_student BIGINT, feature STRING, value DOUBLE, phi DOUBLE")
    assert rows_of(summary_points(values, 2).drop("code_module", "code_presentation")) == [
        (1, "a", 2, 1.0, 0.1), (1, "b", 1, 4.0, 0.5), (2, "a", 2, None, -0.3), (2, "b", 1, 5.0, 0.0)]


def test_scatter_points_leave_out_unknown_values(spark):
    df = spark.createDataFrame([(1, 5, None, 50.0), (2, 6, 1.5, None), (2, 6, 2.5, 70.0), (2, 6, 2.5, 70.0)], "id INT, a INT, b DOUBLE, score DOUBLE")
    assert rows_of(stats.scatter_points(df, ["id"], ["a", "b"], "score")) == [
        (1, "a", 5.0, 50.0), (2, "a", 6.0, 70.0), (2, "a", 6.0, 70.0), (2, "b", 2.5, 70.0), (2, "b", 2.5, 70.0)]


def test_counts_boxes_and_utilization(spark):
    df = spark.createDataFrame([("x", 1.0, 0), ("x", 3.0, 2), ("y", 9.0, None), (None, 5.0, 4), ("z", None, 0)], "g STRING, v DOUBLE, n INT")
    assert rows_of(stats.value_counts(df, ["g"])) == [("g", "x", 2, 1), ("g", "y", 1, 2), ("g", "z", 1, 3)]
    assert rows_of(stats.grouped_box_stats(df, ["v"], "g")) == [
        ("v", "x", 1.5, 2.0, 2.5, 1.0, 3.0, 0, 2), ("v", "y", 9.0, 9.0, 9.0, 9.0, 9.0, 0, 1)]
    assert rows_of(stats.utilization(df, ["n"])) == [("n", 1.5, 0.4)]
    assert tuple(profiling.table_profile("t", df).first()) == ("t", 5, 3, 3, ["g", "v", "n"])


def test_correlation_pairs_leave_out_their_own_nulls(spark):
    df = spark.createDataFrame([(1, 2.0, "1"), (2, 4.5, "x"), (3, None, "3"), (4, 7.0, "5")], "a INT, b DOUBLE, t STRING")
    got = {(r["x"], r["y"]): (r["r"], r["n"]) for r in stats.correlation_matrix(df, ["a", "b", "t"]).collect()}
    assert len(got) == 9 and got["a", "b"] == got["b", "a"] == (pytest.approx(0.9819805), 3)
    assert got["a", "t"][1] == 3 and got["b", "t"] == (pytest.approx(1.0), 2)
    target = {r["variable"]: (r["r"], r["n"]) for r in stats.target_correlation(df, ["a", "t"], "b").collect()}
    assert target == {"a": got["a", "b"], "t": got["t", "b"]}


def test_lenient_numbers_and_flags(spark):
    rows = spark.createDataFrame([("1.5", 3), ("ten", 0), ("", -1), (None, None)], "t STRING, n INT")
    assert [tuple(r) for r in rows.select(lenient_number(F.col("t")), binarize(F.col("n"))).collect()] == [
        (1.5, 1), (None, 0), (None, 0), (None, 0)]
