"""Raw-table profiles and validation rules, computed as report tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vlepulse.operators.activity import span_measures
from vlepulse.schemas import ENROLMENT_KEY, SITE_KEY


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """One row: table_name, n_rows, n_columns, rows_with_null, column_names (stored order)."""
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns], F.lit(False))
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(any_null).alias("rows_with_null"),
    ).select(
        F.lit(name).alias("table_name"),
        "n_rows",
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        "rows_with_null",
        F.array(*[F.lit(c) for c in df.columns]).alias("column_names"),
    )


def catalog_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """:func:`table_profile` of every table, one row each."""
    return reduce(DataFrame.unionByName, [table_profile(n, df) for n, df in tables.items()])


def _rule(table: str, rule: str, count: DataFrame) -> DataFrame:
    return count.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                        F.col("failing_rows").cast("bigint").alias("failing_rows"))


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failing_rows"))


def repeated_rows(df: DataFrame) -> DataFrame:
    """Rows minus distinct rows; copies collapse map side before the shuffle."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).alias("failing_rows"))


def repeated_clicks(clicks: DataFrame, sites: DataFrame) -> DataFrame:
    """:func:`repeated_rows` of the click log, shuffling less of it: known sites are numbers, and 64 days are bits of one row."""
    keys = sites.select(*SITE_KEY).distinct()  # few enough to be numbered in one task
    numbered = clicks.join(keys.withColumn("_site", F.dense_rank().over(Window.orderBy(*SITE_KEY))), SITE_KEY, "left")
    unknown = F.when(F.col("_site").isNull(), F.struct(*SITE_KEY)).alias("_unknown")
    rest = [c for c in clicks.columns if c not in (*SITE_KEY, "date")]
    spans = numbered.groupBy("_site", unknown, *rest, F.shiftright("date", 6).alias("_span")).agg(*span_measures("date", "sum_click")[:2])
    distinct = F.coalesce(F.bit_count("days"), F.lit(1))  # rows without a day differ in nothing else
    return spans.agg(F.coalesce(F.sum(F.col("n_rows") - distinct), F.lit(0)).alias("failing_rows"))


def validation_report(t: dict[str, DataFrame]) -> DataFrame:
    """Count raw rows breaking key, reference, repetition and time rules; one row per (table, rule).

    Dimension tables (sites, courses, assessments) are small and join as Spark sees
    fit, mostly by broadcast; enrolment-sized lookups are distinct key sets joined
    by shuffle, with semi and anti joins so no row is multiplied.
    """
    clicks, info, reg = t["student_vle"], t["student_info"], t["student_registration"]
    sites, courses, assess, subs = t["vle"], t["courses"], t["assessments"], t["student_assessment"]

    site_keys = sites.select(*SITE_KEY).distinct()
    info_keys = info.select(*ENROLMENT_KEY).distinct()
    reg_keys = reg.select(*ENROLMENT_KEY).distinct()
    lengths = courses.groupBy("code_module", "code_presentation").agg(
        F.max("module_presentation_length").alias("_len"))
    withdrawals = reg.where(F.col("date_unregistration").isNotNull()).groupBy(*ENROLMENT_KEY).agg(
        F.max("date_unregistration").alias("_unreg"))
    deadlines = assess.dropDuplicates(["id_assessment"]).select(
        "id_assessment", "code_module", "code_presentation", F.col("date").alias("_deadline"))

    known_subs = subs.join(deadlines, "id_assessment", "inner")
    # The log is reduced to (enrolment, day) counts, combined map side, before any
    # enrolment-sized join, so the shuffle carries one row per active day, not per click.
    daily = clicks.groupBy(*ENROLMENT_KEY, "date").agg(F.count(F.lit(1)).alias("_n"))

    def _sum(df: DataFrame) -> DataFrame:
        return df.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("failing_rows"))

    rules = [
        _rule("student_vle", "unknown_site", _count(clicks.join(site_keys, SITE_KEY, "left_anti"))),
        _rule("student_vle", "unknown_enrolment", _sum(daily.join(info_keys, ENROLMENT_KEY, "left_anti"))),
        _rule("student_vle", "after_presentation_end", _count(
            clicks.join(lengths, ["code_module", "code_presentation"], "inner").where(F.col("date") > F.col("_len")))),
        _rule("student_vle", "after_withdrawal", _sum(
            daily.join(withdrawals, ENROLMENT_KEY, "inner").where(F.col("date") > F.col("_unreg")))),
        _rule("student_vle", "repeated_row", repeated_clicks(clicks, sites)),
        _rule("student_info", "repeated_row", repeated_rows(info)),
        _rule("student_info", "null_imd_band", _count(info.where(F.col("imd_band").isNull()))),
        _rule("student_info", "no_registration", _count(info.join(reg_keys, ENROLMENT_KEY, "left_anti"))),
        _rule("student_registration", "unknown_enrolment", _count(reg.join(info_keys, ENROLMENT_KEY, "left_anti"))),
        _rule("student_assessment", "unknown_assessment", _count(
            subs.join(deadlines.select("id_assessment"), "id_assessment", "left_anti"))),
        _rule("student_assessment", "unknown_enrolment", _count(
            known_subs.join(info_keys, ENROLMENT_KEY, "left_anti"))),
        _rule("student_assessment", "late_submission", _count(
            known_subs.where(F.col("_deadline").isNotNull() & (F.col("date_submitted") > F.col("_deadline"))))),
    ]
    return reduce(DataFrame.unionByName, rules)
