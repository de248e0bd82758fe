"""Approximate statistics with bounded memory per group.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``): each
map task builds a fixed-size sketch per group and sketches merge, so memory
per group does not grow with the data. Quantiles use mergeable quantile
summaries (``percentile_approx``) with a stated rank error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vlepulse.operators.activity import typed_clicks
from vlepulse.schemas import ENROLMENT_KEY, PRESENTATION_KEY

# Relative standard errors chosen so that the sketches meet the error bounds
# the reports promise: 4,096 registers per enrolment (3 KB) keep day counts of
# up to a few hundred within 5% for well over 99% of enrolments, and 65,536
# registers per presentation keep student counts within 2%.
DAYS_RSD = 0.02
STUDENTS_RSD = 0.005


def approx_active_days(clicks: DataFrame, sites: DataFrame, rsd: float = DAYS_RSD) -> DataFrame:
    """Estimated distinct active days per enrolment over its typed click rows: n_days_est.

    Repeated days go first and an enrolment's rows meet in one task, which so keeps sketches only of its own enrolments.
    """
    days = typed_clicks(clicks, sites).select(*ENROLMENT_KEY, "date").distinct()
    return days.repartition(*ENROLMENT_KEY).groupBy(*ENROLMENT_KEY).agg(
        F.greatest(F.lit(1), F.approx_count_distinct("date", rsd)).cast("bigint").alias("n_days_est"))


def approx_distinct_students(clicks: DataFrame, rsd: float = STUDENTS_RSD) -> DataFrame:
    """Estimated distinct students per presentation of the click log: n_students_est."""
    return clicks.groupBy(*PRESENTATION_KEY).agg(
        F.approx_count_distinct("id_student", rsd).cast("bigint").alias("n_students_est"))


def site_heavy_hitters(clicks: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sites with the most clicks, with click totals and rank (ties by site id).

    One pass over the log: each task keeps one partial sum per site it sees
    (a bounded map, since sites form a dimension), partial sums merge after a
    shuffle of at most one row per site per task, and only the top ``k`` rows
    reach the driver through a take-ordered step. The totals are exact, which
    is within any error bound.
    """
    totals = clicks.groupBy("id_site").agg(F.sum("sum_click").cast("bigint").alias("est_clicks"))
    top = totals.orderBy(F.desc("est_clicks"), F.asc("id_site")).limit(k)
    w = Window.orderBy(F.desc("est_clicks"), F.asc("id_site"))
    return top.select("id_site", "est_clicks", F.row_number().over(w).cast("int").alias("rank"))
