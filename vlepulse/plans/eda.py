"""Descriptive statistics of the readable enrolment table, as named report tables.

Univariate: histograms of the explored numeric columns and frequencies of the
explored categorical columns. Bivariate: correlations, outcome shares per
level, box statistics per outcome. Then activity utilisation and the cohort
summary. The readable table is persisted once and every report reads it.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vlepulse.operators import stats
from vlepulse.schemas import EXPLORED_CATEGORICAL, EXPLORED_NUMERIC, OUTCOME, TOTAL_COLUMNS
from vlepulse.sources.tables import write_table


def utilization_columns(df: DataFrame) -> list[str]:
    from vlepulse.functions.columns import activity_columns

    return [c for c in TOTAL_COLUMNS if c in df.columns] + activity_columns(df)


def eda_report(readable: DataFrame, exact: bool = True) -> dict[str, DataFrame]:
    """All descriptive reports of the readable table, keyed by report name."""
    df = readable.persist(StorageLevel.MEMORY_AND_DISK)
    cats = [c for c in EXPLORED_CATEGORICAL if c in df.columns]
    return {
        "histogram": stats.histogram(df, EXPLORED_NUMERIC),
        "value_counts": stats.value_counts(df, cats),
        "correlation_matrix": stats.correlation_matrix(df, [*EXPLORED_NUMERIC, OUTCOME]),
        "crosstab_outcome_share": stats.crosstab_share(df, [c for c in cats if c != OUTCOME], OUTCOME),
        "grouped_box_stats": stats.grouped_box_stats(df, EXPLORED_NUMERIC, OUTCOME, exact=exact),
        "utilization_summary": stats.utilization(df, utilization_columns(df)),
        "cohort_summary": stats.cohort_summary(df),
    }


def eda_long(reports: dict[str, DataFrame]) -> DataFrame:
    """Every report in one long table: (report, row) with each row as JSON text."""
    parts = [r.select(F.lit(name).alias("report"), F.to_json(F.struct(*r.columns)).alias("row"))
             for name, r in reports.items()]
    return stats.union_all(parts)


def write_eda(reports: dict[str, DataFrame], out: str) -> None:
    for name, r in reports.items():
        write_table(r, f"{out}/{name}")
