"""Descriptive statistics as tables: histograms, frequencies, crosstabs, box statistics,
correlations, utilisation and cohort summaries.

Many columns are handled in one pass: wide tables are unpivoted to
(column_name, value) and aggregated by column, or aggregated in one ``agg``
with one expression per column. Only per-group statistics ever cross the
network.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vlepulse.functions.columns import binarize, lenient_number
from vlepulse.operators.common import unpivot_columns
from vlepulse.operators.quantiles import box_stats


def histogram(df: DataFrame, columns: list[str], bins: int = 10) -> DataFrame:
    """Equal-width bins from min to max per column; the last bin is closed, empty bins are kept.

    A constant column spans its value +-0.5. Output: (column_name, bin, lower, upper, count).
    """
    long = unpivot_columns(df, [], columns).where(F.col("value").isNotNull())
    ranges = long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    ranges = ranges.select(
        "column_name",
        F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
        F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    binned = long.join(F.broadcast(ranges), "column_name").select(  # one range per column
        "column_name",
        F.least(F.lit(bins - 1), F.floor((F.col("value") - F.col("lo")) / F.col("w")).cast("int")).alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = ranges.select("column_name", "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequency of each non-null level per column; rank 1 is the most frequent, ties by value."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], columns, "column_name", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    from pyspark.sql.window import Window

    w = Window.partitionBy("column_name").orderBy(F.desc("n"), F.asc("value"))
    return counts.select("column_name", "value", "n", F.row_number().over(w).cast("int").alias("rank"))


def crosstab_share(df: DataFrame, columns: list[str], outcome: str) -> DataFrame:
    """Share of each outcome within each level of each column, empty pairs kept with 0.

    One row per (column, level, outcome) for every non-null level and every
    non-null outcome of the whole table.
    """
    base = df.where(F.col(outcome).isNotNull())
    long = base.select(F.col(outcome).alias("_y"), *[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        ["_y"], columns, "column_name", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value", "_y").agg(F.count(F.lit(1)).alias("n"))
    # Every level is expanded over the outcomes of the whole table, so empty pairs appear.
    outcomes = base.agg(F.collect_set(F.col(outcome).cast("string")).alias("outcomes")).scalar()
    levels = counts.select("column_name", "value").distinct()
    grid = levels.withColumn("outcomes", outcomes).select("column_name", "value", F.explode("outcomes").alias("_y"))
    full = grid.join(counts, ["column_name", "value", "_y"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    from pyspark.sql.window import Window

    total = F.sum("n").over(Window.partitionBy("column_name", "value"))
    return full.select("column_name", "value", F.col("_y").alias(outcome), "n", (F.col("n") / total).alias("share"))


def grouped_box_stats(df: DataFrame, columns: list[str], group: str, exact: bool = True) -> DataFrame:
    """Box statistics of each column within each non-null level of ``group``."""
    long = unpivot_columns(df.where(F.col(group).isNotNull()), [group], columns)
    stats = box_stats(long, ["column_name", group], "value", exact=exact)
    return stats.select("column_name", group, "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers", "n")


def _pearson(x: str, y: str) -> list:
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xv = F.when(both, F.col(x))
    yv = F.when(both, F.col(y))
    n = F.count_if(both)
    sxx = F.regr_sxx(yv, xv)
    syy = F.regr_syy(yv, xv)
    sxy = F.regr_sxy(yv, xv)
    r = F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))
    return [r, n]


def _numbers(df: DataFrame, columns: list[str]) -> DataFrame:
    """The columns as DOUBLE; texts that are no numbers become null."""
    texts = {name for name, kind in df.dtypes if kind == "string"}
    return df.select(*[(lenient_number(F.col(c)) if c in texts else F.col(c).cast("double")).alias(c) for c in columns])


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r of every ordered pair over rows where both are non-null: (x, y, r, n).

    r is null with fewer than two such rows or when either side is constant
    over them. One aggregate computes each unordered pair once.
    """
    places = {(i, j): _pearson(columns[i], columns[j]) for i in range(len(columns)) for j in range(i, len(columns))}
    row = _numbers(df, columns).agg(*[v.alias(f"{kind}_{i}_{j}") for (i, j), pair in places.items() for kind, v in zip("rn", pair)])
    pairs = [
        F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), F.col(f"r_{min(i, j)}_{max(i, j)}").alias("r"),
                 F.col(f"n_{min(i, j)}_{max(i, j)}").cast("bigint").alias("n"))
        for i, x in enumerate(columns) for j, y in enumerate(columns)
    ]
    return row.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def target_correlation(df: DataFrame, columns: list[str], target: str) -> DataFrame:
    """Pearson r of each column with one numeric target: (variable, r, n)."""
    num = _numbers(df, [*columns, target]).withColumnRenamed(target, "__target")
    aggs = []
    for i, x in enumerate(columns):
        r, n = _pearson(x, "__target")
        aggs += [r.alias(f"r_{i}"), n.alias(f"n_{i}")]
    row = num.agg(*aggs)
    pairs = [F.struct(F.lit(x).alias("variable"), F.col(f"r_{i}").alias("r"),
                      F.col(f"n_{i}").cast("bigint").alias("n")) for i, x in enumerate(columns)]
    return row.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")


def scatter_points(df: DataFrame, ids: list[str], columns: list[str], target: str) -> DataFrame:
    """The points behind scatter charts: ids, variable, x and the target; one for each row and column where both are known."""
    numeric = df.withColumn(target, F.col(target).cast("double")).where(F.col(target).isNotNull())
    points = unpivot_columns(numeric, [*ids, target], columns, "variable", "x").where(F.col("x").isNotNull())
    return points.select(*ids, "variable", "x", target)


def utilization(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: mean over all rows and the share of rows above 0: (vle_var, average, pct_utilized)."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.avg(F.col(c)).alias(f"a_{i}"), F.avg(binarize(F.col(c))).alias(f"p_{i}")]
    row = df.agg(*aggs)
    parts = [F.struct(F.lit(c).alias("vle_var"), F.col(f"a_{i}").cast("double").alias("average"),
                      F.col(f"p_{i}").cast("double").alias("pct_utilized")) for i, c in enumerate(columns)]
    return row.select(F.explode(F.array(*parts)).alias("p")).select("p.*")


def cohort_summary(df: DataFrame, outcome: str = "final_result",
                   labels: tuple[str, ...] = ("Pass", "Fail", "Withdrawn", "Distinction")) -> DataFrame:
    """Records, distinct students, modules, presentations and years, and the share of each outcome label."""
    n = F.count(F.lit(1))
    shares = [F.try_divide(F.count_if(F.col(outcome) == F.lit(lab)), n).alias(f"share_{lab.lower()}") for lab in labels]
    return df.agg(
        n.alias("n_records"),
        F.count_distinct("id_student").alias("n_students"),
        F.count_distinct("code_module").alias("n_modules"),
        F.count_distinct("code_module", "code_presentation").alias("n_presentations"),
        F.count_distinct("year").alias("n_years"),
        *shares,
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)
