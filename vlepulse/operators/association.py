"""Tests of whether columns are related to an outcome, each from one aggregate over all columns at once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vlepulse.functions.distributions import chi_square_tail, f_tail
from vlepulse.operators.common import unpivot_columns


def _result(test: str, statistic: Column, df1: Column, df2: Column, tail: Column) -> list[Column]:
    return ["variable", F.lit(test).alias("test"), "n", statistic.alias("statistic"), df1.cast("bigint").alias("df1"),
            df2.cast("bigint").alias("df2"), F.when(statistic.isNotNull(), tail).alias("p_value")]


def chi_square_tests(df: DataFrame, columns: list[str], outcome: str) -> DataFrame:
    """Pearson's test of independence of each column and the outcome, over rows where both are known.

    Returns variable, test, n, statistic, df1, df2 (null) and p_value. Values are compared exactly. With one level or one
    outcome there is nothing to test: statistic and p_value are null. A column without such rows has n = 0.
    """
    rows = df.select(F.col(outcome).cast("string").alias("_y"), *[F.col(c).cast("string").alias(c) for c in columns])
    counts = (rows.unpivot(["_y"], columns, "variable", "_x").where("_x is not null and _y is not null")
              .groupBy("variable", "_x", "_y").agg(F.count(F.lit(1)).alias("_n")))
    by = Window.partitionBy
    cells = counts.select("variable", "_x", "_y", "_n", F.sum("_n").over(by("variable", "_x")).alias("_row"),
                          F.sum("_n").over(by("variable", "_y")).alias("_column"), F.sum("_n").over(by("variable")).alias("_all"))
    expected = F.col("_row") * F.col("_column") / F.col("_all")
    found = cells.groupBy("variable").agg(
        F.sum("_n").alias("_sum"), F.count_distinct("_x").alias("_levels"), F.count_distinct("_y").alias("_results"),
        # Empty cells aren't among the rows: each adds what was expected of it, together all that the others leave.
        F.sum((F.col("_n") - expected) ** 2 / expected).alias("_apart"), F.sum(expected).alias("_expected"))
    named = df.sparkSession.createDataFrame([(c,) for c in columns], "variable STRING").join(found, "variable", "left")
    n = F.coalesce(F.col("_sum"), F.lit(0)).cast("bigint")
    freedom = F.greatest(F.coalesce((F.col("_levels") - 1) * (F.col("_results") - 1), F.lit(0)), F.lit(0))
    staged = named.select("variable", n.alias("n"), freedom.alias("_df"), F.when(
        freedom > 0, F.col("_apart") + F.greatest(F.col("_sum") - F.col("_expected"), F.lit(0.0))).alias("_s"))
    return staged.select(_result("chi_square", F.col("_s"), F.col("_df"), F.lit(None), chi_square_tail(F.col("_s"), F.col("_df"))))


def variance_tests(df: DataFrame, columns: list[str], outcome: str) -> DataFrame:
    """One-way analysis of variance: whether each numeric column has equal means across outcomes; columns as above.

    Statistic and p_value are null with one outcome, with no more rows than outcomes, or where no outcome has two
    different values.
    """
    long = unpivot_columns(df.where(F.col(outcome).isNotNull()), [outcome], columns, "variable").where("value is not null")
    groups = long.groupBy("variable", outcome).agg(
        F.count(F.lit(1)).alias("_n"), F.avg("value").alias("_mean"), F.var_pop("value").alias("_var"),
        (F.min("value") < F.max("value")).alias("_varies"))
    centre = F.sum(F.col("_n") * F.col("_mean")).over(Window.partitionBy("variable")) / F.sum("_n").over(
        Window.partitionBy("variable"))
    found = groups.withColumn("_away", F.col("_n") * (F.col("_mean") - centre) ** 2).groupBy("variable").agg(
        F.sum("_n").alias("_sum"), F.count(F.lit(1)).alias("_results"), F.sum("_away").alias("_between"),
        F.sum(F.col("_n") * F.col("_var")).alias("_within"), F.bool_or("_varies").alias("_varies"))
    named = df.sparkSession.createDataFrame([(c,) for c in columns], "variable STRING").join(found, "variable", "left")
    n, results = (F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("_sum", "_results"))
    df1, df2 = F.greatest(results - 1, F.lit(0)), n - results
    staged = named.select("variable", n.alias("n"), df1.alias("_df1"), df2.alias("_df2"), F.when(
        (df1 > 0) & (df2 > 0) & F.col("_varies"), F.col("_between") / df1 / (F.col("_within") / df2)).alias("_s"))
    return staged.select(_result("anova", F.col("_s"), F.col("_df1"), F.col("_df2"), f_tail(F.col("_s"), F.col("_df1"), F.col("_df2"))))


def association_tests(df: DataFrame, categorical: list[str], numeric: list[str], outcome: str) -> DataFrame:
    """:func:`chi_square_tests` of the categorical and :func:`variance_tests` of the numeric columns, one row each."""
    return chi_square_tests(df, categorical, outcome).unionByName(variance_tests(df, numeric, outcome))
