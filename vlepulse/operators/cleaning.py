"""Cleaning operators: empty columns, null rows, zero fill, duplicates, caps, duplicate columns.

Fitting steps (which columns are empty, where the caps lie) run one aggregate
over the table and bring back only a handful of statistics; applying them is
a projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vlepulse.operators.common import unpivot_columns
from vlepulse.operators.quantiles import approx_quantiles, exact_quantiles, quantile_column


def null_counts(df: DataFrame) -> DataFrame:
    """Nulls per column, one row per column in table order: (column_name, nulls)."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return row.selectExpr(f"stack({len(df.columns)}, {stack}) as (column_name, nulls)")


def null_profile(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Null counts per column and the columns null in every row, from one aggregate.

    The counts are a statistics row (one number per column); an empty table has no empty columns.
    """
    stats = df.agg(F.count(F.lit(1)).alias("__rows"),
                   *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first()
    rows = stats["__rows"]
    counts = df.sparkSession.createDataFrame([(c, int(stats[c])) for c in df.columns],
                                             "column_name STRING, nulls BIGINT")
    empty = [c for c in df.columns if rows > 0 and stats[c] == rows]
    return counts, empty


def empty_columns(df: DataFrame) -> list[str]:
    """Columns that are null in every row; an empty table has none."""
    stats = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    if stats["__rows"] == 0:
        return []
    return [c for c in df.columns if stats[c] == 0]


def drop_null_rows(df: DataFrame, subset: list[str]) -> DataFrame:
    return df.na.drop(how="any", subset=[c for c in subset if c in df.columns])


def zero_fill(df: DataFrame) -> DataFrame:
    """Set every null in a numeric column to 0; string nulls stay."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    return df.na.fill(0, subset=numeric) if numeric else df


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows, rows distinct over all columns (a null equal to a null), and their difference.

    One grouping over all columns: copies collapse map side, and both counts
    come from the grouped table.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
    ).select("n_rows", "n_distinct_rows", (F.col("n_rows") - F.col("n_distinct_rows")).alias("duplicates"))


def quantile_caps(df: DataFrame, columns: list[str], p: float = 0.98, exact: bool = True,
                  accuracy: int = 10000) -> DataFrame:
    """The ``p`` quantile of each column: (column_name, cap), one row per column."""
    long = unpivot_columns(df, [], columns)
    if exact:
        q = exact_quantiles(long, ["column_name"], "value", [p], few_groups=True)
    else:
        q = approx_quantiles(long, ["column_name"], "value", [p], accuracy)
    return q.select("column_name", F.col(quantile_column(p)).alias("cap"))


def apply_caps(df: DataFrame, caps: dict[str, float | None]) -> DataFrame:
    """Cap each column from above; capped columns become DOUBLE and nulls stay null."""
    out = {}
    for c, cap in caps.items():
        v = F.col(c).cast("double")
        out[c] = v if cap is None else F.when(v > F.lit(cap), F.lit(cap)).otherwise(v)
    return df.withColumns(out)


def caps_dict(caps: DataFrame) -> dict[str, float | None]:
    return {r["column_name"]: r["cap"] for r in caps.collect()}


def duplicate_columns(df: DataFrame, fingerprint_only: bool = False) -> DataFrame:
    """Columns equal, value for value, to an earlier column: (column_name, same_as the earliest such).

    Numbers compare by value whatever their type; a null equals only a null; a
    string never equals a number. One aggregate fingerprints every column with
    an order-independent hash of (row key, value), which finds candidate pairs;
    a second aggregate confirms every candidate exactly with null-safe equality.
    """
    fields = df.schema.fields
    kind = {f.name: ("num" if isinstance(f.dataType, T.NumericType) else "str") for f in fields}
    names = [f.name for f in fields]
    # A per-row identity for the fingerprint; ties between identical rows do not matter,
    # since identical rows contribute identical terms to every column.
    row_id = F.xxhash64(*[F.col(c) for c in names])
    norm = {c: (F.col(c).cast("double") if kind[c] == "num" else F.col(c)) for c in names}
    prints = df.agg(*[
        F.bit_xor(F.xxhash64(row_id, F.lit(kind[c]), norm[c])).alias(c) for c in names
    ]).first()
    candidates = []
    for j, c in enumerate(names):
        for i in range(j):
            e = names[i]
            if kind[e] == kind[c] and prints[e] == prints[c]:
                candidates.append((c, e))
    spark = df.sparkSession
    schema = "column_name STRING, same_as STRING"
    if not candidates:
        return spark.createDataFrame([], schema)
    if fingerprint_only:
        confirmed = candidates
    else:
        checks = df.agg(*[
            F.bool_and(norm[c].eqNullSafe(norm[e])).alias(f"{j}") for j, (c, e) in enumerate(candidates)
        ]).first()
        confirmed = [(c, e) for j, (c, e) in enumerate(candidates) if checks[f"{j}"] in (True, None)]
    first = {}
    for c, e in confirmed:
        first.setdefault(c, e)
    return spark.createDataFrame(sorted(first.items(), key=lambda kv: names.index(kv[0])), schema)
