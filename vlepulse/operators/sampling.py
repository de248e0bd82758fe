"""Repeatable exact splits, stratified folds and uniform samples.

Every row gets a pseudo-random 32-bit hash of its key and a seed, so the
outcome depends only on the key values, never on row order or partitioning.
Rows are then ranked by (hash, key) within each class. A global rank would
need one task to see every row; instead the high bits of the hash cut each
class into buckets, a tiny table of bucket sizes gives each bucket's offset,
and rows are ranked only within their bucket, all buckets in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vlepulse.functions.columns import uniform_hash


def hash_rank(df: DataFrame, key: list[str], seed: str, classes: list[str] | None = None,
              bucket_bits: int = 12) -> DataFrame:
    """Adds ``_rank`` (0-based, by seeded key hash then key) and ``_class_n`` within each class."""
    classes = classes or []
    h = uniform_hash(seed, *key)
    staged = df.withColumn("_h", h).withColumn("_bucket", F.shiftright(F.col("_h"), 32 - bucket_bits))
    sizes = staged.groupBy(*classes, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    order = Window.partitionBy(*classes).orderBy("_bucket") if classes else Window.orderBy("_bucket")
    whole = Window.partitionBy(*classes) if classes else Window.partitionBy()
    offsets = sizes.select(
        *classes, "_bucket",
        (F.sum("_bn").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_bn"))
        .alias("_off"),
        F.sum("_bn").over(whole).alias("_class_n"),
    )
    joined = staged.join(offsets, [*classes, "_bucket"], "inner")
    within = Window.partitionBy(*classes, "_bucket").orderBy("_h", *key)
    return joined.withColumn("_rank", F.col("_off") + F.row_number().over(within) - 1).drop("_h", "_bucket", "_off")


def holdout_flags(df: DataFrame, key: list[str], test_fraction: float = 0.2, seed: str = "holdout") -> DataFrame:
    """Adds ``is_test``: exactly ceil(test_fraction * n) rows, chosen without regard to any label."""
    ranked = hash_rank(df, key, seed)
    cut = F.ceil(F.lit(test_fraction) * F.col("_class_n"))
    return ranked.withColumn("is_test", F.col("_rank") < cut).drop("_rank", "_class_n")


def stratified_folds(df: DataFrame, key: list[str], label: str, k: int = 5, seed: str = "folds") -> DataFrame:
    """Adds ``fold`` in 0..k-1; within each label class the fold sizes differ by at most one."""
    ranked = hash_rank(df, key, seed, classes=[label])
    return ranked.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_rank", "_class_n")


def uniform_sample(df: DataFrame, key: list[str], n: int, seed: str = "sample") -> DataFrame:
    """min(n, rows) distinct rows drawn uniformly without replacement, repeatably for a seed."""
    return hash_rank(df, key, seed).where(F.col("_rank") < n).drop("_rank", "_class_n")
