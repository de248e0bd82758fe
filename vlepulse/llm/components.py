"""Connected components of graphs kept as tables of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from .storage import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """The nodes of ``edges`` (long columns ``a`` and ``b``) with ``root``, the least node of their component.

    Alternates two steps until nothing changes: every node's larger neighbours move to its least neighbour, then its
    smaller ones do. The rounds grow with the logarithm of the number of nodes; edges never leave the executors.
    """
    now = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(),
                "component-edges")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            roots = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.unionAll(now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).unionAll(
            least.where("root <> a").select("a", F.col("root").alias("b"))).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).unionAll(
            least.select("a", F.col("root").alias("b")))
        now = saved(small.where("a <> b").distinct(), "component-edges")
