"""Interventional Shapley values of a tree ensemble, computed as a Spark job.

For a row ``x`` and a background row ``z``, the interventional game gives a
coalition ``S`` the model output at the hybrid point taking ``x`` on ``S`` and
``z`` elsewhere; values are averaged over the background. The ensemble is a
sum of leaf indicators times leaf values, so the game splits into one game
per (leaf, background row). On a leaf's path each feature has one interval
(splits on the same feature intersect). If some path feature fails the
interval for both ``x`` and ``z`` the leaf is unreachable. Otherwise let
``A`` be the features only ``x`` satisfies (``a`` of them) and ``B`` those
only ``z`` satisfies (``b``): each feature of ``A`` gains
``v (a-1)! b! / (a+b)!`` and each feature of ``B`` loses ``v a! (b-1)! / (a+b)!``
(Lundberg et al., Nature Machine Intelligence 2, 2020).

Work is split by tree: the node table is partitioned on the tree id, the
explained sample (which is also the background, bounded in size) is shipped to
every task, and within a leaf the background collapses to at most 2^depth
pass/fail patterns. Each task sums its trees' contributions; one aggregate
adds the task sums.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_SAMPLE_ROWS = 100_000

_FACT = np.array([math.factorial(i) for i in range(64)], dtype=np.float64)


def _leaf_paths(nodes: pd.DataFrame):
    """Yield (leaf value, {feature: (low, high]}) for every leaf of one tree."""
    by_id = {int(r.id): r for r in nodes.itertuples(index=False)}
    stack = [(0, {})]
    while stack:
        nid, bounds = stack.pop()
        node = by_id[nid]
        if node.left < 0:
            yield float(node.value), bounds
            continue
        f, t = int(node.feature), float(node.threshold)
        lo, hi = bounds.get(f, (-np.inf, np.inf))
        left = dict(bounds)
        left[f] = (lo, min(hi, t))
        right = dict(bounds)
        right[f] = (max(lo, t), hi)
        stack.append((int(node.left), left))
        stack.append((int(node.right), right))


def tree_contributions(nodes: pd.DataFrame, x: np.ndarray, phi: np.ndarray) -> tuple[np.ndarray, float]:
    """Add one tree's Shapley contributions for all rows of ``x`` (also the background) into ``phi``.

    Returns the tree's output per row and its mean output over the background.
    """
    m = x.shape[0]
    pred = np.zeros(m)
    base = 0.0
    for value, bounds in _leaf_paths(nodes):
        feats = sorted(bounds)
        if not feats:
            pred += value
            base += value
            continue
        cols = np.array(feats)
        lo = np.array([bounds[f][0] for f in feats])
        hi = np.array([bounds[f][1] for f in feats])
        xs = x[:, cols]
        passes = (xs > lo) & (xs <= hi)                       # (m, d)
        inside = passes.all(axis=1)
        pred += value * inside
        base += value * inside.mean()
        if value == 0.0:
            continue
        d = len(feats)
        codes = passes.astype(np.int64) @ (1 << np.arange(d))
        uniq, inverse, counts = np.unique(codes, return_inverse=True, return_counts=True)
        pat = ((uniq[:, None] >> np.arange(d)) & 1).astype(bool)  # (u, d)
        px = pat[:, None, :]
        pz = pat[None, :, :]
        dead = (~px & ~pz).any(axis=2)                          # (u, u)
        only_x = px & ~pz                                        # (u, u, d)
        only_z = ~px & pz
        a = only_x.sum(axis=2)
        b = only_z.sum(axis=2)
        wx = np.where(a > 0, _FACT[np.maximum(a - 1, 0)] * _FACT[b] / _FACT[a + b], 0.0)
        wz = np.where(b > 0, _FACT[a] * _FACT[np.maximum(b - 1, 0)] / _FACT[a + b], 0.0)
        weight = np.where(dead, 0.0, 1.0) * counts[None, :] / m   # background share of each z pattern
        table = ((weight * wx)[:, :, None] * only_x - (weight * wz)[:, :, None] * only_z).sum(axis=1)
        phi[:, cols] += value * table[inverse.reshape(-1)]
    return pred, base


def explain_forest(nodes: DataFrame, sample: DataFrame, key: list[str], features: list[str],
                   n_trees: int, partitions: int = 8) -> DataFrame:
    """Shapley value of every feature for every sample row: key, feature, value, phi, base_value, prediction.

    ``nodes`` is a node table (see :func:`vlepulse.ml.trees.node_table`); the
    sample rows are explained against themselves as background.
    """
    spark = sample.sparkSession
    from vlepulse.ml.forest import MISSING

    aliases = [f"_key{i}" for i in range(len(key))]
    keyed = sample.select(*[F.col(k).alias(a) for k, a in zip(key, aliases)], *features)
    num = keyed.withColumns({c: F.col(c).cast("double") for c in features})
    pdf = num.limit(MAX_SAMPLE_ROWS + 1).toPandas()
    if len(pdf) > MAX_SAMPLE_ROWS:
        raise ValueError("explanation sample exceeds the rows that can be shipped to tasks")
    given = pdf[features].to_numpy(dtype=np.float64)
    x = np.where(np.isnan(given), MISSING, given)
    p = len(features)
    shipped = spark.sparkContext.broadcast(x)

    def run(batches):
        parts = [b for b in batches]
        if not parts:
            return
        allnodes = pd.concat(parts, ignore_index=True)
        xv = shipped.value
        phi = np.zeros((xv.shape[0], p))
        pred = np.zeros(xv.shape[0])
        base = 0.0
        for _, tree in allnodes.groupby("tree"):
            tp, tb = tree_contributions(tree, xv, phi)
            pred += tp
            base += tb
        rows = np.repeat(np.arange(xv.shape[0]), p)
        feats = np.tile(np.arange(p), xv.shape[0])
        yield pd.DataFrame({"row": rows.astype(np.int32), "feat": feats.astype(np.int32), "part": phi.reshape(-1)})
        yield pd.DataFrame({"row": np.arange(xv.shape[0], dtype=np.int32),
                            "feat": np.full(xv.shape[0], -1, dtype=np.int32), "part": pred})
        yield pd.DataFrame({"row": np.array([-1], dtype=np.int32), "feat": np.array([-2], dtype=np.int32),
                            "part": np.array([base])})

    cols = nodes.select("tree", "id", "left", "right", "feature", "threshold", "value")
    partial = cols.repartition(partitions, "tree").mapInPandas(run, "row INT, feat INT, part DOUBLE")
    totals = partial.groupBy("row", "feat").agg((F.sum("part") / F.lit(float(n_trees))).alias("v")).cache()

    pdf = pdf.reset_index(drop=True)
    key_schema = ", ".join(f"`{a}` {sample.schema[k].dataType.simpleString()}" for k, a in zip(key, aliases))
    keys = spark.createDataFrame(pdf[aliases].assign(row=np.arange(len(pdf), dtype=np.int32)),
                                 f"{key_schema}, row INT")
    keys = keys.select("row", *[F.col(a).alias(k) for k, a in zip(key, aliases)])
    values = spark.createDataFrame(pd.DataFrame({
        "row": np.repeat(np.arange(len(pdf), dtype=np.int32), p),
        "feat": np.tile(np.arange(p, dtype=np.int32), len(pdf)),
        "feature": np.tile(np.array(features, dtype=object), len(pdf)),
        "value": given.reshape(-1),
    })).withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    phi = totals.where(F.col("feat") >= 0).select("row", "feat", F.col("v").alias("phi"))
    pred = totals.where(F.col("feat") == -1).select("row", F.col("v").alias("prediction"))
    base = totals.where(F.col("feat") == -2).select(F.col("v").alias("base_value"))
    base_value = base.first()[0] if len(pdf) else None
    return (values.join(phi, ["row", "feat"], "left")
            .join(pred, "row", "left")
            .join(keys, "row", "inner")
            .select(*key, "feature", "value", F.coalesce(F.col("phi"), F.lit(0.0)).alias("phi"),
                    F.lit(base_value).cast("double").alias("base_value"), "prediction"))
