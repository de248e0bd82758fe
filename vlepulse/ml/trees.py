"""Fitted forests as node tables, and distributed scoring of sub-forests.

A fitted MLlib forest is saved with the standard model writer; its ``data``
folder holds one row per tree node. The node table is a model, bounded by
trees x nodes, so it may be brought to the driver as arrays and shipped to
tasks, which then score rows in Arrow batches with vectorised traversal.

Sub-forests: trees are grown independently, so the first ``k`` trees of a
forest form a forest of ``k`` trees. A smaller depth or a minimum size for
splitting only ends branches earlier, after which sibling leaves of one class
merge, as they do in every fit. One deep, large fit therefore scores every
(trees, depth, minimum size) setting.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_FOREST_NODES = 5_000_000


@dataclass
class Forest:
    """Flat node arrays of a forest; node ``i`` of tree ``t`` is at ``offset[t] + i``."""

    feature: np.ndarray     # split feature, -1 at leaves
    threshold: np.ndarray   # go left when x[feature] <= threshold
    left: np.ndarray        # global index of the left child, -1 at leaves
    right: np.ndarray
    value: np.ndarray       # class-1 share (classifier) or mean (regressor) of the node
    depth: np.ndarray
    roots: np.ndarray       # global index of each tree's root
    n_features: int
    count: np.ndarray       # training rows that reached the node
    prediction: np.ndarray  # class (or mean) the node predicts

    @property
    def n_trees(self) -> int:
        return len(self.roots)


def save_model(model, path: str) -> None:
    model.write().overwrite().save(path)


def save_forest(spark: SparkSession, forest: Forest, frame, path: str) -> None:
    """Save a forest of two classes as an MLlib model; ``frame``, any MLlib forest of as many trees, gives the settings."""
    save_model(frame, path)
    reached = np.zeros(len(forest.feature), dtype=bool)
    reached[forest.roots] = True
    for level in range(int(forest.depth.max(initial=0))):
        at = np.flatnonzero(reached & (forest.depth == level) & (forest.feature >= 0))
        reached[forest.left[at]] = reached[forest.right[at]] = True
    node = np.flatnonzero(reached)
    tree = np.searchsorted(forest.roots, node, side="right") - 1
    place = np.cumsum(reached) - 1
    number = place - np.repeat(place[forest.roots], np.diff([*forest.roots, len(reached)]))  # from 0 in each tree
    inner, left, right = forest.feature[node] >= 0, forest.left[node], forest.right[node]
    impurity = 2 * forest.value * (1 - forest.value)
    below = (forest.count[left] * impurity[left] + forest.count[right] * impurity[right]) / np.maximum(forest.count[node], 1)
    ones = forest.value[node] * forest.count[node]
    flat = spark.createDataFrame(pa.table({
        "treeID": tree.astype(np.int32), "id": number[node].astype(np.int32), "prediction": forest.prediction[node],
        "impurity": impurity[node], "zeros": forest.count[node] - ones, "ones": ones,
        "rawCount": forest.count[node].astype(np.int64), "gain": np.where(inner, impurity[node] - below, -1.0),
        "leftChild": np.where(inner, number[left], -1).astype(np.int32),
        "rightChild": np.where(inner, number[right], -1).astype(np.int32),
        "featureIndex": forest.feature[node].astype(np.int32), "threshold": forest.threshold[node], "inner": inner}))
    threshold = F.when(F.col("inner"), F.array("threshold")).otherwise(F.array().cast("array<double>"))
    split = F.struct("featureIndex", threshold.alias("leftCategoriesOrThreshold"), F.lit(-1).alias("numCategories"))
    flat.select("treeID", F.struct("id", "prediction", "impurity", F.array("zeros", "ones").alias("impurityStats"), "rawCount",
                                   "gain", "leftChild", "rightChild", split.alias("split")).alias("nodeData")).write.mode(
        "overwrite").parquet(f"{path}/data")


def node_table(spark: SparkSession, model_path: str) -> DataFrame:
    """One row per node: treeID, id, leaf flag, split feature and threshold, children and node value."""
    data = spark.read.parquet(model_path.rstrip("/") + "/data")
    n = F.col("nodeData")
    stats = n["impurityStats"]
    total = F.aggregate(stats, F.lit(0.0), lambda acc, x: acc + x)
    return data.select(
        F.col("treeID").cast("int").alias("tree"),
        n["id"].cast("int").alias("id"),
        n["leftChild"].cast("int").alias("left"),
        n["rightChild"].cast("int").alias("right"),
        n["split"]["featureIndex"].cast("int").alias("feature"),
        F.when(F.size(n["split"]["leftCategoriesOrThreshold"]) > 0,
               n["split"]["leftCategoriesOrThreshold"][0]).alias("threshold"),
        n["prediction"].alias("prediction"),
        n["rawCount"].cast("long").alias("count"),
        F.when(F.size(stats) == 2, F.when(total > 0, stats[1] / total).otherwise(F.lit(0.0)))
        .otherwise(n["prediction"]).alias("value"),
    )


def forest_from_nodes(nodes: DataFrame, n_features: int) -> Forest:
    """Collect a node table (a model, bounded in size) into flat arrays."""
    pdf = nodes.limit(MAX_FOREST_NODES + 1).toPandas()
    if len(pdf) > MAX_FOREST_NODES:
        raise ValueError("forest too large to ship to tasks")
    pdf = pdf.sort_values(["tree", "id"]).reset_index(drop=True)
    trees = pdf["tree"].to_numpy()
    ids = pdf["id"].to_numpy()
    tree_ids = np.unique(trees)
    starts = np.searchsorted(trees, tree_ids)
    # Node ids are dense 0..n-1 within a tree, so the global index is start + id.
    base = starts[np.searchsorted(tree_ids, trees)]
    leaf = pdf["left"].to_numpy() < 0
    left = np.where(leaf, -1, base + pdf["left"].to_numpy())
    right = np.where(leaf, -1, base + pdf["right"].to_numpy())
    roots = base[ids == 0][np.argsort(trees[ids == 0])]
    depth = np.zeros(len(pdf), dtype=np.int32)
    order = np.arange(len(pdf))
    # Parents precede children in id order (pre-order ids), so one pass sets depths.
    for i in order:
        if not leaf[i]:
            depth[left[i]] = depth[i] + 1
            depth[right[i]] = depth[i] + 1
    return Forest(
        feature=np.where(leaf, -1, pdf["feature"].fillna(-1).to_numpy()).astype(np.int64),
        threshold=pdf["threshold"].fillna(0.0).to_numpy(dtype=np.float64),
        left=left.astype(np.int64), right=right.astype(np.int64),
        value=pdf["value"].to_numpy(dtype=np.float64), depth=depth,
        roots=roots.astype(np.int64), n_features=n_features,
        count=pdf["count"].to_numpy(), prediction=pdf["prediction"].to_numpy(),
    )


def cut(forest: Forest, max_depth: int, min_split: int = 2) -> Forest:
    """The forest with branches ended at ``max_depth`` and at nodes of fewer than ``min_split`` training rows.

    From the bottom up, two leaves of one class then give way to their parent.
    """
    feature = np.where((forest.depth >= max_depth) | (forest.count < min_split), -1, forest.feature)
    for level in range(min(max_depth, int(forest.depth.max(initial=0))) - 1, -1, -1):
        at = np.flatnonzero((forest.depth == level) & (feature >= 0))
        left, right = forest.left[at], forest.right[at]
        same = (feature[left] < 0) & (feature[right] < 0) & (forest.prediction[left] == forest.prediction[right])
        feature[at[same]] = -1
    return replace(forest, feature=feature)


def save_cut_model(spark: SparkSession, source: str, target: str, n_features: int, min_split: int) -> None:
    """Save the forest stored at ``source`` again at ``target``, with ``min_split`` applied."""
    nodes = node_table(spark, source)
    whole = forest_from_nodes(nodes, n_features)
    ended = np.flatnonzero((cut(whole, int(whole.depth.max(initial=0)) + 1, min_split).feature < 0) & (whole.feature >= 0))
    tree = np.searchsorted(whole.roots, ended, side="right") - 1
    leaves = spark.createDataFrame([(int(t), int(i - whole.roots[t]), True) for t, i in zip(tree, ended)],
                                   "treeID int, id int, ended boolean")
    data = spark.read.parquet(f"{source}/data")
    marked = data.join(leaves.withColumnRenamed("id", "node"),
                       (data["treeID"] == leaves["treeID"]) & (data["nodeData.id"] == F.col("node")), "left")
    node = F.col("nodeData")
    leaf = (node.withField("leftChild", F.lit(-1)).withField("rightChild", F.lit(-1)).withField("gain", F.lit(-1.0))
            .withField("split.featureIndex", F.lit(-1)).withField("split.numCategories", F.lit(-1))
            .withField("split.leftCategoriesOrThreshold", F.array().cast("array<double>")))
    marked.select(data["treeID"], F.when(F.col("ended"), leaf).otherwise(node).alias("nodeData")).write.mode(
        "overwrite").parquet(f"{target}/data")
    spark.read.parquet(f"{source}/treesMetadata").write.mode("overwrite").parquet(f"{target}/treesMetadata")
    spark.read.text(f"{source}/metadata").coalesce(1).write.mode("overwrite").text(f"{target}/metadata")


def reach(forest: Forest, x: np.ndarray, max_depth: int | None = None) -> np.ndarray:
    """Node index reached by each row in each tree, stopping at ``max_depth``: shape (rows, trees)."""
    node = np.broadcast_to(forest.roots, (x.shape[0], forest.n_trees)).copy()
    rows = np.arange(x.shape[0])[:, None]
    limit = np.iinfo(np.int32).max if max_depth is None else max_depth
    while True:
        f = forest.feature[node]
        active = (f >= 0) & (forest.depth[node] < limit)
        if not active.any():
            return node
        xv = x[rows, np.where(active, f, 0)]
        go_left = xv <= forest.threshold[node]
        nxt = np.where(go_left, forest.left[node], forest.right[node])
        node = np.where(active, nxt, node)


def subforest_values(forest: Forest, depths: list[int], min_splits: list[int]) -> dict:
    """For every (depth, minimum split size): what a row scores there, by the node that it reaches in the whole forest."""
    out = {}
    for d in depths:
        for s in min_splits:
            small = cut(forest, d, s)
            end = np.arange(len(small.feature))
            for level in range(int(forest.depth.max(initial=0))):
                at = np.flatnonzero((forest.depth == level) & (forest.feature >= 0))
                ended = (small.feature[at] < 0) | (end[at] != at)  # this branch ends here or above
                for child in (forest.left[at], forest.right[at]):
                    end[child[ended]] = end[at[ended]]
            out[d, s] = small.value[end]
    return out


def places(above: Mapping, splits: list, level: int, n: int) -> np.ndarray:
    """The node of ``level`` that each of ``n`` rows reaches in one tree, from 0; ``splits`` lists its nodes from the top.

    ``above`` tells for each split which rows turn right, a bit each. Of these answers, the turns taken so far pick one for
    each row. On packed bits this is much faster than looking up each row's own node.
    """
    place, turns = np.zeros(n, dtype=np.min_scalar_type(2 ** level - 1)), []
    for up in range(level):
        answers = np.stack([above[split] for split in splits[2 ** up - 1:2 ** (up + 1) - 1]])
        for turn in reversed(turns):  # between neighbours, the last turn decides
            answers = answers[::2] ^ ((answers[::2] ^ answers[1::2]) & turn)
        turns.append(answers[0])
        place = 2 * place + np.unpackbits(answers[0], count=n)
    return place


class _Turns(dict):
    """Which rows turn right at a split (feature, threshold), a bit each; worked out once for all trees."""

    def __init__(self, x: np.ndarray):
        super().__init__()
        self.columns = np.ascontiguousarray(x.T)

    def __missing__(self, split: tuple[int, float]) -> np.ndarray:
        self[split] = np.packbits(~(self.columns[split[0]] <= split[1]))
        return self[split]


def subforest_scores(forest: Forest, x: np.ndarray, tree_counts: list[int], depths: list[int],
                     min_splits: list[int], values: dict | None = None) -> dict:
    """Mean node value over the first ``k`` trees for every (trees, depth, minimum split size).

    Rows walk through the whole forest once; ``values`` are its :func:`subforest_values`.
    """
    values = values or subforest_values(forest, depths, min_splits)
    table, turns, depth = np.stack(list(values.values()), axis=1), _Turns(x), int(forest.depth.max(initial=0))
    inner = forest.feature >= 0
    feature, threshold = np.where(inner, forest.feature, 0), np.where(inner, forest.threshold, np.inf)
    out, totals = {}, np.zeros((len(x), len(values)))
    for tree, root in enumerate(forest.roots, 1):
        nodes, splits = np.array([root]), []
        for _ in range(depth):  # below a leaf, the leaf itself stands on both sides
            splits += zip(feature[nodes].tolist(), threshold[nodes].tolist())
            nodes = np.stack([np.where(inner[nodes], child[nodes], nodes) for child in (forest.left, forest.right)], axis=1).reshape(-1)
        totals += table[nodes].take(places(turns, splits, depth, len(x)), axis=0)
        for k in tree_counts:
            if tree == min(k, forest.n_trees):
                out.update({(k, *setting): totals[:, i] / tree for i, setting in enumerate(values)})
    return out


def score_subforests(df: DataFrame, features: list[str], forest: Forest, tree_counts: list[int],
                     depths: list[int], min_splits: list[int], keep: list[str]) -> DataFrame:
    """``keep`` columns and ``scores``: one of each sub-forest, by trees, then depth, then minimum split size, as listed."""
    spark = df.sparkSession
    shipped = spark.sparkContext.broadcast((forest, subforest_values(forest, depths, min_splits)))
    keep_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keep).schema.fields)
    settings = list(itertools.product(tree_counts, depths, min_splits))

    def run(batches):
        whole, values = shipped.value
        for pdf in batches:
            found = subforest_scores(whole, pdf[features].to_numpy(dtype=np.float64), tree_counts, depths, min_splits, values)
            yield pdf[keep].assign(scores=list(np.column_stack([found[s] for s in settings])))

    return df.select(*keep, *features).mapInPandas(run, f"{keep_schema}, scores ARRAY<DOUBLE>")


def forest_predict(forest: Forest, x: np.ndarray) -> np.ndarray:
    """Mean leaf value over all trees (the forest's class-1 probability or regression output)."""
    return forest.value[reach(forest, x)].mean(axis=1)
