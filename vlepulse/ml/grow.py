"""Many random forests grown together, level by level, from class counts.

Cross-validation fits the same large forest on every fold, with and without
bootstrap; the final forest is grown alike, alone. The rows are cut into blocks of at most 64 bins a feature, one byte
each. At each level every task counts, for its block and its trees, the classes
per open node, drawn feature and bin; Spark adds up the counts of all blocks and
picks the splits, one group of trees at a time. Only the splits come back.

Trees split on the greatest Gini gain over features drawn anew for each node.
A bootstrap repeats each row a Poisson number of times in each tree, drawn from
the block's number, so that a block read again gives the same repeats.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vlepulse.ml.trees import Forest, places

BINS = 64
BLOCK_ROWS = 100_000
TREES_PER_TASK, TREES_PER_GROUP = 200, 25
_FINE = 1024  # features with fewer levels than bins keep every level of at least this share


class Fit(NamedTuple):
    """One forest: the fold it leaves out, the features drawn for a node, and whether rows repeat at random."""

    fold: int
    max_features: int
    bootstrap: bool


def bin_edges(data: DataFrame, features: list[str], fold_col: str, folds: list[int]) -> dict[int, list[np.ndarray]]:
    """For each fold, the upper ends of each feature's bins over the rows outside it."""
    steps = [i / _FINE for i in range(_FINE)]

    def ends(k):
        found = data.where(F.col(fold_col) != k).approxQuantile(features, steps, 0.1 / _FINE)
        few = [np.unique(f or [0.0]) for f in found]
        return [u if len(u) < BINS else np.unique(f[_FINE // BINS::_FINE // BINS]) for f, u in zip(found, few)]

    with ThreadPoolExecutor(max_workers=len(folds)) as pool:
        return dict(zip(folds, pool.map(ends, folds)))


def _blocks(data: DataFrame, features: list[str], label: str, fold_col: str, edges: dict, fits: list[Fit],
            n_trees: int) -> DataFrame:
    """One row per block of binned training rows, forest and range of trees."""
    n = data.count()

    def pack(batches):
        rows = pd.concat(list(batches), ignore_index=True)
        number = int(rows["_part"].iloc[0]) if len(rows) else 0
        for fold, ends in edges.items():
            part = rows[rows[fold_col] != fold]
            x = np.column_stack([np.searchsorted(e, part[c].to_numpy(dtype=np.float64)) for c, e in zip(features, ends)])
            if len(part):
                yield pd.DataFrame({"block": [number], "fold": [fold], "x": [x.astype(np.uint8).tobytes()],
                                    "y": [part[label].to_numpy().astype(np.uint8).tobytes()]})

    parts = max(1, -(-n // BLOCK_ROWS))
    spark = data.sparkSession
    trees = -(-parts * len(fits) * n_trees // (3 * spark.sparkContext.defaultParallelism))  # few forests still reach all cores
    step = min(TREES_PER_TASK, -(-trees // TREES_PER_GROUP) * TREES_PER_GROUP)
    packed = (data.select(fold_col, label, *features).repartition(parts).withColumn("_part", F.spark_partition_id())
              .mapInPandas(pack, "block INT, fold INT, x BINARY, y BINARY"))
    tasks = spark.createDataFrame(
        [(i, fit.fold, first, min(first + step, n_trees)) for i, fit in enumerate(fits) for first in range(0, n_trees, step)],
        "fit INT, fold INT, first INT, last INT")
    return packed.checkpoint().join(F.broadcast(tasks), "fold").repartitionByRange(
        max(1, parts * len(fits) * -(-n_trees // step)), "fit", "first", "block")


def _repeats(n: int, *seed: int) -> np.ndarray:
    """How often a bootstrap of ``n`` rows takes each: Poisson numbers of mean 1."""
    return _POISSON.take(np.random.default_rng(seed).integers(0, 65536, n, dtype=np.uint16)).astype(np.float64)


_POISSON = np.searchsorted(np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 9)])), (np.arange(65536) + 0.5) / 65536).astype(np.uint8)


class Above(dict):
    """For each feature and bin asked for: which rows of a block lie above the bin, a bit each. All trees share them.

    ``codes`` holds twice the bin plus the class, by feature and row.
    """

    def __init__(self, codes: np.ndarray):
        super().__init__()
        self.codes = codes

    def __missing__(self, split: tuple[int, int]) -> np.ndarray:
        self[split] = np.packbits(self.codes[split[0]] > min(2 * split[1] + 1, 255))
        return self[split]


def _counts(above: Above, feature: np.ndarray, split: np.ndarray, drawn: np.ndarray, level: int,
            weights: np.ndarray | None) -> np.ndarray:
    """Rows of one tree per node of ``level``, drawn feature, bin and class. Rows of ended branches count below them."""
    place = places(above, list(zip(feature.tolist(), split.tolist())), level, above.codes.shape[1])
    here = drawn[2 ** level - 1:2 ** (level + 1) - 1]
    order = np.argsort(place, kind="stable")
    ends = np.cumsum(np.bincount(place, minlength=2 ** level)).tolist()
    sorted_weights = None if weights is None else weights.take(order)
    out = np.zeros((*here.shape, 2 * BINS))
    for node, (low, high, features) in enumerate(zip([0, *ends], ends, here.tolist())):
        if high > low:
            rows, own = order[low:high], None if weights is None else sorted_weights[low:high]
            for j, f in enumerate(features):
                out[node, j] = np.bincount(above.codes[f].take(rows), own, 2 * BINS)
    return out.reshape(*here.shape, BINS, 2)


def _best(counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each node, from counts (node, drawn feature, bin, class): the best drawn feature and bin, the gain, and both sides' classes."""
    left = [np.cumsum(counts[..., y], axis=2) for y in (0, 1)]  # a class at a time: whole arrays are faster than pairs
    total = [side[:, :, -1:] for side in left]
    right = [whole - side for whole, side in zip(total, left)]

    def purity(side):  # the sum of squared counts over the count: greater where classes are apart
        return (side[0] ** 2 + side[1] ** 2) / np.maximum(side[0] + side[1], 1)

    gain = np.where((left[0] + left[1] > 0) & (right[0] + right[1] > 0), purity(left) + purity(right) - purity(total), -1.0)
    best = gain.reshape(len(gain), -1).argmax(axis=1)
    at = (np.arange(len(gain)), best // BINS, best % BINS)
    return at[1], at[2], gain[at], *(np.stack([side[0][at], side[1][at]], axis=1) for side in (left, right))


def grow(data: DataFrame, features: list[str], label: str, fold_col: str, fits: list[Fit], n_trees: int, depth: int,
         seed: int) -> dict[Fit, Forest]:
    """Each of the ``fits`` as a forest of ``n_trees`` trees, trained on the rows outside its fold; node ``i`` has children 2i+1 and 2i+2."""
    spark, p, size = data.sparkSession, len(features), 2 ** (depth + 1) - 1
    edges = bin_edges(data, features, fold_col, sorted({f.fold for f in fits}))
    blocks = _blocks(data, features, label, fold_col, edges, fits, n_trees).persist()
    shape = (len(fits), n_trees, size)
    feature, split = np.zeros(shape, dtype=np.uint8), np.full(shape, 255, dtype=np.uint8)  # nothing lies above bin 255
    inner, classes = np.zeros(shape, dtype=bool), np.zeros((*shape, 2))
    drawn = [np.random.default_rng((seed, i)).random((n_trees, size, p)).argsort(axis=2)[:, :, :f.max_features].astype(np.uint8)
             for i, f in enumerate(fits)]

    for level in range(depth):
        shipped = spark.sparkContext.broadcast((feature, split, drawn))

        def count(batches, level=level, shipped=shipped):
            features_of, splits_of, drawn_of = shipped.value
            for r in (r for pdf in batches for r in pdf.itertuples()):
                y = np.frombuffer(r.y, dtype=np.uint8)
                above = Above(np.ascontiguousarray(2 * np.frombuffer(r.x, dtype=np.uint8).reshape(-1, p).T + y))
                for first in range(r.first, r.last, TREES_PER_GROUP):
                    group = [_counts(above, features_of[r.fit, t], splits_of[r.fit, t], drawn_of[r.fit][t], level,
                                     _repeats(len(y), seed, r.fit, t, r.block) if fits[r.fit].bootstrap else None)
                             for t in range(first, min(first + TREES_PER_GROUP, n_trees))]
                    yield pd.DataFrame({"fit": [r.fit], "first": [first], "counts": [np.stack(group).astype(np.uint32).tobytes()]})

        def choose(pdf):
            fit, first = int(pdf["fit"].iloc[0]), int(pdf["first"].iloc[0])
            added = sum(np.frombuffer(c, dtype=np.uint32).astype(np.float64) for c in pdf["counts"])
            which, at, gain, left, right = _best(added.reshape(-1, fits[fit].max_features, BINS, 2))
            return pd.DataFrame({"fit": [fit], "first": [first], "which": [which.astype(np.uint8).tobytes()],
                                 "at": [at.astype(np.uint8).tobytes()], "gain": [gain.tobytes()],
                                 "sides": [np.stack([left, right], axis=1).tobytes()]})

        chosen = (blocks.mapInPandas(count, "fit INT, first INT, counts BINARY").groupBy("fit", "first")
                  .applyInPandas(choose, "fit INT, first INT, which BINARY, at BINARY, gain BINARY, sides BINARY").collect())
        here = slice(2 ** level - 1, 2 ** (level + 1) - 1)
        for r in chosen:
            trees = slice(r["first"], min(r["first"] + TREES_PER_GROUP, n_trees))
            which, at = (np.frombuffer(r[c], dtype=np.uint8).reshape(-1, 2 ** level) for c in ("which", "at"))
            sides = np.frombuffer(r["sides"]).reshape(-1, 2 ** level, 2, 2)
            if level == 0:
                classes[r["fit"], trees, 0] = sides[:, 0].sum(axis=1)
            above = slice(2 ** (level - 1) - 1, 2 ** level - 1) if level else None
            reached = inner[r["fit"], trees, above].repeat(2, axis=1) if level else True
            splits = (np.frombuffer(r["gain"]).reshape(-1, 2 ** level) > 0) & reached
            taken = np.take_along_axis(drawn[r["fit"]][trees, here], which[:, :, None].astype(np.int64), axis=2)[:, :, 0]
            feature[r["fit"], trees, here] = np.where(splits, taken, 0)
            split[r["fit"], trees, here] = np.where(splits, at, 255)
            inner[r["fit"], trees, here] = splits
            below = slice(2 ** (level + 1) - 1, 2 ** (level + 2) - 1)
            classes[r["fit"], trees, below] = (sides * splits[:, :, None, None]).reshape(len(splits), -1, 2)
        shipped.unpersist()
    blocks.unpersist()
    return {fit: _forest(feature[i], split[i], inner[i], classes[i], edges[fit.fold], p) for i, fit in enumerate(fits)}


def _forest(feature: np.ndarray, split: np.ndarray, inner: np.ndarray, classes: np.ndarray, edges: list[np.ndarray],
            n_features: int) -> Forest:
    trees, size = feature.shape
    ends = np.full((n_features, 256), np.inf)
    for f, e in enumerate(edges):
        ends[f, :len(e)] = e
    roots, node, inside = np.arange(trees) * size, np.arange(size), inner.reshape(-1)
    child = (roots[:, None] + 2 * node + 1).reshape(-1)
    count, share = classes.sum(axis=2).reshape(-1), classes[:, :, 1].reshape(-1)
    value = np.divide(share, count, out=np.zeros_like(share), where=count > 0)
    return Forest(feature=np.where(inside, feature.reshape(-1).astype(np.int64), -1), threshold=ends[feature, split].reshape(-1),
                  left=np.where(inside, child, -1), right=np.where(inside, child + 1, -1), value=value,
                  depth=np.tile(np.log2(node + 1).astype(np.int32), trees), roots=roots, n_features=n_features,
                  count=count, prediction=(value > 0.5).astype(np.float64))
