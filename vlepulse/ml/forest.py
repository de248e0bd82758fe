"""Random-forest classifier and regressor: assembly, tuning, fitting, scoring, importances.

Tuning follows the outcome study's grid: 400/500/600 trees, depth 3/5/7,
``sqrt`` or ``log2`` features per split, minimum split size 6/8/10/12, with or
without bootstrap, scored by mean five-fold ROC AUC of class-1 probabilities.

MLlib has no minimum split size, so forests are fitted without one and then cut:
a node of fewer training rows becomes a leaf (see :mod:`vlepulse.ml.trees`).
``sqrt`` and ``log2`` are resolved to a feature count, rounded down; when both
give the same count the two settings are one model, fitted once.

Per fold, one forest with the most trees and the greatest depth is grown with
and without bootstrap, all of them together (see :mod:`vlepulse.ml.grow`); every
other setting is scored from it. One Spark job scores and ranks them all.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vlepulse.ml.grow import Fit, grow
from vlepulse.ml.trees import save_cut_model, save_forest, score_subforests
from vlepulse.operators.metrics import probability_auc_in_parts
from vlepulse.session import ensure_checkpoint_dir

GRID = {
    "num_trees": [400, 500, 600],
    "max_depth": [3, 5, 7],
    "max_features": ["sqrt", "log2"],
    "min_samples_split": [6, 8, 10, 12],
    "bootstrap": [True, False],
}
SEED = 18
MAX_BINS = 64
MISSING = -1.0


def resolve_max_features(rule: str, n_features: int) -> int:
    if rule == "sqrt":
        return max(1, int(math.floor(math.sqrt(n_features))))
    if rule == "log2":
        return max(1, int(math.floor(math.log2(n_features))))
    return int(rule)


def numeric_features(df: DataFrame, features: list[str]) -> DataFrame:
    """Cast features to DOUBLE; a null feature becomes -1 so every row can be scored."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(MISSING)) for c in features})


def assemble(df: DataFrame, features: list[str], label: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns unchanged, the feature vector ``features`` and ``label`` as DOUBLE.

    Features enter the vector as DOUBLE, a null as -1, so every row can be scored.
    """
    tmp = [f"__f{i}" for i in range(len(features))]
    staged = df.select(
        *(keep or []),
        *[F.coalesce(F.col(c).cast("double"), F.lit(MISSING)).alias(t) for c, t in zip(features, tmp)],
        *([F.col(label).cast("double").alias("label")] if label else []),
    )
    va = VectorAssembler(inputCols=tmp, outputCol="features", handleInvalid="keep")
    return va.transform(staged).drop(*tmp)


def classifier(num_trees: int, max_depth: int, max_features: int, bootstrap: bool,
               seed: int = SEED) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="features", labelCol="label", numTrees=num_trees, maxDepth=max_depth,
        featureSubsetStrategy=str(max_features),
        bootstrap=bootstrap, seed=seed, maxBins=MAX_BINS)


def stable_input(df: DataFrame) -> DataFrame:
    """Cut lineage once before many fits: a reliable checkpoint in the shared folder, then cached."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True).cache()


def spread(rows: DataFrame) -> DataFrame:
    """The rows dealt over all cores: a large forest keeps them busy even where the rows are few."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


@dataclass
class GridResult:
    table: DataFrame     # one row per setting with mean_auc and is_best
    best: dict


def grid_search(data: DataFrame, features: list[str], fold_col: str, grid: dict | None = None,
                seed: int = SEED) -> GridResult:
    """Mean k-fold ROC AUC of every grid setting; ``data`` holds features, ``label`` and ``fold_col``."""
    grid = grid or GRID
    spark = data.sparkSession
    n_feat = len(features)
    folds = sorted(r[0] for r in data.select(fold_col).distinct().collect())
    data = stable_input(data)
    big_trees, big_depth = max(grid["num_trees"]), max(grid["max_depth"])
    mf_of = {rule: resolve_max_features(rule, n_feat) for rule in grid["max_features"]}
    fits = sorted({(mf_of[r], b) for r in grid["max_features"] for b in grid["bootstrap"]})
    jobs = [Fit(fold, *fit) for fold in folds for fit in fits]
    forests = grow(data, features, "label", fold_col, jobs, big_trees, big_depth, seed)

    settings = list(itertools.product(grid["num_trees"], grid["max_depth"], grid["min_samples_split"]))
    dealt = spread(data.select(fold_col, "label", *features)).persist()
    scored = reduce(DataFrame.union, [
        score_subforests(dealt.where(F.col(fold_col) == job.fold), features, forests[job], grid["num_trees"], grid["max_depth"],
                         grid["min_samples_split"], ["label"]).select(F.lit(i).alias("job"), "label", "scores")
        for i, job in enumerate(jobs)])
    each = scored.select("job", "label", F.posexplode("scores").alias("setting", "score"))
    models = each.select((F.col("job") * len(settings) + F.col("setting")).alias("model"), "label", "score")
    auc = probability_auc_in_parts(models, "label", "score", ["model"], F.floor(F.col("score") * 16))  # scores lie in 0 to 1
    results = []
    for r in auc.collect():
        job, (nt, d, split) = jobs[r["model"] // len(settings)], settings[r["model"] % len(settings)]
        results.append((job.fold, job.max_features, split, job.bootstrap, nt, d, r["auc"]))
    for kept in (dealt, data):
        kept.unpersist()

    per = {}
    for fold, mf, split, boot, nt, d, auc in results:
        per.setdefault((mf, split, boot, nt, d), []).append(auc)
    rows = []
    for nt, d, rule, split, boot in itertools.product(grid["num_trees"], grid["max_depth"], grid["max_features"],
                                                      grid["min_samples_split"], grid["bootstrap"]):
        aucs = per.get((mf_of[rule], split, boot, nt, d), [])
        mean = sum(a for a in aucs if a is not None) / len(aucs) if aucs and None not in aucs else None
        rows.append((nt, d, rule, split, boot, mean))
    best_i = max(range(len(rows)), key=lambda i: (rows[i][5] is not None, rows[i][5] or 0.0, -i))
    out = [(*r, i == best_i) for i, r in enumerate(rows)]
    schema = ("num_trees INT, max_depth INT, max_features STRING, min_samples_split INT, bootstrap BOOLEAN, "
              "mean_auc DOUBLE, is_best BOOLEAN")
    b = out[best_i]
    best = {"num_trees": b[0], "max_depth": b[1], "max_features": b[2], "min_samples_split": b[3], "bootstrap": b[4]}
    return GridResult(table=spark.createDataFrame(out, schema), best=best)


def fit_classifier(train: DataFrame, features: list[str], label: str, setting: dict, path: str,
                   seed: int = SEED) -> RandomForestClassificationModel:
    """Fit one setting of the grid and store it at ``path``; the forest before cutting stays beside it.

    The forest is grown as in tuning (see :mod:`vlepulse.ml.grow`) and stored as an MLlib model.
    """
    spark, trees, depth = train.sparkSession, int(setting["num_trees"]), int(setting["max_depth"])
    fit = Fit(-1, resolve_max_features(str(setting["max_features"]), len(features)), bool(setting["bootstrap"]))
    rows = numeric_features(train, features).select(
        *features, F.col(label).cast("double").alias("label"), F.lit(0).alias("fold")).persist()  # no row is left out
    forest = grow(rows, features, "label", "fold", [fit], trees, depth, seed)[fit]
    rows.unpersist()
    # MLlib stores a forest's settings beside its nodes; they come from a forest of two rows, one of each class.
    two = spark.createDataFrame([(Vectors.dense([float(y)] * len(features)), float(y)) for y in (0, 1)], ["features", "label"])
    save_forest(spark, forest, classifier(trees, depth, fit.max_features, fit.bootstrap, seed).fit(two.coalesce(1)), f"{path}-whole")
    save_cut_model(spark, f"{path}-whole", path, len(features), int(setting["min_samples_split"]))
    return RandomForestClassificationModel.load(path)


def class1_probability(model, assembled: DataFrame, keep: list[str], threshold: float = 0.5) -> DataFrame:
    """``keep`` columns, probability of class 1 and the hard prediction (1 above ``threshold``)."""
    from pyspark.ml.functions import vector_to_array

    scored = model.transform(assembled)
    p = vector_to_array(F.col("probability"))[1]
    return scored.select(*keep, p.alias("probability"),
                         F.when(p > threshold, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("y_pred"))


def importances(model, features: list[str]) -> DataFrame:
    """(feature, importance): normalised impurity decrease, averaged over trees."""
    vec = model.featureImportances.toArray()
    rows = [(f, float(vec[i])) for i, f in enumerate(features)]
    spark = model.sparkSession if hasattr(model, "sparkSession") else None
    from pyspark.sql import SparkSession

    spark = spark or SparkSession.getActiveSession()
    return spark.createDataFrame(rows, "feature STRING, importance DOUBLE")


def regressor(num_trees: int = 200, max_depth: int = 7, max_features: str = "onethird",
              seed: int = SEED) -> RandomForestRegressor:
    return RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=num_trees, maxDepth=max_depth,
                                 featureSubsetStrategy=max_features, seed=seed, maxBins=MAX_BINS)
