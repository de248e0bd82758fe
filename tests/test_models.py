"""Splits, metrics, sub-forest scoring and Shapley values against brute force."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vlepulse.ml import forest as rf
from vlepulse.ml.shapley import explain_forest
from vlepulse.ml.trees import cut, forest_from_nodes, forest_predict, node_table, save_cut_model, subforest_scores
from vlepulse.operators import metrics
from vlepulse.operators.sampling import holdout_flags, stratified_folds, uniform_sample


def test_metrics_reproduce_stored_confusion(spark):
    rows = [(0, 0)] * 2535 + [(0, 1)] * 380 + [(1, 0)] * 612 + [(1, 1)] * 2108
    m = metrics.classification_metrics(spark.createDataFrame(rows, "y INT, y_pred INT"), "y", "y_pred").first()
    assert m["f1"] == pytest.approx(0.8095238095238095, abs=1e-12)
    assert m["roc_auc_hard"] == pytest.approx(0.8223198970840478, abs=1e-12)
    assert m["accuracy"] == pytest.approx(0.8239574090505768, abs=1e-12)


def test_auc_of_groups_ranked_in_parts(spark):
    rng = np.random.default_rng(4)
    rows = [(int(g), int(y), float(v)) for g, y, v in zip(rng.integers(0, 3, 900), rng.integers(0, 2, 900), rng.integers(0, 40, 900) / 40)]
    rows += [(7, 1, 0.5), (7, 1, 0.9)]  # a group of one class
    df = spark.createDataFrame(rows, "g INT, y INT, s DOUBLE")
    got = {r["g"]: r for r in metrics.probability_auc_in_parts(df, "y", "s", ["g"], F.floor(F.col("s") * 16)).collect()}
    for g in range(3):
        pos, neg = (np.array([v for h, y, v in rows if h == g and y == c]) for c in (1, 0))
        want = ((pos[:, None] > neg).sum() + 0.5 * (pos[:, None] == neg).sum()) / (len(pos) * len(neg))
        assert got[g]["auc"] == pytest.approx(want, abs=1e-12) and got[g]["n_pos"] == len(pos)
    assert got[7]["auc"] is None and got[7]["n_neg"] == 0


def test_probability_auc_brute_force(spark):
    rng = np.random.default_rng(3)
    y = rng.integers(0, 2, 300)
    s = rng.integers(0, 20, 300).astype(float)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, s)], "y INT, s DOUBLE")
    got = metrics.probability_auc(df, "y", "s").first()
    pos, neg = s[y == 1], s[y == 0]
    want = np.mean([(p > q) + 0.5 * (p == q) for p in pos for q in neg])
    assert got["auc"] == pytest.approx(want, abs=1e-12)
    empty = metrics.probability_auc(df.where("y = 1"), "y", "s").first()
    assert empty["auc"] is None and empty["n_neg"] == 0


def test_regression_metrics(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.5)], "y DOUBLE, p DOUBLE")
    r = metrics.regression_metrics(df, "y", "p").first()
    assert r["mse"] == pytest.approx(1 / 6) and r["r2"] == pytest.approx(1 - 0.5 / 2)


@pytest.fixture(scope="module")
def keyed(spark):
    return spark.createDataFrame([(i, i % 3 == 0) for i in range(1003)], "k INT, dv BOOLEAN").withColumn(
        "dv", F.col("dv").cast("int"))


def test_holdout_exact_and_repeatable(keyed):
    a = holdout_flags(keyed, ["k"])
    assert a.where("is_test").count() == math.ceil(0.2 * 1003)
    b = holdout_flags(keyed.repartition(5).orderBy(F.rand(1)), ["k"])
    assert sorted(r[0] for r in a.where("is_test").select("k").collect()) == \
        sorted(r[0] for r in b.where("is_test").select("k").collect())


def test_folds_balanced_within_class(keyed):
    sizes = stratified_folds(keyed, ["k"], "dv").groupBy("dv", "fold").count().collect()
    for cls in (0, 1):
        counts = [r["count"] for r in sizes if r["dv"] == cls]
        assert len(counts) == 5 and max(counts) - min(counts) <= 1


def test_sample_size(keyed):
    assert uniform_sample(keyed, ["k"], 100).count() == 100
    assert uniform_sample(keyed, ["k"], 5000).count() == 1003


@pytest.fixture(scope="module")
def small_forest(spark, tmp_path_factory):
    # Made-up rows with a planted signal in x0.
    rng = np.random.default_rng(11)
    x = rng.integers(0, 6, size=(400, 4)).astype(float)
    y = ((x[:, 0] + rng.normal(0, 1, 400)) > 2.5).astype(int)
    df = spark.createDataFrame([(i, *map(float, r), int(t)) for i, (r, t) in enumerate(zip(x, y))],
                               "k INT, a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE, y INT")
    feats = ["a", "b", "c", "d"]
    data = rf.assemble(df, feats, "y", keep=["k", *feats])
    model = rf.classifier(5, 3, 2, True).fit(data)
    path = str(tmp_path_factory.mktemp("forest") / "model")
    model.write().overwrite().save(path)
    return df, feats, model, path, x


def test_node_table_matches_model(spark, small_forest):
    df, feats, model, path, x = small_forest
    forest = forest_from_nodes(node_table(spark, path), len(feats))
    mine = forest_predict(forest, x)
    theirs = np.array([r["probability"] for r in rf.class1_probability(
        model, rf.assemble(df, feats, keep=["k"]), ["k"]).orderBy("k").collect()])
    assert np.allclose(mine, theirs, atol=1e-12)
    scores = subforest_scores(forest, x, [5], [3], [2])
    assert np.allclose(scores[(5, 3, 2)], mine)
    imp = model.featureImportances.toArray()
    assert imp.sum() == pytest.approx(1.0) and imp.argmax() == 0


def test_cut_forest_obeys_depth_size_and_merge_rules(spark, small_forest):
    df, feats, model, path, x = small_forest
    whole = forest_from_nodes(node_table(spark, path), len(feats))
    for depth, size in ((3, 2), (2, 2), (3, 60), (1, 150)):
        small = cut(whole, depth, size)
        inner, reached = [], list(small.roots)
        while reached:
            node = reached.pop()
            if small.feature[node] >= 0:
                inner.append(node)
                reached += [small.left[node], small.right[node]]
        assert all(small.depth[n] < depth and small.count[n] >= size for n in inner)
        for n in inner:
            children = [small.left[n], small.right[n]]
            if all(small.feature[c] < 0 for c in children):
                assert small.prediction[children[0]] != small.prediction[children[1]]


def test_smaller_settings_equal_their_own_fits(spark, small_forest, tmp_path):
    df, feats, _, _, x = small_forest
    data = rf.assemble(df, feats, "y", keep=["k", *feats])
    forests = []
    for depth in (2, 4):
        rf.classifier(1, depth, 4, False).fit(data).write().save(f"{tmp_path}/{depth}")
        forests.append(forest_from_nodes(node_table(spark, f"{tmp_path}/{depth}"), len(feats)))
    assert np.allclose(forest_predict(cut(forests[1], 2), x), forest_predict(forests[0], x))
    save_cut_model(spark, f"{tmp_path}/4", f"{tmp_path}/cut", len(feats), 50)
    stored = rf.RandomForestClassificationModel.load(f"{tmp_path}/cut")
    scored = rf.class1_probability(stored, rf.assemble(df, feats, keep=["k"]), ["k"]).orderBy("k").toPandas()
    assert np.allclose(scored.probability, forest_predict(cut(forests[1], 4, 50), x))


def test_shapley_brute_force(spark, small_forest):
    df, feats, model, path, x = small_forest
    forest = forest_from_nodes(node_table(spark, path), len(feats))
    sample = df.where("k < 25")
    got = explain_forest(node_table(spark, path), sample, ["k"], feats, model.getNumTrees).collect()
    xs = x[:25]
    p = len(feats)

    def v(row, coalition):
        hybrid = xs.copy()
        hybrid[:, list(coalition)] = row[list(coalition)]
        return forest_predict(forest, hybrid).mean()

    table = {(r["k"], r["feature"]): r for r in got}
    for i in range(3):
        for j in range(p):
            others = [f for f in range(p) if f != j]
            phi = 0.0
            for size in range(p):
                for sub in itertools.combinations(others, size):
                    w = math.factorial(size) * math.factorial(p - size - 1) / math.factorial(p)
                    phi += w * (v(xs[i], sub + (j,)) - v(xs[i], sub))
            assert table[(i, feats[j])]["phi"] == pytest.approx(phi, abs=1e-9)
        total = sum(table[(i, f)]["phi"] for f in feats) + table[(i, feats[0])]["base_value"]
        assert total == pytest.approx(table[(i, feats[0])]["prediction"], abs=1e-9)


def test_waterfall_and_top_features(spark, small_forest):
    from vlepulse.plans.outcome import local_waterfall, top_features

    df, feats, model, path, x = small_forest
    sample = df.where("k < 25")
    values = explain_forest(node_table(spark, path), sample, ["k"], feats, model.getNumTrees)
    steps = local_waterfall(values, sample, key=["k"]).orderBy("position").collect()
    assert [r["position"] for r in steps] == list(range(1, len(feats) + 1))
    assert len({r["k"] for r in steps}) == 1
    pred = values.where(F.col("k") == steps[0]["k"]).first()["prediction"]
    assert steps[-1]["running"] == pytest.approx(1 - pred, abs=1e-9)
    top = top_features(values, 3).orderBy("rank").collect()
    assert [r["rank"] for r in top] == [1, 2, 3]
    assert top[0]["mean_abs_phi"] >= top[1]["mean_abs_phi"] >= top[2]["mean_abs_phi"]
