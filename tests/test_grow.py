"""Forests grown together: splits against brute force, and folds left out."""

import numpy as np
import pytest

from vlepulse.ml.forest import assemble, class1_probability, fit_classifier, grid_search, spread
from vlepulse.ml.grow import Above, Fit, grow
from vlepulse.ml.trees import cut, forest_from_nodes, forest_predict, node_table, places, score_subforests, subforest_scores


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows with a planted signal in a.
    rng = np.random.default_rng(5)
    x = rng.integers(0, 9, size=(500, 3)).astype(float)
    y = (x[:, 0] + rng.normal(0, 1, 500) > 4.5).astype(float)
    data = spark.createDataFrame([(*map(float, r), float(t), i % 2) for i, (r, t) in enumerate(zip(x, y))],
                                 "a DOUBLE, b DOUBLE, c DOUBLE, label DOUBLE, fold INT")
    return data, x, y


def test_first_split_has_the_greatest_gain_outside_the_fold(rows):
    data, x, y = rows
    fits = [Fit(0, 3, False), Fit(1, 3, True)]
    forests = grow(data, ["a", "b", "c"], "label", "fold", fits, 3, 2, 1)
    forest, xs, ys = forests[fits[0]], x[1::2], y[1::2]

    def purity(side):
        return sum((side == c).sum() ** 2 for c in (0, 1)) / len(side)

    gains = {(f, t): purity(ys[xs[:, f] <= t]) + purity(ys[xs[:, f] > t]) for f in range(3) for t in range(8)}
    best = max(gains, key=gains.get)
    assert (forest.feature[forest.roots] == best[0]).all() and (forest.threshold[forest.roots] == best[1]).all()
    assert (forest.count[forest.roots] == 250).all()
    left = ys[xs[:, best[0]] <= best[1]]
    assert np.allclose(forest.value[forest.left[forest.roots]], left.mean())
    assert forest_predict(forests[fits[1]], x)[y == 1].mean() > 0.7
    for (trees, depth, size), scores in subforest_scores(forest, x, [3], [1, 2], [2, 100]).items():
        assert np.allclose(scores, forest_predict(cut(forest, depth, size), x))


def test_packed_answers_lead_rows_to_the_nodes_of_a_plain_walk():
    rng = np.random.default_rng(3)
    codes, size = rng.integers(0, 128, (4, 1001), dtype=np.uint8), 15
    feature, split = rng.integers(0, 4, size), rng.integers(0, 64, size)
    node = np.zeros(1001, dtype=int)
    for _ in range(4):
        node = 2 * node + 1 + (codes[feature[node], np.arange(1001)] // 2 > split[node])
    assert (places(Above(codes), list(zip(feature.tolist(), split.tolist())), 4, 1001) == node - size).all()


def test_every_setting_is_scored(rows):
    grid = {"num_trees": [3, 5], "max_depth": [1, 3], "max_features": ["sqrt", "log2"], "min_samples_split": [6, 60],
            "bootstrap": [True, False]}
    result = grid_search(rows[0], ["a", "b", "c"], "fold", grid)
    found = result.table.collect()
    assert len(found) == 32 and sum(r["is_best"] for r in found) == 1
    assert all(0.5 < r["mean_auc"] <= 1 for r in found)


def test_training_rows_are_dealt_over_all_cores(spark, rows):
    assert spread(rows[0].coalesce(1)).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_a_grown_forest_is_stored_as_an_mllib_model(spark, rows, tmp_path):
    data, x, _ = rows
    setting = {"num_trees": 30, "max_depth": 3, "max_features": 2, "min_samples_split": 2, "bootstrap": True}
    model = fit_classifier(data, ["a", "b", "c"], "label", setting, f"{tmp_path}/model")
    whole = forest_from_nodes(node_table(spark, f"{tmp_path}/model-whole"), 3)
    assert whole.n_trees == model.getNumTrees == 30 and whole.depth.max() == 3
    assert (whole.count[whole.roots] > 400).all()
    # Both children of a node hold its rows.
    inner = whole.feature >= 0
    assert (whole.count[whole.left[inner]] + whole.count[whole.right[inner]] == whole.count[inner]).all()
    scored = class1_probability(model, assemble(data, ["a", "b", "c"], keep=["a", "b", "c"]), ["a", "b", "c"]).toPandas()
    assert np.allclose(scored["probability"], forest_predict(cut(whole, 3), scored[["a", "b", "c"]].to_numpy()))
    weights = model.featureImportances.toArray()
    assert weights.argmax() == 0 and weights.min() >= 0 and weights.sum() == pytest.approx(1)


def test_each_row_gets_the_scores_of_all_settings_at_once(rows):
    data, x, y = rows
    fit = Fit(-1, 2, True)
    forest = grow(data, ["a", "b", "c"], "label", "fold", [fit], 6, 3, 1)[fit]
    scored = score_subforests(data, ["a", "b", "c"], forest, [2, 6], [1, 3], [2, 60], ["label"]).toPandas()
    assert (scored["label"] == y).all()
    scores = np.stack(scored["scores"])
    whole = [forest_predict(cut(forest, depth, size), x) for depth in (1, 3) for size in (2, 60)]
    assert scores.shape[1] == 8 and np.allclose(scores[:, 4:], np.stack(whole, axis=1))
