"""Whitening against NumPy's own eigenvectors."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from vlepulse.llm.eigen import count_above, leading_eigenpairs
from vlepulse.llm.queries import whitened_embeddings
from vlepulse.llm.whitening import apply_whitening, fit_whitening, one_length, whole_steps


def covariances():
    rng = np.random.default_rng(0)
    plain = rng.standard_normal((500, 40))
    yield np.cov(plain.T)
    yield np.cov((plain * np.geomspace(1, 1e-4, 40)).T)
    yield np.cov((plain[:, :5] @ rng.standard_normal((5, 40))).T)  # five components in all
    yield np.diag([3.0, 2, 2, 2, 1, 0, 0])
    yield np.zeros((3, 3))
    yield np.array([[2.0]])


@pytest.mark.parametrize("matrix", list(covariances()))
def test_leading_eigenpairs(matrix):
    truth = np.linalg.eigvalsh(matrix)[::-1]
    truth = truth[truth > 1e-12 * max(truth[0], 1e-300)][:16]
    values, vectors = leading_eigenpairs(matrix, 16)
    assert len(values) == len(truth) and np.allclose(values, truth, rtol=1e-9, atol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12)
    for bound in [*((truth[1:] + truth[:-1]) / 2 + 1e-7), -1.0]:
        assert count_above(matrix, bound) == (np.linalg.eigvalsh(matrix) > bound).sum()


def test_whitened_table(spark, tmp_path):
    rng = np.random.default_rng(1)
    mixed = rng.standard_normal((400, 20)) @ rng.standard_normal((20, 20)) / 5
    rows = [(i, v.tolist()) for i, v in enumerate(mixed)] + [(400 + i, mixed[0].tolist()) for i in range(300)]
    rows += [(900, None), (901, [math.nan] + [0.0] * 19), (902, [None] + [0.0] * 19), (903, [math.inf] + [0.0] * 19),
             (904, [1.0]), (905, [1e30] + [0.0] * 19)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitened_embeddings(spark, str(tmp_path)).toPandas().sort_values(["vec_id", "component"])
    assert got.groupby("vec_id").component.apply(list).map(lambda c: c == list(range(1, 17))).all()
    assert sorted(set(got.vec_id)) == list(range(700))

    x = np.floor(64 * np.array([v for _, v in rows[:700]], np.float32).astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    cov = np.cov(fit.T, bias=True)
    values, vectors = np.linalg.eigh(cov)
    values, vectors = values[::-1][:16], vectors[:, ::-1][:, :16]
    assert (got.n == n).all() and (got.identity_error < 1e-9).all()
    assert got.deviation.to_numpy()[::16].tolist() == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for v in x]
    ours, theirs = got.whitened.to_numpy().reshape(-1, 16), (x - sums / n) @ vectors / np.sqrt(values)
    assert np.allclose(ours, theirs * np.sign((ours * theirs).sum(axis=0)), atol=1e-7)
    assert np.allclose(got.explained.to_numpy()[:16], values / np.trace(cov), rtol=1e-9)


def test_few_and_no_vectors(spark):
    rows = spark.createDataFrame([(1, [2.0, 3.0], "a"), (2, [2.0, 3.0], "b"), (3, None, "c")],
                                 "id int, v array<double>, whitened string")
    for some in (rows, rows.limit(0)):
        steps = one_length(some.withColumn("v", whole_steps(F.col("v"), 10)), "v")
        fitted = fit_whitening(steps, "v")
        assert len(fitted.variances) == 0
        out = apply_whitening(steps, "v", fitted)
        assert out.columns == ["id", "whitened", "deviation"]
        assert sorted(map(tuple, out.collect())) == ([(1, [], 0), (2, [], 0)] if some is rows else [])
