"""Whitening of embeddings: uncorrelated components of unit variance, fitted to every distinct vector."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType

from .eigen import leading_eigenpairs
from .storage import saved


class Whitening(NamedTuple):
    """What :func:`fit_whitening` learns from ``n`` distinct vectors of integers."""

    n: int
    sums: np.ndarray  # of the vectors, for each dimension
    variances: np.ndarray  # of the components, falling
    directions: np.ndarray  # unit eigenvectors of the covariance as columns
    explained: np.ndarray  # share of the total variance that each component has
    identity_error: float  # largest difference between the covariance of the whitened vectors and the identity


def whole_steps(vector: Column, steps: float, shift: int = 0) -> Column:
    """Each entry in whole steps, ``steps`` to one, plus ``shift``; null if an entry is null, not finite or too large."""
    scaled = F.transform(vector, lambda c: c.cast("double") * steps)
    sound = F.forall(scaled, lambda c: F.coalesce(F.abs(c) < 2.0 ** 62, F.lit(False)))
    return F.when(sound, F.transform(scaled, lambda c: F.floor(F.when(F.abs(c) < 2.0 ** 62, c)) + shift))


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)


def _added_up(vectors: DataFrame, add: callable, kind: str) -> np.ndarray:
    """The sum over all tasks of the numbers that ``add`` gathers from matrices of vectors."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(add(x) for x in _matrices(batches))
        if np.ndim(total):
            yield pa.RecordBatch.from_pydict({"part": [total]})

    parts = vectors.mapInArrow(gather, f"part array<{kind}>").select(F.posexplode("part").alias("at", "value"))
    return parts.groupBy("at").agg(F.sum("value").alias("value")).toPandas().sort_values("at")["value"].to_numpy()


def fit_whitening(vectors: DataFrame, column: str, components: int = 16) -> Whitening:
    """Fit to each distinct vector once; ``column`` holds arrays of integers, all of one length, without nulls.

    The sums and then the products of centred vectors are gathered in tasks; only a matrix of the size of one vector
    squared reaches the driver, whose leading eigenvectors :func:`leading_eigenpairs` finds. Components without
    variance are left out. No vectors give no components.
    """
    distinct = saved(vectors.select(F.col(column).alias("x")).distinct(), "distinct-vectors")
    totals = _added_up(distinct, lambda x: np.append(x.sum(axis=0), len(x)), "long").astype(np.int64)
    if not len(totals):
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    sums, n = totals[:-1], int(totals[-1])
    near = sums // n

    def products(x: np.ndarray) -> np.ndarray:
        centred = (x - near).astype(np.float64)
        return (centred.T @ centred).ravel()

    rest = (sums - near * n) / n  # what centring by whole numbers has left of the mean: less than one
    covariance = _added_up(distinct, products, "double").reshape(len(near), -1) / n - np.outer(rest, rest)
    variances, directions = leading_eigenpairs((covariance + covariance.T) / 2, components)
    scaled = directions / np.sqrt(variances)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(variances))).max(initial=0.0)
    return Whitening(n, sums, variances, directions, variances / (np.trace(covariance) or 1.0), float(error))


def apply_whitening(vectors: DataFrame, column: str, fitted: Whitening) -> DataFrame:
    """Replace ``column`` by ``whitened``, an array of components, and ``deviation``.

    ``deviation`` is the sum over dimensions of (n x - sum)^2, the exact squared distance from the mean times n squared;
    null where it exceeds a long. Other columns stay; one with a new name gives way.
    """
    kept = [c for c in vectors.columns if c != column and c.lower() not in ("whitened", "deviation")]
    source = vectors.select(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)], F.col(f"`{column}`").alias("x"))
    near = fitted.sums // max(fitted.n, 1)
    over = fitted.sums - near * fitted.n
    scaled = fitted.directions / np.sqrt(fitted.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in _matrices([batch]):
                centred = x - near
                away = centred * fitted.n - over
                fits = np.square(away.astype(np.float64)).sum(axis=1) < 2.0 ** 63
                made = (centred - over / fitted.n) @ scaled
                ends = np.arange(len(x) + 1, dtype=np.int32) * made.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], pa.ListArray.from_arrays(pa.array(ends), pa.array(made.ravel())),
                     pa.array(np.square(away).sum(axis=1), mask=~fits)], names=[*batch.schema.names[:-1], "whitened", "deviation"])

    schema = source.drop("x").schema.add("whitened", ArrayType(DoubleType())).add("deviation", "long")
    return source.mapInArrow(project, schema).withColumnsRenamed({f"c{i}": c for i, c in enumerate(kept)})


def one_length(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose array isn't null and has the most frequent length; of equally frequent ones, the greatest."""
    sizes = vectors.where(F.col(column).isNotNull()).groupBy(F.size(column).alias("size")).count()
    usual = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return vectors.where(F.col(column).isNotNull() & (F.size(column) == (usual["size"] if usual else 0)))
