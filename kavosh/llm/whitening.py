"""Whitening of whole-number vectors: uncorrelated components of equal spread.

The covariance is added up by all tasks.  Vectors are centred first, at the
whole numbers next to the mean, so that products stay small and sums exact; what
is left of the mean is taken off at the end.  The covariance's leading
eigenvectors are found on the driver (the matrix has one row per dimension,
whatever the number of vectors) and sent to all tasks, which project the vectors.

The vectors of the most frequent length are used, of equally frequent ones the
longest.  Directions without any spread give no component, so equal vectors have
none at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kavosh.llm.eigen import leading_eigenvectors
from kavosh.llm.vectors import covariance, matrix, second_moments

COMPONENTS = 32
LONG = 2 ** 63 - 1


@dataclass
class Whitening:
    n: int                # vectors it was fitted on
    middle: np.ndarray    # whole numbers next to the mean
    rest: np.ndarray      # the sums less n times ``middle``, whole numbers too
    projection: np.ndarray
    explained: np.ndarray  # each component's share of all variance

    @property
    def dims(self) -> int:
        return len(self.middle)

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.middle - self.rest / max(self.n, 1)) @ self.projection

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """The squared distance of n times each vector from the sums; None beyond 64 bits."""
        apart = (vectors - self.middle).astype(np.int64)
        rough = ((self.n * apart.astype(float) - self.rest) ** 2).sum(axis=1)
        if (rough < LONG / 2).all():
            return ((self.n * apart - self.rest) ** 2).sum(axis=1).tolist()
        exact = [sum((self.n * a - r) ** 2 for a, r in zip(row, self.rest.tolist())) for row in apart.tolist()]
        return [d if d <= LONG else None for d in exact]


def _sums(vectors: DataFrame, dims: int) -> tuple[int, list[int]]:
    """The number of vectors and the exact sum of each dimension."""
    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            whole = matrix(batch["vector"], dims).astype(np.int64)
            yield pd.DataFrame({"i": np.arange(dims + 1), "part": [len(whole), *whole.sum(axis=0)]})

    parts = vectors.select("vector").mapInPandas(add_up, "i int, part long")
    sums = {r["i"]: int(r["total"]) for r in
            parts.groupBy("i").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()}
    return sums.get(0, 0), [sums.get(i + 1, 0) for i in range(dims)]


def same_length(vectors: DataFrame) -> tuple[DataFrame, int]:
    """The vectors of the most frequent length, and that length (0 without any)."""
    lengths = vectors.groupBy(F.size("vector").alias("dims")).count()
    best = lengths.orderBy(F.desc("count"), F.desc("dims")).first()
    dims = best["dims"] if best else 0
    return vectors.filter(F.size("vector") == dims), dims


def fit(vectors: DataFrame, dims: int, components: int = COMPONENTS) -> Whitening:
    """Learn the whitening of ``vector``, whose entries are whole numbers below 2**48."""
    n, sums = _sums(vectors, dims)
    middle = [s // n if n else 0 for s in sums]
    model = Whitening(n, np.array(middle, float), np.array([s - n * m for s, m in zip(sums, middle)], np.int64),
                      np.zeros((dims, 0)), np.zeros(0))
    if not n or not dims:
        return model
    spread = covariance(second_moments(vectors, dims, lambda v: v - model.middle, dims))
    if np.trace(spread) > 0:
        values, directions = leading_eigenvectors(spread, components)
        real = values > dims * np.finfo(float).eps * values[0]
        model.projection = directions[:, real] / np.sqrt(values[real])
        model.explained = values[real] / np.trace(spread)
    return model


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """By how much the covariance of the whitened vectors differs from the identity."""
    size = model.projection.shape[1]
    if not size:
        return 0.0
    return float(np.abs(covariance(second_moments(vectors, model.dims, model.apply, size)) - np.eye(size)).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Each vector's components (array ``whitened``) and its ``deviation`` (see the model)."""
    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = matrix(batch["vector"], model.dims)
            yield pd.DataFrame({"vec_id": batch["vec_id"], "deviation": pd.array(model.deviations(rows), "Int64"),
                                "whitened": list(model.apply(rows))})

    return vectors.select("vec_id", "vector").mapInPandas(project, "vec_id long, deviation long, whitened array<double>")
