"""Rows with a usable vector, and the moments of such vectors over all rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, vector: str = "embedding", most: float = float("inf")) -> DataFrame:
    """``vec_id`` and ``vector`` (as doubles) of the rows whose vector can be used.

    A null or empty vector, or one with an entry that is null, not finite or not
    below ``most`` in size, is left out.
    """
    whole = F.forall("vector", lambda c: F.coalesce(F.abs(c) < F.lit(most), F.lit(False)))
    return (rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
            .filter(F.col("vector").isNotNull() & (F.size("vector") > 0) & whole))


def matrix(vectors: pd.Series, dims: int) -> np.ndarray:
    return np.concatenate([np.zeros(0), *vectors]).reshape(-1, dims)


def second_moments(vectors: DataFrame, dims: int, change: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of (1, y)(1, y)' over all rows, where y = change(vector) has ``size`` entries.

    Its first row holds the number of rows and the sums of y.  Every task adds up
    its own rows first.
    """
    upper = np.triu_indices(size + 1)

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            y = np.column_stack([np.ones(len(batch)), change(matrix(batch["vector"], dims))])
            total += y.T @ y
        yield pd.DataFrame({"i": upper[0], "j": upper[1], "part": total[upper]})

    parts = (vectors.select("vector").mapInPandas(add_up, "i int, j int, part double")
             .groupBy("i", "j").agg(F.sum("part").alias("total")).toPandas())
    out = np.zeros((size + 1, size + 1))
    out[parts["i"], parts["j"]] = out[parts["j"], parts["i"]] = parts["total"]
    return out


def covariance(moments: np.ndarray) -> np.ndarray:
    """Covariance (divisor n) from the second moments of vectors centred near their mean."""
    products = moments[1:, 1:] / moments[0, 0]
    mean = moments[0, 1:] / moments[0, 0]
    return products - np.outer(mean, mean)
