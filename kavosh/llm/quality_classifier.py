"""Quality classifier: gradient-boosted trees over document statistics.

A text becomes about twenty numbers (shares of letters, digits and symbols,
word lengths, repeated words and lines).  Trees of fixed depth are grown over
histograms of the binned numbers and stored as flat arrays, one row per tree,
so a batch of documents walks down all trees with a few numpy look-ups.

Training uses a bounded sample of labelled documents.  A null or empty text has
all statistics at zero and is scored like any other.  Without labels of both
kinds, every score is the share of good labels, or 0.5 without any.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_LABELS = 20_000
TREES, DEPTH, BINS, RATE = 80, 4, 32, 0.2
KINDS = {"lower": b"abcdefghijklmnopqrstuvwxyz", "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789",
         "space": b" \t\r\x0b\x0c", "line": b"\n", "stop": b".?", "comma": b",;:", "shout": b"!",
         "symbol": b"#*$%&|<>@^~_=+\\/{}[]"}
KIND_OF_BYTE = np.zeros((256, len(KINDS) + 1))
for _i, _members in enumerate(KINDS.values()):
    KIND_OF_BYTE[list(_members), _i] = 1
KIND_OF_BYTE[128:, -1] = 1


def statistics(data: bytes | None) -> list[float]:
    """The numbers a text is judged by."""
    if not data or not (words := data.split()):
        return [0.0] * (len(KINDS) + 10)
    n = len(words)
    shares = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ KIND_OF_BYTE / len(data)
    lengths = np.fromiter(map(len, words), np.int64, n)
    lines = [line for line in data.split(b"\n") if line.strip()]
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    return [*shares, np.log1p(n), lengths.mean(), lengths.std(), lengths.max() / lengths.sum(),
            len(set(words)) / n, repeats / n, len(set(lines)) / len(lines), n / len(lines),
            (lengths <= 2).mean()]


@dataclass
class Forest:
    """Complete trees: node i has the children 2i+1 and 2i+2."""
    start: float
    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        if not len(self.features):
            return np.full(len(x), 1 / (1 + np.exp(-self.start)))
        trees, rows = np.arange(len(self.features))[None], np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(self.features)), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[rows, self.features[trees, node]] > self.limits[trees, node])
        return 1 / (1 + np.exp(-self.start - self.leaves[trees, node - (2 ** DEPTH - 1)].sum(axis=1)))


def train(x: np.ndarray, y: np.ndarray) -> Forest:
    """Grow the trees one after another on the gradient of the log-loss."""
    share = y.mean() if len(y) else 0.5
    start = float(np.log(max(share, 1e-3) / max(1 - share, 1e-3)))
    nodes, n_features = 2 ** DEPTH - 1, x.shape[1] if len(x) else 0
    if not 0 < share < 1 or not len(y):
        return Forest(start, np.zeros((0, nodes), np.int64), np.zeros((0, nodes)), np.zeros((0, nodes + 1)))
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f], side="left") for f in range(n_features)], axis=1)
    cells = binned + BINS * np.arange(n_features)
    raw, trees = np.full(len(y), start), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-raw))
        gradient, weight = y - p, p * (1 - p)
        node, features, limits = np.zeros(len(y), np.int64), np.zeros(nodes, np.int64), np.full(nodes, np.inf)
        for level in range(DEPTH):
            first, wide = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * (BINS * n_features) + cells).ravel()
            g, h = (np.bincount(at, np.repeat(v, n_features), wide * BINS * n_features)
                    .reshape(wide, n_features, BINS).cumsum(axis=2) for v in (gradient, weight))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g ** 2 / (all_h + 1)
            best = gain[:, :, :-1].reshape(wide, -1).argmax(axis=1)
            feature, cut = np.divmod(best, BINS - 1)
            features[first:first + wide], limits[first:first + wide] = feature, edges[cut, feature]
            node = 2 * node + 1 + (x[np.arange(len(y)), features[node]] > limits[node])
        leaf = node - nodes
        values = RATE * np.bincount(leaf, gradient, nodes + 1) / (np.bincount(leaf, weight, nodes + 1) + 1)
        raw += values[leaf]
        trees.append((features, limits, values))
    return Forest(start, *map(np.stack, zip(*trees)))


def fit(docs: DataFrame, labels: DataFrame) -> Forest:
    """Trees for ``labels`` (doc_id, quality) of ``docs`` (doc_id, text).

    At most MAX_LABELS labels are used, chosen by the hash of their id.
    """
    known = labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    n = known.count()
    chosen = (known.filter(share < 0.9 * MAX_LABELS / max(n, 1)).groupBy("doc_id")
              .agg(F.max("quality").alias("quality")).limit(MAX_LABELS))
    rows = (docs.join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "quality", text_statistics(F.col("text")).alias("x")).collect())
    rows.sort(key=lambda r: (r[0], r[2]))
    return train(np.array([r[2] for r in rows]), np.array([float(r[1]) for r in rows]))


def text_statistics(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([statistics(data) for data in batch])

    return measure(text.cast("binary"))


def quality_score(text: Column, forest: Forest) -> Column:
    """Probability that a text is of good quality."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(forest.scores(np.array([statistics(data) for data in batch])) if len(batch) else [],
                            dtype="float64")

    return score(text.cast("binary"))
