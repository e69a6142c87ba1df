"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the bytes of fixed-length windows.  The
largest response of each filter goes to a softmax layer.  A byte is one of 256
symbols, so a filter is a table of weights per byte and place: convolution
becomes table look-up and addition.  The whole text is cut into windows, and
the mean of their log-probabilities decides.

A null text, or one without any letter, gets the language ``und`` with score 0.
Training uses a bounded sample of labelled rows, with equally many expected
rows for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
ROWS_PER_LANGUAGE = 1500
MAX_ROWS = 40_000


@dataclass
class ByteNet:
    languages: list[str]
    tables: list[np.ndarray]  # per width: (width, 256, FILTERS)
    weights: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Largest response of every filter in each window, and where it is."""
        best, places = [], []
        for table in self.tables:
            n = windows.shape[1] - len(table) + 1
            response = table[0][windows[:, :n]]
            for j in range(1, len(table)):
                response += table[j][windows[:, j:j + n]]
            at = response.argmax(axis=1)
            places.append(at)
            best.append(np.take_along_axis(response, at[:, None], axis=1)[:, 0])
        return np.concatenate(best, axis=1), places

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        best = []
        for table in self.tables:
            n = windows.shape[1] - len(table) + 1
            response = table[0][windows[:, :n]]
            for j in range(1, len(table)):
                response += table[j][windows[:, j:j + n]]
            best.append(response.max(axis=1))
        return _log_softmax(np.maximum(np.concatenate(best, axis=1), 0) @ self.weights + self.bias)


def _log_softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    return z - np.log(np.exp(z).sum(axis=1, keepdims=True))


def to_windows(data: bytes) -> np.ndarray:
    """All of a text as rows of WINDOW bytes; the last row overlaps the one before."""
    if len(data) <= WINDOW:
        return np.frombuffer(data.ljust(WINDOW, b" "), np.uint8)[None]
    whole = np.frombuffer(data, np.uint8)
    full = whole[:len(whole) // WINDOW * WINDOW].reshape(-1, WINDOW)
    return full if len(whole) % WINDOW == 0 else np.concatenate([full, whole[None, -WINDOW:]])


def train(texts: list[bytes], languages: list[str], epochs: int = 6, seed: int = 7) -> ByteNet:
    """Fit the network by Adam on windows of labelled texts."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    cut = [to_windows(t)[:4] for t in texts]
    x = np.concatenate(cut)
    y = np.repeat([names.index(lang) for lang in languages], [len(c) for c in cut])
    net = ByteNet(names, [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                  rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(names))).astype(np.float32),
                  np.zeros(len(names), np.float32))
    params = [*net.tables, net.weights, net.bias]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for start in range(0, len(x), 128):
            pick = order[start:start + 128]
            xb, yb = x[pick], y[pick]
            raw, places = net.pooled(xb)
            hidden = np.maximum(raw, 0)
            error = np.exp(_log_softmax(hidden @ net.weights + net.bias))
            error[np.arange(len(yb)), yb] -= 1
            error /= len(yb)
            back = (error @ net.weights.T) * (raw > 0)
            grads = []
            # Only the bytes under each filter's best place carry a gradient.
            for k, at in enumerate(places):
                grad = np.zeros_like(net.tables[k])
                part = back[:, k * FILTERS:(k + 1) * FILTERS]
                for j in range(len(grad)):
                    np.add.at(grad[j], (np.take_along_axis(xb, at + j, axis=1), np.arange(FILTERS)[None]), part)
                grads.append(grad)
            grads += [hidden.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, (m, v) in zip(params, grads, moments):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return net


def sample_rows(docs: DataFrame) -> DataFrame:
    """Rows (text, lang) of every language, chosen by hash.

    All languages get about the same number of different texts, at most
    ROWS_PER_LANGUAGE and MAX_ROWS in total, but each at least one.
    """
    known = docs.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    counts = known.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"), 0.02), F.min(share)).collect()
    rows = min(ROWS_PER_LANGUAGE, MAX_ROWS / max(1, len(counts)))
    # One row per language is small enough to send to the texts.
    shares = docs.sparkSession.createDataFrame([(lang, max(rows / n, least)) for lang, n, least in counts],
                                               "_lang string, _share double")
    return (known.join(F.broadcast(shares), F.col("lang") == F.col("_lang"))
            .filter(share <= F.col("_share")).select("text", "lang"))


def fit(docs: DataFrame) -> ByteNet | None:
    """A network for the languages in ``docs`` (text, lang), or None without any.

    It learns from one passage of each sampled text, taken from anywhere in it.
    Copies count once.
    """
    size = 4 * WINDOW
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - size, F.lit(0)) + 1)
    passage = F.substring(F.col("text"), (start + 1).cast("int"), F.lit(size)).cast("binary")
    rows = sample_rows(docs).select(passage, "lang").distinct().collect()
    rows.sort(key=lambda r: (r[1], bytes(r[0])))
    return train([bytes(r[0]) for r in rows], [r[1] for r in rows]) if rows else None


def _identify(data: bytes | None, net: ByteNet | None) -> tuple[str, float]:
    if not data or net is None or not any(map(str.isalpha, data.decode("utf-8", "replace"))):
        return "und", 0.0
    windows = to_windows(data)
    # Long texts go through the network in blocks of bounded size.
    total = sum(net.log_probabilities(windows[i:i + 64]).sum(axis=0) for i in range(0, len(windows), 64))
    mean = np.exp(_log_softmax(total[None] / len(windows))[0])
    best = int(mean.argmax())
    return net.languages[best], float(mean[best])


def identify(text: Column, net: ByteNet | None) -> Column:
    """A struct column with the language of a text and its probability."""
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([_identify(data, net) for data in batch], columns=["lang_pred", "score"])

    return predict(text.cast("binary"))
