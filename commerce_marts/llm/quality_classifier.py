"""A quality classifier: histogram gradient-boosted trees over document statistics.

The trees are grown on histograms of binned statistics and stored as flat arrays, level by
level, so a whole batch of documents walks down all trees in a few numpy steps.
"""

from __future__ import annotations

from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commerce_marts.llm import common
from commerce_marts.sources.tables import read_table

_CLASSES = (str.isupper, str.islower, str.isdigit, lambda c: c in ".,;:'\"()-", lambda c: c in "#*$%&|<>@^~_=+/\\{}[]",
            lambda c: c in "!?", lambda c: c == "\n", lambda c: c == " ")
BYTE_CLASSES = np.array([[b < 128 and kind(chr(b)) for kind in _CLASSES] for b in range(256)], dtype=float)


def statistics(text: str | None) -> list[float]:
    """Shares of character classes, word lengths and repetition in a whole text."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    shares = np.bincount(raw, minlength=256) @ BYTE_CLASSES / max(1, len(raw))
    words = (text or "").split()
    lines = [x for x in (text or "").split("\n") if x]
    n = max(1, len(words))
    return [*shares, np.log1p(len(words)), len(raw) / n, len(set(words)) / n,
            sum(map(eq, words, words[1:])) / n, len(set(zip(words, words[1:]))) / n,
            len(set(lines)) / max(1, len(lines)), len(words) / max(1, len(lines))]


class BoostedTrees:
    """Binary classifier; trees are complete and their nodes lie in arrays, children of node i
    at 2i + 1 and 2i + 2."""

    def __init__(self, depth: int = 4, trees: int = 60, rate: float = 0.2, bins: int = 64, penalty: float = 1.0):
        self.depth, self.trees, self.rate, self.bins, self.penalty = depth, trees, rate, bins, penalty
        self.base = 0.0
        self.feature = np.zeros((0, 2 ** depth - 1), dtype=np.int64)
        self.threshold = np.zeros((0, 2 ** depth - 1))
        self.value = np.zeros((0, 2 ** depth))

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Fit on rows of statistics and labels 0 or 1. Without rows every score is 0.5."""
        if not len(y):
            return self
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, self.bins + 1)[1:-1])) for c in x.T]
        binned = np.stack([np.searchsorted(c, v) for c, v in zip(cuts, x.T)], axis=1)
        share = np.clip(y.mean(), 0.01, 0.99)
        self.base = float(np.log(share / (1 - share)))
        score, grown = np.full(len(y), self.base), []
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-score))
            feature, threshold, value, leaf = self._grow(binned, cuts, p - y, p * (1 - p))
            grown.append((feature, threshold, value))
            score += value[leaf]
        self.feature, self.threshold, self.value = map(np.array, zip(*grown))
        return self

    def _grow(self, binned: np.ndarray, cuts: list[np.ndarray], gradient: np.ndarray, curvature: np.ndarray):
        n, width = binned.shape
        feature, threshold = np.zeros(2 ** self.depth - 1, dtype=np.int64), np.full(2 ** self.depth - 1, np.inf)
        node = np.zeros(n, dtype=np.int64)
        gain = lambda g, h: g * g / (h + self.penalty)
        for level in range(self.depth):
            slots = (node[:, None] * width + np.arange(width)) * self.bins + binned
            shape = (2 ** level, width, self.bins)
            g, h = (np.bincount(slots.ravel(), np.repeat(v, width), minlength=np.prod(shape)).reshape(shape).cumsum(axis=2)
                    for v in (gradient, curvature))
            better = gain(g, h) + gain(g[..., -1:] - g, h[..., -1:] - h) - gain(g[..., -1:], h[..., -1:])
            better[(h < 1) | (h[..., -1:] - h < 1)] = 0
            best = better.reshape(2 ** level, -1).argmax(axis=1)
            split = np.where(better.reshape(2 ** level, -1).max(axis=1) > 1e-6, best % self.bins, self.bins)
            for k, (f, b) in enumerate(zip(best // self.bins, split)):
                feature[2 ** level - 1 + k] = f
                if b < len(cuts[f]):
                    threshold[2 ** level - 1 + k] = cuts[f][b]
            node = 2 * node + (binned[np.arange(n), (best // self.bins)[node]] > split[node])
        g, h = (np.bincount(node, v, minlength=2 ** self.depth) for v in (gradient, curvature))
        return feature, threshold, -self.rate * g / (h + self.penalty), node

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row."""
        score, rows, inner = np.full(len(x), self.base), np.arange(len(x)), 2 ** self.depth - 1
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            score += value[node - inner]
        return 1 / (1 + np.exp(-score))


def fit(texts: DataFrame) -> BoostedTrees:
    """Train on labelled texts (text, quality 0 or 1). Their statistics, a few numbers a row,
    are gathered to grow the trees, so pass a bounded sample. Rows without a label are left out."""
    rows = common.append_columns(texts.select("text", "quality").where("quality is not null"), "x array<double>",
                                 lambda part: [[statistics(t) for t in part]]).select("x", "quality").toPandas()
    return BoostedTrees().fit(np.array(rows["x"].tolist(), dtype=float), rows["quality"].to_numpy(dtype=float))


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add ``score``, the chance of good quality, to every row of ``docs``; null is an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return common.append_columns(docs, "score double", lambda texts: [
        shared.value.predict(np.array([statistics(t) for t in texts], dtype=float))])


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> BoostedTrees:
    """Fit on at most ``sample`` of the labelled documents outside the held-out fold."""
    chosen = common.sample_rows(labels.where(F.col("quality").isNotNull() & ~held_out()), sample)
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "quality")), "doc_id"))


def held_out() -> F.Column:
    """Whether a document belongs to the fold that labels are never learned from."""
    return F.coalesce(common.id_remainder("doc_id", 3) == 1, F.lit(False))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learned from labels of two of three folds."""
    docs = common.documents(spark, base)
    model = learn_quality(docs, read_table(spark, base, "labels"))
    return (score_quality(docs, model)
            .select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
