"""Score text quality with histogram gradient-boosted trees over document statistics.

The trees are trained with numpy on a bounded sample of labelled documents and kept as
flat arrays, so a whole batch of documents walks down all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wayfarer.llm.common import id_and_text, read_documents

#: Labelled documents to train on, at most.
TRAINING_ROWS = 40_000

_LETTERS = np.r_[65:91, 97:123, 128:256]  # every byte of a non-ASCII letter counts as one


def statistics(text: str) -> list[float]:
    """What a document looks like, whatever its language: mix of characters, words and lines."""
    data = text.encode()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = max(1, len(data))
    words, lines = text.split(), text.split("\n")
    n_words = max(1, len(words))
    shares = counts[counts > 0] / size
    capital = sum(map(str.isupper, words))
    return [
        np.log1p(len(data)), np.log1p(len(words)), len(data) / n_words, max(map(len, words), default=0),
        counts[_LETTERS].sum() / size, counts[48:58].sum() / size, counts[65:91].sum() / size,
        counts[32] / size, capital / n_words, len(set(words)) / n_words,
        (counts[33:48].sum() + counts[58:65].sum() + counts[91:97].sum() + counts[123:127].sum()) / size,
        (counts[46] + counts[44]) / n_words, counts[33] / n_words, counts[124] / n_words,
        counts[[35, 36, 37, 38, 42]].sum() / n_words, len(lines) / n_words, len(set(lines)) / len(lines),
        max(map(len, lines)) / size, float(-(shares * np.log(shares)).sum()), counts[60:63].sum() / n_words,
    ]


N_STATISTICS = len(statistics(""))


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees as arrays: node n has the children 2n + 1 and 2n + 2."""

    feature: np.ndarray  # tree x inner node
    threshold: np.ndarray  # tree x inner node; larger values go right
    leaf: np.ndarray  # tree x leaf
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        margin = np.full(len(rows), self.base)
        at = np.arange(len(rows))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            node = np.zeros(len(rows), np.int64)
            while len(rows) and node[0] < len(feature):  # all rows are on the same level
                node = 2 * node + 1 + (rows[at, feature[node]] > threshold[node])
            margin += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-margin))


def train(rows: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
          bins: int = 64, smoothing: float = 5.0) -> BoostedTrees:
    """Fit by second-order boosting on quantile-binned statistics.

    Without labels of both kinds every document gets the same score.
    """
    inner = 2 ** depth - 1
    prior = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(prior / (1 - prior)))
    if len(np.unique(labels)) < 2:
        return BoostedTrees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    edges = np.quantile(rows, np.linspace(0, 1, bins + 1)[1:-1], axis=0).T
    binned = np.stack([np.searchsorted(e, rows[:, f], "left") for f, e in enumerate(edges)])
    found, margin = [], np.full(len(labels), base)
    for _ in range(trees):
        chance = 1 / (1 + np.exp(-margin))
        slope, curve = chance - labels, chance * (1 - chance)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        node = np.zeros(len(labels), np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            cells = (node - first) * bins + binned  # feature x row
            sums = np.stack([[np.bincount(c, w, nodes * bins).reshape(nodes, bins) for c in cells]
                             for w in (slope, curve)])
            left = sums.cumsum(axis=3)
            total = left[..., -1:]
            gain = sum(s[0] ** 2 / (s[1] + smoothing) for s in (left, total - left)) \
                - total[0] ** 2 / (total[1] + smoothing)
            gain = gain[..., :-1].transpose(1, 0, 2).reshape(nodes, -1)
            best = gain.argmax(axis=1)
            useful = gain[np.arange(nodes), best] > 1e-6
            here = slice(first, first + nodes)
            feature[here], cut = np.divmod(best, bins - 1)
            threshold[here] = np.where(useful, edges[feature[here], cut], np.inf)
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[node]] > threshold[node])
        sums = [np.bincount(node - inner, w, inner + 1) for w in (slope, curve)]
        leaf = -rate * sums[0] / (sums[1] + smoothing)
        margin += leaf[node - inner]
        found.append((feature, threshold, leaf))
    return BoostedTrees(*(np.stack(part) for part in zip(*found, strict=True)), base)


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, which training never sees."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                max_rows: int = TRAINING_ROWS) -> BoostedTrees:
    """Train on labelled documents outside the held-out fifth.

    Of more than ``max_rows`` labels, those with the smallest id hashes are used, which
    also bounds what is broadcast and what the driver holds.
    """
    chosen = (labels.where(F.col(label_col).isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", F.col(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [statistics(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(found, pa.list_(pa.float64()))],
                                             ["label", "found"])

    rows = (id_and_text(docs, "doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
            .mapInArrow(describe, "label double, found array<double>").collect())
    return train(np.array([r.found for r in rows], float).reshape(-1, N_STATISTICS),
                 np.array([r.label for r in rows], float))


def add_quality(docs: DataFrame, model: BoostedTrees, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability that a document is of good quality; nulls count as empty texts.

    All columns stay; one named ``score_col`` is replaced.
    """
    docs = docs.drop(score_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([statistics(t.as_py() or "") for t in batch.column(text_col)], float)
            scores = model.score(found.reshape(-1, N_STATISTICS))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, score_col])

    return docs.mapInArrow(score, docs.withColumn(score_col, F.lit(0.0)).schema)


def score_documents(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """The quality score of every document, with those that training never saw marked."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    model = fit_quality(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))
    return add_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
