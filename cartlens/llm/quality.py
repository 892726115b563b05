"""Document quality from gradient-boosted trees over text statistics.

The statistics describe how a text is written, not what it says: shares of
character classes and symbols, word lengths, repetition, line lengths.  Trees
are grown on histograms of a bounded sample of labelled documents and kept as
flat arrays, so a batch of documents goes through all trees in a few NumPy
steps per level.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlens.llm.words import SPAN, Words, blocks

#: Labelled documents that a model learns from at most, chosen by a hash of their id.
SAMPLE = 20_000
#: Scores from here on count as good.
ACCEPT = 0.3

_SYMBOLS = [b for b in range(0x21, 0x7F) if not chr(b).isalnum()]
_UPPER, _LOWER, _DIGITS = slice(0x41, 0x5B), slice(0x61, 0x7B), slice(0x30, 0x3A)
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[_SYMBOLS] = True


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics for each text; an empty text has zeros."""
    n = len(offsets) - 1
    words = Words(data, offsets)
    texts = words.texts()
    bytes_of = np.zeros((n, 256))
    for i, (start, end) in enumerate(zip(offsets, offsets[1:])):
        for at in range(start, end, SPAN):
            bytes_of[i] += np.bincount(data[at : min(at + SPAN, end)], minlength=256)
    size, count = np.maximum(np.diff(offsets), 1), np.maximum(words.counts, 1)
    per_text = lambda values: np.bincount(texts, values, n) / count

    hashes = words.hashes(fold_case=True)
    same_text = np.append(False, texts[1:] == texts[:-1]) if len(words) else np.zeros(0, bool)
    again = same_text & np.append(False, hashes[1:] == hashes[:-1]) if len(words) else same_text
    distinct = np.unique((texts.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24))) >> np.uint64(40)
    lengths = (words.ends - words.starts).astype(float)
    mean = per_text(lengths)
    shares = [
        bytes_of[:, _UPPER].sum(1), bytes_of[:, _LOWER].sum(1), bytes_of[:, _DIGITS].sum(1),
        bytes_of[:, 0x80:].sum(1), bytes_of[:, 0x20], bytes_of[:, 0x0A], bytes_of[:, _SYMBOLS].sum(1),
        *bytes_of[:, _SYMBOLS].T,
    ]
    return np.column_stack(
        [
            np.log1p(words.counts),
            mean,
            np.sqrt(np.maximum(per_text(lengths**2) - mean**2, 0)),
            np.bincount(distinct.astype(np.int64), minlength=n) / count,
            per_text(again.astype(float)),
            per_text(_PUNCTUATION[data[words.ends - 1]].astype(float)),
            per_text((_PUNCTUATION[data[words.starts]] & (lengths == 1)).astype(float)),
            *(x / size for x in shares),
        ]
    ).astype(np.float32)


@dataclass(frozen=True)
class Trees:
    """Complete binary trees: the children of node ``i`` are ``2 i + 1`` and ``2 i + 2``."""

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        trees, inner = self.features.shape
        at = np.zeros((len(x), trees), np.int64)
        rows, tree = np.arange(len(x))[:, None], np.arange(trees)
        while trees and at[0, 0] < inner if len(x) else False:
            at = 2 * at + 1 + (x[rows, self.features[tree, at]] > self.thresholds[tree, at])
        total = self.prior + (self.leaves[tree, at - inner].sum(axis=1) if trees else np.zeros(len(x)))
        return 1 / (1 + np.exp(-total))


def grow(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64) -> Trees:
    """Boosted trees for labels 0 and 1, grown level by level on histograms of binned values."""
    inner = 2**depth - 1
    features, thresholds = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32)
    leaves = np.zeros((trees, inner + 1))
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3) if len(y) else 0.5
    prior = float(np.log(share / (1 - share)))
    if not len(y) or y.min() == y.max():
        return Trees(prior, features[:0], thresholds[:0], leaves[:0])
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])).astype(np.float32) for column in x.T]
    binned = np.column_stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)])
    total = np.full(len(y), prior)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = y - chance, chance * (1 - chance)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-6)
            for feature, edge in enumerate(edges):
                cell = (node - first) * bins + binned[:, feature]
                g, h = (np.bincount(cell, v, width * bins).reshape(width, bins).cumsum(axis=1) for v in (slope, weight))
                gain = g**2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain = gain[:, : len(edge)]
                if not gain.size:
                    continue
                cut = gain.argmax(axis=1)
                for i in np.flatnonzero(gain[np.arange(width), cut] > best):
                    best[i] = gain[i, cut[i]]
                    features[tree, first + i], thresholds[tree, first + i] = feature, edge[cut[i]]
            node = 2 * node + 1 + (x[np.arange(len(y)), features[tree, node]] > thresholds[tree, node])
        leaf = node - inner
        g, h = (np.bincount(leaf, v, inner + 1) for v in (slope, weight))
        leaves[tree] = rate * g / (h + 1)
        total += leaves[tree, leaf]
    return Trees(prior, features, thresholds, leaves)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high, data, offsets in blocks(batch.column(1)):
            rows = list(text_statistics(data, offsets))
            yield pa.RecordBatch.from_arrays([batch.column(0)[low:high], pa.array(rows, pa.list_(pa.float32()))], ["label", "statistics"])


def fold(doc_id: str = "doc_id") -> F.Column:
    """Number from 0 to 4 that splits documents into those to learn from and those held out (0)."""
    return F.crc32(F.col(doc_id).cast("string")) % 5


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Trees:
    """A model of ``labels (doc_id, quality)`` over ``docs (doc_id, text)``.

    It learns from at most ``sample`` labelled documents outside fold 0.  Null
    labels or ids are left out.  Without labels, or with one kind only, every
    text gets the same score.
    """
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & (fold() != 0))
        .groupBy("doc_id")
        .agg(F.max("quality").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    rows = texts.select("label", "text").mapInArrow(_statistics, "label int, statistics array<float>").toArrow()
    if not len(rows):
        return grow(np.zeros((0, 1), np.float32), np.zeros(0))
    x = rows.column("statistics").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    y = rows.column("label").to_numpy().astype(float)
    order = np.lexsort((*x.T, y))
    return grow(x[order], y[order])


def score(docs: DataFrame, model: Trees) -> DataFrame:
    """The rows of ``docs`` with ``score``, the probability of good quality; a null text counts as empty.

    An input column ``score`` is replaced.
    """

    def scores(texts: pa.Array) -> pa.Array:
        found = [model.scores(text_statistics(data, offsets)) for _, _, data, offsets in blocks(texts)]
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    # Only texts go to Python and only scores return.  A filter on the score must not have it computed twice.
    return docs.drop("score").withColumn("score", F.arrow_udf(scores, "double").asNondeterministic()("text"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each row of ``documents``, learned from ``labels``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score(docs, model).select(
        "doc_id",
        F.coalesce(fold() == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"),
    )
