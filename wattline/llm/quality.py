"""A text-quality classifier: a factorisation machine.

A text's features are its hashed words and statistics of its structure and length. The
machine adds to a linear score every pair of features, weighted by the product of their
low-rank factors. By the identity
``sum of pairs = half of (square of the sum - sum of the squares)``, a score takes time in
proportion to the number of features. It is fitted on the driver on a bounded sample of
labelled texts; every text is scored whole where it lies."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.labelled import fold, labelled_texts
from wattline.llm.staging import map_arrow, text_slices
from wattline.llm.words import text_bytes, words_of
from wattline.session import ship_package
from wattline.sources.tables import read_table

BUCKETS, RANK = 1 << 11, 8
#: Labelled texts of each label that the machine is fitted on.
SAMPLE = 2_500
KINDS = [np.isin(np.arange(256), list(x)) for x in (
    bytes(range(65, 91)), b"0123456789", b".,;:'\"-()", b"!?", b"#$%&*+/<=>@[\\]^_`{|}~", b"\n", b" \t\r\x0b\x0c")]


def structure(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Statistics of each text, and its words' hashed counts divided by their length as a vector."""
    words = words_of(texts)
    n = len(texts)
    data, offsets = text_bytes(texts)
    size = np.diff(offsets)
    count = np.bincount(words.doc, minlength=n)
    each = np.maximum(count, 1)
    stats = [np.log1p(count), np.log1p(size), size / each / 10]
    for kind in KINDS:
        total = np.concatenate([[0], np.cumsum(kind[data])])
        stats.append((total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(size, 1))
    again = np.zeros(len(words.doc), bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1])
    length = (words.end - words.start).astype(float)
    stats += [np.bincount(words.doc, again, n) / each,
              np.sqrt(np.maximum(np.bincount(words.doc, length**2, n) / each - (np.bincount(words.doc, length, n) / each) ** 2, 0)) / 10]
    bucket = (words.hash >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)
    hashed = np.bincount(words.doc * BUCKETS + bucket, minlength=n * BUCKETS).reshape(n, BUCKETS).astype(np.float32)
    distinct = (hashed > 0).sum(axis=1) / np.minimum(each, BUCKETS)
    hashed /= np.maximum(np.linalg.norm(hashed, axis=1), 1)[:, None]
    return np.column_stack([*stats, distinct]), hashed


class Machine(NamedTuple):
    """Centre and spread of the statistics, and the weights of all features."""

    centre: np.ndarray
    spread: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def features(self, texts: pa.Array) -> np.ndarray:
        stats, hashed = structure(texts)
        return np.hstack([np.clip((stats - self.centre) / self.spread, -4, 4) / 4, hashed])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of features."""
        pairs = ((x @ self.factors) ** 2 - (x**2) @ (self.factors**2)).sum(axis=1) / 2
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs, -30, 30)))


def fit(texts: list[str], labels: list[int], steps: int = 250, batch: int = 128, rate: float = 0.02) -> Machine:
    """Fit by Adam on random batches that hold either label equally often."""
    stats = np.vstack([structure(pa.array(texts[i:i + 100]))[0] for i in range(0, len(texts), 100)]) if texts else np.zeros((1, 13))
    size = stats.shape[1] + BUCKETS
    rng = np.random.default_rng(1)
    model = Machine(stats.mean(axis=0), stats.std(axis=0) + 1e-3, 0.0, np.zeros(size, np.float32), rng.normal(0, 0.05, (size, RANK)).astype(np.float32))
    y = np.array(labels)
    if len(set(labels)) < 2:
        return model._replace(bias=0.0 if not labels else 4.0 * labels[0] - 2.0, factors=np.zeros((size, RANK)))
    x = np.vstack([model.features(pa.array(texts[i:i + 100])).astype(np.float32) for i in range(0, len(texts), 100)])
    sides = np.flatnonzero(y == 0), np.flatnonzero(y == 1)
    bias, weights, factors = np.zeros(1), model.weights.copy(), model.factors.copy()
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in (bias, weights, factors)]
    for t in range(1, steps + 1):
        rows = np.concatenate([rng.choice(s, batch // 2) for s in sides])
        b = x[rows]
        own = b @ factors
        slope = (model._replace(bias=float(bias[0]), weights=weights, factors=factors).score(b) - y[rows]) / batch
        grads = (np.array([slope.sum()]), b.T @ slope + 1e-5 * weights,
                 b.T @ (slope[:, None] * own) - factors * ((b**2).T @ slope)[:, None] + 1e-4 * factors)
        for p, g, (m, v) in zip((bias, weights, factors), grads, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return model._replace(bias=float(bias[0]), weights=weights, factors=factors)


def score_quality(docs: DataFrame, model: Machine) -> DataFrame:
    """(doc_id, score) for every row; null texts count as empty."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        machine = Machine(*shared.value)
        for batch in text_slices(batches, "text"):
            yield {"doc_id": batch.column("doc_id"), "score": machine.score(machine.features(batch.column("text")))}

    return map_arrow(docs.select("doc_id", "text"), step, "doc_id long, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every landed document, learned from the labels of two folds of three."""
    docs = read_table(spark, folder, "documents")
    model = fit(*labelled_texts(docs, read_table(spark, folder, "labels").where(fold(3) != 1), "quality", SAMPLE))
    return score_quality(docs, model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without rows that score below ``threshold``, learned from ``labels`` (doc_id, quality)."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(fit(*labelled_texts(docs, labels, "quality", SAMPLE))))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = Machine(*shared.value)
        for batch in text_slices(batches, "text"):
            yield batch.filter(pa.array(machine.score(machine.features(batch.column("text"))) >= threshold))

    return docs.mapInArrow(step, docs.schema)
