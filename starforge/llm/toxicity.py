"""Toxic-text scores from logistic regression, learnt with FTRL-proximal updates.

A text's features are its distinct words, word pairs and pairs with one word
skipped, each hashed to one of 2^20 coordinates.  Every coordinate has its own
learning rate, and the L1 penalty leaves most weights at zero, so the model is
a short list of (coordinate, weight) that is sent to every task; its size is
bounded by the number of coordinates.

The learner is sequential, so it reads a bounded sample: ``rows_per_class``
labelled rows of each class, chosen by a hash of the id.  Scores are computed
for every whole text, and state how likely a text is toxic in a corpus with the
sample's share of toxic texts.  NULL and empty texts have no features and get
the intercept's score; repeated documents get equal scores; without labelled
rows the score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import words as w
from .quality import held_out

COORDINATES = 1 << 20
ROWS_PER_CLASS = 4000
TOXIC_FROM = 0.7


class Ftrl(NamedTuple):
    """Settings of the learner: rate, its damping, the two penalties, and passes over the sample."""

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 0.0
    passes: int = 8


def _features(found: w.Words) -> tuple[np.ndarray, np.ndarray]:
    """Row and coordinate of every word, pair and skip pair."""
    row = np.repeat(np.arange(len(found.bounds) - 1), found.counts())
    rows, made = [row], [found.hashes]
    for gap, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        same = row[gap:] == row[:-gap]
        rows.append(row[gap:][same])
        made.append(w.mix(found.hashes[:-gap] * np.uint64(factor) + found.hashes[gap:])[same])
    return np.concatenate(rows), (np.concatenate(made) % np.uint64(COORDINATES)).astype(np.int64)


def _distinct_features(column: pa.Array) -> pa.Array:
    parts = []
    for _, texts in w.row_groups(column):
        row, coordinate = _features(w.words(texts))
        both = np.unique(row * COORDINATES + coordinate)
        bounds = np.searchsorted(both, np.arange(len(texts) + 1) * COORDINATES)
        parts.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(both % COORDINATES, pa.int32())))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def _learn(rows: list[np.ndarray], toxic: np.ndarray, how: Ftrl) -> np.ndarray:
    """Weights after the given passes; the last one is the intercept, which has no penalty."""
    z, n = np.zeros(COORDINATES + 1), np.zeros(COORDINATES + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        size = np.maximum(np.abs(z[at]) - how.l1, 0)
        return -np.sign(z[at]) * size / ((how.beta + np.sqrt(n[at])) / how.alpha + how.l2)

    for _ in range(how.passes):
        for at, label in zip(rows, toxic, strict=True):
            own = weights(at)
            intercept = -z[-1] * how.alpha / (how.beta + np.sqrt(n[-1]))
            slope = 1 / (1 + np.exp(-np.clip(own.sum() + intercept, -35, 35))) - label
            for place, value in ((at, own), (-1, intercept)):
                step = (np.sqrt(n[place] + slope * slope) - np.sqrt(n[place])) / how.alpha
                z[place] += slope - step * value
                n[place] += slope * slope
    out = weights(slice(None))
    out[-1] = -z[-1] * how.alpha / (how.beta + np.sqrt(n[-1]))
    return out


class ToxicityModel:
    """Non-zero weights by coordinate, and an intercept."""

    def __init__(self, coordinates: np.ndarray, weights: np.ndarray, intercept: float):
        order = np.argsort(coordinates)
        self.coordinates, self.weights, self.intercept = coordinates[order], weights[order], intercept

    def probability(self, text: Column | str) -> Column:
        """Score of a text as a column."""
        def compute(column: pa.Array) -> pa.Array:
            known = np.zeros(COORDINATES, bool)
            known[self.coordinates] = True
            parts = [np.zeros(0)]
            for _, texts in w.row_groups(column):
                row, coordinate = _features(w.words(texts))
                use = known[coordinate]
                both = np.unique(row[use] * COORDINATES + coordinate[use])
                weight = self.weights[np.searchsorted(self.coordinates, both % COORDINATES)]
                parts.append(np.bincount(both // COORDINATES, weight, len(texts)))
            return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(parts) + self.intercept, -700, 700))))

        return F.arrow_udf(compute, "double")(text)


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
        rows_per_class: int = ROWS_PER_CLASS, how: Ftrl = Ftrl()) -> ToxicityModel:
    """Learn from ``labels`` (key, label 0 or 1) joined to the texts of ``docs``."""
    known = labels.select(F.col(key).alias("_key"), F.col(label).cast("double").alias("_label")).distinct()
    known = known.where(F.col("_label").isin(0, 1) & F.col("_key").isNotNull())
    sample = [known.where(F.col("_label") == c).orderBy(F.xxhash64("_key"), "_key").limit(rows_per_class)
              for c in (0.0, 1.0)]
    # The sample's size is bounded by rows_per_class, so it can be sent to every task.
    rows = docs.select(key, text).join(F.broadcast(sample[0].union(sample[1])), F.col(key) == F.col("_key")) \
        .select("_key", "_label", F.arrow_udf(_distinct_features, "array<int>")(text).alias("_features"))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, toxic = [], []
        for batch in batches:
            column = batch.column(1)
            bounds, values = column.offsets.to_numpy(), column.values.to_numpy()
            features += [values[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            toxic.append(batch.column(0).to_numpy())
        if features:
            weights = _learn(features, np.concatenate(toxic), how)
            keep = np.append(np.flatnonzero(weights[:-1]), COORDINATES)
            yield pa.RecordBatch.from_arrays([pa.array(keep), pa.array(weights[keep])], ["k", "v"])

    ordered = rows.repartition(1).sortWithinPartitions(F.xxhash64("_key"), "_key", "_features")
    learnt = ordered.select("_label", "_features").mapInArrow(learn, "k long, v double").toArrow()
    k, v = learnt.column(0).to_numpy(), learnt.column(1).to_numpy()
    if not len(k):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), 0.0)
    return ToxicityModel(k[k < COORDINATES], v[k < COORDINATES], float(v[k == COORDINATES][0]))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, learnt from the labels of two thirds of the ids."""
    model = fit(docs, labels.where(~held_out("doc_id", 3, 1)))
    return docs.select("doc_id", held_out("doc_id", 3, 1).alias("held_out"), model.probability("text").alias("score")) \
        .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
