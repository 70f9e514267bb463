"""Text quality by regularised quadratic discriminant analysis of document statistics.

Every text is described by a few numbers (length, word lengths, shares of
letters, capitals, digits and punctuation, repetition), transformed to be
roughly normal.  Each class gets a mean and a covariance that is shrunk towards
the diagonal of the pooled one, so it stays invertible when a class is small or
a statistic constant.  A text's score is the posterior probability of class 1
from the difference of the two Mahalanobis log-densities, computed with the
Cholesky factor of each class, factored once.

The class sums are added up by Spark over all labelled rows.  NULL and empty
texts have the statistics of a text without words and are scored like any
other.  Repeated documents get equal scores.  Without labelled rows of both
classes every score is the share of class 1 (0.5 without any label).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_dir
from . import words as w

SHRINKAGE = 0.1
KEEP_FROM = 0.3
_SPACE = ~w.VISIBLE
_CAPITAL, _DIGIT = np.zeros((2, 256), bool)
_CAPITAL[65:91] = True
_DIGIT[48:58] = True
_MARK = w.VISIBLE & ~w.LETTERS & ~_CAPITAL


def _statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics per text."""
    data, bounds = w.buffers(texts)
    size = np.diff(bounds)

    def share(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
        return (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(size, 1)

    found = w.words(texts, w.VISIBLE)
    n = found.counts()
    same = np.zeros(len(found.hashes) + 1, np.int64)
    same[2:] = np.cumsum(found.hashes[1:] == found.hashes[:-1]) if len(found.hashes) > 1 else 0
    repeats = np.maximum(same[found.bounds[1:]] - same[np.minimum(found.bounds[:-1] + 1, len(found.hashes))], 0)
    distinct, most = np.zeros(len(n)), np.zeros(len(n))
    for row in np.flatnonzero(n):
        ordered = np.sort(found.hashes[found.bounds[row]:found.bounds[row + 1]])
        edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]]))
        distinct[row], most[row] = len(edges) - 1, np.diff(edges).max()
    some, log = np.maximum(n, 1), np.log
    return np.column_stack([
        log(size + 1.0), log((size + 1.0) / (n + 1.0)), log(share(_CAPITAL) + 0.01), log(share(_DIGIT) + 0.01),
        log(share(_MARK) + 0.01), log(share(_SPACE) + 0.01), log(repeats / some + 0.01), log(most / some + 0.01),
        log((distinct + 1.0) / (n + 1.0)) / np.log(n + 3.0)])


N_STATISTICS = _statistics(pa.array([""])).shape[1]


def document_statistics(text: Column | str) -> Column:
    """The transformed statistics of a text as an array of doubles."""
    def compute(column: pa.Array) -> pa.Array:
        rows = [_statistics(texts) for _, texts in w.row_groups(column)]
        values = np.concatenate(rows) if rows else np.zeros((0, N_STATISTICS))
        bounds = np.arange(len(values) + 1, dtype=np.int32) * N_STATISTICS
        return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.ravel()))

    return F.arrow_udf(compute, "array<double>")(text)


class QuadraticDiscriminant:
    """Two normal classes with shrunk covariances."""

    def __init__(self, counts: np.ndarray, sums: np.ndarray, squares: np.ndarray, shrinkage: float = SHRINKAGE):
        self.prior = (counts[1] + 0.5) / (counts.sum() + 1.0)
        self.classes = []
        if not counts.all():
            return
        means = sums / counts[:, None]
        spreads = squares / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        pooled = np.diag(np.tensordot(counts / counts.sum(), spreads, 1)) + 1e-6
        for mean, spread in zip(means, spreads, strict=True):
            factor = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * np.diag(pooled))
            self.classes.append((mean, np.linalg.inv(factor), np.log(np.diag(factor)).sum()))

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        odds = np.full(len(x), np.log(self.prior / (1 - self.prior)))
        for sign, (mean, whiten, log_volume) in zip((-1, 1), self.classes, strict=False):
            odds -= sign * (0.5 * (((x - mean) @ whiten.T) ** 2).sum(axis=1) + log_volume)
        return 1 / (1 + np.exp(-np.clip(odds, -700, 700)))

    def probability(self, statistics: Column | str) -> Column:
        """Score of an array of statistics as a column."""
        def compute(column: pa.Array) -> pa.Array:
            return pa.array(self.score(column.flatten().to_numpy().reshape(-1, N_STATISTICS)))

        return F.arrow_udf(compute, "double")(statistics)


def fit(labelled: DataFrame, statistics: str = "statistics", label: str = "label",
        shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant:
    """Fit on all rows whose label is 0 or 1; Spark adds up each class's count, sums and products."""
    d = N_STATISTICS

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + d + d * d))
        for batch in batches:
            x = batch.column(0).flatten().to_numpy().reshape(-1, d)
            y = batch.column(1).to_numpy()
            for c in (0, 1):
                own = x[y == c]
                total[c] += np.concatenate([[len(own)], own.sum(axis=0), (own.T @ own).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["k", "v"])

    known = labelled.where(F.col(label).isin(0, 1) & F.col(statistics).isNotNull())
    sums = (known.select(statistics, F.col(label).cast("int")).mapInArrow(add, "k long, v double")
            .groupBy("k").agg(F.sum("v").alias("v")).toArrow())
    total = np.zeros(2 * (1 + d + d * d))
    total[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    total = total.reshape(2, -1)
    return QuadraticDiscriminant(total[:, 0], total[:, 1:1 + d], total[:, 1 + d:].reshape(2, d, d), shrinkage)


def held_out(doc_id: Column | str, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that is kept from learning; a NULL id never does."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def _fit_on_labels(statistics: DataFrame, labels: DataFrame) -> QuadraticDiscriminant:
    known = labels.select(F.col("doc_id").alias("_id"), F.col("quality").alias("label")).distinct()
    train = statistics.where(~held_out("doc_id", 5, 0))
    return fit(train.join(known, F.col("doc_id") == F.col("_id")))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document, learnt from the labels of four fifths of the ids.

    The texts are read once: their statistics are stored and serve both the fit and the scores.
    """
    path = scratch_dir(docs.sparkSession, "statistics")
    docs.select("doc_id", document_statistics("text").alias("statistics")).write.parquet(path)
    stored = docs.sparkSession.read.parquet(path)
    model = _fit_on_labels(stored, labels)
    return stored.select("doc_id", held_out("doc_id", 5, 0).alias("held_out"),
                         model.probability("statistics").alias("score")) \
        .withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose quality score reaches the threshold, with all their columns."""
    model = _fit_on_labels(docs.select("doc_id", document_statistics("text").alias("statistics")), labels)
    return docs.where(model.probability(document_statistics("text")) >= KEEP_FROM)
