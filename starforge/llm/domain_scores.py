"""How much a document reads like a target domain: cross-entropy difference of two language models.

A target and a background model are bigram models over one shared vocabulary,
every word of both corpora.  They are matched: the same smoothing, and counts
scaled to the same number of words.  Each text closes with an end mark, which
the models predict like a word and which also stands before the first word.  A
document's score is the mean of background loss minus target loss over its words
and the end mark, so a higher score means closer to the target.

Words and pairs of words are counted into stored tables that grow with the
corpora.  A pair that the documents have once and the target never has costs
what its two words say; so words and all other pairs get a value each, and a
document's loss is the sum of its values.  The most common values are sent to
every task, up to a fixed number; the others are joined.

NULL and empty texts have no words, add nothing to the counts and score 0.
Repeated documents count each time and get equal scores.  With an empty target,
both models give equal shares to all words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_dir
from . import words as w
from .sieve import make_sieve, passes

SMOOTHING = 50.0
HELD_WORDS = 1 << 21
SENT_VALUES = 1 << 20
END = np.uint64(0x5851F42D4C957F2D)
# Stands in place of the word before in rows that count a word wherever it stands.
ANYWHERE = 0


def _closed(texts: pa.Array) -> w.Words:
    """The words of each text and its end mark; texts without words stay empty."""
    found = w.words(texts)
    some = found.counts() > 0
    return w.Words(np.insert(found.hashes, found.bounds[1:][some], END),
                   found.bounds + np.concatenate([[0], np.cumsum(some)]))


def _before(word: np.ndarray) -> np.ndarray:
    return np.concatenate([[END], word[:-1]]).astype(np.uint64)


def _value_id(word: np.ndarray, before: np.ndarray | int) -> np.ndarray:
    return w.mix(w.mix(word) + np.uint64(3) * before)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, part, before, n) of the task's texts, by word; ``part`` spreads the pairs of a common word."""
    def counted(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        word = np.concatenate(held)
        before = _before(word)
        low = np.uint64(32)
        order = np.argsort((word >> low << low) | (before >> low))
        word, before = word[order], before[order]
        first = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (before[1:] != before[:-1])]))
        n = np.diff(np.append(first, len(word)))
        single, times = np.unique(word, return_counts=True)
        for a, b, c in ((word[first], before[first], n), (single, np.full(len(single), ANYWHERE, np.uint64), times)):
            for k in range(0, len(a), 1 << 16):
                rows = slice(k, k + (1 << 16))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a[rows].view(np.int64)), pa.array((b[rows] >> np.uint64(60)).astype(np.int32)),
                     pa.array(b[rows].view(np.int64)), pa.array(c[rows].astype(np.int64))], ["word", "part", "before", "n"])

    held, size = [], 0
    for batch in batches:
        for _, texts in w.row_groups(batch.column(0)):
            held.append(_closed(texts).hashes)
            size += len(held[-1])
            if size > HELD_WORDS:
                yield from counted(held)
                held, size = [], 0
    if size:
        yield from counted(held)


def _count_pairs(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Stored counts (word, before, t, b) in target and documents: all words, and the pairs that need a value."""
    shape = "word long, part int, before long, n long"
    none = F.lit(0).cast("long")
    rows = (target.mapInArrow(_count, shape).select("word", "part", "before", F.col("n").alias("t"), none.alias("b"))
            .union(docs.mapInArrow(_count, shape).select("word", "part", "before", none.alias("t"), F.col("n").alias("b"))))
    path = scratch_dir(docs.sparkSession, "word_pairs")
    (rows.repartition("word", "part").groupBy("word", "part", "before").agg(F.sum("t").alias("t"), F.sum("b").alias("b"))
     .where(f"before = {ANYWHERE} or b > 1 or b = 1 and t > 0").drop("part").write.parquet(path))
    return docs.sparkSession.read.parquet(path)


def _values(counts: DataFrame) -> tuple[DataFrame, tuple[float, float]]:
    """Stored (id, target, background, often) of words and pairs, and the two losses that every word has besides."""
    words = counts.where(f"before = {ANYWHERE}").select("word", F.col("t").alias("wt"), F.col("b").alias("wb"))
    n_target, n_docs, n_words = (x or 0 for x in words.agg(F.sum("wt"), F.sum("wb"), F.count("*")).first())
    seen = min(n_target, n_docs)
    scale_t, scale_b = seen / max(n_target, 1), seen / max(n_docs, 1)

    def smooth(n: Column | int, scale: float) -> Column | float:
        return (n * scale + 1.0) * (SMOOTHING / max(seen + n_words, 1))

    rare = (math.log(SMOOTHING) - math.log(smooth(0, scale_t)),
            math.log(scale_b + SMOOTHING) - math.log(scale_b + smooth(1, scale_b)))
    of_t, of_b = smooth(F.col("wt"), scale_t), smooth(F.col("wb"), scale_b)
    word = (F.log(F.col("wt") * scale_t + SMOOTHING) - F.log(of_t) - rare[0],
            F.log(F.col("wb") * scale_b + SMOOTHING) - F.log(of_b + scale_b) - rare[1])
    pair = (F.log(of_t) - F.log(F.col("t") * scale_t + of_t), F.log(of_b + scale_b) - F.log(F.col("b") * scale_b + of_b))
    named = F.arrow_udf(lambda a, b: pa.array(_value_id(a.to_numpy().view(np.uint64), b.to_numpy().view(np.uint64))
                                              .view(np.int64)), "long")
    path = scratch_dir(counts.sparkSession, "word_values")
    (counts.where("b > 1 or b = 1 and t > 0").join(words, "word")
     .select(named("word", "before").alias("id"),
             *(F.when(F.col("before") == ANYWHERE, a).otherwise(b).cast("float").alias(name)
               for a, b, name in zip(word, pair, ("target", "background"), strict=True)),
             F.floor(8 * F.log2(F.col("b"))).cast("int").alias("often")).write.parquet(path))
    return counts.sparkSession.read.parquet(path), rare


def _common_from(values: DataFrame, most: int) -> int:
    """The least ``often`` from which on there are at most ``most`` values."""
    total, least = 0, 1 << 30
    for often, n in sorted(values.groupBy("often").count().collect(), reverse=True):
        total += n
        if total > most:
            break
        least = often
    return least


def domain_scores(docs: DataFrame, target: DataFrame, keys: list[str], text: str = "text",
                  target_text: str = "text", sent_values: int = SENT_VALUES) -> DataFrame:
    """Per document row: its ``keys``, n_words, target_loss, background_loss (means per word) and score."""
    spark = docs.sparkSession
    values, rare = _values(_count_pairs(docs.select(text), target.select(target_text)))
    least = _common_from(values, sent_values)
    sent = values.where(F.col("often") >= least).orderBy("id").select("id", "target", "background").toArrow()
    others = values.where(F.col("often") < least)
    sieve = make_sieve(others, "id")
    common = sent.column(0).to_numpy()
    losses = np.stack([np.append(sent.column(k).to_numpy(), np.float32(0)) for k in (1, 2)])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for start, texts in w.row_groups(batch.column(0)):
                found = _closed(texts)
                ids = np.stack([_value_id(found.hashes, np.uint64(ANYWHERE)),
                                _value_id(found.hashes, _before(found.hashes)[:len(found.hashes)])], axis=1).ravel().view(np.int64)
                at = np.searchsorted(common, ids)
                known = np.append(common, 0)[at] == ids if len(common) else np.zeros(len(ids), bool)
                at[~known | (at == len(common))] = len(common)
                total = np.concatenate([np.zeros((2, 1)), np.cumsum(losses[:, at], axis=1, dtype=np.float64)], axis=1)
                ends = 2 * found.bounds
                sums = total[:, ends[1:]] - total[:, ends[:-1]] + np.array(rare)[:, None] * found.counts()
                asked = (at == len(common)) & passes(sieve, ids.view(np.uint64))
                upto = np.concatenate([[0], np.cumsum(asked)])[ends]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(texts))), pa.array(found.counts().astype(np.int64)), pa.array(sums[0]),
                     pa.array(sums[1]), pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(ids[asked])),
                     *(batch.column(k).slice(start, len(texts)) for k in range(1, batch.num_columns))],
                    [f"c{k}" for k in range(batch.num_columns + 4)])
                row += len(texts)

    types = dict(docs.dtypes)
    path = scratch_dir(spark, "common_losses")
    docs.select(text, *keys).mapInArrow(
        add_up, "row long, size long, target double, background double, ids array<long>"
                + "".join(f", k{n} {types[k]}" for n, k in enumerate(keys))).write.parquet(path)
    summed = spark.read.parquet(path)
    more = (summed.select("row", F.explode("ids").alias("id")).join(others.select("id", "target", "background"), "id")
            .groupBy("row").agg(F.sum("target").alias("more_t"), F.sum("background").alias("more_b")))
    mean = [(F.col(a) + F.coalesce(b, F.lit(0.0))) / F.greatest("size", F.lit(1)) for a, b in
            (("target", "more_t"), ("background", "more_b"))]
    return (summed.drop("ids").join(more, "row", "left")
            .select(*(F.col(f"k{n}").alias(k) for n, k in enumerate(keys)),
                    F.greatest(F.col("size") - 1, F.lit(0)).alias("n_words"), mean[0].alias("target_loss"),
                    mean[1].alias("background_loss"), (mean[1] - mean[0]).alias("score")))


def dialogue_likeness(docs: DataFrame, conversations: DataFrame) -> DataFrame:
    """How much each document reads like the assistant's turns of the conversations."""
    return domain_scores(docs, conversations.where("role = 'assistant'"), ["doc_id"])
