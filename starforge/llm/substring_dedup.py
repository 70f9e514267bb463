"""Removing passages that an earlier document has word for word, by windows of doubling length.

A window of words can only repeat if its parts do.  So the search starts with
short windows, of which only those are counted that are the smallest (by hash)
inside some window of about twice their length.  Where such a short window
repeats, the longer ones around it are candidates at the next level, and so on
until no candidates survive or the length asked for is reached.  Longer windows
could not change the result, since the words of a longer repeated passage lie in
repeated windows already.

A word goes if it lies in a window that also starts in a document with a smaller
id, wherever in that document; windows are judged on the texts as they came.
The words that stay are joined by single spaces.

Words are runs of visible characters, compared as they are.  Texts with fewer
words than a window stay whole, and so do NULL texts.  Rows that share an id are
not compared with each other, and rows without an id come after all others, told
apart by their text.  Ids are integers.  An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stored
from . import words as w
from .sieve import make_sieve, passes

WIDTH = 13
_SHORT_ENOUGH = 8


def _lengths(width: int) -> list[int]:
    """Window lengths from short to ``width``, each at most twice the one before."""
    out = [width]
    while out[0] > _SHORT_ENOUGH:
        out.insert(0, (out[0] + 1) // 2)
    return out


def _candidates(found: w.Words, lengths: list[int], sieves: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of the last length, and the places of those whose chosen shorter windows all repeat."""
    room = np.repeat(found.bounds[1:], found.counts()) - np.arange(len(found.hashes))
    windows = w.runs(found.hashes, lengths[0])
    alive = np.ones(len(windows), bool)
    for short, longer, sieve in zip(lengths, lengths[1:], sieves, strict=False):
        at = w.smallest(windows, longer - short + 1) if len(windows) > longer - short else np.zeros(0, np.int64)
        alive = alive[at] & passes(sieve, windows[at])
        windows = w.runs(found.hashes, longer)
    return windows, np.flatnonzero(alive & (room[:len(alive)] >= lengths[-1]))


def _windows(batches: Iterator[pa.RecordBatch], lengths: list[int], sieves: list[np.ndarray], longer: int | None,
             leaders: np.ndarray, repeated: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """(window, key) of the candidates of one level; before the last level only of those that a longer window chooses."""
    for batch in batches:
        batch = batch.filter(pa.array(passes(leaders, batch.column(1).to_numpy().view(np.uint64))))
        keys = batch.column(0).to_numpy()
        for row, texts in w.row_groups(batch.column(2)):
            found = w.words(texts, w.VISIBLE, fold=False)
            windows, at = _candidates(found, lengths, sieves)
            if longer and len(windows) > longer - lengths[-1]:
                chosen = np.zeros(len(windows), bool)
                chosen[w.smallest(windows, longer - lengths[-1] + 1)] = True
                at = at[chosen[at]]
            if repeated is not None:
                at = at[passes(repeated, windows[at])]
            of = np.searchsorted(found.bounds, at, "right") - 1 + row
            yield pa.RecordBatch.from_arrays([pa.array(windows[at].view(np.int64)), pa.array(keys[of])], ["window", "key"])


def _cut(width: int):
    """The words that stay in each text, and how many it had and lost."""
    def cut(text: pa.Array, mark: pa.Array, repeated: pa.Array) -> pa.Array:
        out, n_words, removed = [], [], []
        marks = mark.to_pylist()
        for row, part in w.row_groups(text):
            found = w.words(part, w.VISIBLE, fold=False)
            for k in range(len(part)):
                own = found.hashes[found.bounds[k]:found.bounds[k + 1]]
                again = repeated[row + k].values
                words = part[k].as_buffer().to_pybytes().split() if part[k].is_valid else []
                gone = np.zeros(len(own), bool)
                if len(own) >= width and len(again):
                    again = again.to_numpy()
                    if marks[row + k] in again:
                        gone[:] = True
                    else:
                        at = np.flatnonzero(np.isin(w.runs(own, width), again.view(np.uint64)))
                        edges = np.zeros(len(own) + 1, np.int64)
                        np.add.at(edges, at, 1)
                        np.add.at(edges, at + width, -1)
                        gone = np.cumsum(edges[:-1]) > 0
                out.append(b" ".join(compress(words, ~gone) if gone.any() else words).decode())
                n_words.append(len(own))
                removed.append(int(gone.sum()))
        return pa.StructArray.from_arrays([pa.array(out, pa.string()), pa.array(n_words, pa.int64()),
                                           pa.array(removed, pa.int64())], ["text", "n_words", "n_removed"])

    return F.arrow_udf(cut, "struct<text string, n_words long, n_removed long>")


def _key(doc_id: str, text: str) -> Column:
    return F.coalesce(F.col(doc_id).cast("long"), F.xxhash64(text).bitwiseAND((1 << 62) - 1).bitwiseOR(F.lit(1 << 62)))


def _repeated_windows(texts: DataFrame, copies: DataFrame, leaders: np.ndarray, width: int) -> DataFrame:
    """(key, windows): which windows of each text also start in one with a smaller key; for whole copies, the text's mark."""
    lengths, sieves = _lengths(width), []
    shape = "window long, key long"
    for level, longer in enumerate(lengths[1:]):
        own = lengths[:level + 1]
        short = stored(texts.mapInArrow(lambda b, own=own, seen=tuple(sieves), longer=longer: _windows(
            b, own, seen, longer, leaders), shape).groupBy("window").count().where("count > 1").select("window"), "windows")
        sieves.append(make_sieve(short, "window"))
        if not sieves[-1].any():
            return copies.groupBy("key").agg(F.collect_list("window").alias("windows"))
    first = stored(texts.mapInArrow(lambda b: _windows(b, lengths, sieves, None, leaders), shape)
                   .groupBy("window").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1")
                   .select("window", "first"), "windows")
    repeated = make_sieve(first, "window")
    later = texts.mapInArrow(lambda b: _windows(b, lengths, sieves, None, leaders, repeated), shape) \
        .join(first, "window").where("key > first")
    return later.select("key", "window").union(copies).groupBy("key").agg(F.collect_list("window").alias("windows"))


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """(row, cut): every row of ``docs`` as a struct, and the text that stays of it with n_words and n_removed.

    Of equal texts only the first is searched for windows; the others go whole.
    """
    texts = docs.where(F.col(text).isNotNull()).select(
        _key(doc_id, text).alias("key"), F.xxhash64(text).alias("mark"), text)
    marks = texts.select("key", "mark", F.xxhash64(F.lit(1), text).alias("second"))
    equal = stored(marks.groupBy("mark", "second").agg(F.min("key").alias("first"), F.max("key").alias("last")), "equal_texts")
    leaders = make_sieve(equal.select(F.xxhash64("first", "mark").alias("leader")), "leader")
    copies = marks.join(equal.where("first < last"), ["mark", "second"]).where("key > first").select("key", F.col("mark").alias("window"))
    searched = texts.select("key", F.xxhash64("key", "mark").alias("leader"), text)
    found = stored(_repeated_windows(searched, copies, leaders, width), "repeated_windows")
    sieve = make_sieve(found.select(F.xxhash64("key").alias("hash")), "hash")
    maybe = F.arrow_udf(lambda h: pa.array(passes(sieve, h.to_numpy().view(np.uint64))), "boolean")
    rows = docs.select(F.struct(*docs.columns).alias("row"), _key(doc_id, text).alias("_key"))
    cut, mark, none = _cut(width), F.xxhash64(F.col("row")[text]), F.array().cast("array<long>")
    # Only texts that lose something have to meet their windows.
    met = rows.where(maybe(F.xxhash64("_key"))).join(found, F.col("_key") == F.col("key"), "left") \
        .select("row", cut(F.col("row")[text], mark, F.coalesce("windows", none)).alias("cut"))
    return met.union(rows.where(~maybe(F.xxhash64("_key"))).select("row", cut(F.col("row")[text], mark, none).alias("cut")))


def documents_without_copied_passages(docs: DataFrame) -> DataFrame:
    """Per document: its number of words, how many of them earlier documents have, and a digest of the words that stay."""
    return remove_repeated_passages(docs.select("doc_id", "text")).select(
        "row.doc_id", "cut.n_words", "cut.n_removed", F.sha2(F.col("cut.text").cast("binary"), 256).alias("kept_sha256"))
