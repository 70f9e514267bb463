"""Removing passages that already stand elsewhere, by windows of three lines.

Lines are compared by their words, without regard to case and spacing; lines
without words do not count.  A line of more than 24 words is taken as several:
of every 12 consecutive words, the one with the smallest hash ends a piece.  So
pieces have 12 words at most, and two lines that share 48 words or more share a
window wherever the passage stands in them.  Every three consecutive lines form a window.
A window that stands at several places stays at the first one (the smallest
document id, then the earliest line) and its lines are removed at the others.
Where windows repeat inside one document, the lines of their first place there
stay, unless an earlier document has them too.  So every line remains at the
first place of its windows.

Texts of fewer than three lines have no windows and stay as they are, as do
NULL and empty texts.  Rows that share an id are not compared with each other,
so repeated rows change alike; rows without an id are told apart by their text
and come after all others.
Ids are integers.  An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_dir
from . import words as w
from .sieve import make_sieve, passes

WINDOW = 3
LONG_LINE = 24
MOST_PIECE_WORDS = 12


class _Lines(NamedTuple):
    """Lines of a slice of texts: their first bytes, the bounds of each row's lines, and each row's windows.

    ``opens`` tells which of them start a line of the text and are not a later piece of it.
    """

    starts: np.ndarray
    opens: np.ndarray
    bounds: np.ndarray
    windows: np.ndarray
    window_bounds: np.ndarray


def _lines(data: np.ndarray, bounds: np.ndarray) -> _Lines:
    starts, ends = w.spans(data, bounds, w.VISIBLE)
    if not len(starts):
        none = np.zeros(len(bounds), np.int64)
        return _Lines(starts, starts > 0, none, np.zeros(0, np.uint64), none)
    hashes = w.hash_spans(data, starts, ends)
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    first = np.concatenate([[True], breaks[starts[1:]] > breaks[ends[:-1]]])
    rows = np.searchsorted(starts, bounds)
    first[rows[rows < len(starts)]] = True
    opens = first.copy()
    edges = np.flatnonzero(first)
    size = np.diff(np.append(edges, len(starts)))
    long = np.repeat(size > LONG_LINE, size)
    words, line = hashes[long], np.repeat(np.arange(len(size)), size)[long]
    if len(words):
        inside = line[:len(line) - MOST_PIECE_WORDS + 1] == line[MOST_PIECE_WORDS - 1:]
        last = np.flatnonzero(long)[w.smallest(words, MOST_PIECE_WORDS)[inside]]
        first[last[last + 1 < len(first)] + 1] = True
    edges = np.flatnonzero(first)
    lines = w.hash_ranges(hashes, edges, np.append(edges[1:], len(starts)))
    of_row = np.searchsorted(edges, rows)
    every = w.runs(lines, WINDOW)
    n = np.maximum(np.diff(of_row) - WINDOW + 1, 0)
    window_bounds = np.concatenate([[0], np.cumsum(n)])
    place = np.arange(window_bounds[-1]) - np.repeat(window_bounds[:-1] - of_row[:-1], n)
    return _Lines(starts[edges], opens[edges], of_row, every[place], window_bounds)


def _windows(batches: Iterator[pa.RecordBatch], sieve: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """(window, key) of every window of every text, once per text; only those that pass the sieve, if there is one."""
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for row, texts in w.row_groups(batch.column(1)):
            found = _lines(*w.buffers(texts))
            of = np.repeat(keys[row:row + len(texts)], np.diff(found.window_bounds))
            windows = found.windows
            if sieve is not None:
                keep = passes(sieve, windows)
                windows, of = windows[keep], of[keep]
            yield pa.RecordBatch.from_arrays([pa.array(windows.view(np.int64)), pa.array(of)], ["window", "key"])


def _breaks_to_keep(gone: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """The removed pieces that end a line of which an earlier piece stays."""
    line = np.cumsum(opens)
    stays = np.bincount(line[~gone], minlength=len(gone) + 2) > 0
    return np.flatnonzero(gone & np.append(opens[1:], True) & stays[line])


def _cut(text: pa.Array, seen: pa.Array, own: pa.Array) -> pa.Array:
    """Each text without the lines that repeat, and how many lines it had and lost.

    ``seen`` are its windows that stand first elsewhere, ``own`` those that stand first here.
    """
    texts, n_lines, removed = [], [], []
    for row, part in w.row_groups(text):
        data, bounds = w.buffers(part)
        found = _lines(data, bounds)
        for k in range(len(part)):
            a, b = found.bounds[k], found.bounds[k + 1]
            windows = found.windows[found.window_bounds[k]:found.window_bounds[k + 1]]
            earlier, twice, stay = np.zeros((3, b - a + 1), np.int64)
            mine = own[row + k].values
            elsewhere = seen[row + k].values
            if len(windows) and (mine is not None and len(mine) or elsewhere is not None and len(elsewhere)):
                before = np.flatnonzero(np.isin(windows, elsewhere.to_numpy().view(np.uint64)))
                here = np.flatnonzero(np.isin(windows, mine.to_numpy().view(np.uint64)))
                _, at = np.unique(windows[here], return_index=True)
                for mark, places in ((earlier, before), (twice, np.delete(here, at)), (stay, here[at])):
                    np.add.at(mark, places, 1)
                    np.add.at(mark, places + WINDOW, -1)
            gone = (np.cumsum(earlier[:-1]) > 0) | (np.cumsum(twice[:-1]) > 0) & (np.cumsum(stay[:-1]) == 0)
            n_lines.append(int(b - a))
            removed.append(int(gone.sum()))
            whole = data[bounds[k]:bounds[k + 1]]
            if gone.any():
                edges = np.append(found.starts[a:b], bounds[k + 1]) - bounds[k]
                keep = np.ones(len(whole), bool)
                keep[edges[0]:] = np.repeat(~gone, np.diff(edges))
                for piece in _breaks_to_keep(gone, found.opens[a:b]):
                    start, end = edges[piece:piece + 2]
                    keep[start:end] = np.cumsum(whole[start:end] == 10) > 0
                whole = whole[keep]
            texts.append(whole.tobytes().decode("utf-8", "replace"))
    return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(n_lines, pa.int64()),
                                       pa.array(removed, pa.int64())], ["text", "n_lines", "n_removed"])


def _key(doc_id: str, text: str) -> Column:
    return F.coalesce(F.col(doc_id).cast("long"), F.xxhash64(text).bitwiseAND((1 << 62) - 1).bitwiseOR(F.lit(1 << 62)))


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(row, cut): every row of ``docs`` as a struct, and its shortened text with n_lines and n_removed."""
    spark = docs.sparkSession
    pairs = docs.where(F.col(text).isNotNull()).select(_key(doc_id, text).alias("key"), text)
    path = scratch_dir(spark, "repeated_windows")
    (pairs.mapInArrow(lambda b: _windows(b, None), "window long, key long").groupBy("window")
     .agg(F.count("*").alias("n"), F.min("key").alias("first")).where("n > 1").select("window", "first")
     .write.parquet(path))
    repeated = spark.read.parquet(path)
    sieve = make_sieve(repeated, "window")
    again = pairs.mapInArrow(lambda b: _windows(b, sieve), "window long, key long").distinct().join(repeated, "window")
    per_text = again.groupBy(F.col("key").alias("_key")).agg(
        F.collect_list(F.when(F.col("key") != F.col("first"), F.col("window"))).alias("_seen"),
        F.collect_list(F.when(F.col("key") == F.col("first"), F.col("window"))).alias("_own"))
    row = docs.select(F.struct(*docs.columns).alias("_row"), _key(doc_id, text).alias("_id"))
    joined = row.join(per_text, F.col("_id") == F.col("_key"), "left")
    cut = F.arrow_udf(_cut, "struct<text string, n_lines long, n_removed long>")
    none = F.array().cast("array<long>")
    return joined.select(F.col("_row").alias("row"), cut(F.col("_row")[text], F.coalesce("_seen", none), F.coalesce("_own", none))
                         .alias("cut"))


def documents_without_repeats(docs: DataFrame) -> DataFrame:
    """Every document's shortened text, with its numbers of lines and of lines removed."""
    return remove_repeated_lines(docs.select("doc_id", "text")).select(
        "row.doc_id", F.when(F.col("row.text").isNotNull(), F.col("cut.text")).alias("text"), "cut.n_lines", "cut.n_removed")


def drop_repeated_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """Documents with shortened texts; one whose every line stands elsewhere is dropped."""
    kept = remove_repeated_lines(docs, text=text).where("cut.n_removed = 0 or cut.n_removed < cut.n_lines")
    shortened = F.when(F.col("row")[text].isNotNull(), F.col("cut.text"))
    return kept.select(*[(shortened if c == text else F.col("row")[c]).alias(c) for c in docs.columns])
