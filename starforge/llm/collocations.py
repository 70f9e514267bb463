"""Phrases whose words stand together more often than apart, counted level by level with broadcast tries.

A phrase of k + 1 words can only be frequent if its first k words and its last k
are.  So the phrases of each length that may be frequent are put into a
double-array trie, which goes to every task.  There all places of the texts move
through the trie at once, one word a step.  The accepted phrases are counted per
language, and each is noted with the word after it, from which the candidates of
the next length come.  A trie holds a bounded number of phrases; where there are
more, several tries pass over the texts one after another.

Words are compared with A-Z lower-cased; no phrase goes across a mark of
``.,;:!?`` or a line end.  A NULL language counts as ``und``.  NULL and empty
texts have no words, and a table without frequent phrases gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from . import words as w
from .sieve import BITS, passes

MOST_PHRASES = 1 << 21
MIN_COUNT = 30
MOST_WORDS = 4
SHOWN = 2000
COVERED_PERCENT = 80
_BUFFER = 1 << 20
_LANGUAGES_AT_ONCE = 8
_WORD = re.compile(r"[^\x20\x09-\x0D.,;:!?]+")
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


class Trie(NamedTuple):
    """A double-array trie over word numbers: the child of s by word x is base[s] + x if check[] of that is s."""

    vocabulary: np.ndarray
    base: np.ndarray
    check: np.ndarray
    phrase: np.ndarray


def _first_fit(used: np.ndarray, start: int, steps: np.ndarray) -> int:
    """The first free slot from ``start`` on whose neighbours at ``steps`` are free too."""
    while True:
        fits = start + np.flatnonzero(~used[start:start + 512])
        for k in range(0, len(steps), 16):
            fits = fits[~used[fits[:, None] + steps[k:k + 16]].any(axis=1)]
            if not len(fits):
                break
        if len(fits):
            return int(fits[0])
        start += 512


def build_trie(phrases: np.ndarray) -> Trie:
    """A trie of the rows of ``phrases``, each a phrase of word hashes; all have the same length."""
    vocabulary, numbers = np.unique(phrases, return_inverse=True)
    numbers = numbers.reshape(phrases.shape) + 1
    n_words = len(vocabulary) + 1
    spare = 2 * n_words + 1200 + phrases.size
    used = np.zeros(n_words + spare + phrases.size, bool)
    used[:n_words] = True
    base, check = np.zeros(len(used), np.int64), np.full(len(used), -1, np.int64)
    state = numbers[:, 0]
    check[np.unique(state)] = 0
    for level in range(1, phrases.shape[1]):
        edges, edge = np.unique(state * n_words + numbers[:, level], return_inverse=True)
        parent, word = edges // n_words, edges % n_words
        first = np.flatnonzero(np.append(True, parent[1:] != parent[:-1]))
        size = np.diff(np.append(first, len(parent)))
        start = n_words
        for k in first[size > 1][np.argsort(-size[size > 1], kind="stable")]:
            own = word[k:k + size[np.searchsorted(first, k)]]
            # The search goes on from the last place; the holes before it are left to words without siblings.
            slot = start = _first_fit(used, start, own - own[0])
            if slot + spare > len(used):
                used = np.concatenate([used, np.zeros(len(used), bool)])
                base = np.concatenate([base, np.zeros(len(base), np.int64)])
                check = np.concatenate([check, np.full(len(check), -1, np.int64)])
            base[parent[k]] = slot - own[0]
            used[slot + own - own[0]] = True
        single = first[size == 1]
        slots = n_words + np.flatnonzero(~used[n_words:])[:len(single)]
        base[parent[single]] = slots - word[single]
        used[slots] = True
        place = base[parent] + word
        check[place] = parent
        state = place[edge]
    last = int(np.flatnonzero(check >= 0)[-1]) + n_words + 1
    phrase = np.full(last, -1, np.int32)
    phrase[state] = np.arange(len(phrases))
    return Trie(vocabulary, base[:last].astype(np.int32), np.append(check, np.full(n_words, -1))[:last].astype(np.int32), phrase)


def _numbered(vocabulary: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The trie's number of each word, 0 for others."""
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[at] == hashes, at + 1, 0)


def _walk(trie: Trie, numbers: np.ndarray, room: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a phrase of the trie starts, and which one."""
    at = np.flatnonzero((numbers > 0) & (room >= length))
    state = numbers[at]
    at, state = at[trie.check[state] == 0], state[trie.check[state] == 0]
    for step in range(1, length):
        word = numbers[at + step]
        after = trie.base[state] + word
        moved = (word > 0) & (trie.check[after] == state)
        at, state = at[moved], after[moved]
    return at, trie.phrase[state]


def _clauses(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of a slice of texts, how many words follow in the clause (itself included), and the rows' bounds."""
    data, bounds = w.buffers(texts)
    starts, ends = w.spans(data, bounds, w.CLAUSE)
    rows = np.searchsorted(starts, bounds)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), rows
    marks = np.concatenate([[0], np.cumsum(~w.CLAUSE[data] & (data != 32) & (data != 9))])
    first = np.append(True, marks[starts[1:]] > marks[ends[:-1]])
    first[rows[rows < len(starts)]] = True
    edges = np.append(np.flatnonzero(first), len(starts))
    return w.hash_spans(data, starts, ends), np.repeat(edges[1:], np.diff(edges)) - np.arange(len(starts)), rows


def _rows(language: str | None, keys: np.ndarray, after: np.ndarray | None, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([language] * len(n), pa.string()), pa.array(keys.view(np.int64)),
         pa.nulls(len(n), pa.int64()) if after is None else pa.array(after.view(np.int64)), pa.array(n.astype(np.int64))],
        ["lang", "key", "after", "n"])


class _Tally:
    """Counts of accepted phrases per language, and of the words after them, in bounded memory."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.totals, self.phrases, self.after, self.size = keys, {}, [], [], 0

    def accepted(self, language: str, phrases: np.ndarray) -> Iterator[pa.RecordBatch]:
        if language not in self.totals and len(self.totals) == _LANGUAGES_AT_ONCE:
            yield from self.counts()
        waiting, total = self.totals.setdefault(language, ([], np.zeros(len(self.keys), np.int32)))
        waiting.append(phrases)
        if sum(map(len, waiting)) > _BUFFER:
            total += np.bincount(np.concatenate(waiting), minlength=len(total)).astype(np.int32)
            waiting.clear()

    def counts(self) -> Iterator[pa.RecordBatch]:
        for language, (waiting, total) in self.totals.items():
            for part in waiting:
                total += np.bincount(part, minlength=len(total)).astype(np.int32)
            seen = np.flatnonzero(total)
            for k in range(0, len(seen), _BUFFER // 8):
                some = seen[k:k + _BUFFER // 8]
                yield _rows(language, self.keys[some], None, total[some])
        self.totals.clear()

    def followed(self, phrases: np.ndarray, after: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.phrases.append(phrases)
        self.after.append(after)
        self.size += len(after)
        if self.size > _BUFFER:
            yield from self.pairs()

    def pairs(self) -> Iterator[pa.RecordBatch]:
        if self.size:
            keys, after = self.keys[np.concatenate(self.phrases)], np.concatenate(self.after)
            _, at, n = np.unique(w.mix(keys) + after, return_index=True, return_counts=True)
            for k in range(0, len(at), _BUFFER // 8):
                some = at[k:k + _BUFFER // 8]
                yield _rows(None, keys[some], after[some], n[k:k + _BUFFER // 8])
        self.phrases, self.after, self.size = [], [], 0


def _scan(batches: Iterator[pa.RecordBatch], trie: Trie, keys: np.ndarray, sieve: np.ndarray, length: int,
          count: bool, extend: bool) -> Iterator[pa.RecordBatch]:
    """(lang, key, NULL, n) of the trie's phrases and (NULL, key, next word, n) of their continuations.

    A continuation counts only if the phrase that ends with it may be a candidate too.
    """
    tally = _Tally(keys)
    for batch in batches:
        for row, texts in w.row_groups(batch.column(0)):
            hashes, room, rows = _clauses(texts)
            if not len(hashes):
                continue
            at, phrase = _walk(trie, _numbered(trie.vocabulary, hashes), room, length)
            if count:
                languages = batch.column(1).slice(row, len(texts)).dictionary_encode()
                of = np.repeat(languages.indices.to_numpy(), np.diff(rows))[at]
                for k, name in enumerate(languages.dictionary.to_pylist()):
                    yield from tally.accepted(name, phrase[of == k])
            if extend:
                longer = room[at] > length
                at, phrase = at[longer], phrase[longer]
                safe = passes(sieve, w.runs(hashes, length)[at + 1])
                yield from tally.followed(phrase[safe], hashes[at[safe] + length])
    yield from tally.pairs()
    yield from tally.counts()


def _word_counts(texts: DataFrame) -> DataFrame:
    """Stored table of lang, word, its hash and its number of places."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[str, Counter] = {}
            for text, language in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                if text.is_valid:
                    words = _WORD.findall(text.as_buffer().to_pybytes().translate(_LOWER).decode())
                    found.setdefault(language, Counter()).update(words)
            for language, counts in found.items():
                words = pa.array(list(counts), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(words), pa.string()), words,
                     pa.array(list(counts.values()), pa.int64())], ["lang", "word", "n"])

    def hashed(words: pa.Array) -> pa.Array:
        return pa.array(w.words(words, w.CLAUSE).hashes.view(np.int64))

    counted = texts.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    return stored(counted.withColumn("key", F.arrow_udf(hashed, "long")("word")), "word_counts")


def _collected(shard: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Keys and word hashes of the phrases of one trie."""
    rows = shard.select("key", "hashes").toArrow().combine_chunks()
    hashes = rows["hashes"].combine_chunks().flatten().to_numpy().view(np.uint64)
    return rows["key"].to_numpy().view(np.uint64), hashes.reshape(len(rows), -1)


def _scanned(texts: DataFrame, candidates: DataFrame, length: int, min_count: int, most_words: int, most_phrases: int) -> DataFrame:
    """Stored counts of all candidates of one length per language, and their frequent continuations."""
    n_tries = -(-candidates.count() // most_phrases)
    shards = [candidates.where(F.pmod(F.xxhash64("key"), F.lit(n_tries)) == k) for k in range(n_tries)]
    sieve = np.zeros(1 << (BITS - 6), np.uint64)
    for shard in shards:
        phrases = _collected(shard)[1]
        slot = w.runs(phrases.ravel(), length)[::length] & np.uint64((1 << BITS) - 1)
        np.bitwise_or.at(sieve, slot >> np.uint64(6), np.uint64(1) << (slot & np.uint64(63)))
    found = None
    for shard in shards:
        keys, phrases = _collected(shard)
        sent = texts.sparkSession.sparkContext.broadcast((build_trie(phrases), keys, sieve))
        part = stored(texts.mapInArrow(lambda b, sent=sent: _scan(b, *sent.value, length, length > 1, length < most_words),
                                       "lang string, key long, after long, n long")
                      .groupBy("lang", "key", "after").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count), "phrase_counts")
        sent.unpersist()
        found = part if found is None else found.union(part)
    return found


def frequent_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT,
                     most_words: int = MOST_WORDS, most_phrases: int = MOST_PHRASES) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, size, a) of all phrases that stand at ``min_count`` places of a language, and (lang, n) of all words."""
    texts = docs.select(F.col(text), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    counts = _word_counts(texts)
    words = counts.where(F.col("n") >= min_count)
    frequent = stored(words.groupBy("key").agg(F.first("word").alias("phrase")), "frequent_words")
    found = words.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("size"), F.col("n").alias("a"))
    candidates = frequent.select("key", F.array("key").alias("hashes"), "phrase")
    for length in range(1, most_words + 1):
        if candidates.isEmpty():
            break
        scanned = _scanned(texts, candidates, length, min_count, most_words, most_phrases)
        found = found.union(scanned.where("after is null").join(candidates, "key")
                            .select("lang", "phrase", F.lit(length), "n"))
        words_after = frequent.select(F.col("key").alias("after"), F.col("phrase").alias("_word"))
        if length < most_words:
            candidates = stored(scanned.where("after is not null").join(candidates, "key").join(words_after, "after").select(
                F.xxhash64("key", "after").alias("key"), F.concat("hashes", F.array("after")).alias("hashes"),
                F.concat_ws(" ", "phrase", "_word").alias("phrase")), "candidates")
    return stored(found, "frequent_phrases"), counts.groupBy("lang").agg(F.sum("n").alias("n"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT,
                 most_words: int = MOST_WORDS, shown: int = SHOWN, covered_percent: int = COVERED_PERCENT,
                 most_phrases: int = MOST_PHRASES) -> DataFrame:
    """The ``shown`` phrases of each language that hold together best.

    A phrase of a places is cut in two where its parts, of l and r places, hold
    together least: ``score`` is the smallest whole 2000000 a / (l + r).  A
    phrase inside a longer one that has ``covered_percent`` of its places is
    left out.  ``n`` is the number of words of the language.
    """
    phrases, totals = frequent_phrases(docs, text, lang, min_count, most_words, most_phrases)
    longer = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))
    part = "array_join(slice(words, {}, {}), ' ')"
    cuts = longer.select("lang", "phrase", "a", F.explode(F.expr(
        f"transform(sequence(1, size - 1), k -> struct(k, {part.format('1', 'k')} as head, {part.format('k + 1', 'size - k')} as tail))"))
        .alias("cut")).select("lang", "phrase", "a", "cut.*")
    lone = phrases.select("lang", "phrase", "a")
    scored = cuts.join(lone.toDF("lang", "head", "l"), ["lang", "head"]).join(lone.toDF("lang", "tail", "r"), ["lang", "tail"]) \
        .withColumn("score", F.expr("(cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0)))"
                                    " div (cast(l as decimal(19, 0)) + cast(r as decimal(19, 0)))"))
    best = scored.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("x"))
    inside = longer.where("size > 2").select("lang", "a", F.explode(F.expr(
        f"flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1), k -> {part.format('k', 'm')})))"))
        .alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    kept = best.join(inside, ["lang", "phrase"], "left").where(
        F.col("_longer").isNull() | F.expr(f"cast(100 as decimal(3, 0)) * cast(_longer as decimal(19, 0))"
                                           f" < cast({covered_percent} as decimal(3, 0)) * cast(a as decimal(19, 0))"))
    # Ranked in two steps, so that no task sorts all phrases of a language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    first = kept.select("lang", "phrase", "a", "x.l", "x.r", "x.score").withColumn("_rank", F.row_number().over(some)) \
        .where(F.col("_rank") <= shown)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")) \
        .where(F.col("rank") <= shown)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
