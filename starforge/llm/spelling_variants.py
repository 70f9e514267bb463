"""Spelling variants: words one letter apart, found by walking a trie of letter counts.

Every word becomes a vector: how often it has a letter of each group.  The trie
arranges the words by these counts, one group a level.  One inserted, deleted or
replaced letter changes the vector by a surplus of one, a deficit of one, or one
of each, so a search goes depth first through the branches that a budget of one
each can reach, and the words at the leaves it ends in are compared letter by
letter.  Each pair is looked for from one side only: the one that meets the
surplus first.

The first levels of the trie deal it out over the tasks.  A word is sent to every
subtree that its search enters, and a subtree with many words is split, so the
size of what a task holds is bounded.

Words are maximal runs of Latin letters with A-Z lower-cased.  NULL and empty
texts have none, and an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stored

LEAST_LETTERS = 7
LEAST_PLACES = 2
TIMES_MORE = 10
MOST_WORDS = 1 << 17
# The letter groups in the order of the trie's levels; all other letters are the last group.
GROUPS = ("e", "t", "a", "o", "n", "i", "r", "s", "h", "l", "u", "d", "cmq", "pgbv", "fwkjxyz")
SPLIT_LEVELS = 3
_LEVELS = len(GROUPS) + 1
_BITS = 4
_MOST_COUNT = 15
_BLOCK = 1 << 16
_PAIRS = 1 << 21
_WORD = re.compile("[a-zÀ-ÿ]+")
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_EQUAL, _MORE, _BOTH = 0, 1, 2


def _shift(level: int) -> np.uint64:
    return np.uint64(_BITS * (_LEVELS - 1 - level))


def word_counts(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS,
                least_places: int = LEAST_PLACES) -> DataFrame:
    """(word, n) of the words of at least ``least_letters`` letters that stand at ``least_places`` places or more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for one in batch.column(0):
                if one.is_valid:
                    found.update(_WORD.findall(one.as_buffer().to_pybytes().translate(_LOWER).decode()))
            kept = [(word, n) for word, n in found.items() if len(word) >= least_letters]
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in kept], pa.string()),
                                              pa.array([x[1] for x in kept], pa.int64())], ["word", "n"])

    return docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")) \
        .where(F.col("n") >= least_places)


class _Letters(NamedTuple):
    """Letters of several words, one byte each, with the first and the length of each word."""

    codes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def _letters(words: pa.Array) -> _Letters:
    texts = words.to_pylist()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    return _Letters(np.frombuffer("".join(texts).encode("latin-1"), np.uint8), np.cumsum(sizes) - sizes, sizes)


def letter_counts(words: pa.Array) -> np.ndarray:
    """The count vector of each word, four bits a level; higher counts stay at 15, which keeps neighbours in reach."""
    found = _letters(words)
    level = np.full(256, _LEVELS - 1)
    for k, group in enumerate(GROUPS):
        level[list(group.encode())] = k
    row = np.repeat(np.arange(len(found.sizes)), found.sizes)
    counts = np.bincount(row * _LEVELS + level[found.codes], minlength=len(found.sizes) * _LEVELS).reshape(-1, _LEVELS)
    out = np.zeros(len(found.sizes), np.uint64)
    for k in range(_LEVELS):
        out |= np.minimum(counts[:, k], _MOST_COUNT).astype(np.uint64) << _shift(k)
    return out


def _steps(vectors: np.ndarray, state: int, level: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(new state, which rows, count at ``level``) of the branches that the budget left in ``state`` allows."""
    own = (vectors >> _shift(level)) & np.uint64(_MOST_COUNT)
    every = np.arange(len(vectors))
    yield state, every, own
    if state == _EQUAL:
        rows = every[own < _MOST_COUNT]
        yield _MORE, rows, own[rows] + np.uint64(1)
    if state == _MORE:
        rows = every[own > 0]
        yield _BOTH, rows, own[rows] - np.uint64(1)


def _deal(batches: Iterator[pa.RecordBatch], parts: dict[int, int]) -> Iterator[pa.RecordBatch]:
    """Each word once as part of the trie (state -1), and once per part of each subtree that its search enters."""
    for batch in batches:
        vectors = letter_counts(batch.column(0))
        cells = (vectors >> _shift(SPLIT_LEVELS - 1)).astype(np.int64)
        of = np.array([parts[c] for c in cells.tolist()], np.int64)
        rows = [np.arange(len(vectors))]
        out = [(cells, (vectors % np.maximum(of, 1).astype(np.uint64)).astype(np.int64), np.full(len(vectors), -1))]
        reached = [(_EQUAL, rows[0], np.zeros(len(vectors), np.uint64))]
        for level in range(SPLIT_LEVELS):
            reached = [(new, at[some], (prefix[some] << np.uint64(_BITS)) | count) for state, at, prefix in reached
                       for new, some, count in _steps(vectors[at], state, level)]
        for state, at, prefix in reached:
            n = np.array([parts.get(c, 0) for c in prefix.tolist()], np.int64)
            rows.append(np.repeat(at, n))
            out.append((np.repeat(prefix.astype(np.int64), n), np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n),
                        np.full(n.sum(), state)))
        taken = pa.array(np.concatenate(rows))
        cell, part, state = (np.concatenate(x) for x in zip(*out, strict=True))
        whole = pa.RecordBatch.from_arrays(
            [pa.array(cell), pa.array(part), pa.array(state.astype(np.int32)), pa.array(vectors.view(np.int64)).take(taken),
             batch.column(0).take(taken), batch.column(1).take(taken)], ["cell", "part", "state", "vector", "word", "n"])
        for k in range(0, len(whole), _BLOCK):
            yield whole.slice(k, _BLOCK)


class _Subtree:
    """The words of one part of a subtree in the order of their vectors."""

    def __init__(self, rows: pa.Table, edge: int):
        vectors = rows["vector"].to_numpy().view(np.uint64)
        self.rows = rows.take(pa.array(np.argsort(vectors, kind="stable")))
        ordered = np.sort(vectors)
        self.leaves, self.first = np.unique(ordered, return_index=True)
        self.first = np.append(self.first, len(ordered))
        self.letters, self.edge = _letters(self.rows["word"].combine_chunks()), edge
        self.heads, self.tails = _ends(self.letters, edge)

    def search(self, vectors: np.ndarray, state: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """(queries, leaves, whether the vectors are equal) within the budget, depth first in blocks of queries."""
        top = _shift(SPLIT_LEVELS - 1)
        prefix = (self.leaves[:1] >> top) << top
        stack = [(SPLIT_LEVELS, state, np.arange(len(vectors)), np.repeat(prefix, len(vectors)))]
        while stack:
            level, state, at, prefix = stack.pop()
            if state == _BOTH or level == _LEVELS:
                # Nothing is left to spend, so the rest of the vector must be equal.
                rest = np.uint64((1 << (_BITS * (_LEVELS - level))) - 1)
                leaf, found = self._node(prefix | (vectors[at] & rest), np.uint64(0))
                yield at[found], leaf[found], state == _EQUAL
                continue
            for new, some, count in _steps(vectors[at], state, level):
                child = prefix[some] | (count << _shift(level))
                found = self._node(child, _shift(level))[1]
                if found.any():
                    stack.append((level + 1, new, at[some][found], child[found]))

    def _node(self, prefix: np.ndarray, shift: np.uint64) -> tuple[np.ndarray, np.ndarray]:
        """The first leaf at or after each prefix, and whether it lies under it."""
        leaf = np.minimum(np.searchsorted(self.leaves, prefix), len(self.leaves) - 1)
        return leaf, (self.leaves[leaf] >> shift) == (prefix >> shift)


def _ends(letters: _Letters, edge: int) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last ``edge`` letters of each word as numbers."""
    heads, tails = np.zeros((2, len(letters.sizes)), np.int64)
    for k in range(edge):
        heads = heads * 256 + letters.codes[letters.starts + k]
        tails = tails * 256 + letters.codes[letters.starts + letters.sizes - edge + k]
    return heads, tails


def _shared(a: _Letters, x: np.ndarray, b: _Letters, y: np.ndarray, from_end: bool) -> np.ndarray:
    """How many letters words x of a and y of b share at their start, or at their end."""
    out, shorter = np.zeros(len(x), np.int64), np.minimum(a.sizes[x], b.sizes[y])
    step = -1 if from_end else 1
    left = a.starts[x] + (a.sizes[x] - 1 if from_end else 0)
    right = b.starts[y] + (b.sizes[y] - 1 if from_end else 0)
    active, k = np.flatnonzero(shorter > 0), 0
    while len(active):
        active = active[a.codes[left[active] + step * k] == b.codes[right[active] + step * k]]
        k += 1
        out[active] = k
        active = active[shorter[active] > k]
    return out


def _near(queries: pa.Table, subtree: _Subtree, state: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the queries and of the trie's words that are one letter apart."""
    letters = _letters(queries["word"].combine_chunks())
    heads, tails = _ends(letters, subtree.edge)
    for at, leaf, equal in subtree.search(queries["vector"].to_numpy().view(np.uint64), state):
        size = np.diff(subtree.first)[leaf]
        total = np.cumsum(size)
        start = 0
        while start < len(at):
            before = total[start] - size[start]
            end = max(start + 1, int(np.searchsorted(total, before + _PAIRS, "right")))
            n = size[start:end]
            x = np.repeat(at[start:end], n)
            y = np.arange(len(x)) - np.repeat(np.cumsum(n) - n - subtree.first[leaf[start:end]], n)
            # One changed letter leaves the first letters or the last ones as they are.
            maybe = (heads[x] == subtree.heads[y]) | (tails[x] == subtree.tails[y])
            x, y = x[maybe], y[maybe]
            longer = np.maximum(letters.sizes[x], subtree.letters.sizes[y])
            maybe = longer - np.minimum(letters.sizes[x], subtree.letters.sizes[y]) <= 1
            x, y, longer = x[maybe], y[maybe], longer[maybe]
            shared = _shared(letters, x, subtree.letters, y, False)
            some = shared < longer
            x, y, longer, shared = x[some], y[some], longer[some], shared[some]
            close = shared + _shared(letters, x, subtree.letters, y, True) >= longer - 1
            x, y = x[close], y[close]
            if equal and len(x):
                once = np.array(queries["word"].take(pa.array(x)).to_pylist(), object) \
                    < np.array(subtree.rows["word"].take(pa.array(y)).to_pylist(), object)
                x, y = x[once.astype(bool)], y[once.astype(bool)]
            yield x, y
            start = end


def _search(batches: Iterator[pa.RecordBatch], edge: int) -> Iterator[pa.RecordBatch]:
    """(word, near, near_n) in both directions, from rows sorted by subtree part and state."""
    place, waiting, subtree, state, size = None, [], None, -1, 0

    def flush() -> Iterator[pa.RecordBatch]:
        nonlocal subtree
        if not waiting:
            return
        rows = pa.Table.from_batches(waiting).combine_chunks()
        waiting.clear()
        if state == -1:
            subtree = _Subtree(rows, edge)
            return
        for x, y in _near(rows, subtree, state):
            own, other = rows.take(pa.array(x)), subtree.rows.take(pa.array(y))
            for a, b in ((own, other), (other, own)):
                yield from pa.table({"word": a["word"], "near": b["word"], "near_n": b["n"]}).to_batches(_BLOCK)

    for batch in batches:
        keys = [batch.column(k).to_numpy() for k in range(3)]
        change = np.flatnonzero(np.any([k[1:] != k[:-1] for k in keys], axis=0)) + 1
        for a, b in zip([0, *change.tolist()], [*change.tolist(), len(batch)], strict=True):
            if a == b:
                continue
            here = tuple(int(k[a]) for k in keys)
            if place != here or (here[2] >= 0 and size > _BLOCK):
                yield from flush()
                if place is None or place[:2] != here[:2]:
                    subtree = None
                place, state, size = here, here[2], 0
            if state == -1 or subtree is not None:
                waiting.append(batch.slice(a, b - a))
                size += b - a
    yield from flush()


def near_words(words: DataFrame, least_letters: int = LEAST_LETTERS, most_words: int = MOST_WORDS) -> DataFrame:
    """(word, near, near_n) of all pairs of ``words`` (word, n) that are one letter apart, in both directions."""
    def cells(column: pa.Array) -> pa.Array:
        return pa.array((letter_counts(column) >> _shift(SPLIT_LEVELS - 1)).astype(np.int64))

    # There are 16^3 subtrees at most.
    sizes = words.groupBy(F.arrow_udf(cells, "long")("word").alias("cell")).count().toArrow().to_pydict()
    parts = {cell: -(-n // most_words) for cell, n in zip(sizes["cell"], sizes["count"], strict=True)}
    dealt = words.select("word", "n").mapInArrow(
        lambda b: _deal(b, parts), "cell long, part long, state int, vector long, word string, n long")
    edge = min(4, (least_letters - 1) // 2)
    return dealt.repartition("cell", "part").sortWithinPartitions("cell", "part", "state").mapInArrow(
        lambda b: _search(b, edge), "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of each word lead in the end.  Each round doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.toDF("_word", "_root")
        joined = roots.join(further, F.col("root") == F.col("_word"), "left")
        if joined.where("_root is not null").isEmpty():
            return roots
        roots = stored(joined.select("word", F.coalesce("_root", "root").alias("root")), "roots")


def spelling_variants(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS,
                      least_places: int = LEAST_PLACES, times_more: int = TIMES_MORE, most_words: int = MOST_WORDS) -> DataFrame:
    """Every word with the more usual word that it is a variant of, if there is one.

    ``form`` is the most frequent of the ``n_near`` words one letter apart (the
    first in order of code points, if several are), provided that it has at
    least ``times_more`` times as many places; ``root`` is where following the
    forms ends, the word itself if it has none.
    """
    words = stored(word_counts(docs, text, least_letters, least_places), "words")
    near = near_words(words, least_letters, most_words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = F.expr(f"-best.less >= cast({times_more} as decimal(10, 0)) * n")
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "forms")
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
