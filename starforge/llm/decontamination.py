"""Benchmark passages inside training documents, found through a positional inverted index.

The corpus is cut into segments of whole documents.  Each segment stores, for
every word that some benchmark item uses, the ascending list of its places
(the segment's postings), in one row of a Parquet table in shared storage, so
building the index shuffles nothing and a lost task is simply read again.
A benchmark item is looked up window by window: the places of the window's
rarest word (counted over the whole corpus) give candidate starts, which are
intersected with the offset-adjusted places of its other words, rarest first.

The benchmark is searched in blocks of whole items, of about ``most_item_words``
words each.  A block is sent to every task and looked up in the same stored
postings; what several blocks find in a document is then put together.  Only the
distinct words of the whole benchmark are held at once.

NULL and empty texts have no words and match nothing.  Repeated documents are
judged alike.  Items that repeat an id count as one item; a NULL id is kept as
a NULL in ``items``.  An empty corpus or benchmark gives no matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_dir
from . import words as w

WINDOW = 10
MOST_ITEM_WORDS = 1_000_000
MOST_CANDIDATES = 1 << 20


class Windows:
    """Windows of benchmark items: term numbers, their order from rarest to most common, and the item of each."""

    def __init__(self, ids: list, texts: list, width: int, vocabulary: np.ndarray):
        found = w.words(pa.array(texts, pa.string()))
        self.ids = ids
        self.vocabulary = vocabulary
        terms = np.searchsorted(vocabulary, found.hashes)
        counts = found.counts()
        made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
        first = np.concatenate([[0], np.cumsum(made)])
        start = np.arange(first[-1]) - np.repeat(first[:-1] - found.bounds[:-1], made)
        self.item = np.repeat(np.arange(len(ids), dtype=np.int32), made)
        self.length = np.repeat(np.minimum(counts, width), made).astype(np.int32)
        place = np.arange(width)
        self.terms = np.where(place < self.length[:, None],
                              np.append(terms, 0)[np.minimum(start[:, None] + place, len(terms))], -1).astype(np.int32)
        self.order = np.tile(place.astype(np.int8), (len(start), 1))

    def rarest_first(self, frequency: np.ndarray) -> None:
        """Order each window's words by how often the corpus has them."""
        often = np.where(self.terms >= 0, np.append(frequency, 0)[self.terms], np.iinfo(np.int64).max)
        self.order = np.argsort(often, axis=1, kind="stable").astype(np.int8)


def _item_blocks(items: DataFrame, most_chars: int) -> Iterator[tuple[list, list]]:
    """Ids and texts of consecutive items: up to ``most_chars`` characters, or one longer item."""
    ids, texts, size = [], [], 0
    for name, text in items.toLocalIterator():
        if ids and size + len(text or "") > most_chars:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(name)
        texts.append(text)
        size += len(text or "")
    yield ids, texts


def _index_segments(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 40
    for batch in batches:
        for row, texts in w.row_groups(batch.column(0)):
            found = w.words(texts)
            term = np.searchsorted(vocabulary, found.hashes)
            known = np.append(vocabulary, 0)[term] == found.hashes if len(vocabulary) else np.zeros(len(term), bool)
            place = np.flatnonzero(known).astype(np.int32)
            term = term[known]
            order = np.argsort(term, kind="stable")
            present, counts = np.unique(term, return_counts=True)
            columns = [pa.array([found.bounds.astype(np.int32).tobytes()], pa.binary()),
                       pa.array([present.astype(np.int32)], pa.list_(pa.int32())),
                       pa.array([counts.astype(np.int32)], pa.list_(pa.int32())),
                       pa.array([place[order].tobytes()], pa.binary())]
            numbers = pa.array(np.arange(number, number + len(texts)))
            number += len(texts)
            for own in (numbers, *(batch.column(k).slice(row, len(texts)) for k in range(1, batch.num_columns))):
                columns.append(pa.ListArray.from_arrays(pa.array([0, len(texts)], pa.int32()), own))
            yield pa.RecordBatch.from_arrays(columns, [f"c{k}" for k in range(len(columns))])


class _Postings:
    """One segment's postings, ready for intersection."""

    def __init__(self, bounds: bytes, terms: np.ndarray, counts: np.ndarray, places: bytes, n_terms: int):
        self.bounds = np.frombuffer(bounds, np.int32).astype(np.int64)
        self.places = np.frombuffer(places, np.int32).astype(np.int64)
        per_term = np.zeros(n_terms + 1, np.int64)
        per_term[terms + 1] = counts
        self.first = np.cumsum(per_term)
        self.n = int(self.bounds[-1])
        term_of = np.repeat(terms.astype(np.int64), counts)
        self.key = term_of * (self.n + 1) + self.places
        self.term_at = np.full(self.n + 1, -2, np.int32)
        self.term_at[self.places] = term_of

    def has(self, term: np.ndarray, place: np.ndarray, slack: int) -> np.ndarray:
        """Whether each term stands at the given place, or up to ``slack`` words from it."""
        if not slack:
            return self.term_at[np.clip(place, 0, self.n)] == term
        low = np.clip(place - slack, 0, self.n)
        at = np.searchsorted(self.key, term * (self.n + 1) + low)
        return np.append(self.key, np.iinfo(np.int64).max)[at] <= term * (self.n + 1) + np.minimum(place + slack, self.n)


def _occurrences(seg: _Postings, win: Windows, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """(window, start) of each window whose words all stand in one document, each within ``slack`` of its place."""
    rarest = win.order[:, 0].astype(np.int64)
    anchor = win.terms[np.arange(len(rarest)), rarest] if len(rarest) else np.zeros(0, np.int32)
    many = seg.first[anchor + 1] - seg.first[anchor]
    live = np.flatnonzero(many)
    total = np.concatenate([[0], np.cumsum(many[live])])
    out_w, out_s = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    done = 0
    while done < len(live):
        upto = max(done + 1, int(np.searchsorted(total, total[done] + MOST_CANDIDATES, "right")) - 1)
        part = live[done:upto]
        window = np.repeat(part, many[part])
        nth = np.arange(len(window)) - np.repeat(total[done:upto] - total[done], many[part])
        start = seg.places[seg.first[anchor[window]] + nth] - rarest[window]
        doc = np.searchsorted(seg.bounds, np.clip(start, 0, None), "right") - 1
        inside = (start >= 0) & (start + win.length[window] <= np.append(seg.bounds, seg.n)[doc + 1])
        window, start = window[inside], start[inside]
        for k in range(1, win.terms.shape[1]):
            place = win.order[window, k].astype(np.int64)
            term = win.terms[window, place].astype(np.int64)
            keep = (term < 0) | seg.has(term, start + place, slack)
            window, start = window[keep], start[keep]
        out_w.append(window)
        out_s.append(start)
        done = upto
    return np.concatenate(out_w), np.concatenate(out_s)


def _phrases(window: np.ndarray, start: np.ndarray, win: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping windows of one item joined into (item, start, end) phrases, by item and start."""
    order = np.lexsort((start, win.item[window]))
    item, start, end = win.item[window][order], start[order], (start + win.length[window])[order]
    if not len(item):
        return item, start, end
    # Windows of one item have one length, so ends ascend with starts.
    new = np.concatenate([[True], (item[1:] != item[:-1]) | (start[1:] > end[:-1])])
    first = np.flatnonzero(new)
    return item[first], start[first], end[np.append(first[1:], len(item)) - 1]


def _match_segments(batches: Iterator[pa.RecordBatch], win: Windows, slack: int | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            bounds, terms, counts, places = (batch.column(k)[row] for k in range(4))
            seg = _Postings(bounds.as_py(), terms.values.to_numpy(), counts.values.to_numpy(), places.as_py(),
                            len(win.vocabulary))
            exact = _occurrences(seg, win, 0)
            found = [(*_phrases(*exact, win), True)]
            cover = np.zeros(seg.n + 1, np.int64)
            np.add.at(cover, found[0][1], 1)
            np.add.at(cover, found[0][2], -1)
            hit = np.concatenate([[0], np.cumsum(np.cumsum(cover[:-1]) > 0)])
            if slack:
                window, start = _occurrences(seg, win, slack)
                known = np.isin(window * (seg.n + 1) + start, exact[0] * (seg.n + 1) + exact[1])
                found.append((*_phrases(window[~known], start[~known], win), False))
            item, start, end = (np.concatenate([f[k] for f in found]) for k in range(3))
            is_exact = np.concatenate([np.full(len(f[0]), f[3]) for f in found])
            doc = np.searchsorted(seg.bounds, start, "right") - 1
            order = np.lexsort((item, start, doc))
            item, start, end, is_exact, doc = item[order], start[order], end[order], is_exact[order], doc[order]
            phrases = pa.StructArray.from_arrays(
                [pa.array([win.ids[k] for k in item], pa.string()), pa.array(start - seg.bounds[doc]),
                 pa.array(end - start), pa.array(is_exact)], ["item_id", "start", "length", "exact"])
            at = pa.array(np.searchsorted(doc, np.arange(len(seg.bounds))), pa.int32())
            own = [batch.column(k)[row].values for k in range(4, batch.num_columns)]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(np.diff(seg.bounds)), pa.array(hit[seg.bounds[1:]] - hit[seg.bounds[:-1]]),
                 pa.ListArray.from_arrays(at, phrases)],
                [f"c{k}" for k in range(len(own) + 3)])


def _put_together(found: list[DataFrame]) -> DataFrame:
    """The rows of the first result with the phrases of all, and the words inside any exact phrase counted anew."""
    phrases = found[0].select("row", "phrases")
    for other in found[1:]:
        phrases = phrases.union(other.select("row", "phrases"))
    merged = (phrases.where(F.size("phrases") > 0).groupBy("row").agg(F.flatten(F.collect_list("phrases")).alias("p"))
              .select("row", F.expr("array_sort(transform(p, x -> struct(x.start, x.length, x.item_id, x.exact)))").alias("p"))
              .select("row", F.expr("transform(p, x -> struct(x.item_id, x.start, x.length, x.exact))").alias("_phrases"),
                      F.expr("""aggregate(filter(p, x -> x.exact), struct(0L as upto, 0L as n), (a, x) -> struct(
                                    greatest(a.upto, x.start + x.length) as upto,
                                    a.n + greatest(0L, x.start + x.length - greatest(a.upto, x.start)) as n), a -> a.n)""")
                      .alias("_hit")))
    return (found[0].join(merged, "row", "left").withColumn("n_hit", F.coalesce("_hit", F.lit(0).cast("long")))
            .withColumn("phrases", F.coalesce("_phrases", "phrases")).drop("_hit", "_phrases"))


def find_benchmark_passages(docs: DataFrame, items: DataFrame, keys: list[str], text: str = "text",
                            item_id: str = "item_id", item_text: str = "text", width: int = WINDOW,
                            slack: int | None = 2, most_item_words: int = MOST_ITEM_WORDS) -> DataFrame:
    """Per document row: its ``keys``, n_words, n_hit and the matched ``phrases``.

    A window is ``width`` consecutive words of an item, or the whole of a
    shorter item.  ``phrases`` lists (item_id, start, length, exact): exact
    phrases are runs of windows that stand in the document word for word, and
    ``n_hit`` counts the words inside them.  The others are proximity matches:
    every word of a window stands within ``slack`` words of its place (None
    skips them).  Columns other than keys and text are ignored.
    """
    spark = docs.sparkSession
    some = items.select(F.col(item_id).cast("string"), F.col(item_text))
    vocabulary, n_blocks = np.zeros(0, np.uint64), 0
    for _, texts in _item_blocks(some, 8 * most_item_words):
        vocabulary = np.union1d(vocabulary, w.words(pa.array(texts, pa.string())).hashes)
        n_blocks += 1
    types = dict(docs.dtypes)
    listed = "".join(f", k{n} array<{types[k]}>" for n, k in enumerate(keys))
    path = scratch_dir(spark, "postings")
    (docs.select(text, *keys)
     .mapInArrow(lambda b: _index_segments(b, vocabulary),
                 f"bounds binary, terms array<int>, counts array<int>, places binary, row array<long>{listed}")
     .write.parquet(path))
    index = spark.read.parquet(path)
    frequency = np.zeros(len(vocabulary), np.int64)
    counted = (index.select(F.explode(F.arrays_zip("terms", "counts")).alias("x"))
               .groupBy("x.terms").agg(F.sum("x.counts").alias("n")).toArrow())
    frequency[counted.column(0).to_numpy()] = counted.column(1).to_numpy()
    shown = "".join(f"k{n} {types[k]}, " for n, k in enumerate(keys))

    def search(ids: list, texts: list) -> DataFrame:
        win = Windows(ids, texts, width, vocabulary)
        win.rarest_first(frequency)
        return index.mapInArrow(lambda b: _match_segments(b, win, slack),
                                f"row long, {shown}n_words long, n_hit long, phrases array<struct<item_id string, "
                                "start long, length long, exact boolean>>")

    found = []
    for ids, texts in _item_blocks(some, 8 * most_item_words):
        part = search(ids, texts)
        if n_blocks > 1:
            path = scratch_dir(spark, "benchmark_phrases")
            (part.where(F.size("phrases") > 0) if found else part).write.parquet(path)
            part = spark.read.parquet(path)
        found.append(part)
    whole = _put_together(found) if len(found) > 1 else found[0]
    return whole.drop("row").withColumnsRenamed({f"k{n}": k for n, k in enumerate(keys)})


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: how many of its words stand in benchmark passages, and a digest of the items they come from.

    ``items_sha256`` hashes the comma-joined ids of the items found word for
    word, sorted as strings.
    """
    found = find_benchmark_passages(docs, items, ["doc_id"])
    ids = F.array_sort(F.array_distinct(F.transform(F.filter("phrases", lambda p: p.exact), lambda p: p.item_id)))
    near = F.size(F.filter("phrases", lambda p: ~p.exact)).cast("long")
    return (found.withColumn("ids", ids)
            .select("doc_id", "n_words", "n_hit", F.size("ids").cast("long").alias("n_items"),
                    F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated"), near.alias("n_near")))


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """Documents without any benchmark passage, with all their columns.

    The verdict depends on the text alone, so rows are matched by two hashes
    of it; a NULL text is always kept.
    """
    marks = [F.xxhash64(text).alias("_mark"), F.xxhash64(F.lit(1), text).alias("_second")]
    bad = (find_benchmark_passages(docs.select(text, *marks), items, ["_mark", "_second"], text=text, slack=None)
           .where("n_hit > 0").select("_mark", "_second").distinct())
    return docs.select(F.struct(*docs.columns).alias("row"), *marks).join(bad, ["_mark", "_second"], "left_anti").select("row.*")
