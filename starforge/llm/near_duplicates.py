"""Groups of near-duplicate texts: an exact Jaccard join on word shingles, without comparing all pairs.

Two texts are linked when their sets of five-word shingles have a Jaccard
similarity of at least 75 %.  Then, in any fixed order of all shingles, the two
sets share one among their first n - ceil(0.75 n) + 1.  A pair is compared in
full only if it passes this test under three different orders:

1. by hash, with common shingles last.  Every shingle that is taken beyond those
   first ones must add another shared one, so 8 % more are taken: a text with
   fewer than 1 + 0.08 n of them in other texts has no partner at all;
2. shingles of a single remaining text first, common ones last, by a second hash.
   Texts are candidates if they share one of these first shingles;
3. as the second, by a third hash, tested on each candidate pair.

Linked texts need not be compared with each other again, since only the groups
count.  First every shingle compares one of its texts with the others, which
joins most copies at about one comparison a text.  Where a shingle still has
texts of different groups, these are packed into blocks, and blocks of different
groups are compared as a whole, so that every link that matters is found without
a row for each pair of texts.

Words are runs of visible characters with A-Z lower-cased.  A text of fewer
words is one shingle; NULL texts and texts without words have none and form
groups of their own.  Equal texts are one node, so repeated rows cost nothing.
A row without an id takes part, but a group is named by its smallest id.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import component_labels
from ..session import scratch_dir, shuffles_freed
from . import words as w
from .sieve import make_sieve, passes

WIDTH = 5
PERCENT = 75
MORE_PERCENT = 8
SLOTS = 1 << 20
BLOCKS = 64
BLOCK_SHINGLES = 1 << 15
_TO_SLOT = np.uint64(44)
_SECOND, _THIRD = np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25)


def _sets(texts: pa.Array, width: int) -> w.Words:
    return w.distinct(w.shingles(w.words(texts, w.VISIBLE), width))


def _first(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """How many shingles of a set of n must hold one of any partner's."""
    return n - -(-percent * n // 100) + 1


def _leading(own: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of one set in the first order."""
    late = common[own >> _TO_SLOT]
    ordered = np.concatenate([own[~late], own[late]]) if late.any() else own
    return ordered[:_first(len(own), percent) + len(own) * MORE_PERCENT // 100] if len(own) else own


def _common_slots(texts: DataFrame, width: int) -> np.ndarray:
    """Which of 2^20 slots of the hash range hold a shingle that many texts share, by counts over all texts.

    A slot counts as common when it holds clearly more shingles than chance
    puts there.  The tables of the tasks are added up block by block.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for _, part in w.row_groups(batch.column(0)):
                found = w.shingles(w.words(part, w.VISIBLE), width).hashes
                total += np.bincount((found >> _TO_SLOT).astype(np.int64), minlength=SLOTS)
        for block, counts in enumerate(total.reshape(BLOCKS, -1)):
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([counts.tobytes()])], ["block", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.int64) for x in table["counts"])
        return pa.table({"block": table["block"][:1], "counts": pa.array([total.tobytes()])})

    shape = "block long, counts binary"
    parts = texts.mapInArrow(count, shape)
    # In two steps, so that no task gets the tables of all tasks.
    once = parts.groupBy("block", F.pmod(F.xxhash64("counts"), F.lit(BLOCKS))).applyInArrow(add, shape)
    rows = once.groupBy("block").applyInArrow(add, shape).toArrow()
    total = np.zeros((BLOCKS, SLOTS // BLOCKS), np.int64)
    for block, counts in zip(rows["block"].to_pylist(), rows["counts"], strict=True):
        total[block] = np.frombuffer(counts.as_py(), np.int64)
    usual = float(np.median(total))
    return total.ravel() > usual + 5 * np.sqrt(usual) + 5


def _longs(rows: list[np.ndarray]) -> pa.Array:
    bounds = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    values = np.concatenate(rows).view(np.int64) if rows else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))


def _describe(docs: DataFrame, doc_id: str, text: str, width: int, percent: int, common: np.ndarray) -> DataFrame:
    """Stored table of id, mark (a hash of the text), n, node (equal for equal sets) and the leading shingles."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in w.row_groups(batch.column(2)):
                found = _sets(part, width)
                lead = [_leading(found.hashes[a:b], common, percent)
                        for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)]
                n = found.counts()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(part)), batch.column(1).slice(row, len(part)),
                     pa.array(n.astype(np.int64)), pa.array(_nodes(found), mask=n == 0), _longs(lead)],
                    ["doc_id", "mark", "n", "node", "lead"])

    path = scratch_dir(docs.sparkSession, "leading_shingles")
    docs.select(doc_id, F.xxhash64(text), text).mapInArrow(
        describe, f"doc_id {dict(docs.dtypes)[doc_id]}, mark long, n long, node long, lead array<long>").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _nodes(found: w.Words) -> np.ndarray:
    """A hash of each row's set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(w.mix(found.hashes * _SECOND))])
    return w.mix(total[found.bounds[1:]] - total[found.bounds[:-1]] + found.counts().astype(np.uint64)).view(np.int64)


def _shared(postings: DataFrame) -> DataFrame:
    """Stored table of the shingles ``s`` that stand at several nodes."""
    path = scratch_dir(postings.sparkSession, "shared_shingles")
    (postings.groupBy("s").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a < b").select("s")
     .write.parquet(path))
    return postings.sparkSession.read.parquet(path)


def _shingle_sets(docs: DataFrame, text: str, described: DataFrame, width: int) -> DataFrame:
    """Stored table of node, n and all shingles of the texts that share enough leading shingles with others."""
    shared = _shared(described.select("node", F.explode("lead").alias("s")))
    sieve = make_sieve(shared, "s")

    def sift(lead: pa.Array) -> pa.Array:
        bounds, values = lead.offsets.to_numpy(), lead.values.to_numpy().view(np.uint64)
        keep = np.concatenate([[0], np.cumsum(passes(sieve, values))])
        return pa.ListArray.from_arrays(pa.array(keep[bounds].astype(np.int32)), pa.array(values[np.diff(keep) > 0].view(np.int64)))

    partners = described.select("mark", "n", F.explode(F.arrow_udf(sift, "array<long>")("lead")).alias("s")) \
        .join(shared, "s", "left_semi").groupBy("mark", "n").agg(F.count("*").alias("found")) \
        .where(100 * (F.col("found") - 1) >= MORE_PERCENT * F.col("n") - 99)
    marks = make_sieve(partners, "mark")

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            some = batch.filter(pa.array(passes(marks, batch.column(0).to_numpy().view(np.uint64))))
            for _, part in w.row_groups(some.column(1)):
                found = _sets(part, width)
                kept = pa.ListArray.from_arrays(pa.array(found.bounds.astype(np.int32)), pa.array(found.hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(_nodes(found)), pa.array(found.counts().astype(np.int64)), kept],
                                                 ["node", "n", "shingles"])

    path = scratch_dir(docs.sparkSession, "shingles")
    docs.where(F.col(text).isNotNull()).select(F.xxhash64(text), text) \
        .mapInArrow(shingle, "node long, n long, shingles array<long>").write.parquet(path)
    return docs.sparkSession.read.parquet(path).where("n > 0")


def _profiles(sets: DataFrame, percent: int, common: np.ndarray) -> DataFrame:
    """Stored table of the nodes that may have partners: n, room, and the shingles of theirs that other nodes have.

    The shingles stand in the second order, and the first ``room`` of them must hold one of any partner's.
    """
    sieve = make_sieve(_shared(sets.select("node", F.explode("shingles").alias("s"))), "s")

    def profile(shingles: pa.Array) -> pa.Array:
        bounds, values = shingles.offsets.to_numpy(), shingles.values.to_numpy().view(np.uint64)
        kept, room = [], []
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            own = values[a:b][passes(sieve, values[a:b])]
            room.append(max(0, _first(int(b - a), percent) - (int(b - a) - len(own))))
            kept.append(own[np.lexsort((w.mix(own * _SECOND), common[own >> _TO_SLOT]))] if room[-1] else own[:0])
        return pa.StructArray.from_arrays([pa.array(room, pa.int32()), _longs(kept)], ["room", "shingles"])

    made = sets.select("node", "n", F.arrow_udf(profile, "struct<room int, shingles array<long>>")("shingles").alias("p"))
    path = scratch_dir(sets.sparkSession, "profiles")
    made.where("p.room > 0").groupBy("node").agg(F.first("n").alias("n"), F.first("p").alias("p")) \
        .select("node", "n", "p.*").write.parquet(path)
    return sets.sparkSession.read.parquet(path)


def _linked(percent: int) -> Column:
    """Whether two profiles pass the third order and then the exact comparison."""
    def compare(n: pa.Array, room: pa.Array, own: pa.Array, n2: pa.Array, room2: pa.Array, other: pa.Array) -> pa.Array:
        out = np.zeros(len(n), bool)
        sizes = [x.to_numpy() for x in (n, room, n2, room2)]
        for k, (size, first, size2, first2) in enumerate(zip(*sizes, strict=True)):
            a, b = own[k].values.to_numpy().view(np.uint64), other[k].values.to_numpy().view(np.uint64)
            third = [np.sort(w.mix(x * _THIRD))[:r] for x, r in ((a, first), (b, first2))]
            if len(np.intersect1d(*third, assume_unique=True)):
                both = len(np.intersect1d(a, b, assume_unique=True))
                out[k] = 100 * both >= percent * (size + size2 - both)
        return pa.array(out)

    return F.arrow_udf(compare, "boolean")("n", "room", "shingles", "n2", "room2", "shingles2")


class _Block(NamedTuple):
    """Texts of one block: component, n and the shingles of each, and which of these lead in the two orders."""

    component: np.ndarray
    n: np.ndarray
    shingles: np.ndarray
    bounds: np.ndarray
    leads: tuple[np.ndarray, np.ndarray]


def _unpack(texts: pa.ListScalar) -> _Block:
    component, n, room, sets = texts.values.flatten()
    lengths = sets.value_lengths().to_numpy()
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    shingles = sets.flatten().to_numpy().view(np.uint64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    leads_second = np.arange(len(shingles)) - bounds[row] < room.to_numpy()[row]
    leads_third = np.empty(len(shingles), bool)
    leads_third[np.lexsort((w.mix(shingles * _THIRD), row))] = leads_second
    return _Block(component.to_numpy(), n.to_numpy(), shingles, bounds, (leads_second, leads_third))


def _joined(left: _Block, right: _Block, percent: int) -> list[tuple[int, int]]:
    """Pairs of components that links between the texts of two blocks join, without redundant ones."""
    codes = np.unique(np.concatenate([left.shingles, right.shingles]), return_inverse=True)[1]
    ours, theirs = codes[:len(left.shingles)], codes[len(left.shingles):]
    names, label = np.unique(np.concatenate([left.component, right.component]), return_inverse=True)
    own, other = label[:len(left.n)], label[len(left.n):]
    root, starts, found = np.arange(len(names)), right.bounds[:-1], []

    def in_common(row: int, lead: int | None) -> np.ndarray:
        a, b = left.bounds[row:row + 2]
        marked = np.zeros(len(codes), bool)
        marked[ours[a:b] if lead is None else ours[a:b][left.leads[lead][a:b]]] = True
        hit = marked[theirs] if lead is None else marked[theirs] & right.leads[lead]
        return np.add.reduceat(hit, starts, dtype=np.int64)

    for row, size in enumerate(left.n):
        # Two sets have no more in common than either has in common with all others.
        most = np.minimum(np.diff(right.bounds), left.bounds[row + 1] - left.bounds[row])
        maybe = (root[other] != root[own[row]]) & (100 * most >= percent * (size + right.n - most))
        for lead in (0, 1):
            if maybe.any():
                maybe &= in_common(row, lead) > 0
        if maybe.any():
            both = in_common(row, None)
            for k in np.unique(root[other[maybe & (100 * both >= percent * (size + right.n - both))]]):
                found.append((int(names[root[own[row]]]), int(names[k])))
                root[root == k] = root[own[row]]
    return found


def _links_in_blocks(postings: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """(p, q): components joined by links among the texts of ``postings``, whose shingles travel in blocks.

    A block holds texts of one component or, for texts on their own, texts whose
    most common leading shingle is the same.  Blocks that share a leading shingle
    are compared, so a text is sent once per block and not once per candidate.
    """
    spark = profiles.sparkSession
    common = postings.groupBy(F.col("s").alias("_s")).agg(F.count("*").alias("k"))
    texts = postings.join(common, F.col("s") == F.col("_s")).groupBy(F.col("node").alias("_node"), "component") \
        .agg(F.max(F.struct("k", "s"))["s"].alias("top"))
    several = texts.groupBy(F.col("component").alias("one")).agg(F.count("*").alias("_k")).where("_k > 1").select("one")
    texts = texts.join(several, F.col("component") == F.col("one"), "left").join(profiles, F.col("_node") == F.col("node")) \
        .withColumn("home", F.struct("one", F.when(F.col("one").isNull(), F.col("top")).alias("top")))
    texts = _store(texts.select("node", "n", "room", "shingles", "component", "one", F.xxhash64("home").alias("home")), "texts")
    parts = texts.groupBy(F.col("home").alias("_home")) \
        .agg(F.ceil(F.sum(F.size("shingles")) / BLOCK_SHINGLES).alias("parts"))
    texts = texts.join(parts, F.col("home") == F.col("_home")) \
        .withColumn("block", F.xxhash64("home", F.pmod(F.xxhash64("node"), "parts")))
    blocks = _store(texts.groupBy("block").agg(F.collect_list(F.struct("component", "n", "room", "shingles")).alias("texts")), "blocks")
    places = _store(postings.select("s", F.col("node").alias("_node"))
                    .join(texts.select("node", "block", "one"), F.col("_node") == F.col("node"))
                    .select("s", "block", "one").distinct(), "places")
    others = places.toDF("_s", "block2", "one2")
    near = places.join(others, (F.col("s") == F.col("_s")) & (F.col("block") <= F.col("block2"))
                       & F.coalesce(F.col("one") != F.col("one2"), F.lit(True))).select("block", "block2").distinct() \
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "block", "block2")

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        links = [_joined(_unpack(a), _unpack(b), percent) for a, b in zip(left, right, strict=True)]
        return pa.array([[{"p": p, "q": q} for p, q in row] for row in links],
                        pa.list_(pa.struct([("p", pa.int64()), ("q", pa.int64())])))

    pairs = near.join(blocks, "block").join(blocks.toDF("block2", "texts2"), "block2")
    links = pairs.select(F.explode(F.arrow_udf(compare, "array<struct<p long, q long>>")("texts", "texts2")).alias("link"))
    return _store(links.select("link.*"), "links")


def _store(table: DataFrame, name: str) -> DataFrame:
    path = scratch_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _open(postings: DataFrame) -> DataFrame:
    """Stored postings of the shingles that stand in several components."""
    spread = postings.groupBy(F.col("s").alias("_s")).agg(F.min("component").alias("lo"), F.max("component").alias("hi")) \
        .where("lo < hi").select("_s")
    return _store(postings.join(spread, F.col("s") == F.col("_s"), "left_semi"), "postings")


def _groups(profiles: DataFrame, percent: int) -> DataFrame:
    """(node, component) of the nodes with links."""
    left = _open(profiles.select("node", "n", F.size("shingles").alias("c"),
                                 F.explode(F.slice("shingles", F.lit(1), F.col("room"))).alias("s"))
                 .withColumn("component", F.col("node")))
    chosen = left.groupBy(F.col("s").alias("_s")).agg(F.max(F.struct("node", "n", "c")).alias("x")) \
        .select("_s", F.col("x.node").alias("node2"), F.col("x.n").alias("n2"), F.col("x.c").alias("c2"))
    # Two sets have no more in common than either has in common with all others.
    most = F.least("c", "c2")
    pairs = left.join(chosen, (F.col("s") == F.col("_s")) & (F.col("node") != F.col("node2"))
                      & (100 * most >= percent * (F.col("n") + F.col("n2") - most))) \
        .select(F.least("node", "node2").alias("x"), F.greatest("node", "node2").alias("y")).distinct()
    other = profiles.select(F.col("node").alias("y"), F.col("n").alias("n2"), F.col("room").alias("room2"),
                            F.col("shingles").alias("shingles2"))
    links = pairs.join(profiles, F.col("x") == F.col("node")).join(other, "y").where(_linked(percent)).select("x", "y")
    labels = _store(component_labels(links, "x", "y"), "labels")
    named = labels.select(F.col("node").alias("_node"), F.col("component").alias("_to"))
    left = _open(left.join(named, F.col("node") == F.col("_node"), "left")
                 .select("node", "s", F.coalesce("_to", "component").alias("component")))
    if left.isEmpty():
        return labels
    merged = _store(component_labels(_links_in_blocks(left, profiles, percent), "p", "q"), "merged")
    renamed = merged.select(F.col("node").alias("_from"), F.col("component").alias("_to"))
    return labels.join(renamed, F.col("component") == F.col("_from"), "left") \
        .select("node", F.coalesce("_to", "component").alias("component")) \
        .union(merged.join(labels, "node", "left_anti").select("node", "component"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WIDTH,
                          percent: int = PERCENT) -> DataFrame:
    """Per document row: doc_id, n_shingles and component_id, the smallest id of its group.

    ``text_mark`` is a hash of the text, and ``group`` tells groups apart even
    where ids repeat; it is NULL for texts without words.
    """
    spark = docs.sparkSession
    with shuffles_freed(spark):
        common = _common_slots(docs.select(text), width)
        described = _describe(docs, doc_id, text, width, percent, common)
        profiles = _profiles(_shingle_sets(docs, text, described, width), percent, common)
        groups = _groups(profiles, percent).select(F.col("node").alias("_node"), "component")
        rows = described.select("doc_id", "n", "node", "mark")
        path = scratch_dir(spark, "groups")
        (rows.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
         .join(groups, F.col("node") == F.col("_node"), "left")
         .select("node", F.coalesce("component", "node").alias("group"), "least").write.parquet(path))
    nodes = spark.read.parquet(path)
    named = nodes.join(nodes.groupBy("group").agg(F.min("least").alias("component_id")), "group") \
        .select(F.col("node").alias("_node"), "group", "component_id")
    return rows.join(named, F.col("node") == F.col("_node"), "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        "group", F.col("mark").alias("text_mark"))


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the smallest id of each group, with all its columns; texts without words all stay.

    Of rows that repeat the id and text of such a document, one stays.
    """
    path = scratch_dir(docs.sparkSession, "members")
    (near_duplicate_groups(docs, doc_id, text).where(F.col("group").isNotNull())
     .groupBy("group", "doc_id", "text_mark").agg(F.count("*").alias("n")).write.parquet(path))
    members = docs.sparkSession.read.parquet(path)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_mark")
    first = members.groupBy(F.col("group").alias("_group")).agg(F.min(order).alias("_first"), F.sum("n").alias("_size")) \
        .where("_size > 1")
    marked = members.join(first, F.col("group") == F.col("_group")).where((order != F.col("_first")) | (F.col("n") > 1)) \
        .select(F.col("doc_id").alias("_id"), F.col("text_mark").alias("_mark"), (order == F.col("_first")).alias("_stays"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(doc_id).alias("_own_id"), F.xxhash64(text).alias("_own_mark"))
    joined = rows.join(marked, F.col("_own_id").eqNullSafe(F.col("_id")) & (F.col("_own_mark") == F.col("_mark")), "left")
    once = joined.where(F.col("_mark").isNull()).select("row.*")
    if marked.where("_stays").isEmpty():
        return once
    return once.union(joined.where("_stays").dropDuplicates(["_id", "_mark"]).select("row.*"))
