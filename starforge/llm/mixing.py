"""Mixing a corpus to target weights over a tree of domains, languages and sources.

The token budget flows down the tree by the weights of each node's children.  A
leaf can give its tokens at most ``most_epochs`` times; what it cannot give goes
to its siblings by their weights, and only what they cannot take either goes to
the relatives one level up, and so on.  Each leaf is then read in seeded
epochs: an epoch orders the leaf's documents by a hash of seed, epoch and
document, and the leaf's share is whole epochs plus the longest prefix of the
next one that stays within the budget.

The tree (one row per leaf, with its token count) is worked on the driver; the
documents never are.  The prefix ends are found from token sums over slices of
the hash order, so even a leaf with most of the corpus is never sorted in one
task.

NULL and empty texts have no tokens and are left out.  A NULL level value is a
node of its own.  Identical rows have the same place in the order and are taken
or left together.  Weights apply to the children that the data has; a child
without a weight has weight 1.  An empty corpus gives no rows.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import scratch_dir
from . import words as w

LEVELS = ("domain", "lang", "source")
BUDGET_SHARE = 0.6
MOST_EPOCHS = 4
SLICES = 1 << 12


def _fill(budget: float, limits: list[float], weights: list[float]) -> list[float]:
    """Split a budget by weight, never giving a part more than its limit while others can take it."""
    given = [0.0] * len(limits)
    open_ = [k for k, w in enumerate(weights) if w > 0 and limits[k] > 0]
    while open_ and budget > 1e-9:
        total = sum(weights[k] for k in open_)
        full = [k for k in open_ if budget * weights[k] / total >= limits[k]]
        if not full:
            for k in open_:
                given[k] = budget * weights[k] / total
            break
        for k in full:
            given[k] = limits[k]
        budget -= sum(limits[k] for k in full)
        open_ = [k for k in open_ if k not in set(full)]
    return given


def allot(leaves: Mapping[tuple, float], weights: Mapping[tuple, float], budget: float) -> dict[tuple, float]:
    """Budget of each leaf.

    ``leaves`` gives what each leaf (a path of node names) can supply, and
    ``weights`` the weight of a node by its path.  A node takes no more than
    its leaves can supply, so its shortage is shared among its own siblings
    before anything returns to its parent's.
    """
    children: dict = {}
    for path in leaves:
        children.setdefault(path[0], {})[path[1:]] = leaves[path]
    names = sorted(children, key=lambda n: (n is None, str(n)))
    supply = [sum(children[n].values()) for n in names]
    shares = _fill(budget, supply, [weights.get((n,), 1.0) for n in names])
    out = {}
    for name, share in zip(names, shares, strict=True):
        if list(children[name]) == [()]:
            out[(name,)] = share
        else:
            below = {path[1:]: w for path, w in weights.items() if path[0] == name and len(path) > 1}
            out |= {(name, *path): x for path, x in allot(children[name], below, share).items()}
    return out


def token_count(text: Column | str) -> Column:
    """Number of runs of visible characters; 0 for a NULL text."""
    def count(column: pa.Array) -> pa.Array:
        parts = [np.zeros(0, np.int64)]
        for _, texts in w.row_groups(column):
            data, bounds = w.buffers(texts)
            starts, _ = w.spans(data, bounds, w.VISIBLE)
            parts.append(np.diff(np.searchsorted(starts, bounds)))
        return pa.array(np.concatenate(parts))

    return F.arrow_udf(count, "long")(text)


def mix_sources(docs: DataFrame, levels: Mapping[str, Column], weights: Mapping[tuple, float], text: str = "text",
                budget: int | None = None, most_epochs: int = MOST_EPOCHS, seed: int = 0) -> DataFrame:
    """The chosen documents with all their columns, one row per epoch that takes them.

    ``levels`` names the tree's levels from the top and how a document's node
    is computed.  Without a ``budget`` it is 60 % of the corpus's tokens.
    Added column: a struct ``mix`` of the levels, the epoch (from 1) and n_tokens,
    which replaces a column of that name.
    """
    spark = docs.sparkSession
    names = list(levels)
    node = F.struct(*[c.cast("string").alias(n) for n, c in levels.items()])
    # The order of an epoch; equal rows have equal places.
    place = F.xxhash64(F.lit(seed), F.col("_epoch"), F.col("_id"))
    whole = docs.select(F.struct(*docs.columns).alias("_row"), node.alias("_leaf"), token_count(text).alias("_n"),
                        F.xxhash64(*[c for c, t in docs.dtypes if not t.startswith("map")]).alias("_id"))
    path = scratch_dir(spark, "token_counts")
    whole.select("_leaf", "_n", "_id").write.parquet(path)
    small = spark.read.parquet(path).where("_n > 0")
    tokens = {tuple(r["_leaf"]): r["n"] for r in small.groupBy("_leaf").agg(F.sum("_n").alias("n")).collect()}
    budget = int(BUDGET_SHARE * sum(tokens.values())) if budget is None else budget
    given = allot({k: n * most_epochs for k, n in tokens.items()}, weights, budget) if tokens else {}
    plan = [(k, min(most_epochs, int((x + 1e-6) // tokens[k])), int(x + 1e-6) % tokens[k]) for k, x in given.items()]
    leaf_type = "struct<" + ",".join(f"{n}:string" for n in names) + ">"
    parts = spark.createDataFrame(plan, f"_of {leaf_type}, _whole int, _rest long")

    # Where each leaf's last epoch stops: first the slice of the hash order, then the place inside it.
    last = small.join(parts, F.col("_leaf").eqNullSafe(F.col("_of"))).where("_rest > 0") \
        .withColumn("_epoch", F.col("_whole") + 1).withColumn("_place", place) \
        .withColumn("_slice", F.shiftright("_place", 64 - SLICES.bit_length() + 1))
    slices = last.groupBy("_leaf", "_rest", "_slice").agg(F.sum("_n").alias("_n"))
    so_far = Window.partitionBy("_leaf").orderBy("_slice")
    edge = slices.withColumn("_upto", F.sum("_n").over(so_far)).where("_upto > _rest") \
        .groupBy("_leaf").agg(F.min_by(F.struct("_slice", (F.col("_rest") - F.col("_upto") + F.col("_n")).alias("_left")),
                                       "_slice").alias("_edge")) \
        .select(F.col("_leaf").alias("_edge_leaf"), "_edge.*").withColumnRenamed("_slice", "_edge_slice")
    inside = last.join(edge, F.col("_leaf").eqNullSafe(F.col("_edge_leaf")) & (F.col("_slice") == F.col("_edge_slice")))
    ordered = Window.partitionBy("_leaf").orderBy("_place")
    stops = inside.groupBy("_leaf", "_place", "_left").agg(F.sum("_n").alias("_n")) \
        .withColumn("_upto", F.sum("_n").over(ordered)).where("_upto > _left") \
        .groupBy("_leaf").agg(F.min("_place").alias("_stop"))
    ends = {tuple(r["_leaf"]): r["_stop"] for r in stops.collect()}
    table = spark.createDataFrame([(*row, ends.get(row[0])) for row in plan],
                                  f"_of {leaf_type}, _whole int, _rest long, _stop long")
    # One row per leaf of the tree that the driver has just worked on.
    taken = whole.where("_n > 0").join(F.broadcast(table), F.col("_leaf").eqNullSafe(F.col("_of"))) \
        .withColumn("_epoch", F.explode(F.sequence(F.lit(1), F.col("_whole") + 1))) \
        .where((F.col("_epoch") <= F.col("_whole")) | ((F.col("_rest") > 0) & (place < F.col("_stop"))))
    return taken.select(*[F.col("_row")[c].alias(c) for c in docs.columns if c != "mix"], F.struct("_leaf.*", F.col("_epoch").alias("epoch"), F.col("_n").alias("n_tokens"))
                        .alias("mix"))


# Weight of each domain and of the languages in it; sources of a language share equally.
WEIGHTS = {
    ("prose",): 0.9, ("table",): 0.1,
    **{(domain, lang): weight for domain in ("prose", "table")
       for lang, weight in (("en", 0.5), ("de", 0.2), ("fr", 0.15), ("es", 0.15))},
}


def mix_documents(docs: DataFrame) -> DataFrame:
    """Documents mixed by the standard weights; texts with column bars form the domain ``table``."""
    domain = F.when(F.contains("text", F.lit(" | ")), "table").otherwise("prose")
    levels = dict(zip(LEVELS, (domain, F.col("lang"), F.col("source")), strict=True))
    return mix_sources(docs, levels, WEIGHTS)
