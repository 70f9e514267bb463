"""Connected components of a graph stored as an edge table.

Two steps alternate: every node points its larger neighbours, then its smaller
ones, at the smallest node it knows.  The edges turn into stars around each
component's smallest node in a number of rounds that grows with the logarithm of
the longest path, not with its length.  Each round is checkpointed to shared
storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Edges (a, b), a > b, redrawn to the smallest neighbour of each node.

    With ``larger_only`` a node redraws the edges to its larger neighbours,
    else those to its smaller ones and its own.
    """
    near = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger_only:
        near = near.union(edges.select("b", "a"))
    least = near.groupBy(F.col("u").alias("_u")).agg(F.min("v").alias("m")).select("_u", F.least("m", "_u").alias("m"))
    joined = near.join(least, F.col("u") == F.col("_u"))
    if larger_only:
        drawn = joined.where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        drawn = joined.select(F.col("v").alias("a"), F.col("m").alias("b")) \
            .union(least.select("_u", "m"))
    return drawn.where(F.col("a") != F.col("b")).distinct()


def component_labels(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """(node, component) of every node on an edge; a component is named by its smallest node."""
    checkpoint_root(edges.sparkSession)
    current = edges.where(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b")).distinct().checkpoint()
    before = None
    while True:
        mark = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if mark == before:
            break
        before = mark
        current = _towards_smallest(_towards_smallest(current, True), False).checkpoint()
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(current.select("b", "b").distinct())
