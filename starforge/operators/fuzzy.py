"""Near-duplicate text matching and connected components, without all-pairs joins.

Matching uses deletion neighbourhoods: two keys within edit distance k share
a variant obtained by deleting at most k characters from each, so keys are
joined only on shared (block, variant) values, and the candidates are then
verified with the exact Levenshtein distance.  Components of the match graph
are labelled by their smallest key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import component_labels


def _deletions(s: Column) -> Column:
    """All strings obtained from ``s`` by deleting exactly one character."""
    n = F.char_length(s)
    return F.when(n == 0, F.array().cast("array<string>")).otherwise(
        F.transform(F.sequence(F.lit(1), n),
                    lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.lit(1 << 30)))))


def deletion_variants(s: Column, max_deletions: int = 2) -> Column:
    """Distinct strings from deleting up to ``max_deletions`` characters (the text itself included)."""
    level = F.array(s)
    out = level
    for _ in range(max_deletions):
        level = F.array_distinct(F.flatten(F.transform(level, _deletions)))
        out = F.concat(out, level)
    return F.array_distinct(out)


def near_duplicate_pairs(keys: DataFrame, block: Sequence[str], key: str, max_distance: int = 2) -> DataFrame:
    """Unordered pairs of distinct keys in the same block at edit distance 1..max_distance.

    Returns block columns, ``key_a`` < ``key_b`` (code-point order) and ``distance``.
    """
    nodes = keys.select(*block, key).distinct()
    exploded = nodes.select(*block, key, F.explode(deletion_variants(F.col(key), max_distance)).alias("_variant"))
    a = exploded.select(*[F.col(b).alias(f"_a_{b}") for b in block], F.col(key).alias("key_a"),
                        F.col("_variant").alias("_va"))
    b = exploded.select(*[F.col(b).alias(f"_b_{b}") for b in block], F.col(key).alias("key_b"),
                        F.col("_variant").alias("_vb"))
    cond = [F.col(f"_a_{c}") == F.col(f"_b_{c}") for c in block] + [F.col("_va") == F.col("_vb"),
                                                                     F.col("key_a") < F.col("key_b")]
    cands = a.join(b, cond, "inner").select(*[F.col(f"_a_{c}").alias(c) for c in block], "key_a", "key_b") \
        .distinct()
    dist = F.levenshtein("key_a", "key_b", max_distance)
    return (cands.select("*", dist.cast("long").alias("distance"))
            .where((F.col("distance") >= 1) & (F.col("distance") <= max_distance)))


def sound_key(text: Column) -> Column:
    """The Soundex code of every word of a text; a word that starts with no letter from a to z is its own code."""
    return F.transform(F.split(text, " "), lambda word: F.when(word.rlike("^[a-z]"), F.soundex(word)).otherwise(word))


def sound_alike_pairs(keys: DataFrame, block: Sequence[str], key: str) -> DataFrame:
    """Unordered pairs of distinct keys in the same block whose words sound alike one by one, with their edit distance."""
    nodes = keys.select(*block, key).distinct().withColumn("_sound", sound_key(F.col(key)))
    pairs = nodes.withColumnRenamed(key, "key_a").join(nodes.withColumnRenamed(key, "key_b"), [*block, "_sound"])
    return pairs.where(F.col("key_a") < F.col("key_b")).select(
        *block, "key_a", "key_b", F.levenshtein("key_a", "key_b").cast("long").alias("distance"))


def connected_components(nodes: DataFrame, edges: DataFrame, block: Sequence[str], key: str,
                         src: str, dst: str) -> DataFrame:
    """Label every node with the smallest key of its component (within its block).

    ``nodes`` has block columns and ``key``; ``edges`` has block columns, ``src``
    and ``dst``.
    """
    ends = [F.struct(*block, F.col(c).alias(key)).alias(n) for c, n in ((src, "_from"), (dst, "_to"))]
    labels = component_labels(edges.select(*ends), "_from", "_to")
    return (nodes.select(*block, key, F.struct(*block, key).alias("_node")).distinct()
            .join(labels, F.col("_node") == F.col("node"), "left")
            .select(*block, key, F.coalesce(F.col("component")[key], F.col(key)).alias("component")))
