"""Dense positions and surrogate keys without a single-partition window.

A global ``row_number()`` over an un-partitioned window moves every row into
one task.  Instead the rows are range-partitioned on the sort key (Spark
samples the boundaries, so a hot key spread over a unique tie-breaker is split
across tasks), sorted inside each partition and stored with their partition and
their place in it, so that both are fixed.  Each row's position is then its rank
inside its partition plus the number of rows of its group held by earlier
partitions, taken from a per-(group, partition) count table whose size is
bounded by groups + partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

_LOCAL_MASK = (1 << 33) - 1


def _sort_exprs(order: Sequence) -> list[Column]:
    return [F.col(o).asc_nulls_first() if isinstance(o, str) else o for o in order]


def _target_partitions(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def positions_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence,
                            name: str = "_pos", size_name: str | None = None,
                            partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row inside its group by ``order``.

    ``groups`` may be empty (one global numbering).  NULL group values form a
    group of their own.  Rows that tie on ``order`` get distinct positions in an
    unspecified order.  With ``size_name`` the group's row count is added too.
    """
    n = partitions or _target_partitions(df)
    sort = [F.col(g).asc_nulls_first() for g in groups] + _sort_exprs(order)
    ranged = df.repartitionByRange(n, *sort).sortWithinPartitions(*sort)
    tagged = stored(ranged
                    .withColumn("_pid", F.spark_partition_id())
                    .withColumn("_loc", F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK))), "positions")
    keys = list(groups) + ["_pid"]
    segments = tagged.groupBy(*keys).agg(F.min("_loc").alias("_first"), F.count(F.lit(1)).alias("_n"))
    # Without groups these windows run over one row per partition (a bounded table).
    earlier = (Window.partitionBy(*groups) if groups else Window.partitionBy()) \
        .orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups) if groups else Window.partitionBy()
    renamed = {k: f"_seg{i}" for i, k in enumerate(keys)}
    segments = segments.select(
        *[F.col(k).alias(renamed[k]) for k in keys], "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(whole).alias("_total"))
    if not groups:
        # One row per partition: a bounded table, safe to broadcast.
        segments = F.broadcast(segments)
    cond = [tagged[k].eqNullSafe(segments[renamed[k]]) for k in keys]
    joined = tagged.join(segments, cond, "inner")
    out = joined.select(
        *[tagged[c] for c in df.columns],
        (F.col("_before") + tagged["_loc"] - F.col("_first") + 1).cast("long").alias(name),
        F.col("_total").cast("long").alias(size_name or "_total"))
    return out if size_name else out.drop("_total")


def surrogate_key(df: DataFrame, order: Sequence, name: str) -> DataFrame:
    """Dense 1..N key, non-decreasing in ``order`` (ascending, NULLs first).

    The key column is placed first.
    """
    numbered = positions_within_groups(df, [], order, name=name)
    return numbered.select(name, *df.columns)
