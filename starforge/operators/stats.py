"""Exact and approximate order statistics per group.

Exact quantiles count the rows of each (group, value), so repeated values cost
nothing further, and find the values at the wanted ranks from running totals.
The counts are range-partitioned by group and value, and each partition adds up
its own part of a group, so a group with most of the rows is spread over many
tasks like any other data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored


def _interpolate(lo_v: Column, hi_v: Column, n: Column, p: float) -> Column:
    if math.isclose(p, 0.5):
        return (lo_v + hi_v) / 2
    h = (n - 1) * F.lit(p)
    return lo_v + (h - F.floor(h)) * (hi_v - lo_v)


def ranked_values(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Distinct non-NULL values per group with the ranks they hold.

    Returns the groups, ``value``, ``_before`` and ``_upto`` (rows with smaller,
    and with smaller or equal values) and ``_n`` (all rows of the group).
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count("*").alias("_rows"))
    ranged = stored(counts.repartitionByRange(*groups, value).withColumn("_part", F.spark_partition_id()), "ranked_values")
    parts = ranged.groupBy(*groups, "_part").agg(F.sum("_rows").alias("_own"))
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    names = {g: f"_group{k}" for k, g in enumerate([*groups, "_part"])}
    parts = parts.withColumns({"_earlier": F.coalesce(F.sum("_own").over(earlier), F.lit(0)),
                               "_n": F.sum("_own").over(whole)}).drop("_own").withColumnsRenamed(names)
    match = [F.col(g).eqNullSafe(F.col(n)) for g, n in names.items()]
    running = F.sum("_rows").over(Window.partitionBy(*groups, "_part").orderBy(value))
    return (ranged.withColumn("_running", running).join(parts, match)
            .withColumn("_upto", F.col("_earlier") + F.col("_running"))
            .select(*groups, value, (F.col("_upto") - F.col("_rows")).alias("_before"), "_upto", "_n"))


def group_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: dict[str, float],
                    count_name: str | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per group, interpolated linearly between ranks.

    For fraction p over n sorted non-NULL values the result is
    x[lo] + (h - lo) (x[hi] - x[lo]) with h = (n - 1) p (0-based ranks); the
    median of an even count is the mean of the two middle values.  Groups
    without a value are left out.
    """
    aggs = [F.max("_n").alias("_n")]
    for k, p in probs.items():
        h = (F.col("_n") - 1) * F.lit(p)
        for side, rank in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            held = (F.col("_before") <= rank) & (rank < F.col("_upto"))
            aggs.append(F.max(F.when(held, F.col(value))).alias(f"_{k}_{side}"))
    found = ranked_values(df, groups, value).groupBy(*groups).agg(*aggs)
    cols = [F.col(g) for g in groups]
    cols += [_interpolate(F.col(f"_{k}_lo"), F.col(f"_{k}_hi"), F.col("_n"), p).alias(k) for k, p in probs.items()]
    if count_name:
        cols.append(F.col("_n").cast("long").alias(count_name))
    return found.select(*cols)


def approx_group_quantiles(df: DataFrame, groups: Sequence[str], value: str, probs: dict[str, float],
                           accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group from a mergeable sketch.

    Rank error is at most 1 / ``accuracy`` of the group's count; the sketch is
    combined map-side, so a hot group costs no more than any other.
    """
    names = list(probs)
    q = F.percentile_approx(F.col(value), [probs[k] for k in names], accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(*groups).agg(q.alias("_q"), F.count(F.lit(1)).alias("_n"))
    return agg.select(*groups, F.col("_n").cast("long").alias("_n"),
                      *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])
