"""Rows without a match, and the sources that name a key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing_keys(df: DataFrame, lookup: DataFrame, on: str, lookup_on: str | None = None) -> DataFrame:
    """Distinct rows of ``df`` whose key the lookup lacks; a NULL key counts as missing."""
    keys = lookup.select(F.col(lookup_on or on).alias("_lookup_key")).distinct()
    return df.join(keys, df[on] == keys["_lookup_key"], "left_anti").distinct()


def collect_sources(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Comma-joined sorted distinct values of ``col`` per key."""
    return df.groupBy(*keys).agg(F.array_join(F.sort_array(F.collect_set(col)), ",").alias(name or col))
