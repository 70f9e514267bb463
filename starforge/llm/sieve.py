"""A bitmap of fixed size that tells, before a shuffle, which values cannot be in a set.

It may let through values outside the set, never the reverse, so an exact join
follows.  However large the set grows, the bitmap and what the driver sees of it
stay the same size; a fuller bitmap only holds back less.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26


def make_sieve(values: DataFrame, column: str) -> np.ndarray:
    """Bitmap of the 64-bit hashes in ``column``: 2^26 bits, 8 MB."""
    slot = F.col(column).bitwiseAND((1 << BITS) - 1)
    parts = values.where(F.col(column).isNotNull()) \
        .groupBy(F.shiftrightunsigned(slot, 6).alias("k")) \
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast({column} & 63 as int))")).alias("v")).toArrow()
    bitmap = np.zeros(1 << (BITS - 6), np.int64)
    bitmap[parts.column(0).to_numpy()] = parts.column(1).to_numpy()
    return bitmap.view(np.uint64)


def passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the set."""
    slot = hashes & np.uint64((1 << BITS) - 1)
    return (bitmap[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
