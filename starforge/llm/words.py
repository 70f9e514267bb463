"""Words of whole text columns as 64-bit hashes, computed with NumPy on Arrow buffers.

A word is a maximal run of bytes that are not separators; A-Z count as a-z.
Every byte of a multi-byte UTF-8 character is a word byte, so the byte tables
below state the same words as the character classes named beside them.  NULL
and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

PIECE_BYTES = 1 << 16
GROUP_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C15 | 1
_RNG = np.random.Generator(np.random.PCG64(20240607))
_BYTE_VALUE = _RNG.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_EXACT_VALUE = _BYTE_VALUE.copy()
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_PLACE_VALUE = _RNG.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def use_small_batches(spark: SparkSession) -> None:
    """Read, hand to Python and write whole texts a few megabytes at a time, so that executors need little memory."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.parquet.columnarReaderBatchSize", "256")
    spark.conf.set("parquet.block.size", str(16 << 20))
    spark.conf.set("parquet.page.size", str(256 << 10))


def _table(separators: list[tuple[int, int]]) -> np.ndarray:
    inside = np.ones(256, dtype=bool)
    for first, last in separators:
        inside[first:last + 1] = False
    return inside


# Letters, digits and everything beyond ASCII: [^\x00-\x2F\x3A-\x60\x7B-\x7F]+ once A-Z are lower-cased.
LETTERS = _table([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])
# Everything but ASCII white space: [^\x20\x09-\x0D]+
VISIBLE = _table([(0x20, 0x20), (0x09, 0x0D)])
# The same without the marks that end a clause: [^\x20\x09-\x0D.,;:!?]+
CLAUSE = _table([(0x20, 0x20), (0x09, 0x0D), *((ord(c), ord(c)) for c in ".,;:!?")])


class Words(NamedTuple):
    """Word hashes of consecutive rows; those of row r are hashes[bounds[r]:bounds[r + 1]]."""

    hashes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = pow(_BASE, -1, 1 << 64)
    out = []
    for base in (_BASE, inverse):
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the row bounds in them, counted from 0."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    first, last = int(bounds[0]), int(bounds[-1])
    text = np.frombuffer(data, np.uint8)[first:last] if data is not None else np.zeros(0, np.uint8)
    return text, bounds - first


def row_groups(column: pa.Array, most_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of whole rows with their first row: about ``most_bytes`` of text each, or one longer text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, bounds = buffers(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + most_bytes, "right")) - 1)
        yield row, column.slice(row, end - row)
        row = end


def spans(text: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words in ``text``; no word crosses a row bound."""
    is_word = inside[text]
    cuts = bounds[(bounds > 0) & (bounds < len(text))]
    starts, ends = is_word.copy(), is_word.copy()
    starts[1:] &= ~is_word[:-1]
    ends[:-1] &= ~is_word[1:]
    starts[cuts] = is_word[cuts]
    ends[cuts - 1] = is_word[cuts - 1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def hash_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of ``values`` and its order; ranges ascend and do not overlap."""
    power, inverse = _powers(max(PIECE_BYTES, len(values)))
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts])


def hash_spans(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each span of ``text``; spans ascend and do not overlap.  Without ``fold``, A-Z differ from a-z."""
    values = _BYTE_VALUE if fold else _EXACT_VALUE
    out = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        first = int(starts[done])
        upto = max(done + 1, int(np.searchsorted(ends, first + PIECE_BYTES, "right")))
        out[done:upto] = hash_ranges(values[text[first:int(ends[upto - 1])]],
                                     starts[done:upto] - first, ends[done:upto] - first)
        done = upto
    return out


def words(column: pa.Array, inside: np.ndarray = LETTERS, fold: bool = True) -> Words:
    """The words of each row of a text column, as hashes."""
    text, bounds = buffers(column)
    starts, ends = spans(text, bounds, inside)
    return Words(hash_spans(text, starts, ends, fold), np.searchsorted(starts, bounds))


def hash_phrase(phrase: str, inside: np.ndarray = LETTERS) -> np.ndarray:
    """Word hashes of one short text."""
    return words(pa.array([phrase]), inside).hashes


def runs(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` consecutive values, wherever they start."""
    n = max(0, len(hashes) - width + 1)
    total = np.full(n, width, dtype=np.uint64)
    for k in range(width):
        total += hashes[k:k + n] * _PLACE_VALUE[k]
    return mix(total)


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values, the place of its smallest one, the last of equals."""
    at, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        a, b = at[:-step], at[step:]
        at = np.where(values[b] <= values[a], b, a)
        size += step
    return at


def shingles(found: Words, width: int) -> Words:
    """Hashes of all runs of ``width`` words of each row; a shorter row that has words is one run."""
    counts = found.counts()
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(made)])
    out = np.empty(bounds[-1], dtype=np.uint64)
    full = np.repeat(counts >= width, made)
    places = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - found.bounds[:-1], made)
    out[full] = runs(found.hashes, width)[places[full]] if full.any() else 0
    for row in np.flatnonzero((counts > 0) & (counts < width)):
        own = found.hashes[found.bounds[row]:found.bounds[row + 1]]
        out[bounds[row]] = runs(own, len(own))[0]
    return Words(out, bounds)


def distinct(found: Words) -> Words:
    """Each row's distinct values in ascending order."""
    rows = [np.unique(found.hashes[a:b]) for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)]
    bounds = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int64)
    return Words(np.concatenate(rows) if rows else np.zeros(0, np.uint64), bounds)
