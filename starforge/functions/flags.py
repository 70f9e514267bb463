"""0/1 validity flags, clamps and first-match classifiers as Column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(cond: Column) -> Column:
    """1 when ``cond`` is true, else 0 (NULL counts as false)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("long")


def flag_range(c, lo=None, hi=None, strict_lo: bool = False, null_ok: bool = False) -> Column:
    """1 when the value lies in range; NULL gives ``null_ok``."""
    v = _col(c)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((v > lo) if strict_lo else (v >= lo))
    if hi is not None:
        cond = cond & (v <= hi)
    if null_ok:
        cond = v.isNull() | cond
    return flag(cond)


def flag_sequence(earlier, later) -> Column:
    """1 when ``later`` is NULL or not before ``earlier``; 0 otherwise.

    A present ``later`` with a NULL ``earlier`` gives 0.
    """
    e, l_ = _col(earlier), _col(later)
    return flag(l_.isNull() | (e.isNotNull() & (l_ >= e)))


def flag_missing(c, blank_counts: bool = False) -> Column:
    """1 for NULL (and, optionally, for text that is blank after trimming)."""
    v = _col(c)
    if blank_counts:
        from .text import trim_ws
        return flag(v.isNull() | (trim_ws(v) == ""))
    return flag(v.isNull())


def in_box(lat, lng, lat_range=(-35.0, 5.0), lng_range=(-75.0, -30.0)) -> Column:
    """True inside the inclusive latitude/longitude box (NULL outside)."""
    return _col(lat).between(*lat_range) & _col(lng).between(*lng_range)


def clamp(c, floor=None, cap=None, invalid_as=None, floor_inclusive_invalid: bool = True) -> Column:
    """NULL or too-low values become ``invalid_as``; values above ``cap`` become ``cap``."""
    v = _col(c)
    low = (v <= floor) if floor_inclusive_invalid else (v < floor)
    expr = F.when(v.isNull() | low, F.lit(invalid_as))
    if cap is not None:
        expr = expr.when(v > cap, F.lit(cap))
    return expr.otherwise(v)


def first_match(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """CASE WHEN chain: the first true condition gives its label."""
    expr = None
    for cond, label in rules:
        value = label if isinstance(label, Column) else F.lit(label)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    other = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(other) if expr is not None else other


def map_values(c, mapping: Sequence[tuple[Sequence, str]], default=None) -> Column:
    """Code-to-label lookup: each entry is (codes, label)."""
    v = _col(c)
    return first_match([(v.isin(list(codes)), label) for codes, label in mapping], default)


def bucketize(c, bands: Sequence[tuple[float, str]], above: str, null_label=None) -> Column:
    """Ordered upper bounds (inclusive) to labels; first match wins."""
    v = _col(c)
    rules = []
    if null_label is not None:
        rules.append((v.isNull(), null_label))
    rules += [(v <= bound, label) for bound, label in bands]
    return first_match(rules, above)


def non_null_count(*cols) -> Column:
    """How many of the columns are non-NULL ('' counts as present)."""
    total = F.lit(0).cast("long")
    for c in cols:
        total = total + _col(c).isNotNull().cast("long")
    return total


def round_half_away(c, digits: int = 2) -> Column:
    """Round half away from zero on the binary value."""
    scale = 10 ** digits
    v = _col(c)
    return F.signum(v) * F.floor(F.abs(v) * scale + 0.5) / scale


def safe_percentage(num, den, digits: int = 2) -> Column:
    """num / den * 100 rounded; NULL when den is 0 or NULL."""
    return round_half_away(F.try_divide(_col(num), F.nullif(_col(den), F.lit(0))) * 100, digits)
