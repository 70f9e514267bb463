"""Text standardisation as Column expressions.

Everything here stays inside the JVM (whole-stage code generation) except
Unicode decomposition, which Spark has no built-in for and which runs as a
vectorised Arrow UDF.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Characters after which a letter starts a new word in title case: whitespace
# and this punctuation, but not the apostrophe.
TITLE_CASE_DELIMITERS = "[](){}/|\\<>!?@\"^#$&~_,.:;*%+-"

# Every character with the Unicode property White_Space.
WHITESPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


@pandas_udf(T.StringType())
def _nfd(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFD", v) if isinstance(v, str) else None)


def nfd(c) -> Column:
    """Unicode canonical decomposition: accents become base letter plus mark.

    ASCII text has one byte per character and stays as it is, so only other
    text is sent to Python.
    """
    text = _col(c)
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, text).otherwise(_nfd(F.when(~ascii_only, text)))


def trim_ws(c) -> Column:
    """Trim Unicode whitespace (tabs, line breaks, no-break spaces) at both ends."""
    return F.btrim(_col(c).cast("string"), F.lit(WHITESPACE))


def collapse_ws(c) -> Column:
    """Replace each run of whitespace by one space, then trim."""
    return trim_ws(F.regexp_replace(_col(c), r"(?U)\s+", " "))


def normalize_text(c) -> Column:
    """NFD, upper-cased, trimmed: accents are decomposed and kept."""
    return trim_ws(F.upper(nfd(c)))


def standardize_code(c, case: str = "upper") -> Column:
    """Trim, then upper- or lower-case (or neither) a code such as a state or status."""
    trimmed = trim_ws(c)
    if case == "upper":
        return F.upper(trimmed)
    if case == "lower":
        return F.lower(trimmed)
    return trimmed


def pad_code(c, width: int = 5) -> Column:
    """Zip written in decimal, left-padded with zeros and cut to ``width`` characters."""
    return F.lpad(_col(c).cast("string"), width, "0")


_WORD_MARK = "\ue000 "  # a private-use character and a space, never found in the data


def title_case(c, delimiters: str = TITLE_CASE_DELIMITERS) -> Column:
    """Upper-case the first letter of every word and lower-case the rest.

    A word starts at the beginning of the text or right after whitespace or one
    of ``delimiters``; an apostrophe or a combining mark starts nothing.
    Spark's ``initcap`` starts words only after a space, so a private-use
    marker and a space are put after every other delimiter, ``initcap`` runs,
    and the markers are taken out again.
    """
    cls = "".join("\\" + ch if ch in "[]\\^-" else ch for ch in delimiters)
    marked = F.regexp_replace(F.lower(_col(c)), f"(?U)([\\s{cls}])", "$1" + _WORD_MARK.replace("\\", "\\\\"))
    return F.replace(F.initcap(marked), F.lit(_WORD_MARK), F.lit(""))


def city_key(c) -> Column:
    """Match key of a spelling: no accents, apostrophes, punctuation, spacing or case.

    Decompose, drop combining marks, lower-case, turn every run of characters
    that are neither letters nor digits into one space, and trim.
    """
    stripped = F.regexp_replace(nfd(c), r"\p{M}+", "")
    spaced = F.regexp_replace(F.lower(stripped), r"[^\p{L}\p{N}]+", " ")
    return F.regexp_replace(spaced, r"^ +| +\z", "")


def composite_key(*cols, sep: str = "_") -> Column:
    """Join parts with ``sep``; NULL if any part is NULL (unlike concat_ws)."""
    parts = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c).cast("string"))
    return F.concat(*parts)


def text_length(c) -> Column:
    """Length in Unicode code points; NULL stays NULL."""
    return F.char_length(_col(c)).cast("long")
