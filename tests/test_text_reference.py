"""Jobs with Unicode text rules against reference SQL run on DuckDB with the text
rules registered as plain-Python scalar functions."""

from __future__ import annotations

import os
import unicodedata

import pytest

from starforge.functions.text import TITLE_CASE_DELIMITERS
from starforge.plans import jobs
from starforge.plans.oracle import TEXT_REFERENCE_SQL

from .compare import assert_same_rows, duck_with_raw, rows_of_duckdb, rows_of_spark

AUDIT = {"cleaned_timestamp", "consolidation_timestamp", "_loaded_at", "created_at"}


def _nfd(s):
    return None if s is None else unicodedata.normalize("NFD", s)


def _title(s):
    if s is None:
        return None
    out, start = [], True
    for ch in s.lower():
        out.append(ch.upper() if start else ch)
        start = ch.isspace() or ch in TITLE_CASE_DELIMITERS
    return "".join(out)


def _city_key(s):
    if s is None:
        return None
    t = "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.combining(ch)).lower()
    words, cur = [], []
    for ch in t:
        if ch.isalnum():
            cur.append(ch)
        elif cur:
            words.append("".join(cur))
            cur = []
    if cur:
        words.append("".join(cur))
    return " ".join(words)


def _duck(root):
    con = duck_with_raw(root)
    for name, fn in (("nfd", _nfd), ("title_case", _title), ("city_key", _city_key)):
        con.create_function(name, fn, ["VARCHAR"], "VARCHAR", null_handling="special")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(TEXT_REFERENCE_SQL))
def test_text_job_matches_reference_sql(spark, data_root, folder, name):
    root = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, root)
    df = df.select(*[c for c in df.columns if c not in AUDIT])
    got = rows_of_spark(df)
    want = rows_of_duckdb(_duck(root), TEXT_REFERENCE_SQL[name])
    assert_same_rows(got, want)
