"""Column functions against hand-worked cases and plain-Python versions of their rules."""

from __future__ import annotations

import datetime as dt
import os
import unicodedata

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starforge.functions import labels as L
from starforge.functions import text
from starforge.functions.dates import elapsed, parse_timestamp, week_of_year_sunday
from starforge.functions.flags import flag_sequence, safe_percentage
from starforge.functions.text import (TITLE_CASE_DELIMITERS, city_key, collapse_ws, normalize_text, pad_code,
                                      title_case)


def _one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def _py_title(s: str) -> str:
    out, start = [], True
    for ch in s.lower():
        out.append(ch.upper() if start else ch)
        start = ch.isspace() or ch in TITLE_CASE_DELIMITERS
    return "".join(out)


def _py_city_key(s: str) -> str:
    t = "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.combining(ch)).lower()
    out, gap = [], False
    for ch in t:
        if ch.isalnum():
            if gap and out:
                out.append(" ")
            out.append(ch)
            gap = False
        else:
            gap = True
    return "".join(out)


def test_pad_code(spark):
    rows = _one_col(spark, [1001, 123456, None], "bigint").select(pad_code("v").alias("z")).collect()
    assert [r.z for r in rows] == ["01001", "12345", None]


def test_normalize_keeps_decomposed_accents(spark):
    [r] = _one_col(spark, [" São Paulo "]).select(normalize_text("v").alias("n")).collect()
    assert r.n == "SÃO PAULO" and len(r.n) == 10


def test_ascii_text_is_not_sent_to_python(spark, monkeypatch):
    monkeypatch.setattr(text, "_nfd", lambda c: F.when(c.isNotNull(), F.concat(F.lit("sent:"), c)))
    df = _one_col(spark, ["plain", "S\u00e3o", "", None])
    assert [r[0] for r in df.select(text.nfd(df.columns[0])).collect()] == ["plain", "sent:S\u00e3o", "", None]


def test_trim_takes_all_unicode_whitespace(spark):
    spaces = [chr(c) for c in (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]
    df = _one_col(spark, [*(f"{s}a{s}b{s}{s}" for s in spaces), "".join(spaces), "\u200ba\x1f"])
    found = [r[0] for r in df.select(text.trim_ws(df.columns[0])).collect()]
    assert found == [*(f"a{s}b" for s in spaces), "", "\u200ba\x1f"]


def test_title_case_cases(spark):
    vals = ["rio  de janeiro", "cama_mesa_banho", "d'oeste", "SÃO-PAULO/sp", "", None, "a.b,c(d)e"]
    got = [r.t for r in _one_col(spark, vals).select(title_case("v").alias("t")).collect()]
    assert got == ["Rio  De Janeiro", "Cama_Mesa_Banho", "D'oeste", "São-Paulo/Sp", "", None, "A.B,C(D)E"]


def test_title_case_matches_rule_on_every_city(spark, data_root):
    cities = set()
    for folder in ("sf0.1", "odd"):
        for table, col in (("raw_customers", "customer_city"), ("raw_sellers", "seller_city"),
                           ("raw_geolocation", "geolocation_city")):
            t = pq.read_table(os.path.join(data_root, folder, f"{table}.parquet"), columns=[col])
            cities.update(v for v in t.column(col).to_pylist() if v is not None)
    cities.update(unicodedata.normalize("NFD", c).upper() for c in list(cities))
    vals = sorted(cities)
    got = _one_col(spark, vals).select("v", title_case("v").alias("t"), city_key("v").alias("k")).collect()
    for r in got:
        assert r.t == _py_title(r.v), r.v
        assert r.k == _py_city_key(r.v), r.v


def test_city_key_laws(spark):
    vals = ["São Paulo", "SAO  PAULO", "são paulo", "d'oeste", "d oeste", "!!", "Mogi-Guaçu / sp"]
    got = [r.k for r in _one_col(spark, vals).select(city_key("v").alias("k")).collect()]
    assert got == ["sao paulo", "sao paulo", "sao paulo", "d oeste", "d oeste", "", "mogi guacu sp"]


def test_collapse_whitespace(spark):
    [r] = _one_col(spark, ["  a \t  b\n"]).select(collapse_ws("v").alias("c")).collect()
    assert r.c == "a b"


@pytest.mark.parametrize("text,ok", [
    ("2018-01-01 10:00:00", True), ("2018-02-30 10:00:00", False), ("2018-01-01 10:00:00+00", False),
    ("", False), ("n/a", False), ("2018-01-01T10:00:00Z", False), ("2018-01-01 10:00:00.5", False)])
def test_parse_timestamp_is_strict(spark, text, ok):
    [r] = _one_col(spark, [text]).select(parse_timestamp("v").alias("t")).collect()
    assert (r.t is not None) == ok


def test_elapsed_truncates_toward_zero(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 1, 1, 23), dt.datetime(2018, 1, 2, 1)),
                                (dt.datetime(2018, 1, 3, 12), dt.datetime(2018, 1, 2, 0)),
                                (None, dt.datetime(2018, 1, 2))], "a timestamp, b timestamp")
    got = [r.d for r in df.select(elapsed("a", "b", "DAY").alias("d")).collect()]
    assert got == [0, -1, None]


def test_week_and_weekday(spark):
    df = spark.createDataFrame([(dt.date(2016, 1, 1),), (dt.date(2016, 1, 3),)], "d date")
    got = df.select(week_of_year_sunday("d").alias("w"), F.dayofweek("d").alias("wd")).collect()
    assert [(r.w, r.wd) for r in got] == [(0, 6), (1, 1)]


def test_sequence_flag(spark):
    df = spark.createDataFrame([(1, None), (None, 1), (1, 1), (2, 1)], "e int, l int")
    assert [r.f for r in df.select(flag_sequence("e", "l").alias("f")).collect()] == [1, 0, 1, 0]


def test_safe_percentage(spark):
    df = spark.createDataFrame([(5.0, 0.0), (1.0, 3.0), (-2.0, 3.0)], "n double, d double")
    assert [r.p for r in df.select(safe_percentage("n", "d").alias("p")).collect()] == [None, 33.33, -66.67]


def test_labels(spark):
    df = spark.createDataFrame([(None, None, None), (0, 100.0, 0)], "days int, w double, msg int")
    r = df.select(L.delivery_speed_category("days").alias("d"), L.approval_speed_category("days").alias("a"),
                  L.weight_band("w").alias("band"), L.weight_tier("w").alias("tier")).collect()
    assert (r[0].d, r[0].a, r[0].band, r[0].tier) == ("Very Late", "Slow Approval", "Unknown", "Very Light")
    assert (r[1].d, r[1].band, r[1].tier) == ("On Time", "Very Light", "Light")
    msgs = spark.createDataFrame([("x" * n,) for n in (0, 10, 11, 50, 51)], "m string")
    got = msgs.select(L.comment_type(F.lit(None), "m").alias("c"), L.comment_detail_level("m").alias("l")).collect()
    assert [r.c for r in got] == ["Has Comments"] * 5
    assert [r.l for r in got] == ["Minimal", "Minimal", "Brief", "Brief", "Detailed"]
