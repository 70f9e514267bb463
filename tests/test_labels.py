"""Business labels, the calendar and accepted values, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starforge.functions import dates as D
from starforge.functions import labels as L
from starforge.operators.checks import check_accepted_values


def labelled(spark, shape, rows, *labels):
    df = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], f"_k int, {shape}")
    return [tuple(r) for r in df.orderBy("_k").select(*labels).collect()]


def test_places(spark):
    states = [("SP",), ("RJ",), ("MG",), ("BA",), ("ES",), ("AM",), (None,)]
    assert labelled(spark, "s string", states, L.delivery_zone("s"), L.logistics_zone("s"), L.seller_market_tier("s")) == [
        ("Express Delivery Zone", "São Paulo Hub", "Tier 1 Market"), ("Express Delivery Zone", "Rio de Janeiro Hub", "Tier 1 Market"),
        ("Fast Delivery Zone", "Southeast Extension", "Tier 2 Market"), ("Standard Delivery Zone", "Northeast Hub", "Tier 2 Market"),
        ("Standard Delivery Zone", "Southeast Extension", "Tier 3 Market"), ("Standard Delivery Zone", "Other Regions", "Tier 3 Market"),
        ("Standard Delivery Zone", "Other Regions", "Tier 3 Market")]
    points = [(-23.5, -46.0), (-22.9, -43.2), (-19.9, -43.9), (-23.51, -46.5), (None, -46.5)]
    assert [r[0] for r in labelled(spark, "a double, b double", points, L.metropolitan_area("a", "b"))] == [
        "São Paulo Metropolitan", "Rio de Janeiro Metropolitan", "Belo Horizonte Metropolitan", "Other Areas", "Other Areas"]


def test_products_and_payments(spark):
    codes = [("perfumaria",), ("musica",), ("telefonia",), ("ferramentas_jardim",), ("automotivo",), ("pet_shop",), (None,)]
    assert [r[0] for r in labelled(spark, "c string", codes, L.category_group("c"))] == [
        "Personal Care", "Leisure & Entertainment", "Technology", "Home & Garden", "Industrial & Automotive", "Other", "Other"]
    kinds = [("CREDIT_CARD",), ("BOLETO",), ("VOUCHER",), ("NOT_DEFINED",), (None,)]
    assert labelled(spark, "t string", kinds, L.payment_category("t"), L.payment_processing_type("t")) == [
        ("Digital Payment", "Instant"), ("Bank Transfer", "Delayed"), ("Promotional Payment", "Instant"),
        ("Other Payment", "Unknown"), ("Other Payment", "Unknown")]


def test_reviews(spark):
    scores = [(5,), (4,), (3,), (2,), (1,), (None,)]
    assert labelled(spark, "s long", scores, L.review_sentiment("s"), L.review_category("s")) == [
        ("Positive", "Excellent"), ("Positive", "Good"), ("Neutral", "Average"), ("Negative", "Poor"), ("Negative", "Terrible"),
        ("Unknown", "No Rating")]
    texts = [(None, None), ("", None), (None, "x" * 10), (None, "x" * 11), (None, "x" * 51)]
    assert labelled(spark, "a string, b string", texts, L.comment_type("a", "b"), L.comment_detail_level("b")) == [
        ("Score Only", "Minimal"), ("Has Comments", "Minimal"), ("Has Comments", "Minimal"), ("Has Comments", "Brief"),
        ("Has Comments", "Detailed")]


def test_calendar(spark):
    d = F.col("full_date")
    parts, names = D.date_parts(d), D.date_names(d)
    days = {r.full_date: r for r in D.date_spine(spark, "2019-12-20", "2020-03-01").select(
        d, *[c.alias(n) for n, c in {**parts, **names}.items()], L.quarter_name(F.month(d)).alias("q"),
        L.weekday_indicator(F.dayofweek(d)).alias("w"), L.brazilian_holiday(F.month(d), F.dayofmonth(d)).alias("holiday"),
        L.shopping_season(F.month(d)).alias("season")).collect()}
    assert len(days) == 73 and min(days) == dt.date(2019, 12, 20) and max(days) == dt.date(2020, 3, 1)
    for day, r in days.items():
        assert (r.year, r.month, r.day, r.day_of_year) == (day.year, day.month, day.day, day.timetuple().tm_yday)
        assert (r.day_of_week, r.week_of_year) == (day.isoweekday() % 7 + 1, int(day.strftime("%U")))
        assert (r.month_name, r.month_name_short, r.day_name, r.day_name_short) == tuple(day.strftime(x) for x in ("%B", "%b", "%A", "%a"))
        assert r.q == f"Q{(day.month + 2) // 3}" and r.w == ("Weekend" if day.weekday() > 4 else "Weekday")
    assert {k: r.holiday for k, r in days.items() if r.holiday} == {dt.date(2019, 12, 25): "Christmas", dt.date(2020, 1, 1): "New Year"}
    assert [days[dt.date(2020, m, 1)].season for m in (1, 2, 3)] == ["New Year Season"] * 2 + ["Regular Season"]


def test_accepted_values(spark):
    df = spark.createDataFrame([("a",), ("b",), ("x",), ("x",), (None,)], "v string")
    assert [tuple(r) for r in check_accepted_values(df, "v", ["a", "b"]).collect()] == [("x", 2)]
