"""Customer groups, recommendations from large baskets, and the forecast, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from starforge.plans import customers, trends


def test_large_baskets_give_the_same_companions(spark):
    rnd = random.Random(6)
    bought = {(f"b{b}", f"p{rnd.randrange(40):02}") for b in range(60) for _ in range(rnd.choice([1, 2, 3, 12, 25]))}
    df = spark.createDataFrame(sorted(bought), "buyer string, product_id string")
    products: dict = {}
    for buyer, product in bought:
        products.setdefault(buyer, set()).add(product)
    pairs = Counter((p, q) for own in products.values() for p in own for q in own if p != q)
    want = set()
    for p in {p for p, _ in pairs}:
        best = sorted((-n, q) for (x, q), n in pairs.items() if x == p)[:5]
        want |= {(p, k, q, -n) for k, (n, q) in enumerate(best, 1)}
    for large_basket in (1, 8, 500):
        assert set(map(tuple, customers.product_recommendations(df, large_basket=large_basket).collect())) == want


def test_every_person_is_in_the_nearest_segment(spark):
    rnd = random.Random(7)
    rows = [(f"c{k}", rnd.choice([1, 1, 1, 2, 5]), rnd.lognormvariate(4, 1), dt.datetime(2019, 1, 1) + dt.timedelta(days=rnd.randrange(600)))
            for k in range(400)] + [("none", 1, 5.0, None)]
    shape = "person_key string, orders long, total_value double, last_purchase timestamp"
    got = customers.customer_segments(spark.createDataFrame(rows, shape)).toPandas()
    x = np.log1p(got[["recency_days", "orders", "total_value"]].to_numpy(float))
    x = (x - x.mean(0)) / x.std(0)
    own = got.segment.to_numpy() - 1
    centres = np.array([x[own == k].mean(0) for k in range(4)])
    distance = ((x[:, None] - centres) ** 2).sum(2)
    assert len(got) == 400 and (distance.argmin(1) != own).mean() <= 0.01
    assert distance[np.arange(400), own].sum() <= 0.6 * (x ** 2).sum()
    assert customers.customer_segments(spark.createDataFrame([], shape)).count() == 0


def test_the_forecast_follows_the_trend_and_ignores_later_months(spark):
    months = [dt.date(2017 + k // 12, k % 12 + 1, 1) for k in range(34)]
    rows = [(region, m, 10.0 * share * (100 + 3 * k), share * (100 + 3 * k))
            for k, m in enumerate(months) for region, share in (("South", 1), ("North", 3))]
    sold = spark.createDataFrame(rows, "customer_region string, month date, revenue double, lines long")
    got = {(r.customer_region, r.forecast_month): r.predicted_revenue for r in trends.revenue_forecast(sold, "2019-09-01").collect()}
    assert set(got) == {(r, m) for r in ("South", "North") for m in months[-2:]}
    for region, month, revenue, _ in rows[-4:]:
        assert abs(got[region, month] / revenue - 1) < 0.08
    changed = sold.withColumn("lines", F.when(F.col("month") < "2019-09-01", F.col("lines")).otherwise(9999))
    again = {(r.customer_region, r.forecast_month): r.predicted_revenue for r in trends.revenue_forecast(changed, "2019-09-01").collect()}
    assert all(abs(again[k] - v) < 1e-6 for k, v in got.items())
