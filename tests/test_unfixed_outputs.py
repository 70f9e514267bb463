"""Jobs whose output is defined by their purpose: checked by properties and brute force."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starforge.plans import jobs
from starforge.plans.geography import geo_outlier_points
from starforge.plans.models import Models


def test_payment_risk_reasons_follow_the_rules(spark, odd):
    scored = jobs.payment_fraud_scoring(spark, odd)
    rows = scored.collect()
    assert all(0.0 <= r.risk_score <= 1.0 for r in rows)
    pays = {(r.order_id, r.payment_sequential): r for r in Models(spark, odd).get("stg_order_payments").collect()}
    for r in rows:
        src = pays[(r.order_id, r.payment_sequential)]
        many = src.payment_installments is not None and src.payment_installments > 12
        assert ("many_installments" in r.risk_reasons) == many
        unknown = src.payment_type is None or src.payment_type == "NOT_DEFINED"
        assert ("unknown_payment_type" in r.risk_reasons) == unknown
    keys = [(r.order_id, r.payment_sequential) for r in rows]
    assert len(keys) == len(set(keys))


def test_star_integrity_counts(spark, sf001):
    res = {(r.check, r.subject): r for r in jobs.star_integrity_checks(spark, sf001).collect()}
    m = Models(spark, sf001)
    assert res[("grain_unique_order_line", "fact_order_items_conformed")].failures == 0
    fact = m.get("fact_order_items")
    dup = fact.groupBy("order_id", "order_item_id").count().where(F.col("count") > 1).count()
    assert res[("grain_unique_order_line", "fact_order_items")].failures == dup
    assert res[("null_customer_sk", "fact_order_items")].failures == 0


def test_geo_outliers_match_brute_force(spark, sf001):
    pts = Models(spark, sf001).get("zip_consolidated_points").collect()
    by_state = {}
    for p in pts:
        by_state.setdefault(p.geolocation_state, []).append(p)

    def quantile(vals, q):
        vals = sorted(vals)
        h = (len(vals) - 1) * q
        lo = math.floor(h)
        hi = min(lo + 1, len(vals) - 1)
        return vals[lo] + (h - lo) * (vals[hi] - vals[lo])

    def km(a, b, c, d):
        dl, dg = math.radians(c - a), math.radians(d - b)
        x = math.sin(dl / 2) ** 2 + math.cos(math.radians(a)) * math.cos(math.radians(c)) * math.sin(dg / 2) ** 2
        return 2 * 6371.0 * math.asin(math.sqrt(x))

    want = set()
    for st, ps in by_state.items():
        clat = quantile([p.consolidated_lat for p in ps], 0.5)
        clng = quantile([p.consolidated_lng for p in ps], 0.5)
        d = [km(p.consolidated_lat, p.consolidated_lng, clat, clng) for p in ps]
        fence = quantile(d, 0.75) + 1.5 * (quantile(d, 0.75) - quantile(d, 0.25))
        want |= {(p.geolocation_zip_code_prefix, p.geolocation_city_normalized, st)
                 for p, di in zip(ps, d) if di > fence + 1e-9}
    got = {(r.geolocation_zip_code_prefix, r.geolocation_city_normalized, r.geolocation_state)
           for r in jobs.geo_outlier_points(spark, sf001).collect()}
    assert got == want


def test_churn_scores_rank_recent_buyers_lower(spark, sf001):
    m = Models(spark, sf001)
    scores = jobs.customer_churn_prediction(spark, sf001)
    persons = m.get("stg_customers").select("customer_id", F.coalesce("customer_unique_id", "customer_id")
                                            .alias("person_key"))
    last = (m.get("stg_orders").join(persons, "customer_id").groupBy("person_key")
            .agg(F.max("order_purchase_timestamp").alias("last")).where(F.col("last").isNotNull()))
    rows = scores.join(last, "person_key").collect()
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)
    rows.sort(key=lambda r: r.last)
    q = len(rows) // 4
    old = sum(r.churn_probability for r in rows[:q]) / q
    recent = sum(r.churn_probability for r in rows[-q:]) / q
    assert recent < old


def test_mart_keeps_the_fact_grain(spark, sf001):
    mart = jobs.mart_ecommerce_analytics(spark, sf001)
    fact = Models(spark, sf001).get("fact_order_items_conformed")
    n = mart.count()
    assert n == fact.count() == mart.select("order_id", "order_item_id").distinct().count()


def test_quality_gates_accuracy_and_uniqueness(spark, sf001):
    import duckdb
    gates = {r.dimension: r for r in jobs.quality_gates(spark, sf001).collect()}
    assert set(gates) == {"completeness", "validity", "accuracy", "consistency", "uniqueness"}
    con = duckdb.connect()
    bad, total = con.execute(
        f"SELECT count(*) FILTER (WHERE NOT (geolocation_lat BETWEEN -35 AND 5 AND geolocation_lng BETWEEN -75 AND -30)),"
        f" count(*) FROM read_parquet('{sf001}/raw_geolocation.parquet')"
        f" WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL").fetchone()
    a = gates["accuracy"]
    assert (a.issues, a.evaluated) == (bad, total) and abs(a.measured - (1 - bad / total)) < 1e-12
    assert a.passed == (bad == 0)


def test_far_point_of_a_state_is_an_outlier(spark):
    near = [(f"0100{k}", "a", "SP", -23.5 - k / 100, -46.6) for k in range(9)]
    points = spark.createDataFrame(
        [*near, ("09999", "b", "SP", -3.0, -60.0), ("20000", "c", None, -22.9, -43.2)],
        "geolocation_zip_code_prefix string, geolocation_city_normalized string, geolocation_state string, "
        "consolidated_lat double, consolidated_lng double")
    found = geo_outlier_points(points).collect()
    assert [r.geolocation_zip_code_prefix for r in found] == ["09999"]
    assert found[0].distance_km > 2000 > found[0].upper_fence_km
