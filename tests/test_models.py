"""Model-level cases on made-up rows and on the test tables: payment repair, product clamps, order labels, suites and invariants."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from starforge.plans import conformed as C
from starforge.plans import intermediate as I
from starforge.plans import jobs
from starforge.plans import marts as M
from starforge.plans.models import Models

def run_time():
    return F.lit(datetime(2020, 1, 1, tzinfo=timezone.utc)).cast("timestamp")


def test_payment_repair_cases(spark):
    pays = spark.createDataFrame([
        ("o1", 1, "CREDIT_CARD", 2, 50.0), ("o2", 1, "CREDIT_CARD", 4, 0.0), ("o3", 1, "BOLETO", 0, 0.0),
        ("o4", 1, "VOUCHER", 1, -5.0), ("o5", 1, "CREDIT_CARD", None, 50.0), ("o6", 1, "DEBIT_CARD", 1, None),
        ("o7", 1, "CREDIT_CARD", 30, 50.0)],
        "order_id string, payment_sequential long, payment_type string, payment_installments long, "
        "payment_value double")
    items = spark.createDataFrame([(o, 100.0, 20.0) for o in ("o1", "o2", "o3", "o5", "o6", "o7")],
                                  "order_id string, price double, freight_value double")
    out = {r.order_id: r for r in I.int_payments_cleaned(pays, items, run_time()).collect()}
    want = {"o1": (50.0, 2, "valid_original"), "o2": (30.0, 4, "corrected"), "o3": (None, 1, "corrected"),
            "o4": (None, 1, "corrected"), "o5": (50.0, 1, "corrected"), "o6": (None, 1, "valid_original"),
            "o7": (50.0, 30, "valid_original")}
    for k, (v, i, s) in want.items():
        r = out[k]
        assert (r.payment_value_corrected, r.payment_installments_corrected, r.payment_correction_status) == (v, i, s)
    dims = {r.order_id for r in M.dim_payments(I.int_payments_cleaned(pays, items, run_time()), run_time()).collect()}
    assert dims == {"o1", "o2", "o5", "o7"}


def test_product_clamps(spark):
    raw = spark.createDataFrame([
        ("p1", "Cama_Mesa ", 10, 10, None, 0, 10, 0, 10),
        ("p2", None, None, None, 21, 45000, 250, 5, 5),
        ("p3", "x", 1, 1, -1, -1, None, 1, 1)],
        "product_id string, product_category_name string, product_name_lenght long, "
        "product_description_lenght long, product_photos_qty long, product_weight_g long, "
        "product_length_cm long, product_height_cm long, product_width_cm long")
    from starforge.plans.staging import stg_products
    out = {r.product_id: r for r in I.int_products_enriched(stg_products(raw)).collect()}
    assert (out["p1"].product_weight_g_clean, out["p1"].product_photos_qty_clean) == (None, 0)
    assert (out["p2"].product_weight_g_clean, out["p2"].product_length_cm_clean,
            out["p2"].product_photos_qty_clean) == (40000.0, 200.0, 20)
    assert out["p1"].product_category_name_clean == "cama_mesa"
    assert (out["p1"].data_quality_level, out["p2"].data_quality_level, out["p3"].data_quality_level) == \
        ("High", "Low", "Medium")
    dims = {r.product_id: r for r in M.dim_products(I.int_products_enriched(stg_products(raw)), run_time()).collect()}
    assert dims["p1"].product_volume_cm3 == 0.0 and dims["p2"].weight_category == "Heavy"


def test_dim_orders_keeps_case_mismatch(spark, sf001):
    m = Models(spark, sf001)
    labels = m.get("dim_orders").select("order_stage", "order_outcome", "is_completed", "is_canceled").distinct()
    assert [tuple(r) for r in labels.collect()] == [("Other", "In Progress", 0, 0)]


def test_dimension_keys_are_dense(spark, sf001):
    m = Models(spark, sf001)
    for name, key in (("dim_customers", "customer_sk"), ("dim_products", "product_sk"),
                      ("dim_order_reviews", "review_sk")):
        df = m.get(name)
        r = df.agg(F.min(key), F.max(key), F.count_distinct(key), F.count(F.lit(1))).first()
        assert (r[0], r[1], r[2]) == (1, r[3], r[3])


def test_conformed_fact_keeps_line_grain(spark, sf001):
    m = Models(spark, sf001)
    fact = m.get("fact_order_items_conformed")
    lines = m.get("stg_order_items").join(m.get("stg_orders").select("order_id"), "order_id", "left_semi")
    assert fact.count() == lines.count() == fact.select("order_id", "order_item_id").distinct().count()
    a = fact.agg(F.sum("price")).first()[0]
    b = lines.agg(F.sum("price")).first()[0]
    assert abs(a - b) < 1e-6


def test_one_master_per_person(spark, sf001):
    m = Models(spark, sf001)
    c = m.get("int_customers_cleaned").where(F.col("customer_unique_id").isNotNull())
    per = c.groupBy("customer_unique_id").agg(F.sum(F.col("is_master_customer").cast("int")).alias("m"))
    assert per.where(F.col("m") != 1).count() == 0


def test_customer_lifetime_credits_every_order(spark, sf001):
    m = Models(spark, sf001)
    life = jobs.customer_lifetime(spark, sf001)
    orders_with_customer = m.get("stg_orders").join(m.get("stg_customers").select("customer_id"), "customer_id",
                                                    "left_semi").count()
    assert life.agg(F.sum("orders")).first()[0] == orders_with_customer
    assert life.count() == life.select("person_key").distinct().count()


def test_suite_counts_equal_stored_failures(spark, sf001, tmp_path):
    from starforge.plans.quality import run_suite
    m = Models(spark, sf001)
    res = {r.check_name: r.failures for r in run_suite(m, "stg_order_items", str(tmp_path)).collect()}
    items = m.get("stg_order_items")
    assert res["not_null_price"] == items.where(F.col("price").isNull()).count()
    assert res["in_set_valid_price"] == items.where(F.col("valid_price") != 1).count()
    stored = spark.read.parquet(os.path.join(str(tmp_path), "stg_order_items"))
    assert stored.where(F.col("check_name") == "not_null_price").count() == res["not_null_price"]


def test_a_check_that_passes_leaves_an_empty_table(spark, tmp_path):
    from starforge.operators.checks import Check, run_checks
    checks = [Check("not_null", "a"), Check("unique", "a")]
    for values, failures in (([None, 1, 1], [1, 1]), ([1, 2, 3], [0, 0]), ([], [0, 0])):
        df = spark.createDataFrame([(v,) for v in values], "a long")
        assert [r.failures for r in run_checks(spark, "m", df, checks, store_path=str(tmp_path)).collect()] == failures
        for check, n in zip(checks, failures, strict=True):
            table = spark.read.parquet(f"{tmp_path}/m/check_name={check.check_name}")
            assert table.count() == n and "a" in table.columns


def test_seller_batches_in_any_order_give_the_same_register(spark, odd, tmp_path):
    raw = Models(spark, odd).raw("raw_sellers")
    want = sorted(map(tuple, C.sellers_latest_batch(raw).collect()), key=str)
    times = sorted(r[0] for r in raw.select("_sdc_batched_at").distinct().collect())
    middle = times[len(times) // 2]
    early, late = (raw.where(F.col("_sdc_batched_at") <= middle), raw.where(F.col("_sdc_batched_at") > middle))
    path = str(tmp_path / "register")
    for arrived in (late, early, early, late):
        register = C.update_seller_register(path, arrived)
    assert sorted(map(tuple, register.drop("applied").collect()), key=str) == want


def test_rebuild_is_idempotent_and_month_filter_prunes(spark, sf001, tmp_path):
    from starforge.plans.warehouse import build_warehouse
    first = {r.model: r.row_count for r in build_warehouse(Models(spark, sf001), str(tmp_path)).collect()}
    again = {r.model: r.row_count for r in build_warehouse(Models(spark, sf001), str(tmp_path)).collect()}
    assert first == again and len(first) == 25
    fact = spark.table("marts_facts.fact_order_items")
    assert fact.count() == first["fact_order_items"]
    one_month = fact.where(F.col("purchase_month") == F.lit("2018-11-01").cast("date"))
    plan = one_month._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(purchase_month" in plan
    from starforge.plans.warehouse import warehouse_table_list
    tables = {(r.layer, r.table_name) for r in warehouse_table_list(spark).collect()}
    assert len(tables) == 14 and ("marts_facts", "fact_order_items") in tables
