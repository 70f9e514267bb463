"""Streams resume without loss or repeats; batch merges equal the rebuilt fact; the delivery model beats its baseline."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from starforge.plans import jobs
from starforge.plans.incremental import incremental_fact_merge
from starforge.plans.models import Models
from starforge.sources.raw import read_raw
from starforge.streaming import orders as O

from .compare import assert_same_rows, rows_of_spark


def _split_orders(spark, root, target, parts):
    """Write raw orders as ``parts`` files in arrival order (an input split like a real feed's)."""
    raw = read_raw(spark, root, "raw_orders").withColumn("_i", F.monotonically_increasing_id())
    n = raw.count()
    paths = []
    for k in range(parts):
        lo, hi = k * n // parts, (k + 1) * n // parts
        chunk = raw.orderBy("_i").limit(hi).exceptAll(raw.orderBy("_i").limit(lo)).drop("_i")
        path = os.path.join(target, f"part-{k:03d}")
        chunk.write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def test_stage_stream_resumes_without_loss_or_repeats(spark, odd, tmp_path):
    parts = _split_orders(spark, odd, str(tmp_path / "parts"), 3)
    src = str(tmp_path / "feed")
    os.makedirs(src)
    out, quarantine, ckpt = (str(tmp_path / x) for x in ("out", "quarantine", "ckpt"))
    for p in parts[:2]:
        os.symlink(p, os.path.join(src, os.path.basename(p)))
    O.stage_orders_stream(spark, src + "/*", out, quarantine, ckpt, max_files_per_trigger=1)
    os.symlink(parts[2], os.path.join(src, os.path.basename(parts[2])))
    O.stage_orders_stream(spark, src + "/*", out, quarantine, ckpt, max_files_per_trigger=1)
    got = rows_of_spark(O.read_staged(spark, out))
    want = rows_of_spark(Models(spark, odd).get("stg_orders"))
    assert_same_rows(got, want)
    bad = spark.read.parquet(quarantine)
    assert bad.where(F.col("order_purchase_timestamp").isNull()).count() == 0


def test_monthly_revenue_stream_equals_batch(spark, odd):
    got = rows_of_spark(jobs.revenue_by_region_month(spark, odd).where(F.col("purchase_month").isNotNull())
                        .groupBy("purchase_month").agg(F.sum("orders"), F.sum("items"), F.sum("revenue")))
    from starforge.streaming.jobs import stream_monthly_revenue
    assert_same_rows(rows_of_spark(stream_monthly_revenue(spark, odd)), got)


def test_incremental_merge_equals_rebuild_for_any_batch_count(spark, odd):
    want = rows_of_spark(Models(spark, odd).get("fact_order_items_conformed"))
    for batches in (1, 3):
        got = rows_of_spark(incremental_fact_merge(spark, Models(spark, odd), batches=batches))
        assert_same_rows(got, want)


def test_delivery_model_beats_median_baseline(spark, sf001):
    m = Models(spark, sf001)
    pred = jobs.delivery_days_prediction(spark, sf001)
    orders = m.get("stg_orders")
    label = (F.unix_micros("order_delivered_customer_date") - F.unix_micros("order_purchase_timestamp")) / 86.4e9
    hist = orders.where(F.col("order_purchase_timestamp") < F.lit("2019-07-01").cast("timestamp")) \
        .select(label.alias("y")).where(F.col("y").isNotNull())
    median = hist.approxQuantile("y", [0.5], 0.0)[0]
    recent = orders.where(F.col("order_purchase_timestamp") >= F.lit("2019-07-01").cast("timestamp"))
    assert pred.count() == recent.count()
    j = recent.select("order_id", label.alias("y")).join(pred, "order_id").where(F.col("y").isNotNull())
    r = j.agg(F.avg(F.abs(F.col("predicted_days") - F.col("y"))).alias("mae"),
              F.avg(F.abs(F.lit(median) - F.col("y"))).alias("base")).first()
    assert r.mae <= 0.95 * r.base


def test_batches_refresh_changed_orders_and_can_be_applied_again(spark, odd, tmp_path):
    from starforge.plans import conformed as C
    from starforge.plans.incremental import apply_orders
    m = Models(spark, odd)
    orders, items, customers, register = (m.get(n) for n in (
        "stg_orders", "stg_order_items", "stg_customers", "sellers_latest_batch"))
    first, second = orders.where(F.col("order_id") < "8"), orders.where(F.col("order_id") >= "8")
    before = C.order_attachments(m.get("stg_order_payments"), m.get("stg_order_reviews"))
    # Made up for the test: every third order gets a later review, and some lose their payments.
    third = F.pmod(F.xxhash64("order_id"), F.lit(3))
    after = before.select("order_id", F.when(third != 1, F.col("first_payment_sequential")).alias("first_payment_sequential"),
                          F.when(third == 0, F.lit("new")).otherwise(F.col("latest_review_id")).alias("latest_review_id"))
    fact = str(tmp_path / "fact")
    for k, (batch, attachments) in enumerate([(first, before), (second, after), (second, after), (first, after)]):
        merged = apply_orders(spark, fact, str(tmp_path / f"s{k}"), batch, items, customers, attachments, register)
        if k:
            want = C.conformed_lines(items, C.order_header(orders, customers, after), register)
            assert_same_rows(rows_of_spark(merged), rows_of_spark(want))


def test_orders_are_taken_in_row_order(spark, tmp_path):
    from starforge.plans.incremental import arrival_batches
    for name, start in (("a", 0), ("b", 70)):
        spark.range(start, start + 70, 1, 1).write.parquet(str(tmp_path / f"x/{name}"))
    rows = arrival_batches(spark.read.parquet(str(tmp_path / "x/a"), str(tmp_path / "x/b")), 50).collect()
    assert {r.id: r._batch for r in rows} == {k: k // 50 for k in range(140)}


def test_upsert_keeps_no_second_copy_of_the_months(spark, tmp_path):
    from starforge.plans.incremental import upsert_batch
    ddl = "order_id string, order_item_id long, purchase_date date, price double"
    fact, work = str(tmp_path / "fact"), tmp_path / "work"
    day = datetime.date(2019, 5, 3)
    old = spark.createDataFrame([("a", 1, day, 1.0), ("b", 1, day, 2.0)], ddl)
    old.withColumn("purchase_month", F.trunc("purchase_date", "month")).write.partitionBy("purchase_month").parquet(fact)
    upsert_batch(spark, fact, str(work), spark.createDataFrame([("b", 1, day, 3.0), ("c", 1, day, 4.0)], ddl), ddl)
    assert {(r.order_id, r.price) for r in spark.read.parquet(fact).collect()} == {("a", 1.0), ("b", 3.0), ("c", 4.0)}
    assert [f.name for f in work.iterdir()] == ["new"]
