"""Surrogate keys that last over batches and runs, and carts from streams that stop and go on."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starforge.plans.keyed_star import ENTITIES, incremental_star_load
from starforge.plans.models import Models
from starforge.sources.raw import read_raw
from starforge.streaming import carts as K

from .compare import assert_same_rows, rows_of_spark

VALUES = ["order_id", "order_item_id", "customer_id", "product_id", "seller_id", "price", "freight_value"]


def test_keys_last_and_the_fact_equals_a_rebuild(spark, odd, tmp_path):
    store = str(tmp_path / "star")
    first = incremental_star_load(Models(spark, odd), store, batches=3)
    before = rows_of_spark(first)
    want = Models(spark, odd).get("fact_order_items_conformed")
    assert_same_rows(rows_of_spark(first.select(*VALUES)), rows_of_spark(want.select(*VALUES)))
    dates = want.select("order_id", "order_item_id", F.date_format("purchase_date", "yyyyMMdd").cast("long"))
    assert_same_rows(rows_of_spark(first.select("order_id", "order_item_id", "purchase_date_sk")), rows_of_spark(dates))
    for e in ENTITIES:
        n = first.agg(F.count_distinct(f"{e}_id").alias("ids"), F.count_distinct(f"{e}_sk").alias("keys"), F.min(f"{e}_sk").alias("low"),
                      F.count_distinct(f"{e}_id", f"{e}_sk").alias("pairs"), F.count_if(F.col(f"{e}_sk").isNull()).alias("none")).first()
        assert n.ids == n.keys == n.pairs and n.low >= 1 and n.none == 0
        stored = spark.read.parquet(f"{store}/dim_{e}s")
        assert stored.count() == stored.select(f"{e}_sk").distinct().count() == n.ids
    again = incremental_star_load(Models(spark, odd), store, batches=1)
    assert_same_rows(rows_of_spark(again), before)


def test_carts_are_the_same_however_the_visits_arrive(spark, odd, tmp_path):
    visits = read_raw(spark, odd, "raw_site_visits")
    feed, later = str(tmp_path / "feed"), str(tmp_path / "later")
    half = F.col("visited_at") < F.lit("2019-01-01")
    visits.where(half).repartition(3).write.parquet(feed)
    visits.where(~half).repartition(2).write.parquet(later)
    paths = [str(tmp_path / p) for p in ("carts", "latest", "checkpoint")]
    K.cart_stream(spark, feed, *paths, max_files_per_trigger=1)
    for name in os.listdir(later):
        if name.endswith(".parquet"):
            os.link(os.path.join(later, name), os.path.join(feed, name))
    K.cart_stream(spark, feed, *paths, max_files_per_trigger=1)
    K.cart_stream(spark, feed, *paths)
    m = Models(spark, odd)
    end = visits.agg(F.max("visited_at")).first()[0]
    due = visits.where((F.col("cart_additions") != 0) & (F.col("visited_at") <= F.lit(end) - F.expr("interval 7 days")))
    got = K.read_carts(spark, *paths[:2])
    assert_same_rows(rows_of_spark(got), rows_of_spark(due))


def test_a_purchase_settles_carts_of_the_seven_days_before(spark):
    # Made-up visits and orders.
    visits = spark.sql("""SELECT * FROM VALUES ('a', timestamp'2019-03-01 10:00:00', 1L, 2L, 'app'), ('a', timestamp'2019-03-01 10:00:00', 1L, 2L, 'app'),
        ('a', timestamp'2019-03-01 10:00:00', 4L, 1L, 'app'), ('a', timestamp'2019-03-02 10:00:00', 1L, 1L, 'app'),
        ('a', timestamp'2019-03-09 10:00:01', 1L, 1L, 'app'), ('b', timestamp'2019-03-02 10:00:00', 1L, 1L, NULL)
        AS t(customer_unique_id, visited_at, pages_viewed, cart_additions, device)""")
    orders = spark.sql("SELECT 'r' AS customer_id, timestamp'2019-03-09 10:00:00' AS order_purchase_timestamp")
    customers = spark.sql("SELECT * FROM VALUES ('r', 'a'), ('s', 'b') AS t(customer_id, customer_unique_id)")
    got = {(r.customer_unique_id, str(r.visited_at), r.cart_additions) for r in K.abandoned_carts(visits, orders, customers).collect()}
    assert got == {("a", "2019-03-01 10:00:00", 3), ("a", "2019-03-09 10:00:01", 1), ("b", "2019-03-02 10:00:00", 1)}
