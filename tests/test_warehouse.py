"""The stored warehouse: the fact's grain, even writes and safe reruns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starforge.plans.models import Models
from starforge.plans.warehouse import store_model
from starforge.sources.sinks import cluster_rows, sink_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fact_has_one_row_per_known_line(spark, data_root, folder):
    models = Models(spark, f"{data_root}/{folder}")
    fact = models.get("fact_order_items").select("order_id", "order_item_id", "price").cache()
    lines = models.get("stg_order_items")
    for name, key in (("int_orders_enriched", "order_id"), ("dim_products", "product_id"), ("dim_sellers", "seller_id")):
        lines = lines.join(models.get(name).select(key).distinct(), key, "left_semi")
    known = models.get("int_orders_enriched").join(models.get("dim_customers").select("customer_id"), "customer_id", "left_semi")
    lines = lines.join(known.select("order_id"), "order_id", "left_semi")
    wanted = lines.agg(F.count("*"), F.sum("price")).first()
    got = fact.agg(F.count("*"), F.sum("price")).first()
    assert got[0] == wanted[0] > 0
    assert got[1] == pytest.approx(wanted[1])
    if folder != "odd":
        assert fact.select("order_id", "order_item_id").distinct().count() == got[0]


def test_rows_with_one_cluster_value_spread_over_tasks(spark):
    rows = spark.range(8000).select(F.col("id").alias("sk"), F.lit("one").alias("kind"))
    # Otherwise so few rows are put together again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parts = cluster_rows(rows, ["kind"], "sk").groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sizes = [r["count"] for r in parts]
    assert max(sizes) < 3 * 8000 / 8


def test_tables_are_replaced_where_they_lie(spark, tmp_path):
    first = spark.range(5).select(F.col("id").alias("sk"))
    assert sink_table(first, "layer_a", "kept", str(tmp_path / "one"), cluster_by=["sk"]).count() == 5
    # As after a restart with an empty catalog: the folder is there, the table is not.
    spark.sql("DROP TABLE layer_a.kept")
    assert sink_table(first.limit(3), "layer_a", "kept", str(tmp_path / "one")).count() == 3
    assert sink_table(first, "layer_a", "kept", str(tmp_path / "two")).count() == 5
    assert (tmp_path / "two" / "layer_a" / "kept").is_dir()


def test_partitioned_fact_is_stored_whole(spark, data_root, tmp_path):
    models = Models(spark, f"{data_root}/sf0.01")
    n = models.get("fact_order_items").count()
    for _ in range(2):
        assert store_model(models, "fact_order_items", "marts_facts", ["customer_sk"], str(tmp_path)).count() == n
        models = Models(spark, f"{data_root}/sf0.01")
