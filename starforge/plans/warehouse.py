"""The whole raw-to-star rebuild, the stored-table listing and star integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from ..sources.sinks import list_tables, sink_table, sink_view
from .models import Models

# Every model of the warehouse in dependency order: (name, layer, materialisation, cluster columns).
WAREHOUSE_MODELS = [
    ("stg_customers", "staging", "view", None),
    ("stg_geolocation", "staging", "view", None),
    ("stg_orders", "staging", "view", None),
    ("stg_order_items", "staging", "view", None),
    ("stg_order_payments", "staging", "view", None),
    ("stg_order_reviews", "staging", "view", None),
    ("stg_products", "staging", "view", None),
    ("stg_sellers", "staging", "view", None),
    ("stg_category_translations", "staging", "view", None),
    ("int_customers_cleaned", "intermediate", "table", None),
    ("int_geolocation_consolidated", "intermediate", "table", None),
    ("int_orders_enriched", "intermediate", "view", None),
    ("int_payments_cleaned", "intermediate", "table", None),
    ("int_products_cleaned", "intermediate", "table", None),
    ("int_products_enriched", "intermediate", "view", None),
    ("int_sellers_cleaned", "intermediate", "table", None),
    ("dim_customers", "marts_dimensions", "table", ["customer_state", "customer_city"]),
    ("dim_date", "marts_dimensions", "table", ["year", "quarter"]),
    ("dim_geolocation", "marts_dimensions", "table", ["geolocation_state", "confidence_level"]),
    ("dim_order_reviews", "marts_dimensions", "table", ["review_score", "order_id"]),
    ("dim_orders", "marts_dimensions", "table", ["order_status"]),
    ("dim_payments", "marts_dimensions", "table", ["payment_type"]),
    ("dim_products", "marts_dimensions", "table", ["product_category_name_english"]),
    ("dim_sellers", "marts_dimensions", "table", ["seller_state", "seller_region"]),
    ("fact_order_items", "marts_facts", "table", ["customer_sk", "product_sk", "seller_sk"]),
]

STORED_LAYERS = ["intermediate", "marts_dimensions", "marts_facts"]


def store_model(models: Models, name: str, layer: str, cluster, warehouse: str) -> DataFrame:
    """Write one model as a replaced table and swap it in for downstream models."""
    df = models.get(name)
    if name == "fact_order_items":
        keyed = df.withColumn("purchase_month", F.trunc("order_purchase_date", "month"))
        stored = sink_table(keyed, layer, name, warehouse, cluster_by=cluster, partition_by="purchase_month")
        stored = stored.select(*df.columns)
    else:
        stored = sink_table(df, layer, name, warehouse, cluster_by=cluster).select(*df.columns)
    models.put(name, stored)
    return stored


def build_warehouse(models: Models, warehouse: str) -> DataFrame:
    """Rebuild every model in dependency order; one row per model with its row count.

    Views are published in the session; tables are fully replaced, so running
    again (or after an interrupted run) leaves the same tables.  Each stored
    table is read back by the models that depend on it, cutting their lineage.
    """
    published = []
    for name, layer, kind, cluster in WAREHOUSE_MODELS:
        if kind == "view":
            df = sink_view(models.get(name), name)
            if name == "stg_geolocation":
                # The points are read several times over: normalise their texts once.
                models.put(name, stored(df.drop("composite_geo_key"), name))
        else:
            df = store_model(models, name, layer, cluster, warehouse)
        published.append((name, layer, kind, df))
    # All row counts in one job: one small aggregate per model, unioned.
    counts = None
    for name, layer, kind, df in published:
        c = df.agg(F.lit(name).alias("model"), F.lit(layer).alias("layer"), F.lit(kind).alias("materialized"),
                   F.count(F.lit(1)).cast("long").alias("row_count"))
        counts = c if counts is None else counts.unionByName(c)
    return counts


def warehouse_table_list(spark: SparkSession) -> DataFrame:
    """Stored base tables of the intermediate and mart layers (views left out)."""
    return list_tables(spark, STORED_LAYERS)


def star_integrity_checks(models: Models) -> DataFrame:
    """Fact grain, NULL and unresolved dimension keys, unused dimension rows and zip coverage.

    One row per check: check, subject, failures, evaluated, status.
    """
    from ..session import checkpoint_root
    checkpoint_root(models.spark)
    # Each fact and dimension feeds several checks: store each once on the shared
    # checkpoint folder so the checks read it instead of rebuilding its lineage.
    for name in ("dim_customers", "dim_products", "dim_sellers", "dim_geolocation", "fact_order_items",
                 "fact_order_items_conformed"):
        models.put(name, models.get(name).checkpoint(eager=True))
    fact = models.get("fact_order_items")
    conformed = models.get("fact_order_items_conformed")
    results = []

    def add(check, subject, failures_df, evaluated_df):
        tally = (failures_df.select(F.lit(1).alias("_f"), F.lit(0).alias("_e"))
                 .unionByName(evaluated_df.select(F.lit(0).alias("_f"), F.lit(1).alias("_e"))))
        results.append(tally.agg(F.lit(check).alias("check"), F.lit(subject).alias("subject"),
                                 F.coalesce(F.sum("_f"), F.lit(0)).cast("long").alias("failures"),
                                 F.coalesce(F.sum("_e"), F.lit(0)).cast("long").alias("evaluated")))

    # grain: one fact row per order line
    for subject, df in (("fact_order_items", fact), ("fact_order_items_conformed", conformed)):
        dup = df.groupBy("order_id", "order_item_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        add("grain_unique_order_line", subject, dup, df)
    lines = models.get("stg_order_items").join(models.get("stg_orders").select("order_id"), "order_id", "left_semi")
    missing_lines = lines.select("order_id", "order_item_id").join(
        fact.select("order_id", "order_item_id"), ["order_id", "order_item_id"], "left_anti")
    add("lines_missing_from_fact", "fact_order_items", missing_lines, lines)
    # NULL dimension keys
    for k in ("customer_sk", "product_sk", "seller_sk", "geolocation_sk", "order_purchase_date_sk"):
        add(f"null_{k}", "fact_order_items", fact.where(F.col(k).isNull()), fact)
    # unresolved keys (fact -> dimension)
    dims = {"customer_sk": "dim_customers", "product_sk": "dim_products", "seller_sk": "dim_sellers",
            "geolocation_sk": "dim_geolocation"}
    for k, dim in dims.items():
        keys = models.get(dim).select(F.col(k).alias("_k"))
        add(f"unresolved_{k}", "fact_order_items",
            fact.where(F.col(k).isNotNull()).join(keys, F.col(k) == F.col("_k"), "left_anti"), fact)
    date_keys = models.get("dim_date").select(F.col("date_sk").alias("_k"))
    for k in ("order_purchase_date_sk", "order_approved_date_sk", "order_shipped_date_sk",
              "order_delivered_date_sk", "order_estimated_delivery_date_sk"):
        add(f"unresolved_{k}", "fact_order_items",
            fact.where(F.col(k).isNotNull()).join(date_keys, F.col(k) == F.col("_k"), "left_anti"), fact)
    # unused dimension rows (dimension -> fact)
    for k, dim in dims.items():
        used = fact.select(F.col(k).alias("_k")).distinct()
        d = models.get(dim)
        add(f"unused_{dim}_rows", dim, d.join(used, d[k] == F.col("_k"), "left_anti"), d)
    # zip coverage: customer and seller zips without a geolocation row
    geo_zips = models.get("dim_geolocation").select(F.col("geolocation_zip_code_prefix").alias("_z")).distinct()
    for subject, df, col in (("stg_customers", models.get("stg_customers"), "customer_zip_code_prefix"),
                             ("stg_sellers", models.get("stg_sellers"), "seller_zip_code_prefix")):
        zips = df.select(F.col(col).alias("z")).distinct()
        add("zip_without_geolocation", subject, zips.join(geo_zips, F.col("z") == F.col("_z"), "left_anti"), zips)
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("warn")))
