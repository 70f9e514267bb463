"""Keeping the conformed fact current batch by batch instead of rebuilding it.

Orders are taken in arrival order as successive batches.  Each batch builds
the conformed lines of its orders, finds the stored lines whose payments or
reviews have changed since, and upserts both, keyed by (order_id,
order_item_id), into the stored month-partitioned fact: only the purchase
months the batch touches are read, merged and rewritten (dynamic partition
overwrite), and re-applying a batch leaves the fact unchanged.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_dir, stored
from . import conformed as C
from .staging import stg_orders

KEY = ["order_id", "order_item_id"]
MONTH = "purchase_month"


def arrival_batches(raw_orders: DataFrame, batch_rows: int) -> DataFrame:
    """Raw orders with the number of their batch, in the order of files and of the rows in them."""
    placed = raw_orders.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    # One row per file.
    files = placed.groupBy("_file").agg((F.max("_row") + 1).alias("_rows"))
    before = files.select("_file", F.coalesce(F.sum("_rows").over(
        Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    return placed.join(F.broadcast(before), "_file").withColumn(
        "_batch", F.floor((F.col("_before") + F.col("_row")) / batch_rows)).drop("_file", "_row", "_before")


def fact_schema(spark: SparkSession, lines: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in lines.schema.fields)


def upsert_batch(spark: SparkSession, fact_path: str, staging_path: str, batch_lines: DataFrame,
                 schema_ddl: str) -> None:
    """Merge one batch of conformed lines into the stored fact by key.

    Rows of the touched months are read, matching keys replaced, new keys
    inserted; the merged months are swapped in with a dynamic partition
    overwrite, so untouched months are never rewritten.
    """
    new = batch_lines.withColumn(MONTH, F.trunc("purchase_date", "month"))
    new.write.mode("overwrite").parquet(staging_path + "/new")
    new = spark.read.parquet(staging_path + "/new")
    months = new.select(MONTH).distinct()
    current = spark.read.schema(schema_ddl + f", {MONTH} date").parquet(fact_path)
    # One row per purchase month.
    touched = current.join(F.broadcast(months), current[MONTH].eqNullSafe(months[MONTH]), "left_semi")
    kept = touched.join(new.select(*KEY), KEY, "left_anti")
    merged = kept.unionByName(new)
    # Spark writes these months beside the fact and swaps them in when all rows are read and written.
    (merged.repartitionByRange(MONTH, "order_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(MONTH).parquet(fact_path))


def changed_lines(fact: DataFrame, attachments: DataFrame) -> DataFrame:
    """Stored lines of orders whose first payment or latest review is another one now, with the new ones."""
    now = attachments.toDF("_order", "_payment", "_review")
    # Orders are compared by these few columns alone, and whole lines are joined with the changed orders only.
    known = fact.select("order_id", "first_payment_sequential", "latest_review_id")
    changed = stored(known.join(now, F.col("order_id") == F.col("_order"), "left").where(
        ~F.col("first_payment_sequential").eqNullSafe(F.col("_payment")) | ~F.col("latest_review_id").eqNullSafe(F.col("_review")))
        .select(F.col("order_id").alias("_order"), "_payment", "_review").distinct(), "changed_orders")
    return fact.join(changed, F.col("order_id").eqNullSafe(F.col("_order"))) \
        .withColumns({"first_payment_sequential": F.col("_payment"), "latest_review_id": F.col("_review")}) \
        .select(*C.CONFORMED_COLUMNS)


def apply_orders(spark: SparkSession, fact_path: str, work: str, orders: DataFrame, items: DataFrame, customers: DataFrame,
                 attachments: DataFrame, register: DataFrame) -> DataFrame:
    """Merge a batch of staged orders, and earlier ones whose payments or reviews changed, into the fact at ``fact_path``.

    Only what belongs to the batch is read of the other tables' joins, and only
    the purchase months that it touches are rewritten.
    """
    own = orders.select("order_id")
    header = C.order_header(orders, customers, attachments.join(own, "order_id", "left_semi"))
    lines = C.conformed_lines(items.join(own, "order_id", "left_semi"), header, register)
    ddl = fact_schema(spark, lines)
    try:
        fact = spark.read.schema(ddl + f", {MONTH} date").parquet(fact_path)
        lines = lines.unionByName(changed_lines(fact, attachments).join(own, "order_id", "left_anti").select(*lines.columns))
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        lines.limit(0).withColumn(MONTH, F.trunc("purchase_date", "month")).write.partitionBy(MONTH).parquet(fact_path)
    upsert_batch(spark, fact_path, work, lines, ddl)
    return spark.read.schema(ddl + f", {MONTH} date").parquet(fact_path).select(*C.CONFORMED_COLUMNS)


def incremental_fact_merge(spark: SparkSession, models, fact_path: str | None = None, batches: int = 4) -> DataFrame:
    """Apply the raw orders in ``batches`` arrival-ordered batches to the stored fact."""
    raw_orders = models.raw_as_stored("raw_orders")
    work = scratch_dir(spark, "incremental_fact")
    fact_path = fact_path or f"{work}/fact"
    tagged = stored(arrival_batches(raw_orders, max(1, math.ceil(raw_orders.count() / batches))), "arrived_orders")
    attachments = stored(C.order_attachments(models.get("stg_order_payments"), models.get("stg_order_reviews")), "attachments")
    register = stored(models.get("sellers_latest_batch"), "register")
    for k in range(batches):
        fact = apply_orders(spark, fact_path, f"{work}/stage_{k}", stg_orders(tagged.where(F.col("_batch") == k).drop("_batch")),
                            models.get("stg_order_items"), models.get("stg_customers"), attachments, register)
    return fact
