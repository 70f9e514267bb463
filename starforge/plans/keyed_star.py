"""A star that is loaded batch by batch and whose surrogate keys never change.

The keys given so far are a table of their own, to which every batch adds the
ids it sees for the first time.  A batch gives keys first and merges its lines
into the fact afterwards, so a load that broke off can simply be run again:
ids that have a key keep it.
"""

from __future__ import annotations

import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import date_key
from ..operators.keys import positions_within_groups
from ..session import scratch_dir, stored
from . import conformed as C
from .incremental import MONTH, arrival_batches, fact_schema, upsert_batch
from .staging import stg_orders

ENTITIES = ("order", "customer", "product", "seller")
KEYS_DDL = "id string, sk bigint, entity string"
FACT_COLUMNS = ["order_id", "order_item_id", "customer_id", "product_id", "seller_id", *(f"{e}_sk" for e in ENTITIES),
                "purchase_date_sk", "price", "freight_value"]


def _read_or_create(spark: SparkSession, path: str, ddl: str, partition: str) -> DataFrame:
    """The table at ``path``, which is created empty if there is none."""
    try:
        return spark.read.schema(ddl).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    spark.createDataFrame([], ddl).write.partitionBy(partition).parquet(path)
    return spark.read.schema(ddl).parquet(path)


def give_keys(path: str, lines: DataFrame) -> DataFrame:
    """Add a key for every id in ``lines`` that has none to the key table at ``path``; returns the whole table."""
    spark = lines.sparkSession
    known = _read_or_create(spark, path, KEYS_DDL, "entity")
    ids = lines.select(F.explode(F.array(*[
        F.struct(F.lit(e).alias("entity"), F.col(f"{e}_id").alias("id")) for e in ENTITIES])).alias("x")).select("x.*").distinct()
    new = positions_within_groups(ids.join(known, ["entity", "id"], "left_anti"), ["entity"], ["id"], name="position")
    # One row per entity.
    last = F.broadcast(known.groupBy("entity").agg(F.max("sk").alias("last")))
    new.join(last, "entity", "left").select("id", (F.coalesce("last", F.lit(0)) + F.col("position")).alias("sk"), "entity") \
        .write.mode("append").partitionBy("entity").parquet(path)
    return spark.read.schema(KEYS_DDL).parquet(path)


def load_batch(store: str, work: str, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Give keys to the ids in the lines of the staged ``orders`` and merge the lines into the fact under ``store``."""
    spark = orders.sparkSession
    lines = stored(C.sales_lines(items, orders), "arrived_lines")
    keys = give_keys(f"{store}/keys", lines)
    for e in ENTITIES:
        lines = lines.join(keys.where(F.col("entity") == e).select(F.col("id").alias(f"{e}_id"), F.col("sk").alias(f"{e}_sk")), f"{e}_id")
    lines = lines.withColumn("purchase_date_sk", date_key("purchase_date")).select(*FACT_COLUMNS, "purchase_date")
    ddl = fact_schema(spark, lines)
    _read_or_create(spark, f"{store}/fact", f"{ddl}, {MONTH} date", MONTH)
    upsert_batch(spark, f"{store}/fact", work, lines, ddl)
    return spark.read.schema(f"{ddl}, {MONTH} date").parquet(f"{store}/fact").select(*FACT_COLUMNS)


def store_dimensions(store: str, attributes: dict[str, DataFrame]) -> None:
    """Replace each dimension under ``store``: every keyed id with its current attributes, NULL where it has none."""
    for entity, rows in attributes.items():
        keys = rows.sparkSession.read.schema(KEYS_DDL).parquet(f"{store}/keys").where(F.col("entity") == entity)
        keys.select(F.col("sk").alias(f"{entity}_sk"), F.col("id").alias(f"{entity}_id")).join(rows, f"{entity}_id", "left") \
            .write.mode("overwrite").parquet(f"{store}/dim_{entity}s")


def incremental_star_load(models, store: str, batches: int = 3) -> DataFrame:
    """Load all raw orders in ``batches`` parts in their order of arrival, then refresh the dimensions; returns the fact."""
    spark = models.spark
    raw_orders = models.raw_as_stored("raw_orders")
    work = scratch_dir(spark, "star_load")
    arrived = stored(arrival_batches(raw_orders, max(1, math.ceil(raw_orders.count() / batches))), "arrived_orders")
    for k in range(batches):
        fact = load_batch(store, f"{work}/{k}", stg_orders(arrived.where(F.col("_batch") == k).drop("_batch")), models.get("stg_order_items"))
    store_dimensions(store, {"order": models.get("stg_orders"), "customer": models.get("stg_customers"),
                             "product": models.get("stg_products"), "seller": models.get("sellers_latest_batch")})
    return fact
