"""Filled carts that no purchase followed, from visits and orders that stream in.

Orders can arrive weeks after their purchase, so no watermark may close a
cart.  The streams only sift and store what arrives, each micro-batch in its
own partition, which a replay overwrites; carts and purchases are matched when
the result is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.schemas import SHOP_DDL

DAYS_TO_BUY = 7


def cart_stream(spark: SparkSession, source: str, carts: str, latest: str, checkpoint: str,
                max_files_per_trigger: int | None = None) -> None:
    """Store the visits with cart additions in ``carts`` and each micro-batch's latest visit time in ``latest``."""
    reader = spark.readStream.schema(SHOP_DDL["raw_site_visits"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        for df, path in ((batch.where(F.col("cart_additions") != 0), carts), (batch.agg(F.max("visited_at").alias("latest")), latest)):
            df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
                .partitionBy("batch_id").parquet(path)

    reader.parquet(source).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start().awaitTermination()


def read_carts(spark: SparkSession, carts: str, latest: str) -> DataFrame:
    """The stored visits whose time to buy is up."""
    visits = spark.read.schema(SHOP_DDL["raw_site_visits"]).parquet(carts).drop("batch_id")
    end = spark.read.schema("latest timestamp").parquet(latest).agg(F.max("latest")).first()[0]
    return visits.where(_last_moment("visited_at") <= F.lit(end).cast("timestamp"))


def _last_moment(visited_at: str) -> Column:
    return F.col(visited_at) + F.make_dt_interval(F.lit(DAYS_TO_BUY))


def abandoned_carts(visits: DataFrame, stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Carts per person and moment that no purchase of the person followed within seven days.

    A purchase is looked up under its own period of seven days and the one
    before, so the join's key holds the time too and nobody's whole history
    meets in one task.
    """
    def period(at: str) -> Column:
        return F.floor(F.unix_seconds(at) / (DAYS_TO_BUY * 86400))

    carts = visits.distinct().groupBy("customer_unique_id", "visited_at").agg(F.sum("cart_additions").alias("cart_additions")) \
        .where(F.col("cart_additions") > 0).withColumn("period", period("visited_at"))
    own = period("order_purchase_timestamp")
    bought = stg_orders.where(F.col("order_purchase_timestamp").isNotNull()).join(stg_customers, "customer_id").select(
        F.col("customer_unique_id").alias("_person"), F.col("order_purchase_timestamp").alias("_at"), F.explode(F.array(own, own - 1)).alias("_period"))
    settled = (F.col("customer_unique_id") == F.col("_person")) & (F.col("period") == F.col("_period")) \
        & F.col("_at").between(F.col("visited_at"), _last_moment("visited_at"))
    return carts.join(bought, settled, "left_anti").select("customer_unique_id", "visited_at", "cart_additions")
