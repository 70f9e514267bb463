"""Structured Streaming jobs over arriving orders.

Both jobs read raw order files as a stream, keep their progress in a
checkpoint folder on shared storage, and write through ``foreachBatch`` in an
idempotent way (each micro-batch replaces only its own output), so a query
stopped at any point and restarted with the same checkpoint resumes without
losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import month_start, parse_timestamp
from ..plans.staging import stage_order_columns
from ..sources.schemas import RAW_DDL


def read_order_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw order files under ``source`` (a folder or a file pattern) as a stream."""
    reader = spark.readStream.schema(RAW_DDL["raw_orders"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def stage_orders_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Staged rows and quarantined rows (non-NULL purchase text that fails the pattern)."""
    from ..plans.staging import stg_orders
    staged = stg_orders(batch)
    bad = batch.where(F.col("order_purchase_timestamp").isNotNull()
                      & parse_timestamp("order_purchase_timestamp").isNull())
    return staged, bad


def stage_orders_stream(spark: SparkSession, source: str, output: str, quarantine: str, checkpoint: str,
                        max_files_per_trigger: int | None = None):
    """Run the staging stream until all available files are consumed.

    Staged rows are appended to ``output`` and quarantined raw rows to
    ``quarantine``, each micro-batch into its own ``batch_id`` partition, which
    a replay of the same batch overwrites.
    """
    stream = read_order_stream(spark, source, max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        staged, bad = stage_orders_batch(batch)
        for df, path in ((staged, output), (bad, quarantine)):
            (df.withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(path))

    q = (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def read_staged(spark: SparkSession, output: str) -> DataFrame:
    from ..plans.staging import stg_orders
    empty = stg_orders(spark.createDataFrame([], RAW_DDL["raw_orders"]))
    return spark.read.schema(empty.schema.add("batch_id", "long")).parquet(output).drop("batch_id")


def order_line_totals(stg_items: DataFrame, stg_orders_static_ids: DataFrame | None = None) -> DataFrame:
    """Per order: lines and sum of non-NULL prices (the static side of the revenue stream)."""
    return stg_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"))


def monthly_revenue_stream(spark: SparkSession, source: str, line_totals_path: str, output: str, checkpoint: str,
                           max_files_per_trigger: int | None = None):
    """Keep per-month revenue, lines and orders current as orders stream in.

    Staged stream orders join the stored per-order line totals (one row per
    order, so the static side stays small) and feed a stateful aggregate
    keyed by purchase month.  No watermark: orders arriving weeks late still
    count, and the state holds one row per month.  Each micro-batch replaces
    the stored totals with the complete, updated table.
    """
    from ..plans.staging import stg_orders
    stream = read_order_stream(spark, source, max_files_per_trigger)
    staged = stg_orders(stream).select("order_id", month_start("order_purchase_timestamp").alias("purchase_month"))
    totals = spark.read.parquet(line_totals_path)
    monthly = (staged.where(F.col("purchase_month").isNotNull())
               .join(totals, "order_id", "inner")
               .groupBy("purchase_month")
               .agg(F.count(F.lit(1)).cast("long").alias("orders"), F.sum("lines").cast("long").alias("items"),
                    F.sum("revenue").alias("revenue")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    q = (monthly.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return q


def read_monthly_revenue(spark: SparkSession, output: str) -> DataFrame:
    schema = "purchase_month date, orders bigint, items bigint, revenue double"
    df = spark.read.schema(schema).parquet(output)
    return df.select("purchase_month", "orders", "items", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
