"""Writers: views, replaced tables, month-partitioned and clustered tables, check
failures, and the catalog listing of stored tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sink_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model without storing it (a session view)."""
    df.createOrReplaceTempView(name)
    return df


def ensure_layer(spark: SparkSession, layer: str, warehouse: str) -> None:
    """Create the catalog database of a layer, stored under ``warehouse``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}` LOCATION '{warehouse.rstrip('/')}/{layer}'")


def cluster_rows(df: DataFrame, cols: Sequence[str], unique: str) -> DataFrame:
    """Give each file a contiguous range of ``cols`` and sort it by them.

    The ``unique`` key ends the range key, so rows that share all of ``cols``
    still spread over as many tasks as their number asks for.
    """
    exprs = [F.col(c).asc_nulls_first() for c in [*cols, unique]]
    return df.repartitionByRange(*exprs).sortWithinPartitions(*exprs)


def sink_table(df: DataFrame, layer: str, name: str, warehouse: str,
               cluster_by: Sequence[str] | None = None, partition_by: str | None = None) -> DataFrame:
    """Fully replace table ``layer.name`` and return the stored table.

    The rows are written under ``warehouse`` and then registered in the catalog,
    so a folder left by an earlier or interrupted run is simply replaced.  The
    first column is the unique key that ends the range key of ``cluster_by``.
    ``partition_by`` names a column that becomes the directory partition (a
    NULL value gets its own partition directory).
    """
    spark = df.sparkSession
    ensure_layer(spark, layer, warehouse)
    keys = ([partition_by] if partition_by else []) + list(cluster_by or [])
    out = cluster_rows(df, keys, df.columns[0]) if keys else df
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static")
    path = f"{warehouse.rstrip('/')}/{layer}/{name}"
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    table = f"`{layer}`.`{name}`"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(table)
    return spark.table(table)


def sink_partitioned(df: DataFrame, path: str, date_col: str, unique: str, grain: str = "month",
                     partition_col: str = "purchase_month") -> DataFrame:
    """Write ``df`` partitioned by the month (or year) of ``date_col`` to ``path``.

    Within a month rows are spread by ``unique``.  With dynamic partition
    overwrite only the partitions present in ``df`` are replaced.  Returns the
    stored rows.
    """
    unit = {"month": "month", "year": "year"}[grain]
    keyed = df.withColumn(partition_col, F.trunc(F.col(date_col), unit))
    cluster_rows(keyed, [partition_col], unique).write.mode("overwrite").partitionBy(partition_col).parquet(path)
    return df.sparkSession.read.parquet(path)


def list_tables(spark: SparkSession, databases: Sequence[str]) -> DataFrame:
    """Stored base tables of the given catalog databases (views left out)."""
    rows = []
    for db in databases:
        if not spark.catalog.databaseExists(db):
            continue
        for t in spark.catalog.listTables(db):
            if t.tableType not in ("VIEW", "TEMPORARY") and not t.isTemporary:
                rows.append((db, t.name))
    return spark.createDataFrame(rows, "layer string, table_name string")

