"""Readers for the raw tables (source scans)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import RAW_DDL, SHOP_DDL


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference).

    Column pruning and filters applied later reach the Parquet scan.
    """
    ddl = RAW_DDL.get(name) or SHOP_DDL.get(name)
    if ddl is None:
        raise KeyError(f"unknown raw table {name!r}")
    return spark.read.schema(ddl).parquet(table_path(root, name))

