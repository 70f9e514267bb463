"""Lazy, memoised access to every model of the warehouse over one raw folder.

A ``Models`` object builds each model at most once per run (so a model read by
several others is one plan node, and Spark can reuse its exchanges), shares
one run time across all audit columns, and lets a job swap a model for its
stored copy once written (``put``) so downstream models read the table
instead of recomputing its lineage.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.raw import read_raw
from . import conformed as C
from . import intermediate as I
from . import marts as M
from . import staging as S


class Models:
    def __init__(self, spark: SparkSession, root: str, run_ts: datetime | None = None):
        self.spark = spark
        self.root = root
        run_time = run_ts or datetime.now(timezone.utc)
        self.run_time = run_time if run_time.tzinfo else run_time.replace(tzinfo=timezone.utc)
        self._cache: dict[str, DataFrame] = {}

    @property
    def ts(self) -> Column:
        """The run time as a timestamp literal (equal on every row of every model)."""
        return F.lit(self.run_time).cast("timestamp")

    def raw(self, name: str) -> DataFrame:
        """A raw table with its declared schema."""
        key = f"raw:{name}"
        if key not in self._cache:
            self._cache[key] = read_raw(self.spark, self.root, name)
        return self._cache[key]

    def raw_as_stored(self, name: str) -> DataFrame:
        """A raw table exactly as stored, its splits and rows in file (arrival) order."""
        return read_raw(self.spark, self.root, name)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            builder = getattr(self, f"_build_{name}", None)
            if builder is None:
                raise KeyError(f"unknown model {name!r}")
            self._cache[name] = builder()
        return self._cache[name]

    def put(self, name: str, df: DataFrame) -> None:
        """Replace a model by another DataFrame with the same rows (e.g. its stored table)."""
        self._cache[name] = df

    # staging
    def _build_stg_customers(self):
        return S.stg_customers(self.raw("raw_customers"))

    def _build_stg_geolocation(self):
        return S.stg_geolocation(self.raw("raw_geolocation"))

    def _build_stg_orders(self):
        return S.stg_orders(self.raw("raw_orders"))

    def _build_stg_order_items(self):
        return S.stg_order_items(self.raw("raw_order_items"))

    def _build_stg_order_payments(self):
        return S.stg_order_payments(self.raw("raw_order_payments"))

    def _build_stg_order_reviews(self):
        return S.stg_order_reviews(self.raw("raw_order_reviews"))

    def _build_stg_products(self):
        return S.stg_products(self.raw("raw_products"))

    def _build_stg_sellers(self):
        return S.stg_sellers(self.raw("raw_sellers"), self.ts)

    def _build_stg_category_translations(self):
        return S.stg_category_translations(self.raw("raw_category_translation"))

    # intermediate
    def _build_int_customers_cleaned(self):
        return I.int_customers_cleaned(self.get("stg_customers"), self.get("stg_orders"),
                                       self.get("stg_order_items"), self.ts)

    def _build_zip_consolidated_points(self):
        return I.zip_consolidated_points(self.get("stg_geolocation"))

    def _build_int_geolocation_consolidated(self):
        return I.int_geolocation_consolidated(self.get("stg_geolocation"), self.get("stg_customers"),
                                              self.get("stg_sellers"), self.ts,
                                              known=self.get("zip_consolidated_points"))

    def _build_int_orders_enriched(self):
        return I.int_orders_enriched(self.get("stg_orders"))

    def _build_int_payments_cleaned(self):
        return I.int_payments_cleaned(self.get("stg_order_payments"), self.get("stg_order_items"), self.ts)

    def _build_int_products_cleaned(self):
        return I.int_products_cleaned(self.get("stg_products"), self.ts)

    def _build_int_products_enriched(self):
        return I.int_products_enriched(self.get("stg_products"))

    def _build_int_sellers_cleaned(self):
        return I.int_sellers_cleaned(self.get("stg_sellers"), self.ts)

    # marts
    def _build_dim_customers(self):
        return M.dim_customers(self.get("int_customers_cleaned"), self.ts)

    def _build_dim_date(self):
        return M.dim_date(self.spark, self.ts)

    def _build_dim_geolocation(self):
        return M.dim_geolocation(self.get("int_geolocation_consolidated"), self.ts)

    def _build_dim_order_reviews(self):
        return M.dim_order_reviews(self.get("stg_order_reviews"), self.ts)

    def _build_dim_orders(self):
        return M.dim_orders(self.get("int_orders_enriched"), self.ts)

    def _build_dim_payments(self):
        return M.dim_payments(self.get("int_payments_cleaned"), self.ts)

    def _build_dim_products(self):
        return M.dim_products(self.get("int_products_enriched"), self.ts)

    def _build_dim_sellers(self):
        return M.dim_sellers(self.get("int_sellers_cleaned"), self.ts)

    def _build_fact_order_items(self):
        return M.fact_order_items(self.get("stg_order_items"), self.get("int_orders_enriched"),
                                  self.get("int_payments_cleaned"), self.get("dim_customers"),
                                  self.get("dim_products"), self.get("dim_sellers"),
                                  self.get("dim_geolocation"), self.get("sellers_latest_batch"), self.ts)

    # conformed star
    def _build_sellers_latest_batch(self):
        return C.sellers_latest_batch(self.raw("raw_sellers"))

    def _build_fact_order_items_conformed(self):
        header = C.order_header(self.get("stg_orders"), self.get("stg_customers"), C.order_attachments(
            self.get("stg_order_payments"), self.get("stg_order_reviews")))
        return C.conformed_lines(self.get("stg_order_items"), header, self.get("sellers_latest_batch"))

    def _build_translate_categories(self):
        return C.translate_categories(self.get("stg_products"), self.get("stg_category_translations"))
