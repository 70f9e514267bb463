"""Star schema: eight dimensions with dense surrogate keys and the order-line fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import labels as L
from ..functions.dates import date_key, date_names, date_parts, date_spine
from ..functions.flags import flag, safe_percentage
from ..functions.text import pad_code
from ..operators.keys import surrogate_key


def _mart_audit(run_ts: Column, source: str) -> list[Column]:
    return [run_ts.alias("created_at"), F.lit(source).alias("source_model")]


def dim_customers(customers: DataFrame, run_ts: Column) -> DataFrame:
    """One keyed row per cleaned customer record (non-masters kept)."""
    rows = customers.select(
        "customer_unique_id", "customer_id", "customer_zip_code_prefix",
        F.col("customer_city_normalized").alias("customer_city"),
        F.col("customer_state_normalized").alias("customer_state"),
        "customer_region",
        L.customer_market_tier("customer_state_normalized").alias("market_tier"),
        *_mart_audit(run_ts, "int_customers_cleaned"))
    return surrogate_key(rows, ["customer_unique_id", "customer_id"], "customer_sk")


def dim_date(spark: SparkSession, run_ts: Column, start: str = "2016-01-01", end: str = "2020-12-31") -> DataFrame:
    """Calendar from ``start`` to ``end`` inclusive with business attributes."""
    d = F.col("full_date")
    days = date_spine(spark, start, end)
    return days.select(
        date_key(d).alias("date_sk"),
        date_key(d).alias("date_key"),
        d,
        *[c.alias(n) for n, c in date_parts(d).items()],
        *[c.alias(n) for n, c in date_names(d).items()],
        L.quarter_name(F.month(d)).alias("quarter_name"),
        F.date_format(d, "EEEE").alias("weekday_name"),
        L.weekday_indicator(F.dayofweek(d)).alias("weekday_indicator"),
        L.brazilian_holiday(F.month(d), F.dayofmonth(d)).alias("brazilian_holiday"),
        L.shopping_season(F.month(d)).alias("shopping_season"),
        *_mart_audit(run_ts, "generated_date_dimension"))


def dim_geolocation(geo: DataFrame, run_ts: Column) -> DataFrame:
    """Keyed by zip over consolidated and estimated points (a zip may repeat)."""
    rows = geo.select(
        "geolocation_zip_code_prefix",
        F.col("geolocation_city_normalized").alias("geolocation_city"),
        "geolocation_state",
        F.col("consolidated_lat").alias("geolocation_lat"),
        F.col("consolidated_lng").alias("geolocation_lng"),
        F.col("coordinate_confidence").alias("confidence_level"),
        L.state_region("geolocation_state").alias("region"),
        L.delivery_zone("geolocation_state").alias("delivery_zone"),
        L.metropolitan_area("consolidated_lat", "consolidated_lng").alias("metropolitan_area"),
        L.confidence_attribute("coordinate_confidence", 3).alias("coordinate_quality"),
        *_mart_audit(run_ts, "int_geolocation_consolidated"),
        F.col("geolocation_city_original").alias("_tie"))
    keyed = surrogate_key(rows, ["geolocation_zip_code_prefix", "geolocation_city", "geolocation_state", "_tie"],
                          "geolocation_sk")
    return keyed.drop("_tie")


def dim_order_reviews(reviews: DataFrame, run_ts: Column) -> DataFrame:
    """Reviews with a score from 1 to 5, labelled."""
    valid = reviews.where(F.col("review_score").between(1, 5))
    rows = valid.select(
        "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
        "review_creation_date", "review_answer_timestamp",
        L.review_sentiment("review_score").alias("review_sentiment"),
        L.review_category("review_score").alias("review_category"),
        L.comment_type("review_comment_title", "review_comment_message").alias("comment_type"),
        L.response_status("review_answer_timestamp").alias("response_status"),
        L.comment_detail_level("review_comment_message").alias("comment_detail_level"),
        *_mart_audit(run_ts, "stg_order_reviews"))
    return surrogate_key(rows, ["review_id", "order_id"], "review_sk")


def dim_orders(orders: DataFrame, run_ts: Column) -> DataFrame:
    """Order dimension; the labels test upper-case statuses against the
    lower-case status, so every order is 'Other' / 'In Progress' / 0 / 0."""
    status = F.col("order_status_clean")
    rows = orders.select(
        "order_id", "customer_id",
        status.alias("order_status"),
        L.order_stage(status).alias("order_stage"),
        L.order_outcome(status).alias("order_outcome"),
        flag(status == "DELIVERED").alias("is_completed"),
        flag(status == "CANCELED").alias("is_canceled"),
        *_mart_audit(run_ts, "int_orders_enriched"))
    return surrogate_key(rows, ["order_id"], "order_sk")


def dim_payments(payments: DataFrame, run_ts: Column) -> DataFrame:
    """Payments whose corrected value is positive, classed by type."""
    rows = payments.where(F.col("payment_value_corrected") > 0).select(
        "order_id", "payment_sequential", "payment_type",
        L.payment_category("payment_type").alias("payment_category"),
        L.payment_processing_type("payment_type").alias("payment_processing_type"),
        *_mart_audit(run_ts, "int_payments_cleaned"))
    return surrogate_key(rows, ["order_id", "payment_sequential"], "payment_sk")


def dim_products(products: DataFrame, run_ts: Column) -> DataFrame:
    """Products over clamped measurements with a placeholder English name and tiers."""
    volume = F.coalesce(
        F.col("product_length_cm_clean") * F.col("product_height_cm_clean") * F.col("product_width_cm_clean"),
        F.lit(0.0))
    rows = products.select(
        "product_id",
        F.col("product_category_name_clean").alias("product_category_name"),
        F.lit("English translation needed").alias("product_category_name_english"),
        "product_name_length", "product_description_length",
        F.col("product_photos_qty_clean").alias("product_photos_qty"),
        F.col("product_weight_g_clean").alias("product_weight_g"),
        F.col("product_length_cm_clean").alias("product_length_cm"),
        F.col("product_height_cm_clean").alias("product_height_cm"),
        F.col("product_width_cm_clean").alias("product_width_cm"),
        volume.alias("product_volume_cm3"),
        L.photo_quality_tier("product_photos_qty_clean").alias("photo_quality_tier"),
        L.weight_tier("product_weight_g_clean").alias("weight_category"),
        L.category_group("product_category_name_clean").alias("category_group"),
        L.content_quality("product_name_length", "product_description_length", "product_photos_qty_clean")
        .alias("content_quality"),
        *_mart_audit(run_ts, "int_products_enriched"))
    return surrogate_key(rows, ["product_id"], "product_sk")


def dim_sellers(sellers: DataFrame, run_ts: Column) -> DataFrame:
    """Seller rows (re-sent batches stay) with region, tier and logistics zone."""
    rows = sellers.select(
        "seller_id", "seller_zip_code_prefix",
        F.col("seller_city_normalized").alias("seller_city"),
        F.col("seller_state_normalized").alias("seller_state"),
        "seller_region",
        L.seller_market_tier("seller_state_normalized").alias("market_tier"),
        L.logistics_zone("seller_state_normalized").alias("logistics_zone"),
        *_mart_audit(run_ts, "int_sellers_cleaned"))
    return surrogate_key(rows, ["seller_id", "seller_zip_code_prefix", "seller_city"], "seller_sk")


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: total corrected value, mean corrected instalments, distinct types."""
    return payments.groupBy("order_id").agg(
        F.sum("payment_value_corrected").alias("total_payment_value"),
        F.avg("payment_installments_corrected").alias("payment_installments_avg"),
        F.count_distinct("payment_type").cast("long").alias("unique_payment_types"))


def fact_order_items(items: DataFrame, orders: DataFrame, payments: DataFrame, customers: DataFrame,
                     products: DataFrame, sellers: DataFrame, geo: DataFrame, latest_sellers: DataFrame,
                     run_ts: Column) -> DataFrame:
    """Order-line fact with dimension keys, date keys, payment rollups and labels.

    One row per order line whose order, customer, product and seller are known.
    A zip with several (city, state) rows gives its first geolocation key, and a
    seller sent in several batches the key of its latest row.
    """
    header = orders.select(
        "order_id", "customer_id",
        F.to_date("order_purchase_timestamp").alias("order_purchase_date"),
        *[date_key(c).alias(n) for c, n in (
            ("order_purchase_timestamp", "order_purchase_date_sk"),
            ("order_approved_at", "order_approved_date_sk"),
            ("order_delivered_carrier_date", "order_shipped_date_sk"),
            ("order_delivered_customer_date", "order_delivered_date_sk"),
            ("order_estimated_delivery_date", "order_estimated_delivery_date_sk"))],
        "approval_delay_hours", "delivery_days",
        F.col("order_lifecycle_stage").alias("lifecycle_stage"),
        F.col("order_status_clean").alias("order_status"))
    header = header.join(payment_rollup(payments), "order_id", "left")
    cust = customers.select("customer_id", "customer_sk", F.col("customer_zip_code_prefix").alias("_czip"))
    header = header.join(cust, "customer_id", "inner")
    geo_keys = geo.groupBy(F.col("geolocation_zip_code_prefix").alias("_czip")) \
        .agg(F.min("geolocation_sk").alias("geolocation_sk"))
    header = header.join(geo_keys, "_czip", "left")
    current = latest_sellers.select(F.col("seller_id").alias("_latest"),
                                    pad_code("seller_zip_code_prefix").alias("_latest_zip"))
    at_latest = F.col("seller_zip_code_prefix").eqNullSafe(F.col("_latest_zip"))
    seller_keys = sellers.join(current, F.col("seller_id") == F.col("_latest"), "left") \
        .groupBy("seller_id").agg(F.min_by("seller_sk", F.struct(~at_latest, "seller_sk")).alias("seller_sk"))
    lines = items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    f = (lines.join(header, "order_id", "inner")
         .join(products.select("product_id", "product_sk"), "product_id", "inner")
         .join(seller_keys, "seller_id", "inner"))
    rows = f.select(
        "customer_sk", "product_sk", "seller_sk", "geolocation_sk",
        "order_purchase_date_sk", "order_approved_date_sk", "order_shipped_date_sk",
        "order_delivered_date_sk", "order_estimated_delivery_date_sk",
        "order_id", "order_item_id", "product_id", "seller_id", "customer_id", "order_purchase_date",
        "price", "freight_value",
        (F.col("price") + F.col("freight_value")).alias("total_item_value"),
        "total_payment_value", "payment_installments_avg", "unique_payment_types",
        safe_percentage("freight_value", "price").alias("freight_percentage"),
        "approval_delay_hours", "delivery_days", "lifecycle_stage", "order_status",
        L.delivery_speed_category("delivery_days").alias("delivery_performance_category"),
        L.approval_speed_category("approval_delay_hours").alias("approval_speed_category"),
        run_ts.alias("created_at"))
    return surrogate_key(rows, ["order_id", "order_item_id"], "fact_order_item_sk")
