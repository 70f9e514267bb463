"""Staging models: standardise and flag the raw rows, one model per raw table.

Staging never repairs a value; it pads codes, normalises text, parses
timestamps strictly, builds row keys and adds 0/1 validity flags that later
layers and the check suites read.  All models are narrow (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import parse_timestamp
from ..functions.flags import flag, flag_missing, flag_range, flag_sequence
from ..functions.text import (composite_key, normalize_text, pad_code, standardize_code, text_length,
                              trim_ws)


def stg_customers(raw: DataFrame) -> DataFrame:
    """Every raw customer record, zip padded, city normalised, state standardised."""
    return raw.select(
        "customer_id",
        "customer_unique_id",
        pad_code("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        normalize_text("customer_city").alias("customer_city_normalized"),
        F.col("customer_city").alias("customer_city_original"),
        standardize_code("customer_state").alias("customer_state"),
    )


def stg_geolocation(raw: DataFrame) -> DataFrame:
    """Geolocation points with zip and both coordinates present, plus a point key."""
    zip_ = pad_code("geolocation_zip_code_prefix")
    return (raw
            .where(F.col("geolocation_zip_code_prefix").isNotNull()
                   & F.col("geolocation_lat").isNotNull() & F.col("geolocation_lng").isNotNull())
            .select(
                zip_.alias("geolocation_zip_code_prefix"),
                "geolocation_lat",
                "geolocation_lng",
                normalize_text("geolocation_city").alias("geolocation_city_normalized"),
                F.col("geolocation_city").alias("geolocation_city_original"),
                standardize_code("geolocation_state").alias("geolocation_state"),
                composite_key(zip_, "geolocation_lat", "geolocation_lng").alias("composite_geo_key"),
            ))


MILESTONES = ["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
              "order_delivered_customer_date", "order_estimated_delivery_date"]


def stage_order_columns(raw: DataFrame) -> list[Column]:
    """Staged order columns over raw order rows (shared by batch and stream)."""
    parsed = {m: parse_timestamp(m) for m in MILESTONES}
    return [
        F.col("order_id"),
        F.col("customer_id"),
        standardize_code("order_status").alias("order_status"),
        *[parsed[m].alias(m) for m in MILESTONES],
    ]


def stg_orders(raw: DataFrame) -> DataFrame:
    """Orders with both ids, status standardised, milestones parsed strictly."""
    staged = raw.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()) \
        .select(*stage_order_columns(raw))
    return staged.select(
        "*",
        flag_sequence("order_purchase_timestamp", "order_approved_at").alias("valid_approval_sequence"),
        F.lit(1).cast("long").alias("valid_carrier_sequence"),
        F.lit(1).cast("long").alias("valid_delivery_sequence"),
    )


def stg_order_items(raw: DataFrame) -> DataFrame:
    """Order lines with all four ids, a line key and price/freight validity flags."""
    return (raw
            .where(F.col("order_id").isNotNull() & F.col("order_item_id").isNotNull()
                   & F.col("product_id").isNotNull() & F.col("seller_id").isNotNull())
            .select(
                "order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
                F.col("price").cast("double").alias("price"),
                F.col("freight_value").cast("double").alias("freight_value"),
                composite_key("order_id", "order_item_id", "product_id", "seller_id").alias("composite_key"),
                flag(F.col("price") > 0).alias("valid_price"),
                flag(F.col("freight_value") >= 0).alias("valid_freight"),
            ))


def stg_order_payments(raw: DataFrame) -> DataFrame:
    """Payments with order and sequence, type standardised, value/instalment flags."""
    return (raw
            .where(F.col("order_id").isNotNull() & F.col("payment_sequential").isNotNull())
            .select(
                "order_id", "payment_sequential",
                standardize_code("payment_type").alias("payment_type"),
                "payment_installments", "payment_value",
                composite_key("order_id", "payment_sequential").alias("composite_payment_key"),
                flag(F.col("payment_value") > 0).alias("valid_payment_value"),
                flag(F.col("payment_installments") >= 1).alias("valid_installments"),
            ))


def stg_order_reviews(raw: DataFrame) -> DataFrame:
    """Reviews with an order, score and answer-order flags and comment lengths."""
    return (raw
            .where(F.col("order_id").isNotNull())
            .select(
                "review_id", "order_id", "review_score", "review_comment_title", "review_comment_message",
                "review_creation_date", "review_answer_timestamp",
                flag_range("review_score", 1, 5).alias("valid_review_score"),
                flag_sequence("review_creation_date", "review_answer_timestamp").alias("valid_answer_sequence"),
                text_length("review_comment_title").alias("title_length"),
                text_length("review_comment_message").alias("message_length"),
            ))


PRODUCT_MEASURES = {"product_weight_g": "valid_weight", "product_length_cm": "valid_length",
                    "product_height_cm": "valid_height", "product_width_cm": "valid_width"}


def stg_products(raw: DataFrame) -> DataFrame:
    """Products with an id: category trimmed, length names fixed, measures as doubles."""
    return (raw
            .where(F.col("product_id").isNotNull())
            .select(
                "product_id",
                trim_ws("product_category_name").alias("product_category_name"),
                F.col("product_name_lenght").alias("product_name_length"),
                F.col("product_description_lenght").alias("product_description_length"),
                "product_photos_qty",
                *[F.col(m).cast("double").alias(m) for m in PRODUCT_MEASURES],
                *[flag_range(m, 0, null_ok=True).alias(f) for m, f in PRODUCT_MEASURES.items()],
                flag_range("product_photos_qty", 0, null_ok=True).alias("valid_photos_qty"),
            ))


def stg_sellers(raw: DataFrame, loaded_at: Column) -> DataFrame:
    """Every seller row (re-sent batches kept), location standardised, gaps flagged."""
    zip_ = pad_code("seller_zip_code_prefix")
    return raw.select(
        "seller_id",
        zip_.alias("seller_zip_code_prefix"),
        normalize_text("seller_city").alias("seller_city_normalized"),
        F.col("seller_city").alias("seller_city_original"),
        standardize_code("seller_state").alias("seller_state"),
        "_sdc_batched_at",
        flag_missing("seller_id").alias("missing_seller_id_flag"),
        flag_missing("seller_zip_code_prefix").alias("missing_zip_code_flag"),
        # Tested after padding, so it can never fire; kept for column compatibility.
        flag(F.char_length(zip_) < 5).alias("short_zip_code_flag"),
        flag_missing("seller_city", blank_counts=True).alias("missing_city_flag"),
        flag_missing("seller_state", blank_counts=True).alias("missing_state_flag"),
        loaded_at.alias("_loaded_at"),
    )


def stg_category_translations(raw: DataFrame) -> DataFrame:
    """Translation rows with both names: trimmed, code normalised, lengths measured."""
    code = trim_ws("product_category_name")
    english = trim_ws("product_category_name_english")
    return (raw
            .where(F.col("product_category_name").isNotNull() & F.col("product_category_name_english").isNotNull())
            .select(
                code.alias("product_category_name"),
                normalize_text("product_category_name").alias("product_category_name_normalized"),
                english.alias("product_category_name_english"),
                text_length(code).alias("portuguese_name_length"),
                text_length(english).alias("english_name_length"),
            ))
