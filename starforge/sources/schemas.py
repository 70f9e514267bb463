"""Declared schemas of the nine raw marketplace tables.

Every column is nullable; zip codes arrive as integers (leading zeros lost) and
order milestones arrive as text, exactly as the loaders deliver them.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_DDL = {
    "raw_customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix bigint, "
        "customer_city string, customer_state string"),
    "raw_geolocation": (
        "geolocation_zip_code_prefix bigint, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string"),
    "raw_orders": (
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp string, order_approved_at string, "
        "order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string"),
    "raw_order_items": (
        "order_id string, order_item_id bigint, product_id string, seller_id string, "
        "shipping_limit_date timestamp, price double, freight_value double"),
    "raw_order_payments": (
        "order_id string, payment_sequential bigint, payment_type string, "
        "payment_installments bigint, payment_value double"),
    "raw_order_reviews": (
        "review_id string, order_id string, review_score bigint, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp, "
        "review_answer_timestamp timestamp"),
    "raw_products": (
        "product_id string, product_category_name string, product_name_lenght bigint, "
        "product_description_lenght bigint, product_photos_qty bigint, product_weight_g bigint, "
        "product_length_cm bigint, product_height_cm bigint, product_width_cm bigint"),
    "raw_sellers": (
        "seller_id string, seller_zip_code_prefix bigint, seller_city string, "
        "seller_state string, _sdc_batched_at timestamp"),
    "raw_category_translation": (
        "product_category_name string, product_category_name_english string"),
}

RAW_TABLES = tuple(RAW_DDL)

# Tables that the shop delivers beside the nine raw tables.
SHOP_DDL = {
    "raw_site_visits": (
        "customer_unique_id string, visited_at timestamp, pages_viewed bigint, cart_additions bigint, device string"),
}


def raw_schema(name: str) -> T.StructType:
    """The declared StructType of one raw table."""
    return T._parse_datatype_string(RAW_DDL[name])
