"""The declared check suites of the staging, intermediate and mart models."""

from __future__ import annotations

from ..functions.labels import BRAZIL_STATES
from ..operators.checks import Check

ZIP_PATTERN = r"^[0-9]{5}\z"      # exactly five ASCII digits
ROWS = {"lo": 1000, "hi": 200000}  # accepted row count of the larger staged tables
ORDER_STATUSES = ["DELIVERED", "SHIPPED", "PROCESSING", "UNAVAILABLE", "CANCELED", "CREATED", "APPROVED",
                  "INVOICED"]
PAYMENT_TYPES = ["CREDIT_CARD", "BOLETO", "VOUCHER", "DEBIT_CARD"]


def _nn(col, severity="error"):
    return Check("not_null", col, severity=severity)


def _flag(col):
    return Check("in_set", col, {"values": [1]})


STAGING_SUITES: dict[str, list[Check]] = {
    "stg_customers": [
        Check("unique", "customer_id"), _nn("customer_id"),
        Check("unique", "customer_unique_id", severity="warn"),
        _nn("customer_zip_code_prefix"),
        Check("regex", "customer_zip_code_prefix", {"pattern": ZIP_PATTERN}),
        _nn("customer_city_normalized"), _nn("customer_state"),
        Check("in_set", "customer_state", {"values": BRAZIL_STATES}),
        Check("row_count", None, ROWS),
    ],
    "stg_geolocation": [
        _nn("geolocation_zip_code_prefix"),
        Check("regex", "geolocation_zip_code_prefix", {"pattern": ZIP_PATTERN}),
        _nn("geolocation_lat"), Check("between", "geolocation_lat", {"lo": -35, "hi": 5}),
        _nn("geolocation_lng"), Check("between", "geolocation_lng", {"lo": -75, "hi": -30}),
        _nn("geolocation_city_normalized"), _nn("geolocation_state"),
        Check("in_set", "geolocation_state", {"values": BRAZIL_STATES}),
        Check("unique", "composite_geo_key"),
    ],
    "stg_orders": [
        Check("unique", "order_id"), _nn("order_id"), _nn("customer_id"),
        Check("relationships", "customer_id", {"to": "stg_customers", "field": "customer_id"}),
        _nn("order_status"), Check("in_set", "order_status", {"values": ORDER_STATUSES}),
        _nn("order_purchase_timestamp"),
        _flag("valid_approval_sequence"), _flag("valid_carrier_sequence"), _flag("valid_delivery_sequence"),
        Check("row_count", None, ROWS),
    ],
    "stg_order_items": [
        Check("unique", "composite_key"), _nn("order_id"),
        Check("relationships", "order_id", {"to": "stg_orders", "field": "order_id"}),
        _nn("order_item_id"), _nn("product_id"),
        Check("relationships", "product_id", {"to": "stg_products", "field": "product_id"}),
        _nn("seller_id"),
        Check("relationships", "seller_id", {"to": "stg_sellers", "field": "seller_id"}),
        _nn("price"), Check("between", "price", {"lo": 0.01, "hi": 10000}),
        _nn("freight_value"), Check("between", "freight_value", {"lo": 0, "hi": 1000}),
        _flag("valid_price"), _flag("valid_freight"),
        Check("row_count", None, ROWS),
    ],
    "stg_order_payments": [
        Check("unique", "composite_payment_key"), _nn("order_id"),
        Check("relationships", "order_id", {"to": "stg_orders", "field": "order_id"}),
        _nn("payment_sequential"), _nn("payment_value"),
        Check("between", "payment_value", {"lo": 0.01, "hi": 10000}),
        _nn("payment_installments"), Check("between", "payment_installments", {"lo": 1, "hi": 24}),
        _nn("payment_type"), Check("in_set", "payment_type", {"values": PAYMENT_TYPES}),
        _flag("valid_payment_value"), _flag("valid_installments"),
    ],
    "stg_order_reviews": [
        Check("unique", "review_id", severity="warn"), _nn("order_id"),
        Check("relationships", "order_id", {"to": "stg_orders", "field": "order_id"}),
        _nn("review_score"), Check("between", "review_score", {"lo": 1, "hi": 5}),
        _flag("valid_review_score"), _flag("valid_answer_sequence"),
        Check("between", "title_length", {"lo": 0, "hi": 1000}, severity="warn"),
        Check("between", "message_length", {"lo": 0, "hi": 5000}, severity="warn"),
    ],
    "stg_products": [
        Check("unique", "product_id"), _nn("product_id"), _nn("product_category_name"),
        Check("relationships", "product_category_name",
              {"to": "stg_category_translations", "field": "product_category_name"}),
        Check("between", "product_photos_qty", {"lo": 0, "hi": 50}, severity="warn"),
        _flag("valid_weight"), _flag("valid_length"), _flag("valid_height"), _flag("valid_width"),
        _flag("valid_photos_qty"),
    ],
    "stg_sellers": [
        Check("unique", "seller_id"), _nn("seller_id"), _nn("seller_zip_code_prefix"),
        Check("regex", "seller_zip_code_prefix", {"pattern": ZIP_PATTERN}),
        _nn("seller_city_normalized"), _nn("seller_state"),
        Check("in_set", "seller_state", {"values": BRAZIL_STATES}),
    ],
    "stg_category_translations": [
        _nn("product_category_name"), Check("unique", "product_category_name"),
        _nn("product_category_name_english"),
        Check("between", "portuguese_name_length", {"lo": 1, "hi": 100}),
        Check("between", "english_name_length", {"lo": 1, "hi": 100}),
    ],
}

# Intermediate and mart checks warn by default.  Checks the models declare on
# columns or models that do not exist point at the columns that carry that
# meaning (consolidated coordinates, the normalised or clean category, and the
# order-line fact with its composite grain).
LATER_SUITES: dict[str, list[Check]] = {
    "int_customers_cleaned": [
        _nn("customer_id", "warn"), Check("unique", "customer_id", severity="warn"),
        _nn("customer_unique_id", "warn"), _nn("is_master_customer", "warn")],
    "int_geolocation_consolidated": [
        _nn("geolocation_zip_code_prefix", "warn"), _nn("consolidated_lat", "warn"),
        _nn("consolidated_lng", "warn")],
    "int_orders_enriched": [
        _nn("order_id", "warn"), Check("unique", "order_id", severity="warn"), _nn("customer_id", "warn"),
        _nn("order_status_clean", "warn")],
    "int_payments_cleaned": [
        _nn("order_id", "warn"), _nn("payment_sequential", "warn"), _nn("payment_value_corrected", "warn")],
    "int_products_cleaned": [
        _nn("product_id", "warn"), Check("unique", "product_id", severity="warn"),
        _nn("product_category_normalized", "warn")],
    "int_products_enriched": [
        _nn("product_id", "warn"), Check("unique", "product_id", severity="warn"),
        _nn("product_category_name_clean", "warn")],
    "int_sellers_cleaned": [
        _nn("seller_id", "warn"), Check("unique", "seller_id", severity="warn"),
        _nn("seller_state_normalized", "warn")],
    "dim_customers": [
        _nn("customer_id", "warn"), Check("unique", "customer_id", severity="warn"),
        _nn("customer_zip_code_prefix", "warn")],
    "dim_products": [_nn("product_id", "warn"), Check("unique", "product_id", severity="warn")],
    "dim_sellers": [_nn("seller_id", "warn"), Check("unique", "seller_id", severity="warn")],
    "dim_payments": [
        _nn("payment_sk", "warn"), Check("unique", "payment_sk", severity="warn"), _nn("order_id", "warn"),
        _nn("payment_type", "warn"),
        Check("accepted_values", "payment_type", {"values": PAYMENT_TYPES + ["NOT_DEFINED"]}, severity="warn")],
    "dim_orders": [
        _nn("order_sk", "warn"), Check("unique", "order_sk", severity="warn"), _nn("order_id", "warn"),
        Check("unique", "order_id", severity="warn"), _nn("order_status", "warn"),
        Check("accepted_values", "order_status", {"values": ORDER_STATUSES}, severity="warn")],
    "dim_order_reviews": [
        _nn("review_sk", "warn"), Check("unique", "review_sk", severity="warn"), _nn("order_id", "warn"),
        Check("unique", "review_id", severity="warn"), _nn("review_score", "warn"),
        Check("accepted_values", "review_score", {"values": [1, 2, 3, 4, 5]}, severity="warn")],
    "fact_order_items": [
        _nn("order_id", "warn"), _nn("customer_id", "warn"),
        Check("unique", None, {"columns": ["order_id", "order_item_id"]}, severity="warn",
              name="unique_order_id_order_item_id"),
        Check("relationships", "customer_id", {"to": "dim_customers", "field": "customer_id"}, severity="warn")],
}

# Parent models each suite's relationship checks read.
SUITE_PARENTS = {
    "stg_orders": ["stg_customers"],
    "stg_order_items": ["stg_orders", "stg_products", "stg_sellers"],
    "stg_order_payments": ["stg_orders"],
    "stg_order_reviews": ["stg_orders"],
    "stg_products": ["stg_category_translations"],
    "fact_order_items": ["dim_customers"],
}
