"""The conformed star: true-grain order-line fact, current seller register,
category translations, person-level lifetime and the wide analytics mart."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import pad_code, trim_ws

CONFORMED_COLUMNS = [
    "order_id", "order_item_id", "customer_id", "customer_unique_id", "customer_zip", "product_id", "seller_id",
    "seller_zip", "purchase_date", "approved_date", "shipped_date", "delivered_date", "estimated_date", "price",
    "freight_value", "total_item_value", "order_status", "first_payment_sequential", "latest_review_id"]


def sellers_latest_batch(raw_sellers: DataFrame) -> DataFrame:
    """Current seller register: each seller's row from its latest load batch.

    A ``max(struct)`` aggregate keyed by seller, combined map-side.
    """
    latest = F.max(F.struct("_sdc_batched_at", "seller_zip_code_prefix", "seller_city", "seller_state"))
    agg = raw_sellers.groupBy("seller_id").agg(
        latest.alias("_row"), F.count_distinct("_sdc_batched_at").cast("long").alias("batches"))
    return agg.select(
        "seller_id",
        F.col("_row.seller_zip_code_prefix").alias("seller_zip_code_prefix"),
        F.col("_row.seller_city").alias("seller_city"),
        F.col("_row.seller_state").alias("seller_state"),
        F.col("_row._sdc_batched_at").alias("_sdc_batched_at"),
        "batches")


def merge_seller_batches(register: DataFrame | None, arrived: DataFrame) -> DataFrame:
    """The register after the load batches in ``arrived``, keyed by seller_id.

    ``applied`` lists the batch times that a seller came in, so batches may
    arrive in any order, and one that comes again changes nothing.
    """
    row = F.struct("_sdc_batched_at", "seller_zip_code_prefix", "seller_city", "seller_state")
    new = arrived.select("seller_id", row.alias("row"), F.array("_sdc_batched_at").alias("applied"))
    if register is not None:
        new = register.select("seller_id", row.alias("row"), "applied").union(new)
    return new.groupBy("seller_id").agg(
        F.max("row").alias("row"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("applied")))).alias("applied")) \
        .select("seller_id", "row.seller_zip_code_prefix", "row.seller_city", "row.seller_state", "row._sdc_batched_at",
                F.size("applied").cast("long").alias("batches"), "applied")


def update_seller_register(path: str, arrived: DataFrame) -> DataFrame:
    """Apply load batches to the register stored at ``path`` and return its new state.

    Every update is written beside the states before it, as the next version.
    A run that fails leaves the last whole version in force.
    """
    spark = arrived.sparkSession
    version, current = 0, None
    try:
        versions = spark.read.parquet(path)
        version = versions.agg(F.max("version")).first()[0] or 0
        current = versions.where(F.col("version") == version)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    merge_seller_batches(current, arrived).withColumn("version", F.lit(version + 1)) \
        .write.mode("append").partitionBy("version").parquet(path)
    return spark.read.parquet(path).where(F.col("version") == version + 1).drop("version")


def order_attachments(stg_payments: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Each order's first payment and latest review."""
    review = F.struct("review_creation_date", "review_id")
    none = F.lit(None)
    kind = "struct<review_creation_date timestamp, review_id string>"
    rows = stg_payments.select("order_id", "payment_sequential", none.cast(kind).alias("review")).union(
        stg_reviews.select("order_id", none.cast("long"), review.cast(kind)))
    return rows.groupBy("order_id").agg(F.min("payment_sequential").alias("first_payment_sequential"),
                                        F.max("review").getField("review_id").alias("latest_review_id"))


def order_header(stg_orders: DataFrame, stg_customers: DataFrame, attachments: DataFrame) -> DataFrame:
    """One row per staged order with its person, zip, dates, first payment and latest review."""
    customers = stg_customers.select("customer_id", "customer_unique_id",
                                     F.col("customer_zip_code_prefix").alias("customer_zip"))
    return (stg_orders.select(
        "order_id", "customer_id",
        F.to_date("order_purchase_timestamp").alias("purchase_date"),
        F.to_date("order_approved_at").alias("approved_date"),
        F.to_date("order_delivered_carrier_date").alias("shipped_date"),
        F.to_date("order_delivered_customer_date").alias("delivered_date"),
        F.to_date("order_estimated_delivery_date").alias("estimated_date"),
        F.lower(F.col("order_status")).alias("order_status"))
        .join(customers, "customer_id", "left")
        .join(attachments, "order_id", "left"))


def sales_lines(stg_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """The lines of the conformed fact with only their own columns, the order's customer and purchase date."""
    orders = stg_orders.select("order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))
    return stg_items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value").join(orders, "order_id")


def conformed_lines(stg_items: DataFrame, header: DataFrame, seller_register: DataFrame) -> DataFrame:
    """Attach order headers and current seller zips to order lines (inner on order)."""
    seller_zip = seller_register.select("seller_id", pad_code("seller_zip_code_prefix").alias("seller_zip"))
    lines = stg_items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value")
    f = lines.join(header, "order_id", "inner").join(seller_zip, "seller_id", "left")
    return f.select(
        "order_id", "order_item_id", "customer_id", "customer_unique_id", "customer_zip", "product_id",
        "seller_id", "seller_zip", "purchase_date", "approved_date", "shipped_date", "delivered_date",
        "estimated_date", "price", "freight_value",
        (F.col("price") + F.col("freight_value")).alias("total_item_value"),
        "order_status", "first_payment_sequential", "latest_review_id")


def fact_order_items_conformed(stg_items: DataFrame, stg_orders: DataFrame, stg_customers: DataFrame,
                               raw_sellers: DataFrame, stg_payments: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Exactly one row per staged line of a known order; nothing fans out.

    Every attachment is keyed one-to-one (order header, aggregated payments and
    reviews, the current seller register), and the large line table is
    shuffled once, on order_id.
    """
    header = order_header(stg_orders, stg_customers, order_attachments(stg_payments, stg_reviews))
    return conformed_lines(stg_items, header, sellers_latest_batch(raw_sellers))


def translate_categories(stg_products: DataFrame, stg_translations: DataFrame) -> DataFrame:
    """Real English category names; flags untranslated and ambiguous codes."""
    tr = stg_translations.select(
        F.lower(trim_ws("product_category_name")).alias("_code"),
        trim_ws("product_category_name_english").alias("_english"))
    per_code = tr.groupBy("_code").agg(
        F.min("_english").alias("_name"), F.count_distinct("_english").alias("_names"))
    products = stg_products.select("product_id",
                                   F.lower(trim_ws("product_category_name")).alias("product_category_name"))
    j = products.join(per_code, products["product_category_name"] == per_code["_code"], "left")
    return j.select(
        "product_id", "product_category_name",
        F.col("_name").alias("product_category_name_english"),
        F.col("_name").isNotNull().alias("is_translated"),
        F.coalesce(F.col("_names") >= 2, F.lit(False)).alias("translation_conflict"))


def person_totals(stg_customers: DataFrame, stg_orders: DataFrame, stg_items: DataFrame) -> DataFrame:
    """Records, orders, items, value and purchase times of each person.

    A record without a person id is its own person (keyed by its customer_id).
    """
    person = F.coalesce(F.col("customer_unique_id"), F.col("customer_id"))
    records = stg_customers.select("customer_id", person.alias("person_key"))
    lines = stg_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum(F.coalesce("price", F.lit(0.0)) + F.coalesce("freight_value", F.lit(0.0))).alias("_value"))
    orders = stg_orders.select("order_id", "customer_id", "order_purchase_timestamp").join(lines, "order_id", "left")
    per_record = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum(F.coalesce("_items", F.lit(0))).alias("_items"),
        F.sum(F.coalesce("_value", F.lit(0.0))).alias("_value"),
        F.min("order_purchase_timestamp").alias("_first"), F.max("order_purchase_timestamp").alias("_last"))
    return (records.join(per_record, "customer_id", "left")
            .groupBy("person_key")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(F.coalesce("_orders", F.lit(0))).alias("orders"),
                 F.sum(F.coalesce("_items", F.lit(0))).alias("items"),
                 F.sum(F.coalesce("_value", F.lit(0.0))).alias("total_value"),
                 F.min("_first").alias("first_purchase"), F.max("_last").alias("last_purchase")))


def customer_lifetime(stg_customers: DataFrame, customers_cleaned: DataFrame, stg_orders: DataFrame,
                      stg_items: DataFrame) -> DataFrame:
    """One row per person with all orders of all records credited to the master."""
    masters = customers_cleaned.select(
        "customer_id", F.coalesce("customer_unique_id", "customer_id").alias("_pk"),
        F.when(F.col("customer_unique_id").isNull() | F.col("is_master_customer"), F.col("customer_id"))
        .alias("_master"))
    master_per_person = masters.groupBy("_pk").agg(F.min("_master").alias("master_customer_id"))
    per_person = person_totals(stg_customers, stg_orders, stg_items)
    out = per_person.join(master_per_person, per_person["person_key"] == master_per_person["_pk"], "left")
    return out.select(
        "person_key", "master_customer_id",
        F.col("records").cast("long"), F.col("orders").cast("long"), F.col("items").cast("long"),
        F.col("total_value").cast("double"), "first_purchase", "last_purchase")


def mart_ecommerce_analytics(conformed: DataFrame, dim_customers: DataFrame, dim_products: DataFrame,
                             translations: DataFrame, seller_register: DataFrame, int_orders: DataFrame,
                             zip_primary: DataFrame, payments_rollup: DataFrame) -> DataFrame:
    """Wide item-level table: the conformed fact beside every dimension's attributes.

    Each attachment is at most one row per fact row: the master-independent
    customer record (by customer_id), the product (by product_id), the current
    seller row, the order's enrichment, the customer's and seller's zip primary
    location, and the order's payment rollup; the fact's grain is preserved.
    """
    cust = dim_customers.select("customer_id", "customer_sk", "customer_city", "customer_state",
                                "customer_region", F.col("market_tier").alias("customer_market_tier"))
    prod = (dim_products.select("product_id", "product_sk", F.col("product_category_name").alias("category_code"),
                                "category_group", "weight_category", "photo_quality_tier", "product_volume_cm3")
            .join(translations.select("product_id", "product_category_name_english", "is_translated"),
                  "product_id", "left"))
    from ..functions import labels as L
    sell = seller_register.select(
        "seller_id", F.upper(trim_ws("seller_state")).alias("seller_state"))
    sell = sell.select("seller_id", "seller_state", L.state_region("seller_state").alias("seller_region"),
                       L.seller_market_tier("seller_state").alias("seller_market_tier"),
                       L.logistics_zone("seller_state").alias("logistics_zone"))
    orders = int_orders.select("order_id", "order_lifecycle_stage", "delivery_performance",
                               "approval_delay_hours", "total_delivery_days", "delivery_vs_estimate_days")
    cz = zip_primary.select(F.col("zip").alias("customer_zip"), F.col("city_key").alias("customer_zip_city_key"),
                            F.col("state").alias("customer_zip_state"))
    sz = zip_primary.select(F.col("zip").alias("seller_zip"), F.col("city_key").alias("seller_zip_city_key"),
                            F.col("state").alias("seller_zip_state"))
    return (conformed
            .join(orders, "order_id", "left")
            .join(payments_rollup, "order_id", "left")
            .join(cust, "customer_id", "left")
            .join(prod, "product_id", "left")
            .join(sell, "seller_id", "left")
            .join(cz, "customer_zip", "left")
            .join(sz, "seller_zip", "left"))
