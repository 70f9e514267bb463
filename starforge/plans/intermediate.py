"""Intermediate models: master records, consolidated geography, repaired payments,
clamped products and cleaned text, each with an audit trail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import labels as L
from ..functions.dates import elapsed
from ..functions.flags import clamp, non_null_count
from ..functions.text import collapse_ws, title_case
from ..operators.entities import select_master
from ..operators.geo import city_centroids, consolidate_points, state_centroids, valid_box_flag
from ..operators.relational import collect_sources, missing_keys
from ..session import stored


def _audit(run_ts: Column, version: str) -> list[Column]:
    return [run_ts.alias("cleaned_timestamp"), F.lit(version).alias("cleaning_version")]


def customer_order_stats(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per customer record with orders: latest approval, joined order-line rows and their value.

    Lines are aggregated per order before the join, so no customer-by-line
    fan-out is ever materialised: an order contributes max(lines, 1) rows and
    the sum of price + freight (each NULL as 0) of its lines.
    """
    lines = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.coalesce("price", F.lit(0.0)) + F.coalesce("freight_value", F.lit(0.0))).alias("_value"))
    return (orders.select("order_id", "customer_id", "order_approved_at")
            .join(lines, "order_id", "left")
            .groupBy("customer_id")
            .agg(F.max("order_approved_at").alias("last_order_date"),
                 F.sum(F.coalesce("_lines", F.lit(1))).alias("total_orders"),
                 F.sum(F.coalesce("_value", F.lit(0.0))).alias("total_order_value")))


def int_customers_cleaned(stg_customers: DataFrame, stg_orders: DataFrame, stg_items: DataFrame,
                          run_ts: Column) -> DataFrame:
    """Every customer record with order statistics, master flag and cleaned text.

    The choice of masters reads the statistics twice, so they are stored first;
    orders and lines are read once.
    """
    stats = stored(customer_order_stats(stg_orders, stg_items), "customer_order_stats")
    base = stg_customers.join(stats, "customer_id", "left").withColumns({
        "total_orders": F.coalesce("total_orders", F.lit(0)).cast("long"),
        "total_order_value": F.coalesce("total_order_value", F.lit(0.0)),
        "complete_fields_count": non_null_count("customer_zip_code_prefix", "customer_city_original", "customer_state")})
    ranked = select_master(
        base, "customer_unique_id",
        [("last_order_date", "desc"), ("complete_fields_count", "desc"), ("total_order_value", "desc"),
         ("customer_id", "asc")],
        id_col="customer_id", flag_name="is_master_customer", count_name="duplicate_count")
    return ranked.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city_original",
        F.col("customer_state").alias("customer_state_original"),
        collapse_ws(title_case(F.coalesce("customer_city_original", F.lit("")))).alias("customer_city_normalized"),
        collapse_ws(F.upper(F.coalesce("customer_state", F.lit("")))).alias("customer_state_normalized"),
        L.state_region("customer_state").alias("customer_region"),
        "total_orders", "total_order_value", "last_order_date", "complete_fields_count",
        "is_master_customer", "duplicate_count",
        *_audit(run_ts, "section_6_deduplication_v1"),
    )


GEO_GROUP = ["geolocation_zip_code_prefix", "geolocation_city_normalized", "geolocation_state"]


def zip_consolidated_points(stg_geolocation: DataFrame) -> DataFrame:
    """One exact-median point per (zip, normalised city, state)."""
    pts = consolidate_points(stg_geolocation, GEO_GROUP, "geolocation_lat", "geolocation_lng",
                             "geolocation_city_original")
    return pts.select(
        *GEO_GROUP, "geolocation_city_original", "consolidated_lat", "consolidated_lng",
        "original_coordinate_count",
        valid_box_flag("consolidated_lat", "consolidated_lng").alias("valid_brazil_coordinates"))


def missing_zip_locations(known: DataFrame, stg_customers: DataFrame, stg_sellers: DataFrame) -> DataFrame:
    """Distinct customer/seller locations whose padded zip no known point carries.

    A NULL zip is missing.  found_in_sources lists the sides it came from.
    """
    known_zips = known.select(F.col("geolocation_zip_code_prefix").alias("_zip"))
    sides = []
    for df, prefix, source in ((stg_customers, "customer", "customer"), (stg_sellers, "seller", "seller")):
        sides.append(df.select(
            F.col(f"{prefix}_zip_code_prefix").alias("geolocation_zip_code_prefix"),
            F.col(f"{prefix}_city_normalized").alias("geolocation_city_normalized"),
            F.col(f"{prefix}_city_original").alias("geolocation_city_original"),
            F.col(f"{prefix}_state").alias("geolocation_state"),
            F.lit(source).alias("_source")))
    both = sides[0].unionByName(sides[1])
    missing = missing_keys(both, known_zips, "geolocation_zip_code_prefix", "_zip")
    keys = ["geolocation_zip_code_prefix", "geolocation_city_normalized", "geolocation_city_original",
            "geolocation_state"]
    return collect_sources(missing, keys, "_source", "found_in_sources")


def impute_missing_zips(known: DataFrame, missing: DataFrame, min_city_support: int = 3) -> DataFrame:
    """Coordinates for missing locations: city mean (>= ``min_city_support`` known
    rows), else state mean; rows with neither are left out.  NULL never matches."""
    city_cols = {"geolocation_city_normalized": "_c_city", "geolocation_state": "_c_state",
                 "consolidated_lat": "_city_lat", "consolidated_lng": "_city_lng"}
    city = city_centroids(known, "geolocation_city_normalized", "geolocation_state", "consolidated_lat",
                          "consolidated_lng", min_city_support).withColumnsRenamed(city_cols)
    state = state_centroids(known, "geolocation_state", "geolocation_city_normalized", "consolidated_lat",
                            "consolidated_lng").withColumnsRenamed(
        {"geolocation_state": "_s_state", "consolidated_lat": "_state_lat", "consolidated_lng": "_state_lng"})
    joined = (missing
              .join(city, (missing["geolocation_city_normalized"] == city["_c_city"])
                    & (missing["geolocation_state"] == city["_c_state"]), "left")
              .join(state, missing["geolocation_state"] == state["_s_state"], "left"))
    source = (F.when(F.col("_city_lat").isNotNull(), F.lit("estimated_from_city_average"))
              .otherwise(F.lit("estimated_from_state_average")))
    out = joined.select(
        "geolocation_zip_code_prefix", "geolocation_city_normalized", "geolocation_city_original",
        "geolocation_state",
        F.coalesce("_city_lat", "_state_lat").alias("consolidated_lat"),
        F.coalesce("_city_lng", "_state_lng").alias("consolidated_lng"),
        source.alias("coordinate_source"),
        "found_in_sources",
        F.col("zip_codes_in_city").cast("long").alias("zip_codes_in_city"),
        F.col("cities_in_state").cast("long").alias("cities_in_state"))
    return out.where(F.col("consolidated_lat").isNotNull() & F.col("consolidated_lng").isNotNull())


def int_geolocation_consolidated(stg_geolocation: DataFrame, stg_customers: DataFrame, stg_sellers: DataFrame,
                                 run_ts: Column, known: DataFrame | None = None) -> DataFrame:
    """Consolidated points plus estimated points for customer and seller zips geolocation lacks.

    The estimates read the consolidated points several times, so they are stored first.
    """
    known = stored(known if known is not None else zip_consolidated_points(stg_geolocation), "consolidated_points")
    estimated = impute_missing_zips(known, missing_zip_locations(known, stg_customers, stg_sellers))
    existing = known.select(
        *GEO_GROUP, "geolocation_city_original", "consolidated_lat", "consolidated_lng",
        "original_coordinate_count",
        F.lit("existing_consolidated").alias("coordinate_source"),
        F.lit(None).cast("string").alias("found_in_sources"),
        F.lit(None).cast("long").alias("zip_codes_in_city"),
        F.lit(None).cast("long").alias("cities_in_state"))
    imputed = estimated.select(
        *GEO_GROUP, "geolocation_city_original", "consolidated_lat", "consolidated_lng",
        F.lit(1).cast("long").alias("original_coordinate_count"),
        "coordinate_source", "found_in_sources", "zip_codes_in_city", "cities_in_state")
    both = existing.unionByName(imputed)
    return both.select(
        "geolocation_zip_code_prefix", "geolocation_city_normalized", "geolocation_city_original",
        "geolocation_state", "consolidated_lat", "consolidated_lng", "original_coordinate_count",
        "coordinate_source", "found_in_sources", "zip_codes_in_city", "cities_in_state",
        valid_box_flag("consolidated_lat", "consolidated_lng").alias("valid_brazil_coordinates"),
        L.coordinate_attribute("coordinate_source", 1).alias("coordinate_confidence"),
        L.coordinate_attribute("coordinate_source", 2).alias("location_accuracy_description"),
        run_ts.alias("consolidation_timestamp"))


def int_orders_enriched(stg_orders: DataFrame) -> DataFrame:
    """Staged orders with lower-case status, elapsed times and labels."""
    status = F.lower(F.col("order_status"))
    return stg_orders.select(
        "order_id", "customer_id",
        status.alias("order_status_clean"),
        "order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
        "valid_approval_sequence", "valid_carrier_sequence", "valid_delivery_sequence",
        elapsed("order_purchase_timestamp", "order_approved_at", "HOUR").alias("approval_delay_hours"),
        elapsed("order_approved_at", "order_delivered_carrier_date", "DAY").alias("carrier_pickup_days"),
        elapsed("order_delivered_carrier_date", "order_delivered_customer_date", "DAY").alias("delivery_days"),
        elapsed("order_purchase_timestamp", "order_delivered_customer_date", "DAY").alias("total_delivery_days"),
        elapsed("order_delivered_customer_date", "order_estimated_delivery_date", "DAY")
        .alias("delivery_vs_estimate_days"),
        L.lifecycle_stage(status).alias("order_lifecycle_stage"),
        L.delivery_performance("order_delivered_customer_date", "order_estimated_delivery_date")
        .alias("delivery_performance"),
        L.sequence_quality("valid_approval_sequence", "valid_carrier_sequence", "valid_delivery_sequence")
        .alias("data_quality_level"),
    )


def order_line_totals(stg_items: DataFrame) -> DataFrame:
    """Per order: sum of price + freight over lines with both present (NULL if none)."""
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    return stg_items.groupBy("order_id").agg(
        F.sum(F.when(both, F.col("price") + F.col("freight_value"))).alias("order_total_value"))


def int_payments_cleaned(stg_payments: DataFrame, stg_items: DataFrame, run_ts: Column) -> DataFrame:
    """Repair invalid payment values and instalments from the order's line total."""
    totals = order_line_totals(stg_items)
    p = stg_payments.join(totals, "order_id", "left")
    value, inst, total = F.col("payment_value"), F.col("payment_installments"), F.col("order_total_value")
    invalid_value = F.coalesce(value <= 0, F.lit(False))
    invalid_inst = F.coalesce(inst < 1, F.lit(True))
    corrected_value = (F.when(invalid_value & (total > 0) & (inst >= 1), total / inst)
                       .when(~invalid_value, value))
    return p.select(
        "order_id", "payment_sequential", "payment_type",
        value.alias("payment_value_original"),
        inst.alias("payment_installments_original"),
        corrected_value.alias("payment_value_corrected"),
        F.when(invalid_inst, F.lit(1).cast("long")).otherwise(inst).alias("payment_installments_corrected"),
        invalid_value.alias("invalid_payment_value"),
        invalid_inst.alias("invalid_installments"),
        F.when(invalid_value | invalid_inst, F.lit("corrected")).otherwise(F.lit("valid_original"))
        .alias("payment_correction_status"),
        total.alias("order_total_value"),
        *_audit(run_ts, "section_6_payment_cleanup_v1"),
    )


def int_products_cleaned(stg_products: DataFrame, run_ts: Column) -> DataFrame:
    """Title-cased categories with size and description-quality labels."""
    cat = F.col("product_category_name")
    normalized = F.when(cat.isNull(), F.lit("uncategorized")).otherwise(collapse_ws(title_case(cat)))
    return stg_products.select(
        "product_id",
        cat.alias("product_category_name_original"),
        normalized.alias("product_category_normalized"),
        "product_name_length", "product_description_length", "product_photos_qty",
        "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
        L.product_size_category("product_weight_g", "product_length_cm", "product_height_cm",
                                "product_width_cm").alias("product_size_category"),
        L.description_quality("product_name_length", "product_description_length").alias("description_quality"),
        *_audit(run_ts, "section_6_text_normalization_v1"),
    )


def int_products_enriched(stg_products: DataFrame) -> DataFrame:
    """Clamped measurements and photo counts, volume, and product bands."""
    weight = clamp("product_weight_g", floor=0, cap=40000.0, invalid_as=None)
    dims = {d: clamp(f"product_{d}_cm", floor=0, cap=200.0, invalid_as=None) for d in ("length", "height", "width")}
    photos = (F.when(F.col("product_photos_qty").isNull() | (F.col("product_photos_qty") < 0), F.lit(0))
              .when(F.col("product_photos_qty") > 20, F.lit(20))
              .otherwise(F.col("product_photos_qty")).cast("long"))
    base = stg_products.select(
        "product_id", "product_name_length", "product_description_length",
        "valid_weight", "valid_length", "valid_height", "valid_width", "valid_photos_qty",
        F.col("product_category_name").alias("product_category_name_original"),
        F.lower(F.trim(F.col("product_category_name"))).alias("product_category_name_clean"),
        F.col("product_weight_g").alias("product_weight_g_original"),
        weight.cast("double").alias("product_weight_g_clean"),
        *[c for d in ("length", "height", "width") for c in (
            F.col(f"product_{d}_cm").alias(f"product_{d}_cm_original"),
            dims[d].cast("double").alias(f"product_{d}_cm_clean"))],
        F.col("product_photos_qty").alias("product_photos_qty_original"),
        photos.alias("product_photos_qty_clean"),
    )
    volume = F.col("product_length_cm_clean") * F.col("product_height_cm_clean") * F.col("product_width_cm_clean")
    return base.withColumn("product_volume_cubic_cm", volume).withColumns({
        "weight_category": L.weight_band("product_weight_g_clean"),
        "size_category": L.volume_band("product_volume_cubic_cm"),
        "photo_richness": L.photo_richness("product_photos_qty_clean"),
        "data_quality_level": L.product_quality_level(
            "product_id", "product_category_name_clean",
            ["valid_weight", "valid_length", "valid_height", "valid_width"]),
    })


def int_sellers_cleaned(stg_sellers: DataFrame, run_ts: Column) -> DataFrame:
    """Seller rows with title-cased (still decomposed) city and region."""
    return stg_sellers.select(
        "seller_id", "seller_zip_code_prefix", "seller_city_original",
        F.col("seller_state").alias("seller_state_original"),
        collapse_ws(title_case(F.coalesce("seller_city_normalized", F.lit("")))).alias("seller_city_normalized"),
        F.col("seller_state").alias("seller_state_normalized"),
        L.state_region("seller_state").alias("seller_region"),
        *_audit(run_ts, "section_6_text_normalization_v1"),
    )
