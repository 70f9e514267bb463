"""Star queries and operational reports over the conformed fact and staged models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import labels as L
from ..functions.dates import month_start
from ..functions.text import pad_code, standardize_code
from ..operators.geo import haversine_km
from ..operators.stats import group_quantiles


def revenue_by_region_month(conformed: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Revenue, freight, orders and lines by customer region and purchase month."""
    region = stg_customers.select("customer_id", L.state_region("customer_state").alias("_region"))
    f = conformed.select("order_id", "customer_id", "purchase_date", "price", "freight_value") \
        .join(region, "customer_id", "left")
    return f.groupBy(
        F.coalesce("_region", F.lit("Unknown")).alias("customer_region"),
        month_start("purchase_date").alias("purchase_month"),
    ).agg(
        F.count_distinct("order_id").cast("long").alias("orders"),
        F.count(F.lit(1)).cast("long").alias("items"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("freight"))


def category_label(translated: DataFrame) -> DataFrame:
    """product_id -> category: English name, else lower-case code, else 'uncategorized'."""
    return translated.select(
        "product_id",
        F.coalesce("product_category_name_english", "product_category_name", F.lit("uncategorized"))
        .alias("category"))


def sales_by_category(conformed: DataFrame, translated: DataFrame) -> DataFrame:
    """Orders, lines, revenue, freight and mean price per translated category."""
    f = conformed.select("order_id", "product_id", "price", "freight_value") \
        .join(category_label(translated), "product_id", "left")
    return f.groupBy(F.coalesce("category", F.lit("uncategorized")).alias("category")).agg(
        F.count_distinct("order_id").cast("long").alias("orders"),
        F.count(F.lit(1)).cast("long").alias("items"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("freight"),
        F.avg("price").alias("avg_price"))


def seller_performance(conformed: DataFrame, int_orders: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Per seller: orders, lines, revenue, on-time rate and mean review score.

    Lines are first reduced to (seller, order) pairs, so order-level delivery
    labels and reviews are attached once per pair rather than once per line.
    """
    lines = conformed.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("long").alias("items"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"))
    pairs = conformed.select("seller_id", "order_id").distinct()
    perf = int_orders.select("order_id", "delivery_performance")
    reviews = (stg_reviews.where(F.col("review_score").between(1, 5))
               .groupBy("order_id", "review_id").agg(F.max("review_score").alias("_score"))
               .groupBy("order_id").agg(F.sum("_score").alias("_score_sum"), F.count(F.lit(1)).alias("_reviews")))
    per_order = pairs.join(perf, "order_id", "left").join(reviews, "order_id", "left")
    orders = per_order.groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.count(F.when(F.col("delivery_performance") == "On Time", 1)).alias("_on_time"),
        F.count(F.when(F.col("delivery_performance").isin("On Time", "Late"), 1)).alias("_judged"),
        F.sum("_score_sum").alias("_score_sum"), F.sum("_reviews").alias("_reviews"))
    out = orders.join(lines, "seller_id", "inner")
    return out.select(
        "seller_id", "orders", "items", "revenue",
        F.when(F.col("_judged") > 0, F.col("_on_time") / F.col("_judged")).alias("on_time_rate"),
        F.when(F.col("_reviews") > 0, F.col("_score_sum") / F.col("_reviews")).alias("avg_review_score"))


def payment_type_mix_by_month(stg_payments: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Payment count, value and the month's value share per payment type."""
    pays = stg_payments.select("order_id", "payment_sequential", "payment_type", "payment_installments",
                               "payment_value").distinct()
    months = stg_orders.select("order_id", month_start("order_purchase_timestamp").alias("purchase_month"))
    agg = pays.join(months, "order_id", "inner").groupBy("purchase_month", "payment_type").agg(
        F.count(F.lit(1)).cast("long").alias("payments"),
        F.coalesce(F.sum("payment_value"), F.lit(0.0)).alias("total_value"))
    month_total = Window.partitionBy("purchase_month")
    total = F.sum("total_value").over(month_total)
    return agg.select("purchase_month", "payment_type", "payments", "total_value",
                      F.when(total != 0, F.col("total_value") / total).alias("value_share"))


def delivery_performance_by_state(int_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """On-time and late deliveries, on-time rate and mean delivery days per customer state."""
    states = stg_customers.select("customer_id", "customer_state")
    f = int_orders.select("customer_id", "delivery_performance", "total_delivery_days") \
        .join(states, "customer_id", "left")
    agg = f.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.count(F.when(F.col("delivery_performance") == "On Time", 1)).cast("long").alias("on_time"),
        F.count(F.when(F.col("delivery_performance") == "Late", 1)).cast("long").alias("late"),
        F.avg("total_delivery_days").alias("avg_total_delivery_days"))
    judged = F.col("on_time") + F.col("late")
    return agg.select("customer_state", "orders", "on_time", "late",
                      F.when(judged > 0, F.col("on_time") / judged).alias("on_time_rate"),
                      "avg_total_delivery_days")


def order_status_distribution(raw_orders: DataFrame) -> DataFrame:
    """Count and share of orders per raw status text (case and spaces matter)."""
    from ..operators.profile import value_distribution
    return value_distribution(raw_orders, "order_status", "order_count", "share")


def milestone_completeness_by_status(stg_orders: DataFrame) -> DataFrame:
    """Fill rate of each parsed milestone per standardised status."""
    names = {"purchase_fill": "order_purchase_timestamp", "approved_fill": "order_approved_at",
             "carrier_fill": "order_delivered_carrier_date", "delivered_fill": "order_delivered_customer_date",
             "estimated_fill": "order_estimated_delivery_date"}
    return stg_orders.groupBy("order_status").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        *[(F.count(c) / F.count(F.lit(1))).alias(n) for n, c in names.items()])


def milestone_order_check(stg_orders: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Orders whose milestones run out of order (a missing milestone breaks nothing)."""
    first_review = stg_reviews.groupBy("order_id").agg(F.min("review_creation_date").alias("_review"))
    o = stg_orders.join(first_review, "order_id", "left")
    checks = {
        "approval_before_purchase": F.col("order_approved_at") < F.col("order_purchase_timestamp"),
        "carrier_before_approval": F.col("order_delivered_carrier_date") < F.col("order_approved_at"),
        "delivery_before_carrier": F.col("order_delivered_customer_date") < F.col("order_delivered_carrier_date"),
        "review_before_delivery": F.to_date("_review") < F.to_date("order_delivered_customer_date"),
    }
    out = o.select("order_id", *[F.coalesce(c, F.lit(False)).alias(n) for n, c in checks.items()])
    any_bad = None
    for n in checks:
        any_bad = F.col(n) if any_bad is None else any_bad | F.col(n)
    return out.where(any_bad)


def reconcile_payments(stg_items: DataFrame, stg_payments: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Paid against billed per order: matched, overpaid, underpaid or one-sided."""
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    billed = stg_items.groupBy("order_id").agg(
        F.sum(F.when(both, F.col("price") + F.col("freight_value"))).alias("billed"))
    paid = (stg_payments.select("order_id", "payment_sequential", "payment_type", "payment_installments",
                                "payment_value").distinct()
            .groupBy("order_id").agg(F.sum("payment_value").alias("paid")))
    j = billed.join(paid, "order_id", "full_outer")
    diff = F.col("paid") - F.col("billed")
    status = (F.when(F.col("paid").isNull(), F.lit("items_only"))
              .when(F.col("billed").isNull(), F.lit("payments_only"))
              .when(F.abs(diff) <= tolerance, F.lit("matched"))
              .when(diff > tolerance, F.lit("overpaid"))
              .otherwise(F.lit("underpaid")))
    return j.select("order_id", "billed", "paid", diff.alias("difference"), status.alias("status"))


def business_outliers(stg_items: DataFrame, int_orders: DataFrame, freight_ratio: float = 0.5,
                      max_delivery_days: int = 90) -> DataFrame:
    """Lines with freight above half the price, and orders delivered after 90+ days."""
    freight = stg_items.where((F.col("price") > 0) & (F.col("freight_value") > freight_ratio * F.col("price"))) \
        .select(F.lit("freight_over_half_price").alias("rule"), "order_id", "order_item_id",
                (F.col("freight_value") / F.col("price")).alias("value"))
    slow = int_orders.where(F.col("total_delivery_days") > max_delivery_days).select(
        F.lit("delivery_over_90_days").alias("rule"), "order_id", F.lit(None).cast("long").alias("order_item_id"),
        F.col("total_delivery_days").cast("double").alias("value"))
    return freight.unionByName(slow)


def sales_by_seller_state_month(conformed: DataFrame, seller_register: DataFrame) -> DataFrame:
    """Orders, lines, revenue and freight by the current seller state and purchase month."""
    states = seller_register.select("seller_id", standardize_code("seller_state").alias("seller_state"))
    f = conformed.select("order_id", "seller_id", "purchase_date", "price", "freight_value") \
        .join(states, "seller_id", "left")
    return f.groupBy("seller_state", month_start("purchase_date").alias("purchase_month")).agg(
        F.count_distinct("order_id").cast("long").alias("orders"),
        F.count(F.lit(1)).cast("long").alias("items"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("revenue"),
        F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("freight"))


def experience_by_region_category_month(lines: DataFrame, stg_customers: DataFrame, translated: DataFrame,
                                        int_orders: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Delivery time and review score of the orders of each region, category and purchase month.

    Lines are first reduced to one row per order and category, so an order
    counts once however many lines it has.
    """
    region = stg_customers.select("customer_id", L.state_region("customer_state").alias("_region"))
    orders = lines.select("order_id", "customer_id", "product_id", "purchase_date").join(category_label(translated), "product_id", "left") \
        .select("order_id", "customer_id", F.coalesce("category", F.lit("uncategorized")).alias("category"),
                month_start("purchase_date").alias("purchase_month")).distinct()
    scores = stg_reviews.where(F.col("review_score").between(1, 5)).select("order_id", "review_id", "review_score").distinct() \
        .groupBy("order_id").agg(F.sum("review_score").alias("_sum"), F.count("*").alias("_reviews"))
    joined = orders.join(int_orders.select("order_id", "total_delivery_days"), "order_id", "left") \
        .join(scores, "order_id", "left").join(region, "customer_id", "left")
    return joined.groupBy(F.coalesce("_region", F.lit("Unknown")).alias("customer_region"), "category", "purchase_month").agg(
        F.count("*").alias("orders"), F.count("total_delivery_days").alias("delivered_orders"),
        F.avg("total_delivery_days").alias("avg_delivery_days"),
        F.coalesce(F.sum("_reviews"), F.lit(0)).cast("long").alias("reviews"),
        (F.sum("_sum") / F.sum("_reviews")).alias("avg_review_score"))


def delivery_routes(lines: DataFrame, stg_customers: DataFrame, seller_register: DataFrame, int_orders: DataFrame,
                    zip_points: DataFrame) -> DataFrame:
    """Distance, freight, delivery time and punctuality from each seller state to each customer state.

    ``zip_points`` holds the point (lat, lng) of every located zip.
    """
    sellers = seller_register.select("seller_id", standardize_code("seller_state").alias("seller_state"),
                                     pad_code("seller_zip_code_prefix").alias("_from"))
    customers = stg_customers.select("customer_id", "customer_state", F.col("customer_zip_code_prefix").alias("_to"))
    routed = lines.select("order_id", "customer_id", "seller_id", "freight_value").join(sellers, "seller_id", "left") \
        .join(customers, "customer_id", "left")
    for end in ("_from", "_to"):
        routed = routed.join(zip_points.select(F.col("zip").alias(end), F.col("lat").alias(f"{end}_lat"), F.col("lng").alias(f"{end}_lng")),
                             end, "left")
    km = haversine_km("_from_lat", "_from_lng", "_to_lat", "_to_lng")
    # An order's lines between the same states are added up first, so that its delivery counts once.
    orders = routed.groupBy("order_id", "seller_state", "customer_state").agg(
        F.count("*").alias("lines"), F.count(km).alias("located"), F.sum(km).alias("km"), F.count("freight_value").alias("priced"),
        F.sum("freight_value").alias("freight")) \
        .join(int_orders.select("order_id", "total_delivery_days", "delivery_performance"), "order_id", "left")
    on_time, late = (F.count_if(F.col("delivery_performance") == x) for x in ("On Time", "Late"))
    return orders.groupBy("seller_state", "customer_state").agg(
        F.sum("lines").alias("lines"), F.sum("located").alias("located_lines"),
        F.when(F.sum("located") > 0, F.sum("km") / F.sum("located")).alias("avg_distance_km"),
        F.when(F.sum("priced") > 0, F.sum("freight") / F.sum("priced")).alias("avg_freight"),
        F.avg("total_delivery_days").alias("avg_delivery_days"),
        F.when(on_time + late > 0, on_time / (on_time + late)).alias("on_time_rate"))


def review_response_times(stg_reviews: DataFrame) -> DataFrame:
    """Hours from a review to its answer per score and month, with the reviews still unanswered."""
    created, answered = F.unix_micros("review_creation_date"), F.unix_micros("review_answer_timestamp")
    rows = stg_reviews.select("review_score", month_start("review_creation_date").alias("creation_month"),
                              (answered - created).alias("_micros"))
    keys = ["review_score", "creation_month"]
    timed = rows.where("_micros >= 0").withColumn("_hours", F.col("_micros") / 3.6e9)
    medians = group_quantiles(timed, keys, "_hours", {"median_response_hours": 0.5}).toDF("_score", "_month", "median_response_hours")
    hours = F.when(F.col("_micros") >= 0, F.col("_micros") / 3.6e9)
    counts = rows.groupBy(*keys).agg(
        F.count("*").alias("reviews"), F.count_if(F.col("_micros").isNull()).alias("unanswered"),
        F.count_if(F.col("_micros") < 0).alias("answered_early"), F.avg(hours).alias("avg_response_hours"),
        F.max(hours).alias("max_response_hours"))
    return counts.join(medians, F.col("review_score").eqNullSafe(F.col("_score")) & F.col("creation_month").eqNullSafe(F.col("_month")), "left") \
        .select(*keys, "reviews", "unanswered", "answered_early", "avg_response_hours", "median_response_hours", "max_response_hours")
