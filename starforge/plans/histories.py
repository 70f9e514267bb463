"""What happened around an order or a seller over time, and what reviews complain about."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import city_key
from ..session import stored


def order_journeys(raw_visits: DataFrame, int_orders: DataFrame, stg_customers: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Each order of a known person with the visits that led to it, its delivery time and its review score.

    A visit belongs to the person's next purchase, or to the one at the same
    moment.  Visits and purchases are put on one time line per person, so that
    a single sort finds every visit's purchase, without a join on a time range.
    """
    persons = stg_customers.where(F.col("customer_unique_id").isNotNull()).select("customer_id", "customer_unique_id")
    orders = int_orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", "customer_id", F.col("order_purchase_timestamp").alias("purchase"), "total_delivery_days").join(persons, "customer_id")
    visits = raw_visits.distinct().select("customer_unique_id", F.col("visited_at").alias("at"), "pages_viewed", "cart_additions")
    purchases = orders.select("customer_unique_id", F.col("purchase").alias("at"), "purchase")
    latest_first = Window.partitionBy("customer_unique_id").orderBy(F.col("at").desc(), F.col("purchase").desc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    led_to = visits.unionByName(purchases, allowMissingColumns=True).withColumn("next", F.min("purchase").over(latest_first)) \
        .where(F.col("purchase").isNull() & F.col("next").isNotNull()) \
        .groupBy("customer_unique_id", F.col("next").alias("purchase")).agg(
            F.count(F.lit(1)).alias("visits"), F.min("at").alias("first_visit"), F.max("at").alias("last_visit"),
            F.sum("pages_viewed").alias("pages_viewed"), F.sum("cart_additions").alias("cart_additions"))
    scores = stg_reviews.where(F.col("review_score").between(1, 5)).select("order_id", "review_id", "review_score").distinct() \
        .groupBy("order_id").agg(F.avg("review_score").alias("avg_review_score"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("visits", "pages_viewed", "cart_additions")]
    return orders.join(led_to, ["customer_unique_id", "purchase"], "left").join(scores, "order_id", "left").select(
        "order_id", "customer_unique_id", counts[0], "first_visit", "last_visit", *counts[1:],
        ((F.unix_micros("purchase") - F.unix_micros("first_visit")) / 86.4e9).alias("days_to_purchase"),
        "total_delivery_days", "avg_review_score")


def seller_history(stg_sellers: DataFrame, stg_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """One row per seller and stay at a place, with the lines sold and their revenue meanwhile.

    A place is a zip, a city by its match key and a state, so that another
    spelling is no move.  What was sold before the first batch counts for the
    first place.
    """
    batches = stg_sellers.select(
        "seller_id", "_sdc_batched_at", F.col("seller_zip_code_prefix").alias("zip"), "seller_city_original",
        F.col("seller_state").alias("state")).distinct().withColumn("city_key", city_key("seller_city_original"))
    in_order = Window.partitionBy("seller_id").orderBy("_sdc_batched_at")
    place = F.struct("zip", "city_key", "state")
    stays = batches.withColumn("before", F.lag(place).over(in_order)).where(~place.eqNullSafe(F.col("before"))).select(
        "seller_id", F.col("_sdc_batched_at").alias("valid_from"), F.lead("_sdc_batched_at").over(in_order).alias("valid_to"),
        "zip", "city_key", "state", F.col("before").isNull().alias("first"))
    sold = stg_items.select("order_id", "seller_id", "price").join(
        stg_orders.select("order_id", F.col("order_purchase_timestamp").alias("at")).where(F.col("at").isNotNull()), "order_id")
    during = (F.col("first") | (F.col("at") >= F.col("valid_from"))) & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
    sales = sold.join(stays.select("seller_id", "valid_from", "valid_to", "first"), "seller_id").where(during) \
        .groupBy("seller_id", "valid_from").agg(F.count(F.lit(1)).alias("lines"), F.sum("price").alias("revenue"))
    return stays.join(sales, ["seller_id", "valid_from"], "left").select(
        "seller_id", "valid_from", "valid_to", "zip", "city_key", "state", F.col("valid_to").isNull().alias("is_current"),
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))


def complaint_terms(stg_reviews: DataFrame, stg_items: DataFrame, categories: DataFrame) -> DataFrame:
    """Per category and word, how much likelier bad reviews (1 or 2) hold the word than good ones (4 or 5).

    The empty word stands for the review itself while counting, so one pass
    over the texts gives the words' counts and the categories' totals.
    """
    reviews = stg_reviews.where(F.col("review_comment_message").isNotNull() & F.col("review_score").isin(1, 2, 4, 5)) \
        .select("order_id", "review_id", "review_score", "review_comment_message").distinct()
    words = reviews.select("order_id", (F.col("review_score") <= 2).alias("bad"), F.array_union(
        F.split(city_key("review_comment_message"), " "), F.array(F.lit(""))).alias("words"))
    sold = stg_items.select("order_id", "product_id").join(categories, "product_id", "left") \
        .select("order_id", F.coalesce("category", F.lit("uncategorized")).alias("category")).distinct()
    counts = stored(words.join(sold, "order_id").select("category", "bad", F.explode("words").alias("word"))
                    .groupBy("category", "word").agg(F.count_if("bad").alias("bad_reviews"), F.count_if(~F.col("bad")).alias("good_reviews")),
                    "complaint_terms")
    totals = counts.where(F.col("word") == "").select("category", F.col("bad_reviews").alias("_bad"), F.col("good_reviews").alias("_good"))

    def log_odds(having: str, of: str):
        return F.log((F.col(having) + 0.5) / (F.col(of) - F.col(having) + 0.5))

    return counts.where(F.col("word") != "").join(totals, "category").select(
        "category", "word", "bad_reviews", "good_reviews",
        (log_odds("bad_reviews", "_bad") - log_odds("good_reviews", "_good")).alias("log_odds"))
