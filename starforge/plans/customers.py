"""What persons buy together, how they group, and who stands out."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

LARGE_BASKET = 500
COMPANIONS = 5
SEGMENTS = 4
MICROS_PER_DAY = 86_400_000_000


def bought_products(stg_items: DataFrame, stg_orders: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """(buyer, product_id): every product that a person bought, once."""
    buyers = stg_orders.select("order_id", "customer_id").join(
        stg_customers.select("customer_id", "customer_unique_id"), "customer_id", "left") \
        .select("order_id", F.coalesce("customer_unique_id", "customer_id").alias("buyer"))
    return stg_items.select("order_id", "product_id").join(buyers, "order_id").select("buyer", "product_id").distinct()


def product_recommendations(bought: DataFrame, companions: int = COMPANIONS, large_basket: int = LARGE_BASKET) -> DataFrame:
    """For each product, the ``companions`` others that most persons bought too.

    Baskets of up to ``large_basket`` products are turned into pairs.  The pairs
    of a larger one would grow with the square of its size, so every product
    only notes which large baskets hold it.  Two products share as many large
    baskets as their notes have in common, and of the products with equal notes
    and no smaller basket in common with a product, only the first few by id can
    be among its companions.
    """
    bought = stored(bought, "bought_products")
    large = bought.groupBy("buyer").agg(F.count("*").alias("_n")).where(F.col("_n") > large_basket).select("buyer")
    small = bought.join(large, "buyer", "left_anti")
    notes = stored(bought.join(large, "buyer", "left_semi").groupBy("product_id")
                   .agg(F.array_sort(F.collect_list("buyer")).alias("baskets")), "large_baskets")
    pairs = small.join(small.toDF("buyer", "other"), "buyer").where(F.col("product_id") < F.col("other")) \
        .groupBy("product_id", "other").agg(F.count("*").alias("n"))
    noted = pairs.join(notes, "product_id", "left").join(notes.toDF("other", "baskets2"), "other", "left") \
        .select("product_id", "other", (F.col("n") + F.coalesce(F.size(F.array_intersect("baskets", "baskets2")), F.lit(0))).alias("n"))
    both = noted.union(noted.select("other", "product_id", "n"))
    alike = Window.partitionBy("baskets").orderBy("product_id")
    first = notes.withColumn("_k", F.row_number().over(alike)).where(F.col("_k") <= companions + 1)
    in_large = notes.select("product_id", F.explode("baskets").alias("buyer")) \
        .join(first.select(F.col("product_id").alias("other"), F.explode("baskets").alias("buyer")), "buyer") \
        .where(F.col("product_id") != F.col("other")).groupBy("product_id", "other").agg(F.count("*").alias("n"))
    counted = both.union(in_large).groupBy("product_id", "other").agg(F.max("n").alias("buyers"))
    best = Window.partitionBy("product_id").orderBy(F.desc("buyers"), "other")
    return counted.withColumn("position", F.row_number().over(best)).where(F.col("position") <= companions) \
        .select("product_id", F.col("position").cast("long").alias("position"), F.col("other").alias("recommended_product_id"), "buyers")


def customer_segments(persons: DataFrame, segments: int = SEGMENTS, seed: int = 11) -> DataFrame:
    """Persons in ``segments`` groups by how recently, how often and for how much they bought.

    K-means runs until no centre moves, on the logarithms of the three measures
    in standard deviations.  Persons without a purchase time are left out.
    """
    bought = persons.where(F.col("last_purchase").isNotNull())
    latest = bought.agg(F.max("last_purchase").alias("latest"))
    measured = stored(bought.crossJoin(F.broadcast(latest)).select(
        "person_key", F.floor((F.unix_micros("latest") - F.unix_micros("last_purchase")) / MICROS_PER_DAY).alias("recency_days"),
        F.col("orders").cast("long").alias("orders"), F.col("total_value").cast("double").alias("total_value")), "persons")
    logs = {c: F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in ("recency_days", "orders", "total_value")}
    spread = measured.agg(*[f(x).alias(f"{name}_{c}") for c, x in logs.items()
                            for name, f in (("mean", F.mean), ("dev", F.stddev_pop))]).first()
    if spread[0] is None:
        return measured.withColumn("segment", F.lit(1).cast("long"))
    scaled = [((x - spread[f"mean_{c}"]) / spread[f"dev_{c}"] if spread[f"dev_{c}"] else F.lit(0.0)).alias(f"_{c}")
              for c, x in logs.items()]
    placed = VectorAssembler(inputCols=[f"_{c}" for c in logs], outputCol="_place").transform(measured.select("*", *scaled))
    model = KMeans(k=segments, featuresCol="_place", predictionCol="_segment", maxIter=200, tol=1e-9, seed=seed).fit(placed)
    return model.transform(placed).select("person_key", "recency_days", "orders", "total_value",
                                          (F.col("_segment") + 1).cast("long").alias("segment"))


def unusual_customers(persons: DataFrame, stg_customers: DataFrame, stg_orders: DataFrame, stg_reviews: DataFrame,
                      limit: float = 3.0) -> DataFrame:
    """Persons whose number of orders or mean review score lies over ``limit`` deviations from the mean.

    Orders are measured against persons with two or more; a mean score against
    the spread that a mean of so many scores has.
    """
    owner = stg_orders.select("order_id", "customer_id").join(stg_customers.select(
        "customer_id", F.coalesce("customer_unique_id", "customer_id").alias("person_key")), "customer_id")
    scores = stg_reviews.where(F.col("review_score").between(1, 5)).select("order_id", "review_id", "review_score").distinct() \
        .join(owner, "order_id").groupBy("person_key").agg(
            F.count("*").alias("reviews"), F.sum("review_score").alias("_sum"),
            F.sum(F.col("review_score") * F.col("review_score")).alias("_squares"))
    people = stored(persons.where(F.col("orders") > 0).select("person_key", F.col("orders").cast("long").alias("orders"))
                    .join(scores, "person_key", "left"), "persons")
    several = F.when(F.col("orders") > 1, F.col("orders"))
    n, total = F.sum("reviews"), F.sum("_sum")
    overall = people.agg(F.avg(several).alias("m_orders"), F.stddev_samp(several).alias("s_orders"), (total / n).alias("m_score"),
                         F.when(n > 1, F.sqrt((n * F.sum("_squares") - total * total) / (n * (n - 1)))).alias("s_score"))
    mean = F.col("_sum") / F.col("reviews")
    judged = people.crossJoin(F.broadcast(overall)).select(
        "person_key", "orders", F.when(F.col("s_orders") > 0, (several - F.col("m_orders")) / F.col("s_orders")).alias("orders_z"),
        F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"), mean.alias("avg_review_score"),
        F.when(F.col("s_score") > 0, (mean - F.col("m_score")) / (F.col("s_score") / F.sqrt("reviews"))).alias("score_z"))
    return judged.where((F.abs("orders_z") > limit) | (F.abs("score_z") > limit))
