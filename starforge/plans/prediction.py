"""Learned models over the warehouse: delivery time, churn and payment risk.

Features are built with DataFrame aggregates and joins keyed by order or
person; training and scoring use Spark ML, so both run distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import pad_code
from ..operators.geo import haversine_km
from ..session import stored
from .models import Models

SECONDS_PER_DAY = 86400.0


def _zip_points(models: Models) -> DataFrame:
    """One representative point per zip (mean of its consolidated points)."""
    pts = models.get("zip_consolidated_points")
    return pts.groupBy(F.col("geolocation_zip_code_prefix").alias("zip")).agg(
        F.avg("consolidated_lat").alias("lat"), F.avg("consolidated_lng").alias("lng"))


def order_purchase_features(models: Models) -> DataFrame:
    """Per staged order, only what is known at purchase: time, lines, products, seller, customer."""
    orders = models.get("stg_orders")
    items = models.get("stg_order_items")
    products = models.get("int_products_enriched").select(
        "product_id", F.col("product_weight_g_clean").alias("_w"), F.col("product_volume_cubic_cm").alias("_v"))
    register = models.get("sellers_latest_batch").select(
        "seller_id", pad_code("seller_zip_code_prefix").alias("_szip"),
        F.upper(F.trim("seller_state")).alias("_sstate"))
    lines = items.join(products, "product_id", "left").join(register, "seller_id", "left")
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"), F.sum("price").alias("sum_price"),
        F.sum("freight_value").alias("sum_freight"), F.sum("_w").alias("sum_weight"),
        F.sum("_v").alias("sum_volume"), F.count_distinct("seller_id").alias("n_sellers"),
        F.min(F.struct("order_item_id", "_szip", "_sstate")).alias("_first"))
    customers = models.get("stg_customers").select("customer_id", F.col("customer_zip_code_prefix").alias("_czip"),
                                                    F.col("customer_state").alias("_cstate"))
    zips = _zip_points(models)
    cz = zips.select(F.col("zip").alias("_czip"), F.col("lat").alias("_clat"), F.col("lng").alias("_clng"))
    sz = zips.select(F.col("zip").alias("_szip"), F.col("lat").alias("_slat"), F.col("lng").alias("_slng"))
    f = (orders.select("order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date")
         .join(per_order, "order_id", "left").join(customers, "customer_id", "left")
         .withColumn("_szip", F.col("_first._szip")).withColumn("seller_state", F.col("_first._sstate"))
         .join(cz, "_czip", "left").join(sz, "_szip", "left"))
    p = F.col("order_purchase_timestamp")
    return f.select(
        "order_id", "order_purchase_timestamp",
        ((F.unix_micros("order_delivered_customer_date") - F.unix_micros(p)) / 1e6 / SECONDS_PER_DAY)
        .alias("label"),
        F.coalesce(F.month(p), F.lit(0)).cast("double").alias("month"),
        F.coalesce(F.dayofweek(p), F.lit(0)).cast("double").alias("weekday"),
        F.coalesce(F.hour(p), F.lit(0)).cast("double").alias("hour"),
        F.coalesce("n_items", F.lit(0)).cast("double").alias("n_items"),
        F.coalesce("n_sellers", F.lit(0)).cast("double").alias("n_sellers"),
        F.coalesce("sum_price", F.lit(0.0)).alias("sum_price"),
        F.coalesce("sum_freight", F.lit(0.0)).alias("sum_freight"),
        F.coalesce("sum_weight", F.lit(0.0)).alias("sum_weight"),
        F.coalesce("sum_volume", F.lit(0.0)).alias("sum_volume"),
        F.coalesce(haversine_km("_clat", "_clng", "_slat", "_slng"), F.lit(-1.0)).alias("distance_km"),
        F.coalesce(F.col("_cstate"), F.lit("?")).alias("customer_state"),
        F.coalesce(F.col("seller_state"), F.lit("?")).alias("seller_state"),
        (F.col("_cstate") == F.col("seller_state")).cast("double").alias("same_state"))


NUMERIC_FEATURES = ["month", "weekday", "hour", "n_items", "n_sellers", "sum_price", "sum_freight", "sum_weight",
                    "sum_volume", "distance_km"]


def delivery_days_prediction(models: Models, cutoff: str = "2019-07-01", model_path: str | None = None,
                             predictions_path: str | None = None) -> DataFrame:
    """Train on orders purchased before ``cutoff`` and predict days to delivery after it.

    Gradient-boosted trees over purchase-time features; the fitted pipeline is
    saved to ``model_path`` and the predictions to ``predictions_path``.
    """
    feats = order_purchase_features(models)
    feats = feats.withColumn("same_state", F.coalesce("same_state", F.lit(0.0)))
    before = F.col("order_purchase_timestamp") < F.lit(cutoff).cast("timestamp")
    train = feats.where(before & F.col("label").isNotNull())
    score = feats.where(~before & F.col("order_purchase_timestamp").isNotNull())
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
              for c in ("customer_state", "seller_state")]
    stages.append(VectorAssembler(inputCols=NUMERIC_FEATURES + ["same_state", "customer_state_idx",
                                                                "seller_state_idx"], outputCol="features"))
    stages.append(GBTRegressor(featuresCol="features", labelCol="label", maxIter=60, maxDepth=5, stepSize=0.1,
                               lossType="absolute", maxBins=64, seed=7))
    model = Pipeline(stages=stages).fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    pred = model.transform(score).select("order_id", F.col("prediction").cast("double").alias("predicted_days"))
    if predictions_path:
        pred.write.mode("overwrite").parquet(predictions_path)
        pred = models.spark.read.parquet(predictions_path)
    return pred


def customer_churn_prediction(models: Models, horizon_days: int = 180, model_path: str | None = None) -> DataFrame:
    """Probability that each person places no further order.

    Training labels come from history: features as of ``horizon_days`` before
    the last purchase seen, label 1 when the person ordered nothing in the
    following ``horizon_days``.  The fitted classifier then scores every
    person on all of their history.  Persons are keyed as in customer
    lifetime (a record without a person id is its own person).
    """
    customers = models.get("stg_customers").select(
        "customer_id", F.coalesce("customer_unique_id", "customer_id").alias("person_key"))
    orders = models.get("stg_orders").where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date",
        "order_estimated_delivery_date")
    value = models.get("stg_order_items").groupBy("order_id").agg(
        F.sum(F.coalesce("price", F.lit(0.0)) + F.coalesce("freight_value", F.lit(0.0))).alias("value"))
    score = models.get("stg_order_reviews").where(F.col("review_score").between(1, 5)).groupBy("order_id").agg(
        F.avg("review_score").alias("score"))
    person_orders = (orders.join(customers, "customer_id", "inner").join(value, "order_id", "left")
                     .join(score, "order_id", "left"))
    last_seen = person_orders.agg(F.max("order_purchase_timestamp")).first()[0]
    if last_seen is None:
        return models.spark.createDataFrame([], "person_key string, churn_probability double, "
                                                "predicted_churn boolean")
    as_of_train = F.lit(last_seen).cast("timestamp") - F.expr(f"INTERVAL {horizon_days} DAYS")

    def features(hist: DataFrame, as_of) -> DataFrame:
        late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
        return hist.groupBy("person_key").agg(
            F.count(F.lit(1)).cast("double").alias("frequency"),
            ((F.unix_seconds(as_of) - F.unix_seconds(F.max("order_purchase_timestamp"))) / SECONDS_PER_DAY)
            .alias("recency_days"),
            ((F.unix_seconds(as_of) - F.unix_seconds(F.min("order_purchase_timestamp"))) / SECONDS_PER_DAY)
            .alias("tenure_days"),
            F.coalesce(F.sum("value"), F.lit(0.0)).alias("monetary"),
            F.coalesce(F.avg("score"), F.lit(0.0)).alias("avg_score"),
            F.avg(F.coalesce(late.cast("double"), F.lit(0.0))).alias("late_share"))

    hist = person_orders.where(F.col("order_purchase_timestamp") <= as_of_train)
    future = (person_orders.where(F.col("order_purchase_timestamp") > as_of_train)
              .select("person_key").distinct().withColumn("_ordered_again", F.lit(1.0)))
    train = (features(hist, as_of_train).join(future, "person_key", "left")
             .withColumn("label", F.when(F.col("_ordered_again").isNull(), 1.0).otherwise(0.0)))
    cols = ["frequency", "recency_days", "tenure_days", "monetary", "avg_score", "late_share"]
    pipe = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="features"),
                            GBTClassifier(featuresCol="features", labelCol="label", maxIter=30, maxDepth=4,
                                          seed=7)])
    model = pipe.fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    current = features(person_orders, F.lit(last_seen).cast("timestamp"))
    scored = model.transform(current)
    p = vector_to_array("probability")[1]
    return scored.select("person_key", p.alias("churn_probability"), (p >= 0.5).alias("predicted_churn"))


def _records(judged: DataFrame, orders: DataFrame, key: str, prior: float, weight: float = 5.0) -> DataFrame:
    """Per ``key``, the share of its judged orders with a bad review, drawn towards ``prior`` where they are few."""
    return orders.select("order_id", key).distinct().join(judged, "order_id").groupBy(key).agg(
        ((F.sum("bad") + prior * weight) / (F.count("*") + weight)).alias(f"{key}_record"))


def bad_review_prediction(models: Models, cutoff: str = "2019-07-01", learn_days: int = 240, bad_score: int = 2,
                          model_path: str | None = None) -> DataFrame:
    """Probability that an order purchased from ``cutoff`` on gets a review of ``bad_score`` or less.

    An order is described by its content, payment and delivery, and by the
    records of its sellers and products: how often earlier orders of theirs were
    badly reviewed.  The model learns from the orders of the last ``learn_days``
    before the cutoff, with the records as they stood before these days; the
    predictions use those up to the cutoff.  So no review tells on its own order,
    and nothing after the cutoff is learnt from.
    """
    first_day = F.lit(cutoff).cast("timestamp")
    learn_from = first_day - F.expr(f"INTERVAL {learn_days} DAYS")
    when = F.col("order_purchase_timestamp")
    reviews = models.get("stg_order_reviews").where(F.col("review_score").between(1, 5)).groupBy("order_id").agg(
        (F.min("review_score") <= bad_score).cast("double").alias("bad"))
    items = models.get("stg_order_items")
    lines = items.groupBy("order_id").agg(
        F.count("*").alias("n_items"), F.count_distinct("seller_id").alias("n_sellers"), F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"), F.max("price").alias("top_price"))
    payments = models.get("stg_order_payments").groupBy("order_id").agg(
        F.max("payment_installments").alias("installments"), F.count("*").alias("payments"))
    days = {"delivery_days": ("order_purchase_timestamp", "order_delivered_customer_date"),
            "days_late": ("order_estimated_delivery_date", "order_delivered_customer_date"),
            "promised_days": ("order_purchase_timestamp", "order_estimated_delivery_date"),
            "handling_days": ("order_purchase_timestamp", "order_delivered_carrier_date")}
    numbers = ["n_items", "n_sellers", "price", "freight", "top_price", "installments", "payments", *days]
    orders = stored(models.get("stg_orders").where(when.isNotNull()).join(reviews, "order_id")
                    .join(lines, "order_id", "left").join(payments, "order_id", "left").select(
        "order_id", "order_purchase_timestamp", "bad",
        (F.col("order_status") == "DELIVERED").cast("double").alias("delivered"),
        *[((F.unix_micros(b) - F.unix_micros(a)) / 1e6 / SECONDS_PER_DAY).alias(c) for c, (a, b) in days.items()],
        *[F.col(c).cast("double").alias(c) for c in numbers if c not in days]), "reviewed_orders")
    keys = ["seller_id", "product_id"]

    def described(rows: DataFrame, known: DataFrame) -> DataFrame:
        prior = known.agg(F.avg("bad")).first()[0] or 0.0
        sold = items.select("order_id", *keys)
        for key in keys:
            sold = sold.join(_records(known.select("order_id", "bad"), items, key, prior), key, "left")
        records = sold.groupBy("order_id").agg(*[F.max(f"{k}_record").alias(f"{k}_record") for k in keys])
        return rows.join(records, "order_id", "left").fillna(prior, [f"{k}_record" for k in keys]) \
            .fillna(-99.0, [*numbers, "delivered"])

    features = [*numbers, "delivered", *[f"{k}_record" for k in keys]]
    learnt = described(orders.where((when >= learn_from) & (when < first_day)), orders.where(when < learn_from))
    asked = described(orders.where(when >= first_day), orders.where(when < first_day))
    if learnt.select("bad").distinct().count() < 2:
        share = orders.where(when < first_day).agg(F.avg("bad")).first()[0] or 0.0
        return asked.select("order_id", F.lit(float(share)).alias("bad_review_probability"))
    pipe = Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"),
                            GBTClassifier(featuresCol="features", labelCol="bad", maxIter=20, maxDepth=4, seed=7)])
    model = pipe.fit(learnt)
    if model_path:
        model.write().overwrite().save(model_path)
    return model.transform(asked).select("order_id", vector_to_array("probability")[1].alias("bad_review_probability"))


# Weights of the payment risk signals (they sum to 1).
FRAUD_SIGNALS = {
    "paid_far_above_billed": 0.25,
    "unusual_value_for_type": 0.20,
    "many_installments": 0.10,
    "many_payment_rows": 0.10,
    "unknown_payment_type": 0.10,
    "delivered_twice": 0.10,
    "order_without_customer": 0.15,
}


def payment_fraud_scoring(models: Models, z_limit: float = 3.5) -> DataFrame:
    """Risk score in [0, 1] per staged payment row, from weighted red-flag signals.

    Signals: the order's payments exceed its billed lines by over 20%; a value
    far from the typical value of its payment type (robust z-score over the
    type's approximate median and median absolute deviation); more than 12
    instalments; three or more payment rows on one order; an unknown type; a
    row delivered twice; an order whose customer record is missing.  All
    per-type and per-order statistics are aggregates joined back by key.
    """
    from ..operators.stats import approx_group_quantiles
    from .intermediate import order_line_totals
    pays = models.get("stg_order_payments")
    copies = pays.groupBy("order_id", "payment_sequential").agg(F.count(F.lit(1)).alias("_copies"))
    p = pays.dropDuplicates(["order_id", "payment_sequential"])
    per_order = p.groupBy("order_id").agg(F.sum("payment_value").alias("_paid"), F.count(F.lit(1)).alias("_rows"))
    billed = order_line_totals(models.get("stg_order_items"))
    med = approx_group_quantiles(p, ["payment_type"], "payment_value", {"_med": 0.5}) \
        .select(F.col("payment_type").alias("_mt"), "_med")
    dev = (p.join(med, p["payment_type"].eqNullSafe(med["_mt"]), "inner")
           .select(F.col("_mt").alias("_t"), F.abs(F.col("payment_value") - F.col("_med")).alias("_dev")))
    mad = approx_group_quantiles(dev, ["_t"], "_dev", {"_mad": 0.5}).drop("_n")
    orders = models.get("stg_orders").select("order_id", "customer_id")
    known = models.get("stg_customers").select(F.col("customer_id").alias("_known"))
    order_ok = orders.join(known, orders["customer_id"] == known["_known"], "left").select(
        "order_id", F.col("_known").isNull().alias("_no_customer"))
    j = (p.join(copies, ["order_id", "payment_sequential"], "left").join(per_order, "order_id", "left")
         .join(billed, "order_id", "left")
         .join(med, F.col("payment_type").eqNullSafe(F.col("_mt")), "left")
         .join(mad, F.col("payment_type").eqNullSafe(F.col("_t")), "left")
         .join(order_ok, "order_id", "left"))
    z = F.abs(F.col("payment_value") - F.col("_med")) / (1.4826 * F.col("_mad"))
    signals = {
        "paid_far_above_billed": F.col("_paid") > 1.2 * F.col("order_total_value"),
        "unusual_value_for_type": (F.col("_mad") > 0) & (z > z_limit),
        "many_installments": F.col("payment_installments") > 12,
        "many_payment_rows": F.col("_rows") >= 3,
        "unknown_payment_type": F.col("payment_type").isNull() | (F.col("payment_type") == "NOT_DEFINED"),
        "delivered_twice": F.col("_copies") > 1,
        "order_without_customer": F.coalesce(F.col("_no_customer"), F.lit(True)),
    }
    hits = {k: F.coalesce(c, F.lit(False)) for k, c in signals.items()}
    score = sum((F.when(hits[k], F.lit(w)).otherwise(F.lit(0.0)) for k, w in FRAUD_SIGNALS.items()), F.lit(0.0))
    reasons = F.array_join(F.filter(F.array(*[F.when(hits[k], F.lit(k)) for k in FRAUD_SIGNALS]),
                                    lambda x: x.isNotNull()), ",")
    return j.select(
        "order_id", "payment_sequential", "payment_type", "payment_value",
        F.round(score, 4).alias("risk_score"),
        F.when(score >= 0.35, "high").when(score >= 0.15, "medium").otherwise("low").alias("risk_level"),
        reasons.alias("risk_reasons"))
