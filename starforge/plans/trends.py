"""How the data change from month to month: drift, alerts and a revenue forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import labels as L
from ..functions.dates import month_start
from .models import Models
from .reports import category_label

EARLIER = (Window.unboundedPreceding, -1)
DECLARED_PRICES = (0.01, 10000)


def monthly_values(models: Models) -> DataFrame:
    """(field, purchase_month, value, n): how often each value of the watched fields occurs in a month's orders."""
    orders = models.get("stg_orders").where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", "customer_id", "order_status", month_start("order_purchase_timestamp").alias("purchase_month"))
    months = orders.select("order_id", "purchase_month")
    states = models.get("stg_customers").select("customer_id", "customer_state")
    fields = {
        "order_status": (orders, "order_status"),
        "customer_state": (orders.join(states, "customer_id", "left"), "customer_state"),
        "payment_type": (models.get("stg_order_payments").join(months, "order_id"), "payment_type"),
        "review_score": (models.get("stg_order_reviews").join(months, "order_id"), "review_score"),
        "category": (models.get("stg_order_items").select("order_id", "product_id").join(months, "order_id")
                     .join(category_label(models.get("translate_categories")), "product_id", "left")
                     .withColumn("category", F.coalesce("category", F.lit("uncategorized"))), "category")}
    found = None
    for field, (rows, column) in fields.items():
        part = rows.groupBy(F.lit(field).alias("field"), "purchase_month", F.col(column).cast("string").alias("value")) \
            .agg(F.count("*").alias("n"))
        found = part if found is None else found.union(part)
    return found


def monthly_data_drift(values: DataFrame) -> DataFrame:
    """Per field and month, half the distance between its shares of values and those of all earlier months.

    A value that is missing in a month adds its earlier share; since the
    earlier shares add up to one, only the values of the month are needed.
    """
    totals = values.groupBy("field", "purchase_month").agg(F.sum("n").alias("records")).withColumn(
        "_earlier", F.sum("records").over(Window.partitionBy("field").orderBy("purchase_month").rowsBetween(*EARLIER)))
    before = Window.partitionBy("field", "value").orderBy("purchase_month").rowsBetween(*EARLIER)
    shares = values.withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0))).join(totals, ["field", "purchase_month"])
    now, then = F.col("n") / F.col("records"), F.col("_before") / F.col("_earlier")
    return shares.groupBy("field", "purchase_month").agg(
        F.first("records").alias("records"), ((F.sum(F.abs(now - then) - then) + 1) / 2).alias("drift")) \
        .select("field", "purchase_month", "records", F.greatest("drift", F.when(F.col("drift").isNotNull(), 0.0)).alias("drift"))


RULES = {"stg_orders": ["valid_approval_sequence"], "stg_order_items": ["valid_price", "valid_freight"],
         "stg_order_payments": ["valid_payment_value", "valid_installments"],
         "stg_order_reviews": ["valid_review_score", "valid_answer_sequence"]}


def quality_alerts(models: Models, limit: float = 3.0) -> DataFrame:
    """Per staging rule and month, whether clearly more rows fail than in all months before.

    ``z`` compares the month's share of failures with the earlier one, in
    standard errors of their difference.
    """
    months = models.get("stg_orders").where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", month_start("order_purchase_timestamp").alias("purchase_month"))
    found = None
    for model, rules in RULES.items():
        counts = models.get(model).select("order_id", *rules).join(months, "order_id").groupBy("purchase_month").agg(
            F.count("*").alias("records"), *[F.count_if(F.col(r) == 0).alias(r) for r in rules])
        part = counts.select("purchase_month", "records", F.explode(F.array(*[
            F.struct(F.lit(r).alias("rule"), F.col(r).alias("failures")) for r in rules])).alias("x")) \
            .select("x.rule", "purchase_month", "records", "x.failures")
        found = part if found is None else found.union(part)
    before = Window.partitionBy("rule").orderBy("purchase_month").rowsBetween(*EARLIER)
    n, m, bad, earlier = F.col("records"), F.col("_m"), F.col("failures"), F.col("_bad")
    p = (bad + earlier) / (n + m)
    z = F.when((p > 0) & (p < 1), (bad / n - earlier / m) / F.sqrt(p * (1 - p) * (1 / n + 1 / m)))
    return found.withColumns({"_m": F.sum("records").over(before), "_bad": F.sum("failures").over(before)}).select(
        "rule", "purchase_month", "records", "failures", (earlier / m).alias("baseline_rate"), z.alias("z"),
        F.coalesce(z > limit, F.lit(False)).alias("alert"))


def monthly_revenue(models: Models, until: str) -> DataFrame:
    """(customer_region, month, revenue, lines) of the orders purchased before ``until``, for lines with a declared price."""
    orders = models.get("stg_orders").where(F.col("order_purchase_timestamp") < F.lit(until).cast("timestamp")).select(
        "order_id", "customer_id", month_start("order_purchase_timestamp").alias("month"))
    regions = models.get("stg_customers").select("customer_id", L.state_region("customer_state").alias("_region"))
    return models.get("stg_order_items").where(F.col("price").between(*DECLARED_PRICES)).select("order_id", "price") \
        .join(orders, "order_id").join(regions, "customer_id", "left") \
        .groupBy(F.coalesce("_region", F.lit("Unknown")).alias("customer_region"), "month").agg(
            F.sum("price").alias("revenue"), F.count("*").alias("lines"))


def _trend(days: DataFrame) -> DataFrame:
    """The straight line through the lines sold a day in each month."""
    return F.broadcast(days.agg(F.regr_slope("daily", "at").alias("slope"), F.regr_intercept("daily", "at").alias("start"),
                                F.avg("daily").alias("mean")))


def revenue_forecast(revenue: DataFrame, start: str, months: int = 2, peak: float = 0.2, steady_years: float = 2.0) -> DataFrame:
    """Revenue of each region in the ``months`` from ``start`` on, from the months before it.

    The lines sold a day follow a straight trend, fitted without the months that
    lie more than ``peak`` off it.  The season is how far the same month of
    earlier years was off the trend, drawn towards none by ``steady_years``
    years without any.  A line is worth the mean price so far, as the prices of
    single months vary by chance, and a region keeps its share of the revenue of
    the last twelve months.
    """
    first = F.to_date(F.lit(start))
    known = revenue.where(F.col("month") < first)
    at = F.months_between("month", first)
    length = F.dayofmonth(F.last_day("month"))
    days = known.groupBy("month").agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")) \
        .select("month", at.alias("at"), (F.col("lines") / length).alias("daily"))
    line = F.coalesce(F.col("start") + F.col("slope") * F.col("at"), "mean")
    usual = days.crossJoin(_trend(days)).where(F.abs(F.col("daily") / line - 1) <= peak).select("month", "at", "daily")
    trend = _trend(usual)
    seasons = days.crossJoin(trend).groupBy(F.month("month").alias("_season")).agg(
        (F.sum(F.col("daily") / line - 1) / (F.count("*") + steady_years) + 1).alias("season"))
    wanted = revenue.sparkSession.range(months).select(F.add_months(first, F.col("id").cast("int")).alias("month"), F.col("id").alias("at"))
    sold = wanted.crossJoin(trend).join(F.broadcast(seasons), F.month("month") == F.col("_season"), "left").select(
        F.col("month").alias("forecast_month"),
        (F.greatest(F.coalesce(line, F.lit(0.0)), F.lit(0.0)) * F.coalesce("season", F.lit(1.0)) * length).alias("sold"))
    recent = F.sum(F.when(at >= -12, F.col("revenue")))
    regions = known.groupBy("customer_region").agg(F.coalesce(recent, F.lit(0.0)).alias("recent"))
    overall = known.agg((F.sum("revenue") / F.sum("lines")).alias("price"), recent.alias("all_recent"))
    share = F.coalesce(F.col("recent") / F.col("all_recent"), F.lit(0.0))
    return regions.crossJoin(F.broadcast(overall)).crossJoin(F.broadcast(sold)).select(
        "customer_region", "forecast_month", (F.col("sold") * F.col("price") * share).alias("predicted_revenue"))
