"""Runnable jobs: each takes a session and the folder holding the raw tables
and returns the job's result as a DataFrame.

Jobs that publish a view register it in the session; jobs that store tables
write them under a fresh folder of the shared checkpoint root unless a
``warehouse`` folder is given, and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import apply_job_conf, results_dir, scratch_dir
from ..sources.sinks import sink_table, sink_view
from . import conformed as C
from . import customers as P
from . import geography as G
from . import histories as H
from . import quality as Q
from . import reports as R
from . import trends as T
from . import warehouse as W
from .models import Models
from .quality import run_suite

# Catalog layer of each stored model and the columns its rows are clustered by.
TABLE_LAYOUT = {
    "int_customers_cleaned": ("intermediate", None),
    "int_geolocation_consolidated": ("intermediate", None),
    "int_payments_cleaned": ("intermediate", None),
    "int_products_cleaned": ("intermediate", None),
    "int_sellers_cleaned": ("intermediate", None),
    "dim_customers": ("marts_dimensions", ["customer_state", "customer_city"]),
    "dim_date": ("marts_dimensions", ["year", "quarter"]),
    "dim_geolocation": ("marts_dimensions", ["geolocation_state", "confidence_level"]),
    "dim_order_reviews": ("marts_dimensions", ["review_score", "order_id"]),
    "dim_orders": ("marts_dimensions", ["order_status"]),
    "dim_payments": ("marts_dimensions", ["payment_type"]),
    "dim_products": ("marts_dimensions", ["product_category_name_english"]),
    "dim_sellers": ("marts_dimensions", ["seller_state", "seller_region"]),
    "fact_order_items": ("marts_facts", ["customer_sk", "product_sk", "seller_sk"]),
}


def _models(spark: SparkSession, root: str) -> Models:
    apply_job_conf(spark)
    return Models(spark, root)


def _view(spark: SparkSession, root: str, name: str) -> DataFrame:
    return sink_view(_models(spark, root).get(name), name)


def _table(spark: SparkSession, root: str, name: str, warehouse: str | None = None) -> DataFrame:
    m = _models(spark, root)
    layer, cluster = TABLE_LAYOUT[name]
    warehouse = warehouse or scratch_dir(spark, "warehouse")
    df = m.get(name)
    if name == "fact_order_items":
        stored = sink_table(df.withColumn("purchase_month", F.trunc("order_purchase_date", "month")),
                            layer, name, warehouse, cluster_by=cluster, partition_by="purchase_month")
        return stored.select(*df.columns)
    return sink_table(df, layer, name, warehouse, cluster_by=cluster).select(*df.columns)


# Staging (views)
def stg_customers(spark, root):
    """Stage raw customer records; publishes view stg_customers."""
    return _view(spark, root, "stg_customers")


def stg_geolocation(spark, root):
    """Stage geolocation points; publishes view stg_geolocation."""
    return _view(spark, root, "stg_geolocation")


def stg_orders(spark, root):
    """Stage orders with strictly parsed milestones; publishes view stg_orders."""
    return _view(spark, root, "stg_orders")


def stg_order_items(spark, root):
    """Stage order lines; publishes view stg_order_items."""
    return _view(spark, root, "stg_order_items")


def stg_order_payments(spark, root):
    """Stage payments; publishes view stg_order_payments."""
    return _view(spark, root, "stg_order_payments")


def stg_order_reviews(spark, root):
    """Stage reviews; publishes view stg_order_reviews."""
    return _view(spark, root, "stg_order_reviews")


def stg_products(spark, root):
    """Stage products; publishes view stg_products."""
    return _view(spark, root, "stg_products")


def stg_sellers(spark, root):
    """Stage seller rows; publishes view stg_sellers."""
    return _view(spark, root, "stg_sellers")


def stg_category_translations(spark, root):
    """Stage the category translation list; publishes view stg_category_translations."""
    return _view(spark, root, "stg_category_translations")


# Intermediate
def int_customers_cleaned(spark, root):
    """Master-record selection and text cleaning; writes table int_customers_cleaned."""
    return _table(spark, root, "int_customers_cleaned")


def int_geolocation_consolidated(spark, root):
    """Consolidated and imputed points; writes table int_geolocation_consolidated."""
    return _table(spark, root, "int_geolocation_consolidated")


def int_orders_enriched(spark, root):
    """Elapsed times and order labels; publishes view int_orders_enriched."""
    return _view(spark, root, "int_orders_enriched")


def int_payments_cleaned(spark, root):
    """Payment repair with audit trail; writes table int_payments_cleaned."""
    return _table(spark, root, "int_payments_cleaned")


def int_products_cleaned(spark, root):
    """Title-cased categories and product labels; writes table int_products_cleaned."""
    return _table(spark, root, "int_products_cleaned")


def int_products_enriched(spark, root):
    """Clamped measurements and bands; publishes view int_products_enriched."""
    return _view(spark, root, "int_products_enriched")


def int_sellers_cleaned(spark, root):
    """Seller text cleaning and region; writes table int_sellers_cleaned."""
    return _table(spark, root, "int_sellers_cleaned")


# Marts
def dim_customers(spark, root):
    return _table(spark, root, "dim_customers")


def dim_date(spark, root):
    return _table(spark, root, "dim_date")


def dim_geolocation(spark, root):
    return _table(spark, root, "dim_geolocation")


def dim_order_reviews(spark, root):
    return _table(spark, root, "dim_order_reviews")


def dim_orders(spark, root):
    return _table(spark, root, "dim_orders")


def dim_payments(spark, root):
    return _table(spark, root, "dim_payments")


def dim_products(spark, root):
    return _table(spark, root, "dim_products")


def dim_sellers(spark, root):
    return _table(spark, root, "dim_sellers")


def fact_order_items(spark, root):
    """The order-line fact, written partitioned by purchase month."""
    return _table(spark, root, "fact_order_items")


# Conformed star and star queries
def sellers_latest_batch(spark, root, register: str | None = None, deliveries: int = 4):
    """Current seller register, one row per seller from its latest batch.

    The load batches are applied to the stored register in ``deliveries``
    steps in the order of their times.
    """
    sellers = _models(spark, root).raw("raw_sellers")
    register = register or scratch_dir(spark, "seller_register")
    first, last = sellers.select(F.unix_micros("_sdc_batched_at").alias("t")).agg(F.min("t"), F.max("t")).first()
    if first is None:
        return C.merge_seller_batches(None, sellers).drop("applied")
    step = (last - first) // deliveries + 1
    for k in range(deliveries):
        arrived = sellers.where(F.floor((F.unix_micros("_sdc_batched_at") - first) / step) == k)
        current = C.update_seller_register(register, arrived)
    return current.drop("applied")


def fact_order_items_conformed(spark, root):
    """True-grain order-line fact, written partitioned by purchase month."""
    from ..sources.sinks import sink_partitioned
    m = _models(spark, root)
    path = scratch_dir(spark, "fact_conformed")
    df = m.get("fact_order_items_conformed")
    return sink_partitioned(df, path, "purchase_date", "order_id").select(*C.CONFORMED_COLUMNS)


def translate_categories(spark, root):
    return _models(spark, root).get("translate_categories")


def _sales_lines(m: Models) -> DataFrame:
    return C.sales_lines(m.get("stg_order_items"), m.get("stg_orders"))


def revenue_by_region_month(spark, root):
    m = _models(spark, root)
    return R.revenue_by_region_month(_sales_lines(m), m.get("stg_customers"))


def sales_by_category(spark, root):
    m = _models(spark, root)
    return R.sales_by_category(_sales_lines(m), m.get("translate_categories"))


def seller_performance(spark, root):
    m = _models(spark, root)
    return R.seller_performance(_sales_lines(m), m.get("int_orders_enriched"),
                                m.get("stg_order_reviews"))


def payment_type_mix_by_month(spark, root):
    m = _models(spark, root)
    return R.payment_type_mix_by_month(m.get("stg_order_payments"), m.get("stg_orders"))


def delivery_performance_by_state(spark, root):
    m = _models(spark, root)
    return R.delivery_performance_by_state(m.get("int_orders_enriched"), m.get("stg_customers"))


def order_status_distribution(spark, root):
    return R.order_status_distribution(_models(spark, root).raw("raw_orders"))


def milestone_completeness_by_status(spark, root):
    return R.milestone_completeness_by_status(_models(spark, root).get("stg_orders"))


def milestone_order_check(spark, root):
    m = _models(spark, root)
    return R.milestone_order_check(m.get("stg_orders"), m.get("stg_order_reviews"))


def reconcile_payments(spark, root):
    m = _models(spark, root)
    return R.reconcile_payments(m.get("stg_order_items"), m.get("stg_order_payments"))


def business_outliers(spark, root):
    m = _models(spark, root)
    return R.business_outliers(m.get("stg_order_items"), m.get("int_orders_enriched"))


def customer_lifetime(spark, root):
    m = _models(spark, root)
    return C.customer_lifetime(m.get("stg_customers"), m.get("int_customers_cleaned"), m.get("stg_orders"),
                               m.get("stg_order_items"))


# Check suites over staging
def _suite(spark, root, model):
    m = _models(spark, root)
    return run_suite(m, model, results_dir(spark, "check_failures"))


def tests_stg_customers(spark, root):
    return _suite(spark, root, "stg_customers")


def tests_stg_geolocation(spark, root):
    return _suite(spark, root, "stg_geolocation")


def tests_stg_orders(spark, root):
    return _suite(spark, root, "stg_orders")


def tests_stg_order_items(spark, root):
    return _suite(spark, root, "stg_order_items")


def tests_stg_order_payments(spark, root):
    return _suite(spark, root, "stg_order_payments")


def tests_stg_order_reviews(spark, root):
    return _suite(spark, root, "stg_order_reviews")


def tests_stg_products(spark, root):
    return _suite(spark, root, "stg_products")


def tests_stg_sellers(spark, root):
    return _suite(spark, root, "stg_sellers")


def tests_stg_category_translations(spark, root):
    return _suite(spark, root, "stg_category_translations")


# Geography quality
def zip_consolidated_points(spark, root):
    """One exact-median point per (zip, normalised city, state)."""
    return _models(spark, root).get("zip_consolidated_points")


def missing_zip_imputation(spark, root):
    """Estimated points for customer and seller zips geolocation lacks."""
    from . import intermediate as I
    m = _models(spark, root)
    known = m.get("zip_consolidated_points")
    return I.impute_missing_zips(known, I.missing_zip_locations(known, m.get("stg_customers"), m.get("stg_sellers")))


def repair_coordinates(spark, root):
    """Staged points with sign and decimal-point repairs."""
    return G.repair_geolocation(_models(spark, root).get("stg_geolocation"))


def canonical_city_names(spark, root):
    m = _models(spark, root)
    return G.canonical_city_names(m.raw("raw_customers"), m.raw("raw_sellers"), m.raw("raw_geolocation"))


def _city_candidates(m):
    return G.city_candidates(m.raw("raw_geolocation"), m.raw("raw_customers"), m.raw("raw_sellers"))


def fuzzy_city_matches(spark, root):
    return G.fuzzy_city_matches(_city_candidates(_models(spark, root)))


def city_sound_matches(spark, root):
    """City spellings within a state that sound alike."""
    return G.city_sound_matches(_city_candidates(_models(spark, root)))


def city_spelling_clusters(spark, root):
    m = _models(spark, root)
    cands = _city_candidates(m).checkpoint(eager=True)
    return G.city_spelling_clusters(cands, G.fuzzy_city_matches(cands))


def zip_primary_location(spark, root):
    return G.zip_primary_location(_models(spark, root).get("stg_geolocation"))


def zip_dependency_conflicts(spark, root):
    m = _models(spark, root)
    return G.zip_dependency_conflicts(m.get("stg_geolocation"), m.raw("raw_category_translation"))


def geo_consistency(spark, root):
    m = _models(spark, root)
    return G.geo_consistency(m.get("stg_customers"), G.zip_primary_location(m.get("stg_geolocation")))


# Profiling and quality
def profile_columns(spark, root):
    """Exact per-column profile of the nine raw tables."""
    from ..operators.profile import profile_tables
    from ..sources.schemas import RAW_TABLES
    m = _models(spark, root)
    return profile_tables({t: m.raw_as_stored(t) for t in RAW_TABLES})


def approx_distinct_profile(spark, root):
    """HyperLogLog++ distinct estimates for every raw column."""
    from ..operators.profile import approx_distinct_profile as prof
    from ..sources.schemas import RAW_TABLES
    m = _models(spark, root)
    return Q._union_all([prof(m.raw_as_stored(t), t) for t in RAW_TABLES])


def customer_duplicate_summary(spark, root):
    from ..operators.entities import duplicate_summary
    return duplicate_summary(_models(spark, root).raw("raw_customers"), "customer_unique_id")


def quality_scorecard(spark, root):
    return Q.quality_scorecard(_models(spark, root))


def quality_gates(spark, root):
    return Q.quality_gates(_models(spark, root))


def check_pass_rates(spark, root):
    """Tallies of the nine staging suites by model, by check kind and overall."""
    from .suites import STAGING_SUITES
    m = _models(spark, root)
    results = Q.run_suites(m, list(STAGING_SUITES), results_dir(spark, "check_failures"))
    return Q.check_pass_rates(results)


def run_data_tests(spark, root):
    """The whole declared suite over staging, intermediate and mart models."""
    from .suites import LATER_SUITES, STAGING_SUITES
    m = _models(spark, root)
    return Q.run_suites(m, list(STAGING_SUITES) + list(LATER_SUITES), results_dir(spark, "check_failures"))


def payment_cleaning_impact(spark, root):
    return Q.payment_cleaning_impact(_models(spark, root).get("int_payments_cleaned"))


def sample_anomalies(spark, root):
    return Q.sample_anomalies(_models(spark, root))


# Outliers and distributions
def order_value_outliers_zscore(spark, root):
    """Orders whose line total is more than three standard deviations from the mean."""
    from ..operators.profile import zscore_outliers
    from . import intermediate as I
    totals = I.order_line_totals(_models(spark, root).get("stg_order_items")).where(
        F.col("order_total_value").isNotNull())
    return zscore_outliers(totals, "order_total_value").select("order_id", "order_total_value", "z_score")


def price_outliers_iqr(spark, root):
    """Lines priced outside their category's exact quartile fences."""
    from ..operators.profile import iqr_fences
    m = _models(spark, root)
    cats = m.get("stg_products").select("product_id", F.lower(F.col("product_category_name")).alias("category"))
    lines = m.get("stg_order_items").select("order_id", "order_item_id", "product_id", "price") \
        .join(cats, "product_id", "left")
    fences = iqr_fences(lines.where(F.col("price").isNotNull()), ["category"], "price") \
        .withColumnRenamed("category", "_cat")
    j = lines.join(fences, lines["category"].eqNullSafe(fences["_cat"]), "inner")
    return j.where((F.col("price") < F.col("lower_fence")) | (F.col("price") > F.col("upper_fence"))).select(
        "order_id", "order_item_id", "category", "price", "lower_fence", "upper_fence")


def approx_price_quartiles(spark, root):
    """Approximate price quartiles per translated category from a mergeable sketch."""
    from ..operators.stats import approx_group_quantiles
    m = _models(spark, root)
    cats = R.category_label(m.get("translate_categories"))
    lines = m.get("stg_order_items").select("product_id", "price").join(cats, "product_id", "left") \
        .withColumn("category", F.coalesce("category", F.lit("uncategorized")))
    q = approx_group_quantiles(lines, ["category"], "price", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return q.select("category", F.col("_n").alias("lines"), "p25", "p50", "p75")


# Star checks, wide mart and the warehouse rebuild
def star_integrity_checks(spark, root):
    return W.star_integrity_checks(_models(spark, root))


def mart_ecommerce_analytics(spark, root):
    """Wide item-level table over the conformed fact."""
    from . import marts as M
    m = _models(spark, root)
    return C.mart_ecommerce_analytics(
        m.get("fact_order_items_conformed"), m.get("dim_customers"), m.get("dim_products"),
        m.get("translate_categories"), m.get("sellers_latest_batch"), m.get("int_orders_enriched"),
        G.zip_primary_location(m.get("stg_geolocation")), M.payment_rollup(m.get("int_payments_cleaned")))


def build_warehouse(spark, root, warehouse: str | None = None):
    """Rebuild all 25 models; one row per model with its row count."""
    return W.build_warehouse(_models(spark, root), warehouse or scratch_dir(spark, "warehouse"))


def warehouse_table_list(spark, root, warehouse: str | None = None):
    """Rebuild, then list the stored tables of the intermediate and mart layers."""
    W.build_warehouse(_models(spark, root), warehouse or scratch_dir(spark, "warehouse"))
    return W.warehouse_table_list(spark)


def incremental_fact_merge(spark, root):
    """Build the conformed fact by merging arrival-ordered order batches."""
    from .incremental import incremental_fact_merge as merge
    return merge(spark, _models(spark, root))


def incremental_star_load(spark, root, store: str | None = None):
    """The fact with lasting surrogate keys, loaded from arrival-ordered order batches into ``store``."""
    from .keyed_star import incremental_star_load as load
    return load(_models(spark, root), store or scratch_dir(spark, "keyed_star"))


# Learned models
def delivery_days_prediction(spark, root):
    """Predicted days from purchase to delivery for orders from 2019-07-01; model stored beside."""
    from .prediction import delivery_days_prediction as predict
    work = scratch_dir(spark, "delivery_days_model")
    return predict(_models(spark, root), model_path=f"{work}/model", predictions_path=f"{work}/predictions")


def customer_churn_prediction(spark, root):
    """Churn probability per person from recency, frequency, value, reviews and lateness."""
    from .prediction import customer_churn_prediction as predict
    return predict(_models(spark, root), model_path=f"{scratch_dir(spark, 'churn_model')}/model")


def payment_fraud_scoring(spark, root):
    """Weighted red-flag risk score per payment."""
    from .prediction import payment_fraud_scoring as score
    return score(_models(spark, root))


def geo_outlier_points(spark, root):
    """Consolidated points beyond their state's distance fence."""
    return G.geo_outlier_points(_models(spark, root).get("zip_consolidated_points"))


def sales_by_seller_state_month(spark, root):
    """Orders, lines, revenue and freight by seller state and purchase month."""
    m = _models(spark, root)
    return R.sales_by_seller_state_month(_sales_lines(m), m.get("sellers_latest_batch"))


def experience_by_region_category_month(spark, root):
    """Delivery time and review score by customer region, product category and purchase month."""
    m = _models(spark, root)
    return R.experience_by_region_category_month(
        _sales_lines(m), m.get("stg_customers"), m.get("translate_categories"), m.get("int_orders_enriched"),
        m.get("stg_order_reviews"))


def delivery_routes(spark, root):
    """Distance, freight, delivery time and punctuality from seller state to customer state."""
    from ..functions.flags import in_box
    from ..operators.geo import BRAZIL_LAT, BRAZIL_LNG
    from ..operators.stats import group_quantiles
    m = _models(spark, root)
    inside = m.get("stg_geolocation").where(in_box("geolocation_lat", "geolocation_lng", BRAZIL_LAT, BRAZIL_LNG))
    lat, lng = (group_quantiles(inside, ["geolocation_zip_code_prefix"], f"geolocation_{c}", {c: 0.5}) for c in ("lat", "lng"))
    points = lat.join(lng, "geolocation_zip_code_prefix").withColumnRenamed("geolocation_zip_code_prefix", "zip")
    return R.delivery_routes(_sales_lines(m), m.get("stg_customers"), m.get("sellers_latest_batch"),
                             m.get("int_orders_enriched"), points)


def review_response_times(spark, root):
    """Hours from a review's creation to its answer per score and month."""
    return R.review_response_times(_models(spark, root).get("stg_order_reviews"))


def complaint_terms(spark, root):
    """The words that set bad reviews apart from good ones, per product category."""
    m = _models(spark, root)
    return H.complaint_terms(m.get("stg_order_reviews"), m.get("stg_order_items"), R.category_label(m.get("translate_categories")))


# Histories
def order_journeys(spark, root):
    """Each order from the buyer's first visit to the shop to the review."""
    m = _models(spark, root)
    return H.order_journeys(m.raw("raw_site_visits"), m.get("int_orders_enriched"), m.get("stg_customers"), m.get("stg_order_reviews"))


def seller_history(spark, root):
    """Where each seller was when, and what was sold from there."""
    m = _models(spark, root)
    return H.seller_history(m.get("stg_sellers"), m.get("stg_order_items"), m.get("stg_orders"))


# Persons
def product_recommendations(spark, root):
    """For each product, the five others most often bought by the same persons."""
    m = _models(spark, root)
    return P.product_recommendations(P.bought_products(m.get("stg_order_items"), m.get("stg_orders"), m.get("stg_customers")))


def _person_totals(m: Models) -> DataFrame:
    return C.person_totals(m.get("stg_customers"), m.get("stg_orders"), m.get("stg_order_items"))


def customer_segments(spark, root):
    """Persons in four groups by how recently, how often and for how much they bought."""
    return P.customer_segments(_person_totals(_models(spark, root)))


def unusual_customers(spark, root):
    """Persons with an extreme number of orders or unusual review scores."""
    m = _models(spark, root)
    return P.unusual_customers(_person_totals(m), m.get("stg_customers"), m.get("stg_orders"), m.get("stg_order_reviews"))


# Change over time
def monthly_data_drift(spark, root):
    """How far each month's make-up of orders, payments, reviews and sales is from all earlier months."""
    return T.monthly_data_drift(T.monthly_values(_models(spark, root)))


def quality_alerts(spark, root):
    """Months in which a staging rule fails clearly more often than before."""
    return T.quality_alerts(_models(spark, root))


def revenue_forecast(spark, root):
    """Revenue of September and October 2019 per customer region, from the orders before."""
    return T.revenue_forecast(T.monthly_revenue(_models(spark, root), "2019-09-01"), "2019-09-01")


def bad_review_prediction(spark, root):
    """Probability of a bad review for orders from 2019-07-01; the model and the predictions are stored."""
    from .prediction import bad_review_prediction as predict
    work = scratch_dir(spark, "bad_review_model")
    predict(_models(spark, root), model_path=f"{work}/model").write.parquet(f"{work}/predictions")
    return spark.read.parquet(f"{work}/predictions")


# Layers
def quality_by_layer(spark, root):
    """Check pass rates of every staging, cleaned and mart model."""
    from .suites import LATER_SUITES, STAGING_SUITES
    names = [*STAGING_SUITES, *(n for n in LATER_SUITES if n[:3] in Q.LAYERS)]
    return Q.quality_by_layer(Q.run_suites(_models(spark, root), names, None))


def layer_pass_rates(spark, root):
    """Check pass rates per layer."""
    return Q.layer_pass_rates(quality_by_layer(spark, root))


def cleaning_row_counts(spark, root):
    """Rows going into and coming out of each cleaned model."""
    return Q.cleaning_row_counts(_models(spark, root))
