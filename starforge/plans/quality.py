"""Running the declared check suites against the models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..operators.checks import run_checks
from ..session import stored
from .models import Models
from .suites import LATER_SUITES, STAGING_SUITES, SUITE_PARENTS


def suite_for(model: str):
    return STAGING_SUITES.get(model) or LATER_SUITES[model]


def run_suite(models: Models, model: str, store_path: str | None) -> DataFrame:
    """Run one model's suite: one row per check with failures and status."""
    parents = {p: models.get(p) for p in SUITE_PARENTS.get(model, [])}
    return run_checks(models.spark, model, models.get(model), suite_for(model), parents, store_path)


def staged_issue_flags(models: Models) -> dict[str, "Column"]:
    """Per raw table: a Column over the raw rows, true when the row has an issue."""
    from pyspark.sql import functions as F

    from ..functions.dates import parse_timestamp
    from ..functions.flags import in_box
    from ..functions.labels import BRAZIL_STATES
    from ..functions.text import standardize_code, trim_ws

    def state_bad(col):
        s = standardize_code(col)
        return s.isNull() | ~s.isin(BRAZIL_STATES)

    purchase = parse_timestamp("order_purchase_timestamp")
    approval = parse_timestamp("order_approved_at")
    approval_ok = approval.isNull() | (purchase.isNotNull() & (approval >= purchase))
    return {
        "raw_customers": (F.col("customer_zip_code_prefix").isNull() | F.col("customer_city").isNull()
                          | state_bad("customer_state")),
        "raw_geolocation": ~F.coalesce(in_box("geolocation_lat", "geolocation_lng"), F.lit(False)),
        "raw_orders": (F.col("order_id").isNull() | F.col("customer_id").isNull() | purchase.isNull()
                       | ~approval_ok),
        "raw_order_items": (F.col("order_id").isNull() | F.col("order_item_id").isNull()
                            | F.col("product_id").isNull() | F.col("seller_id").isNull()
                            | ~F.coalesce(F.col("price") > 0, F.lit(False))
                            | ~F.coalesce(F.col("freight_value") >= 0, F.lit(False))),
        "raw_order_payments": (~F.coalesce(F.col("payment_value") > 0, F.lit(False))
                               | ~F.coalesce(F.col("payment_installments") >= 1, F.lit(False))),
        "raw_order_reviews": (~F.coalesce(F.col("review_score").between(1, 5), F.lit(False))
                              | ~(F.col("review_answer_timestamp").isNull()
                                  | F.coalesce(F.col("review_answer_timestamp") >= F.col("review_creation_date"),
                                               F.lit(False)))),
        "raw_products": (trim_ws("product_category_name").isNull()
                         | F.coalesce(F.col("product_weight_g") < 0, F.lit(False))
                         | F.coalesce(F.col("product_length_cm") < 0, F.lit(False))
                         | F.coalesce(F.col("product_height_cm") < 0, F.lit(False))
                         | F.coalesce(F.col("product_width_cm") < 0, F.lit(False))
                         | F.coalesce(F.col("product_photos_qty") < 0, F.lit(False))),
        "raw_sellers": (F.col("seller_id").isNull() | F.col("seller_zip_code_prefix").isNull()
                        | F.col("seller_city").isNull() | (trim_ws("seller_city") == "")
                        | F.col("seller_state").isNull() | (trim_ws("seller_state") == "")),
        "raw_category_translation": (F.col("product_category_name").isNull()
                                     | F.col("product_category_name_english").isNull()),
    }


def quality_scorecard(models: Models) -> DataFrame:
    """Records, rows with at least one issue and 1 - issues/records per raw table and overall."""
    from pyspark.sql import functions as F

    parts = []
    for table, issue in staged_issue_flags(models).items():
        parts.append(models.raw(table).agg(
            F.lit(table).alias("table_name"), F.count(F.lit(1)).cast("long").alias("records"),
            F.count_if(issue).cast("long").alias("issues")))
    per_table = parts[0]
    for p in parts[1:]:
        per_table = per_table.unionByName(p)
    # rollup adds the overall row (table_name NULL) in the same pass over the nine tables
    both = per_table.rollup("table_name").agg(F.sum("records").cast("long").alias("records"),
                                              F.sum("issues").cast("long").alias("issues"))
    return both.select(F.coalesce("table_name", F.lit("overall")).alias("table_name"), "records", "issues",
                       F.when(F.col("records") > 0, 1 - F.col("issues") / F.col("records")).alias("score"))


def _union_all(frames):
    out = None
    for f in frames:
        out = f if out is None else out.unionByName(f)
    return out


def check_pass_rates(results: DataFrame) -> DataFrame:
    """Pass, warn and fail tallies and pass rate by model, by check kind and overall.

    ``results`` has model, check_name and status columns.
    """
    from pyspark.sql import functions as F

    kinds = "^(not_null|unique|relationships|in_set|between|regex|row_count|accepted_values)"
    r = results.withColumn("kind", F.regexp_extract("check_name", kinds, 1))
    agg = r.groupingSets([["model"], ["kind"], []], "model", "kind").agg(
        F.count(F.lit(1)).cast("long").alias("checks"),
        F.count_if(F.col("status") == "pass").cast("long").alias("passed"),
        F.count_if(F.col("status") == "warn").cast("long").alias("warned"),
        F.count_if(F.col("status") == "error").cast("long").alias("failed"))
    return agg.select("model", "kind", "checks", "passed", "warned", "failed",
                      (F.col("passed") / F.col("checks")).alias("pass_rate"))


def run_suites(models: Models, names, store_path: str | None) -> DataFrame:
    """Run several model suites; one row per (model, check).

    Every model is stored first, in the order of ``names``, so that its checks
    and the models after it read its rows instead of building them again.
    """
    from pyspark.sql import functions as F

    for n in names:
        models.put(n, stored(models.get(n), n))
    return _union_all([run_suite(models, n, store_path).select(F.lit(n).alias("model"), "*") for n in names])


LAYERS = {"stg": "staging", "int": "intermediate", "dim": "marts"}


def quality_by_layer(results: DataFrame) -> DataFrame:
    """Tallies and pass rate of the checks per layer and model.

    Outside staging every failure counts as an error.
    """
    from pyspark.sql import functions as F

    prefix = F.substring("model", 1, 3)
    layer = F.coalesce(*[F.when(prefix == k, F.lit(v)) for k, v in LAYERS.items()])
    failed = (F.col("status") == "error") | ((F.col("status") != "pass") & (prefix != "stg"))
    counts = results.groupBy(layer.alias("layer"), "model").agg(
        F.count("*").alias("checks"), F.count_if(F.col("status") == "pass").alias("passed"),
        F.count_if((F.col("status") == "warn") & ~failed).alias("warned"), F.count_if(failed).alias("failed"))
    return counts.withColumn("pass_rate", F.col("passed") / F.col("checks"))


def layer_pass_rates(by_model: DataFrame) -> DataFrame:
    """Tallies and pass rate of the checks per layer."""
    from pyspark.sql import functions as F

    counts = by_model.groupBy("layer").agg(*[F.sum(c).alias(c) for c in ("checks", "passed", "warned", "failed")])
    return counts.withColumn("pass_rate", F.col("passed") / F.col("checks"))


CLEANED_FROM = {"int_customers_cleaned": "raw_customers", "int_geolocation_consolidated": "raw_geolocation",
                "int_orders_enriched": "raw_orders", "int_payments_cleaned": "raw_order_payments",
                "int_products_cleaned": "raw_products", "int_products_enriched": "raw_products",
                "int_sellers_cleaned": "raw_sellers"}


def cleaning_row_counts(models: Models) -> DataFrame:
    """Rows going into and coming out of every cleaned model; only estimated zips are rows that no raw row gave."""
    from pyspark.sql import functions as F

    def rows(df: DataFrame, model: str, column: str) -> DataFrame:
        return df.agg(F.count("*").alias("n")).select(F.lit(model).alias("model"), F.lit(column).alias("column"), "n")

    counts = []
    for model, raw in CLEANED_FROM.items():
        counts += [rows(models.raw(raw), model, "input_rows"), rows(models.get(model), model, "output_rows")]
    counts.append(rows(models.get("zip_consolidated_points"), "int_geolocation_consolidated", "from_input"))
    table = _union_all(counts).groupBy("model").agg(*[
        F.max(F.when(F.col("column") == c, F.col("n"))).alias(c) for c in ("input_rows", "output_rows", "from_input")])
    return table.select("model", "input_rows", "output_rows",
                        F.coalesce(F.col("output_rows") - F.col("from_input"), F.lit(0)).cast("long").alias("added_rows"),
                        F.when(F.col("input_rows") > 0, 1 - F.col("output_rows") / F.col("input_rows")).alias("reduction"))


def payment_cleaning_impact(payments_cleaned: DataFrame) -> DataFrame:
    """What payment repair changed, per repaired column."""
    from ..operators.profile import cleaning_impact
    return cleaning_impact(payments_cleaned, {
        "payment_value": ("payment_value_original", "payment_value_corrected"),
        "payment_installments": ("payment_installments_original", "payment_installments_corrected")})


def sample_anomalies(models: Models, n: int = 5) -> DataFrame:
    """Repeatable sample of up to ``n`` flagged keys per staging validity rule."""
    from pyspark.sql import functions as F

    from ..operators.profile import sample_keys

    rules = [
        ("stg_orders", "valid_approval_sequence", F.col("order_id")),
        ("stg_order_items", "valid_price", F.col("composite_key")),
        ("stg_order_items", "valid_freight", F.col("composite_key")),
        ("stg_order_payments", "valid_payment_value", F.col("composite_payment_key")),
        ("stg_order_payments", "valid_installments", F.col("composite_payment_key")),
        ("stg_order_reviews", "valid_review_score", F.concat_ws("_", "review_id", "order_id")),
        ("stg_order_reviews", "valid_answer_sequence", F.concat_ws("_", "review_id", "order_id")),
    ]
    flagged = _union_all([
        models.get(model).where(F.col(flag) == 0).select(F.lit(flag).alias("rule"), key.alias("row_key"))
        for model, flag, key in rules])
    return sample_keys(flagged.where(F.col("row_key").isNotNull()), "rule", "row_key", n)


def quality_gates(models: Models, completeness_target: float = 0.05) -> DataFrame:
    """Judge completeness, validity, accuracy, consistency and uniqueness against targets.

    completeness: share of NULL cells among key and reference columns of the raw
    tables (target under 5%); validity: share of staged rows whose 0/1 validity
    flags are all 1; accuracy: share of staged points inside the country box;
    consistency: share of staged orders whose milestones run in order;
    uniqueness: distinct over non-NULL values of declared unique keys.  The
    last four target 100%.
    """
    from pyspark.sql import functions as F

    from ..functions.flags import in_box
    from .reports import milestone_order_check

    key_cols = {"raw_customers": ["customer_unique_id", "customer_zip_code_prefix"],
                "raw_orders": ["customer_id"], "raw_order_items": ["product_id", "seller_id"],
                "raw_order_reviews": ["review_id"], "raw_sellers": ["seller_zip_code_prefix"]}
    completeness = _union_all([
        models.raw(t).agg(F.sum(sum((F.col(c).isNull().cast("long") for c in cols), F.lit(0))).alias("bad"),
                          (F.count(F.lit(1)) * len(cols)).alias("total"))
        for t, cols in key_cols.items()]).agg(F.sum("bad").alias("bad"), F.sum("total").alias("total"))
    flags = {"stg_order_items": ["valid_price", "valid_freight"],
             "stg_order_payments": ["valid_payment_value", "valid_installments"],
             "stg_order_reviews": ["valid_review_score", "valid_answer_sequence"],
             "stg_products": ["valid_weight", "valid_length", "valid_height", "valid_width", "valid_photos_qty"]}
    validity = _union_all([
        models.get(t).agg(F.count_if(sum((F.col(c) for c in cols), F.lit(0)) < len(cols)).alias("bad"),
                          F.count(F.lit(1)).alias("total"))
        for t, cols in flags.items()]).agg(F.sum("bad").alias("bad"), F.sum("total").alias("total"))
    geo = models.get("stg_geolocation")
    accuracy = geo.agg(F.count_if(~in_box("geolocation_lat", "geolocation_lng")).alias("bad"),
                       F.count(F.lit(1)).alias("total"))
    orders = models.get("stg_orders")
    out_of_order = milestone_order_check(orders, models.get("stg_order_reviews")).select(
        "order_id", F.lit(1).alias("_bad"))
    consistency = orders.select("order_id").join(out_of_order, "order_id", "left").agg(
        F.count_if(F.col("_bad") == 1).alias("bad"), F.count(F.lit(1)).alias("total"))
    unique_keys = {"stg_customers": "customer_id", "stg_orders": "order_id", "stg_products": "product_id",
                   "stg_order_items": "composite_key", "stg_order_payments": "composite_payment_key",
                   "stg_order_reviews": "review_id", "stg_sellers": "seller_id"}
    uniqueness = _union_all([
        models.get(t).agg((F.count(c) - F.count_distinct(c)).alias("bad"), F.count(c).alias("total"))
        for t, c in unique_keys.items()]).agg(F.sum("bad").alias("bad"), F.sum("total").alias("total"))
    dims = [("completeness", "null_key_share", completeness, completeness_target, "<"),
            ("validity", "valid_row_share", validity, 1.0, ">="),
            ("accuracy", "in_country_point_share", accuracy, 1.0, ">="),
            ("consistency", "ordered_milestone_share", consistency, 1.0, ">="),
            ("uniqueness", "unique_key_share", uniqueness, 1.0, ">=")]
    rows = []
    for name, metric, df, target, cmp in dims:
        share_bad = F.col("bad") / F.col("total")
        measured = share_bad if cmp == "<" else 1 - share_bad
        passed = (measured < target) if cmp == "<" else (measured >= target)
        rows.append(df.select(F.lit(name).alias("dimension"), F.lit(metric).alias("metric"),
                              F.col("total").cast("long").alias("evaluated"), F.col("bad").cast("long").alias("issues"),
                              measured.cast("double").alias("measured"), F.lit(target).alias("target"),
                              F.lit(cmp).alias("comparison"), F.coalesce(passed, F.lit(True)).alias("passed")))
    return _union_all(rows)
