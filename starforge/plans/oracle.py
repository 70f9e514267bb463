"""Reference SQL (DuckDB dialect) stating what some queries return.

Each statement reads the raw tables registered as views under their own names
(raw_orders, raw_order_items, ...) and must return the same rows as the Spark
job of the same name; the test suite compares the two.  Milestone texts are
parsed only when they match the exact 'yyyy-MM-dd HH:mm:ss' shape, as the jobs
do; elapsed times are whole units truncated toward zero.
"""

from __future__ import annotations

_TS = "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') " \
      "THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"


def _ts(c: str) -> str:
    return _TS.format(c=c)


STG_ORDERS = f"""
stg_orders AS (
  SELECT order_id, customer_id, upper(trim(order_status)) AS order_status,
    {_ts('order_purchase_timestamp')} AS order_purchase_timestamp,
    {_ts('order_approved_at')} AS order_approved_at,
    {_ts('order_delivered_carrier_date')} AS order_delivered_carrier_date,
    {_ts('order_delivered_customer_date')} AS order_delivered_customer_date,
    {_ts('order_estimated_delivery_date')} AS order_estimated_delivery_date
  FROM raw_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL),
stg_orders_flagged AS (
  SELECT *,
    CAST(CASE WHEN order_approved_at IS NULL OR (order_purchase_timestamp IS NOT NULL
              AND order_approved_at >= order_purchase_timestamp) THEN 1 ELSE 0 END AS BIGINT)
      AS valid_approval_sequence,
    CAST(1 AS BIGINT) AS valid_carrier_sequence, CAST(1 AS BIGINT) AS valid_delivery_sequence
  FROM stg_orders)"""

STG_ITEMS = """
stg_order_items AS (
  SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date,
    CAST(price AS DOUBLE) AS price, CAST(freight_value AS DOUBLE) AS freight_value,
    order_id || '_' || CAST(order_item_id AS VARCHAR) || '_' || product_id || '_' || seller_id AS composite_key,
    CAST(CASE WHEN price > 0 THEN 1 ELSE 0 END AS BIGINT) AS valid_price,
    CAST(CASE WHEN freight_value >= 0 THEN 1 ELSE 0 END AS BIGINT) AS valid_freight
  FROM raw_order_items
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL)"""

STG_PAYMENTS = """
stg_order_payments AS (
  SELECT order_id, payment_sequential, upper(trim(payment_type)) AS payment_type, payment_installments,
    payment_value, order_id || '_' || CAST(payment_sequential AS VARCHAR) AS composite_payment_key,
    CAST(CASE WHEN payment_value > 0 THEN 1 ELSE 0 END AS BIGINT) AS valid_payment_value,
    CAST(CASE WHEN payment_installments >= 1 THEN 1 ELSE 0 END AS BIGINT) AS valid_installments
  FROM raw_order_payments WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL)"""

STG_REVIEWS = """
stg_order_reviews AS (
  SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
    review_creation_date, review_answer_timestamp,
    CAST(CASE WHEN review_score BETWEEN 1 AND 5 THEN 1 ELSE 0 END AS BIGINT) AS valid_review_score,
    CAST(CASE WHEN review_answer_timestamp IS NULL OR (review_creation_date IS NOT NULL
              AND review_answer_timestamp >= review_creation_date) THEN 1 ELSE 0 END AS BIGINT)
      AS valid_answer_sequence,
    CAST(length(review_comment_title) AS BIGINT) AS title_length,
    CAST(length(review_comment_message) AS BIGINT) AS message_length
  FROM raw_order_reviews WHERE order_id IS NOT NULL)"""

STG_PRODUCTS = """
stg_products AS (
  SELECT product_id, trim(product_category_name) AS product_category_name,
    product_name_lenght AS product_name_length, product_description_lenght AS product_description_length,
    product_photos_qty,
    CAST(product_weight_g AS DOUBLE) AS product_weight_g, CAST(product_length_cm AS DOUBLE) AS product_length_cm,
    CAST(product_height_cm AS DOUBLE) AS product_height_cm, CAST(product_width_cm AS DOUBLE) AS product_width_cm,
    CAST(CASE WHEN product_weight_g IS NULL OR product_weight_g >= 0 THEN 1 ELSE 0 END AS BIGINT) AS valid_weight,
    CAST(CASE WHEN product_length_cm IS NULL OR product_length_cm >= 0 THEN 1 ELSE 0 END AS BIGINT) AS valid_length,
    CAST(CASE WHEN product_height_cm IS NULL OR product_height_cm >= 0 THEN 1 ELSE 0 END AS BIGINT) AS valid_height,
    CAST(CASE WHEN product_width_cm IS NULL OR product_width_cm >= 0 THEN 1 ELSE 0 END AS BIGINT) AS valid_width,
    CAST(CASE WHEN product_photos_qty IS NULL OR product_photos_qty >= 0 THEN 1 ELSE 0 END AS BIGINT)
      AS valid_photos_qty
  FROM raw_products WHERE product_id IS NOT NULL)"""

STG_CUSTOMER_STATES = """
stg_customer_states AS (
  SELECT customer_id, customer_unique_id, upper(trim(customer_state)) AS customer_state,
    CASE WHEN customer_zip_code_prefix IS NULL THEN NULL
         ELSE substr(lpad(CAST(customer_zip_code_prefix AS VARCHAR), 5, '0'), 1, 5) END AS customer_zip
  FROM raw_customers)"""

REGION = """CASE
    WHEN {s} IN ('AC','AM','AP','PA','RO','RR','TO') THEN 'North'
    WHEN {s} IN ('AL','BA','CE','MA','PB','PE','PI','RN','SE') THEN 'Northeast'
    WHEN {s} IN ('DF','GO','MT','MS') THEN 'Central-West'
    WHEN {s} IN ('ES','MG','RJ','SP') THEN 'Southeast'
    WHEN {s} IN ('PR','RS','SC') THEN 'South'
    ELSE 'Unknown' END"""

INT_ORDERS = f"""
int_orders_enriched AS (
  SELECT order_id, customer_id, lower(order_status) AS order_status_clean,
    order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date,
    order_estimated_delivery_date, valid_approval_sequence, valid_carrier_sequence, valid_delivery_sequence,
    date_sub('hour', order_purchase_timestamp, order_approved_at) AS approval_delay_hours,
    date_sub('day', order_approved_at, order_delivered_carrier_date) AS carrier_pickup_days,
    date_sub('day', order_delivered_carrier_date, order_delivered_customer_date) AS delivery_days,
    date_sub('day', order_purchase_timestamp, order_delivered_customer_date) AS total_delivery_days,
    date_sub('day', order_delivered_customer_date, order_estimated_delivery_date) AS delivery_vs_estimate_days,
    CASE WHEN lower(order_status) = 'delivered' THEN 'Completed'
         WHEN lower(order_status) IN ('shipped','processing','approved','invoiced') THEN 'In Progress'
         WHEN lower(order_status) = 'canceled' THEN 'Canceled'
         WHEN lower(order_status) = 'unavailable' THEN 'Failed' ELSE 'Other' END AS order_lifecycle_stage,
    CASE WHEN order_delivered_customer_date IS NULL OR order_estimated_delivery_date IS NULL THEN 'Unknown'
         WHEN order_delivered_customer_date <= order_estimated_delivery_date THEN 'On Time'
         ELSE 'Late' END AS delivery_performance,
    CASE WHEN valid_approval_sequence + valid_carrier_sequence + valid_delivery_sequence = 3 THEN 'High'
         WHEN valid_approval_sequence + valid_carrier_sequence + valid_delivery_sequence = 2 THEN 'Medium'
         ELSE 'Low' END AS data_quality_level
  FROM stg_orders_flagged)"""

LATEST_SELLER = """
sellers_latest_batch AS (
  SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state, _sdc_batched_at, batches FROM (
    SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY _sdc_batched_at DESC) AS rn,
      count(DISTINCT _sdc_batched_at) OVER (PARTITION BY seller_id) AS batches
    FROM raw_sellers) WHERE rn = 1)"""

CONFORMED = f"""
{STG_ORDERS}, {STG_ITEMS}, {STG_PAYMENTS}, {STG_REVIEWS}, {STG_CUSTOMER_STATES}, {LATEST_SELLER},
first_payment AS (SELECT order_id, min(payment_sequential) AS first_payment_sequential
                  FROM stg_order_payments GROUP BY order_id),
latest_review AS (SELECT order_id, arg_max(review_id, (review_creation_date, review_id)) AS latest_review_id
                  FROM stg_order_reviews GROUP BY order_id),
conformed AS (
  SELECT i.order_id, i.order_item_id, o.customer_id, c.customer_unique_id, c.customer_zip, i.product_id,
    i.seller_id,
    CASE WHEN s.seller_zip_code_prefix IS NULL THEN NULL
         ELSE substr(lpad(CAST(s.seller_zip_code_prefix AS VARCHAR), 5, '0'), 1, 5) END AS seller_zip,
    CAST(o.order_purchase_timestamp AS DATE) AS purchase_date, CAST(o.order_approved_at AS DATE) AS approved_date,
    CAST(o.order_delivered_carrier_date AS DATE) AS shipped_date,
    CAST(o.order_delivered_customer_date AS DATE) AS delivered_date,
    CAST(o.order_estimated_delivery_date AS DATE) AS estimated_date,
    i.price, i.freight_value, i.price + i.freight_value AS total_item_value,
    lower(o.order_status) AS order_status, fp.first_payment_sequential, lr.latest_review_id
  FROM stg_order_items i
  JOIN stg_orders o ON i.order_id = o.order_id
  LEFT JOIN stg_customer_states c ON o.customer_id = c.customer_id
  LEFT JOIN sellers_latest_batch s ON i.seller_id = s.seller_id
  LEFT JOIN first_payment fp ON i.order_id = fp.order_id
  LEFT JOIN latest_review lr ON i.order_id = lr.order_id)"""

TRANSLATED = """
translations AS (
  SELECT lower(trim(product_category_name)) AS code, min(trim(product_category_name_english)) AS english,
    count(DISTINCT trim(product_category_name_english)) AS names
  FROM raw_category_translation
  WHERE product_category_name IS NOT NULL AND product_category_name_english IS NOT NULL GROUP BY 1),
translate_categories AS (
  SELECT p.product_id, lower(trim(p.product_category_name)) AS product_category_name,
    t.english AS product_category_name_english, t.english IS NOT NULL AS is_translated,
    coalesce(t.names >= 2, false) AS translation_conflict
  FROM raw_products p LEFT JOIN translations t ON lower(trim(p.product_category_name)) = t.code
  WHERE p.product_id IS NOT NULL)"""

ORACLE_SQL: dict[str, str] = {
    "order_status_distribution": """
SELECT order_status, count(*) AS order_count, count(*) / sum(count(*)) OVER () AS share
FROM raw_orders GROUP BY order_status""",

    "customer_duplicate_summary": """
WITH g AS (SELECT customer_unique_id, count(*) AS n FROM raw_customers GROUP BY customer_unique_id)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS records,
  CAST(coalesce(sum(CASE WHEN customer_unique_id IS NULL THEN n ELSE 1 END), 0) AS BIGINT) AS persons,
  CAST(coalesce(sum(CASE WHEN customer_unique_id IS NULL THEN 0 ELSE n - 1 END), 0) AS BIGINT) AS surplus_records,
  CAST(count(*) FILTER (WHERE customer_unique_id IS NOT NULL AND n >= 2) AS BIGINT) AS duplicate_groups,
  CAST(coalesce(sum(CASE WHEN customer_unique_id IS NOT NULL AND n >= 2 THEN n ELSE 0 END), 0) AS BIGINT)
    AS records_in_duplicate_groups
FROM g""",

    "stg_orders": f"WITH {STG_ORDERS} SELECT * FROM stg_orders_flagged",

    "stg_order_items": f"WITH {STG_ITEMS} SELECT * FROM stg_order_items",

    "stg_order_payments": f"WITH {STG_PAYMENTS} SELECT * FROM stg_order_payments",

    "stg_order_reviews": f"WITH {STG_REVIEWS} SELECT * FROM stg_order_reviews",

    "stg_products": f"WITH {STG_PRODUCTS} SELECT * FROM stg_products",

    "int_orders_enriched": f"WITH {STG_ORDERS}, {INT_ORDERS} SELECT * FROM int_orders_enriched",

    "milestone_completeness_by_status": f"""
WITH {STG_ORDERS}
SELECT order_status, count(*) AS orders,
  count(order_purchase_timestamp) / count(*) AS purchase_fill,
  count(order_approved_at) / count(*) AS approved_fill,
  count(order_delivered_carrier_date) / count(*) AS carrier_fill,
  count(order_delivered_customer_date) / count(*) AS delivered_fill,
  count(order_estimated_delivery_date) / count(*) AS estimated_fill
FROM stg_orders GROUP BY order_status""",

    "milestone_order_check": f"""
WITH {STG_ORDERS}, {STG_REVIEWS},
first_review AS (SELECT order_id, min(review_creation_date) AS r FROM stg_order_reviews GROUP BY order_id),
c AS (
  SELECT o.order_id,
    coalesce(order_approved_at < order_purchase_timestamp, false) AS approval_before_purchase,
    coalesce(order_delivered_carrier_date < order_approved_at, false) AS carrier_before_approval,
    coalesce(order_delivered_customer_date < order_delivered_carrier_date, false) AS delivery_before_carrier,
    coalesce(CAST(r AS DATE) < CAST(order_delivered_customer_date AS DATE), false) AS review_before_delivery
  FROM stg_orders o LEFT JOIN first_review f ON o.order_id = f.order_id)
SELECT * FROM c WHERE approval_before_purchase OR carrier_before_approval OR delivery_before_carrier
  OR review_before_delivery""",

    "reconcile_payments": f"""
WITH {STG_ITEMS}, {STG_PAYMENTS},
billed AS (SELECT order_id, sum(CASE WHEN price IS NOT NULL AND freight_value IS NOT NULL
                                     THEN price + freight_value END) AS billed
           FROM stg_order_items GROUP BY order_id),
paid AS (SELECT order_id, sum(payment_value) AS paid FROM (
           SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value
           FROM stg_order_payments) GROUP BY order_id),
j AS (SELECT coalesce(b.order_id, p.order_id) AS order_id, billed, paid, paid - billed AS difference
      FROM billed b FULL OUTER JOIN paid p ON b.order_id = p.order_id)
SELECT order_id, billed, paid, difference,
  CASE WHEN paid IS NULL THEN 'items_only' WHEN billed IS NULL THEN 'payments_only'
       WHEN abs(difference) <= 0.01 THEN 'matched' WHEN difference > 0.01 THEN 'overpaid'
       ELSE 'underpaid' END AS status
FROM j""",

    "payment_type_mix_by_month": f"""
WITH {STG_ORDERS}, {STG_PAYMENTS},
p AS (SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value
      FROM stg_order_payments),
a AS (SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS purchase_month, p.payment_type,
        count(*) AS payments, coalesce(sum(payment_value), 0.0) AS total_value
      FROM p JOIN stg_orders o ON p.order_id = o.order_id GROUP BY 1, 2)
SELECT purchase_month, payment_type, payments, total_value,
  CASE WHEN sum(total_value) OVER (PARTITION BY purchase_month) <> 0
       THEN total_value / sum(total_value) OVER (PARTITION BY purchase_month) END AS value_share
FROM a""",

    "delivery_performance_by_state": f"""
WITH {STG_ORDERS}, {INT_ORDERS}, {STG_CUSTOMER_STATES},
a AS (SELECT c.customer_state, count(*) AS orders,
        count(*) FILTER (WHERE delivery_performance = 'On Time') AS on_time,
        count(*) FILTER (WHERE delivery_performance = 'Late') AS late,
        avg(total_delivery_days) AS avg_total_delivery_days
      FROM int_orders_enriched o LEFT JOIN stg_customer_states c ON o.customer_id = c.customer_id
      GROUP BY c.customer_state)
SELECT customer_state, orders, on_time, late,
  CASE WHEN on_time + late > 0 THEN on_time / (on_time + late) END AS on_time_rate, avg_total_delivery_days
FROM a""",

    "business_outliers": f"""
WITH {STG_ORDERS}, {INT_ORDERS}, {STG_ITEMS}
SELECT 'freight_over_half_price' AS rule, order_id, order_item_id, freight_value / price AS value
FROM stg_order_items WHERE price > 0 AND freight_value > 0.5 * price
UNION ALL
SELECT 'delivery_over_90_days', order_id, CAST(NULL AS BIGINT), CAST(total_delivery_days AS DOUBLE)
FROM int_orders_enriched WHERE total_delivery_days > 90""",

    "order_value_outliers_zscore": f"""
WITH {STG_ITEMS},
t AS (SELECT order_id, sum(price + freight_value) AS order_total_value FROM stg_order_items
      WHERE price IS NOT NULL AND freight_value IS NOT NULL GROUP BY order_id),
s AS (SELECT avg(order_total_value) AS m, stddev_samp(order_total_value) AS sd, count(*) AS n FROM t)
SELECT order_id, order_total_value, (order_total_value - m) / sd AS z_score
FROM t, s WHERE n >= 2 AND sd > 0 AND abs((order_total_value - m) / sd) > 3""",

    "sellers_latest_batch": f"WITH {LATEST_SELLER} SELECT * FROM sellers_latest_batch",

    "translate_categories": f"WITH {TRANSLATED} SELECT * FROM translate_categories",

    "fact_order_items_conformed": f"WITH {CONFORMED} SELECT * FROM conformed",

    "revenue_by_region_month": f"""
WITH {CONFORMED}
SELECT {REGION.format(s='c.customer_state')} AS customer_region,
  CAST(date_trunc('month', f.purchase_date) AS DATE) AS purchase_month,
  count(DISTINCT f.order_id) AS orders, count(*) AS items,
  coalesce(sum(f.price), 0.0) AS revenue, coalesce(sum(f.freight_value), 0.0) AS freight
FROM conformed f LEFT JOIN stg_customer_states c ON f.customer_id = c.customer_id
GROUP BY 1, 2""",

    "sales_by_category": f"""
WITH {CONFORMED}, {TRANSLATED}
SELECT coalesce(t.product_category_name_english, t.product_category_name, 'uncategorized') AS category,
  count(DISTINCT f.order_id) AS orders, count(*) AS items, coalesce(sum(f.price), 0.0) AS revenue,
  coalesce(sum(f.freight_value), 0.0) AS freight, avg(f.price) AS avg_price
FROM conformed f LEFT JOIN translate_categories t ON f.product_id = t.product_id
GROUP BY 1""",

    "seller_performance": f"""
WITH {CONFORMED}, {INT_ORDERS},
lines AS (SELECT seller_id, count(*) AS items, coalesce(sum(price), 0.0) AS revenue FROM conformed
          GROUP BY seller_id),
pairs AS (SELECT DISTINCT seller_id, order_id FROM conformed),
rv AS (SELECT order_id, review_id, max(review_score) AS score FROM stg_order_reviews
       WHERE review_score BETWEEN 1 AND 5 GROUP BY order_id, review_id),
o AS (SELECT p.seller_id, count(*) AS orders,
        count(*) FILTER (WHERE e.delivery_performance = 'On Time') AS on_time,
        count(*) FILTER (WHERE e.delivery_performance IN ('On Time', 'Late')) AS judged
      FROM pairs p LEFT JOIN int_orders_enriched e ON p.order_id = e.order_id GROUP BY p.seller_id),
r AS (SELECT p.seller_id, avg(rv.score) AS avg_review_score
      FROM pairs p JOIN rv ON p.order_id = rv.order_id GROUP BY p.seller_id)
SELECT o.seller_id, o.orders, l.items, l.revenue,
  CASE WHEN judged > 0 THEN on_time / judged END AS on_time_rate, r.avg_review_score
FROM o JOIN lines l ON o.seller_id = l.seller_id LEFT JOIN r ON o.seller_id = r.seller_id""",

    "stream_monthly_revenue": f"""
WITH {CONFORMED}
SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS purchase_month, count(DISTINCT order_id) AS orders,
  count(*) AS items, coalesce(sum(price), 0.0) AS revenue
FROM conformed WHERE purchase_date IS NOT NULL GROUP BY 1""",

    "payment_cleaning_impact": f"""
WITH {STG_ITEMS}, {STG_PAYMENTS},
totals AS (SELECT order_id, sum(CASE WHEN price IS NOT NULL AND freight_value IS NOT NULL
                                     THEN price + freight_value END) AS order_total_value
           FROM stg_order_items GROUP BY order_id),
c AS (
  SELECT p.payment_value AS vo, p.payment_installments AS io,
    CASE WHEN coalesce(p.payment_value <= 0, false) AND t.order_total_value > 0 AND p.payment_installments >= 1
           THEN t.order_total_value / p.payment_installments
         WHEN NOT coalesce(p.payment_value <= 0, false) THEN p.payment_value END AS vc,
    CASE WHEN coalesce(p.payment_installments < 1, true) THEN 1 ELSE p.payment_installments END AS ic
  FROM stg_order_payments p LEFT JOIN totals t ON p.order_id = t.order_id)
SELECT 'payment_value' AS column_name, count(*) AS rows, count(*) FILTER (WHERE vo IS DISTINCT FROM vc) AS changed,
  count(*) FILTER (WHERE vo IS NOT NULL AND vc IS NULL) AS set_to_null,
  count(*) FILTER (WHERE vo IS NULL AND vc IS NOT NULL) AS filled FROM c
UNION ALL
SELECT 'payment_installments', count(*), count(*) FILTER (WHERE io IS DISTINCT FROM ic),
  count(*) FILTER (WHERE io IS NOT NULL AND ic IS NULL), count(*) FILTER (WHERE io IS NULL AND ic IS NOT NULL)
FROM c""",

    "price_outliers_iqr": f"""
WITH {STG_ITEMS}, {STG_PRODUCTS},
l AS (SELECT i.order_id, i.order_item_id, lower(p.product_category_name) AS category, i.price
      FROM stg_order_items i LEFT JOIN stg_products p ON i.product_id = p.product_id),
q AS (SELECT category, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
      FROM l WHERE price IS NOT NULL GROUP BY category),
f AS (SELECT category, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT l.order_id, l.order_item_id, l.category, l.price, f.lower_fence, f.upper_fence
FROM l JOIN f ON l.category IS NOT DISTINCT FROM f.category
WHERE l.price < f.lower_fence OR l.price > f.upper_fence""",

    "repair_coordinates": """
WITH g AS (
  SELECT substr(lpad(CAST(geolocation_zip_code_prefix AS VARCHAR), 5, '0'), 1, 5) AS z,
    geolocation_lat AS la, geolocation_lng AS ln
  FROM raw_geolocation
  WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL),
c AS (
  SELECT z, la, ln, CASE
    WHEN la BETWEEN -35 AND 5 AND ln BETWEEN -75 AND -30 THEN [la, ln, 0]
    WHEN -la BETWEEN -35 AND 5 AND ln BETWEEN -75 AND -30 THEN [-la, ln, 1]
    WHEN la BETWEEN -35 AND 5 AND -ln BETWEEN -75 AND -30 THEN [la, -ln, 1]
    WHEN -la BETWEEN -35 AND 5 AND -ln BETWEEN -75 AND -30 THEN [-la, -ln, 1]
    WHEN la / 10 BETWEEN -35 AND 5 AND ln / 10 BETWEEN -75 AND -30 THEN [la / 10, ln / 10, 2]
    WHEN la / 100 BETWEEN -35 AND 5 AND ln / 100 BETWEEN -75 AND -30 THEN [la / 100, ln / 100, 2]
    WHEN la / 1000 BETWEEN -35 AND 5 AND ln / 1000 BETWEEN -75 AND -30 THEN [la / 1000, ln / 1000, 2]
    ELSE [la, ln, 3] END AS r
  FROM g)
SELECT z AS geolocation_zip_code_prefix, la AS lat_original, ln AS lng_original, r[1] AS lat_repaired,
  r[2] AS lng_repaired,
  ['valid', 'sign_fixed', 'decimal_fixed', 'unrepairable'][CAST(r[3] AS INTEGER) + 1] AS repair_status
FROM c""",

    "quality_scorecard": f"""
WITH t AS (
  SELECT 'raw_customers' AS table_name, count(*) AS records,
    count(*) FILTER (WHERE customer_zip_code_prefix IS NULL OR customer_city IS NULL
      OR upper(trim(customer_state)) IS NULL OR upper(trim(customer_state)) NOT IN
      ('AC','AL','AM','AP','BA','CE','DF','ES','GO','MA','MG','MS','MT','PA','PB','PE','PI','PR','RJ','RN','RO',
       'RR','RS','SC','SE','SP','TO')) AS issues FROM raw_customers
  UNION ALL
  SELECT 'raw_geolocation', count(*), count(*) FILTER (WHERE NOT coalesce(geolocation_lat BETWEEN -35 AND 5
      AND geolocation_lng BETWEEN -75 AND -30, false)) FROM raw_geolocation
  UNION ALL
  SELECT 'raw_orders', count(*), count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL
      OR {_ts('order_purchase_timestamp')} IS NULL
      OR NOT ({_ts('order_approved_at')} IS NULL OR ({_ts('order_purchase_timestamp')} IS NOT NULL
              AND {_ts('order_approved_at')} >= {_ts('order_purchase_timestamp')}))) FROM raw_orders
  UNION ALL
  SELECT 'raw_order_items', count(*), count(*) FILTER (WHERE order_id IS NULL OR order_item_id IS NULL
      OR product_id IS NULL OR seller_id IS NULL OR NOT coalesce(price > 0, false)
      OR NOT coalesce(freight_value >= 0, false)) FROM raw_order_items
  UNION ALL
  SELECT 'raw_order_payments', count(*), count(*) FILTER (WHERE NOT coalesce(payment_value > 0, false)
      OR NOT coalesce(payment_installments >= 1, false)) FROM raw_order_payments
  UNION ALL
  SELECT 'raw_order_reviews', count(*), count(*) FILTER (WHERE NOT coalesce(review_score BETWEEN 1 AND 5, false)
      OR NOT (review_answer_timestamp IS NULL OR coalesce(review_answer_timestamp >= review_creation_date, false)))
    FROM raw_order_reviews
  UNION ALL
  SELECT 'raw_products', count(*), count(*) FILTER (WHERE trim(product_category_name) IS NULL
      OR coalesce(product_weight_g < 0, false) OR coalesce(product_length_cm < 0, false)
      OR coalesce(product_height_cm < 0, false) OR coalesce(product_width_cm < 0, false)
      OR coalesce(product_photos_qty < 0, false)) FROM raw_products
  UNION ALL
  SELECT 'raw_sellers', count(*), count(*) FILTER (WHERE seller_id IS NULL OR seller_zip_code_prefix IS NULL
      OR seller_city IS NULL OR trim(seller_city) = '' OR seller_state IS NULL OR trim(seller_state) = '')
    FROM raw_sellers
  UNION ALL
  SELECT 'raw_category_translation', count(*), count(*) FILTER (WHERE product_category_name IS NULL
      OR product_category_name_english IS NULL) FROM raw_category_translation),
a AS (SELECT * FROM t UNION ALL SELECT 'overall', sum(records), sum(issues) FROM t)
SELECT table_name, CAST(records AS BIGINT) AS records, CAST(issues AS BIGINT) AS issues,
  CASE WHEN records > 0 THEN 1 - issues / records END AS score
FROM a""",
}

ORACLE_SQL["sales_by_seller_state_month"] = f"""
WITH {CONFORMED}
SELECT upper(trim(s.seller_state)) AS seller_state,
  CAST(date_trunc('month', f.purchase_date) AS DATE) AS purchase_month,
  count(DISTINCT f.order_id) AS orders, count(*) AS items,
  coalesce(sum(f.price), 0.0) AS revenue, coalesce(sum(f.freight_value), 0.0) AS freight
FROM conformed f LEFT JOIN sellers_latest_batch s ON f.seller_id = s.seller_id
GROUP BY 1, 2"""


def _suite_sql(ctes: str, checks: list[tuple[str, str, str]]) -> str:
    """One row per check: (name, severity, SQL giving its failure count)."""
    rows = " UNION ALL ".join(
        f"SELECT '{name}' AS check_name, CAST(({sql}) AS BIGINT) AS failures, '{sev}' AS severity"
        for name, sev, sql in checks)
    return (f"WITH {ctes}, r AS ({rows}) SELECT check_name, failures, "
            f"CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM r")


def _nn(t, c):
    return f"SELECT count(*) FROM {t} WHERE {c} IS NULL"


def _uniq(t, c):
    return f"SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"


def _rel(t, c, p, f):
    return f"SELECT count(*) FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {f} FROM {p} WHERE {f} IS NOT NULL)"


def _between(t, c, lo, hi):
    return f"SELECT count(*) FROM {t} WHERE NOT ({c} BETWEEN {lo} AND {hi})"


def _in(t, c, values):
    return f"SELECT count(*) FROM {t} WHERE {c} IS NULL OR {c} NOT IN ({values})"


def _rows(t, lo, hi):
    return f"SELECT CASE WHEN count(*) BETWEEN {lo} AND {hi} THEN 0 ELSE 1 END FROM {t}"


_STATUSES = "'DELIVERED','SHIPPED','PROCESSING','UNAVAILABLE','CANCELED','CREATED','APPROVED','INVOICED'"
_TYPES = "'CREDIT_CARD','BOLETO','VOUCHER','DEBIT_CARD'"

ORACLE_SQL["tests_stg_orders"] = _suite_sql(f"{STG_ORDERS}, so AS (SELECT * FROM stg_orders_flagged)", [
    ("unique_order_id", "error", _uniq("so", "order_id")),
    ("not_null_order_id", "error", _nn("so", "order_id")),
    ("not_null_customer_id", "error", _nn("so", "customer_id")),
    ("relationships_customer_id", "error", _rel("so", "customer_id", "raw_customers", "customer_id")),
    ("not_null_order_status", "error", _nn("so", "order_status")),
    ("in_set_order_status", "error", _in("so", "order_status", _STATUSES)),
    ("not_null_order_purchase_timestamp", "error", _nn("so", "order_purchase_timestamp")),
    ("in_set_valid_approval_sequence", "error", _in("so", "valid_approval_sequence", "1")),
    ("in_set_valid_carrier_sequence", "error", _in("so", "valid_carrier_sequence", "1")),
    ("in_set_valid_delivery_sequence", "error", _in("so", "valid_delivery_sequence", "1")),
    ("row_count", "error", _rows("so", 1000, 200000)),
])

ORACLE_SQL["tests_stg_order_items"] = _suite_sql(f"{STG_ORDERS}, {STG_ITEMS}, {STG_PRODUCTS}", [
    ("unique_composite_key", "error", _uniq("stg_order_items", "composite_key")),
    ("not_null_order_id", "error", _nn("stg_order_items", "order_id")),
    ("relationships_order_id", "error", _rel("stg_order_items", "order_id", "stg_orders", "order_id")),
    ("not_null_order_item_id", "error", _nn("stg_order_items", "order_item_id")),
    ("not_null_product_id", "error", _nn("stg_order_items", "product_id")),
    ("relationships_product_id", "error", _rel("stg_order_items", "product_id", "stg_products", "product_id")),
    ("not_null_seller_id", "error", _nn("stg_order_items", "seller_id")),
    ("relationships_seller_id", "error", _rel("stg_order_items", "seller_id", "raw_sellers", "seller_id")),
    ("not_null_price", "error", _nn("stg_order_items", "price")),
    ("between_price", "error", _between("stg_order_items", "price", 0.01, 10000)),
    ("not_null_freight_value", "error", _nn("stg_order_items", "freight_value")),
    ("between_freight_value", "error", _between("stg_order_items", "freight_value", 0, 1000)),
    ("in_set_valid_price", "error", _in("stg_order_items", "valid_price", "1")),
    ("in_set_valid_freight", "error", _in("stg_order_items", "valid_freight", "1")),
    ("row_count", "error", _rows("stg_order_items", 1000, 200000)),
])

ORACLE_SQL["tests_stg_order_payments"] = _suite_sql(f"{STG_ORDERS}, {STG_PAYMENTS}", [
    ("unique_composite_payment_key", "error", _uniq("stg_order_payments", "composite_payment_key")),
    ("not_null_order_id", "error", _nn("stg_order_payments", "order_id")),
    ("relationships_order_id", "error", _rel("stg_order_payments", "order_id", "stg_orders", "order_id")),
    ("not_null_payment_sequential", "error", _nn("stg_order_payments", "payment_sequential")),
    ("not_null_payment_value", "error", _nn("stg_order_payments", "payment_value")),
    ("between_payment_value", "error", _between("stg_order_payments", "payment_value", 0.01, 10000)),
    ("not_null_payment_installments", "error", _nn("stg_order_payments", "payment_installments")),
    ("between_payment_installments", "error", _between("stg_order_payments", "payment_installments", 1, 24)),
    ("not_null_payment_type", "error", _nn("stg_order_payments", "payment_type")),
    ("in_set_payment_type", "error", _in("stg_order_payments", "payment_type", _TYPES)),
    ("in_set_valid_payment_value", "error", _in("stg_order_payments", "valid_payment_value", "1")),
    ("in_set_valid_installments", "error", _in("stg_order_payments", "valid_installments", "1")),
])

ORACLE_SQL["tests_stg_order_reviews"] = _suite_sql(f"{STG_ORDERS}, {STG_REVIEWS}", [
    ("unique_review_id", "warn", _uniq("stg_order_reviews", "review_id")),
    ("not_null_order_id", "error", _nn("stg_order_reviews", "order_id")),
    ("relationships_order_id", "error", _rel("stg_order_reviews", "order_id", "stg_orders", "order_id")),
    ("not_null_review_score", "error", _nn("stg_order_reviews", "review_score")),
    ("between_review_score", "error", _between("stg_order_reviews", "review_score", 1, 5)),
    ("in_set_valid_review_score", "error", _in("stg_order_reviews", "valid_review_score", "1")),
    ("in_set_valid_answer_sequence", "error", _in("stg_order_reviews", "valid_answer_sequence", "1")),
    ("between_title_length", "warn", _between("stg_order_reviews", "title_length", 0, 1000)),
    ("between_message_length", "warn", _between("stg_order_reviews", "message_length", 0, 5000)),
])

ORACLE_SQL["tests_stg_products"] = _suite_sql(
    f"{STG_PRODUCTS}, tr AS (SELECT trim(product_category_name) AS code FROM raw_category_translation "
    f"WHERE product_category_name IS NOT NULL AND product_category_name_english IS NOT NULL)", [
        ("unique_product_id", "error", _uniq("stg_products", "product_id")),
        ("not_null_product_id", "error", _nn("stg_products", "product_id")),
        ("not_null_product_category_name", "error", _nn("stg_products", "product_category_name")),
        ("relationships_product_category_name", "error",
         _rel("stg_products", "product_category_name", "tr", "code")),
        ("between_product_photos_qty", "warn", _between("stg_products", "product_photos_qty", 0, 50)),
        ("in_set_valid_weight", "error", _in("stg_products", "valid_weight", "1")),
        ("in_set_valid_length", "error", _in("stg_products", "valid_length", "1")),
        ("in_set_valid_height", "error", _in("stg_products", "valid_height", "1")),
        ("in_set_valid_width", "error", _in("stg_products", "valid_width", "1")),
        ("in_set_valid_photos_qty", "error", _in("stg_products", "valid_photos_qty", "1")),
    ])

_STATES = ("'AC','AL','AM','AP','BA','CE','DF','ES','GO','MA','MG','MS','MT','PA','PB','PE','PI','PR','RJ','RN',"
           "'RO','RR','RS','SC','SE','SP','TO'")


def _zip_regex(t, c):
    return f"SELECT count(*) FROM {t} WHERE {c} IS NOT NULL AND NOT regexp_full_match({c}, '[0-9]{{5}}')"


_SC = """sc AS (SELECT customer_id, customer_unique_id,
  lpad(CAST(customer_zip_code_prefix AS VARCHAR), 5, '0')[1:5] AS customer_zip_code_prefix,
  customer_city AS customer_city_normalized, upper(trim(customer_state)) AS customer_state FROM raw_customers)"""

ORACLE_SQL["tests_stg_customers"] = _suite_sql(_SC, [
    ("unique_customer_id", "error", _uniq("sc", "customer_id")),
    ("not_null_customer_id", "error", _nn("sc", "customer_id")),
    ("unique_customer_unique_id", "warn", _uniq("sc", "customer_unique_id")),
    ("not_null_customer_zip_code_prefix", "error", _nn("sc", "customer_zip_code_prefix")),
    ("regex_customer_zip_code_prefix", "error", _zip_regex("sc", "customer_zip_code_prefix")),
    ("not_null_customer_city_normalized", "error", _nn("sc", "customer_city_normalized")),
    ("not_null_customer_state", "error", _nn("sc", "customer_state")),
    ("in_set_customer_state", "error", _in("sc", "customer_state", _STATES)),
    ("row_count", "error", _rows("sc", 1000, 200000)),
])

_SG = """sg AS (SELECT lpad(CAST(geolocation_zip_code_prefix AS VARCHAR), 5, '0')[1:5] AS z, geolocation_lat AS la,
  geolocation_lng AS ln, geolocation_city AS city, upper(trim(geolocation_state)) AS st,
  lpad(CAST(geolocation_zip_code_prefix AS VARCHAR), 5, '0')[1:5] || '_' || CAST(geolocation_lat AS VARCHAR)
    || '_' || CAST(geolocation_lng AS VARCHAR) AS k
  FROM raw_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL
    AND geolocation_lng IS NOT NULL)"""

ORACLE_SQL["tests_stg_geolocation"] = _suite_sql(_SG, [
    ("not_null_geolocation_zip_code_prefix", "error", _nn("sg", "z")),
    ("regex_geolocation_zip_code_prefix", "error", _zip_regex("sg", "z")),
    ("not_null_geolocation_lat", "error", _nn("sg", "la")),
    ("between_geolocation_lat", "error", _between("sg", "la", -35, 5)),
    ("not_null_geolocation_lng", "error", _nn("sg", "ln")),
    ("between_geolocation_lng", "error", _between("sg", "ln", -75, -30)),
    ("not_null_geolocation_city_normalized", "error", _nn("sg", "city")),
    ("not_null_geolocation_state", "error", _nn("sg", "st")),
    ("in_set_geolocation_state", "error", _in("sg", "st", _STATES)),
    ("unique_composite_geo_key", "error", _uniq("sg", "k")),
])

_SS = """ss AS (SELECT seller_id, lpad(CAST(seller_zip_code_prefix AS VARCHAR), 5, '0')[1:5] AS z,
  seller_city AS city, upper(trim(seller_state)) AS st FROM raw_sellers)"""

ORACLE_SQL["tests_stg_sellers"] = _suite_sql(_SS, [
    ("unique_seller_id", "error", _uniq("ss", "seller_id")),
    ("not_null_seller_id", "error", _nn("ss", "seller_id")),
    ("not_null_seller_zip_code_prefix", "error", _nn("ss", "z")),
    ("regex_seller_zip_code_prefix", "error", _zip_regex("ss", "z")),
    ("not_null_seller_city_normalized", "error", _nn("ss", "city")),
    ("not_null_seller_state", "error", _nn("ss", "st")),
    ("in_set_seller_state", "error", _in("ss", "st", _STATES)),
])

_ST = """st AS (SELECT trim(product_category_name) AS code, trim(product_category_name_english) AS en
  FROM raw_category_translation WHERE product_category_name IS NOT NULL AND product_category_name_english IS NOT NULL)"""

ORACLE_SQL["tests_stg_category_translations"] = _suite_sql(_ST, [
    ("not_null_product_category_name", "error", _nn("st", "code")),
    ("unique_product_category_name", "error", _uniq("st", "code")),
    ("not_null_product_category_name_english", "error", _nn("st", "en")),
    ("between_portuguese_name_length", "error", _between("st", "length(code)", 1, 100)),
    ("between_english_name_length", "error", _between("st", "length(en)", 1, 100)),
])

# Queries whose result equals another query's reference statement.
ORACLE_SQL["incremental_fact_merge"] = ORACLE_SQL["fact_order_items_conformed"]
ORACLE_SQL["stream_stage_orders"] = ORACLE_SQL["stg_orders"]


# Reference SQL for jobs whose text rules need Unicode decomposition, which DuckDB
# lacks.  These statements call three scalar functions the caller registers:
# nfd(text) (canonical decomposition), title_case(text) (a letter after the
# start, whitespace or punctuation other than the apostrophe is upper-cased,
# every other letter lower-cased) and city_key(text) (decompose, drop combining
# marks, lower-case, turn runs of non-alphanumerics into one space, trim).
# Audit columns holding the run time are left out of both sides.
STG_GEO = """
stg_geolocation AS (
  SELECT lpad(CAST(geolocation_zip_code_prefix AS VARCHAR), 5, '0')[1:5] AS geolocation_zip_code_prefix,
    geolocation_lat, geolocation_lng, trim(upper(nfd(geolocation_city))) AS geolocation_city_normalized,
    geolocation_city AS geolocation_city_original, upper(trim(geolocation_state)) AS geolocation_state
  FROM raw_geolocation
  WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL)"""

STG_CUST = """
stg_customers AS (
  SELECT customer_id, customer_unique_id,
    lpad(CAST(customer_zip_code_prefix AS VARCHAR), 5, '0')[1:5] AS customer_zip_code_prefix,
    trim(upper(nfd(customer_city))) AS customer_city_normalized, customer_city AS customer_city_original,
    upper(trim(customer_state)) AS customer_state
  FROM raw_customers)"""

STG_SELL = """
stg_sellers AS (
  SELECT seller_id, lpad(CAST(seller_zip_code_prefix AS VARCHAR), 5, '0')[1:5] AS seller_zip_code_prefix,
    trim(upper(nfd(seller_city))) AS seller_city_normalized, seller_city AS seller_city_original,
    upper(trim(seller_state)) AS seller_state, _sdc_batched_at
  FROM raw_sellers)"""

ZIP_POINTS = f"""
{STG_GEO},
zip_points AS (
  SELECT geolocation_zip_code_prefix, geolocation_city_normalized, geolocation_state,
    arg_min(geolocation_city_original, (geolocation_lat, geolocation_lng, geolocation_city_original))
      AS geolocation_city_original,
    quantile_cont(geolocation_lat, 0.5) AS consolidated_lat, quantile_cont(geolocation_lng, 0.5) AS consolidated_lng,
    count(*) AS original_coordinate_count
  FROM stg_geolocation GROUP BY 1, 2, 3)"""

PRIMARY = f"""
{STG_GEO},
keyed AS (
  SELECT geolocation_zip_code_prefix AS zip, city_key(geolocation_city_original) AS city_key,
    geolocation_state AS state, count(*) AS points
  FROM stg_geolocation WHERE geolocation_city_original IS NOT NULL AND geolocation_state IS NOT NULL
  GROUP BY 1, 2, 3),
zip_primary AS (
  SELECT zip, arg_min(city_key, (-points, city_key, state)) AS city_key,
    arg_min(state, (-points, city_key, state)) AS state, max(points) AS points, sum(points) AS zip_points,
    count(*) AS pairs
  FROM keyed GROUP BY zip)"""

TEXT_REFERENCE_SQL: dict[str, str] = {
    "stg_customers": f"WITH {STG_CUST} SELECT * FROM stg_customers",
    "stg_geolocation": f"""WITH {STG_GEO}
SELECT *, geolocation_zip_code_prefix || '_' || CAST(geolocation_lat AS VARCHAR) || '_'
  || CAST(geolocation_lng AS VARCHAR) AS composite_geo_key FROM stg_geolocation""",
    "stg_category_translations": """
SELECT trim(product_category_name) AS product_category_name,
  trim(upper(nfd(product_category_name))) AS product_category_name_normalized,
  trim(product_category_name_english) AS product_category_name_english,
  CAST(length(trim(product_category_name)) AS BIGINT) AS portuguese_name_length,
  CAST(length(trim(product_category_name_english)) AS BIGINT) AS english_name_length
FROM raw_category_translation
WHERE product_category_name IS NOT NULL AND product_category_name_english IS NOT NULL""",
    "zip_consolidated_points": f"""WITH {ZIP_POINTS}
SELECT geolocation_zip_code_prefix, geolocation_city_normalized, geolocation_state, geolocation_city_original,
  consolidated_lat, consolidated_lng, original_coordinate_count,
  CAST(CASE WHEN consolidated_lat BETWEEN -35 AND 5 AND consolidated_lng BETWEEN -75 AND -30 THEN 1 ELSE 0 END
       AS BIGINT) AS valid_brazil_coordinates
FROM zip_points""",
    "canonical_city_names": """
SELECT city_raw, city_key(city_raw) AS city_key FROM (
  SELECT customer_city AS city_raw FROM raw_customers UNION SELECT seller_city FROM raw_sellers
  UNION SELECT geolocation_city FROM raw_geolocation) WHERE city_raw IS NOT NULL""",
    "zip_primary_location": f"WITH {PRIMARY} SELECT * FROM zip_primary",
    "geo_consistency": f"""WITH {PRIMARY}, {STG_CUST},
c AS (
  SELECT c.customer_id, c.customer_zip_code_prefix AS zip, city_key(c.customer_city_original) AS customer_city_key,
    c.customer_state, p.city_key AS primary_city_key, p.state AS primary_state
  FROM stg_customers c JOIN zip_primary p ON c.customer_zip_code_prefix = p.zip)
SELECT *, coalesce(customer_city_key <> primary_city_key, false) AS city_mismatch,
  coalesce(customer_state <> primary_state, false) AS state_mismatch
FROM c WHERE coalesce(customer_city_key <> primary_city_key, false) OR coalesce(customer_state <> primary_state, false)""",
    "zip_dependency_conflicts": f"""WITH {STG_GEO}
SELECT * FROM (
  SELECT 'zip_city' AS kind, geolocation_zip_code_prefix AS key_value,
    count(DISTINCT city_key(geolocation_city_original)) AS distinct_values
  FROM stg_geolocation WHERE geolocation_city_original IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'zip_state', geolocation_zip_code_prefix, count(DISTINCT geolocation_state)
  FROM stg_geolocation WHERE geolocation_state IS NOT NULL GROUP BY 2
  UNION ALL
  SELECT 'category_english', trim(product_category_name), count(DISTINCT trim(product_category_name_english))
  FROM raw_category_translation GROUP BY 2) WHERE distinct_values >= 2""",
    "int_sellers_cleaned": f"""WITH {STG_SELL}
SELECT seller_id, seller_zip_code_prefix, seller_city_original, seller_state AS seller_state_original,
  trim(regexp_replace(title_case(coalesce(seller_city_normalized, '')), '\\s+', ' ', 'g')) AS seller_city_normalized,
  seller_state AS seller_state_normalized, {REGION.format(s='seller_state')} AS seller_region,
  'section_6_text_normalization_v1' AS cleaning_version
FROM stg_sellers""",
}

TEXT_REFERENCE_SQL["stg_sellers"] = f"""WITH {STG_SELL}
SELECT seller_id, seller_zip_code_prefix, seller_city_normalized, seller_city_original, seller_state,
  _sdc_batched_at,
  CAST(CASE WHEN seller_id IS NULL THEN 1 ELSE 0 END AS BIGINT) AS missing_seller_id_flag,
  CAST(CASE WHEN seller_zip_code_prefix IS NULL THEN 1 ELSE 0 END AS BIGINT) AS missing_zip_code_flag,
  CAST(0 AS BIGINT) AS short_zip_code_flag,
  CAST(CASE WHEN seller_city_original IS NULL OR trim(seller_city_original) = '' THEN 1 ELSE 0 END AS BIGINT)
    AS missing_city_flag,
  CAST(CASE WHEN seller_state IS NULL OR trim(seller_state) = '' THEN 1 ELSE 0 END AS BIGINT) AS missing_state_flag
FROM stg_sellers"""

TEXT_REFERENCE_SQL["int_products_cleaned"] = f"""WITH {STG_PRODUCTS}
SELECT product_id, product_category_name AS product_category_name_original,
  CASE WHEN product_category_name IS NULL THEN 'uncategorized'
       ELSE trim(regexp_replace(title_case(product_category_name), '\\s+', ' ', 'g')) END
    AS product_category_normalized,
  product_name_length, product_description_length, product_photos_qty, product_weight_g, product_length_cm,
  product_height_cm, product_width_cm,
  CASE WHEN product_weight_g IS NULL OR product_length_cm IS NULL OR product_height_cm IS NULL
            OR product_width_cm IS NULL THEN 'unknown'
       WHEN product_weight_g <= 100 AND product_length_cm <= 20 AND product_height_cm <= 10
            AND product_width_cm <= 15 THEN 'small'
       WHEN product_weight_g <= 1000 AND product_length_cm <= 50 AND product_height_cm <= 30
            AND product_width_cm <= 40 THEN 'medium'
       WHEN product_weight_g <= 5000 AND product_length_cm <= 100 AND product_height_cm <= 60
            AND product_width_cm <= 80 THEN 'large'
       ELSE 'extra_large' END AS product_size_category,
  CASE WHEN product_name_length IS NULL AND product_description_length IS NULL THEN 'no_description'
       WHEN coalesce(product_name_length, 0) + coalesce(product_description_length, 0) < 50 THEN 'poor'
       WHEN coalesce(product_name_length, 0) + coalesce(product_description_length, 0) < 200 THEN 'good'
       ELSE 'excellent' END AS description_quality,
  'section_6_text_normalization_v1' AS cleaning_version
FROM stg_products"""


def _suite_rows(model: str) -> str:
    body = ORACLE_SQL[f"tests_{model}"]
    return f"SELECT '{model}' AS model, * FROM ({body})"


ORACLE_SQL["check_pass_rates"] = "WITH r AS (" + " UNION ALL ".join(
    _suite_rows(m) for m in ("stg_customers", "stg_geolocation", "stg_orders", "stg_order_items",
                             "stg_order_payments", "stg_order_reviews", "stg_products", "stg_sellers",
                             "stg_category_translations")) + """),
k AS (SELECT *, regexp_extract(check_name,
        '^(not_null|unique|relationships|in_set|between|regex|row_count|accepted_values)', 1) AS kind FROM r)
SELECT model, kind, count(*) AS checks, count(*) FILTER (WHERE status = 'pass') AS passed,
  count(*) FILTER (WHERE status = 'warn') AS warned, count(*) FILTER (WHERE status = 'error') AS failed,
  count(*) FILTER (WHERE status = 'pass') / count(*) AS pass_rate
FROM k GROUP BY GROUPING SETS ((model), (kind), ())"""

ORACLE_SQL["sample_anomalies"] = f"""WITH {STG_ORDERS}, {STG_ITEMS}, {STG_PAYMENTS}, {STG_REVIEWS},
flagged AS (
  SELECT 'valid_approval_sequence' AS rule, order_id AS row_key FROM stg_orders_flagged
    WHERE valid_approval_sequence = 0
  UNION SELECT 'valid_price', composite_key FROM stg_order_items WHERE valid_price = 0
  UNION SELECT 'valid_freight', composite_key FROM stg_order_items WHERE valid_freight = 0
  UNION SELECT 'valid_payment_value', composite_payment_key FROM stg_order_payments WHERE valid_payment_value = 0
  UNION SELECT 'valid_installments', composite_payment_key FROM stg_order_payments WHERE valid_installments = 0
  UNION SELECT 'valid_review_score', concat_ws('_', review_id, order_id) FROM stg_order_reviews
    WHERE valid_review_score = 0
  UNION SELECT 'valid_answer_sequence', concat_ws('_', review_id, order_id) FROM stg_order_reviews
    WHERE valid_answer_sequence = 0)
SELECT rule, row_key FROM (
  SELECT *, row_number() OVER (PARTITION BY rule ORDER BY md5(row_key), row_key) AS rn
  FROM flagged WHERE row_key IS NOT NULL) WHERE rn <= 5"""

PERSON_ORDERS = """
person_orders AS (SELECT o.order_id, coalesce(c.customer_unique_id, c.customer_id) AS person_key
                  FROM stg_orders o JOIN raw_customers c ON o.customer_id = c.customer_id)"""

ORACLE_SQL["product_recommendations"] = f"""
WITH {STG_ORDERS}, {STG_ITEMS},
b AS (SELECT DISTINCT coalesce(c.customer_unique_id, o.customer_id) AS buyer, i.product_id
      FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
      LEFT JOIN raw_customers c ON o.customer_id = c.customer_id),
p AS (SELECT x.product_id, y.product_id AS recommended_product_id, count(*) AS buyers
      FROM b x JOIN b y ON x.buyer = y.buyer AND x.product_id <> y.product_id GROUP BY 1, 2)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY buyers DESC, recommended_product_id) AS position,
  recommended_product_id, buyers
FROM p QUALIFY position <= 5"""

ORACLE_SQL["monthly_data_drift"] = f"""
WITH {STG_ORDERS}, {STG_ITEMS}, {STG_PAYMENTS}, {STG_REVIEWS}, {STG_CUSTOMER_STATES}, {TRANSLATED},
o AS (SELECT *, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month FROM stg_orders
      WHERE order_purchase_timestamp IS NOT NULL),
v AS (SELECT 'order_status' AS field, purchase_month, order_status AS value FROM o
      UNION ALL SELECT 'customer_state', purchase_month, customer_state
        FROM o LEFT JOIN stg_customer_states c ON o.customer_id = c.customer_id
      UNION ALL SELECT 'payment_type', purchase_month, payment_type FROM stg_order_payments p JOIN o ON p.order_id = o.order_id
      UNION ALL SELECT 'review_score', purchase_month, CAST(review_score AS VARCHAR)
        FROM stg_order_reviews r JOIN o ON r.order_id = o.order_id
      UNION ALL SELECT 'category', purchase_month,
          coalesce(t.product_category_name_english, t.product_category_name, 'uncategorized')
        FROM stg_order_items i JOIN o ON i.order_id = o.order_id LEFT JOIN translate_categories t ON i.product_id = t.product_id),
m AS (SELECT DISTINCT field, purchase_month FROM v),
n AS (SELECT m.field, m.purchase_month, v.value, count(*) FILTER (WHERE v.purchase_month = m.purchase_month) AS now,
        count(*) FILTER (WHERE v.purchase_month < m.purchase_month) AS before
      FROM m JOIN v ON m.field = v.field AND v.purchase_month <= m.purchase_month GROUP BY ALL),
s AS (SELECT *, sum(now) OVER w AS all_now, sum(before) OVER w AS all_before FROM n WINDOW w AS (PARTITION BY field, purchase_month))
SELECT field, purchase_month, CAST(max(all_now) AS BIGINT) AS records,
  CASE WHEN max(all_before) > 0 THEN sum(abs(now / all_now - before / all_before)) / 2 END AS drift
FROM s GROUP BY field, purchase_month"""

ORACLE_SQL["quality_alerts"] = f"""
WITH {STG_ORDERS}, stg_flagged AS (SELECT *, CASE WHEN order_approved_at IS NULL OR (order_purchase_timestamp IS NOT NULL
    AND order_approved_at >= order_purchase_timestamp) THEN 1 ELSE 0 END AS ok FROM stg_orders),
{STG_ITEMS}, {STG_PAYMENTS}, {STG_REVIEWS},
f AS (SELECT 'valid_approval_sequence' AS rule, order_id, ok FROM stg_flagged
      UNION ALL SELECT 'valid_price', order_id, valid_price FROM stg_order_items
      UNION ALL SELECT 'valid_freight', order_id, valid_freight FROM stg_order_items
      UNION ALL SELECT 'valid_payment_value', order_id, valid_payment_value FROM stg_order_payments
      UNION ALL SELECT 'valid_installments', order_id, valid_installments FROM stg_order_payments
      UNION ALL SELECT 'valid_review_score', order_id, valid_review_score FROM stg_order_reviews
      UNION ALL SELECT 'valid_answer_sequence', order_id, valid_answer_sequence FROM stg_order_reviews),
c AS (SELECT rule, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month, count(*) AS records,
        count(*) FILTER (WHERE ok = 0) AS failures
      FROM f JOIN stg_orders o ON f.order_id = o.order_id WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2),
e AS (SELECT c.*, sum(d.records) AS m, sum(d.failures) AS b FROM c LEFT JOIN c d ON c.rule = d.rule AND d.purchase_month < c.purchase_month
      GROUP BY ALL),
r AS (SELECT *, (failures + b) / (records + m) AS p FROM e)
SELECT rule, purchase_month, records, failures, b / m AS baseline_rate,
  CASE WHEN p > 0 AND p < 1 THEN (failures / records - b / m) / sqrt(p * (1 - p) * (1 / records + 1 / m)) END AS z,
  coalesce(CASE WHEN p > 0 AND p < 1 THEN (failures / records - b / m) / sqrt(p * (1 - p) * (1 / records + 1 / m)) END > 3, false) AS alert
FROM r"""

ORACLE_SQL["experience_by_region_category_month"] = f"""
WITH {CONFORMED}, {INT_ORDERS}, {TRANSLATED},
l AS (SELECT DISTINCT {REGION.format(s='c.customer_state')} AS customer_region,
        coalesce(t.product_category_name_english, t.product_category_name, 'uncategorized') AS category,
        CAST(date_trunc('month', f.purchase_date) AS DATE) AS purchase_month, f.order_id
      FROM conformed f LEFT JOIN stg_customer_states c ON f.customer_id = c.customer_id
      LEFT JOIN translate_categories t ON f.product_id = t.product_id),
r AS (SELECT DISTINCT order_id, review_id, review_score FROM stg_order_reviews WHERE review_score BETWEEN 1 AND 5),
a AS (SELECT customer_region, category, purchase_month, count(*) AS orders, count(total_delivery_days) AS delivered_orders,
        avg(total_delivery_days) AS avg_delivery_days
      FROM l LEFT JOIN int_orders_enriched e ON l.order_id = e.order_id GROUP BY ALL),
b AS (SELECT customer_region, category, purchase_month, count(review_score) AS reviews, avg(review_score) AS avg_review_score
      FROM l LEFT JOIN r ON l.order_id = r.order_id GROUP BY ALL)
SELECT a.*, reviews, avg_review_score FROM a JOIN b ON a.customer_region = b.customer_region AND a.category = b.category
  AND a.purchase_month IS NOT DISTINCT FROM b.purchase_month"""

ORACLE_SQL["unusual_customers"] = f"""
WITH {STG_ORDERS}, {STG_REVIEWS}, {PERSON_ORDERS},
o AS (SELECT person_key, count(*) AS orders FROM person_orders GROUP BY 1),
d AS (SELECT DISTINCT order_id, review_id, review_score FROM stg_order_reviews WHERE review_score BETWEEN 1 AND 5),
r AS (SELECT person_key, review_score FROM d JOIN person_orders p ON d.order_id = p.order_id),
s AS (SELECT person_key, count(*) AS reviews, avg(review_score) AS mean FROM r GROUP BY 1),
x AS (SELECT avg(orders) AS mo, stddev_samp(orders) AS so FROM o WHERE orders > 1),
y AS (SELECT avg(review_score) AS ms, stddev_samp(review_score) AS ss FROM r),
z AS (SELECT o.person_key, orders, CASE WHEN orders > 1 AND so > 0 THEN (orders - mo) / so END AS orders_z,
        coalesce(reviews, 0) AS reviews, mean AS avg_review_score, CASE WHEN ss > 0 THEN (mean - ms) / (ss / sqrt(reviews)) END AS score_z
      FROM o LEFT JOIN s ON o.person_key = s.person_key, x, y)
SELECT * FROM z WHERE abs(orders_z) > 3 OR abs(score_z) > 3"""

ORACLE_SQL["review_response_times"] = f"""
WITH {STG_REVIEWS},
r AS (SELECT review_score, CAST(date_trunc('month', review_creation_date) AS DATE) AS creation_month,
        (epoch_us(review_answer_timestamp) - epoch_us(review_creation_date)) / 3.6e9 AS h FROM stg_order_reviews)
SELECT review_score, creation_month, count(*) AS reviews, count(*) FILTER (WHERE h IS NULL) AS unanswered,
  count(*) FILTER (WHERE h < 0) AS answered_early, avg(h) FILTER (WHERE h >= 0) AS avg_response_hours,
  median(h) FILTER (WHERE h >= 0) AS median_response_hours, max(h) FILTER (WHERE h >= 0) AS max_response_hours
FROM r GROUP BY 1, 2"""

ORACLE_SQL["delivery_routes"] = f"""
WITH {CONFORMED}, {INT_ORDERS},
g AS (SELECT lpad(CAST(geolocation_zip_code_prefix AS VARCHAR), 5, '0')[1:5] AS zip, median(geolocation_lat) AS lat,
        median(geolocation_lng) AS lng
      FROM raw_geolocation WHERE geolocation_lat BETWEEN -35 AND 5 AND geolocation_lng BETWEEN -75 AND -30 GROUP BY 1),
l AS (SELECT f.order_id, upper(trim(s.seller_state)) AS seller_state, c.customer_state, f.freight_value,
        2 * 6371 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
          + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lng - a.lng) / 2) ** 2)) AS km
      FROM conformed f LEFT JOIN sellers_latest_batch s ON f.seller_id = s.seller_id
      LEFT JOIN stg_customer_states c ON f.customer_id = c.customer_id
      LEFT JOIN g a ON f.seller_zip = a.zip LEFT JOIN g b ON f.customer_zip = b.zip),
x AS (SELECT seller_state, customer_state, count(*) AS lines, count(km) AS located_lines, avg(km) AS avg_distance_km,
        avg(freight_value) AS avg_freight FROM l GROUP BY 1, 2),
y AS (SELECT seller_state, customer_state, avg(total_delivery_days) AS avg_delivery_days,
        count(*) FILTER (WHERE delivery_performance = 'On Time') AS t,
        count(*) FILTER (WHERE delivery_performance IN ('On Time', 'Late')) AS j
      FROM (SELECT DISTINCT order_id, seller_state, customer_state FROM l) d
      LEFT JOIN int_orders_enriched e ON d.order_id = e.order_id GROUP BY 1, 2)
SELECT x.*, avg_delivery_days, CASE WHEN j > 0 THEN t / j END AS on_time_rate
FROM x JOIN y ON x.seller_state IS NOT DISTINCT FROM y.seller_state AND x.customer_state IS NOT DISTINCT FROM y.customer_state"""

ORACLE_SQL["order_journeys"] = f"""
WITH {STG_ORDERS}, {INT_ORDERS}, {STG_REVIEWS},
o AS (SELECT e.order_id, c.customer_unique_id, e.order_purchase_timestamp AS bought, e.total_delivery_days
      FROM int_orders_enriched e JOIN raw_customers c ON e.customer_id = c.customer_id
      WHERE e.order_purchase_timestamp IS NOT NULL AND c.customer_unique_id IS NOT NULL),
p AS (SELECT x.*, (SELECT max(y.bought) FROM o y WHERE y.customer_unique_id = x.customer_unique_id AND y.bought < x.bought) AS earlier FROM o x),
v AS (SELECT DISTINCT * FROM raw_site_visits),
s AS (SELECT order_id, avg(review_score) AS score FROM (SELECT DISTINCT order_id, review_id, review_score FROM stg_order_reviews
      WHERE review_score BETWEEN 1 AND 5) GROUP BY 1)
SELECT p.order_id, p.customer_unique_id, count(visited_at) AS visits, min(visited_at) AS first_visit, max(visited_at) AS last_visit,
  CAST(coalesce(sum(pages_viewed), 0) AS BIGINT) AS pages_viewed, CAST(coalesce(sum(cart_additions), 0) AS BIGINT) AS cart_additions,
  (epoch_us(p.bought) - epoch_us(min(visited_at))) / 8.64e10 AS days_to_purchase, p.total_delivery_days, s.score AS avg_review_score
FROM p LEFT JOIN v ON v.customer_unique_id = p.customer_unique_id AND visited_at <= p.bought AND (earlier IS NULL OR visited_at > earlier)
LEFT JOIN s ON s.order_id = p.order_id
GROUP BY p.order_id, p.customer_unique_id, p.bought, p.total_delivery_days, s.score"""

ORACLE_SQL["stream_abandoned_carts"] = f"""
WITH {STG_ORDERS},
c AS (SELECT customer_unique_id, visited_at, CAST(sum(cart_additions) AS BIGINT) AS cart_additions
      FROM (SELECT DISTINCT * FROM raw_site_visits) GROUP BY 1, 2 HAVING sum(cart_additions) > 0),
b AS (SELECT r.customer_unique_id, o.order_purchase_timestamp AS bought FROM stg_orders o JOIN raw_customers r ON o.customer_id = r.customer_id)
SELECT * FROM c WHERE visited_at <= (SELECT max(visited_at) FROM raw_site_visits) - INTERVAL 7 DAY AND NOT EXISTS (
  SELECT 1 FROM b WHERE b.customer_unique_id = c.customer_unique_id AND b.bought BETWEEN visited_at AND visited_at + INTERVAL 7 DAY)"""

TEXT_REFERENCE_SQL["seller_history"] = f"""
WITH {STG_ORDERS}, {STG_ITEMS}, {STG_SELL},
b AS (SELECT DISTINCT seller_id, _sdc_batched_at AS batch_time, seller_zip_code_prefix AS zip, city_key(seller_city_original) AS city_key,
        seller_state AS state FROM stg_sellers),
m AS (SELECT *, row_number() OVER w = 1 AS first, row_number() OVER w > 1 AND zip IS NOT DISTINCT FROM lag(zip) OVER w
        AND city_key IS NOT DISTINCT FROM lag(city_key) OVER w AND state IS NOT DISTINCT FROM lag(state) OVER w AS same
      FROM b WINDOW w AS (PARTITION BY seller_id ORDER BY batch_time)),
r AS (SELECT *, lead(batch_time) OVER (PARTITION BY seller_id ORDER BY batch_time) AS until FROM m WHERE NOT same),
l AS (SELECT i.seller_id, i.price, o.order_purchase_timestamp AS bought FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id)
SELECT r.seller_id, r.batch_time AS valid_from, until AS valid_to, zip, city_key, state, until IS NULL AS is_current, count(bought) AS lines,
  coalesce(sum(price), 0) AS revenue
FROM r LEFT JOIN l ON l.seller_id = r.seller_id AND (first OR bought >= r.batch_time) AND (until IS NULL OR bought < until) AND bought IS NOT NULL
GROUP BY ALL"""

TEXT_REFERENCE_SQL["complaint_terms"] = f"""
WITH {STG_REVIEWS}, {STG_ITEMS}, {TRANSLATED},
r AS (SELECT DISTINCT order_id, review_id, review_score, review_comment_message AS message FROM stg_order_reviews
      WHERE review_comment_message IS NOT NULL AND review_score IN (1, 2, 4, 5)),
c AS (SELECT DISTINCT order_id, coalesce(t.product_category_name_english, t.product_category_name, 'uncategorized') AS category
      FROM stg_order_items i LEFT JOIN translate_categories t ON i.product_id = t.product_id),
x AS (SELECT category, review_score <= 2 AS bad, list_distinct(string_split(city_key(message), ' ')) AS words
      FROM r JOIN c ON r.order_id = c.order_id),
n AS (SELECT category, count(*) FILTER (WHERE bad) AS nb, count(*) FILTER (WHERE NOT bad) AS ng FROM x GROUP BY 1),
w AS (SELECT category, word, count(*) FILTER (WHERE bad) AS b, count(*) FILTER (WHERE NOT bad) AS g
      FROM (SELECT category, bad, unnest(words) AS word FROM x) WHERE word <> '' GROUP BY 1, 2)
SELECT w.category, word, b, g, ln((b + 0.5) / (nb - b + 0.5)) - ln((g + 0.5) / (ng - g + 0.5)) AS log_odds
FROM w JOIN n ON w.category = n.category"""

TEXT_REFERENCE_SQL["int_customers_cleaned"] = f"""
WITH {STG_ORDERS}, {STG_ITEMS}, {STG_CUST},
t AS (SELECT o.customer_id, max(o.order_approved_at) AS last_order_date, count(*) AS total_orders,
        sum(coalesce(i.price, 0) + coalesce(i.freight_value, 0)) AS total_order_value
      FROM stg_orders o LEFT JOIN stg_order_items i ON o.order_id = i.order_id GROUP BY 1),
c AS (SELECT s.*, coalesce(total_orders, 0) AS total_orders, coalesce(total_order_value, 0) AS total_order_value, last_order_date,
        CAST((customer_zip_code_prefix IS NOT NULL) AS BIGINT) + CAST((customer_city_original IS NOT NULL) AS BIGINT)
          + CAST((customer_state IS NOT NULL) AS BIGINT) AS complete_fields_count
      FROM stg_customers s LEFT JOIN t ON s.customer_id = t.customer_id)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city_original, customer_state AS customer_state_original,
  trim(regexp_replace(title_case(coalesce(customer_city_original, '')), '\\s+', ' ', 'g')) AS customer_city_normalized,
  coalesce(customer_state, '') AS customer_state_normalized, {REGION.format(s='customer_state')} AS customer_region,
  total_orders, total_order_value, last_order_date, complete_fields_count,
  row_number() OVER (PARTITION BY customer_unique_id ORDER BY last_order_date DESC NULLS LAST, complete_fields_count DESC,
    round(total_order_value, 6) DESC, customer_id) = 1 AS is_master_customer,
  count(*) OVER (PARTITION BY customer_unique_id) AS duplicate_count, 'section_6_deduplication_v1' AS cleaning_version
FROM c"""
