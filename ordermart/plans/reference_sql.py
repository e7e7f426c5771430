"""Reference SQL: what each query returns, stated in plain SQL over the raw tables.

These are DuckDB statements over views named like the raw tables
(raw_orders, raw_order_items, ...). The test suite runs them next to the Spark
jobs and compares the results, so each statement is written directly from the
semantics, not from the Spark code. Ties among latest rows are broken the same
way as in staging (load time descending, then the output columns ascending,
NULLs last), which makes the comparison exact.
"""

from __future__ import annotations


def _int(c: str) -> str:
    return f"CAST(CAST({c} AS DECIMAL(38,0)) AS BIGINT)"


def _ts(c: str) -> str:
    return f"CAST({c} AS TIMESTAMP)"


def _money(c: str) -> str:
    return f"CAST(SUM(CAST({c} AS DECIMAL(18,2))) AS DOUBLE)"


STAGING_CTES = f"""
t_orders AS (
  SELECT order_id, customer_id, order_status,
         {_ts('order_purchase_timestamp')} AS purchased_at,
         {_ts('order_approved_at')} AS approved_at,
         {_ts('order_delivered_carrier_date')} AS shipped_at,
         {_ts('order_delivered_customer_date')} AS delivered_at,
         {_ts('order_estimated_delivery_date')} AS estimated_delivery_at,
         _loaded_at AS ingested_at, _source_file AS source_file
  FROM raw_orders WHERE order_id IS NOT NULL),
stg_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY ingested_at DESC,
      customer_id NULLS LAST, order_status NULLS LAST, purchased_at NULLS LAST, approved_at NULLS LAST,
      shipped_at NULLS LAST, delivered_at NULLS LAST, estimated_delivery_at NULLS LAST, source_file NULLS LAST) AS rn
    FROM t_orders) WHERE rn = 1),
t_items AS (
  SELECT order_id, {_int('order_item_id')} AS order_item_id, product_id, seller_id,
         {_ts('shipping_limit_date')} AS shipping_limit_at,
         CAST(price AS DOUBLE) AS price, CAST(freight_value AS DOUBLE) AS freight_value,
         _loaded_at AS ingested_at, _source_file AS source_file
  FROM raw_order_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
stg_order_items AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY ingested_at DESC,
      product_id NULLS LAST, seller_id NULLS LAST, shipping_limit_at NULLS LAST, price NULLS LAST,
      freight_value NULLS LAST, source_file NULLS LAST) AS rn
    FROM t_items) WHERE rn = 1),
t_payments AS (
  SELECT order_id, {_int('payment_sequential')} AS payment_sequential, payment_type,
         {_int('payment_installments')} AS payment_installments, CAST(payment_value AS DOUBLE) AS payment_value,
         _loaded_at AS ingested_at, _source_file AS source_file
  FROM raw_order_payments WHERE order_id IS NOT NULL),
stg_order_payments AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY ingested_at DESC,
      payment_type NULLS LAST, payment_installments NULLS LAST, payment_value NULLS LAST, source_file NULLS LAST) AS rn
    FROM t_payments) WHERE rn = 1),
t_reviews AS (
  SELECT review_id, order_id, {_int('review_score')} AS review_score, review_comment_title, review_comment_message,
         {_ts('review_creation_date')} AS review_created_at, {_ts('review_answer_timestamp')} AS review_answered_at,
         _loaded_at AS ingested_at, _source_file AS source_file
  FROM raw_order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL),
stg_order_reviews AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC,
      order_id NULLS LAST, review_score NULLS LAST, review_comment_title NULLS LAST, review_comment_message NULLS LAST,
      review_created_at NULLS LAST, review_answered_at NULLS LAST, source_file NULLS LAST) AS rn
    FROM t_reviews) WHERE rn = 1),
stg_customers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
           _loaded_at AS ingested_at, _source_file AS source_file,
           row_number() OVER (PARTITION BY customer_id ORDER BY _loaded_at DESC, customer_unique_id NULLS LAST,
             customer_zip_code_prefix NULLS LAST, customer_city NULLS LAST, customer_state NULLS LAST,
             _source_file NULLS LAST) AS rn
    FROM raw_customers WHERE customer_id IS NOT NULL) WHERE rn = 1),
stg_sellers AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state,
           _loaded_at AS ingested_at, _source_file AS source_file,
           row_number() OVER (PARTITION BY seller_id ORDER BY _loaded_at DESC, seller_zip_code_prefix NULLS LAST,
             seller_city NULLS LAST, seller_state NULLS LAST, _source_file NULLS LAST) AS rn
    FROM raw_sellers WHERE seller_id IS NOT NULL) WHERE rn = 1),
t_products AS (
  SELECT p.product_id, p.product_category_name,
         COALESCE(t.product_category_name_english, p.product_category_name) AS product_category_name_en,
         {_int('p.product_name_lenght')} AS product_name_length,
         {_int('p.product_description_lenght')} AS product_description_length,
         {_int('p.product_photos_qty')} AS product_photos_qty,
         CAST(p.product_weight_g AS DOUBLE) AS product_weight_g, CAST(p.product_length_cm AS DOUBLE) AS product_length_cm,
         CAST(p.product_height_cm AS DOUBLE) AS product_height_cm, CAST(p.product_width_cm AS DOUBLE) AS product_width_cm,
         p._loaded_at AS ingested_at, p._source_file AS source_file
  FROM raw_products p LEFT JOIN raw_category_translation t ON p.product_category_name = t.product_category_name
  WHERE p.product_id IS NOT NULL),
stg_products AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY ingested_at DESC,
      product_category_name NULLS LAST, product_category_name_en NULLS LAST, product_name_length NULLS LAST,
      product_description_length NULLS LAST, product_photos_qty NULLS LAST, product_weight_g NULLS LAST,
      product_length_cm NULLS LAST, product_height_cm NULLS LAST, product_width_cm NULLS LAST,
      source_file NULLS LAST) AS rn
    FROM t_products) WHERE rn = 1)
"""

MART_CTES = f"""
item_totals AS (
  SELECT order_id, count(*) AS items_count, {_money('price')} AS items_revenue,
         {_money('freight_value')} AS freight_total
  FROM stg_order_items GROUP BY order_id),
payment_totals AS (
  SELECT order_id, {_money('payment_value')} AS total_paid,
         count(DISTINCT payment_type) AS payment_methods_count,
         COALESCE(string_agg(DISTINCT payment_type, ', ' ORDER BY payment_type), '') AS payment_types
  FROM stg_order_payments GROUP BY order_id),
latest_review AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY review_created_at DESC NULLS FIRST, review_id) AS rn
    FROM stg_order_reviews) WHERE rn = 1),
fct_orders AS (
  SELECT o.order_id, o.customer_id, o.order_status, o.purchased_at, o.approved_at, o.shipped_at, o.delivered_at,
         o.estimated_delivery_at,
         date_diff('day', CAST(o.purchased_at AS DATE), CAST(o.delivered_at AS DATE)) AS days_to_deliver,
         date_diff('day', CAST(o.estimated_delivery_at AS DATE), CAST(o.delivered_at AS DATE)) AS days_vs_estimate,
         CAST(COALESCE(i.items_count, 0) AS BIGINT) AS items_count,
         COALESCE(i.items_revenue, 0.0) AS items_revenue,
         COALESCE(i.freight_total, 0.0) AS freight_total,
         COALESCE(p.total_paid, 0.0) AS total_paid,
         CAST(p.payment_methods_count AS BIGINT) AS payment_methods_count, p.payment_types,
         r.review_score, r.review_comment_message,
         COALESCE(o.order_status = 'delivered', false) AS is_delivered,
         COALESCE(o.delivered_at <= o.estimated_delivery_at, false) AS is_on_time,
         CAST(CAST(o.purchased_at AS DATE) AS TIMESTAMP) AS order_date,
         CAST(date_trunc('month', CAST(o.purchased_at AS DATE)) AS TIMESTAMP) AS order_month
  FROM stg_orders o
  LEFT JOIN item_totals i USING (order_id)
  LEFT JOIN payment_totals p USING (order_id)
  LEFT JOIN latest_review r USING (order_id)),
dim_customers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state FROM stg_customers),
dim_products AS (SELECT * EXCLUDE (ingested_at, source_file) FROM stg_products),
seller_pairs AS (
  SELECT i.seller_id, i.order_id, i.price, r.review_score
  FROM stg_order_items i LEFT JOIN stg_order_reviews r USING (order_id)
  WHERE i.seller_id IS NOT NULL),
seller_metrics AS (
  SELECT seller_id, count(DISTINCT order_id) AS total_orders, {_money('price')} AS total_revenue,
         sum(review_score) AS score_sum, count(review_score) AS score_rows
  FROM seller_pairs GROUP BY seller_id),
dim_sellers AS (
  SELECT s.seller_id, s.seller_zip_code_prefix, s.seller_city, s.seller_state,
         CAST(COALESCE(m.total_orders, 0) AS BIGINT) AS total_orders,
         COALESCE(m.total_revenue, 0.0) AS total_revenue,
         CASE WHEN COALESCE(m.score_rows, 0) = 0 THEN NULL
              ELSE sign(m.score_sum) * ((200 * abs(m.score_sum) + m.score_rows) // (2 * m.score_rows)) / 100.0
         END AS avg_review_score
  FROM stg_sellers s LEFT JOIN seller_metrics m USING (seller_id))
"""

PRELUDE = "WITH " + STAGING_CTES.strip() + ",\n" + MART_CTES.strip() + "\n"


def _q(body: str) -> str:
    return PRELUDE + body.strip() + "\n"


STG_ORDERS_SQL = _q("SELECT * FROM stg_orders")
STG_ORDER_ITEMS_SQL = _q("SELECT * FROM stg_order_items")
STG_ORDER_PAYMENTS_SQL = _q("SELECT * FROM stg_order_payments")
STG_ORDER_REVIEWS_SQL = _q("SELECT * FROM stg_order_reviews")
STG_CUSTOMERS_SQL = _q("SELECT * FROM stg_customers")
STG_SELLERS_SQL = _q("SELECT * FROM stg_sellers")
STG_PRODUCTS_SQL = _q("SELECT * FROM stg_products")

FCT_ORDERS_SQL = _q("SELECT * FROM fct_orders")
DIM_CUSTOMERS_SQL = _q("SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = _q("SELECT * FROM dim_products")
DIM_SELLERS_SQL = _q("SELECT * FROM dim_sellers")

DIM_SELLERS_ONE_REVIEW_SQL = _q(
    f"""
, one_pairs AS (
  SELECT i.seller_id, i.order_id, i.price, r.review_score
  FROM stg_order_items i LEFT JOIN latest_review r USING (order_id)
  WHERE i.seller_id IS NOT NULL),
one_metrics AS (
  SELECT seller_id, count(DISTINCT order_id) AS total_orders, {_money('price')} AS total_revenue,
         sum(review_score) AS score_sum, count(review_score) AS score_rows
  FROM one_pairs GROUP BY seller_id)
SELECT s.seller_id, s.seller_zip_code_prefix, s.seller_city, s.seller_state,
       CAST(COALESCE(m.total_orders, 0) AS BIGINT) AS total_orders,
       COALESCE(m.total_revenue, 0.0) AS total_revenue,
       CASE WHEN COALESCE(m.score_rows, 0) = 0 THEN NULL
            ELSE sign(m.score_sum) * ((200 * abs(m.score_sum) + m.score_rows) // (2 * m.score_rows)) / 100.0
       END AS avg_review_score
FROM stg_sellers s LEFT JOIN one_metrics m USING (seller_id)
"""
)

LATEST_REVIEW_PER_ORDER_SQL = _q(
    "SELECT order_id, review_id, review_score, review_comment_message, review_created_at FROM latest_review"
)
PAYMENT_MIX_PER_ORDER_SQL = _q(
    "SELECT order_id, total_paid, CAST(payment_methods_count AS BIGINT) AS payment_methods_count, payment_types"
    " FROM payment_totals"
)

GMV_DAILY_SQL = _q(
    f"""SELECT order_date, count(*) AS orders, {_money('items_revenue')} AS gmv, {_money('freight_total')} AS freight,
       {_money('total_paid')} AS paid FROM fct_orders GROUP BY order_date"""
)
GMV_MONTHLY_SQL = _q(
    f"""SELECT order_month, count(*) AS orders, {_money('items_revenue')} AS gmv, {_money('freight_total')} AS freight,
       {_money('total_paid')} AS paid FROM fct_orders GROUP BY order_month"""
)
DELIVERY_RATE_SQL = _q(
    """SELECT order_month, count(*) AS orders, count_if(is_delivered) AS delivered,
       count_if(is_delivered AND is_on_time) AS on_time,
       count_if(is_delivered) / count(*) AS delivery_rate,
       CASE WHEN count_if(is_delivered) > 0 THEN count_if(is_delivered AND is_on_time) / count_if(is_delivered) END
         AS on_time_rate
FROM fct_orders GROUP BY order_month"""
)
DELIVERY_RATE_BY_STATE_SQL = _q(
    """SELECT c.customer_state, f.order_month, count(*) AS orders, count_if(is_delivered) AS delivered,
       count_if(is_delivered AND is_on_time) AS on_time,
       count_if(is_delivered) / count(*) AS delivery_rate,
       CASE WHEN count_if(is_delivered) > 0 THEN count_if(is_delivered AND is_on_time) / count_if(is_delivered) END
         AS on_time_rate
FROM fct_orders f LEFT JOIN dim_customers c USING (customer_id) GROUP BY c.customer_state, f.order_month"""
)
AVG_TICKET_SQL = _q(
    """, spend AS (
  SELECT i.order_id, c.customer_state, p.product_category_name_en AS category,
         sum(CAST(i.price AS DECIMAL(18,2))) AS spend
  FROM stg_order_items i JOIN fct_orders f USING (order_id)
  LEFT JOIN dim_customers c ON c.customer_id = f.customer_id
  LEFT JOIN dim_products p ON p.product_id = i.product_id
  GROUP BY 1, 2, 3)
SELECT customer_state, category, count(*) AS orders, CAST(sum(spend) AS DOUBLE) AS revenue,
       CAST(sum(spend) AS DOUBLE) / count(*) AS avg_ticket
FROM spend GROUP BY 1, 2"""
)
SELLER_SCORE_SQL = _q("SELECT seller_id, total_orders, avg_review_score FROM dim_sellers")
CYCLE_TIME_SQL = _q(
    """SELECT order_month, count(days_to_deliver) AS delivered_orders, avg(days_to_deliver) AS avg_days,
       min(days_to_deliver) AS min_days, max(days_to_deliver) AS max_days FROM fct_orders GROUP BY order_month"""
)

SELLER_MONTHLY_REVENUE_SQL = _q(
    f"""SELECT i.seller_id, f.order_month, count(*) AS items, count(DISTINCT i.order_id) AS orders,
       {_money('i.price')} AS revenue, {_money('i.freight_value')} AS freight
FROM stg_order_items i JOIN fct_orders f USING (order_id) GROUP BY 1, 2"""
)
CATEGORY_REVENUE_MONTHLY_SQL = _q(
    f"""SELECT p.product_category_name_en AS category, f.order_month, count(*) AS items,
       count(DISTINCT i.order_id) AS orders, {_money('i.price')} AS revenue
FROM stg_order_items i JOIN fct_orders f USING (order_id) LEFT JOIN dim_products p USING (product_id)
GROUP BY 1, 2"""
)
FREIGHT_SHARE_BY_CATEGORY_SQL = _q(
    """SELECT p.product_category_name_en AS category, count(*) AS items,
       CAST(sum(CAST(i.price AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       CAST(sum(CAST(i.freight_value AS DECIMAL(18,2))) AS DOUBLE) AS freight,
       CASE WHEN sum(CAST(i.price AS DECIMAL(18,2))) <> 0
            THEN CAST(sum(CAST(i.freight_value AS DECIMAL(18,2))) AS DOUBLE)
                 / CAST(sum(CAST(i.price AS DECIMAL(18,2))) AS DOUBLE) END AS freight_share,
       count_if(i.freight_value = 0) AS free_shipping_items
FROM stg_order_items i LEFT JOIN dim_products p USING (product_id) GROUP BY 1"""
)
TOP_CATEGORIES_PER_STATE_SQL = _q(
    """, rev AS (
  SELECT c.customer_state, p.product_category_name_en AS category, sum(CAST(i.price AS DECIMAL(18,2))) AS revenue
  FROM stg_order_items i JOIN fct_orders f USING (order_id)
  LEFT JOIN dim_customers c ON c.customer_id = f.customer_id
  LEFT JOIN dim_products p ON p.product_id = i.product_id
  WHERE c.customer_state IS NOT NULL AND p.product_category_name_en IS NOT NULL
  GROUP BY 1, 2),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_state ORDER BY revenue DESC, category) AS rank FROM rev)
SELECT customer_state, CAST(rank AS BIGINT) AS rank, category, CAST(revenue AS DOUBLE) AS revenue
FROM ranked WHERE rank <= 3"""
)
TOP_SELLERS_PER_STATE_SQL = _q(
    """, rev AS (
  SELECT i.seller_id, sum(CAST(i.price AS DECIMAL(18,2))) AS revenue, count(DISTINCT i.order_id) AS orders
  FROM stg_order_items i JOIN fct_orders f USING (order_id) WHERE i.seller_id IS NOT NULL GROUP BY 1),
ranked AS (
  SELECT s.seller_state, r.*, row_number() OVER (PARTITION BY s.seller_state ORDER BY r.revenue DESC, r.seller_id)
    AS rank
  FROM rev r JOIN dim_sellers s USING (seller_id) WHERE s.seller_state IS NOT NULL)
SELECT seller_state, CAST(rank AS BIGINT) AS rank, seller_id, CAST(revenue AS DOUBLE) AS revenue, orders
FROM ranked WHERE rank <= 5"""
)
SHIPPING_LIMIT_BREACHES_SQL = _q(
    """, j AS (
  SELECT i.seller_id, i.shipping_limit_at, o.shipped_at,
         (o.shipped_at IS NOT NULL AND i.shipping_limit_at IS NOT NULL) AS known
  FROM stg_order_items i JOIN stg_orders o USING (order_id) WHERE i.seller_id IS NOT NULL)
SELECT seller_id, count(*) AS items, count_if(known) AS shipped_items,
       count_if(known AND shipped_at > shipping_limit_at) AS breaches,
       CASE WHEN count_if(known) > 0 THEN count_if(known AND shipped_at > shipping_limit_at) / count_if(known) END
         AS breach_rate,
       max(CASE WHEN known AND shipped_at > shipping_limit_at
                THEN (epoch_us(shipped_at) - epoch_us(shipping_limit_at)) / 3600000000.0 END) AS max_hours_late
FROM j GROUP BY seller_id"""
)

PERSON_ORDERS = """, person_orders AS (
  SELECT f.*, c.customer_unique_id FROM fct_orders f JOIN dim_customers c USING (customer_id))
"""

REPEAT_CUSTOMERS_SQL = _q(
    PERSON_ORDERS
    + f"""SELECT customer_unique_id, count(*) AS orders, min(purchased_at) AS first_purchase,
       max(purchased_at) AS last_purchase, {_money('total_paid')} AS total_paid
FROM person_orders GROUP BY 1 HAVING count(*) >= 2"""
)
CUSTOMER_COHORT_RETENTION_SQL = _q(
    PERSON_ORDERS
    + """, months AS (SELECT DISTINCT customer_unique_id, order_month FROM person_orders WHERE order_month IS NOT NULL),
cohorts AS (SELECT customer_unique_id, min(order_month) AS cohort_month FROM months GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1),
active AS (
  SELECT c.cohort_month,
         CAST((year(m.order_month) - year(c.cohort_month)) * 12 + month(m.order_month) - month(c.cohort_month)
              AS BIGINT) AS months_since,
         count(*) AS active
  FROM months m JOIN cohorts c USING (customer_unique_id) GROUP BY 1, 2)
SELECT a.cohort_month, a.months_since, s.cohort_size, a.active, a.active / s.cohort_size AS retention
FROM active a JOIN sizes s USING (cohort_month)"""
)
RFM_SCORES_SQL = _q(
    PERSON_ORDERS
    + """, base AS (SELECT * FROM person_orders WHERE purchased_at IS NOT NULL),
ref AS (SELECT CAST(max(order_date) AS DATE) + 1 AS r FROM base),
per_person AS (
  SELECT customer_unique_id, date_diff('day', CAST(max(purchased_at) AS DATE), (SELECT r FROM ref)) AS recency_days,
         count(*) AS frequency, CAST(sum(CAST(total_paid AS DECIMAL(18,2))) AS DOUBLE) AS monetary
  FROM base GROUP BY 1),
ranked AS (
  SELECT *, rank() OVER (ORDER BY recency_days DESC) AS rr, rank() OVER (ORDER BY frequency) AS fr,
         rank() OVER (ORDER BY monetary) AS mr, count(*) OVER () AS n
  FROM per_person)
SELECT customer_unique_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rr - 1) / n) AS BIGINT) AS r_score,
       CAST(1 + floor(5 * (fr - 1) / n) AS BIGINT) AS f_score,
       CAST(1 + floor(5 * (mr - 1) / n) AS BIGINT) AS m_score
FROM ranked"""
)

PAYMENT_TYPE_SHARE_SQL = _q(
    """, g AS (
  SELECT CAST(date_trunc('month', CAST(o.purchased_at AS DATE)) AS TIMESTAMP) AS order_month, p.payment_type,
         count(*) AS payments, count(DISTINCT p.order_id) AS orders, sum(CAST(p.payment_value AS DECIMAL(18,2))) AS v
  FROM stg_order_payments p JOIN stg_orders o USING (order_id) GROUP BY 1, 2)
SELECT order_month, payment_type, payments, orders, CAST(v AS DOUBLE) AS value,
       CASE WHEN sum(COALESCE(v, 0)) OVER (PARTITION BY order_month) <> 0
            THEN CAST(v AS DOUBLE) / CAST(sum(COALESCE(v, 0)) OVER (PARTITION BY order_month) AS DOUBLE) END AS share
FROM g"""
)
ORDER_PAYMENT_MISMATCH_SQL = _q(
    """, d AS (
  SELECT order_id, order_status,
         CAST(items_revenue AS DECIMAL(18,2)) + CAST(freight_total AS DECIMAL(18,2)) AS expected, total_paid,
         CAST(total_paid AS DECIMAL(18,2)) - CAST(items_revenue AS DECIMAL(18,2)) - CAST(freight_total AS DECIMAL(18,2))
           AS difference
  FROM fct_orders)
SELECT order_id, order_status, CAST(expected AS DOUBLE) AS expected, total_paid, CAST(difference AS DOUBLE) AS difference
FROM d WHERE abs(difference) > 0.01"""
)
REVIEW_RESPONSE_TIME_SQL = _q(
    """, h AS (
  SELECT CAST(date_trunc('month', CAST(review_created_at AS DATE)) AS TIMESTAMP) AS review_month, review_answered_at,
         (epoch_us(review_answered_at) - epoch_us(review_created_at)) / 3600000000.0 AS hours
  FROM stg_order_reviews WHERE review_created_at IS NOT NULL)
SELECT review_month, count(*) AS reviews, count(review_answered_at) AS answered, avg(hours) AS avg_hours,
       max(hours) AS max_hours FROM h GROUP BY 1"""
)
SCORE_BY_DELAY_SQL = _q(
    """SELECT CAST(least(greatest(days_vs_estimate, -30), 30) AS BIGINT) AS days_vs_estimate, count(*) AS orders,
       count(review_score) AS reviewed, avg(review_score) AS avg_score,
       count_if(NOT is_on_time) / count(*) AS late_share
FROM fct_orders WHERE days_vs_estimate IS NOT NULL GROUP BY 1"""
)
ORDERS_MISSING_CHILDREN_SQL = _q(
    """, reviewed AS (SELECT DISTINCT order_id FROM stg_order_reviews),
flags AS (
  SELECT f.order_month, f.items_count = 0 AS no_items, f.payment_methods_count IS NULL AS no_payments,
         r.order_id IS NULL AS no_review
  FROM fct_orders f LEFT JOIN reviewed r USING (order_id))
SELECT order_month, count(*) AS orders, count_if(no_items) AS no_items, count_if(no_payments) AS no_payments,
       count_if(no_review) AS no_review, count_if(no_items AND no_payments AND no_review) AS none_at_all
FROM flags GROUP BY 1"""
)
ORDER_STATUS_FUNNEL_SQL = _q(
    """, g AS (
  SELECT CAST(date_trunc('month', CAST(purchased_at AS DATE)) AS TIMESTAMP) AS order_month, order_status,
         count(*) AS orders
  FROM stg_orders GROUP BY 1, 2)
SELECT order_month, order_status, orders, orders / sum(orders) OVER (PARTITION BY order_month) AS share FROM g"""
)

GEOLOCATION_POINTS = """, pts AS (
  SELECT geolocation_zip_code_prefix AS zip_prefix, TRY_CAST(geolocation_lat AS DOUBLE) AS lat,
         TRY_CAST(geolocation_lng AS DOUBLE) AS lng, geolocation_state AS state
  FROM raw_geolocation
  WHERE geolocation_zip_code_prefix IS NOT NULL AND TRY_CAST(geolocation_lat AS DOUBLE) IS NOT NULL
    AND TRY_CAST(geolocation_lng AS DOUBLE) IS NOT NULL
    AND NOT isnan(TRY_CAST(geolocation_lat AS DOUBLE)) AND NOT isnan(TRY_CAST(geolocation_lng AS DOUBLE))),
dp AS (SELECT zip_prefix, count(*) AS distinct_points FROM (SELECT DISTINCT zip_prefix, lat, lng FROM pts) GROUP BY 1),
centroids AS (
  SELECT zip_prefix, count(*) AS points, avg(lat) AS lat, avg(lng) AS lng, count(DISTINCT state) AS states
  FROM pts GROUP BY 1)
"""

GEOLOCATION_CENTROIDS_SQL = _q(
    GEOLOCATION_POINTS
    + "SELECT c.zip_prefix, c.points, dp.distinct_points, c.lat, c.lng, c.states FROM centroids c JOIN dp USING (zip_prefix)"
)
SELLER_CUSTOMER_DISTANCE_SQL = _q(
    GEOLOCATION_POINTS
    + """, pairs AS (
  SELECT i.order_id, i.seller_id, f.customer_id, sum(CAST(i.freight_value AS DECIMAL(18,2))) AS freight
  FROM stg_order_items i JOIN fct_orders f USING (order_id) WHERE i.seller_id IS NOT NULL GROUP BY 1, 2, 3),
z AS (
  SELECT p.order_id, p.seller_id, c.customer_zip_code_prefix AS customer_zip, s.seller_zip_code_prefix AS seller_zip,
         p.freight
  FROM pairs p LEFT JOIN dim_customers c USING (customer_id) LEFT JOIN dim_sellers s USING (seller_id))
SELECT z.order_id, z.seller_id, z.customer_zip, z.seller_zip,
       2 * 6371.0 * asin(sqrt(least(1.0,
         pow(sin(radians(cs.lat - cc.lat) / 2), 2)
         + cos(radians(cc.lat)) * cos(radians(cs.lat)) * pow(sin(radians(cs.lng - cc.lng) / 2), 2)))) AS distance_km,
       CAST(z.freight AS DOUBLE) AS freight
FROM z LEFT JOIN centroids cc ON cc.zip_prefix = z.customer_zip LEFT JOIN centroids cs ON cs.zip_prefix = z.seller_zip"""
)


def _rule_uses(rule: str, uses: list[tuple[str, str, str]]) -> str:
    parts = [
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS row_count, count_if({cond}) AS unexpected_count,"
        f" count_if({cond}) = 0 AS success FROM {t}"
        for t, c, cond in uses
    ]
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = _rule_uses(
    "not_null",
    [
        (t, c, f"{c} IS NULL")
        for t, c in [
            ("raw_orders", "order_id"),
            ("raw_orders", "customer_id"),
            ("raw_orders", "order_status"),
            ("raw_orders", "order_purchase_timestamp"),
            ("raw_order_items", "order_id"),
            ("raw_order_items", "product_id"),
            ("raw_order_items", "seller_id"),
            ("raw_order_payments", "order_id"),
            ("raw_order_payments", "payment_type"),
            ("raw_order_reviews", "review_id"),
            ("raw_order_reviews", "order_id"),
            ("raw_customers", "customer_id"),
            ("raw_customers", "customer_state"),
        ]
    ],
)
CHECK_IN_SET_SQL = _rule_uses(
    "in_set",
    [
        (
            "raw_orders",
            "order_status",
            "order_status IS NOT NULL AND order_status NOT IN "
            "('created','approved','invoiced','processing','shipped','delivered','unavailable','canceled')",
        ),
        (
            "raw_order_payments",
            "payment_type",
            "payment_type IS NOT NULL AND payment_type NOT IN ('credit_card','boleto','voucher','debit_card','not_defined')",
        ),
    ],
)


def _num_bad(c: str, lo: float | None, hi: float | None) -> str:
    v = f"TRY_CAST({c} AS DOUBLE)"
    conds = [f"{v} IS NULL", f"isnan({v})"]
    if lo is not None:
        conds.append(f"{v} < {lo}")
    if hi is not None:
        conds.append(f"{v} > {hi}")
    return f"{c} IS NOT NULL AND ({' OR '.join(conds)})"


CHECK_BETWEEN_SQL = _rule_uses(
    "between",
    [
        ("raw_order_items", "price", _num_bad("price", 0.01, None)),
        ("raw_order_items", "freight_value", _num_bad("freight_value", 0, None)),
        ("raw_order_payments", "payment_value", _num_bad("payment_value", 0, None)),
        ("raw_order_payments", "payment_installments", _num_bad("payment_installments", 0, 24)),
        ("raw_order_reviews", "review_score", _num_bad("review_score", 1, 5)),
    ],
)
CHECK_LENGTH_SQL = _rule_uses(
    "length", [("raw_customers", "customer_state", "customer_state IS NOT NULL AND length(customer_state) <> 2")]
)
CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, (SELECT count(*) FROM {t}) AS row_count,
  COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)), 0)
    AS unexpected_count,
  COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)), 0)
    = 0 AS success"""
    for t, c in [("raw_orders", "order_id"), ("raw_customers", "customer_id")]
)
CHECK_ROW_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, count(*) >= 1 AS success FROM {t}"
    for t in ["raw_orders", "raw_order_items", "raw_order_payments", "raw_order_reviews", "raw_customers"]
)

_SOURCE_NOT_NULL = [
    ("raw_orders", "order_id"),
    ("raw_orders", "customer_id"),
    ("raw_orders", "order_status"),
    ("raw_order_items", "order_id"),
    ("raw_order_items", "product_id"),
    ("raw_order_items", "seller_id"),
    ("raw_order_payments", "order_id"),
    ("raw_order_reviews", "review_id"),
    ("raw_customers", "customer_id"),
    ("raw_sellers", "seller_id"),
    ("raw_products", "product_id"),
    ("raw_category_translation", "product_category_name"),
]
_SOURCE_UNIQUE = [
    ("raw_orders", "order_id"),
    ("raw_customers", "customer_id"),
    ("raw_sellers", "seller_id"),
    ("raw_products", "product_id"),
    ("raw_category_translation", "product_category_name"),
]

RUN_SOURCE_TESTS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS table_name, 'not_null' AS test, '{c}' AS column_name, count_if({c} IS NULL) AS failures,"
        f" count_if({c} IS NULL) = 0 AS passed FROM {t}"
        for t, c in _SOURCE_NOT_NULL
    ]
    + [
        f"""SELECT '{t}' AS table_name, 'unique' AS test, '{c}' AS column_name, count(*) AS failures, count(*) = 0 AS passed
FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)"""
        for t, c in _SOURCE_UNIQUE
    ]
)
TEST_NOT_NULL_SQL = "SELECT * FROM raw_order_items WHERE product_id IS NULL"
TEST_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, count(*) AS occurrences
FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1"""
    for t, c in _SOURCE_UNIQUE
)
TEST_RELATIONSHIPS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{ct}' AS child_table, '{cc}' AS child_column, {cc} AS value, count(*) AS child_rows
FROM {ct} WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {pt} WHERE {pc} IS NOT NULL) GROUP BY {cc}"""
    for ct, cc, pt, pc in [
        ("raw_order_items", "order_id", "raw_orders", "order_id"),
        ("raw_order_payments", "order_id", "raw_orders", "order_id"),
        ("raw_order_reviews", "order_id", "raw_orders", "order_id"),
        ("raw_orders", "customer_id", "raw_customers", "customer_id"),
        ("raw_order_items", "product_id", "raw_products", "product_id"),
        ("raw_order_items", "seller_id", "raw_sellers", "seller_id"),
    ]
)

_RAW_KEYS = [
    ("raw_orders", ["order_id"]),
    ("raw_order_items", ["order_id", "order_item_id"]),
    ("raw_order_payments", ["order_id", "payment_sequential"]),
    ("raw_order_reviews", ["review_id"]),
    ("raw_customers", ["customer_id"]),
    ("raw_sellers", ["seller_id"]),
    ("raw_products", ["product_id"]),
    ("raw_category_translation", ["product_category_name"]),
    ("raw_geolocation", ["geolocation_zip_code_prefix"]),
]

RAW_DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
  (SELECT count(*) FROM {t} WHERE {' OR '.join(f'{k} IS NULL' for k in ks)}) AS null_keys,
  (SELECT count(*) FROM (SELECT {', '.join(ks)} FROM {t} WHERE {' AND '.join(f'{k} IS NOT NULL' for k in ks)}
     GROUP BY {', '.join(ks)} HAVING count(*) > 1)) AS repeated_keys,
  (SELECT count(*) FROM (SELECT {', '.join(ks)} FROM {t} WHERE {' AND '.join(f'{k} IS NOT NULL' for k in ks)}
     GROUP BY {', '.join(ks)} HAVING count(*) > 1 AND count(DISTINCT _loaded_at) > 1)) AS multi_load_keys"""
    for t, ks in _RAW_KEYS
)
LOAD_VOLUME_BY_DAY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, _loaded_at AS loaded_at, count(*) AS rows, count(DISTINCT _source_file) AS source_files
FROM {t} GROUP BY _loaded_at"""
    for t, _ in _RAW_KEYS
)
LATE_ARRIVAL_REPORT_SQL = """WITH g AS (
  SELECT date_diff('day', CAST(CAST(order_purchase_timestamp AS TIMESTAMP) AS DATE), CAST(_loaded_at AS DATE)) AS lag_days,
         count(*) AS rows, count(DISTINCT order_id) AS orders
  FROM raw_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1)
SELECT lag_days, rows, orders,
       sum(rows) OVER (ORDER BY lag_days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(rows) OVER ()
         AS cumulative_share
FROM g"""


def _runs_sql(table: str, key: str, values: list[str]) -> str:
    vals = ", ".join(values)
    same = " AND ".join(f"{v} IS NOT DISTINCT FROM lag({v}) OVER w" for v in values)
    order = ", ".join(f"{v} NULLS FIRST" for v in values)
    return f"""WITH pts AS (
  SELECT {key}, _loaded_at, {vals}, count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY ALL),
flagged AS (
  SELECT *, CASE WHEN lag(_loaded_at) OVER w IS NULL THEN 1 WHEN {same} THEN 0 ELSE 1 END AS start
  FROM pts WINDOW w AS (PARTITION BY {key} ORDER BY _loaded_at, {order})),
numbered AS (
  SELECT *, sum(start) OVER (PARTITION BY {key} ORDER BY _loaded_at, {order}
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM flagged),
runs AS (
  SELECT {key}, CAST(run AS BIGINT) AS run, {vals}, min(_loaded_at) AS first_seen, CAST(sum(n) AS BIGINT) AS rows
  FROM numbered GROUP BY {key}, run, {vals})
SELECT *, lead(first_seen) OVER (PARTITION BY {key} ORDER BY run) AS next_start FROM runs"""


CUSTOMER_ADDRESS_HISTORY_SQL = f"""WITH r AS ({_runs_sql('raw_customers', 'customer_id', ['customer_zip_code_prefix', 'customer_city', 'customer_state'])})
SELECT customer_id, run AS version, customer_zip_code_prefix AS zip, customer_city AS city, customer_state AS state,
       first_seen AS valid_from, next_start AS valid_to, next_start IS NULL AS is_current FROM r"""
ORDER_STATUS_HISTORY_SQL = f"""WITH r AS ({_runs_sql('raw_orders', 'order_id', ['order_status'])})
SELECT order_id, run AS step, order_status, first_seen, rows FROM r"""

APPROX_DISTINCT_CUSTOMERS_MONTHLY_SQL = _q(
    PERSON_ORDERS
    + "SELECT order_month, count(*) AS orders, count(DISTINCT customer_unique_id) AS persons_estimate"
    " FROM person_orders GROUP BY 1"
)

# Reference SQL per query name, for the queries whose result SQL can state exactly.
BY_QUERY: dict[str, str] = {
    "stg_orders": STG_ORDERS_SQL,
    "stg_order_items": STG_ORDER_ITEMS_SQL,
    "stg_order_payments": STG_ORDER_PAYMENTS_SQL,
    "stg_order_reviews": STG_ORDER_REVIEWS_SQL,
    "stg_customers": STG_CUSTOMERS_SQL,
    "stg_sellers": STG_SELLERS_SQL,
    "stg_products": STG_PRODUCTS_SQL,
    "fct_orders": FCT_ORDERS_SQL,
    "dim_customers": DIM_CUSTOMERS_SQL,
    "dim_products": DIM_PRODUCTS_SQL,
    "dim_sellers": DIM_SELLERS_SQL,
    "dim_sellers_one_review": DIM_SELLERS_ONE_REVIEW_SQL,
    "latest_review_per_order": LATEST_REVIEW_PER_ORDER_SQL,
    "payment_mix_per_order": PAYMENT_MIX_PER_ORDER_SQL,
    "gmv_daily": GMV_DAILY_SQL,
    "gmv_monthly": GMV_MONTHLY_SQL,
    "delivery_rate": DELIVERY_RATE_SQL,
    "delivery_rate_by_state": DELIVERY_RATE_BY_STATE_SQL,
    "avg_ticket": AVG_TICKET_SQL,
    "seller_score": SELLER_SCORE_SQL,
    "cycle_time": CYCLE_TIME_SQL,
    "seller_monthly_revenue": SELLER_MONTHLY_REVENUE_SQL,
    "category_revenue_monthly": CATEGORY_REVENUE_MONTHLY_SQL,
    "freight_share_by_category": FREIGHT_SHARE_BY_CATEGORY_SQL,
    "top_categories_per_state": TOP_CATEGORIES_PER_STATE_SQL,
    "top_sellers_per_state": TOP_SELLERS_PER_STATE_SQL,
    "shipping_limit_breaches": SHIPPING_LIMIT_BREACHES_SQL,
    "repeat_customers": REPEAT_CUSTOMERS_SQL,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
    "rfm_scores": RFM_SCORES_SQL,
    "payment_type_share": PAYMENT_TYPE_SHARE_SQL,
    "order_payment_mismatch": ORDER_PAYMENT_MISMATCH_SQL,
    "review_response_time": REVIEW_RESPONSE_TIME_SQL,
    "score_by_delay": SCORE_BY_DELAY_SQL,
    "orders_missing_children": ORDERS_MISSING_CHILDREN_SQL,
    "order_status_funnel": ORDER_STATUS_FUNNEL_SQL,
    "geolocation_centroids": GEOLOCATION_CENTROIDS_SQL,
    "seller_customer_distance": SELLER_CUSTOMER_DISTANCE_SQL,
    "check_not_null": CHECK_NOT_NULL_SQL,
    "check_unique": CHECK_UNIQUE_SQL,
    "check_in_set": CHECK_IN_SET_SQL,
    "check_between": CHECK_BETWEEN_SQL,
    "check_length": CHECK_LENGTH_SQL,
    "check_row_count": CHECK_ROW_COUNT_SQL,
    "run_source_tests": RUN_SOURCE_TESTS_SQL,
    "test_not_null": TEST_NOT_NULL_SQL,
    "test_unique": TEST_UNIQUE_SQL,
    "test_relationships": TEST_RELATIONSHIPS_SQL,
    "raw_duplicate_report": RAW_DUPLICATE_REPORT_SQL,
    "load_volume_by_day": LOAD_VOLUME_BY_DAY_SQL,
    "late_arrival_report": LATE_ARRIVAL_REPORT_SQL,
    "customer_address_history": CUSTOMER_ADDRESS_HISTORY_SQL,
    "order_status_history": ORDER_STATUS_HISTORY_SQL,
}

# Exact counts that approximate queries must come close to (their estimate columns are approximate).
APPROX_TARGETS: dict[str, str] = {
    "approx_distinct_customers_monthly": APPROX_DISTINCT_CUSTOMERS_MONTHLY_SQL,
}


def _rule_rows(suite: str, rule: str, column: str, cond: str) -> str:
    return (
        f"SELECT '{suite}' AS suite, '{rule}' AS rule, '{column}' AS column_name, count(*) AS row_count,"
        f" count_if({cond}) AS unexpected_count, count_if({cond}) = 0 AS success FROM {suite}"
    )


def _unique_rows(suite: str, column: str) -> str:
    bad = (
        f"COALESCE((SELECT sum(n) FROM (SELECT count(*) AS n FROM {suite} WHERE {column} IS NOT NULL"
        f" GROUP BY {column} HAVING count(*) > 1)), 0)"
    )
    return (
        f"SELECT '{suite}' AS suite, 'unique' AS rule, '{column}' AS column_name, (SELECT count(*) FROM {suite}) AS row_count,"
        f" {bad} AS unexpected_count, {bad} = 0 AS success"
    )


def _row_count_rows(suite: str) -> str:
    return (
        f"SELECT '{suite}' AS suite, 'row_count' AS rule, CAST(NULL AS VARCHAR) AS column_name, count(*) AS row_count,"
        f" CAST(NULL AS BIGINT) AS unexpected_count, count(*) >= 1 AS success FROM {suite}"
    )


_STATUSES = "('created','approved','invoiced','processing','shipped','delivered','unavailable','canceled')"
_TYPES = "('credit_card','boleto','voucher','debit_card','not_defined')"

# The 28 gate rules with a row-count minimum of 1 and no maximum.
GATE_RULES_SQL = "\nUNION ALL\n".join(
    [
        _rule_rows("raw_orders", "not_null", "order_id", "order_id IS NULL"),
        _rule_rows("raw_orders", "not_null", "customer_id", "customer_id IS NULL"),
        _rule_rows("raw_orders", "not_null", "order_status", "order_status IS NULL"),
        _rule_rows("raw_orders", "not_null", "order_purchase_timestamp", "order_purchase_timestamp IS NULL"),
        _unique_rows("raw_orders", "order_id"),
        _rule_rows("raw_orders", "in_set", "order_status", f"order_status IS NOT NULL AND order_status NOT IN {_STATUSES}"),
        _row_count_rows("raw_orders"),
        _rule_rows("raw_order_items", "not_null", "order_id", "order_id IS NULL"),
        _rule_rows("raw_order_items", "not_null", "product_id", "product_id IS NULL"),
        _rule_rows("raw_order_items", "not_null", "seller_id", "seller_id IS NULL"),
        _rule_rows("raw_order_items", "between", "price", _num_bad("price", 0.01, None)),
        _rule_rows("raw_order_items", "between", "freight_value", _num_bad("freight_value", 0, None)),
        _row_count_rows("raw_order_items"),
        _rule_rows("raw_order_payments", "not_null", "order_id", "order_id IS NULL"),
        _rule_rows("raw_order_payments", "not_null", "payment_type", "payment_type IS NULL"),
        _rule_rows("raw_order_payments", "in_set", "payment_type", f"payment_type IS NOT NULL AND payment_type NOT IN {_TYPES}"),
        _rule_rows("raw_order_payments", "between", "payment_value", _num_bad("payment_value", 0, None)),
        _rule_rows("raw_order_payments", "between", "payment_installments", _num_bad("payment_installments", 0, 24)),
        _row_count_rows("raw_order_payments"),
        _rule_rows("raw_order_reviews", "not_null", "review_id", "review_id IS NULL"),
        _rule_rows("raw_order_reviews", "not_null", "order_id", "order_id IS NULL"),
        _rule_rows("raw_order_reviews", "between", "review_score", _num_bad("review_score", 1, 5)),
        _row_count_rows("raw_order_reviews"),
        _rule_rows("raw_customers", "not_null", "customer_id", "customer_id IS NULL"),
        _rule_rows("raw_customers", "not_null", "customer_state", "customer_state IS NULL"),
        _unique_rows("raw_customers", "customer_id"),
        _rule_rows("raw_customers", "length", "customer_state", "customer_state IS NOT NULL AND length(customer_state) <> 2"),
        _row_count_rows("raw_customers"),
    ]
)
CHECK_HISTORY_SQL = (
    f"WITH rules AS ({GATE_RULES_SQL})\n"
    "SELECT 'run_20250101T060000' AS run_name, * FROM rules\nUNION ALL\n"
    "SELECT 'run_20250102T060000' AS run_name, * FROM rules"
)
CHECK_GATE_SQL = (
    f"WITH rules AS ({GATE_RULES_SQL})\n"
    "SELECT suite, count(*) AS failed_rules FROM rules WHERE NOT success GROUP BY suite"
)
BUILD_STAGING_SQL = _q(
    "\nUNION ALL\n".join(
        f"SELECT '{m}' AS model, count(*) AS row_count FROM {m}"
        for m in (
            "stg_orders",
            "stg_order_items",
            "stg_order_payments",
            "stg_order_reviews",
            "stg_customers",
            "stg_sellers",
            "stg_products",
        )
    )
)
BUILD_MARTS_SQL = _q(
    "\nUNION ALL\n".join(
        f"SELECT '{m}' AS mart, count(*) AS row_count FROM {m}"
        for m in ("fct_orders", "dim_customers", "dim_products", "dim_sellers")
    )
)

BY_QUERY.update(
    {
        "check_history": CHECK_HISTORY_SQL,
        "check_gate": CHECK_GATE_SQL,
        "build_staging": BUILD_STAGING_SQL,
        "build_marts": BUILD_MARTS_SQL,
    }
)

STREAM_GATE_COUNTS_SQL = f"""WITH firsts AS (
  SELECT order_id, min(_loaded_at) AS first_seen FROM raw_orders WHERE order_id IS NOT NULL GROUP BY 1),
per_key AS (
  SELECT r._loaded_at, r.order_id, count(*) AS n, min(f.first_seen) AS first_seen
  FROM raw_orders r JOIN firsts f USING (order_id) GROUP BY 1, 2),
rep AS (
  SELECT _loaded_at, sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS repeated_in_batch,
         sum(CASE WHEN first_seen < _loaded_at THEN n ELSE 0 END) AS repeated_earlier
  FROM per_key GROUP BY 1),
simple AS (
  SELECT _loaded_at, count(*) AS rows, count_if(order_id IS NULL) AS null_order_id,
         count_if(order_status IS NOT NULL AND order_status NOT IN {_STATUSES}) AS bad_status
  FROM raw_orders GROUP BY 1)
SELECT s._loaded_at AS loaded_at, s.rows, s.null_order_id,
       CAST(COALESCE(r.repeated_in_batch, 0) AS BIGINT) AS repeated_in_batch,
       CAST(COALESCE(r.repeated_earlier, 0) AS BIGINT) AS repeated_earlier, s.bad_status
FROM simple s LEFT JOIN rep r USING (_loaded_at)"""

BY_QUERY.update(
    {
        # maintained tables must end equal to the models they maintain
        "staged_orders_upsert": STG_ORDERS_SQL,
        "stream_latest_orders": STG_ORDERS_SQL,
        "incremental_fct_orders": FCT_ORDERS_SQL,
        "stream_gmv_daily": GMV_DAILY_SQL,
        "stream_gate_counts": STREAM_GATE_COUNTS_SQL,
    }
)

SELLER_DELIVERY_SCORECARD_SQL = _q(
    """, pairs AS (
  SELECT DISTINCT i.order_id, i.seller_id FROM stg_order_items i WHERE i.seller_id IS NOT NULL),
d AS (
  SELECT p.seller_id, f.is_on_time, f.days_vs_estimate
  FROM pairs p JOIN fct_orders f USING (order_id) WHERE f.is_delivered AND f.delivered_at IS NOT NULL)
SELECT seller_id, count(*) AS delivered_orders, count_if(is_on_time) AS on_time_orders,
       count_if(is_on_time) / count(*) AS on_time_share, avg(days_vs_estimate) AS avg_days_vs_estimate,
       max(CASE WHEN days_vs_estimate > 0 THEN days_vs_estimate END) AS max_days_late
FROM d GROUP BY seller_id"""
)
CATEGORY_REVIEW_SCORES_SQL = _q(
    """, oc AS (
  SELECT DISTINCT i.order_id, p.product_category_name_en AS category
  FROM stg_order_items i LEFT JOIN dim_products p USING (product_id)),
r AS (
  SELECT oc.category, f.order_month, f.review_score
  FROM oc JOIN fct_orders f USING (order_id) WHERE f.review_score IS NOT NULL)
SELECT category, order_month, count(*) AS reviewed_orders, avg(review_score) AS avg_score,
       count_if(review_score <= 2) / count(*) AS low_score_share
FROM r GROUP BY category, order_month"""
)
BY_QUERY.update(
    {
        "seller_delivery_scorecard": SELLER_DELIVERY_SCORECARD_SQL,
        "category_review_scores": CATEGORY_REVIEW_SCORES_SQL,
    }
)

CATEGORY_CROSS_SELL_SQL = _q(
    """, bought AS (
  SELECT DISTINCT c.customer_unique_id AS person, p.product_category_name AS category
  FROM stg_order_items i JOIN stg_orders o USING (order_id) JOIN stg_customers c ON o.customer_id = c.customer_id
  JOIN stg_products p ON i.product_id = p.product_id
  WHERE c.customer_unique_id IS NOT NULL AND p.product_category_name IS NOT NULL),
n AS (SELECT category, count(*) AS persons FROM bought GROUP BY 1)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS persons_both,
       any_value(na.persons) AS persons_a, any_value(nb.persons) AS persons_b,
       count(*) * (SELECT count(DISTINCT person) FROM bought)::DOUBLE / (any_value(na.persons) * any_value(nb.persons)) AS lift
FROM bought a JOIN bought b ON a.person = b.person AND a.category < b.category
JOIN n na ON na.category = a.category JOIN n nb ON nb.category = b.category
GROUP BY 1, 2"""
)

# Each snapshot deduplicates all rows loaded by then anew.
GMV_RESTATEMENTS_SQL = f"""WITH loads AS (SELECT _loaded_at AS t FROM raw_orders UNION SELECT _loaded_at FROM raw_order_items),
bounds AS (SELECT date_trunc('month', min(t)) AS lo, date_trunc('month', max(t)) + INTERVAL 1 MONTH AS hi, max(t) AS last FROM loads),
k AS (
  SELECT known_at FROM (SELECT unnest(generate_series(lo::TIMESTAMP, hi::TIMESTAMP, INTERVAL 1 MONTH)) + INTERVAL 6 HOUR AS known_at, last FROM bounds)
  WHERE known_at < last + INTERVAL 1 MONTH QUALIFY coalesce(lag(known_at) OVER (ORDER BY known_at) < last, true)),
o AS (
  SELECT * FROM (
    SELECT known_at, order_id, {_ts('order_purchase_timestamp')} AS purchased_at,
           row_number() OVER (PARTITION BY known_at, order_id ORDER BY _loaded_at DESC, customer_id NULLS LAST, order_status NULLS LAST,
             {_ts('order_purchase_timestamp')} NULLS LAST) AS rn
    FROM raw_orders JOIN k ON _loaded_at <= known_at WHERE order_id IS NOT NULL) WHERE rn = 1),
i AS (
  SELECT known_at, order_id, sum(price) AS gmv FROM (
    SELECT known_at, order_id, CAST(price AS DECIMAL(18,2)) AS price,
           row_number() OVER (PARTITION BY known_at, order_id, {_int('order_item_id')} ORDER BY _loaded_at DESC, product_id NULLS LAST,
             seller_id NULLS LAST, {_ts('shipping_limit_date')} NULLS LAST, CAST(price AS DOUBLE) NULLS LAST) AS rn
    FROM raw_order_items JOIN k ON _loaded_at <= known_at WHERE order_id IS NOT NULL AND product_id IS NOT NULL) WHERE rn = 1 GROUP BY 1, 2),
m AS (
  SELECT CAST(date_trunc('month', purchased_at) AS TIMESTAMP) AS order_month, o.known_at, count(*) AS orders, sum(coalesce(gmv, 0)) AS gmv
  FROM o LEFT JOIN i USING (known_at, order_id) GROUP BY 1, 2),
f AS (SELECT * FROM m WHERE order_month < date_trunc('month', known_at))
SELECT f.order_month, f.known_at, f.orders, CAST(f.gmv AS DOUBLE) AS gmv, CAST(f.gmv - p.gmv AS DOUBLE) AS gmv_change
FROM f LEFT JOIN f p ON p.order_month = f.order_month AND p.known_at + INTERVAL 1 MONTH = f.known_at"""
BY_QUERY.update({"category_cross_sell": CATEGORY_CROSS_SELL_SQL, "gmv_restatements": GMV_RESTATEMENTS_SQL})

OVERDUE_ORDERS_SQL = _q(
    """, t AS (SELECT max(_loaded_at) AS as_of FROM raw_orders),
s AS (SELECT order_id, string_agg(DISTINCT seller_id, ', ' ORDER BY seller_id) AS sellers FROM stg_order_items GROUP BY 1)
SELECT f.order_id, f.order_status, c.customer_state, f.estimated_delivery_at,
       date_diff('day', CAST(f.estimated_delivery_at AS DATE), CAST(as_of AS DATE)) AS days_overdue, coalesce(s.sellers, '') AS sellers, f.total_paid
FROM fct_orders f CROSS JOIN t LEFT JOIN s ON s.order_id = f.order_id LEFT JOIN dim_customers c ON c.customer_id = f.customer_id
WHERE f.delivered_at IS NULL AND f.order_status IN ('created','approved','invoiced','processing','shipped') AND f.estimated_delivery_at < as_of"""
)

SHAREABLE_ORDERS_SQL = _q(
    """, o AS (
  SELECT f.*, c.customer_unique_id AS person, upper(c.customer_state) AS state,
         CASE WHEN regexp_full_match(c.customer_zip_code_prefix, '[0-9]{1,5}') THEN lpad(c.customer_zip_code_prefix, 5, '0') END AS zip
  FROM fct_orders f JOIN stg_customers c ON c.customer_id = f.customer_id WHERE c.customer_unique_id IS NOT NULL),
z AS (SELECT zip AS a FROM o WHERE zip IS NOT NULL GROUP BY 1 HAVING count(DISTINCT person) >= 20),
o3 AS (SELECT * FROM o WHERE zip IS NULL OR zip NOT IN (SELECT a FROM z)),
z3 AS (SELECT zip[:3] AS a FROM o3 WHERE zip IS NOT NULL GROUP BY 1 HAVING count(DISTINCT person) >= 20),
o2 AS (SELECT * FROM o3 WHERE zip IS NULL OR zip[:3] NOT IN (SELECT a FROM z3)),
st AS (SELECT state AS a FROM o2 WHERE state IS NOT NULL GROUP BY 1 HAVING count(DISTINCT person) >= 20)
SELECT sha256('k7' || order_id) AS order_ref, sha256('k7' || person) AS person_ref, coalesce(z.a, z3.a, st.a) AS area, order_month, order_status,
       days_to_deliver, days_vs_estimate, items_count, items_revenue, freight_total, total_paid, review_score
FROM o LEFT JOIN z ON z.a = o.zip LEFT JOIN z3 ON z3.a = o.zip[:3] LEFT JOIN st ON st.a = o.state"""
)


def _drift_sql(table: str, column: str, text: bool) -> str:
    """Each month joined with the one before, value by value."""
    value = column if text else f"CASE WHEN isfinite(TRY_CAST({column} AS DOUBLE)) THEN TRY_CAST({column} AS DOUBLE) END"
    known = "true" if text else "v IS NOT NULL"
    share = lambda month, upto: f"(SELECT count(*) FROM r WHERE r.m = {month} AND {known} AND {upto})::DOUBLE / (SELECT count(*) FROM r WHERE r.m = {month} AND {known})"
    upto = "r.v IS NOT DISTINCT FROM x.v" if text else "r.v <= x.v"
    total = "sum(gap) / 2" if text else "max(gap)"
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, p.m AS load_month, p.n AS rows, p.nulls / p.n AS null_share, d.drift FROM (
  WITH r AS (SELECT date_trunc('month', _loaded_at) AS m, {value} AS v FROM {table}),
  p AS (SELECT m, lag(m) OVER (ORDER BY m) AS b FROM r GROUP BY m),
  x AS (SELECT DISTINCT p.m, p.b, r.v FROM p JOIN r ON r.m IN (p.m, p.b) WHERE {known}),
  g AS (SELECT x.m, abs({share('x.m', upto)} - {share('x.b', upto)}) AS gap FROM x)
  SELECT m, {total} AS drift FROM g GROUP BY m) d
RIGHT JOIN (SELECT date_trunc('month', _loaded_at)::TIMESTAMP AS m, count(*) AS n, count_if({column} IS NULL) AS nulls FROM {table} GROUP BY 1) p ON p.m = d.m
WHERE p.m > (SELECT date_trunc('month', min(_loaded_at)) FROM {table})"""


RAW_DATA_DRIFT_SQL = "\nUNION ALL\n".join(
    _drift_sql(table, column, text)
    for table, column, text in [
        ("raw_orders", "order_status", True),
        ("raw_order_items", "price", False),
        ("raw_order_items", "freight_value", False),
        ("raw_order_payments", "payment_type", True),
        ("raw_order_payments", "payment_value", False),
        ("raw_order_payments", "payment_installments", False),
        ("raw_order_reviews", "review_score", False),
        ("raw_customers", "customer_state", True),
    ]
)
BY_QUERY.update({"overdue_orders": OVERDUE_ORDERS_SQL, "shareable_orders": SHAREABLE_ORDERS_SQL, "raw_data_drift": RAW_DATA_DRIFT_SQL})
