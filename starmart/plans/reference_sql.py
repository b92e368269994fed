"""Reference SQL for the warehouse and its reports, in DuckDB's dialect.

Each constant is an independent, single-statement formulation of what one
job returns, written over the staging tables registered as views under their
own names (``buyers``, ``purchases``, ...). The test suite runs them in
DuckDB and compares with the Spark jobs. Surrogate keys use window ranks
here, which is fine for test-sized data.

Rounding follows the library: means and percentages are rounded half away
from zero from the exact quotient, computed on integers (money in cents).
"""

from __future__ import annotations


def _fold(x: str) -> str:
    """Comparison ignoring case, accents and trailing spaces."""
    return f"lower(strip_accents(rtrim({x})))"


def _ratio(num: str, den: str, places: int, factor: int = 1) -> str:
    """round(factor * num / den, places) half away from zero; num, den integral."""
    a = f"(CAST({num} AS HUGEINT) * {factor * 10 ** places})"
    b = f"CAST({den} AS HUGEINT)"
    step = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    return (f"(CASE WHEN {b} <> 0 THEN CAST(sign({a}) * sign({b}) * "
            f"((2 * abs({a}) + abs({b})) // (2 * abs({b}))) AS DECIMAL(38,0)) * {step} END)")


def _cents(x: str) -> str:
    return f"CAST(round(({x}) * 100) AS HUGEINT)"


TS_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def _ts(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '{TS_PATTERN}') THEN try_cast({x} AS TIMESTAMP) END)"


def _int(x: str) -> str:
    """Decimal text rounded half away from zero to an int, else null."""
    s = f"trim({x}, ' ')"
    pat = "^([+-]?)([0-9]+)(\\.([0-9]+))?$"
    digits = f"ltrim(regexp_extract({s}, '{pat}', 2), '0')"
    mag = (f"(CAST(CASE WHEN {digits} = '' THEN '0' ELSE {digits} END AS HUGEINT) + "
           f"CASE WHEN left(regexp_extract({s}, '{pat}', 4), 1) >= '5' THEN 1 ELSE 0 END)")
    val = f"(CASE WHEN regexp_extract({s}, '{pat}', 1) = '-' THEN -{mag} ELSE {mag} END)"
    return (f"(CASE WHEN regexp_matches({s}, '{pat}') AND length({digits}) <= 10 "
            f"AND {val} BETWEEN -2147483648 AND 2147483647 THEN CAST({val} AS INTEGER) END)")


def _label_map(table: str, col: str, label: str) -> str:
    """Spelling -> most frequent spelling of its collation group."""
    return f"""
  SELECT s AS {col}, first_value(s) OVER (PARTITION BY {_fold('s')} ORDER BY n DESC, s) AS {label}
  FROM (SELECT {col} AS s, count(*) AS n FROM {table} WHERE {col} IS NOT NULL GROUP BY {col})"""


# Cleaned staging and the seven warehouse tables, as one WITH list.
WAREHOUSE_CTES = f"""
WITH
c_buyers AS (
  SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
         lower(trim(customer_city, ' ')) AS customer_city, customer_state FROM buyers),
c_sellers AS (
  SELECT seller_id, seller_zip_code_prefix, lower(trim(seller_city, ' ')) AS seller_city,
         seller_state FROM sellers),
c_products AS (
  SELECT * REPLACE (CASE WHEN trim(product_category_name, ' ') <> ''
                         THEN product_category_name END AS product_category_name)
  FROM products),
status_map AS ({_label_map('purchases', 'order_status', 'status')}),
payment_map AS ({_label_map('order_payments', 'payment_type', 'label')}),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
         year(d) AS year, quarter(d) AS quarter, month(d) AS month,
         monthname(d) AS month_name, day(d) AS day, dayofweek(d) + 1 AS day_of_week,
         dayname(d) AS day_name, weekofyear(d) AS iso_week,
         CASE WHEN dayofweek(d) IN (0, 6) THEN 1 ELSE 0 END AS is_weekend
  FROM range(DATE '2016-01-01', DATE '2020-01-01', INTERVAL 1 DAY) t(d)),
dim_customer AS (
  SELECT dense_rank() OVER (ORDER BY customer_id) AS customer_key, customer_id,
         customer_unique_id, customer_zip_code_prefix AS zip_prefix,
         customer_city AS city, customer_state AS state
  FROM (SELECT DISTINCT * FROM c_buyers WHERE customer_id IS NOT NULL)),
dim_seller AS (
  SELECT dense_rank() OVER (ORDER BY seller_id) AS seller_key, seller_id,
         seller_zip_code_prefix AS zip_prefix, seller_city AS city, seller_state AS state
  FROM (SELECT DISTINCT * FROM c_sellers WHERE seller_id IS NOT NULL)),
dim_product AS (
  SELECT dense_rank() OVER (ORDER BY p.product_id NULLS FIRST) AS product_key, p.product_id,
         coalesce(p.product_category_name, 'inconnu') AS category_pt,
         coalesce(t.product_category_name_english, 'unknown') AS category_en,
         {_int('p.product_weight_g')} AS weight_g, {_int('p.product_length_cm')} AS length_cm,
         {_int('p.product_height_cm')} AS height_cm, {_int('p.product_width_cm')} AS width_cm,
         {_int('p.product_photos_qty')} AS photo_count
  FROM c_products p LEFT JOIN category_translation t
    ON {_fold('t.product_category_name')} = {_fold('p.product_category_name')}),
dim_order_status AS (
  SELECT dense_rank() OVER (ORDER BY status) AS status_key, status,
         CASE WHEN {_fold('status')} = 'delivered' THEN 1 ELSE 0 END AS is_delivered
  FROM (SELECT DISTINCT status FROM status_map)),
dim_payment_type AS (
  SELECT dense_rank() OVER (ORDER BY label) AS payment_key, label AS payment_type
  FROM (SELECT DISTINCT label FROM payment_map)),
dominant AS (
  SELECT order_id, label AS payment_type, type_value FROM (
    SELECT order_id, label, type_value,
           row_number() OVER (PARTITION BY order_id ORDER BY type_value IS NULL,
                              type_value DESC, label IS NULL, label) AS rn
    FROM (SELECT p.order_id, m.label, sum(p.payment_value) AS type_value
          FROM order_payments p LEFT JOIN payment_map m ON m.payment_type = p.payment_type
          GROUP BY p.order_id, m.label))
  WHERE rn = 1),
best_review AS (
  SELECT order_id, max(review_score) AS review_score FROM order_reviews
  WHERE order_id IS NOT NULL GROUP BY order_id),
orders_parsed AS (
  SELECT order_id, customer_id, order_status,
         {_ts('order_purchase_timestamp')} AS purchased_at,
         {_ts('order_delivered_customer_date')} AS delivered_at,
         {_ts('order_estimated_delivery_date')} AS estimated_at
  FROM purchases),
fact_sales AS (
  SELECT row_number() OVER (ORDER BY i.order_id, i.order_item_id) AS sales_key,
         i.order_id, i.order_item_id,
         CAST(strftime(o.purchased_at, '%Y%m%d') AS INTEGER) AS date_key,
         dc.customer_key, dp.product_key, ds.seller_key, st.status_key, pt.payment_key,
         1 AS quantity, i.price AS unit_price, i.freight_value AS freight,
         i.price + i.freight_value AS total_amount,
         date_diff('day', CAST(o.purchased_at AS DATE), CAST(o.delivered_at AS DATE)) AS delivery_days,
         date_diff('day', CAST(o.estimated_at AS DATE), CAST(o.delivered_at AS DATE)) AS days_late,
         r.review_score
  FROM order_items i
  JOIN orders_parsed o ON o.order_id = i.order_id
  JOIN dim_customer dc ON dc.customer_id = o.customer_id
  JOIN dim_product dp ON dp.product_id = i.product_id
  JOIN dim_seller ds ON ds.seller_id = i.seller_id
  JOIN status_map sm ON sm.order_status = o.order_status
  JOIN dim_order_status st ON st.status = sm.status
  LEFT JOIN dominant d ON d.order_id = i.order_id
  LEFT JOIN dim_payment_type pt ON pt.payment_type = d.payment_type
  LEFT JOIN best_review r ON r.order_id = i.order_id
  WHERE o.purchased_at IS NOT NULL),
fd AS (SELECT f.*, d.year, d.quarter, d.month, d.month_name, d.full_date, d.is_weekend,
              d.day_of_week, d.day_name
       FROM fact_sales f JOIN dim_date d ON d.date_key = f.date_key),
cust_state_map AS (
  SELECT s AS state, first_value(s) OVER (PARTITION BY {_fold('s')} ORDER BY n DESC, s) AS label
  FROM (SELECT c.state AS s, count(*) AS n FROM fact_sales f
        JOIN dim_customer c USING (customer_key) WHERE c.state IS NOT NULL GROUP BY c.state)),
fc AS (SELECT f.*, c.customer_unique_id, c.state AS raw_state, m.label AS state
       FROM fact_sales f JOIN dim_customer c USING (customer_key)
       LEFT JOIN cust_state_map m ON m.state = c.state)
"""

FACT_TOTALS_SQL = WAREHOUSE_CTES + """
SELECT count(*) AS fact_rows, sum(total_amount) AS revenue FROM fact_sales
"""

REVENUE_BY_MONTH_SQL = WAREHOUSE_CTES + """
SELECT year, month, month_name, count(DISTINCT order_id) AS orders, sum(total_amount) AS revenue
FROM fd GROUP BY year, month, month_name ORDER BY year, month
"""

TOP_CATEGORIES_SQL = WAREHOUSE_CTES + f"""
SELECT category_en, count(*) AS items_sold, sum(total_amount) AS revenue,
       {_ratio(_cents('sum(unit_price)'), 'count(*) * 100', 2)} AS avg_item_price
FROM fact_sales JOIN dim_product USING (product_key)
GROUP BY category_en ORDER BY revenue DESC, category_en LIMIT 10
"""

REVENUE_BY_STATE_SQL = WAREHOUSE_CTES + """
SELECT state, count(DISTINCT customer_key) AS customers, sum(total_amount) AS revenue
FROM fc GROUP BY state ORDER BY revenue DESC, state
"""

DELIVERY_BY_STATE_SQL = WAREHOUSE_CTES + f"""
SELECT state, {_ratio('sum(delivery_days)', 'count(*)', 1)} AS avg_delivery_days,
       {_ratio('count(*) FILTER (WHERE days_late > 0)', 'count(*)', 2, 100)} AS late_pct
FROM fc WHERE delivery_days IS NOT NULL GROUP BY state ORDER BY late_pct DESC, state
"""

REVIEW_BY_LATENESS_SQL = WAREHOUSE_CTES + f"""
SELECT CASE WHEN days_late <= 0 THEN 'A l heure' WHEN days_late <= 7 THEN 'Retard 1-7j'
            ELSE 'Retard > 7j' END AS segment,
       count(*) AS items, {_ratio('sum(review_score)', 'count(*)', 2)} AS avg_review
FROM fact_sales WHERE review_score IS NOT NULL AND days_late IS NOT NULL
GROUP BY segment
"""

PAYMENT_MIX_SQL = WAREHOUSE_CTES + f"""
SELECT coalesce(p.payment_type, 'non renseigne') AS payment_type, count(*) AS items,
       sum(total_amount) AS revenue,
       {_ratio(_cents('sum(total_amount)'), _cents('(SELECT sum(total_amount) FROM fact_sales)'), 2, 100)} AS share_pct
FROM fact_sales f LEFT JOIN dim_payment_type p USING (payment_key)
GROUP BY 1 ORDER BY revenue DESC, payment_type
"""

_SELLER_REVENUE = """
  SELECT s.seller_id, s.state, sum(f.total_amount) AS revenue
  FROM fact_sales f JOIN dim_seller s USING (seller_key) GROUP BY s.seller_key, s.seller_id, s.state"""

TOP_SELLERS_SQL = WAREHOUSE_CTES + f"""
SELECT seller_id, state, revenue, rank FROM (
  SELECT seller_id, state, revenue, rank() OVER (ORDER BY revenue DESC) AS rank
  FROM ({_SELLER_REVENUE}))
ORDER BY revenue DESC, seller_id LIMIT 10
"""

SELLER_CUMULATIVE_SHARE_SQL = WAREHOUSE_CTES + f"""
SELECT seller_id, state, revenue, rank,
       {_ratio(_cents('running'), _cents('(SELECT sum(total_amount) FROM fact_sales)'), 2, 100)} AS cumulative_share_pct
FROM (
  SELECT seller_id, state, revenue, rank() OVER (ORDER BY revenue DESC) AS rank,
         sum(revenue) OVER (ORDER BY revenue DESC, seller_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM ({_SELLER_REVENUE}))
ORDER BY revenue DESC, seller_id LIMIT 10
"""

_MONTHS = "SELECT year, month, sum(total_amount) AS revenue FROM fd GROUP BY year, month"

MONTHLY_GROWTH_SQL = WAREHOUSE_CTES + f"""
SELECT year, month, revenue, revenue_ytd,
       {_ratio(_cents('revenue - prev'), _cents('prev'), 2, 100)} AS growth_pct
FROM (SELECT year, month, revenue,
             sum(revenue) OVER (PARTITION BY year ORDER BY month) AS revenue_ytd,
             lag(revenue) OVER (ORDER BY year, month) AS prev
      FROM ({_MONTHS}))
ORDER BY year, month
"""

YEAR_OVER_YEAR_SQL = WAREHOUSE_CTES + f"""
SELECT m.year, m.month, m.revenue, p.revenue AS prev_year_revenue,
       {_ratio(_cents('m.revenue'), _cents('p.revenue'), 2)} AS yoy_ratio
FROM ({_MONTHS}) m LEFT JOIN ({_MONTHS}) p ON p.year = m.year - 1 AND p.month = m.month
ORDER BY m.year, m.month
"""

ORDER_TREND_SQL = WAREHOUSE_CTES + f"""
SELECT year, month, orders, {_ratio('orders - prev', 'prev', 2, 100)} AS order_change_pct
FROM (SELECT year, month, orders, lag(orders) OVER (ORDER BY year, month) AS prev
      FROM (SELECT year, month, count(DISTINCT order_id) AS orders FROM fd GROUP BY year, month)
      WHERE orders >= 10)
ORDER BY year, month
"""

WAREHOUSE_ROW_COUNTS_SQL = WAREHOUSE_CTES + """
SELECT 'dim_date' AS table_name, count(*) AS rows FROM dim_date
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_seller', count(*) FROM dim_seller
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_order_status', count(*) FROM dim_order_status
UNION ALL SELECT 'dim_payment_type', count(*) FROM dim_payment_type
UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
"""

REVENUE_BY_DAY_SQL = WAREHOUSE_CTES + """
SELECT full_date, is_weekend, count(DISTINCT order_id) AS orders, count(*) AS items,
       sum(total_amount) AS revenue
FROM fd GROUP BY full_date, is_weekend ORDER BY full_date
"""

REVENUE_BY_WEEKDAY_SQL = WAREHOUSE_CTES + """
SELECT day_of_week, day_name, count(DISTINCT order_id) AS orders, count(*) AS items,
       sum(total_amount) AS revenue
FROM fd GROUP BY day_of_week, day_name ORDER BY day_of_week
"""

REVENUE_BY_QUARTER_SQL = WAREHOUSE_CTES + f"""
SELECT year, quarter, orders, revenue,
       {_ratio(_cents('revenue'), _cents('sum(revenue) OVER (PARTITION BY year)'), 2, 100)} AS year_share_pct
FROM (SELECT year, quarter, count(DISTINCT order_id) AS orders, sum(total_amount) AS revenue
      FROM fd GROUP BY year, quarter)
ORDER BY year, quarter
"""

CATEGORY_MONTH_REVENUE_SQL = WAREHOUSE_CTES + """
SELECT p.category_en, year, month, count(*) AS items, count(DISTINCT order_id) AS orders,
       sum(total_amount) AS revenue
FROM fd JOIN dim_product p USING (product_key)
GROUP BY p.category_en, year, month ORDER BY 1, 2, 3
"""

FREIGHT_BY_CATEGORY_SQL = WAREHOUSE_CTES + f"""
SELECT p.category_en, count(*) AS items, sum(freight) AS freight, sum(total_amount) AS revenue,
       {_ratio(_cents('sum(freight)'), _cents('sum(total_amount)'), 2, 100)} AS freight_pct
FROM fact_sales JOIN dim_product p USING (product_key)
GROUP BY p.category_en ORDER BY revenue DESC, category_en
"""

SELLER_SCORECARD_SQL = WAREHOUSE_CTES + f"""
SELECT s.seller_id, s.state, count(*) AS items, count(DISTINCT order_id) AS orders,
       sum(total_amount) AS revenue,
       {_ratio('sum(delivery_days)', 'count(delivery_days)', 1)} AS avg_delivery_days,
       {_ratio('count(*) FILTER (WHERE delivery_days IS NOT NULL AND days_late > 0)', 'count(delivery_days)', 2, 100)} AS late_pct,
       {_ratio('sum(review_score)', 'count(review_score)', 2)} AS avg_review
FROM fact_sales JOIN dim_seller s USING (seller_key)
GROUP BY s.seller_key, s.seller_id, s.state
"""

STATE_FLOW_SQL = WAREHOUSE_CTES + f"""
, sf AS (SELECT f.*, s.state AS s_raw, c.state AS c_raw FROM fact_sales f
         JOIN dim_seller s USING (seller_key) JOIN dim_customer c USING (customer_key)),
sm AS (SELECT s AS s_raw, first_value(s) OVER (PARTITION BY {_fold('s')} ORDER BY n DESC, s) AS seller_state
       FROM (SELECT s_raw AS s, count(*) AS n FROM sf WHERE s_raw IS NOT NULL GROUP BY 1)),
cm AS (SELECT s AS c_raw, first_value(s) OVER (PARTITION BY {_fold('s')} ORDER BY n DESC, s) AS customer_state
       FROM (SELECT c_raw AS s, count(*) AS n FROM sf WHERE c_raw IS NOT NULL GROUP BY 1))
SELECT seller_state, customer_state, count(*) AS items, sum(total_amount) AS revenue,
       {_ratio('sum(delivery_days)', 'count(delivery_days)', 1)} AS avg_delivery_days
FROM sf LEFT JOIN sm USING (s_raw) LEFT JOIN cm USING (c_raw)
GROUP BY seller_state, customer_state
"""

ORDER_SUMMARY_SQL = WAREHOUSE_CTES + """
SELECT order_id, any_value(customer_key) AS customer_key, any_value(date_key) AS date_key,
       count(*) AS items, sum(total_amount) AS revenue, sum(freight) AS freight,
       any_value(p.payment_type) AS payment_type, any_value(review_score) AS review_score,
       any_value(delivery_days) AS delivery_days, any_value(days_late) AS days_late
FROM fact_sales LEFT JOIN dim_payment_type p USING (payment_key)
GROUP BY order_id
"""

REPEAT_BUYERS_SQL = WAREHOUSE_CTES + """
SELECT n AS orders_per_person, count(*) AS persons, sum(revenue) AS revenue
FROM (SELECT customer_unique_id, count(DISTINCT order_id) AS n, sum(total_amount) AS revenue
      FROM fc GROUP BY customer_unique_id)
GROUP BY n ORDER BY n
"""

LATE_ORDER_FOLLOWUP_SQL = WAREHOUSE_CTES + """
SELECT f.order_id, c.customer_unique_id, c.state, f.days_late, f.review_score,
       count(*) AS items, sum(f.total_amount) AS revenue
FROM fact_sales f JOIN dim_customer c USING (customer_key)
WHERE f.days_late > 7 AND f.review_score <= 2
GROUP BY f.order_id, c.customer_unique_id, c.state, f.days_late, f.review_score
"""


# ---------------------------------------------------------------- staging and cleaning

CLEAN_CITY_NAMES_SQL = WAREHOUSE_CTES + "SELECT * FROM c_buyers"

CLEAN_BLANK_TO_NULL_SQL = WAREHOUSE_CTES + "SELECT * FROM c_products"

CLEAN_FILL_LABELS_SQL = WAREHOUSE_CTES + "SELECT product_id, category_pt, category_en FROM dim_product"

CLEAN_PARSE_INTS_SQL = f"""
SELECT product_id, {_int('product_photos_qty')} AS photo_count,
       {_int('product_weight_g')} AS weight_g, {_int('product_length_cm')} AS length_cm,
       {_int('product_height_cm')} AS height_cm, {_int('product_width_cm')} AS width_cm
FROM products
"""

CLEAN_PARSE_TIMESTAMPS_SQL = f"""
SELECT order_id, {_ts('order_purchase_timestamp')} AS purchased_at,
       {_ts('order_approved_at')} AS approved_at,
       {_ts('order_delivered_carrier_date')} AS carrier_at,
       {_ts('order_delivered_customer_date')} AS delivered_at,
       {_ts('order_estimated_delivery_date')} AS estimated_at
FROM purchases
"""

COLLATED_LOOKUP_SQL = WAREHOUSE_CTES + f"""
SELECT p.order_id, p.order_status, d.status_key, d.status
FROM purchases p LEFT JOIN dim_order_status d ON {_fold('d.status')} = {_fold('p.order_status')}
"""

SURROGATE_KEYS_SQL = """
SELECT customer_id, dense_rank() OVER (ORDER BY customer_id) AS customer_key
FROM (SELECT DISTINCT customer_id FROM buyers WHERE customer_id IS NOT NULL)
"""

# ---------------------------------------------------------------- dimensions and fact

DIM_DATE_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_date"
DIM_CUSTOMER_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_customer"
DIM_SELLER_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_seller"
DIM_PRODUCT_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_product"
DIM_ORDER_STATUS_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_order_status"
DIM_PAYMENT_TYPE_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_payment_type"
DOMINANT_PAYMENT_SQL = WAREHOUSE_CTES + "SELECT * FROM dominant"
BEST_REVIEW_SQL = WAREHOUSE_CTES + "SELECT * FROM best_review"
FACT_SALES_SQL = WAREHOUSE_CTES + "SELECT * FROM fact_sales"

DELIVERY_METRICS_SQL = WAREHOUSE_CTES + """
SELECT order_id,
       date_diff('day', CAST(purchased_at AS DATE), CAST(delivered_at AS DATE)) AS delivery_days,
       date_diff('day', CAST(estimated_at AS DATE), CAST(delivered_at AS DATE)) AS days_late
FROM orders_parsed
"""

LOOKUP_KEYS_SQL = WAREHOUSE_CTES + """
SELECT i.order_id, i.order_item_id, dc.customer_key, dp.product_key, ds.seller_key
FROM order_items i JOIN purchases o ON o.order_id = i.order_id
JOIN dim_customer dc ON dc.customer_id = o.customer_id
JOIN dim_product dp ON dp.product_id = i.product_id
JOIN dim_seller ds ON ds.seller_id = i.seller_id
"""

FACT_DROP_REPORT_SQL = WAREHOUSE_CTES + """
SELECT reason, count(*) AS items FROM (
  SELECT CASE WHEN o.order_id IS NULL THEN 'unknown_order'
              WHEN o.purchased_at IS NULL THEN 'no_purchase_time'
              WHEN o.order_status IS NULL THEN 'no_status'
              WHEN NOT EXISTS (SELECT 1 FROM dim_customer c WHERE c.customer_id = o.customer_id) THEN 'unknown_customer'
              WHEN NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = i.product_id) THEN 'unknown_product'
              WHEN NOT EXISTS (SELECT 1 FROM dim_seller s WHERE s.seller_id = i.seller_id) THEN 'unknown_seller'
              ELSE 'kept' END AS reason
  FROM order_items i LEFT JOIN orders_parsed o ON o.order_id = i.order_id)
GROUP BY reason
"""

# ---------------------------------------------------------------- quality

DQ_ROW_COUNTS_SQL = """
SELECT 'buyers' AS table_name, count(*) AS rows FROM buyers
UNION ALL SELECT 'purchases', count(*) FROM purchases
UNION ALL SELECT 'order_items', count(*) FROM order_items
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'sellers', count(*) FROM sellers
UNION ALL SELECT 'order_payments', count(*) FROM order_payments
UNION ALL SELECT 'order_reviews', count(*) FROM order_reviews
"""

DQ_DUPLICATE_CUSTOMERS_SQL = """
SELECT customer_id, count(*) AS occurrences FROM buyers GROUP BY customer_id HAVING count(*) > 1
"""

DQ_DUPLICATE_PRODUCTS_SQL = """
SELECT product_id, count(*) AS occurrences FROM products GROUP BY product_id HAVING count(*) > 1
"""

DQ_DUPLICATE_ITEMS_SQL = """
SELECT order_id, order_item_id, count(*) AS occurrences FROM order_items
GROUP BY order_id, order_item_id HAVING count(*) > 1
"""

DQ_MISSING_VALUES_SQL = """
SELECT count(*) AS products_without_category FROM products
WHERE product_category_name IS NULL OR trim(product_category_name, ' ') = ''
"""

DQ_ORPHANS_SQL = """
SELECT count(*) AS items_without_product FROM order_items i
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = i.product_id)
"""

DQ_INVALID_AMOUNTS_SQL = """
SELECT count(*) AS invalid_items FROM order_items WHERE price <= 0 OR freight_value < 0
"""

STAGING_PROFILE_SQL = f"""
SELECT 'row_count' AS "check", table_name, rows AS value FROM ({DQ_ROW_COUNTS_SQL})
UNION ALL SELECT 'duplicate_key', 'buyers', count(*) FROM ({DQ_DUPLICATE_CUSTOMERS_SQL})
UNION ALL SELECT 'duplicate_key', 'products', count(*) FROM ({DQ_DUPLICATE_PRODUCTS_SQL})
UNION ALL SELECT 'duplicate_key', 'order_items', count(*) FROM ({DQ_DUPLICATE_ITEMS_SQL})
UNION ALL SELECT 'missing_category', 'products', products_without_category FROM ({DQ_MISSING_VALUES_SQL})
UNION ALL SELECT 'orphan_item', 'order_items', items_without_product FROM ({DQ_ORPHANS_SQL})
UNION ALL SELECT 'invalid_amount', 'order_items', invalid_items FROM ({DQ_INVALID_AMOUNTS_SQL})
"""

DQ_QUALITY_GATE_SQL = f"""
WITH o AS (
  SELECT order_id, customer_id, {_ts('order_purchase_timestamp')} IS NOT NULL AS has_time,
         customer_id IN (SELECT customer_id FROM buyers WHERE customer_id IS NOT NULL) AS has_customer
  FROM purchases),
g AS (
  SELECT i.order_id, i.order_item_id, list_sort(list_filter([
           CASE WHEN i.price IS NULL OR i.freight_value IS NULL OR i.price <= 0
                     OR i.freight_value < 0 THEN 'bad_amount' END,
           CASE WHEN o.order_id IS NOT NULL AND NOT o.has_time THEN 'no_purchase_time' END,
           CASE WHEN o.order_id IS NOT NULL AND NOT coalesce(o.has_customer, false)
                THEN 'unknown_customer' END,
           CASE WHEN o.order_id IS NULL THEN 'unknown_order' END,
           CASE WHEN i.product_id IS NULL OR i.product_id NOT IN (SELECT product_id FROM products
                WHERE product_id IS NOT NULL) THEN 'unknown_product' END,
           CASE WHEN i.seller_id IS NULL OR i.seller_id NOT IN (SELECT seller_id FROM sellers
                WHERE seller_id IS NOT NULL) THEN 'unknown_seller' END], lambda x: x IS NOT NULL)) AS failed_rules
  FROM order_items i LEFT JOIN o ON o.order_id = i.order_id)
SELECT order_id, order_item_id, failed_rules, len(failed_rules) = 0 AS passed FROM g
"""

ORDERS_BY_STATUS_SQL = WAREHOUSE_CTES + f"""
SELECT m.status, count(*) AS orders,
       {_ratio('count(*)', '(SELECT count(*) FROM purchases)', 2, 100)} AS share_pct
FROM purchases p LEFT JOIN status_map m ON m.order_status = p.order_status
GROUP BY m.status
"""

_UNIQUE_RULES = [
    ("dim_date", "date_key"), ("dim_date", "full_date"),
    ("dim_customer", "customer_key"), ("dim_customer", "customer_id"),
    ("dim_seller", "seller_key"), ("dim_seller", "seller_id"),
    ("dim_product", "product_key"), ("dim_product", "product_id"),
    ("dim_order_status", "status_key"), ("dim_order_status", "status"),
    ("dim_payment_type", "payment_key"), ("dim_payment_type", "payment_type"),
    ("fact_sales", "sales_key"), ("fact_sales", "order_id+order_item_id"),
]


def _unique_rule(table: str, cols: str) -> str:
    keys = cols.split("+")
    if cols in ("status", "payment_type"):
        keys = [_fold(cols)]
    key_list = ", ".join(keys)
    any_null = " OR ".join(f"{k} IS NULL" for k in keys)
    return (f"SELECT '{table}:{cols}' AS rule, "
            f"(SELECT count(*) FROM {table} WHERE {any_null}) + "
            f"(SELECT count(*) FROM (SELECT {key_list} FROM {table} WHERE NOT ({any_null}) "
            f"GROUP BY {key_list} HAVING count(*) > 1)) AS violations")


CHECK_UNIQUE_KEYS_SQL = WAREHOUSE_CTES + "\nUNION ALL\n".join(
    _unique_rule(t, c) for t, c in _UNIQUE_RULES)

_FOREIGN_KEYS = [("date_key", "dim_date"), ("customer_key", "dim_customer"),
                 ("product_key", "dim_product"), ("seller_key", "dim_seller"),
                 ("status_key", "dim_order_status"), ("payment_key", "dim_payment_type")]

CHECK_FOREIGN_KEYS_SQL = WAREHOUSE_CTES + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS foreign_key, count(*) AS violations FROM fact_sales f "
    f"WHERE f.{c} IS NOT NULL AND f.{c} NOT IN (SELECT {c} FROM {t})"
    for c, t in _FOREIGN_KEYS)


def _column_contract_sql() -> str:
    from pyspark.sql import types as T

    from starmart.sources.schemas import WAREHOUSE_CONTRACTS, WAREHOUSE_TABLES

    def duck_type(dtype) -> str:
        if isinstance(dtype, T.DecimalType):
            return f"DECIMAL({dtype.precision},{dtype.scale})"
        return {T.IntegerType: "INTEGER", T.LongType: "BIGINT", T.ShortType: "SMALLINT",
                T.ByteType: "TINYINT"}[type(dtype)]

    parts = []
    for table in WAREHOUSE_TABLES:
        for rule in WAREHOUSE_CONTRACTS[table]:
            c = rule.name
            if rule.not_null:
                parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                             f"'not_null' AS rule, count(*) FILTER (WHERE {c} IS NULL) "
                             f"AS violations FROM {table}")
            if isinstance(rule.dtype, T.StringType) and rule.max_length:
                parts.append(f"SELECT '{table}', '{c}', 'max_length', count(*) FILTER "
                             f"(WHERE length({c}) > {rule.max_length}) FROM {table}")
            if isinstance(rule.dtype, T.NumericType):
                parts.append(f"SELECT '{table}', '{c}', 'range', count(*) FILTER "
                             f"(WHERE {c} IS NOT NULL AND try_cast({c} AS "
                             f"{duck_type(rule.dtype)}) IS NULL) FROM {table}")
    return WAREHOUSE_CTES + "\nUNION ALL\n".join(parts)


CHECK_COLUMN_CONTRACT_SQL = _column_contract_sql()


# ---------------------------------------------------------------- analytics

ZIP_GEOLOCATION_SQL = """
SELECT geolocation_zip_code_prefix AS zip_prefix, avg(geolocation_lat) AS lat,
       avg(geolocation_lng) AS lng, count(*) AS points
FROM (SELECT DISTINCT * FROM geolocation
      WHERE geolocation_lat BETWEEN -35 AND 6 AND geolocation_lng BETWEEN -75 AND -33)
GROUP BY 1
"""

DELIVERY_BY_DISTANCE_SQL = WAREHOUSE_CTES + f"""
, loc AS ({ZIP_GEOLOCATION_SQL}),
d AS (
  SELECT f.delivery_days, f.days_late,
         2 * 6371.0 * asin(sqrt(least(1.0,
             pow(sin(radians(sl.lat - cl.lat) / 2), 2)
             + cos(radians(cl.lat)) * cos(radians(sl.lat))
               * pow(sin(radians(sl.lng - cl.lng) / 2), 2)))) AS km
  FROM fact_sales f JOIN dim_customer c USING (customer_key) JOIN dim_seller s USING (seller_key)
  JOIN loc cl ON cl.zip_prefix = c.zip_prefix JOIN loc sl ON sl.zip_prefix = s.zip_prefix
  WHERE f.delivery_days IS NOT NULL)
SELECT CASE WHEN km < 100 THEN '0-100' WHEN km < 500 THEN '100-500'
            WHEN km < 1000 THEN '500-1000' WHEN km < 2000 THEN '1000-2000' ELSE '2000+' END AS band,
       count(*) AS items, avg(km) AS avg_distance_km,
       {_ratio('sum(delivery_days)', 'count(*)', 1)} AS avg_delivery_days,
       {_ratio('count(*) FILTER (WHERE days_late > 0)', 'count(*)', 2, 100)} AS late_pct
FROM d GROUP BY band
"""

CUSTOMER_ADDRESS_HISTORY_SQL = WAREHOUSE_CTES + f"""
, firsts AS (
  SELECT customer_id, min({_ts('order_purchase_timestamp')}) AS t FROM purchases
  WHERE customer_id IS NOT NULL AND {_ts('order_purchase_timestamp')} IS NOT NULL
  GROUP BY customer_id),
addr AS (
  SELECT customer_unique_id AS uid, customer_id, customer_zip_code_prefix AS zip_prefix, customer_city AS city,
         customer_state AS state
  FROM c_buyers WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY customer_unique_id, customer_id
    ORDER BY (zip_prefix IS NULL)::INT + (city IS NULL)::INT + (state IS NULL)::INT,
             zip_prefix NULLS LAST, city NULLS LAST, state NULLS LAST) = 1),
ev AS (SELECT a.*, f.t FROM addr a JOIN firsts f USING (customer_id)),
flagged AS (
  SELECT *, CASE WHEN lag(zip_prefix) OVER w IS NOT DISTINCT FROM zip_prefix
                  AND lag(city) OVER w IS NOT DISTINCT FROM city
                  AND lag(state) OVER w IS NOT DISTINCT FROM state
                  AND lag(customer_id) OVER w IS NOT NULL THEN 0 ELSE 1 END AS is_start
  FROM ev WINDOW w AS (PARTITION BY uid ORDER BY t, customer_id)),
starts AS (
  SELECT uid, zip_prefix, city, state, t,
         row_number() OVER (PARTITION BY uid ORDER BY t, customer_id) AS version,
         lead(t) OVER (PARTITION BY uid ORDER BY t, customer_id) AS valid_to
  FROM flagged WHERE is_start = 1)
SELECT uid AS customer_unique_id, version, zip_prefix, city, state, t AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM starts
"""

APPROX_TOP_PRODUCTS_SQL = WAREHOUSE_CTES + """
SELECT p.product_id, CAST(count(*) AS DOUBLE) AS items_estimate
FROM fact_sales f JOIN dim_product p USING (product_key)
GROUP BY p.product_id HAVING count(*) >= 0.005 * (SELECT count(*) FROM fact_sales)
"""

# Exact distinct people per month, the quantity the estimate targets.
EXACT_DISTINCT_BUYERS_BY_MONTH_SQL = WAREHOUSE_CTES + """
SELECT year, month, CAST(count(DISTINCT customer_unique_id) AS DOUBLE) AS persons_estimate
FROM fd JOIN dim_customer c USING (customer_key) GROUP BY year, month
"""

# Exact quantiles: the value of rank ceil(q * n) per state.
EXACT_DELIVERY_QUANTILES_SQL = WAREHOUSE_CTES + """
, r AS (SELECT state, delivery_days,
               row_number() OVER (PARTITION BY state ORDER BY delivery_days) AS rk,
               count(*) OVER (PARTITION BY state) AS n
        FROM fc WHERE delivery_days IS NOT NULL)
SELECT state, any_value(n) AS items,
       CAST(max(delivery_days) FILTER (WHERE rk = ceil(0.5 * n)) AS INTEGER) AS p50,
       CAST(max(delivery_days) FILTER (WHERE rk = ceil(0.9 * n)) AS INTEGER) AS p90,
       CAST(max(delivery_days) FILTER (WHERE rk = ceil(0.99 * n)) AS INTEGER) AS p99
FROM r GROUP BY state
"""

CUSTOMER_COHORTS_SQL = WAREHOUSE_CTES + f"""
, act AS (SELECT DISTINCT c.customer_unique_id AS uid, year * 12 + month - 1 AS m
          FROM fd JOIN dim_customer c USING (customer_key)),
firsts AS (SELECT uid, min(m) AS cohort FROM act GROUP BY uid),
counted AS (SELECT cohort, m - cohort AS months_after, count(*) AS persons
            FROM act JOIN firsts USING (uid) GROUP BY cohort, m - cohort),
sizes AS (SELECT cohort, persons AS cohort_size FROM counted WHERE months_after = 0)
SELECT cohort // 12 AS cohort_year, cohort % 12 + 1 AS cohort_month, months_after, persons,
       cohort_size, {_ratio('persons', 'cohort_size', 2, 100)} AS retention_pct
FROM counted JOIN sizes USING (cohort)
ORDER BY 1, 2, 3
"""

SELLER_DELIVERY_SLA_SQL = f"""
WITH h AS (SELECT order_id, {_ts('order_delivered_carrier_date')} AS carrier_at FROM purchases),
i AS (SELECT i.seller_id, {_ts('i.shipping_limit_date')} AS limit_at, h.carrier_at
      FROM order_items i JOIN h ON h.order_id = i.order_id)
SELECT seller_id, year(limit_at) AS year, month(limit_at) AS month, count(*) AS items,
       count(*) FILTER (WHERE carrier_at > limit_at) AS late_items,
       {_ratio('count(*) FILTER (WHERE carrier_at > limit_at)', 'count(*)', 2, 100)} AS late_pct
FROM i WHERE carrier_at IS NOT NULL AND limit_at IS NOT NULL
GROUP BY 1, 2, 3
"""

CATEGORY_REVIEW_DRIVERS_SQL = WAREHOUSE_CTES + f"""
SELECT p.category_en, CASE WHEN days_late <= 0 THEN 'on_time' ELSE 'late' END AS delivery,
       count(*) AS items, {_ratio('sum(review_score)', 'count(*)', 2)} AS avg_review
FROM fact_sales JOIN dim_product p USING (product_key)
WHERE review_score IS NOT NULL AND days_late IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""


# ---------------------------------------------------------------- writing runs

STAGING_CLEAN_SQL = """
SELECT 'buyers' AS table_name, 'customer_city' AS column_name,
       count(*) FILTER (WHERE customer_city IS DISTINCT FROM lower(trim(customer_city, ' '))) AS changed
FROM buyers
UNION ALL
SELECT 'sellers', 'seller_city',
       count(*) FILTER (WHERE seller_city IS DISTINCT FROM lower(trim(seller_city, ' ')))
FROM sellers
UNION ALL
SELECT 'products', 'product_category_name',
       count(*) FILTER (WHERE product_category_name IS NOT NULL
                        AND trim(product_category_name, ' ') = '')
FROM products
"""

WAREHOUSE_FULL_REFRESH_SQL = WAREHOUSE_ROW_COUNTS_SQL

WAREHOUSE_ROUNDTRIP_SQL = FACT_SALES_SQL

_STANDARD_REPORTS = {
    "fact_totals": FACT_TOTALS_SQL, "revenue_by_month": REVENUE_BY_MONTH_SQL,
    "top_categories": TOP_CATEGORIES_SQL, "revenue_by_state": REVENUE_BY_STATE_SQL,
    "delivery_by_state": DELIVERY_BY_STATE_SQL, "review_by_lateness": REVIEW_BY_LATENESS_SQL,
    "payment_mix": PAYMENT_MIX_SQL, "top_sellers": TOP_SELLERS_SQL,
    "monthly_growth": MONTHLY_GROWTH_SQL,
}

REPORT_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report_name, (SELECT count(*) FROM ({sql})) AS rows"
    for name, sql in _STANDARD_REPORTS.items())

SELLER_CTES = f"""
WITH
seller_events AS (
  SELECT seller_id, -1 AS change_id, CAST(NULL AS TIMESTAMP) AS moment, false AS gone, seller_zip_code_prefix AS zip_prefix,
         lower(trim(seller_city, ' ')) AS city, seller_state AS state
  FROM (SELECT DISTINCT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM sellers)
  UNION ALL
  SELECT seller_id, change_id, moment, gone, CASE WHEN NOT gone THEN zip END, CASE WHEN NOT gone THEN town END,
         CASE WHEN NOT gone THEN st END
  FROM (SELECT seller_id, change_id, {_ts('changed_at')} AS moment, change_type = 'delete' AS gone,
               seller_zip_code_prefix AS zip, lower(trim(seller_city, ' ')) AS town, seller_state AS st,
               row_number() OVER (PARTITION BY seller_id, {_ts('changed_at')} ORDER BY change_id DESC) AS rn
        FROM seller_changes WHERE {_ts('changed_at')} IS NOT NULL AND change_type IN ('upsert', 'delete'))
  WHERE rn = 1),
seller_flags AS (
  SELECT *, lag(change_id) OVER w IS NULL OR lag(gone) OVER w <> gone OR lag(zip_prefix) OVER w IS DISTINCT FROM zip_prefix
            OR lag(city) OVER w IS DISTINCT FROM city OR lag(state) OVER w IS DISTINCT FROM state AS starts
  FROM seller_events WINDOW w AS (PARTITION BY seller_id ORDER BY moment NULLS FIRST)),
seller_runs AS (
  SELECT *, lead(moment) OVER (PARTITION BY seller_id ORDER BY moment NULLS FIRST) AS valid_to FROM seller_flags WHERE starts),
seller_history AS (
  SELECT seller_id, CAST(row_number() OVER (PARTITION BY seller_id ORDER BY moment NULLS FIRST) AS INTEGER) AS version,
         zip_prefix, city, state, moment AS valid_from, valid_to, valid_to IS NULL AS is_current
  FROM seller_runs WHERE NOT gone)
"""

SELLER_HISTORY_SQL = SELLER_CTES + "SELECT * FROM seller_history"

SELLER_STATE_MISMATCH_SQL = SELLER_CTES + """
, seen AS (
  SELECT prefix, place FROM (
    SELECT geolocation_zip_code_prefix AS prefix, upper(trim(geolocation_state, ' ')) AS place
    FROM (SELECT DISTINCT * FROM geolocation))
  WHERE place <> ''),
located AS (
  SELECT prefix, place FROM (
    SELECT prefix, place, row_number() OVER (PARTITION BY prefix ORDER BY n DESC, place) AS rn
    FROM (SELECT prefix, place, count(*) AS n FROM seen GROUP BY prefix, place)) WHERE rn = 1)
SELECT h.seller_id, h.zip_prefix, h.city, upper(trim(h.state, ' ')) AS stored_state, l.place AS located_state
FROM seller_history h JOIN located l ON l.prefix = h.zip_prefix
WHERE h.is_current AND trim(h.state, ' ') <> '' AND upper(trim(h.state, ' ')) <> l.place
"""

FACT_SELLER_VERSION_SQL = SELLER_CTES + ", " + WAREHOUSE_CTES.split("WITH", 1)[1] + """
SELECT f.order_id, f.order_item_id, s.seller_id, h.version, h.state AS seller_state, f.total_amount
FROM fact_sales f JOIN dim_seller s USING (seller_key)
JOIN orders_parsed o ON o.order_id = f.order_id
LEFT JOIN seller_history h ON h.seller_id = s.seller_id
  AND (h.valid_from IS NULL OR h.valid_from <= o.purchased_at) AND (h.valid_to IS NULL OR h.valid_to > o.purchased_at)
"""

SALES_CUBE_SQL = WAREHOUSE_CTES + """
SELECT d.year, p.category_en, f.state, coalesce(t.payment_type, 'non renseigne') AS payment_type,
       count(*) AS items, count(DISTINCT f.order_id) AS orders, count(DISTINCT f.customer_unique_id) AS customers,
       sum(f.total_amount) AS revenue
FROM fc f JOIN dim_date d USING (date_key) JOIN dim_product p USING (product_key)
LEFT JOIN dim_payment_type t ON t.payment_key = f.payment_key
GROUP BY CUBE (d.year, p.category_en, f.state, coalesce(t.payment_type, 'non renseigne'))
"""

CUSTOMER_RFM_SQL = WAREHOUSE_CTES + """
, persons AS (
  SELECT c.customer_unique_id, max(d.full_date) AS day, count(DISTINCT f.order_id) AS orders, sum(f.total_amount) AS revenue
  FROM fact_sales f JOIN dim_customer c USING (customer_key) JOIN dim_date d USING (date_key)
  GROUP BY c.customer_unique_id),
counts AS (SELECT count(*) AS n FROM persons)
SELECT customer_unique_id, date_diff('day', day, (SELECT max(day) FROM persons)) AS recency_days, orders, revenue,
       CAST(1 + 5 * (rank() OVER (ORDER BY day) - 1) // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // n AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // n AS INTEGER) AS revenue_score
FROM persons, counts
"""

PAYMENT_RECONCILIATION_SQL = """
WITH due AS (SELECT order_id, sum(price + freight_value) AS due FROM order_items GROUP BY order_id),
paid AS (SELECT order_id, sum(payment_value) AS paid FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id)
SELECT coalesce(d.order_id, p.order_id) AS order_id, coalesce(due, 0) AS due, coalesce(paid, 0) AS paid,
       coalesce(paid, 0) - coalesce(due, 0) AS difference,
       CASE WHEN p.order_id IS NULL THEN 'no_payment' WHEN d.order_id IS NULL THEN 'no_items'
            WHEN paid < due THEN 'underpaid' ELSE 'overpaid' END AS issue
FROM due d FULL JOIN paid p ON d.order_id = p.order_id
WHERE d.order_id IS NULL OR p.order_id IS NULL OR paid <> due
"""

PAYMENT_ALLOCATION_SQL = f"""
WITH labels AS ({_label_map('order_payments', 'payment_type', 'label')}),
paid AS (
  SELECT order_id, label AS payment_type, sum({_cents('payment_value')}) AS cents
  FROM (SELECT DISTINCT * FROM order_payments) LEFT JOIN labels USING (payment_type) GROUP BY ALL),
weighed AS (
  SELECT order_id, order_item_id, greatest({_cents('price + freight_value')}, 0) AS w FROM order_items),
adjusted AS (
  SELECT order_id, order_item_id, CASE WHEN sum(w) OVER (PARTITION BY order_id) = 0 THEN 1 ELSE w END AS w FROM weighed),
spans AS (
  SELECT order_id, order_item_id, w, sum(w) OVER (PARTITION BY order_id ORDER BY order_item_id) AS upto,
         sum(w) OVER (PARTITION BY order_id) AS whole
  FROM adjusted)
SELECT order_id, order_item_id, payment_type,
       CAST((cents * upto) // whole - (cents * (upto - w)) // whole AS DECIMAL(22,0)) * 0.01 AS amount
FROM spans JOIN paid USING (order_id)
"""

ORDER_BACKLOG_SQL = f"""
WITH days AS (SELECT CAST(d AS DATE) AS full_date FROM range(DATE '2016-01-01', DATE '2020-01-01', INTERVAL 1 DAY) r(d)),
steps AS (
  SELECT {_fold('order_status')} AS status, {', '.join(
      f"CAST({_ts(source)} AS DATE) AS {name}" for name, source in (
          ('purchased', 'order_purchase_timestamp'), ('approved', 'order_approved_at'),
          ('carrier', 'order_delivered_carrier_date'), ('delivered', 'order_delivered_customer_date'),
          ('estimated', 'order_estimated_delivery_date')))}
  FROM purchases),
open_orders AS (
  SELECT full_date, coalesce(carrier <= full_date, false) AS sent, coalesce(approved <= full_date, false) AS approved,
         coalesce(estimated < full_date, false) AS overdue
  FROM days JOIN steps ON purchased <= full_date AND coalesce(delivered > full_date, true)
  WHERE status IS NULL OR NOT (status IN ('canceled', 'unavailable') OR (status = 'delivered' AND delivered IS NULL)))
SELECT full_date, count(*) FILTER (NOT sent AND NOT approved) AS awaiting_approval,
       count(*) FILTER (NOT sent AND approved) AS awaiting_carrier, count(*) FILTER (sent) AS in_transit,
       count(*) FILTER (o.overdue) AS overdue
FROM days LEFT JOIN open_orders o USING (full_date) GROUP BY full_date
"""

REVIEW_TERMS_SQL = rf"""
WITH texts AS (
  SELECT review_score, concat_ws(chr(10), review_comment_title, review_comment_message) AS text
  FROM (SELECT DISTINCT * FROM order_reviews) WHERE review_score IS NOT NULL),
words AS (
  SELECT review_score, unnest(list_distinct(list_transform(
    regexp_extract_all(text, '\p{{L}}[\p{{L}}\p{{M}}]*'), lambda w: lower(w)))) AS word FROM texts)
SELECT word, count(*) AS reviews, {_ratio('count(*) FILTER (review_score IN (1, 2))', 'count(*)', 2, 100)} AS low_pct
FROM words GROUP BY word
"""


def _places(table: str, prefix: str) -> str:
    return f"""
  SELECT {prefix}_zip_code_prefix AS zip_prefix, nullif(upper(trim({prefix}_state, ' ')), '') AS state,
         nullif(trim(regexp_replace(strip_accents(lower({prefix}_city)), ' +', ' ', 'g'), ' '), '') AS city
  FROM (SELECT DISTINCT * FROM {table}) WHERE {prefix}_zip_code_prefix IS NOT NULL"""


DIM_LOCATION_SQL = f"""
WITH seen AS ({_places('buyers', 'customer')} UNION ALL {_places('sellers', 'seller')}
  UNION ALL {_places('geolocation', 'geolocation')}),
states AS (
  SELECT zip_prefix, state FROM seen WHERE state IS NOT NULL GROUP BY zip_prefix, state
  QUALIFY row_number() OVER (PARTITION BY zip_prefix ORDER BY count(*) DESC, state) = 1),
cities AS (
  SELECT zip_prefix, city FROM seen JOIN states USING (zip_prefix, state) WHERE city IS NOT NULL GROUP BY zip_prefix, city
  QUALIFY row_number() OVER (PARTITION BY zip_prefix ORDER BY count(*) DESC, city) = 1),
points AS (
  SELECT geolocation_zip_code_prefix AS zip_prefix, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
  FROM (SELECT DISTINCT * FROM geolocation)
  WHERE geolocation_lat BETWEEN -35 AND 6 AND geolocation_lng BETWEEN -75 AND -33 GROUP BY ALL),
places AS (
  SELECT * FROM (SELECT DISTINCT zip_prefix FROM seen) LEFT JOIN states USING (zip_prefix)
  LEFT JOIN cities USING (zip_prefix) LEFT JOIN points USING (zip_prefix)),
by_city AS (SELECT state, city, avg(lat) AS lat, avg(lng) AS lng FROM places WHERE lat IS NOT NULL GROUP BY ALL),
by_state AS (SELECT state, avg(lat) AS lat, avg(lng) AS lng FROM places WHERE lat IS NOT NULL GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY p.zip_prefix) AS INTEGER) AS location_key, p.zip_prefix, p.state, p.city,
       coalesce(p.lat, c.lat, s.lat) AS lat, coalesce(p.lng, c.lng, s.lng) AS lng,
       CASE WHEN p.lat IS NOT NULL THEN 'zip' WHEN c.lat IS NOT NULL THEN 'city' WHEN s.lat IS NOT NULL THEN 'state'
            ELSE 'none' END AS located_by
FROM places p LEFT JOIN by_city c ON c.state = p.state AND c.city = p.city LEFT JOIN by_state s ON s.state = p.state
"""
