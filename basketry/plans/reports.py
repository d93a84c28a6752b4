"""Sales report jobs over the silver delivered lines, and the line-level views
the reports start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import prepare, reports
from basketry.plans.common import feeds, silver_lines
from basketry.plans.segmentation import CLEAN_ORDERS_SQL


def order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    f = feeds(spark, data_dir)
    return prepare.order_lines(f.orders, f.customers, f.items)


def paid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    f = feeds(spark, data_dir)
    return prepare.paid_lines(f.orders, f.items, f.payments)


def review_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    f = feeds(spark, data_dir)
    return prepare.review_interactions(f.orders, f.items, f.reviews)


def spend_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    f = feeds(spark, data_dir)
    return prepare.spend_interactions(f.orders, f.items, f.reviews)


def translate_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    f = feeds(spark, data_dir)
    return prepare.translate_categories(f.products, f.translation)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.sample_rows(review_interactions(spark, data_dir), ratio=0.1, limit=5000, seed=42)


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.cast_columns(silver_lines(spark, data_dir))


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.filter_period(silver_lines(spark, data_dir))


def day_part(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.with_day_part(silver_lines(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trend(silver_lines(spark, data_dir))


def weekday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekday_counts(silver_lines(spark, data_dir))


def day_part_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.day_part_counts(silver_lines(spark, data_dir))


def day_part_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.day_part_wide(silver_lines(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.year_over_year(prepare.filter_period(silver_lines(spark, data_dir)))


def months_of_year(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    return reports.months_of_year(silver_lines(spark, data_dir), year=year)


def top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_cities(silver_lines(spark, data_dir))


def bottom_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bottom_cities(silver_lines(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_states(silver_lines(spark, data_dir))


def bottom_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.bottom_states(silver_lines(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_revenue(silver_lines(spark, data_dir))


def freight_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.freight_by_state(silver_lines(spark, data_dir))


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines, revenue, freight and mean review score per seller."""
    f = feeds(spark, data_dir)
    return reports.seller_performance(f.orders, f.items, f.reviews, f.sellers)


def sales_by_month_and_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and customers, lines and revenue by month and state, with subtotals."""
    return reports.sales_by_month_and_state(silver_lines(spark, data_dir))


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and punctual deliveries per state: orders, days taken and review scores."""
    return reports.delivery_performance(silver_lines(spark, data_dir), feeds(spark, data_dir).reviews)


# Reference SQL (DuckDB dialect) of the jobs above, over views named like the
# feeds; the checks compare each job with its statement.
_SILVER = f"WITH silver AS ({CLEAN_ORDERS_SQL})"

_DAY_PART_CASE = """CASE WHEN hour(order_purchase_timestamp) < 4 THEN 'Late Night'
  WHEN hour(order_purchase_timestamp) < 8 THEN 'Early Morning'
  WHEN hour(order_purchase_timestamp) < 12 THEN 'Morning'
  WHEN hour(order_purchase_timestamp) < 16 THEN 'Noon'
  WHEN hour(order_purchase_timestamp) < 20 THEN 'Evening' ELSE 'Night' END"""

ORDER_LINES_SQL = """
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp, o.order_approved_at,
  o.order_delivered_carrier_date, o.order_delivered_customer_date, o.order_estimated_delivery_date,
  c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
  i.order_item_id, i.product_id, i.seller_id, i.shipping_limit_date, i.price, i.freight_value
FROM orders_dataset o
LEFT JOIN customers_dataset c ON o.customer_id = c.customer_id
LEFT JOIN order_items_dataset i ON o.order_id = i.order_id
"""

PAID_LINES_SQL = """
SELECT o.order_id, o.customer_id, o.order_purchase_timestamp, i.order_item_id, i.product_id, i.price,
  p.payment_sequential, p.payment_value
FROM orders_dataset o
JOIN order_items_dataset i ON o.order_id = i.order_id
JOIN order_payments_dataset p ON o.order_id = p.order_id
WHERE i.price IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
"""

REVIEW_INTERACTIONS_SQL = """
SELECT o.customer_id, i.product_id, o.order_id, o.order_purchase_timestamp,
  CAST(r.review_score AS DOUBLE) AS review_score
FROM orders_dataset o
JOIN order_items_dataset i ON o.order_id = i.order_id
JOIN order_reviews_dataset r ON o.order_id = r.order_id
WHERE o.customer_id IS NOT NULL AND i.product_id IS NOT NULL AND o.order_id IS NOT NULL
  AND o.order_purchase_timestamp IS NOT NULL AND r.review_score IS NOT NULL
"""

SPEND_INTERACTIONS_SQL = """
SELECT o.customer_id, i.product_id, o.order_id, o.order_purchase_timestamp AS timestamp,
  CAST(i.price AS DOUBLE) AS rating
FROM orders_dataset o
JOIN order_items_dataset i ON o.order_id = i.order_id
JOIN order_reviews_dataset r ON o.order_id = r.order_id
WHERE o.order_status = 'delivered' AND o.customer_id IS NOT NULL AND i.product_id IS NOT NULL
  AND o.order_purchase_timestamp IS NOT NULL AND i.price IS NOT NULL AND NOT isnan(i.price)
"""

TRANSLATE_CATEGORIES_SQL = """
SELECT p.product_id, coalesce(p.product_category_name, 'unknown') AS product_category_name,
  coalesce(t.product_category_name_english, 'unknown') AS product_category_name_english,
  p.product_name_length, p.product_description_length, p.product_photos_qty, p.product_weight_g,
  p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM products_dataset p
LEFT JOIN product_category_name_translation t ON p.product_category_name = t.product_category_name
"""

CAST_COLUMNS_SQL = f"""{_SILVER}
SELECT order_id, CAST(order_item_id AS VARCHAR) AS order_item_id, purchase_year,
  TRY_CAST(purchase_yearmonth AS INTEGER) AS purchase_yearmonth, CAST(price AS DOUBLE) AS price
FROM silver"""

FILTER_PERIOD_SQL = f"""{_SILVER}
SELECT order_id, customer_id, order_item_id, order_purchase_timestamp, price, purchase_year, month_num
FROM silver WHERE purchase_year IN (2017, 2018) AND month_num <= 8"""

DAY_PART_SQL = f"""{_SILVER}
SELECT order_id, order_item_id, order_purchase_timestamp, {_DAY_PART_CASE} AS purchase_period FROM silver"""

MONTHLY_TREND_SQL = f"""{_SILVER},
m AS (SELECT purchase_yearmonth, count(*) AS count FROM silver GROUP BY purchase_yearmonth)
SELECT purchase_yearmonth, count FROM (
  SELECT *, row_number() OVER (ORDER BY purchase_yearmonth) AS pos FROM m) WHERE pos > 3
ORDER BY purchase_yearmonth"""

WEEKDAY_COUNTS_SQL = f"""{_SILVER}
SELECT CAST(isodow(order_purchase_timestamp) AS INTEGER) AS weekday,
  strftime(order_purchase_timestamp, '%a') AS purchase_dayofweek, count(*) AS count
FROM silver GROUP BY 1, 2 ORDER BY weekday"""

DAY_PART_COUNTS_SQL = f"""{_SILVER},
p AS (SELECT {_DAY_PART_CASE} AS purchase_period FROM silver)
SELECT CAST(CASE purchase_period WHEN 'Early Morning' THEN 1 WHEN 'Morning' THEN 2 WHEN 'Noon' THEN 3
  WHEN 'Evening' THEN 4 WHEN 'Night' THEN 5 ELSE 6 END AS INTEGER) AS position,
  purchase_period, count(*) AS count
FROM p GROUP BY purchase_period ORDER BY position"""

DAY_PART_WIDE_SQL = f"""{_SILVER},
p AS (SELECT {_DAY_PART_CASE} AS part FROM silver)
SELECT count(*) FILTER (WHERE part = 'Late Night') AS late_night,
  count(*) FILTER (WHERE part = 'Early Morning') AS early_morning,
  count(*) FILTER (WHERE part = 'Morning') AS morning,
  count(*) FILTER (WHERE part = 'Noon') AS noon,
  count(*) FILTER (WHERE part = 'Evening') AS evening,
  count(*) FILTER (WHERE part = 'Night') AS night
FROM p"""

YEAR_OVER_YEAR_SQL = f"""{_SILVER}
SELECT purchase_year, month_num, first(purchase_month) AS purchase_month, count(*) AS count
FROM silver WHERE purchase_year IN (2017, 2018) AND month_num <= 8
GROUP BY purchase_year, month_num ORDER BY purchase_year, month_num"""

MONTHS_OF_YEAR_SQL = f"""{_SILVER}
SELECT month_num, first(purchase_month) AS purchase_month, count(*) AS count
FROM silver WHERE purchase_year = 2018 AND month_num <= 8
GROUP BY month_num ORDER BY month_num"""


def _ranked_groups_sql(key: str, n: int, desc: bool, name: str, counted: str) -> str:
    direction = "DESC" if desc else "ASC"
    return f"""{_SILVER}
SELECT {key}, count({counted}) AS {name} FROM silver GROUP BY {key}
ORDER BY {name} {direction}, {key} ASC NULLS LAST LIMIT {n}"""


TOP_CITIES_SQL = _ranked_groups_sql("customer_city", 10, True, "order_count", "order_id")
BOTTOM_CITIES_SQL = _ranked_groups_sql("customer_city", 20, False, "order_count", "order_id")
TOP_STATES_SQL = _ranked_groups_sql("customer_state", 5, True, "count", "*")
BOTTOM_STATES_SQL = _ranked_groups_sql("customer_state", 5, False, "count", "*")

MONTHLY_REVENUE_SQL = f"""{_SILVER}
SELECT purchase_year, purchase_yearmonth, count(order_id) AS order_count,
  sum(price) AS total_price, sum(freight_value) AS total_freight,
  sum(price) / nullif(count(order_id), 0) AS price_per_order,
  sum(freight_value) / nullif(count(order_id), 0) AS freight_per_order
FROM silver GROUP BY purchase_year, purchase_yearmonth ORDER BY purchase_year, purchase_yearmonth"""

FREIGHT_BY_STATE_SQL = f"""{_SILVER}
SELECT customer_state, sum(freight_value) AS total_freight FROM silver GROUP BY customer_state
ORDER BY total_freight ASC NULLS FIRST, customer_state ASC NULLS LAST"""

SELLER_PERFORMANCE_SQL = """
WITH lines AS (
  SELECT i.* FROM orders_dataset o JOIN order_items_dataset i ON o.order_id = i.order_id
  WHERE o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL),
scores AS (
  SELECT l.seller_id, avg(r.review_score) AS mean_review_score
  FROM (SELECT DISTINCT seller_id, order_id FROM lines) l
  JOIN (SELECT DISTINCT review_id, order_id, review_score FROM order_reviews_dataset) r ON l.order_id = r.order_id
  GROUP BY l.seller_id)
SELECT l.seller_id, any_value(s.seller_state) AS seller_state, count(*) AS delivered_lines, sum(l.price) AS revenue,
       sum(l.freight_value) AS freight, any_value(c.mean_review_score) AS mean_review_score
FROM lines l LEFT JOIN sellers_dataset s ON l.seller_id = s.seller_id LEFT JOIN scores c ON l.seller_id = c.seller_id
GROUP BY l.seller_id"""


SALES_BY_MONTH_AND_STATE_SQL = f"""{_SILVER}
SELECT CASE grouping(purchase_yearmonth, customer_state)
         WHEN 0 THEN 'month_state' WHEN 1 THEN 'month' WHEN 2 THEN 'state' ELSE 'all' END AS level,
  purchase_yearmonth, customer_state, count(*) AS lines, count(DISTINCT order_id) AS orders,
  count(DISTINCT customer_id) AS customers, sum(price) AS revenue, sum(price) / count(DISTINCT order_id) AS revenue_per_order
FROM silver GROUP BY CUBE (purchase_yearmonth, customer_state)"""

DELIVERY_PERFORMANCE_SQL = f"""{_SILVER},
o AS (
  SELECT DISTINCT order_id, customer_state, CAST(order_purchase_timestamp AS DATE) AS bought,
    CAST(order_delivered_customer_date AS DATE) AS arrived, CAST(order_estimated_delivery_date AS DATE) AS due
  FROM silver),
d AS (SELECT *, CASE WHEN arrived > due THEN 'late' WHEN arrived <= due THEN 'on_time' ELSE 'unknown' END AS delivery FROM o),
r AS (
  SELECT customer_state, delivery, avg(review_score) AS mean_review_score
  FROM d JOIN (SELECT DISTINCT order_id, review_id, review_score FROM order_reviews_dataset) USING (order_id)
  GROUP BY customer_state, delivery)
SELECT d.customer_state, d.delivery, count(*) AS orders, avg(date_diff('day', bought, arrived)) AS mean_delivery_days,
  any_value(r.mean_review_score) AS mean_review_score
FROM d LEFT JOIN r ON d.customer_state IS NOT DISTINCT FROM r.customer_state AND d.delivery = r.delivery
GROUP BY d.customer_state, d.delivery"""
