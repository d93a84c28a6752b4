"""Reports on customers over time, from the silver delivered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import affinity, customers
from basketry.plans.common import silver_lines
from basketry.plans.segmentation import CLEAN_ORDERS_SQL
from basketry.sources.sinks import save_table


def segment_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered order with the segment of its customer just before buying."""
    return customers.segment_at_purchase(silver_lines(spark, data_dir))


def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of new customers who have bought again after any number of days."""
    return customers.repurchase_curve(silver_lines(spark, data_dir))


def active_customers_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per state in every range of months, answered from the monthly
    sketches that this job stores in ``gold.customer_sketches``."""
    sketches = customers.customer_sketches(silver_lines(spark, data_dir))
    return customers.active_customers(save_table(sketches, "customer_sketches", layer="gold"))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that the same customers buy, for 'customers also bought' suggestions and bundles."""
    return affinity.product_affinity(silver_lines(spark, data_dir))


# Reference SQL (DuckDB dialect).
_ORDERS = f"""
WITH o AS (
  SELECT order_id, min(customer_id) AS customer_id, min(order_purchase_timestamp) AS bought,
    CAST(sum(CAST(price AS DECIMAL(28, 6))) AS DOUBLE) AS revenue
  FROM ({CLEAN_ORDERS_SQL}) WHERE customer_id IS NOT NULL GROUP BY order_id)"""

SEGMENT_AT_PURCHASE_SQL = f"""{_ORDERS},
m AS (
  SELECT o.order_id, o.customer_id, o.bought, o.revenue, count(e.order_id) AS f,
    CAST(date_diff('day', CAST(max(e.bought) AS DATE), CAST(o.bought AS DATE)) AS INTEGER) AS r
  FROM o LEFT JOIN o e ON e.customer_id = o.customer_id AND e.bought < o.bought
  GROUP BY o.order_id, o.customer_id, o.bought, o.revenue)
SELECT order_id, customer_id, bought AS order_purchase_timestamp, f AS earlier_orders, r AS days_since_last,
  CASE WHEN f = 0 THEN 'New' WHEN r <= 30 AND f > 4 THEN 'VIP' WHEN r <= 60 AND f > 2 THEN 'Loyal'
    WHEN r > 60 THEN 'At Risk' ELSE 'Potential' END AS segment, revenue
FROM m"""

REPURCHASE_CURVE_SQL = f"""{_ORDERS},
n AS (
  SELECT customer_id, CAST(bought AS DATE) AS day, row_number() OVER c AS place, count(*) OVER (PARTITION BY customer_id) AS orders,
    lead(CAST(bought AS DATE)) OVER c AS next FROM o WINDOW c AS (PARTITION BY customer_id ORDER BY bought, order_id)),
w AS (
  SELECT orders > 1 AS back, date_diff('day', day, CASE WHEN orders > 1 THEN next ELSE (SELECT max(day) FROM n) END) AS days
  FROM n WHERE place = 1),
d AS (SELECT days, count(*) AS returned FROM w WHERE back GROUP BY days),
a AS (SELECT d.days, d.returned, count(*) AS at_risk FROM d JOIN w ON w.days >= d.days GROUP BY ALL)
SELECT CAST(days AS INTEGER) AS days, at_risk, returned,
  1 - (SELECT product(1 - b.returned / b.at_risk) FROM a b WHERE b.days <= a.days) AS returned_share
FROM a"""

# The exact numbers that the sketches estimate.
ACTIVE_CUSTOMERS_SQL = f"""
WITH s AS (SELECT DISTINCT customer_state, purchase_yearmonth AS month, customer_id FROM ({CLEAN_ORDERS_SQL})
  WHERE customer_id IS NOT NULL),
m AS (SELECT DISTINCT month FROM s)
SELECT s.customer_state, f.month AS from_month, t.month AS to_month, CAST(count(DISTINCT s.customer_id) AS DOUBLE) AS customers
FROM m f JOIN m t ON f.month <= t.month JOIN s ON s.month BETWEEN f.month AND t.month GROUP BY ALL"""

PRODUCT_AFFINITY_SQL = f"""
WITH s AS (SELECT DISTINCT customer_id, product_id FROM ({CLEAN_ORDERS_SQL}) WHERE customer_id IS NOT NULL),
n AS (SELECT count(DISTINCT customer_id) AS everyone FROM s),
p AS (SELECT product_id, count(*) AS customers FROM s WHERE product_id IS NOT NULL GROUP BY product_id),
b AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers_both
  FROM s a JOIN s b ON a.customer_id = b.customer_id AND a.product_id < b.product_id GROUP BY ALL HAVING count(*) >= 3)
SELECT product_a, product_b, customers_both, a.customers AS customers_a, c.customers AS customers_b,
  customers_both / everyone AS support, customers_both * everyone / (a.customers * c.customers) AS lift
FROM b JOIN p a ON a.product_id = product_a JOIN p c ON c.product_id = product_b CROSS JOIN n"""
