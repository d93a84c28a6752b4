"""Segmentation jobs: silver lines, gold RFM segments, clusters and their lookup."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import clustering, quality, rfm
from basketry.plans.common import feeds, silver_lines
from basketry.session import run_path
from basketry.sources.sinks import save_table

# Reference SQL of the gold RFM table over silver rows held in a view
# ``silver``; shared by the checks of the segmentation jobs.
RFM_SEGMENTS_FROM_SILVER_SQL = """
WITH m AS (
  SELECT customer_id, max(order_purchase_timestamp) AS last_purchase,
         count(DISTINCT order_id) AS frequency, sum(coalesce(price, 0.0)) AS monetary
  FROM silver GROUP BY customer_id),
a AS (SELECT CAST(max(order_purchase_timestamp) AS DATE) AS anchor FROM silver),
s AS (
  SELECT customer_id, last_purchase,
         CAST(date_diff('day', CAST(last_purchase AS DATE), a.anchor) AS INTEGER) AS recency,
         frequency, coalesce(monetary, 0.0) AS monetary
  FROM m, a),
b AS (
  SELECT *,
    CASE WHEN recency <= 14 THEN 5 WHEN recency <= 30 THEN 4 WHEN recency <= 60 THEN 3
         WHEN recency <= 180 THEN 2 ELSE 1 END AS R_score,
    CASE WHEN frequency <= 1 THEN 1 WHEN frequency <= 2 THEN 2 WHEN frequency <= 4 THEN 3
         WHEN frequency <= 6 THEN 4 ELSE 5 END AS F_score,
    CASE WHEN monetary <= 250 THEN 1 WHEN monetary <= 500 THEN 2 WHEN monetary <= 1000 THEN 3
         WHEN monetary <= 2000 THEN 4 ELSE 5 END AS M_score
  FROM s)
SELECT customer_id, last_purchase, recency, frequency, monetary, R_score, F_score, M_score,
       R_score + F_score + M_score AS RFM_score,
       CASE WHEN R_score >= 4 AND F_score >= 4 THEN 'VIP'
            WHEN R_score >= 3 AND F_score >= 3 THEN 'Loyal'
            WHEN R_score <= 2 THEN 'At Risk' ELSE 'Potential' END AS segment
FROM b
"""

# Reference SQL of the silver delivered lines over the raw feeds.
CLEAN_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, o.order_purchase_timestamp,
  CASE WHEN regexp_full_match(o.order_approved_at, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
       THEN try_strptime(o.order_approved_at, '%Y-%m-%d %H:%M:%S') END AS order_approved_at,
  CASE WHEN regexp_full_match(o.order_delivered_carrier_date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
       THEN try_strptime(o.order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_carrier_date,
  CASE WHEN regexp_full_match(o.order_delivered_customer_date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
       THEN try_strptime(o.order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') END AS order_delivered_customer_date,
  CASE WHEN regexp_full_match(o.order_estimated_delivery_date, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
       THEN try_strptime(o.order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') END AS order_estimated_delivery_date,
  c.customer_unique_id, c.customer_city, c.customer_state,
  i.order_item_id, i.product_id, i.price, i.freight_value,
  CAST(year(o.order_purchase_timestamp) AS INTEGER) AS purchase_year,
  strftime(o.order_purchase_timestamp, '%b') AS purchase_month,
  strftime(o.order_purchase_timestamp, '%Y%m') AS purchase_yearmonth,
  strftime(o.order_purchase_timestamp, '%a') AS purchase_dayofweek,
  CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month_num
FROM orders_dataset o
LEFT JOIN customers_dataset c ON o.customer_id = c.customer_id
LEFT JOIN order_items_dataset i ON o.order_id = i.order_id
WHERE o.order_status = 'delivered'
  AND o.order_purchase_timestamp IS NOT NULL AND i.order_item_id IS NOT NULL
"""

RFM_SEGMENTS_GOLD_SQL = f"WITH silver AS ({CLEAN_ORDERS_SQL}), " + RFM_SEGMENTS_FROM_SILVER_SQL.strip()[len("WITH "):]


def clean_orders_silver(spark: SparkSession, data_dir: str, validation: bool = True) -> DataFrame:
    """Build and replace the silver table ``silver.clean_orders``; its surplus duplicate
    rows and NULL fractions are reported in ``silver.clean_orders_profile``."""
    lines = silver_lines(spark, data_dir)
    written = save_table(lines, "clean_orders", layer="silver")
    if validation:
        save_table(quality.profile_table(written, "clean_orders"), "clean_orders_profile", layer="silver")
    return written


def rfm_segments_gold(spark: SparkSession, data_dir: str, silver: DataFrame | None = None) -> DataFrame:
    """Score every silver customer and overwrite ``gold.rfm``."""
    lines = silver if silver is not None else silver_lines(spark, data_dir)
    return save_table(rfm.rfm_segments(lines), "rfm", layer="gold")


def rfm_as_of(spark: SparkSession, data_dir: str, as_of: date | None = None, **bounds: Sequence[float]) -> DataFrame:
    """Score every silver customer with recency to ``as_of`` (default today) and replace
    ``gold.rfm_as_of``; ``bounds`` set other score bounds."""
    scored = rfm.rfm_segments(silver_lines(spark, data_dir), as_of or date.today(), **bounds)
    return save_table(scored, "rfm_as_of", layer="gold")


def _gold_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_segments(silver_lines(spark, data_dir)).filter(F.col("customer_id").isNotNull())


def rfm_clusters_gold(spark: SparkSession, data_dir: str, gold: DataFrame | None = None,
                      k: int = 5, seed: int = 42) -> DataFrame:
    """Fit scaler and k-means on the gold RFM customers, save the fitted
    pipeline, and overwrite ``gold.clusters`` with the assignments."""
    base = gold if gold is not None else _gold_rfm(spark, data_dir)
    base = base.filter(F.col("customer_id").isNotNull())
    assigned, _ = clustering.fit_rfm_clusters(base, k=k, seed=seed,
                                              model_path=run_path(spark, "models", "rfm_kmeans"))
    out = assigned.select("customer_id", "recency", "frequency", "monetary", "segment", "cluster")
    return save_table(out, "clusters", layer="gold")


def segmentation_entry(spark: SparkSession, data_dir: str, validation: bool = True,
                       clustering_on: bool = True) -> DataFrame:
    """Silver, validation, gold RFM and (optionally) clusters; rows written per table."""
    silver = clean_orders_silver(spark, data_dir, validation=validation)
    gold = rfm_segments_gold(spark, data_dir, silver=silver)
    counts = [("clean_orders", silver.count()), ("rfm", gold.count())]
    if clustering_on:
        clusters = rfm_clusters_gold(spark, data_dir, gold=gold)
        counts.append(("clusters", clusters.count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of the gold RFM measures."""
    return clustering.standardize(_gold_rfm(spark, data_dir))


def kmeans_clusters(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five k-means clusters of the standardized measures, numbered by monetary centre."""
    z = standardize(spark, data_dir)
    cols = ["recency_z", "frequency_z", "monetary_z"]
    assigned, _ = clustering.kmeans_clusters(z, cols, k=k, seed=seed, order_by="monetary_z",
                                             model_path=run_path(spark, "models", "kmeans_z"))
    return assigned.select("customer_id", "cluster", "centre_recency_z", "centre_frequency_z",
                           "centre_monetary_z")


def silhouette_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silhouette of k-means on the standardized measures for k = 2..8."""
    z = standardize(spark, data_dir)
    return clustering.silhouette_sweep(z, ["recency_z", "frequency_z", "monetary_z"])


def segment_lookup_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer to k-means label lookup, written as ``gold.segment_lookup``."""
    clusters = rfm_clusters_gold(spark, data_dir)
    labelled = clustering.label_clusters(clusters).select("customer_id", "label_kmeans")
    return save_table(labelled, "segment_lookup", layer="gold")


def segment_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """VIP / Loyal / Normal from the gold measures."""
    gold = rfm.rfm_segments(silver_lines(spark, data_dir)).select("customer_id", "recency", "frequency")
    return rfm.segment_activity(gold)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_shape(silver_lines(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers are in each RFM segment, and what they are worth."""
    return rfm.segment_summary(rfm.rfm_segments(silver_lines(spark, data_dir)))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How customers move between RFM segments from one month end to the next."""
    return rfm.segment_migration(silver_lines(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set lines and orders that do not reach the silver table aside in
    ``silver.clean_orders_rejected``, with the reason."""
    f = feeds(spark, data_dir)
    return save_table(quality.rejected_lines(f.orders, f.items), "clean_orders_rejected", layer="silver")


# Reference SQL (DuckDB dialect) of the other segmentation jobs.
_GOLD = f"WITH gold AS ({RFM_SEGMENTS_GOLD_SQL})"

SEGMENT_ACTIVITY_SQL = f"""{_GOLD}
SELECT customer_id, recency, frequency,
  CASE WHEN frequency > 1 THEN 'VIP' WHEN recency < 60 THEN 'Loyal' ELSE 'Normal' END AS segment
FROM gold"""

TABLE_SHAPE_SQL = f"SELECT count(*) AS row_count, CAST(19 AS INTEGER) AS column_count FROM ({CLEAN_ORDERS_SQL})"

STANDARDIZE_SQL = f"""{_GOLD},
g AS (SELECT * FROM gold WHERE customer_id IS NOT NULL),
s AS (SELECT avg(recency) AS mr, stddev_samp(recency) AS sr, avg(frequency) AS mf,
        stddev_samp(frequency) AS sf, avg(monetary) AS mm, stddev_samp(monetary) AS sm FROM g)
SELECT customer_id,
  CASE WHEN sr IS NULL OR sr = 0 THEN 0.0 ELSE (recency - mr) / sr END AS recency_z,
  CASE WHEN sf IS NULL OR sf = 0 THEN 0.0 ELSE (frequency - mf) / sf END AS frequency_z,
  CASE WHEN sm IS NULL OR sm = 0 THEN 0.0 ELSE (monetary - mm) / sm END AS monetary_z
FROM g, s"""

SEGMENT_SUMMARY_SQL = f"""{_GOLD}
SELECT segment, count(*) AS customers, sum(monetary) AS monetary_sum, avg(monetary) AS monetary_mean,
  avg(recency) AS recency_mean, avg(frequency) AS frequency_mean
FROM gold GROUP BY segment ORDER BY customers DESC, segment"""

SEGMENTATION_ENTRY_SQL = f"""{_GOLD}
SELECT 'clean_orders' AS table_name, (SELECT count(*) FROM ({CLEAN_ORDERS_SQL})) AS row_count
UNION ALL SELECT 'rfm', (SELECT count(*) FROM gold)
UNION ALL SELECT 'clusters', (SELECT count(*) FROM gold WHERE customer_id IS NOT NULL)"""


SEGMENT_MIGRATION_SQL = f"""
WITH silver AS ({CLEAN_ORDERS_SQL}),
months AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(order_purchase_timestamp)), max(order_purchase_timestamp),
    INTERVAL 1 MONTH)) AS DATE) AS month FROM silver WHERE customer_id IS NOT NULL),
standing AS (
  SELECT month, customer_id, count(DISTINCT order_id) AS f,
    date_diff('day', CAST(max(order_purchase_timestamp) AS DATE), last_day(month)) AS r
  FROM months JOIN silver ON CAST(order_purchase_timestamp AS DATE) <= last_day(month)
  WHERE customer_id IS NOT NULL GROUP BY month, customer_id),
segments AS (
  SELECT month, customer_id, CASE WHEN r <= 30 AND f > 4 THEN 'VIP' WHEN r <= 60 AND f > 2 THEN 'Loyal'
    WHEN r > 60 THEN 'At Risk' ELSE 'Potential' END AS segment FROM standing)
SELECT strftime(t.month, '%Y%m') AS month, coalesce(b.segment, 'New') AS from_segment, t.segment AS to_segment,
  count(*) AS customers
FROM segments t LEFT JOIN segments b ON b.customer_id = t.customer_id AND b.month = t.month - INTERVAL 1 MONTH
GROUP BY ALL"""

REJECTED_LINES_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_status, order_purchase_timestamp AS bought FROM orders_dataset),
i AS (SELECT DISTINCT order_id, order_item_id, price FROM order_items_dataset),
j AS (
  SELECT coalesce(o.order_id, i.order_id) AS order_id, i.order_item_id,
    CASE WHEN o.order_id IS NULL THEN 'unknown_order' WHEN o.order_status <> 'delivered' THEN 'status'
      WHEN o.bought IS NULL THEN 'no_purchase_time' WHEN i.order_id IS NULL THEN 'no_line' END AS reason,
    o.order_status, i.price
  FROM o FULL JOIN i ON o.order_id = i.order_id)
SELECT * FROM j WHERE reason IS NOT NULL"""
