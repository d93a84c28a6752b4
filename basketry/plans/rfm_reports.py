"""RFM report jobs over paid lines (each line once per payment)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import rfm
from basketry.plans.common import materialized, paid

# Reference date of the paid-line recency in the checked reports.
REPORT_AS_OF = date(2018, 11, 1)


def rfm_line_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.rfm_line_measures(paid(spark, data_dir))


def recency_as_of(spark: SparkSession, data_dir: str, as_of: date | None = None) -> DataFrame:
    """Each customer's measures with the days from the last purchase to ``as_of``, by default today."""
    return rfm.recency_as_of(rfm_line_measures(spark, data_dir), as_of)


def rfm_code(spark: SparkSession, data_dir: str, as_of: date | None = REPORT_AS_OF) -> DataFrame:
    coded = rfm.rfm_code(recency_as_of(spark, data_dir, as_of))
    return coded.select("customer_id", "recency", "frequency", "monetary",
                        "R_score", "F_score", "M_score", "RFM_score")


def _customers_once(spark: SparkSession, data_dir: str, coded: bool = True) -> DataFrame:
    """The per-customer measures written once, for reports whose exact
    percentiles and row-level aggregates would otherwise each run the
    paid-lines join."""
    base = rfm_code(spark, data_dir) if coded else recency_as_of(spark, data_dir, REPORT_AS_OF)
    return materialized(base)


def rfm_quartile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = rfm.rfm_quartile_scores(_customers_once(spark, data_dir, coded=False))
    return scored.select("customer_id", "recency", "frequency", "monetary", "recency_score",
                         "frequency_score", "monetary_score", "RFM_Score")


def rfm_quintile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = rfm.rfm_quintile_scores(recency_as_of(spark, data_dir, REPORT_AS_OF))
    return scored.select("customer_id", "recency", "frequency", "monetary", "recency_score",
                         "frequency_score", "monetary_score", "rfm_segment")


def segment_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_grid(rfm_code(spark, data_dir)).select(
        "customer_id", "R_score", "F_score", "Segment_code", "Segment")


def grid_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.grid_count(rfm_code(spark, data_dir))


def grid_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.grid_median(_customers_once(spark, data_dir))


def grid_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.grid_mean(rfm_code(spark, data_dir))


def grid_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.grid_sum(rfm_code(spark, data_dir))


def code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.code_summary(_customers_once(spark, data_dir))


def approx_code_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.code_summary(rfm_code(spark, data_dir), approximate=True)


def segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_profile(rfm.segment_grid(_customers_once(spark, data_dir)))


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_share(segment_profile(spark, data_dir))


def segment_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm.segment_revenue_share(segment_profile(spark, data_dir))


# Reference SQL (DuckDB dialect) of the jobs above. Lower percentiles are
# stated by their definition: the smallest value whose cumulative share of
# the group reaches p.
PAID_LINES_SQL = """
SELECT o.order_id, o.customer_id, o.order_purchase_timestamp, i.order_item_id, i.product_id, i.price,
  p.payment_sequential, p.payment_value
FROM orders_dataset o
JOIN order_items_dataset i ON o.order_id = i.order_id
JOIN order_payments_dataset p ON o.order_id = p.order_id
WHERE i.price IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
"""

RFM_LINE_MEASURES_SQL = f"""
SELECT customer_id, max(order_purchase_timestamp) AS last_purchase, count(*) AS frequency,
  sum(price) AS monetary
FROM ({PAID_LINES_SQL}) GROUP BY customer_id"""

RECENCY_AS_OF_SQL = f"""
SELECT *, CAST(date_diff('day', CAST(last_purchase AS DATE), DATE '2018-11-01') AS INTEGER) AS recency
FROM ({RFM_LINE_MEASURES_SQL})"""

RFM_CODE_SQL = f"""
WITH r AS ({RECENCY_AS_OF_SQL}),
b AS (SELECT customer_id, recency, frequency, monetary,
    CASE WHEN recency <= 14 THEN 5 WHEN recency <= 30 THEN 4 WHEN recency <= 60 THEN 3
         WHEN recency <= 180 THEN 2 ELSE 1 END AS R_score,
    CASE WHEN frequency <= 1 THEN 1 WHEN frequency <= 2 THEN 2 WHEN frequency <= 4 THEN 3
         WHEN frequency <= 6 THEN 4 ELSE 5 END AS F_score,
    CASE WHEN monetary <= 250 THEN 1 WHEN monetary <= 500 THEN 2 WHEN monetary <= 1000 THEN 3
         WHEN monetary <= 2000 THEN 4 ELSE 5 END AS M_score
  FROM r)
SELECT customer_id, recency, frequency, monetary, CAST(R_score AS INTEGER) AS R_score,
  CAST(F_score AS INTEGER) AS F_score, CAST(M_score AS INTEGER) AS M_score,
  CAST(100 * R_score + 10 * F_score + M_score AS INTEGER) AS RFM_score
FROM b"""


def _cuts_sql(measure: str) -> str:
    return f"""(SELECT coalesce(min({measure}) FILTER (WHERE cd >= 0.25), 0) AS q1,
    coalesce(min({measure}) FILTER (WHERE cd >= 0.5), 0) AS q2,
    coalesce(min({measure}) FILTER (WHERE cd >= 0.75), 0) AS q3
  FROM (SELECT {measure}, cume_dist() OVER (ORDER BY {measure}) AS cd FROM r WHERE {measure} IS NOT NULL))"""


RFM_QUARTILE_SCORES_SQL = f"""
WITH r AS ({RECENCY_AS_OF_SQL}),
cr AS {_cuts_sql('recency')}, cf AS {_cuts_sql('frequency')}, cm AS {_cuts_sql('monetary')},
s AS (SELECT r.customer_id, r.recency, r.frequency, r.monetary,
    CASE WHEN recency <= cr.q1 THEN 4 WHEN recency <= cr.q2 THEN 3 WHEN recency <= cr.q3 THEN 2 ELSE 1 END
      AS recency_score,
    CASE WHEN frequency <= cf.q1 THEN 1 WHEN frequency <= cf.q2 THEN 2 WHEN frequency <= cf.q3 THEN 3 ELSE 4 END
      AS frequency_score,
    CASE WHEN monetary <= cm.q1 THEN 1 WHEN monetary <= cm.q2 THEN 2 WHEN monetary <= cm.q3 THEN 3 ELSE 4 END
      AS monetary_score
  FROM r, cr, cf, cm)
SELECT customer_id, recency, frequency, monetary, CAST(recency_score AS INTEGER) AS recency_score,
  CAST(frequency_score AS INTEGER) AS frequency_score, CAST(monetary_score AS INTEGER) AS monetary_score,
  CAST(recency_score + frequency_score + monetary_score AS INTEGER) AS RFM_Score
FROM s"""

_GRID_SEGMENT_CASE = """CASE WHEN F_score IN (4, 5) AND R_score IN (2, 3, 4, 5) THEN 'VIPs'
  WHEN F_score IN (3, 4, 5) AND R_score = 1 THEN 'Good old friends'
  WHEN F_score = 3 AND R_score IN (2, 3, 4, 5) THEN 'Potential loyalists'
  WHEN F_score = 2 THEN 'Need to focus'
  WHEN F_score = 1 AND R_score IN (4, 5) THEN 'New customers'
  WHEN F_score = 1 AND R_score IN (1, 2, 3) THEN 'Hibernating' END"""

SEGMENT_GRID_SQL = f"""
SELECT customer_id, R_score, F_score, CAST(10 * R_score + F_score AS VARCHAR) AS Segment_code,
  {_GRID_SEGMENT_CASE} AS Segment
FROM ({RFM_CODE_SQL})"""

GRID_COUNT_SQL = f"""
SELECT F_score, {', '.join(f'count(*) FILTER (WHERE R_score = {r}) AS r{r}' for r in range(1, 6))}
FROM ({RFM_CODE_SQL}) GROUP BY F_score ORDER BY F_score"""

GRID_SUM_SQL = f"""
SELECT F_score, {', '.join(f'coalesce(sum(monetary) FILTER (WHERE R_score = {r}), 0.0) AS r{r}'
                           for r in range(1, 6))}
FROM ({RFM_CODE_SQL}) GROUP BY F_score ORDER BY F_score"""

GRID_MEAN_SQL = f"""
SELECT F_score, {', '.join(f'coalesce(avg(monetary) FILTER (WHERE R_score = {r}), 0.0) AS r{r}'
                           for r in range(1, 6))}
FROM ({RFM_CODE_SQL}) GROUP BY F_score ORDER BY F_score"""

GRID_MEDIAN_SQL = f"""
WITH c AS ({RFM_CODE_SQL}),
d AS (SELECT F_score, R_score, monetary,
        cume_dist() OVER (PARTITION BY F_score, R_score ORDER BY monetary) AS cd
      FROM c WHERE monetary IS NOT NULL),
m AS (SELECT F_score, R_score, min(monetary) FILTER (WHERE cd >= 0.5) AS med FROM d GROUP BY F_score, R_score)
SELECT f.F_score, {', '.join(f'coalesce(max(med) FILTER (WHERE R_score = {r}), 0.0) AS r{r}'
                             for r in range(1, 6))}
FROM (SELECT DISTINCT F_score FROM c) f LEFT JOIN m ON f.F_score = m.F_score
GROUP BY f.F_score ORDER BY f.F_score"""

CODE_SUMMARY_SQL = f"""
WITH c AS ({RFM_CODE_SQL}),
d AS (SELECT RFM_score, monetary, cume_dist() OVER (PARTITION BY RFM_score ORDER BY monetary) AS cd
      FROM c WHERE monetary IS NOT NULL),
m AS (SELECT RFM_score, min(monetary) FILTER (WHERE cd >= 0.5) AS monetary_median FROM d GROUP BY RFM_score)
SELECT a.RFM_score, a.count, a.monetary_sum, a.monetary_mean, m.monetary_median
FROM (SELECT RFM_score, count(*) AS count, sum(monetary) AS monetary_sum, avg(monetary) AS monetary_mean
      FROM c GROUP BY RFM_score) a
LEFT JOIN m ON a.RFM_score = m.RFM_score ORDER BY a.RFM_score"""


def _segment_median_sql(measure: str) -> str:
    return f"""(SELECT Segment, CAST(trunc(min({measure}) FILTER (WHERE cd >= 0.5)) AS BIGINT) AS {measure}_median
  FROM (SELECT Segment, {measure}, cume_dist() OVER (PARTITION BY Segment ORDER BY {measure}) AS cd
        FROM g WHERE {measure} IS NOT NULL) GROUP BY Segment)"""


SEGMENT_PROFILE_SQL = f"""
WITH c AS ({RFM_CODE_SQL}),
g AS (SELECT c.*, {_GRID_SEGMENT_CASE} AS Segment FROM c),
a AS (SELECT Segment, CAST(round(avg(recency)) AS BIGINT) AS recency_mean,
        CAST(round(avg(frequency)) AS BIGINT) AS frequency_mean,
        CAST(round(avg(monetary)) AS BIGINT) AS monetary_mean,
        CAST(round(sum(monetary)) AS BIGINT) AS monetary_sum, count(monetary) AS count
      FROM g GROUP BY Segment),
mr AS {_segment_median_sql('recency')}, mf AS {_segment_median_sql('frequency')},
mm AS {_segment_median_sql('monetary')}
SELECT a.Segment, recency_mean, recency_median, frequency_mean, frequency_median, monetary_mean,
  monetary_median, monetary_sum, count
FROM a LEFT JOIN mr ON a.Segment IS NOT DISTINCT FROM mr.Segment
LEFT JOIN mf ON a.Segment IS NOT DISTINCT FROM mf.Segment
LEFT JOIN mm ON a.Segment IS NOT DISTINCT FROM mm.Segment
ORDER BY a.Segment"""

SEGMENT_SHARE_SQL = f"""
SELECT Segment, count AS customer_count,
  CAST(round(count * 100.0 / sum(count) OVER ()) AS DOUBLE) AS percentage, Segment = 'VIPs' AS is_vip
FROM ({SEGMENT_PROFILE_SQL}) ORDER BY customer_count, Segment"""

SEGMENT_REVENUE_SHARE_SQL = f"""
SELECT Segment, monetary_sum,
  CAST(floor(monetary_sum * 100.0 / sum(monetary_sum) OVER ()) AS BIGINT) AS percentage
FROM ({SEGMENT_PROFILE_SQL}) ORDER BY monetary_sum, Segment"""
