"""Customers over time: segments at the time of purchase, returns, and activity in any period.

All operators take silver delivered lines and leave out lines without a customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import days_between
from basketry.functions.stats import exact_sum, latest_before
from basketry.operators.rfm import rfm_bin_scores, segment_scores

#: Log2 of the buckets in a sketch of distinct customers: a standard error of 0.3 percent.
SKETCH_BITS = 16


def customer_orders(silver: DataFrame) -> DataFrame:
    """One row per order of a known customer, with the exact sum of its lines' prices."""
    return silver.where("customer_id is not null").groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_purchase_timestamp").alias("order_purchase_timestamp"),
        exact_sum("price").alias("revenue"))


def segment_at_purchase(silver: DataFrame) -> DataFrame:
    """Every order with the segment that its customer was in just before buying.

    Only orders with an earlier purchase time count; those placed at the same instant
    don't count for each other. Customers without earlier orders are 'New'.
    """
    orders = customer_orders(silver)
    at = ["customer_id", "order_purchase_timestamp"]
    moments = latest_before(orders.groupBy(*at).agg(F.count("*").alias("_orders")), *at, weight="_orders")
    measured = orders.join(moments, at).select(
        "*", F.col("weight_before").alias("earlier_orders"),
        days_between(F.col("latest_before"), F.col("order_purchase_timestamp")).alias("days_since_last"))
    scored = segment_scores(rfm_bin_scores(measured.select(
        "*", F.col("days_since_last").alias("recency"), F.col("earlier_orders").alias("frequency"),
        F.lit(0.0).alias("monetary"))))
    return scored.select(
        "order_id", *at, "earlier_orders", "days_since_last",
        F.when(F.col("earlier_orders") == 0, "New").otherwise(F.col("segment")).alias("segment"), "revenue")


def repurchase_curve(silver: DataFrame) -> DataFrame:
    """The share of new customers who have bought again, by days since their first order.

    A product-limit estimate: customers who have not returned yet count as long as they
    have been watched, up to the latest purchase of all. Only each customer's first two
    orders are looked at, and Spark keeps no more than two of a customer before the shuffle.
    """
    orders = customer_orders(silver)
    by_time = Window.partitionBy("customer_id").orderBy("order_purchase_timestamp", "order_id")
    first_two = orders.withColumn("_place", F.row_number().over(by_time)).where("_place <= 2")
    latest = orders.agg(F.max("order_purchase_timestamp")).scalar()
    waits = first_two.groupBy("customer_id").agg(
        F.min("order_purchase_timestamp").alias("first"), F.max("order_purchase_timestamp").alias("second"),
        (F.count("*") > 1).alias("returned")) \
        .select("returned", days_between(F.col("first"), F.when(F.col("returned"), F.col("second")).otherwise(latest)).alias("days"))
    # One row per number of days from here on.
    counts = waits.groupBy("days").agg(F.count("*").alias("_customers"), F.count_if("returned").alias("returned"))
    longer = Window.orderBy(F.col("days").desc())
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("at_risk", F.sum("_customers").over(longer)).where("returned > 0").select(
        "days", "at_risk", "returned", (1 - F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter)).alias("returned_share"))


def customer_sketches(silver: DataFrame) -> DataFrame:
    """A sketch of the distinct customers of each month and state: bounded in size, and
    sketches of several months can be merged without counting anybody twice."""
    return silver.where("customer_id is not null").groupBy("customer_state", F.col("purchase_yearmonth").alias("month")) \
        .agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"))


def active_customers(sketches: DataFrame) -> DataFrame:
    """Distinct customers of every state in every range of months, from ``customer_sketches``.

    For each first month, the sketches of a state are merged month by month, so a range
    costs one merge whatever its length.
    """
    months = sketches.agg(F.sort_array(F.collect_set("month"))).scalar()
    grid = sketches.select("customer_state").distinct().withColumn("from_month", F.explode(months)) \
        .withColumn("to_month", F.explode(months)).where("from_month <= to_month")
    month = sketches.select(F.col("customer_state").alias("_state"), "month", "customers")
    found = grid.join(month, F.col("customer_state").eqNullSafe(F.col("_state")) & (F.col("to_month") == F.col("month")), "left")
    growing = Window.partitionBy("customer_state", "from_month").orderBy("to_month") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return found.select("customer_state", "from_month", "to_month", F.count("customers").over(growing).alias("_months"),
                        F.hll_union_agg("customers").over(growing).alias("_merged")) \
        .where("_months > 0").select("customer_state", "from_month", "to_month",
                                     F.hll_sketch_estimate("_merged").cast("double").alias("customers"))
