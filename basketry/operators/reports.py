"""Sales reports over silver delivered lines.

They count lines, as the sales team's reports always have, except where a
report says that it counts orders or customers. Grouping keeps text exactly as
stored; NULL is a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import (DAY_PART_COLUMNS, DAY_PARTS, day_part,
                                         day_part_position, days_between, iso_weekday)


def monthly_trend(silver: DataFrame, skip_first: int = 3) -> DataFrame:
    """Lines per year-month, ascending, without the first ``skip_first`` months present.
    The window runs over the monthly aggregate, one row per month."""
    monthly = silver.groupBy("purchase_yearmonth").agg(F.count("*").alias("count"))
    order = Window.orderBy("purchase_yearmonth")
    return (monthly.withColumn("_pos", F.row_number().over(order))
            .filter(F.col("_pos") > skip_first).drop("_pos")
            .orderBy("purchase_yearmonth"))


def weekday_counts(silver: DataFrame, ts: str = "order_purchase_timestamp") -> DataFrame:
    """Lines per weekday, Monday (1) to Sunday (7)."""
    return (silver.groupBy(iso_weekday(ts).alias("weekday"))
            .agg(F.count("*").alias("count"))
            .select("weekday", F.element_at(
                F.array(*[F.lit(d) for d in ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]]),
                F.col("weekday")).alias("purchase_dayofweek"), "count")
            .orderBy("weekday"))


def day_part_counts(silver: DataFrame, ts: str = "order_purchase_timestamp") -> DataFrame:
    """Lines per part of day, Early Morning first and Late Night last."""
    counts = silver.groupBy(day_part(ts).alias("purchase_period")).agg(F.count("*").alias("count"))
    return counts.select(day_part_position("purchase_period").alias("position"),
                         "purchase_period", "count").orderBy("position")


def day_part_wide(silver: DataFrame, ts: str = "order_purchase_timestamp") -> DataFrame:
    """One row with the line count of each part of day; 0 for an empty part."""
    label = day_part(ts)
    return silver.agg(*[F.count_if(label == F.lit(p)).cast("long").alias(DAY_PART_COLUMNS[p])
                        for p in DAY_PARTS])


def year_over_year(period_lines: DataFrame) -> DataFrame:
    """Lines per (year, month) of lines already restricted to comparable months."""
    return (period_lines.groupBy("purchase_year", "month_num").agg(F.count("*").alias("count"))
            .select("purchase_year", "month_num", _month_name("month_num").alias("purchase_month"), "count")
            .orderBy("purchase_year", "month_num"))


def months_of_year(silver: DataFrame, year: int = 2018, last_month: int = 8) -> DataFrame:
    """Lines per month from January to ``last_month`` of one year."""
    kept = silver.filter((F.col("purchase_year") == year) & (F.col("month_num") <= last_month))
    return (kept.groupBy("month_num").agg(F.count("*").alias("count"))
            .select("month_num", _month_name("month_num").alias("purchase_month"), "count")
            .orderBy("month_num"))


def _month_name(month_num: str):
    names = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
    return F.element_at(F.array(*[F.lit(m) for m in names]), F.col(month_num))


def ranked_groups(silver: DataFrame, key: str, n: int, highest: bool = True,
                  count_name: str = "count", count_col: str | None = None) -> DataFrame:
    """The ``n`` groups of ``key`` with the most (or fewest) lines, ties by key
    ascending with NULL last. ``count_col`` counts its non-NULL values instead
    of rows. Planned as a distributed top-k (TakeOrderedAndProject)."""
    counted = F.count(count_col) if count_col else F.count("*")
    grouped = silver.groupBy(key).agg(counted.alias(count_name))
    first = F.col(count_name).desc() if highest else F.col(count_name).asc()
    return grouped.orderBy(first, F.col(key).asc_nulls_last()).limit(n)


def top_cities(silver: DataFrame, n: int = 10) -> DataFrame:
    return ranked_groups(silver, "customer_city", n, True, "order_count", "order_id")


def bottom_cities(silver: DataFrame, n: int = 20) -> DataFrame:
    return ranked_groups(silver, "customer_city", n, False, "order_count", "order_id")


def top_states(silver: DataFrame, n: int = 5) -> DataFrame:
    return ranked_groups(silver, "customer_state", n, True)


def bottom_states(silver: DataFrame, n: int = 5) -> DataFrame:
    return ranked_groups(silver, "customer_state", n, False)


def monthly_revenue(silver: DataFrame) -> DataFrame:
    """Per (year, year-month): line count, price and freight totals, and per-line ratios."""
    agg = silver.groupBy("purchase_year", "purchase_yearmonth").agg(
        F.count("order_id").alias("order_count"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"))
    return monthly_revenue_ratios(agg)


def monthly_revenue_ratios(agg: DataFrame) -> DataFrame:
    """Add the per-line ratios to monthly totals."""
    return agg.select(
        "purchase_year", "purchase_yearmonth", "order_count", "total_price", "total_freight",
        F.try_divide(F.col("total_price"), F.col("order_count")).alias("price_per_order"),
        F.try_divide(F.col("total_freight"), F.col("order_count")).alias("freight_per_order"),
    ).orderBy("purchase_year", "purchase_yearmonth")


def freight_by_state(silver: DataFrame) -> DataFrame:
    """Total freight per customer state, smallest first."""
    return (silver.groupBy("customer_state").agg(F.sum("freight_value").alias("total_freight"))
            .orderBy(F.col("total_freight").asc_nulls_first(), F.col("customer_state").asc_nulls_last()))


def seller_performance(orders: DataFrame, items: DataFrame, reviews: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller: state, delivered lines, revenue, freight and mean review score.

    Repeated lines count again. A review counts once for each seller with a
    delivered line in its order, however many lines that order has.
    """
    delivered = orders.where("order_status = 'delivered' and order_purchase_timestamp is not null").select("order_id")
    lines = delivered.join(items.select("order_id", "seller_id", "price", "freight_value"), "order_id")
    sales = lines.groupBy("seller_id").agg(
        F.count("*").alias("delivered_lines"), F.sum("price").alias("revenue"), F.sum("freight_value").alias("freight"))
    scores = reviews.groupBy("review_id", "order_id").agg(F.max("review_score").alias("review_score"))
    means = lines.select("order_id", "seller_id").distinct().join(scores, "order_id") \
        .groupBy("seller_id").agg(F.avg("review_score").alias("mean_review_score"))
    states = sellers.select("seller_id", "seller_state")
    return sales.join(states, "seller_id", "left").join(means, "seller_id", "left").select(
        "seller_id", "seller_state", "delivered_lines", "revenue", "freight", "mean_review_score")


def sales_by_month_and_state(silver: DataFrame) -> DataFrame:
    """Lines, distinct orders, distinct customers and revenue per month and state, with
    subtotals per month, per state and over all (``level`` names which a row is).

    Lines are summed up per order first, so that the subtotals, which read their
    input once for each level, read orders instead of lines.
    """
    per_order = silver.groupBy("purchase_yearmonth", "customer_state", "customer_id", "order_id").agg(
        F.count("*").alias("lines"), F.sum("price").alias("revenue"))
    levels = F.array(*[F.lit(name) for name in ("month_state", "month", "state", "all")])
    totals = per_order.cube("purchase_yearmonth", "customer_state").agg(
        F.element_at(levels, F.grouping_id().cast("int") + 1).alias("level"), F.sum("lines").alias("lines"),
        F.count_distinct("order_id").alias("orders"), F.count_distinct("customer_id").alias("customers"),
        F.sum("revenue").alias("revenue"))
    return totals.select("level", "purchase_yearmonth", "customer_state", "lines", "orders", "customers", "revenue",
                         F.try_divide("revenue", "orders").alias("revenue_per_order"))


def delivery_performance(silver: DataFrame, reviews: DataFrame) -> DataFrame:
    """Orders, mean days to delivery and mean review score per customer state, for late,
    punctual and unknown deliveries.

    An order counts once, however many lines or reviews it has; rows that repeat
    an ``order_id`` agree in their dates. A review counts once.
    """
    arrived, due = F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date")
    delivery = F.when(arrived > due, "late").when(arrived <= due, "on_time").otherwise("unknown")
    days = days_between(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date"))
    orders = silver.select("order_id", "customer_state", delivery.alias("delivery"), days.alias("days")) \
        .groupBy("order_id").agg(F.min("customer_state").alias("customer_state"),
                                 F.min("delivery").alias("delivery"), F.min("days").alias("days"))
    scores = reviews.groupBy("order_id", "review_id").agg(F.max("review_score").alias("score")) \
        .groupBy("order_id").agg(F.sum("score").alias("score"), F.count("score").alias("reviews"))
    return orders.join(scores, "order_id", "left").groupBy("customer_state", "delivery").agg(
        F.count("*").alias("orders"), F.avg("days").alias("mean_delivery_days"),
        F.try_divide(F.sum("score"), F.sum("reviews")).alias("mean_review_score"))
