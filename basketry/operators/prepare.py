"""Joining, cleaning and shaping the raw feeds into order lines and interactions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, DoubleType, StringType

from basketry.functions.calendar import calendar_columns, day_part, parse_export_timestamp

# Text milestone columns of the orders feed, parsed when lines are cleaned.
ORDER_DATE_COLUMNS = [
    "order_approved_at", "order_delivered_carrier_date",
    "order_delivered_customer_date", "order_estimated_delivery_date",
]

# Columns the silver delivered-lines table does not keep.
SILVER_DROPPED = ["order_status", "seller_id", "shipping_limit_date", "customer_zip_code_prefix"]

ORDER_LINE_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp",
    *ORDER_DATE_COLUMNS,
    "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state",
    "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value",
]

SILVER_COLUMNS = [
    "order_id", "customer_id", "order_purchase_timestamp", *ORDER_DATE_COLUMNS,
    "customer_unique_id", "customer_city", "customer_state",
    "order_item_id", "product_id", "price", "freight_value",
    "purchase_year", "purchase_month", "purchase_yearmonth", "purchase_dayofweek", "month_num",
]


def order_lines(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Every order with its customer and its lines; orders without lines or with
    an unknown customer survive with NULLs. Repeated rows multiply."""
    joined = (orders.join(customers, "customer_id", "left")
              .join(items, "order_id", "left"))
    return joined.select(*ORDER_LINE_COLUMNS)


def drop_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove the listed columns; an empty list changes nothing."""
    return df.drop(*columns) if columns else df


def filter_status(df: DataFrame, status: str | None = "delivered", column: str = "order_status",
                  drop: bool = True) -> DataFrame:
    """Keep rows whose status equals ``status`` exactly, then drop the status column.
    With no status configured the frame is returned unchanged."""
    if status is None:
        return df
    kept = df.filter(F.col(column) == F.lit(status))
    return kept.drop(column) if drop else kept


def parse_timestamps(df: DataFrame, columns: Sequence[str] = ORDER_DATE_COLUMNS) -> DataFrame:
    """Parse export-format text dates in place; unparseable text becomes NULL."""
    return df.withColumns({c: parse_export_timestamp(c) for c in columns})


def require_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with NULL (or NaN, for floating columns) in any listed column."""
    if not columns:
        return df
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cond = None
    for c in columns:
        term = F.col(c).isNotNull()
        if isinstance(types[c], (DoubleType, FloatType)):
            term = term & ~F.isnan(F.col(c))
        cond = term if cond is None else cond & term
    return df.filter(cond)


def calendar_features(df: DataFrame, ts: str = "order_purchase_timestamp") -> DataFrame:
    """Add year, month name, yyyyMM text, weekday name and month number of ``ts``."""
    return df.withColumns(calendar_columns(ts))


def clean_orders(orders: DataFrame, customers: DataFrame, items: DataFrame,
                 status: str | None = "delivered") -> DataFrame:
    """Silver delivered order lines.

    Orders left-joined to customers and lines, kept when the status matches
    exactly, milestone dates parsed, rows without purchase time or line
    dropped, calendar fields added. No de-duplication. The NOT NULL filter on
    the line lets the optimizer turn the outer join to lines into an inner one,
    and the status filter reaches the orders scan.
    """
    lines = order_lines(orders, customers, items)
    lines = filter_status(lines, status, drop=False)
    lines = drop_columns(lines, SILVER_DROPPED)
    lines = parse_timestamps(lines)
    lines = require_fields(lines, ["order_purchase_timestamp", "order_item_id"])
    return calendar_features(lines).select(*SILVER_COLUMNS)


def paid_lines(orders: DataFrame, items: DataFrame, payments: DataFrame,
               fan_out: bool = True) -> DataFrame:
    """Orders, lines and payments inner-joined on order_id, any status; each line
    repeats once per payment. Rows without price or purchase time are dropped.

    With ``fan_out=False`` payments only confirm that an order was paid
    (a semi join), so lines are not repeated.
    """
    base = orders.select("order_id", "customer_id", "order_purchase_timestamp") \
        .join(items.select("order_id", "order_item_id", "product_id", "price"), "order_id")
    base = base.filter(F.col("price").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
    if not fan_out:
        return base.join(payments.select("order_id"), "order_id", "left_semi")
    pays = payments.select("order_id", "payment_sequential", "payment_value")
    return base.join(pays, "order_id").select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_item_id", "product_id",
        "price", "payment_sequential", "payment_value")


def interactions(orders: DataFrame, items: DataFrame, reviews: DataFrame,
                 rating: str = "review_score", status: str | None = None,
                 time_name: str = "order_purchase_timestamp",
                 rating_name: str = "review_score") -> DataFrame:
    """Customer-product ratings: each line of an order rated by each review of it.

    ``rating`` is ``review_score`` or ``price``; ``status`` optionally keeps one
    order status. Rows with a NULL in any output column are dropped; repeated
    rows and second reviews multiply.
    """
    kept = orders if status is None else orders.filter(F.col("order_status") == F.lit(status))
    o = kept.select("order_id", "customer_id", "order_purchase_timestamp")
    i = items.select("order_id", "product_id", "price")
    r = reviews.select("order_id", "review_score")
    joined = o.join(i, "order_id").join(r, "order_id")
    out = joined.select(
        "customer_id", "product_id", "order_id",
        F.col("order_purchase_timestamp").alias(time_name),
        F.col(rating).cast("double").alias(rating_name))
    return require_fields(out, out.columns)


def review_interactions(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Interactions rated by review score, any order status."""
    return interactions(orders, items, reviews)


def spend_interactions(orders: DataFrame, items: DataFrame, reviews: DataFrame,
                       status: str = "delivered") -> DataFrame:
    """Interactions of delivered, reviewed purchases rated by the line price."""
    return interactions(orders, items, reviews, rating="price", status=status,
                        time_name="timestamp", rating_name="rating")


TRANSLATED_COLUMNS = [
    "product_id", "product_category_name", "product_category_name_english",
    "product_name_length", "product_description_length", "product_photos_qty",
    "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm",
]


def translate_categories(products: DataFrame, translation: DataFrame,
                         missing: str = "unknown") -> DataFrame:
    """Products with their English category; every NULL text becomes ``missing``.
    A translation listed twice lists its products twice."""
    joined = products.join(translation, "product_category_name", "left").select(*TRANSLATED_COLUMNS)
    text = [f.name for f in joined.schema.fields if isinstance(f.dataType, StringType)]
    return joined.fillna(missing, subset=text)


def sample_rows(df: DataFrame, ratio: float = 0.1, limit: int | None = 5000,
                seed: int = 42) -> DataFrame:
    """Repeatable Bernoulli sample without replacement, then an optional row cap.

    Each row's fate is a hash of its values and the seed, so identical rows
    share it and the sample does not depend on partitioning. The cap keeps the
    rows with the smallest second hash (a distributed top-k).
    """
    cols = [F.col(c) for c in df.columns]
    u = F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1 << 53)) / F.lit(float(1 << 53))
    kept = df.filter(u < F.lit(ratio))
    if limit is None:
        return kept
    order = F.xxhash64(F.lit(seed + 1), *cols)
    return kept.withColumn("_order", order).orderBy("_order").limit(limit).drop("_order")


def cast_columns(silver: DataFrame) -> DataFrame:
    """Report types: line number as text, year and year-month as int, price as double.
    Values that cannot be cast become NULL."""
    return silver.select(
        "order_id",
        F.col("order_item_id").try_cast("string").alias("order_item_id"),
        F.col("purchase_year").try_cast("int").alias("purchase_year"),
        F.col("purchase_yearmonth").try_cast("int").alias("purchase_yearmonth"),
        F.col("price").try_cast("double").alias("price"))


def filter_period(silver: DataFrame, years: Sequence[int] = (2017, 2018),
                  last_month: int = 8) -> DataFrame:
    """Keep the same months of several years for comparison."""
    kept = silver.filter(F.col("purchase_year").isin(*years) & (F.col("month_num") <= last_month))
    return kept.select("order_id", "customer_id", "order_item_id", "order_purchase_timestamp",
                       "price", "purchase_year", "month_num")


def with_day_part(silver: DataFrame, ts: str = "order_purchase_timestamp") -> DataFrame:
    """Label each line with the part of day of its purchase hour."""
    return silver.select("order_id", "order_item_id", ts, day_part(ts).alias("purchase_period"))
