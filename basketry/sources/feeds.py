"""The eight raw marketplace feeds: declared schemas and batch readers.

Schemas are declared rather than inferred, so that a stream, a CSV export and
a Parquet copy of a feed all yield the same columns and types.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared column names and types of each raw feed, in file order.
FEED_SCHEMAS: dict[str, str] = {
    "orders_dataset": (
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_at string, "
        "order_delivered_carrier_date string, order_delivered_customer_date string, "
        "order_estimated_delivery_date string"),
    "order_items_dataset": (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price double, freight_value double"),
    "order_payments_dataset": (
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value double"),
    "order_reviews_dataset": (
        "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp_ntz, "
        "review_answer_timestamp timestamp_ntz"),
    "customers_dataset": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string"),
    "products_dataset": (
        "product_id string, product_category_name string, product_name_length int, "
        "product_description_length int, product_photos_qty int, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double"),
    "sellers_dataset": (
        "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string"),
    "product_category_name_translation": (
        "product_category_name string, product_category_name_english string"),
}

FEEDS = tuple(FEED_SCHEMAS)


def feed_columns(name: str) -> list[str]:
    """Column names of a feed, in file order (no session needed)."""
    return [part.strip().split(" ")[0] for part in FEED_SCHEMAS[name].split(",")]


def feed_schema(name: str) -> StructType:
    """The declared schema of a feed as a StructType."""
    return StructType.fromDDL(FEED_SCHEMAS[name])


def feed_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of a feed below a data folder: ``{root}/{name}.{fmt}``."""
    return posixpath.join(root, f"{name}.{fmt}")


def read_feed(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Batch-read one feed with its declared schema.

    ``fmt`` is ``parquet`` (a file or folder ``{name}.parquet``) or ``csv``
    (headered text at ``{name}.csv``, as exported by the shop system).
    """
    reader = spark.read.schema(feed_schema(name))
    if fmt == "csv":
        return reader.option("header", True).csv(feed_path(root, name, "csv"))
    return reader.parquet(feed_path(root, name, fmt))


class Feeds:
    """Lazy access to the feeds below one data folder, by attribute or name."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark, self.root, self.fmt = spark, root, fmt

    def __getitem__(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.root, name, self.fmt)

    @property
    def orders(self) -> DataFrame:
        return self["orders_dataset"]

    @property
    def items(self) -> DataFrame:
        return self["order_items_dataset"]

    @property
    def payments(self) -> DataFrame:
        return self["order_payments_dataset"]

    @property
    def reviews(self) -> DataFrame:
        return self["order_reviews_dataset"]

    @property
    def customers(self) -> DataFrame:
        return self["customers_dataset"]

    @property
    def products(self) -> DataFrame:
        return self["products_dataset"]

    @property
    def sellers(self) -> DataFrame:
        return self["sellers_dataset"]

    @property
    def translation(self) -> DataFrame:
        return self["product_category_name_translation"]


def load_tables(spark: SparkSession, names: dict[str, str]) -> dict[str, DataFrame]:
    """Scan catalog tables by logical name: ``{"orders": "bronze.orders", ...}``."""
    return {logical: spark.table(table) for logical, table in names.items()}
