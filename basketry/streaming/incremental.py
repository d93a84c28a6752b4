"""Streaming silver lines and the streaming monthly revenue report.

New orders and lines are first appended to stored tables, marked with the number
of the run that brought them. One stream over both tables then joins new orders
with the lines that came no later, and new lines with the orders that came
earlier. Each pair meets exactly once in either order of arrival, the stream
itself keeps no state, and a batch joins like any table. The silver sink is a
Parquet file sink whose log makes each joined row appear once across restarts.
The monthly report is a second stream over that sink: a complete-mode aggregate
whose state holds one row per month, rewritten to its table after every batch.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from basketry.operators.prepare import SILVER_COLUMNS, calendar_features, parse_timestamps
from basketry.operators.reports import monthly_revenue_ratios
from basketry.sources.feeds import feed_schema
from basketry.sources.ingest import feed_stream

# The run that brought an order and a line.
ORDER_RUN, LINE_RUN = "order_run", "line_run"


def silver_lines(orders: DataFrame, items: DataFrame, customers: DataFrame, pairs: Column,
                 status: str = "delivered") -> DataFrame:
    """The silver delivered lines of those orders and lines whose runs fulfil ``pairs``;
    one side may be a stream."""
    kept = orders.filter((F.col("order_status") == F.lit(status))
                         & F.col("order_purchase_timestamp").isNotNull()).drop("order_status")
    lines = items.filter(F.col("order_item_id").isNotNull()).drop("seller_id", "shipping_limit_date")
    joined = kept.join(lines, "order_id").where(pairs).join(
        customers.drop("customer_zip_code_prefix"), "customer_id", "left")
    return calendar_features(parse_timestamps(joined)).select(*SILVER_COLUMNS)


def _last_run(spark: SparkSession, path: str, run: str) -> int | None:
    """The greatest run number in a stored table; None if nothing was stored yet."""
    try:
        return spark.read.schema(f"{run} int").parquet(path).agg(F.max(run)).first()[0] or 0
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _append(stream: DataFrame, path: str, checkpoint_dir: str) -> None:
    stream.writeStream.format("parquet").outputMode("append").option("path", path) \
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination()


def run_silver_stream(spark: SparkSession, orders_source: str, items_source: str,
                      customers: DataFrame, silver_path: str, checkpoint_dir: str,
                      fmt: str = "csv", max_files_per_trigger: int | None = None) -> None:
    """Append newly joined silver rows to ``silver_path`` until the files present
    at the start are processed.

    The orders and lines that arrived so far are stored below ``checkpoint_dir``,
    beside the progress of the streams. Nothing is joined before both feeds brought a file.
    """
    feeds = [("orders_dataset", orders_source, ORDER_RUN), ("order_items_dataset", items_source, LINE_RUN)]
    paths = {name: posixpath.join(checkpoint_dir, "arrived", name) for name, _, _ in feeds}
    number = 1 + max(_last_run(spark, paths[name], run) or 0 for name, _, run in feeds)
    for name, source, run in feeds:
        arrivals = feed_stream(spark, name, source, fmt, max_files_per_trigger).withColumn(run, F.lit(number))
        _append(arrivals, paths[name], posixpath.join(checkpoint_dir, "progress", name))
    if any(_last_run(spark, paths[name], run) is None for name, _, run in feeds):
        return
    schemas = [StructType([*feed_schema(name), StructField(run, IntegerType())]) for name, _, run in feeds]
    orders, items = (spark.read.schema(schema).parquet(path) for schema, path in zip(schemas, paths.values()))
    new_orders, new_items = (spark.readStream.schema(schema).parquet(path) for schema, path in zip(schemas, paths.values()))
    joined = silver_lines(new_orders, items, customers, F.col(LINE_RUN) <= F.col(ORDER_RUN)).unionByName(
        silver_lines(orders, new_items, customers, F.col(LINE_RUN) > F.col(ORDER_RUN)))
    _append(joined, silver_path, posixpath.join(checkpoint_dir, "progress", "silver"))


def silver_schema(spark: SparkSession) -> StructType:
    """Schema of the silver delivered-lines rows."""
    orders, items, customers = (spark.createDataFrame([], feed_schema(name))
                                for name in ("orders_dataset", "order_items_dataset", "customers_dataset"))
    return silver_lines(orders, items, customers, F.lit(True)).schema


def run_monthly_revenue_stream(spark: SparkSession, silver_path: str, result_path: str,
                               checkpoint_dir: str, start_only: bool = False) -> StreamingQuery:
    """Keep the Parquet folder ``result_path`` equal to the monthly revenue report
    of all silver rows.

    Late rows of old months update their month because the aggregate has no
    watermark; its state is one row per month. Each batch overwrites the table
    with the complete result, so a replayed batch writes the same rows.
    """
    lines = spark.readStream.schema(silver_schema(spark)).parquet(silver_path)
    agg = lines.groupBy("purchase_year", "purchase_yearmonth").agg(
        F.count("order_id").alias("order_count"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"))

    def write(batch: DataFrame, batch_id: int) -> None:
        monthly_revenue_ratios(batch).write.mode("overwrite").parquet(result_path)

    query = (agg.writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    if not start_only:
        query.awaitTermination()
    return query
