"""RFM measures of every customer, kept current as silver lines arrive.

Customers are dealt into buckets. Each batch of new lines rewrites the buckets of
its customers and leaves the others alone. A bucket holds a row per order, so that an order
whose lines come in several batches counts once, and a row per customer.
A version table names the folder that holds each bucket as of each batch. A batch that is
replayed after a stop starts from the versions before it, so nothing counts twice.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.stats import MONEY
from basketry.operators.rfm import scored_segments, with_recency
from basketry.streaming.incremental import silver_schema

BUCKETS = 256
ORDERS, CUSTOMERS, VERSIONS = "orders", "customers", "versions"


def _versions(spark: SparkSession, state: str, before: int | None = None) -> dict[int, str]:
    """The folder of each bucket as of the last batch, or the last one before batch ``before``."""
    try:
        versions = spark.read.parquet(posixpath.join(state, VERSIONS, "*"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    if before is not None:
        versions = versions.where(F.col("batch") < before)
    latest = versions.groupBy("bucket").agg(F.max_by("folder", F.struct("batch", "folder")).alias("folder"))
    return {row["bucket"]: row["folder"] for row in latest.collect()}  # one row per bucket


def _stored(spark: SparkSession, state: str, table: str, folders: dict[int, str]) -> DataFrame | None:
    paths = [posixpath.join(state, folder, table, f"bucket={bucket}") for bucket, folder in folders.items()]
    return spark.read.parquet(*paths) if paths else None


def fold_lines(lines: DataFrame, batch: int, state: str, buckets: int = BUCKETS) -> None:
    """Add a batch of silver lines to the measures in ``state``."""
    spark = lines.sparkSession
    bucket = F.pmod(F.xxhash64("customer_id"), F.lit(buckets)).cast("int").alias("bucket")
    new = lines.select("customer_id", "order_id", F.col("order_purchase_timestamp").alias("last_purchase"),
                       F.coalesce(F.col("price"), F.lit(0.0)).cast(MONEY).alias("monetary"))
    touched = [row["bucket"] for row in new.select(bucket).distinct().collect()]  # at most ``buckets``
    if not touched:
        return
    before = _versions(spark, state, batch)
    old = _stored(spark, state, ORDERS, {b: before[b] for b in touched if b in before})
    sums = [F.max("last_purchase").alias("last_purchase"), F.sum("monetary").cast(MONEY).alias("monetary")]
    folder = f"run-{uuid.uuid4().hex}"
    orders = (new if old is None else new.unionByName(old)).groupBy("customer_id", "order_id").agg(*sums)
    orders.withColumn("bucket", bucket).repartition("bucket", F.pmod(F.xxhash64("order_id"), F.lit(8))) \
        .write.partitionBy("bucket").parquet(posixpath.join(state, folder, ORDERS))
    written = spark.read.parquet(posixpath.join(state, folder, ORDERS))
    written.groupBy("bucket", "customer_id").agg(F.count("*").alias("frequency"), *sums).repartition("bucket") \
        .write.partitionBy("bucket").parquet(posixpath.join(state, folder, CUSTOMERS))
    spark.createDataFrame([(batch, b, folder) for b in touched], "batch long, bucket int, folder string") \
        .coalesce(1).write.parquet(posixpath.join(state, VERSIONS, folder))


def run_segment_stream(spark: SparkSession, silver_path: str, state: str, checkpoint_dir: str, buckets: int = BUCKETS) -> None:
    """Add the silver lines that ``state`` has not seen, until those present at the start are in."""
    lines = spark.readStream.schema(silver_schema(spark)).parquet(silver_path)
    lines.writeStream.foreachBatch(lambda batch, number: fold_lines(batch, number, state, buckets)) \
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination()


def current_segments(spark: SparkSession, state: str) -> DataFrame:
    """The gold RFM rows of all customers in ``state``: a new latest purchase moves the
    recency of everybody, so all are scored anew, from one row each."""
    measures = _stored(spark, state, CUSTOMERS, _versions(spark, state))
    if measures is None:
        measures = spark.createDataFrame([], f"customer_id string, frequency long, last_purchase timestamp_ntz, monetary {MONEY}")
    measures = measures.select("customer_id", "last_purchase", "frequency", F.col("monetary").cast("double").alias("monetary"))
    return scored_segments(with_recency(measures))
