"""Streaming jobs: bronze ingestion, incremental silver lines and the
incremental monthly revenue report.

Each job keys its checkpoint folder by its source and target, so rerunning a
job against the same feeds and tables resumes where it stopped, while a job
over other feeds or another warehouse starts afresh.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession

from basketry.plans.common import feeds
from basketry.session import warehouse_path
from basketry.sources import ingest
from basketry.sources.feeds import FEEDS
from basketry.sources.sinks import save_table
from basketry.streaming import incremental, segments


def _key(*parts: str) -> str:
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def feed_source(data_dir: str, name: str) -> str:
    """Files of one feed below a data folder: ``{name}*.parquet``."""
    return posixpath.join(data_dir, f"{name}*.parquet")


def stream_root(spark: SparkSession, data_dir: str) -> str:
    """Folder of the streaming outputs that belong to one set of feeds."""
    return warehouse_path(spark, "streaming", _key(data_dir))


def stream_progress(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A stream's checkpoint, kept beside the tables it fills: were one lost or replaced
    without the other, files would be appended twice or never."""
    return posixpath.join(stream_root(spark, data_dir), "checkpoints", *parts)


def ingest_feed(spark: SparkSession, data_dir: str, name: str = "orders_dataset") -> DataFrame:
    """Append the feed's unseen files to ``bronze.{name}`` and return the table."""
    source = feed_source(data_dir, name)
    target = posixpath.join(stream_root(spark, data_dir), "bronze", name)
    ck = stream_progress(spark, data_dir, "ingest", name)
    ingest.ingest_feed(spark, name, source, ck, layer="bronze", fmt="parquet", location=target)
    return ingest.bronze_table(spark, name, location=target)


def ingest_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all eight feeds concurrently and report bronze rows per feed."""
    sources = {name: feed_source(data_dir, name) for name in FEEDS}
    targets = posixpath.join(stream_root(spark, data_dir), "bronze_all")
    root = stream_progress(spark, data_dir, "ingest_all")
    return ingest.ingest_all(spark, sources, root, layer="bronze", fmt="parquet", location_root=targets)


def _silver_stream(spark: SparkSession, data_dir: str, name: str) -> str:
    silver_path = posixpath.join(stream_root(spark, data_dir), "silver", name)
    ck = stream_progress(spark, data_dir, "silver", name)
    incremental.run_silver_stream(spark, feed_source(data_dir, "orders_dataset"),
                                  feed_source(data_dir, "order_items_dataset"),
                                  feeds(spark, data_dir).customers, silver_path, ck, fmt="parquet")
    return silver_path


def clean_orders_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the streamed silver delivered lines up to date and return them."""
    return spark.read.parquet(_silver_stream(spark, data_dir, "clean_orders"))


def rfm_segments_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring every customer's RFM measures, scores and segment up to date with newly arrived
    orders and lines, replace ``gold.rfm_current`` and return it."""
    silver_path = _silver_stream(spark, data_dir, "clean_orders")
    state = posixpath.join(stream_root(spark, data_dir), "gold", "rfm_measures")
    segments.run_segment_stream(spark, silver_path, state, stream_progress(spark, data_dir, "rfm_measures"))
    return save_table(segments.current_segments(spark, state), "rfm_current", layer="gold")


def monthly_revenue_streaming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the streamed monthly revenue table up to date and return it."""
    silver_path = _silver_stream(spark, data_dir, "clean_orders")
    result = posixpath.join(stream_root(spark, data_dir), "gold", "monthly_revenue")
    ck = stream_progress(spark, data_dir, "monthly_revenue")
    incremental.run_monthly_revenue_stream(spark, silver_path, result, ck)
    return spark.read.parquet(result).orderBy("purchase_year", "purchase_yearmonth")


# Reference SQL (DuckDB dialect): once all files are processed, a bronze
# table holds its feed unchanged, and the streamed silver lines and monthly
# report equal their batch counterparts.
INGEST_FEED_SQL = "SELECT * FROM orders_dataset"

INGEST_ALL_FEEDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS bronze_rows FROM {name}" for name in FEEDS)
