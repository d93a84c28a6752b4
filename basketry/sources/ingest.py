"""Incremental ingestion of raw feeds into bronze tables with Structured Streaming.

Each feed is a file stream with its declared schema, appended unchanged to a
bronze table. The checkpoint records which files were taken, so a rerun adds
only new files and a run stopped midway resumes without loss or repeats.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from basketry.sources.feeds import FEEDS, feed_schema
from basketry.sources.sinks import register_table, table_location


def feed_stream(spark: SparkSession, name: str, source: str, fmt: str = "csv",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the files of one feed (a folder or a glob)."""
    reader = spark.readStream.schema(feed_schema(name)).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def ingest_feed(spark: SparkSession, name: str, source: str, checkpoint_dir: str,
                table: str | None = None, layer: str | None = "bronze", fmt: str = "csv",
                max_files_per_trigger: int | None = None, start_only: bool = False,
                location: str | None = None) -> StreamingQuery:
    """Append the not-yet-seen files of a feed to its bronze table and stop
    once the files present at the start are processed.

    ``checkpoint_dir`` is this feed's own checkpoint folder, and ``location``
    the table's folder (by default below the warehouse). A folder belongs to
    one checkpoint: the sink's log there records the batches it committed.
    """
    location = location or table_location(spark, layer, table or name)
    stream = feed_stream(spark, name, source, fmt, max_files_per_trigger)
    query = (stream.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .queryName(f"ingest_{(table or name)}")
             .start(location))
    if not start_only:
        query.awaitTermination()
        register_table(spark, layer, table or name, location)
    return query


def bronze_table(spark: SparkSession, name: str, layer: str | None = "bronze",
                 location: str | None = None) -> DataFrame:
    """Rows of a bronze table, read through the sink's log of committed files."""
    return spark.read.parquet(location or table_location(spark, layer, name))


def ingest_all(spark: SparkSession, sources: dict[str, str], checkpoint_root: str,
               layer: str | None = "bronze", fmt: str = "csv",
               feeds: Iterable[str] = FEEDS, location_root: str | None = None) -> DataFrame:
    """Ingest every feed concurrently, one stream and checkpoint per feed, wait for
    all of them, and return (table_name, bronze_rows). A failed feed fails the run.
    Table folders lie below ``location_root`` when given, else below the warehouse."""

    def where(name: str) -> str:
        return posixpath.join(location_root, name) if location_root else table_location(spark, layer, name)

    queries = {name: ingest_feed(spark, name, sources[name], posixpath.join(checkpoint_root, name),
                                 layer=layer, fmt=fmt, start_only=True, location=where(name))
               for name in feeds}
    errors = []
    for name, q in queries.items():
        try:
            q.awaitTermination()
        except Exception as exc:
            errors.append((name, exc))
    if errors:
        raise RuntimeError(f"feeds failed: {[n for n, _ in errors]}") from errors[0][1]
    for name in queries:
        register_table(spark, layer, name, where(name))
    counts = [bronze_table(spark, name, layer, where(name)).agg(F.count("*").alias("bronze_rows"))
              .select(F.lit(name).alias("table_name"), "bronze_rows") for name in queries]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
