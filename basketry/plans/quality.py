"""Data-quality jobs over the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import quality
from basketry.plans.common import feeds
from basketry.sources.feeds import FEEDS, feed_columns


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_count(feeds(spark, data_dir).items)


def duplicate_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_multiplicity(feeds(spark, data_dir).items)


def null_fraction_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_fraction_wide(feeds(spark, data_dir).orders)


def null_fraction_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_fraction_long(feeds(spark, data_dir).orders)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_counts(feeds(spark, data_dir).reviews)


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, surplus identical rows and per-column NULLs of every feed."""
    f = feeds(spark, data_dir)
    profiles = [quality.profile_table(f[name], name) for name in FEEDS]
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect) of the jobs above, built from the declared
# feed columns.
def _columns(name: str) -> list[str]:
    return feed_columns(name)


def _duplicate_count_sql(table: str) -> str:
    cols = ", ".join(_columns(table))
    return f"""SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_count
FROM (SELECT {cols}, count(*) AS n FROM {table} GROUP BY ALL)"""


def _duplicate_multiplicity_sql(table: str) -> str:
    cols = ", ".join(_columns(table))
    return f"SELECT {cols}, count(*) OVER (PARTITION BY {cols}) AS dup_count FROM {table}"


def _null_fraction_wide_sql(table: str) -> str:
    parts = ", ".join(f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) / nullif(count(*), 0) AS {c}"
                      for c in _columns(table))
    return f"SELECT {parts} FROM {table}"


def _null_fraction_long_sql(table: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", CAST(count(*) FILTER (WHERE {c} IS NULL) AS DOUBLE) "
        f"/ nullif(count(*), 0) AS missing_pct FROM {table}" for c in _columns(table))


def _null_counts_sql(table: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {table}"
        for c in _columns(table))


def _profile_sql(table: str) -> str:
    cols = _columns(table)
    groups = f"(SELECT {', '.join(cols)}, count(*) AS n FROM {table} GROUP BY ALL)"
    return "\nUNION ALL\n".join(
        f"""SELECT '{table}' AS table_name, '{c}' AS column_name,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS duplicate_rows,
  CAST(coalesce(sum(CASE WHEN {c} IS NULL THEN n ELSE 0 END), 0) AS BIGINT) AS null_count,
  CAST(sum(CASE WHEN {c} IS NULL THEN n ELSE 0 END) AS DOUBLE) / nullif(sum(n), 0) AS null_fraction
FROM {groups}""" for c in cols)


DUPLICATE_COUNT_SQL = _duplicate_count_sql("order_items_dataset")
DUPLICATE_MULTIPLICITY_SQL = _duplicate_multiplicity_sql("order_items_dataset")
NULL_FRACTION_WIDE_SQL = _null_fraction_wide_sql("orders_dataset")
NULL_FRACTION_LONG_SQL = _null_fraction_long_sql("orders_dataset")
NULL_COUNTS_SQL = _null_counts_sql("order_reviews_dataset")
DATA_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(t) for t in FEEDS)
