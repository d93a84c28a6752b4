"""Inputs shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import prepare
from basketry.session import checkpoint_root
from basketry.sources.feeds import Feeds


def feeds(spark: SparkSession, data_dir: str) -> Feeds:
    return Feeds(spark, data_dir)


def silver_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver delivered lines computed from the raw feeds (not written)."""
    f = feeds(spark, data_dir)
    return prepare.clean_orders(f.orders, f.customers, f.items)


def paid(spark: SparkSession, data_dir: str) -> DataFrame:
    f = feeds(spark, data_dir)
    return prepare.paid_lines(f.orders, f.items, f.payments)


def review_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    f = feeds(spark, data_dir)
    return prepare.review_interactions(f.orders, f.items, f.reviews)


def spend_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    f = feeds(spark, data_dir)
    return prepare.spend_interactions(f.orders, f.items, f.reviews)


def translated(spark: SparkSession, data_dir: str) -> DataFrame:
    f = feeds(spark, data_dir)
    return prepare.translate_categories(f.products, f.translation)


def materialized(df: DataFrame) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it from there.

    Jobs that use one intermediate in several branches (index, ratings,
    profiles, segments) then scan its files instead of repeating its joins,
    and a lost executor re-reads them instead of replaying the lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
