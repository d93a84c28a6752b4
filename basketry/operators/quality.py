"""Data-quality profiles: duplicates, NULL counts and fractions, table shape.

Identity of rows is the real columns compared exactly (NULL equals NULL),
never a hash of their text, so a NULL and the text 'NULL' stay different.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _unpivot(row: DataFrame, name_col: str, value_col: str) -> DataFrame:
    return row.unpivot([], row.columns, name_col, value_col)


def duplicate_count(df: DataFrame) -> DataFrame:
    """One row: surplus identical rows, the sum of (group size - 1); 0 when none."""
    groups = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("duplicate_count"))


def duplicate_multiplicity(df: DataFrame, out: str = "dup_count", chunk: int = 100_000) -> DataFrame:
    """Every row with the number of rows identical to it, itself included.

    Rows are counted per group with a map-side combine, then each group is
    re-expanded in chunks of at most ``chunk`` rows that are spread over the
    cluster, so a group holding a large share of the table never lands in a
    single task.
    """
    cols = df.columns
    groups = df.groupBy(*cols).agg(F.count("*").alias(out))
    chunks = groups.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col(out) - 1) / chunk).cast("long"))))
    spread = chunks.repartition(F.xxhash64(*[F.col(c) for c in cols], F.col("_chunk")))
    size = F.least(F.lit(chunk).cast("long"), F.col(out) - F.col("_chunk") * chunk)
    rows = spread.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), size)))
    return rows.select(*cols, out)


def null_fraction_wide(df: DataFrame) -> DataFrame:
    """One row, one column per input column: its NULL fraction (NaN is not NULL).
    An empty table gives NULL fractions."""
    total = F.count("*")
    return df.agg(*[F.try_divide(F.count_if(F.col(c).isNull()), total).cast("double").alias(c)
                    for c in df.columns])


def null_fraction_long(df: DataFrame) -> DataFrame:
    """The NULL fraction of each column as (column, missing_pct) rows."""
    return _unpivot(null_fraction_wide(df), "column", "missing_pct")


def null_counts(df: DataFrame) -> DataFrame:
    """The NULL count of each column as (column, null_count) rows."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).cast("long").alias(c) for c in df.columns])
    return _unpivot(row, "column", "null_count")


def table_shape(df: DataFrame) -> DataFrame:
    """One row: row count and column count."""
    return df.agg(F.count("*").alias("row_count"), F.lit(len(df.columns)).cast("int").alias("column_count"))


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, surplus identical rows, and per column NULL count and fraction, in one
    shuffle: the table is grouped by all columns once and every figure is
    summed from the groups."""
    cols = df.columns
    groups = df.groupBy(*cols).agg(F.count("*").alias("_n"))
    figures = groups.agg(
        F.sum("_n").alias("_rows"), F.sum(F.col("_n") - 1).alias("_dups"),
        *[F.sum(F.when(F.col(c).isNull(), F.col("_n")).otherwise(0)).alias(f"_null_{i}")
          for i, c in enumerate(cols)])
    stacked = figures.select(
        F.coalesce(F.col("_rows"), F.lit(0)).cast("long").alias("row_count"),
        F.coalesce(F.col("_dups"), F.lit(0)).cast("long").alias("duplicate_rows"),
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     F.coalesce(F.col(f"_null_{i}"), F.lit(0)).cast("long").alias("null_count"))
            for i, c in enumerate(cols)])))
    return stacked.select(
        F.lit(table_name).alias("table_name"), "column_name", "row_count", "duplicate_rows",
        "null_count",
        F.try_divide(F.col("null_count"), F.col("row_count")).cast("double").alias("null_fraction"))


def rejected_lines(orders: DataFrame, items: DataFrame, status: str = "delivered") -> DataFrame:
    """Lines and line-less orders that cleaning leaves out, each once, with the first
    reason that applies: ``unknown_order``, ``status``, ``no_purchase_time`` or ``no_line``.

    Among rows that repeat an order, one that would pass decides.
    """
    fault = F.when(F.col("order_status").eqNullSafe(status), F.when(F.col("order_purchase_timestamp").isNull(), 1).otherwise(0)) \
        .otherwise(2)
    known = orders.groupBy("order_id").agg(F.min(F.struct(fault.alias("fault"), "order_status")).alias("found"))
    lines = items.groupBy("order_id", "order_item_id").agg(F.max("price").alias("price"))
    reason = F.when(F.col("found").isNull(), "unknown_order").when(F.col("found.fault") == 2, "status") \
        .when(F.col("found.fault") == 1, "no_purchase_time").when(F.col("order_item_id").isNull(), "no_line")
    return known.join(lines, "order_id", "full").select(
        "order_id", "order_item_id", reason.alias("reason"), F.col("found.order_status").alias("order_status"), "price") \
        .where(F.col("reason").isNotNull())
