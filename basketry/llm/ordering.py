"""Running totals over a whole table without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import checkpoint_root


def totals_before(frame: DataFrame, order: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` for each measure: its sum over all
    rows that precede a row in ``order``, and over all rows.

    The rows are range-partitioned and checkpointed once, which fixes the range
    each row falls into; every range is summed by itself, and the totals of
    earlier ranges (one row per range) are added. Pass narrow frames: the rows
    are written to the checkpoint folder. Rows that tie in ``order`` come in
    any order among themselves.
    """
    spark = frame.sparkSession
    checkpoint_root(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_last() for c in order]
    ranged = (frame.withColumns({f"_{name}": value.cast("long") for name, value in measures.items()})
              .repartitionByRange(ranges, *keys)
              .withColumn("_range", F.spark_partition_id())
              .checkpoint())
    earlier_rows = Window.partitionBy("_range").orderBy(*keys) \
        .rowsBetween(Window.unboundedPreceding, -1)
    earlier_ranges = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    all_ranges = Window.partitionBy()
    bases = ranged.groupBy("_range").agg(*(F.sum(f"_{name}").alias(f"_{name}") for name in measures))
    bases = bases.select("_range", *(
        column for name in measures for column in (
            F.coalesce(F.sum(f"_{name}").over(earlier_ranges), F.lit(0)).alias(f"_{name}_base"),
            F.sum(f"_{name}").over(all_ranges).alias(f"{name}_total"))))
    inside = ranged.withColumns({
        f"_{name}_inside": F.coalesce(F.sum(f"_{name}").over(earlier_rows), F.lit(0)) for name in measures})
    return inside.join(F.broadcast(bases), "_range").select(
        *frame.columns, *(f"{name}_total" for name in measures),
        *((F.col(f"_{name}_base") + F.col(f"_{name}_inside")).alias(f"{name}_before") for name in measures))
