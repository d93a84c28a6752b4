"""Order statistics that stay distributed.

A global ``row_number()`` or running sum without ``partitionBy`` pulls every row
into one task. The helpers here range-partition the rows instead, number them
inside each partition, and add the totals of earlier partitions, so the work
is spread over the cluster and only one small row per partition (and group)
is combined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import checkpoint_root


#: Money while it is summed: floating-point sums depend on the order of their rows.
MONEY = "decimal(38,6)"


def exact_sum(amount: str) -> Column:
    """The sum of an amount of money, free of rounding errors; NULL if all amounts are."""
    return F.sum(F.col(amount).cast("decimal(28,6)")).cast("double")


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column | None:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def running_total(df: DataFrame, order_by: Sequence[Column], weight: str | None = None,
                  group_cols: Sequence[str] = (), out: str = "running",
                  partitions: int | None = None) -> DataFrame:
    """Add ``out``: the total ``weight`` (1 per row by default) of all rows up to and
    including this one, in ``order_by`` order within ``group_cols``.

    Rows must be unique in (group_cols, order_by). The sorted rows are
    checkpointed once to the shared checkpoint folder so that the partition
    each row falls into is fixed for both passes over it.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = (F.col(weight) if weight else F.lit(1)).cast("long")
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order_by)
    ranged = (df.withColumn("_w", w).repartitionByRange(n, *keys)
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    local = Window.partitionBy("_part", *group_cols).orderBy(*order_by) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_local = ranged.withColumn("_local", F.sum("_w").over(local))
    # One row per (partition, group): its weight, the weight of earlier
    # partitions, and the group's total. Bounded by partitions x groups.
    before = Window.partitionBy(*group_cols).orderBy("_part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group_cols)
    offsets = (ranged.groupBy("_part", *group_cols).agg(F.sum("_w").alias("_pw"))
               .withColumn("_offset", F.coalesce(F.sum("_pw").over(before), F.lit(0)))
               .withColumn("_group_total", F.sum("_pw").over(whole))
               .drop("_pw"))
    offsets = F.broadcast(offsets)
    cond = with_local["_part"] == offsets["_part"]
    if group_cols:
        cond = cond & _null_safe_on(with_local, offsets, group_cols)
    joined = with_local.join(offsets, cond, "inner")
    keep = [with_local[c] for c in df.columns]
    return joined.select(*keep, (offsets["_offset"] + with_local["_local"]).alias(out),
                         offsets["_group_total"].alias(f"{out}_total"))


def latest_before(df: DataFrame, group: str, order: str, weight: str) -> DataFrame:
    """Add ``weight_before`` and ``latest_before``: the total ``weight`` of the group's rows that
    come earlier in ``order``, and the latest ``order`` among them.

    Rows must be unique in (group, order). Groups may hold any share of the rows: they are
    cut where ranges of rows end. Only the groups that a range begins in the middle of
    need anything from earlier ranges, at most one for each range.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(ranges, group, order).withColumn("_range", F.spark_partition_id()).checkpoint()

    def earlier(*keys: str, by: str):
        return Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)

    inside, across = earlier("_range", group, by=order), earlier(group, by="_range")
    carried = ranged.groupBy("_range", group).agg(F.sum(weight).alias("_w"), F.max(order).alias("_o")).select(
        "_range", group, F.sum("_w").over(across).alias("_weight"), F.max("_o").over(across).alias("_latest")) \
        .where("_latest is not null")
    found = ranged.withColumns({"_w": F.sum(weight).over(inside), "_o": F.max(order).over(inside)}) \
        .join(F.broadcast(carried), ["_range", group], "left")
    return found.select(
        *(F.col(c) for c in df.columns),
        (F.coalesce("_w", F.lit(0)) + F.coalesce("_weight", F.lit(0))).alias("weight_before"),
        F.coalesce("_o", "_latest").alias("latest_before"))


def dense_index(counts: DataFrame, id_col: str, count_col: str, out: str = "idx",
                group_cols: Sequence[str] = ()) -> DataFrame:
    """Number distinct ids 0..n-1 by count descending, ties by id ascending,
    separately within each group of ``group_cols``."""
    ranked = running_total(counts, [F.col(count_col).desc(), F.col(id_col).asc()], out="_rank",
                           group_cols=group_cols)
    return ranked.withColumn(out, (F.col("_rank") - 1).cast("int")).drop("_rank", "_rank_total")


def exact_percentiles(df: DataFrame, value_col: str, probs: dict[str, float],
                      group_cols: Sequence[str] = ()) -> DataFrame:
    """Exact lower percentiles per group: for each name -> p, the smallest value v
    with at least p * n of the group's n non-NULL values <= v.

    Values are first counted per distinct value (a distributed aggregate), so
    a group holding a third of all rows costs one row per distinct value.
    """
    v = F.col(value_col)
    counts = df.filter(v.isNotNull()).groupBy(*group_cols, value_col).agg(F.count("*").alias("_n"))
    ranked = running_total(counts, [v.asc()], weight="_n", group_cols=group_cols, out="_cum")
    aggs = [F.min(F.when(F.col("_cum") >= F.lit(p) * F.col("_cum_total"), v)).alias(name)
            for name, p in probs.items()]
    return ranked.groupBy(*group_cols).agg(*aggs)


def lower_median(df: DataFrame, value_col: str, group_cols: Sequence[str], out: str) -> DataFrame:
    """Exact lower median per group: the smallest m with at least half the values <= m."""
    return exact_percentiles(df, value_col, {out: 0.5}, group_cols)
