"""Refreshing all layers and the incremental gold segments, with files that arrive in
between and runs that stop midway. Files are cut from the small test tables."""

import os

import pytest
from pyspark.sql import functions as F

from basketry.operators import rfm
from basketry.operators.prepare import clean_orders
from basketry.plans import refresh, segmentation, streams
from basketry.sources.feeds import FEEDS, read_feed
from basketry.sources.sinks import save_table
from compare import duckdb_over, same_rows

GROWING = ("orders_dataset", "order_items_dataset", "order_payments_dataset", "order_reviews_dataset")


def land(spark, data_dir, landing, part):
    """Half of the growing feeds' orders, and the catalogs with the first half."""
    for name in FEEDS:
        rows = read_feed(spark, data_dir, name)
        if name in GROWING:
            # Lines and reviews of an order can come earlier or later than the order.
            rows = rows.where(F.pmod(F.xxhash64("order_id", F.lit(name)), F.lit(2)) == part)
        elif part:
            continue
        rows.coalesce(1).write.parquet(os.path.join(landing, f"{name}-{part}.parquet"))


def layers(spark, landing):
    return {(r.layer, r.table_name): r.row_count for r in refresh.refresh_all_layers(spark, landing).collect()}


def test_refresh_in_parts_equals_one_run(spark, data_root, scratch, monkeypatch):
    data_dir = f"{data_root}/odd"
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    land(spark, data_dir, landing, 0)
    first = layers(spark, landing)
    assert len(first) == 12
    versions = [refresh.table_version(spark, s.layer, s.name) for s in refresh.STAGES]
    assert layers(spark, landing) == first  # nothing new: all tables stay as they are
    assert versions == [refresh.table_version(spark, s.layer, s.name) for s in refresh.STAGES]

    land(spark, data_dir, landing, 1)
    save, saved = refresh.save_table, []

    def stop_after_silver(df, name, layer):
        if saved:
            raise InterruptedError
        saved.append(name)
        return save(df, name, layer=layer)
    monkeypatch.setattr(refresh, "save_table", stop_after_silver)
    with pytest.raises(InterruptedError):
        refresh.refresh_all_layers(spark, landing)
    monkeypatch.setattr(refresh, "save_table", save)
    silver = refresh.table_version(spark, "silver", "clean_orders")
    found = layers(spark, landing)
    assert silver == refresh.table_version(spark, "silver", "clean_orders")

    con = duckdb_over(data_dir)
    assert found == {(layer, name): rows for layer, name, rows in con.sql(refresh.REFRESH_ALL_LAYERS_SQL).fetchall()}
    ok, diffs = same_rows(spark.table("gold.rfm").collect(), con.sql(segmentation.RFM_SEGMENTS_GOLD_SQL).fetchall())
    assert ok, diffs


def test_stray_files_of_a_stopped_stream_are_not_read(spark, data_root, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    land(spark, f"{data_root}/odd", landing, 0)
    before = layers(spark, landing)
    table = refresh.table_version(spark, "bronze", "orders_dataset").removeprefix("file:")
    read_feed(spark, f"{data_root}/odd", "orders_dataset").coalesce(1).write.parquet(os.path.join(scratch, "stray"))
    stray = next(f for f in os.listdir(os.path.join(scratch, "stray")) if f.endswith(".parquet"))
    os.link(os.path.join(scratch, "stray", stray), os.path.join(table, "part-of-a-lost-batch.parquet"))
    spark.sql("REFRESH TABLE bronze.orders_dataset")
    assert spark.table("bronze.orders_dataset").count() == before["bronze", "orders_dataset"]


def test_catalog_follows_new_columns_and_partitions(spark):
    rows = spark.range(10).withColumn("part", F.col("id") % 3)
    save_table(rows.select("id"), "changing", layer="silver")
    save_table(rows.withColumn("more", F.lit("x")), "changing", layer="silver")
    assert spark.table("silver.changing").columns == ["id", "part", "more"]
    for _ in range(2):
        save_table(rows, "changing", layer="silver", partition_by=["part"])
        assert spark.table("silver.changing").where("part = 1").count() == 3
    save_table(rows.limit(4), "changing", layer="silver")
    assert spark.table("silver.changing").count() == 4


def test_incremental_segments_equal_the_batch_job(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for part in (0, 1):
        land(spark, data_dir, landing, part)
        for name in ("customers_dataset",) if not part else ():
            read_feed(spark, data_dir, name).write.parquet(os.path.join(landing, f"{name}.parquet"))
        for _ in range(2):
            found = streams.rfm_segments_incremental(spark, landing)
            orders, items = (spark.read.parquet(os.path.join(landing, f"{name}-*.parquet"))
                             for name in ("orders_dataset", "order_items_dataset"))
            batch = rfm.rfm_segments(clean_orders(orders, read_feed(spark, data_dir, "customers_dataset"), items))
            ok, diffs = same_rows(found.collect(), batch.collect())
            assert ok, diffs
