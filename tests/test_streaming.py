"""Restartable ingestion and incremental silver lines on small files written by the tests."""

import os

from pyspark.sql import functions as F

from basketry.operators.prepare import clean_orders
from basketry.operators.reports import monthly_revenue
from basketry.sources import ingest
from basketry.sources.feeds import feed_schema
from basketry.streaming import incremental
from compare import same_rows

def _orders(spark, rows):
    return spark.createDataFrame(rows, feed_schema("orders_dataset"))


def _order(oid, cust, status="delivered", day=1, hour=10):
    from datetime import datetime
    return (oid, cust, status, datetime(2018, 1, day, hour, 0), "2018-01-02 00:00:00", None, None,
            "2018-01-20 00:00:00")


def test_ingest_appends_each_file_once(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    ck, where = os.path.join(scratch, "ck"), os.path.join(scratch, "bronze_orders")
    first = _orders(spark, [_order("o1", "c1"), _order("o1", "c1")])
    first.toPandas().to_csv(os.path.join(landing, "part1.csv"), index=False)
    ingest.ingest_feed(spark, "orders_dataset", landing, ck, layer=None, table="t_orders", location=where)
    assert ingest.bronze_table(spark, "t_orders", None, where).count() == 2
    ingest.ingest_feed(spark, "orders_dataset", landing, ck, layer=None, table="t_orders", location=where)
    assert ingest.bronze_table(spark, "t_orders", None, where).count() == 2
    _orders(spark, [_order("o2", "c2"), _order("o3", "c3")]).toPandas().to_csv(
        os.path.join(landing, "part2.csv"), index=False)
    ingest.ingest_feed(spark, "orders_dataset", landing, ck, layer=None, table="t_orders", location=where)
    got = ingest.bronze_table(spark, "t_orders", None, where)
    assert got.count() == 4
    assert got.filter(F.col("order_id") == "o1").count() == 2


def test_ingest_resumes_after_a_stop(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for i in range(4):
        _orders(spark, [_order(f"o{i}", "c")]).toPandas().to_csv(os.path.join(landing, f"f{i}.csv"), index=False)
    ck, where = os.path.join(scratch, "ck"), os.path.join(scratch, "bronze")
    q = ingest.ingest_feed(spark, "orders_dataset", landing, ck, layer=None, table="t_resume",
                           location=where, max_files_per_trigger=1, start_only=True)
    q.stop()
    ingest.ingest_feed(spark, "orders_dataset", landing, ck, layer=None, table="t_resume", location=where)
    got = sorted(r[0] for r in ingest.bronze_table(spark, "t_resume", None, where).select("order_id").collect())
    assert got == ["o0", "o1", "o2", "o3"]


def test_incremental_silver_joins_late_lines_and_matches_batch(spark, scratch):
    from datetime import datetime
    orders_dir, items_dir = os.path.join(scratch, "orders"), os.path.join(scratch, "items")
    os.makedirs(orders_dir)
    os.makedirs(items_dir)
    items_schema = feed_schema("order_items_dataset")
    cust = spark.createDataFrame([("c1", "u1", "01000", "city", "SP")], feed_schema("customers_dataset"))
    o1 = [_order("o1", "c1"), _order("o2", "c1", "shipped"), _order("o3", "c9", day=3)]
    i1 = [("o1", 1, "p1", "s1", datetime(2018, 1, 5), 10.0, 1.0)]
    _orders(spark, o1).toPandas().to_csv(os.path.join(orders_dir, "a.csv"), index=False)
    spark.createDataFrame(i1, items_schema).toPandas().to_csv(os.path.join(items_dir, "a.csv"), index=False)
    silver, ck = os.path.join(scratch, "silver"), os.path.join(scratch, "ck")
    incremental.run_silver_stream(spark, orders_dir, items_dir, cust, silver, ck)
    assert spark.read.parquet(silver).count() == 1
    # lines of o3 arrive after the order, and an order arrives after its lines
    i2 = [("o3", 1, "p2", "s1", datetime(2018, 1, 5), 5.0, 0.5), ("o4", 1, "p2", "s1", datetime(2018, 1, 5), 7.0, 0.5)]
    spark.createDataFrame(i2, items_schema).toPandas().to_csv(os.path.join(items_dir, "b.csv"), index=False)
    incremental.run_silver_stream(spark, orders_dir, items_dir, cust, silver, ck)
    assert spark.read.parquet(silver).count() == 2
    _orders(spark, [_order("o4", "c1", day=2, hour=23)]).toPandas().to_csv(
        os.path.join(orders_dir, "b.csv"), index=False)
    incremental.run_silver_stream(spark, orders_dir, items_dir, cust, silver, ck)
    incremental.run_silver_stream(spark, orders_dir, items_dir, cust, silver, ck)
    streamed = spark.read.parquet(silver)
    batch_orders = spark.read.schema(feed_schema("orders_dataset")).option("header", True).csv(orders_dir)
    batch_items = spark.read.schema(items_schema).option("header", True).csv(items_dir)
    batch = clean_orders(batch_orders, cust, batch_items)
    ok, diffs = same_rows(streamed.collect(), batch.collect())
    assert ok, diffs
    assert streamed.count() == 3

    result, ck2 = os.path.join(scratch, "monthly"), os.path.join(scratch, "ck2")
    incremental.run_monthly_revenue_stream(spark, silver, result, ck2)
    incremental.run_monthly_revenue_stream(spark, silver, result, ck2)
    ok, diffs = same_rows(spark.read.parquet(result).collect(), monthly_revenue(batch).collect())
    assert ok, diffs


def test_incremental_silver_resumes_between_its_steps(spark, scratch, monkeypatch):
    """A run that stops after storing orders, or before joining, loses and repeats nothing."""
    from datetime import datetime
    folders = [os.path.join(scratch, name) for name in ("orders", "items")]
    for folder in folders:
        os.makedirs(folder)
    cust = spark.createDataFrame([("c1", "u1", "01000", "city", "SP")], feed_schema("customers_dataset"))
    silver, ck = os.path.join(scratch, "silver"), os.path.join(scratch, "ck")
    append = incremental._append
    for number in range(3):
        _orders(spark, [_order(f"o{number}", "c1")]).toPandas().to_csv(
            os.path.join(folders[0], f"{number}.csv"), index=False)
        lines = [(f"o{order}", number + 1, "p1", "s1", datetime(2018, 1, 5), 10.0, 1.0) for order in range(3)]
        spark.createDataFrame(lines, feed_schema("order_items_dataset")).toPandas().to_csv(
            os.path.join(folders[1], f"{number}.csv"), index=False)
        steps = iter(range(3))

        def stop_midway(*args):
            if next(steps) == number + 1:
                raise InterruptedError
            append(*args)
        monkeypatch.setattr(incremental, "_append", stop_midway)
        try:
            incremental.run_silver_stream(spark, *folders, cust, silver, ck)
        except InterruptedError:
            pass
    monkeypatch.setattr(incremental, "_append", append)
    incremental.run_silver_stream(spark, *folders, cust, silver, ck)
    got = sorted(tuple(r) for r in spark.read.parquet(silver).select("order_id", "order_item_id").collect())
    assert got == [(f"o{order}", line) for order in range(3) for line in (1, 2, 3)]
