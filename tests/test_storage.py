"""Tables, streams and fits that must hold up beside other jobs and in later sessions."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from basketry.functions.calendar import parse_export_timestamp
from basketry.operators import clustering
from basketry.plans import rfm_reports, segmentation, streams
from basketry.sources import bundle, sinks
from basketry.sources.feeds import feed_schema


def _write_order(spark, folder, number):
    row = (f"o{number}", "c1", "delivered", datetime(2018, 1, 1), *["2018-01-20 00:00:00"] * 4)
    spark.createDataFrame([row], feed_schema("orders_dataset")).toPandas().to_parquet(
        os.path.join(folder, f"orders_dataset_{number}.parquet"), coerce_timestamps="us")


def test_file_added_before_a_new_session_is_ingested_once(spark, scratch):
    before = spark.sparkContext.getCheckpointDir()
    for number in (1, 2):
        _write_order(spark, scratch, number)
        spark.sparkContext.setCheckpointDir(os.path.join(scratch, f"session-{number}"))
        got = streams.ingest_feed(spark, scratch)
        assert sorted(r.order_id for r in got.collect()) == [f"o{i}" for i in range(1, number + 1)]
    spark.sparkContext.setCheckpointDir(before)


def test_jobs_that_write_one_table_at_once(spark, data_root):
    folder = f"{data_root}/sf0.001"
    with ThreadPoolExecutor(2) as pool:
        entry = pool.submit(segmentation.segmentation_entry, spark, folder)
        silver = pool.submit(segmentation.clean_orders_silver, spark, folder)
        counts = {r.table_name: r.row_count for r in entry.result().collect()}
        assert counts["clean_orders"] == silver.result().count()


def test_earlier_version_of_a_table_keeps_its_rows(spark):
    first = sinks.save_table(spark.range(3), "versions", layer="scratch")
    sinks.save_table(spark.range(5), "versions", layer="scratch")
    assert first.count() == 3 and spark.table("scratch.versions").count() == 5


def test_compact_export_reports_its_rows(spark, scratch):
    assert sinks.save_compact(spark.range(7), os.path.join(scratch, "out"), ["id"]) == 7
    assert sinks.save_compact(spark.range(0), os.path.join(scratch, "none"), ["id"]) == 0


def test_latest_bundle_is_the_one_made_last(spark, scratch):
    for number in range(9, 11):
        os.makedirs(os.path.join(scratch, f"model_v{number - 1}"), exist_ok=True)
    bundle.export_bundle(spark, scratch, {"a": spark.range(1)}, style="uuid")
    for _ in range(2):
        bundle.export_bundle(spark, scratch, {"a": spark.range(2)}, style="incremental")
    assert bundle.latest_version(spark, scratch) == "model_v2"


@pytest.mark.parametrize("text,valid", [("2018-01-02 03:04:05", True), ("2018-01-02 03:04:05\n", False)])
def test_export_date_ends_with_its_seconds(spark, text, valid):
    got = spark.createDataFrame([(text,)], "t string").select(parse_export_timestamp("t")).first()[0]
    assert (got is not None) == valid


def test_recency_counts_to_today(spark, data_root):
    row = rfm_reports.recency_as_of(spark, f"{data_root}/sf0.001").where("last_purchase is not null").first()
    assert abs(row.recency - (date.today() - row.last_purchase.date()).days) <= 1


def _with_partitions(spark, count, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", count)
    try:
        return job()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_clusters_do_not_depend_on_the_partition_count(spark):
    points = spark.range(600).select(F.col("id").alias("customer_id"), F.sin("id").alias("x"), F.cos(F.col("id") * 3).alias("y"))

    def fit():
        rows = clustering.kmeans_clusters(points.repartition("x"), ["x", "y"])[0].collect()
        return {r.customer_id: r.cluster for r in rows}
    assert _with_partitions(spark, 4, fit) == _with_partitions(spark, 16, fit)


def test_rfm_at_the_latest_purchase_equals_the_gold_table(spark, data_root):
    folder = f"{data_root}/sf0.001"
    gold = segmentation.rfm_segments_gold(spark, folder)
    latest = gold.agg(F.max("last_purchase")).first()[0].date()
    dated = segmentation.rfm_as_of(spark, folder, latest)
    assert dated.exceptAll(gold).count() == 0 and dated.count() == gold.count()
    strict = segmentation.rfm_as_of(spark, folder, latest, monetary_bounds=(-4, -3, -2, -1))
    assert {r.M_score for r in strict.select("M_score").distinct().collect()} == {5}


def test_predictions_keep_every_interaction(spark, data_root):
    from basketry.plans import recommend
    folder = f"{data_root}/sf0.001"
    saved, given = recommend.als_predictions(spark, folder), recommend.review_interactions(spark, folder)
    assert saved.count() == given.count() and saved.drop("prediction").exceptAll(given).count() == 0
    assert saved.where("prediction is null or isnan(prediction)").count() == 0
