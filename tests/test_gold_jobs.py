"""Gold tables and fallbacks against brute force on the small tables, and fits that don't
depend on how their rows are spread."""

from collections import defaultdict

import pytest

from basketry.operators import clustering, ranking
from basketry.plans import common, recommend, rfm_reports, segmentation
from basketry.sources import bundle
from compare import assert_same, duckdb_over


def test_silhouette_does_not_depend_on_partitions(spark):
    rows = spark.range(600).selectExpr("string(id) customer_id", "sin(id * 7) * (id % 5) a", "cos(id * 3) * (id % 7) b")
    one, two = (clustering.silhouette_sweep(rows.repartition(n), ["a", "b"], ks=[4, 6]).collect() for n in (3, 11))
    assert one == two


def test_hybrid_recommendations_follow_the_blend(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    bought = defaultdict(set)
    for r in common.review_interactions(spark, data_dir).collect():
        bought[r.customer_id].add(r.product_id)
    lists = defaultdict(list)
    for r in recommend.hybrid_recommendations(spark, data_dir).orderBy("customer_id", "rank").collect():
        lists[r.customer_id].append(r)
    assert lists.keys() == bought.keys()
    for customer, rows in lists.items():
        assert [r["rank"] for r in rows] == list(range(1, min(10, len(bought[customer])) + 1))
        assert {r.product_id for r in rows} <= bought[customer]
        assert [(-r.final_score, r.product_id) for r in rows] == sorted((-r.final_score, r.product_id) for r in rows)


def test_segment_lookup_names_every_customer_once(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    labels = {r.customer_id: r.label_kmeans for r in segmentation.segment_lookup_export(spark, data_dir).collect()}
    clusters = spark.table("gold.clusters").collect()
    assert len(labels) == len(clusters) == spark.table("gold.segment_lookup").count()
    assert all(labels[r.customer_id] == clustering.CLUSTER_LABELS.get(r.cluster, clustering.DEFAULT_CLUSTER_LABEL) for r in clusters)


def test_approximate_medians_are_close(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    values = defaultdict(list)
    for r in rfm_reports.rfm_code(spark, data_dir).collect():
        values[r.RFM_score].append(r.monetary)
    for r in rfm_reports.approx_code_summary(spark, data_dir).collect():
        ordered = sorted(values[r.RFM_score])
        assert r["count"] == len(ordered) and r.monetary_sum == pytest.approx(sum(ordered))
        below = sum(v < r.monetary_median for v in ordered)
        assert below <= len(ordered) / 2 + 1 and r.monetary_median in ordered


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_best_rated_fallback_equals_its_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same(recommend.cold_start_by_rating(spark, data_dir), duckdb_over(data_dir), recommend.COLD_START_BY_RATING_SQL)


def test_best_rated_products_need_many_ratings(spark):
    ratings = spark.createDataFrame([("once", 5)] + [("often", 5)] * 30 + [("poor", 1)] * 30, "product_id string, review_score int")
    assert [r.product_id for r in ranking.best_rated_products(ratings, 2).orderBy("rank").collect()] == ["often", "once"]


def test_bundle_without_a_model_loads_and_a_broken_one_fails(spark, scratch):
    bundle.export_bundle(spark, scratch, {"rows": spark.range(3)})
    loaded = bundle.load_bundle(spark, scratch)
    assert loaded["als_model"] is None and loaded["rows"].count() == 3
    spark.range(1).write.parquet(f"{scratch}/{loaded['version']}/als_model")
    with pytest.raises(Exception):
        bundle.load_bundle(spark, scratch)
