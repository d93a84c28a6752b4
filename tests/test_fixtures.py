"""Edge cases on small rows built by the tests (all values made up for the test)."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from basketry.functions.calendar import day_part
from basketry.functions.stats import dense_index, exact_percentiles, running_total
from basketry.operators import prepare, quality, ranking, rfm
from basketry.operators.clustering import label_clusters, standardize
from basketry.operators.content import category_one_hot

TS = datetime(2018, 1, 1, 10, 0, 0)


def test_day_part_labels(spark):
    hours = [0, 3, 4, 12, 19, 23]
    df = spark.createDataFrame([(datetime(2018, 1, 1, h, 30),) for h in hours], "ts timestamp_ntz")
    got = [r[0] for r in df.select(day_part("ts")).collect()]
    assert got == ["Late Night", "Late Night", "Early Morning", "Noon", "Evening", "Night"]


def test_paid_lines_fan_out_and_rfm_measures(spark):
    orders = spark.createDataFrame([("o1", "c1", "delivered", TS)],
                                   "order_id string, customer_id string, order_status string, "
                                   "order_purchase_timestamp timestamp_ntz")
    items = spark.createDataFrame([("o1", 1, "p1", 10.0), ("o1", 2, "p2", 20.0)],
                                  "order_id string, order_item_id int, product_id string, price double")
    pays = spark.createDataFrame([("o1", 1, 15.0), ("o1", 2, 15.0)],
                                 "order_id string, payment_sequential int, payment_value double")
    paid = prepare.paid_lines(orders, items, pays)
    assert paid.count() == 4
    m = rfm.rfm_line_measures(paid).first()
    assert (m["frequency"], m["monetary"]) == (4, 60.0)
    lines = orders.join(items, "order_id")
    g = rfm.rfm_measures(lines).first()
    assert (g["frequency"], g["monetary"]) == (1, 30.0)
    assert prepare.paid_lines(orders, items, pays, fan_out=False).count() == 2


def test_duplicates_and_null_versus_text_null(spark):
    df = spark.createDataFrame([("a",), ("a",), ("a",), ("b",)], "v string")
    assert quality.duplicate_count(df).first()[0] == 2
    tagged = quality.duplicate_multiplicity(df)
    assert sorted(r["dup_count"] for r in tagged.collect()) == [1, 3, 3, 3]
    assert tagged.filter("dup_count > 1").agg(F.sum(F.col("dup_count") - 1)).first()[0] == 6
    nulls = spark.createDataFrame([(None,), ("NULL",)], "v string")
    assert quality.duplicate_count(nulls).first()[0] == 0
    empty = spark.createDataFrame([], "v string")
    assert quality.duplicate_count(empty).first()[0] == 0


def test_duplicate_multiplicity_splits_large_groups(spark):
    rows = [("hot",)] * 25 + [("cold",)] * 3 + [(None,)] * 2
    df = spark.createDataFrame(rows, "v string")
    got = quality.duplicate_multiplicity(df, chunk=4).collect()
    assert len(got) == 30
    counts = {}
    for r in got:
        counts.setdefault(r["v"], set()).add(r["dup_count"])
    assert counts == {"hot": {25}, "cold": {3}, None: {2}}


def test_null_fraction_counts_only_null(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (2.0,)], "x double")
    assert quality.null_fraction_wide(df).first()["x"] == 0.25
    empty = spark.createDataFrame([], "x double")
    assert quality.null_fraction_wide(empty).first()["x"] is None
    assert quality.null_counts(empty).first()["null_count"] == 0


def test_recency_across_midnight(spark):
    lines = spark.createDataFrame(
        [("c1", "o1", datetime(2018, 1, 1, 23, 59), 1.0), ("c2", "o2", datetime(2018, 1, 2, 0, 1), 1.0)],
        "customer_id string, order_id string, order_purchase_timestamp timestamp_ntz, price double")
    got = {r["customer_id"]: r["recency"] for r in rfm.rfm_measures(lines).collect()}
    assert got == {"c1": 1, "c2": 0}


def _scores(spark, rows):
    df = spark.createDataFrame(rows, "recency int, frequency bigint, monetary double")
    return rfm.rfm_code(df).orderBy("recency").collect()


def test_fixed_bins_and_code(spark):
    rows = [(14, 5, 1000.0), (15, 1, 1.0), (180, 1, 1.0), (181, 1, 1.0)]
    got = _scores(spark, rows)
    assert [r["R_score"] for r in got] == [5, 4, 2, 1]
    first = got[0]
    assert (first["F_score"], first["M_score"], first["RFM_score"]) == (4, 3, 543)
    nulls = spark.createDataFrame([(None, None, None)], "recency int, frequency bigint, monetary double")
    r = rfm.rfm_bin_scores(nulls).first()
    assert (r["R_score"], r["F_score"], r["M_score"], r["RFM_score"]) == (1, 5, 5, 11)
    with pytest.raises(ValueError):
        rfm.rfm_bin_scores(spark.createDataFrame([(1,)], "frequency int"))


def test_quartile_cuts_join_the_lower_bucket(spark):
    df = spark.createDataFrame([(f"c{i}", 10, 1, float(i)) for i in range(1, 5)],
                               "customer_id string, recency int, frequency bigint, monetary double")
    got = rfm.rfm_quartile_scores(df).orderBy("monetary").collect()
    assert [r["monetary_score"] for r in got] == [1, 2, 3, 4]
    cuts = exact_percentiles(df, "monetary", {"q1": 0.25, "q2": 0.5, "q3": 0.75}).first()
    assert (cuts["q1"], cuts["q2"], cuts["q3"]) == (1.0, 2.0, 3.0)


def test_quintile_equal_cuts_merge(spark):
    df = spark.createDataFrame([(f"c{i}", i, 1, float(i)) for i in range(1, 11)],
                               "customer_id string, recency int, frequency bigint, monetary double")
    got = rfm.rfm_quintile_scores(df).collect()
    assert {r["frequency_score"] for r in got} == {2}
    by_m = {r["monetary"]: r["monetary_score"] for r in got}
    assert by_m[1.0] == 1 and by_m[10.0] == 5
    assert all(len(r["rfm_segment"]) == 3 for r in got)


def test_activity_segments(spark):
    df = spark.createDataFrame([("a", 400, 2), ("b", 59, 1), ("c", 60, 1)],
                               "customer_id string, recency int, frequency bigint")
    got = {r["customer_id"]: r["segment"] for r in rfm.segment_activity(df).collect()}
    assert got == {"a": "VIP", "b": "Loyal", "c": "Normal"}


def test_score_segments_and_grid_over_all_cells(spark):
    cells = spark.createDataFrame([(r, f) for r in range(1, 6) for f in range(1, 6)], "R_score int, F_score int")
    seg = rfm.segment_scores(cells).groupBy("segment").count().collect()
    assert {r["segment"]: r["count"] for r in seg} == {"VIP": 4, "Loyal": 5, "At Risk": 10, "Potential": 6}
    grid = rfm.segment_grid(cells).groupBy("Segment").count().collect()
    assert {r["Segment"]: r["count"] for r in grid} == {
        "VIPs": 8, "Potential loyalists": 4, "Need to focus": 5, "Good old friends": 3,
        "New customers": 2, "Hibernating": 3}


def test_grid_median_is_the_lower_middle(spark):
    df = spark.createDataFrame([(1, 1, float(m)) for m in [1, 2, 3, 4]],
                               "R_score int, F_score int, monetary double")
    row = rfm.grid_median(df).first()
    assert (row["r1"], row["r2"]) == (2.0, 0.0)


def test_standardize_sample_deviation_and_constant_column(spark):
    df = spark.createDataFrame([("a", 1, 7, 1.0), ("b", 2, 7, 2.0), ("c", 3, 7, 3.0)],
                               "customer_id string, recency int, frequency bigint, monetary double")
    got = standardize(df).orderBy("customer_id").collect()
    assert [round(r["recency_z"], 9) for r in got] == [-1.0, 0.0, 1.0]
    assert [r["frequency_z"] for r in got] == [0.0, 0.0, 0.0]


def test_cluster_labels(spark):
    df = spark.createDataFrame([(i,) for i in range(6)] + [(None,)], "cluster int")
    got = [r["label_kmeans"] for r in label_clusters(df).collect()]
    assert got == ["New Customer", "Hibernating", "Need to focus", "Potential loyalists", "VIP", "VIP", "VIP"]


def test_dense_index_and_running_total_match_brute_force(spark):
    rows = [(f"id{i % 37}", i % 5) for i in range(500)]
    df = spark.createDataFrame(rows, "id string, g int")
    counts = df.groupBy("id").agg(F.count("*").alias("n"))
    got = {r["id"]: r["idx"] for r in dense_index(counts, "id", "n").collect()}
    local = {}
    for i, _ in rows:
        local[i] = local.get(i, 0) + 1
    want = {k: n for n, k in enumerate(sorted(local, key=lambda k: (-local[k], k)))}
    assert got == want
    per = df.groupBy("g", "id").agg(F.count("*").alias("w"))
    ran = running_total(per, [F.col("id").asc()], weight="w", group_cols=["g"], partitions=5).collect()
    for r in ran:
        expect = sum(1 for i, g in rows if g == r["g"] and i <= r["id"])
        assert r["running"] == expect
        assert r["running_total"] == sum(1 for _, g in rows if g == r["g"])


def test_one_hot_by_frequency(spark):
    df = spark.createDataFrame([("p1", "b"), ("p2", "b"), ("p3", "c"), ("p4", "a")],
                               "product_id string, product_category_name_english string")
    got = {r["product_id"]: (r["category_index"], list(r["one_hot"])) for r in category_one_hot(df).collect()}
    assert got == {"p1": (0, [1.0, 0.0]), "p2": (0, [1.0, 0.0]), "p4": (1, [0.0, 1.0]), "p3": (2, [0.0, 0.0])}


def test_cosine_of_missing_and_zero_vectors(spark):
    pairs = spark.createDataFrame([("u", "a"), ("u", "z"), ("u", "none")], "customer_id string, product_id string")
    profiles = spark.createDataFrame([("u", [3.0, 4.0])], "customer_id string, profile array<double>")
    vectors = spark.createDataFrame([("a", [4.0, 3.0]), ("z", [0.0, 0.0])], "product_id string, features array<double>")
    from basketry.operators.content import content_scores
    got = {r["product_id"]: r["content_score"] for r in content_scores(pairs, profiles, vectors).collect()}
    assert got == {"a": pytest.approx(0.96), "z": 0.0, "none": 0.0}


def test_blend_and_segment_boosts(spark):
    df = spark.createDataFrame([("v", "p", 4.0, 0.5, "VIP"), ("l", "p", 4.0, 0.5, "Loyal"), ("n", "p", 4.0, 0.5, None)],
                               "customer_id string, product_id string, als_score double, content_score double, "
                               "segment string")
    got = {r["customer_id"]: r["final_score"] for r in ranking.blend_scores(df).collect()}
    assert got == {"v": pytest.approx(2.925), "l": pytest.approx(2.25), "n": pytest.approx(2.25)}
    boosted = {r["customer_id"]: r["boosted_score"] for r in ranking.segment_boosts(df).collect()}
    assert boosted["l"] == pytest.approx(2.475)
    nan = spark.createDataFrame([("x", "p", float("nan"), 0.5, None)], df.schema)
    assert ranking.blend_scores(nan).count() == 0


def test_min_score_drops_nan(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", float("nan")), ("c", None), ("d", -0.5)],
                               "customer_id string, final_score double")
    assert sorted(r[0] for r in ranking.min_score(df).collect()) == ["a"]


def test_top_n_ranks_are_contiguous_and_ties_by_product(spark):
    rows = [("c", f"p{i:02d}", float(i % 3)) for i in range(15)]
    df = spark.createDataFrame(rows, "customer_id string, product_id string, final_score double")
    got = ranking.top_n_per_customer(df, 10).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 11))
    assert [r["product_id"] for r in got[:5]] == ["p02", "p05", "p08", "p11", "p14"]


def test_diversify_caps_each_category(spark):
    rows = [("c", f"p{i}", float(10 - i)) for i in range(8)]
    df = spark.createDataFrame(rows, "customer_id string, product_id string, final_score double")
    cats = spark.createDataFrame([(f"p{i}", "x" if i < 5 else "y") for i in range(8)],
                                 "product_id string, category string")
    got = ranking.diversify(df, cats, per_category=3, n=10).collect()
    assert sorted(r["product_id"] for r in got) == ["p0", "p1", "p2", "p5", "p6", "p7"]


def test_cold_start_same_list_for_unknown_customers(spark):
    customers = spark.createDataFrame([("k",), ("u1",), ("u2",)], "customer_id string")
    known = spark.createDataFrame([("k",)], "customer_id string")
    items = spark.createDataFrame([("p1",), ("p1",), ("p2",), ("p3",), ("p3",), ("p3",)], "product_id string")
    got = ranking.cold_start(customers, known, items, top_n=2).orderBy("customer_id", "rank").collect()
    assert [(r["customer_id"], r["product_id"], r["rank"]) for r in got] == [
        ("u1", "p3", 1), ("u1", "p1", 2), ("u2", "p3", 1), ("u2", "p1", 2)]


def test_sample_is_repeatable_and_capped(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("customer_id"))
    a = sorted(r[0] for r in prepare.sample_rows(df, 0.1, None).collect())
    b = sorted(r[0] for r in prepare.sample_rows(df.repartition(7), 0.1, None).collect())
    assert a == b and 1700 < len(a) < 2300
    assert prepare.sample_rows(df, 0.1, 500).count() == 500


def test_parse_timestamps_rejects_junk(spark):
    # malformed dates made up for the test
    df = spark.createDataFrame([("2018-01-02 03:04:05",), ("",), ("N/A",), ("0000-00-00 00:00:00",),
                                ("2017-02-30 10:00:00",), (None,)], "order_approved_at string")
    got = [r[0] for r in prepare.parse_timestamps(df, ["order_approved_at"]).collect()]
    assert got == [datetime(2018, 1, 2, 3, 4, 5), None, None, None, None, None]


def test_cold_start_by_content_ranks_by_cosine_and_falls_back(spark):
    customers = spark.createDataFrame([("k",), ("u1",), ("u2",)], "customer_id string")
    known = spark.createDataFrame([("k",)], "customer_id string")
    orders = spark.createDataFrame([("o1", "u1"), ("o2", "k")], "order_id string, customer_id string")
    items = spark.createDataFrame([("o1", "p1"), ("o2", "p3"), ("o2", "p3")], "order_id string, product_id string")
    vectors = spark.createDataFrame([("p1", [1.0, 0.0]), ("p2", [0.9, 0.1]), ("p3", [0.0, 2.0])],
                                    "product_id string, features array<double>")
    got = ranking.cold_start_by_content(customers, known, orders, items, vectors, top_n=2) \
        .orderBy("customer_id", "rank").collect()
    assert [(r["customer_id"], r["product_id"], r["rank"]) for r in got] == [
        ("u1", "p1", 1), ("u1", "p2", 2), ("u2", "p3", 1), ("u2", "p1", 2)]
