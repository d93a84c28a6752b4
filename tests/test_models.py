"""Laws of the fitted models on planted data, and exact top-n against brute force."""

import math
import random

import numpy as np

from basketry.operators import clustering


def _planted_groups(spark):
    rng = random.Random(7)
    rows = []
    for g, centre in enumerate([(0.0, 0.0, 0.0), (10.0, 10.0, 0.0), (0.0, 10.0, 10.0)]):
        for i in range(40):
            rows.append((f"g{g}_{i}", *[c + rng.uniform(-0.3, 0.3) for c in centre]))
    return spark.createDataFrame(rows, "customer_id string, a double, b double, c double")


def test_kmeans_recovers_planted_groups_and_assigns_nearest_centre(spark):
    df = _planted_groups(spark)
    out, model = clustering.kmeans_clusters(df, ["a", "b", "c"], k=3, seed=42, order_by="c")
    rows = out.collect()
    by_group = {}
    for r in rows:
        by_group.setdefault(r["customer_id"].split("_")[0], set()).add(r["cluster"])
    assert all(len(v) == 1 for v in by_group.values()) and len(set().union(*by_group.values())) == 3
    centres = {r["cluster"]: (r["centre_a"], r["centre_b"], r["centre_c"]) for r in rows}
    for r in rows:
        p = (r["a"], r["b"], r["c"])
        d = {k: sum((x - y) ** 2 for x, y in zip(p, c)) for k, c in centres.items()}
        assert d[r["cluster"]] <= min(d.values()) + 1e-6
    # clusters are numbered by ascending centre coordinate ``c``
    assert [centres[k][2] for k in sorted(centres)] == sorted(centres[k][2] for k in centres)


def test_silhouette_is_highest_at_the_planted_k(spark):
    df = _planted_groups(spark)
    got = {r["k"]: r["silhouette"] for r in clustering.silhouette_sweep(df, ["a", "b", "c"], ks=[2, 3, 4, 5]).collect()}
    assert max(got, key=got.get) == 3
    assert all(-1 <= v <= 1 for v in got.values())


def test_rfm_cluster_pipeline_is_repeatable(spark, scratch):
    rows = [(f"c{i}", i % 97, 1 + i % 4, float((i * 37) % 1000)) for i in range(300)]
    rfm = spark.createDataFrame(rows, "customer_id string, recency int, frequency bigint, monetary double")
    a, _ = clustering.fit_rfm_clusters(rfm, k=5, seed=42, model_path=f"{scratch}/m1")
    b, _ = clustering.fit_rfm_clusters(rfm, k=5, seed=42, model_path=f"{scratch}/m2")
    ka = {r["customer_id"]: r["cluster"] for r in a.collect()}
    kb = {r["customer_id"]: r["cluster"] for r in b.collect()}
    assert ka == kb and set(ka.values()) <= set(range(5))


def _brute_top(users, items, n):
    out = {}
    for uid, uf in users:
        scored = sorted(((-float(np.dot(uf, f)), iid) for iid, f in items))
        out[uid] = [(iid, -s) for s, iid in scored[:n]]
    return out


def test_als_factor_laws_on_review_interactions(spark, data_root):
    from basketry.plans import recommend
    d = f"{data_root}/sf0.001"
    a = {(r["kind"], r["id"]): list(r["features"]) for r in recommend.als_factors(spark, d).collect()}
    b = {(r["kind"], r["id"]): list(r["features"]) for r in recommend.als_factors(spark, d).collect()}
    assert a == b
    inter = recommend.review_interactions(spark, d).collect()
    assert {k[1] for k in a if k[0] == "user"} == {r["customer_id"] for r in inter}
    assert {k[1] for k in a if k[0] == "item"} == {r["product_id"] for r in inter}
    assert all(len(v) == 2 and all(math.isfinite(x) for x in v) for v in a.values())
    mean = sum(r["review_score"] for r in inter) / len(inter)
    err = [sum(x * y for x, y in zip(a[("user", r["customer_id"])], a[("item", r["product_id"])])) - r["review_score"]
           for r in inter]
    rmse = math.sqrt(sum(e * e for e in err) / len(err))
    base = math.sqrt(sum((mean - r["review_score"]) ** 2 for r in inter) / len(inter))
    assert rmse < base
    scores = recommend.als_scores(spark, d).collect()
    for r in scores[:50]:
        dot = sum(x * y for x, y in zip(a[("user", r["customer_id"])], a[("item", r["product_id"])]))
        assert math.isclose(r["als_score"], dot, rel_tol=1e-5, abs_tol=1e-6)


def test_kmeans_laws_on_gold_rfm(spark, data_root):
    from basketry.plans import segmentation
    d = f"{data_root}/sf0.001"
    z = {r["customer_id"]: (r["recency_z"], r["frequency_z"], r["monetary_z"])
         for r in segmentation.standardize(spark, d).collect()}
    rows = segmentation.kmeans_clusters(spark, d).collect()
    assert {r["customer_id"] for r in rows} == set(z)
    centres = {r["cluster"]: (r["centre_recency_z"], r["centre_frequency_z"], r["centre_monetary_z"]) for r in rows}
    assert len(centres) <= 5 and set(centres) <= set(range(5))
    order = sorted(centres, key=lambda k: centres[k][2])
    assert order == sorted(centres)
    for r in rows:
        p = z[r["customer_id"]]
        d2 = {k: sum((x - y) ** 2 for x, y in zip(p, c)) for k, c in centres.items()}
        assert d2[r["cluster"]] <= min(d2.values()) + 1e-6
    sweep = segmentation.silhouette_sweep(spark, d).collect()
    assert [r["k"] for r in sweep] == list(range(2, 9)) and all(-1 <= r["silhouette"] <= 1 for r in sweep)


def test_full_ranking_equals_brute_force(spark, data_root):
    from basketry.operators import content, ranking
    from basketry.plans import recommend
    from basketry.plans.common import feeds, translated
    d = f"{data_root}/sf0.001"
    f, inter, products = feeds(spark, d), recommend.review_interactions(spark, d), translated(spark, d)
    factors = {(r["kind"], r["id"]): np.array(r["features"], float) for r in recommend.als_factors(spark, d).collect()}
    table = content.product_vectors(products, scale_weight=recommend.WEIGHT_SCALE)
    vectors = {r["product_id"]: np.array(r["features"]) for r in table.collect()}
    profiles = {r["customer_id"]: np.array(r["profile"]) for r in content.user_profiles(inter, table).collect()}
    segments = {r["customer_id"]: r["segment"] for r in ranking.review_rfm_segments(inter).collect()}
    bought = {tuple(r) for r in ranking.seen_pairs(f.orders, f.items).collect()}
    catalogue = sorted(tuple(r) for r in ranking.product_categories(products).collect())
    got = {}
    for r in recommend.ranked_recommendations_full(spark, d).where("source = 'model'").orderBy("customer_id", "rank").collect():
        got.setdefault(r["customer_id"], []).append(r["final_score"])

    def cosine(a, b):
        if a is None or b is None or not a.any() or not b.any():
            return 0.0
        return float(a @ b / np.linalg.norm(a) / np.linalg.norm(b))

    for customer in sorted(segments)[::5]:
        scored = []
        for product, category in catalogue:
            if (customer, product) not in bought:
                als = float(factors[("user", customer)] @ factors.get(("item", product), np.zeros(2)))
                blend = (als + cosine(profiles.get(customer), vectors.get(product))) / 2
                scored.append((-round(blend * ranking.SEGMENT_BOOSTS[segments[customer]], 9), category))
        taken = []
        for score, category in sorted(scored, key=lambda x: x[0]):
            if score <= 0 and len(taken) < 10 and [c for _, c in taken].count(category) < 3:
                taken.append((-score, category))
        assert np.allclose(got[customer], [x for x, _ in taken], atol=1e-6)


def test_full_ranking_laws_on_real_tables(spark, data_root):
    """Final lists: nothing already bought, at most three per category, ranks
    1..k with scores that never rise, the score floor kept, ten at most, and
    popularity rows only for customers without reviews."""
    from basketry.plans import recommend
    from basketry.plans.common import feeds, translated
    d = f"{data_root}/sf0.001"
    rows = recommend.ranked_recommendations_full(spark, d).collect()
    f = feeds(spark, d)
    bought = {(r["customer_id"], r["product_id"]) for r in
              f.orders.join(f.items, "order_id").select("customer_id", "product_id").collect()}
    reviewers = {r["customer_id"] for r in recommend.review_interactions(spark, d).collect()}
    customers = {r["customer_id"] for r in f.customers.collect()}
    category = {}
    for r in translated(spark, d).collect():
        category[r["product_id"]] = min(category.get(r["product_id"], r["product_category_name_english"]),
                                        r["product_category_name_english"])
    model = [r for r in rows if r["source"] == "model"]
    cold = [r for r in rows if r["source"] == "cold_start"]
    assert model and cold
    assert all((r["customer_id"], r["product_id"]) not in bought for r in model)
    assert all(r["final_score"] >= 0.0 and not math.isnan(r["final_score"]) for r in model)
    assert {r["customer_id"] for r in model} <= reviewers
    assert {r["customer_id"] for r in cold} == customers - reviewers
    assert all((r["customer_id"], r["product_id"]) not in bought for r in cold)
    assert all(r["category"] == category[r["product_id"]] for r in rows)
    lists = {}
    for r in model:
        lists.setdefault(r["customer_id"], []).append(r)
    for items in lists.values():
        items.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in items] == list(range(1, len(items) + 1)) and len(items) <= 10
        assert all(a["final_score"] >= b["final_score"] for a, b in zip(items, items[1:]))
        per_cat = {}
        for r in items:
            c = category.get(r["product_id"], "unknown")
            per_cat[c] = per_cat.get(c, 0) + 1
        assert max(per_cat.values()) <= 3
        assert len({r["product_id"] for r in items}) == len(items)
    by_customer = {}
    for r in cold:
        by_customer.setdefault(r["customer_id"], []).append(r["rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 20 for v in by_customer.values())
