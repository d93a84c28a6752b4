"""Recommendation jobs: interactions, factors, content vectors, blending,
ranking, bundles and serving lookups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import collaborative, content, evaluation, ranking
from basketry.plans.common import feeds, materialized, review_interactions, spend_interactions, translated
from basketry.session import run_path, warehouse_path
from basketry.sources import bundle
from basketry.sources.sinks import save_compact, save_table

# Settings of the factorisation used by the recommender.
ALS_RANK, ALS_ITERATIONS, ALS_REG, ALS_SEED = 2, 5, 0.1, 42

# Grams that weigh as much as a category in content scores; raw grams would drown it.
WEIGHT_SCALE = 10_000.0


def pairs_of(interactions: DataFrame) -> DataFrame:
    """Distinct observed (customer, product) pairs: the candidates of the hybrid ranking."""
    return interactions.select("customer_id", "product_id").distinct()


def customer_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return collaborative.customer_index(review_interactions(spark, data_dir))


def _fit(spark: SparkSession, interactions: DataFrame, rating: str, name: str):
    return collaborative.fit_als(interactions, rating=rating, rank=ALS_RANK, max_iter=ALS_ITERATIONS,
                                 reg=ALS_REG, seed=ALS_SEED,
                                 model_path=run_path(spark, "models", name))


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-2 factors per customer and product from review scores; the model is saved."""
    model, users, items = _fit(spark, review_interactions(spark, data_dir), "review_score", "als_reviews")
    return collaborative.factor_table(model, users, items)


def als_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted review score of every observed pair; unknown ids score 0."""
    inter = review_interactions(spark, data_dir)
    model, users, items = _fit(spark, inter, "review_score", "als_reviews")
    return collaborative.factor_scores(pairs_of(inter), collaborative.factor_table(model, users, items))


def als_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review interaction with the score that the factorisation predicts for it,
    to judge its fit; replaces ``gold.als_predictions``."""
    inter = materialized(review_interactions(spark, data_dir))
    model, users, items = _fit(spark, inter, "review_score", "als_predictions")
    factors = collaborative.factor_table(model, users, items)
    return save_table(collaborative.factor_scores(inter, factors, out="prediction"), "als_predictions", layer="gold")


def category_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.category_one_hot(translated(spark, data_dir))


def product_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.product_vectors(translated(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return content.user_profiles(review_interactions(spark, data_dir), product_vectors(spark, data_dir))


def content_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    inter = review_interactions(spark, data_dir)
    vectors = product_vectors(spark, data_dir)
    return content.content_scores(pairs_of(inter), content.user_profiles(inter, vectors), vectors)


def review_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.review_rfm_segments(review_interactions(spark, data_dir))


def scored_candidates(spark: SparkSession, data_dir: str, collaborative_scores: DataFrame) -> DataFrame:
    """Observed pairs with a collaborative score (``als_score``, given), content
    score, ``content_missing`` flag and activity segment."""
    inter = materialized(review_interactions(spark, data_dir))
    return with_content_and_segment(collaborative_scores, inter, product_vectors(spark, data_dir))


def with_content_and_segment(collaborative_scores: DataFrame, inter: DataFrame, vectors: DataFrame) -> DataFrame:
    with_content = content.content_scores(collaborative_scores, content.user_profiles(inter, vectors),
                                          vectors, with_missing_flag=True)
    return ranking.attach_segments(with_content, ranking.review_rfm_segments(inter))


def hybrid_ranking(inter: DataFrame, vectors: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best observed products of each customer of the review interactions by the
    boosted blend of factor and content scores. ``inter`` is read several times."""
    model, users, items = _fit(inter.sparkSession, inter, "review_score", "als_hybrid")
    als = collaborative.factor_scores(pairs_of(inter), collaborative.factor_table(model, users, items))
    scored = ranking.blend_scores(with_content_and_segment(als, inter, vectors))
    return ranking.top_n_per_customer(scored, n).select("customer_id", "product_id", "rank", "final_score", "segment")


def blended(spark: SparkSession, data_dir: str, collaborative_scores: DataFrame) -> DataFrame:
    """Half-and-half blend boosted for VIPs, for every scored pair."""
    scored = scored_candidates(spark, data_dir, collaborative_scores)
    return ranking.blend_scores(scored).select("customer_id", "product_id", "als_score", "content_score",
                                               "segment", "final_score")


def favourite_category(spark: SparkSession, data_dir: str) -> DataFrame:
    f = feeds(spark, data_dir)
    return ranking.favourite_category(f.customers, f.orders, f.items, f.products)


def category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    f = feeds(spark, data_dir)
    fav = ranking.favourite_category(f.customers, f.orders, f.items, f.products)
    return ranking.category_suggestions(fav, f.products, f.items)


def cold_start(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    f = feeds(spark, data_dir)
    return ranking.cold_start(f.customers, review_interactions(spark, data_dir), f.items, top_n)


def hybrid_recommendations(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Top ten observed products per reviewing customer by the boosted blend of
    ALS and content scores; written to ``gold.recommendations`` and a compact
    export whose rows are counted back. The interactions feed five branches,
    so they are materialised once."""
    inter = materialized(review_interactions(spark, data_dir))
    written = save_table(hybrid_ranking(inter, product_vectors(spark, data_dir), n), "recommendations", layer="gold")
    save_compact(written, run_path(spark, "exports", "recommendations"), written.columns)
    return written


def holdout_evaluation(spark: SparkSession, data_dir: str, split: date = date(2018, 7, 1)) -> DataFrame:
    """How many later purchases each way to rank products would have named, when it learned
    from the purchases before ``split`` alone."""
    train, test = evaluation.split_by_time(review_interactions(spark, data_dir), split)
    lists = evaluation.recommended_lists(train, test, product_vectors(spark, data_dir), rank=ALS_RANK,
                                         max_iter=ALS_ITERATIONS, reg=ALS_REG, seed=ALS_SEED)
    return evaluation.holdout_report(lists, test)


def bundle_root(spark: SparkSession) -> str:
    return warehouse_path(spark, "bundles", "recommender")


def recommender_bundle_export(spark: SparkSession, data_dir: str, root: str | None = None,
                              style: str = "timestamp") -> DataFrame:
    """Train on delivered reviewed purchases rated by price and export a versioned
    bundle: factors and id dictionaries, product vectors, profiles and segments."""
    inter = materialized(spend_interactions(spark, data_dir))
    model, users, items = _fit(spark, inter, "rating", "als_spend")
    factors = collaborative.factor_table(model, users, items)
    vectors = product_vectors(spark, data_dir)
    as_reviews = inter.withColumnRenamed("timestamp", "order_purchase_timestamp")
    artifacts = {
        "user_factors": factors.filter(F.col("kind") == "user").select("id", "features"),
        "item_factors": factors.filter(F.col("kind") == "item").select("id", "features"),
        "user_index": users.select(F.col("customer_id").alias("id"), F.col("_u").alias("idx")),
        "item_index": items.select(F.col("product_id").alias("id"), F.col("_i").alias("idx")),
        "product_vectors": vectors,
        "user_profiles": content.user_profiles(as_reviews, vectors),
        "rfm_segments": ranking.review_rfm_segments(as_reviews, amount="rating"),
    }
    return bundle.export_bundle(spark, root or bundle_root(spark), artifacts, model=model,
                                rank=ALS_RANK, style=style)


def match_customers(spark: SparkSession, data_dir: str, requests: DataFrame) -> DataFrame:
    """Match request ids to the customers of the review interactions."""
    return collaborative.match_customers(requests, review_interactions(spark, data_dir))


def recommendation_lookup(spark: SparkSession, data_dir: str, requests: DataFrame,
                          root: str | None = None, n: int = 10) -> DataFrame:
    """Serve requests from the latest complete bundle: the ten items with the
    highest factor dot product for a found customer, or one not-found row."""
    root = root or bundle_root(spark)
    recommender_bundle_export(spark, data_dir, root=root)
    loaded = bundle.load_bundle(spark, root)
    users = loaded["user_factors"].select(F.col("id").alias("customer_id"))
    matched = collaborative.match_customers(requests, users)
    found = matched.filter("found").select("request_id", F.col("customer_id").alias("id"))
    wanted = loaded["user_factors"].join(found.select("id").distinct(), "id", "left_semi")
    top = collaborative.factor_top_n(wanted, loaded["item_factors"], n)
    hits = found.join(top.withColumnRenamed("customer_id", "id"), "id").select(
        "request_id", F.lit(True).alias("found"), "product_id", "rank", "score")
    misses = matched.filter(~F.col("found")).select(
        "request_id", F.lit(False).alias("found"), F.lit(None).cast("string").alias("product_id"),
        F.lit(None).cast("int").alias("rank"), F.lit(None).cast("double").alias("score"))
    return hits.unionByName(misses)


def ranked_recommendations_full(spark: SparkSession, data_dir: str, n: int = 10, floor: float = 0.0,
                                per_category: int = 3, top_n_cold: int = 20) -> DataFrame:
    """Every customer's final list from the whole catalogue: products that the customer
    never ordered, at most ``per_category`` of one category.

    Customers with reviews get the ``n`` best by the boosted blend of factor and
    content scores, with the part that counts most as reason; the others get
    the ``top_n_cold`` most purchased products. Both rankings are one dot product: a
    customer's vector holds weighted factors and taste profile, or a 1 that
    meets the product's number of purchases. The boost scales all scores of a
    customer alike, so it can wait until the lists are short. The search returns both
    parts of each score, so that no vector is joined to the lists.
    """
    f = feeds(spark, data_dir)
    inter = materialized(review_interactions(spark, data_dir))
    model, users, items = _fit(spark, inter, "review_score", "als_full")
    factors = materialized(collaborative.factor_table(model, users, items))
    products = translated(spark, data_dir)
    listed = content.product_vectors(products, scale_weight=WEIGHT_SCALE)
    profiles = materialized(content.user_profiles(inter, listed))
    vectors = materialized(listed.groupBy("product_id").agg(F.min("features").alias("features")))
    first = vectors.select(F.size("features")).first()
    width = first[0] if first else 0

    def half(name: str, size: int, weight: float = 1.0) -> Column:
        values = F.transform(F.col(name).cast("array<double>"), lambda x: x * weight)
        return F.coalesce(values, F.array_repeat(F.lit(0.0), size))

    def factors_of(kind: str) -> DataFrame:
        return factors.where(F.col("kind") == kind).select("id", F.col("features").alias("_factors"))

    known = inter.select(F.col("customer_id").alias("id")).distinct()
    everyone = f.customers.select(F.col("customer_id").alias("id")).where("id is not null").union(known).distinct()
    wanted = everyone.join(known.withColumn("_known", F.lit(True)), "id", "left").join(factors_of("user"), "id", "left") \
        .join(content.unit_vectors(profiles, "customer_id", "profile").withColumnRenamed("features", "_taste"), "id", "left") \
        .select("id", F.concat(half("_factors", ALS_RANK, 0.5), half("_taste", width, 0.5),
                               F.array(F.when(F.col("_known"), 0.0).otherwise(1.0))).alias("features"))
    offered = ranking.product_categories(products).where("product_id is not null").withColumnRenamed("product_id", "id") \
        .join(factors_of("item"), "id", "left") \
        .join(content.unit_vectors(vectors, "product_id", "features").withColumnRenamed("features", "_content"), "id", "left") \
        .join(ranking.product_popularity(f.items).withColumnRenamed("product_id", "id"), "id", "left") \
        .select("id", "category", F.concat(
            half("_factors", ALS_RANK), half("_content", width),
            F.array(F.coalesce(F.col("purchase_count"), F.lit(0)).cast("double"))).alias("features"))
    top = materialized(collaborative.factor_top_n(
        wanted, offered, max(n, top_n_cold), ranking.seen_pairs(f.orders, f.items), per_category,
        parts={"_als": ALS_RANK, "_content": width}))

    is_known = F.col("customer_id") == F.col("id")
    scored = top.join(known, is_known, "left_semi").select(
        "customer_id", "product_id", "category", (F.col("_als") * 2).alias("als_score"),
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("_content") * 2)).alias("content_score"))
    scored = ranking.attach_segments(scored, ranking.review_rfm_segments(inter))
    kept = ranking.min_score(ranking.blend_scores(scored, boosts=ranking.SEGMENT_BOOSTS), floor)
    explained = ranking.explain_scores(ranking.top_n_per_customer(kept, n), boosts=ranking.SEGMENT_BOOSTS)
    by_model = explained.select(
        "customer_id", "rank", "product_id", "category", F.lit("model").alias("source"), "als_score", "content_score",
        ranking.boost_of(F.col("segment"), ranking.SEGMENT_BOOSTS).alias("boost"), "final_score", "top_reason")
    none = F.lit(None).cast("double")
    cold = top.join(known, is_known, "left_anti").where((F.col("score") > 0) & (F.col("rank") <= top_n_cold)).select(
        "customer_id", "rank", "product_id", "category", F.lit("cold_start").alias("source"), none.alias("als_score"),
        none.alias("content_score"), none.alias("boost"), none.alias("final_score"), F.lit("popularity").alias("top_reason"))
    return by_model.unionByName(cold)


# Reference SQL (DuckDB dialect) of the deterministic recommendation jobs.
REVIEW_INTERACTIONS_SQL = """
SELECT o.customer_id, i.product_id, o.order_id, o.order_purchase_timestamp,
  CAST(r.review_score AS DOUBLE) AS review_score
FROM orders_dataset o
JOIN order_items_dataset i ON o.order_id = i.order_id
JOIN order_reviews_dataset r ON o.order_id = r.order_id
WHERE o.customer_id IS NOT NULL AND i.product_id IS NOT NULL AND o.order_id IS NOT NULL
  AND o.order_purchase_timestamp IS NOT NULL AND r.review_score IS NOT NULL
"""

TRANSLATED_SQL = """
SELECT p.product_id, coalesce(p.product_category_name, 'unknown') AS product_category_name,
  coalesce(t.product_category_name_english, 'unknown') AS product_category_name_english,
  p.product_weight_g
FROM products_dataset p
LEFT JOIN product_category_name_translation t ON p.product_category_name = t.product_category_name
"""

CUSTOMER_INDEX_SQL = f"""
WITH ri AS ({REVIEW_INTERACTIONS_SQL})
SELECT 'user' AS kind, customer_id AS id,
  CAST(row_number() OVER (ORDER BY count(*) DESC, customer_id) - 1 AS INTEGER) AS idx, count(*) AS row_count
FROM ri GROUP BY customer_id
UNION ALL
SELECT 'item', product_id, CAST(row_number() OVER (ORDER BY count(*) DESC, product_id) - 1 AS INTEGER),
  count(*)
FROM ri GROUP BY product_id"""

CATEGORY_ONE_HOT_SQL = f"""
WITH tr AS ({TRANSLATED_SQL}),
ci AS (SELECT product_category_name_english AS e,
         row_number() OVER (ORDER BY count(*) DESC, product_category_name_english) - 1 AS idx,
         count(*) OVER () AS c
       FROM tr GROUP BY product_category_name_english)
SELECT tr.product_id, tr.product_category_name_english, CAST(ci.idx AS INTEGER) AS category_index,
  list_transform(range(ci.c - 1), lambda i: CASE WHEN i = ci.idx THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)
    AS one_hot
FROM tr JOIN ci ON tr.product_category_name_english = ci.e"""

PRODUCT_VECTORS_SQL = f"""
WITH oh AS ({CATEGORY_ONE_HOT_SQL.replace('SELECT tr.product_id,', 'SELECT tr.product_weight_g, tr.product_id,')})
SELECT product_id, list_concat(one_hot, [CAST(product_weight_g AS DOUBLE)]) AS features
FROM oh WHERE product_weight_g IS NOT NULL AND NOT isnan(product_weight_g)"""

USER_PROFILES_SQL = f"""
WITH ri AS ({REVIEW_INTERACTIONS_SQL}), pv AS ({PRODUCT_VECTORS_SQL}),
j AS (SELECT ri.customer_id, pv.features FROM ri JOIN pv ON ri.product_id = pv.product_id),
e AS (SELECT customer_id, unnest(features) AS x, generate_subscripts(features, 1) AS pos FROM j),
m AS (SELECT customer_id, pos, avg(x) AS v FROM e GROUP BY customer_id, pos)
SELECT customer_id, list(v ORDER BY pos) AS profile FROM m GROUP BY customer_id"""

CONTENT_SCORES_SQL = f"""
WITH ri AS ({REVIEW_INTERACTIONS_SQL}), up AS ({USER_PROFILES_SQL}),
pv AS (SELECT product_id, first(features) AS features FROM ({PRODUCT_VECTORS_SQL}) GROUP BY product_id),
pairs AS (SELECT DISTINCT customer_id, product_id FROM ri),
j AS (SELECT pairs.customer_id, pairs.product_id, up.profile AS a, pv.features AS b
      FROM pairs LEFT JOIN up ON pairs.customer_id = up.customer_id
      LEFT JOIN pv ON pairs.product_id = pv.product_id)
SELECT customer_id, product_id,
  CASE WHEN a IS NULL OR b IS NULL OR len(a) = 0 OR len(b) = 0
         OR list_dot_product(a, a) = 0 OR list_dot_product(b, b) = 0 THEN 0.0
       ELSE greatest(-1.0, least(1.0,
         list_dot_product(a, b) / (sqrt(list_dot_product(a, a)) * sqrt(list_dot_product(b, b))))) END
    AS content_score
FROM j"""

REVIEW_RFM_SEGMENTS_SQL = f"""
WITH ri AS ({REVIEW_INTERACTIONS_SQL}),
a AS (SELECT CAST(max(order_purchase_timestamp) AS DATE) AS anchor FROM ri),
p AS (SELECT customer_id, max(order_purchase_timestamp) AS last, count(DISTINCT order_id) AS frequency,
        sum(review_score) AS monetary FROM ri GROUP BY customer_id)
SELECT customer_id, CAST(date_diff('day', CAST(last AS DATE), anchor) AS INTEGER) AS recency, frequency,
  monetary, CASE WHEN frequency > 1 THEN 'VIP'
    WHEN date_diff('day', CAST(last AS DATE), anchor) < 60 THEN 'Loyal' ELSE 'Normal' END AS segment
FROM p, a"""

FAVOURITE_CATEGORY_SQL = """
WITH b AS (SELECT o.customer_id, p.product_category_name AS cat
           FROM orders_dataset o JOIN order_items_dataset i ON o.order_id = i.order_id
           JOIN products_dataset p ON i.product_id = p.product_id
           WHERE p.product_category_name IS NOT NULL),
c AS (SELECT customer_id, cat, count(*) AS n,
        row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, cat) AS r
      FROM b GROUP BY customer_id, cat)
SELECT cu.customer_id, coalesce(c.cat, 'cool_stuff') AS favourite_category,
  coalesce(c.n, 0) AS purchase_count
FROM customers_dataset cu LEFT JOIN c ON cu.customer_id = c.customer_id AND c.r = 1"""

CATEGORY_SUGGESTIONS_SQL = f"""
WITH fav AS ({FAVOURITE_CATEGORY_SQL}),
pop AS (SELECT product_id, count(*) AS n FROM order_items_dataset GROUP BY product_id),
cat AS (SELECT DISTINCT p.product_id, p.product_category_name FROM products_dataset p
        WHERE p.product_category_name IS NOT NULL),
top AS (SELECT cat.product_id, cat.product_category_name, coalesce(pop.n, 0) AS purchase_count,
          row_number() OVER (PARTITION BY cat.product_category_name
                             ORDER BY coalesce(pop.n, 0) DESC, cat.product_id) AS rank
        FROM cat LEFT JOIN pop ON cat.product_id = pop.product_id)
SELECT fav.customer_id, CAST(top.rank AS INTEGER) AS rank, top.product_id, top.product_category_name,
  top.purchase_count
FROM fav JOIN top ON fav.favourite_category = top.product_category_name WHERE top.rank <= 3"""

COLD_START_SQL = f"""
WITH ri AS ({REVIEW_INTERACTIONS_SQL}),
unknown AS (SELECT customer_id FROM customers_dataset
            WHERE customer_id NOT IN (SELECT customer_id FROM ri)),
top AS (SELECT product_id, count(*) AS purchase_count,
          row_number() OVER (ORDER BY count(*) DESC, product_id) AS rank
        FROM order_items_dataset GROUP BY product_id)
SELECT u.customer_id, t.product_id, CAST(t.rank AS INTEGER) AS rank, t.purchase_count
FROM unknown u, top t WHERE t.rank <= 20"""


def cold_start_by_rating(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Customers without reviews get the products with the best reviews."""
    f = feeds(spark, data_dir)
    inter = review_interactions(spark, data_dir)
    return ranking.cold_start(f.customers, inter, f.items, top_n, strategy="rating", ratings=inter)


def cold_start_by_content(spark: SparkSession, data_dir: str, top_n: int = 20) -> DataFrame:
    """Customers without reviews get the products closest to what they bought."""
    f = feeds(spark, data_dir)
    return ranking.cold_start_by_content(f.customers, review_interactions(spark, data_dir), f.orders, f.items,
                                         content.product_vectors(translated(spark, data_dir), scale_weight=WEIGHT_SCALE),
                                         top_n)


COLD_START_BY_RATING_SQL = f"""
WITH ri AS ({REVIEW_INTERACTIONS_SQL}),
unknown AS (SELECT customer_id FROM customers_dataset
            WHERE customer_id NOT IN (SELECT customer_id FROM ri)),
top AS (SELECT product_id, count(*) AS purchase_count,
          row_number() OVER (ORDER BY (sum(review_score) + 10 * (SELECT avg(review_score) FROM ri)) / (count(*) + 10) DESC,
                             product_id) AS rank
        FROM ri GROUP BY product_id)
SELECT u.customer_id, t.product_id, CAST(t.rank AS INTEGER) AS rank, t.purchase_count
FROM unknown u, top t WHERE t.rank <= 20"""
