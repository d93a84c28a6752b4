"""Blending, boosting, filtering, diversifying and ranking recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import days_between
from basketry.operators.collaborative import factor_top_n
from basketry.operators.content import unit_vectors, user_profiles

# Score multipliers per activity segment; the blend uses only the VIP boost,
# the per-segment rule all three. Any other segment (or none) keeps 1.0.
VIP_BOOST = {"VIP": 1.3}
SEGMENT_BOOSTS = {"VIP": 1.3, "Loyal": 1.1, "Normal": 1.0}

# Category suggested to customers without categorised purchases.
FALLBACK_CATEGORY = "cool_stuff"


def boost_of(segment: Column, boosts: dict[str, float]) -> Column:
    """Multiplier of a segment; unknown or NULL segments get 1.0."""
    expr = None
    for name, value in boosts.items():
        cond = segment == F.lit(name)
        expr = F.when(cond, F.lit(float(value))) if expr is None else expr.when(cond, F.lit(float(value)))
    return expr.otherwise(F.lit(1.0)) if expr is not None else F.lit(1.0)


def review_rfm_segments(interactions: DataFrame, amount: str = "review_score",
                        ts: str = "order_purchase_timestamp") -> DataFrame:
    """Per customer of the interactions: recency to the latest purchase of the
    whole input, distinct orders, summed ``amount`` and activity segment."""
    per = interactions.groupBy("customer_id").agg(
        F.max(ts).alias("_last"), F.count_distinct("order_id").alias("frequency"),
        F.sum(F.col(amount).cast("double")).alias("monetary"))
    # The latest purchase is the latest of the customers' last purchases. The
    # anchor aggregates every measure of ``per`` so that its plan equals the
    # one the rows need, and the shuffle beneath both is run once and reused.
    anchor = per.agg(F.struct(F.max("_last").alias("latest"), F.max("frequency").alias("f"),
                              F.max("monetary").alias("m"))).scalar().getField("latest")
    out = per.select("customer_id", days_between(F.col("_last"), anchor).alias("recency"),
                     "frequency", "monetary")
    return out.withColumn("segment", F.when(F.col("frequency") > 1, "VIP")
                          .when(F.col("recency") < 60, "Loyal").otherwise("Normal"))


def attach_segments(scored: DataFrame, segments: DataFrame) -> DataFrame:
    """Left-join each customer's segment (NULL when absent)."""
    return scored.join(segments.select("customer_id", "segment"), "customer_id", "left")


def blend_scores(scored: DataFrame, als_weight: float = 0.5, content_weight: float = 0.5,
                 boosts: dict[str, float] | None = None) -> DataFrame:
    """``final_score`` = (w1 als + w2 content) x segment boost; NULL or NaN results are dropped."""
    boost = boost_of(F.col("segment"), VIP_BOOST if boosts is None else boosts)
    final = (F.lit(als_weight) * F.col("als_score") + F.lit(content_weight) * F.col("content_score")) * boost
    out = scored.withColumn("final_score", final.cast("double"))
    return out.filter(F.col("final_score").isNotNull() & ~F.isnan("final_score"))


def segment_boosts(scored: DataFrame, boosts: dict[str, float] = SEGMENT_BOOSTS,
                   als_weight: float = 0.5, content_weight: float = 0.5) -> DataFrame:
    """Per-segment boost and the boosted blend."""
    boost = boost_of(F.col("segment"), boosts)
    blend = F.lit(als_weight) * F.col("als_score") + F.lit(content_weight) * F.col("content_score")
    return scored.select("customer_id", "product_id", "segment", boost.alias("boost"),
                         (blend * boost).alias("boosted_score"))


def scoring_mode(scored: DataFrame, als_weight: float = 0.5, content_weight: float = 0.5) -> DataFrame:
    """Collaborative only, content only, blend, and blend falling back to the
    collaborative score where content is missing (``content_missing``)."""
    hybrid = F.lit(als_weight) * F.col("als_score") + F.lit(content_weight) * F.col("content_score")
    return scored.select(
        "customer_id", "product_id", F.col("als_score").alias("als_only"),
        F.col("content_score").alias("content_only"), hybrid.alias("hybrid"),
        F.when(F.col("content_missing"), F.col("als_score")).otherwise(hybrid).alias("hybrid_fallback"))


def top_n_per_customer(scored: DataFrame, n: int = 10, score: str = "final_score",
                       item: str = "product_id") -> DataFrame:
    """The ``n`` best rows per customer with a 1-based ``rank``, ties by item.
    The rank filter lets Spark cut each customer to n rows before the shuffle."""
    order = Window.partitionBy("customer_id").orderBy(F.col(score).desc(), F.col(item).asc())
    return scored.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= n)


def min_score(scored: DataFrame, floor: float = 0.0, score: str = "final_score") -> DataFrame:
    """Keep scores at or above ``floor``; NULL and NaN never pass."""
    s = F.col(score)
    return scored.filter(s.isNotNull() & ~F.isnan(s) & (s >= F.lit(floor)))


def seen_pairs(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (customer, product) pairs bought, any status."""
    return orders.select("order_id", "customer_id").join(items.select("order_id", "product_id"), "order_id") \
        .select("customer_id", "product_id").distinct()


def remove_seen(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Candidates whose (customer, product) pair was not bought."""
    return candidates.join(seen, ["customer_id", "product_id"], "left_anti")


def product_popularity(items: DataFrame) -> DataFrame:
    """Lines per product, any status, repeats counted."""
    return items.groupBy("product_id").agg(F.count("*").alias("purchase_count"))


def popular_products(items: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most purchased products, ties by id, ranked 1..n (a distributed top-k)."""
    top = product_popularity(items).orderBy(F.col("purchase_count").desc(), F.col("product_id").asc()).limit(n)
    order = Window.orderBy(F.col("purchase_count").desc(), F.col("product_id").asc())
    return top.withColumn("rank", F.row_number().over(order).cast("int"))


def unknown_customers(customers: DataFrame, known: DataFrame) -> DataFrame:
    """Customers absent from ``known`` (the customers a model was trained on)."""
    return customers.select("customer_id").join(known.select("customer_id").distinct(),
                                                "customer_id", "left_anti")


def best_rated_products(ratings: DataFrame, n: int = 20, rating: str = "review_score", prior: int = 10) -> DataFrame:
    """The ``n`` products with the best ratings, ties by id, ranked 1..n; ``purchase_count``
    is the number of ratings.

    A product's mean counts as if it had ``prior`` more ratings at the mean of all:
    (sum + prior x overall mean) / (count + prior). One top rating does not
    beat hundreds of good ones."""
    overall = ratings.agg(F.avg(rating)).scalar()
    per = ratings.groupBy("product_id").agg(F.sum(rating).alias("_sum"), F.count(rating).alias("purchase_count"))
    rated = per.withColumn("_mean", (F.col("_sum") + prior * overall) / (F.col("purchase_count") + prior))
    order = [F.col("_mean").desc(), F.col("product_id").asc()]
    top = rated.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).drop("_mean", "_sum")


def _same_list_for_all(unknown: DataFrame, top: DataFrame) -> DataFrame:
    rows = top.select("product_id", "rank", "purchase_count").collect()
    fill = F.array(*[F.struct(F.lit(r["product_id"]).alias("product_id"),
                              F.lit(r["rank"]).cast("int").alias("rank"),
                              F.lit(r["purchase_count"]).cast("long").alias("purchase_count"))
                     for r in rows]) if rows else \
        F.array().cast("array<struct<product_id:string,rank:int,purchase_count:bigint>>")
    return unknown.select("customer_id", F.inline(fill))


def cold_start_by_content(customers: DataFrame, known: DataFrame, orders: DataFrame, items: DataFrame,
                          vectors: DataFrame, top_n: int = 20) -> DataFrame:
    """Content fallback for customers the model does not know: the products most
    similar (cosine) to the mean vector of what they bought, any status;
    customers without such purchases get the popularity list.

    Cosine ranking is a dot-product ranking of unit vectors, so the blocked
    top-n scorer serves it without a pair table.
    """
    unknown = unknown_customers(customers, known)
    bought = orders.select("order_id", "customer_id").join(items.select("order_id", "product_id"), "order_id") \
        .join(unknown, "customer_id", "left_semi")
    profiles = user_profiles(bought, vectors)

    one_vector = vectors.groupBy("product_id").agg(F.first("features").alias("features"))
    top = factor_top_n(unit_vectors(profiles, "customer_id", "profile"),
                       unit_vectors(one_vector, "product_id", "features"), top_n)
    popularity = product_popularity(items)
    similar = top.join(popularity, "product_id", "left").select(
        "customer_id", "product_id", "rank",
        F.coalesce(F.col("purchase_count"), F.lit(0)).cast("long").alias("purchase_count"))
    rest = unknown.join(similar.select("customer_id").distinct(), "customer_id", "left_anti")
    return similar.unionByName(_same_list_for_all(rest, popular_products(items, top_n)))


def cold_start(customers: DataFrame, known: DataFrame, items: DataFrame, top_n: int = 20,
               strategy: str = "popularity", ratings: DataFrame | None = None) -> DataFrame:
    """Fallback for customers the model does not know: the same top-n list for
    each, by purchase count (``popularity``) or mean rating (``rating``, from
    ``ratings``). The list has at most ``top_n`` rows, so it is collected once
    and attached to every unknown customer as a literal array."""
    unknown = unknown_customers(customers, known)
    if strategy == "rating":
        return _same_list_for_all(unknown, best_rated_products(ratings, top_n))
    if strategy != "popularity":
        raise ValueError(f"unknown cold-start strategy {strategy!r}; use cold_start_by_content for 'content'")
    return _same_list_for_all(unknown, popular_products(items, top_n))


def product_categories(translated: DataFrame, column: str = "product_category_name_english") -> DataFrame:
    """One category name per product."""
    return translated.groupBy("product_id").agg(F.min(column).alias("category"))


def diversify(scored: DataFrame, categories: DataFrame, per_category: int = 3, n: int = 10,
              score: str = "final_score", missing: str = "unknown") -> DataFrame:
    """At most ``per_category`` products of one category per customer, then the top n."""
    with_cat = scored.join(categories, "product_id", "left") \
        .withColumn("category", F.coalesce(F.col("category"), F.lit(missing)))
    order = Window.partitionBy("customer_id", "category").orderBy(F.col(score).desc(), F.col("product_id").asc())
    capped = with_cat.withColumn("_in_cat", F.row_number().over(order)).filter(F.col("_in_cat") <= per_category)
    return top_n_per_customer(capped.drop("_in_cat"), n, score)


def explain_scores(ranked: DataFrame, als_weight: float = 0.5, content_weight: float = 0.5,
                   boosts: dict[str, float] | None = None) -> DataFrame:
    """Split each score into collaborative, content and boost parts and name the largest
    (ties: collaborative, then content, then boost)."""
    boost = boost_of(F.col("segment"), VIP_BOOST if boosts is None else boosts)
    als_c = F.lit(als_weight) * F.col("als_score") * boost
    con_c = F.lit(content_weight) * F.col("content_score") * boost
    base = F.lit(als_weight) * F.col("als_score") + F.lit(content_weight) * F.col("content_score")
    out = ranked.withColumns({"als_contribution": als_c, "content_contribution": con_c,
                              "boost_contribution": F.col("final_score") - base})
    a, c, b = F.col("als_contribution"), F.col("content_contribution"), F.col("boost_contribution")
    reason = F.when((a >= c) & (a >= b), "als_score").when(c >= b, "content_score").otherwise("segment_boost")
    return out.withColumn("top_reason", reason)


def favourite_category(customers: DataFrame, orders: DataFrame, items: DataFrame, products: DataFrame,
                       fallback: str = FALLBACK_CATEGORY) -> DataFrame:
    """Each customer's most purchased category (ties by name), or ``fallback`` with count 0.
    Counting per (customer, category) first keeps a heavy buyer to one row per category."""
    bought = (orders.select("order_id", "customer_id")
              .join(items.select("order_id", "product_id"), "order_id")
              .join(products.select("product_id", "product_category_name"), "product_id")
              .filter(F.col("product_category_name").isNotNull()))
    counts = bought.groupBy("customer_id", "product_category_name").agg(F.count("*").alias("purchase_count"))
    order = Window.partitionBy("customer_id").orderBy(F.col("purchase_count").desc(),
                                                      F.col("product_category_name").asc())
    best = counts.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") == 1)
    joined = customers.select("customer_id").join(best, "customer_id", "left")
    return joined.select(
        "customer_id",
        F.coalesce(F.col("product_category_name"), F.lit(fallback)).alias("favourite_category"),
        F.coalesce(F.col("purchase_count"), F.lit(0)).cast("long").alias("purchase_count"))


def category_suggestions(favourites: DataFrame, products: DataFrame, items: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most purchased distinct products of each customer's favourite category.
    The per-category top-n is computed once and joined to the customers."""
    catalog = products.select("product_id", "product_category_name").filter(
        F.col("product_category_name").isNotNull()).distinct()
    pop = catalog.join(product_popularity(items), "product_id", "left") \
        .withColumn("purchase_count", F.coalesce(F.col("purchase_count"), F.lit(0)).cast("long"))
    order = Window.partitionBy("product_category_name").orderBy(F.col("purchase_count").desc(),
                                                                F.col("product_id").asc())
    top = pop.withColumn("rank", F.row_number().over(order).cast("int")).filter(F.col("rank") <= n)
    joined = favourites.select("customer_id", F.col("favourite_category").alias("product_category_name")) \
        .join(top, "product_category_name")
    return joined.select("customer_id", "rank", "product_id", "product_category_name", "purchase_count")


def customer_recommendations(ranked: DataFrame, products: DataFrame, n: int = 3) -> DataFrame:
    """Each customer's top ``n`` with the product category (untranslated), in rank order."""
    cats = products.groupBy("product_id").agg(F.min("product_category_name").alias("product_category_name"))
    kept = ranked.filter(F.col("rank") <= n).join(cats, "product_id", "left")
    return kept.select("customer_id", "rank", "product_id", "product_category_name", "final_score",
                       "segment").orderBy("customer_id", "rank")
