"""Content side of the recommender: category one-hot, product vectors, taste
profiles and cosine scores."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.scoring import cosine, norm, one_hot


def category_index(translated: DataFrame, category: str = "product_category_name_english") -> DataFrame:
    """Categories numbered 0..c-1 by row count descending, ties by name, with c.

    The window runs over the category aggregate, one row per category, whose
    size is bounded by the category dictionary, not by the data."""
    counts = translated.groupBy(category).agg(F.count("*").alias("_rows"))
    order = Window.orderBy(F.col("_rows").desc(), F.col(category).asc())
    return counts.select(
        category,
        (F.row_number().over(order) - 1).cast("int").alias("category_index"),
        F.count("*").over(Window.partitionBy()).cast("int").alias("category_count"))


def category_one_hot(translated: DataFrame, category: str = "product_category_name_english") -> DataFrame:
    """Frequency-indexed one-hot of the category, width c - 1: the least frequent
    category is all zeros. One row per input row."""
    index = category_index(translated, category)
    joined = translated.join(index, category, "inner")
    return joined.select(
        "product_id", category, "category_index",
        one_hot(F.col("category_index"), F.col("category_count") - 1).alias("one_hot"))


def product_vectors(translated: DataFrame, weight: str = "product_weight_g",
                    scale_weight: float | None = None) -> DataFrame:
    """Category one-hot followed by the weight (raw grams, or divided by
    ``scale_weight``); products without a weight are left out."""
    encoded = _with_weight(translated, weight)
    w = F.col("_weight").cast("double")
    if scale_weight:
        w = w / F.lit(float(scale_weight))
    kept = encoded.filter(F.col("_weight").isNotNull() & ~F.isnan(F.col("_weight")))
    return kept.select("product_id", F.concat(F.col("one_hot"), F.array(w)).alias("features"))


def _with_weight(translated: DataFrame, weight: str) -> DataFrame:
    index = category_index(translated)
    joined = translated.join(index, "product_category_name_english", "inner")
    return joined.select(
        "product_id", F.col(weight).cast("double").alias("_weight"),
        one_hot(F.col("category_index"), F.col("category_count") - 1).alias("one_hot"))


def unit_vectors(table: DataFrame, key: str, vector: str) -> DataFrame:
    """``id`` and ``features``: the vectors at length 1, whose dot products are cosines.
    Rows without a vector, or with a zero one, are left out."""
    length = norm(F.col(vector))
    return table.where(length > 0).select(
        F.col(key).alias("id"), F.transform(vector, lambda x: x / length).alias("features"))


def user_profiles(interactions: DataFrame, vectors: DataFrame) -> DataFrame:
    """Element-wise mean of the product vectors over a customer's interaction rows.

    One MLlib Summarizer aggregate per customer, combined map-side, so a
    customer with a large share of the rows is summed in parallel."""
    joined = interactions.select("customer_id", "product_id").join(vectors, "product_id", "inner")
    agg = joined.groupBy("customer_id").agg(
        Summarizer.mean(array_to_vector(F.col("features"))).alias("_mean"))
    return agg.select("customer_id", vector_to_array(F.col("_mean")).alias("profile"))


def content_scores(pairs: DataFrame, profiles: DataFrame, vectors: DataFrame,
                   with_missing_flag: bool = False) -> DataFrame:
    """Cosine of the customer's profile and the product's vector for each pair.
    A missing, empty or zero vector scores 0. Products with several equal
    vector rows are reduced to one first. Norms are computed once per profile
    and per product, so each pair costs one dot product."""
    one_vector = vectors.groupBy("product_id").agg(F.first("features").alias("features")) \
        .withColumn("_vn", norm(F.col("features")))
    normed = profiles.select("customer_id", "profile", norm(F.col("profile")).alias("_pn"))
    joined = pairs.join(normed, "customer_id", "left").join(one_vector, "product_id", "left")
    cols = [F.col(c) for c in pairs.columns]
    score = cosine(F.col("profile"), F.col("features"), F.col("_pn"), F.col("_vn"))
    out = [*cols, score.alias("content_score")]
    if with_missing_flag:
        out.append((F.col("profile").isNull() | F.col("features").isNull()).alias("content_missing"))
    return joined.select(*out)
