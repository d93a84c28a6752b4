"""Products that the same customers buy."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _shared_buyers(one: pd.DataFrame, two: pd.DataFrame, least: int, columns: int = 4096) -> pd.DataFrame:
    """The pairs of a product of ``one`` and a product of ``two`` with at least ``least`` buyers in common."""
    buyers = np.unique(np.concatenate([*one["buyers"], *two["buyers"]]))
    both = np.zeros((len(one), len(two)), dtype=np.float32)
    for start in range(0, len(buyers), columns):
        some = buyers[start:start + columns]
        bought = []
        for block in (one, two):
            table = np.zeros((len(block), len(some)), dtype=np.float32)
            for row, ids in enumerate(block["buyers"]):
                table[row, np.searchsorted(some, ids[(ids >= some[0]) & (ids <= some[-1])])] = 1
            bought.append(table)
        both += bought[0] @ bought[1].T
    a, b = np.nonzero(both >= least)
    first, second = one["product_id"].to_numpy()[a], two["product_id"].to_numpy()[b]
    found = pd.DataFrame({"product_a": first, "product_b": second, "customers_both": both[a, b].astype(np.int64)})
    return found[first < second] if one is two else found


def _pairs_of_large_baskets(sets: DataFrame, least: int, block_rows: int) -> DataFrame:
    """Pairs of products with at least ``least`` of the buyers listed in ``sets`` in common.

    Products are dealt into blocks, and each pair of blocks is one task's work."""
    blocks = F.ceil(sets.agg(F.count("*")).scalar() / block_rows)
    dealt = sets.withColumn("_blocks", blocks).withColumn("_own", F.pmod(F.xxhash64("product_id"), "_blocks")) \
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))) \
        .select("product_id", "buyers", "_own", F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j"))

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        first = frame["_own"] == frame["_i"]
        one = frame[first]
        two = one if frame["_i"].iloc[0] == frame["_j"].iloc[0] else frame[~first]
        if not len(one) or not len(two):
            return pd.DataFrame({"product_a": [], "product_b": [], "customers_both": []})
        return _shared_buyers(one, two, least)

    pairs = dealt.groupBy("_i", "_j").applyInPandas(compare, "product_a string, product_b string, customers_both long")
    return pairs.select(F.least("product_a", "product_b").alias("product_a"),
                        F.greatest("product_a", "product_b").alias("product_b"), "customers_both")


def product_affinity(silver: DataFrame, min_customers: int = 3, large_basket: int = 100,
                     block_rows: int = 2000) -> DataFrame:
    """Pairs of products that at least ``min_customers`` customers have both bought, with support and lift.

    Orders, lines and copies don't matter, only whether a customer ever bought a
    product. Lines without a customer are left out; those without a product only
    count their customer.

    Products with too few buyers can't be in a pair and go first. Customers with up
    to ``large_basket`` products list their pairs, which are counted before they are
    shuffled. The few with more, such as resellers, would list too many: each product
    keeps the set of its buyers among them, and the sets are intersected, for pairs that
    other customers bought too one by one, and for all others in blocks.
    """
    known = silver.where("customer_id is not null")
    bought = known.where("product_id is not null").select("customer_id", "product_id").distinct()
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("customers")).where(F.col("customers") >= min_customers)
    kept = bought.join(buyers.select("product_id"), "product_id")
    sizes = kept.groupBy("customer_id").agg(F.count("*").alias("products")).where("products > 1")
    baskets = kept.join(sizes, "customer_id")

    small = baskets.where(F.col("products") <= large_basket)
    listed = small.select("customer_id", F.col("product_id").alias("product_a")) \
        .join(small.select("customer_id", F.col("product_id").alias("product_b")), "customer_id") \
        .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("customers_both"))
    sets = baskets.where(F.col("products") > large_basket).groupBy("product_id").agg(
        F.sort_array(F.collect_set(F.xxhash64("customer_id"))).alias("buyers"))

    def of(product: str) -> DataFrame:
        return sets.select(F.col("product_id").alias(product), F.col("buyers").alias(f"_{product}"))

    common = F.coalesce(F.size(F.array_intersect("_product_a", "_product_b")), F.lit(0))
    mixed = listed.join(of("product_a"), "product_a", "left").join(of("product_b"), "product_b", "left").select(
        "product_a", "product_b", (F.col("customers_both") + F.greatest(common, F.lit(0))).alias("customers_both"))
    large = _pairs_of_large_baskets(sets.where(F.size("buyers") >= min_customers), min_customers, block_rows) \
        .join(listed, ["product_a", "product_b"], "left_anti")

    def count_of(product: str) -> DataFrame:
        return buyers.select(F.col("product_id").alias(product), F.col("customers").alias(product.replace("product", "customers")))

    everyone = known.agg(F.count_distinct("customer_id")).scalar()
    return mixed.where(F.col("customers_both") >= min_customers).unionByName(large) \
        .join(count_of("product_a"), "product_a").join(count_of("product_b"), "product_b") \
        .withColumn("_all", everyone).select(
            "product_a", "product_b", "customers_both", "customers_a", "customers_b",
            (F.col("customers_both") / F.col("_all")).alias("support"),
            (F.col("customers_both") * F.col("_all") / (F.col("customers_a") * F.col("customers_b"))).alias("lift"))
