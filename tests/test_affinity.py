"""Products bought by the same customers, by brute force and against reference SQL."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from basketry.operators.affinity import product_affinity
from basketry.plans import customers as reports
from compare import assert_same, duckdb_over


@pytest.mark.parametrize("large_basket, block_rows", [(100, 2000), (6, 4), (1, 7)])
def test_pairs_whatever_the_basket_sizes(spark, large_basket, block_rows):
    rng = random.Random(3)
    rows = [(f"c{c}", f"p{int(rng.paretovariate(0.7)) % 30}") for c in range(60) for _ in range(rng.choice([1, 2, 5, 40]))]
    rows += rows[:50] + [(None, "p1"), ("nothing known", None)]
    baskets = defaultdict(set)
    for customer, product in rows:
        if customer:
            baskets[customer] |= {product} - {None}
    single = Counter(p for basket in baskets.values() for p in basket)
    both = Counter(pair for basket in baskets.values() for pair in combinations(sorted(basket), 2))
    expected = {(a, b): (n, single[a], single[b], n / len(baskets), n * len(baskets) / (single[a] * single[b]))
                for (a, b), n in both.items() if n >= 3}
    found = product_affinity(spark.createDataFrame(rows, "customer_id string, product_id string"),
                             large_basket=large_basket, block_rows=block_rows).collect()
    assert len(found) == len(expected) > 20
    assert {(r[0], r[1]): tuple(r)[2:] for r in found} == expected


def test_no_lines_no_pairs(spark):
    assert product_affinity(spark.createDataFrame([], "customer_id string, product_id string")).collect() == []


@pytest.mark.parametrize("table", ["sf0.001", "sf0.01", "odd"])
def test_reference_sql(spark, data_root, table):
    folder = f"{data_root}/{table}"
    assert_same(reports.product_affinity(spark, folder), duckdb_over(folder), reports.PRODUCT_AFFINITY_SQL)
