"""Customers over time and recommendations on unseen purchases, by hand and by brute force."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest

from basketry.functions.stats import latest_before
from basketry.operators import customers
from basketry.plans import customers as reports
from compare import assert_same, duckdb_over

START = datetime(2018, 1, 1, 12)
LINE = "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz, price double, customer_state string, " \
       "purchase_yearmonth string"


def lines(spark, orders):
    return spark.createDataFrame(
        [(order, customer, START + timedelta(days=day), price, "SP", f"{START + timedelta(days=day):%Y%m}")
         for order, customer, day, price in orders], LINE)


def test_segment_just_before_buying(spark):
    rows = lines(spark, [("o1", "c1", 0, 0.1), ("o1", "c1", 0, 0.2), ("o2", "c1", 10, None), ("o3", "c1", 10, 1.0),
                         ("o4", "c1", 20, 1.0), ("o5", "c1", 200, 1.0), ("o6", None, 1, 1.0), ("o7", "c2", 300, 1.0)])
    found = {r.order_id: (r.earlier_orders, r.days_since_last, r.segment, r.revenue)
             for r in customers.segment_at_purchase(rows).collect()}
    assert found == {"o1": (0, None, "New", 0.3), "o2": (1, 10, "Potential", None), "o3": (1, 10, "Potential", 1.0),
                     "o4": (3, 10, "Loyal", 1.0), "o5": (4, 180, "At Risk", 1.0), "o7": (0, None, "New", 1.0)}


def test_earlier_rows_of_groups_that_span_ranges(spark):
    rows = [("hot", i, 1 + i % 3) for i in range(500)] + [(f"g{i}", 7, 2) for i in range(40)]
    found = latest_before(spark.createDataFrame(rows, "g string, at long, w long"), "g", "at", "w").collect()
    total, last = defaultdict(int), {}
    expected = {}
    for group, at, weight in sorted(rows):
        expected[group, at] = (total[group], last.get(group))
        total[group] += weight
        last[group] = at
    assert {(r.g, r["at"]): (r.weight_before, r.latest_before) for r in found} == expected and len(found) == len(rows)


def test_repurchase_curve_by_hand(spark):
    # a returns after 2 days, b after 5, c and d wait for 3 and 10 days.
    rows = lines(spark, [("1", "a", 0, 1.0), ("2", "a", 2, 1.0), ("2", "a", 2, 1.0), ("3", "a", 9, 1.0), ("4", "b", 1, 1.0),
                         ("5", "b", 6, 1.0), ("6", "c", 7, 1.0), ("7", "d", 0, 1.0), ("8", None, 0, 1.0), ("9", "b", 10, 1.0)])
    found = [tuple(r) for r in customers.repurchase_curve(rows).orderBy("days").collect()]
    assert [row[:3] for row in found] == [(2, 4, 1), (5, 2, 1)]
    assert [row[3] for row in found] == pytest.approx([1 / 4, 1 - 3 / 4 * 1 / 2])


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_reports_equal_their_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duckdb_over(data_dir)
    assert_same(reports.segment_at_purchase(spark, data_dir), con, reports.SEGMENT_AT_PURCHASE_SQL)
    assert_same(reports.repurchase_curve(spark, data_dir), con, reports.REPURCHASE_CURVE_SQL)
    assert_same(reports.active_customers_any_period(spark, data_dir), con, reports.ACTIVE_CUSTOMERS_SQL, rel=0.02)
