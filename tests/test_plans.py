"""Physical plans: filters reach the scans, no Python UDFs in the relational
jobs, and per-customer top-n is cut before the shuffle."""

from basketry.plans import reports, rfm_reports, segmentation
from basketry.operators import ranking


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_status_filter_and_pruning_reach_the_orders_scan(spark, data_root):
    plan = _plan(segmentation.segment_summary(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)" in plan
    scan = [line for line in plan.splitlines() if "orders_dataset" in line and "ReadSchema" in line]
    assert scan and all("order_approved_at" not in line for line in scan)


def test_relational_jobs_have_no_python_evaluation(spark, data_root):
    d = f"{data_root}/sf0.001"
    for job in (reports.top_cities, reports.monthly_revenue, rfm_reports.code_summary,
                rfm_reports.segment_profile, segmentation.rfm_segments_gold):
        plan = _plan(job(spark, d))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_n_is_limited_per_group_before_the_shuffle(spark):
    df = spark.createDataFrame([("c", f"p{i}", float(i)) for i in range(50)],
                               "customer_id string, product_id string, final_score double")
    plan = _plan(ranking.top_n_per_customer(df, 10))
    assert "WindowGroupLimit" in plan


def test_cuts_and_statistics_are_one_subquery_each(spark, data_root):
    """Every reference to the cuts (or the scaling statistics) reads one scalar
    subquery, so the scan and join beneath it run once, not once per cut."""
    import re
    d = f"{data_root}/sf0.001"
    # Standardizing also carries the recency anchor of the gold measures: two in all.
    for job, expected in ((rfm_reports.rfm_quintile_scores, 1), (rfm_reports.rfm_quartile_scores, 1),
                          (segmentation.standardize, 2)):
        df = job(spark, d)
        df.write.format("noop").mode("overwrite").save()
        assert len(set(re.findall(r"Subquery subquery#(\d+)", _plan(df)))) == expected, job.__name__


def test_recency_anchor_reuses_the_customer_shuffle(spark, data_root):
    """The latest purchase is read from the per-customer aggregate, so the
    anchor subquery reuses that shuffle instead of joining the feeds again."""
    df = segmentation.segment_summary(spark, f"{data_root}/sf0.001")
    df.collect()
    assert "ReusedExchange" in _plan(df)
