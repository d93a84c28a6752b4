"""Jobs against their reference SQL in DuckDB, on the small tables with NULLs,
repeated rows and repeated keys, and on the sf0.001 tables."""

import pytest

from basketry.plans import quality, recommend, reports, rfm_reports, segmentation, streams
from compare import assert_same, duckdb_over


def recency_at_report_date(spark, data_dir):
    return rfm_reports.recency_as_of(spark, data_dir, rfm_reports.REPORT_AS_OF)


CASES = [
    (segmentation.segment_summary, segmentation.SEGMENT_SUMMARY_SQL),
    (segmentation.clean_orders_silver, segmentation.CLEAN_ORDERS_SQL),
    (segmentation.rfm_segments_gold, segmentation.RFM_SEGMENTS_GOLD_SQL),
    (segmentation.standardize, segmentation.STANDARDIZE_SQL),
    (segmentation.segment_activity, segmentation.SEGMENT_ACTIVITY_SQL),
    (segmentation.table_shape, segmentation.TABLE_SHAPE_SQL),
    (segmentation.segmentation_entry, segmentation.SEGMENTATION_ENTRY_SQL),
    (streams.ingest_feed, streams.INGEST_FEED_SQL),
    (streams.ingest_all_feeds, streams.INGEST_ALL_FEEDS_SQL),
    (streams.clean_orders_incremental, segmentation.CLEAN_ORDERS_SQL),
    (streams.monthly_revenue_streaming, reports.MONTHLY_REVENUE_SQL),
    (reports.order_lines, reports.ORDER_LINES_SQL),
    (reports.paid_lines, reports.PAID_LINES_SQL),
    (reports.review_interactions, reports.REVIEW_INTERACTIONS_SQL),
    (reports.spend_interactions, reports.SPEND_INTERACTIONS_SQL),
    (reports.translate_categories, reports.TRANSLATE_CATEGORIES_SQL),
    (reports.cast_columns, reports.CAST_COLUMNS_SQL),
    (reports.filter_period, reports.FILTER_PERIOD_SQL),
    (reports.day_part, reports.DAY_PART_SQL),
    (reports.monthly_trend, reports.MONTHLY_TREND_SQL),
    (reports.weekday_counts, reports.WEEKDAY_COUNTS_SQL),
    (reports.day_part_counts, reports.DAY_PART_COUNTS_SQL),
    (reports.day_part_wide, reports.DAY_PART_WIDE_SQL),
    (reports.year_over_year, reports.YEAR_OVER_YEAR_SQL),
    (reports.months_of_year, reports.MONTHS_OF_YEAR_SQL),
    (reports.top_cities, reports.TOP_CITIES_SQL),
    (reports.bottom_cities, reports.BOTTOM_CITIES_SQL),
    (reports.top_states, reports.TOP_STATES_SQL),
    (reports.bottom_states, reports.BOTTOM_STATES_SQL),
    (reports.monthly_revenue, reports.MONTHLY_REVENUE_SQL),
    (reports.freight_by_state, reports.FREIGHT_BY_STATE_SQL),
    (reports.seller_performance, reports.SELLER_PERFORMANCE_SQL),
    (reports.sales_by_month_and_state, reports.SALES_BY_MONTH_AND_STATE_SQL),
    (reports.delivery_performance, reports.DELIVERY_PERFORMANCE_SQL),
    (segmentation.rejected_lines, segmentation.REJECTED_LINES_SQL),
    (segmentation.segment_migration, segmentation.SEGMENT_MIGRATION_SQL),
    (quality.duplicate_count, quality.DUPLICATE_COUNT_SQL),
    (quality.duplicate_multiplicity, quality.DUPLICATE_MULTIPLICITY_SQL),
    (quality.null_fraction_wide, quality.NULL_FRACTION_WIDE_SQL),
    (quality.null_fraction_long, quality.NULL_FRACTION_LONG_SQL),
    (quality.null_counts, quality.NULL_COUNTS_SQL),
    (quality.data_quality_profile, quality.DATA_QUALITY_PROFILE_SQL),
    (rfm_reports.rfm_line_measures, rfm_reports.RFM_LINE_MEASURES_SQL),
    (recency_at_report_date, rfm_reports.RECENCY_AS_OF_SQL),
    (rfm_reports.rfm_code, rfm_reports.RFM_CODE_SQL),
    (rfm_reports.rfm_quartile_scores, rfm_reports.RFM_QUARTILE_SCORES_SQL),
    (rfm_reports.segment_grid, rfm_reports.SEGMENT_GRID_SQL),
    (rfm_reports.grid_count, rfm_reports.GRID_COUNT_SQL),
    (rfm_reports.grid_median, rfm_reports.GRID_MEDIAN_SQL),
    (rfm_reports.grid_mean, rfm_reports.GRID_MEAN_SQL),
    (rfm_reports.grid_sum, rfm_reports.GRID_SUM_SQL),
    (rfm_reports.code_summary, rfm_reports.CODE_SUMMARY_SQL),
    (rfm_reports.segment_profile, rfm_reports.SEGMENT_PROFILE_SQL),
    (rfm_reports.segment_share, rfm_reports.SEGMENT_SHARE_SQL),
    (rfm_reports.segment_revenue_share, rfm_reports.SEGMENT_REVENUE_SHARE_SQL),
    (recommend.customer_index, recommend.CUSTOMER_INDEX_SQL),
    (recommend.category_one_hot, recommend.CATEGORY_ONE_HOT_SQL),
    (recommend.product_vectors, recommend.PRODUCT_VECTORS_SQL),
    (recommend.user_profiles, recommend.USER_PROFILES_SQL),
    (recommend.content_scores, recommend.CONTENT_SCORES_SQL),
    (recommend.review_rfm_segments, recommend.REVIEW_RFM_SEGMENTS_SQL),
    (recommend.favourite_category, recommend.FAVOURITE_CATEGORY_SQL),
    (recommend.category_suggestions, recommend.CATEGORY_SUGGESTIONS_SQL),
    (recommend.cold_start, recommend.COLD_START_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duckdb_over(data_dir), sql)
