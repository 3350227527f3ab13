"""Clean-order reports against independent SQL at sf0.01."""

from __future__ import annotations

import pytest

from orderlake.plans import order_reports, order_reports_sql
from tests.oracle import assert_same_rows

CASES = [
    ("daily_summary", order_reports_sql.DAILY_SUMMARY_SQL),
    ("product_performance", order_reports_sql.PRODUCT_PERFORMANCE_SQL),
    ("customer_segments", order_reports_sql.CUSTOMER_SEGMENTS_SQL),
    ("payment_device_analysis", order_reports_sql.PAYMENT_DEVICE_ANALYSIS_SQL),
    ("hourly_patterns", order_reports_sql.HOURLY_PATTERNS_SQL),
    ("segment_distribution", order_reports_sql.SEGMENT_DISTRIBUTION_SQL),
    ("sales_heatmap", order_reports_sql.SALES_HEATMAP_SQL),
    ("payment_distribution", order_reports_sql.PAYMENT_DISTRIBUTION_SQL),
    ("age_histogram", order_reports_sql.AGE_HISTOGRAM_SQL),
    ("discount_impact", order_reports_sql.DISCOUNT_IMPACT_SQL),
    ("top_products", order_reports_sql.TOP_PRODUCTS_SQL),
    ("drill_down", order_reports_sql.DRILL_DOWN_SQL),
    ("cross_dimensions", order_reports_sql.CROSS_DIMENSIONS_SQL),
    ("summary_revenue_reconciliation", order_reports_sql.SUMMARY_REVENUE_RECONCILIATION_SQL),
    ("promo_code_performance", order_reports_sql.PROMO_CODE_PERFORMANCE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, sf001, odd, name, sql):
    for root in (sf001, odd):
        assert_same_rows(getattr(order_reports, name)(spark, root), sql, root)


def test_summary_replaces_its_table_with_one_file(spark, sf001, odd):
    for root in (odd, sf001):
        rows = order_reports.hourly_patterns(spark, root).collect()
        table = spark.table("hourly_patterns")
        assert table.collect() == rows and len(table.inputFiles()) == 1
