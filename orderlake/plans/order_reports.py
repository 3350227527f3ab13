"""Reports over the clean orders of the line zone.

Each function takes a session and the root folder holding the tables and
returns the report as a DataFrame; nothing is collected.  They share one
definition of clean orders: valid orders, the current row per ``order_id``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import cleaning, dashboards, enrich, summaries
from orderlake.session import fresh_folder, use_utc
from orderlake.sources import lake_writes
from orderlake.sources.tables import landed_orders

# Run identity used when a caller does not give one.
DEFAULT_JOB_NAME = "order-batch-etl"
DEFAULT_RUN_TIME = dt.datetime(2026, 3, 30, 0, 0, 0)


def enriched_clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """Clean line-zone orders with calendar parts and batch labels."""
    use_utc(spark)
    return enrich.enrich_batch(cleaning.clean_orders(landed_orders(spark, root)))


def build_summary(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Summary ``name`` of the clean orders, not yet written."""
    return summaries.SUMMARIES[name](enriched_clean_orders(spark, root))


def replace_summary(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Build summary ``name``, replace the catalog table of that name with its one file, and read that back."""
    return spark.read.parquet(lake_writes.write_summary(build_summary(spark, root, name),
                                                        fresh_folder(spark, "analytics"), name, name))


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return replace_summary(spark, root, "daily_summary")


def product_performance(spark: SparkSession, root: str) -> DataFrame:
    return replace_summary(spark, root, "product_performance")


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return replace_summary(spark, root, "customer_segments")


def payment_device_analysis(spark: SparkSession, root: str) -> DataFrame:
    return replace_summary(spark, root, "payment_device_analysis")


def hourly_patterns(spark: SparkSession, root: str) -> DataFrame:
    return replace_summary(spark, root, "hourly_patterns")


def summary_revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """The five summaries' order and revenue totals, built from clean orders staged once."""
    staged = lake_writes.stage_table(enriched_clean_orders(spark, root), "clean-orders")
    return summaries.summary_revenue_reconciliation(staged)


def segment_distribution(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.segment_distribution(enriched_clean_orders(spark, root))


def sales_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.sales_heatmap(enriched_clean_orders(spark, root))


def payment_distribution(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.payment_distribution(enriched_clean_orders(spark, root))


def age_histogram(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.age_histogram(enriched_clean_orders(spark, root))


def discount_impact(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.discount_impact(enriched_clean_orders(spark, root))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.top_products(enriched_clean_orders(spark, root))


def drill_down(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.drill_down(enriched_clean_orders(spark, root))


def cross_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.cross_dimensions(enriched_clean_orders(spark, root))


def promo_code_performance(spark: SparkSession, root: str) -> DataFrame:
    return dashboards.promo_code_performance(enriched_clean_orders(spark, root))


def fact_table(spark: SparkSession, root: str, job_name: str = DEFAULT_JOB_NAME,
               run_ts: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """The 39-column fact table built from the typed line zone."""
    use_utc(spark)
    return enrich.fact_rows(cleaning.clean_orders(landed_orders(spark, root)), job_name, run_ts)


LANDED_FACTS_TABLE = "landed_order_facts"


def fact_from_landed_orders(spark: SparkSession, root: str, table: str = LANDED_FACTS_TABLE) -> DataFrame:
    """Build facts from the line zone under ``root`` and replace only their order days in the catalog table.

    Returns the rows that this run wrote.
    """
    path = lake_writes.replace_days(fact_table(spark, root), table, fresh_folder(spark, "processed-orders"))
    return spark.read.parquet(path).select(*enrich.PROCESSED_COLUMNS)
