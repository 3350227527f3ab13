"""Reports on customers over time: profiles in force, their history, and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import as_known, cleaning, profile_history, reach, retention
from orderlake.plans.order_reports import enriched_clean_orders
from orderlake.session import fresh_folder, use_utc
from orderlake.sources.tables import PROFILE_WRITES, landed_orders, read_table


def orders_with_profile_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Every clean order with the loyalty tier and location that its customer had when it was placed."""
    use_utc(spark)
    orders = cleaning.clean_orders(landed_orders(spark, root)).select("order_id", "customer_id", "order_timestamp", "total_amount")
    return profile_history.attach_profile_as_of(orders, read_table(spark, root, PROFILE_WRITES))


def customer_profile_history(spark: SparkSession, root: str) -> DataFrame:
    """The location and loyalty tier of every customer over time."""
    use_utc(spark)
    return profile_history.profile_versions(read_table(spark, root, PROFILE_WRITES))


def customer_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Weekly retention of customers by the week of their first clean order."""
    use_utc(spark)
    return retention.retention_cohorts(cleaning.clean_orders(landed_orders(spark, root)))


def daily_revenue_as_known(spark: SparkSession, root: str) -> DataFrame:
    """How late and corrected orders changed the revenue of each order date."""
    use_utc(spark)
    return as_known.daily_revenue_as_known(landed_orders(spark, root))


REACH_TABLE = "customer_reach_by_day"


def customer_reach(spark: SparkSession, root: str, table: str = REACH_TABLE) -> DataFrame:
    """Summarise the customers of every order date anew and answer weeks, months and segments from that."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    reach.store_sketches(enriched_clean_orders(spark, root), table, fresh_folder(spark, "customer-reach"))
    return reach.customer_reach(spark, table)
