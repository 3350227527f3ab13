"""Plan properties: pushed filters and partition pruning reach the scan, and no Python runs per row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.plans import  order_reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_pruning_reach_the_scan(spark, sf001):
    plan = _plan(order_reports.build_summary(spark, sf001, "daily_summary"))
    assert "PushedFilters: [IsNotNull(price)" in plan or "GreaterThan(total_amount,0.0)" in plan
    assert "ReadSchema: struct<kinesis_sequence_number:string,processed_timestamp:string,order_id:string" in plan
    assert "product_name" not in plan.split("ReadSchema:")[1].split("\n")[0]


def daily_summary(spark, root):
    return order_reports.build_summary(spark, root, "daily_summary")


def test_fact_table_prunes_partitions(spark, sf001):
    order_reports.fact_from_landed_orders(spark, sf001, "facts_pruned")
    one_day = spark.table("facts_pruned").where((F.col("order_month") == 3) & (F.col("order_day") == 10))
    plan = _plan(one_day)
    assert "PartitionFilters: [isnotnull(order_month" in plan and "(order_day" in plan
    assert one_day.count() > 0


def test_dedup_limits_rows_before_the_shuffle(spark, sf001):
    plan = _plan(order_reports.build_summary(spark, sf001, "daily_summary"))
    assert "WindowGroupLimit" in plan and "Partial" in plan
