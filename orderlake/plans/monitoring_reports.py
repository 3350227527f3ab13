"""Telemetry, log and lake-listing reports over the monitoring tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import monitoring
from orderlake.session import use_utc
from orderlake.sources.tables import (ALARM_RULES, LAKE_OBJECTS, LOG_LINES, METRIC_POINTS, ORDER_STREAM,
                                      read_table)


def metric_rollup(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return monitoring.metric_rollup(read_table(spark, root, METRIC_POINTS))


def evaluate_alarms(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return monitoring.evaluate_alarms(read_table(spark, root, METRIC_POINTS), read_table(spark, root, ALARM_RULES))


def alarm_transitions(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return monitoring.alarm_transitions(read_table(spark, root, METRIC_POINTS),
                                        read_table(spark, root, ALARM_RULES))


def trailing_total(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return monitoring.trailing_total(read_table(spark, root, METRIC_POINTS))


def monitoring_panels(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return monitoring.monitoring_panels(read_table(spark, root, METRIC_POINTS))


def recent_errors(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.recent_errors(read_table(spark, root, LOG_LINES))


def error_log_rollup(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return monitoring.error_log_rollup(read_table(spark, root, LOG_LINES))


def lake_inventory(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.lake_inventory(read_table(spark, root, LAKE_OBJECTS))


def shard_throughput(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return monitoring.shard_throughput(read_table(spark, root, ORDER_STREAM))


def alarm_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Every alarm of a rule from its start to its end, with the errors logged meanwhile."""
    use_utc(spark)
    return monitoring.alarm_incidents(read_table(spark, root, METRIC_POINTS), read_table(spark, root, ALARM_RULES),
                                      read_table(spark, root, LOG_LINES))
