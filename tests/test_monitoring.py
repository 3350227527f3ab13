"""Telemetry, log and lake reports against independent SQL, and the alarm boundary cases."""

from __future__ import annotations

import datetime as dt

import pytest
from orderlake.plans import monitoring_reports, monitoring_reports_sql
from tests.oracle import assert_same_rows

CASES = [
    (monitoring_reports.metric_rollup, monitoring_reports_sql.METRIC_ROLLUP_SQL),
    (monitoring_reports.evaluate_alarms, monitoring_reports_sql.EVALUATE_ALARMS_SQL),
    (monitoring_reports.alarm_transitions, monitoring_reports_sql.ALARM_TRANSITIONS_SQL),
    (monitoring_reports.alarm_incidents, monitoring_reports_sql.ALARM_INCIDENTS_SQL),
    (monitoring_reports.trailing_total, monitoring_reports_sql.TRAILING_TOTAL_SQL),
    (monitoring_reports.monitoring_panels, monitoring_reports_sql.MONITORING_PANELS_SQL),
    (monitoring_reports.recent_errors, monitoring_reports_sql.RECENT_ERRORS_SQL),
    (monitoring_reports.error_log_rollup, monitoring_reports_sql.ERROR_LOG_ROLLUP_SQL),
    (monitoring_reports.lake_inventory, monitoring_reports_sql.LAKE_INVENTORY_SQL),
    (monitoring_reports.shard_throughput, monitoring_reports_sql.SHARD_THROUGHPUT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, odd, job, sql):
    for root in (sf001, odd):
        assert_same_rows(job(spark, root), sql, root)


RULE_SCHEMA = ("rule_name string, namespace string, metric_name string, dimensions map<string,string>, "
               "statistic string, period_s int, evaluation_periods int, threshold double, "
               "treat_missing_data string, notifies boolean")
POINT_SCHEMA = "namespace string, metric_name string, dimensions map<string,string>, ts timestamp, value double"
