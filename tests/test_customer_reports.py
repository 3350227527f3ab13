"""Reports on customers over time against independent SQL, and the cases at their borders."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake.operators import profile_history, reach
from orderlake.plans import customer_reports, customer_reports_sql
from orderlake.plans.order_reports import enriched_clean_orders
from tests.oracle import assert_same_rows

CASES = [
    (customer_reports.orders_with_profile_as_of, customer_reports_sql.ORDERS_WITH_PROFILE_AS_OF_SQL),
    (customer_reports.customer_profile_history, customer_reports_sql.CUSTOMER_PROFILE_HISTORY_SQL),
    (customer_reports.customer_retention_cohorts, customer_reports_sql.CUSTOMER_RETENTION_COHORTS_SQL),
    (customer_reports.daily_revenue_as_known, customer_reports_sql.DAILY_REVENUE_AS_KNOWN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, odd, job, sql):
    for root in (sf001, odd):
        assert_same_rows(job(spark, root), sql, root)


def test_cohorts_hold_every_clean_order(spark, odd):
    total = customer_reports.customer_retention_cohorts(spark, odd).agg(F.sum("order_count")).first()[0]
    assert total == enriched_clean_orders(spark, odd).count()


def at(hour: int, minute: int = 0, day: int = 1) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute)


def test_profile_in_force_at_borders(spark):
    writes = spark.createDataFrame([
        ("c", at(10), 1, "Gold", "NY"), ("c", at(10), 2, None, "CA"), ("c", at(10, 30), 3, "Silver", None), ("c", at(10), 2, None, "CA"),
        ("c", at(9, 0, 5), 4, "Bronze", "TX"), ("other", at(1), 5, "Gold", "NY")],
        "customer_id string, changed_at timestamp, change_seq long, loyalty_tier string, location string")
    orders = spark.createDataFrame([(1, "c", at(9, 59)), (2, "c", at(10)), (3, "c", at(10, 29)), (4, "c", at(10, 30)), (5, "c", at(3, 0, 3)),
                                    (6, "none", at(12)), (1, "c", at(9, 59))], "order_id long, customer_id string, order_timestamp timestamp")
    rows = profile_history.attach_profile_as_of(orders, writes).orderBy("order_id").collect()
    assert [tuple(r)[3:] for r in rows] == [(None, None, None), (None, None, None), (None, "CA", at(10)), (None, "CA", at(10)),
                                            ("Silver", None, at(10, 30)), ("Silver", None, at(10, 30)), (None, None, None)]
    assert profile_history.attach_profile_as_of(orders, writes.limit(0)).where("loyalty_tier is null").count() == 7


def test_reach_is_close_and_only_changed_days_are_replaced(spark, sf001, tmp_path):
    orders = enriched_clean_orders(spark, sf001).select(
        "customer_id", "customer_segment", "order_timestamp", "order_year", "order_month", "order_day").persist()
    table, root = "reach_test", str(tmp_path)

    def check(orders):
        day = F.to_date("order_timestamp")
        rows = orders.select("customer_id", F.explode(F.array("customer_segment", F.lit("All"))).alias("segment"), day.alias("day"))
        exact = {}
        for period in ("week", "month"):
            start = F.to_date(F.date_trunc(period, "day"))
            for r in rows.groupBy(start.alias("s"), "segment").agg(F.count("*").alias("n"), F.countDistinct("customer_id").alias("c")).collect():
                exact[period, r.s, r.segment] = (r.n, r.c)
        got = {tuple(r)[:3]: tuple(r)[3:] for r in reach.customer_reach(spark, table).collect()}
        assert got.keys() == exact.keys()
        assert all(got[k][0] == n and abs(got[k][1] - c) <= 0.05 * c for k, (n, c) in exact.items())

    reach.store_sketches(orders, table, root)
    check(orders)
    stored = {r[0] for r in spark.table(table).select(F.col("_metadata.file_path")).distinct().collect()}
    gone, changed = dt.date(2026, 3, 10), dt.date(2026, 3, 11)
    day = F.to_date("order_timestamp")
    orders = orders.where((day != gone) & ((day != changed) | (F.col("customer_segment") != "Gen X")))
    reach.store_sketches(orders, table, root, [gone, changed])
    check(orders)
    now = {r[0] for r in spark.table(table).select(F.col("_metadata.file_path")).distinct().collect()}
    assert len(now - stored) == 1 and len(stored - now) == 2
