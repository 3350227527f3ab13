"""Boundary cases of the batch rules: bands, calendar parts, offsets, validity and money."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlake.functions import rules, timeparse
from orderlake.functions.money import money_sum
from orderlake.operators import cleaning, enrich


def _eval(spark, rows, schema, *exprs):
    df = spark.createDataFrame(rows, schema)
    return [tuple(r) for r in df.select(*exprs).collect()]


def test_segment_bands(spark):
    ages = [(24,), (25,), (39,), (40,), (54,), (55,), (69,), (70,), (None,)]
    got = [r[0] for r in _eval(spark, ages, "age int", rules.batch_segment(F.col("age")))]
    assert got == ["Gen Z", "Millennial", "Millennial", "Gen X", "Gen X", "Boomer", "Boomer", "Silent", "Silent"]
    stream = [r[0] for r in _eval(spark, ages[:-1], "age int", rules.stream_segment(F.col("age")))]
    assert stream[-1] == "Boomer" and stream[:7] == got[:7]


def test_size_and_value_bands(spark):
    totals = [(49.99,), (50.0,), (199.99,), (200.0,), (499.99,), (500.0,), (500.01,)]
    got = _eval(spark, totals, "t double", rules.order_size(F.col("t")), rules.batch_high_value(F.col("t")),
                rules.stream_high_value(F.col("t")))
    assert [g[0] for g in got] == ["Small", "Medium", "Medium", "Large", "Large", "Extra Large", "Extra Large"]
    assert [g[1] for g in got] == [False] * 5 + [True, True]
    assert [g[2] for g in got] == [False] * 6 + [True]


def test_day_parts(spark):
    hours = [(5,), (6,), (11,), (12,), (17,), (18,)]
    got = [r[0] for r in _eval(spark, hours, "h int", rules.day_part(F.col("h")))]
    assert got == ["Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening"]


def test_order_time_validity_and_utc_shift(spark):
    texts = [("2024-01-06T23:30:00-05:00",), ("2024-12-30",), ("2024-01-06 10:00:00.5",), ("2024-01-06T10:00:00Z",),
             ("not-a-date",), ("",), ("06/01/2024 10:00",), (None,), ("2024-02-30",)]
    got = _eval(spark, texts, "d string", timeparse.is_iso_order_time(F.col("d")), timeparse.iso_to_utc(F.col("d")))
    assert [g[0] for g in got] == [True, True, True, True, False, False, False, False, False]
    assert got[0][1] == dt.datetime(2024, 1, 7, 4, 30)
    assert got[1][1] == dt.datetime(2024, 12, 30, 0, 0)
    assert got[2][1] == dt.datetime(2024, 1, 6, 10, 0, 0, 500000)


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 12, 30, 8, 15),), (dt.datetime(2024, 1, 6, 12),),
                                (dt.datetime(2024, 1, 7, 12),), (dt.datetime(2024, 1, 8, 12),)], "order_timestamp timestamp")
    rows = enrich.add_batch_labels(enrich.add_calendar(df.withColumns({
        "customer_age": F.lit(30), "total_amount": F.lit(10.0), "discount_percentage": F.lit(None).cast("bigint"),
        "discount_amount": F.lit(None).cast("double"), "subtotal": F.lit(200.0), "quantity": F.lit(2)}))).collect()
    first = rows[0]
    assert (first.order_year, first.order_week, first.order_quarter, first.order_minute) == (2024, 1, 4, 15)
    assert [r.order_weekday for r in rows[1:]] == [7, 1, 2]
    assert [r.is_weekend for r in rows[1:]] == [True, True, False]
    assert first.discount_rate == 0.0 and first.is_discounted is False and first.actual_discount_amount == 0.0


def test_actual_discount_falls_back_to_rate(spark):
    df = spark.createDataFrame([(200.0, 10, None, 30, 10.0, 2)],
                               "subtotal double, discount_percentage bigint, discount_amount double, "
                               "customer_age int, total_amount double, quantity int")
    row = enrich.add_batch_labels(df.withColumns({"order_weekday": F.lit(2), "order_hour": F.lit(3)})).first()
    assert row.actual_discount_amount == 20.0 and row.is_discounted


def test_money_sums_are_exact(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (44783.59,)] * 3, "v double")
    assert df.agg(money_sum(F.col("v"))).first()[0] == 134351.67


def test_dedup_prefers_latest_time_then_larger_number(spark):
    # Hand-made landed rows: the same order handled three times.
    rows = [("9", "2026-03-01T10:00:00", "o1", 1.0), ("10", "2026-03-01T10:00:00", "o1", 2.0),
            ("99", "2026-03-01T09:00:00.5", "o1", 3.0), (None, "2026-03-01T08:00:00", None, 4.0)]
    df = spark.createDataFrame(rows, "kinesis_sequence_number string, processed_timestamp string, order_id string, "
                                     "total_amount double")
    current = cleaning.current_orders(df).collect()
    assert len(current) == 1 and current[0].total_amount == 2.0
