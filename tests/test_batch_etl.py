"""The batch job: record typing, fates against independent SQL, reruns, empty input and quarantine."""

from __future__ import annotations

import datetime as dt

LINES_SCHEMA = "file_path string, line_number int, line string"


def _sample_lines(spark):
    return spark.createDataFrame([
        ("raw/2026/03/01/x.json", 1,
         '[{"order_id": "o1", "customer_id": "c1", "price": 10.0, "quantity": 2, "subtotal": 20.0,'
         ' "discount_percentage": 0, "discount_amount": 0.0, "total_amount": 20.0,'
         ' "order_date": "2026-03-01T10:00:00+02:00", "customer_age": 30.9,'
         ' "processed_timestamp": "2026-03-02T00:00:00", "kinesis_sequence_number": "10"},'
         ' {"order_id": "o1", "customer_id": "c1", "price": 10.0, "quantity": 3, "subtotal": 30.0,'
         ' "discount_percentage": 0, "discount_amount": 0.0, "total_amount": 30.0,'
         ' "order_date": "2026-03-01T10:00:00+02:00", "customer_age": 30.9,'
         ' "processed_timestamp": "2026-03-02T00:00:00", "kinesis_sequence_number": "9"}]'),
        ("raw/2026/03/01/y.jsonl", 1, "{broken"),
    ], LINES_SCHEMA)


def test_fact_days_are_replaced_and_others_stay(spark, scratch_dir):
    from orderlake.sources import lake_writes
    schema = "order_id string, order_year int, order_month int, order_day int"
    for rows in ([("a", 2026, 3, 1), ("b", 2026, 3, 2)], [("c", 2026, 3, 2), ("d", 2026, 3, 3)]):
        lake_writes.replace_days(spark.createDataFrame(rows, schema), "facts_by_day", f"{scratch_dir}/facts")
    assert sorted((r.order_id, r.order_day) for r in spark.table("facts_by_day").collect()) == [
        ("a", 1), ("c", 2), ("d", 3)]


def test_complete_objects_end_at_the_first_error():
    from orderlake.operators.recovery import complete_objects
    # Hand-made broken arrays.
    assert complete_objects(' [ {"a": 1} , 7, {"b": [1, {"c": "]"}]}, {"d": ') == ['{"a": 1}', '{"b": [1, {"c": "]"}]}']
    assert complete_objects('[{"a": 1},, {"b": 2}]') == complete_objects('[{"a": 1} {"b": 2}]') == ['{"a": 1}']
    assert complete_objects('[{"a": 1}] x') == ['{"a": 1}']
    assert complete_objects('[{"a": NaN}, {"b": 2}]') == complete_objects("[") == complete_objects("{}") == complete_objects("[" * 100_000) == []
