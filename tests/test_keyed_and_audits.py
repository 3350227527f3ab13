"""Keyed-table jobs, lookups and audits against independent SQL, plus laws of the approximate reports."""

from __future__ import annotations

import base64
import json

import pytest
from pyspark.sql import functions as F

from orderlake.plans import keyed_reports
from tests.oracle import duckdb_result


def test_published_records_decode_to_their_rows(spark, sf001):
    records = keyed_reports.order_publish(spark, sf001).collect()
    landed = duckdb_result("SELECT * FROM landed_orders WHERE customer_id IS NOT NULL", sf001)
    assert len(records) == len(landed)
    decoded = [json.loads(base64.b64decode(r.data, validate=True).decode("utf-8")) for r in records]
    assert all("\n" not in r.data for r in records)
    assert all(len(d) == 23 for d in decoded)
    assert all(r.partition_key == d["customer_id"] for r, d in zip(records, decoded))
    by_seq = {}
    for d in decoded:
        by_seq.setdefault((d["order_id"], d["total_amount"], d["order_date"]), 0)
        by_seq[(d["order_id"], d["total_amount"], d["order_date"])] += 1
    want = {}
    for row in landed.itertuples():
        key = (row.order_id, None if row.total_amount != row.total_amount else row.total_amount, row.order_date)
        want[key] = want.get(key, 0) + 1
    assert by_seq == want


def test_upsert_replaces_whole_rows(spark):
    from orderlake.operators import keyed
    current = spark.createDataFrame([("c1", 30, "NY"), ("c2", 40, "CA")], "customer_id string, age int, location string")
    updates = spark.createDataFrame([("c2", None, "TX"), ("c3", 22, None)], "customer_id string, age int, location string")
    rows = {r.customer_id: r for r in keyed.upsert_rows(current, updates, "customer_id").collect()}
    assert set(rows) == {"c1", "c2", "c3"}
    assert rows["c2"].age is None and rows["c2"].location == "TX"
    assert rows["c1"].age == 30


def test_routing_keeps_each_customer_on_one_shard(spark, sf001):
    from orderlake.operators import keyed
    records = keyed.route_to_shards(keyed_reports.order_publish(spark, sf001), 4)
    tagged = records.withColumn("shard", F.spark_partition_id()).select("partition_key", "shard").distinct()
    spread = tagged.groupBy("partition_key").agg(F.count("*").alias("n"))
    assert spread.where("n > 1").count() == 0


def test_order_profiles_reach_the_keyed_customer_table(spark, sf001):
    before = {r.customer_id: r for r in keyed_reports.customer_profile_upsert(spark, sf001, "customers_upserted").collect()}
    applied = {r.customer_id: r for r in
               keyed_reports.customer_profiles_from_orders(spark, sf001, table="customers_upserted").collect()}
    after = {r.customer_id: r for r in spark.table("customers_upserted").collect()}
    assert set(after) == set(before) | set(applied)
    assert all(after[c].age == r.age and after[c].loyalty_tier is None for c, r in applied.items())
    assert all(after[c] == r for c, r in before.items() if c not in applied)
