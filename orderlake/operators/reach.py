"""Distinct customers of any period and segment, from small daily summaries that are stored once.

Distinct counts do not add up, but their sketches do: each order date and customer segment keeps a HyperLogLog sketch of its
customers, and the sketches of a period merge into one.  The standard error is about 0.8 %.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.enrich import PARTITION_COLUMNS
from orderlake.sources import lake_writes

#: Binary logarithm of a sketch's number of registers.
SKETCH_SIZE = 14
ALL_SEGMENTS = "All"


def daily_sketches(enriched: DataFrame) -> DataFrame:
    """Orders and a sketch of the customers per order date and segment of enriched clean orders."""
    return enriched.groupBy(*PARTITION_COLUMNS, "customer_segment").agg(
        F.count("*").alias("orders"), F.hll_sketch_agg("customer_id", SKETCH_SIZE).alias("customers"))


def store_sketches(enriched: DataFrame, table: str, root: str, days: list[dt.date] | None = None) -> None:
    """Replace the stored summaries of ``days``, or of every date with orders, in catalog table ``table``.

    Files go to a new folder under ``root``.  One of the ``days`` that has no orders any more leaves the table.
    """
    if days is not None:
        enriched = enriched.where(F.to_date("order_timestamp").isin(days))
    sketches, path = daily_sketches(enriched), lake_writes.run_folder(root)
    sketches.repartition(*PARTITION_COLUMNS).write.partitionBy(*PARTITION_COLUMNS).parquet(path)
    written = lake_writes.point_days(enriched.sparkSession, table, path, sketches.schema, root)
    lake_writes.drop_days(enriched.sparkSession, table, {(d.year, d.month, d.day) for d in days or []} - written)


def customer_reach(spark: SparkSession, table: str) -> DataFrame:
    """Orders and approximate distinct customers per week and month, by segment and for all, from stored summaries alone."""
    day = F.make_date(*PARTITION_COLUMNS)
    periods = F.array(*[F.struct(F.lit(p).alias("period"), F.to_date(F.date_trunc(p, day)).alias("period_start")) for p in ("week", "month")])
    rows = spark.table(table).select(F.inline(periods), "customer_segment", "orders", "customers")
    rows = rows.withColumn("customer_segment", F.explode(F.array("customer_segment", F.lit(ALL_SEGMENTS))))
    return rows.groupBy("period", "period_start", "customer_segment").agg(
        F.sum("orders").alias("order_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("approx_customers"))
