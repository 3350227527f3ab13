"""Customers who come back: orders by the week of the customer's first order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import cents


def retention_cohorts(clean: DataFrame) -> DataFrame:
    """Per cohort (Monday of the first-order week) and week with its orders: active customers, orders and revenue.

    Orders are summed up per customer and week first, so a very busy customer is a few rows from there on.
    """
    week = F.to_date(F.date_trunc("week", "order_timestamp"))
    active = clean.groupBy("customer_id", week.alias("week")).agg(F.count("*").alias("orders"), F.sum(cents(F.col("total_amount"))).alias("revenue"))
    first = active.groupBy("customer_id").agg(F.min("week").alias("cohort_week"))
    weeks = (active.join(first, "customer_id").groupBy("cohort_week", "week")
             .agg(F.count("*").alias("active_customers"), F.sum("orders").alias("order_count"), F.sum("revenue").alias("revenue")))
    sizes = first.groupBy("cohort_week").agg(F.count("*").alias("cohort_customers"))
    return weeks.join(sizes, "cohort_week").select(
        "cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"), "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"), "order_count",
        F.col("revenue").cast("double").alias("total_revenue"))
