"""Row enrichment under the batch rules, and the 39-column fact table.

All derived columns are built in a few ``withColumns`` projections so they
collapse into one codegen stage next to the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import rules

# Columns of the processed-orders fact table, in table order.
PROCESSED_COLUMNS = [
    "order_id", "order_timestamp", "order_year", "order_month", "order_day", "order_hour",
    "order_weekday", "order_week", "order_quarter", "is_weekend", "day_part", "customer_id",
    "customer_age", "customer_location", "customer_segment", "is_returning_customer",
    "is_prime_member", "product_name", "category", "quantity", "price", "revenue_per_item",
    "subtotal", "discount_percentage", "discount_amount", "total_amount", "is_discounted",
    "order_size_category", "is_high_value", "payment_method", "shipping_method", "device_type",
    "referral_source", "promo_code_used", "estimated_delivery_days", "session_duration_seconds",
    "items_viewed", "processing_timestamp", "etl_batch_id",
]

PARTITION_COLUMNS = ["order_year", "order_month", "order_day"]


def add_calendar(df: DataFrame, ts: str = "order_timestamp") -> DataFrame:
    """UTC calendar parts of ``ts``: year, month, day, hour, minute, weekday (Sun=1), ISO week, quarter."""
    t = F.col(ts)
    return df.withColumns({
        "order_year": F.year(t),
        "order_month": F.month(t),
        "order_day": F.dayofmonth(t),
        "order_hour": F.hour(t),
        "order_minute": F.minute(t),
        "order_weekday": rules.batch_weekday(t),
        "order_week": F.weekofyear(t),
        "order_quarter": F.quarter(t),
    })


def add_batch_labels(df: DataFrame) -> DataFrame:
    """Weekend flag, day part, segment, size band, high-value and discount fields (batch rules)."""
    pct = F.col("discount_percentage")
    return df.withColumns({
        "is_weekend": F.col("order_weekday").isin(1, 7),
        "day_part": rules.day_part(F.col("order_hour")),
        "customer_segment": rules.batch_segment(F.col("customer_age")),
        "order_size_category": rules.order_size(F.col("total_amount")),
        "is_high_value": rules.batch_high_value(F.col("total_amount")),
        "discount_rate": F.coalesce(pct.cast("double"), F.lit(0.0)),
        "revenue_per_item": F.try_divide(F.col("total_amount").cast("double"), F.col("quantity").cast("double")),
        "is_discounted": rules.is_discounted(pct),
    }).withColumn(
        "actual_discount_amount",
        F.coalesce(F.col("discount_amount").cast("double"),
                   F.col("subtotal").cast("double") * F.col("discount_rate") / 100),
    )


def add_lineage(df: DataFrame, job_name: str, run_ts: dt.datetime) -> DataFrame:
    """``processing_timestamp`` = the run time; ``etl_batch_id`` = ``<job>_yyyyMMdd_HHmmss``."""
    return df.withColumns({
        "processing_timestamp": F.lit(run_ts).cast("timestamp"),
        "etl_batch_id": F.lit(f"{job_name}_{run_ts.strftime('%Y%m%d_%H%M%S')}"),
    })


def cast_measures(df: DataFrame) -> DataFrame:
    """Money and percentage to double; quantity and age to int, truncating fractions."""
    casts = {c: F.col(c).cast("double") for c in
             ("price", "subtotal", "discount_amount", "total_amount", "discount_percentage")}
    casts["quantity"] = F.col("quantity").try_cast("int")
    casts["customer_age"] = F.col("customer_age").try_cast("int")
    casts["estimated_delivery_days"] = F.col("estimated_delivery_days").cast("bigint")
    casts["session_duration_seconds"] = F.col("session_duration_seconds").cast("bigint")
    casts["items_viewed"] = F.col("items_viewed").cast("bigint")
    return df.withColumns(casts)


def select_processed(df: DataFrame) -> DataFrame:
    """Project the fact-table columns in table order, skipping any that are absent."""
    present = set(df.columns)
    return df.select(*[c for c in PROCESSED_COLUMNS if c in present])


def enrich_batch(clean: DataFrame) -> DataFrame:
    """Calendar parts and batch labels of clean orders (needs ``order_timestamp``)."""
    return add_batch_labels(add_calendar(clean))


def fact_rows(clean: DataFrame, job_name: str, run_ts: dt.datetime) -> DataFrame:
    """The 39-column fact table from clean orders."""
    enriched = add_lineage(enrich_batch(clean), job_name, run_ts)
    return select_processed(cast_measures(enriched))

