"""Readers for the tables the jobs consume.

Every table is one Parquet dataset named ``<name>.parquet`` under a root
folder.  Readers return plain DataFrames so Catalyst can push filters and
column pruning into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# The typed line zone: one row per landed stream record.
LANDED_ORDERS = "landed_orders"
# Records as delivered by the sharded order stream.
ORDER_STREAM = "order_stream"
# Text lines of raw-zone lake files.
RAW_ORDER_LINES = "raw_order_lines"
# Change log of the keyed customer store.
PROFILE_WRITES = "profile_writes"
METRIC_POINTS = "metric_points"
ALARM_RULES = "alarm_rules"
LOG_LINES = "log_lines"
LAKE_OBJECTS = "lake_objects"
KEY_REQUESTS = "key_requests"

# The 23 order fields in wire order.
ORDER_FIELDS = [
    "order_id", "customer_id", "product_name", "category", "quantity", "price", "subtotal",
    "discount_percentage", "discount_amount", "total_amount", "order_date", "customer_age",
    "customer_location", "payment_method", "shipping_method", "is_prime_member", "device_type",
    "session_duration_seconds", "items_viewed", "is_returning_customer", "referral_source",
    "promo_code_used", "estimated_delivery_days",
]

# Fields the stream handler adds to each order before landing it.
LANDING_FIELDS = ["processed_timestamp", "kinesis_sequence_number", "kinesis_partition_key"]

# Column order of the line-zone table.
LANDED_COLUMNS = ["kinesis_sequence_number", "kinesis_partition_key", "processed_timestamp"] + ORDER_FIELDS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def landed_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LANDED_ORDERS)


def read_if_there(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet rows under ``path``, or None where nothing was written yet; any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
