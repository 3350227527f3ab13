"""Validation and deduplication of order records.

``clean_orders`` is the common input of the summaries and dashboards: valid
orders, one current row per ``order_id``.  ``current_rows`` keeps the latest
version of each key without any validity rule, as the keyed tables do.

Deduplication is a window ``row_number() == 1`` per key.  Catalyst turns that
filter into a partial group limit before the shuffle, so repeated rows are
dropped map-side and the shuffle carries one row per key and task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import ordering, timeparse


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per ``keys`` value: the first row under ``order``.

    NULL keys form one group; callers filter them first where NULL keys are
    not records.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")


def landed_latest_order(df: DataFrame) -> list[Column]:
    """Latest ``processed_timestamp`` (as a time), then largest sequence number."""
    return ordering.latest_first(timeparse.text_to_utc(F.col("processed_timestamp")),
                                 F.col("kinesis_sequence_number"))


def valid_orders(df: DataFrame) -> DataFrame:
    """Orders with both ids, positive price, quantity and total, and an ISO-8601 order time."""
    return df.where(
        F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
        & (F.col("price") > 0) & (F.col("quantity") > 0) & (F.col("total_amount") > 0)
        & timeparse.is_iso_order_time(F.col("order_date"))
    )


def clean_orders(landed: DataFrame) -> DataFrame:
    """Valid line-zone orders, the current row per ``order_id``, with ``order_timestamp`` (UTC)."""
    current = latest_per_key(valid_orders(landed), ["order_id"], landed_latest_order(landed))
    return current.withColumn("order_timestamp", timeparse.iso_to_utc(F.col("order_date")))


def current_orders(landed: DataFrame) -> DataFrame:
    """The current line-zone row of every non-NULL ``order_id``, valid or not."""
    keyed = landed.where(F.col("order_id").isNotNull())
    return latest_per_key(keyed, ["order_id"], landed_latest_order(landed))
