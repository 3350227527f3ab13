"""Keyed current-state tables and their access paths.

The keyed orders table holds the current line-zone row per ``order_id`` and
the keyed customer table the latest profile write per ``customer_id``; both
replace whole rows, last write wins.  Lookups are semi joins against the
requested key set.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import money_sum
from orderlake.operators import cleaning, joins
from orderlake.sources.tables import LANDED_COLUMNS, ORDER_FIELDS

PROFILE_SCHEMA = ("customer_id string, age int, location string, created_date string, loyalty_tier string, "
                  "email string, total_purchases int, last_purchase_date string, changed_at timestamp")
PROFILE_COLUMNS = [column.split()[0] for column in PROFILE_SCHEMA.split(", ")]


def keyed_orders(landed: DataFrame) -> DataFrame:
    """The current row of every non-NULL ``order_id``, valid or not, with all 26 columns."""
    return cleaning.current_orders(landed).select(*LANDED_COLUMNS)


def latest_profiles(writes: DataFrame) -> DataFrame:
    """Whole-row replace per customer: the write with the greatest ``changed_at``, then ``change_seq``."""
    order = [F.col("changed_at").desc_nulls_last(), F.col("change_seq").desc_nulls_last()]
    return cleaning.latest_per_key(writes, ["customer_id"], order).select(*PROFILE_COLUMNS)


def lookup_orders(landed: DataFrame, requests: DataFrame) -> DataFrame:
    """Current orders whose ``order_id`` was requested.

    The key is the dedup key, so the filter runs before the dedup shuffle.
    """
    wanted = joins.join_key_set(landed, joins.requested_keys(requests, "order_id"), "order_id")
    return keyed_orders(wanted)


def rows_of_their_orders(landed: DataFrame, customers: DataFrame) -> DataFrame:
    """All rows of the orders that ever had one of ``customers``: enough to find the current row of each."""
    ever = joins.join_key_set(landed.select("order_id", "customer_id"), customers, "customer_id")
    return joins.join_key_set(landed, ever, "order_id")


def orders_by_customer(landed: DataFrame, requests: DataFrame) -> DataFrame:
    """All current orders, all columns, of the requested customers.

    The customer of an order is taken from its current row, so the key
    filter applies after the dedup, which sees only orders that may qualify.
    """
    customers = joins.requested_keys(requests, "customer_id")
    current = keyed_orders(rows_of_their_orders(landed, customers))
    return joins.join_key_set(current, customers, "customer_id").select(*LANDED_COLUMNS)


def lookup_customers(writes: DataFrame, requests: DataFrame) -> DataFrame:
    """Current profiles of the requested customers."""
    wanted = joins.join_key_set(writes, joins.requested_keys(requests, "customer_id"), "customer_id")
    return latest_profiles(wanted)


def customer_order_history(landed: DataFrame, writes: DataFrame, requests: DataFrame) -> DataFrame:
    """Per requested customer: tier and e-mail of the current profile, order counts and clean revenue."""
    keys = joins.requested_keys(requests, "customer_id")
    profiles = lookup_customers(writes, requests).select("customer_id", "loyalty_tier", "email")
    mine = joins.join_key_set(landed, keys, "customer_id")
    current = (mine.where(F.col("order_id").isNotNull()).groupBy("customer_id")
               .agg(F.countDistinct("order_id").alias("current_orders")))
    clean = (cleaning.clean_orders(rows_of_their_orders(landed, keys)).transform(lambda df: joins.join_key_set(df, keys, "customer_id"))
             .groupBy("customer_id")
             .agg(F.count("*").alias("clean_orders"), money_sum(F.col("total_amount")).alias("clean_revenue")))
    return (keys.join(profiles, "customer_id", "left")
            .join(current, "customer_id", "left")
            .join(clean, "customer_id", "left")
            .select("customer_id", "loyalty_tier", "email",
                    F.coalesce("current_orders", F.lit(0)).cast("bigint").alias("current_orders"),
                    F.coalesce("clean_orders", F.lit(0)).cast("bigint").alias("clean_orders"),
                    F.coalesce("clean_revenue", F.lit(0.0)).alias("clean_revenue")))


def table_overview(landed: DataFrame, writes: DataFrame) -> DataFrame:
    """Row count and smallest key of the keyed orders and keyed customers tables."""
    orders = (landed.where(F.col("order_id").isNotNull())
              .agg(F.countDistinct("order_id").alias("row_count"), F.min("order_id").alias("first_key"))
              .select(F.lit("orders").alias("table_name"), "row_count", "first_key"))
    customers = (writes.where(F.col("customer_id").isNotNull())
                 .agg(F.countDistinct("customer_id").alias("row_count"), F.min("customer_id").alias("first_key"))
                 .select(F.lit("customers").alias("table_name"), "row_count", "first_key"))
    return orders.unionByName(customers)


def profiles_from_orders(landed: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """A profile per customer from its latest order; every order resets the profile."""
    stamp = run_ts.replace(tzinfo=None).isoformat()
    latest = cleaning.latest_per_key(landed.where(F.col("customer_id").isNotNull()), ["customer_id"],
                                     cleaning.landed_latest_order(landed))
    return latest.select(
        "customer_id",
        F.col("customer_age").cast("int").alias("age"),
        F.col("customer_location").alias("location"),
        F.concat(F.col("customer_id"), F.lit("@example.com")).alias("email"),
        F.lit(0).cast("int").alias("total_purchases"),
        F.lit(stamp).alias("created_date"),
        F.lit(stamp).alias("last_purchase_date"),
    )


def upsert_rows(current: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Whole-row replace by ``key``: rows of ``updates`` replace current rows with the same key.

    Nothing accumulates and older values never fill the new row's NULLs.
    The anti join shuffles on the key; a hot key only moves its own rows.
    """
    kept = current.join(updates.select(key).distinct(), key, "left_anti")
    return kept.unionByName(updates, allowMissingColumns=True)


def encode_orders(orders: DataFrame) -> DataFrame:
    """Stream records for orders: ``partition_key`` = customer id, ``data`` = base64 of the JSON order.

    The JSON object holds exactly the 23 order fields with NULLs written as
    ``null``; the base64 text is standard, padded and without line breaks.
    """
    payload = F.to_json(F.struct(*[F.col(c) for c in ORDER_FIELDS]), {"ignoreNullFields": "false"})
    data = F.regexp_replace(F.base64(F.encode(payload, "UTF-8")), r"[\r\n]", "")
    return (orders.where(F.col("customer_id").isNotNull())
            .select(F.col("customer_id").alias("partition_key"), data.alias("data")))


def route_to_shards(records: DataFrame, shards: int | None = None) -> DataFrame:
    """Hash-partition records by ``partition_key`` so one customer's records share a shard.

    Without a number of shards, there are as many as the session has shuffle partitions.
    """
    return records.repartition(shards, "partition_key") if shards else records.repartition("partition_key")

