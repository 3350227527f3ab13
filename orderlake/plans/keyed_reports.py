"""Keyed-table jobs and point lookups over the line zone and the profile change log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import keyed
from orderlake.plans.order_reports import DEFAULT_RUN_TIME
from orderlake.session import fresh_folder, use_utc
from orderlake.sources import lake_writes
from orderlake.sources.tables import KEY_REQUESTS, PROFILE_WRITES, landed_orders, read_table


KEYED_ORDERS_TABLE = "keyed_orders"


def rebuild_keyed_orders(spark: SparkSession, landed: DataFrame, table: str = KEYED_ORDERS_TABLE) -> str:
    """Write the keyed orders table to a new location, then switch the catalog table to it.

    Readers never see a half-written table, and the previous version stays
    where it was until its owner removes it.
    """
    path = fresh_folder(spark, "keyed-orders")
    # Sorting files by customer lets Parquet row-group statistics skip data on customer lookups.
    (keyed.keyed_orders(landed).repartitionByRange("order_id").sortWithinPartitions("customer_id")
     .write.parquet(path))
    lake_writes.switch_table(spark, table, path)
    return path


def keyed_orders_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the keyed orders table from the line zone under ``root`` and read it through the catalog."""
    use_utc(spark)
    rebuild_keyed_orders(spark, landed_orders(spark, root))
    return spark.table(KEYED_ORDERS_TABLE)


def lookup_orders(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return keyed.lookup_orders(landed_orders(spark, root), read_table(spark, root, KEY_REQUESTS))


def orders_by_customer(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return keyed.orders_by_customer(landed_orders(spark, root), read_table(spark, root, KEY_REQUESTS))


def lookup_customers(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return keyed.lookup_customers(read_table(spark, root, PROFILE_WRITES), read_table(spark, root, KEY_REQUESTS))


def customer_order_history(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return keyed.customer_order_history(landed_orders(spark, root), read_table(spark, root, PROFILE_WRITES),
                                        read_table(spark, root, KEY_REQUESTS))


def table_overview(spark: SparkSession, root: str) -> DataFrame:
    return keyed.table_overview(landed_orders(spark, root), read_table(spark, root, PROFILE_WRITES))


KEYED_CUSTOMERS_TABLE = "keyed_customers"


def customer_profile_upsert(spark: SparkSession, root: str, table: str = KEYED_CUSTOMERS_TABLE) -> DataFrame:
    """Apply the whole profile change log and write the keyed customer table; read it through the catalog.

    The table is written to a new location and the catalog table is then
    switched to it, so readers never see a partial table.
    """
    use_utc(spark)
    write_keyed_customers(spark, keyed.latest_profiles(read_table(spark, root, PROFILE_WRITES)), table)
    return spark.table(table)


def write_keyed_customers(spark: SparkSession, profiles: DataFrame, table: str) -> None:
    path = fresh_folder(spark, "keyed-customers")
    profiles.repartitionByRange("customer_id").write.parquet(path)
    lake_writes.switch_table(spark, table, path)


def customer_profiles_from_orders(spark: SparkSession, root: str, run_ts: dt.datetime = DEFAULT_RUN_TIME,
                                  table: str = KEYED_CUSTOMERS_TABLE) -> DataFrame:
    """Build a profile per customer from its latest order and upsert these into the keyed customer table.

    Other customers of the table stay as they are.  Returns the profiles that this run applied.
    """
    use_utc(spark)
    profiles = lake_writes.stage_table(keyed.profiles_from_orders(landed_orders(spark, root), run_ts), "order-profiles")
    current = (spark.table(table) if spark.catalog.tableExists(table)
               else spark.createDataFrame([], keyed.PROFILE_SCHEMA))
    write_keyed_customers(spark, keyed.upsert_rows(current, profiles, "customer_id"), table)
    return profiles


def order_publish(spark: SparkSession, root: str, shards: int | None = None) -> DataFrame:
    """Stream records for every line-zone order with a customer id, routed so one customer shares a shard."""
    return keyed.route_to_shards(keyed.encode_orders(landed_orders(spark, root)), shards)
