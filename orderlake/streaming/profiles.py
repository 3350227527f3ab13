"""The keyed customer table, kept by Spark's state store from the stream of profile writes.

The table has one row per customer: of all writes so far, the one with the greatest ``changed_at``, then the
greatest ``change_seq``.  It is the state of a streaming aggregation, so each micro-batch takes effect whole when Spark
commits it, an older write that arrives late changes nothing, and a restart goes on from the first uncommitted
micro-batch.  A micro-batch costs what it changes, not what the table holds.

Readers get the table of the last committed micro-batch, or of any earlier one that the checkpoint still keeps.
Each micro-batch also writes the customers that it touched as a change feed, one folder per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import keyed
from orderlake.session import quick_checkpoints
from orderlake.sources import lake_writes
from orderlake.streaming.changes import TRIGGER_INTERVAL, write_batch

PROFILE_WRITE_SCHEMA = ("customer_id string, age int, location string, created_date string, "
                        "loyalty_tier string, email string, total_purchases int, last_purchase_date string, "
                        "changed_at timestamp, change_seq bigint")


def checkpoint(root: str) -> str:
    return f"{root.rstrip('/')}/_checkpoint"


def change_feed(root: str) -> str:
    return f"{root.rstrip('/')}/changed-customers"


def latest_writes(writes: DataFrame) -> DataFrame:
    """The current profile per customer, as an aggregation whose state is one row per customer."""
    profile = F.struct(*[c for c in keyed.PROFILE_COLUMNS if c != "customer_id"])
    latest = writes.groupBy("customer_id").agg(F.max_by(profile, F.struct("changed_at", "change_seq")).alias("profile"))
    return latest.select("customer_id", "profile.*")


def start_profile_upsert(stream: DataFrame, root: str, available_now: bool = False):
    """Start applying a stream of profile writes to the keyed customer table under ``root``."""

    def write_changes(changed: DataFrame, batch_id: int) -> None:
        # A replayed batch writes its own folder again.
        write_batch(changed.withColumn("batch_id", F.lit(batch_id).cast("bigint")), change_feed(root), "parquet", ["batch_id"])

    writer = (latest_writes(stream).writeStream.outputMode("update").foreachBatch(write_changes)
              .option("checkpointLocation", checkpoint(root)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=TRIGGER_INTERVAL)
    with quick_checkpoints(stream.sparkSession, checkpoint(root)):
        return writer.start()


def read_customer_table(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """The keyed customer table after the last committed micro-batch, or after ``batch_id``."""
    reader = spark.read.format("statestore")
    if batch_id is not None:
        reader = reader.option("batchId", batch_id)
    # The state of the aggregation: the grouping key, and the write with its order.
    state = reader.load(checkpoint(root)).select("key.customer_id", F.col("value.*"))
    profile = next(f.name for f in state.schema.fields[1:] if "location" in getattr(f.dataType, "names", []))
    return state.select("customer_id", f"{profile}.*").select(*keyed.PROFILE_COLUMNS)


def publish_customer_table(spark: SparkSession, root: str, table: str) -> None:
    """Write the committed table to a new location and point catalog table ``table`` at it, for readers that use SQL."""
    path = lake_writes.run_folder(f"{root.rstrip('/')}/published")
    read_customer_table(spark, root).write.parquet(path)
    lake_writes.switch_table(spark, table, path)
