"""Customer profiles over time: the profile in force at any moment, and the versions of each customer.

A very busy customer may hold a large share of all orders and writes.  So rows are first handled per customer and
hour; what passes from hour to hour is one profile, and only these are ordered over a customer's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Order of events at one instant: what held before the hour, then writes, then orders, which see both.
HELD, WRITE, ORDER = 0, 1, 2


def attach_profile_as_of(orders: DataFrame, writes: DataFrame, key: str = "customer_id", at: str = "order_timestamp",
                         values: tuple[str, ...] = ("loyalty_tier", "location")) -> DataFrame:
    """Each row of ``orders`` with ``values`` of the profile write in force at its time, and ``profile_changed_at``.

    In force is the latest write up to that time, by ``changed_at`` and then ``change_seq``; all values come from it
    alone.  Rows without such a write get NULLs.  No row is lost or doubled.
    """
    write = F.struct("changed_at", "change_seq", *values)
    no_write = F.lit(None).cast(writes.select(write.alias("w")).schema["w"].dataType)
    no_row = F.lit(None).cast(orders.select(F.struct("*").alias("o")).schema["o"].dataType)
    hour = lambda time: F.date_trunc("hour", time)
    changes = writes.select(F.col(key).alias("_key"), hour(F.col("changed_at")).alias("_hour"), F.col("changed_at").alias("_at"),
                            F.lit(WRITE).alias("_kind"), write.alias("_write"), no_row.alias("_row"))
    asked = orders.select(F.col(key).alias("_key"), hour(F.col(at)).alias("_hour"), F.col(at).alias("_at"),
                          F.lit(ORDER).alias("_kind"), no_write.alias("_write"), F.struct("*").alias("_row"))

    # One row per customer and hour: the last write in it, and from these the one held when the hour begins.
    hours = changes.select("_key", "_hour", "_write").unionByName(asked.select("_key", "_hour", "_write"))
    last = hours.groupBy("_key", "_hour").agg(F.max("_write").alias("_last"))
    before = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    held = last.select("_key", "_hour", F.col("_hour").alias("_at"), F.lit(HELD).alias("_kind"),
                       F.last("_last", ignorenulls=True).over(before).alias("_write"), no_row.alias("_row"))

    in_hour = Window.partitionBy("_key", "_hour").orderBy("_at", "_kind", F.col("_write.change_seq")).rowsBetween(Window.unboundedPreceding, 0)
    seen = (held.where("_write is not null").unionByName(changes).unionByName(asked)
            .withColumn("_write", F.last("_write", ignorenulls=True).over(in_hour)).where(F.col("_kind") == ORDER))
    return seen.select("_row.*", *[F.col(f"_write.{v}").alias(v) for v in values], F.col("_write.changed_at").alias("profile_changed_at"))


def profile_versions(writes: DataFrame) -> DataFrame:
    """Each location and loyalty tier that a customer has had, with the time it held.

    A version is a longest run of writes with the same two values, NULL being equal to NULL; a state that returns is a
    new version.  Of writes at one instant, the one with the greatest ``change_seq`` counts.  Writes that change nothing go
    hour by hour, before a customer's history is ordered as a whole.
    """
    state = F.struct("location", "loyalty_tier")
    moments = writes.groupBy("customer_id", "changed_at").agg(F.max_by(state, "change_seq").alias("state"))
    hour = F.date_trunc("hour", "changed_at")
    in_hour, ever = Window.partitionBy("customer_id", hour).orderBy("changed_at"), Window.partitionBy("customer_id").orderBy("changed_at")
    changed = lambda w: F.lag("state").over(w).isNull() | ~F.col("state").eqNullSafe(F.lag("state").over(w))
    for window in (in_hour, ever):
        moments = moments.withColumn("changed", changed(window)).where("changed").drop("changed")
    until = F.lead("changed_at").over(ever)
    return moments.select("customer_id", F.row_number().over(ever).alias("version"), "state.location", "state.loyalty_tier",
                          F.col("changed_at").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"))
