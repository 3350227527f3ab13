"""Revenue over two time axes: the day an order was placed, and the day on which it was known."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import timeparse
from orderlake.functions.money import cents
from orderlake.operators import cleaning


def daily_revenue_as_known(landed: DataFrame) -> DataFrame:
    """Orders and revenue per order date as known at the end of each day that changed them.

    On any day an order counts once, by the latest of its valid rows handled so far.  A later row takes the order off the
    date it was on and adds it to its own, so each order gives few changes, and dates are summed up from those.  The last
    row of a date agrees with the daily summary.
    """
    known_on = F.to_date(timeparse.text_to_utc(F.col("processed_timestamp")))
    valid = cleaning.valid_orders(landed).withColumn("known_on", known_on).where("known_on IS NOT NULL")
    states = cleaning.latest_per_key(valid, ["order_id", "known_on"], cleaning.landed_latest_order(valid)).select(
        "order_id", "known_on", F.to_date(timeparse.iso_to_utc(F.col("order_date"))).alias("order_date"),
        cents(F.col("total_amount")).alias("amount"))
    before = F.lag(F.struct("order_date", "amount")).over(Window.partitionBy("order_id").orderBy("known_on"))
    joined = F.struct("order_date", F.lit(1).alias("orders"), "amount")
    left = F.struct(F.col("before.order_date"), F.lit(-1).alias("orders"), (-F.col("before.amount")).alias("amount"))
    changes = (states.withColumn("before", before)
               .select("known_on", F.inline(F.when(F.col("before").isNull(), F.array(joined)).otherwise(F.array(joined, left))))
               .groupBy("order_date", "known_on").agg(F.sum("orders").alias("orders"), F.coalesce(F.sum("amount"), F.lit(0)).alias("amount"))
               .where("orders <> 0 OR amount <> 0"))
    so_far = Window.partitionBy("order_date").orderBy("known_on").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("order_date", "known_on", F.sum("orders").over(so_far).alias("order_count"),
                          F.sum("amount").over(so_far).cast("double").alias("total_revenue"),
                          F.col("amount").cast("double").alias("revenue_change"))
