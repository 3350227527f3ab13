"""Daily revenue forecast from the order history.

The model is a least-squares linear trend over daily revenue with a
multiplicative weekday factor (mean ratio of actual to trend per weekday).
Fitting uses only aggregate sums, so the orders are reduced to one row per
day by a distributed aggregation first; the daily series is bounded by the
calendar span, not by the number of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import money_sum


def daily_revenue(clean: DataFrame) -> DataFrame:
    """Exact revenue and order count per UTC order date."""
    return (clean.groupBy(F.to_date("order_timestamp").alias("order_date"))
            .agg(money_sum(F.col("total_amount")).alias("revenue"), F.count("*").alias("orders")))


def revenue_forecast(clean: DataFrame, horizon_days: int = 14) -> DataFrame:
    """Predicted revenue for each of the ``horizon_days`` days after the last order date."""
    everything = Window.partitionBy()
    series = daily_revenue(clean).withColumn("first_date", F.min("order_date").over(everything))
    series = series.withColumn("x", F.datediff("order_date", "first_date").cast("double"))
    sums = {
        "n": F.count("*").over(everything),
        "sx": F.sum("x").over(everything),
        "sy": F.sum("revenue").over(everything),
        "sxy": F.sum(F.col("x") * F.col("revenue")).over(everything),
        "sxx": F.sum(F.col("x") * F.col("x")).over(everything),
    }
    fitted = series.withColumns(sums)
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    fitted = fitted.withColumn(
        "slope", F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom)
        .otherwise(F.lit(0.0)))
    fitted = fitted.withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))

    trend = F.col("intercept") + F.col("slope") * F.col("x")
    # At most seven rows: one factor per weekday.
    factors = (fitted.where(trend > 0)
               .groupBy(F.dayofweek("order_date").alias("weekday"))
               .agg(F.avg(F.col("revenue") / trend).alias("weekday_factor")))
    model = fitted.agg(F.first("first_date").alias("first_date"), F.max("order_date").alias("last_date"),
                       F.first("slope").alias("slope"), F.first("intercept").alias("intercept"),
                       F.first("n").alias("n"))
    future = model.select(
        "first_date", "slope", "intercept", "n",
        F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon_days)))
        .alias("forecast_date"),
    ).withColumn("x", F.datediff("forecast_date", "first_date").cast("double"))
    level = F.greatest(trend, F.lit(0.0))
    factor = F.coalesce("weekday_factor", F.lit(1.0))
    return (future.withColumn("weekday", F.dayofweek("forecast_date"))
            .join(F.broadcast(factors), "weekday", "left")
            .select("forecast_date", level.alias("trend_revenue"), factor.alias("weekday_factor"),
                    (level * factor).alias("predicted_revenue"), F.col("n").alias("history_days"))
            .orderBy("forecast_date"))
