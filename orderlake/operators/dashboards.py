"""Tables behind the business dashboards, over enriched clean orders.

Shares divide each group's count by the grand total with an unpartitioned
window over the aggregated rows; those rows are bounded by the number of
labels (segments, methods), never by the number of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import money_avg, money_sum

def _with_share(df: DataFrame, count_col: str, share_col: str) -> DataFrame:
    return df.withColumn(share_col, F.col(count_col) / F.sum(count_col).over(Window.partitionBy()))


def segment_distribution(enriched: DataFrame) -> DataFrame:
    """Order rows, distinct customers and order share per batch age segment."""
    out = enriched.groupBy("customer_segment").agg(
        F.count("*").alias("order_rows"),
        F.countDistinct("customer_id").alias("unique_customers"),
    )
    return _with_share(out, "order_rows", "order_share").orderBy("customer_segment")


def sales_heatmap(enriched: DataFrame) -> DataFrame:
    """Revenue and order count per (UTC hour, weekday Sun=1..Sat=7) cell that has orders."""
    return (enriched.groupBy("order_hour", "order_weekday")
            .agg(F.count("*").alias("order_count"), money_sum(F.col("total_amount")).alias("total_revenue"))
            .orderBy("order_hour", "order_weekday"))


def payment_distribution(enriched: DataFrame) -> DataFrame:
    """Orders and share per payment method."""
    out = enriched.groupBy("payment_method").agg(F.count("*").alias("order_count"))
    return _with_share(out, "order_count", "order_share").orderBy(F.col("order_count").desc(), "payment_method")


def age_histogram(enriched: DataFrame, width: int = 5) -> DataFrame:
    """Order rows and distinct customers per ``width``-year age bin; NULL age is its own bin."""
    binned = enriched.withColumn("age_bin", (F.floor(F.col("customer_age") / width) * width).cast("int"))
    return (binned.groupBy("age_bin")
            .agg(F.count("*").alias("order_rows"), F.countDistinct("customer_id").alias("unique_customers"))
            .orderBy("age_bin"))


def discount_impact(enriched: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per discount percentage (NULL is a row)."""
    return (enriched.groupBy(F.col("discount_percentage").cast("bigint").alias("discount_percentage"))
            .agg(F.count("*").alias("order_count"),
                 money_sum(F.col("total_amount")).alias("total_revenue"),
                 money_avg(F.col("total_amount")).alias("avg_order_value"))
            .orderBy("discount_percentage"))


def top_products(enriched: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` product names with the highest revenue; ties by name, NULL name last."""
    order = [F.col("total_revenue").desc(), F.col("product_name").asc_nulls_last()]
    ranked = (enriched.groupBy("product_name")
              .agg(money_sum(F.col("total_amount")).alias("total_revenue"), F.count("*").alias("order_count"))
              .orderBy(*order).limit(n))
    return (ranked.withColumn("revenue_position", F.row_number().over(Window.orderBy(*order)))
            .select("revenue_position", "product_name", "total_revenue", "order_count"))


DEFAULT_DRILL_FILTERS = {"customer_segment": "Millennial", "category": "Audio"}


def drill_down(enriched: DataFrame, by: list[str] | None = None, filters: dict | None = None) -> DataFrame:
    """Orders, customers, revenue and AOV of the orders matching every ``filters`` equality, per ``by``.

    ``order_day`` here is the UTC order date.  NULL never equals a filter value.
    """
    by = by or ["order_day"]
    filters = DEFAULT_DRILL_FILTERS if filters is None else filters
    df = enriched.withColumn("order_day", F.to_date("order_timestamp"))
    for column, value in filters.items():
        df = df.where(F.col(column) == F.lit(value))
    return (df.groupBy(*by)
            .agg(F.count("*").alias("order_count"),
                 F.countDistinct("customer_id").alias("unique_customers"),
                 money_sum(F.col("total_amount")).alias("total_revenue"),
                 money_avg(F.col("total_amount")).alias("avg_order_value"))
            .orderBy(*by))


CROSS_DIMENSIONS = ["customer_segment", "payment_method", "device_type"]


def cross_dimensions(enriched: DataFrame, dims: list[str] | None = None) -> DataFrame:
    """Order measures over every subset of ``dims`` (a cube), tagged by ``grouping_level``.

    ``grouping_level`` has one bit per rolled-up dimension, the first
    dimension most significant, so NULL data values stay distinct from
    rolled-up ones.
    """
    dims = dims or CROSS_DIMENSIONS
    return (enriched.cube(*dims)
            .agg(F.grouping_id().cast("int").alias("grouping_level"),
                 F.count("*").alias("order_count"),
                 F.countDistinct("customer_id").alias("unique_customers"),
                 money_sum(F.col("total_amount")).alias("total_revenue"))
            .select(*dims, "grouping_level", "order_count", "unique_customers", "total_revenue")
            .orderBy("grouping_level", *dims))


def promo_code_performance(enriched: DataFrame) -> DataFrame:
    """Orders, revenue, average order value, average discount and order share per promo code.

    Codes are compared exactly; orders without a code form the NULL row.
    """
    out = enriched.groupBy("promo_code_used").agg(
        F.count("*").alias("order_count"),
        money_sum(F.col("total_amount")).alias("total_revenue"),
        money_avg(F.col("total_amount")).alias("avg_order_value"),
        F.avg(F.col("discount_percentage").cast("double")).alias("avg_discount"),
    )
    return _with_share(out, "order_count", "order_share").orderBy(F.col("total_revenue").desc(), "promo_code_used")
