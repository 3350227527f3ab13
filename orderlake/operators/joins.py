"""Joins against key sets whose size is checked before broadcasting.

A requested-key table grows with the data, so it is broadcast only after a
count shows it is under a row limit; above the limit the join is a shuffle
join, and adaptive execution splits skewed (hot) keys on the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of distinct keys sent to every task as a broadcast side.
BROADCAST_KEY_LIMIT = 2_000_000


def join_key_set(big: DataFrame, keys: DataFrame, on: str, how: str = "left_semi",
                 limit: int = BROADCAST_KEY_LIMIT) -> DataFrame:
    """Join ``big`` to the distinct ``keys`` on column ``on``; broadcast the keys only when few."""
    distinct_keys = keys.select(on).where(F.col(on).isNotNull()).distinct()
    if distinct_keys.limit(limit + 1).count() <= limit:
        return big.join(F.broadcast(distinct_keys), on, how)
    return big.join(distinct_keys, on, how)


def requested_keys(requests: DataFrame, kind: str) -> DataFrame:
    """Distinct non-NULL ``key_value`` of requests of one ``key_kind``, matched exactly (no trimming)."""
    return (requests.where((F.col("key_kind") == kind) & F.col("key_value").isNotNull())
            .select(F.col("key_value").alias(kind)).distinct())


# Largest number of rows of a configuration table (rules, panel specs) sent as a broadcast side.
BROADCAST_ROW_LIMIT = 100_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when a count shows at most ``limit`` rows, else unchanged."""
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df
