"""The two rule sets that derive labels from order fields.

The batch rules govern the fact table and every summary.  The stream rules
are the ones the stream handler applies to each record before landing it; they
differ on the oldest age band, absent values, the high-value boundary and the
weekday numbering, and both are kept on purpose.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Segment labels and their upper age bounds (exclusive), youngest first.
SEGMENT_BANDS = [(25, "Gen Z"), (40, "Millennial"), (55, "Gen X"), (70, "Boomer")]
BATCH_OLDEST_SEGMENT = "Silent"
STREAM_OLDEST_SEGMENT = "Boomer"

# Order-size labels and their upper total bounds (exclusive).
SIZE_BANDS = [(50, "Small"), (200, "Medium"), (500, "Large")]
LARGEST_SIZE = "Extra Large"

# Day parts by upper hour bound (exclusive).
DAY_PART_BANDS = [(6, "Night"), (12, "Morning"), (18, "Afternoon")]
LAST_DAY_PART = "Evening"

HIGH_VALUE_TOTAL = 500


def _banded(value: Column, bands, last: str) -> Column:
    expr = None
    for bound, label in bands:
        expr = F.when(value < bound, label) if expr is None else expr.when(value < bound, label)
    return expr.otherwise(last)


def batch_segment(age: Column) -> Column:
    """Age <25 Gen Z, <40 Millennial, <55 Gen X, <70 Boomer, else (NULL too) Silent."""
    return _banded(age, SEGMENT_BANDS, BATCH_OLDEST_SEGMENT)


def stream_segment(age: Column) -> Column:
    """Age <25 Gen Z, <40 Millennial, <55 Gen X, else Boomer; callers default an absent age to 0."""
    bands = SEGMENT_BANDS[:-1]
    return _banded(age, bands, STREAM_OLDEST_SEGMENT)


def order_size(total: Column) -> Column:
    """Total <50 Small, <200 Medium, <500 Large, else Extra Large."""
    return _banded(total, SIZE_BANDS, LARGEST_SIZE)


def day_part(hour: Column) -> Column:
    """Hour <6 Night, <12 Morning, <18 Afternoon, else Evening."""
    return _banded(hour, DAY_PART_BANDS, LAST_DAY_PART)


def batch_high_value(total: Column) -> Column:
    """Batch rule: total >= 500, NULL gives false."""
    return F.coalesce(total >= HIGH_VALUE_TOTAL, F.lit(False))


def stream_high_value(total: Column) -> Column:
    """Stream rule: total strictly above 500."""
    return total > HIGH_VALUE_TOTAL


def batch_weekday(ts: Column) -> Column:
    """Sunday 1 to Saturday 7."""
    return F.dayofweek(ts)


def stream_weekday(ts: Column) -> Column:
    """Monday 0 to Sunday 6."""
    return F.weekday(ts)


def is_discounted(pct: Column) -> Column:
    """Discount percentage above zero; NULL gives false."""
    return F.coalesce(pct > 0, F.lit(False))
