"""Order-time parsing as JVM-side column expressions.

Batch rules accept extended ISO-8601 only: a date, or a date and a time after
``T`` or a space, optional seconds and fraction, and an optional ``Z`` or ``+hh:mm``
offset.  Zone-less times are UTC; offsets are shifted to UTC; a bare date is
midnight.  Anything else (``not-a-date``, ``dd/mm/yyyy``, empty) is invalid.

Stream rules keep the wall-clock fields of the text and ignore any offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted order time: date, optional time with optional fraction, optional zone.
ISO_ORDER_TIME = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?)?$"

# Shape of the wall-clock part the stream rules read; the zone suffix is dropped.
ISO_WALL_CLOCK = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?))?(?:Z|[+-]\d{2}:\d{2})?$"


def is_iso_order_time(text: Column) -> Column:
    """True when ``text`` has the accepted ISO-8601 shape and names a real instant."""
    return F.coalesce(text.rlike(ISO_ORDER_TIME) & iso_to_utc(text).isNotNull(), F.lit(False))


def iso_to_utc(text: Column) -> Column:
    """The instant an ISO-8601 order time names, or NULL when it is not one.

    A zone-less value is read as UTC by appending ``Z`` before the cast, so
    the result does not depend on the session time zone.
    """
    normalized = F.regexp_replace(F.regexp_replace(text, " ", "T"), r"(T\d{2}:\d{2})(?=$|Z|[+-])", "$1:00")
    has_zone = normalized.rlike(r"(Z|[+-]\d{2}:\d{2})$")
    has_time = normalized.contains("T")
    explicit = (
        F.when(has_zone, normalized)
        .when(has_time, F.concat(normalized, F.lit("Z")))
        .otherwise(F.concat(normalized, F.lit("T00:00:00Z")))
    )
    return F.when(text.rlike(ISO_ORDER_TIME), explicit.try_cast("timestamp"))


def wall_clock(text: Column) -> Column:
    """The wall-clock time written in ``text`` as TIMESTAMP_NTZ, offset ignored; NULL if unparseable."""
    date_part = F.regexp_extract(text, ISO_WALL_CLOCK, 1)
    time_part = F.regexp_extract(text, ISO_WALL_CLOCK, 2)
    local = F.concat(date_part, F.lit("T"), F.when(time_part == "", F.lit("00:00:00"))
                     .when(F.length(time_part) == 5, F.concat(time_part, F.lit(":00"))).otherwise(time_part))
    return F.when(text.rlike(ISO_WALL_CLOCK), local.try_cast("timestamp_ntz"))


def text_to_utc(text: Column) -> Column:
    """Read a zone-less ISO-8601 UTC wall time (fraction optional) as an instant."""
    return F.concat(F.regexp_replace(text, " ", "T"), F.lit("Z")).try_cast("timestamp")
