"""Ordering keys for choosing the current version of a record.

Stream sequence numbers are long digit strings (58 digits here, up to 128 on
the service) that grow with arrival.  They exceed every numeric type, so they
are compared as numbers by (digit count, text) once leading zeros are gone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sequence_key(seq: Column) -> list[Column]:
    """Columns that order sequence numbers numerically, ascending."""
    digits = F.regexp_replace(seq, "^0+", "")
    return [F.length(digits), digits]


def latest_first(ts: Column, seq: Column) -> list[Column]:
    """Sort order putting the greatest time, then greatest sequence number, first."""
    length, digits = sequence_key(seq)
    return [ts.desc_nulls_last(), length.desc_nulls_last(), digits.desc_nulls_last()]


def earliest_first(ts: Column, seq: Column) -> list[Column]:
    """Sort order putting the smallest time, then smallest sequence number, first."""
    length, digits = sequence_key(seq)
    return [ts.asc_nulls_last(), length.asc_nulls_last(), digits.asc_nulls_last()]
