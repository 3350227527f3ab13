"""Orders that can be got back from quarantined raw-zone text.

Two kinds of records are whole although they were quarantined: objects with a field of another JSON type, such as a
number sent as text, and the elements before the break in an array that was cut off.  The second kind needs a scan of
the broken text, which runs in Arrow batches and only over such lines.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.sources.raw_zone import RECORD_FIELDS, declared_type

#: A JSON number, alone in a text.
JSON_NUMBER = r"^\s*-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"
NUMBER_KIND = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))$"
_SPACE = re.compile(r"[ \t\n\r]*")


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_constant=_no_constant, parse_int=float)


def complete_objects(text: str) -> list[str]:
    """The JSON text of every object in an array that is complete before the first error."""
    found, at = [], _SPACE.match(text).end()
    if text[at:at + 1] != "[":
        return found
    while True:
        start = _SPACE.match(text, at + 1).end()
        try:
            value, end = _DECODER.raw_decode(text, start)
        except (ValueError, RecursionError):
            return found
        if isinstance(value, dict):
            found.append(text[start:end])
        at = _SPACE.match(text, end).end()
        if text[at:at + 1] != ",":
            return found


@F.pandas_udf(T.ArrayType(T.StringType()))
def _complete_objects(texts: pd.Series) -> pd.Series:
    return texts.map(complete_objects)


def _lenient(doc: Column, field: str) -> Column:
    """A field as its declared type; a number may be written as text, any other wrong type is NULL."""
    value, kind = F.try_variant_get(doc, f"$.{field}", "variant"), declared_type(field)
    sent = F.schema_of_variant(value)
    as_sent = F.try_variant_get(value, "$", kind)
    if kind == "string":
        return F.when(sent == "STRING", as_sent)
    if kind == "boolean":
        return F.when(sent == "BOOLEAN", as_sent)
    text = F.try_variant_get(value, "$", "string")
    number = F.regexp_replace(text, r"\s", "")
    if kind == "bigint":
        number = F.coalesce(number.try_cast("decimal(38,10)").try_cast("bigint"), number.try_cast("double").try_cast("bigint"))
    return F.when(sent.rlike(NUMBER_KIND), as_sent).when((sent == "STRING") & text.rlike(JSON_NUMBER), number.try_cast(kind))


def recover_orders(records: DataFrame) -> DataFrame:
    """Whole orders from the corrupt rows of ``records`` (typed raw-zone records), with ``file_path`` and ``is_new``.

    One row per recovered object that has an order id, repeats included.  An order is new if no sound record has its id.
    """
    corrupt = records.where("is_corrupt").select("file_path", "_corrupt_record", F.try_parse_json("_corrupt_record").alias("_doc"))
    sound = corrupt.where("_doc is not null").select("file_path", "_doc")
    broken = corrupt.where(F.col("_doc").isNull() & F.col("_corrupt_record").rlike(r"^[ \t\n\r]*\["))
    inside = broken.select("file_path", F.explode(_complete_objects("_corrupt_record")).alias("_text")).select(
        "file_path", F.try_parse_json("_text").alias("_doc"))
    objects = sound.unionByName(inside).where(F.try_variant_get("_doc", "$", "map<string,variant>").isNotNull())
    found = objects.select(*[_lenient(F.col("_doc"), f).alias(f) for f in RECORD_FIELDS], "file_path").where("order_id is not null")
    known = records.where(~F.col("is_corrupt") & F.col("order_id").isNotNull()).select("order_id").distinct().withColumn("_known", F.lit(True))
    return found.join(known, "order_id", "left").select(*RECORD_FIELDS, "file_path", F.col("_known").isNull().alias("is_new"))


def not_landed(recovered: DataFrame, records: DataFrame) -> DataFrame:
    """The recovered records as JSON lines (column ``value``), each once, without those that the raw zone holds as sound records."""
    as_json = F.to_json(F.struct(*RECORD_FIELDS)).alias("value")
    landed = records.where(~F.col("is_corrupt")).join(recovered.select("order_id").distinct(), "order_id", "left_semi")
    return recovered.select(as_json).distinct().join(landed.select(as_json), "value", "left_anti")
