"""Compare a Spark result with an independent DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{root}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if hasattr(value, "isoformat") and not isinstance(value, str):
        try:
            return pd.Timestamp(value).tz_localize(None) if pd.Timestamp(value).tzinfo else pd.Timestamp(value)
        except (TypeError, ValueError):
            return value
    if hasattr(value, "tolist"):
        return tuple(value.tolist())
    if isinstance(value, dict):
        if set(value) == {"key", "value"} and isinstance(value["key"], (list, tuple)):
            return tuple(sorted(zip(value["key"], value["value"])))
        return tuple(sorted(value.items()))
    if isinstance(value, list):
        return tuple(value)
    return value


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    df = df.astype(object).where(pd.notna(df), None)
    return [tuple(_norm(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(spark_df, sql: str, root: str, ordered: bool = False) -> None:
    """The Spark DataFrame and the SQL give the same rows (as a multiset unless ``ordered``)."""
    got = spark_df.toPandas()
    want = duckdb_result(sql, root)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    got_rows, want_rows = _rows(got, list(got.columns)), _rows(want, list(want.columns))
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    if not ordered:
        got_rows, want_rows = sorted(got_rows, key=_sort_key), sorted(want_rows, key=_sort_key)
    for g, w in zip(got_rows, want_rows):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)
