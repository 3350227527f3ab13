"""Writers for the lake folders and the session catalog.

* Fact rows go to a new folder per run.  The catalog table is then pointed at it,
  for all days or only for those present, so a rerun never duplicates rows.
* Summaries are small, bounded tables of one file per run, replaced the same way.
  Files of earlier runs stay until their owner removes them.
* Quarantine and run metrics are append-only and skip empty writes.
* Tables are exposed through the session catalog and pick up new partitions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake.session import fresh_folder

from orderlake.operators.enrich import PARTITION_COLUMNS

# Upper bound of rows per written file, so one large day is split into many files.
MAX_RECORDS_PER_FILE = 1_000_000


def run_folder(root: str) -> str:
    """A new, unique folder path under ``root`` for the files of one run."""
    return f"{root.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"


def write_processed(df: DataFrame, path: str) -> None:
    """Append the fact rows to ``path``, partitioned by order date.

    Rows are range-partitioned on (date, order_id), so a large day is spread
    over several tasks instead of landing in one.
    """
    ordered = df.repartitionByRange(*PARTITION_COLUMNS, "order_id")
    (ordered.write.partitionBy(*PARTITION_COLUMNS).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .mode("append").parquet(path))


def replace_days(df: DataFrame, table: str, root: str) -> str:
    """Write fact rows to a new folder under ``root`` and point their days of ``table`` at it; other days stay.

    Only the list of days reaches the driver.
    """
    path = run_folder(root)
    write_processed(df, path)
    point_days(df.sparkSession, table, path, df.schema, root)
    return path


def point_days(spark: SparkSession, table: str, path: str, schema: StructType, root: str) -> set[tuple[int, ...]]:
    """Point each day that has rows under ``path`` at its folder there, one by one; returns these days.

    ``table`` is created on first use.  A reader sees a day as it was or as it is now, never without its rows.
    """
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet "
                  f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION '{root}'")
    days = {tuple(r) for r in spark.read.schema(schema).parquet(path).select(*PARTITION_COLUMNS).distinct().collect()}
    known = {r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    for day in sorted(days):
        parts = [f"{c}={v}" for c, v in zip(PARTITION_COLUMNS, day)]
        action = "PARTITION ({}) SET LOCATION '{}'" if "/".join(parts) in known else "ADD PARTITION ({}) LOCATION '{}'"
        spark.sql(f"ALTER TABLE {table} " + action.format(", ".join(parts), f"{path}/{'/'.join(parts)}"))
    spark.catalog.refreshTable(table)
    return days


def drop_days(spark: SparkSession, table: str, days: set[tuple[int, ...]]) -> None:
    """Take ``days`` out of ``table``; their files stay."""
    for day in sorted(days):
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({', '.join(f'{c}={v}' for c, v in zip(PARTITION_COLUMNS, day))})")
    spark.catalog.refreshTable(table)


def write_summary(df: DataFrame, root: str, name: str, table: str) -> str:
    """Write summary ``name`` as one Parquet file in a new folder under ``root`` and switch ``table`` to it."""
    path = run_folder(f"{root.rstrip('/')}/{name}")
    df.coalesce(1).write.parquet(path)
    switch_table(df.sparkSession, table, path)
    return path


def append_quarantine(corrupt: DataFrame, path: str) -> bool:
    """Append the ``value`` lines of corrupt records as text; write nothing when there are none."""
    if corrupt.isEmpty():
        return False
    corrupt.select("value").write.mode("append").text(path)
    return True


def append_run_metrics(row: DataFrame, path: str) -> None:
    """Append one run-metrics row as JSON."""
    row.coalesce(1).write.mode("append").json(path)


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   schema=None) -> None:
    """Expose ``path`` as catalog table ``name``, then pick up new partitions.

    A table that points elsewhere is defined anew, because its known partitions
    keep the old location; dropping an external table leaves its files.
    """
    if spark.catalog.tableExists(name) and table_location(spark, name) != location_of(path):
        spark.sql(f"DROP TABLE {name}")
    if not spark.catalog.tableExists(name):
        kwargs = {"schema": schema} if schema is not None else {}
        spark.catalog.createTable(name, path=path, source=fmt, **kwargs)
    spark.catalog.recoverPartitions(name)


def location_of(path: str) -> str:
    """A path as the catalog names it, without the scheme of local files."""
    return "/" + path.removeprefix("file:").strip("/") if path.startswith(("/", "file:")) else path.rstrip("/")


def table_location(spark: SparkSession, name: str) -> str:
    row = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()
    return location_of(row["data_type"]) if row else ""


def add_missing_columns(spark: SparkSession, name: str, df: DataFrame) -> list[str]:
    """Add to table ``name`` the columns of ``df`` that it lacks; returns the added names."""
    have = {f.name for f in spark.table(name).schema.fields}
    new = [f for f in df.schema.fields if f.name not in have]
    if new:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
    return [f.name for f in new]


def publish_table(spark: SparkSession, df: DataFrame, name: str, path: str) -> None:
    """Publish a written partitioned Parquet folder as ``name``, adding any new columns."""
    register_table(spark, name, path)
    add_missing_columns(spark, name, df)
    spark.catalog.refreshTable(name)


def switch_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet", **options: str) -> None:
    """Point catalog table ``name`` at ``path`` (created on first use); readers of the table switch with it."""
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=path, source=fmt, **options)


def stage_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared root and read it back.

    Later plans read the staged columns instead of recomputing ``df``; this
    also cuts the lineage, so a lost executor re-reads files instead of
    replaying the whole plan.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)
