"""Merging the small text files of a lake zone into few large ones per folder.

Micro-batches add at least one file per folder and batch, and listing and opening them soon costs more than reading them.
A compaction writes all lines to a new location, keeps the folders, and points the zone's catalog table there once every
folder is complete.  Files that land meanwhile are carried over first.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.lake_writes import location_of, run_folder, switch_table, table_location

#: Text that a merged file holds, about.
TARGET_BYTES = 128 << 20
#: Lines end at line feeds alone, so that any other character of a line is kept.
LINE_END = {"lineSep": "\n", "recursiveFileLookup": "true"}


def folder_of(path) -> F.Column:
    """The part of a file's path before its last slash."""
    return F.regexp_replace(path, r"/[^/]*\z", "")


def read_zone(spark: SparkSession, root: str) -> DataFrame:
    """Every line of a zone with its folder below ``root`` and the file that holds it."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(path, "^file:/+", "/")
    lines = spark.read.options(**LINE_END).text(root).select(F.col("value").alias("line"), path.alias("file_path"))
    return lines.select(folder_of(F.substring_index("file_path", location_of(root) + "/", -1)).alias("folder"), "line", "file_path")


def write_merged(lines: DataFrame, root: str, target_bytes: int = TARGET_BYTES) -> None:
    """Add ``lines`` (folder, line) to the zone at ``root``: one file per folder and started ``target_bytes``.

    One pass writes all folders side by side; finished files are then moved to their folders, which only renames them.
    """
    spark, staging = lines.sparkSession, run_folder(f"{root}/_writing")
    sizes = lines.groupBy("folder").agg(F.ceil(F.sum(F.octet_length("line") + 1) / target_bytes).cast("int").alias("_files"))
    dealt = lines.join(sizes, "folder").withColumn("_file", F.pmod(F.xxhash64("line"), "_files"))
    (dealt.repartition("folder", "_file").select(F.col("line").alias("value"), "folder", "_file")
     .write.partitionBy("folder", "_file").option("lineSep", "\n").text(staging))
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    written = files.listFiles(path(staging), True)
    while written.hasNext():
        file = written.next().getPath()
        if file.getName().startswith("part-"):
            number, folder = file.getParent().getName(), unquote(file.getParent().getParent().getName().removeprefix("folder="))
            files.mkdirs(path(f"{root}/{folder}"))
            final = path(f"{root}/{folder}/{number.removeprefix('_file=')}-{file.getName()}")
            if not files.rename(file, final):
                raise OSError(f"could not move {file} to {final}")
    files.delete(path(f"{root}/_writing"), True)


def compact_zone(spark: SparkSession, table: str, root: str, target_bytes: int = TARGET_BYTES) -> str:
    """Merge the files of the zone that catalog table ``table`` reads into a new folder under ``root``; returns that folder.

    The table is switched to it when it is complete.  Files that land in the old place meanwhile are carried over
    first; writers, too, should find the zone through the table.
    """
    old, new, seen = table_location(spark, table), run_folder(root), set()
    while True:
        # A reader keeps the list of files that it was made with.
        lines = read_zone(spark, old)
        files = set(lines.inputFiles()) - seen
        if not files:
            break
        write_merged(lines if not seen else lines.where(F.col("file_path").isin([location_of(unquote(f)) for f in files])), new, target_bytes)
        seen |= files
    if seen:
        switch_table(spark, table, new, "text", **LINE_END)
    return new if seen else old
