"""Zone compaction: no line is lost, doubled or changed, and folders keep apart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from orderlake.sources import lake_writes, zone_files


def _write(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as out:
        out.write("".join(line + "\n" for line in lines))


def test_live_zone_keeps_files_that_land_during_the_run(spark, scratch_dir, monkeypatch):
    # Made-up lines, some of them broken, empty, repeated or with odd characters.
    odd_lines = ["{broken", "", "", "a\rb", " x ", "é%2F+", "same", "same"]
    zone = f"{scratch_dir}/live"
    for i in range(6):
        _write(f"{zone}/2026/03/0{i % 2 + 1} a+b%/f{i}.json", odd_lines + [str(i)])
    lake_writes.switch_table(spark, "live_zone", zone, "text", **zone_files.LINE_END)
    write, calls = zone_files.write_merged, []

    def land_meanwhile(*args):
        write(*args)
        calls.append(args)
        if len(calls) == 1:
            _write(f"{zone}/2026/03/03/late.json", ["late"])
            _write(f"{zone}/2026/03/01 a+b%/late.json", ["late"])

    monkeypatch.setattr(zone_files, "write_merged", land_meanwhile)
    rows = lambda root: sorted((r.folder, r.line) for r in zone_files.read_zone(spark, root).collect())
    new = zone_files.compact_zone(spark, "live_zone", f"{scratch_dir}/compacted")
    assert rows(new) == rows(zone) and len(rows(new)) == 56
    assert lake_writes.table_location(spark, "live_zone") == new and spark.table("live_zone").count() == 56
    assert zone_files.read_zone(spark, new).select("file_path").distinct().count() == 4
    again = zone_files.compact_zone(spark, "live_zone", f"{scratch_dir}/compacted")
    assert again != new and rows(again) == rows(new)
    assert zone_files.read_zone(spark, again).select("file_path").distinct().count() == 3


def test_large_folders_are_split(spark, scratch_dir):
    lines = spark.range(2000).select(F.lit("a/b").alias("folder"), F.lpad(F.col("id").cast("string"), 99, "0").alias("line"))
    zone_files.write_merged(lines, f"{scratch_dir}/zone", target_bytes=50_000)
    files = zone_files.read_zone(spark, f"{scratch_dir}/zone").groupBy("file_path").count()
    assert 2 <= files.count() <= 4 and files.agg(F.sum("count")).first()[0] == 2000
