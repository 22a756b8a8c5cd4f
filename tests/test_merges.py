"""Merging lines into the table keyed by booking: only blocks of IDs that change are written."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from farebox.plans import reporting
from farebox.sources import store
from helpers import assert_same_rows, rows_of


def lines_of(spark, *lines: tuple):
    """Loaded lines of made-up bookings: (ID, note, file, line)."""
    rows = spark.createDataFrame(list(lines), "ID int, NOTES string, source_file string, source_line long")
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in reporting.UPSERT_SCHEMA])


def test_small_merges_leave_other_blocks_as_they_are(spark, tmp_path):
    base, size = str(tmp_path / "table"), reporting.BLOCK_IDS
    reporting.merge_reporting(spark, base, lines_of(spark, (1, "a", "f1", 2), (size + 1, "b", "f1", 3), (-5, "c", "f1", 4), (None, "no id", "f1", 5)))
    first = store.published_parts(spark, base)
    assert set(first) == {"id_block=-1", "id_block=0", "id_block=1"}

    table = reporting.merge_reporting(spark, base, lines_of(spark, (1, "newer", "f2", 2), (2, "added", "f2", 3), (size + 1, "older", "f0", 9)))
    second = store.published_parts(spark, base)
    assert {part for part in first if first[part] != second[part]} == {"id_block=0"}
    got = {r.ID: (r.NOTES, r.source_file, r.source_line) for r in table.collect()}
    assert got == {1: ("newer", "f2", 2), 2: ("added", "f2", 3), size + 1: ("b", "f1", 3), -5: ("c", "f1", 4)}


def test_the_same_lines_again_write_nothing(spark, tmp_path, sf001):
    base, lines = str(tmp_path / "table"), reporting.loaded_upload_lines(spark, sf001)
    once = reporting.merge_reporting(spark, base, lines)
    version = store.current_version(spark, base)
    again = reporting.merge_reporting(spark, base, lines.where(F.col("source_line") % 3 == 0))
    assert store.current_version(spark, base) == version
    assert_same_rows(rows_of(again), rows_of(once))
    assert reporting.merge_reporting(spark, str(tmp_path / "none"), lines.limit(0)).count() == 0


def test_an_unfinished_merge_changes_nothing(spark, tmp_path):
    base = str(tmp_path / "table")
    table = reporting.merge_reporting(spark, base, lines_of(spark, (1, "a", "f1", 2)))
    lines_of(spark, (1, "b", "f2", 2)).withColumn("id_block", F.lit(0)).write.partitionBy("id_block").parquet(store.new_version(base))
    assert_same_rows(rows_of(reporting.merge_reporting(spark, base, lines_of(spark, (1, "a", "f1", 2)))), rows_of(table))


def plain_versions(lines: list[tuple]) -> set:
    """(ID, note, from_file, to_file) of each version, read file by file."""
    found = set()
    for booking in {line[0] for line in lines} - {None}:
        last = {file: (n, note) for i, note, file, n in sorted(lines, key=lambda line: line[3]) if i == booking}
        changes: list[tuple] = []
        for file in sorted(last):
            if not changes or changes[-1][1] != last[file][1]:
                changes.append((file, last[file][1]))
        ends = [file for file, _ in changes[1:]] + [None]
        found |= {(booking, note, file, end) for (file, note), end in zip(changes, ends)}
    return found


def test_versions_hold_between_their_files_whatever_lands_first(spark, tmp_path):
    dice = random.Random(3)
    lines = [(dice.choice([1, 2, 3, None]), dice.choice(["a", "b", None]), f"f{dice.randrange(6)}", n) for n in range(60)]
    dice.shuffle(lines)
    for start in (0, 20, 40, 40):
        table = reporting.merge_lines(spark, str(tmp_path), lines_of(spark, *lines[start:start + 20]), ["ID", "source_file"])
        got = [(r.ID, r.NOTES, r.from_file, r.to_file) for r in reporting.versions(table).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_versions(lines[:start + 20])


def test_history_rebuilds_the_table_as_of_any_file(spark, sf001):
    history, lines = reporting.run_billed_version_history(spark, sf001), reporting.loaded_upload_lines(spark, sf001)
    files = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    for until in (files[0], files[len(files) // 2], files[-1]):
        held = history.where((F.col("from_file") <= until) & (F.col("to_file").isNull() | (F.col("to_file") > until)))
        newest = reporting.newest_per(lines.where(F.col("ID").isNotNull() & (F.col("source_file") <= until)), ["ID"])
        assert_same_rows(rows_of(held.select(*reporting.REPORTING_COLUMNS)), rows_of(newest.select(*reporting.REPORTING_COLUMNS)))
