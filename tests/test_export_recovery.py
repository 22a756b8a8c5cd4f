"""Records of raw client exports put together again, and the attribute dump.

The exports are made up for the tests.
"""

from __future__ import annotations

import csv
import glob
import io
import re

import pytest

from farebox.plans import exports
from farebox.schemas import EXPORT_LINES, POSTMETA
from farebox.sources.tables import read_table
from helpers import assert_same_rows, rows_of


def plain(lines: list[tuple]) -> tuple[dict, set]:
    """Recovered records by file and first line, and the failing lines, found by reading each file in order."""
    files: dict[str, dict[int, str]] = {}
    for file, n, line in lines:
        files.setdefault(file, {})[n] = line
    records, failing = {}, set()
    for file, own in files.items():
        header, held = own.get(1, "").split("\t"), []
        for n in sorted(own):
            if n > 1 and re.match(r"[0-9]+\t", own[n]):
                held.append([n])
            elif n > 1 and held:
                held[-1].append(n)
            elif n > 1:
                failing.add((file, n))
        free = [i for i, name in enumerate(header) if name in ("NOTES", "meta_value", "post_title")]
        for places in held:
            fields = "\n".join(own[n] for n in places).split("\t")
            more = len(fields) - len(header)
            if 1 in own and more > 0 and len(free) == 1:
                k = free[0]
                fields = [*fields[:k], "\t".join(fields[k:k + more + 1]), *fields[k + more + 1:]]
            if 1 in own and len(fields) == len(header):
                records[file, places[0]] = (len(places), fields)
            else:
                failing |= {(file, n) for n in places}
    return records, failing


def check(spark, lines, base) -> dict:
    got = {(r.export_file, r.line_no): (r.line_count, r.fields) for r in exports.recover_exports(lines, str(base)).collect()}
    records, failing = plain([tuple(r) for r in lines.collect()])
    assert got == records
    quarantine = spark.read.parquet(f"{base}/quarantine").collect()
    assert {(r.export_file, r.line_no) for r in quarantine} == failing and len(quarantine) == len(failing)
    assert sum(n for n, _ in got.values()) + len(failing) == lines.where("line_no > 1").count()
    return got


@pytest.mark.parametrize("block", [exports.LINE_BLOCK, 2])
def test_records_are_whole_again(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(exports, "LINE_BLOCK", block)
    files = {
        "a": ["ID\tNOTES\tend", "above", "1\tone\tx", "2\ttwo", "", "more\ttext\tNULL", "3\t\"q\"\ty\r", "4\tshort", "tail", "again"],
        "b": ["ID\tNOTES\tpost_title", "1\ta\tb", "2\ta\tb\tc"],
        "c": ["ID\tother", "7\tx\ty", "8\tz", "more", "9 no tab", "10\t"],
    }
    rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate(lines, 1)] + [("no header", 2, "1\tx")]
    got = check(spark, spark.createDataFrame(rows, EXPORT_LINES), tmp_path)
    assert got["a", 4] == (3, ["2", "two\n\nmore\ttext", "NULL"]) and ("b", 3) not in got and ("c", 2) not in got


def test_site_exports_are_recovered_and_written(spark, tmp_path, sf001):
    got = check(spark, read_table(spark, sf001, "export_lines"), tmp_path)
    assert any(n > 1 for n, _ in got.values())
    file = next(iter(got))[0]
    part, = [p for p in glob.glob(f"{tmp_path}/files/export_file=*/part-*") if re.sub("%2F|%3A|%20", "/", p).find(file.split("/")[-1]) > 0]
    with open(part, encoding="utf-8", newline="") as text:
        header, *rows = csv.reader(io.StringIO(text.read(), newline=""))
    assert rows == [fields for (name, _), (_, fields) in sorted(got.items()) if name == file] and len(header) == len(rows[0])


def test_dumped_attributes_come_back(spark, tmp_path, sf001):
    texts = ["", None, "NULL", "null", " NULL ", 'a,"b"\\', "\t x \n", "\r\n", "\r", "é😀", "#", "''"]
    rows = spark.createDataFrame([(n, 1, texts[-n], text) for n, text in enumerate(texts)], POSTMETA)
    loaded, written = exports.dump_and_reload(rows, str(tmp_path))
    restored = lambda text: None if text == "NULL" else text
    assert written == len(texts)
    assert sorted(tuple(r) for r in loaded.select("meta_id").collect()) == [(n,) for n in range(len(texts))]
    assert {r.meta_id: (r.meta_key, r.meta_value) for r in loaded.collect()} == {n: (restored(texts[-n]), restored(text)) for n, text in enumerate(texts)}
    meta = read_table(spark, sf001, "postmeta")
    assert_same_rows(rows_of(exports.run_attribute_dump_reload(spark, sf001)), rows_of(meta.replace("NULL", None, subset=["meta_key", "meta_value"])))
