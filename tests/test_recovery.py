"""Quarantined upload lines repaired and moved into the reporting table, exactly once.

The bookings are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.plans import recovery, reporting
from farebox.schemas import EXTRACT_FIELDS, INVOICE_UPLOADS
from farebox.sources import store
from helpers import assert_same_rows, rows_of

GOOD = dict.fromkeys(EXTRACT_FIELDS, "") | {"ID": "7", "Date_of_Service": "06/16/2026", "FORM_ID": "1806", "ORDER_TOTAL_AMOUNT": "97.00"}

CASES = [
    {},
    {"ORDER_TOTAL_AMOUNT": "$1,097.00", "NOTES": "NULL"},
    {"FORM_ID": "NULL", "DISTANCE": "1,000.5"},
    {"FORM_ID": "null"},
    {"ORDER_TOTAL_AMOUNT": "abc"},
    {"Date_of_Service": "02/30/2026"},
    {"Patient_Name": "x" * 256},
    {"DISTANCE": None, "FORM_ID": "NULL"},
    {"ORDER_TOTAL_AMOUNT": "$", "ID": "NULL"},
]


def converted(spark, cases: list[dict]):
    lines = [("f", n, *[(GOOD | case)[c] for c in EXTRACT_FIELDS]) for n, case in enumerate(cases)]
    return reporting.convert_lines(spark.createDataFrame(lines, INVOICE_UPLOADS), keep=["upload_file", "line_no"])


def test_repairs_and_moves(spark, tmp_path):
    base = str(tmp_path / "base")
    recovery.load(converted(spark, [*CASES, CASES[1]]), base)
    before = recovery.quarantined_lines(spark, base).where("line_no in (3, 7)").collect()
    assert recovery.recover(spark, base) == 4
    got = {r.line_no: r for r in recovery.recovered_lines(spark, base).collect()}
    assert {n: r.repaired for n, r in got.items()} == {
        1: ["ORDER_TOTAL_AMOUNT"], 2: ["FORM_ID", "DISTANCE"], 8: ["ID", "ORDER_TOTAL_AMOUNT"], 9: ["ORDER_TOTAL_AMOUNT"]
    }
    assert got[1].ORDER_TOTAL_AMOUNT == Decimal("1097.00") and got[1].NOTES == "NULL"
    assert got[2].FORM_ID is None and got[2].DISTANCE == Decimal("1000.5000")
    assert got[8].ID is None and got[8].ORDER_TOTAL_AMOUNT is None
    # Those left keep their text as it landed.
    left = recovery.quarantined_lines(spark, base)
    assert sorted(r.line_no for r in left.collect()) == [3, 4, 5, 6, 7]
    assert sorted(left.where("line_no in (3, 7)").collect()) == sorted(before)
    totals = reporting.period_totals(recovery.reporting_lines(spark, base)).first()
    assert (totals.Trip_Count, totals.Biweekly_Order_Total) == (4, Decimal("2291.00"))


def test_a_rerun_moves_nothing_twice(spark, tmp_path, monkeypatch):
    base = str(tmp_path / "base")
    recovery.load(converted(spark, CASES), base)

    def stops(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(store, "publish_parts", stops)
        with pytest.raises(KeyboardInterrupt):
            recovery.recover(spark, base)
    assert recovery.reporting_lines(spark, base).count() == 1 and recovery.recovered_lines(spark, base).count() == 0
    assert [recovery.recover(spark, base) for _ in range(2)] == [3, 0]
    lines = recovery.reporting_lines(spark, base)
    assert lines.count() == lines.select("upload_file", "line_no").distinct().count() == 4
    assert lines.count() + recovery.quarantined_lines(spark, base).count() == len(CASES)


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_site_lines_equal_a_repair_of_the_uploads(spark, folder, request):
    """Repairing the failing fields of the uploads themselves gives the same lines."""
    tables_dir = request.getfixturevalue(folder)
    uploads = reporting.upload_lines(spark, tables_dir)
    failing = {(r.upload_file, r.line_no): r.bad_columns for r in reporting.run_upload_row_quarantine(spark, tables_dir).collect()}
    lines = []
    for row in uploads.collect():
        bad = failing.get((row.upload_file, row.line_no))
        if bad:
            fixed = {c: None if v is None else "" if v == "NULL" else v.replace("$", "").replace(",", "") if c in ("ORDER_TOTAL_AMOUNT", "DISTANCE") else v for c, v in row.asDict().items() if c in bad}
            lines.append(tuple((row.asDict() | fixed).values()))
    want = reporting.loadable(reporting.convert_lines(spark.createDataFrame(lines, INVOICE_UPLOADS), keep=["upload_file", "line_no"]))
    got = recovery.run_upload_line_recovery(spark, tables_dir)
    assert_same_rows(rows_of(got.drop("repaired")), rows_of(want))
    assert all(failing[r.upload_file, r.line_no] == r.repaired for r in got.select("upload_file", "line_no", "repaired").collect())
    assert folder == "odd_dir" or got.where(F.array_contains("repaired", "FORM_ID")).count() > 0
