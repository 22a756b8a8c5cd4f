"""Field conversion and validation rules of the reporting table load."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from farebox.plans import reporting
from farebox.schemas import EXTRACT_FIELDS

# A made-up extract line: the patient, record number and places are invented.
GOOD = {
    "ID": "101", "Date_of_Service": "06/16/2026", "Time_of_Service": "12:05 AM", "Patient_Name": "Zoë Sample",
    "dob_value": "01/02/1950", "CSN_MRN": "M1", "FORM_ID": "1806", "LEVEL_OF_SERVICE": "LH Wheelchair",
    "PICKUP_LOCATION": "1 First Ave", "DROPOFF_LOCATION": "2 Second Ave", "Miles": None, "NOTES": "",
    "WAIT_TIME": "", "ORDER_TOTAL_AMOUNT": "97.00", "DISTANCE": "27.9000", "DURATION": "1:05",
}


def _convert(spark, changes: list[dict]):
    rows = []
    for n, change in enumerate(changes):
        line = dict(GOOD)
        line.update(change)
        rows.append(tuple([f"f{n}", n + 2] + [line[c] for c in EXTRACT_FIELDS]))
    schema = "upload_file string, line_no long, " + ", ".join(f"{c} string" for c in EXTRACT_FIELDS)
    df = spark.createDataFrame(rows, schema)
    return {r["line_no"] - 2: r for r in reporting.convert_lines(df, keep=["line_no"]).collect()}


def test_a_clean_line_loads_with_types(spark):
    r = _convert(spark, [{}])[0]
    assert r["bad_columns"] == []
    assert r["ID"] == 101 and r["FORM_ID"] == 1806
    assert r["Date_of_Service"] == dt.date(2026, 6, 16)
    assert r["Time_of_Service"] == "00:05:00"
    assert r["ORDER_TOTAL_AMOUNT"] == Decimal("97.00")
    assert r["NOTES"] is None and r["WAIT_TIME"] is None


def test_each_rule(spark):
    cases = [
        {"ID": " 101 "},                      # outer spaces allowed
        {"ID": "NULL"},                       # text is not an int
        {"FORM_ID": ""},                      # '' is NULL, not a failure
        {"Date_of_Service": "02/30/2026"},    # no such day
        {"Date_of_Service": "2026-06-16"},    # ISO form loads
        {"Date_of_Service": "13/01/2026"},    # no month 13
        {"Time_of_Service": "17:45"},         # 24-hour clock loads
        {"Time_of_Service": "12:30 PM"},
        {"ORDER_TOTAL_AMOUNT": "$97.00"},
        {"ORDER_TOTAL_AMOUNT": "1,097.00"},
        {"ORDER_TOTAL_AMOUNT": "97.005"},     # rounds half up
        {"Patient_Name": "x" * 256},          # over the limit
        {"Patient_Name": "é" * 255},          # limit counts code points
        {"DURATION": "1:05\r"},               # one trailing CR dropped
        {"DURATION": None},                   # missing field fails
        {"ORDER_TOTAL_AMOUNT": "123456789012.00"},
    ]
    got = _convert(spark, cases)
    assert got[0]["bad_columns"] == [] and got[0]["ID"] == 101
    assert got[1]["bad_columns"] == ["ID"]
    assert got[2]["bad_columns"] == [] and got[2]["FORM_ID"] is None
    assert got[3]["bad_columns"] == ["Date_of_Service"]
    assert got[4]["Date_of_Service"] == dt.date(2026, 6, 16)
    assert got[5]["bad_columns"] == ["Date_of_Service"]
    assert got[6]["Time_of_Service"] == "17:45:00"
    assert got[7]["Time_of_Service"] == "12:30:00"
    assert got[8]["bad_columns"] == ["ORDER_TOTAL_AMOUNT"]
    assert got[9]["bad_columns"] == ["ORDER_TOTAL_AMOUNT"]
    assert got[10]["ORDER_TOTAL_AMOUNT"] == Decimal("97.01")
    assert got[11]["bad_columns"] == ["Patient_Name"]
    assert got[12]["bad_columns"] == []
    assert got[13]["DURATION"] == "1:05"
    assert got[14]["bad_columns"] == ["DURATION"]
    assert got[15]["bad_columns"] == ["ORDER_TOTAL_AMOUNT"]


def test_bad_columns_follow_file_order(spark):
    got = _convert(spark, [{"DISTANCE": "x", "ID": "y", "Time_of_Service": "25:00"}])[0]
    assert got["bad_columns"] == ["ID", "Time_of_Service", "DISTANCE"]


def test_validation_report_adds_up(spark, sf001):
    for r in reporting.run_upload_validation_report(spark, sf001).collect():
        assert r["loaded"] + r["rejected"] == r["line_count"]


def test_reload_equals_loadable_lines_and_keeps_old_version(spark, sf001):
    first = reporting.run_invoice_reload(spark, sf001).count()
    quarantined = reporting.run_upload_row_quarantine(spark, sf001).count()
    from farebox.sources.tables import read_table

    assert first + quarantined == read_table(spark, sf001, "invoice_uploads").count()
    assert reporting.run_load_audit_count(spark, sf001).collect()[0]["imported_rows"] == first


def test_upsert_is_idempotent_and_order_free(spark, sf001):
    import tempfile

    from pyspark.sql import functions as F

    lines = reporting.loaded_upload_lines(spark, sf001)
    files = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    once = reporting.merge_reporting(spark, tempfile.mkdtemp(), lines)
    base = tempfile.mkdtemp()
    for name in reversed(files):
        reporting.merge_reporting(spark, base, lines.where(F.col("source_file") == name))
    again = reporting.merge_reporting(spark, base, lines)
    from helpers import assert_same_rows, rows_of

    assert_same_rows(rows_of(again), rows_of(once))
