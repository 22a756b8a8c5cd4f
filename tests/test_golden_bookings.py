"""The invoice extract, its parts and the billing cycle on hand-worked bookings."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest

from farebox.plans import exports, invoice, reporting
from golden import EXPECTED, write_tables


@pytest.fixture(scope="module")
def golden_dir(spark):
    folder = tempfile.mkdtemp(prefix="farebox-golden-")
    write_tables(spark, folder)
    return folder


def test_invoice_lines_match_hand_worked_values(spark, golden_dir):
    rows = {r["ID"]: r for r in invoice.run_invoice_extract(spark, golden_dir).collect()}
    assert set(rows) == set(EXPECTED)
    for booking, want in EXPECTED.items():
        r = rows[booking]
        got = (
            r["Date_of_Service"], r["Time_of_Service"], r["Patient_Name"], r["dob_value"], r["CSN_MRN"], r["FORM_ID"],
            r["LEVEL_OF_SERVICE"], r["PICKUP_LOCATION"], r["DROPOFF_LOCATION"], str(r["Miles"]),
            str(r["ORDER_TOTAL_AMOUNT"]), str(r["DISTANCE"]), r["DURATION"],
        )
        assert got == want, booking
        assert r["WAIT_TIME"] == ""


def test_notes_keep_line_breaks_tabs_and_quotes(spark, golden_dir):
    notes = {r["ID"]: r["NOTES"] for r in invoice.run_invoice_extract(spark, golden_dir).collect()}
    assert notes[1] == 'Line one\r\nline "two"\twith tab'
    assert notes[4] == ""


def test_columns_and_types(spark, golden_dir):
    df = invoice.run_invoice_extract(spark, golden_dir)
    assert df.columns == invoice.INVOICE_COLUMNS
    types = dict(df.dtypes)
    assert types["Miles"] == "decimal(13,4)"
    assert types["ORDER_TOTAL_AMOUNT"] == "decimal(12,2)"
    assert types["DISTANCE"] == "decimal(12,4)"


def test_period_keeps_whole_last_day(spark, golden_dir):
    ids = {r["ID"] for r in invoice.run_invoice_extract_period(spark, golden_dir, "2026-06-16", "2026-06-30").collect()}
    assert ids == {1, 2, 3, 4, 5}
    assert invoice.run_invoice_extract_period(spark, golden_dir, "2026-07-02", "2026-07-01").count() == 0


def test_fare_breakdown_laws(spark, golden_dir):
    for r in invoice.run_fare_breakdown(spark, golden_dir).collect():
        parts = r["fee"] + r["charge1"] + r["charge2"] + r["charge3"] + r["adj"]
        assert r["total"] == parts.quantize(Decimal("0.01"))


def test_trip_minutes(spark, golden_dir):
    got = {r["ID"]: (r["DURATION_MINUTES"], r["DURATION"]) for r in invoice.run_trip_duration(spark, golden_dir).collect()}
    assert got[2] == (1505, "25:05")
    assert got[3] == (7, "0:07")


def test_missing_form_answers(spark, golden_dir):
    got = {(r["ID"], r["reason"]) for r in invoice.run_missing_form_answers(spark, golden_dir).collect()}
    assert got == {(4, "absent"), (6, "empty")}


def test_billing_cycle_totals_survive_the_csv_round_trip(spark, golden_dir):
    base = tempfile.mkdtemp(prefix="farebox-cycle-")
    row = exports.billing_cycle(spark, golden_dir, base).collect()[0]
    assert row["Trip_Count"] == 3
    assert row["Biweekly_Order_Total"] == Decimal("130.00")
    assert row["Biweekly_Distance_Total"] == Decimal("51.5000")
    assert row["rejected_lines"] == 0


def test_empty_period_totals(spark, golden_dir):
    base = tempfile.mkdtemp(prefix="farebox-cycle-")
    row = exports.billing_cycle(spark, golden_dir, base, "2030-01-01", "2030-01-15").collect()[0]
    assert (row["Trip_Count"], row["Biweekly_Order_Total"], row["Biweekly_Distance_Total"]) == (0, None, None)


def test_reporting_table_preview(spark, golden_dir):
    base = tempfile.mkdtemp(prefix="farebox-cycle-")
    exports.billing_cycle(spark, golden_dir, base, "2026-06-01", "2026-07-31")
    from farebox.sources import store

    table = store.read_current(spark, f"{base}/reporting", reporting.REPORTING)
    assert table.count() == 6
    preview = table.orderBy("ID").limit(5).collect()
    assert [r["ID"] for r in preview] == [1, 2, 3, 4, 5]
    assert preview[0]["Time_of_Service"] == "00:05:00"
    assert preview[3]["FORM_ID"] is None and preview[3]["WAIT_TIME"] is None
