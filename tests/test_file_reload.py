"""Reloading the reporting table from landed CSV files matched by header name."""

from __future__ import annotations

import datetime as dt
import tempfile

from farebox.plans import reporting
from farebox.sources import store

# Made-up extract rows: the patients, record numbers and places are invented.
ROW = {
    "ID": "7", "Date_of_Service": "06/16/2026", "Time_of_Service": "12:05 AM", "Patient_Name": "Zoë, Sample",
    "dob_value": "01/02/1950", "CSN_MRN": "M1", "FORM_ID": "1806", "LEVEL_OF_SERVICE": "LH Wheelchair",
    "PICKUP_LOCATION": '1 "First" Ave', "DROPOFF_LOCATION": "2 Second Ave", "Miles": "28.3000",
    "NOTES": "line one\nline two", "WAIT_TIME": "", "ORDER_TOTAL_AMOUNT": "97.00", "DISTANCE": "27.9000",
    "DURATION": "1:05",
}


def _landed(text):
    root = tempfile.mkdtemp(prefix="farebox-landed-")
    with open(f"{root}/extract.csv", "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return root


def test_short_landed_line_fails_its_missing_fields(spark):
    fifteen = [c for c in ROW if c != "Miles"]
    # Hand-written lines of made-up bookings: the first ends in an empty DURATION and
    # loads; the second stops after NOTES, so its last four fields are missing.
    full = ["7", "06/16/2026", "12:05 AM", '"Zoë, Sample"', "01/02/1950", "M1", "1806", "LH Wheelchair",
            "1 First Ave", "2 Second Ave", "note", "", "97.00", "27.9000", ""]
    short = ["8", *full[1:11]]
    root = _landed(",".join(fifteen) + "\n" + ",".join(full) + "\n" + ",".join(short) + "\n")
    out = tempfile.mkdtemp(prefix="farebox-table-")
    table = reporting.reload_from_files(spark, root, f"{out}/t", f"{out}/q", f"{out}/s")
    rows = table.collect()
    assert [(r["ID"], r["DURATION"], r["WAIT_TIME"]) for r in rows] == [(7, None, None)]
    quarantine = store.read_current(spark, f"{out}/q").collect()
    missing = ["WAIT_TIME", "ORDER_TOTAL_AMOUNT", "DISTANCE", "DURATION"]
    assert [(q["ID"], q["bad_columns"]) for q in quarantine] == [("8", missing)]
