"""Landed CSV files held as text: splitting, matching by header, refused files, the quarantine.

The lines, patients and places are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
import time
from decimal import Decimal

from farebox.plans import landed_files, reporting
from farebox.sources import store
from farebox.sources.csv_texts import records
from farebox.sources.tables import read_table
from helpers import assert_same_rows, rows_of

FIELDS = {
    "ID": "7", "Date_of_Service": "06/16/2026", "Time_of_Service": "12:05 AM", "Patient_Name": "Zoë, Sample",
    "dob_value": "01/02/1950", "CSN_MRN": "M1", "FORM_ID": "1806", "LEVEL_OF_SERVICE": "LH Wheelchair",
    "PICKUP_LOCATION": '1 "First" Ave', "DROPOFF_LOCATION": "2 Second Ave", "NOTES": "line one\r\nline two",
    "WAIT_TIME": "", "ORDER_TOTAL_AMOUNT": "97.00", "DISTANCE": "27.9000", "DURATION": "1:05",
}


def written(rows: list[list[str]], end: str = "\n", quoting: int = csv.QUOTE_MINIMAL) -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator=end, quoting=quoting).writerows(rows)
    return out.getvalue()


def test_records_round_trip():
    dice = random.Random(5)
    pieces = ["a", '"', ",", "\n", "\r\n", "é", " ", "x" * 50]
    for _ in range(3_000):
        width = dice.randint(2, 4)
        rows = [["".join(dice.choices(pieces, k=dice.randint(0, 4))) for _ in range(width)] for _ in range(dice.randint(1, 5))]
        text = written(rows, dice.choice(["\n", "\r\n"]), dice.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        assert list(records(dice.choice(["", "\ufeff"]) + text)) == rows
        assert list(records(text.rstrip("\r\n") if rows[-1][-1][-1:] not in "\r\n" else text))[:-1] == rows[:-1]


def test_stray_quotes_spoil_one_record_only():
    assert list(records('a,5" pipe,b\n"open,c\n"x"y,"z"\n')) == [["a", '5" pipe', "b"], ['"open', "c"], ['"x"y', "z"]]
    assert list(records("")) == [[""]] and list(records("a,\n\nb")) == [["a", ""], [""], ["b"]]
    start = time.perf_counter()
    assert sum(1 for _ in records('x,"' * 100_000 + "\n" + '"' + '""' * 500_000 + '"')) == 2
    assert time.perf_counter() - start < 5


def test_order_extra_columns_quoting_and_line_ends_change_nothing(spark, tmp_path):
    names, values = list(FIELDS), list(FIELDS.values())
    turned = [3, *range(4, 15), 0, 2, 1]
    short = [*names[:11], *names[12:], "WAIT_TIME", "Extra"]
    files = {
        "plain": written([names, values]),
        "crlf": "\ufeff" + written([names, values], "\r\n", csv.QUOTE_ALL),
        "turned": written([["More"] + [names[i] for i in turned], ["x"] + [values[i] for i in turned]]),
        # The record ends before a column that isn't needed.
        "short": written([short, [*values[:11], *values[12:], ""]]),
        "lacking": written([names[1:], values[1:]]),
        "repeated": written([[*names, "ID"], [*values, "8"]]),
        "empty": "",
        "only a header": written([names]),
        "failing": written([names, [*values, "surplus"], values[:-1], ["x", *values[1:]], ["", *values[1:]], values, values]),
    }
    base = f"{tmp_path}/site"
    table = landed_files.reload_from_texts(spark, spark.createDataFrame(list(files.items()), "landed_file string, content string"), base)
    rows = [r.asDict() for r in table.collect()]
    assert sorted(r["landed_file"] for r in rows) == ["crlf", "failing", "failing", "failing", "plain", "short", "turned"]
    assert [r["ID"] for r in rows if r["landed_file"] == "failing"].count(None) == 1
    for r in rows:
        assert (r["Patient_Name"], r["PICKUP_LOCATION"], r["WAIT_TIME"]) == ("Zoë, Sample", '1 "First" Ave', None)
        assert r["NOTES"] == "line one\r\nline two" and r["DURATION"] == "1:05" and r["service_month"] == dt.date(2026, 6, 1)
        assert r["Time_of_Service"] == "00:05:00" and r["ORDER_TOTAL_AMOUNT"] == Decimal("97.00")
    refused = {r.landed_file: (r.lacking, r.repeated) for r in store.read_current(spark, f"{base}/refused").collect()}
    assert refused == {"lacking": (["ID"], []), "repeated": ([], ["ID"]), "empty": (names, [])}
    failing = {r.record: r for r in store.read_current(spark, f"{base}/quarantine").collect()}
    assert {n: (r.bad_columns, r.surplus) for n, r in failing.items()} == {2: ([], 1), 3: (["DURATION"], 0), 4: (["ID"], 0)}
    assert failing[2].fields == [*values, "surplus"] and failing[4].ID == "x"


def test_site_files_load_as_a_plain_reader_loads_them(spark, sf001):
    """Records read by Python's own CSV reader and judged by the rules for upload lines give the same table."""
    lines = []
    for file, content in read_table(spark, sf001, "landed_files").collect():
        header, *found = csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        if all(header.count(c) == 1 for c in reporting.REPORTING_COLUMNS):
            for fields in found:
                if len(fields) <= len(header):
                    named = dict(zip(header, fields))
                    lines.append((file, *[named.get(c) for c in reporting.REPORTING_COLUMNS]))
    schema = ", ".join(f"{c} string" for c in ["landed_file", *reporting.REPORTING_COLUMNS])
    want = reporting.loadable(reporting.convert_lines(spark.createDataFrame(lines, schema), keep=["landed_file"]))
    got = landed_files.run_upload_file_lines(spark, sf001)
    assert got.columns == want.columns and got.count() > 100
    assert_same_rows(rows_of(got), rows_of(want))
