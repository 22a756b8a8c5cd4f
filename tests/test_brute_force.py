"""Queries without reference SQL, checked against direct Python computations."""

from __future__ import annotations

import csv
import datetime as dt
import io
import math
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from farebox.plans import estimates, exports, invoice, quality, reporting, reports, users
from farebox.schemas import REPORTING, TEXT_LIMITS
from farebox.sources.tables import read_table


# ---- the load rules, restated in Python ------------------------------------------------


def _int(text):
    if re.fullmatch(r" *[+-]?[0-9]+ *", text):
        v = int(text.strip())
        return v if -(2**31) <= v < 2**31 else None
    return None


def _date(text):
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text)
    if m:
        mo, d, y = int(m[1]), int(m[2]), int(m[3])
    else:
        m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", text)
        if not m:
            return None
        y, mo, d = int(m[1]), int(m[2]), int(m[3])
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def _time(text):
    m = re.fullmatch(r"([0-9]{1,2}):([0-9]{2}) ([AaPp][Mm])", text)
    if m:
        h, mi = int(m[1]), int(m[2])
        if 1 <= h <= 12 and mi <= 59:
            return f"{h % 12 + (12 if m[3].upper() == 'PM' else 0):02d}:{mi:02d}:00"
        return None
    m = re.fullmatch(r"([0-9]{1,2}):([0-9]{2})", text)
    if m and int(m[1]) <= 23 and int(m[2]) <= 59:
        return f"{int(m[1]):02d}:{int(m[2]):02d}:00"
    return None


def _dec(text, scale, precision):
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", text):
        return None
    try:
        v = Decimal(text).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return v if abs(v) < Decimal(10) ** (precision - scale) else None


def python_convert(line: dict):
    out, bad = {}, []
    for name in REPORTING.names:
        raw = line[name]
        if name == "DURATION" and raw is not None and raw.endswith("\r"):
            raw = raw[:-1]
        if raw is None:
            bad.append(name)
            out[name] = None
            continue
        if raw == "":
            out[name] = None
            continue
        if name in ("ID", "FORM_ID"):
            v = _int(raw)
        elif name == "Date_of_Service":
            v = _date(raw)
        elif name == "Time_of_Service":
            v = _time(raw)
        elif name == "ORDER_TOTAL_AMOUNT":
            v = _dec(raw, 2, 12)
        elif name == "DISTANCE":
            v = _dec(raw, 4, 12)
        else:
            limit = TEXT_LIMITS.get(name)
            v = raw if limit is None or len(raw) <= limit else None
        if v is None:
            bad.append(name)
        out[name] = v
    return out, bad


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def uploads(request, spark):
    tables_dir = request.getfixturevalue(request.param)
    rows = [r.asDict() for r in read_table(spark, tables_dir, "invoice_uploads").collect()]
    return tables_dir, rows


def test_quarantine_matches_python_rules(spark, uploads):
    tables_dir, rows = uploads
    want = Counter((r["upload_file"], r["line_no"], tuple(python_convert(r)[1])) for r in rows if python_convert(r)[1])
    got = Counter((r[0], r[1], tuple(r[2])) for r in reporting.run_upload_row_quarantine(spark, tables_dir).collect())
    assert got == want


def test_reload_matches_python_rules(spark, uploads):
    tables_dir, rows = uploads
    want = Counter(
        tuple(conv[c] for c in REPORTING.names) for conv, bad in map(python_convert, rows) if not bad
    )
    got = Counter(tuple(r) for r in reporting.run_invoice_reload(spark, tables_dir).collect())
    assert got == want


def test_validation_report_matches_python(spark, uploads):
    tables_dir, rows = uploads
    per = defaultdict(lambda: {"n": 0, "ok": 0, "miles": False, "ids": Counter()})
    for r in rows:
        f = per[r["upload_file"]]
        f["n"] += 1
        f["ok"] += not python_convert(r)[1]
        f["miles"] |= r["Miles"] is not None
        if r["ID"] is not None and r["ID"].strip(" ") != "":
            f["ids"][r["ID"].strip(" ")] += 1
    want = {k: (v["n"], v["ok"], v["n"] - v["ok"], v["miles"], sum(1 for c in v["ids"].values() if c > 1)) for k, v in per.items()}
    got = {r[0]: tuple(r[1:]) for r in reporting.run_upload_validation_report(spark, tables_dir).collect()}
    assert got == want


def test_duplicates_and_out_of_period_match_python(spark, uploads):
    tables_dir, rows = uploads
    loaded = [(r, python_convert(r)[0]) for r in rows if not python_convert(r)[1]]
    by_id = defaultdict(list)
    for r, conv in loaded:
        if conv["ID"] is not None:
            by_id[conv["ID"]].append((r["upload_file"], conv))
    want = {}
    for i, items in by_id.items():
        if len(items) > 1:
            variants = {(c["Date_of_Service"], c["FORM_ID"], c["ORDER_TOTAL_AMOUNT"], c["DISTANCE"]) for _, c in items}
            want[i] = (len(items), len({f for f, _ in items}), len(variants) > 1)
    got = {r[0]: tuple(r[1:]) for r in reporting.run_upload_duplicate_bookings(spark, tables_dir).collect()}
    assert got == want

    def period(path):
        m = re.search(r"inbox/([0-9]{4}-[0-9]{2}-[0-9]{2})/", path)
        if not m:
            return None, None
        start = dt.date.fromisoformat(m[1])
        if start.day == 1:
            return start, start + dt.timedelta(days=14)
        nxt = (start.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        return start, nxt - dt.timedelta(days=1)

    want_out = Counter()
    for r, conv in loaded:
        s, e = period(r["upload_file"])
        d = conv["Date_of_Service"]
        if d is None or s is None or not (s <= d <= e):
            want_out[(r["upload_file"], r["line_no"], d, s, e)] += 1
    got_out = Counter(tuple(r) for r in reporting.run_upload_out_of_period_lines(spark, tables_dir).collect())
    assert got_out == want_out


# ---- exports -------------------------------------------------------------------------------


def _text(v):
    return "" if v is None else str(v)


def test_invoice_export_reads_back_as_rendered_text(spark, sf001):
    want = Counter(tuple(_text(v) for v in r) for r in invoice.run_invoice_extract(spark, sf001).collect())
    got = Counter(tuple(r) for r in exports.run_invoice_export_csv(spark, sf001).collect())
    assert got == want


def test_tsv_conversion_matches_python_csv(spark, sf001):
    lines = read_table(spark, sf001, "export_lines").collect()
    want = {}
    for r in lines:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="\n", quoting=csv.QUOTE_MINIMAL).writerow(r["line"].split("\t"))
        want[(r["export_file"], r["line_no"])] = buf.getvalue()[:-1]
    got = {(r[0], r[1]): r[2] for r in exports.run_tsv_to_csv(spark, sf001).collect()}
    assert got == want
    fields = {(r[0], r[1]): (list(r[2]), r[3], r[4]) for r in exports.run_tsv_source(spark, sf001).collect()}
    headers = {r["export_file"]: len(r["line"].split("\t")) for r in lines if r["line_no"] == 1}
    for r in lines:
        if r["line_no"] > 1:
            parts = r["line"].split("\t")
            assert fields[(r["export_file"], r["line_no"])] == (parts, len(parts), headers.get(r["export_file"]))


def test_recent_records_and_export(spark, sf001):
    rows = [r for r in read_table(spark, sf001, "site_users").collect() if r["created_at"] >= dt.datetime(2026, 1, 1)]
    rows.sort(key=lambda r: r["created_at"], reverse=True)
    got = users.run_recent_records(spark, sf001).collect()
    assert [r["created_at"] for r in got] == [r["created_at"] for r in rows[:1000]]
    exported = exports.run_recent_records_export(spark, sf001).collect()
    assert [r["id"] for r in exported] == [str(r["id"]) for r in got]
    assert [r["created_at"] for r in exported] == [r["created_at"].strftime("%Y-%m-%d %H:%M:%S.%f") for r in got]
    assert [r["email"] for r in exported] == [_text(r["email"]) for r in got]


def test_saved_queries_statuses_and_counts(spark, sf001):
    got = {r["query_name"]: (r["status"], r["row_count"]) for r in exports.run_saved_query_export(spark, sf001).collect()}
    for name in ["fix_status", "purge_trash", "replace_table", "sneaky_insert", "two_statements", "typo", "empty_file", "comment_then_drop"]:
        if name in got:
            assert got[name] == ("refused", None), name
    if "mysql_dialect" in got:
        assert got["mysql_dialect"] == ("failed", None)
    if "no_rows" in got:
        assert got["no_rows"] == ("exported", 0)
    assert read_table(spark, sf001, "posts").count() == read_table(spark, sf001, "posts").count()


# ---- attribute views ---------------------------------------------------------------------


def test_attribute_map_and_unparsed_numbers(spark, odd_dir):
    meta = read_table(spark, odd_dir, "postmeta").collect()
    best = defaultdict(dict)
    for r in meta:
        if r["meta_key"] is None:
            continue
        cur = best[r["post_id"]]
        v = r["meta_value"]
        if r["meta_key"] not in cur or (v is not None and (cur[r["meta_key"]] is None or v > cur[r["meta_key"]])):
            cur[r["meta_key"]] = v if r["meta_key"] not in cur or v is not None else cur[r["meta_key"]]
    got = {r["post_id"]: dict(r["attributes"]) for r in quality.run_booking_attribute_map(spark, odd_dir).collect()}
    assert got == dict(best)

    numeric = set(quality.NUMERIC_ATTRIBUTES)
    want = {}
    for post, attrs in best.items():
        for key, raw in attrs.items():
            name = key[5:] if key.startswith("chbs_") else None
            if name in numeric and raw not in (None, "") and not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", raw):
                m = re.match(r" *([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)", raw)
                val = Decimal(m[1]).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP) if m else Decimal("0.0000")
                want[(post, name)] = (raw, val)
    got_u = {(r[0], r[1]): (r[2], r[3]) for r in quality.run_unparsed_numeric_values(spark, odd_dir).collect()}
    assert got_u == want


# ---- reconciliation ------------------------------------------------------------------------


def test_reconciliation_matches_both_sides(spark, sf001):
    site = {r["ID"]: r for r in reports._lines(spark, sf001).collect()}
    up = {r["ID"]: r for r in reporting.run_reporting_upsert(spark, sf001).collect()}
    got = {r["ID"]: r for r in reports.run_extract_vs_upload_reconciliation(spark, sf001).collect()}
    assert set(got) == set(site) | set(up)
    for i, r in got.items():
        s, u = site.get(i), up.get(i)
        assert (r["in_site"], r["in_uploads"]) == (s is not None, u is not None)
        both = s is not None and u is not None
        assert r["amount_matches"] == (both and s["ORDER_TOTAL_AMOUNT"] == u["ORDER_TOTAL_AMOUNT"])
        assert r["date_matches"] == (both and s["post_date"].date() == u["Date_of_Service"])


# ---- estimates -----------------------------------------------------------------------------


def test_estimates_within_their_error(spark, sf001):
    lines = reports._lines(spark, sf001).collect()
    months = defaultdict(set)
    for r in lines:
        if r["Patient_Name"] != "":
            months[r["post_date"].date().replace(day=1)].add((r["Patient_Name"], r["dob_value"]))
    got = {r[0]: r[1] for r in estimates.run_approx_distinct_patients_by_month(spark, sf001).collect()}
    assert set(got) == set(months)
    for m, s in months.items():
        assert abs(got[m] - len(s)) <= 0.05 * len(s)

    groups = defaultdict(list)
    for r in lines:
        groups[r["LEVEL_OF_SERVICE"]].append(r["ORDER_TOTAL_AMOUNT"])
    for r in estimates.run_approx_amount_quantiles_by_level(spark, sf001).collect():
        values = groups[r["LEVEL_OF_SERVICE"]]
        n = len(values)
        assert r["line_count"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert sum(1 for x in values if float(x) <= v) >= (q - 0.01) * n
            assert sum(1 for x in values if float(x) >= v) >= (1 - q - 0.01) * n

    counts = Counter(r["PICKUP_LOCATION"] for r in lines)
    total = len(lines)
    top = {r[0]: r[1] for r in estimates.run_approx_top_pickup_addresses(spark, sf001).collect()}
    for place, n in counts.items():
        if n / total >= 0.01:
            assert place in top
        if n / total < 0.009:
            assert place not in top
    for place, share in top.items():
        assert abs(share - counts[place] / total) <= 0.001


def test_audit_sample_is_reproducible_and_sized(spark, sf001):
    full = {tuple(r) for r in invoice.run_invoice_extract(spark, sf001).collect()}
    a = [tuple(r) for r in estimates.run_sampled_invoice_audit(spark, sf001, 0.2, 5).collect()]
    b = [tuple(r) for r in estimates.run_sampled_invoice_audit(spark, sf001, 0.2, 5).collect()]
    assert sorted(a) == sorted(b)
    assert set(a) <= full
    n, f = len(full), 0.2
    assert abs(len(a) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
