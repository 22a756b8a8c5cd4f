"""Booking queries compared with plain Python over the stored rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.functions.fields import numeric_prefix
from farebox.operators.eav import booking_keys
from farebox.plans import invoice, quality, reports
from farebox.sources.tables import read_table


def greatest_values(spark, tables_dir) -> dict[int, dict[str, str]]:
    """Each post's booking attributes; of repeated ones the greatest text."""
    held: dict[int, dict[str, str]] = defaultdict(dict)
    for row in read_table(spark, tables_dir, "postmeta").select("post_id", "meta_key", "meta_value").collect():
        if row.meta_key in booking_keys():
            own = held[row.post_id]
            known = own.get(row.meta_key)
            own[row.meta_key] = row.meta_value if known is None or (row.meta_value is not None and row.meta_value.encode() > known.encode()) else known
    return held


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_pivot_holds_the_greatest_text_of_each_key(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    want = greatest_values(spark, tables_dir)
    rows = invoice.run_eav_pivot(spark, tables_dir)
    got = {row[0]: Counter(v for v in row[1:] if v is not None) for row in rows.collect()}
    assert got == {post: Counter(v for v in own.values() if v is not None) for post, own in want.items()}


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_billable_bookings_are_published_with_status_2(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    held = greatest_values(spark, tables_dir)
    posts = read_table(spark, tables_dir, "posts").where("post_status = 'publish' and post_type = 'chbs_booking'").collect()
    want = Counter(p.ID for p in posts if held.get(p.ID, {}).get("chbs_booking_status_id") == "2")
    assert Counter(r.ID for r in invoice.run_billable_bookings(spark, tables_dir).collect()) == want
    assert Counter(r.ID for r in invoice.run_invoice_extract(spark, tables_dir).collect()) == want


def test_late_changes_are_saved_after_the_period(spark, sf001):
    billable = {r.ID for r in invoice.run_billable_bookings(spark, sf001).collect()}
    posts = read_table(spark, sf001, "posts").select("ID", "post_date", "post_modified").collect()
    start, end = datetime(2026, 6, 16), datetime(2026, 7, 1)
    want = Counter(tuple(p) for p in posts if p.ID in billable and start <= p.post_date < end <= p.post_modified)
    assert Counter(tuple(r) for r in quality.run_late_changed_bookings(spark, sf001).collect()) == want


def test_daily_trips_add_up_to_the_extract(spark, sf001):
    days = reports.run_daily_trip_totals(spark, sf001)
    trips = next(c for c in days.columns if "trip" in c)
    assert days.agg(F.sum(trips)).first()[0] == invoice.run_invoice_extract(spark, sf001).count()


def test_numbers_are_rounded_once(spark):
    texts = [("12.345649999999999",), ("12.34565",), ("-0.00005kg",), ("x",)]
    got = [r[0] for r in spark.createDataFrame(texts, "t string").select(numeric_prefix(F.col("t"))).collect()]
    assert got == [Decimal("12.3456"), Decimal("12.3457"), Decimal("-0.0001"), None]
