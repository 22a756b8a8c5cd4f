"""Wall-clock values stay as stored whatever the session time zone."""

from __future__ import annotations

from farebox.plans import exports, invoice, quality
from helpers import rows_of


def test_results_do_not_depend_on_the_session_zone(spark, sf001):
    jobs = [invoice.run_invoice_extract, quality.run_late_changed_bookings, exports.run_recent_records_export]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([rows_of(job(spark, sf001)) for job in jobs])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
