"""Streaming jobs stopped and restarted between batches, against direct replays and the batch jobs.

The bookings are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest

from farebox.operators.eav import eav_pivot
from farebox.plans import invoice, reporting, reports
from farebox.schemas import INVOICE_UPLOADS, POSTMETA, POSTS
from farebox.sources.tables import table_path
from farebox.streaming import jobs, state
from golden import route
from helpers import assert_same_rows, rows_of


def landed(spark, folder, rows, schema, files: int = 2):
    """Adds rows to a landing folder and returns it as a stream of one file per batch."""
    spark.createDataFrame(rows, schema).repartition(files).write.mode("append").parquet(str(folder))
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(folder))


def replay(rows: list[tuple]) -> list[tuple]:
    current, out = {}, []
    for post, meta_id, status in sorted(rows, key=lambda r: r[1]):
        before = current.get(post)
        if before is None or status > before:
            out.append((post, meta_id, before, status))
            current[post] = status
    return sorted(out)


def test_status_feed_equals_a_replay_across_restarts(spark, tmp_path):
    dice = random.Random(7)
    rows = [(n, dice.choice([1, 2, 3, 4242, 4242, 4242]), dice.choice(["chbs_booking_status_id"] * 5 + ["chbs_distance"]), dice.choice(["1", "2", "3", "10", "9", "2 ", None])) for n in range(900)]
    for start in range(0, 900, 300):
        stream = landed(spark, tmp_path / "landing", rows[start:start + 300], POSTMETA, files=1)
        jobs.start_status_feed(stream, f"{tmp_path}/feed", f"{tmp_path}/checkpoint").awaitTermination()
    jobs.start_status_feed(stream, f"{tmp_path}/feed", f"{tmp_path}/checkpoint").awaitTermination()
    got = sorted(tuple(r) for r in jobs.current_feed(spark, f"{tmp_path}/feed").collect())
    assert got == replay([(post, n, status) for n, post, key, status in rows if key == "chbs_booking_status_id" and status])


def remembered(query) -> int:
    """Entries in the state of a finished job."""
    return max(p.stateOperators[0].numRowsTotal for p in query.recentProgress if p.stateOperators)


def test_statuses_of_neighbouring_posts_are_remembered_together(spark, tmp_path):
    stream = landed(spark, tmp_path / "landing", [(n, n, "chbs_booking_status_id", "2") for n in range(500)], POSTMETA, files=1)
    query = jobs.start_status_feed(stream, f"{tmp_path}/feed", f"{tmp_path}/checkpoint")
    query.awaitTermination()
    assert remembered(query) == 1 and jobs.current_feed(spark, f"{tmp_path}/feed").count() == 500


def test_pivot_survives_restarts(spark, tmp_path):
    dice = random.Random(4)
    rows = [(n, dice.choice([1, 2, 4242]), dice.choice(["chbs_distance", "chbs_comment"]), dice.choice(["9", "10", "b", None])) for n in range(200)]
    for start in range(0, 200, 50):
        stream = landed(spark, tmp_path / "landing", rows[start:start + 50], POSTMETA)
        jobs.start_meta_pivot(stream, f"{tmp_path}/pivot", f"{tmp_path}/checkpoint", compact_every=3).awaitTermination()
    assert_same_rows(rows_of(jobs.current_pivot(spark, f"{tmp_path}/pivot")), rows_of(eav_pivot(spark.createDataFrame(rows, POSTMETA))))


def test_uploads_load_once_across_restarts(spark, tmp_path, sf001):
    lines = [tuple(r) for r in reporting.upload_lines(spark, sf001).collect()]
    for start in range(0, len(lines), len(lines) // 3 + 1):
        stream = landed(spark, tmp_path / "landing", lines[start:start + len(lines) // 3 + 1], INVOICE_UPLOADS)
        for _ in range(2):
            jobs.start_uploads_reload(stream, f"{tmp_path}/lines", f"{tmp_path}/checkpoint").awaitTermination()
    assert_same_rows(rows_of(jobs.current_reporting(spark, f"{tmp_path}/lines")), rows_of(reporting.run_invoice_reload(spark, sf001)))
    assert_same_rows(rows_of(jobs.current_quarantine(spark, f"{tmp_path}/lines")), rows_of(reporting.run_upload_row_quarantine(spark, sf001)))


def header(post: int, day: int, saved: int, status: str = "publish") -> tuple:
    return post, 1, dt.datetime(2026, 5, day, 9, 30), dt.datetime(2026, 6, 1, 0, 0, saved), "t", status, "chbs_booking", "n"


def bookings(dice: random.Random, count: int) -> tuple[list[tuple], list[tuple]]:
    """Headers, some saved again, and attributes, some raised later: so bookings start and stop being billable."""
    posts = [header(dice.randrange(30), dice.randint(1, 5), saved, dice.choice(["publish"] * 4 + ["trash"])) for saved in range(60)]
    texts = {"booking_status_id": ["1", "2", "2", "2", "3"], "distance": ["5", "12.5km"], "price_initial_value": ["40", "9"], "booking_form_id": ["1044", "1806"], "coordinate": [route("1 First Ave")]}
    meta = []
    for n in range(count):
        name = dice.choice(list(texts))
        meta.append((n, dice.randrange(30), f"chbs_{name}", dice.choice([*texts[name], None])))
    return posts, meta


@pytest.mark.parametrize("seed", [1, 2])
def test_lines_and_totals_follow_every_change(spark, tmp_path, seed):
    """After each restart the lines and day totals equal the batch jobs over what has landed."""
    dice = random.Random(seed)
    posts, meta = bookings(dice, 150)
    changes, days = f"{tmp_path}/changes", f"{tmp_path}/days"
    for n in range(3):
        new_posts, new_meta = posts[n * 20:n * 20 + 20], meta[n * 50:n * 50 + 50]
        # One file at once: several versions of a booking come in one batch.
        streams = landed(spark, tmp_path / "posts", new_posts, POSTS, files=1), landed(spark, tmp_path / "meta", new_meta, POSTMETA)
        jobs.start_invoice_lines(*streams, changes, f"{tmp_path}/a").awaitTermination()
        jobs.start_daily_totals(spark, changes, days, f"{tmp_path}/b").awaitTermination()
        newest = {p[0]: p for p in sorted(posts[:n * 20 + 20], key=lambda p: p[3])}
        site = f"{tmp_path}/site{n}"
        spark.createDataFrame(list(newest.values()), POSTS).write.parquet(table_path(site, "posts"))
        spark.createDataFrame(meta[:n * 50 + 50], POSTMETA).write.parquet(table_path(site, "postmeta"))
        assert_same_rows(rows_of(jobs.current_invoice_lines(spark, changes)), rows_of(invoice.run_invoice_extract(spark, site)))
        assert_same_rows(rows_of(jobs.current_day_totals(spark, days)), rows_of(reports.run_daily_trip_totals(spark, site)))
    assert jobs.current_invoice_lines(spark, changes).count() > 3


def test_neighbouring_bookings_are_remembered_together(spark, tmp_path):
    posts = landed(spark, tmp_path / "posts", [header(n, 1 + n % 5, 0) for n in range(500)], POSTS, files=1)
    meta = landed(spark, tmp_path / "meta", [(n, n, "chbs_booking_status_id", "2") for n in range(500)], POSTMETA, files=1)
    changes, days = f"{tmp_path}/changes", f"{tmp_path}/days"
    query = jobs.start_invoice_lines(posts, meta, changes, f"{tmp_path}/a")
    query.awaitTermination()
    jobs.start_daily_totals(spark, changes, days, f"{tmp_path}/b").awaitTermination()
    assert remembered(query) == 1 and jobs.current_invoice_lines(spark, changes).count() == 500
    assert [r.trips for r in jobs.current_day_totals(spark, days).collect()] == [100] * 5


def test_readers_see_empty_tables_before_the_first_batch(spark, tmp_path):
    path = f"{tmp_path}/none"
    assert [read(spark, path).count() for read in (jobs.current_feed, jobs.current_pivot, jobs.current_reporting, jobs.current_invoice_lines, jobs.current_day_totals)] == [0] * 5


def test_ids_stay_whole_numbers_beside_missing_ones():
    frames = [pd.DataFrame({"ID": ids, "text": ["a", "b"]}) for ids in ([1, 2], [3, None])]
    got = list(state._rows(iter(frames), "ID", ["text"]))
    assert got == [(1, "a"), (2, "b"), (3, "a"), (None, "b")] and all(isinstance(i, int) for i, _ in got[:3])
