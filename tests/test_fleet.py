"""Trips under way at once, against a count at every moment of the day."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from farebox.plans import fleet, invoice

DAY = dt.timedelta(days=1)


def plain_peaks(trips: list[tuple]) -> dict:
    """Counts the trips under way at the start of each day and whenever a trip starts on it."""
    found = {}
    for day in {dt.datetime.combine(starts.date(), dt.time()) for starts, _ in trips}:
        moments = sorted({day, *(s for s, _ in trips if day <= s < day + DAY)})
        count = {m: sum(s <= m < e for s, e in trips) for m in moments}
        peak = max(count.values())
        found[day.date()] = (sum(day <= s < day + DAY for s, _ in trips), peak, min(m for m in moments if count[m] == peak))
    return found


def peaks_of(spark, trips: list[tuple]) -> dict:
    table = spark.createDataFrame(trips, "starts timestamp_ntz, ends timestamp_ntz")
    return {r.service_day: (r.trips, r.peak, r.peak_at) for r in fleet.peaks(table).collect()}


def test_peaks_equal_a_count_at_every_start(spark):
    dice, first = random.Random(8), dt.datetime(2026, 2, 26)
    trips = []
    for _ in range(400):
        starts = first + dt.timedelta(days=dice.choice([0, 1, 2, 4, 9]), minutes=dice.choice([0, 0, 30, 600, dice.randrange(1440)]), seconds=dice.choice([0, 0, 1]))
        trips.append((starts, starts + dt.timedelta(minutes=dice.choice([0, 1, 30, 90, 1440, 2880, 14_400, dice.randrange(300)]))))
    assert peaks_of(spark, trips) == plain_peaks(trips)


def test_edges_of_trips_and_days(spark):
    at = lambda day, hour, minute=0: dt.datetime(2026, 3, day, hour, minute)
    trips = [(at(1, 23), at(2, 0)), (at(2, 0), at(2, 1)), (at(2, 1), at(2, 2)), (at(4, 9), at(4, 9)), (at(6, 23), at(8, 0, 1)), (at(8, 5), at(8, 5))]
    day = lambda n: dt.date(2026, 3, n)
    assert peaks_of(spark, trips) == {
        day(1): (1, 1, at(1, 23)), day(2): (2, 1, at(2, 0)), day(4): (1, 0, at(4, 0)), day(6): (1, 1, at(6, 23)), day(8): (1, 1, at(8, 0))
    }
    assert peaks_of(spark, []) == {}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_site_peaks_equal_a_plain_count(spark, folder, request):
    tables_dir = request.getfixturevalue(folder)
    minutes = {r.ID: r.DURATION_MINUTES for r in invoice.run_trip_duration(spark, tables_dir).collect()}
    starts = {r.ID: r.post_date for r in invoice.run_billable_bookings(spark, tables_dir).collect()}
    # Later ends than these change nothing, and Python can't write them.
    trips = [(start, start + dt.timedelta(minutes=min(minutes[i], 5_000_000))) for i, start in starts.items()]
    got = {r.service_day: (r.trips, r.peak, r.peak_at) for r in fleet.run_peak_trips_under_way(spark, tables_dir).collect()}
    assert got == plain_peaks(trips)


def sheets_of(spark, trips: list[tuple]) -> list:
    rows = [(i, *trip) for i, trip in enumerate(trips)]
    return fleet.run_sheets(spark.createDataFrame(rows, "ID long, starts timestamp_ntz, ends timestamp_ntz")).collect()


def check_sheets(sheets: list) -> None:
    """No vehicle is on two trips at once, and a day needs no more vehicles than trips at its busiest moment."""
    days: dict = {}
    for r in sheets:
        days.setdefault(r.service_day, []).append(r)
    for own in days.values():
        peak = max(sum(s.starts <= r.starts < s.ends for s in own) for r in own)
        assert {r.vehicle for r in own} == set(range(1, max(peak, 1) + 1))
        for vehicle in {r.vehicle for r in own}:
            held = sorted((r for r in own if r.vehicle == vehicle), key=lambda r: (r.starts, r.ID))
            assert [r.trip_no for r in held] == list(range(1, len(held) + 1))
            moving = [r for r in held if r.ends > r.starts]
            assert all(a.ends <= b.starts for a, b in zip(moving, moving[1:]))


def test_vehicles_are_few_and_never_on_two_trips(spark):
    dice, first = random.Random(2), dt.datetime(2026, 2, 26)
    trips = []
    for _ in range(500):
        starts = first + dt.timedelta(days=dice.randrange(3), minutes=10 * dice.randrange(144))
        trips.append((starts, starts + dt.timedelta(minutes=dice.choice([0, 10, 30, 90, 2000]))))
    sheets = sheets_of(spark, trips)
    assert sorted((r.ID, r.starts, r.ends) for r in sheets) == [(i, *trip) for i, trip in enumerate(trips)]
    check_sheets(sheets)
    only_still = [(first, first)] * 3
    assert sorted((r.vehicle, r.trip_no) for r in sheets_of(spark, only_still)) == [(1, 1), (1, 2), (1, 3)]


def test_site_run_sheets(spark, sf001):
    sheets = fleet.run_vehicle_run_sheets(spark, sf001).collect()
    assert len(sheets) == invoice.run_billable_bookings(spark, sf001).count() > 100
    check_sheets(sheets)
