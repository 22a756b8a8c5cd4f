"""Billed legs against the straight line between their ends."""

from __future__ import annotations

import math
from decimal import Decimal

from farebox.plans import invoice, routes
from golden import s


def route(*ends: tuple[str, str]) -> str:
    """A serialized route of made-up places."""
    member = lambda name, value: s(name) + s(value)
    points = [member("lat", lat) + member("lng", lng) + member("address", "x") + member("zip_code", "0") + member("note", "") for lat, lng in ends]
    return f"a:{len(ends)}:{{" + "".join(f"i:{n};a:5:{{{p}}}" for n, p in enumerate(points)) + "}"


def check(spark, *bookings: tuple[str | None, str | None]) -> dict:
    rows = spark.createDataFrame([(i, km, place) for i, (km, place) in enumerate(bookings)], "ID long, distance string, coordinate string")
    return {r.ID: r for r in routes.distance_check(rows).collect()}


def test_known_distances_both_ways(spark):
    paris, new_york, north = ("48.8566", "2.3522"), ("40.7128", "-74.0060"), ("90", "0")
    got = check(spark, ("5837.5", route(paris, new_york)), ("5837.1", route(new_york, paris)), (None, route(paris, paris, north)), ("1", route(north, ("-90", "180"))))
    assert got[0].straight_km == got[1].straight_km and abs(got[0].straight_km - 5837.24) < 0.01
    assert [got[i].impossible for i in range(4)] == [False, True, False, True]
    assert got[2].straight_km == 0 and got[2].billed_km == Decimal(0) and abs(got[3].straight_km - math.pi * 6371) < 1e-6


def test_unusable_coordinates_are_left_out(spark):
    good = ("26.5", "-81.9")
    bad = [(" 26.5", "1"), ("26.", "1"), ("+1", "1"), ("1e1", "1"), ("90.01", "1"), ("1", "-180.5"), ("", "1"), ("1" * 400, "1")]
    assert check(spark, *[("1", route(good, b)) for b in bad], ("1", route(good)), ("1", None), ("1", "a:0:{}")) == {}


def test_site_bookings_match_a_plain_formula(spark, sf001):
    points = {(r.ID, r.point): r for r in routes.run_route_points_all(spark, sf001).collect()}
    km = {r.ID: r.km2 for r in invoice.run_fare_breakdown(spark, sf001).collect()}
    got = routes.run_route_distance_check(spark, sf001).collect()
    assert len(got) > 100 and any(r.impossible for r in got)
    for r in got:
        (lat0, lng0), (lat1, lng1) = ([math.radians(float(points[r.ID, p][c])) for c in ("lat", "lng")] for p in (0, 1))
        # The angle between the two directions from the centre, by another formula.
        across = math.hypot(math.cos(lat1) * math.sin(lng1 - lng0), math.cos(lat0) * math.sin(lat1) - math.sin(lat0) * math.cos(lat1) * math.cos(lng1 - lng0))
        along = math.sin(lat0) * math.sin(lat1) + math.cos(lat0) * math.cos(lat1) * math.cos(lng1 - lng0)
        assert abs(r.straight_km - 6371 * math.atan2(across, along)) < 1e-6 and r.billed_km == km[r.ID]


def test_each_route_is_decoded_once(spark, sf001):
    plan = routes.run_route_distance_check(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
