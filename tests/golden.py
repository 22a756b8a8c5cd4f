"""Hand-worked bookings: serialized forms and routes, prices and statuses.

All names, record numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt


def s(value: str) -> str:
    return f's:{len(value.encode("utf-8"))}:"{value}";'


FILL = "".join(f'{s(f"k{i:02d}")}i:0;' for i in range(1, 12))


def form(*answers: str) -> str:
    fields = "".join(f'i:{n};a:12:{{{FILL}s:5:"value";{s(v)}}}' for n, v in enumerate(answers))
    return f"a:{len(answers)}:{{{fields}}}"


def route(*addresses: str) -> str:
    points = "".join(
        f'i:{n};a:5:{{s:3:"lat";s:3:"1.5";s:3:"lng";s:3:"2.5";s:7:"address";{s(a)}s:8:"zip_code";s:5:"00000";s:4:"note";s:0:"";}}'
        for n, a in enumerate(addresses)
    )
    return f"a:{len(addresses)}:{{{points}}}"


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


# (ID, post_date, post_status, post_type)
HEADERS = [
    (1, "2026-06-16 00:05:00", "publish", "chbs_booking"),
    (2, "2026-06-30 23:59:59", "publish", "chbs_booking"),
    (3, "2026-06-20 12:00:00", "publish", "chbs_booking"),
    (4, "2026-06-20 13:05:00", "publish", "chbs_booking"),
    (5, "2026-06-25 09:30:00", "publish", "chbs_booking"),
    (6, "2026-07-01 00:00:00", "publish", "chbs_booking"),
    (7, "2026-06-20 10:00:00", "publish", "chbs_booking"),
    (8, "2026-06-20 10:00:00", "trash", "chbs_booking"),
    (9, "2026-06-20 10:00:00", "publish", "page"),
    (10, "2026-06-20 10:00:00", "publish", "chbs_booking"),
    (11, "2026-06-20 10:00:00", "publish", "chbs_booking"),
    (12, "2026-06-20 10:00:00", "Publish", "chbs_booking"),
]

# (post_id, attribute, value); each becomes one postmeta row under 'chbs_' + attribute.
ATTRIBUTES = [
    (1, "booking_status_id", "2"),
    (1, "booking_form_id", "1806"),
    (1, "form_element_field", form("Zoë", "Sample", "01/02/1950", "M1", "x")),
    (1, "coordinate", route("1 First Ave", "2 Second Ave")),
    (1, "base_location_distance", "8.2"),
    (1, "distance", "16.5"),
    (1, "base_location_return_distance", "20.1"),
    (1, "price_delivery_value", "1.25"),
    (1, "price_distance_value", "3.25"),
    (1, "price_delivery_return_value", "0.95"),
    (1, "price_initial_value", "45"),
    (1, "price_round_value", "0.26"),
    (1, "price_distance_return_value", "999"),
    (1, "base_location_duration", "12"),
    (1, "duration", "25"),
    (1, "base_location_return_duration", "28"),
    (1, "waypoint_duration", ""),
    (1, "comment", 'Line one\r\nline "two"\twith tab'),
    (2, "booking_status_id", "2"),
    (2, "booking_form_id", "1882"),
    (2, "form_element_field", form("Zoë", "", "01/02/1950", "M1", "x")),
    (2, "coordinate", route("1 First Ave", "2 Second Ave", "3 Third Ave")),
    (2, "base_location_distance", "10.0584"),
    (2, "distance", "10.0584"),
    (2, "base_location_return_distance", "10.0584"),
    (2, "price_delivery_value", "1.25"),
    (2, "price_distance_value", "1.25"),
    (2, "price_delivery_return_value", "1.25"),
    (2, "price_round_value", "-0.04"),
    (2, "base_location_duration", "600"),
    (2, "duration", "600"),
    (2, "base_location_return_duration", "300"),
    (2, "waypoint_duration", "5"),
    (3, "booking_status_id", "2"),
    (3, "booking_form_id", "1044"),
    (3, "form_element_field", form("Zoë", "Sample", "01/02/1950", "M1")),
    (3, "coordinate", route("1 First Ave")),
    (3, "base_location_distance", ""),
    (3, "distance", "9"),
    (3, "distance", "10"),
    (3, "price_distance_value", "2"),
    (3, "price_initial_value", "20"),
    (3, "base_location_duration", "12.5"),
    (3, "duration", "-3"),
    (3, "base_location_return_duration", " 7"),
    (3, "waypoint_duration", "007"),
    (4, "booking_status_id", "2"),
    (5, "booking_status_id", "2"),
    (5, "booking_form_id", "2001"),
    (5, "form_element_field", form('A"B', "Sample", "01/02/1950", "M1", "x")),
    (5, "coordinate", route("1 Elm St", "2 Second Ave")),
    (5, "base_location_distance", "7.5kg"),
    (5, "price_delivery_value", "2"),
    (5, "price_initial_value", "x"),
    (5, "duration", "60"),
    (6, "booking_status_id", "2"),
    (6, "booking_form_id", "1933"),
    (6, "form_element_field", "a:0:{}"),
    (6, "coordinate", "a:0:{}"),
    (6, "distance", "90.5256"),
    (6, "price_distance_value", "1"),
    (7, "booking_status_id", "1"),
    (8, "booking_status_id", "2"),
    (9, "booking_status_id", "2"),
    (11, "booking_status_id", "2"),
    (11, "booking_status_id", "3"),
    (12, "booking_status_id", "2"),
    (99, "booking_status_id", "2"),
]

# Rows that are not booking attributes and must be ignored.
EXTRA_META = [(1, "CHBS_distance", "500"), (1, "chbs_distance ", "500"), (1, None, "2"), (0, "_edit_lock", "x")]

EXPECTED = {
    1: ("06/16/2026", "12:05 AM", "Zoë Sample", "01/02/1950", "M1", "1806", "LH Wheelchair", "1 First Ave",
        "2 Second Ave", "28.3000", "97.00", "27.9000", "1:05"),
    2: ("06/30/2026", "11:59 PM", "Zoë", "01/02/1950", "M1", "1882", "LH Stretcher", "1 First Ave",
        "2 Second Ave", "20.1168", "23.60", "18.9000", "25:05"),
    3: ("06/20/2026", "12:00 PM", "Zoë Sample", "01/02/1950", ";}}", "1044", "Main Trip", "1 First Ave",
        "1 First Ave", "0.0000", "31.20", "5.6000", "0:07"),
    4: ("06/20/2026", "01:05 PM", "", "", "", None, "Unknown Form ", "", "", "0.0000", "0.00", "0.0000", "0:00"),
    5: ("06/25/2026", "09:30 AM", "B Sample", "01/02/1950", "M1", "2001", "Unknown Form 2001", "address",
        "2 Second Ave", "7.5000", "9.40", "4.7000", "1:00"),
    6: ("07/01/2026", "12:00 AM", "", "", "", "1933", "LH Bariatric Wheelchair", "a:0:{}", "a:0:{}", "0.0000",
        "56.30", "56.3000", "0:00"),
}


def write_tables(spark, folder: str) -> None:
    """Write the golden posts and postmeta as parquet tables into ``folder``."""
    from farebox.schemas import POSTMETA, POSTS

    posts = [
        (i, 1, _ts(d), _ts(d), f"Booking {i}", st, ty, f"booking-{i}") for i, d, st, ty in HEADERS
    ]
    meta = [(n + 1, p, "chbs_" + a, v) for n, (p, a, v) in enumerate(ATTRIBUTES)]
    meta += [(1000 + n, p, k, v) for n, (p, k, v) in enumerate(EXTRA_META)]
    spark.createDataFrame(posts, POSTS).coalesce(1).write.parquet(f"{folder}/posts.parquet")
    spark.createDataFrame(meta, POSTMETA).coalesce(1).write.parquet(f"{folder}/postmeta.parquet")
