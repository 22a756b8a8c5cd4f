"""Repricing from the last saved values, and amounts unlike others of their level.

The bookings are made up for the tests.
"""

from __future__ import annotations

import math
import random
from decimal import Decimal

from farebox.plans import invoice, price_checks
from farebox.schemas import POSTMETA
from farebox.sources.tables import read_table


def test_each_reading_prices_its_own_values(spark):
    posts = spark.createDataFrame([(i, "chbs_booking", "trash" if i == 5 else "publish") for i in range(1, 6)], "ID long, post_type string, post_status string")
    saved = [
        (1, "booking_status_id", "2"), (1, "price_initial_value", "90"), (1, "price_initial_value", "100"), (1, "price_initial_value", None),
        (2, "booking_status_id", "3"), (2, "booking_status_id", "2"), (2, "price_initial_value", "7"),
        (3, "booking_status_id", "2"), (3, "booking_status_id", "1"), (3, "price_initial_value", "5"), (3, "price_initial_value", "1000000000000"),
        (4, "booking_status_id", "1"), (5, "booking_status_id", "2"),
    ]
    meta = spark.createDataFrame([(n, post, f"chbs_{name}", text) for n, (post, name, text) in enumerate(saved)], POSTMETA)
    got = {r.ID: tuple(r)[1:] for r in price_checks.repriced(posts, meta).collect()}
    money = lambda *texts: tuple(t and Decimal(t) for t in texts)
    assert got == {
        1: (True, True, *money("90.00", "100.00", "10.00")),
        2: (False, True, *money(None, "7.00", "7.00")),
        3: (True, False, *money("5.00", None, "-5.00")),
    }


def test_repriced_bookings_agree_with_the_invoice(spark, sf001):
    rows = price_checks.run_latest_value_repricing(spark, sf001).collect()
    want = {r.ID: r.ORDER_TOTAL_AMOUNT for r in invoice.run_order_pricing(spark, sf001).collect()}
    assert {r.ID: r.amount for r in rows if r.bills} == want and any(r.difference for r in rows)
    repeated = read_table(spark, sf001, "postmeta").groupBy("post_id", "meta_key").count().where("count > 1").select("post_id").distinct()
    repeated = {r.post_id for r in repeated.collect()}
    assert all(r.difference == 0 for r in rows if r.ID not in repeated)


def plain(rows: list[tuple], factor: float) -> dict:
    """(expected amount, unusual) of each line, level by level."""
    found = {}
    for level in {r[1] for r in rows}:
        own = [(i, float(x), float(y)) for i, name, x, y in rows if name == level]
        mx, my = (math.fsum(r[k] for r in own) / len(own) for k in (1, 2))
        square = math.fsum((x - mx) ** 2 for _, x, _ in own)
        slope = math.fsum((x - mx) * (y - my) for _, x, y in own) / square if square else 0
        left = {i: (my + slope * (x - mx), y) for i, x, y in own}
        spread = math.sqrt(math.fsum((y - e) ** 2 for e, y in left.values()) / len(own))
        found |= {i: (e, abs(y - e) >= 0.01 and abs(y - e) > factor * spread) for i, (e, y) in left.items()}
    return found


def test_unusual_amounts_equal_a_plain_fit(spark, sf001):
    dice = random.Random(1)
    rows = [(i, dice.choice("abbb"), Decimal(dice.randrange(500)), Decimal(dice.choice([100, 100, 100, 104, 900]))) for i in range(300)]
    rows += [(1000 + i, "exact", Decimal(i), Decimal(3 * i + 5)) for i in range(50)] + [(2000 + i, "one place", Decimal(4), Decimal(100 * (i == 0))) for i in range(20)] + [(3000, "alone", Decimal(1), Decimal(2))]
    given = spark.createDataFrame(rows, "ID long, LEVEL_OF_SERVICE string, DISTANCE decimal(12,4), ORDER_TOTAL_AMOUNT decimal(12,2)")
    site = price_checks.run_unusual_amounts(spark, sf001)
    for got, lines, factor in ((price_checks.with_expected_amounts(given, 2), rows, 2), (site, [tuple(r)[:4] for r in site.collect()], 3)):
        want = plain(lines, factor)
        found = {r.ID: r for r in got.collect()}
        assert found.keys() == want.keys()
        assert all(abs(found[i].expected_amount - e) < 1e-6 and found[i].unusual == unusual for i, (e, unusual) in want.items())
    assert want and any(u for _, u in plain(rows, 2).values())
