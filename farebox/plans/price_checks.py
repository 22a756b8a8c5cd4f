"""Checks of billed amounts: repricing from the last saved values, and amounts unlike others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.eav import booking_keys, join_attributes
from farebox.plans.invoice import BILLABLE_STATUS, invoice_extract, load_inputs, published_bookings, with_pricing
from farebox.session import run_dir

PRICED_ATTRIBUTES = [
    "base_location_distance", "distance", "base_location_return_distance", "price_initial_value",
    "price_delivery_value", "price_distance_value", "price_delivery_return_value", "price_round_value",
]
STATUS = "booking_status_id"


def two_readings(meta: DataFrame) -> DataFrame:
    """Per post, each attribute's greatest text and, as ``latest_<name>``, its last saved one that isn't NULL."""
    attributes = [STATUS, *PRICED_ATTRIBUTES]
    kept = meta.where(F.col("meta_key").isin(booking_keys(attributes)) & F.col("meta_value").isNotNull())
    of = lambda name, column: F.when(F.col("meta_key") == booking_keys([name])[0], F.col(column))
    return kept.groupBy("post_id").agg(
        *[F.max(of(a, "meta_value")).alias(a) for a in attributes],
        *[F.max_by("meta_value", of(a, "meta_id")).alias(f"latest_{a}") for a in attributes],
    )


def repriced(posts: DataFrame, meta: DataFrame) -> DataFrame:
    """What each published booking bills by its greatest texts and would bill by its last saved ones.

    Only bookings that bill under at least one reading appear; an amount is NULL where its
    reading doesn't bill.
    """
    both = join_attributes(published_bookings(posts).select("ID"), two_readings(meta))
    bills = {p: F.coalesce(F.col(p + STATUS) == BILLABLE_STATUS, F.lit(False)) for p in ("", "latest_")}
    both = both.select("*", bills[""].alias("bills"), bills["latest_"].alias("bills_latest")).where("bills or bills_latest")

    def priced(rows: DataFrame, prefix: str, billed: str, amount: str) -> DataFrame:
        # Texts of a reading that doesn't bill are never read as numbers.
        read = [F.when(F.col(billed), F.col(prefix + a)).alias(a) for a in PRICED_ATTRIBUTES]
        others = [c for c in rows.columns if c not in PRICED_ATTRIBUTES]
        return with_pricing(rows.select(*others, *read)).select(*others, F.when(F.col(billed), F.col("order_total")).alias(amount))

    rows = priced(priced(both, "", "bills", "amount"), "latest_", "bills_latest", "amount_latest")
    or_zero = lambda c: F.coalesce(F.col(c), F.lit(0).cast("decimal(12,2)"))
    return rows.select("ID", "bills", "bills_latest", "amount", "amount_latest", (or_zero("amount_latest") - or_zero("amount")).cast("decimal(13,2)").alias("difference"))


def run_latest_value_repricing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amounts by greatest and by last saved values, for every booking that bills under either."""
    return repriced(*load_inputs(spark, tables_dir))


# An amount is unusual if it lies further from its level's line than this many times the level's spread.
SPREADS = 3
LEAST_DIFFERENCE = 0.01


def with_expected_amounts(lines: DataFrame, factor: float = SPREADS) -> DataFrame:
    """Adds ``expected_amount`` and ``unusual`` to invoice lines (ID, LEVEL_OF_SERVICE, DISTANCE, ORDER_TOTAL_AMOUNT).

    Each level of service has the straight line through distance and amount that fits its
    lines best, and a spread, the root of their mean squared distance from it.  ``lines`` is
    read three times.  Levels meet their lines in a join, never in one task.
    """
    amount, distance = F.col("ORDER_TOTAL_AMOUNT").cast("double"), F.col("DISTANCE").cast("double")
    fits = lines.groupBy("LEVEL_OF_SERVICE").agg(
        F.avg(distance).alias("middle"), F.avg(amount).alias("level"), F.coalesce(F.regr_slope(amount, distance), F.lit(0.0)).alias("slope")
    )
    expected = F.col("level") + F.col("slope") * (distance - F.col("middle"))
    fitted = lines.join(fits, "LEVEL_OF_SERVICE").select(*lines.columns, expected.alias("expected_amount"))
    apart = F.abs(amount - F.col("expected_amount"))
    spreads = fitted.groupBy("LEVEL_OF_SERVICE").agg(F.sqrt(F.avg(apart * apart)).alias("spread"))
    unusual: Column = (apart >= LEAST_DIFFERENCE) & (apart > factor * F.col("spread"))
    return fitted.join(spreads, "LEVEL_OF_SERVICE").select(*lines.columns, "expected_amount", unusual.alias("unusual"))


def run_unusual_amounts(spark: SparkSession, tables_dir: str, factor: float = SPREADS) -> DataFrame:
    """Every invoice line with the amount usual for its level and distance."""
    found = f"{run_dir(spark, 'amounts')}/lines"
    lines = invoice_extract(*load_inputs(spark, tables_dir)).select("ID", "LEVEL_OF_SERVICE", "DISTANCE", "ORDER_TOTAL_AMOUNT")
    lines.write.parquet(found)
    return with_expected_amounts(spark.read.parquet(found), factor)
