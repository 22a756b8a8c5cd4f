"""The invoice extract: one 16-column billing line per billable transport booking.

Plan: scan ``postmeta`` with the 18-key filter pushed into parquet, pivot to one row
per post (partial + final aggregate around one shuffle on ``post_id``), keep status
'2' above the aggregate (the greatest text wins, so '2' and '3' together do not bill),
join to the published booking headers (their type and status filters are pushed into
the ``posts`` scan), then compute every column in one projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import fields as fx
from farebox.operators.eav import booking_keys, eav_pivot, join_attributes
from farebox.sources.tables import read_table

BOOKING_TYPE = "chbs_booking"
PUBLISHED = "publish"
BILLABLE_STATUS = "2"

# The invoice line's columns in file order.
INVOICE_COLUMNS = [
    "ID",
    "Date_of_Service",
    "Time_of_Service",
    "Patient_Name",
    "dob_value",
    "CSN_MRN",
    "FORM_ID",
    "LEVEL_OF_SERVICE",
    "PICKUP_LOCATION",
    "DROPOFF_LOCATION",
    "Miles",
    "NOTES",
    "WAIT_TIME",
    "ORDER_TOTAL_AMOUNT",
    "DISTANCE",
    "DURATION",
]


def published_bookings(posts: DataFrame) -> DataFrame:
    """Headers of published transport bookings (exact, binary comparison)."""
    return posts.where((F.col("post_type") == BOOKING_TYPE) & (F.col("post_status") == PUBLISHED))


def attributes_of(headers: DataFrame, meta: DataFrame) -> DataFrame:
    """The booking attribute rows of ``headers`` alone, for reports on few of all bookings.

    A period's IDs are few, so Spark sends them to the attributes it scans.  Should they be
    many, it joins by shuffle, and adaptive execution splits a post that was saved without end.
    """
    kept = meta.where(F.col("meta_key").isin(booking_keys()))
    return kept.join(headers.select(F.col("ID").alias("post_id")), "post_id", "left_semi")


def billable_attributes(posts: DataFrame, meta: DataFrame) -> DataFrame:
    """Published bookings joined to their pivoted attributes, status '2' only.

    Keeps every header column plus the 18 attribute texts.
    """
    wide = eav_pivot(meta).where(F.col("booking_status_id") == BILLABLE_STATUS)
    return join_attributes(published_bookings(posts), wide)


def with_pricing(df: DataFrame) -> DataFrame:
    """Add every staged pricing part as a column: km, rates, leg miles and charges, total.

    The results are ``base_km`` (the invoice's Miles column: legs 1 and 3 in kilometres,
    as the site has always billed it), ``order_total`` and ``route_miles``.  Names differ
    from the invoice columns because Spark resolves names case-insensitively and the
    attributes ``distance`` and ``duration`` would collide with DISTANCE and DURATION.
    """
    parts = df.select(
        "*",
        fx.decimal_or_zero(F.col("base_location_distance")).alias("km1"),
        fx.decimal_or_zero(F.col("distance")).alias("km2"),
        fx.decimal_or_zero(F.col("base_location_return_distance")).alias("km3"),
        fx.decimal_or_zero(F.col("price_initial_value")).alias("fee"),
        fx.decimal_or_zero(F.col("price_delivery_value")).alias("r1"),
        fx.decimal_or_zero(F.col("price_distance_value")).alias("r2"),
        fx.decimal_or_zero(F.col("price_delivery_return_value")).alias("r3"),
        fx.decimal_or_zero(F.col("price_round_value")).alias("adj"),
    )
    miles = parts.select(
        "*",
        fx.leg_miles(F.col("km1")).cast("decimal(12,1)").alias("mi1"),
        fx.leg_miles(F.col("km2")).cast("decimal(12,1)").alias("mi2"),
        fx.leg_miles(F.col("km3")).cast("decimal(12,1)").alias("mi3"),
    )
    charges = miles.select(
        "*",
        fx.leg_charge(F.col("mi1"), F.col("r1")).cast("decimal(12,2)").alias("charge1"),
        fx.leg_charge(F.col("mi2"), F.col("r2")).cast("decimal(12,2)").alias("charge2"),
        fx.leg_charge(F.col("mi3"), F.col("r3")).cast("decimal(12,2)").alias("charge3"),
    )
    return charges.select(
        "*",
        F.round(F.col("km1") + F.col("km3"), 4).cast("decimal(13,4)").alias("base_km"),
        F.round(F.col("fee") + F.col("charge1") + F.col("charge2") + F.col("charge3") + F.col("adj"), 2)
        .cast("decimal(12,2)")
        .alias("order_total"),
        (F.col("mi1") + F.col("mi2") + F.col("mi3")).cast("decimal(12,4)").alias("route_miles"),
    )


def with_minutes(df: DataFrame) -> DataFrame:
    """Add ``total_minutes`` (legs plus waypoint) and its 'H:MM' text ``duration_text``."""
    minutes = (
        fx.minutes_or_zero(F.col("base_location_duration"))
        + fx.minutes_or_zero(F.col("duration"))
        + fx.minutes_or_zero(F.col("base_location_return_duration"))
        + fx.minutes_or_zero(F.col("waypoint_duration"))
    )
    return df.withColumn("total_minutes", minutes).withColumn(
        "duration_text", fx.format_duration(F.col("total_minutes"))
    )


def invoice_lines(billable: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 16 invoice columns (plus any ``keep`` columns) from billable attribute rows."""
    form = F.col("form_element_field")
    route = F.col("coordinate")
    priced = with_minutes(with_pricing(billable))
    cols = [
        F.col("ID"),
        fx.service_date_text(F.col("post_date")).alias("Date_of_Service"),
        fx.service_time_text(F.col("post_date")).alias("Time_of_Service"),
        fx.patient_name(form).alias("Patient_Name"),
        fx.form_answer(form, 2).alias("dob_value"),
        fx.form_answer(form, 3).alias("CSN_MRN"),
        F.col("booking_form_id").alias("FORM_ID"),
        fx.service_level(F.col("booking_form_id")).alias("LEVEL_OF_SERVICE"),
        fx.route_address(route, 0).alias("PICKUP_LOCATION"),
        fx.route_address(route, 1).alias("DROPOFF_LOCATION"),
        F.col("base_km").alias("Miles"),
        F.coalesce(F.col("comment"), F.lit("")).alias("NOTES"),
        F.lit("").alias("WAIT_TIME"),
        F.col("order_total").alias("ORDER_TOTAL_AMOUNT"),
        F.col("route_miles").alias("DISTANCE"),
        F.col("duration_text").alias("DURATION"),
    ]
    return priced.select(*cols, *[F.col(k) for k in (keep or [])])


def in_day_range(ts_col: str, first: dt.date | str | None, last: dt.date | str | None):
    """Half-open wall-time range covering whole days ``first`` to ``last``."""
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col(ts_col) >= F.lit(str(first)).cast("date").cast("timestamp_ntz"))
    if last is not None:
        cond = cond & (F.col(ts_col) < F.date_add(F.lit(str(last)).cast("date"), 1).cast("timestamp_ntz"))
    return cond


def invoice_extract(
    posts: DataFrame, meta: DataFrame, first=None, last=None, keep: list[str] | None = None
) -> DataFrame:
    """Invoice lines of billable bookings, optionally for service days ``first``..``last``.

    The day range is a predicate on the stored wall time, pushed into the ``posts``
    scan, never a comparison of formatted text.
    """
    if first is not None or last is not None:
        posts = posts.where(in_day_range("post_date", first, last))
        meta = attributes_of(published_bookings(posts), meta)
    return invoice_lines(billable_attributes(posts, meta), keep)


def load_inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """``posts`` and ``postmeta`` read with their declared schemas."""
    return read_table(spark, tables_dir, "posts"), read_table(spark, tables_dir, "postmeta")


# ---- jobs over a folder of site tables -------------------------------------------------

# Default days of the sample period used by the period extract.
EXTRACT_FIRST = dt.date(2025, 5, 2)
EXTRACT_LAST = dt.date(2025, 5, 15)


def run_eav_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide booking attributes, one row per post holding any of them."""
    return eav_pivot(read_table(spark, tables_dir, "postmeta"))


def run_bookings_with_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post header that has pivoted attributes, whatever its type or status."""
    posts, meta = load_inputs(spark, tables_dir)
    headers = posts.select("ID", "post_date", "post_type", "post_status")
    return join_attributes(headers, eav_pivot(meta))


def run_billable_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IDs and service times of the bookings that get invoiced."""
    posts, meta = load_inputs(spark, tables_dir)
    return billable_attributes(posts, meta).select("ID", "post_date")


def run_patient_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Patient name, date of birth and record number of every billable booking."""
    posts, meta = load_inputs(spark, tables_dir)
    form = F.col("form_element_field")
    return billable_attributes(posts, meta).select(
        "ID",
        fx.patient_name(form).alias("Patient_Name"),
        fx.form_answer(form, 2).alias("dob_value"),
        fx.form_answer(form, 3).alias("CSN_MRN"),
    )


def run_route_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup and dropoff addresses of every billable booking."""
    posts, meta = load_inputs(spark, tables_dir)
    route = F.col("coordinate")
    return billable_attributes(posts, meta).select(
        "ID",
        fx.route_address(route, 0).alias("PICKUP_LOCATION"),
        fx.route_address(route, 1).alias("DROPOFF_LOCATION"),
    )


def run_service_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service code and level-of-service label of every billable booking."""
    posts, meta = load_inputs(spark, tables_dir)
    return billable_attributes(posts, meta).select(
        "ID",
        F.col("booking_form_id").alias("FORM_ID"),
        fx.service_level(F.col("booking_form_id")).alias("LEVEL_OF_SERVICE"),
    )


def run_order_pricing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Miles, order total and route distance of every billable booking."""
    posts, meta = load_inputs(spark, tables_dir)
    return with_pricing(billable_attributes(posts, meta)).select(
        "ID",
        F.col("base_km").alias("Miles"),
        F.col("order_total").alias("ORDER_TOTAL_AMOUNT"),
        F.col("route_miles").alias("DISTANCE"),
    )


def run_fare_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pricing part of every billable booking, for checking a disputed fare."""
    posts, meta = load_inputs(spark, tables_dir)
    priced = with_pricing(billable_attributes(posts, meta))
    return priced.select(
        "ID", "km1", "km2", "km3", "mi1", "mi2", "mi3", "fee", "r1", "r2", "r3",
        "charge1", "charge2", "charge3", "adj", F.col("order_total").alias("total"),
    )


def run_trip_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total minutes and 'H:MM' duration of every billable booking."""
    posts, meta = load_inputs(spark, tables_dir)
    return with_minutes(billable_attributes(posts, meta)).select(
        "ID", F.col("total_minutes").alias("DURATION_MINUTES"), F.col("duration_text").alias("DURATION")
    )


def run_invoice_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full invoice extract over all bookings."""
    posts, meta = load_inputs(spark, tables_dir)
    return invoice_extract(posts, meta)


def run_invoice_extract_period(
    spark: SparkSession, tables_dir: str, first=EXTRACT_FIRST, last=EXTRACT_LAST
) -> DataFrame:
    """Invoice lines for service days ``first`` to ``last``, whole last day included."""
    posts, meta = load_inputs(spark, tables_dir)
    return invoice_extract(posts, meta, first, last)


def run_missing_form_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billable bookings whose patient form is absent or empty."""
    posts, meta = load_inputs(spark, tables_dir)
    form = F.col("form_element_field")
    return (
        billable_attributes(posts, meta)
        .where(fx.is_missing(form))
        .select("ID", F.when(form.isNull(), F.lit("absent")).otherwise(F.lit("empty")).alias("reason"))
    )
