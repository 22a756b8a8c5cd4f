"""Billing reports over the invoice lines: per period, day, level, place, route, patient.

All of them start from the invoice extract with ``post_date`` kept alongside, filter on
the stored wall time (pushed into the ``posts`` scan when a period is given) and group
with exact decimal sums, which aggregate partially before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions import fields as fx
from farebox.plans.invoice import invoice_extract, load_inputs
from farebox.plans.reporting import PERIOD_END, PERIOD_START, run_reporting_upsert


def _lines(spark: SparkSession, tables_dir: str, first=None, last=None) -> DataFrame:
    posts, meta = load_inputs(spark, tables_dir)
    return invoice_extract(posts, meta, first, last, keep=["post_date"])


def _totals(prefix: str = "") -> list:
    return [
        F.count(F.lit(1)).alias("Trip_Count" if not prefix else "trips"),
        F.sum("ORDER_TOTAL_AMOUNT").alias("Order_Total" if not prefix else "amount"),
        F.sum("DISTANCE").alias("Distance_Total" if not prefix else "distance"),
    ]


def form_number(col):
    """FORM_ID text read as an integer after trimming outer spaces; NULL if not one."""
    return F.trim(col).try_cast("int")


def run_period_totals_by_service_level(spark: SparkSession, tables_dir: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Trips, amount and distance of a billing period per level of service."""
    return _lines(spark, tables_dir, start, end).groupBy("LEVEL_OF_SERVICE").agg(*_totals())


def run_daily_trip_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, Main Trip legs, amount and distance per service day."""
    lines = _lines(spark, tables_dir)
    return lines.groupBy(fx.day_of(F.col("post_date")).alias("service_day")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("FORM_ID") == str(fx.MAIN_TRIP_FORM)).alias("main_trips"),
        F.sum("ORDER_TOTAL_AMOUNT").alias("amount"),
        F.sum("DISTANCE").alias("distance"),
    )


def _dashboard_lines(lines: DataFrame) -> DataFrame:
    form = form_number(F.col("FORM_ID"))
    return lines.where(form.isNotNull() & (form != fx.MAIN_TRIP_FORM))


def run_semi_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard totals for every half-month period at once, Main Trip excluded."""
    lines = _dashboard_lines(_lines(spark, tables_dir)).withColumn("day", fx.day_of(F.col("post_date")))
    return lines.groupBy(
        fx.half_month_start(F.col("day")).alias("period_start"), fx.half_month_end(F.col("day")).alias("period_end")
    ).agg(*_totals())


def run_period_totals_from_extract(spark: SparkSession, tables_dir: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Billing period totals computed straight from the invoice lines."""
    lines = _dashboard_lines(_lines(spark, tables_dir, start, end))
    return lines.agg(
        F.count(F.lit(1)).alias("Trip_Count"),
        F.sum("ORDER_TOTAL_AMOUNT").alias("Biweekly_Order_Total"),
        F.sum("DISTANCE").alias("Biweekly_Distance_Total"),
    )


def run_extract_vs_upload_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site invoice lines against the upserted reporting table, booking by booking."""
    site = _lines(spark, tables_dir).select(
        F.col("ID"), F.col("ORDER_TOTAL_AMOUNT").alias("site_amount"), fx.day_of(F.col("post_date")).alias("site_day")
    )
    uploads = run_reporting_upsert(spark, tables_dir).select(
        F.col("ID").cast("long").alias("ID"),
        F.col("ORDER_TOTAL_AMOUNT").alias("upload_amount"),
        F.col("Date_of_Service").alias("upload_day"),
    )
    joined = site.withColumn("_s", F.lit(True)).join(uploads.withColumn("_u", F.lit(True)), "ID", "full_outer")
    in_site = F.coalesce(F.col("_s"), F.lit(False))
    in_uploads = F.coalesce(F.col("_u"), F.lit(False))
    return joined.select(
        "ID",
        in_site.alias("in_site"),
        in_uploads.alias("in_uploads"),
        "site_amount",
        "upload_amount",
        (in_site & in_uploads & F.coalesce(F.col("site_amount") == F.col("upload_amount"), F.lit(False))).alias("amount_matches"),
        (in_site & in_uploads & F.coalesce(F.col("site_day") == F.col("upload_day"), F.lit(False))).alias("date_matches"),
    )


def run_top_pickup_locations(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` pickup places with the most invoiced trips."""
    top = (
        _lines(spark, tables_dir)
        .groupBy("PICKUP_LOCATION")
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("ORDER_TOTAL_AMOUNT").alias("amount"))
        .orderBy(F.desc("trips"), F.asc("PICKUP_LOCATION"))
        .limit(n)
    )
    # The window only numbers the n rows that survive the limit.
    place = F.row_number().over(Window.orderBy(F.desc("trips"), F.asc("PICKUP_LOCATION")))
    return top.select(place.alias("place"), "PICKUP_LOCATION", "trips", "amount")


def run_route_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, amount and distance per pickup and dropoff pair."""
    return _lines(spark, tables_dir).groupBy("PICKUP_LOCATION", "DROPOFF_LOCATION").agg(*_totals("x"))


def run_patient_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, amount and first and last service per patient as written on the form."""
    lines = _lines(spark, tables_dir).where(
        (F.col("Patient_Name") != "") | (F.col("dob_value") != "") | (F.col("CSN_MRN") != "")
    )
    return lines.groupBy("Patient_Name", "dob_value", "CSN_MRN").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("ORDER_TOTAL_AMOUNT").alias("amount"),
        F.min("post_date").alias("first_service"),
        F.max("post_date").alias("last_service"),
    )
