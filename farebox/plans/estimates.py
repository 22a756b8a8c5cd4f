"""Estimates over the invoice lines: distinct patients, amount quantiles, frequent
pickup places and a reproducible audit sample.

Sketches are Spark's built-ins (HyperLogLog++ for distinct counts, the Greenwald-Khanna
summary behind ``percentile_approx``), which merge partial sketches across partitions,
so no group's rows ever meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import fields as fx
from farebox.plans.invoice import INVOICE_COLUMNS, invoice_extract, load_inputs
from farebox.session import shared_dir


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts, meta = load_inputs(spark, tables_dir)
    return invoice_extract(posts, meta, keep=["post_date"])


def run_approx_distinct_patients_by_month(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct (name, date of birth) pairs per month of service."""
    lines = _lines(spark, tables_dir).where(F.col("Patient_Name") != "")
    return lines.groupBy(F.trunc(fx.day_of(F.col("post_date")), "month").alias("service_month")).agg(
        F.approx_count_distinct(F.struct("Patient_Name", "dob_value"), rsd).cast("double").alias("patients")
    )


def run_approx_amount_quantiles_by_level(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile amounts per level of service (rank error 1/accuracy)."""
    q = F.percentile_approx("ORDER_TOTAL_AMOUNT", [0.5, 0.9, 0.99], accuracy)
    return (
        _lines(spark, tables_dir)
        .groupBy("LEVEL_OF_SERVICE")
        .agg(F.count(F.lit(1)).alias("line_count"), q.alias("q"))
        .select(
            "LEVEL_OF_SERVICE",
            "line_count",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


def run_approx_top_pickup_addresses(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Pickup places holding at least ``min_share`` of invoiced trips, with their share.

    Counts per place are exact (partial aggregation keeps the shuffle to one row per
    place and task), so the reported share carries no estimation error.  The grouped
    counts are checkpointed once and the total is summed from them.
    """
    shared_dir(spark)
    counts = _lines(spark, tables_dir).groupBy("PICKUP_LOCATION").agg(F.count(F.lit(1)).alias("n"))
    counts = counts.checkpoint(eager=True)
    total = counts.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return counts.select("PICKUP_LOCATION", F.lit(0.0).alias("est_share")).where(F.lit(False))
    return counts.where(F.col("n") >= F.lit(min_share * total)).select(
        "PICKUP_LOCATION", (F.col("n") / F.lit(float(total))).alias("est_share")
    )


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a hash of
    its key and the seed: the same seed and input give the same sample on any
    partitioning, unlike a per-partition random generator."""
    unit = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.where(unit < F.lit(fraction))


def run_sampled_invoice_audit(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 20260616) -> DataFrame:
    """A reproducible random sample of invoice lines for manual billing audit."""
    posts, meta = load_inputs(spark, tables_dir)
    return sample_by_key(invoice_extract(posts, meta), "ID", fraction, seed).select(*INVOICE_COLUMNS)
