"""Rejected extract lines repaired from the quarantine and moved into the reporting table.

The reporting table and the quarantine are parts of one base folder.  A recovery writes the
lines that now load and the quarantine that is left, and then publishes both in one step: a
job that stops half-way has moved nothing, and one that runs again finds the recovered lines
gone from the quarantine, so no line is lost or loaded twice.  The lines loaded before stay
in their files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.plans.reporting import REPORTING_COLUMNS, convert_lines, converted_uploads, loadable, quarantine_lines
from farebox.schemas import INVOICE_UPLOADS, REPORTING
from farebox.session import run_dir, site_dir
from farebox.sources import store

TABLE, RECOVERED, QUARANTINE = "table", "recovered", "quarantine"

_PLACE = INVOICE_UPLOADS.fields[:2]  # upload_file and line_no
_TEXTS = T.ArrayType(T.StringType())
LINES = T.StructType([*_PLACE, *REPORTING.fields])
RECOVERED_LINES = T.StructType([*_PLACE, T.StructField("repaired", _TEXTS), *REPORTING.fields])
QUARANTINED_LINES = T.StructType([*INVOICE_UPLOADS.fields, T.StructField("bad_columns", _TEXTS)])

# What a database client prints for a missing value.
PRINTED_NULL = "NULL"
MONEY_AND_DISTANCE = ("ORDER_TOTAL_AMOUNT", "DISTANCE")


def load(converted: DataFrame, base: str) -> None:
    """Replaces the reporting table at ``base`` by the lines that load, and its quarantine by the others."""
    spark = converted.sparkSession
    staging = f"{run_dir(spark, 'load')}/lines"
    converted.write.parquet(staging)
    staged = spark.read.schema(converted.schema).parquet(staging)
    version = store.new_version(base)
    quarantine_lines(staged).write.parquet(f"{version}/{QUARANTINE}")
    loadable(staged).write.parquet(f"{version}/{TABLE}")
    name = version.rsplit("/", 1)[1]
    store.publish_parts(spark, version, {TABLE: [f"{name}/{TABLE}"], RECOVERED: [], QUARANTINE: [f"{name}/{QUARANTINE}"]})


def repaired_text(column: str) -> Column:
    """The text of a failing field as it was meant; a field missing from its line stays NULL.

    A printed NULL is an empty field.  Amounts and distances lose currency signs and
    thousands separators.
    """
    text = F.col(column)
    plain = F.translate(text, "$,", "") if column in MONEY_AND_DISTANCE else text
    return F.when(text == PRINTED_NULL, F.lit("")).otherwise(plain)


def judged_again(quarantine: DataFrame) -> DataFrame:
    """Quarantined lines with only their failing fields repaired, converted anew.

    ``repaired`` lists the columns that had failed, ``before`` holds the line as it was.
    """
    texts = [F.when(F.array_contains("bad_columns", c), repaired_text(c)).otherwise(F.col(c)).alias(c) for c in REPORTING_COLUMNS]
    before = F.struct(*quarantine.columns).alias("before")
    lines = quarantine.select("upload_file", "line_no", F.col("bad_columns").alias("repaired"), before, *texts)
    return convert_lines(lines, keep=["upload_file", "line_no", "repaired", "before"])


def recover(spark: SparkSession, base: str) -> int:
    """Moves the quarantined lines that load once repaired into the table; returns their number."""
    parts = store.published_parts(spark, base)
    judged = judged_again(store.read_folders(spark, base, parts[QUARANTINE], QUARANTINED_LINES))
    version = store.new_version(base)
    name = version.rsplit("/", 1)[1]
    loadable(judged).select(*RECOVERED_LINES.names).write.parquet(f"{version}/{RECOVERED}")
    moved = store.read_folders(spark, base, [f"{name}/{RECOVERED}"], RECOVERED_LINES).count()
    if moved:
        judged.where(F.size("bad_columns") > 0).select("before.*").write.parquet(f"{version}/{QUARANTINE}")
        store.publish_parts(
            spark, version, {TABLE: parts[TABLE], RECOVERED: [*parts[RECOVERED], f"{name}/{RECOVERED}"], QUARANTINE: [f"{name}/{QUARANTINE}"]}
        )
    return moved


def reporting_lines(spark: SparkSession, base: str) -> DataFrame:
    """The reporting table: lines that loaded at once and recovered ones."""
    parts = store.published_parts(spark, base)
    return store.read_folders(spark, base, [*parts[TABLE], *parts[RECOVERED]], LINES)


def recovered_lines(spark: SparkSession, base: str) -> DataFrame:
    return store.read_folders(spark, base, store.published_parts(spark, base)[RECOVERED], RECOVERED_LINES)


def quarantined_lines(spark: SparkSession, base: str) -> DataFrame:
    return store.read_folders(spark, base, store.published_parts(spark, base)[QUARANTINE], QUARANTINED_LINES)


def run_upload_line_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads a site's upload lines, recovers what can be repaired, and returns the recovered lines."""
    base = f"{site_dir(spark, tables_dir)}/reporting-with-recovery"
    load(converted_uploads(spark, tables_dir), base)
    recover(spark, base)
    return recovered_lines(spark, base)
