"""The typed reporting table, loaded from landed invoice extract lines.

Every extract line is converted and validated in one projection: each of the 15
reporting fields either converts or names itself in ``bad_columns``.  A reload then
stages the converted lines once in the shared folder (cutting lineage, so the input is
read once), publishes the lines that load as a new version of the reporting table,
and writes the lines that fail to the quarantine.  The previous table version stays
readable until the new one is complete.

Rules, per field: a field NULL in the input is missing and fails its line; then '' is
NULL and never fails.  IDs and form ids are integers with optional outer spaces; dates
are real calendar dates written M/D/YYYY or YYYY-MM-DD; times are 'hh:mm AM|PM' or
24-hour 'H:MM', stored as 'HH:mm:ss'; amounts and distances are plain decimals rounded
half up to the column scale; text respects its length limit in code points.  One
trailing CR is dropped from DURATION first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.fields import MAIN_TRIP_FORM
from farebox.schemas import EXTRACT_FIELDS, REPORTING, TEXT_LIMITS
from farebox.session import run_dir, site_dir
from farebox.sources import store
from farebox.sources.csv_files import read_by_header
from farebox.sources.tables import read_table, table_path

REPORTING_COLUMNS = [f.name for f in REPORTING.fields]

# Default billing period of the dashboard totals.
PERIOD_START = dt.date(2026, 6, 16)
PERIOD_END = dt.date(2026, 6, 30)

_INT = r"\A *[+-]?[0-9]+ *\z"
_US_DATE = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
_ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME_12 = r"\A([0-9]{1,2}):([0-9]{2}) ([AaPp][Mm])\z"
_TIME_24 = r"\A([0-9]{1,2}):([0-9]{2})\z"
_DECIMAL = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _to_int(text: Column) -> Column:
    return F.when(text.rlike(_INT), F.trim(text).try_cast("int"))


def _to_date(text: Column) -> Column:
    return F.when(text.rlike(_US_DATE), F.try_to_date(text, "M/d/yyyy")).when(
        text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd")
    )


def _hms(hour: Column, minute: Column) -> Column:
    return F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":"), F.lpad(minute.cast("string"), 2, "0"), F.lit(":00"))


def _to_time(text: Column) -> Column:
    h12 = F.regexp_extract(text, _TIME_12, 1).try_cast("int")
    m12 = F.regexp_extract(text, _TIME_12, 2).try_cast("int")
    pm = F.upper(F.regexp_extract(text, _TIME_12, 3)) == "PM"
    h24 = F.regexp_extract(text, _TIME_24, 1).try_cast("int")
    m24 = F.regexp_extract(text, _TIME_24, 2).try_cast("int")
    hour_from_12 = (h12 % 12) + F.when(pm, 12).otherwise(0)
    return F.when(
        text.rlike(_TIME_12) & h12.between(1, 12) & m12.between(0, 59), _hms(hour_from_12, m12)
    ).when(text.rlike(_TIME_24) & h24.between(0, 23) & m24.between(0, 59), _hms(h24, m24))


def _to_decimal(text: Column, precision: int, scale: int) -> Column:
    exact = text.try_cast("decimal(38,28)")
    return F.when(text.rlike(_DECIMAL), F.round(exact, scale).try_cast(f"decimal({precision},{scale})"))


def _converters() -> dict[str, callable]:
    conv = {
        "ID": _to_int,
        "FORM_ID": _to_int,
        "Date_of_Service": _to_date,
        "Time_of_Service": _to_time,
        "ORDER_TOTAL_AMOUNT": lambda t: _to_decimal(t, 12, 2),
        "DISTANCE": lambda t: _to_decimal(t, 12, 4),
    }
    for name in ("Patient_Name", "dob_value", "CSN_MRN", "LEVEL_OF_SERVICE", "PICKUP_LOCATION",
                 "DROPOFF_LOCATION", "NOTES", "WAIT_TIME", "DURATION"):
        limit = TEXT_LIMITS.get(name)
        conv[name] = (lambda t, lim=limit: t) if limit is None else (
            lambda t, lim=limit: F.when(F.char_length(t) <= lim, t)
        )
    return conv


def convert_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Convert extract text fields to the reporting types and list failing columns.

    ``lines`` holds the text fields by name (``Miles`` is ignored and may be absent).
    Returns ``keep`` columns, the 15 typed reporting columns, ``bad_columns``, the
    failing reporting columns in file order (empty when the line loads), and
    ``landed``, the text fields of a failing line as they came.
    """
    conv = _converters()
    typed, failures = [], []
    for name in REPORTING_COLUMNS:
        raw = F.col(name)
        if name == "DURATION":
            raw = F.regexp_replace(raw, r"\r\z", "")
        text = F.nullif(raw, F.lit(""))
        value = conv[name](text)
        typed.append(value.cast(REPORTING[name].dataType).alias(name))
        failed = F.col(name).isNull() | (text.isNotNull() & value.isNull())
        failures.append(F.when(failed, F.lit(name)))
    bad = F.filter(F.array(*failures), lambda x: x.isNotNull())
    landed = F.struct(*[c for c in EXTRACT_FIELDS if c in lines.columns])
    converted = lines.select(*[F.col(k) for k in (keep or [])], *typed, bad.alias("bad_columns"), landed.alias("landed"))
    return converted.withColumn("landed", F.when(F.size("bad_columns") > 0, F.col("landed")))


def loadable(converted: DataFrame) -> DataFrame:
    return converted.where(F.size("bad_columns") == 0).drop("bad_columns", "landed")


def rejected(converted: DataFrame) -> DataFrame:
    return converted.where(F.size("bad_columns") > 0)


def quarantine_lines(converted: DataFrame) -> DataFrame:
    """Failing lines with their text as landed, so that they can be corrected and loaded again."""
    keep = [c for c in converted.columns if c not in (*REPORTING_COLUMNS, "bad_columns", "landed")]
    return rejected(converted).select(*keep, "landed.*", "bad_columns")


def upload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed extract lines as stored: file, line number and the 16 text fields."""
    return read_table(spark, tables_dir, "invoice_uploads")


def converted_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return convert_lines(upload_lines(spark, tables_dir), keep=["upload_file", "line_no"])


def read_reporting(spark: SparkSession, path: str) -> DataFrame:
    """A version of the reporting table with ``service_month``, the column it is partitioned by."""
    return spark.read.schema(T.StructType([*REPORTING.fields, T.StructField("service_month", T.DateType())])).parquet(path)


def reload_reporting_table(
    converted: DataFrame, table_base: str, quarantine_base: str, staging: str, landed_state: str | None = None
) -> DataFrame:
    """Replace the reporting table with the loadable lines; quarantine the rest.

    The converted lines are staged once; the quarantine is written first and the table
    after it, so the previous table stays current until all is there.  A new version
    folder under each base takes every write, so a job can run again on the same
    targets.  ``landed_state`` is kept with the table to tell what it was loaded from.
    Returns the new table as read back from storage.
    """
    spark = converted.sparkSession
    staged = spark.read.schema(converted.schema).parquet(store.replace_table(converted, staging))
    store.replace_table(quarantine_lines(staged), quarantine_base)
    by_month = loadable(staged).select(*REPORTING_COLUMNS, F.trunc("Date_of_Service", "month").alias("service_month"))
    # Rebalancing gathers each month in few files and still splits a month that is large.
    path = store.replace_table(by_month.hint("rebalance", F.col("service_month")), table_base, "service_month")
    if landed_state is not None:
        store.write_text_file(spark, f"{path}/{LANDED_STATE}", landed_state)
    return read_reporting(spark, path)


# Kept in a version folder of the reporting table; readers skip names with this first letter.
LANDED_STATE = "_landed_state"


def reload_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace a site's reporting table with every landed line that loads."""
    base = f"{site_dir(spark, tables_dir)}/reporting"
    state = store.files_state(spark, table_path(tables_dir, "invoice_uploads"))
    return reload_reporting_table(
        converted_uploads(spark, tables_dir), f"{base}/table", f"{base}/quarantine", f"{base}/staging", state
    )


def reporting_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A site's reporting table; it is reloaded only if files landed since its last load."""
    path = store.current_version(spark, f"{site_dir(spark, tables_dir)}/reporting/table")
    if path is not None:
        state = store.files_state(spark, table_path(tables_dir, "invoice_uploads"))
        if store.read_text_file(spark, f"{path}/{LANDED_STATE}") == state:
            return read_reporting(spark, path)
    return reload_site(spark, tables_dir)


# ---- jobs ----------------------------------------------------------------------------


def run_invoice_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the reporting table from every landed extract line."""
    return reload_site(spark, tables_dir).select(*REPORTING_COLUMNS)


def run_upload_row_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that cannot enter the reporting table, with their failing columns."""
    return rejected(converted_uploads(spark, tables_dir)).select("upload_file", "line_no", "bad_columns")


def run_upload_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, loadable and rejected lines, Miles presence, repeated ids."""
    lines = upload_lines(spark, tables_dir)
    checked = convert_lines(lines, keep=["upload_file", "Miles"]).select(
        "upload_file", "Miles", (F.size("bad_columns") == 0).alias("ok")
    )
    per_file = checked.groupBy("upload_file").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if("ok").alias("loaded"),
        F.count_if(~F.col("ok")).alias("rejected"),
        F.max(F.col("Miles").isNotNull()).alias("has_miles"),
    )
    ids = lines.select("upload_file", F.trim(F.col("ID")).alias("id_text")).where(F.col("id_text") != "")
    repeated = (
        ids.groupBy("upload_file", "id_text")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("upload_file")
        .agg(F.count_if(F.col("n") > 1).alias("repeated_ids"))
    )
    return per_file.join(repeated, "upload_file", "left").select(
        "upload_file", "line_count", "loaded", "rejected", "has_miles",
        F.coalesce(F.col("repeated_ids"), F.lit(0).cast("long")).alias("repeated_ids"),
    )


def run_load_audit_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in the reporting table."""
    table = reporting_table(spark, tables_dir)
    return table.agg(F.count(F.lit(1)).alias("imported_rows"))


# Columns of the post-load preview.
PREVIEW_COLUMNS = ["ID", "Date_of_Service", "Time_of_Service", "Patient_Name", "FORM_ID",
                   "LEVEL_OF_SERVICE", "ORDER_TOTAL_AMOUNT", "DISTANCE", "DURATION"]


def run_load_audit_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` lowest-id rows of the reporting table with the billing columns."""
    table = reporting_table(spark, tables_dir)
    return table.orderBy(F.col("ID").asc_nulls_first()).limit(n).select(*PREVIEW_COLUMNS)


def period_totals(table: DataFrame, start=PERIOD_START, end=PERIOD_END, exclude_form: int = MAIN_TRIP_FORM) -> DataFrame:
    """Trips, amount and distance of a period, both ends inclusive, one form excluded.

    A NULL form or date drops the row; with nothing kept the count is 0 and the sums NULL.
    Of a table with a ``service_month`` only the months of the period are read.
    """
    first, last = F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")
    kept = table.where(F.col("Date_of_Service").between(first, last) & (F.col("FORM_ID") != exclude_form))
    if "service_month" in table.columns:
        kept = kept.where(F.col("service_month").between(F.trunc(first, "month"), last))
    return kept.agg(
        F.count(F.lit(1)).alias("Trip_Count"),
        F.sum("ORDER_TOTAL_AMOUNT").alias("Biweekly_Order_Total"),
        F.sum("DISTANCE").alias("Biweekly_Distance_Total"),
    )


def run_period_totals(spark: SparkSession, tables_dir: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Dashboard totals of a billing period over the reporting table."""
    return period_totals(reporting_table(spark, tables_dir), start, end)


UPSERT_SCHEMA = T.StructType([*REPORTING.fields, T.StructField("source_file", T.StringType()), T.StructField("source_line", T.LongType())])
UPSERT_COLUMNS = UPSERT_SCHEMA.names

# Consecutive booking IDs whose rows are rewritten together: some 30 MB.  IDs rise with time,
# so a billing period's lines touch few blocks, and there are at most 43,000.
BLOCK_IDS = 100_000


def newest_per(lines: DataFrame, keys: list[str]) -> DataFrame:
    """One row per value of ``keys``: the line of the greatest (source_file, source_line).

    ``max`` over a struct ordered by file then line is associative, commutative and
    idempotent, so any batch split or repeat gives the same winner, and the aggregate
    runs partially before the shuffle.
    """
    best = lines.groupBy(*keys).agg(F.max(_in_order(keys)).alias("w"))
    return best.select(*[F.col(c) if c in keys else F.col(f"w.{c}").alias(c) for c in UPSERT_COLUMNS])


def _in_order(keys: list[str]) -> Column:
    """All columns but ``keys``, the place in the landed files first."""
    return F.struct(*[c for c in ["source_file", "source_line", *REPORTING_COLUMNS] if c not in keys])


def merge_lines(spark: SparkSession, base: str, lines: DataFrame, keys: list[str]) -> DataFrame:
    """Merge loaded lines (with source_file, source_line) into the table at ``base``, one row per value of ``keys``.

    ``keys`` holds the ID at least; lines without one take no part.  New values are added
    and present ones take the newest line; nothing is deleted.  Only blocks of IDs in which
    a row changes are written anew, so a small file costs little however large the table
    is, and merging the same lines again writes nothing.
    """
    block = F.floor(F.col("ID") / BLOCK_IDS).cast("int").alias("id_block")
    newest = newest_per(lines.where(F.col("ID").isNotNull()), keys)
    staging = f"{run_dir(spark, 'merge')}/incoming"
    newest.select("*", block).write.parquet(staging)
    incoming = spark.read.parquet(staging)

    parts = store.published_parts(spark, base)
    stored_in = lambda blocks: store.read_folders(
        spark, base, [f for b in blocks for f in parts.get(f"id_block={b}", [])], UPSERT_SCHEMA
    )
    blocks_of = lambda rows: [r[0] for r in rows.select("id_block").distinct().collect()]
    order = _in_order(keys)
    known = stored_in(blocks_of(incoming)).select(*keys, order.alias("known"))
    changed = blocks_of(incoming.join(known, keys, "left").where(F.col("known").isNull() | (order > F.col("known"))))
    if changed:
        news = incoming.where(F.col("id_block").isin(changed)).select(*UPSERT_COLUMNS)
        merged = newest_per(stored_in(changed).unionByName(news), keys).select("*", block)
        store.replace_parts(merged.repartition("id_block"), base, "id_block")
    folders = [f for part in store.published_parts(spark, base).values() for f in part]
    return store.read_folders(spark, base, folders, UPSERT_SCHEMA)


def merge_reporting(spark: SparkSession, base: str, lines: DataFrame) -> DataFrame:
    """Merge loaded lines into the reporting table at ``base``, which has one row per booking."""
    return merge_lines(spark, base, lines, ["ID"])


# What tells two versions of a booking apart.
_VALUES = [c for c in REPORTING_COLUMNS if c != "ID"]


def versions(lines: DataFrame) -> DataFrame:
    """Every version of each booking with the files between which it held.

    ``lines`` has one row per booking and file.  ``to_file`` is the next file with other
    values, NULL for the version in force; a file that repeats them adds no version.
    """
    by_file = Window.partitionBy("ID").orderBy("source_file")
    values = F.struct(*_VALUES)
    new = F.lag("source_file").over(by_file).isNull() | ~F.lag(values).over(by_file).eqNullSafe(values)
    changes = lines.withColumn("new", new).where("new")
    return changes.select(*REPORTING_COLUMNS, F.col("source_file").alias("from_file"), F.lead("source_file").over(by_file).alias("to_file"))


def loaded_upload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loadable(converted_uploads(spark, tables_dir)).withColumnRenamed("upload_file", "source_file").withColumnRenamed(
        "line_no", "source_line"
    )


def run_reporting_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every loadable landed line into the site's table keyed by booking id."""
    base = f"{site_dir(spark, tables_dir)}/reporting-by-booking"
    return merge_reporting(spark, base, loaded_upload_lines(spark, tables_dir))


def run_billed_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adds every loadable landed line to the site's stored history and returns all versions.

    The history keeps what each file said of each booking, so a file that lands late finds
    its place among the others.
    """
    base = f"{site_dir(spark, tables_dir)}/reporting-by-file"
    return versions(merge_lines(spark, base, loaded_upload_lines(spark, tables_dir), ["ID", "source_file"]))


def run_upload_duplicate_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings on several loadable lines, and whether their billed values disagree."""
    lines = loadable(converted_uploads(spark, tables_dir)).where(F.col("ID").isNotNull())
    billed = F.struct("Date_of_Service", "FORM_ID", "ORDER_TOTAL_AMOUNT", "DISTANCE")
    return (
        lines.groupBy("ID")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("upload_file").alias("file_count"),
            F.count_distinct(billed).alias("variants"),
        )
        .where(F.col("line_count") > 1)
        .select("ID", "line_count", "file_count", (F.col("variants") > 1).alias("conflicting"))
    )


def file_period(upload_file: Column) -> tuple[Column, Column]:
    """Billing period of a landed file from its 'inbox/<YYYY-MM-DD>/' folder."""
    start = F.try_to_date(F.regexp_extract(upload_file, r"inbox/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1), "yyyy-MM-dd")
    end = F.when(F.dayofmonth(start) == 1, F.date_add(start, 14)).otherwise(F.last_day(start))
    return start, end


def run_upload_out_of_period_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadable lines dated outside the billing period of the file that carried them."""
    lines = loadable(converted_uploads(spark, tables_dir))
    start, end = file_period(F.col("upload_file"))
    with_period = lines.select("upload_file", "line_no", "Date_of_Service", start.alias("period_start"), end.alias("period_end"))
    outside = (
        F.col("Date_of_Service").isNull()
        | F.col("period_start").isNull()
        | ~F.col("Date_of_Service").between(F.col("period_start"), F.col("period_end"))
    )
    return with_period.where(outside)


def reload_from_files(spark: SparkSession, path: str, table_base: str, quarantine_base: str, staging: str) -> DataFrame:
    """Replace the reporting table from landed extract CSV files under ``path``.

    Fields are matched by each file's header, so 16-column files (with Miles) and
    15-column files load alike and Miles is ignored; a reporting column missing from a
    file's header reads as a missing field and fails those lines into the quarantine.
    Empty fields of present columns read as '' (and so load as NULL).
    """
    lines = read_by_header(spark, path, EXTRACT_FIELDS, empty_as_text=True)
    converted = convert_lines(
        lines.withColumnRenamed("source_file", "upload_file").withColumnRenamed("position", "line_no"),
        keep=["upload_file", "line_no"],
    )
    return reload_reporting_table(converted, table_base, quarantine_base, staging)
