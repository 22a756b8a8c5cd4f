"""The reporting table loaded straight from landed CSV files that are stored as text.

Each file's header says where the reporting columns stand, so files may hold them in any
order and among others.  One pass splits and converts the records; what comes of it is
stored as three tables: the refused files, the records that fail (the quarantine) and, last,
the reporting table, so that the previous table stays current until all is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.plans.reporting import REPORTING_COLUMNS, convert_lines
from farebox.schemas import REPORTING
from farebox.session import run_dir, site_dir
from farebox.sources import store
from farebox.sources.csv_texts import records_by_header
from farebox.sources.tables import read_table

TABLE, QUARANTINE, REFUSED = "table", "quarantine", "refused"

TABLE_SCHEMA = T.StructType([T.StructField("landed_file", T.StringType()), *REPORTING.fields, T.StructField("service_month", T.DateType())])


def converted_records(files: DataFrame) -> DataFrame:
    """Every record of `files` (landed_file, content) with its typed columns.

    Adds what `convert_lines` adds, the raw `fields`, and `surplus` fields.  Headers are
    record 1; a refused file has no other.
    """
    found = records_by_header(files, "landed_file", "content", REPORTING_COLUMNS)
    by_name = [F.get("matched", F.lit(i)).alias(name) for i, name in enumerate(REPORTING_COLUMNS)]
    kept = ["landed_file", "record", "fields", "surplus"]
    return convert_lines(found.select(*kept, *by_name), keep=kept)


def loads() -> F.Column:
    """Whether a record has all its reporting columns, convertible, and no surplus field."""
    return (F.col("record") > 1) & (F.size("bad_columns") == 0) & (F.col("surplus") == 0)


def refused_files(staged: DataFrame) -> DataFrame:
    """Files that load nothing, with the reporting columns that their header lacks or repeats."""
    wanted = F.array(*map(F.lit, REPORTING_COLUMNS))
    times = lambda name: F.size(F.filter("fields", lambda field: field == name))
    named = staged.where(F.col("record") == 1).select(
        "landed_file", F.filter(wanted, lambda c: times(c) == 0).alias("lacking"), F.filter(wanted, lambda c: times(c) > 1).alias("repeated")
    )
    return named.where((F.size("lacking") > 0) | (F.size("repeated") > 0))


def failing_records(staged: DataFrame) -> DataFrame:
    """Records that can't load: raw `fields`, text by reporting column, `bad_columns` and `surplus`.

    A record with surplus fields fails whatever they hold, since its columns can't be told
    apart; its text stands in `fields` alone unless a column fails too.
    """
    return staged.where((F.col("record") > 1) & ~loads()).select("landed_file", "record", "fields", "landed.*", "bad_columns", "surplus")


def reload_from_texts(spark: SparkSession, files: DataFrame, base: str) -> DataFrame:
    """Replaces the reporting table at `base` with exactly the records of `files` that load.

    Repeated records stay repeated.  Returns the new table, as read back.
    """
    staging = f"{run_dir(spark, 'landed-records')}/records"
    converted = converted_records(files)
    converted.write.parquet(staging)
    staged = spark.read.schema(converted.schema).parquet(staging)
    store.replace_table(refused_files(staged), f"{base}/{REFUSED}")
    store.replace_table(failing_records(staged), f"{base}/{QUARANTINE}")
    month = F.trunc("Date_of_Service", "month").alias("service_month")
    loaded = staged.where(loads()).select("landed_file", *REPORTING_COLUMNS, month)
    # Rebalancing gathers each month in few files and still splits a month that is large.
    path = store.replace_table(loaded.hint("rebalance", F.col("service_month")), f"{base}/{TABLE}", "service_month")
    return spark.read.schema(TABLE_SCHEMA).parquet(path)


def run_upload_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reporting table of a site, loaded from all its landed files."""
    base = f"{site_dir(spark, tables_dir)}/reporting-from-files"
    return reload_from_texts(spark, read_table(spark, tables_dir, "landed_files"), base).drop("service_month")
