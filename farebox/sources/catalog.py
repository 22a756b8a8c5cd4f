"""Tables of the session's catalog, addressed as ``database.table``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from farebox.sources import store


def quoted(name: str) -> str:
    """A qualified name as SQL reads it, whatever characters its parts hold."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """The named table; filters and column choices made later reach its files."""
    return spark.table(quoted(name))


def _keeps_its_files(spark: SparkSession, name: str) -> bool:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(name)}").where("col_name = 'Type'").first()
    return described is not None and described.data_type in ("EXTERNAL", "VIEW")


def replace_named_table(df: DataFrame, name: str, base: str) -> DataFrame:
    """Replaces the table ``database.table`` whole, columns included, and returns it as read by name.

    The database is created if it is missing.  The rows go to a new folder under ``base``
    first; only then does the name change over to them, so a job that stops before leaves
    the previous table.  No files are removed: earlier versions stay under ``base``, and a
    table whose files the catalog would delete is kept under a name that ends in a version.
    """
    spark, database = df.sparkSession, name.rsplit(".", 1)[0]
    folder = store.replace_table(df, f"{base}/{name}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}")
    if spark.catalog.tableExists(quoted(name)):
        if _keeps_its_files(spark, name):
            kind = "VIEW" if spark.catalog.getTable(quoted(name)).tableType == "VIEW" else "TABLE"
            spark.sql(f"DROP {kind} {quoted(name)}")
        else:
            spark.sql(f"ALTER TABLE {quoted(name)} RENAME TO {quoted(f'{name}_before_{uuid.uuid4().hex[:8]}')}")
    spark.catalog.createTable(quoted(name), path=folder, source="parquet", schema=df.schema)
    return table_scan(spark, name)
