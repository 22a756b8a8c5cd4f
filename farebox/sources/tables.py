"""Reading the site tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named parquet table of ``tables_dir`` with its declared schema.

    Filters and projections applied later reach the parquet scan (pushed filters,
    pruned read schema), so callers select only what they use.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))
