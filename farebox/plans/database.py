"""The site's billing tables published under names, where reports and analysts find them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.plans.invoice import run_invoice_extract
from farebox.plans.reporting import REPORTING_COLUMNS, converted_uploads, loadable, rejected
from farebox.session import run_dir, site_dir
from farebox.sources.catalog import replace_named_table

DATABASE = "invoice"
AMOUNT = "ORDER_TOTAL_AMOUNT"


def figures(table: DataFrame, name: str) -> DataFrame:
    """One row: the table's name, its rows, and the exact sum of its amounts, NULL where it has none."""
    amount = F.sum(AMOUNT) if AMOUNT in table.columns else F.lit(None)
    return table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"), amount.cast("decimal(22,2)").alias("order_total"))


def publish(tables: dict[str, DataFrame], database: str, base: str) -> DataFrame:
    """Replaces each table of ``database`` and returns the figures of the named tables, one row each."""
    published = {f"{database}.{name}": df for name, df in tables.items()}
    return reduce(DataFrame.unionByName, [figures(replace_named_table(df, name, base), name) for name, df in published.items()])


def run_invoice_database_publish(spark: SparkSession, tables_dir: str, database: str = DATABASE) -> DataFrame:
    """Publishes invoice lines, reporting lines and rejected upload lines as tables of one database."""
    converted = converted_uploads(spark, tables_dir)
    staging = f"{run_dir(spark, 'publish')}/lines"
    converted.write.parquet(staging)
    staged = spark.read.schema(converted.schema).parquet(staging)
    tables = {
        "invoice_lines": run_invoice_extract(spark, tables_dir),
        "reporting_lines": loadable(staged).select(*REPORTING_COLUMNS),
        "rejected_lines": rejected(staged).select("upload_file", "line_no", "bad_columns"),
    }
    return publish(tables, database, f"{site_dir(spark, tables_dir)}/databases")
