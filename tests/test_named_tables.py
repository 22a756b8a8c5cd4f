"""Tables replaced and read again by their qualified names."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from farebox.plans import database, invoice, reporting
from farebox.sources import store
from farebox.sources.catalog import replace_named_table, table_scan
from farebox.sources.tables import read_table
from helpers import assert_same_rows, rows_of


@pytest.fixture
def name(spark, request):
    yield f"db_{request.node.name[:20]}.lines"
    spark.sql(f"DROP DATABASE IF EXISTS db_{request.node.name[:20]} CASCADE")


def test_replaced_whole_with_other_columns(spark, tmp_path, name):
    first = replace_named_table(spark.createDataFrame([(1, "a")], "ID int, note string"), name, str(tmp_path))
    assert first.collect() == [(1, "a")]
    spark.sql(f"CREATE TABLE {name}_other (x int) USING parquet")
    replace_named_table(spark.createDataFrame([], "amount decimal(12,2)"), name, str(tmp_path))
    assert table_scan(spark, name).columns == ["amount"] and spark.table(name).count() == 0
    assert spark.catalog.tableExists(f"{name}_other")
    # The earlier rows still lie in their folder.
    assert sum(len(files) > 0 for _, _, files in os.walk(tmp_path)) == 2


def test_tables_that_own_their_files_and_views_give_way(spark, tmp_path, name):
    spark.sql(f"CREATE DATABASE {name.split('.')[0]}")
    spark.sql(f"CREATE TABLE {name} USING parquet AS SELECT 5 AS old")
    replace_named_table(spark.range(3), name, str(tmp_path))
    kept = [t.name for t in spark.catalog.listTables(name.split(".")[0]) if "_before_" in t.name]
    assert spark.table(name).count() == 3 and spark.table(f"{name.split('.')[0]}.{kept[0]}").collect() == [(5,)]
    spark.sql(f"CREATE VIEW {name}_seen AS SELECT 1 AS one")
    assert replace_named_table(spark.range(2), f"{name}_seen", str(tmp_path)).count() == 2


def test_a_job_that_stops_early_keeps_the_previous_table(spark, tmp_path, name, monkeypatch):
    replace_named_table(spark.range(3), name, str(tmp_path))

    def stops(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(store, "replace_table", stops)
    with pytest.raises(KeyboardInterrupt):
        replace_named_table(spark.range(4), name, str(tmp_path))
    assert spark.table(name).count() == 3


def test_site_tables_are_published_with_their_figures(spark, sf001):
    first, again = (sorted(database.run_invoice_database_publish(spark, sf001).collect()) for _ in range(2))
    got = {r.table_name: (r.row_count, r.order_total) for r in first}
    assert first == again and set(got) == {"invoice.invoice_lines", "invoice.reporting_lines", "invoice.rejected_lines"}
    lines = invoice.run_invoice_extract(spark, sf001)
    assert_same_rows(rows_of(spark.table("invoice.invoice_lines")), rows_of(lines))
    assert spark.table("invoice.invoice_lines").dtypes == lines.dtypes
    assert spark.table("invoice.rejected_lines").dtypes == reporting.run_upload_row_quarantine(spark, sf001).dtypes
    assert got["invoice.invoice_lines"][1] == sum(r[0] for r in lines.select("ORDER_TOTAL_AMOUNT").collect())
    assert got["invoice.rejected_lines"][1] is None and isinstance(got["invoice.reporting_lines"][1], Decimal)
    assert got["invoice.reporting_lines"][0] + got["invoice.rejected_lines"][0] == read_table(spark, sf001, "invoice_uploads").count()
