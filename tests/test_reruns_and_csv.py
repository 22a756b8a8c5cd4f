"""Jobs that run again on the same targets, and CSV exports of awkward results."""

from __future__ import annotations

import subprocess
import sys
import tempfile
from decimal import Decimal
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.plans import exports, invoice, reporting
from farebox.schemas import EXTRACT_FIELDS
from farebox.session import site_dir
from farebox.sources import store
from farebox.sources.tables import table_path
from helpers import assert_same_rows, rows_of

# Run in a process of its own: prints the rows of the merged table before and after a merge.
MERGE = """
import sys
from pyspark.sql import SparkSession
from farebox.plans import reporting
from farebox.session import site_dir
from farebox.sources import store
shared, tables = sys.argv[1:]
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", shared).getOrCreate()
path = store.current_version(spark, site_dir(spark, tables) + "/reporting-by-booking")
before = spark.read.parquet(path).count() if path else 0
print("rows", before, reporting.run_reporting_upsert(spark, tables).count())
"""


def test_merged_table_outlives_its_session(odd_dir):
    shared, counts = tempfile.mkdtemp(prefix="farebox-shared-"), []
    for _ in range(2):
        done = subprocess.run([sys.executable, "-c", MERGE, shared, odd_dir], capture_output=True, text=True, cwd=Path(__file__).resolve().parents[1], check=True)
        counts.append([int(n) for line in done.stdout.splitlines() if line.startswith("rows") for n in line.split()[1:]])
    assert counts[0][0] == 0 and counts[0][1] > 0
    assert counts[1] == [counts[0][1]] * 2


def test_billing_cycle_runs_again_on_its_base(spark, sf001):
    base = tempfile.mkdtemp(prefix="farebox-cycle-")
    first, again = (exports.billing_cycle(spark, sf001, base).collect() for _ in range(2))
    assert first == again and first[0]["Trip_Count"] > 0


def test_reporting_table_is_reloaded_only_for_new_files(spark, sf001):
    tables = tempfile.mkdtemp(prefix="farebox-site-")
    uploads = spark.read.parquet(table_path(sf001, "invoice_uploads"))
    uploads.limit(50).write.parquet(table_path(tables, "invoice_uploads"))
    base = f"{site_dir(spark, tables)}/reporting/table"
    count = reporting.run_load_audit_count(spark, tables).first()[0]
    version = store.current_version(spark, base)
    reporting.run_period_totals(spark, tables).collect()
    assert store.current_version(spark, base) == version
    uploads.limit(50).write.mode("append").parquet(table_path(tables, "invoice_uploads"))
    assert reporting.run_load_audit_count(spark, tables).first()[0] == 2 * count
    assert store.current_version(spark, base) != version


def test_period_totals_read_only_their_months(spark, sf001):
    table = reporting.reporting_table(spark, sf001)
    plan = reporting.period_totals(table)._jdf.queryExecution().toString()
    assert "PartitionFilters: [isnotnull(service_month" in plan
    assert reporting.period_totals(table).collect() == reporting.period_totals(table.drop("service_month")).collect()


def test_quarantined_line_loads_once_corrected(spark):
    # A made-up line whose amount carries a currency sign.
    line = dict.fromkeys(EXTRACT_FIELDS, "") | {"ID": " 7", "Date_of_Service": "06/16/2026", "ORDER_TOTAL_AMOUNT": "$97.00"}
    lines = spark.createDataFrame([tuple(line[c] for c in EXTRACT_FIELDS)], T.StructType([T.StructField(c, T.StringType()) for c in EXTRACT_FIELDS]))
    out = tempfile.mkdtemp(prefix="farebox-table-")
    assert reporting.reload_reporting_table(reporting.convert_lines(lines), f"{out}/t", f"{out}/q", f"{out}/s").count() == 0
    held = store.read_current(spark, f"{out}/q")
    assert held.first()["ID"] == " 7" and held.first()["ORDER_TOTAL_AMOUNT"] == "$97.00"
    corrected = held.withColumn("ORDER_TOTAL_AMOUNT", F.ltrim(F.col("ORDER_TOTAL_AMOUNT"), F.lit("$")))
    table = reporting.reload_reporting_table(reporting.convert_lines(corrected), f"{out}/t", f"{out}/q", f"{out}/s")
    assert [(r["ID"], r["ORDER_TOTAL_AMOUNT"]) for r in table.collect()] == [(7, Decimal("97.00"))]


def _text(path):
    return "".join(p.read_text() for p in sorted(Path(path).glob("part-*")))


def test_period_extract_reduces_attributes_before_the_pivot(spark, sf001):
    posts, meta = invoice.load_inputs(spark, sf001)
    plan = invoice.invoice_extract(posts, meta, "2025-05-02", "2025-05-15")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [post_id") < plan.index("Join LeftSemi")
    whole = invoice.invoice_extract(posts, meta, keep=["post_date"]).where(invoice.in_day_range("post_date", "2025-05-02", "2025-05-15"))
    assert_same_rows(rows_of(invoice.invoice_extract(posts, meta, "2025-05-02", "2025-05-15")), rows_of(whole.drop("post_date")))
