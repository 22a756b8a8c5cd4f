"""Exports and file conversions: invoice CSV, the sample user export, raw client TSV
output, saved read-only queries, and the end-to-end billing cycle.

Every export writes a new version folder under the run folder (nothing is deleted),
and the jobs return what a reader of the written files sees.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from farebox.functions.fields import csv_field
from farebox.plans import reporting
from farebox.plans.invoice import INVOICE_COLUMNS, invoice_extract, load_inputs
from farebox.plans.reporting import PERIOD_END, PERIOD_START
from farebox.plans.users import recent_records
from farebox.session import run_dir, site_dir
from farebox.sources import store
from farebox.sources.csv_files import csv_sink, read_by_header, read_csv_text, read_csv_with_schema
from farebox.sources.tables import read_table


log = logging.getLogger(__name__)


def read_text_fields(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an export back as text in file order: every field as written, '' when empty."""
    rows = read_by_header(spark, path, columns, empty_as_text=True)
    return rows.select("source_file", "position", *columns)


def export_invoice_csv(spark: SparkSession, tables_dir: str, base: str, first=None, last=None) -> tuple[str, int]:
    """Write the invoice extract as headered CSV under ``base``; returns (folder, rows)."""
    posts, meta = load_inputs(spark, tables_dir)
    return csv_sink(invoice_extract(posts, meta, first, last), base)


def run_invoice_export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the invoice extract and return the records as a reader sees them."""
    path, _ = export_invoice_csv(spark, tables_dir, f"{site_dir(spark, tables_dir)}/invoice-export")
    return read_csv_text(spark, path, INVOICE_COLUMNS)


def wall_time_text(ts) -> F.Column:
    """A wall-clock timestamp as 'yyyy-MM-dd HH:mm:ss.SSSSSS', whatever the session zone."""
    text = ts.cast("string")
    frac = F.when(F.instr(text, ".") > 0, F.rpad(F.substring_index(text, ".", -1), 6, "0")).otherwise(F.lit("000000"))
    return F.concat(F.substring(text, 1, 19), F.lit("."), frac)


def run_recent_records_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sample export: newest users since 2026 as one CSV file, newest first."""
    rows = recent_records(read_table(spark, tables_dir, "site_users"))
    text = rows.select(F.col("id"), F.col("email"), wall_time_text(F.col("created_at")).alias("created_at"))
    # The fixed-width wall-time text sorts like the timestamp it renders.
    path, _ = csv_sink(text, f"{site_dir(spark, tables_dir)}/recent-records", single_file=True, order_by=[F.desc("created_at")])
    back = read_text_fields(spark, path, ["id", "email", "created_at"])
    return back.orderBy("position").select("id", "email", "created_at")


# ---- raw tab-separated client output ---------------------------------------------------


def tsv_source(lines: DataFrame) -> DataFrame:
    """Split raw tab-separated lines into text fields; line 1 of each file is its header.

    No quote, escape or NULL handling: every tab splits.  The header width is joined
    back per file (one small row per file).
    """
    split = lines.select("export_file", "line_no", F.split(F.col("line"), "\t", -1).alias("fields"))
    headers = split.where(F.col("line_no") == 1).select("export_file", F.size("fields").alias("header_count"))
    data = split.where(F.col("line_no") > 1)
    return data.join(headers, "export_file", "left").select(
        "export_file", "line_no", "fields", F.size("fields").alias("field_count"), "header_count"
    )


def run_tsv_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tsv_source(read_table(spark, tables_dir, "export_lines"))


def tsv_to_csv_lines(lines: DataFrame) -> DataFrame:
    """Each tab-separated line as a CSV record: same fields, CSV quoting; '' becomes '""'."""
    fields = F.split(F.col("line"), "\t", -1)
    joined = F.array_join(F.transform(fields, lambda f: csv_field(f)), ",")
    return lines.select("export_file", "line_no", F.when(F.col("line") == "", F.lit('""')).otherwise(joined).alias("csv_line"))


def write_csv_per_file(csv_lines: DataFrame, path: str) -> DataFrame:
    """Write one CSV file per export_file, lines in order; returns records per file
    (``export_file``, ``records``, header included) as a lazy DataFrame.

    Each file is one unit of output, so its lines meet in one task: the repartition is
    by file, and lines are sorted by number inside it.
    """
    (
        csv_lines.repartition("export_file")
        .sortWithinPartitions("export_file", "line_no")
        .select(F.col("csv_line").alias("value"), "export_file")
        .write.partitionBy("export_file")
        .option("lineSep", "\n")
        .text(path)
    )
    return csv_lines.groupBy("export_file").agg(F.count(F.lit(1)).alias("records"))


def run_tsv_to_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Convert every raw TSV export to CSV, one file per export, and return its records.

    The number of records of each file is kept in the table ``records`` beside the files.
    """
    csv_lines = tsv_to_csv_lines(read_table(spark, tables_dir, "export_lines"))
    work = run_dir(spark, "tsv-to-csv")
    write_csv_per_file(csv_lines, f"{work}/files").write.parquet(f"{work}/records")
    return csv_lines


# Columns that hold free text, where line breaks and tabs come from.
FREE_TEXT = ("NOTES", "meta_value", "post_title")
# Lines of a file that are searched together for the start of their record.
LINE_BLOCK = 10_000


def with_record_starts(lines: DataFrame) -> DataFrame:
    """Adds ``record``, the line on which each line's record starts; NULL above the first record.

    A record starts at each line after the header that begins with digits and a tab.  The
    last start is looked for among a few thousand lines, and where they have none, in the
    blocks before, of which there is one row each; so no file is read by one task.
    """
    starts = F.when((F.col("line_no") > 1) & F.col("line").rlike(r"\A[0-9]+\t"), F.col("line_no"))
    blocked = lines.select("*", starts.alias("start"), F.floor(F.col("line_no") / LINE_BLOCK).alias("block"))
    before = Window.partitionBy("export_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocked.groupBy("export_file", "block").agg(F.max("start").alias("last")).select(
        "export_file", "block", F.max("last").over(before).alias("carried")
    )
    so_far = F.max("start").over(Window.partitionBy("export_file", "block").orderBy("line_no"))
    joined = blocked.withColumn("so_far", so_far).join(carried, ["export_file", "block"])
    return joined.select(*lines.columns, F.coalesce("so_far", "carried").alias("record"))


def recovered_records(lines: DataFrame) -> DataFrame:
    """Whole records of raw exports: ``line_no`` of the first line, ``line_count``, ``fields`` and the ``header``.

    Lines that continue a record are joined to it by LF.  Surplus tabs belong to the file's
    only free-text column.  ``fields`` is NULL where a record can't be recovered: with too
    few fields, with too many and no such column, or in a file without a header.
    """
    numbered = with_record_starts(lines).where((F.col("line_no") > 1) & F.col("record").isNotNull())
    own = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    whole = numbered.groupBy("export_file", "record").agg(own.alias("lines"))
    cut = F.split(F.array_join(F.transform("lines", lambda l: l["line"]), "\n"), "\t", -1)
    headers = lines.where("line_no = 1").select("export_file", F.split("line", "\t", -1).alias("header"))
    records = whole.select("export_file", F.col("record").alias("line_no"), F.size("lines").cast("long").alias("line_count"), cut.alias("cut")).join(headers, "export_file", "left")
    free = F.filter(F.transform("header", lambda name, i: F.when(name.isin(*FREE_TEXT), i)), lambda i: i.isNotNull())
    at, surplus = F.get(free, F.lit(0)), F.size("cut") - F.size("header")
    joined = F.greatest(surplus, F.lit(0))
    mended = F.concat(
        F.slice("cut", F.lit(1), at), F.array(F.array_join(F.slice("cut", at + 1, joined + 1), "\t")), F.slice("cut", at + joined + 2, F.size("cut"))
    )
    fields = F.when(surplus == 0, F.col("cut")).when((surplus > 0) & (F.size(free) == 1), mended)
    return records.select("export_file", "line_no", "line_count", fields.alias("fields"), "header")


def recover_exports(lines: DataFrame, base: str) -> DataFrame:
    """Writes each file's recovered records as CSV and every other data line to the quarantine.

    The quarantine holds each failing line with its text.  Returns the recovered records as
    stored, one row each: export_file, line_no, line_count and fields in header order.
    """
    spark = lines.sparkSession
    recovered_records(lines).write.parquet(f"{base}/records")
    records = spark.read.parquet(f"{base}/records")
    found = records.where("fields is not null")
    as_csv = lambda fields: F.array_join(F.transform(fields, lambda f: csv_field(f)), ",")
    headers = found.groupBy("export_file").agg(F.first("header").alias("header")).select("export_file", F.lit(1).cast("long").alias("line_no"), as_csv("header").alias("csv_line"))
    write_csv_per_file(headers.unionByName(found.select("export_file", "line_no", as_csv("fields").alias("csv_line"))), f"{base}/files")
    loaded = found.select("export_file", F.col("line_no").alias("record"))
    failing = with_record_starts(lines).where("line_no > 1").join(loaded, ["export_file", "record"], "left_anti")
    failing.select("export_file", "line_no", "line").write.parquet(f"{base}/quarantine")
    return found.drop("header")


def run_export_record_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every whole record of the site's raw client exports."""
    return recover_exports(read_table(spark, tables_dir, "export_lines"), run_dir(spark, "export-recovery"))


# ---- the attribute dump -----------------------------------------------------------------

# What a database client prints for a missing value.
PRINTED_NULL = "NULL"


def dump_and_reload(rows: DataFrame, base: str) -> tuple[DataFrame, int]:
    """Writes ``rows`` as CSV with the word NULL for NULL; returns them as loaded back, and their number.

    The dump doesn't tell a stored text 'NULL' from a missing value, so that text comes
    back as NULL; every other value comes back as it was.
    """
    path, written = csv_sink(rows, base, quote_empty=True, null_text=PRINTED_NULL)
    return read_csv_with_schema(rows.sparkSession, path, rows.schema, null_text=PRINTED_NULL), written


def run_attribute_dump_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored attributes after a dump to CSV and back."""
    loaded, written = dump_and_reload(read_table(spark, tables_dir, "postmeta"), f"{site_dir(spark, tables_dir)}/attribute-dump")
    log.info("dumped %d attribute rows", written)
    return loaded


# ---- saved read-only queries ----------------------------------------------------------

# Parts of a query plan that run code outside of Spark's own functions and so could change anything:
# Java methods called by name, and rows piped through a command.
ACTING = {"CallMethodViaReflection", "ScriptTransformation"}

SITE_TABLES = ["posts", "postmeta", "site_users", "invoice_uploads"]


def statement_body(spark: SparkSession, sql_text: str) -> str | None:
    """The query text to run, or None when the statement must be refused.

    The text is cut into tokens as Spark itself reads it, so quotes, escapes and comments
    mean what they mean when the query runs.  Refused: empty text, a first word other than
    SELECT or WITH, or more than one statement.  One final ';' is allowed.
    """
    jvm = spark.sparkContext._jvm
    lexer = jvm.org.apache.spark.sql.catalyst.parser.SqlBaseLexer(jvm.org.antlr.v4.runtime.CharStreams.fromString(sql_text))
    lexer.removeErrorListeners()
    tokens = [t for t in lexer.getAllTokens() if t.getChannel() == 0]  # White space and comments have other channels.
    end = len(sql_text)
    if tokens and tokens[-1].getText() == ";":
        end = tokens.pop().getStartIndex()
    if not tokens or tokens[0].getText().upper() not in ("SELECT", "WITH") or any(t.getText() == ";" for t in tokens):
        return None
    return sql_text[tokens[0].getStartIndex():end].rstrip()


def only_reads(df: DataFrame) -> bool:
    """Whether no part of a query's analysed plan, subqueries included, runs code from outside."""
    plan = json.loads(df._jdf.queryExecution().analyzed().toJSON())

    def kinds(part) -> Iterator[str]:
        if isinstance(part, dict):
            yield str(part.get("class", "")).rsplit(".", 1)[-1]
            part = list(part.values())
        if isinstance(part, list):
            for inner in part:
                yield from kinds(inner)

    return ACTING.isdisjoint(kinds(plan))


def _parses(spark: SparkSession, text: str) -> bool:
    try:
        spark._jsparkSession.sessionState().sqlParser().parsePlan(text)
        return True
    except (Py4JJavaError, PySparkException):
        return False


def run_saved_query(spark: SparkSession, sql_text: str) -> tuple[str, DataFrame | None]:
    """Classify one saved statement: ('refused'|'failed'|'ok', DataFrame or None).

    An accepted body is wrapped as ``SELECT * FROM (<body>)``: only a query parses there,
    so a ``WITH ... INSERT`` that passed the first-word test is refused, never run.
    """
    body = statement_body(spark, sql_text)
    if body is None:
        return "refused", None
    wrapped = f"SELECT * FROM (\n{body}\n) AS saved_query"
    if not _parses(spark, wrapped):
        return ("refused", None) if _parses(spark, body) else ("failed", None)
    try:
        df = spark.sql(wrapped)
    except (Py4JJavaError, PySparkException):
        return "failed", None
    return ("ok", df) if only_reads(df) else ("refused", None)


def saved_query_export(spark: SparkSession, tables_dir: str, base: str) -> DataFrame:
    """Run every saved query over the site tables and export each result as CSV.

    The saved statements are a small fixed catalog, so their texts are fetched to the
    driver; each result is written by the executors.
    """
    for name in SITE_TABLES:
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)
    saved = read_table(spark, tables_dir, "saved_queries").select("query_name", "sql_text").collect()
    results = []
    for row in sorted(saved, key=lambda r: r["query_name"]):
        status, df = run_saved_query(spark, row["sql_text"])
        count = None
        if status == "ok":
            try:
                _, count = csv_sink(df, f"{base}/{row['query_name']}")
                status = "exported"
            except (Py4JJavaError, PySparkException):
                status = "failed"
        results.append((row["query_name"], status, count))
    schema = "query_name string, status string, row_count long"
    return spark.createDataFrame(results, schema)


def run_saved_query_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return saved_query_export(spark, tables_dir, run_dir(spark, "saved-queries"))


# ---- the billing cycle ---------------------------------------------------------------


def billing_cycle(spark: SparkSession, tables_dir: str, base: str, start=PERIOD_START, end=PERIOD_END) -> DataFrame:
    """Extract the period, export CSV, reload the reporting table, report totals.

    Each step writes a new version folder under ``base``; a rerun publishes the same
    content again and never needs an earlier, perhaps partial, result removed.
    """
    export_path, _ = export_invoice_csv(spark, tables_dir, f"{base}/export", start, end)
    lines = read_csv_text(spark, export_path, INVOICE_COLUMNS)
    converted = reporting.convert_lines(lines)
    table = reporting.reload_reporting_table(
        converted, f"{base}/reporting", f"{base}/quarantine", f"{base}/staging"
    )
    quarantined = store.read_current(spark, f"{base}/quarantine").count()
    totals = reporting.period_totals(table, start, end)
    return totals.select("*", F.lit(quarantined).cast("long").alias("rejected_lines"))


def run_billing_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing_cycle(spark, tables_dir, f"{site_dir(spark, tables_dir)}/billing-cycle")
