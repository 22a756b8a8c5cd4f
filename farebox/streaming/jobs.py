"""Streaming jobs over the booking site's change streams.

Each job is a Structured Streaming query: Spark keeps the source's progress and all state in
the checkpoint folder, so a stop and restart at any point neither loses nor repeats rows.
Feeds of rows go to Spark's own file sink, whose log tells readers which files are finished.
Tables that change in place are written by ``foreachBatch`` under the id of each batch.

The jobs take streaming DataFrames (any source: landing folders, Kafka, ...) and return the
started ``StreamingQuery``; the ``current_*`` readers give the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from farebox.functions import fields as fx
from farebox.operators.eav import BOOKING_ATTRIBUTES, KEY_PREFIX, booking_keys
from farebox.plans.invoice import BILLABLE_STATUS, INVOICE_COLUMNS, invoice_lines, published_bookings
from farebox.plans.reporting import REPORTING_COLUMNS, convert_lines
from farebox.schemas import REPORTING
from farebox.sources import store
from farebox.streaming import logs, state

S = T.StringType()
PIVOT_SCHEMA = T.StructType([T.StructField("post_id", T.LongType())] + [T.StructField(a, S) for a in BOOKING_ATTRIBUTES])


def _started(writer: DataStreamWriter, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="30 seconds")
    return writer.option("checkpointLocation", checkpoint).start()


def _to_files(rows: DataFrame, path: str, partition_by: str | None = None) -> DataStreamWriter:
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", path)
    return writer.partitionBy(partition_by) if partition_by else writer


def _read_files(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What a job wrote to its files; nothing before its first batch."""
    return spark.read.schema(schema).parquet(path) if store.exists(spark, path) else spark.createDataFrame([], schema)


# ---- attribute pivot ------------------------------------------------------------------


def _pivot_columns():
    return [F.max(F.when(F.col("meta_key") == KEY_PREFIX + a, F.col("meta_value"))).alias(a) for a in BOOKING_ATTRIBUTES]


def start_meta_pivot(
    meta: DataFrame, target: str, checkpoint: str, trigger_once: bool = True, compact_every: int = 8
) -> StreamingQuery:
    """Keep the wide attribute table current as attribute rows stream in.

    A stateful streaming aggregation holds each post's running maxima; in update mode
    every batch hands over the posts it changed, with their full current row, and
    those rows are appended to a batch log.  The table is the newest row per post
    (upsert by post_id on read).  Every ``compact_every`` batches the table so far is
    written as a compacted version, so readers fold only the latest compacted version
    and the log entries after it.
    """
    agg = meta.where(F.col("meta_key").isin(booking_keys())).groupBy("post_id").agg(*_pivot_columns())

    def handle(batch: DataFrame, batch_id: int) -> None:
        logs.write_batch(batch.withColumn("_batch", F.lit(batch_id).cast("long")), target, batch_id)
        if (batch_id + 1) % compact_every == 0:
            view = _pivot_view(batch.sparkSession, target, batch_id + 1)
            logs.write_batch(view, f"{target}/compacted", batch_id, "v-")

    writer = agg.writeStream.outputMode("update").foreachBatch(handle)
    return _started(writer, checkpoint, trigger_once)


_PIVOT_LOG_SCHEMA = T.StructType(PIVOT_SCHEMA.fields + [T.StructField("_batch", T.LongType())])


def _pivot_view(spark: SparkSession, target: str, upto: int) -> DataFrame:
    """Newest row per post from batches before ``upto``, keeping the batch it came from."""
    compacted = {b: p for b, p in logs.finished(spark, f"{target}/compacted", "v-").items() if b < upto}
    since = max(compacted) if compacted else -1
    entries = sorted(p for b, p in logs.finished(spark, target, "b-").items() if since < b < upto)
    parts = [spark.read.schema(_PIVOT_LOG_SCHEMA).parquet(compacted[since])] if compacted else []
    if entries:
        parts.append(spark.read.schema(_PIVOT_LOG_SCHEMA).parquet(*entries))
    if not parts:
        return spark.createDataFrame([], _PIVOT_LOG_SCHEMA)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    best = rows.groupBy("post_id").agg(
        F.max_by(F.struct(*BOOKING_ATTRIBUTES), F.col("_batch")).alias("r"), F.max("_batch").alias("_batch")
    )
    return best.select("post_id", *[F.col(f"r.{a}").alias(a) for a in BOOKING_ATTRIBUTES], "_batch")


def current_pivot(spark: SparkSession, target: str) -> DataFrame:
    """The wide attribute table: for each post, its row from the latest batch."""
    return _pivot_view(spark, target, 1 << 62).drop("_batch")


# ---- status change feed -----------------------------------------------------------------


def start_status_feed(meta: DataFrame, feed: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Append a change row whenever a stored booking status raises a booking's effective status."""
    stored = meta.where((F.col("meta_key") == "chbs_booking_status_id") & F.col("meta_value").isNotNull())
    rows = stored.select("post_id", "meta_id", F.col("meta_value").alias("status"))
    return _started(_to_files(state.status_changes(rows), feed), checkpoint, trigger_once)


def current_feed(spark: SparkSession, feed: str) -> DataFrame:
    return _read_files(spark, feed, state.STATUS_CHANGE)


# ---- landed extract files -----------------------------------------------------------------

QUARANTINE_COLUMNS = ["upload_file", "line_no", "bad_columns"]
CONVERTED = T.StructType(
    [T.StructField("upload_file", S), T.StructField("line_no", T.LongType()), *REPORTING.fields, T.StructField("bad_columns", T.ArrayType(S)), T.StructField("loads", T.BooleanType())]
)


def start_uploads_reload(uploads: DataFrame, target: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Convert landed extract lines as files arrive, each line exactly once.

    Loadable and failing lines go to one folder in two partitions, so a batch adds both or
    neither.  Which files were read is kept in the checkpoint.
    """
    converted = convert_lines(uploads, keep=["upload_file", "line_no"]).withColumn("loads", F.size("bad_columns") == 0)
    return _started(_to_files(converted.select(*CONVERTED.names), target, "loads"), checkpoint, trigger_once)


def current_reporting(spark: SparkSession, target: str) -> DataFrame:
    return _read_files(spark, target, CONVERTED).where("loads").select(*REPORTING_COLUMNS)


def current_quarantine(spark: SparkSession, target: str) -> DataFrame:
    return _read_files(spark, target, CONVERTED).where("not loads").select(*QUARANTINE_COLUMNS)


# ---- invoice lines and daily totals ---------------------------------------------------------

_DECIMALS = {"Miles": T.DecimalType(13, 4), "ORDER_TOTAL_AMOUNT": T.DecimalType(12, 2), "DISTANCE": T.DecimalType(12, 4)}
LINE_SCHEMA = T.StructType([T.StructField(c, T.LongType() if c == "ID" else _DECIMALS.get(c, S)) for c in INVOICE_COLUMNS])
LINE_CHANGE = T.StructType(
    [*LINE_SCHEMA.fields, T.StructField("service_day", T.DateType()), T.StructField("version", T.LongType()), T.StructField("change", T.LongType())]
)


def booking_events(posts: DataFrame, meta: DataFrame) -> DataFrame:
    """One stream of header and attribute rows, as ``state.booking_changes`` takes them."""
    times = {c: F.col(c).cast("string").alias(c) for c in ("post_date", "post_modified")}
    headers = posts.select(
        "ID", F.lit(None).cast("string").alias("attribute"), F.lit(None).cast("string").alias("text"),
        times["post_modified"].alias("saved"), times["post_date"], "post_type", "post_status",
    )
    kept = meta.where(F.col("meta_key").isin(booking_keys()) & F.col("meta_value").isNotNull())
    attributes = kept.select(F.col("post_id").alias("ID"), F.substring("meta_key", len(KEY_PREFIX) + 1, 100).alias("attribute"), F.col("meta_value").alias("text"))
    strongest = state.thinned(attributes, ["ID", "attribute"], "text", "max")
    return headers.unionByName(strongest, allowMissingColumns=True)


def start_invoice_lines(posts: DataFrame, meta: DataFrame, changes: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Append every change of an invoice line as headers and attributes change.

    A changed booking takes back its line as it was (change -1), if it had one, and adds
    the line as it is now (change 1), if it is billable.  So sums over all changes are sums
    over the current lines, and the last change of a booking tells its current line.
    """
    changed = state.booking_changes(booking_events(posts, meta)).withColumn("post_date", F.col("post_date").cast("timestamp_ntz"))
    billable = published_bookings(changed).where(F.col("booking_status_id") == BILLABLE_STATUS)
    lines = invoice_lines(billable, keep=["post_date", "version", "change"]).withColumn("service_day", fx.day_of(F.col("post_date")))
    return _started(_to_files(lines.select(*LINE_CHANGE.names), changes), checkpoint, trigger_once)


def current_invoice_lines(spark: SparkSession, changes: str) -> DataFrame:
    """The line of every booking whose last change added one."""
    last = _read_files(spark, changes, LINE_CHANGE).groupBy("ID").agg(
        F.max_by(F.struct("change", *INVOICE_COLUMNS), F.struct("version", "change")).alias("last")
    )
    return last.where("last.change > 0").select("last.*").drop("change")


DAY_SCHEMA = T.StructType(
    [
        T.StructField("service_day", T.DateType()),
        T.StructField("trips", T.LongType()),
        T.StructField("main_trips", T.LongType()),
        T.StructField("amount", T.DecimalType(22, 2)),
        T.StructField("distance", T.DecimalType(22, 4)),
    ]
)


def start_daily_totals(spark: SparkSession, changes: str, days: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Keep per-day totals current from the changes that ``start_invoice_lines`` writes.

    The running sums are streaming state, one row per service day; every batch publishes
    all of them as a new version of the table, which a replayed batch does again.
    """
    change, main = F.col("change"), (F.col("FORM_ID") == str(fx.MAIN_TRIP_FORM)).cast("long")
    totals = spark.readStream.schema(LINE_CHANGE).parquet(changes).groupBy("service_day").agg(
        F.sum(change).alias("trips"),
        F.sum(change * F.coalesce(main, F.lit(0))).alias("main_trips"),
        F.sum(F.when(change > 0, F.col("ORDER_TOTAL_AMOUNT")).otherwise(-F.col("ORDER_TOTAL_AMOUNT"))).cast("decimal(22,2)").alias("amount"),
        F.sum(F.when(change > 0, F.col("DISTANCE")).otherwise(-F.col("DISTANCE"))).cast("decimal(22,4)").alias("distance"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        store.replace_table(batch.where("trips > 0"), days)

    return _started(totals.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, trigger_once)


def current_day_totals(spark: SparkSession, days: str) -> DataFrame:
    if store.current_version(spark, days) is None:
        return spark.createDataFrame([], DAY_SCHEMA)
    return store.read_current(spark, days, DAY_SCHEMA)
