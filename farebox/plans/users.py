"""Queries over the site's user records: recent sign-ups, full ordering, shared e-mails."""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import shared_dir
from farebox.sources.tables import read_table

RECENT_SINCE = dt.date(2026, 1, 1)
RECENT_LIMIT = 1000


def _users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "site_users")


def recent_records(users: DataFrame, since=RECENT_SINCE, n: int = RECENT_LIMIT) -> DataFrame:
    """Users created at or after ``since`` midnight, newest first, the first ``n``.

    The bound is a plain comparison on the stored column, pushed into the scan; the
    sort with limit plans as a per-partition top-n followed by one small merge.
    """
    start = F.lit(str(since)).cast("date").cast("timestamp_ntz")
    return users.where(F.col("created_at") >= start).orderBy(F.desc("created_at")).limit(n).select(
        "id", "email", "created_at"
    )


def run_recent_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest thousand user records since the start of 2026."""
    return recent_records(_users(spark, tables_dir))


def global_sequence(sorted_df: DataFrame, name: str = "seq") -> DataFrame:
    """Number the rows of a globally sorted DataFrame 1, 2, 3... without one-task windows.

    The sorted rows are checkpointed (so both passes see the same partitions), each
    partition's rows are counted, and each row gets the number of rows in the partitions
    before its own, joined from a table with one row per partition, plus its place inside.
    """
    spark = sorted_df.sparkSession
    tagged = sorted_df.select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    tagged = tagged.checkpoint(eager=True)
    counts = sorted(tagged.groupBy("_pid").count().collect())
    before = accumulate((row["count"] for row in counts), initial=0)
    offsets = spark.createDataFrame([(row["_pid"], offset) for row, offset in zip(counts, before)], "_pid int, _before long")
    inside = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return tagged.join(offsets, "_pid").select((F.col("_before") + inside + 1).cast("long").alias(name), *sorted_df.columns)


def run_users_by_signup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All users, newest sign-up first (ties by id), numbered from 1."""
    shared_dir(spark)
    users = _users(spark, tables_dir).select("id", "email", "created_at")
    ordered = users.orderBy(F.desc("created_at"), F.asc("id"))
    return global_sequence(ordered).select("seq", "id", "email", "created_at")


def run_shared_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses, ignoring case and outer white space, held by two or more users."""
    users = _users(spark, tables_dir)
    norm = F.lower(F.regexp_replace(F.col("email"), r"^\s+|\s+$", ""))
    kept = users.select(norm.alias("email"), "id").where(F.col("email").isNotNull() & (F.col("email") != ""))
    return (
        kept.groupBy("email")
        .agg(F.count(F.lit(1)).alias("user_count"), F.sort_array(F.collect_list("id")).alias("ids"))
        .where(F.col("user_count") >= 2)
    )
