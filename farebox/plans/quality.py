"""Data-quality views of the attribute store: what the invoice keeps, drops or misreads.

Each view aggregates ``postmeta`` by its own key with partial (map-side) aggregation
first, so the heavily re-saved posts never send their raw rows through one reducer.
Joins to ``posts`` are anti or inner joins on the long post id; Spark chooses the
strategy from measured sizes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions import fields as fx
from farebox.operators.eav import attribute_map, attribute_max_text, booking_keys, eav_pivot
from farebox.plans.invoice import BILLABLE_STATUS, BOOKING_TYPE, attributes_of, billable_attributes, in_day_range, published_bookings
from farebox.plans.reporting import PERIOD_END, PERIOD_START
from farebox.sources.tables import read_table

# Pivoted attributes that billing reads as numbers.
NUMERIC_ATTRIBUTES = [
    "base_location_distance",
    "distance",
    "base_location_return_distance",
    "price_initial_value",
    "price_delivery_value",
    "price_distance_value",
    "price_delivery_return_value",
    "price_round_value",
]


def _meta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "postmeta")


def run_attribute_max_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post and key: the greatest stored text, row count and NULL count."""
    return attribute_max_text(_meta(spark, tables_dir))


def run_booking_attribute_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every post's attributes as one map, whatever the keys."""
    return attribute_map(_meta(spark, tables_dir))


def run_orphan_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribute rows of posts that no longer exist, counted per missing post id."""
    meta = _meta(spark, tables_dir)
    posts = read_table(spark, tables_dir, "posts").select(F.col("ID").alias("post_id"))
    per_post = meta.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("meta_key").isin(booking_keys())).alias("booking_rows"),
    )
    return per_post.join(posts, "post_id", "left_anti")


def run_headers_without_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking headers, any status, that carry none of the booking attributes."""
    posts = read_table(spark, tables_dir, "posts").where(F.col("post_type") == BOOKING_TYPE)
    with_attrs = _meta(spark, tables_dir).where(F.col("meta_key").isin(booking_keys())).select(
        F.col("post_id").alias("ID")
    ).distinct()
    return posts.join(with_attrs, "ID", "left_anti").select("ID", "post_status", "post_date")


def distinct_texts(meta: DataFrame) -> DataFrame:
    """Per (post_id, meta_key): the sorted distinct non-NULL texts and the row count.

    Rows are first reduced to distinct (post, key, text) with counts, so a value
    re-saved many times costs one row in the second aggregation.
    """
    per_text = meta.where(F.col("meta_value").isNotNull()).groupBy("post_id", "meta_key", "meta_value").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_text.groupBy("post_id", "meta_key").agg(
        F.sort_array(F.collect_list("meta_value")).alias("texts"),
        F.sum("n").alias("row_count"),
    )


def run_conflicting_attribute_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booking attributes stored with disagreeing texts on one post, and the one kept."""
    meta = _meta(spark, tables_dir).where(F.col("meta_key").isin(booking_keys()))
    return (
        distinct_texts(meta)
        .where(F.size("texts") >= 2)
        .select("post_id", "meta_key", "texts", F.element_at("texts", -1).alias("chosen"), "row_count")
    )


def run_status_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published bookings with several stored statuses: the winner and whether it bills."""
    meta = _meta(spark, tables_dir).where(F.col("meta_key") == "chbs_booking_status_id")
    statuses = distinct_texts(meta).where(F.size("texts") >= 2)
    headers = published_bookings(read_table(spark, tables_dir, "posts")).select("ID")
    chosen = F.element_at("texts", -1)
    return headers.join(statuses, headers.ID == statuses.post_id).select(
        "ID",
        F.col("texts").alias("statuses"),
        chosen.alias("chosen"),
        (chosen == BILLABLE_STATUS).alias("billable"),
    )


def run_unparsed_numeric_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pivoted numeric texts that are not plain numbers, with the value billing reads."""
    wide = eav_pivot(_meta(spark, tables_dir), NUMERIC_ATTRIBUTES)
    pairs = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("raw_value")) for a in NUMERIC_ATTRIBUTES])
    long = wide.select("post_id", F.inline(pairs))
    raw = F.col("raw_value")
    odd = raw.isNotNull() & (raw != "") & ~raw.rlike(fx.PLAIN_DECIMAL)
    return long.where(odd).select("post_id", "attribute", "raw_value", fx.decimal_or_zero(raw).alias("read_as"))


def _outer_trim(col):
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def run_key_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys that miss a booking key only by letter case or outer white space."""
    keys = booking_keys()
    canonical = F.lower(_outer_trim(F.col("meta_key")))
    variants = _meta(spark, tables_dir).where(canonical.isin(keys) & ~F.col("meta_key").isin(keys))
    return variants.groupBy("meta_key").agg(
        F.first(F.lower(_outer_trim(F.col("meta_key")))).alias("canonical"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("post_id").alias("post_count"),
    )


def run_meta_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key (NULL keys together): rows, posts, NULL and empty values, longest value."""
    return _meta(spark, tables_dir).groupBy("meta_key").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("post_id").alias("post_count"),
        F.count_if(F.col("meta_value").isNull()).alias("null_values"),
        F.count_if(F.col("meta_value") == "").alias("empty_values"),
        F.max(F.char_length("meta_value")).alias("max_length"),
    )


def run_heaviest_posts(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` posts holding the most attribute rows and their share of all rows."""
    meta = _meta(spark, tables_dir)
    total = meta.count()
    top = (
        meta.groupBy("post_id")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.desc("row_count"), F.asc("post_id"))
        .limit(n)
    )
    # The window only numbers the n rows that survive the limit.
    place = F.row_number().over(Window.orderBy(F.desc("row_count"), F.asc("post_id")))
    share = F.col("row_count") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return top.select(place.alias("place"), "post_id", "row_count", share.alias("share"))


def run_late_changed_bookings(
    spark: SparkSession, tables_dir: str, start=PERIOD_START, end=PERIOD_END, cutoff: dt.datetime | None = None
) -> DataFrame:
    """Billable bookings of a period saved again at or after the period closed."""
    cutoff = cutoff or dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
    posts = read_table(spark, tables_dir, "posts").where(in_day_range("post_date", start, end))
    billable = billable_attributes(posts, attributes_of(published_bookings(posts), _meta(spark, tables_dir)))
    # A text literal cast to timestamp_ntz is read as wall time, whatever the session zone.
    bound = F.lit(cutoff.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return billable.where(F.col("post_modified") >= bound).select(
        "ID", "post_date", "post_modified"
    )



def run_bookings_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published bookings per effective status (greatest stored text, NULL when none is
    stored), counting those without any booking attribute apart, and whether it bills."""
    posts = published_bookings(read_table(spark, tables_dir, "posts")).select("ID")
    wide = eav_pivot(_meta(spark, tables_dir), ["booking_status_id"])
    joined = posts.join(wide, posts.ID == wide.post_id, "left")
    return joined.groupBy(F.col("booking_status_id").alias("status")).agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count_if(F.col("post_id").isNull()).alias("without_attributes"),
    ).select("status", "bookings", "without_attributes", F.coalesce(F.col("status") == BILLABLE_STATUS, F.lit(False)).alias("billable"))
