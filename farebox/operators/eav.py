"""Entity-attribute-value operators: long key/value rows to one wide row per post.

The site stores every booking attribute as its own ``postmeta`` row, and the same key
may be stored many times on one post (re-saves, status changes).  Reports keep, per
key, the greatest text in code point order, so '9' beats '10' and 'b' beats 'B'.

Plan shape: the key filter is an explicit ``isin`` so that it reaches the parquet scan;
one ``groupBy(post_id).agg(max(when(key == k, value)) ...)`` computes all attributes in
a single pass.  The aggregate runs partially on the map side before the shuffle, so a
post that holds a third of all rows contributes at most one row per map task to the
exchange: skew never concentrates raw rows in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The 18 booking attributes, stored under the key 'chbs_' + name, in output order.
BOOKING_ATTRIBUTES = [
    "form_element_field",
    "booking_form_id",
    "base_location_distance",
    "base_location_return_distance",
    "distance",
    "comment",
    "price_delivery_value",
    "price_delivery_return_value",
    "price_initial_value",
    "price_distance_value",
    "price_distance_return_value",
    "price_round_value",
    "coordinate",
    "booking_status_id",
    "duration",
    "base_location_duration",
    "base_location_return_duration",
    "waypoint_duration",
]

KEY_PREFIX = "chbs_"


def booking_keys(attributes: list[str] | None = None) -> list[str]:
    """Stored meta keys of the booking attributes."""
    return [KEY_PREFIX + a for a in (attributes or BOOKING_ATTRIBUTES)]


def eav_pivot(
    meta: DataFrame,
    attributes: list[str] | None = None,
    entity: str = "post_id",
    key: str = "meta_key",
    value: str = "meta_value",
    prefix: str = KEY_PREFIX,
) -> DataFrame:
    """One row per entity with one text column per attribute (greatest stored text).

    Keys match exactly, case and spaces included.  An entity whose kept rows all have
    NULL values still gets a row of NULLs; an attribute with no row is NULL.
    """
    attributes = attributes or BOOKING_ATTRIBUTES
    keys = [prefix + a for a in attributes]
    kept = meta.where(F.col(key).isin(keys)).select(entity, key, value)
    return kept.groupBy(entity).agg(
        *[F.max(F.when(F.col(key) == prefix + a, F.col(value))).alias(a) for a in attributes]
    )


def join_attributes(headers: DataFrame, wide: DataFrame, header_key: str = "ID", entity: str = "post_id") -> DataFrame:
    """Inner join of headers to their pivoted attributes; the pivot is unique per key.

    Both sides grow with the bookings, so no broadcast is forced: adaptive execution
    broadcasts a side only when its measured size is under the threshold and otherwise
    keeps the sort-merge join on the shuffled key.
    """
    return headers.join(wide, headers[header_key] == wide[entity], "inner").drop(wide[entity])


def _keyed_rows(meta: DataFrame) -> DataFrame:
    """Rows with a key, dealt out evenly by their own id.

    The greatest text is found by sorting, and stored forms and routes take many times their
    size on disk in memory, so the rows of a whole file block are too many for one task.
    """
    return meta.where(F.col("meta_key").isNotNull()).repartition("meta_id")


def attribute_max_text(meta: DataFrame) -> DataFrame:
    """Per (post_id, meta_key): the greatest non-NULL value, row count and NULL count."""
    return (
        _keyed_rows(meta)
        .groupBy("post_id", "meta_key")
        .agg(
            F.max("meta_value").alias("max_value"),
            F.count(F.lit(1)).alias("value_rows"),
            F.count_if(F.col("meta_value").isNull()).alias("null_values"),
        )
    )


def attribute_map(meta: DataFrame) -> DataFrame:
    """Every attribute of every post in one map per post, each key at its greatest text.

    Two aggregations: per (post, key) first, which collapses repeated rows map-side,
    then per post, whose map holds one entry per distinct key only.
    """
    per_key = _keyed_rows(meta).groupBy("post_id", "meta_key").agg(
        F.max("meta_value").alias("v")
    )
    return per_key.groupBy("post_id").agg(
        F.map_from_entries(F.collect_list(F.struct("meta_key", "v"))).alias("attributes")
    )
