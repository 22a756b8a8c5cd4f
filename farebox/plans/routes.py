"""Every point of each billable booking's serialized route.

The route text is a serialized array whose strings carry their UTF-8 byte length, so
an address may contain any characters, quotes included.  Decoding is length-driven and
runs as an Arrow function on the executors, a few hundred routes at a time; the rows it
yields are expanded by Spark.  Malformed, NULL and empty routes give no rows.
"""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from farebox.functions.fields import decimal_or_zero
from farebox.plans.invoice import billable_attributes, load_inputs

POINT_MEMBERS = ("lat", "lng", "address", "zip_code")

POINTS_TYPE = "array<struct<point:int,lat:string,lng:string,address:string,zip_code:string>>"


class Malformed(ValueError):
    pass


def _read_value(buf: bytes, pos: int):
    """Decode one serialized value at ``pos``; returns (value, next position).

    Strings decode to ``str``; arrays to a list of (key, value) pairs; other scalars
    to the tuple ('scalar', text) so that callers can tell them from strings.
    """
    kind = buf[pos:pos + 2]
    if kind == b"s:":
        colon = buf.index(b":", pos + 2)
        length = int(buf[pos + 2:colon])
        start = colon + 2
        if buf[colon + 1:colon + 2] != b'"' or buf[start + length:start + length + 2] != b'";':
            raise Malformed("string length")
        return buf[start:start + length].decode("utf-8"), start + length + 2
    if kind in (b"i:", b"d:", b"b:"):
        end = buf.index(b";", pos)
        return ("scalar", buf[pos + 2:end].decode("ascii")), end + 1
    if buf[pos:pos + 2] == b"N;":
        return ("scalar", None), pos + 2
    if kind == b"a:":
        colon = buf.index(b":", pos + 2)
        count = int(buf[pos + 2:colon])
        if buf[colon + 1:colon + 2] != b"{":
            raise Malformed("array open")
        pos = colon + 2
        items = []
        for _ in range(count):
            key, pos = _read_value(buf, pos)
            value, pos = _read_value(buf, pos)
            items.append((key, value))
        if buf[pos:pos + 1] != b"}":
            raise Malformed("array close")
        return items, pos + 1
    raise Malformed("unknown value")


def decode_route(text: str | None) -> list[dict] | None:
    """Points of a serialized route, or None when it is NULL, empty or malformed."""
    if text is None:
        return None
    buf = text.encode("utf-8")
    try:
        items, end = _read_value(buf, 0)
    except (Malformed, ValueError, IndexError):
        return None
    if end != len(buf) or not isinstance(items, list) or not items:
        return None
    points = []
    for n, (key, value) in enumerate(items):
        if key != ("scalar", str(n)) or not isinstance(value, list) or len(value) != 5:
            return None
        members = {k: v for k, v in value if isinstance(k, str)}
        row = {"point": n}
        for name in POINT_MEMBERS:
            v = members.get(name)
            row[name] = v if isinstance(v, str) else None
        points.append(row)
    return points


# Routes that are held as Python objects at once.
DECODED = 512
_POINTS = pa.list_(pa.struct([("point", pa.int32()), *[(name, pa.string()) for name in POINT_MEMBERS]]))


def _decode_batch(texts: pa.Array) -> pa.Array:
    decoded = lambda part: pa.array([decode_route(text) for text in part.to_pylist()], _POINTS)
    return pa.concat_arrays([decoded(texts.slice(at, DECODED)) for at in range(0, max(len(texts), 1), DECODED)])


def route_points(text_col):
    """Column of decoded points (NULL for unreadable routes), decoded per Arrow batch.

    The decoder is shipped to the Python workers by value, so executors need only
    pyarrow, not this package.  It is declared nondeterministic so that filters on its
    points don't make Spark decode each route once more, in further Python workers.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return arrow_udf(_decode_batch, POINTS_TYPE).asNondeterministic()(text_col)


def run_route_points_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per point of every billable booking's well-formed route."""
    posts, meta = load_inputs(spark, tables_dir)
    routes = billable_attributes(posts, meta).select("ID", "coordinate").where(F.col("coordinate").isNotNull())
    return routes.select("ID", route_points(F.col("coordinate")).alias("points")).select("ID", F.inline("points"))


EARTH_RADIUS_KM = 6371
_PLAIN_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"


def usable_degrees(text: Column, most: int) -> Column:
    """A coordinate written as a plain decimal between -``most`` and ``most``, else NULL."""
    degrees = F.when(text.rlike(_PLAIN_NUMBER), text.cast("double"))
    return F.when(F.abs(degrees) <= most, degrees)


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Shortest way over a sphere as large as the earth; accurate for short ways too, and the same both ways."""
    half_chord = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    part = half_chord(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_chord(lng1, lng2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(part), F.lit(1.0)))


def distance_check(billable: DataFrame) -> DataFrame:
    """The billed passenger leg of each booking beside the straight line between its two ends.

    ``impossible`` marks legs billed shorter than that line.  Bookings without usable
    coordinates of both pickup and dropoff are left out.
    """
    ends = billable.select("ID", decimal_or_zero(F.col("distance")).alias("billed_km"), route_points(F.col("coordinate")).alias("points"))
    degrees = [
        usable_degrees(F.get("points", F.lit(point))[name], most).alias(f"{name}{point}")
        for point in (0, 1) for name, most in (("lat", 90), ("lng", 180))
    ]
    located = ends.select("ID", "billed_km", *degrees).dropna(subset=["lat0", "lng0", "lat1", "lng1"])
    straight = great_circle_km(*[F.col(c) for c in ("lat0", "lng0", "lat1", "lng1")])
    return located.select("ID", "billed_km", straight.alias("straight_km")).withColumn(
        "impossible", F.col("billed_km").cast("double") < F.col("straight_km")
    )


def run_route_distance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed and straight kilometres of every billable booking with usable coordinates."""
    return distance_check(billable_attributes(*load_inputs(spark, tables_dir)))
