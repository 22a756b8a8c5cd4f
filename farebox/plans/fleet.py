"""Invoiced trips as intervals of time, to size and plan the vehicle fleet.

A trip is under way from its booking's service time (included) until its total minutes are
over (excluded), so a trip that ends when another starts does not overlap it.
"""

from __future__ import annotations

import heapq
import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions import fields as fx
from farebox.plans.invoice import billable_attributes, load_inputs, with_minutes
from farebox.session import run_dir

# Some 3,800 years: longer trips outlast every service day, and their end can't be written as a time.
MOST_MINUTES = 2_000_000_000


def trips(posts: DataFrame, meta: DataFrame) -> DataFrame:
    """``ID``, ``starts`` and ``ends`` of every invoiced trip, as stored wall times."""
    minutes = F.least(F.col("total_minutes"), F.lit(MOST_MINUTES)).cast("int")
    length = F.make_dt_interval(F.lit(0), F.lit(0), minutes, F.lit(0))
    return with_minutes(billable_attributes(posts, meta)).select(
        "ID", F.col("post_date").alias("starts"), (F.col("post_date") + length).alias("ends")
    )


def peaks(trips: DataFrame) -> DataFrame:
    """For every day on which a trip starts: its trips, and when most trips were under way at once.

    ``peak`` counts trips that began on earlier days too; ``peak_at`` is the earliest moment
    of the day that reaches it.  ``trips`` is read several times.

    Trips that last past midnight are counted by their first and last such day before they
    are spread over the days between, and starts and ends are added up by moment.  So a day
    takes part in the running sum with one row per moment, however many trips it has.
    """
    midnight = lambda day: day.cast("timestamp_ntz")
    days = trips.groupBy(fx.day_of(F.col("starts")).alias("service_day")).agg(F.count(F.lit(1)).alias("trips"))
    last_day = days.agg(F.max("service_day")).first()[0]

    moving = trips.where(F.col("ends") > F.col("starts"))
    next_day = F.date_add(fx.day_of(F.col("starts")), 1)
    last_instant = F.col("ends") - F.expr("INTERVAL '0.000001' SECOND")
    overnight = moving.select(next_day.alias("first"), F.least(fx.day_of(last_instant), F.lit(last_day)).alias("last"))
    carried = overnight.where("first <= last").groupBy("first", "last").agg(F.count(F.lit(1)).alias("change"))
    carried = carried.select(F.explode(F.sequence("first", "last")).alias("service_day"), "change")

    at = lambda moment, change: moving.select(fx.day_of(F.col(moment)).alias("service_day"), F.col(moment).alias("moment"), F.lit(change).cast("long").alias("change"))
    # A trip that ends at midnight is not carried into that day, so it doesn't end there either.
    ends = at("ends", -1).where(F.col("moment") > midnight(F.col("service_day")))
    begins_of_days = days.select("service_day", F.lit(0).cast("long").alias("change")).unionByName(carried)
    changes = begins_of_days.withColumn("moment", midnight(F.col("service_day"))).unionByName(at("starts", 1)).unionByName(ends)
    by_moment = changes.groupBy("service_day", "moment").agg(F.sum("change").alias("change"))
    under_way = F.sum("change").over(Window.partitionBy("service_day").orderBy("moment"))
    busiest = by_moment.withColumn("under_way", under_way).groupBy("service_day").agg(
        F.max("under_way").alias("peak"), F.min_by("moment", F.struct(-F.col("under_way"), F.col("moment"))).alias("peak_at")
    )
    return days.join(busiest, "service_day").select("service_day", "trips", "peak", "peak_at")


def run_peak_trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest moment of every service day."""
    found = f"{run_dir(spark, 'fleet')}/trips"
    trips(*load_inputs(spark, tables_dir)).select("starts", "ends").write.parquet(found)
    return peaks(spark.read.parquet(found))


class DayPlan:
    """Gives each trip of one day, in order of their starts, the free vehicle with the smallest number.

    A new vehicle is used only when all others are on a trip, so there are as many as trips
    are under way at the busiest moment.
    """

    def __init__(self) -> None:
        self.busy: list[tuple[int, int]] = []  # when a vehicle is back, and its number
        self.free: list[int] = []
        self.used = 0
        self.trips: Counter[int] = Counter()

    def assign(self, starts: int, ends: int) -> tuple[int, int]:
        """The vehicle, and the number of this trip among the vehicle's own."""
        while self.busy and self.busy[0][0] <= starts:
            heapq.heappush(self.free, heapq.heappop(self.busy)[1])
        vehicle = 1  # A trip without length is in nobody's way.
        if ends > starts:
            if not self.free:
                self.used += 1
                self.free.append(self.used)
            vehicle = heapq.heappop(self.free)
            heapq.heappush(self.busy, (ends, vehicle))
        self.trips[vehicle] += 1
        return vehicle, self.trips[vehicle]


def _assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    day, plan = None, DayPlan()
    for batch in batches:
        made = []
        moments = [batch[c].cast(pa.int64()).to_pylist() for c in ("starts", "ends")]
        for own, starts, ends in zip(batch["service_day"].to_pylist(), *moments, strict=True):
            if own != day:
                day, plan = own, DayPlan()
            made.append(plan.assign(starts, ends))
        vehicle, trip_no = zip(*made) if made else ((), ())
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(vehicle, pa.int32()), pa.array(trip_no, pa.int32())], [*batch.schema.names, "vehicle", "trip_no"])


def run_sheets(trips: DataFrame) -> DataFrame:
    """Every trip (ID, starts, ends) with its vehicle and its place in that vehicle's day.

    Each day is planned by itself.  Its trips pass through one task in order of their starts;
    the task remembers only the day's vehicles.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    by_day = trips.select("ID", fx.day_of(F.col("starts")).alias("service_day"), "starts", "ends").repartition("service_day")
    schema = "ID long, service_day date, starts timestamp_ntz, ends timestamp_ntz, vehicle int, trip_no int"
    return by_day.sortWithinPartitions("service_day", "starts", "ID").mapInArrow(_assigned, schema)


def run_vehicle_run_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vehicle of every invoiced trip, with as few vehicles a day as its trips allow."""
    return run_sheets(trips(*load_inputs(spark, tables_dir)))
