"""The streaming attribute pivot, compaction included, ends equal to the batch pivot."""

from __future__ import annotations

import os
import random
import tempfile

from farebox.operators.eav import BOOKING_ATTRIBUTES, eav_pivot
from farebox.schemas import POSTMETA
from farebox.streaming import jobs
from helpers import assert_same_rows, rows_of


def test_pivot_stream_with_compaction(spark):
    rng = random.Random(3)
    keys = ["chbs_" + a for a in BOOKING_ATTRIBUTES[:5]] + ["CHBS_distance", None]
    rows = [(n, rng.choice([1, 2, 3, 4242, 4242, 4242]), rng.choice(keys), rng.choice(["9", "10", "b", "B", None])) for n in range(300)]
    landing = tempfile.mkdtemp(prefix="farebox-landing-")
    for start in range(0, 300, 60):
        spark.createDataFrame(rows[start:start + 60], POSTMETA).coalesce(1).write.mode("append").parquet(landing)
    work = tempfile.mkdtemp(prefix="farebox-pivot-")
    stream = spark.readStream.schema(POSTMETA).option("maxFilesPerTrigger", 1).parquet(landing)
    jobs.start_meta_pivot(stream, f"{work}/pivot", f"{work}/checkpoint", compact_every=2).awaitTermination()
    compacted = [p for p in os.listdir(f"{work}/pivot/compacted") if p.startswith("v-")]
    assert len(compacted) == 2
    got = jobs.current_pivot(spark, f"{work}/pivot")
    want = eav_pivot(spark.createDataFrame(rows, POSTMETA))
    assert_same_rows(rows_of(got), rows_of(want))
