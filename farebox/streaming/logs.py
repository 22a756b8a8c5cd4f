"""An append log keyed by micro-batch, for tables that change in place.

Structured Streaming replays an unfinished micro-batch after a restart with the same batch
id.  Every write lies under that id and is published by Spark's ``_SUCCESS`` marker, so a
replay finds finished work by looking at its own folder, and an interrupted write leaves a
folder that no reader sees.  Nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from farebox.sources.store import _fs


def finished(spark: SparkSession, base: str, prefix: str, batch: str = "*") -> dict[int, str]:
    """Batch id -> its first finished folder under ``base``, for one batch or all."""
    fs, pattern, _ = _fs(spark, f"{base.rstrip('/')}/{prefix}{batch}/*/_SUCCESS")
    found: dict[int, str] = {}
    for status in fs.globStatus(pattern) or []:
        folder = status.getPath().getParent()
        found.setdefault(int(folder.getParent().getName()[len(prefix):]), folder.toString())
    return found


def write_batch(df: DataFrame, base: str, batch_id: int, prefix: str = "b-") -> None:
    """Write ``df`` as the entry of ``batch_id`` unless that entry is finished."""
    name = f"{batch_id:012d}"
    if not finished(df.sparkSession, base, prefix, name):
        df.write.parquet(f"{base.rstrip('/')}/{prefix}{name}/{uuid.uuid4().hex[:8]}")
