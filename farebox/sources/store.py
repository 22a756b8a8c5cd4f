"""Versioned folders: replace a table or export without ever deleting the old one first.

Each write goes to a new version folder ``<base>/v-<millis>-<id>``.  Spark's file
committer marks a finished write with ``_SUCCESS``; readers take the newest finished
version.  A job that stops mid-write leaves an unfinished folder that no reader sees, so
the previous version stays current, and nothing is removed.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PREFIX = "v-"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def new_version(base: str) -> str:
    return f"{base.rstrip('/')}/{_PREFIX}{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def current_version(spark: SparkSession, base: str) -> str | None:
    """Path of the newest finished version under ``base``, or None."""
    fs, jpath, jvm = _fs(spark, base)
    if not fs.exists(jpath):
        return None
    done = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                done.append(name)
    return f"{base.rstrip('/')}/{max(done)}" if done else None


def replace_table(df: DataFrame, base: str, partition_by: str | None = None) -> str:
    """Publish ``df`` as the new current parquet version of the table at ``base``."""
    path = new_version(base)
    writer = df.write if partition_by is None else df.write.partitionBy(partition_by)
    writer.parquet(path)
    return path


def files_state(spark: SparkSession, path: str) -> str:
    """A short text that changes when a file under ``path`` is added, removed or rewritten."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    found = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{found[0]} {found[1]}"


def read_current(spark: SparkSession, base: str, schema=None) -> DataFrame:
    path = current_version(spark, base)
    if path is None:
        raise FileNotFoundError(f"no finished version under {base}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file (a marker or manifest) through the Hadoop file system."""
    fs, jpath, _ = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """The text of one small file, or None when there is none."""
    fs, jpath, jvm = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


# ---- tables made of parts that several versions wrote ------------------------------------

# Names the folders of each part.  Written last, in one step, it makes a version current.
_PARTS = "_parts.json"


def publish_parts(spark: SparkSession, version: str, parts: dict[str, list[str]]) -> None:
    """Makes `version` current, with each part made of these folders, relative to the base.

    Parts may lie in earlier versions, so a new version rewrites only what changed, and
    several tables kept as parts of one base change together or not at all.
    """
    fs, path, jvm = _fs(spark, f"{version}/{_PARTS}")
    unfinished = f"{version}/_unfinished{_PARTS}"
    write_text_file(spark, unfinished, json.dumps(parts))
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(unfinished), path):
        raise OSError(f"could not publish {version}")


def published_parts(spark: SparkSession, base: str) -> dict[str, list[str]]:
    """The parts of the newest published version under ``base``; none before the first."""
    fs, path, _ = _fs(spark, base)
    versions = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    for name in sorted((v for v in versions if v.startswith(_PREFIX)), reverse=True):
        text = read_text_file(spark, f"{base.rstrip('/')}/{name}/{_PARTS}")
        if text is not None:
            return json.loads(text)
    return {}


def read_folders(spark: SparkSession, base: str, folders: Iterable[str], schema: StructType) -> DataFrame:
    """The rows of these folders under ``base``, without columns named by folders."""
    paths = [f"{base.rstrip('/')}/{folder}" for folder in folders]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def replace_parts(df: DataFrame, base: str, part: str) -> None:
    """Publishes a version in which the values of column ``part`` that ``df`` holds have its rows.

    All other values keep the files they have.
    """
    spark, version = df.sparkSession, new_version(base)
    df.write.partitionBy(part).parquet(version)
    fs, path, _ = _fs(spark, version)
    written = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    name = version.rsplit("/", 1)[1]
    publish_parts(spark, version, published_parts(spark, base) | {folder: [f"{name}/{folder}"] for folder in written})
