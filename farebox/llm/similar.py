"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its runs of five consecutive words; two are linked if the sets'
Jaccard similarity is 0.8 or more.  In each run of the join a document follows one path:
every step names a token of its set, sampled so that two sets agree on it with a chance
equal to their similarity.  Documents on the same path share a bucket.  Buckets split on
further tokens until they are small; small ones, and those that stay large at the last
step, are compared pair by pair on the exact sets.  `runs` gives the number of runs that
reaches the target recall at the lowest similarity.

Texts with the same words are one class, compared once.  A large bucket is dealt out as
pairs of parts, so no task holds more than two parts, and tasks return one row per text
(its links counted, and which texts it hangs together with), never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.texts import Texts, grouped, map_texts, mixed, shingles, words
from farebox.plans.identity import connected_components
from farebox.session import run_dir
from farebox.sources.tables import table_path

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.995
STEPS = (2, 3)  # tokens of a path at first, and at most
SMALL_BUCKET = 64
PART = 512
# Bytes kept of each shingle's hash when sets are sent to their buckets.
SHINGLE_BYTES = 5


def runs(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Runs after which two sets of that similarity have met with the wanted chance, on the longest paths."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** STEPS[1]))


def _sequence_keys(value: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's shingles begin, and a key of its words in their order."""
    first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]][: len(text)])
    place = np.arange(len(value)) - np.repeat(first, np.diff(np.r_[first, len(value)]))
    ordered = mixed(value + place.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    return first, np.add.reduceat(ordered, first).view(np.int64) if len(value) else np.zeros(0, np.int64)


def _sketches(texts: Texts, tokens: int) -> list:
    """Per text, the key of its words and its sampled tokens; null without words."""
    found = words(texts)
    value, at = shingles(found, SHINGLE)
    text = found.text[at]
    first, key = _sequence_keys(value, text)
    keys: list = [None] * len(texts)
    paths: list = [None] * len(texts)
    if len(value):
        factors = np.random.default_rng(11).integers(1, 1 << 63, tokens, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        sampled = np.stack([np.minimum.reduceat((value * f) >> np.uint64(33), first) for f in factors], axis=1).astype(np.int32)
        for i, k, path in zip(text[first].tolist(), key.tolist(), sampled, strict=True):
            keys[i], paths[i] = k, path
    return [keys, paths]


def _leaves(sketches: DataFrame, count: int, work: str) -> DataFrame:
    """(key, run, leaf, n): the buckets with several texts where each text's paths end."""
    spark, depth = sketches.sparkSession, STEPS[1]
    token = lambda step: F.get("tokens", F.col("run") * depth + step)
    walking = sketches.select("key", "tokens", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("run"))
    walking = walking.select("key", "run", F.xxhash64("run", *[token(i) for i in range(STEPS[0])]).alias("leaf"), *[token(i).alias(f"token_{i}") for i in range(STEPS[0], depth)])
    ended = []
    for step in range(STEPS[0], depth + 1):
        shared = walking.groupBy("leaf").agg(F.count("*").alias("n")).where("n > 1")
        walking.join(shared, "leaf").write.parquet(f"{work}/step-{step}")
        held = spark.read.parquet(f"{work}/step-{step}")
        ended.append(held.where(F.col("n") <= SMALL_BUCKET if step < depth else F.lit(True)).select("key", "run", "leaf", "n"))
        if step < depth:
            walking = held.where(F.col("n") > SMALL_BUCKET).drop("n").withColumn("leaf", F.xxhash64("leaf", f"token_{step}"))
    leaves = ended[0]
    for more in ended[1:]:
        leaves = leaves.unionByName(more)
    return leaves


def _intersections(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    kept = times[column] > 1
    rank = np.cumsum(times > 1) - 1
    owner, column = owner[kept], rank[column[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((n, n), np.float32)
    width = 4_096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((n, width), np.float32)
        part[owner[a:b], column[a:b] - start] = 1
        shared += part @ part.T
    return shared


def component_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each one's component in a graph with the edges (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compared(batches: Iterator[pa.RecordBatch], similarity: float) -> Iterator[pa.RecordBatch]:
    names = ["key", "group", "links"]
    made: list[tuple[np.ndarray, ...]] = []
    for cell in grouped(batches, "cell"):
        key, first = np.unique(cell["key"].to_numpy(), return_index=True)
        if len(key) < 2:
            continue
        cell = cell.take(pa.array(first))
        sets = []
        for packed in cell["shingles"].to_pylist():
            wide = np.zeros((len(packed) // SHINGLE_BYTES, 8), np.uint8)
            wide[:, :SHINGLE_BYTES] = np.frombuffer(packed, np.uint8).reshape(-1, SHINGLE_BYTES)
            sets.append(wide.view(np.int64).ravel())
        size = np.array([len(s) for s in sets])
        shared = _intersections(sets)
        a, b = np.nonzero(np.triu(shared >= similarity * (size[:, None] + size - shared) - 1e-3, 1))
        side, parted = cell["side"].to_numpy(), cell["parted"][0].as_py()
        if parted:
            a, b = a[side[a] != side[b]], b[side[a] != side[b]]
        if not len(a):
            continue
        root = component_roots(len(key), a, b)
        # Texts that met in an earlier run's bucket were linked there.
        leaves = np.array(cell["leaves"].to_pylist(), np.int64)[:, : cell["run"][0].as_py()]
        new = ~((leaves[a] == leaves[b]) & (leaves[a] != 0)).any(axis=1)
        copies, links = cell["copies"].to_numpy(), np.zeros(len(key), np.int64)
        np.add.at(links, a[new], copies[b[new]])
        np.add.at(links, b[new], copies[a[new]])
        linked = np.unique(np.r_[a, b])
        group = mixed(key[root[linked]].view(np.uint64) ^ np.uint64(cell["cell"][0].as_py() & (1 << 64) - 1)).view(np.int64)
        made.append((key[linked], group, links[linked]))
        if len(made) >= 1_000:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*made, strict=True)], names)
            made = []
    if made:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*made, strict=True)], names)


def _packed_sets(texts: Texts) -> list:
    """Per text, the key of its words and its set of shortened shingle hashes."""
    found = words(texts)
    value, at = shingles(found, SHINGLE)
    text = found.text[at]
    first, key = _sequence_keys(value, text)
    keys: list = [None] * len(texts)
    packed: list = [None] * len(texts)
    short = (value & np.uint64((1 << 8 * SHINGLE_BYTES) - 1)).view(np.int64)
    for i, k, a, b in zip(text[first].tolist(), key.tolist(), first.tolist(), [*first[1:].tolist(), len(text)], strict=False):
        keys[i], packed[i] = k, np.unique(short[a:b]).view(np.uint8).reshape(-1, 8)[:, :SHINGLE_BYTES].tobytes()
    return [keys, packed]


def similar_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per document: `doc_id`, `class_id`, `n_links`, `n_copies`.

    `class_id` is the smallest id among the documents that links connect, directly or
    through others; `n_links` counts the other documents similar enough, copies included;
    `n_copies` counts those with exactly the same words, itself included.  A text of fewer
    than five words has one run of all its words.  Texts without words, and null ones,
    have no links and are classes of their own; documents without an id are left out.
    """
    spark, work = docs.sparkSession, run_dir(docs.sparkSession, "similar")
    texts = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text")).where("doc_id is not null")
    count = runs(similarity, recall)
    sketched = T.StructType([T.StructField("key", T.LongType()), T.StructField("tokens", T.ArrayType(T.IntegerType()))])
    map_texts(texts, "text", ["doc_id"], sketched, lambda part: _sketches(part, count * STEPS[1])).select("document.doc_id", "key", "tokens").write.parquet(f"{work}/sketches")
    sketches = spark.read.parquet(f"{work}/sketches")
    classes = sketches.where("key is not null").groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("tokens").alias("tokens"))
    classes.write.parquet(f"{work}/classes")
    classes = spark.read.parquet(f"{work}/classes")

    in_run = F.array(*[F.coalesce(F.max(F.when(F.col("run") == r, F.col("leaf"))), F.lit(0)) for r in range(count)])
    parts = F.array(*[F.max(F.when(F.col("run") == r, F.ceil(F.col("n") / PART))) for r in range(count)])
    members = _leaves(classes, count, work).groupBy("key").agg(in_run.alias("leaves"), parts.alias("parts"))
    members = members.join(classes.select("key", "doc_id", "copies"), "key")
    members.write.parquet(f"{work}/members")
    members = spark.read.parquet(f"{work}/members")

    packed = T.StructType([T.StructField("own_key", T.LongType()), T.StructField("shingles", T.BinaryType())])
    sets = map_texts(texts.join(members, "doc_id"), "text", ["key", "leaves", "parts", "copies"], packed, _packed_sets)
    sets = sets.where(F.col("document.key") == F.col("own_key")).select("document.*", "shingles")  # ids may repeat
    own = F.pmod(F.xxhash64("key"), F.col("n_parts"))
    cells = (
        sets.select("key", "leaves", "copies", "shingles", F.posexplode("parts").alias("run", "n_parts"))
        .where("n_parts is not null")
        .withColumn("part", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_parts") - 1)))
        .select(
            F.xxhash64(F.get("leaves", "run"), F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
            "key", "run", "leaves", "copies", "shingles", (F.col("part") > F.col("other")).alias("side"), (F.col("part") != F.col("other")).alias("parted"),
        )
    )
    made = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(lambda batches: _compared(batches, similarity), "key long, group long, links long")
    made.write.parquet(f"{work}/links")
    made = spark.read.parquet(f"{work}/links")
    links = made.groupBy("key").agg(F.sum("links").alias("links"))
    labels = connected_components(links.select(F.col("key").alias("ID")), made.select(F.col("key").alias("ID"), F.col("group").alias("key")), f"{work}/components")
    grouped_classes = classes.select("key", "doc_id", "copies").join(links, "key", "left").join(labels.withColumnRenamed("ID", "key"), "key", "left")
    grouped_classes = grouped_classes.withColumn("label", F.coalesce("label", "key"))
    smallest = grouped_classes.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    known = grouped_classes.join(smallest, "label").select("key", "class_id", "copies", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    return sketches.select("doc_id", "key").join(known, "key", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("copies", F.lit(1)).alias("n_copies")
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each class, that with the smallest id, all columns kept; those without an id stay."""
    kept = similar_documents(docs).where(F.col("doc_id") == F.col("class_id")).select("doc_id").distinct()
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    held = docs.select("doc_id", F.xxhash64("text").alias("digest"), whole).join(kept, "doc_id", "left_semi")
    first = Window.partitionBy("doc_id", "digest").orderBy(F.lit(0))
    held = held.select("document", F.row_number().over(first).alias("n")).where("n = 1").select("document.*")
    return held.unionByName(docs.where("doc_id is null"))


def run_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class of near duplicates and its number of links."""
    return similar_documents(spark.read.parquet(table_path(tables_dir, "documents")))
