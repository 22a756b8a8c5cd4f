"""Exact substring deduplication with suffix arrays.

Every byte covered by a string of `LENGTH` bytes that also starts anywhere else is removed.

Sorting all suffixes of a corpus in one place is out of the question, so equal strings are
first brought together.  Each stretch of `LENGTH` bytes has an anchor: of its pieces of
`PIECE` bytes, the one with the smallest hash.  Equal stretches have equal anchors.
Stretches whose anchor stands in one place only can't repeat and are left out; the others
travel to their anchor's task, neighbours with the same anchor as one fragment of text.

A task builds a suffix array of its fragments in two stages: only suffixes whose first byte
is not above the second are sorted directly; the others follow from the order of their
successors in one scan over the buckets of first bytes.  Neighbours in the array that share
`LENGTH` bytes are repeats.  Fragments that are equal throughout are sorted as one.  Where
more than `CROWD` fragments share an anchor, as around a passage that very many documents
hold, they are dealt out as pairs of parts, so that every two still meet in a task of
bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.texts import Texts, chunks, map_texts, range_hashes, slices
from farebox.session import run_dir
from farebox.sources.tables import table_path

LENGTH = 200
PIECE = 64
# Fragments of one anchor that are sorted together at most.
CROWD = 4_096
CHUNK_ROWS = 8_192
# Text whose anchors are looked for at once; this takes about a hundred times its size.
ANCHORED_BYTES = 1 << 20


def anchors(texts: Texts, length: int, piece: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, last, hash): runs of starts of `length` bytes that have the same anchor, in byte order."""
    span, size = length - piece + 1, len(texts.data)
    if size < length:
        return (np.zeros(0, np.int64),) * 3
    start = np.arange(size - piece + 1)
    value = range_hashes(texts.data, start, start + piece)
    least, reach = start, 1
    while reach < span:  # the leftmost smallest hash of `reach` pieces from each start
        step = min(reach, span - reach)
        a, b = least[:-step], least[step:]
        least, reach = np.where(value[a] <= value[b], a, b), reach + step
    text = np.searchsorted(texts.offsets, np.arange(len(least)), side="right") - 1
    inside = np.flatnonzero(np.arange(len(least)) + length <= texts.offsets[text + 1])
    new = np.r_[True, (np.diff(inside) > 1) | (least[inside[1:]] != least[inside[:-1]])][: len(inside)]
    first = inside[new]
    last = inside[np.r_[new[1:], True][: len(inside)]]
    return first, last, value[least[first]].view(np.int64)


def suffix_array(data: np.ndarray, wanted: np.ndarray, end: np.ndarray, length: int) -> np.ndarray:
    """The wanted positions in the order of the `length` bytes from them on.

    `end` is each byte's fragment end; `data` has `length` more bytes behind the last one.
    """
    place = np.arange(len(end))
    falls = (data[: len(end)] > data[1 : len(end) + 1]) & (place + 1 < end)
    # A falling suffix needs its successor's place, and so on to the next that doesn't fall.
    direct = np.flatnonzero(~falls)
    needed = np.zeros(len(end) + 1, np.int64)
    np.add.at(needed, wanted, 1)
    np.add.at(needed, direct[np.searchsorted(direct, wanted)] + 1, -1)
    taken = np.cumsum(needed[:-1]) > 0
    direct = np.flatnonzero(taken & ~falls)
    view = np.lib.stride_tricks.sliding_window_view(data, length)
    order = np.argsort(np.ascontiguousarray(view[direct]).view(f"S{length}").ravel(), kind="stable")
    direct = direct[order]
    cuts = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    whole = []
    for byte in range(256):
        bucket = np.concatenate([*induced[byte], direct[cuts[byte] : cuts[byte + 1]]])
        whole.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[taken[before] & falls[before]]
        for larger in np.unique(data[before]):
            induced[larger].append(before[data[before] == larger])
    whole = np.concatenate(whole)
    asked = np.zeros(len(end), bool)
    asked[wanted] = True
    return whole[asked[whole]]


def repeated_starts(fragments: list[bytes], origin: np.ndarray, length: int) -> list[np.ndarray]:
    """Per fragment, its starts whose `length` bytes also stand at another origin.

    `origin` has a number for each fragment's first byte, one more for the next, and so on.
    """
    known: dict[bytes, int] = {}
    kind = np.array([known.setdefault(f, len(known)) for f in fragments])
    least, most = np.full(len(known), np.iinfo(np.int64).max), np.full(len(known), np.iinfo(np.int64).min)
    np.minimum.at(least, kind, origin)
    np.maximum.at(most, kind, origin)
    sizes = np.array([len(f) for f in known])
    offset = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join([*known, bytes(length)]), np.uint8)
    which = np.repeat(np.arange(len(sizes)), sizes)
    end = (offset + sizes)[which]
    wanted = np.flatnonzero(np.arange(len(which)) + length <= end)
    ordered = suffix_array(data, wanted, end, length)
    # The common prefix of neighbours, as far as it matters, eight bytes at a time.
    same = np.arange(len(ordered) - 1)
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)
    for step in [*range(0, length - 7, 8), length - 8]:
        same = same[(eight[ordered[same] + step] == eight[ordered[same + 1] + step]).all(axis=1)]
    new = np.ones(len(ordered), bool)
    new[same + 1] = False
    run = np.flatnonzero(new)
    own, within = which[ordered], ordered - offset[which[ordered]]
    many = np.minimum.reduceat(least[own] + within, run) != np.maximum.reduceat(most[own] + within, run)
    found = np.sort(ordered[np.repeat(many, np.diff(np.r_[run, len(ordered)]))])
    cuts = np.searchsorted(found, np.r_[offset, len(which)])
    starts = [found[a:b] - o for a, b, o in zip(cuts, cuts[1:], offset)]
    return [starts[k] for k in kind]


RANGE = T.StructType([T.StructField("anchor", T.LongType()), T.StructField("content", T.LongType()), T.StructField("firsts", T.ArrayType(T.LongType())), T.StructField("width", T.LongType())])


def _ranges(texts: Texts, length: int, piece: int) -> list:
    """Per text, its runs of starts with one anchor; those that cover equal bytes are one row."""
    first, last, anchor = anchors(texts, length, piece)
    text = np.searchsorted(texts.offsets, first, side="right") - 1
    content = range_hashes(texts.data, first, last + length).view(np.int64)
    order = np.lexsort((first, content, text))
    first, last, anchor, text, content = (x[order] for x in (first, last, anchor, text, content))
    new = np.flatnonzero(np.r_[True, (np.diff(text) != 0) | (content[1:] != content[:-1])][: len(first)])
    firsts = pa.ListArray.from_arrays(pa.array(np.r_[new, len(first)], pa.int32()), pa.array(first - texts.offsets[text]))
    rows = pa.StructArray.from_arrays([pa.array(anchor[new]), pa.array(content[new]), firsts, pa.array((last - first)[new])], RANGE.names)
    return [pa.ListArray.from_arrays(pa.array(np.searchsorted(text[new], np.arange(len(texts) + 1)), pa.int32()), rows)]


def _fragments(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """One row per range to be sorted: the bytes that its stretches cover."""
    for batch in batches:
        for part in slices(batch, "text"):
            texts, ranges = Texts.of(part["text"]), part["ranges"]
            text, rows = np.repeat(np.arange(len(part)), np.diff(ranges.offsets.to_numpy())), ranges.flatten()
            asked = pa.array(np.flatnonzero(rows.field("sorted").to_numpy(zero_copy_only=False)))
            text, rows = text[asked], rows.take(asked)
            firsts = rows.field("firsts")
            first = firsts.flatten().to_numpy()[firsts.offsets.to_numpy()[:-1] - firsts.offsets[0].as_py()]
            start = texts.offsets[text] + first
            held = [texts.data[a:b].tobytes() for a, b in zip(start.tolist(), (start + rows.field("width").to_numpy() + length).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [rows.field("anchor"), rows.field("parts"), pa.array(part["text_key"].to_numpy()[text]), pa.array(first), pa.array(held, pa.binary())], ["anchor", "parts", "text_key", "first", "bytes"]
            )


def _sorted_repeats(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of repeated starts: (text_key, first, last)."""
    for table in chunks(batches, "cell", CHUNK_ROWS):
        key, first = table["text_key"].to_numpy(), table["first"].to_numpy()
        found = repeated_starts(table["bytes"].to_pylist(), key + first, length)
        text = np.repeat(np.arange(len(found)), [len(x) for x in found])
        start = np.concatenate(found)
        new = np.r_[True, (np.diff(start) != 1) | (np.diff(text) != 0)][: len(start)]
        end = np.r_[new[1:], True][: len(start)]
        text, low, high = text[new], start[new], start[end]
        yield pa.RecordBatch.from_arrays([pa.array(key[text]), pa.array(first[text] + low), pa.array(first[text] + high)], ["text_key", "first", "last"])


REMOVED = T.StructType([T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()), T.StructField("kept", T.BinaryType())])


def _cut(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, spans, kept = [], [], []
        for text, ranges, runs in zip(batch["text"], batch["ranges"], batch["runs"], strict=True):
            data = np.frombuffer(text.as_py().encode(), np.uint8)
            edge = np.zeros(len(data) + 1, np.int64)
            for run in runs.as_py() or ():
                edge[run["first"]] += 1
                edge[run["last"] + length] -= 1
            for known in ranges.as_py():
                if known["repeated"]:
                    np.add.at(edge, known["firsts"], 1)
                    np.add.at(edge, np.array(known["firsts"]) + known["width"] + length, -1)
            gone = np.cumsum(edge[:-1]) > 0
            removed.append(int(gone.sum()))
            spans.append(int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum()))
            kept.append(data[~gone].tobytes())
        yield pa.RecordBatch.from_arrays([batch["text_key"], pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], ["text_key", *REMOVED.names])


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH, piece: int = PIECE) -> DataFrame:
    """One row per document: `doc_id`, `n_bytes`, `n_removed`, `n_spans`, `kept`, `kept_sha256`.

    `kept` is what is left of the text as bytes; a cut may fall inside a character.  It is
    null where nothing is removed; the digest is always there.  Null texts count as empty; texts of fewer than `length`
    bytes repeat nothing; of texts with several copies nothing is left.
    """
    spark, work = docs.sparkSession, run_dir(docs.sparkSession, "repeats")
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    texts = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), whole.alias("text"), F.xxhash64(whole).alias("text_key"))
    texts = texts.withColumn("row_key", F.xxhash64("doc_id", "text_key"))
    texts.groupBy("text_key").agg(F.count("*").alias("copies"), F.min("row_key").alias("row_key")).write.parquet(f"{work}/classes")
    classes = spark.read.parquet(f"{work}/classes")

    ranged = map_texts(texts, "text", ["text_key"], T.StructType([T.StructField("ranges", T.ArrayType(RANGE))]), lambda part: _ranges(part, length, piece), most=ANCHORED_BYTES)
    ranges = ranged.select("document.text_key", F.inline("ranges")).repartition("anchor")
    origin = F.struct("text_key", "content", "width")
    shared = ranges.groupBy("anchor").agg(F.min(origin).alias("low"), F.max(origin).alias("high"), F.max(F.size("firsts")).alias("times")).where("low != high or times > 1")
    ranges.join(shared.select("anchor"), "anchor").write.parquet(f"{work}/shared")
    ranges = spark.read.parquet(f"{work}/shared")

    # Ranges that cover equal bytes repeat throughout; one of them stands for all in the sorting.
    contents = ranges.groupBy("anchor", "content").agg(F.min("text_key").alias("lead"), ((F.min("text_key") != F.max("text_key")) | (F.max(F.size("firsts")) > 1)).alias("repeated"))
    crowds = contents.groupBy("anchor").agg(F.count("*").alias("n"))
    contents = contents.join(crowds, "anchor").withColumn("parts", F.ceil(F.col("n") / CROWD))
    told = F.struct("firsts", "width", "anchor", "parts", "repeated", ((F.col("lead") == F.col("text_key")) & (F.col("n") > 1)).alias("sorted"))
    by_text = ranges.join(contents, ["anchor", "content"]).groupBy("text_key").agg(F.collect_set(told).alias("ranges"))
    texts.select("row_key", "text").join(by_text.join(classes, "text_key"), "row_key").select("text_key", "text", "ranges").write.parquet(f"{work}/candidates")
    candidates = spark.read.parquet(f"{work}/candidates")

    fragments = candidates.mapInArrow(lambda batches: _fragments(batches, length), "anchor long, parts long, text_key long, first long, bytes binary")
    part = F.pmod(F.xxhash64("text_key", "first"), F.col("parts"))
    met = fragments.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    cells = met.select(F.xxhash64("anchor", F.least("part", "other"), F.greatest("part", "other")).alias("cell"), "text_key", "first", "bytes")
    found = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(lambda batches: _sorted_repeats(batches, length), "text_key long, first long, last long")
    runs = found.groupBy("text_key").agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    cut = candidates.join(runs, "text_key", "left").mapInArrow(lambda batches: _cut(batches, length), T.StructType([T.StructField("text_key", T.LongType()), *REMOVED]))
    cut.withColumn("cut_sha256", F.sha2("kept", 256)).dropDuplicates(["text_key"]).write.parquet(f"{work}/cut")

    known = classes.select("text_key", "copies").join(spark.read.parquet(f"{work}/cut"), "text_key", "left")
    copied = (F.col("copies") > 1) & (F.col("n_bytes") >= length)
    rows = texts.select("doc_id", "text_key", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("text_sha256")).join(known, "text_key")
    return rows.select(
        "doc_id",
        "n_bytes",
        F.when(copied, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copied, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
        F.when(copied, F.lit(b"")).otherwise(F.col("kept")).alias("kept"),
        F.when(copied, F.sha2(F.lit(b""), 256)).otherwise(F.coalesce("cut_sha256", "text_sha256")).alias("kept_sha256"),
    )


def run_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what is left."""
    found = remove_repeats(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
