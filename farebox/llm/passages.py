"""Near-duplicate passages by compact windows.

A text is a sequence of runs of five consecutive words.  For one hash function, all
passages of `PASSAGE` words that have the same smallest hash and begin one after the other
form a compact window.

Two passages lie in windows with the same smallest hash with a chance equal to their
similarity.  `hashes` gives the number of hash functions that reaches the target recall at
the lowest similarity; equal passages always meet.  All windows with the same smallest hash
are compared on their own runs: a passage is repeated if 8/9 of its runs stand in another
text's window, and the other way round, which is what two equally long passages of
similarity 0.8 share.

So a passage with more than 1/9 of its runs in no other text can't be repeated.  One run in
`SAMPLED` is looked up in all texts, and only stretches without too many such runs are
kept; this leaves out most texts, and common lines shorter than a passage, but no
repeated passage.  Then each run of these stretches is looked up in the others, and those
of a single text are left out of its windows.  That makes most windows around one common
passage equal, whatever stands next to it.  Equal windows are one content, compared once.

Where more than `CROWD` contents have the same smallest hash, they are dealt out as pairs
of parts, so that every two meet in a task of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.phrases import n_covered
from farebox.llm.similar import component_roots
from farebox.llm.texts import Texts, chunks, map_texts, mixed, range_hashes, shingles, slices, text_counts, words
from farebox.plans.identity import connected_components
from farebox.session import run_dir
from farebox.sources.tables import table_path

SHINGLE = 5
PASSAGE = 50
SIMILARITY = 0.8
RECALL = 0.995
# The share of its runs that a passage has in common with an equally long one of that similarity.
SHARED = 2 * SIMILARITY / (1 + SIMILARITY)
# One run in so many is looked up in all texts, to find the stretches that could be repeated.
SAMPLED = 3
STRETCH_RUNS = 1 << 19
# Different windows with the same smallest hash that are compared in one part.
CROWD = 256
CHUNK_ROWS = 4_096
# Pairs of windows that are looked at together, pairs that are compared run by run together, and bits of a sketch.
PAIRS = 8_192
COMPARED = 512
SLOTS = 4_096


def hashes(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Hash functions of which one agrees on two passages of that similarity with the wanted chance."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity))


def smallest_in_reach(value: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` consecutive values."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        value, reach = np.minimum(value[:-step], value[step:]), reach + step
    return value


def could_repeat(alone: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """For each run, whether the `width` from it on are of one text and few enough of them `alone`, so in no other text."""
    if len(alone) < width:
        return np.zeros(0, bool)
    count = np.r_[0, np.cumsum(alone)]
    return (count[width:] - count[:-width] <= (1 - SHARED) * width + 1e-9) & (text[width - 1 :] == text[: len(text) - width + 1])


def compact_windows(value: np.ndarray, could: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(low, high, smallest value) of every compact window, for the passages of `width` values that could be repeated.

    Where a smallest value comes again and again, a window would have no bound; it is cut so
    that at most `width` passages begin in each part.
    """
    if not could.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64), value[:0]
    least = np.where(could, smallest_in_reach(value, width), np.uint64(0))
    first = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    parts = -(-np.diff(np.r_[first, len(least)]) // width)
    low = np.repeat(first, parts) + width * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    high, kept = np.r_[low[1:], len(least)] + width - 2, could[low]
    return low[kept], high[kept], least[low[kept]]


def _sampled(value: np.ndarray) -> np.ndarray:
    """The runs that are looked up in all texts first; the same ones in each text."""
    return value % np.uint64(SAMPLED) == 0


def _sampled_runs(texts: Texts) -> list:
    """Per text, its different sampled runs."""
    found = words(texts)
    value, at = shingles(found, SHINGLE)
    chosen = _sampled(value)
    value, text = value[chosen], found.text[at[chosen]]
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.r_[True, (value[1:] != value[:-1]) | (text[1:] != text[:-1])][: len(value)]
    value, text = value[new], text[new]
    return [pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32()), pa.array(value.view(np.int64)))]


def _among(value: np.ndarray, row: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Whether each run is in the list of its row."""
    tagged = lambda value, row: mixed(value ^ mixed(row.astype(np.uint64) + np.uint64(1)))
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    return np.isin(tagged(value, row), tagged(lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64), owner))


def _stretches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The parts of each text that could be repeated, as runs of eight bytes; 0 stands for one that no other text has."""
    for batch in batches:
        for part in slices(batch, "text"):
            found = words(Texts.of(part["text"]))
            value, at = shingles(found, SHINGLE)
            text, alone = found.text[at], _sampled(value)
            alone[alone] = ~_among(value[alone], text[alone], part["shared"])
            begin = np.flatnonzero(could_repeat(alone, text, width))
            if not len(begin):
                continue
            apart = np.diff(begin) > width  # passages that overlap or touch are one stretch, if of one text
            apart |= text[begin[1:]] != text[begin[:-1]]
            begin, end = begin[np.r_[True, apart]], begin[np.r_[apart, True]] + width
            own, value = text[begin], np.where(alone, np.uint64(0), value)
            held = [value[a:b].tobytes() for a, b in zip(begin.tolist(), end.tolist(), strict=True)]
            start = (begin - np.searchsorted(text, own)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part["text_key"].take(pa.array(own)), pa.array(start), pa.array(held, pa.binary())], ["text_key", "stretch", "runs"])


def _bounded(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some stretches at a time, with all their runs and how many each one has."""
    size = pc.binary_length(batch["runs"]).to_numpy(zero_copy_only=False).astype(np.int64) // 8
    at, total = 0, np.r_[0, np.cumsum(size)]
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(total, total[at] + STRETCH_RUNS, side="right")) - 1)
        part = batch.slice(at, end - at)
        yield part, np.frombuffer(b"".join(part["runs"].to_pylist()), np.uint64), size[at:end]
        at = end


def _runs_held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per run of each stretch, without blanks."""
    for batch in batches:
        for part, value, size in _bounded(batch):
            row = pa.array(np.repeat(np.arange(len(part)), size)[value != 0])
            yield pa.RecordBatch.from_arrays([part["text_key"].take(row), pa.array(value[value != 0].view(np.int64))], ["text_key", "run"])


def _marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each stretch with a byte for each run: 1 if another text has it too."""
    for batch in batches:
        for part, value, size in _bounded(batch):
            shared = (value != 0) & ~_among(value, np.repeat(np.arange(len(part)), size), part["alone"])
            end = np.cumsum(size)
            held = [shared[a:b].tobytes() for a, b in zip((end - size).tolist(), end.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*[part[c] for c in ("text_key", "stretch", "runs")], pa.array(held, pa.binary())], ["text_key", "stretch", "runs", "shared"])


def marked_stretches(stretches: DataFrame) -> DataFrame:
    """The stretches, and which of their runs stand in those of two or more texts."""
    runs = stretches.mapInArrow(_runs_held, "text_key long, run long")
    alone = runs.groupBy("run").agg(F.min("text_key").alias("text_key"), F.max("text_key").alias("b")).where("text_key = b")
    alone = alone.groupBy("text_key").agg(F.collect_list("run").alias("alone"))
    return stretches.join(alone, "text_key", "left").mapInArrow(_marked, "text_key long, stretch int, runs binary, shared binary")


def _shared(part: pa.RecordBatch) -> np.ndarray:
    """Whether another text has each run of some stretches."""
    return np.frombuffer(b"".join(part["shared"].to_pylist()), bool)


WINDOW = "key long, content long, text_key long, stretch int, low int, high int"


def _windows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The compact windows of each stretch, by their smallest hash, from the first to the last passage that could be repeated.

    `content` stands for that hash and all runs that other texts have.
    """
    for batch in batches:
        for part, value, size in _bounded(batch):
            own, shared = np.repeat(np.arange(len(part)), size), _shared(part)
            could, made = could_repeat(value == 0, own, width), []
            for number in range(hashes()):
                # The last bit tells whether another text has the run.
                salted = np.where(value != 0, mixed(value + np.uint64(number + 1)) & ~np.uint64(1) | shared, ~np.uint64(0))
                made.append(compact_windows(salted, could, width))
            low, high, key = (np.concatenate(x) for x in zip(*made, strict=True))
            passages = np.flatnonzero(could_repeat(~shared, own, width))
            first, last = np.searchsorted(passages, low), np.searchsorted(passages, high - width + 1, side="right") - 1
            kept = (first <= last) & (key % np.uint64(2) == 1)
            low, high, key = passages[first[kept]], passages[last[kept]] + width - 1, key[kept]
            value = np.where(shared, value, np.uint64(0))
            content, own = mixed(range_hashes(value, low, high + 1) ^ key), own[low]
            begin, rows = (np.cumsum(size) - size)[own], pa.array(own)
            bounds = [pa.array((x - begin).astype(np.int32)) for x in (low, high)]
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(content.view(np.int64)), part["text_key"].take(rows), part["stretch"].take(rows), *bounds], ["key", "content", "text_key", "stretch", "low", "high"])


CONTENT = ["key", "parts", "content", "text_key", "high_key"]
FRAGMENT = "key long, parts long, content long, text_key long, high_key long, runs binary"


def _fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs in each chosen window that other texts have, four bytes each."""
    for batch in batches:
        for part, value, size in _bounded(batch):
            runs = np.where(_shared(part), value.astype(np.uint32) | np.uint32(1), np.uint32(0)).tobytes()
            windows = part["windows"]
            begin = np.repeat(np.cumsum(size) - size, windows.value_lengths().to_numpy())
            rows = windows.flatten()
            low, high = (begin + rows.field(c).to_numpy() for c in ("low", "high"))
            held = [runs[4 * a : 4 * b + 4] for a, b in zip(low.tolist(), high.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([*[rows.field(c) for c in CONTENT], pa.array(held, pa.binary())], [*CONTENT, "runs"])


def _table_of_runs(packed: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
    """One row per window, blank behind its end, and the windows' lengths."""
    size = np.array([len(p) // 4 for p in packed], np.int64)
    table = np.zeros((len(packed), 2 * width - 1), np.uint32)
    table[np.arange(table.shape[1]) < size[:, None]] = np.frombuffer(b"".join(packed), np.uint32)
    return table, size


def repeated_stretch(shared: np.ndarray, size: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per row, whether `width` of its first `size` places in a row hold SHARED or more that are true, and the bounds of all such stretches.

    All stretches of a window include its place, so together they leave no gap.
    """
    count = np.zeros((len(shared), shared.shape[1] + 1), np.int16)
    np.cumsum(shared, axis=1, out=count[:, 1:])
    good = count[:, width:] - count[:, :-width] >= SHARED * width - 1e-9
    good &= np.arange(good.shape[1]) <= size[:, None] - width
    return good.any(axis=1), good.argmax(axis=1), good.shape[1] - 1 - good[:, ::-1].argmax(axis=1) + width - 1


def _blanked(runs: np.ndarray, shared: np.ndarray, known: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The runs that are shared and inside a stretch that could be repeated."""
    place = np.arange(runs.shape[1])
    return np.where(shared & known[:, None] & (place >= first[:, None]) & (place <= last[:, None]), runs, np.uint32(0))


def _held_by_several(runs: np.ndarray, cell: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether each run stands in windows of two or more texts of its cell; a window's texts go from `low` to `high`."""
    row, place = np.nonzero(runs)
    _, kind = np.unique(cell[row].astype(np.uint64) << np.uint64(32) | runs[row, place], return_inverse=True)
    one = np.zeros(kind.max(initial=-1) + 1, np.int64)
    one[kind] = low[row]
    several = np.zeros(len(one), bool)
    several[kind[(one[kind] != low[row]) | (low != high)[row]]] = True
    shared = np.zeros(runs.shape, bool)
    shared[row, place] = several[kind]
    return shared


def _moved_up(runs: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """Each row from its offset on, blank behind its end."""
    place = np.arange(runs.shape[1]) + offset[:, None]
    return np.where(place < runs.shape[1], np.take_along_axis(runs, np.minimum(place, runs.shape[1] - 1), axis=1), np.uint32(0))


class _Sketches:
    """Tells pairs of windows that can't share enough runs, from one bit for each run that a window holds.

    Different runs may have the same bit, so a pair is never taken to share less than it does.
    """

    def __init__(self, runs: np.ndarray, least: float):
        self.least = least
        self.slot = np.where(runs != 0, runs % np.uint32(SLOTS - 1) + 1, 0).astype(np.int32)  # slot 0 is for blanks
        self.held = np.zeros((len(runs), SLOTS), bool)
        self.held[np.arange(len(runs))[:, None], self.slot] = True
        self.held[:, 0] = False

    def may_share(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        enough = lambda own, other: self.held[other[:, None], self.slot[own]].sum(axis=1) >= self.least
        return enough(x, y) & enough(y, x)


def _met(cell: np.ndarray, low: np.ndarray, high: np.ndarray, side: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every two rows of a cell, or a row with itself, that stand for different texts; rows come sorted by cell."""
    for step in range(int(np.bincount(cell).max(initial=0))):
        a, b = np.arange(len(cell) - step), np.arange(step, len(cell))
        met = (cell[a] == cell[b]) & ((low[a] != low[b]) | (low[a] != high[a]) | (low[b] != high[b])) & ((side[a] != side[b]) | (side[a] < 1))
        a, b = a[met], b[met]
        for at in range(0, len(a), PAIRS):
            yield a[at : at + PAIRS], b[at : at + PAIRS]


def _compared(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """For each window that repeats: the bounds of what does, and the smallest text it hangs together with."""
    for table in chunks(batches, "cell", CHUNK_ROWS):
        cell = np.unique(table["cell"].to_numpy(), return_inverse=True)[1]
        low, high, side = (table[c].to_numpy() for c in ("text_key", "high_key", "side"))
        (runs, size), offset = _table_of_runs(table["runs"].to_pylist(), width), np.zeros(len(cell), np.int64)
        whole = np.flatnonzero(side < 0)  # the cell has the whole group, so what only one of its texts has can't match
        shared = _held_by_several(runs[whole], cell[whole], low[whole], high[whole])
        known, first, last = repeated_stretch(shared, size[whole], width)
        offset[whole], size[whole] = first, last - first + 1
        # As many blanks as a repeated stretch can have stay before its first shared run.
        runs[whole] = _moved_up(_blanked(runs[whole], shared, known, first, last), first)

        # More windows are equal now, and equal ones are compared as one.
        left = np.flatnonzero(runs.any(axis=1))
        if not len(left):
            continue
        content = np.ascontiguousarray(np.c_[np.stack([cell[left], side[left] + 1, size[left]], axis=1).astype(np.uint32), runs[left]])
        _, one, of = np.unique(content.view(f"V{content.itemsize * content.shape[1]}").ravel(), return_index=True, return_inverse=True)
        order = np.argsort(cell[left[one]], kind="stable")
        of, one = np.argsort(order)[of], left[one[order]]
        least, most = low[one].copy(), high[one].copy()
        np.minimum.at(least, of, low[left])
        np.maximum.at(most, of, high[left])

        held, length, sketches = runs[one], size[one], _Sketches(runs[one], SHARED * width - 1e-9)
        first, last, linked = np.full(len(one), 2 * width), np.full(len(one), -1), []
        for a, b in _met(cell[one], least, most, side[one]):
            likely = np.flatnonzero(sketches.may_share(a, b))
            for at in range(0, len(likely), COMPARED):
                x, y = (rows[likely[at : at + COMPARED]] for rows in (a, b))
                same = (held[x][:, :, None] == held[y][:, None, :]) & (held[x] != 0)[:, :, None]
                (x_holds, *of_x), (y_holds, *of_y) = (repeated_stretch(same.any(axis=axis), length[own], width) for own, axis in ((x, 2), (y, 1)))
                both = x_holds & y_holds
                for own, (start, end) in ((x, of_x), (y, of_y)):
                    np.minimum.at(first, own[both], start[both])
                    np.maximum.at(last, own[both], end[both])
                linked.append(np.stack([x[both], y[both]]))
        found = np.flatnonzero(last[of] >= 0)
        if len(found):
            root = component_roots(len(one), *np.concatenate(linked, axis=1))
            smallest = least.copy()
            np.minimum.at(smallest, root, least)
            of, own = of[found], left[found]
            made = [table[c].combine_chunks().take(pa.array(own)) for c in ("content", "text_key")]
            yield pa.RecordBatch.from_arrays(
                [*made, pa.array(first[of] + offset[own]), pa.array(last[of] + offset[own]), pa.array(smallest[root[of]])], ["content", "text_key", "first", "last", "linked"]
            )


def _stored(made: DataFrame, path: str) -> DataFrame:
    """The same rows, written out; Spark removes the shuffles behind them at once."""
    conf, setting = made.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        made.write.parquet(path)
    finally:
        conf.set(setting, before)
    return made.sparkSession.read.parquet(path)


def _cells(fragments: DataFrame) -> DataFrame:
    """The cells where every two windows with the same smallest hash meet, one for each pair of parts."""
    met = fragments.withColumn("part", F.pmod(F.xxhash64("content"), "parts")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    # Side -1 is a whole group; it and side 0 meet all of their cell, 1 and 2 only each other.
    side = F.when(F.col("parts") == 1, -1).when(F.col("part") == F.col("other"), 0).when(F.col("part") < F.col("other"), 1).otherwise(2)
    cell = F.xxhash64("key", F.least("part", "other"), F.greatest("part", "other"))
    return met.select(cell.alias("cell"), side.alias("side"), "content", "text_key", "high_key", "runs")


def _merged(spans: DataFrame) -> DataFrame:
    """Per text, its spans in order, with those that touch or overlap as one."""
    before = Window.partitionBy("text_key").orderBy("first", "last")
    reach = F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("new", F.when(F.col("first") <= reach + 1, 0).otherwise(1)).withColumn("n", F.sum("new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    whole = opened.groupBy("text_key", "n").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return whole.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("spans"))


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", passage: int = PASSAGE) -> DataFrame:
    """One row per document: `doc_id`, `class_id`, `n_words`, `n_repeated` and `spans`.

    `class_id` is the smallest id among the documents that repeated passages connect,
    `spans` are the runs of words that stand, nearly alike, in another document, and
    `n_repeated` is the number of words in them.  Copies of a text with a passage or more
    repeat it whole.  Other documents, null and short texts among them, are classes of
    their own; documents without an id are left out.
    """
    spark, work, width = docs.sparkSession, run_dir(docs.sparkSession, "passages"), passage - SHINGLE + 1
    texts = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text")).where("doc_id is not null")
    texts = texts.withColumn("text_key", F.xxhash64(F.coalesce("text", F.lit(""))))

    counted = T.StructType([T.StructField("n_words", T.LongType())])
    map_texts(texts, "text", ["doc_id", "text_key"], counted, lambda part: [text_counts(words(part).text, len(part))]).select("document.*", "n_words").write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    one_row = rows.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("n_words").alias("n_words"))
    classes = _stored(one_row, f"{work}/classes")

    sampled = T.StructType([T.StructField("runs", T.ArrayType(T.LongType()))])
    runs = map_texts(texts, "text", ["text_key"], sampled, _sampled_runs).select("document.text_key", F.explode("runs").alias("run")).repartition("run")
    several = runs.groupBy("run").agg(F.min("text_key").alias("a"), F.max("text_key").alias("b")).where("a != b").select("run")
    shared = _stored(runs.join(several, "run").groupBy("text_key").agg(F.collect_set("run").alias("shared")), f"{work}/shared")
    wanted = classes.where(F.col("n_words") >= passage).select("text_key", "doc_id").join(shared, "text_key", "left")
    stretches = texts.join(wanted, ["doc_id", "text_key"]).select("text_key", "text", "shared").mapInArrow(lambda batches: _stretches(batches, width), "text_key long, stretch int, runs binary")
    stretches = _stored(marked_stretches(_stored(stretches, f"{work}/likely")), f"{work}/stretches")

    # Equal windows are one content, whose runs are sent out once, and only if others have its smallest hash.
    windows = _stored(stretches.mapInArrow(lambda batches: _windows(batches, width), WINDOW), f"{work}/windows")
    contents = windows.repartition("key").groupBy("key", "content").agg(F.min(F.struct("text_key", "stretch", "low", "high")).alias("one"), F.max("text_key").alias("high_key"))
    groups = contents.groupBy("key").agg(F.min("one.text_key").alias("a"), F.max("high_key").alias("b"), F.count("*").alias("n")).where("a != b").select("key", "n")
    contents = _stored(contents.join(groups, "key").select("key", "n", "content", "one.*", "high_key"), f"{work}/contents")

    several = contents.where("n > 1").withColumn("parts", F.ceil(F.col("n") / CROWD))
    by_stretch = several.groupBy("text_key", "stretch").agg(F.collect_list(F.struct(*CONTENT, "low", "high")).alias("windows"))
    fragments = stretches.join(by_stretch, ["text_key", "stretch"]).select("runs", "shared", "windows").mapInArrow(_fragments, FRAGMENT)
    compared = _cells(fragments).repartition("cell").sortWithinPartitions("cell")
    found = _stored(compared.mapInArrow(lambda batches: _compared(batches, width), "content long, text_key long, first long, last long, linked long"), f"{work}/found")
    # A content may repeat in several cells.  Its texts get one row each and hang together by
    # the smallest of them, as do many contents around one passage; so their links stay few.
    bounds = found.groupBy("content").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.first("linked").alias("linked"))
    only_equal = contents.where("n = 1").select("content", F.lit(0).cast("long").alias("first"), (F.col("high") - F.col("low")).cast("long").alias("last"), F.col("text_key").alias("linked"))
    start = F.col("stretch") + F.col("low")
    links = windows.select("content", "text_key", start.alias("start")).join(bounds.unionByName(only_equal), "content")
    links = _stored(links.select("text_key", "linked", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last") + SHINGLE - 1).alias("last")).distinct(), f"{work}/links")

    edges = links.select(F.col("text_key").alias("ID"), F.col("linked").alias("key")).union(found.select("linked", "text_key")).distinct()
    labels = connected_components(edges.select("ID").distinct(), edges, f"{work}/components")
    spans = _merged(links.select("text_key", "first", "last"))
    held = classes.join(labels.withColumnRenamed("ID", "text_key"), "text_key", "left").join(spans, "text_key", "left").withColumn("label", F.coalesce("label", "text_key"))
    smallest = held.groupBy("label").agg(F.min("doc_id").alias("class_id"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), (F.col("n_words") - 1).alias("last")))
    copied = (F.col("copies") > 1) & (F.col("n_words") >= passage)
    held = held.join(smallest, "label").select("text_key", "class_id", "n_words", copied.alias("copied"), F.when(copied, whole).otherwise(F.coalesce("spans", F.array().cast("array<struct<first: bigint, last: bigint>>"))).alias("spans"))
    alone = ~F.col("copied") & (F.size("spans") == 0)
    return rows.select("doc_id", "text_key").join(held, "text_key").select("doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), "n_words", n_covered(F.col("spans")).alias("n_repeated"), "spans")


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's class by shared passages and how many of its words repeat elsewhere."""
    return repeated_passages(spark.read.parquet(table_path(tables_dir, "documents")))
