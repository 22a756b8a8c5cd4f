"""Benchmark decontamination with a positional inverted index.

Each task indexes the documents it reads: for every word that the test items use, the
sorted list of positions where it stands.  An item's windows are looked up from their
rarest word on, intersecting the position lists after shifting each by the word's place in
the window.  The index is split by document, so a word that every document uses is no
hot spot, and no document is shuffled.

Test items travel to the tasks in blocks of about `BLOCK_BYTES` of text.  Any number of
blocks works: each adds its findings to those of the earlier ones in the same pass.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.texts import Texts, map_texts, slices, text_counts, words
from farebox.sources.tables import table_path

WINDOW = 13
BLOCK_BYTES = 16 << 20
NEAR_TERMS = 4
NEAR_WORDS = 26
CANDIDATES = 1 << 20

HITS = T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("last", T.LongType())]))
ITEMS = T.ArrayType(T.StringType())
FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("hits", HITS), T.StructField("items", ITEMS), T.StructField("near_items", ITEMS)])


@dataclass
class Windows:
    """Distinct windows of test items: `terms` index `vocabulary` and are -1 after a short window's end."""

    vocabulary: np.ndarray
    terms: np.ndarray
    items: list[list[str]]

    @staticmethod
    def of(items: Sequence[tuple[object, str | None]], width: int) -> Windows:
        found = words(Texts.of([text for _, text in items]))
        vocabulary, term = np.unique(found.hash, return_inverse=True)
        names: dict[tuple, set[str]] = {}
        cuts = np.searchsorted(found.text, np.arange(len(items) + 1))
        for i, (item, _) in enumerate(items):
            own = term[cuts[i] : cuts[i + 1]].tolist()
            for k in range(max(1, len(own) - width + 1) if own else 0):
                window = own[k : k + width]
                named = names.setdefault(tuple(window + [-1] * (width - len(window))), set())
                if item is not None:
                    named.add(str(item))
        return Windows(vocabulary, np.array(list(names), np.int64).reshape(-1, width), [sorted(x) for x in names.values()])


class Postings:
    """Position lists of some documents' words, for the words of a vocabulary."""

    def __init__(self, hashes: np.ndarray, text: np.ndarray, vocabulary: np.ndarray):
        self.text = text
        at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        place = np.flatnonzero(vocabulary[at] == hashes)
        term = at[place]
        order = np.argsort(term, kind="stable")
        self.place = place[order]
        self.count = np.bincount(term, minlength=len(vocabulary))
        self.first = np.cumsum(self.count) - self.count
        self.key = term[order] * len(text) + self.place

    def occurrences(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each position of each of the terms, and which of `terms` stands there."""
        count = self.count[terms]
        which = np.repeat(np.arange(len(terms)), count)
        within = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
        return self.place[self.first[terms][which] + within], which

    def between(self, terms: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each term stands somewhere from position `low` to `high`."""
        n = len(self.text)
        at = np.searchsorted(self.key, terms * n + np.maximum(low, 0))
        reached = self.key[np.minimum(at, len(self.key) - 1)]
        return (low < n) & (at < len(self.key)) & (reached <= terms * n + np.minimum(high, n - 1))


def find(index: Postings, windows: Windows, by_rarity: np.ndarray, near_terms: int, near_words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yields (first word, window) of exact matches and (text, window) of nearby ones.

    `by_rarity` holds each window's places, that of its rarest word first.  A nearby match
    has the window's `near_terms` rarest words, in any order, within `near_words` words of
    the rarest one.
    """
    if not len(index.key) or not len(windows.terms):
        return
    length = (windows.terms >= 0).sum(axis=1)
    rarest = windows.terms[np.arange(len(length)), by_rarity[:, 0]]
    steps = np.cumsum(index.count[rarest]) // CANDIDATES
    for step in np.unique(steps[index.count[rarest] > 0]):
        chosen = np.flatnonzero((steps == step) & (index.count[rarest] > 0))
        place, which = index.occurrences(rarest[chosen])
        which = chosen[which]
        start, exact = place - by_rarity[which, 0], which
        inside = (start >= 0) & (start + length[exact] <= len(index.text))
        start, exact = start[inside], exact[inside]
        same = index.text[start] == index.text[start + length[exact] - 1]
        start, exact = start[same], exact[same]
        close, near = place, which
        for k in range(1, windows.terms.shape[1]):
            offset = by_rarity[exact, k]
            term = windows.terms[exact, offset]
            kept = (term < 0) | index.between(term, start + offset, start + offset)
            start, exact = start[kept], exact[kept]
            if k < near_terms:
                term = windows.terms[near, by_rarity[near, k]]
                low = np.maximum(close - near_words, np.searchsorted(index.text, index.text[close]))
                high = np.minimum(close + near_words, np.searchsorted(index.text, index.text[close], side="right") - 1)
                kept = (term < 0) | index.between(term, low, high)
                close, near = close[kept], near[kept]
        yield start, exact, index.text[close], near


def _matches(texts: Texts, windows: Windows, by_rarity: np.ndarray, near_terms: int, near_words: int) -> list:
    """The values of FOUND for some whole texts."""
    found, n = words(texts), len(texts)
    covered = np.zeros(len(found) + 1, np.int64)
    exact, near = [np.zeros((0, 2), np.int64)], [np.zeros((0, 2), np.int64)]
    if len(found) and len(windows.vocabulary):
        length = (windows.terms >= 0).sum(axis=1)
        for start, window, text, close in find(Postings(found.hash, found.text, windows.vocabulary), windows, by_rarity, near_terms, near_words):
            np.add.at(covered, start, 1)
            np.add.at(covered, start + length[window], -1)
            exact.append(np.unique(np.stack([found.text[start], window], axis=1), axis=0))
            near.append(np.unique(np.stack([text, close], axis=1), axis=0))
    named = [_names(np.concatenate(pairs), windows, n) for pairs in (exact, near)]
    return [text_counts(found.text, n), _spans(np.cumsum(covered[:-1]) > 0, found.text, n), *named]


def _names(pairs: np.ndarray, windows: Windows, texts: int) -> list[list[str]]:
    """Per text, the items of its (text, window) pairs."""
    named: list[set[str]] = [set() for _ in range(texts)]
    for text, window in pairs.tolist():
        named[text].update(windows.items[window])
    return [sorted(x) for x in named]


def _spans(covered: np.ndarray, text: np.ndarray, texts: int) -> list[list[dict[str, int]]]:
    """Per text, the runs of covered words, counted from the text's first word."""
    spans: list[list[dict[str, int]]] = [[] for _ in range(texts)]
    place = np.flatnonzero(covered)
    if len(place):
        new = np.r_[True, (place[1:] != place[:-1] + 1) | (text[place[1:]] != text[place[:-1]])]
        first, last = place[new], place[np.r_[new[1:], True]]
        own = np.searchsorted(text, text[first])
        for i, a, b in zip(text[first].tolist(), (first - own).tolist(), (last - own).tolist(), strict=True):
            spans[i].append({"first": a, "last": b})
    return spans


def term_counts(docs: DataFrame, text: str, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of the vocabulary stands in all documents."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                found = words(Texts.of(part["text"]))
                if len(vocabulary) and len(found):
                    total += Postings(found.hash, found.text, vocabulary).count
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "n"])

    counted = docs.select(F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(counts, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    total = np.zeros(len(vocabulary), np.int64)
    for row in counted.collect():  # one row for each word of one block of test items at most
        total[row["term"]] = row["n"]
    return total


def find_test_items(
    docs: DataFrame,
    items: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
    near_terms: int = NEAR_TERMS,
    near_words: int = NEAR_WORDS,
) -> DataFrame:
    """Where test items occur in documents.

    Returns `document` (a struct of the columns `keep`), `n_words`, `hits` (runs of words
    inside exact occurrences of `window` consecutive item words; an item with fewer words
    counts whole), `items` (ids of the items with such occurrences) and `near_items` (ids
    of the items with a window whose rarest words stand close together in any order).

    Null texts have no words and null ids no name; repeated items count once; without
    items nothing is hit.
    """
    spark = docs.sparkSession
    asked = items.select(F.col(f"`{item_id}`").cast("string").alias("item"), F.col(f"`{item_text}`").cast("string").alias("text")).where(F.col("text").isNotNull())
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document"), F.col(f"`{text}`").alias("text"))
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        windows = Windows.of([tuple(row) for row in part.collect()], window)  # about block_bytes of text
        frequency = np.r_[term_counts(docs, text, windows.vocabulary), np.iinfo(np.int64).max]
        order = np.argsort(frequency[windows.terms], axis=1, kind="stable")
        sent = spark.sparkContext.broadcast((windows.vocabulary, windows.terms, windows.items, order))
        held = [c for c in found.columns if c != "text" or block < blocks - 1]
        added = map_texts(found, "text", held, FOUND, lambda texts, sent=sent: _matches(texts, Windows(*sent.value[:3]), sent.value[3], near_terms, near_words))
        found = added.select(
            *[F.col("document")[c].alias(c) for c in held if c not in ("hits", "items", "near_items", "n_words")],
            "n_words",
            *[(F.concat(F.col("document")[c], c) if block else F.col(c)).alias(c) for c in ("hits", "items", "near_items")],
        )
    return found.select("document", "n_words", "hits", *[F.array_sort(F.array_distinct(c)).alias(c) for c in ("items", "near_items")])


def n_covered(hits: Column) -> Column:
    """Number of words inside runs of words, which may overlap."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("last"))
    return F.aggregate(
        F.array_sort(hits),
        start,
        lambda done, run: F.struct(
            (done["n"] + F.greatest(F.lit(0), run["last"] - F.greatest(run["first"] - 1, done["last"]))).alias("n"), F.greatest(done["last"], run["last"]).alias("last")
        ),
        lambda done: done["n"],
    )


def judged(found: DataFrame) -> DataFrame:
    """Adds `n_hit` and `contaminated`: a twentieth of a document's words or more are test words."""
    return found.withColumn("n_hit", n_covered(F.col("hits"))).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def decontaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents, all columns kept, without those that hold test items to a twentieth or more."""
    return judged(find_test_items(docs, items, keep=docs.columns)).where(~F.col("contaminated")).select("document.*")


def run_benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words, test words, test items (count and digest) and verdict."""
    docs, items = (spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark"))
    return judged(find_test_items(docs, items)).select(
        "document.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_items").cast("long").alias("n_near_items"),
    )
