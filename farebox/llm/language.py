"""Language identification by cross-parsing entropy.

For each language, a suffix automaton holds every substring of some labelled text.  A
document is cut greedily into the longest phrases that stand somewhere in that text; the
fewer phrases, the closer the language.  A phrase costs log2 of the labelled text's
length, so languages with more labelled text have no advantage.

The labelled text is bounded by rows: each language learns from `TRAINING_ROWS` documents of
up to `TRAINING_BYTES`, or from its shortest one if all are longer.  All texts are read
whole, to learn from them and to predict their language.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.automata import COUNT_BITS, walk
from farebox.llm.texts import Texts, map_texts
from farebox.sources.tables import table_path

TRAINING_ROWS = 24
TRAINING_BYTES = 4_096
# Phrases end at multiples of this many symbols, so that long texts are read in parallel.
BLOCK = 2_048
UNKNOWN = "und"

_LETTERS = np.zeros(256, bool)
_LETTERS[ord("a") : ord("z") + 1] = _LETTERS[128:] = True


def symbols(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes with each run of others than letters as one space, and the texts' offsets."""
    low = Texts.of(pc.utf8_lower(texts.strings))
    data = np.where(_LETTERS[low.data], low.data, np.uint8(32))
    kept = data != 32
    kept[1:] |= data[:-1] != 32
    return data[kept], np.r_[0, np.cumsum(kept)][low.offsets]


@dataclass
class Model:
    """Languages, each with its automaton's table and the cost of a phrase in bits."""

    languages: list[str]
    tables: list[np.ndarray]
    costs: list[float]
    symbol: np.ndarray

    @staticmethod
    def learned(texts: dict[str, bytes]) -> Model:
        used = sorted(set().union(*texts.values()))
        symbol = np.zeros(256, np.int64)  # 0: stands in no labelled text
        symbol[used] = np.arange(1, len(used) + 1)
        names = sorted(name for name, text in texts.items() if text.strip())
        return Model(names, [suffix_automaton(symbol[np.frombuffer(texts[n], np.uint8)].tolist(), len(used) + 1) for n in names], [float(np.log2(len(texts[n]) + 1)) for n in names], symbol)


def suffix_automaton(text: Sequence[int], width: int) -> np.ndarray:
    """The table of an automaton that counts greedy longest phrases of `text`.

    Where a state has no way on, the phrase ends and the next begins with that symbol.
    """
    ways: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new, p = len(ways), last
        ways.append({})
        link.append(0)
        length.append(length[last] + 1)
        while p >= 0 and c not in ways[p]:
            ways[p][c] = new
            p = link[p]
        if p >= 0:
            q = ways[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                copy = len(ways)
                ways.append(dict(ways[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and ways[p].get(c) == q:
                    ways[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    # Each symbol opens a phrase or goes on with one; an opened phrase counts at once.
    table = np.zeros((len(ways), width), np.int64)
    table[:] = 1
    for c, state in ways[0].items():
        table[:, c] = (state * width << COUNT_BITS) | 1
    for state, way in enumerate(ways):
        for c, there in way.items() if state else ():
            table[state, c] = there * width << COUNT_BITS
    return table.ravel().astype(np.int32 if table.max() < 1 << 31 else np.int64)


def _predicted(texts: Texts, model: Model) -> list:
    data, offsets = symbols(texts)
    read = model.symbol[data]
    blocks = -(-np.diff(offsets) // BLOCK)
    text = np.repeat(np.arange(len(texts)), blocks)
    start = offsets[text] + (np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * BLOCK
    end = np.minimum(start + BLOCK, offsets[text + 1])
    lettered = pc.match_substring_regex(texts.strings, r"\p{L}").to_numpy(zero_copy_only=False)
    if not model.languages:
        return [[UNKNOWN] * len(texts), np.zeros(len(texts))]
    bits = np.stack([cost * np.bincount(text, walk(table, read, start, end)[0], len(texts)) for table, cost in zip(model.tables, model.costs, strict=True)])
    best = np.argmin(bits, axis=0)
    ordered = np.sort(bits, axis=0)
    margin = 1 - ordered[0] / np.maximum(ordered[1], 1) if len(bits) > 1 else np.ones(len(texts))
    return [[model.languages[b] if known else UNKNOWN for b, known in zip(best.tolist(), lettered.tolist(), strict=True)], np.where(lettered, margin, 0.0)]


def learn(docs: DataFrame, usable: Column, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> Model:
    """A model of the documents that are `usable` and have a language; null texts teach nothing.

    Documents are taken in the order of a hash of their id.  Texts that are null or empty,
    and documents without an id, don't take the place of others.
    """
    size = F.octet_length(F.col(text))
    labelled = docs.where(usable).select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(text).alias("text"), size.alias("size"))
    labelled = labelled.where("lang is not null and doc_id is not null and size > 0")
    beyond = F.when(F.col("size") > TRAINING_BYTES, F.col("size")).otherwise(0)
    in_order = Window.partitionBy("lang").orderBy("beyond", F.xxhash64("doc_id"), "doc_id")
    ranked = labelled.select("doc_id", "lang", beyond.alias("beyond")).withColumn("n", F.row_number().over(in_order)).where(F.col("n") <= TRAINING_ROWS)
    chosen = [row.doc_id for row in ranked.where("beyond = 0 or n = 1").select("doc_id").collect()]
    read: dict[str, bytes] = {}
    for row in sorted(labelled.where(F.col("doc_id").isin(chosen)).select("lang", "doc_id", "text").collect()):
        read[row.lang] = read.get(row.lang, b"") + symbols(Texts.of([row.text]))[0].tobytes()
    return Model.learned(read)


PREDICTED = T.StructType([T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])


def predict(docs: DataFrame, model: Model, keep: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """Returns `document` (a struct of the columns `keep`), `lang_pred` and `score`.

    A null text or one without letters is `und` with score 0.  The score is the share of
    bits that the best language saves against the second best; ties go to the first by name.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model.languages, model.tables, model.costs, model.symbol))
    return map_texts(docs, text, keep, PREDICTED, lambda texts: _predicted(texts, Model(*sent.value)))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of their id, never teaches the model."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def of_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, all columns kept."""
    return predict(docs, learn(docs, ~is_held_out()), keep=docs.columns).where(F.col("lang_pred") != UNKNOWN).select("document.*")


def run_language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each document; held-out ones measure the accuracy."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    found = predict(docs, learn(docs, ~is_held_out()))
    return found.select("document.doc_id", F.coalesce(is_held_out("document.doc_id"), F.lit(False)).alias("held_out"), "lang_pred", "score")
