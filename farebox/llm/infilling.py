"""Texts rearranged for training on infilling: the middle is to be written after its surroundings.

A text of n units (runs of ASCII letters, and every other character alone) is cut at two
places drawn from a hash of its key.  To count units and find the cuts, a rolling hash splits
texts where their content says so, so passages that several texts share give equal chunks.
A task keeps what it learned of each chunk under the chunk's whole content: its units and
characters, and whether it starts and ends inside a run of letters.  These summaries are
combined to find the chunk of each cut, and only that chunk is read again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.texts import Texts
from farebox.sources.tables import table_path

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

# Each chunk ends where the hash of its last `WINDOW` bytes has `CHUNK_BITS` leading zeros: after 1,024 bytes on average.
WINDOW = 16
CHUNK_BITS = 10
MEMO_BYTES = 32 << 20
SLICE_BYTES = 4 << 20

_BYTE = np.arange(256)
_LETTER = ((_BYTE | 32) >= ord("a")) & ((_BYTE | 32) <= ord("z")) & (_BYTE < 128)
# The first byte of a character; all others start with the bits 10.
_FIRST = (_BYTE & 0xC0) != 0x80
_SPREAD = np.random.default_rng(12).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Where the rolling hash ends a chunk; never inside a character."""
    rolled, width, factor = _SPREAD[data], 1, 0x9E3779B1
    while width < WINDOW:
        rolled[width:] += rolled[:-width] * np.uint32(factor)
        width, factor = 2 * width, factor * factor % (1 << 32)
    ends = np.flatnonzero(rolled < 1 << (32 - CHUNK_BITS)) + 1
    return ends[_FIRST[data[np.minimum(ends, len(data) - 1)]]]


def unit_starts(data: np.ndarray, in_letters: bool) -> np.ndarray:
    """Where units start in `data`, which follows a letter if `in_letters`."""
    letter = _LETTER[data]
    starts = _FIRST[data]
    starts[1:] &= ~(letter[1:] & letter[:-1])
    starts[:1] &= ~(letter[:1] & in_letters)
    return np.flatnonzero(starts)


class ChunkMemo:
    """Units, characters, first and last byte's being a letter of each chunk seen before.

    It starts anew when its chunks hold `most` bytes.
    """

    def __init__(self, most: int = MEMO_BYTES):
        self.most, self.held, self.known = most, 0, {}

    def summary(self, chunk: bytes) -> tuple[int, int, bool, bool]:
        found = self.known.get(chunk)
        if found is None:
            data = np.frombuffer(chunk, np.uint8)
            found = len(unit_starts(data, False)), int(_FIRST[data].sum()), bool(_LETTER[data[0]]), bool(_LETTER[data[-1]])
            if self.held > self.most:
                self.held, self.known = 0, {}
            self.held += len(chunk)
            self.known[chunk] = found
        return found


def cut_texts(texts: Texts, first: np.ndarray, second: np.ndarray, memo: ChunkMemo) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Units of each text, and the characters before and between its cuts.

    Of n units, `first` % (n + 1) and `second` % (n + 1) stand before the two cuts.
    """
    data, offsets = texts.data, texts.offsets
    cuts = np.union1d(offsets, chunk_ends(data)) if len(data) else offsets[:1]
    whole = data.tobytes()
    seen = np.array([memo.summary(whole[a:b]) for a, b in zip(cuts.tolist(), cuts[1:].tolist())], np.int64).reshape(-1, 4)
    units, characters, starts_in_letters, ends_in_letters = seen.T
    goes_on = np.zeros(len(seen), bool)  # Whether a chunk starts inside a unit of the chunk before.
    goes_on[1:] = (starts_in_letters[1:] & ends_in_letters[:-1]) > 0
    goes_on[np.searchsorted(cuts, offsets[:-1][np.diff(offsets) > 0])] = False
    units_before, characters_before = np.r_[0, np.cumsum(units - goes_on)], np.r_[0, np.cumsum(characters)]
    edge = np.searchsorted(cuts, offsets)
    n = np.diff(units_before[edge])

    def characters_until(wanted: np.ndarray) -> np.ndarray:
        """Characters of each text before its unit number `wanted`, or all of them."""
        unit = units_before[edge[:-1]] + wanted
        chunk = np.searchsorted(units_before, unit, side="right") - 1
        at = characters_before[edge[1:]]
        for i in np.flatnonzero(wanted < n).tolist():
            c = chunk[i]
            part = data[cuts[c] : cuts[c + 1]]
            start = unit_starts(part, goes_on[c])[unit[i] - units_before[c]]
            at[i] = characters_before[c] + _FIRST[part[:start]].sum()
        return at - characters_before[edge[:-1]]

    one, other = first % (n + 1), second % (n + 1)
    before, until = characters_until(np.minimum(one, other)), characters_until(np.maximum(one, other))
    return n, before, until - before


def _cut_batches(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    memo = ChunkMemo()
    for strings, first, second in batches:
        texts, made, at = Texts.of(strings), [], 0
        while at < len(texts):
            end = max(at + 1, int(np.searchsorted(texts.offsets, texts.offsets[at] + SLICE_BYTES, side="right")) - 1)
            some = Texts.of(strings.slice(at, end - at))
            made.append(cut_texts(some, *(h.slice(at, end - at).to_numpy() for h in (first, second)), memo))
            at = end
        columns = [pa.array(np.concatenate(c)) for c in zip(*made, strict=True)] if made else [pa.array([], pa.int64())] * 3
        yield pa.StructArray.from_arrays(columns, ["n", "before", "between"])


def for_infilling(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), key: str = "doc_id", text: str = "text", seed: int = 1,
    plain_percent: int = PLAIN_PERCENT, suffix_first_percent: int = SUFFIX_FIRST_PERCENT,
) -> DataFrame:
    """Returns `document` (a struct of the columns `keep`), `n`, `form`, `prefix_chars`, `middle_chars` and `output`.

    The form `psm` shows prefix, suffix and middle in that order, `spm` the suffix first,
    and `plain` leaves the text as it is, without cuts: so do empty texts and those that
    hold a mark already.  Null texts count as empty.  Rows of equal key and text get equal
    outputs; a null key counts as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(f"`{key}`").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    whole = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    given = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document"), whole.alias("text"), *draws)
    cut = F.arrow_udf(_cut_batches, "n long, before long, between long")
    made = given.withColumn("cut", cut("text", "draw0", "draw1"))
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("text") == "") | marked | (F.col("draw2") % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(F.col("draw3") % 100 < suffix_first_percent, "spm").otherwise("psm")
    before, between = F.col("cut.before").cast("int"), F.col("cut.between").cast("int")
    prefix, middle = F.substring("text", F.lit(1), before), F.substring("text", before + 1, between)
    suffix = F.substring("text", before + between + 1, F.length("text"))
    output = (
        F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.col("text"))
    )
    is_cut = F.col("form") != "plain"
    return made.withColumn("form", form).select(
        "document", "cut.n", "form", F.when(is_cut, F.col("cut.before")).alias("prefix_chars"), F.when(is_cut, F.col("cut.between")).alias("middle_chars"), output.alias("output")
    )


def restored(output: Column, form: Column) -> Column:
    """The text that `for_infilling` rearranged; its parts hold no marks, so each mark stands in its output once."""
    after = lambda mark: F.substring_index(output, mark, -1)
    until = lambda part, mark: F.substring_index(part, mark, 1)
    return (
        F.when(form == "psm", F.concat(until(after(PREFIX), SUFFIX), after(MIDDLE), until(after(SUFFIX), MIDDLE)))
        .when(form == "spm", F.concat(until(after(PREFIX), MIDDLE), after(MIDDLE), until(after(SUFFIX), PREFIX)))
        .otherwise(output)
    )


def run_infilling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Form, cuts and digests of each document's rearranged text, and of the text restored from it."""
    made = for_infilling(spark.read.parquet(table_path(tables_dir, "documents")))
    return made.select(
        "document.doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
