"""Whole texts as NumPy arrays inside Spark tasks.

The operators of this package read texts through `map_texts`: Spark deals out the rows,
and each task works on slices of a few megabytes, so memory stays bounded however many
rows a partition holds.  A slice holds one text at least, so its size is bounded by the
longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 4 << 20

_BYTES = np.arange(256)
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
# A-Z as a-z, every other byte as it is.
LOWER = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
# Words are runs of ASCII letters, ASCII digits and any character beyond ASCII.
IN_WORD = _UPPER | np.isin(_BYTES, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyz", np.uint8)) | (_BYTES >= 128)


@dataclass
class Texts:
    """The UTF-8 bytes of several texts end to end; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray
    strings: pa.Array

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> str:
        return self.data[self.offsets[i] : self.offsets[i + 1]].tobytes().decode()

    @staticmethod
    def of(strings: pa.Array | Sequence[str | None]) -> Texts:
        """Nulls count as empty texts."""
        strings = (strings if isinstance(strings, pa.Array) else pa.array(strings, pa.large_string())).fill_null("").cast(pa.large_string())
        _, ends, data = strings.buffers()
        offsets = np.frombuffer(ends, np.int64)[strings.offset : strings.offset + len(strings) + 1] if len(strings) else np.zeros(1, np.int64)
        held = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
        return Texts(held, offsets - offsets[0], strings)


def slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts hold about `most` bytes at most, or a single text."""
    offsets = Texts.of(batch[column]).offsets
    at = 0
    while at < len(batch):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def map_texts(docs: DataFrame, text: str, keep: Sequence[str], added: StructType, compute: Callable[[Texts], list], most: int = SLICE_BYTES) -> DataFrame:
    """One row per document: `document`, a struct of its columns `keep`, then the columns `added`.

    `compute` gets some whole texts, of `most` bytes or so, and returns one array or list per added column.  The
    struct keeps a document's own columns apart from added ones of the same name.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("document"), F.col(f"`{text}`").cast("string").alias("text"))
    schema = StructType([packed.schema["document"], *added])

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(field.dataType) for field in added]
        for batch in batches:
            for part in slices(batch, "text", most):
                made = [pa.array(values, kind) for values, kind in zip(compute(Texts.of(part["text"])), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part["document"], *made], schema.names)

    return packed.mapInArrow(rows, schema)


@dataclass
class Words:
    """Words in order: byte range, text they stand in, and a 64-bit hash of the lower-cased word."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray

    def __len__(self) -> int:
        return len(self.start)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that each bit depends on all bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


# An odd number, so that it has an inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range of `data`."""
    power, inverse = np.full((2, len(data) + 1), 1, np.uint64)
    power[1:], inverse[1:] = _BASE, pow(_BASE, -1, 1 << 64)
    np.multiply.accumulate(power, out=power)
    np.multiply.accumulate(inverse, out=inverse)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1], out=sums[1:])
    return mixed((sums[end] - sums[start]) * inverse[start] + (end - start).astype(np.uint64))


def words(texts: Texts) -> Words:
    """Every word of every text; words never cross texts."""
    inside = IN_WORD[texts.data]
    edge = np.zeros(len(inside) + 1, bool)
    edge[0] = edge[-1] = True
    edge[texts.offsets] = True
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    start = np.flatnonzero(inside & (edge[:-1] | ~before))
    end = np.flatnonzero(inside & (edge[1:] | ~after)) + 1
    text = np.searchsorted(texts.offsets, start, side="right") - 1
    return Words(start, end, text, range_hashes(LOWER[texts.data], start, end))


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of `width` consecutive words of one text, and the index of each one's first word.

    A text with fewer words, but some, has one shingle of all its words.
    """
    n = len(found)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(np.r_[True, found.text[1:] != found.text[:-1]])
    last = np.repeat(np.r_[first[1:], n], np.diff(np.r_[first, n]))
    at = np.arange(n)
    length = np.minimum(width, last - at)
    starts = np.zeros(n, bool)
    starts[first] = True
    at = at[(length == width) | starts]
    length = length[at]
    total = length.astype(np.uint64)
    for k in range(width):
        total = mixed(total * np.uint64(_BASE) + np.where(k < length, found.hash[np.minimum(at + k, n - 1)], np.uint64(0)))
    return total, at


def text_counts(which: np.ndarray, texts: int) -> np.ndarray:
    """How often each text index occurs."""
    return np.bincount(which, minlength=texts).astype(np.int64)


def grouped(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Consecutive rows of equal `key`, as one table each; the rows must come sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[key].to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        if held and held[-1][key][-1].as_py() != values[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts, cuts[1:]):
            held.append(batch.slice(a, b - a))
            if b < len(values):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def chunks(batches: Iterable[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Tables of whole groups of equal `key`, about `rows` rows each; the rows must come sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            table = pa.Table.from_batches(held)
            values = table[key].to_numpy()
            cut = int(np.searchsorted(values, values[-1]))  # the last group may go on
            if cut:
                yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)
