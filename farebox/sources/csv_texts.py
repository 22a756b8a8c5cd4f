"""CSV files held as text, one whole file per row, split into records by Spark tasks.

A field that starts with a quote and ends with one before the next comma or line end is
enclosed: it may hold commas, line breaks and doubled quotes.  Any other field is taken as
it stands, quotes included, so a stray quote spoils no more than its own record.  Records end
with LF or CRLF; a byte order mark at the start of a file is skipped.

One file is one value of a row, which Spark limits to 2 GB, and its records leave the task in
batches, so memory follows the largest file and not the number of records.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_RECORDS = 4_096

_FIELD = re.compile(r'(?:"((?:[^"]++|"")*+)"(?=,|\r?(?:\n|\Z))\r?|([^,\n]*+))(,|\n|\Z)')


def records(text: str) -> Iterator[list[str]]:
    """The fields of each record; an empty text has one record with one empty field."""
    fields: list[str] = []
    for found in _FIELD.finditer(text, 1 if text.startswith("\ufeff") else 0):
        enclosed, plain, stop = found.groups()
        if enclosed is not None:
            fields.append(enclosed.replace('""', '"'))
        else:
            fields.append(plain if stop == "," else plain.removesuffix("\r"))
        if stop != ",":
            yield fields
            fields = []
            if found.end() == len(text):
                return


def _matched(text: str, columns: Sequence[str]) -> Iterator[tuple[int, list[str], list[str | None] | None, int]]:
    found = records(text)
    header = next(found)
    yield 1, header, None, 0
    if any(header.count(c) != 1 for c in columns):
        return
    places = [header.index(c) for c in columns]
    for number, fields in enumerate(found, 2):
        yield number, fields, [fields[p] if p < len(fields) else None for p in places], max(0, len(fields) - len(header))


def records_by_header(files: DataFrame, name: str, content: str, columns: Sequence[str]) -> DataFrame:
    """The records of CSV texts, with the fields of `columns` found by each file's header.

    Returns the file's name, `record` (the header is 1), `fields` as they stand in the file,
    `matched` (the text of each of `columns`; NULL where the record ends before it) and
    `surplus`, the number of fields beyond those the header names.  Of a file whose header
    lacks or repeats one of `columns` only the header is returned, with NULL for `matched`
    as in every header.  A NULL text counts as empty.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                file, found = batch[0][i], _matched(batch[1][i].as_py() or "", columns)
                while some := list(islice(found, BATCH_RECORDS)):
                    number, fields, matched, surplus = zip(*some)
                    texts = pa.list_(pa.string())
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(file, len(some)), pa.array(number, pa.int64()), pa.array(fields, texts), pa.array(matched, texts), pa.array(surplus, pa.int32())],
                        [name, "record", "fields", "matched", "surplus"],
                    )

    # Shipped by value, so executors need no copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return files.select(F.col(name).cast("string"), F.col(content).cast("string")).mapInArrow(
        split, f"`{name}` string, record long, fields array<string>, matched array<string>, surplus int"
    )
