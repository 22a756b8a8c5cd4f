"""What the streaming jobs remember of each booking, kept in Spark's own state store.

Each function here is given to ``applyInPandasWithState``: it gets the new rows of a block of
bookings and what is remembered of them, and returns what changed.  A block is a short range of
IDs, so that calls are few, and its bookings are kept compressed, as their forms and routes are
much alike.  Rows are thinned out before they are shuffled: of each task's batch only one row
per booking and value goes on, so a booking that is saved without end sends no more than any
other.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from farebox.operators.eav import BOOKING_ATTRIBUTES

_L, _S = T.LongType(), T.StringType()


def thinned(rows: DataFrame, keys: list[str], value: str, keep: str) -> DataFrame:
    """One row per ``keys`` and Arrow batch, with its least or greatest (``keep``: min or max) ``value``."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.Table.from_batches([batch]).group_by(keys).aggregate([(value, keep)])
            yield from found.rename_columns([*keys, value]).to_batches()

    rows = rows.select(*keys, value)
    return rows.mapInArrow(reduce, rows.schema)


def _text(value) -> str | None:
    """A text cell; missing ones come as None or NaN."""
    return value if isinstance(value, str) else None


# IDs in a block.  Changing it makes existing checkpoints unreadable.
BLOCK = 2_048
REMEMBERED_BLOCK = "bookings binary"


def _in_blocks(rows: DataFrame, booking: str):
    return rows.withColumn("block", F.floor(F.col(booking) / BLOCK)).groupBy("block")


def _rows(frames: Iterator[pd.DataFrame], booking: str, columns: list[str]) -> Iterator[tuple]:
    """The booking's ID and these columns of every row."""
    for frame in frames:
        ids = frame[booking].tolist()
        if frame[booking].dtype.kind != "i":  # Some are missing, which makes the others floats.
            ids = [None if pd.isna(i) else int(i) for i in ids]
        yield from zip(ids, *[frame[c].tolist() for c in columns], strict=True)


def _recall(state: GroupState) -> dict[int | None, tuple]:
    """What is remembered of each booking of the block."""
    if not state.exists:
        return {}
    held = pa.ipc.open_stream(pa.py_buffer(bytes(state.get[0]))).read_all()
    ids, *values = [c.to_numpy().tolist() if pa.types.is_string(c.type) else c.to_pylist() for c in held.columns]
    return dict(zip(ids, zip(*values, strict=True), strict=True))


def _remember(state: GroupState, bookings: dict[int | None, tuple], kinds: list[pa.DataType]) -> None:
    columns = [list(bookings), *zip(*bookings.values(), strict=True)]
    held = pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, [pa.int64(), *kinds], strict=True)], [str(i) for i in range(len(columns))])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, held.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_batch(held)
    state.update((sink.getvalue().to_pybytes(),))


# ---- status changes ----------------------------------------------------------------------

STATUS_CHANGE = T.StructType([T.StructField("post_id", _L), T.StructField("meta_id", _L), T.StructField("previous", _S), T.StructField("status", _S)])


def _raised(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    current, changes = _recall(state), []
    for post, meta_id, status in sorted(_rows(frames, "post_id", ["meta_id", "status"]), key=lambda row: row[1]):
        (before,) = current.get(post, (None,))
        if before is None or status > before:
            changes.append((post, meta_id, before, status))
            current[post] = (status,)
    if changes:
        _remember(state, current, [pa.string()])
        yield pd.DataFrame(changes, columns=STATUS_CHANGE.names)


def status_changes(rows: DataFrame) -> DataFrame:
    """The rows (post_id, meta_id, status) that raise a post's status, the greatest text so far.

    Rows arrive in meta_id order from batch to batch; within a batch any order will do.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    firsts = thinned(rows, ["post_id", "status"], "meta_id", "min")
    return _in_blocks(firsts, "post_id").applyInPandasWithState(_raised, STATUS_CHANGE, REMEMBERED_BLOCK, "append", GroupStateTimeout.NoTimeout)


# ---- bookings ----------------------------------------------------------------------------

HEADER = ["post_date", "post_type", "post_status"]
REMEMBERED = [*HEADER, *BOOKING_ATTRIBUTES]
BOOKING_CHANGE = T.StructType([T.StructField("ID", _L), T.StructField("version", _L), T.StructField("change", _L), *[T.StructField(c, _S) for c in REMEMBERED]])


def _changed(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    bookings, touched, last_saved = _recall(state), {}, {}
    place = {c: i for i, c in enumerate(REMEMBERED)}
    for booking, attribute, text, saved, *header in _rows(frames, "ID", ["attribute", "text", "saved", *HEADER]):
        if booking not in touched:
            touched[booking] = list(bookings[booking][1:]) if booking in bookings else [None] * len(REMEMBERED)
        new = touched[booking]
        if not isinstance(attribute, str):  # A header: of several in one batch the one saved last counts.
            if (_text(saved) or "") >= last_saved.get(booking, ""):
                last_saved[booking] = _text(saved) or ""
                new[:len(HEADER)] = map(_text, header)
        elif isinstance(text, str) and ((held := new[place[attribute]]) is None or text > held):
            new[place[attribute]] = text
    changes = []
    for booking, new in touched.items():
        version, *old = bookings.get(booking, (0, *[None] * len(REMEMBERED)))
        if new != old:
            if version:
                changes.append((booking, version + 1, -1, *old))
            changes.append((booking, version + 1, 1, *new))
            bookings[booking] = (version + 1, *new)
    if changes:
        _remember(state, bookings, [pa.int64(), *[pa.string()] * len(REMEMBERED)])
        yield pd.DataFrame(changes, columns=BOOKING_CHANGE.names)


def booking_changes(events: DataFrame) -> DataFrame:
    """Each booking that changed: its header and attributes as they were (change -1) and as they are (1).

    ``events`` has a header or one attribute per row: ID, attribute (NULL for a header) and
    its text, the time a header was ``saved``, and the header's columns, times as text.  An
    attribute keeps its greatest text; a later header replaces the one before.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return _in_blocks(events, "ID").applyInPandasWithState(_changed, BOOKING_CHANGE, REMEMBERED_BLOCK, "append", GroupStateTimeout.NoTimeout)
