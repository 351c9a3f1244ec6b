"""A stream's memory of the messages that it has read.

A message is named by its feed partition and offset, and offsets mostly come in order.  So
what has been read is remembered as ranges: a stretch of offsets without gaps takes a few
bytes however long it is, where a key per message would grow with the feed for ever.
Copies and messages that come weeks late are still told apart, as nothing is forgotten.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DateType, IntegralType, StructType, TimestampType

# Offsets that share a state row; a batch is dealt by these.
SPAN = 10_000


def pack_seen(seen: np.ndarray) -> bytes:
    """Where stretches of seen offsets begin and end, or a bit for each if that is shorter."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], seen, [False]]))).astype(np.int32).tobytes()
    bits = b"b" + np.packbits(seen).tobytes()
    return edges if len(edges) < len(bits) else bits


def unpack_seen(data: bytes, span: int = SPAN) -> np.ndarray:
    if data[:1] == b"b" and len(data) % 4:
        return np.unpackbits(np.frombuffer(data, np.uint8, offset=1), count=span).astype(bool)
    return np.searchsorted(np.frombuffer(data, np.int32), np.arange(span), side="right") % 2 == 1


def _new_rows(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    seen = unpack_seen(bytes(state.get[0])) if state.exists else np.zeros(SPAN, bool)
    for rows in frames:
        at = rows["msg_offset"].to_numpy() - key[1] * SPAN
        _, first = np.unique(at, return_index=True)
        new = np.sort(first[~seen[at[first]]])
        seen[at[new]] = True
        yield rows.iloc[new].drop(columns="_block")
    state.update((pack_seen(seen),))


def _as_numbers(schema: StructType) -> tuple[list[Column], list[Column]]:
    """Columns on the way to Python and back.  Whole numbers, dates and times that may be
    null travel as text, since pandas would turn them into floating-point numbers."""
    there, back = [], []
    for f in schema:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, TimestampType):
            there.append(F.unix_micros(c).cast("string").alias(f.name))
            back.append(F.timestamp_micros(c.cast("long")).alias(f.name))
        elif f.name not in ("feed_partition", "msg_offset") and (
                isinstance(f.dataType, DateType) or f.nullable and isinstance(f.dataType, IntegralType)):
            there.append(c.cast("string").alias(f.name))
            back.append(c.cast(f.dataType).alias(f.name))
        else:
            there.append(c)
            back.append(c)
    return there, back


def unseen_messages(stream: DataFrame) -> DataFrame:
    """The rows of ``stream`` whose message has not been read before, each once."""
    there, back = _as_numbers(stream.schema)
    rows = stream.select(*there, F.floor(F.col("msg_offset") / SPAN).cast("long").alias("_block"))
    return rows.groupBy("feed_partition", "_block").applyInPandasWithState(
        _new_rows, rows.drop("_block").schema, "seen binary", "append", GroupStateTimeout.NoTimeout).select(*back)
