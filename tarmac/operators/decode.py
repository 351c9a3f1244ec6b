"""Decode feed messages into typed flights, and set aside the ones that
cannot be decoded.

A record is comma-separated text with no quoting, read by 0-based position:
1 flight date, 2 flight number, 3 origin, 4 destination, 6 carrier,
8 arrival delay, 10 departure time (``hhmm``), 11 departure delay and
13 day of week.  Other positions are never read.  A message is

* ``null``   -- its value is null (quarantined),
* ``header`` -- trimmed field 3 is ``Origin`` or trimmed field 6 is
  ``Carrier``; header lines appear anywhere in a feed and are dropped,
* ``short``  -- fewer than 14 fields (quarantined),
* ``flight`` -- everything else, however odd its values.

Fields are cut out of the line one by one, so a job decodes only the
fields it reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import digits_or_zero, iso_date_strict, strip_ascii
from tarmac.operators.seen import unseen_messages

MESSAGE_KEY = ["feed_partition", "msg_offset"]
MIN_FIELDS = 14

FLIGHT_COLUMNS = ["feed_partition", "msg_offset", "flight_date", "flightno",
                  "origin", "dest", "carrier", "arr_delay", "dep_time",
                  "dep_delay", "dow"]


def field(value: Column, position: int) -> Column:
    """Field ``position`` (0-based) of a comma-separated line.

    Two ``substring_index`` calls cut the field out of the UTF-8 bytes
    without building an array of every field.  A job reads only the fields
    it uses, and filters that Catalyst pushes below the decode re-evaluate
    just those cheap cuts.  Callers make sure the line has the field.
    """
    return F.substring_index(F.substring_index(value, ",", position + 1), ",", -1)


def message_kind(value: Column) -> Column:
    """``null``, ``header``, ``short`` or ``flight`` for a raw line.

    Neither test splits the line: the field count compares the line with
    its cut before the 13th comma, and the precise header test runs only on
    the rare lines that contain ``Origin`` or ``Carrier`` at all.
    """
    def has_fields(n: int) -> Column:
        # n fields need n - 1 commas: cutting before the (n-1)-th comma
        # leaves a shorter string only when that comma exists.
        return F.octet_length(F.substring_index(value, ",", n - 1)) < F.octet_length(value)

    maybe_header = value.contains("Origin") | value.contains("Carrier")
    is_header = ((has_fields(4) & (strip_ascii(field(value, 3)) == F.lit("Origin")))
                 | (has_fields(7) & (strip_ascii(field(value, 6)) == F.lit("Carrier"))))
    return (F.when(value.isNull(), F.lit("null"))
            .when(maybe_header & is_header, F.lit("header"))
            .when(~has_fields(MIN_FIELDS), F.lit("short"))
            .otherwise(F.lit("flight")))


def classify_messages(feed: DataFrame) -> DataFrame:
    """Add ``kind`` (see :func:`message_kind`)."""
    return feed.withColumn("kind", message_kind(F.col("value")))


def typed_fields(value: Column, parts: Column | None = None) -> list[Column]:
    """Typed flight columns decoded from a line of at least 14 fields.

    With ``parts`` (the line already split on commas) fields are array
    lookups: cheaper when every field is decoded, as ingestion does.
    """
    def raw(position: int) -> Column:
        return field(value, position) if parts is None else F.get(parts, position)

    def code(position: int) -> Column:
        # Never null on a valid line; saying so keeps Catalyst from adding
        # not-null filters that would decode the field once more per row.
        return F.coalesce(strip_ascii(raw(position)), F.lit(""))

    return [
        iso_date_strict(raw(1)).alias("flight_date"),
        digits_or_zero(raw(2)).alias("flightno"),
        code(3).alias("origin"),
        code(4).alias("dest"),
        code(6).alias("carrier"),
        digits_or_zero(raw(8)).alias("arr_delay"),
        digits_or_zero(raw(10)).alias("dep_time"),
        digits_or_zero(raw(11)).alias("dep_delay"),
        digits_or_zero(raw(13)).alias("dow"),
    ]


def decode_all_fields(feed: DataFrame) -> DataFrame:
    """Every typed field of the valid messages, copies included; the line is
    split once.  Suits ingestion, which keeps every field."""
    classified = classify_messages(feed).where(F.col("kind") == "flight")
    parts = classified.select(*MESSAGE_KEY, "value",
                              F.split(F.col("value"), ",", -1).alias("_parts"))
    return parts.select(*MESSAGE_KEY, *typed_fields(F.col("value"), F.col("_parts")))


def decode_flights(feed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed flights of the valid messages, copies of a message included, with the columns
    of the feed named by ``keep``.

    Copies of one message are identical rows, so filters and semi-joins may
    run before :func:`unique_messages` without changing any result; running
    them first keeps the de-duplication shuffle small.
    """
    classified = classify_messages(feed).where(F.col("kind") == "flight")
    return classified.select(*[F.col(c) for c in (*MESSAGE_KEY, *keep)],
                             *typed_fields(F.col("value")))


def unique_messages(df: DataFrame) -> DataFrame:
    """Keep one row per message ``(feed_partition, msg_offset)``.

    Copies of a message are identical rows, so a batch drops them with a
    plain ``distinct`` -- a hash aggregate on the row, with a map-side
    step -- rather than a keyed ``first()`` that falls back to sorting.  A
    stream remembers what it has read as ranges of offsets (:mod:`tarmac.operators.seen`):
    a copy read at any later time still counts once.
    """
    if df.isStreaming:
        return unseen_messages(df)
    return df.distinct()


def flights(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The typed flight table: one row per valid message.

    ``columns`` narrows the table to the message key plus the named fields
    before copies are dropped, so the de-duplication shuffle carries only
    what the caller uses and unused fields are never decoded.
    """
    if columns is None:
        return unique_messages(decode_all_fields(feed))
    decoded = decode_flights(feed).select(
        *MESSAGE_KEY, *[c for c in columns if c not in MESSAGE_KEY])
    return unique_messages(decoded)


def rejected_lines(feed: DataFrame) -> DataFrame:
    """Messages that cannot be decoded: null values and short lines.

    Header lines are not rejects, and neither is any line of 14 or more
    fields.  ``reason`` is ``null`` or ``short``.
    """
    classified = classify_messages(feed).where(F.col("kind").isin("null", "short"))
    rejects = classified.select(*MESSAGE_KEY, "received_at", "value",
                                F.col("kind").alias("reason"))
    return unique_messages(rejects)


def feed_values(feed: DataFrame) -> DataFrame:
    """Each message once with its position, receipt time and raw value; the
    producer key is dropped."""
    return unique_messages(feed.select(*MESSAGE_KEY, "received_at", "value"))
