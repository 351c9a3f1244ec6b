"""Daily quality report of the flight feed.

A team that runs the feed needs to see, per receipt day, how much arrives
and in what state: messages, repeated copies, headers, short and null lines,
and valid flights whose date, day code or departure time could not be
read.  Every figure is an exact count, built with one aggregation per
message (copies collapse map-side) and one per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import INVALID_WEEKDAY, digits_or_zero, iso_date_strict, weekday_label
from tarmac.operators.decode import MESSAGE_KEY, classify_messages, field

REPORT_COLUMNS = ["receipt_date", "messages", "copies", "flights", "headers", "short_lines",
                  "null_lines", "bad_flight_date", "bad_weekday", "blank_departure"]


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def feed_quality(feed: DataFrame) -> DataFrame:
    """One row per receipt day (UTC) with the counts of :data:`REPORT_COLUMNS`.

    ``messages`` counts distinct ``(feed_partition, msg_offset)``;
    ``copies`` counts rows beyond the first of each message.
    """
    classified = classify_messages(feed)
    flight = F.col("kind") == "flight"
    value = F.col("value")
    flags = classified.select(
        *MESSAGE_KEY, utc_day(F.col("received_at")).alias("receipt_date"), "kind",
        (flight & iso_date_strict(field(value, 1)).isNull()).alias("bad_date"),
        (flight & (weekday_label(digits_or_zero(field(value, 13))) == INVALID_WEEKDAY))
        .alias("bad_dow"),
        (flight & (digits_or_zero(field(value, 10)) == 0)).alias("blank_dep"))
    per_message = flags.groupBy(*flags.columns).agg(F.count(F.lit(1)).alias("_rows"))

    def count_if(condition: Column) -> Column:
        return F.sum(condition.cast("long"))

    daily = per_message.groupBy("receipt_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.col("_rows") - 1).cast("long").alias("copies"),
        count_if(F.col("kind") == "flight").alias("flights"),
        count_if(F.col("kind") == "header").alias("headers"),
        count_if(F.col("kind") == "short").alias("short_lines"),
        count_if(F.col("kind") == "null").alias("null_lines"),
        count_if(F.col("bad_date")).alias("bad_flight_date"),
        count_if(F.col("bad_dow")).alias("bad_weekday"),
        count_if(F.col("blank_dep")).alias("blank_departure"))
    return daily.select(*REPORT_COLUMNS)
