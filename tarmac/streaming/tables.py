"""Streams that keep a stored table current: after each batch the table holds what the
feed has said so far, and readers need not merge anything.

The tables are keyed tables (:mod:`tarmac.versioned`) split by month or date, so a batch
rewrites only the slices it has news for.  Each update records its stream and batch; a
retried or replayed batch finds itself recorded and changes nothing.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac import versioned
from tarmac.functions import DEFAULT_WEEKDAY_LABELS, weekday_label
from tarmac.operators import decode
from tarmac.sources.storage import exists
from tarmac.streaming.jobs import query_id, start_batches

# ------------------------------------------------------------- current flights

FLIGHT_KEY = ["flight_date", "carrier", "flightno", "origin", "dest"]
CURRENT_FLIGHTS = ("flight_date date, carrier string, flightno bigint, origin string, dest string, dep_time bigint, "
                   "dep_delay bigint, arr_delay bigint, received_at timestamp, feed_partition int, msg_offset bigint, "
                   "messages bigint")
NEWEST = ["received_at", "feed_partition", "msg_offset"]
FLIGHT_STATE = ["dep_time", "dep_delay", "arr_delay"]


def newest_per_flight(rows: DataFrame) -> DataFrame:
    """One row per flight: what its newest message says, and how many there were."""
    newest = F.max(F.struct(*NEWEST, *FLIGHT_STATE)).alias("newest")
    merged = rows.groupBy(*FLIGHT_KEY).agg(newest, F.sum("messages").alias("messages"))
    return merged.select(*FLIGHT_KEY, *[F.col(f"newest.{c}").alias(c) for c in (*FLIGHT_STATE, *NEWEST)], "messages")


def _keep_table(rows: DataFrame, table_dir: str, checkpoint: str, schema: str, slice_of: Column,
                changes_of: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame],
                trigger: dict | None) -> StreamingQuery:
    """Turn each batch into changes and merge them into the keyed table."""
    writer = functools.cache(lambda: query_id(rows.sparkSession, checkpoint))

    def update(batch: DataFrame, batch_id: int) -> None:
        changes = changes_of(batch).persist()
        try:
            versioned.update_slices(changes, table_dir, schema, slice_of, merge, writer(), batch_id)
        finally:
            changes.unpersist()

    return start_batches(rows, checkpoint, "append", update, trigger)


def start_current_flights(feed_stream: DataFrame, table_dir: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep one row per flight in the keyed table ``table_dir``, split by month.

    Messages with the same date, carrier, number, origin and destination are one
    flight.  The newest by receipt, partition and offset wins, so an older one that
    arrives later is counted and replaces nothing.  Flights without a readable date or
    number cannot be told apart and are left out.
    """
    valid = decode.classify_messages(feed_stream).where(F.col("kind") == "flight")
    rows = valid.select(*NEWEST, *[c for c in decode.typed_fields(F.col("value"))])
    named = rows.where(F.col("flight_date").isNotNull() & (F.col("flightno") > 0))
    unique = decode.unique_messages(named.select(*FLIGHT_KEY, *FLIGHT_STATE, *NEWEST))
    return _keep_table(unique.withColumn("messages", F.lit(1).cast("long")), table_dir, checkpoint, CURRENT_FLIGHTS,
                       F.date_format("flight_date", "yyyy-MM"), newest_per_flight, newest_per_flight, trigger)


def current_flights(spark: SparkSession, table_dir: str, months: list[str] | None = None) -> DataFrame:
    """The current flights, of all months or of some (``yyyy-MM``)."""
    return versioned.read_slices(spark, table_dir, CURRENT_FLIGHTS, months).drop("feed_partition", "msg_offset")

# --------------------------------------------------------------- daily summary

DAILY_KEY = ["flight_date", "dow", "origin", "dest", "carrier"]
DAILY_SUMMARY = ("flight_date date, dow bigint, origin string, dest string, carrier string, depdelay bigint, "
                 "arrdelay bigint, total bigint")


def _sums(keys: list[str], sums: list[str]) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in sums])


def start_daily_summary(feed_stream: DataFrame, table_dir: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep delay sums and flights per date, weekday, route and carrier, split by date.

    A flight received weeks late joins its own date, and only that date is rewritten.
    """
    rows = decode.unique_messages(decode.decode_flights(feed_stream).select(*decode.MESSAGE_KEY, *DAILY_KEY, "dep_delay", "arr_delay"))
    rows = rows.select(*DAILY_KEY, F.col("dep_delay").alias("depdelay"), F.col("arr_delay").alias("arrdelay"),
                       F.lit(1).cast("long").alias("total"))
    merge = _sums(DAILY_KEY, ["depdelay", "arrdelay", "total"])
    return _keep_table(rows, table_dir, checkpoint, DAILY_SUMMARY, F.col("flight_date"), merge, merge, trigger)


def daily_summary(spark: SparkSession, table_dir: str, first=None, last=None) -> DataFrame:
    """The summary, or its dates from ``first`` to ``last``; other dates are not read."""
    names = [name for name in versioned.slice_names(versioned.current(spark, table_dir))
             if (first is None and last is None) or
             (name != "none" and (first is None or name >= str(first)) and (last is None or name <= str(last)))]
    return versioned.read_slices(spark, table_dir, DAILY_SUMMARY, names)

# ----------------------------------------------------- live totals with a past

LIVE_TOTALS = "question string, item string, archived bigint, total bigint, delay_sum bigint"
AIRPORTS, CARRIERS, WEEKDAYS = "1.1", "1.2", "1.3"


def question_totals(flights: DataFrame, archived: bool) -> DataFrame:
    """Flights and arrival delay behind the three rankings: by airport (1.1, flights
    only), carrier (1.2) and weekday (1.3), in one pass over ``flights``."""
    def entry(question: str, item: Column, delay: Column) -> Column:
        return F.struct(F.lit(question).alias("question"), item.alias("item"), delay.alias("delay_sum"))

    none, delay = F.lit(None).cast("long"), F.col("arr_delay")
    entries = flights.select(F.inline(F.array(
        entry(AIRPORTS, F.col("origin"), none), entry(AIRPORTS, F.col("dest"), none), entry(CARRIERS, F.col("carrier"), delay),
        entry(WEEKDAYS, weekday_label(F.col("dow"), DEFAULT_WEEKDAY_LABELS), delay))))
    n = F.count(F.lit(1))
    return entries.groupBy("question", "item").agg(
        (n if archived else F.lit(0).cast("long")).alias("archived"), n.alias("total"),
        F.sum("delay_sum").cast("long").alias("delay_sum"))


def store_archive_totals(flights: DataFrame, table_dir: str) -> None:
    """Start the live totals at ``table_dir`` from the flights of an archive; a table
    that has been started keeps what it has."""
    if not exists(flights.sparkSession, f"{table_dir}/versions"):
        totals = question_totals(flights, archived=True)
        versioned.update_slices(totals, table_dir, LIVE_TOTALS, F.lit("all"), lambda rows: rows, "archive", 0)


def start_live_totals(feed_stream: DataFrame, handover, table_dir: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Carry the live totals at ``table_dir`` on with messages received from ``handover`` on.

    Earlier ones are the archive's, also where the stream repeats them.
    """
    valid = decode.classify_messages(feed_stream).where((F.col("kind") == "flight") & (F.col("received_at") >= F.lit(handover)))
    fields = valid.select(*decode.MESSAGE_KEY, *decode.typed_fields(F.col("value")))
    flights = decode.unique_messages(fields.select(*decode.MESSAGE_KEY, "origin", "dest", "carrier", "dow", "arr_delay"))
    return _keep_table(flights, table_dir, checkpoint, LIVE_TOTALS, F.lit("all"), lambda batch: question_totals(batch, archived=False),
                       _sums(["question", "item"], ["archived", "total", "delay_sum"]), trigger)


def live_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The totals published last."""
    return versioned.read_slices(spark, table_dir, LIVE_TOTALS)
