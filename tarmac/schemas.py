"""Declared schemas of every table the library reads or writes.

Schemas are always declared, never inferred: inference costs a pass over the
data and changes with it.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One row per message read from the flight feed.
FEED = _schema(
    ("feed_partition", IntegerType()),
    ("msg_offset", LongType()),
    ("received_at", TimestampType()),
    ("msg_key", StringType()),
    ("value", StringType()),
)

# The typed flight table: one row per valid message.
FLIGHTS = _schema(
    ("feed_partition", IntegerType()),
    ("msg_offset", LongType()),
    ("flight_date", DateType()),
    ("flightno", LongType()),
    ("origin", StringType()),
    ("dest", StringType()),
    ("carrier", StringType()),
    ("arr_delay", LongType()),
    ("dep_time", LongType()),
    ("dep_delay", LongType()),
    ("dow", LongType()),
)

# Quarantined messages that cannot be decoded.
REJECTS = _schema(
    ("feed_partition", IntegerType()),
    ("msg_offset", LongType()),
    ("received_at", TimestampType()),
    ("value", StringType()),
    ("reason", StringType()),
)

TRIP_REQUESTS = _schema(
    ("request_id", LongType()),
    ("trip", StringType()),
    ("start_date", StringType()),
    ("requested_at", TimestampType()),
)

NAMES = _schema(("code", StringType()), ("description", StringType()))

# Per-batch partial delay totals written by the counter streams.
COUNTER_DELTAS = _schema(
    ("stream_name", StringType()),
    ("batch_id", LongType()),
    ("counter", StringType()),
    ("origin", StringType()),
    ("dest", StringType()),
    ("carrier", StringType()),
    ("delay_sum", LongType()),
    ("total", LongType()),
    ("written_at", TimestampType()),
)

# Lines of exported CSV files, one row per line (null line for markers).
EXPORT_FILES = _schema(
    ("file_path", StringType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
    ("modified_at", TimestampType()),
)

# Candidate legs stored for trip search.
LEGS = _schema(
    ("id", StringType()),
    ("flightno", LongType()),
    ("origin", StringType()),
    ("dest", StringType()),
    ("carrier", StringType()),
    ("flight_date", DateType()),
    ("dep_time", LongType()),
    ("arr_delay", LongType()),
)

# Parsed trip requests.
PARSED_REQUESTS = _schema(
    ("request_id", LongType()),
    ("x", StringType()),
    ("y", StringType()),
    ("z", StringType()),
    ("trip_date", DateType()),
    ("well_formed", BooleanType()),
)

SNAPSHOT_ROWS = _schema(
    ("root", StringType()),
    ("kind", StringType()),
    ("origin", StringType()),
    ("dest", StringType()),
    ("carrier", StringType()),
    ("delayavg", DoubleType()),
)
