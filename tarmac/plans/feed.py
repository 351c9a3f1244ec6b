"""Jobs over the raw feed: decode, quarantine, raw values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import decode, quality, totals
from tarmac.session import new_run_dir
from tarmac.sources.feed import read_feed
from tarmac.sources.tables import table_path

# SQL building blocks: the decode rules of the feed, as a WITH clause that
# defines ``flights`` (one row per valid message).
WS_SQL = "chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def _number_sql(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]+') "
            f"THEN coalesce(TRY_CAST({expr} AS BIGINT), 0) ELSE 0 END")


def _code_sql(expr: str) -> str:
    return f"trim({expr}, {WS_SQL})"


FLIGHTS_CTE_SQL = f"""
msgs AS (
  SELECT DISTINCT feed_partition, msg_offset, value FROM flight_lines
),
split_msgs AS (
  SELECT feed_partition, msg_offset, string_split(value, ',') AS f
  FROM msgs WHERE value IS NOT NULL
),
flights AS (
  SELECT feed_partition, msg_offset,
    CASE WHEN regexp_full_match(f[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN TRY_CAST(f[2] AS DATE) END AS flight_date,
    {_number_sql('f[3]')} AS flightno,
    {_code_sql('f[4]')} AS origin,
    {_code_sql('f[5]')} AS dest,
    {_code_sql('f[7]')} AS carrier,
    {_number_sql('f[9]')} AS arr_delay,
    {_number_sql('f[11]')} AS dep_time,
    {_number_sql('f[12]')} AS dep_delay,
    {_number_sql('f[14]')} AS dow
  FROM split_msgs
  WHERE len(f) >= 14
    AND {_code_sql('f[4]')} <> 'Origin'
    AND {_code_sql('f[7]')} <> 'Carrier'
)"""

INGEST_FLIGHTS_SQL = f"""
WITH {FLIGHTS_CTE_SQL}
SELECT feed_partition, msg_offset, flight_date, flightno, origin, dest, carrier,
       arr_delay, dep_time, dep_delay, dow
FROM flights
"""

REJECTED_LINES_SQL = f"""
WITH msgs AS (
  SELECT DISTINCT feed_partition, msg_offset, received_at, value FROM flight_lines
),
classified AS (
  SELECT *, string_split(value, ',') AS f FROM msgs
)
SELECT feed_partition, msg_offset, received_at, value,
       CASE WHEN value IS NULL THEN 'null' ELSE 'short' END AS reason
FROM classified
WHERE value IS NULL
   OR (len(f) < 14
       AND coalesce({_code_sql('f[4]')}, '') <> 'Origin'
       AND coalesce({_code_sql('f[7]')}, '') <> 'Carrier')
"""

FEED_VALUES_SQL = """
SELECT DISTINCT feed_partition, msg_offset, received_at, value FROM flight_lines
"""

EXPLODE_ENDPOINTS_SQL = f"""
WITH {FLIGHTS_CTE_SQL}
SELECT feed_partition, msg_offset, 'origin' AS role, origin AS airport FROM flights
UNION ALL
SELECT feed_partition, msg_offset, 'dest' AS role, dest AS airport FROM flights
"""


FEED_QUALITY_SQL = f"""
WITH msgs AS (
  SELECT feed_partition, msg_offset, received_at, value, count(*) AS n_rows
  FROM flight_lines GROUP BY ALL
),
parts AS (
  SELECT *, string_split(value, ',') AS f,
         DATE '1970-01-01' + CAST(floor(epoch(received_at) / 86400) AS INTEGER) AS receipt_date
  FROM msgs
),
classified AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null'
         WHEN coalesce({_code_sql('f[4]')}, '') = 'Origin'
           OR coalesce({_code_sql('f[7]')}, '') = 'Carrier' THEN 'header'
         WHEN len(f) < 14 THEN 'short'
         ELSE 'flight' END AS kind
  FROM parts
)
SELECT receipt_date,
  count(*)::BIGINT AS messages,
  sum(n_rows - 1)::BIGINT AS copies,
  count(*) FILTER (WHERE kind = 'flight')::BIGINT AS flights,
  count(*) FILTER (WHERE kind = 'header')::BIGINT AS headers,
  count(*) FILTER (WHERE kind = 'short')::BIGINT AS short_lines,
  count(*) FILTER (WHERE kind = 'null')::BIGINT AS null_lines,
  count(*) FILTER (WHERE kind = 'flight' AND NOT (
      regexp_full_match(f[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      AND TRY_CAST(f[2] AS DATE) IS NOT NULL))::BIGINT AS bad_flight_date,
  count(*) FILTER (WHERE kind = 'flight'
      AND {_number_sql('f[14]')} NOT BETWEEN 1 AND 7)::BIGINT AS bad_weekday,
  count(*) FILTER (WHERE kind = 'flight' AND {_number_sql('f[11]')} = 0)::BIGINT
      AS blank_departure
FROM classified GROUP BY receipt_date
"""


def feed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed(spark, table_path(tables_dir, "flight_lines"))


def flights_table(spark: SparkSession, tables_dir: str,
                  columns: list[str] | None = None,
                  flights: DataFrame | None = None) -> DataFrame:
    """Typed flights, one row per message, narrowed to ``columns`` when given:
    those of the typed table ``flights``, or decoded from the feed table (then
    with the message key)."""
    if flights is not None:
        return flights.select(*columns) if columns else flights
    return decode.flights(feed_table(spark, tables_dir), columns)


def write_ingest(feed: DataFrame, output_dir: str,
                 by_month: bool = False) -> tuple[str, str]:
    """Decode ``feed`` into ``<output_dir>/flights`` and quarantine bad
    messages into ``<output_dir>/rejects``.

    Both folders must not exist yet.  The two writes scan the feed
    separately but only the flight write shuffles the bulk of it (to drop
    copies of a message); the reject write shuffles just the rejected rows.

    With ``by_month`` the flight table is laid out for date filters: after
    copies are dropped (hash shuffle with a map-side step, so a heavily
    copied message never lands in one task) the rows are range-partitioned
    by ``(flight_date, message)``, sorted by date and origin, and split into
    ``flight_month`` (``yyyy-MM``) folders, so each task writes one or two
    months and readers prune by month and by row-group statistics.
    """
    flights_path = f"{output_dir}/flights"
    rejects_path = f"{output_dir}/rejects"
    if by_month:
        laid_out = (decode.flights(feed)
                    .repartitionByRange("flight_date", *decode.MESSAGE_KEY)
                    .sortWithinPartitions("flight_date", "origin")
                    .withColumn("flight_month", F.date_format("flight_date", "yyyy-MM")))
        laid_out.write.partitionBy("flight_month").parquet(flights_path)
    else:
        decode.flights(feed).write.parquet(flights_path)
    decode.rejected_lines(feed).write.parquet(rejects_path)
    return flights_path, rejects_path


def ingest_flights(spark: SparkSession, tables_dir: str,
                   output_dir: str | None = None, by_month: bool = False) -> DataFrame:
    """Decode the feed into the typed flight table and quarantine rejects;
    returns the written flight table."""
    output_dir = output_dir or new_run_dir(spark, "ingest")
    flights_path, _ = write_ingest(feed_table(spark, tables_dir), output_dir, by_month)
    return spark.read.parquet(flights_path).select(*decode.FLIGHT_COLUMNS)


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed messages that cannot be decoded, with the reason."""
    return decode.rejected_lines(feed_table(spark, tables_dir))


def feed_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message once: position, receipt time and raw value."""
    return decode.feed_values(feed_table(spark, tables_dir))


def feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per receipt day: messages, copies, headers, short and null lines, and
    flights with an unreadable date, day code or departure time."""
    return quality.feed_quality(feed_table(spark, tables_dir))


def explode_endpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two rows per flight, one per airport it touches."""
    return totals.airport_endpoints(flights_table(spark, tables_dir, ["origin", "dest"]))
