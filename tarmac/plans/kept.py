"""Jobs that keep stored tables current: flights, daily delays, live totals and loaded
exports.  Each reads the feed or the export folders from where it stopped; pass the
``run_dir`` of an earlier run to go on with it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators import decode, export_ledger
from tarmac.plans.exports import FOLDER_STATES_SQL, export_files
from tarmac.plans.feed import FLIGHTS_CTE_SQL, feed_table
from tarmac.plans.live import feed_stream
from tarmac.plans.trips import TRIP_REQUEST_PARSE_SQL
from tarmac.session import new_run_dir
from tarmac.sources.storage import is_folder
from tarmac.sources.tables import table_path
from tarmac.streaming import answers, jobs, percentiles, tables

HANDOVER = dt.datetime(2026, 11, 5, tzinfo=dt.timezone.utc)

# ---------------------------------------------------------------- SQL forms

_RECEIVED_SQL = f"""
{FLIGHTS_CTE_SQL},
received AS (
  SELECT DISTINCT feed_partition, msg_offset, received_at FROM flight_lines
),
arrivals AS (SELECT * FROM flights JOIN received USING (feed_partition, msg_offset))"""

CURRENT_FLIGHTS_SQL = f"""
WITH {_RECEIVED_SQL},
numbered AS (
  SELECT *, count(*) OVER flight AS messages,
         row_number() OVER (flight ORDER BY received_at DESC, feed_partition DESC, msg_offset DESC) AS age
  FROM arrivals WHERE flight_date IS NOT NULL AND flightno > 0
  WINDOW flight AS (PARTITION BY flight_date, carrier, flightno, origin, dest)
)
SELECT flight_date, carrier, flightno, origin, dest, dep_time, dep_delay, arr_delay, received_at, messages
FROM numbered WHERE age = 1
"""

DAILY_DELAY_SUMMARY_SQL = f"""
WITH {FLIGHTS_CTE_SQL}
SELECT flight_date, dow, origin, dest, carrier, sum(dep_delay)::BIGINT AS depdelay,
       sum(arr_delay)::BIGINT AS arrdelay, count(*)::BIGINT AS total
FROM flights GROUP BY flight_date, dow, origin, dest, carrier
"""

LIVE_TOTALS_FROM_ARCHIVE_SQL = f"""
WITH {_RECEIVED_SQL},
days AS (SELECT ['SUN', 'MON', 'TUE', 'WED', 'THU', 'FRI', 'SAT'] AS labels),
entries AS (
  SELECT '1.1' AS question, origin AS item, NULL::BIGINT AS delay, received_at FROM arrivals
  UNION ALL SELECT '1.1', dest, NULL, received_at FROM arrivals
  UNION ALL SELECT '1.2', carrier, arr_delay, received_at FROM arrivals
  UNION ALL SELECT '1.3', CASE WHEN dow BETWEEN 1 AND 7 THEN labels[dow::INTEGER] ELSE 'INV' END, arr_delay, received_at
  FROM arrivals, days
)
SELECT question, item, count(*) FILTER (WHERE epoch_us(received_at) < {int(HANDOVER.timestamp()) * 1_000_000})::BIGINT AS archived,
       count(*)::BIGINT AS total, sum(delay)::BIGINT AS delay_sum
FROM entries GROUP BY question, item
"""

TRIP_ANSWERS_LIVE_SQL = f"""
WITH {_RECEIVED_SQL},
req AS (SELECT * FROM ({TRIP_REQUEST_PARSE_SQL}) WHERE well_formed),
wanted AS (
  SELECT request_id, 1 AS leg, x AS origin, y AS dest, trip_date AS flight_date FROM req
  UNION ALL SELECT request_id, 2, y, z, trip_date + 2 FROM req
),
legs AS (
  SELECT request_id, leg, arr_delay, carrier, flightno, min(received_at) OVER (PARTITION BY request_id, leg) AS first_at,
         row_number() OVER (PARTITION BY request_id, leg ORDER BY arr_delay, dep_time, carrier, flightno) AS place
  FROM wanted JOIN arrivals USING (origin, dest, flight_date)
  WHERE dep_time <> 0 AND (leg = 1 AND dep_time < 1200 OR leg = 2 AND dep_time > 1200)
)
SELECT r.request_id, greatest(r.requested_at, a.first_at, b.first_at) AS answered_at, a.flightno AS leg1_flightno,
       a.carrier AS leg1_carrier, b.flightno AS leg2_flightno, b.carrier AS leg2_carrier,
       a.arr_delay + b.arr_delay AS total_delay
FROM trip_requests r
JOIN legs a ON a.request_id = r.request_id AND a.leg = 1 AND a.place = 1
JOIN legs b ON b.request_id = r.request_id AND b.leg = 2 AND b.place = 1
"""

EXPORT_LOAD_LEDGER_SQL = FOLDER_STATES_SQL

# ---------------------------------------------------------------------- jobs


def current_flights(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """One row per flight with what its newest message says, kept by a stream."""
    run = run_dir or new_run_dir(spark, "current-flights")
    jobs.run_to_end(tables.start_current_flights(feed_stream(spark, tables_dir), f"{run}/table", f"{run}/checkpoint"))
    return tables.current_flights(spark, f"{run}/table")


def daily_delay_summary(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Delay sums and flights per date, weekday, route and carrier, kept by a stream."""
    run = run_dir or new_run_dir(spark, "daily-summary")
    jobs.run_to_end(tables.start_daily_summary(feed_stream(spark, tables_dir), f"{run}/table", f"{run}/checkpoint"))
    return tables.daily_summary(spark, f"{run}/table")


def live_totals_from_archive(spark: SparkSession, tables_dir: str, run_dir: str | None = None,
                             handover: dt.datetime = HANDOVER) -> DataFrame:
    """The totals behind the airport, carrier and weekday rankings: those of flights
    received before ``handover`` are stored first, and the stream carries them on.

    The stream starts a day earlier, as a feed does that overlaps its archive.
    """
    run = run_dir or new_run_dir(spark, "live-totals")
    before = feed_table(spark, tables_dir).where(F.col("received_at") < F.lit(handover))
    tables.store_archive_totals(decode.flights(before, ["origin", "dest", "carrier", "dow", "arr_delay"]), f"{run}/table")
    stream = feed_stream(spark, tables_dir).where(F.col("received_at") >= F.lit(handover - dt.timedelta(days=1)))
    jobs.run_to_end(tables.start_live_totals(stream, handover, f"{run}/table", f"{run}/checkpoint"))
    return tables.live_totals(spark, f"{run}/table")


def export_load_ledger(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Load newly finished export folders into the snapshot and leg tables, each once;
    returns the ledger of all folders."""
    run = run_dir or new_run_dir(spark, "export-ledger")
    files = export_files(spark, tables_dir)

    def read(folders: list[str]) -> DataFrame:
        wanted = spark.createDataFrame([(f,) for f in folders], "folder string")
        of_file = F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1)
        return files.join(F.broadcast(wanted), of_file == F.col("folder"), "left_semi").select("file_path", "line_no", "line")

    export_ledger.load_finished_folders(spark, files.select("file_path"), read, f"{run}/state")
    return export_ledger.export_ledger(spark, f"{run}/state")


def delay_percentiles(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Median, 90th and 95th percentile of the delays behind every counter key, from
    summaries that a stream stores."""
    run = run_dir or new_run_dir(spark, "delay-percentiles")
    jobs.run_to_end(percentiles.start_delay_summaries(feed_stream(spark, tables_dir), f"{run}/summaries", f"{run}/checkpoint"))
    return percentiles.delay_percentiles(spark, f"{run}/summaries")


def requests_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request table as a stream, whether it is one file or a folder of files."""
    reader, table = spark.readStream.schema(schemas.TRIP_REQUESTS), table_path(tables_dir, "trip_requests")
    if is_folder(spark, table):
        return reader.parquet(table)
    return reader.option("pathGlobFilter", "trip_requests.parquet").parquet(tables_dir)


def trip_answers_live(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The best pair of legs for each trip request, from streams of requests and flights,
    and when the request could first be answered."""
    run = run_dir or new_run_dir(spark, "trip-answers")
    jobs.run_to_end(answers.start_trip_answers(requests_stream(spark, tables_dir), feed_stream(spark, tables_dir), f"{run}/tables", f"{run}/checkpoint"))
    return answers.trip_answers(spark, f"{run}/tables")
