"""Streaming jobs run over the feed table as a file stream.

Each job reads ``<tables_dir>/flight_lines.parquet`` as a stream, runs until
everything available is processed, and returns what it published.  Outputs
and checkpoints go to a fresh folder under the shared folder named by
``spark.checkpoint.dir``; pass ``run_dir`` to resume an earlier run instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators import counters, decode, exports, trips
from tarmac.plans import delays as delay_plans
from tarmac.plans import exports as export_plans
from tarmac.plans import trips as trip_plans
from tarmac.plans.feed import FLIGHTS_CTE_SQL
from tarmac.plans.trips import parsed_requests
from tarmac.session import new_run_dir
from tarmac.sources.exports import read_export_files
from tarmac.sources.feed import read_feed_stream
from tarmac.sources.storage import is_folder, read_written
from tarmac.sources.tables import table_path
from tarmac.streaming import jobs

FEED_FILE = "flight_lines.parquet"

# ---------------------------------------------------------------- SQL forms
# Once the whole feed has been read, each stream's final output equals a
# batch result over the same table.

INGEST_FLIGHTS_STREAM_SQL = f"""
WITH {FLIGHTS_CTE_SQL}
SELECT feed_partition, msg_offset, flight_date, flightno, origin, dest, carrier,
       arr_delay, dep_time, dep_delay, dow
FROM flights
"""
TOP_AIRPORTS_LIVE_SQL = delay_plans.TOP_AIRPORTS_SQL
TOP_CARRIERS_LIVE_SQL = delay_plans.TOP_CARRIERS_SQL
WEEKDAY_RANKING_LIVE_SQL = delay_plans.WEEKDAY_RANKING_SQL
AIRPORT_TRAFFIC_STREAM_SQL = delay_plans.AIRPORT_TRAFFIC_SQL
CARRIER_TOTALS_STREAM_SQL = delay_plans.CARRIER_ARRIVAL_TOTALS_SQL
COUNTER_PATH_END_TO_END_SQL = delay_plans.TOP_CARRIERS_BY_ORIGIN_SQL
TRIP_SEARCH_END_TO_END_SQL = trip_plans.TRIP_OPTIONS_SQL


def _counter_stream_sql(keys: str, measure: str, sum_name: str) -> str:
    return f"""
WITH {FLIGHTS_CTE_SQL}
SELECT {keys}, sum({measure})::BIGINT AS {sum_name}, count(*)::BIGINT AS total
FROM flights GROUP BY {keys}
"""


def _snapshot_stream_sql(keys: str, measure: str) -> str:
    return f"""
WITH {FLIGHTS_CTE_SQL}
SELECT {keys}, sum({measure})::DOUBLE / count(*) AS delayavg
FROM flights GROUP BY {keys}
"""


ORIGIN_CARRIER_COUNTER_STREAM_SQL = _counter_stream_sql("origin, carrier", "dep_delay",
                                                        "depdelay")
ORIGIN_DEST_COUNTER_STREAM_SQL = _counter_stream_sql("origin, dest", "dep_delay",
                                                     "depdelay")
ROUTE_CARRIER_COUNTER_STREAM_SQL = _counter_stream_sql("origin, dest, carrier",
                                                       "arr_delay", "arrdelay")
ORIGIN_CARRIER_SNAPSHOT_STREAM_SQL = _snapshot_stream_sql("origin, carrier", "dep_delay")
ORIGIN_DEST_SNAPSHOT_STREAM_SQL = _snapshot_stream_sql("origin, dest", "dep_delay")
ROUTE_CARRIER_SNAPSHOT_STREAM_SQL = _snapshot_stream_sql("origin, dest, carrier",
                                                         "arr_delay")
SNAPSHOT_PATH_END_TO_END_SQL = f"""
WITH ranked AS ({delay_plans.TOP_CARRIERS_BY_ORIGIN_SQL})
SELECT origin, carrier, depdelayavg AS delayavg, rank FROM ranked
"""


def feed_stream(spark: SparkSession, tables_dir: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed table as a stream, whether it is one file or a folder of files."""
    table = table_path(tables_dir, "flight_lines")
    if is_folder(spark, table):
        return read_feed_stream(spark, table, None, max_files_per_trigger)
    return read_feed_stream(spark, tables_dir, FEED_FILE, max_files_per_trigger)


def _run(spark: SparkSession, label: str, run_dir: str | None) -> str:
    return run_dir or new_run_dir(spark, label)

# ------------------------------------------------------------------ ingest


def ingest_flights_stream(spark: SparkSession, tables_dir: str,
                          run_dir: str | None = None) -> DataFrame:
    """Decode the feed as a stream into the typed flight table (and the
    quarantine table); returns the flight table."""
    run = _run(spark, "ingest-stream", run_dir)
    query = jobs.start_ingest(feed_stream(spark, tables_dir), f"{run}/flights",
                              f"{run}/rejects", f"{run}/checkpoint")
    jobs.run_to_end(query)
    return read_written(spark, f"{run}/flights", schemas.FLIGHTS).select(*decode.FLIGHT_COLUMNS)

# ----------------------------------------------------------- live rankings


def _live(spark: SparkSession, tables_dir: str, job: str, run_dir: str | None) -> str:
    run = _run(spark, f"live-{job}", run_dir)
    query = jobs.start_live_ranking(feed_stream(spark, tables_dir), job,
                                    f"{run}/history", f"{run}/checkpoint")
    jobs.run_to_end(query)
    return f"{run}/history"


def top_airports_live(spark: SparkSession, tables_dir: str,
                      run_dir: str | None = None) -> DataFrame:
    """Running flight counts per airport; the 10 busiest published after
    every batch.  Returns the last published ranking."""
    history = _live(spark, tables_dir, "airports", run_dir)
    return jobs.latest_ranking(spark, history, "airports").select("airport", "total", "rank")


def top_carriers_live(spark: SparkSession, tables_dir: str,
                      run_dir: str | None = None) -> DataFrame:
    """Running arrival-delay totals per carrier; the 10 most punctual
    published after every batch.  Returns the last published ranking."""
    history = _live(spark, tables_dir, "carriers", run_dir)
    return jobs.latest_ranking(spark, history, "carriers").select(
        "carrier", "arrdelay", "total", "delayavg", "rank")


def weekday_ranking_live(spark: SparkSession, tables_dir: str,
                         run_dir: str | None = None) -> DataFrame:
    """Running arrival-delay totals per weekday; the ranking published after
    every batch.  Returns the last published ranking."""
    history = _live(spark, tables_dir, "weekdays", run_dir)
    return jobs.latest_ranking(spark, history, "weekdays").select(
        "dow", "arrdelay", "total", "delayavg", "rank")


def live_ranking_history(spark: SparkSession, tables_dir: str,
                         run_dir: str | None = None) -> DataFrame:
    """Every ranking the live airport, carrier and weekday jobs published,
    one row per (job, batch, rank): the item, its flights and, for the delay
    rankings, its delay sum and mean."""
    run = _run(spark, "live-history", run_dir)
    parts = []
    for job, item in (("airports", "airport"), ("carriers", "carrier"),
                      ("weekdays", "dow")):
        history = _live(spark, tables_dir, job, f"{run}/{job}")
        published = read_written(spark, history, f"{jobs.LIVE_COLUMNS[job]}, rank int, batch_id bigint")
        for column in ("arrdelay", "delayavg"):
            if column not in published.columns:
                published = published.withColumn(column, F.lit(None))
        parts.append(published.select(
            F.lit(job).alias("job"), "batch_id", "rank", F.col(item).alias("item"),
            "total", F.col("arrdelay").cast("long").alias("arrdelay"),
            F.col("delayavg").cast("double").alias("delayavg")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])

# ----------------------------------------------------------- running totals


def airport_traffic_stream(spark: SparkSession, tables_dir: str,
                           run_dir: str | None = None) -> DataFrame:
    """Running flight count per airport, emitting changed counts after each
    batch; returns each airport's last emitted count."""
    run = _run(spark, "airport-traffic-stream", run_dir)
    query = jobs.start_running_totals(feed_stream(spark, tables_dir), "airports",
                                      f"{run}/emissions", f"{run}/checkpoint")
    jobs.run_to_end(query)
    return jobs.latest_emissions(spark, f"{run}/emissions", "airport").select(
        "airport", "total")


def carrier_totals_stream(spark: SparkSession, tables_dir: str,
                          run_dir: str | None = None) -> DataFrame:
    """Running arrival-delay sum and flight count per carrier, emitting
    changed carriers after each batch; returns each carrier's last values."""
    run = _run(spark, "carrier-totals-stream", run_dir)
    query = jobs.start_running_totals(feed_stream(spark, tables_dir), "carriers",
                                      f"{run}/emissions", f"{run}/checkpoint")
    jobs.run_to_end(query)
    return jobs.latest_emissions(spark, f"{run}/emissions", "carrier").select(
        "carrier", "arrdelay", "total", "delayavg")

# ----------------------------------------------------------------- counters


def run_counter_stream(spark: SparkSession, tables_dir: str, counter: str,
                       run_dir: str | None = None) -> str:
    """Run the counter stream of ``counter``; returns its deltas folder."""
    run = _run(spark, f"counter-{counter}", run_dir)
    query = jobs.start_counter_stream(feed_stream(spark, tables_dir), counter,
                                      f"{run}/deltas", f"{run}/checkpoint")
    jobs.run_to_end(query)
    return f"{run}/deltas"


def _counter_table(spark: SparkSession, deltas_dir: str, counter: str) -> DataFrame:
    keys, _, sum_name, _ = jobs.COUNTERS[counter]
    merged = counters.merge_totals(jobs.read_deltas(spark, deltas_dir))
    return merged.where(F.col("counter") == counter).select(
        *keys, F.col("delay_sum").alias(sum_name), "total")


def origin_carrier_counter_stream(spark: SparkSession, tables_dir: str,
                                  run_dir: str | None = None) -> DataFrame:
    """Stored departure-delay counters per origin and carrier, maintained
    from the feed stream."""
    deltas = run_counter_stream(spark, tables_dir, "origin_carrier", run_dir)
    return _counter_table(spark, deltas, "origin_carrier")


def origin_dest_counter_stream(spark: SparkSession, tables_dir: str,
                               run_dir: str | None = None) -> DataFrame:
    """Stored departure-delay counters per origin and destination."""
    deltas = run_counter_stream(spark, tables_dir, "origin_dest", run_dir)
    return _counter_table(spark, deltas, "origin_dest")


def route_carrier_counter_stream(spark: SparkSession, tables_dir: str,
                                 run_dir: str | None = None) -> DataFrame:
    """Stored arrival-delay counters per route and carrier."""
    deltas = run_counter_stream(spark, tables_dir, "route_carrier", run_dir)
    return _counter_table(spark, deltas, "route_carrier")


def batch_delta_export(spark: SparkSession, tables_dir: str,
                       run_dir: str | None = None) -> DataFrame:
    """The per-batch partial totals the three counter streams store before
    merging, in the counter-delta layout."""
    run = _run(spark, "batch-deltas", run_dir)
    tables = [jobs.read_deltas(spark, run_counter_stream(spark, tables_dir, counter,
                                                         f"{run}/{counter}"))
              for counter in jobs.COUNTERS]
    return tables[0].unionByName(tables[1]).unionByName(tables[2])


def counter_path_end_to_end(spark: SparkSession, tables_dir: str,
                            run_dir: str | None = None) -> DataFrame:
    """Feed stream -> stored origin/carrier counters -> per-origin ranking
    of the 10 carriers with the lowest mean departure delay, read from the
    counters only."""
    deltas = run_counter_stream(spark, tables_dir, "origin_carrier", run_dir)
    merged = counters.merge_totals(jobs.read_deltas(spark, deltas))
    return counters.counter_ranking(merged, "origin_carrier")

# ---------------------------------------------------------------- snapshots


def run_snapshot_stream(spark: SparkSession, tables_dir: str, counter: str,
                        run_dir: str | None = None) -> str:
    """Run the snapshot stream of ``counter``; returns its export root."""
    run = _run(spark, f"snapshot-{counter}", run_dir)
    query = jobs.start_snapshot_stream(feed_stream(spark, tables_dir), counter,
                                       f"{run}/exports", f"{run}/checkpoint")
    jobs.run_to_end(query)
    return f"{run}/exports"


def _last_snapshot(spark: SparkSession, export_root: str, counter: str) -> DataFrame:
    files = read_export_files(spark, export_root, False)
    keys, _, _, _ = jobs.COUNTERS[counter]
    return exports.snapshot_rows(files).where(F.col("kind") == counter).select(
        *keys, "delayavg")


def origin_carrier_snapshot_stream(spark: SparkSession, tables_dir: str,
                                   run_dir: str | None = None) -> DataFrame:
    """Running mean departure delay per origin and carrier, exported as a
    numbered snapshot after every batch; returns the last complete one."""
    root = run_snapshot_stream(spark, tables_dir, "origin_carrier", run_dir)
    return _last_snapshot(spark, root, "origin_carrier")


def origin_dest_snapshot_stream(spark: SparkSession, tables_dir: str,
                                run_dir: str | None = None) -> DataFrame:
    """Running mean departure delay per origin and destination snapshots."""
    root = run_snapshot_stream(spark, tables_dir, "origin_dest", run_dir)
    return _last_snapshot(spark, root, "origin_dest")


def route_carrier_snapshot_stream(spark: SparkSession, tables_dir: str,
                                  run_dir: str | None = None) -> DataFrame:
    """Running mean arrival delay per route and carrier snapshots."""
    root = run_snapshot_stream(spark, tables_dir, "route_carrier", run_dir)
    return _last_snapshot(spark, root, "route_carrier")


def snapshot_path_end_to_end(spark: SparkSession, tables_dir: str,
                             run_dir: str | None = None) -> DataFrame:
    """Feed stream -> exported origin/carrier snapshots -> loaded snapshot
    table -> per origin the 10 carriers with the lowest mean delay."""
    run = _run(spark, "snapshot-path", run_dir)
    root = run_snapshot_stream(spark, tables_dir, "origin_carrier", f"{run}/stream")
    files = read_export_files(spark, root, False)
    export_plans.load_snapshot_table(files, f"{run}/snapshot_table")
    loaded = export_plans.read_loaded_table(spark, f"{run}/snapshot_table")
    ranked = exports.snapshot_top_k(loaded.where(F.col("kind") == "origin_carrier"))
    return ranked.select("origin", "carrier", "delayavg", "rank")

# ---------------------------------------------------------------- trip legs


def _request_keys(spark: SparkSession, tables_dir: str, run: str) -> DataFrame:
    return jobs.freeze_request_keys(parsed_requests(spark, tables_dir),
                                    f"{run}/request_keys")


def run_leg_capture(spark: SparkSession, tables_dir: str,
                    run_dir: str | None = None) -> str:
    """Run the leg capture stream; returns the leg table folder."""
    run = _run(spark, "leg-capture", run_dir)
    query = jobs.start_leg_capture(feed_stream(spark, tables_dir),
                                   _request_keys(spark, tables_dir, run),
                                   f"{run}/legs", f"{run}/checkpoint")
    jobs.run_to_end(query)
    return f"{run}/legs"


def trip_leg_capture_stream(spark: SparkSession, tables_dir: str,
                            run_dir: str | None = None) -> DataFrame:
    """Flights that could serve a request, appended with new ids to the leg
    table by a stream."""
    return jobs.read_legs(spark, run_leg_capture(spark, tables_dir, run_dir))


def trip_search_end_to_end(spark: SparkSession, tables_dir: str,
                           run_dir: str | None = None) -> DataFrame:
    """Capture candidate legs from the feed stream, then answer every trip
    request from the stored legs only."""
    legs = jobs.read_legs(spark, run_leg_capture(spark, tables_dir, run_dir))
    return trips.trip_options(legs, parsed_requests(spark, tables_dir))


def trip_leg_export_stream(spark: SparkSession, tables_dir: str,
                           run_dir: str | None = None) -> DataFrame:
    """Export candidate legs as numbered CSV folders from the feed stream;
    returns the legs of all complete folders as the leg loader reads them."""
    run = _run(spark, "leg-export", run_dir)
    query = jobs.start_leg_export(feed_stream(spark, tables_dir),
                                  _request_keys(spark, tables_dir, run),
                                  f"{run}/exports", f"{run}/checkpoint")
    jobs.run_to_end(query)
    scanned = exports.export_folder_scan(read_export_files(spark, f"{run}/exports"))
    return exports.leg_table(scanned).select(
        "id", "flightno", "origin", "dest", "carrier", "flight_date", "dep_time",
        F.col("arrival_delay").alias("arr_delay"))
