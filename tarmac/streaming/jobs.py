"""Streaming jobs.  Each ``start_*`` function takes a streaming DataFrame of
feed messages (see :mod:`tarmac.sources.feed`), starts one query with its
own checkpoint and returns the :class:`StreamingQuery`.

``trigger`` is passed to ``DataStreamWriter.trigger``; the default
``{"availableNow": True}`` reads everything available in bounded batches and
stops, which suits scheduled catch-up runs.  Live runs pass
``{"processingTime": "1 second"}``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions import DEFAULT_WEEKDAY_LABELS, weekday_label
from tarmac import schemas
from tarmac.operators import decode, trips
from tarmac.operators.joins import broadcast_if_small
from tarmac.operators.totals import mean
from tarmac.plans.delays import rank_top_airports, rank_top_carriers, rank_weekdays
from tarmac.sources.storage import exists, read_written
from tarmac.streaming.sinks import csv_line, export_csv_folder, write_batch_partition

DEFAULT_TRIGGER = {"availableNow": True}

# Counters kept by the counter and snapshot streams: keys, measure, and the
# names of the delay sum and mean in their published tables.
COUNTERS = {
    "origin_carrier": (["origin", "carrier"], "dep_delay", "depdelay", "depdelayavg"),
    "origin_dest": (["origin", "dest"], "dep_delay", "depdelay", "depdelayavg"),
    "route_carrier": (["origin", "dest", "carrier"], "arr_delay", "arrdelay",
                      "arrdelayavg"),
}

# Line layout of each exported snapshot.
SNAPSHOT_LINE = {
    "origin_carrier": ("origin", "delayavg", "carrier"),
    "origin_dest": ("origin", "delayavg", "dest"),
    "route_carrier": ("origin", "dest", "delayavg", "carrier"),
}


def start_batches(frame: DataFrame, checkpoint: str, output_mode: str,
                  handler: Callable[[DataFrame, int], None], trigger: dict | None) -> StreamingQuery:
    """Start a query that hands each batch to ``handler``."""
    writer = (frame.writeStream.option("checkpointLocation", checkpoint)
              .outputMode(output_mode).foreachBatch(handler)
              .trigger(**(trigger or DEFAULT_TRIGGER)))
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait until the query has read everything available, then stop it.
    Raises the query's error if it failed."""
    if query.isActive:
        query.processAllAvailable()
    query.stop()
    error = query.exception()
    if error is not None:
        raise error


def stream_flights(feed_stream: DataFrame, columns: list[str]) -> DataFrame:
    """The named fields of a feed stream's flights, each message once."""
    return decode.flights(feed_stream, columns)


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id Spark stores in a query's checkpoint; it survives restarts from
    that checkpoint and is new for a fresh one."""
    return spark.read.json(f"{checkpoint}/metadata").first()["id"]


def _nonempty(df: DataFrame) -> bool:
    return not df.isEmpty()

# -------------------------------------------------------------------- ingest


def start_ingest(feed_stream: DataFrame, flights_dir: str, rejects_dir: str,
                 checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Decode the feed into the typed flight table and quarantine rejects.

    Only valid flights and rejects pass the de-duplication; the raw value is
    carried for rejects only, which keeps the shuffle narrow.
    """
    classified = (decode.classify_messages(feed_stream).where(F.col("kind") != "header")
                  .withColumn("_parts", F.split(F.col("value"), ",", -1)))
    rows = classified.select(
        *decode.MESSAGE_KEY, "kind",
        F.when(F.col("kind") != "flight", F.col("received_at")).alias("received_at"),
        F.when(F.col("kind") != "flight", F.col("value")).alias("value"),
        *decode.typed_fields(F.col("value"), F.col("_parts")))
    unique = decode.unique_messages(rows)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            flights = batch.where(F.col("kind") == "flight").select(*decode.FLIGHT_COLUMNS)
            rejects = batch.where(F.col("kind") != "flight").select(
                *decode.MESSAGE_KEY, "received_at", "value", F.col("kind").alias("reason"))
            if _nonempty(flights):
                write_batch_partition(flights, flights_dir, batch_id)
            if _nonempty(rejects):
                write_batch_partition(rejects, rejects_dir, batch_id)
        finally:
            batch.unpersist()

    return start_batches(unique, checkpoint, "append", write, trigger)

# ------------------------------------------------------------- live rankings

LIVE_JOBS = ("airports", "carriers", "weekdays")
LIVE_FIELDS = {"airports": ["origin", "dest"], "carriers": ["carrier", "arr_delay"], "weekdays": ["dow", "arr_delay"]}
LIVE_COLUMNS = {
    "airports": "airport string, total bigint",
    "carriers": "carrier string, arrdelay bigint, total bigint, delayavg double",
    "weekdays": "dow string, arrdelay bigint, total bigint, delayavg double",
}


def _live_totals(flights: DataFrame, job: str) -> DataFrame:
    if job == "airports":
        return (flights.select(F.explode(F.array("origin", "dest")).alias("airport"))
                .groupBy("airport").agg(F.count(F.lit(1)).alias("total")))
    if job == "carriers":
        keyed = flights.select("carrier", "arr_delay")
        key = "carrier"
    elif job == "weekdays":
        keyed = flights.select(weekday_label(F.col("dow"), DEFAULT_WEEKDAY_LABELS)
                               .alias("dow"), "arr_delay")
        key = "dow"
    else:
        raise ValueError(f"unknown live job {job!r}")
    return (keyed.groupBy(key)
            .agg(F.sum("arr_delay").cast("long").alias("arrdelay"),
                 F.count(F.lit(1)).alias("total"))
            .withColumn("delayavg", mean("arrdelay", "total")))


def _live_rank(job: str) -> Callable[[DataFrame], DataFrame]:
    return {"airports": rank_top_airports, "carriers": rank_top_carriers,
            "weekdays": rank_weekdays}[job]


def start_live_ranking(feed_stream: DataFrame, job: str, history_dir: str,
                       checkpoint: str, trigger: dict | None = None,
                       echo: bool = False) -> StreamingQuery:
    """Keep running totals for ``job`` (airports, carriers or weekdays) and
    publish the whole current ranking after every batch.

    The running totals are streaming state bounded by the number of keys;
    each published ranking is the partition ``batch_id=N`` of
    ``history_dir``.  With ``echo`` the ranking is also printed on the
    driver's console after every batch (it has at most a few rows).
    """
    totals = _live_totals(stream_flights(feed_stream, LIVE_FIELDS[job]), job)
    rank = _live_rank(job)

    def publish(batch: DataFrame, batch_id: int) -> None:
        ranking = rank(batch)
        write_batch_partition(ranking, history_dir, batch_id, files=1)
        if echo:
            ranking.orderBy("rank").show(truncate=False)

    return start_batches(totals, checkpoint, "complete", publish, trigger)


def latest_ranking(spark: SparkSession, history_dir: str, job: str | None = None) -> DataFrame:
    """The ranking published after the last batch; an empty one if ``job`` is
    given and has published nothing."""
    history = (spark.read.parquet(history_dir) if job is None else
               read_written(spark, history_dir, f"{LIVE_COLUMNS[job]}, rank int, batch_id bigint"))
    last = history.agg(F.max("batch_id")).first()[0]
    return history.where(F.col("batch_id") == last).drop("batch_id")

# ---------------------------------------------------------- running totals


def start_running_totals(feed_stream: DataFrame, job: str, emissions_dir: str,
                         checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Running totals (``airports`` or ``carriers``) that emit only the keys
    changed by each batch (update mode) into ``emissions_dir``."""
    totals = _live_totals(stream_flights(feed_stream, LIVE_FIELDS[job]), job)

    def emit(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, emissions_dir, batch_id, files=1)

    return start_batches(totals, checkpoint, "update", emit, trigger)


def latest_emissions(spark: SparkSession, emissions_dir: str, key: str) -> DataFrame:
    """For each key, the values of its last emission (a ``max`` over a struct
    led by the batch id, combined map-side: a key emitted in every batch
    never gathers its whole history in one task)."""
    job = "airports" if key == "airport" else "carriers"
    emitted = read_written(spark, emissions_dir, f"{LIVE_COLUMNS[job]}, batch_id bigint")
    values = [c for c in emitted.columns if c not in (key, "batch_id")]
    newest = F.max(F.struct("batch_id", *values)).alias("_newest")
    return emitted.groupBy(key).agg(newest).select(
        key, *[F.col(f"_newest.{c}").alias(c) for c in values])

# ------------------------------------------------------------------ counters


def start_counter_stream(feed_stream: DataFrame, counter: str, deltas_dir: str,
                         checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Add each batch's per-key delay sum and flight count to stored counters.

    A batch's deltas land in ``stream_name=<counter>-<query id>/batch_id=N``
    of ``deltas_dir`` (the counter-delta layout), replacing any earlier write
    of that batch; empty batches write nothing.  Counters are read by summing
    the deltas (:func:`tarmac.operators.counters.merge_totals`) or from a
    compacted table.
    """
    keys, measure, _, _ = COUNTERS[counter]
    flights = stream_flights(feed_stream, [*keys, measure])
    spark = feed_stream.sparkSession
    names: dict[str, str] = {}

    def write(batch: DataFrame, batch_id: int) -> None:
        if "stream" not in names:
            names["stream"] = f"{counter}-{query_id(spark, checkpoint)}"
        deltas = (batch.groupBy(*keys)
                  .agg(F.sum(measure).cast("long").alias("delay_sum"),
                       F.count(F.lit(1)).alias("total")))
        rows = deltas.select(
            F.lit(counter).alias("counter"), "origin",
            (F.col("dest") if "dest" in keys else F.lit(None).cast("string")).alias("dest"),
            (F.col("carrier") if "carrier" in keys else F.lit(None).cast("string"))
            .alias("carrier"),
            "delay_sum", "total", F.current_timestamp().alias("written_at")).persist()
        try:
            if _nonempty(rows):
                write_batch_partition(rows, deltas_dir, batch_id, files=1,
                                      stream_name=names["stream"])
        finally:
            rows.unpersist()

    return start_batches(flights, checkpoint, "append", write, trigger)


def read_deltas(spark: SparkSession, deltas_dir: str) -> DataFrame:
    """Stored deltas in the counter-delta column order."""
    return read_written(spark, deltas_dir, schemas.COUNTER_DELTAS).select(
        "stream_name", "batch_id", "counter", "origin", "dest", "carrier",
        "delay_sum", "total", "written_at")

# ----------------------------------------------------------------- snapshots


def start_snapshot_stream(feed_stream: DataFrame, counter: str, export_root: str,
                          checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """After every batch, export the running mean delay of every key of
    ``counter`` as a full snapshot folder ``<export_root>/<counter>.<batch>``."""
    keys, measure, _, _ = COUNTERS[counter]
    totals = (stream_flights(feed_stream, [*keys, measure]).groupBy(*keys)
              .agg(F.sum(measure).cast("long").alias("delay_sum"),
                   F.count(F.lit(1)).alias("total")))
    layout = SNAPSHOT_LINE[counter]

    def export(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("delayavg", mean("delay_sum", "total"))
        lines = rows.select(csv_line(*[F.col(c) for c in layout]).alias("line"))
        export_csv_folder(lines, export_root, counter, batch_id, files=1)

    return start_batches(totals, checkpoint, "complete", export, trigger)

# ---------------------------------------------------------------- trip legs

LEG_FIELDS = ["flightno", "origin", "dest", "carrier", "flight_date", "dep_time",
              "arr_delay"]


def freeze_request_keys(parsed_requests: DataFrame, path: str) -> DataFrame:
    """Write the request keys to ``path`` when a stream first starts and read them
    back, so that it sees the same requests after a restart.

    A first start that died while writing is written again beside what it left;
    keys that stand there twice match no flight twice.
    """
    spark = parsed_requests.sparkSession
    keys = trips.request_leg_keys(parsed_requests, with_dates=False)
    if not exists(spark, f"{path}/_SUCCESS"):
        keys.write.mode("append").parquet(path)
    return spark.read.schema(keys.schema).parquet(path)


def _candidate_stream(feed_stream: DataFrame, keys: DataFrame) -> DataFrame:
    decoded = decode.decode_flights(feed_stream).withColumn(
        "_half", trips.half_day(F.col("dep_time")))
    matched = decoded.join(broadcast_if_small(keys), ["origin", "dest", "_half"],
                           "left_semi").drop("_half")
    return decode.unique_messages(matched.select(*decode.MESSAGE_KEY, *LEG_FIELDS))


def start_leg_capture(feed_stream: DataFrame, request_keys: DataFrame, legs_dir: str,
                      checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every flight that could serve a request, with a new id, to the
    leg table ``legs_dir``; a retried batch replaces its own legs."""
    candidates = _candidate_stream(feed_stream, request_keys)

    def write(batch: DataFrame, batch_id: int) -> None:
        legs = batch.select(F.expr("uuid()").alias("id"), *LEG_FIELDS).persist()
        try:
            if _nonempty(legs):
                write_batch_partition(legs, legs_dir, batch_id)
        finally:
            legs.unpersist()

    return start_batches(candidates, checkpoint, "append", write, trigger)


def read_legs(spark: SparkSession, legs_dir: str) -> DataFrame:
    return read_written(spark, legs_dir, schemas.LEGS).select("id", *LEG_FIELDS)


def start_leg_export(feed_stream: DataFrame, request_keys: DataFrame, export_root: str,
                     checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Export every flight that could serve a request as a numbered CSV
    folder ``<export_root>/trip_legs.<batch>`` per non-empty batch, lines
    ``id,flightno,origin,dest,carrier,date,dep_time,arrival_delay``."""
    candidates = _candidate_stream(feed_stream, request_keys)

    def export(batch: DataFrame, batch_id: int) -> None:
        fields = [F.expr("uuid()"), F.col("flightno"), F.col("origin"), F.col("dest"),
                  F.col("carrier"), F.date_format("flight_date", "yyyy-MM-dd"),
                  F.col("dep_time"), F.col("arr_delay")]
        lines = batch.select(csv_line(*fields).alias("line")).persist()
        try:
            if _nonempty(lines):
                export_csv_folder(lines, export_root, "trip_legs", batch_id)
        finally:
            lines.unpersist()

    return start_batches(candidates, checkpoint, "append", export, trigger)
