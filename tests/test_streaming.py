"""Streams over a feed that lands in several files, with a stop and restart
from the checkpoint, copies of messages in later files and a replayed last
batch.  Whatever the batching, the final output equals the batch job over
the whole feed."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tarmac.operators import counters, decode, exports, trips
from tarmac.plans import delays, feed as feed_plans, trips as trip_plans
from tarmac.sources.exports import read_export_files
from tarmac.sources.feed import read_feed_stream
from tarmac.streaming import jobs
from tests.compare import assert_same_rows

PARTS = 4


@pytest.fixture(scope="module")
def sample(spark):
    import tempfile
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    feed = feed_plans.feed_table(spark, tables)
    staged = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part in range(PARTS):
        (feed.where(F.col("msg_offset") % PARTS == part).coalesce(1)
         .write.parquet(f"{staged}/part{part}"))
    # Copies of already-sent messages arriving again in a later file.
    feed.where(F.col("msg_offset") % 7 == 0).coalesce(1).write.parquet(f"{staged}/copies")
    return tables, staged


def _land(staged, landing, names):
    os.makedirs(landing, exist_ok=True)
    for name in names:
        for path in glob.glob(f"{staged}/{name}/*.parquet"):
            os.link(path, f"{landing}/{name}-{os.path.basename(path)}")


def _replay_last_batch(checkpoint):
    commits = sorted(glob.glob(f"{checkpoint}/commits/[0-9]*"),
                     key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    checksum = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def run_in_stages(spark, sample, scratch, start):
    """Land half the files, run; land the rest and the copies, restart;
    then forget the last commit and restart once more (a replay)."""
    _, staged = sample
    landing = f"{scratch}/landing"
    checkpoint = f"{scratch}/checkpoint"

    def run():
        stream = read_feed_stream(spark, landing, max_files_per_trigger=1)
        jobs.run_to_end(start(stream, checkpoint))

    _land(staged, landing, ["part0", "part1"])
    run()
    _land(staged, landing, ["part2", "copies", "part3"])
    run()
    _replay_last_batch(checkpoint)
    run()


def test_ingest_stream(spark, sample, scratch):
    tables, _ = sample
    run_in_stages(spark, sample, scratch, lambda s, c: jobs.start_ingest(
        s, f"{scratch}/flights", f"{scratch}/rejects", c))
    got = spark.read.parquet(f"{scratch}/flights").select(*decode.FLIGHT_COLUMNS)
    want = decode.flights(feed_plans.feed_table(spark, tables))
    assert_same_rows(got.toPandas(), want.toPandas())
    rejects = spark.read.parquet(f"{scratch}/rejects").drop("batch_id")
    assert_same_rows(rejects.toPandas(), feed_plans.rejected_lines(spark, tables).toPandas())


def test_live_ranking_and_history(spark, sample, scratch):
    tables, _ = sample
    run_in_stages(spark, sample, scratch, lambda s, c: jobs.start_live_ranking(
        s, "carriers", f"{scratch}/history", c))
    got = jobs.latest_ranking(spark, f"{scratch}/history")
    want = delays.top_carriers(spark, tables)
    assert_same_rows(got.select(*want.columns).toPandas(), want.toPandas())
    assert spark.read.parquet(f"{scratch}/history").select("batch_id").distinct().count() > 2


def test_running_totals_never_decrease(spark, sample, scratch):
    tables, _ = sample
    run_in_stages(spark, sample, scratch, lambda s, c: jobs.start_running_totals(
        s, "airports", f"{scratch}/emissions", c))
    got = jobs.latest_emissions(spark, f"{scratch}/emissions", "airport")
    assert_same_rows(got.select("airport", "total").toPandas(),
                     delays.airport_traffic(spark, tables).toPandas())
    emitted = spark.read.parquet(f"{scratch}/emissions").toPandas()
    for _, group in emitted.sort_values("batch_id").groupby("airport"):
        assert group["total"].is_monotonic_increasing


def test_counter_stream(spark, sample, scratch):
    tables, _ = sample
    run_in_stages(spark, sample, scratch, lambda s, c: jobs.start_counter_stream(
        s, "route_carrier", f"{scratch}/deltas", c))
    merged = counters.merge_totals(jobs.read_deltas(spark, f"{scratch}/deltas"))
    got = merged.select("origin", "dest", "carrier", F.col("delay_sum").alias("arrdelay"),
                        "total")
    want = delays.route_carrier_totals(spark, tables).drop("arrdelayavg")
    assert_same_rows(got.toPandas(), want.toPandas())


def test_snapshot_stream(spark, sample, scratch):
    tables, _ = sample
    run_in_stages(spark, sample, scratch, lambda s, c: jobs.start_snapshot_stream(
        s, "origin_dest", f"{scratch}/exports", c))
    files = read_export_files(spark, f"{scratch}/exports")
    assert exports.export_folder_scan(files).select("n").distinct().count() > 2
    got = exports.snapshot_rows(files).select("origin", "dest", "delayavg")
    want = delays.origin_dest_totals(spark, tables).select(
        "origin", "dest", F.col("depdelayavg").alias("delayavg"))
    assert_same_rows(got.toPandas(), want.toPandas())


def _requests(spark, tables):
    return trip_plans.parsed_requests(spark, tables)


def test_leg_capture_and_export(spark, sample, scratch):
    tables, _ = sample
    keys = jobs.freeze_request_keys(_requests(spark, tables), f"{scratch}/keys")
    run_in_stages(spark, sample, f"{scratch}/capture", lambda s, c: jobs.start_leg_capture(
        s, keys, f"{scratch}/legs", c))
    want = trip_plans.trip_candidate_legs(spark, tables).drop("feed_partition", "msg_offset")
    legs = jobs.read_legs(spark, f"{scratch}/legs")
    assert legs.select("id").distinct().count() == legs.count()
    assert_same_rows(legs.drop("id").toPandas(), want.toPandas(), list(want.columns))

    run_in_stages(spark, sample, f"{scratch}/export", lambda s, c: jobs.start_leg_export(
        s, keys, f"{scratch}/exports", c))
    scanned = exports.export_folder_scan(read_export_files(spark, f"{scratch}/exports"))
    loaded = exports.leg_table(scanned).withColumnRenamed("arrival_delay", "arr_delay")
    assert_same_rows(loaded.select(*want.columns).toPandas(), want.toPandas())
    # Answers from the stored legs equal answers from the feed.
    from_legs = trips.trip_options(legs, _requests(spark, tables))
    assert_same_rows(from_legs.toPandas(), trip_plans.trip_options(spark, tables).toPandas())
