"""Streams over a feed table that is a folder of part files, runs that resume,
streams that store nothing, and lookups by key."""

from __future__ import annotations

import os

import pytest

from tarmac.plans import counters, delays, exports, live, trips
from tarmac.sources.exports import read_export_files
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def tables(spark):
    """The sample tables, the feed in three part files, and room to add more."""
    import tempfile
    sample = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in os.listdir(sample):
        if name != "flight_lines.parquet":
            os.symlink(f"{sample}/{name}", f"{folder}/{name}")
    feed = spark.read.parquet(f"{sample}/flight_lines.parquet")
    feed.where("msg_offset % 2 = 0").repartition(3).write.parquet(f"{folder}/flight_lines.parquet")
    return folder, feed


def test_streams_read_every_part_file_and_resume(spark, tables, scratch):
    folder, feed = tables
    jobs = {live.top_airports_live: delays.top_airports, live.carrier_totals_stream: delays.carrier_arrival_totals,
            live.origin_dest_snapshot_stream: None, live.trip_leg_capture_stream: trips.trip_candidate_legs,
            live.trip_leg_export_stream: trips.trip_candidate_legs, live.trip_search_end_to_end: trips.trip_options}
    for turn in range(2):
        for stream, batch in jobs.items():
            found = stream(spark, folder, run_dir=f"{scratch}/{stream.__name__}")
            if batch is None:
                assert found.count() == delays.origin_dest_totals(spark, folder).count() > 0
            else:
                want = batch(spark, folder)
                shared = [c for c in found.columns if c in want.columns and c != "id"]
                assert_same_rows(found.select(shared).toPandas(), want.select(shared).toPandas())
        if turn == 0:
            feed.where("msg_offset % 2 = 1").repartition(2).write.mode("append").parquet(f"{folder}/flight_lines.parquet")


def test_streams_that_store_nothing(spark, tables, scratch):
    folder, feed = tables
    for name in ("flight_lines", "trip_requests"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    for stream in (live.ingest_flights_stream, live.top_airports_live, live.carrier_totals_stream,
                   live.counter_path_end_to_end, live.trip_leg_capture_stream, live.trip_search_end_to_end):
        found = stream(spark, scratch)
        assert found.columns == stream(spark, folder).columns and found.count() == 0


def test_lookups_need_their_whole_key(spark, tables):
    folder, _ = tables
    lookups = [(counters.route_lookup, {"origin": "?", "dest": "?"}), (trips.select_legs, {"origin": "?", "dest": "?", "flight_date": "2007-01-01"}),
               (exports.snapshot_lookup, {"root": "?", "origin": "?"})]
    for lookup, key in lookups:
        assert lookup(spark, folder, **key).count() == 0
        with pytest.raises(ValueError):
            lookup(spark, folder, **dict(list(key.items())[:1]))
    for lookup in (counters.origin_lookup, counters.destination_lookup):
        assert lookup(spark, folder, origin="?").count() == 0


def test_export_folders_under_a_path_with_a_space(spark, scratch):
    from tarmac.operators.exports import snapshot_rows
    root = f"{scratch}/with a space"
    spark.createDataFrame([("AAA,1.5,XX",)], "line string").write.text(f"{root}/origin_carrier.3")
    assert [(r.origin, r.carrier, r.delayavg) for r in snapshot_rows(read_export_files(spark, root)).collect()] == [("AAA", "XX", 1.5)]
