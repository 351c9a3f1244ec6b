"""Stored tables that streams keep current: any batches, a restart, copies and a
replayed batch leave what one batch job over the whole feed finds."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import numpy as np
from pyspark.sql import functions as F

from tarmac import schemas, versioned
from tarmac.operators import decode, seen
from tarmac.plans import feed as feed_plans, kept
from tarmac.streaming import answers, percentiles, tables
from tests.compare import assert_same_rows
from tests.conftest import duck
from tests.test_streaming import run_in_stages, sample


def _same(got, tables_dir, sql):
    assert_same_rows(got.toPandas(), duck(tables_dir).execute(sql).df())


def test_current_flights(spark, sample, scratch):
    run_in_stages(spark, sample, scratch, lambda s, c: tables.start_current_flights(s, f"{scratch}/table", c))
    _same(tables.current_flights(spark, f"{scratch}/table"), sample[0], kept.CURRENT_FLIGHTS_SQL)
    assert versioned.current(spark, f"{scratch}/table").number > 1
    one = tables.current_flights(spark, f"{scratch}/table", ["2008-03"]).select(F.date_format("flight_date", "yyyy-MM")).distinct()
    assert [r[0] for r in one.collect()] == ["2008-03"]


def test_daily_summary(spark, sample, scratch):
    run_in_stages(spark, sample, scratch, lambda s, c: tables.start_daily_summary(s, f"{scratch}/table", c))
    _same(tables.daily_summary(spark, f"{scratch}/table"), sample[0], kept.DAILY_DELAY_SUMMARY_SQL)
    first, last = dt.date(2008, 1, 1), dt.date(2008, 1, 31)
    part = tables.daily_summary(spark, f"{scratch}/table", first, last)
    whole = tables.daily_summary(spark, f"{scratch}/table").where(F.col("flight_date").between(first, last))
    assert_same_rows(part.toPandas(), whole.toPandas())


def test_live_totals_count_the_archive_once(spark, sample, scratch):
    feed = feed_plans.feed_table(spark, sample[0])
    old = decode.flights(feed.where(F.col("received_at") < F.lit(kept.HANDOVER)), ["origin", "dest", "carrier", "dow", "arr_delay"])
    tables.store_archive_totals(old, f"{scratch}/table")
    # The stream repeats the whole archive.
    run_in_stages(spark, sample, scratch, lambda s, c: tables.start_live_totals(s, kept.HANDOVER, f"{scratch}/table", c))
    _same(tables.live_totals(spark, f"{scratch}/table"), sample[0], kept.LIVE_TOTALS_FROM_ARCHIVE_SQL)


def test_handover_changes_only_what_is_archived(spark, sample):
    runs = [kept.live_totals_from_archive(spark, sample[0], handover=dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc)).toPandas()
            for year in (2000, 2100)]
    assert runs[0]["archived"].sum() == 0 and (runs[1]["archived"] == runs[1]["total"]).all()
    assert_same_rows(runs[0].drop(columns="archived"), runs[1].drop(columns="archived"))


def test_percentiles_are_within_a_point_of_rank(spark, sample, scratch):
    run_in_stages(spark, sample, scratch, lambda s, c: percentiles.start_delay_summaries(s, f"{scratch}/summaries", c))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in percentiles.delay_percentiles(spark, f"{scratch}/summaries").collect()}
    delays = {}
    for f in decode.flights(feed_plans.feed_table(spark, sample[0])).collect():
        for key, delay in ((("origin_carrier", f.origin, None, f.carrier), f.dep_delay), (("origin_dest", f.origin, f.dest, None), f.dep_delay),
                           (("route_carrier", f.origin, f.dest, f.carrier), f.arr_delay)):
            delays.setdefault(key, []).append(delay)
    assert set(got) == set(delays)
    for key, (total, *values) in got.items():
        own = np.array(delays[key])
        assert total == len(own) and values == sorted(values)
        for p, value in zip((50, 90, 95), values):
            assert value in own and (own <= value).mean() >= (p - 1) / 100 and (own >= value).mean() >= (99 - p) / 100


def test_trip_answers_whichever_stream_is_ahead(spark, sample, scratch):
    tables_dir = sample[0]
    landing = f"{scratch}/requests"
    os.makedirs(landing)

    def start(stream, checkpoint):
        # The requests come after half of the feed.
        if os.path.exists(checkpoint) and not os.listdir(landing):
            shutil.copyfile(f"{tables_dir}/trip_requests.parquet", f"{landing}/a.parquet")
        requests = spark.readStream.schema(schemas.TRIP_REQUESTS).parquet(landing)
        return answers.start_trip_answers(requests, stream, f"{scratch}/tables", checkpoint)

    run_in_stages(spark, sample, scratch, start)
    _same(answers.trip_answers(spark, f"{scratch}/tables"), tables_dir, kept.TRIP_ANSWERS_LIVE_SQL)


def test_memory_of_messages_in_order_is_small():
    whole = np.ones(seen.SPAN, bool)
    assert len(seen.pack_seen(whole)) == 8
    rng = np.random.default_rng(1)
    for share in (0, 0.001, 0.5, 0.999):
        some = rng.random(seen.SPAN) < share
        assert (seen.unpack_seen(seen.pack_seen(some)) == some).all() and len(seen.pack_seen(some)) <= seen.SPAN // 8 + 1
