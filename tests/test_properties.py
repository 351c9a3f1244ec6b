"""Properties that hold on any feed: shares add up, lookups with a given key
return that key's rows of the full ranking, and every flight appears twice
among the airport endpoints."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tarmac.plans import counters, delays, feed, trips


def test_route_shares_add_up(spark, tables_dir):
    shares = delays.route_carrier_share(spark, tables_dir)
    sums = shares.groupBy("origin", "dest").agg(F.sum("flight_share").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0


def test_lookup_with_key_is_a_slice_of_the_ranking(spark, tables_dir):
    ranking = counters.counter_ranking_origin_carrier(spark, tables_dir)
    origin = ranking.orderBy("origin").first()["origin"]
    got = counters.origin_lookup(spark, tables_dir, origin).collect()
    want = ranking.where(F.col("origin") == origin).collect()
    assert sorted(got) == sorted(want)


def test_select_legs_with_parameters(spark, tables_dir):
    flights = feed.flights_table(spark, tables_dir, ["origin", "dest", "flight_date"])
    row = flights.where(F.col("flight_date").isNotNull()).orderBy(
        "origin", "dest", "flight_date").first()
    legs = trips.select_legs(spark, tables_dir, row.origin, row.dest, row.flight_date)
    expected = flights.where((F.col("origin") == row.origin) & (F.col("dest") == row.dest)
                             & (F.col("flight_date") == row.flight_date)).count()
    assert legs.count() == expected > 0
    assert trips.select_legs(spark, tables_dir, row.origin, row.dest,
                             dt.date(1999, 1, 1)).count() == 0


def test_endpoints_are_two_per_flight(spark, tables_dir):
    endpoints = feed.explode_endpoints(spark, tables_dir)
    flights = feed.flights_table(spark, tables_dir, ["origin"]).count()
    assert endpoints.count() == 2 * flights
    assert endpoints.groupBy("feed_partition", "msg_offset").count().where(
        F.col("count") != 2).count() == 0
