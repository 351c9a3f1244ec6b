"""Jobs give the same rows from the typed flight table as from the feed, and
read it without parsing lines or dropping copies again."""

from __future__ import annotations

import pytest

from tarmac.plans import delays, feed, trips
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def flights(spark, tables_dir):
    return feed.ingest_flights(spark, tables_dir)


@pytest.mark.parametrize("job", [
    delays.top_airports, delays.weekday_ranking, delays.top_carriers_by_route,
    trips.trip_candidate_legs, trips.trip_options, trips.best_itinerary])
def test_typed_table_gives_the_same_rows(spark, tables_dir, flights, job):
    assert_same_rows(job(spark, tables_dir, flights=flights).toPandas(), job(spark, tables_dir).toPandas())


def test_typed_plan_neither_parses_nor_drops_copies(spark, tables_dir, flights):
    plan = delays.carrier_arrival_totals(spark, tables_dir, flights)._jdf.queryExecution().toString()
    assert "substring_index" not in plan and "msg_offset" not in plan.split("== Physical Plan ==")[1]
