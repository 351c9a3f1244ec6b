"""Trip requests answered from exported legs, with known answers.  All legs and
requests are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from tarmac import schemas
from tarmac.plans import exports

LEGS = [
    "a1,11,BOS,ATL,DL,2008-04-03,0700,9",
    "a2,12,BOS,ATL,AA,2008-04-03,0800,4",
    "a3,12,BOS,ATL,AA,2008-04-03,0800,4",     # ties with a2 but for its id
    "a4,13,BOS,ATL,AA,2008-04-03,,0",         # no departure time: an option, never the best
    "a5,14,BOS,ATL,AA,2008-04-03,1200,0",     # noon is neither half of the day
    "b1,21,ATL,LAX,DL,2008-04-05,1300,7",
    "b2,22,ATL,LAX,DL,2008-04-05,1100,0",     # a second leg flies in the afternoon
    "b3,23,ATL,LAX,DL,2008-04-06,1300,0",     # and two days later
]


@pytest.fixture
def tables(spark, scratch):
    folder, at = "/exports/run/trip_legs.3", dt.datetime(2026, 11, 2)
    rows = [(f"{folder}/_SUCCESS", None, None, at)]
    rows += [(f"{folder}/part-00000", n, line, at) for n, line in enumerate(LEGS, 1)]
    spark.createDataFrame(rows, schemas.EXPORT_FILES).write.parquet(f"{scratch}/export_files.parquet")
    requests = [(1, "BOS:ATL:LAX", "4/3/2008", at), (2, "BOS:ATL:SEA", "4/3/2008", at), (3, "BOS:ATL", "4/3/2008", at)]
    spark.createDataFrame(requests, schemas.TRIP_REQUESTS).write.parquet(f"{scratch}/trip_requests.parquet")
    return scratch


def test_options(spark, tables):
    rows = exports.trip_options_from_legs(spark, tables).collect()
    assert sorted((r.request_id, r.leg, r.position, r.id) for r in rows) == [
        (1, 1, 1, "a4"), (1, 1, 2, "a2"), (1, 1, 3, "a3"), (1, 1, 4, "a1"), (1, 2, 1, "b1"),
        (2, 1, 1, "a4"), (2, 1, 2, "a2"), (2, 1, 3, "a3"), (2, 1, 4, "a1")]


def test_best_itinerary(spark, tables):
    rows = exports.best_itinerary_from_legs(spark, tables).collect()
    assert [tuple(r) for r in rows] == [(1, "a2", "b1", 11)]
