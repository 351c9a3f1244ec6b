"""A hand-written feed with known answers for decoding, the noon rule, ties
and blank values.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators import decode, totals, trips
from tarmac.plans import delays, live

LINES = [
    "Id,FlightDate,FlightNum,Origin,Dest,,Carrier,,ArrDelay,,DepTime,DepDelay,,DayOfWeek",
    ",2008-04-03,101,BOS,ATL,,DL,,20,,0556,10,,4",
    ",2008-04-03,102,BOS,ATL,,FL,,-7,,0853,-3,,4",
    ",2008-04-03,103,BOS,ATL,,DL,,,,,,,4",
    ",2008-04-03,104, BOS ,ATL,,FL,,5,,1200,4,,4",
    ",2008-04-05,201,ATL,LAX,,DL,,9,,1201,6,,6",
    ",2008-04-05,202,ATL,LAX,,FL,,3.00,,1200,2,,6",
    ",2008-04-04,203,ATL,LAX,,DL,,1,,1500,0,,5",
    ",2008-04-05,204,ATL,LAX,,AA,,30,,1159,25,,9",
    ",2008-04-05,205,ATL,LAX,,AA,,2,,2359,1,,6",
    ",2008-04-05,206,ATL",
    None,
]


@pytest.fixture(scope="module")
def feed(spark):
    ts = dt.datetime(2026, 11, 2)
    rows = [(0, i, ts, None, line) for i, line in enumerate(LINES)]
    # The same message read twice: it must count once.
    rows.append((0, 1, ts, None, LINES[1]))
    return spark.createDataFrame(rows, schemas.FEED)


@pytest.fixture(scope="module")
def flights(feed):
    return decode.flights(feed)


def test_header_dropped_short_and_null_rejected(feed, flights):
    assert flights.count() == 9
    rejects = {(r.msg_offset, r.reason) for r in decode.rejected_lines(feed).collect()}
    assert rejects == {(10, "short"), (11, "null")}


def test_decoded_values(flights):
    row = flights.where(F.col("flightno") == 104).first()
    assert (row.origin, row.dep_time, row.dow) == ("BOS", 1200, 4)
    blank = flights.where(F.col("flightno") == 103).first()
    assert (blank.arr_delay, blank.dep_time, blank.dep_delay) == (0, 0, 0)
    assert flights.where(F.col("flightno") == 202).first().arr_delay == 0


def _rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("rank").collect()]


def test_top_airports(flights):
    ranked = delays.rank_top_airports(totals.airport_traffic(flights))
    assert _rows(ranked, "airport", "total") == [("ATL", 9), ("LAX", 5), ("BOS", 4)]


def test_top_carriers(flights):
    ranked = delays.rank_top_carriers(totals.carrier_arrival_totals(flights))
    assert _rows(ranked, "carrier", "arrdelay", "total") == [
        ("FL", 5, 3), ("DL", 30, 4), ("AA", 32, 2)]


def test_weekday_ranking(flights):
    ranked = delays.rank_weekdays(totals.weekday_arrival_totals(flights))
    assert _rows(ranked, "dow", "arrdelay", "total") == [
        ("THU", 1, 1), ("FRI", 11, 3), ("WED", 25, 4)]


def test_per_origin_and_route_rankings(flights):
    by_origin = delays.rank_carriers_by_origin(totals.origin_carrier_totals(flights))
    got = [(r.origin, r.carrier, r.depdelay, r.total)
           for r in by_origin.orderBy("origin", "rank").collect()]
    assert got == [("ATL", "FL", 2, 1), ("ATL", "DL", 6, 2), ("ATL", "AA", 26, 2),
                   ("BOS", "FL", 4, 2), ("BOS", "DL", 10, 2)]
    by_route = delays.rank_carriers_by_route(totals.route_carrier_totals(flights))
    got = [(r.origin, r.dest, r.carrier, r.arrdelay, r.total)
           for r in by_route.orderBy("origin", "rank").collect()]
    assert got == [("ATL", "LAX", "FL", 0, 1), ("ATL", "LAX", "DL", 10, 2),
                   ("ATL", "LAX", "AA", 32, 2), ("BOS", "ATL", "FL", 5, 2),
                   ("BOS", "ATL", "DL", 20, 2)]


def _requests(spark, *trips_and_dates):
    rows = [(i, trip, date, dt.datetime(2026, 11, 2))
            for i, (trip, date) in enumerate(trips_and_dates)]
    return trips.parse_trip_requests(spark.createDataFrame(rows, schemas.TRIP_REQUESTS))


def test_candidate_legs_and_noon_rule(spark, flights):
    parsed = _requests(spark, ("BOS:ATL:LAX", "4/3/2008"))
    got = sorted(r.flightno for r in trips.trip_candidate_legs(flights, parsed).collect())
    assert got == [101, 102, 103, 201, 203, 205]
    both = _requests(spark, ("BOS:ATL:LAX", "4/3/2008"), ("ATL:LAX:SEA", "4/5/2008"))
    got = sorted(r.flightno for r in trips.trip_candidate_legs(flights, both).collect())
    assert got == [101, 102, 103, 201, 203, 204, 205]


def test_trip_options_apply_noon_per_request(spark, flights):
    both = _requests(spark, ("BOS:ATL:LAX", "4/3/2008"), ("ATL:LAX:SEA", "4/5/2008"))
    options = trips.trip_options(flights, both).where(F.col("request_id") == 0)
    got = [(r.leg, r.position, r.flightno) for r in options.orderBy("leg", "position").collect()]
    assert got == [(1, 1, 103), (1, 2, 102), (1, 3, 101), (2, 1, 205), (2, 2, 201)]


def test_best_itinerary_skips_blank_departures(spark, flights):
    parsed = _requests(spark, ("BOS:ATL:LAX", "4/3/2008"), ("BOS:ATL:LAX", "4/4/2008"))
    best = trips.best_itinerary(flights, parsed).collect()
    assert len(best) == 1
    row = best[0]
    assert (row.leg1_flightno, row.leg2_flightno, row.total_delay) == (102, 205, 2)


def test_ingest_by_month_keeps_the_same_rows(spark, scratch):
    import os

    from tarmac.plans import feed as feed_plans
    from tests.compare import assert_same_rows

    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    plain = feed_plans.ingest_flights(spark, tables, f"{scratch}/plain")
    monthly = feed_plans.ingest_flights(spark, tables, f"{scratch}/monthly", by_month=True)
    assert os.path.isdir(f"{scratch}/monthly/flights/flight_month=2008-04")
    assert_same_rows(monthly.toPandas(), plain.toPandas())


def test_feed_quality_counts(spark, feed):
    from tarmac.operators.quality import feed_quality

    (row,) = feed_quality(feed).collect()
    # 12 messages (one sent twice), 9 flights, 1 header, 1 short, 1 null;
    # flight 204 has day code 9 and flight 103 a blank departure time.
    assert (row.messages, row.copies, row.flights, row.headers, row.short_lines,
            row.null_lines) == (12, 1, 9, 1, 1, 1)
    assert (row.bad_flight_date, row.bad_weekday, row.blank_departure) == (0, 1, 1)


def test_ranking_history_of_a_feed_without_flights(spark, scratch):
    header = "Year,FlightDate,FlightNum,Origin,Dest,Market,Carrier,a,b,c,d,e,f,g"
    (spark.createDataFrame([(0, 1, None, None, header)], schemas.FEED).coalesce(1).write.parquet(f"{scratch}/flight_lines.parquet"))
    assert live.live_ranking_history(spark, scratch).collect() == []
