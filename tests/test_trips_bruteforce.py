"""The best itinerary of every trip equals an exhaustive search over all
pairs of legs, done in pandas on the small sample."""

from __future__ import annotations

import pandas as pd

from tarmac.operators import trips
from tarmac.plans import feed as feed_plans

ORDER = ["arr_delay", "dep_time", "carrier", "flightno"]


def test_best_itinerary_all_equals_exhaustive_search(spark, tables_dir):
    flights = feed_plans.flights_table(spark, tables_dir, list(trips.LEG_COLUMNS))
    got = trips.best_itinerary_all(flights).toPandas()

    legs = flights.toPandas()
    legs = legs[legs.flight_date.notna() & (legs.dep_time != 0)]
    first = legs[legs.dep_time < 1200]
    second = legs[legs.dep_time > 1200].copy()
    second["meet_date"] = second.flight_date - pd.Timedelta(days=2)
    pairs = first.merge(second, left_on=["dest", "flight_date"],
                        right_on=["origin", "meet_date"], suffixes=("_1", "_2"))
    pairs["total_delay"] = pairs.arr_delay_1 + pairs.arr_delay_2
    pairs = pairs.sort_values(["total_delay"] + [f"{c}_1" for c in ORDER]
                              + [f"{c}_2" for c in ORDER])
    best = pairs.groupby(["origin_1", "dest_1", "dest_2", "flight_date_1"],
                         as_index=False).first()
    want = {(r.origin_1, r.dest_1, r.dest_2, r.flight_date_1):
            (r.flightno_1, r.carrier_1, r.flightno_2, r.carrier_2, r.total_delay)
            for r in best.itertuples()}
    have = {(r.x, r.y, r.z, r.trip_date):
            (r.leg1_flightno, r.leg1_carrier, r.leg2_flightno, r.leg2_carrier, r.total_delay)
            for r in got.itertuples()}
    assert have == want
