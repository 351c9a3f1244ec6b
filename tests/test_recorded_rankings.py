"""Rankings over counter totals whose ranking and means (to six decimals)
are known, fed in shuffled order: the same order and means must come out."""

from __future__ import annotations

import datetime as dt
import random

from tarmac import schemas
from tarmac.operators import counters

# (origin, carrier, departure-delay sum, flights, known mean), in ranked order.
ORIGIN_CARRIER = [
    ("SRQ", "AA", 49473, 10146, 4.876109),
    ("SRQ", "UA", 29404, 5757, 5.107521),
    ("SRQ", "RU", 7685, 1476, 5.206640),
    ("SRQ", "US", 118805, 20479, 5.801309),
    ("SRQ", "TZ", 7841, 1334, 5.877811),
    ("SRQ", "TW", 80583, 13099, 6.151844),
    ("SRQ", "DL", 334126, 53803, 6.210174),
    ("SRQ", "EA", 40209, 5890, 6.826655),
    ("SRQ", "YV", 7855, 1115, 7.044843),
    ("SRQ", "NW", 78555, 10862, 7.232094),
]

# (origin, dest, carrier, arrival-delay sum, flights, known mean), in ranked order.
ROUTE_CARRIER = [
    ("LGA", "BOS", "TW", 0, 1, 0.000000),
    ("LGA", "BOS", "PA", 110979, 20489, 5.416516),
    ("LGA", "BOS", "DL", 564608, 91112, 6.196857),
    ("LGA", "BOS", "US", 247465, 38120, 6.491737),
    ("LGA", "BOS", "EA", 66848, 7909, 8.452143),
    ("LGA", "BOS", "MQ", 283246, 17468, 16.215136),
    ("LGA", "BOS", "NW", 14234, 781, 18.225352),
    ("LGA", "BOS", "OH", 1947, 74, 26.310811),
    ("LGA", "BOS", "AA", 57, 2, 28.500000),
]

WRITTEN = dt.datetime(2026, 11, 2)


def _deltas(spark):
    rows = [("s", 0, "origin_carrier", o, None, c, total_delay, n, WRITTEN)
            for o, c, total_delay, n, _ in ORIGIN_CARRIER]
    rows += [("s", 0, "route_carrier", o, d, c, total_delay, n, WRITTEN)
             for o, d, c, total_delay, n, _ in ROUTE_CARRIER]
    random.Random(7).shuffle(rows)
    return spark.createDataFrame(rows, schemas.COUNTER_DELTAS)


def test_origin_ranking_matches_known_ranking(spark):
    merged = counters.merge_totals(_deltas(spark))
    ranked = counters.counter_ranking(merged, "origin_carrier").orderBy("rank").collect()
    assert [r.carrier for r in ranked] == [c for _, c, _, _, _ in ORIGIN_CARRIER]
    assert [round(r.depdelayavg, 6) for r in ranked] == [m for *_, m in ORIGIN_CARRIER]


def test_route_ranking_matches_known_ranking(spark):
    merged = counters.merge_totals(_deltas(spark))
    ranked = counters.counter_ranking(merged, "route_carrier").orderBy("rank").collect()
    assert [r.carrier for r in ranked] == [c for _, _, c, _, _, _ in ROUTE_CARRIER]
    assert [round(r.arrdelayavg, 6) for r in ranked] == [m for *_, m in ROUTE_CARRIER]
