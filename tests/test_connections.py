"""Onward connections against plain counting, and at a busy airport."""

import random
import time
from collections import Counter

from pyspark.sql import functions as F

from tarmac.operators.connections import missed_connections

SCHEMA = "origin string, dest string, carrier string, arr_delay bigint, leaves bigint, due bigint"


def test_connections_equal_plain_counting(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(400):
        leaves = rng.randrange(14_000 * 1440, 14_003 * 1440)
        rows.append((*rng.choices("ABC", k=2), rng.choice("xyz"), rng.choice([-9, 0, 1, 25, 90, 239, 5000]), leaves,
                     leaves + rng.randrange(300)))
    flights = spark.createDataFrame(rows, SCHEMA)
    for shortest, longest in ((30, 240), (0, 0), (45, 3000)):
        found, missed = Counter(), Counter()
        for _, dest, carrier, late, _, due in rows:
            waits = [leaves - due for origin, _, _, _, leaves, _ in rows if origin == dest and shortest <= leaves - due <= longest]
            found[dest, carrier] += len(waits)
            missed[dest, carrier] += sum(w - min(late, longest) < shortest for w in waits)
        got = missed_connections(flights, shortest, longest).collect()
        assert {(r.airport, r.carrier): (r.connections, r.missed) for r in got} == {
            k: (n, missed[k]) for k, n in found.items() if n}


def test_a_busy_airport_takes_no_longer_for_its_many_departures(spark):
    # 400,000 arrivals on one day, each at its own minute and delay, and a departure every minute.
    day = 14_000 * 1440
    arrivals = spark.range(400_000).select(
        F.lit("A").alias("origin"), F.lit("HUB").alias("dest"), F.concat(F.lit("c"), F.col("id") % 3).alias("carrier"),
        (F.col("id") % 241).alias("arr_delay"), F.lit(day).cast("long").alias("leaves"), (day + F.col("id") % 1440).alias("due"))
    departures = spark.range(1440 * 2).select(
        F.lit("HUB").alias("origin"), F.lit("B").alias("dest"), F.lit("c0").alias("carrier"), F.lit(0).cast("long").alias("arr_delay"),
        (day + F.col("id")).alias("leaves"), (day + F.col("id") + 60).alias("due"))
    start = time.monotonic()
    got = missed_connections(arrivals.union(departures)).agg(F.sum("connections")).first()[0]
    assert got == 400_000 * 211
    assert time.monotonic() - start < 15
