"""Trip requests answered while requests and flights are still arriving.

Three keyed tables are kept: the best leg so far per route, date and half day, the open
requests, and the answers.  A batch improves some legs and brings some requests; only
requests that it touches are answered again.  Everything kept is a minimum, which copies,
late messages and replayed batches do not change, so no message need be remembered.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac import versioned
from tarmac.operators import decode, trips
from tarmac.operators.joins import broadcast_if_small
from tarmac.streaming.jobs import query_id, start_batches

BEST = "struct<arr_delay:bigint,dep_time:bigint,carrier:string,flightno:bigint>"
LEGS = f"origin string, dest string, flight_date date, _half string, best {BEST}, received_at timestamp"
REQUESTS = ("month string, request_id bigint, requested_at timestamp, x string, y string, z string, trip_date date, "
            "well_formed boolean")
ANSWERS = f"request_id bigint, answered_at timestamp, leg1 {BEST}, leg2 {BEST}"
SLICES_OF_ANSWERS = 32


def _month(date: str | Column) -> Column:
    return F.date_format(date, "yyyy-MM")


def _best(legs: DataFrame) -> DataFrame:
    return legs.groupBy(*trips.LEG_KEY).agg(F.min("best").alias("best"), F.min("received_at").alias("received_at"))


def _best_answers(answers: DataFrame) -> DataFrame:
    return answers.groupBy("request_id").agg(*[F.min(c).alias(c) for c in ("answered_at", "leg1", "leg2")])


def _answer(requests: DataFrame, legs: DataFrame) -> DataFrame:
    """What can be answered of ``requests`` with the best ``legs``."""
    wanted = trips.request_legs(requests).select("request_id", "leg", *trips.LEG_KEY)
    of = lambda leg, column: F.max(F.when(F.col("leg") == leg, F.col(column)))
    pairs = legs.join(broadcast_if_small(wanted), trips.LEG_KEY).groupBy("request_id").agg(
        of(1, "best").alias("leg1"), of(2, "best").alias("leg2"), of(1, "received_at").alias("_first"), of(2, "received_at").alias("_second"))
    asked = requests.select("request_id", "requested_at").distinct()
    return (pairs.where("leg1 is not null and leg2 is not null").join(asked, "request_id")
            .select("request_id", F.greatest("requested_at", "_first", "_second").alias("answered_at"), "leg1", "leg2"))


def start_trip_answers(requests_stream: DataFrame, feed_stream: DataFrame, tables_dir: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Keep the best answer to every trip request under ``tables_dir``; requests and
    flights may come in any order, and either may be ahead."""
    spark = feed_stream.sparkSession
    legs = (decode.decode_flights(feed_stream, keep=["received_at"])
            .withColumn("_half", trips.half_day(F.col("dep_time")))
            .where((F.col("dep_time") != 0) & (F.col("_half") != "noon") & F.col("flight_date").isNotNull())
            .select(*trips.LEG_KEY, F.struct(*trips.LEG_ORDER).alias("best"), "received_at"))
    rows = legs.unionByName(requests_stream.select("request_id", "trip", "start_date", "requested_at"), allowMissingColumns=True)
    writer = functools.cache(lambda: query_id(spark, checkpoint))

    def answer(batch: DataFrame, batch_id: int) -> None:
        update = lambda changes, name, schema, slice_of, merge: versioned.update_slices(
            changes, f"{tables_dir}/{name}", schema, slice_of, merge, writer(), batch_id)
        batch.persist()
        try:
            better = _best(batch.where("best is not null")).persist()
            update(better, "legs", LEGS, _month("flight_date"), _best)
            asked = batch.where("request_id is not null")
            parsed = trips.parse_trip_requests(asked).where("well_formed").join(asked.select("request_id", "requested_at"), "request_id")
            months = F.array_distinct(F.array(_month("trip_date"), _month(F.date_add("trip_date", trips.LAYOVER_DAYS))))
            new = parsed.withColumn("month", F.explode(months))
            update(new, "requests", REQUESTS, F.col("month"), lambda rows: rows.distinct())

            # Requests that this batch brought, and those with a leg that it has news of.
            news = [r[0] for r in better.select(_month("flight_date")).distinct().collect()]
            known = versioned.read_slices(spark, f"{tables_dir}/requests", REQUESTS, news).drop("month").distinct()
            touched = trips.request_legs(known).join(better.select(*trips.LEG_KEY), trips.LEG_KEY, "left_semi").select("request_id")
            open_ = known.join(touched.distinct(), "request_id", "left_semi").unionByName(new.drop("month")).distinct().persist()
            reach = [r[0] for r in open_.select(F.explode(months)).distinct().collect()]
            stored = versioned.read_slices(spark, f"{tables_dir}/legs", LEGS, reach)
            update(_answer(open_, stored), "answers", ANSWERS, F.pmod("request_id", F.lit(SLICES_OF_ANSWERS)), _best_answers)
            open_.unpersist()
            better.unpersist()
        finally:
            batch.unpersist()

    return start_batches(rows, checkpoint, "append", answer, trigger)


def trip_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best pair of legs known for each request, and when it could first be answered."""
    answers = versioned.read_slices(spark, f"{tables_dir}/answers", ANSWERS)
    return answers.select(
        "request_id", "answered_at", *[F.col(f"{leg}.{c}").alias(f"{leg}_{c}") for leg in ("leg1", "leg2") for c in ("flightno", "carrier")],
        (F.col("leg1.arr_delay") + F.col("leg2.arr_delay")).alias("total_delay"))
