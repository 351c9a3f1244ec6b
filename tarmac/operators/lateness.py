"""How far behind the feed's newest flight date each flight arrives.

A feed may replay years within days, so lateness is measured in flight dates:
the days between a flight's date and the latest one received before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import iso_date_strict
from tarmac.operators import decode
from tarmac.operators.joins import broadcast_if_small
from tarmac.operators.quality import utc_day


def latest_dates(dated: DataFrame) -> DataFrame:
    """When the latest flight date received so far changed: ``received_day,
    after, upto, latest``, one row per UTC day that an interval touches.

    A message received after ``after`` and not later than ``upto`` finds
    ``latest``.  Only the first receipt of each flight date matters, so the
    running maximum is over calendar dates, not over messages.
    """
    by_date = dated.groupBy("flight_date").agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    # The last receipts bring no new date; they end the last interval.
    changes = (by_date.select(F.inline(F.array(
                   F.struct(F.col("first").alias("after"), F.col("flight_date").alias("latest")),
                   F.struct(F.col("last").alias("after"), F.lit(None).cast("date").alias("latest")))))
               .where(F.col("after").isNotNull())
               .groupBy("after").agg(F.max("latest").alias("latest")))
    in_time = Window.orderBy("after")
    steps = changes.select("after", F.max("latest").over(in_time).alias("latest"),
                           F.lead("after").over(in_time).alias("upto")).where(F.col("upto").isNotNull())
    days = F.sequence(utc_day(F.col("after")), utc_day(F.col("upto")))
    return steps.select(F.explode(days).alias("received_day"), "after", "upto", "latest")


def late_arrivals(feed: DataFrame, min_days: int = 21) -> DataFrame:
    """``received_day, flights, late_flights, max_days_late`` per UTC receipt
    day with dated flights; ``min_days`` or more count as late."""
    valid = decode.classify_messages(feed).where(F.col("kind") == "flight")
    dated = valid.select(*decode.MESSAGE_KEY, "received_at",
                         iso_date_strict(decode.field(F.col("value"), 1)).alias("flight_date"))
    dated = dated.where(F.col("flight_date").isNotNull())
    flights = decode.unique_messages(dated).withColumn("received_day", utc_day(F.col("received_at")))
    # A few rows per calendar date; receipt days are too few to deal all flights by.
    steps = broadcast_if_small(latest_dates(dated))
    inside = ((flights["received_day"] == steps["received_day"])
              & (flights["received_at"] > steps["after"]) & (flights["received_at"] <= steps["upto"]))
    days_late = F.greatest(F.coalesce(F.date_diff("latest", "flight_date"), F.lit(0)), F.lit(0))
    return (flights.join(steps, inside, "left")
            .select(flights["received_day"], days_late.alias("days_late"))
            .groupBy("received_day")
            .agg(F.count("*").alias("flights"),
                 F.count_if(F.col("days_late") >= min_days).alias("late_flights"),
                 F.max("days_late").alias("max_days_late")))
