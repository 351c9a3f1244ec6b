"""Onward connections that late arrivals make travellers miss."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators import decode

DAY = 1440


def _minute(hhmm: Column) -> Column:
    return F.floor(hhmm / 100) * 60 + hhmm % 100


def timed_flights(feed: DataFrame) -> DataFrame:
    """Dated flights with the minute they leave and the minute they are due, counted from
    the start of 1970 in local time; one due before it leaves is due the next day."""
    valid = decode.classify_messages(feed).where(F.col("kind") == "flight")
    due = decode.field(F.col("value"), 7)
    rows = decode.unique_messages(valid.select(
        *decode.MESSAGE_KEY, *decode.typed_fields(F.col("value")),
        F.when(due.rlike(r"^[0-9]+\z"), due.try_cast("long")).alias("due")))
    good = (F.col("flight_date").isNotNull() & F.col("dep_time").between(1, 2400) & F.col("due").between(0, 2400)
            & (F.col("dep_time") % 100 < 60) & (F.col("due") % 100 < 60))
    day = F.unix_date("flight_date").cast("long") * DAY
    return rows.where(good).select(
        "origin", "dest", "carrier", "arr_delay", (day + _minute(F.col("dep_time"))).alias("leaves"),
        (day + _minute(F.col("due")) + F.when(F.col("due") < F.col("dep_time"), DAY).otherwise(0)).alias("due"))


def missed_connections(flights: DataFrame, shortest: int = 30, longest: int = 240) -> DataFrame:
    """Per airport and arriving carrier: ``connections, missed, missed_share``.

    A connection is a flight that leaves ``shortest`` to ``longest`` minutes after another
    is due; it is missed if the delay leaves less than ``shortest``.  Flights are never
    paired: each airport's departures of a day are counted up in order of time, and what
    leaves within a window is the count at its end less the count before its start.
    """
    # A window may reach over midnight, so the departures of a day are also the day before's.
    departures = (flights.groupBy(F.col("origin").alias("airport"), F.col("leaves").alias("minute"))
                  .agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("day", F.explode(F.sequence(
                      F.floor((F.col("minute") - longest) / DAY), F.floor((F.col("minute") - shortest) / DAY)))))
    before = F.col("due") + (shortest - 1)
    end = F.greatest(F.col("due") + longest, before)
    missed_end = F.greatest(F.least(end, before + F.least("arr_delay", F.lit(longest))), before)

    def reading(minute: Column, connections: int, missed: int) -> Column:
        return F.struct(minute.alias("minute"), F.lit(connections).alias("connections"), F.lit(missed).alias("missed"))

    readings = (flights.select(F.col("dest").alias("airport"), "carrier", F.floor(F.col("due") / DAY).alias("day"),
                               F.inline(F.array(reading(before, -1, -1), reading(end, 1, 0), reading(missed_end, 0, 1))))
                .groupBy("airport", "day", "minute", "carrier")
                .agg(F.sum("connections").alias("connections"), F.sum("missed").alias("missed")))
    so_far = Window.partitionBy("airport", "day").orderBy("minute").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (readings.unionByName(departures, allowMissingColumns=True).where("airport is not null")
             .withColumn("left", F.coalesce(F.sum("n").over(so_far), F.lit(0))).where("connections is not null"))
    return (found.groupBy("airport", "carrier")
            .agg(*[F.sum(F.col(c) * F.col("left")).alias(c) for c in ("connections", "missed")])
            .where("connections > 0").withColumn("missed_share", F.col("missed") / F.col("connections")))
