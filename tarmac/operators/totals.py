"""Counts and delay totals.

Every total is an exact ``sum`` and ``count``; a mean is always the final sum
divided by the final count, never an average of averages.  Aggregations run
as partial (map-side) plus final aggregates, so a hub airport that carries a
large share of the flights adds only one row per map task to the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import DEFAULT_WEEKDAY_LABELS, weekday_label


def mean(sum_col: str, count_col: str) -> Column:
    """``sum / count`` as a double; null when the count is 0."""
    return F.try_divide(F.col(sum_col).cast("double"), F.col(count_col).cast("double"))


def airport_endpoints(flights: DataFrame) -> DataFrame:
    """Two rows per flight: ``role`` origin or dest, and the ``airport``."""
    return flights.select(
        "feed_partition", "msg_offset",
        F.inline(F.array(
            F.struct(F.lit("origin").alias("role"), F.col("origin").alias("airport")),
            F.struct(F.lit("dest").alias("role"), F.col("dest").alias("airport")),
        )))


def airport_traffic(flights: DataFrame) -> DataFrame:
    """Flights departing plus arriving per airport: ``airport, total``."""
    endpoints = flights.select(F.explode(F.array("origin", "dest")).alias("airport"))
    return endpoints.groupBy("airport").agg(F.count(F.lit(1)).alias("total"))


def delay_totals(flights: DataFrame, keys: Sequence[str], measure: str,
                 sum_name: str, mean_name: str | None = None) -> DataFrame:
    """Per key: ``sum_name`` = sum of ``measure``, ``total`` = flights, and
    optionally ``mean_name`` = their quotient."""
    totals = flights.groupBy(*keys).agg(
        F.sum(measure).cast("long").alias(sum_name),
        F.count(F.lit(1)).alias("total"))
    if mean_name:
        totals = totals.withColumn(mean_name, mean(sum_name, "total"))
    return totals


def carrier_arrival_totals(flights: DataFrame) -> DataFrame:
    return delay_totals(flights, ["carrier"], "arr_delay", "arrdelay", "delayavg")


def weekday_arrival_totals(flights: DataFrame,
                           labels: Sequence[str] = DEFAULT_WEEKDAY_LABELS
                           ) -> DataFrame:
    """Arrival-delay totals per weekday label, ``INV`` included."""
    labelled = flights.select(weekday_label(F.col("dow"), labels).alias("dow"),
                              "arr_delay")
    return delay_totals(labelled, ["dow"], "arr_delay", "arrdelay", "delayavg")


def origin_carrier_totals(flights: DataFrame) -> DataFrame:
    return delay_totals(flights, ["origin", "carrier"], "dep_delay",
                        "depdelay", "depdelayavg")


def origin_dest_totals(flights: DataFrame) -> DataFrame:
    return delay_totals(flights, ["origin", "dest"], "dep_delay",
                        "depdelay", "depdelayavg")


def route_carrier_totals(flights: DataFrame) -> DataFrame:
    return delay_totals(flights, ["origin", "dest", "carrier"], "arr_delay",
                        "arrdelay", "arrdelayavg")


def route_carrier_share(flights: DataFrame) -> DataFrame:
    """Each carrier's share of a directed route: ``origin, dest, carrier,
    flights, arrdelay, flight_share, delay_share``.

    Shares are of the route's flights and of its summed arrival delay (null
    when the route's delay sums to 0).  The route totals are a window over
    the per-carrier totals, whose partitions hold one row per carrier.
    """
    per_carrier = flights.groupBy("origin", "dest", "carrier").agg(
        F.count(F.lit(1)).alias("flights"),
        F.sum("arr_delay").cast("long").alias("arrdelay"))
    route = Window.partitionBy("origin", "dest")
    return per_carrier.select(
        "origin", "dest", "carrier", "flights", "arrdelay",
        (F.col("flights") / F.sum("flights").over(route)).alias("flight_share"),
        F.try_divide(F.col("arrdelay").cast("double"),
                     F.sum("arrdelay").over(route).cast("double")).alias("delay_share"))
