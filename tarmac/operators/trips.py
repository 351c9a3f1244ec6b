"""Two-leg trip search: go from X to Z, stopping at Y, with the second leg
two days after the first.

A first leg flies X to Y on the start date D and departs in the morning
(``dep_time < 1200``); a second leg flies Y to Z on D + 2 and departs in the
afternoon (``dep_time > 1200``).  A departure at exactly 1200 is neither; a
blank departure time decodes to 0 and counts as morning.  Codes match
exactly.  Legs are ordered by ``(delay, dep_time, carrier, flightno)``.

The flight side is the big one.  Requests are turned into the handful of
``(origin, dest, half day[, date])`` keys they can use and semi-joined
against the flights first (broadcast when the key set is small), so later
shuffles carry only candidate legs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions import strip_ascii, us_date_strict
from tarmac.operators.joins import broadcast_if_small
from tarmac.session import cut_lineage

NOON = 1200
LAYOVER_DAYS = 2
LEG_ORDER = ("arr_delay", "dep_time", "carrier", "flightno")
LEG_COLUMNS = ("flightno", "origin", "dest", "carrier", "flight_date",
               "dep_time", "arr_delay")


def half_day(dep_time: Column, noon: int = NOON) -> Column:
    """``am`` before noon, ``pm`` after it, ``noon`` at exactly noon (which no
    request key matches).  Never null, so joins on it need no not-null
    filter."""
    return (F.when(dep_time < noon, F.lit("am")).when(dep_time > noon, F.lit("pm"))
            .otherwise(F.lit("noon")))


def parse_trip_requests(requests: DataFrame) -> DataFrame:
    """``request_id, x, y, z, trip_date, well_formed`` per request.

    ``trip`` must split on ``:`` into exactly three codes (each stripped of
    ASCII whitespace, case kept), else x, y and z are null.  ``start_date``
    must be ``M/d/yyyy`` naming a real date, else ``trip_date`` is null.
    """
    parts = F.split(F.col("trip"), ":", -1)
    three = F.coalesce(F.size(parts) == 3, F.lit(False))
    codes = [F.when(three, strip_ascii(F.get(parts, i))).alias(name)
             for i, name in enumerate(("x", "y", "z"))]
    parsed = requests.select("request_id", *codes,
                             us_date_strict(F.col("start_date")).alias("trip_date"))
    well_formed = F.coalesce(
        (F.length("x") > 0) & (F.length("y") > 0) & (F.length("z") > 0)
        & F.col("trip_date").isNotNull(), F.lit(False))
    return parsed.withColumn("well_formed", well_formed)


def well_formed_requests(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("well_formed")).select("request_id", "x", "y", "z",
                                                     "trip_date")


def _second_leg_date(layovers: Sequence[int]) -> Column:
    """One row per date on which the second leg may fly."""
    return F.explode(F.array(*[F.date_add("trip_date", days) for days in layovers]))


def request_leg_keys(parsed: DataFrame, with_dates: bool,
                     layovers: Sequence[int] = (LAYOVER_DAYS,)) -> DataFrame:
    """Distinct ``(origin, dest, half[, flight_date])`` keys any well-formed
    request can use."""
    req = well_formed_requests(parsed)
    first = req.select(F.col("x").alias("origin"), F.col("y").alias("dest"),
                       F.lit("am").alias("_half"),
                       F.col("trip_date").alias("flight_date"))
    second = req.select(F.col("y").alias("origin"), F.col("z").alias("dest"),
                        F.lit("pm").alias("_half"),
                        _second_leg_date(layovers).alias("flight_date"))
    keys = first.unionByName(second)
    if not with_dates:
        keys = keys.drop("flight_date")
    return keys.distinct()


def restrict_to_requests(legs: DataFrame, parsed: DataFrame, with_dates: bool,
                         layovers: Sequence[int] = (LAYOVER_DAYS,)) -> DataFrame:
    """Legs that could serve some well-formed request (a semi-join).

    Works before de-duplication: copies of a message are identical rows.
    """
    keys = broadcast_if_small(request_leg_keys(parsed, with_dates, layovers))
    on = ["origin", "dest", "_half"] + (["flight_date"] if with_dates else [])
    tagged = legs.withColumn("_half", half_day(F.col("dep_time")))
    return tagged.join(keys, on, "left_semi").drop("_half")


def trip_candidate_legs(flights: DataFrame, parsed: DataFrame) -> DataFrame:
    """Flights that could be either leg of any request, whatever the date."""
    return restrict_to_requests(flights, parsed, with_dates=False)


def request_legs(parsed: DataFrame, layovers: Sequence[int] = (LAYOVER_DAYS,)) -> DataFrame:
    """Per well-formed request, what its first and its second leg (one row per
    date it may fly on) must be -- ``request_id, leg, origin, dest, flight_date, _half`` plus the
    request's ``x, y, z, trip_date``."""
    req = well_formed_requests(parsed)
    shared = [F.col(c) for c in ("request_id", "x", "y", "z", "trip_date")]
    first = req.select(*shared, F.lit(1).alias("leg"), F.col("x").alias("origin"),
                       F.col("y").alias("dest"), F.col("trip_date").alias("flight_date"),
                       F.lit("am").alias("_half"))
    second = req.select(*shared, F.lit(2).alias("leg"), F.col("y").alias("origin"),
                        F.col("z").alias("dest"),
                        _second_leg_date(layovers).alias("flight_date"),
                        F.lit("pm").alias("_half"))
    return first.unionByName(second)


LEG_KEY = ["origin", "dest", "flight_date", "_half"]


def trip_options(legs: DataFrame, parsed: DataFrame,
                 leg_columns: Sequence[str] = LEG_COLUMNS,
                 order: Sequence[str] = LEG_ORDER) -> DataFrame:
    """Per request, all first legs and, if there is one, all second legs.

    One row per (request, leg, flight): ``request_id, leg, position`` and
    the leg columns; ``position`` counts from 1 in ``order``.  A leg sent
    twice appears twice, and repeated requests get their own rows.

    Legs are matched to both halves of every request in one join; both
    windows partition by request, so they share a single shuffle.
    """
    wanted = broadcast_if_small(request_legs(parsed).select("request_id", "leg", *LEG_KEY))
    tagged = legs.withColumn("_half", half_day(F.col("dep_time")))
    rows = tagged.join(wanted, LEG_KEY)
    by_request = Window.partitionBy("request_id")
    rows = (rows.withColumn("_first_legs",
                            F.sum((F.col("leg") == 1).cast("int")).over(by_request))
            .where(F.col("_first_legs") > 0))
    window = Window.partitionBy("request_id", "leg").orderBy(*[F.col(c) for c in order])
    ranked = rows.withColumn("position", F.row_number().over(window))
    return ranked.select("request_id", "leg", "position", *leg_columns)


def best_legs(legs: DataFrame, order: Sequence[str] = LEG_ORDER,
              extra: Sequence[str] = ()) -> DataFrame:
    """The earliest leg in ``order`` per ``(origin, dest, flight_date, half)``.

    A ``min`` over a struct of the order columns is an ordinary aggregate
    with a map-side partial step, so a busy route adds one row per map task
    to the shuffle instead of all its flights.
    """
    tagged = legs.withColumn("_half", half_day(F.col("dep_time")))
    tagged = tagged.where((F.col("_half") != "noon") & F.col("flight_date").isNotNull())
    best = F.min(F.struct(*[F.col(c) for c in (*order, *extra)])).alias("best")
    return tagged.groupBy("origin", "dest", "flight_date", "_half").agg(best)


def _leg_fields(prefix: str, struct: str, fields: Sequence[str]) -> list[Column]:
    return [F.col(f"{struct}.{f}").alias(f"{prefix}_{f}") for f in fields]


LEG_OUTPUT = ("flightno", "carrier", "dep_time", "arr_delay")


def best_itinerary(legs: DataFrame, parsed: DataFrame,
                   order: Sequence[str] = LEG_ORDER,
                   output: Sequence[str] = LEG_OUTPUT,
                   request_fields: Sequence[str] = ("x", "y", "z", "trip_date")
                   ) -> DataFrame:
    """Per request, the pair of legs with the least total delay.

    Legs with departure time 0 (blank) are left out.  Once Y and the date are
    fixed the two legs are independent, so the best pair is the best first
    leg with the best second leg; ties go to the first leg, then the second,
    earliest in ``order`` (whose first column is the delay).  Each request
    meets exactly one best leg per half, so one aggregate per request pairs
    them.
    """
    delay = order[0]
    wanted = broadcast_if_small(request_legs(parsed))
    best = best_legs(legs.where(F.col("dep_time") != 0), order)
    matched = best.join(wanted, LEG_KEY)
    first = F.max(F.when(F.col("leg") == 1, F.col("best"))).alias("a")
    second = F.max(F.when(F.col("leg") == 2, F.col("best"))).alias("b")
    pairs = (matched.groupBy("request_id", *request_fields).agg(first, second)
             .where(F.col("a").isNotNull() & F.col("b").isNotNull()))
    return pairs.select(
        "request_id", *request_fields,
        *_leg_fields("leg1", "a", output), *_leg_fields("leg2", "b", output),
        (F.col(f"a.{delay}") + F.col(f"b.{delay}")).alias("total_delay"))


def best_itinerary_window(legs: DataFrame, parsed: DataFrame,
                          layovers: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Per request, the pair of legs with the least total delay when the second
    leg may fly any of ``layovers`` days after the first.

    As in :func:`best_itinerary` the legs are chosen apart; a second leg on an
    earlier date wins a tie on the delay.
    """
    wanted = broadcast_if_small(request_legs(parsed, layovers))
    matched = best_legs(legs.where(F.col("dep_time") != 0)).join(wanted, LEG_KEY)
    leg = F.struct("best.arr_delay", "flight_date", "best.dep_time", "best.carrier", "best.flightno")
    request = ("request_id", "x", "y", "z", "trip_date")
    pairs = (matched.groupBy(*request)
             .agg(F.min(F.when(F.col("leg") == 1, leg)).alias("a"),
                  F.min(F.when(F.col("leg") == 2, leg)).alias("b"))
             .where(F.col("a").isNotNull() & F.col("b").isNotNull()))
    return pairs.select(
        *request, *_leg_fields("leg1", "a", LEG_OUTPUT), F.col("b.flight_date").alias("leg2_date"),
        *_leg_fields("leg2", "b", LEG_OUTPUT),
        (F.col("a.arr_delay") + F.col("b.arr_delay")).alias("total_delay"))


def best_itinerary_all(flights: DataFrame) -> DataFrame:
    """For every ``(x, y, z, trip_date)`` with a pair of legs, the pair with
    the least total arrival delay, without a request list.

    The join pairs best legs, not flights: one row per route and date on each
    side, matched on the stop and the date two days later.  The best legs
    are checkpointed once, so both sides of the join read them instead of
    each recomputing them from the flights.
    """
    best = cut_lineage(best_legs(flights.where(F.col("dep_time") != 0)))
    first = best.where(F.col("_half") == "am").alias("l1")
    second = best.where(F.col("_half") == "pm").alias("l2")
    joined = first.join(second, (F.col("l1.dest") == F.col("l2.origin"))
                        & (F.col("l2.flight_date") == F.date_add(F.col("l1.flight_date"),
                                                                LAYOVER_DAYS)))
    return joined.select(
        F.col("l1.origin").alias("x"), F.col("l1.dest").alias("y"),
        F.col("l2.dest").alias("z"), F.col("l1.flight_date").alias("trip_date"),
        *_leg_fields("leg1", "l1.best", LEG_OUTPUT), *_leg_fields("leg2", "l2.best", LEG_OUTPUT),
        (F.col("l1.best.arr_delay") + F.col("l2.best.arr_delay")).alias("total_delay"))


def select_legs(flights: DataFrame, origin: str, dest: str, flight_date) -> DataFrame:
    """Flights of one route on one date (a null date never matches)."""
    return flights.where((F.col("origin") == F.lit(origin))
                         & (F.col("dest") == F.lit(dest))
                         & (F.col("flight_date") == F.lit(flight_date).cast("date")))
