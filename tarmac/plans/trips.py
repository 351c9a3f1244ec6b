"""Trip search jobs over the feed and the trip requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators import decode, trips
from tarmac.plans.feed import FLIGHTS_CTE_SQL, WS_SQL, feed_table, flights_table
from tarmac.sources.tables import read_table, whole_key

# ---------------------------------------------------------------- SQL forms

TRIP_REQUEST_PARSE_SQL = f"""
WITH p AS (
  SELECT request_id, string_split(trip, ':') AS parts,
         trim(start_date, {WS_SQL}) AS ds
  FROM trip_requests
),
q AS (
  SELECT request_id,
    CASE WHEN len(parts) = 3 THEN trim(parts[1], {WS_SQL}) END AS x,
    CASE WHEN len(parts) = 3 THEN trim(parts[2], {WS_SQL}) END AS y,
    CASE WHEN len(parts) = 3 THEN trim(parts[3], {WS_SQL}) END AS z,
    CASE WHEN regexp_full_match(ds, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN
      TRY_CAST(printf('%04d-%02d-%02d',
                      CAST(split_part(ds, '/', 3) AS INTEGER),
                      CAST(split_part(ds, '/', 1) AS INTEGER),
                      CAST(split_part(ds, '/', 2) AS INTEGER)) AS DATE)
    END AS trip_date
  FROM p
)
SELECT request_id, x, y, z, trip_date,
       coalesce(length(x) > 0 AND length(y) > 0 AND length(z) > 0
                AND trip_date IS NOT NULL, false) AS well_formed
FROM q
"""

_REQUESTS_CTE_SQL = f"""
parsed AS ({TRIP_REQUEST_PARSE_SQL}),
req AS (SELECT request_id, x, y, z, trip_date FROM parsed WHERE well_formed)"""

TRIP_CANDIDATE_LEGS_SQL = f"""
WITH {FLIGHTS_CTE_SQL},
{_REQUESTS_CTE_SQL}
SELECT feed_partition, msg_offset, flightno, origin, dest, carrier, flight_date,
       dep_time, arr_delay
FROM flights f
WHERE EXISTS (SELECT 1 FROM req r WHERE
   (f.origin = r.x AND f.dest = r.y AND f.dep_time < 1200)
   OR (f.origin = r.y AND f.dest = r.z AND f.dep_time > 1200))
"""


def trip_options_sql(legs_cte: str, order: str, exclude_zero: bool) -> str:
    """SQL defining ``options``: per well-formed request, its first and second
    legs (from the ``legs`` CTE) with their position in ``order``."""
    zero = " AND l.dep_time <> 0" if exclude_zero else ""
    return f"""
WITH {legs_cte},
{_REQUESTS_CTE_SQL},
first_legs AS (
  SELECT r.request_id, 1 AS leg, l.* FROM req r JOIN legs l
    ON l.origin = r.x AND l.dest = r.y AND l.flight_date = r.trip_date
   AND l.dep_time < 1200{zero}
),
second_legs AS (
  SELECT r.request_id, 2 AS leg, l.* FROM req r JOIN legs l
    ON l.origin = r.y AND l.dest = r.z AND l.flight_date = r.trip_date + 2
   AND l.dep_time > 1200{zero}
  WHERE r.request_id IN (SELECT request_id FROM first_legs)
),
options AS (
  SELECT *, row_number() OVER (PARTITION BY request_id, leg ORDER BY {order})::INTEGER
            AS position
  FROM (SELECT * FROM first_legs UNION ALL SELECT * FROM second_legs)
)"""


_FLIGHT_LEGS_CTE = f"""{FLIGHTS_CTE_SQL},
legs AS (SELECT flightno, origin, dest, carrier, flight_date, dep_time, arr_delay
         FROM flights)"""

_FLIGHT_ORDER = "arr_delay, dep_time, carrier, flightno"

TRIP_OPTIONS_SQL = trip_options_sql(_FLIGHT_LEGS_CTE, _FLIGHT_ORDER, False) + """
SELECT request_id, leg, position, flightno, origin, dest, carrier, flight_date,
       dep_time, arr_delay
FROM options
"""

BEST_ITINERARY_SQL = trip_options_sql(_FLIGHT_LEGS_CTE, _FLIGHT_ORDER, True) + """
SELECT r.request_id, r.x, r.y, r.z, r.trip_date,
       a.flightno AS leg1_flightno, a.carrier AS leg1_carrier,
       a.dep_time AS leg1_dep_time, a.arr_delay AS leg1_arr_delay,
       b.flightno AS leg2_flightno, b.carrier AS leg2_carrier,
       b.dep_time AS leg2_dep_time, b.arr_delay AS leg2_arr_delay,
       a.arr_delay + b.arr_delay AS total_delay
FROM req r
JOIN options a ON a.request_id = r.request_id AND a.leg = 1 AND a.position = 1
JOIN options b ON b.request_id = r.request_id AND b.leg = 2 AND b.position = 1
"""

BEST_ITINERARY_WINDOW_SQL = f"""
WITH {FLIGHTS_CTE_SQL},
{_REQUESTS_CTE_SQL},
pairs AS (
  SELECT r.*, a.flightno AS leg1_flightno, a.carrier AS leg1_carrier,
         a.dep_time AS leg1_dep_time, a.arr_delay AS leg1_arr_delay,
         b.flight_date AS leg2_date, b.flightno AS leg2_flightno, b.carrier AS leg2_carrier,
         b.dep_time AS leg2_dep_time, b.arr_delay AS leg2_arr_delay,
         a.arr_delay + b.arr_delay AS total_delay
  FROM req r
  JOIN flights a ON a.origin = r.x AND a.dest = r.y AND a.flight_date = r.trip_date
   AND a.dep_time > 0 AND a.dep_time < 1200
  JOIN flights b ON b.origin = r.y AND b.dest = r.z AND b.dep_time > 1200
   AND b.flight_date BETWEEN r.trip_date + 1 AND r.trip_date + 3
)
SELECT * FROM pairs
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY total_delay,
  leg1_arr_delay, leg1_dep_time, leg1_carrier, leg1_flightno,
  leg2_date, leg2_dep_time, leg2_carrier, leg2_flightno) = 1
"""

BEST_ITINERARY_ALL_SQL = f"""
WITH {FLIGHTS_CTE_SQL},
eligible AS (
  SELECT * FROM flights WHERE flight_date IS NOT NULL AND dep_time <> 0
),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY origin, dest, flight_date
                                 ORDER BY {_FLIGHT_ORDER}) AS rn
    FROM eligible WHERE dep_time < 1200) WHERE rn = 1
),
seconds AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY origin, dest, flight_date
                                 ORDER BY {_FLIGHT_ORDER}) AS rn
    FROM eligible WHERE dep_time > 1200) WHERE rn = 1
)
SELECT a.origin AS x, a.dest AS y, b.dest AS z, a.flight_date AS trip_date,
       a.flightno AS leg1_flightno, a.carrier AS leg1_carrier,
       a.dep_time AS leg1_dep_time, a.arr_delay AS leg1_arr_delay,
       b.flightno AS leg2_flightno, b.carrier AS leg2_carrier,
       b.dep_time AS leg2_dep_time, b.arr_delay AS leg2_arr_delay,
       a.arr_delay + b.arr_delay AS total_delay
FROM firsts a JOIN seconds b ON b.origin = a.dest AND b.flight_date = a.flight_date + 2
"""

SELECT_LEGS_SQL = f"""
WITH {FLIGHTS_CTE_SQL},
busiest AS (
  SELECT origin, dest, flight_date FROM flights WHERE flight_date IS NOT NULL
  GROUP BY ALL ORDER BY count(*) DESC, origin, dest, flight_date LIMIT 1
)
SELECT f.feed_partition, f.msg_offset, f.flightno, f.origin, f.dest, f.carrier,
       f.flight_date, f.dep_time, f.arr_delay
FROM flights f JOIN busiest b
  ON f.origin = b.origin AND f.dest = b.dest AND f.flight_date = b.flight_date
"""

# ---------------------------------------------------------------------- jobs

CANDIDATE_COLUMNS = ["feed_partition", "msg_offset", "flightno", "origin", "dest",
                     "carrier", "flight_date", "dep_time", "arr_delay"]


def parsed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = read_table(spark, tables_dir, "trip_requests", schemas.TRIP_REQUESTS)
    return trips.parse_trip_requests(requests)


def trip_request_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip requests parsed into three codes and a start date."""
    return parsed_requests(spark, tables_dir)


def requested_flights(spark: SparkSession, tables_dir: str, with_dates: bool,
                      flights: DataFrame | None = None,
                      layovers: Sequence[int] = (trips.LAYOVER_DAYS,)
                      ) -> tuple[DataFrame, DataFrame]:
    """Flights that could serve some request, one row per message, and the
    parsed requests.  The semi-join runs before de-duplication, so only
    candidate legs are shuffled; a typed table ``flights`` needs neither decoding
    nor de-duplication."""
    parsed = parsed_requests(spark, tables_dir)
    if flights is not None:
        return trips.restrict_to_requests(flights, parsed, with_dates, layovers), parsed
    decoded = decode.decode_flights(feed_table(spark, tables_dir)).select(
        *decode.MESSAGE_KEY, *trips.LEG_COLUMNS)
    candidates = trips.restrict_to_requests(decoded, parsed, with_dates, layovers)
    return decode.unique_messages(candidates), parsed


def trip_candidate_legs(spark: SparkSession, tables_dir: str,
                        flights: DataFrame | None = None) -> DataFrame:
    """Every flight that could be either leg of any request, any date."""
    flights, _ = requested_flights(spark, tables_dir, False, flights)
    return flights.select(*CANDIDATE_COLUMNS)


def trip_options(spark: SparkSession, tables_dir: str,
                 flights: DataFrame | None = None) -> DataFrame:
    """Per request, morning first legs and afternoon second legs two days
    later, each by ascending delay."""
    flights, parsed = requested_flights(spark, tables_dir, True, flights)
    return trips.trip_options(flights, parsed)


def best_itinerary(spark: SparkSession, tables_dir: str,
                   flights: DataFrame | None = None) -> DataFrame:
    """Per request, the least-delayed pair of legs."""
    flights, parsed = requested_flights(spark, tables_dir, True, flights)
    return trips.best_itinerary(flights, parsed)


def best_itinerary_all(spark: SparkSession, tables_dir: str,
                       flights: DataFrame | None = None) -> DataFrame:
    """For every possible trip X-Y-Z and start date, the least-delayed pair of
    legs."""
    return trips.best_itinerary_all(
        flights_table(spark, tables_dir, list(trips.LEG_COLUMNS), flights))


def best_itinerary_window(spark: SparkSession, tables_dir: str,
                          flights: DataFrame | None = None,
                          layovers: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Per request, the least-delayed pair of legs when the second leg may fly
    one to three days after the first."""
    flights, parsed = requested_flights(spark, tables_dir, True, flights, layovers)
    return trips.best_itinerary_window(flights, parsed, layovers)


def busiest_route_date(flights: DataFrame) -> tuple[str, str, object] | None:
    """The (origin, dest, flight_date) with most flights; ties by the key."""
    counts = (flights.where(F.col("flight_date").isNotNull())
              .groupBy("origin", "dest", "flight_date").count())
    row = counts.orderBy(F.desc("count"), "origin", "dest", "flight_date").first()
    return None if row is None else (row["origin"], row["dest"], row["flight_date"])


def select_legs(spark: SparkSession, tables_dir: str, origin: str | None = None,
                dest: str | None = None, flight_date=None) -> DataFrame:
    """Flights of one route on one date; by default the busiest route-date."""
    flights = decode.flights(feed_table(spark, tables_dir), list(trips.LEG_COLUMNS))
    if whole_key(origin=origin, dest=dest, flight_date=flight_date) is None:
        busiest = busiest_route_date(flights)
        if busiest is None:
            return flights.select(*CANDIDATE_COLUMNS).limit(0)
        origin, dest, flight_date = busiest
    return trips.select_legs(flights, origin, dest, flight_date).select(*CANDIDATE_COLUMNS)
