"""Traffic counts, delay totals and rankings over the whole feed.

Each job decodes the feed, or reads ``flights``, a typed flight table that
``ingest_flights`` or ``sources.archive`` wrote: nothing is left to parse or drop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.functions import INVALID_WEEKDAY, ISO_WEEKDAY_LABELS
from tarmac.operators import names as names_ops
from tarmac.operators import totals
from tarmac.operators.ranking import highest_first, lowest_first, top_k, top_k_per_key
from tarmac.plans.feed import FLIGHTS_CTE_SQL, flights_table
from tarmac.sources.tables import read_table

# ---------------------------------------------------------------- SQL forms

AIRPORT_TRAFFIC_SQL = f"""
WITH {FLIGHTS_CTE_SQL},
endpoints AS (
  SELECT origin AS airport FROM flights UNION ALL SELECT dest FROM flights
)
SELECT airport, count(*)::BIGINT AS total FROM endpoints GROUP BY airport
"""

TOP_AIRPORTS_SQL = f"""
WITH traffic AS ({AIRPORT_TRAFFIC_SQL}),
ranked AS (
  SELECT airport, total,
         row_number() OVER (ORDER BY total DESC, airport ASC)::INTEGER AS rank
  FROM traffic
)
SELECT * FROM ranked WHERE rank <= 10
"""


def _totals_sql(keys: list[str], measure: str, sum_name: str, mean_name: str) -> str:
    key_list = ", ".join(keys)
    return f"""
WITH {FLIGHTS_CTE_SQL}
SELECT {key_list}, sum({measure})::BIGINT AS {sum_name}, count(*)::BIGINT AS total,
       sum({measure})::DOUBLE / count(*) AS {mean_name}
FROM flights GROUP BY {key_list}
"""


def _ranked_sql(totals_sql: str, keys: list[str], item: str, mean_name: str,
                columns: str) -> str:
    partition = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"""
WITH totals AS ({totals_sql}),
ranked AS (
  SELECT *, row_number() OVER ({partition}ORDER BY {mean_name} ASC, {item} ASC)::INTEGER AS rank
  FROM totals
)
SELECT {columns} FROM ranked WHERE rank <= 10
"""


CARRIER_ARRIVAL_TOTALS_SQL = _totals_sql(["carrier"], "arr_delay", "arrdelay", "delayavg")
ORIGIN_CARRIER_TOTALS_SQL = _totals_sql(["origin", "carrier"], "dep_delay",
                                        "depdelay", "depdelayavg")
ORIGIN_DEST_TOTALS_SQL = _totals_sql(["origin", "dest"], "dep_delay",
                                     "depdelay", "depdelayavg")
ROUTE_CARRIER_TOTALS_SQL = _totals_sql(["origin", "dest", "carrier"], "arr_delay",
                                       "arrdelay", "arrdelayavg")


def _weekday_totals_sql(labels: tuple[str, ...]) -> str:
    cases = " ".join(f"WHEN dow = {i} THEN '{label}'"
                     for i, label in enumerate(labels, start=1))
    return f"""
WITH {FLIGHTS_CTE_SQL},
labelled AS (SELECT CASE {cases} ELSE 'INV' END AS dow, arr_delay FROM flights)
SELECT dow, sum(arr_delay)::BIGINT AS arrdelay, count(*)::BIGINT AS total,
       sum(arr_delay)::DOUBLE / count(*) AS delayavg
FROM labelled GROUP BY dow
"""


WEEKDAY_ARRIVAL_TOTALS_SQL = _weekday_totals_sql(
    ("SUN", "MON", "TUE", "WED", "THU", "FRI", "SAT"))


def _weekday_ranking_sql(labels: tuple[str, ...]) -> str:
    return f"""
WITH totals AS ({_weekday_totals_sql(labels)})
SELECT dow, arrdelay, total, delayavg,
       row_number() OVER (ORDER BY delayavg ASC, dow ASC)::INTEGER AS rank
FROM totals WHERE dow <> 'INV'
"""


WEEKDAY_RANKING_SQL = _weekday_ranking_sql(
    ("SUN", "MON", "TUE", "WED", "THU", "FRI", "SAT"))
WEEKDAY_RANKING_ISO_SQL = _weekday_ranking_sql(
    ("MON", "TUE", "WED", "THU", "FRI", "SAT", "SUN"))

TOP_CARRIERS_SQL = _ranked_sql(CARRIER_ARRIVAL_TOTALS_SQL, [], "carrier", "delayavg",
                               "carrier, arrdelay, total, delayavg, rank")
TOP_CARRIERS_BY_ORIGIN_SQL = _ranked_sql(
    ORIGIN_CARRIER_TOTALS_SQL, ["origin"], "carrier", "depdelayavg",
    "origin, carrier, depdelay, total, depdelayavg, rank")
TOP_DESTINATIONS_BY_ORIGIN_SQL = _ranked_sql(
    ORIGIN_DEST_TOTALS_SQL, ["origin"], "dest", "depdelayavg",
    "origin, dest, depdelay, total, depdelayavg, rank")
TOP_CARRIERS_BY_ROUTE_SQL = _ranked_sql(
    ROUTE_CARRIER_TOTALS_SQL, ["origin", "dest"], "carrier", "arrdelayavg",
    "origin, dest, carrier, arrdelay, total, arrdelayavg, rank")

ATTACH_AIRPORT_NAMES_SQL = f"""
WITH traffic AS ({AIRPORT_TRAFFIC_SQL})
SELECT t.airport, t.total, n.description AS name
FROM traffic t LEFT JOIN airport_names n ON n.code = t.airport
"""

ATTACH_CARRIER_NAMES_SQL = f"""
WITH totals AS ({CARRIER_ARRIVAL_TOTALS_SQL})
SELECT t.carrier, t.arrdelay, t.total, t.delayavg, n.description AS name
FROM totals t LEFT JOIN carrier_names n ON n.code = t.carrier
"""

TOP_AIRPORTS_NAMED_SQL = f"""
WITH top AS ({TOP_AIRPORTS_SQL})
SELECT t.airport, t.total, t.rank, n.description AS name
FROM top t LEFT JOIN airport_names n ON n.code = t.airport
"""

TOP_CARRIERS_NAMED_SQL = f"""
WITH top AS ({TOP_CARRIERS_SQL})
SELECT t.carrier, t.arrdelay, t.total, t.delayavg, t.rank, n.description AS name
FROM top t LEFT JOIN carrier_names n ON n.code = t.carrier
"""

TOP_CARRIERS_BY_ORIGIN_NAMED_SQL = f"""
WITH top AS ({TOP_CARRIERS_BY_ORIGIN_SQL})
SELECT t.origin, t.carrier, t.depdelay, t.total, t.depdelayavg, t.rank,
       a.description AS origin_name, c.description AS carrier_name
FROM top t
LEFT JOIN airport_names a ON a.code = t.origin
LEFT JOIN carrier_names c ON c.code = t.carrier
"""

ROUTE_CARRIER_SHARE_SQL = f"""
WITH {FLIGHTS_CTE_SQL},
per_carrier AS (
  SELECT origin, dest, carrier, count(*)::BIGINT AS flights,
         sum(arr_delay)::BIGINT AS arrdelay
  FROM flights GROUP BY origin, dest, carrier
)
SELECT origin, dest, carrier, flights, arrdelay,
       flights::DOUBLE / sum(flights) OVER (PARTITION BY origin, dest) AS flight_share,
       CASE WHEN sum(arrdelay) OVER (PARTITION BY origin, dest) <> 0
            THEN arrdelay::DOUBLE / sum(arrdelay) OVER (PARTITION BY origin, dest)
       END AS delay_share
FROM per_carrier
"""

# ------------------------------------------------------------------ rankings


def rank_top_airports(traffic: DataFrame, k: int = 10) -> DataFrame:
    """Busiest airports first; ties by airport code."""
    return top_k(traffic, highest_first("total", "airport"), k)


def rank_top_carriers(carrier_totals: DataFrame, k: int = 10) -> DataFrame:
    """Lowest mean arrival delay first; ties by carrier code."""
    return top_k(carrier_totals, lowest_first("delayavg", "carrier"), k)


def rank_weekdays(weekday_totals: DataFrame) -> DataFrame:
    """All valid weekday labels by mean arrival delay; ``INV`` left out.

    ``INV`` is ordered after every real day and dropped after ranking, so
    the filter stays on the handful of ranked rows instead of being pushed
    into the scan, where it would re-evaluate the label on every flight.
    """
    invalid = F.col("dow") == F.lit(INVALID_WEEKDAY)
    ranked = top_k(weekday_totals, [invalid.asc(), *lowest_first("delayavg", "dow")], None)
    return ranked.where(~invalid)


def rank_carriers_by_origin(origin_carrier: DataFrame, k: int = 10) -> DataFrame:
    return top_k_per_key(origin_carrier, ["origin"],
                         lowest_first("depdelayavg", "carrier"), k)


def rank_destinations_by_origin(origin_dest: DataFrame, k: int = 10) -> DataFrame:
    return top_k_per_key(origin_dest, ["origin"],
                         lowest_first("depdelayavg", "dest"), k)


def rank_carriers_by_route(route_carrier: DataFrame, k: int = 10) -> DataFrame:
    return top_k_per_key(route_carrier, ["origin", "dest"],
                         lowest_first("arrdelayavg", "carrier"), k)

# ---------------------------------------------------------------------- jobs


def airport_traffic(spark: SparkSession, tables_dir: str,
                    flights: DataFrame | None = None) -> DataFrame:
    """Flights departing plus arriving for every airport."""
    return totals.airport_traffic(flights_table(spark, tables_dir, ["origin", "dest"], flights))


def top_airports(spark: SparkSession, tables_dir: str,
                 flights: DataFrame | None = None) -> DataFrame:
    """The 10 busiest airports."""
    return rank_top_airports(airport_traffic(spark, tables_dir, flights))


def carrier_arrival_totals(spark: SparkSession, tables_dir: str,
                           flights: DataFrame | None = None) -> DataFrame:
    """Arrival-delay sum, flights and mean per carrier."""
    return totals.carrier_arrival_totals(
        flights_table(spark, tables_dir, ["carrier", "arr_delay"], flights))


def top_carriers(spark: SparkSession, tables_dir: str,
                 flights: DataFrame | None = None) -> DataFrame:
    """The 10 carriers with the lowest mean arrival delay."""
    return rank_top_carriers(carrier_arrival_totals(spark, tables_dir, flights))


def weekday_arrival_totals(spark: SparkSession, tables_dir: str,
                           flights: DataFrame | None = None) -> DataFrame:
    """Arrival-delay totals per weekday label (1 = SUN), ``INV`` included."""
    return totals.weekday_arrival_totals(
        flights_table(spark, tables_dir, ["dow", "arr_delay"], flights))


def weekday_ranking(spark: SparkSession, tables_dir: str,
                    flights: DataFrame | None = None) -> DataFrame:
    """Weekdays by mean arrival delay, with the default labels (1 = SUN)."""
    return rank_weekdays(weekday_arrival_totals(spark, tables_dir, flights))


def weekday_ranking_iso(spark: SparkSession, tables_dir: str,
                        flights: DataFrame | None = None) -> DataFrame:
    """Weekdays by mean arrival delay, labelled with the feed's coding
    (1 = Monday)."""
    flights = flights_table(spark, tables_dir, ["dow", "arr_delay"], flights)
    return rank_weekdays(totals.weekday_arrival_totals(flights, ISO_WEEKDAY_LABELS))


def origin_carrier_totals(spark: SparkSession, tables_dir: str,
                          flights: DataFrame | None = None) -> DataFrame:
    return totals.origin_carrier_totals(
        flights_table(spark, tables_dir, ["origin", "carrier", "dep_delay"], flights))


def origin_dest_totals(spark: SparkSession, tables_dir: str,
                       flights: DataFrame | None = None) -> DataFrame:
    return totals.origin_dest_totals(
        flights_table(spark, tables_dir, ["origin", "dest", "dep_delay"], flights))


def route_carrier_totals(spark: SparkSession, tables_dir: str,
                         flights: DataFrame | None = None) -> DataFrame:
    return totals.route_carrier_totals(
        flights_table(spark, tables_dir, ["origin", "dest", "carrier", "arr_delay"], flights))


def top_carriers_by_origin(spark: SparkSession, tables_dir: str,
                           flights: DataFrame | None = None) -> DataFrame:
    """Per origin, the 10 carriers with the lowest mean departure delay."""
    return rank_carriers_by_origin(origin_carrier_totals(spark, tables_dir, flights))


def top_destinations_by_origin(spark: SparkSession, tables_dir: str,
                               flights: DataFrame | None = None) -> DataFrame:
    """Per origin, the 10 destinations with the lowest mean departure delay."""
    return rank_destinations_by_origin(origin_dest_totals(spark, tables_dir, flights))


def top_carriers_by_route(spark: SparkSession, tables_dir: str,
                          flights: DataFrame | None = None) -> DataFrame:
    """Per directed route, the 10 carriers with the lowest mean arrival delay."""
    return rank_carriers_by_route(route_carrier_totals(spark, tables_dir, flights))


def route_carrier_share(spark: SparkSession, tables_dir: str,
                        flights: DataFrame | None = None) -> DataFrame:
    """Each carrier's share of the flights and of the arrival delay on every
    directed route."""
    return totals.route_carrier_share(
        flights_table(spark, tables_dir, ["origin", "dest", "carrier", "arr_delay"], flights))


def _names(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return read_table(spark, tables_dir, table, schemas.NAMES)


def attach_airport_names(spark: SparkSession, tables_dir: str,
                         flights: DataFrame | None = None) -> DataFrame:
    """Traffic of every airport with its name."""
    return names_ops.attach_names(airport_traffic(spark, tables_dir, flights),
                                  _names(spark, tables_dir, "airport_names"), "airport")


def attach_carrier_names(spark: SparkSession, tables_dir: str,
                         flights: DataFrame | None = None) -> DataFrame:
    """Arrival-delay totals of every carrier with its name."""
    return names_ops.attach_names(carrier_arrival_totals(spark, tables_dir, flights),
                                  _names(spark, tables_dir, "carrier_names"), "carrier")


def top_airports_named(spark: SparkSession, tables_dir: str,
                       flights: DataFrame | None = None) -> DataFrame:
    """The 10 busiest airports with their names."""
    return names_ops.attach_names(top_airports(spark, tables_dir, flights),
                                  _names(spark, tables_dir, "airport_names"), "airport")


def top_carriers_named(spark: SparkSession, tables_dir: str,
                       flights: DataFrame | None = None) -> DataFrame:
    """The 10 most punctual carriers with their names."""
    return names_ops.attach_names(top_carriers(spark, tables_dir, flights),
                                  _names(spark, tables_dir, "carrier_names"), "carrier")


def top_carriers_by_origin_named(spark: SparkSession, tables_dir: str,
                                 flights: DataFrame | None = None) -> DataFrame:
    """Per origin, the 10 most punctual carriers, with airport and carrier
    names."""
    ranked = top_carriers_by_origin(spark, tables_dir, flights)
    with_origin = names_ops.attach_names(
        ranked, _names(spark, tables_dir, "airport_names"), "origin", "origin_name")
    return names_ops.attach_names(
        with_origin, _names(spark, tables_dir, "carrier_names"), "carrier", "carrier_name")
