"""Reports that draw on several tables or answer several questions at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import comparison, connections, counters, forecast, lateness, reconcile, trips
from tarmac.plans import delays
from tarmac.plans.counters import COUNTER_RANKING_ROUTE_CARRIER_SQL, MERGE_TOTALS_SQL, deltas_table
from tarmac.plans.feed import FLIGHTS_CTE_SQL, feed_table, flights_table, ingest_flights
from tarmac.plans.trips import TRIP_REQUEST_PARSE_SQL, parsed_requests
from tarmac.session import new_run_dir

# Question number, its ranking, the ranked column, the mean it ranks by, and
# the columns it ranks within.
QUESTIONS = [
    ("1.1", delays.top_airports, "airport", None, ()),
    ("1.2", delays.top_carriers, "carrier", "delayavg", ()),
    ("1.3", delays.weekday_ranking, "dow", "delayavg", ()),
    ("2.1", delays.top_carriers_by_origin, "carrier", "depdelayavg", ("origin",)),
    ("2.2", delays.top_destinations_by_origin, "dest", "depdelayavg", ("origin",)),
    ("2.3", delays.top_carriers_by_route, "carrier", "arrdelayavg", ("origin", "dest")),
]

# ---------------------------------------------------------------- SQL forms

ONTIME_REPORT_SQL = " UNION ALL ".join(f"""
SELECT '{question}' AS question, {'origin' if 'origin' in keys else 'NULL'} AS origin,
       {'dest' if 'dest' in keys else 'NULL'} AS dest, {item} AS item, total,
       {mean or 'NULL::DOUBLE'} AS delayavg, rank
FROM ({getattr(delays, job.__name__.upper() + '_SQL')})
""" for question, job, item, mean, keys in QUESTIONS)

LATE_ARRIVALS_SQL = f"""
WITH {FLIGHTS_CTE_SQL},
received AS (
  SELECT DISTINCT feed_partition, msg_offset, received_at FROM flight_lines
),
dated AS (
  SELECT received_at, flight_date,
         max(flight_date) OVER (ORDER BY epoch_us(received_at)
                                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM flights JOIN received USING (feed_partition, msg_offset)
  WHERE flight_date IS NOT NULL
),
late AS (
  SELECT DATE '1970-01-01' + CAST(floor(epoch(received_at) / 86400) AS INTEGER) AS received_day,
         greatest(coalesce(date_diff('day', flight_date, latest), 0), 0) AS days_late
  FROM dated
)
SELECT received_day, count(*)::BIGINT AS flights,
       count(*) FILTER (WHERE days_late >= 21)::BIGINT AS late_flights,
       max(days_late)::INTEGER AS max_days_late
FROM late GROUP BY received_day
"""

COUNTER_RECONCILIATION_SQL = f"""
WITH {FLIGHTS_CTE_SQL},
feed AS (
  SELECT 'origin_carrier' AS counter, origin, NULL AS dest, carrier,
         sum(dep_delay)::BIGINT AS delay, count(*)::BIGINT AS total FROM flights GROUP BY ALL
  UNION ALL
  SELECT 'origin_dest', origin, dest, NULL, sum(dep_delay)::BIGINT, count(*)::BIGINT
  FROM flights GROUP BY ALL
  UNION ALL
  SELECT 'route_carrier', origin, dest, carrier, sum(arr_delay)::BIGINT, count(*)::BIGINT
  FROM flights GROUP BY ALL
),
stored AS (
  SELECT * FROM ({MERGE_TOTALS_SQL})
  WHERE counter IN ('origin_carrier', 'origin_dest', 'route_carrier')
)
SELECT coalesce(f.counter, s.counter) AS counter, coalesce(f.origin, s.origin) AS origin,
       coalesce(f.dest, s.dest) AS dest, coalesce(f.carrier, s.carrier) AS carrier,
       f.delay AS feed_delay, f.total AS feed_total,
       s.delay_sum AS stored_delay, s.total AS stored_total,
       coalesce(f.total, 0) - coalesce(s.total, 0) AS missing_flights
FROM feed f FULL JOIN stored s
  ON f.counter = s.counter AND f.origin IS NOT DISTINCT FROM s.origin
 AND f.dest IS NOT DISTINCT FROM s.dest AND f.carrier IS NOT DISTINCT FROM s.carrier
WHERE f.counter IS NULL OR s.counter IS NULL
   OR f.delay IS DISTINCT FROM s.delay_sum OR f.total IS DISTINCT FROM s.total
"""

TRIP_CARRIER_GUIDE_SQL = f"""
WITH requests AS (SELECT * FROM ({TRIP_REQUEST_PARSE_SQL}) WHERE well_formed),
legs AS (
  SELECT request_id, 1 AS leg, x AS origin, y AS dest FROM requests
  UNION ALL SELECT request_id, 2, y, z FROM requests
)
SELECT l.*, r.carrier, r.total, r.arrdelayavg, r.rank
FROM legs l LEFT JOIN ({COUNTER_RANKING_ROUTE_CARRIER_SQL}) r
  ON r.origin = l.origin AND r.dest = l.dest
"""



def _reliable_sql(question: str, keys: tuple[str, ...], item: str, measure: str) -> str:
    within = ", ".join(keys)
    return f"""
SELECT '{question}' AS question, origin, {'dest' if 'dest' in keys else 'NULL'} AS dest, item, total, delayavg, score,
       row_number() OVER (PARTITION BY {within} ORDER BY score, item)::INTEGER AS rank
FROM (
  SELECT *, coalesce(CASE WHEN total * b + w <> 0 THEN (total * b * delayavg + w * m) / (total * b + w) END, delayavg) AS score
  FROM (
    SELECT *, greatest(0, CASE WHEN n - squares / n <> 0 THEN (apart - (g - 1) * w) / (n - squares / n) END) AS b
    FROM (
      SELECT *, CASE WHEN n <> g THEN sum(inside) OVER () / (n - g) END AS w, sum(total * (delayavg - m) ** 2) OVER () AS apart
      FROM (
        SELECT *, sum(total) OVER ()::DOUBLE AS n, count(*) OVER () AS g, sum(total::DOUBLE * total) OVER () AS squares,
               sum(delay) OVER ()::DOUBLE / sum(total) OVER () AS m
        FROM (
          SELECT {within}, {item} AS item, count(*)::BIGINT AS total, sum({measure}) AS delay,
                 sum({measure})::DOUBLE / count(*) AS delayavg, var_pop({measure}) * count(*) AS inside
          FROM flights GROUP BY {within}, {item})))))
QUALIFY rank <= 10"""


# Question number, the columns it ranks within, the ranked column and the delay it ranks by.
RELIABLE = [("2.1", ("origin",), "carrier", "dep_delay"), ("2.2", ("origin",), "dest", "dep_delay"),
            ("2.3", ("origin", "dest"), "carrier", "arr_delay")]

RELIABLE_RANKINGS_SQL = f"WITH {FLIGHTS_CTE_SQL} " + " UNION ALL ".join(f"(SELECT * FROM ({_reliable_sql(*q)}))" for q in RELIABLE)

CARRIER_HEAD_TO_HEAD_SQL = f"""
WITH {FLIGHTS_CTE_SQL},
own AS (
  SELECT origin, dest, carrier, count(*) AS n, sum(arr_delay) AS delay FROM flights GROUP BY ALL
),
rivals AS (
  SELECT *, sum(n) OVER route - n AS others, sum(delay) OVER route - delay AS others_delay
  FROM own WINDOW route AS (PARTITION BY origin, dest)
)
SELECT carrier, sum(n)::BIGINT AS total, sum(delay)::DOUBLE / sum(n) AS delayavg,
       sum(n * others_delay::DOUBLE / others) / sum(n) AS rivalsavg
FROM rivals WHERE others > 0 GROUP BY carrier
"""

MISSED_CONNECTIONS_SQL = f"""
WITH {FLIGHTS_CTE_SQL},
scheduled AS (
  SELECT *, CASE WHEN regexp_full_match(f[8], '[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS due_time
  FROM flights JOIN split_msgs USING (feed_partition, msg_offset)
),
timed AS (
  SELECT origin, dest, carrier, arr_delay,
         date_diff('day', DATE '1970-01-01', flight_date) * 1440 + dep_time // 100 * 60 + dep_time % 100 AS leaves,
         date_diff('day', DATE '1970-01-01', flight_date) * 1440 + due_time // 100 * 60 + due_time % 100
           + CASE WHEN due_time < dep_time THEN 1440 ELSE 0 END AS due
  FROM scheduled
  WHERE flight_date IS NOT NULL AND dep_time BETWEEN 1 AND 2400 AND due_time BETWEEN 0 AND 2400
    AND dep_time % 100 < 60 AND due_time % 100 < 60
)
SELECT a.dest AS airport, a.carrier, count(*)::BIGINT AS connections,
       count(*) FILTER (WHERE b.leaves - a.due - least(a.arr_delay, 1000) < 30)::BIGINT AS missed, missed / count(*) AS missed_share
FROM timed a JOIN timed b ON b.origin = a.dest AND b.leaves BETWEEN a.due + 30 AND a.due + 240
GROUP BY a.dest, a.carrier
"""

# ---------------------------------------------------------------------- jobs


def ontime_report(spark: SparkSession, tables_dir: str,
                  flights: DataFrame | None = None) -> DataFrame:
    """All six rankings in one table.  The feed is decoded once, into a typed
    flight table that every ranking then reads."""
    if flights is None:
        flights = ingest_flights(spark, tables_dir)
    report = None
    for question, job, item, mean, keys in QUESTIONS:
        none = F.lit(None).cast("string")
        rows = job(spark, tables_dir, flights=flights).select(
            F.lit(question).alias("question"),
            (F.col("origin") if "origin" in keys else none).alias("origin"),
            (F.col("dest") if "dest" in keys else none).alias("dest"),
            F.col(item).alias("item"), "total",
            (F.col(mean) if mean else F.lit(None).cast("double")).alias("delayavg"), "rank")
        report = rows if report is None else report.unionByName(rows)
    return report


def late_arrivals(spark: SparkSession, tables_dir: str, min_days: int = 21) -> DataFrame:
    """Per receipt day, how many flights came ``min_days`` or more behind the
    latest flight date received before them."""
    return lateness.late_arrivals(feed_table(spark, tables_dir), min_days)


def counter_reconciliation(spark: SparkSession, tables_dir: str,
                           flights: DataFrame | None = None) -> DataFrame:
    """Counter keys on which the stored totals and the feed disagree."""
    columns = ["origin", "dest", "carrier", "dep_delay", "arr_delay"]
    return reconcile.counter_differences(
        flights_table(spark, tables_dir, columns, flights),
        counters.merge_totals(deltas_table(spark, tables_dir)))


def trip_carrier_guide(spark: SparkSession, tables_dir: str,
                       state_dir: str | None = None) -> DataFrame:
    """Per request and leg, the carriers of that route by their arrival-delay
    record.  New deltas are folded into the compact totals under ``state_dir``
    first, and the records are read from there."""
    state_dir = state_dir or new_run_dir(spark, "carrier-guide")
    counters.compact_counters(deltas_table(spark, tables_dir), state_dir)
    records = counters.counter_ranking(counters.compacted_totals(spark, state_dir), "route_carrier")
    legs = trips.request_legs(parsed_requests(spark, tables_dir)).select(
        "request_id", "leg", "origin", "dest")
    return (legs.join(records, ["origin", "dest"], "left")
            .select("request_id", "leg", "origin", "dest", "carrier", "total", "arrdelayavg", "rank"))


def reliable_rankings(spark: SparkSession, tables_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Carriers and destinations per origin and route, ranked so that a single lucky
    flight no longer leads."""
    flights = flights_table(spark, tables_dir, ["origin", "dest", "carrier", "dep_delay", "arr_delay"], flights)
    report = None
    for question, keys, item, measure in RELIABLE:
        ranked = comparison.reliable_ranking(flights, keys, item, measure)
        rows = ranked.select(F.lit(question).alias("question"), "origin",
                             (F.col("dest") if "dest" in keys else F.lit(None).cast("string")).alias("dest"),
                             F.col(item).alias("item"), "total", "delayavg", "score", "rank")
        report = rows if report is None else report.unionByName(rows)
    return report


def carrier_head_to_head(spark: SparkSession, tables_dir: str, flights: DataFrame | None = None) -> DataFrame:
    """Each carrier's mean arrival delay beside its rivals' on the same routes."""
    return comparison.carrier_head_to_head(
        flights_table(spark, tables_dir, ["origin", "dest", "carrier", "arr_delay"], flights))


def missed_connections(spark: SparkSession, tables_dir: str, shortest: int = 30, longest: int = 240) -> DataFrame:
    """Per airport and arriving carrier, the onward connections that late arrivals cost."""
    return connections.missed_connections(connections.timed_flights(feed_table(spark, tables_dir)), shortest, longest)


def arrival_delay_forecast(spark: SparkSession, tables_dir: str, split_date: str = "2008-10-01",
                           model_dir: str | None = None) -> DataFrame:
    """Learn from the flights before ``split_date`` how late flights arrive, store the
    model, and predict every flight from that date on."""
    model_dir = model_dir or new_run_dir(spark, "forecast")
    flown = flights_table(spark, tables_dir, ["flight_date", "dep_time", "arr_delay", *forecast.FEATURES]).where(
        F.col("flight_date").isNotNull() & (F.col("dep_time") > 0))
    split = F.lit(split_date).cast("date")
    forecast.learn_forecast(flown.where(F.col("flight_date") < split), model_dir)
    return forecast.predict_arrival(flown.where(F.col("flight_date") >= split), model_dir).select(
        "feed_partition", "msg_offset", "arr_delay", "predicted")
