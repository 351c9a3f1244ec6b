"""Jobs over stored counter deltas: merged totals, means, rankings, one-key
lookups and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators import counters
from tarmac.session import new_run_dir
from tarmac.sources.tables import read_table, whole_key

# ---------------------------------------------------------------- SQL forms

MERGE_TOTALS_SQL = """
WITH latest AS (
  SELECT *, max(written_at) OVER (PARTITION BY stream_name, counter, batch_id) AS lw
  FROM counter_deltas
),
valid AS (
  SELECT DISTINCT stream_name, batch_id, counter, origin, dest, carrier, delay_sum,
         total, written_at
  FROM latest WHERE written_at = lw
)
SELECT counter, origin, dest, carrier, sum(delay_sum)::BIGINT AS delay_sum,
       sum(total)::BIGINT AS total
FROM valid GROUP BY counter, origin, dest, carrier
"""

COUNTER_COMPACTION_SQL = MERGE_TOTALS_SQL

COUNTER_AVERAGES_SQL = f"""
WITH merged AS ({MERGE_TOTALS_SQL})
SELECT *, CASE WHEN total <> 0 THEN delay_sum::DOUBLE / total END AS delayavg
FROM merged
"""


def _counter_ranking_sql(counter: str) -> str:
    keys, item, sum_name, mean_name = counters.COUNTER_RANKINGS[counter]
    key_list = ", ".join(keys)
    return f"""
WITH merged AS ({MERGE_TOTALS_SQL}),
rows AS (
  SELECT {key_list}, {item}, delay_sum AS {sum_name}, total,
         CASE WHEN total <> 0 THEN delay_sum::DOUBLE / total END AS {mean_name}
  FROM merged WHERE counter = '{counter}'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {key_list}
                               ORDER BY {mean_name} ASC, {item} ASC)::INTEGER AS rank
  FROM rows
)
SELECT * FROM ranked WHERE rank <= 10
"""


COUNTER_RANKING_ORIGIN_CARRIER_SQL = _counter_ranking_sql("origin_carrier")
COUNTER_RANKING_ORIGIN_DEST_SQL = _counter_ranking_sql("origin_dest")
COUNTER_RANKING_ROUTE_CARRIER_SQL = _counter_ranking_sql("route_carrier")


def _lookup_sql(counter: str) -> str:
    keys, _, _, _ = counters.COUNTER_RANKINGS[counter]
    key_list = ", ".join(keys)
    match = " AND ".join(f"r.{k} = b.{k}" for k in keys)
    return f"""
WITH merged AS ({MERGE_TOTALS_SQL}),
busiest AS (
  SELECT {key_list} FROM merged WHERE counter = '{counter}'
  GROUP BY {key_list} ORDER BY sum(total) DESC, {key_list} LIMIT 1
),
ranking AS ({_counter_ranking_sql(counter)})
SELECT r.* FROM ranking r JOIN busiest b ON {match}
"""


ORIGIN_LOOKUP_SQL = _lookup_sql("origin_carrier")
DESTINATION_LOOKUP_SQL = _lookup_sql("origin_dest")
ROUTE_LOOKUP_SQL = _lookup_sql("route_carrier")

# ---------------------------------------------------------------------- jobs


def deltas_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "counter_deltas", schemas.COUNTER_DELTAS)


def merge_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored per-batch deltas combined into final sums and counts per key,
    each batch counted once."""
    return counters.merge_totals(deltas_table(spark, tables_dir))


def counter_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean delay per counter key from the merged counters."""
    return counters.counter_averages(merge_totals(spark, tables_dir))


def counter_ranking_origin_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin, the 10 carriers with the lowest mean departure delay."""
    return counters.counter_ranking(merge_totals(spark, tables_dir), "origin_carrier")


def counter_ranking_origin_dest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin, the 10 destinations with the lowest mean departure delay."""
    return counters.counter_ranking(merge_totals(spark, tables_dir), "origin_dest")


def counter_ranking_route_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per directed route, the 10 carriers with the lowest mean arrival delay."""
    return counters.counter_ranking(merge_totals(spark, tables_dir), "route_carrier")


def busiest_key(merged: DataFrame, counter: str) -> dict | None:
    """The group of ``counter`` with the most flights; ties by its codes."""
    keys, _, _, _ = counters.COUNTER_RANKINGS[counter]
    sizes = (merged.where(F.col("counter") == counter).groupBy(*keys)
             .agg(F.sum("total").alias("_flights")))
    row = sizes.orderBy(F.desc("_flights"), *keys).first()
    return None if row is None else {k: row[k] for k in keys}


def _lookup(spark: SparkSession, tables_dir: str, counter: str, key: dict | None,
            state_dir: str | None) -> DataFrame:
    """The ranking of one key.  With the ``state_dir`` of a compaction it is read from the
    compact totals, where the key decides which row groups are read, and not from deltas."""
    totals = None if state_dir is None else counters.compacted_totals(spark, state_dir)
    merged = merge_totals(spark, tables_dir) if totals is None else totals
    key = key or busiest_key(merged, counter)
    if key is None:
        return counters.counter_ranking(merged, counter).limit(0)
    for name, value in key.items():
        merged = merged.where(F.col(name) == F.lit(value))
    return counters.counter_ranking(merged, counter)


def origin_lookup(spark: SparkSession, tables_dir: str, origin: str | None = None,
                  state_dir: str | None = None) -> DataFrame:
    """One origin's top 10 carriers by mean departure delay, from stored
    counters; by default the origin with the most flights."""
    return _lookup(spark, tables_dir, "origin_carrier",
                   None if origin is None else {"origin": origin}, state_dir)


def destination_lookup(spark: SparkSession, tables_dir: str, origin: str | None = None,
                       state_dir: str | None = None) -> DataFrame:
    """One origin's top 10 destinations by mean departure delay, from stored
    counters; by default the origin with the most flights."""
    return _lookup(spark, tables_dir, "origin_dest",
                   None if origin is None else {"origin": origin}, state_dir)


def route_lookup(spark: SparkSession, tables_dir: str, origin: str | None = None,
                 dest: str | None = None, state_dir: str | None = None) -> DataFrame:
    """One route's top 10 carriers by mean arrival delay, from stored
    counters; by default the route with the most flights."""
    return _lookup(spark, tables_dir, "route_carrier", whole_key(origin=origin, dest=dest), state_dir)


def counter_compaction(spark: SparkSession, tables_dir: str,
                       state_dir: str | None = None) -> DataFrame:
    """Fold the stored deltas into a compact totals table (twice: the second
    run finds nothing new and writes nothing) and return the totals."""
    state_dir = state_dir or new_run_dir(spark, "counter-compaction")
    deltas = deltas_table(spark, tables_dir)
    counters.compact_counters(deltas, state_dir)
    counters.compact_counters(deltas, state_dir)
    return counters.compacted_totals(spark, state_dir).select(
        *counters.COUNTER_KEY, "delay_sum", "total")
