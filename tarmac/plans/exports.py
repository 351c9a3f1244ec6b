"""Jobs over exported CSV folders: folder scan, snapshot and leg loaders,
snapshot rankings, and trip answers from the stored legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import schemas, versioned
from tarmac.operators import exports, trips
from tarmac.plans.trips import parsed_requests, trip_options_sql
from tarmac.session import new_run_dir
from tarmac.sources.tables import read_table, whole_key

# ---------------------------------------------------------------- SQL forms

EXPORT_FOLDER_SCAN_SQL = r"""
WITH parts AS (
  SELECT *, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder,
         regexp_extract(file_path, '([^/]*)$', 1) AS file_name
  FROM export_files
),
named AS (
  SELECT *, regexp_extract(folder, '([^/]*)$', 1) AS seg FROM parts
),
f AS (
  SELECT *, regexp_extract(folder, '^(.*)/[^/]*$', 1) AS root,
         regexp_extract(seg, '^(.+)\.[0-9]+$', 1) AS kind,
         TRY_CAST(regexp_extract(seg, '\.([0-9]+)$', 1) AS BIGINT) AS n
  FROM named WHERE regexp_full_match(seg, '.+\.[0-9]+')
),
complete AS (SELECT DISTINCT folder FROM f WHERE file_name = '_SUCCESS')
SELECT f.root, f.kind, f.n, f.file_path, f.line_no, f.line
FROM f WHERE f.folder IN (SELECT folder FROM complete)
  AND f.file_name <> '_SUCCESS' AND f.line IS NOT NULL
"""

_FOLDERS_CTE_SQL = r"""
folder_files AS (
  SELECT DISTINCT file_path, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder,
         regexp_extract(file_path, '([^/]*)$', 1) AS file_name
  FROM export_files
),
folders AS (
  SELECT folder, regexp_extract(folder, '^(.*)/[^/]*$', 1) AS root,
         regexp_extract(regexp_extract(folder, '([^/]*)$', 1), '^(.+)\.[0-9]+$', 1) AS kind,
         TRY_CAST(regexp_extract(regexp_extract(folder, '([^/]*)$', 1), '\.([0-9]+)$', 1)
                  AS BIGINT) AS n
  FROM folder_files
  WHERE file_name = '_SUCCESS'
    AND regexp_full_match(regexp_extract(folder, '([^/]*)$', 1), '.+\.[0-9]+')
)"""

_SNAPSHOT_CTE_SQL = _FOLDERS_CTE_SQL + r""",
scan AS (""" + EXPORT_FOLDER_SCAN_SQL + r"""),
newest_folders AS (
  SELECT root, kind, max(n) AS n FROM folders
  WHERE kind IN ('origin_carrier', 'origin_dest', 'route_carrier')
  GROUP BY root, kind
),
newest AS (
  SELECT s.* FROM scan s JOIN newest_folders f
    ON s.root = f.root AND s.kind = f.kind AND s.n = f.n
),
fields AS (SELECT root, kind, string_split(line, ',') AS f FROM newest),
rows AS (
  SELECT root, kind, f[1] AS origin, NULL::VARCHAR AS dest, f[3] AS carrier, f[2] AS avg_text
  FROM fields WHERE kind = 'origin_carrier' AND len(f) = 3
  UNION ALL
  SELECT root, kind, f[1], f[3], NULL::VARCHAR, f[2]
  FROM fields WHERE kind = 'origin_dest' AND len(f) = 3
  UNION ALL
  SELECT root, kind, f[1], f[2], f[4], f[3]
  FROM fields WHERE kind = 'route_carrier' AND len(f) = 4
),
snapshots AS (
  SELECT root, kind, origin, dest, carrier, TRY_CAST(avg_text AS DOUBLE) AS delayavg
  FROM rows
  WHERE regexp_full_match(avg_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND isfinite(TRY_CAST(avg_text AS DOUBLE))
)"""

SNAPSHOT_TABLE_LOAD_SQL = "WITH " + _SNAPSHOT_CTE_SQL + """
SELECT * FROM snapshots
"""

SNAPSHOT_TOP_K_SQL = "WITH " + _SNAPSHOT_CTE_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY root, kind, origin, CASE WHEN kind = 'route_carrier' THEN dest END
      ORDER BY delayavg, CASE WHEN kind = 'origin_dest' THEN dest ELSE carrier END
    )::INTEGER AS rank
  FROM snapshots
)
SELECT * FROM ranked WHERE rank <= 10
"""

SNAPSHOT_LOOKUP_SQL = "WITH " + _SNAPSHOT_CTE_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY root, kind, origin, CASE WHEN kind = 'route_carrier' THEN dest END
      ORDER BY delayavg, CASE WHEN kind = 'origin_dest' THEN dest ELSE carrier END
    )::INTEGER AS rank
  FROM snapshots
),
top AS (SELECT * FROM ranked WHERE rank <= 10),
pick AS (
  SELECT root, origin FROM top WHERE kind = 'origin_carrier'
  GROUP BY root, origin ORDER BY count(*) DESC, root, origin LIMIT 1
)
SELECT t.* FROM top t JOIN pick p ON t.root = p.root AND t.origin = p.origin
WHERE t.kind = 'origin_carrier'
"""

_LEGS_CTE_SQL = r"""
scan AS (""" + EXPORT_FOLDER_SCAN_SQL + r"""),
leg_lines AS (
  SELECT root, n, file_path, line_no, string_split(line, ',') AS f
  FROM scan WHERE kind = 'trip_legs'
),
leg_fields AS (
  SELECT root, n, file_path, line_no, f[1] AS id,
    CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN coalesce(TRY_CAST(f[2] AS BIGINT), 0) ELSE 0 END AS flightno,
    f[3] AS origin, f[4] AS dest, f[5] AS carrier,
    CASE WHEN regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(f[6] AS DATE) END AS flight_date,
    CASE WHEN regexp_full_match(f[7], '[0-9]+') THEN coalesce(TRY_CAST(f[7] AS BIGINT), 0) ELSE 0 END AS dep_time,
    CASE WHEN regexp_full_match(f[8], '[0-9]+') THEN coalesce(TRY_CAST(f[8] AS BIGINT), 0) ELSE 0 END AS arrival_delay
  FROM leg_lines WHERE len(f) = 8
),
stored_legs AS (
  SELECT root, id, flightno, origin, dest, carrier, flight_date, dep_time, arrival_delay
  FROM (SELECT *, row_number() OVER (PARTITION BY root, id
                                     ORDER BY n DESC, file_path DESC, line_no DESC) AS v
        FROM leg_fields) WHERE v = 1
)"""

LEG_TABLE_LOAD_SQL = "WITH " + _LEGS_CTE_SQL + """
SELECT * FROM stored_legs
"""

_STORED_LEGS_CTE = _LEGS_CTE_SQL + """,
legs AS (SELECT id, flightno, origin, dest, carrier, flight_date, dep_time, arrival_delay
         FROM stored_legs)"""

_STORED_ORDER = "arrival_delay, dep_time, carrier, flightno, id"

TRIP_OPTIONS_FROM_LEGS_SQL = trip_options_sql(_STORED_LEGS_CTE, _STORED_ORDER, False) + """
SELECT request_id, leg, position, id, flightno, origin, dest, carrier, flight_date,
       dep_time, arrival_delay
FROM options
"""

BEST_ITINERARY_FROM_LEGS_SQL = trip_options_sql(_STORED_LEGS_CTE, _STORED_ORDER, True) + """
SELECT r.request_id, a.id AS leg1_id, b.id AS leg2_id,
       a.arrival_delay + b.arrival_delay AS total_delay
FROM req r
JOIN options a ON a.request_id = r.request_id AND a.leg = 1 AND a.position = 1
JOIN options b ON b.request_id = r.request_id AND b.leg = 2 AND b.position = 1
"""

FOLDER_STATES_SQL = r"""
WITH parts AS (
  SELECT *, regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder, regexp_extract(file_path, '([^/]*)$', 1) AS file_name
  FROM export_files
),
named AS (
  SELECT *, regexp_extract(folder, '^(.*)/[^/]*$', 1) AS root, string_split(line, ',') AS f,
         regexp_extract(regexp_extract(folder, '([^/]*)$', 1), '^(.+)\.[0-9]+$', 1) AS kind,
         TRY_CAST(regexp_extract(regexp_extract(folder, '([^/]*)$', 1), '\.([0-9]+)$', 1) AS BIGINT) AS n
  FROM parts WHERE regexp_full_match(regexp_extract(folder, '([^/]*)$', 1), '.+\.[0-9]+')
),
judged AS (
  SELECT *, CASE kind WHEN 'trip_legs' THEN len(f) <> 8
    ELSE len(f) <> CASE kind WHEN 'route_carrier' THEN 4 ELSE 3 END
      OR NOT coalesce(regexp_full_match(f[len(f) - 1], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      AND isfinite(TRY_CAST(f[len(f) - 1] AS DOUBLE)), false) END AS bad
  FROM named WHERE kind IN ('origin_carrier', 'origin_dest', 'route_carrier', 'trip_legs') AND n IS NOT NULL
),
folders AS (
  SELECT folder, root, kind, n, bool_or(file_name = '_SUCCESS') AS complete,
         count(*) FILTER (WHERE file_name <> '_SUCCESS' AND line IS NOT NULL)::BIGINT AS lines,
         count(*) FILTER (WHERE file_name <> '_SUCCESS' AND line IS NOT NULL AND bad)::BIGINT AS bad_lines
  FROM judged GROUP BY folder, root, kind, n
),
states AS (
  SELECT *, CASE WHEN NOT complete THEN 'incomplete'
                 WHEN kind <> 'trip_legs' AND n < max(n) FILTER (WHERE complete) OVER (PARTITION BY root, kind)
                 THEN 'superseded' ELSE 'loaded' END AS status
  FROM folders
)
SELECT folder, kind, n, status, CASE WHEN status = 'loaded' THEN lines END AS lines,
       CASE WHEN status = 'loaded' THEN bad_lines END AS bad_lines
FROM states
"""

# ---------------------------------------------------------------------- jobs

SNAPSHOT_COLUMNS = ["root", "kind", "origin", "dest", "carrier", "delayavg"]


def export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_files", schemas.EXPORT_FILES)


def export_folder_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of complete numbered export folders, tagged with kind and
    number."""
    return exports.export_folder_scan(export_files(spark, tables_dir))


def load_snapshot_table(files: DataFrame, table_dir: str) -> int:
    """Replace the snapshot table at ``table_dir`` (a versioned table) with
    the newest complete snapshot of every (root, kind) found in the export
    file lines ``files``; returns the new version.  Read it with
    :func:`read_loaded_table`."""
    return versioned.until_committed(lambda: versioned.commit(
        files.sparkSession, table_dir, {"table": exports.snapshot_rows(files)}))


def load_leg_table(scanned: DataFrame, table_dir: str) -> int:
    """Replace the leg table at ``table_dir`` (a versioned table) with every
    complete leg folder, newest version of each id; a rerun loads the same
    legs again into a new version, never twice into one."""
    return versioned.until_committed(lambda: versioned.commit(
        scanned.sparkSession, table_dir, {"table": exports.leg_table(scanned)}))


def read_loaded_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current content of a table written by the loaders."""
    return versioned.read(spark, table_dir, "table")


def snapshot_table_load(spark: SparkSession, tables_dir: str,
                        table_dir: str | None = None) -> DataFrame:
    """Load the newest complete snapshot of each kind into the snapshot
    table and return its content."""
    table_dir = table_dir or new_run_dir(spark, "snapshot-table")
    load_snapshot_table(export_files(spark, tables_dir), table_dir)
    return read_loaded_table(spark, table_dir).select(*SNAPSHOT_COLUMNS)


def leg_table_load(spark: SparkSession, tables_dir: str,
                   table_dir: str | None = None) -> DataFrame:
    """Load exported candidate legs into the leg table and return it."""
    table_dir = table_dir or new_run_dir(spark, "leg-table")
    load_leg_table(export_folder_scan(spark, tables_dir), table_dir)
    return read_loaded_table(spark, table_dir).select(*exports.LEG_TABLE_COLUMNS)


def snapshot_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin (or route), the 10 lowest-delay items of each loaded
    snapshot."""
    snapshots = exports.snapshot_rows(export_files(spark, tables_dir))
    return exports.snapshot_top_k(snapshots)


def snapshot_lookup(spark: SparkSession, tables_dir: str, root: str | None = None,
                    kind: str = "origin_carrier", origin: str | None = None,
                    dest: str | None = None) -> DataFrame:
    """The top 10 of one origin (or route) in a loaded snapshot table.  By
    default: origin_carrier, and the root and origin with the most ranked
    rows."""
    ranked = snapshot_top_k(spark, tables_dir).where(F.col("kind") == kind)
    parts = {"root": root, "origin": origin} | ({"dest": dest} if kind == "route_carrier" else {})
    key = whole_key(**parts)
    if key is None:
        pick = ranked.groupBy(*parts).count().orderBy(F.desc("count"), *parts).first()
        if pick is None:
            return ranked.limit(0)
        key = {name: pick[name] for name in parts}
    for name, value in key.items():
        ranked = ranked.where(F.col(name) == value)
    return ranked


STORED_ORDER = ("arrival_delay", "dep_time", "carrier", "flightno", "id")
STORED_COLUMNS = ("id", "flightno", "origin", "dest", "carrier", "flight_date",
                  "dep_time", "arrival_delay")


def stored_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exports.leg_table(export_folder_scan(spark, tables_dir))


def trip_options_from_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer trip requests from the stored leg table."""
    return trips.trip_options(stored_legs(spark, tables_dir),
                              parsed_requests(spark, tables_dir),
                              STORED_COLUMNS, STORED_ORDER)


def best_itinerary_from_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, the least-delayed pair of stored legs, by id."""
    return trips.best_itinerary(stored_legs(spark, tables_dir),
                                parsed_requests(spark, tables_dir),
                                STORED_ORDER, ("id",), ())
