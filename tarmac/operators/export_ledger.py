"""Loading export folders as they are finished, each one once.

A ledger remembers every folder's state, so a run reads only the folders that it has to:
those finished since, and of snapshots only the newest.  The ledger, the snapshot table
and the leg table are parts of one versioned table and change together.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac import versioned
from tarmac.operators import exports
from tarmac.session import cut_lineage

LEDGER = "folder string, root string, kind string, n bigint, status string, lines bigint, bad_lines bigint"
SNAPSHOTS = "root string, kind string, n bigint, origin string, dest string, carrier string, delayavg double"
LEGS = ("root string, n bigint, file_path string, line_no int, id string, flightno bigint, origin string, dest string, "
        "carrier string, flight_date date, dep_time bigint, arrival_delay bigint")
LEG_KIND = "trip_legs"


def _folders(paths: DataFrame) -> DataFrame:
    """``folder, root, kind, n, complete`` of the export folders that hold any file."""
    parts = exports.folder_parts(paths.select("file_path").distinct())
    return (parts.where(F.col("n").isNotNull() & F.col("kind").isin(*exports.SNAPSHOT_LAYOUTS, LEG_KIND))
            .groupBy("folder", "root", "kind", "n")
            .agg(F.max(F.col("file_name") == exports.SUCCESS_MARKER).alias("complete")))


def load_finished_folders(spark: SparkSession, paths: DataFrame, read: Callable[[list[str]], DataFrame], state_dir: str) -> int:
    """Load what has been finished since the last run; returns how many folders were read.

    ``paths`` (file_path) lists the files there are now, ``read`` returns the lines of some
    folders as ``file_path, line_no, line``.  A run that finds nothing new writes nothing.
    """
    return versioned.until_committed(lambda: _load_once(spark, paths, read, state_dir))


def _load_once(spark: SparkSession, paths: DataFrame, read: Callable[[list[str]], DataFrame], state_dir: str) -> int:
    base = versioned.current(spark, state_dir)
    known = versioned.read(spark, state_dir, "ledger", base)
    known = spark.createDataFrame([], LEDGER) if known is None else known
    before = known.select("folder", "root", "kind", "n", (F.col("status") != "incomplete").alias("complete"))
    newest = F.max(F.when(F.col("complete"), F.col("n"))).over(Window.partitionBy("root", "kind"))
    status = (F.when(~F.col("complete"), "incomplete")
              .when((F.col("kind") != LEG_KIND) & (F.col("n") < F.col("_newest")), "superseded").otherwise("loaded"))
    now = (_folders(paths).unionByName(before).groupBy("folder", "root", "kind", "n").agg(F.max("complete").alias("complete"))
           .withColumn("_newest", newest).withColumn("status", status))
    changed = cut_lineage(now.select("folder", "root", "kind", "n", "status")
                          .join(known.select("folder", "status"), ["folder", "status"], "left_anti"))
    if changed.isEmpty():
        return 0
    wanted = [r["folder"] for r in changed.where("status = 'loaded'").select("folder").collect()]
    folders = changed.where("status = 'loaded'")
    lines = (exports.folder_parts(read(wanted)).where((F.col("file_name") != exports.SUCCESS_MARKER) & F.col("line").isNotNull())
             if wanted else exports.folder_parts(spark.createDataFrame([], "file_path string, line_no int, line string"))).persist()
    try:
        counts = lines.groupBy("folder").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(~exports.good_line(F.col("kind"), F.col("line"))).alias("bad_lines"))
        none, zero = F.lit(None).cast("long"), F.lit(0).cast("long")
        loaded = F.col("status") == "loaded"
        entries = changed.join(counts, "folder", "left").select(
            "folder", "root", "kind", "n", "status", F.when(loaded, F.coalesce("lines", zero)).otherwise(none).alias("lines"),
            F.when(loaded, F.coalesce("bad_lines", zero)).otherwise(none).alias("bad_lines"))
        ledger = known.join(changed, "folder", "left_anti").unionByName(entries)

        # A snapshot that was loaded replaces older ones of its root and kind.
        name = F.md5(F.to_json(F.struct("root", "kind")).cast("binary"))
        tables = [r[0] for r in folders.where(F.col("kind") != LEG_KIND).select(name).distinct().collect()]
        latest = folders.groupBy("root", "kind").agg(F.max("n").alias("n"))
        kept = versioned.read_slices(spark, state_dir, SNAPSHOTS, tables, "snapshots", base).join(
            F.broadcast(latest), ["root", "kind", "n"], "left_semi")
        snapshots = kept.unionByName(exports.parse_snapshot_lines(lines, ["n"]).select("root", "kind", "n", "origin", "dest", "carrier", "delayavg"))
        legs = exports.parse_leg_lines(lines.where(F.col("kind") == LEG_KIND))
        versioned.commit(spark, state_dir, {"ledger": ledger.coalesce(1)}, base,
                         add={} if folders.where(F.col("kind") == LEG_KIND).isEmpty() else {"legs": legs},
                         slices={"snapshots": (snapshots, name, tables)} if tables else None)
    finally:
        lines.unpersist()
    return len(wanted)


def export_ledger(spark: SparkSession, state_dir: str) -> DataFrame:
    """``folder, kind, n, status, lines, bad_lines`` of every folder seen so far."""
    ledger = versioned.read(spark, state_dir, "ledger")
    ledger = spark.createDataFrame([], LEDGER) if ledger is None else ledger
    return ledger.select("folder", "kind", "n", "status", "lines", "bad_lines")


def loaded_snapshots(spark: SparkSession, state_dir: str) -> DataFrame:
    """The snapshot table: the newest complete snapshot of each root and kind."""
    return versioned.read_slices(spark, state_dir, SNAPSHOTS, part="snapshots").drop("n")


def loaded_legs(spark: SparkSession, state_dir: str) -> DataFrame:
    """The leg table.  Loads only add legs; of an id that comes again the newest stands."""
    legs = versioned.read(spark, state_dir, "legs")
    return exports.newest_legs(spark.createDataFrame([], LEGS) if legs is None else legs)
