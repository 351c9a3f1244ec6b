"""Exported CSV folders: snapshots of running averages and candidate legs.

Streaming jobs export each batch as headerless CSV part files in a folder
``<root>/<kind>.<n>/``, plus an empty ``_SUCCESS`` file once the folder is
complete.  Folder numbers have gaps and compare as numbers (9 before 10); the
newest folder may still be incomplete; file times say nothing about order.
The input here is a table of file lines ``(file_path, line_no, line,
modified_at)``; ``line`` is null for empty files and markers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions import digits_or_zero, iso_date_strict
from tarmac.operators.joins import broadcast_if_small
from tarmac.operators.ranking import top_k_per_key
from tarmac.session import cut_lineage

SUCCESS_MARKER = "_SUCCESS"
FOLDER = ["root", "kind", "n"]

# Field layout of each snapshot kind, in file order.
SNAPSHOT_LAYOUTS = {
    "origin_carrier": ("origin", "delayavg", "carrier"),
    "origin_dest": ("origin", "delayavg", "dest"),
    "route_carrier": ("origin", "dest", "delayavg", "carrier"),
}

# Field layout of exported candidate legs.
LEG_LAYOUT = ("id", "flightno", "origin", "dest", "carrier", "date", "dep_time",
              "arrival_delay")

# A finite decimal number, exponent allowed (5e-05, -3.2, .5, 7.).
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def folder_parts(files: DataFrame) -> DataFrame:
    """Add ``root``, ``kind``, ``n`` and ``file_name`` from ``file_path``.

    ``kind`` and ``n`` are null when the folder is not named ``<kind>.<n>``
    with ``n`` made of ASCII digits.
    """
    path = F.col("file_path")
    folder = F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
    segment = F.regexp_extract(folder, r"([^/]*)$", 1)
    named = segment.rlike(r"^.+\.[0-9]+$")
    return files.select(
        "*",
        folder.alias("folder"),
        F.when(named, F.regexp_extract(folder, r"^(.*)/[^/]*$", 1)).alias("root"),
        F.when(named, F.regexp_extract(segment, r"^(.+)\.[0-9]+$", 1)).alias("kind"),
        F.when(named, F.regexp_extract(segment, r"\.([0-9]+)$", 1)
               .try_cast("long")).alias("n"),
        F.regexp_extract(path, r"([^/]*)$", 1).alias("file_name"),
    )


def complete_files(files: DataFrame) -> DataFrame:
    """One row per data file in a complete numbered folder:
    ``file_path, root, kind, n``.

    Paths are parsed once per file, not once per line.  The parsed paths are
    checkpointed before anything filters them, as Spark would otherwise test
    the path of every line, here and wherever lines are joined with the
    result.  That has one small row per file and is checkpointed too, for the
    size check and the joins that use it.
    """
    paths = cut_lineage(folder_parts(files.select("file_path").distinct())).where(F.col("n").isNotNull())
    complete = paths.where(F.col("file_name") == SUCCESS_MARKER).select("folder").distinct()
    kept = (paths.where(F.col("file_name") != SUCCESS_MARKER)
            .join(complete, "folder", "left_semi")
            .select("file_path", "root", "kind", "n"))
    return cut_lineage(kept)


def _lines_of(files: DataFrame, kept: DataFrame) -> DataFrame:
    """Non-null lines of the ``kept`` files, tagged with root, kind and n.

    The file list is broadcast when few enough, so the lines of a large
    folder never gather in one task.
    """
    lines = files.where(F.col("line").isNotNull()).select("file_path", "line_no", "line")
    scanned = lines.join(broadcast_if_small(kept), "file_path")
    return scanned.select("root", "kind", "n", "file_path", "line_no", "line")


def export_folder_scan(files: DataFrame) -> DataFrame:
    """Non-null lines of data files in complete numbered folders:
    ``root, kind, n, file_path, line_no, line``."""
    return _lines_of(files, complete_files(files))


def newest_snapshot_lines(files: DataFrame) -> DataFrame:
    """Lines of the complete folder with the greatest ``n`` per (root, kind)
    of every snapshot kind.  The newest folder is chosen among complete
    folders, so an empty newest snapshot means an empty table, not a
    fallback to an older one."""
    kept = complete_files(files).where(F.col("kind").isin(list(SNAPSHOT_LAYOUTS)))
    newest = kept.groupBy("root", "kind").agg(F.max("n").alias("n"))
    return _lines_of(files, kept.join(newest, FOLDER, "left_semi"))


def _finite_double(text: Column) -> Column:
    value = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def good_line(kind: Column, line: Column) -> Column:
    """Whether a loader takes the line: it has its kind's fields, and the average of a
    snapshot line is a finite number."""
    fields = F.split(line, ",", -1)
    good = (kind == "trip_legs") & (F.size(fields) == len(LEG_LAYOUT))
    for name, layout in SNAPSHOT_LAYOUTS.items():
        average = F.get(fields, F.lit(layout.index("delayavg")))
        good = good | ((kind == name) & (F.size(fields) == len(layout)) & _finite_double(average).isNotNull())
    return F.coalesce(good, F.lit(False))


def parse_snapshot_lines(lines: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Snapshot lines split by their kind's layout: ``root, kind, origin,
    dest, carrier, delayavg`` and the ``extra`` columns.  Lines with another field count,
    or whose average is not a finite number, are skipped; repeats stay."""
    fields = F.split(F.col("line"), ",", -1)
    parsed = None
    for kind, layout in SNAPSHOT_LAYOUTS.items():
        cols = {name: F.get(fields, i) for i, name in enumerate(layout)}
        rows = lines.where((F.col("kind") == kind) & (F.size(fields) == len(layout))).select(
            "root", "kind",
            cols["origin"].alias("origin"),
            (cols["dest"] if "dest" in cols else F.lit(None).cast("string")).alias("dest"),
            (cols["carrier"] if "carrier" in cols else F.lit(None).cast("string"))
            .alias("carrier"),
            _finite_double(cols["delayavg"]).alias("delayavg"), *extra)
        parsed = rows if parsed is None else parsed.unionByName(rows)
    return parsed.where(F.col("delayavg").isNotNull())


def snapshot_rows(files: DataFrame) -> DataFrame:
    """The newest complete snapshot of each (root, kind) in a table of
    export file lines, parsed."""
    return parse_snapshot_lines(newest_snapshot_lines(files))


def snapshot_item(kind: Column) -> Column:
    """The ranked item of a snapshot kind: dest for origin_dest, else carrier."""
    return F.when(kind == "origin_dest", F.col("dest")).otherwise(F.col("carrier"))


def snapshot_top_k(snapshots: DataFrame, k: int = 10) -> DataFrame:
    """Per (root, kind, origin) -- and dest for route_carrier -- the ``k``
    rows with the lowest average, ties by the item's code."""
    grouped = snapshots.withColumn(
        "_group_dest", F.when(F.col("kind") == "route_carrier", F.col("dest")))
    grouped = grouped.withColumn("_item", snapshot_item(F.col("kind")))
    ranked = top_k_per_key(grouped, ["root", "kind", "origin", "_group_dest"],
                           [F.col("delayavg").asc(), F.col("_item").asc()], k)
    return ranked.drop("_group_dest", "_item")


def parse_leg_lines(lines: DataFrame) -> DataFrame:
    """Leg lines split into the leg layout; lines without exactly 8 fields
    are skipped.  Numbers by the digit rule, dates strictly ISO."""
    fields = F.split(F.col("line"), ",", -1)
    cols = {name: F.get(fields, i) for i, name in enumerate(LEG_LAYOUT)}
    return lines.where(F.size(fields) == len(LEG_LAYOUT)).select(
        "root", "n", "file_path", "line_no",
        cols["id"].alias("id"),
        digits_or_zero(cols["flightno"]).alias("flightno"),
        cols["origin"].alias("origin"),
        cols["dest"].alias("dest"),
        cols["carrier"].alias("carrier"),
        iso_date_strict(cols["date"]).alias("flight_date"),
        digits_or_zero(cols["dep_time"]).alias("dep_time"),
        digits_or_zero(cols["arrival_delay"]).alias("arrival_delay"))


LEG_TABLE_COLUMNS = ["root", "id", "flightno", "origin", "dest", "carrier",
                     "flight_date", "dep_time", "arrival_delay"]


def leg_table(scanned: DataFrame) -> DataFrame:
    """One row per (root, id): the version from the folder with the greatest
    ``n``, then the greatest (file_path, line_no).

    The newest version is a ``max`` over a struct that leads with the
    version order: an aggregate with a map-side step, so an id repeated
    many times is combined before the shuffle instead of gathered in one
    task.
    """
    return newest_legs(parse_leg_lines(scanned.where(F.col("kind") == "trip_legs")))


def newest_legs(legs: DataFrame) -> DataFrame:
    """The newest version of each (root, id) of parsed legs."""
    fields = [c for c in LEG_TABLE_COLUMNS if c not in ("root", "id")]
    newest = F.max(F.struct("n", "file_path", "line_no", *fields)).alias("_newest")
    return (legs.groupBy("root", "id").agg(newest)
            .select("root", "id", *[F.col(f"_newest.{c}").alias(c) for c in fields]))
