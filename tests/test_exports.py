"""Export folders built by hand: numbered folders with gaps, an unfinished
newest folder, empty files, a malformed folder name, odd lines and a leg id
that reappears later.  All rows are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tarmac import schemas
from tarmac.operators import exports

T = dt.datetime(2026, 11, 2)
R = "/exports/run1"


def _files(spark, rows):
    return spark.createDataFrame(
        [(path, line_no, line, T) for path, line_no, line in rows], schemas.EXPORT_FILES)


ROWS = [
    # origin_carrier: folders 9 and 10 complete (10 is newest), 11 unfinished.
    (f"{R}/origin_carrier.9/_SUCCESS", None, None),
    (f"{R}/origin_carrier.9/part-00000", 1, "BOS,1.5,DL"),
    (f"{R}/origin_carrier.10/_SUCCESS", None, None),
    (f"{R}/origin_carrier.10/part-00000", 1, "BOS,2.5,DL"),
    (f"{R}/origin_carrier.10/part-00000", 2, "BOS,5e-05,FL"),
    (f"{R}/origin_carrier.10/part-00000", 3, "BOS,NaN,AA"),
    (f"{R}/origin_carrier.10/part-00000", 4, "BOS,1e400,UA"),
    (f"{R}/origin_carrier.10/part-00000", 5, "BOS,3.0,DL,extra"),
    (f"{R}/origin_carrier.10/part-00001", None, None),
    (f"{R}/origin_carrier.10/part-00002", 1, "BOS,2.5,DL"),
    (f"{R}/origin_carrier.11/part-00000", 1, "BOS,0.1,DL"),
    # origin_dest: ranked item is the destination.
    (f"{R}/origin_dest.3/_SUCCESS", None, None),
    (f"{R}/origin_dest.3/part-00000", 1, "BOS,4.0,ATL"),
    (f"{R}/origin_dest.3/part-00000", 2, "BOS,4.0,AAA"),
    # A folder whose name has no number is ignored.
    (f"{R}/origin_dest.x/_SUCCESS", None, None),
    (f"{R}/origin_dest.x/part-00000", 1, "BOS,0.0,ZZZ"),
    # Legs: id a1 reappears in folder 12 with another delay.
    (f"{R}/trip_legs.2/_SUCCESS", None, None),
    (f"{R}/trip_legs.2/part-00000", 1, "a1,101,BOS,ATL,DL,2008-04-03,556,20"),
    (f"{R}/trip_legs.2/part-00000", 2, "a2,205,ATL,LAX,AA,2008/04/05,2359,-2"),
    (f"{R}/trip_legs.2/part-00000", 3, "bad,line"),
    (f"{R}/trip_legs.12/_SUCCESS", None, None),
    (f"{R}/trip_legs.12/part-00000", 1, "a1,101,BOS,ATL,DL,2008-04-03,556,25"),
]


def test_folder_scan_keeps_complete_numbered_folders(spark):
    scanned = exports.export_folder_scan(_files(spark, ROWS))
    folders = {(r.kind, r.n) for r in scanned.select("kind", "n").distinct().collect()}
    assert folders == {("origin_carrier", 9), ("origin_carrier", 10), ("origin_dest", 3),
                       ("trip_legs", 2), ("trip_legs", 12)}
    assert scanned.where(F.col("line").isNull()).count() == 0
    assert {r.root for r in scanned.select("root").distinct().collect()} == {R}


def test_snapshot_rows_take_newest_complete_folder(spark):
    rows = exports.snapshot_rows(_files(spark, ROWS))
    got = sorted((r.kind, r.origin, r.dest, r.carrier, r.delayavg) for r in rows.collect())
    assert got == sorted([
        ("origin_carrier", "BOS", None, "DL", 2.5),
        ("origin_carrier", "BOS", None, "DL", 2.5),
        ("origin_carrier", "BOS", None, "FL", 5e-05),
        ("origin_dest", "BOS", "ATL", None, 4.0),
        ("origin_dest", "BOS", "AAA", None, 4.0),
    ])
    ranked = exports.snapshot_top_k(rows)
    od = [(r.dest, r.rank) for r in ranked.where(F.col("kind") == "origin_dest")
          .orderBy("rank").collect()]
    assert od == [("AAA", 1), ("ATL", 2)]
    oc = [(r.carrier, r.rank) for r in ranked.where(F.col("kind") == "origin_carrier")
          .orderBy("rank").collect()]
    assert oc == [("FL", 1), ("DL", 2), ("DL", 3)]


def test_leg_table_keeps_newest_version(spark):
    legs = exports.leg_table(exports.export_folder_scan(_files(spark, ROWS)))
    got = {r.id: (r.flightno, r.flight_date, r.dep_time, r.arrival_delay)
           for r in legs.collect()}
    assert got == {"a1": (101, dt.date(2008, 4, 3), 556, 25),
                   "a2": (205, None, 2359, 0)}


def test_empty_newest_snapshot_means_empty_table(spark):
    rows = ROWS + [(f"{R}/origin_carrier.12/_SUCCESS", None, None),
                   (f"{R}/origin_carrier.12/part-00000", None, None)]
    snapshot = exports.snapshot_rows(_files(spark, rows))
    assert snapshot.where(F.col("kind") == "origin_carrier").count() == 0
    assert snapshot.where(F.col("kind") == "origin_dest").count() == 2


def test_paths_are_parsed_per_file_not_per_line(spark):
    files = spark.createDataFrame([("/x/trip_legs.1/part-0", 1, "a", None), ("/x/trip_legs.1/_SUCCESS", None, None, None)],
                                  schemas.EXPORT_FILES)
    scanned = exports.export_folder_scan(files)
    assert [tuple(r) for r in scanned.collect()] == [("/x", "trip_legs", 1, "/x/trip_legs.1/part-0", 1, "a")]
    plan = scanned._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp_extract" not in plan
