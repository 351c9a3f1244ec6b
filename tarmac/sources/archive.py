"""Text files of flight lines, loaded into a typed flight table, each file once.

An archive table is a folder with ``flights`` and ``rejects``, both split by
load, and ``loads``, one row per loaded file.  A load writes its rows first and
its ``loads`` rows last; readers see finished loads only, so one that dies is
simply repeated by the next run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.operators import decode
from tarmac.sources.storage import data_files, read_written

LOADS = "file string, load_id string"
REJECTS = "line_id string, value string, load_id string"
FLIGHTS = ("line_id string, flight_date date, flightno bigint, origin string, dest string, carrier string, "
           "arr_delay bigint, dep_time bigint, dep_delay bigint, dow bigint, load_id string")


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Lines (file, value) with a ``line_id`` that is the same whenever the file
    is read: the file, the line's digest, and a number among its equal lines.

    Equal lines are counted, not sorted, so a line that fills a file is combined
    before the shuffle, and no file is ever gathered in one task.
    """
    counted = lines.groupBy("file", "value").agg(F.count("*").alias("n"))
    return (counted.withColumn("k", F.explode(F.sequence(F.lit(1), "n")))
            .select(F.concat_ws("#", "file", F.md5("value"), "k").alias("line_id"), "value"))


def load_archive(spark: SparkSession, folder: str, table_dir: str) -> int:
    """Load the files of ``folder`` that ``table_dir`` does not hold yet; returns
    their number.  Header lines are dropped, short lines go to the rejects."""
    known = {r["file"] for r in _loads(spark, table_dir).select("file").collect()}
    new = [path for path in data_files(spark, folder) if path not in known]
    if not new:
        return 0
    load_id = uuid.uuid4().hex
    lines = spark.read.text(new).select(F.col("_metadata.file_path").alias("file"), "value")
    kind = decode.message_kind(F.col("value"))
    flights = (numbered_lines(lines.where(kind == "flight"))
               .select("line_id", "value", F.split("value", ",", -1).alias("_parts"))
               .select("line_id", *decode.typed_fields(F.col("value"), F.col("_parts"))))
    flights.write.parquet(f"{table_dir}/flights/load_id={load_id}")
    numbered_lines(lines.where(kind == "short")).write.parquet(f"{table_dir}/rejects/load_id={load_id}")
    (spark.createDataFrame([(path, load_id) for path in new], LOADS)
     .coalesce(1).write.mode("append").parquet(f"{table_dir}/loads"))
    return len(new)


def _loads(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_written(spark, f"{table_dir}/loads", LOADS)


def _finished(spark: SparkSession, table_dir: str, part: str, schema: str) -> DataFrame:
    rows = read_written(spark, f"{table_dir}/{part}", schema)
    return rows.join(_loads(spark, table_dir).select("load_id").distinct(), "load_id", "left_semi").drop("load_id")


def archived_flights(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed flights of all finished loads, named by ``line_id``."""
    return _finished(spark, table_dir, "flights", FLIGHTS)


def archive_rejects(spark: SparkSession, table_dir: str) -> DataFrame:
    """``line_id`` and ``value`` of the lines too short to be flights."""
    return _finished(spark, table_dir, "rejects", REJECTS)
