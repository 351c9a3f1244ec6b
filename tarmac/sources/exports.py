"""Exported CSV folders on storage, read as a table of file lines
``(file_path, line_no, line, modified_at)`` -- the layout the export loaders
take.  Completion markers appear as rows with a null line."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tarmac import schemas


def list_files(spark: SparkSession, pattern: str) -> list[tuple[str, int]]:
    """``(path, modification millis)`` of files matching a glob pattern.

    Uses the Hadoop file system of the path, as Spark's own file listing
    does; Spark's readers skip names starting with ``_``, which hides the
    completion markers.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(path) or []
    # Written as in Spark's file metadata: escaped, and without an empty authority.
    return [(s.getPath().toUri().toString().replace(":///", ":/", 1), s.getModificationTime())
            for s in statuses]


def read_export_files(spark: SparkSession, root: str, line_numbers: bool = True
                      ) -> DataFrame:
    """Lines of every file in the numbered folders directly under ``root``.

    Line numbers cost a sort of each file's lines; loaders that never
    break ties by line (snapshots) pass ``line_numbers=False`` and get
    nulls instead.
    """
    markers = [(path, None, None,
                datetime.fromtimestamp(millis / 1000, tz=timezone.utc).replace(tzinfo=None))
               for path, millis in list_files(spark, f"{root.rstrip('/')}/*/_SUCCESS")]
    marker_rows = spark.createDataFrame(markers, schemas.EXPORT_FILES)
    try:
        lines = spark.read.text(f"{root.rstrip('/')}/*/")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return marker_rows
    if not line_numbers:
        data_rows = lines.select(
            F.col("_metadata.file_path").alias("file_path"),
            F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line"),
            F.col("_metadata.file_modification_time").alias("modified_at"))
        return data_rows.unionByName(marker_rows)
    # Line numbers: order each file's lines by the start of the split they
    # were read from, then by their position within it.  No file is ever
    # held in memory whole.
    tagged = lines.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"))
    in_file = Window.partitionBy("file_path").orderBy("_block", "_seq")
    data_rows = tagged.select("file_path", F.row_number().over(in_file).cast("int")
                              .alias("line_no"), "line", "modified_at")
    return data_rows.unionByName(marker_rows)
