"""What lies at a path, asked of the path's own file system."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _at(spark: SparkSession, path: str):
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _at(spark, path)
    return fs.exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _at(spark, path)
    return fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory()


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table a job writes to ``path``; an empty one of ``schema`` if
    it has had nothing to store so far."""
    fs, jpath = _at(spark, path)
    if fs.exists(jpath):
        files = fs.listFiles(jpath, True)
        while files.hasNext():
            if files.next().getPath().getName().endswith(".parquet"):
                return spark.read.parquet(path)
    return spark.createDataFrame([], schema)


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file that nobody else has written; False if it exists."""
    fs, jpath = _at(spark, path)
    try:
        out = fs.create(jpath, False)
    except Py4JJavaError as error:
        if "AlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    return True


def file_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _at(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def entry_names(spark: SparkSession, folder: str) -> list[str]:
    fs, jpath = _at(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """The files directly in ``folder`` that Spark's readers would read."""
    fs, jpath = _at(spark, folder)
    statuses = fs.listStatus(jpath) if fs.exists(jpath) else []
    return sorted(s.getPath().toString() for s in statuses
                  if s.isFile() and not s.getPath().getName().startswith(("_", ".")))
