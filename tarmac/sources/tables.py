"""Stored Parquet tables, laid out as ``<root>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def whole_key(**parts) -> dict | None:
    """The parts of a lookup key, or None if none is given.

    A key given in part names no row, so it is an error.
    """
    missing = [name for name, value in parts.items() if value is None]
    if missing and len(missing) < len(parts):
        raise ValueError(f"the key also needs {', '.join(missing)}")
    return None if missing else parts


def read_table(spark: SparkSession, root: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``root``.

    With a declared schema the columns are selected and cast to it, so a job
    fails early on a missing column instead of deep inside a plan.
    """
    df = spark.read.parquet(table_path(root, name))
    if schema is not None:
        df = df.select([df[f.name].cast(f.dataType).alias(f.name)
                        for f in schema.fields])
    return df
