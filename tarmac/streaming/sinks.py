"""Idempotent micro-batch writers used inside ``foreachBatch``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_batch_partition(df: DataFrame, table_dir: str, batch_id: int,
                          files: int | None = None, **partition_values) -> None:
    """Write ``df`` as the partition ``[k=v/...]batch_id=N`` of ``table_dir``.

    Dynamic partition overwrite replaces exactly that partition, so writing
    the same batch again (a retry, or a replay after a restart) leaves one
    copy.  Readers see the partition values as columns.  ``files`` caps the
    number of files for outputs whose size is bounded by the number of keys
    (rankings, counters), so one-second batches do not pile up small files.
    The cap is a repartition, not a coalesce: a coalesce would pull the
    upstream stage -- for a stateful stream, every state partition -- into
    that many tasks.
    """
    if files is not None:
        df = df.repartition(files)
    for name, value in partition_values.items():
        df = df.withColumn(name, F.lit(value))
    df = df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_values.keys(), "batch_id").parquet(table_dir))


def csv_line(*columns: Column) -> Column:
    """One headerless CSV line without quoting: the fields joined by commas.

    Doubles are written with Java's shortest round-trip digits, so a
    reader gets the exact value back; a null field is written empty.
    """
    return F.concat_ws(",", *[F.coalesce(c.cast("string"), F.lit("")) for c in columns])


def export_csv_folder(lines: DataFrame, root: str, name: str, batch_id: int,
                      files: int | None = None) -> str:
    """Write a ``line`` column as text part files in ``<root>/<name>.<batch>``.

    The folder is replaced as a whole when the batch is written again, and
    Hadoop's output committer adds the ``_SUCCESS`` marker only after every
    part file is in place, which is what loaders wait for.
    """
    folder = f"{root.rstrip('/')}/{name}.{batch_id}"
    if files is not None:
        lines = lines.repartition(files)
    lines.select("line").write.mode("overwrite").text(folder)
    return folder
