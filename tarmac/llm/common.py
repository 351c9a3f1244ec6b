"""Helpers shared by the text operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import cut_lineage

# Words are runs of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def fold(doc_id: Column, parts: int) -> Column:
    """Which of ``parts`` folds a document falls in: crc32 of its id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case."""
    # lower() is much faster than translate() and does the same to plain ASCII.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, ASCII_UPPER, ASCII_UPPER.lower()))


def set_aside(docs: DataFrame) -> tuple[list[Column], dict[str, Column]]:
    """All columns of ``docs`` under names that no job uses, and each of them by its own
    name again; so a column of the input is never taken for one of the job's."""
    names = {c: f"_column{i}" for i, c in enumerate(docs.columns)}
    return [F.col(f"`{c}`").alias(n) for c, n in names.items()], {c: F.col(n).alias(c) for c, n in names.items()}


def broadcast_if_small(table: DataFrame, max_bytes: int = 16 << 20) -> DataFrame:
    """``table`` with a broadcast hint if its size, which is computed first, allows."""
    size = table.select(F.sum(F.octet_length(F.to_json(F.struct(*table.columns))))).first()[0] or 0
    return F.broadcast(table) if size <= max_bytes else table


def in_blocks(docs: DataFrame, block_bytes: int = 4 << 20) -> tuple[DataFrame, int]:
    """``docs`` with a column ``_block`` that deals the rows by id and text over
    blocks of about ``block_bytes`` bytes of text, and the number of blocks.

    A job that groups by ``_block`` several times shuffles the texts once.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    return docs.withColumn("_block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).cast("int")), blocks


__all__ = ["WORD", "broadcast_if_small", "cut_lineage", "fold", "in_blocks", "lower_ascii", "read", "set_aside"]
