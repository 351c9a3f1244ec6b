"""From raw documents to a training mixture.

Toxic documents go, one document of each group of near copies stays, passages
that an earlier document holds are cut, documents with benchmark passages go,
and the rest is mixed over its sources within a token budget.  Each stage is
written to the shared folder and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import read
from tarmac.llm.decontamination import without_benchmark
from tarmac.llm.labelled import labelled_sample
from tarmac.llm.near_copies import one_of_each
from tarmac.llm.passages import cut_passages
from tarmac.llm.source_mixing import mix_sources
from tarmac.llm.toxicity import learn_toxicity, without_toxic
from tarmac.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that a model of the labelled ones does not call toxic."""
    sample = labelled_sample(docs, read(spark, tables, "labels"), "toxic", F.lit(True), 50_000)
    return without_toxic(docs, learn_toxicity(sample))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Texts without the passages of 50 bytes or more that an earlier document holds."""
    return cut_passages(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return without_benchmark(docs, read(spark, tables, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents in training order, with ``copy``, ``block`` and ``place``."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark text", drop_benchmark_text),
    ("mixture", mix),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages, from the ``documents`` table to the mixture."""
    folder = new_run_dir(spark, "corpus")
    docs = read(spark, tables, "documents")
    for i, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{i}-{name.replace(' ', '-')}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
