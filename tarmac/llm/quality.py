"""Text quality from how well good and bad examples help to compress a text.

Two zstandard dictionaries are built, from good and from bad labelled texts.  A
text is compressed with each, in short chunks so that the dictionaries matter
throughout, and the sizes are divided by the text's length.  Their difference,
with the size itself, is turned into a probability by a logistic model.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import fold, read
from tarmac.llm.labelled import Logistic, labelled_sample

CHUNK = 2048
N_FEATURES = 4


class QualityModel:
    """Two dictionaries and the calibration of the size difference."""

    def __init__(self, good: bytes, bad: bytes):
        self.dictionaries, self.logistic = (good, bad), None

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        return [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False,
                                         write_dict_id=False) if d else zstandard.ZstdCompressor(level=3)
                for d in self.dictionaries] + [zstandard.ZstdCompressor(level=3)]


def sizes(text: bytes, compressors: list[zstandard.ZstdCompressor]) -> list[float]:
    """Compressed bytes per byte: good minus bad over all chunks, the largest and
    smallest difference of a chunk, and the whole text without a dictionary."""
    if not text:
        return [0.0, 0.0, 0.0, 1.0]
    good, bad, plain = compressors
    chunks = [text[i:i + CHUNK] for i in range(0, len(text), CHUNK)]
    if len(chunks) > 1 and len(chunks[-1]) < CHUNK // 4:
        chunks[-2:] = [chunks[-2] + chunks[-1]]
    differences = [len(good.compress(c)) - len(bad.compress(c)) for c in chunks]
    shares = [d / len(c) for d, c in zip(differences, chunks)]
    return [sum(differences) / len(text), max(shares), min(shares), len(plain.compress(text)) / len(text)]


def _apply(docs: DataFrame, model: QualityModel, result: str) -> DataFrame:
    extra = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = model.compressors()
        for batch in batches:
            x = [sizes((t or "").encode(), compressors) for t in batch.column("text").to_pylist()]
            out = (pa.array(x, pa.list_(pa.float64())) if result == "features"
                   else pa.array(model.logistic.score(np.array(x).reshape(-1, N_FEATURES))))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in extra), out], [*extra, result])

    kept = docs.select(*extra, "text")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text")
    return kept.mapInArrow(run, f"{kinds}, {result} " + ("array<double>" if result == "features" else "double"))


def learn_quality(sample: DataFrame, dictionary_bytes: int = 112_640, dictionary_chunks: int = 4000) -> QualityModel:
    """A model from ``sample`` rows (doc_id, text, label 1 for good).

    Whole texts are cut into chunks, and each dictionary is built from up to
    ``dictionary_chunks`` of them, wherever in a text they stand; the calibration uses
    the whole texts of all rows.  Without rows of a label,
    or with too few to build a dictionary, that side compresses without one.
    """
    pieces = {0: [], 1: []}
    chunks = sample.select("doc_id", "label", F.posexplode(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))).alias("at", "piece"))
    for label, into in pieces.items():
        rows = (chunks.filter(F.col("label") == label).select(F.xxhash64("doc_id", "at").alias("order"), "piece")
                .orderBy("order", "piece").limit(dictionary_chunks).collect())
        into += [r["piece"].encode() for r in rows]

    def dictionary(samples: list[bytes]) -> bytes:
        # A dictionary much larger than its samples cannot be trained.
        size = min(dictionary_bytes, sum(map(len, samples)) // 8)
        try:
            return zstandard.train_dictionary(size, samples).as_bytes() if size >= 1024 else b""
        except zstandard.ZstdError:
            return b""

    model = QualityModel(dictionary(pieces[1]), dictionary(pieces[0]))
    rows = _apply(sample, model, "features").select("label", "features").collect()
    model.logistic = Logistic(np.array([r["features"] for r in rows]).reshape(-1, N_FEATURES),
                              np.array([r["label"] for r in rows]))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: good) of every row; null is empty."""
    return _apply(docs.select("doc_id", "text"), model, "score")


def quality_scores(spark: SparkSession, tables: str, max_sample: int = 50_000) -> DataFrame:
    """Quality of all documents, learned outside one fold of three; at most
    about ``max_sample`` labelled documents are learned from."""
    docs = read(spark, tables, "documents")
    sample = labelled_sample(docs, read(spark, tables, "labels"), "quality", fold(F.col("doc_id"), 3) != 1, max_sample)
    return score_quality(docs, learn_quality(sample)).select(
        "doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
