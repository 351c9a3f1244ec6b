"""Quality rules from lines that many documents of one source share.

Lines are normalised and hashed, and the documents that hold a line are
counted per source.  A line in more documents than the limits allow is
boilerplate and is cut from the texts; a document that keeps too few words
without such lines is rejected.  Per-document measures (symbols, repeated lines, repeated word runs)
are taken in the same pass and reject plainly broken texts first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import WORD, cut_lineage, read

_WORD = re.compile(WORD)
_DIGITS = re.compile("[0-9]+")
SYMBOLS = "#*$%&|<>"
WINDOW = 5

_MEASURES = pa.schema([
    ("key", pa.int64()), ("doc_id", pa.int64()), ("source", pa.string()), ("n_words", pa.int64()),
    ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()),
    ("lines", pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64()), ("places", pa.list_(pa.int32()))]))),
])


def repeated_words(words: list[str]) -> int:
    """Words inside 5-word windows that occur at least twice in ``words``."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + ids[k:k + n]
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(runs, twice))
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, starts + WINDOW, -1)
    return int((np.cumsum(cover) > 0).sum())


def measure(text: str) -> dict:
    """The per-document measures and the distinct normalised lines of a text,
    each with the numbers of the lines that have this form."""
    words = _WORD.findall(text)
    seen: set[str] = set()
    lines: dict[int, dict] = {}
    repeats = 0
    for place, line in enumerate(text.split("\n")):
        in_line = _WORD.findall(line)
        if not in_line:
            continue
        repeats += line in seen
        seen.add(line)
        key = _DIGITS.sub("0", " ".join(in_line).lower())
        h = xxhash.xxh3_64_intdigest(key) - (1 << 63)
        same = lines.setdefault(h, {"line": h, "words": 0, "places": []})
        same["words"] += len(in_line)
        same["places"].append(place)
    return {
        "n_words": len(words), "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, SYMBOLS)), "n_dup_lines": repeats,
        "n_repeat_words": repeated_words(words),
        "lines": list(lines.values()),
    }


def _measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            rows = batch.slice(start, 512).to_pylist()
            yield pa.RecordBatch.from_pylist(
                [{"key": r["key"], "doc_id": r["doc_id"], "source": r["source"], **measure(r["text"] or "")}
                 for r in rows], _MEASURES)


def line_rules(docs: DataFrame, max_share: float = 0.01, min_docs: int = 20,
               min_left: float = 0.3) -> DataFrame:
    """Per row of ``docs``: its measures, words lost to frequent lines, verdict,
    and its text without the frequent lines.

    A line is frequent when more than ``min_docs`` documents of its source and
    more than ``max_share`` of them hold it.  A document is kept when it passes
    the base rule (10 words or more, at most a fifth of them in repeated
    5-word windows) and at least ``min_left`` of its words lie outside frequent
    lines.  Null texts have no words and fail, and stay null; rows without a source
    form one source of their own; each repeated row counts as a document.
    """
    docs = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), "text")
    docs = docs.withColumn("key", F.xxhash64("doc_id", "source", "text"))
    measures = cut_lineage(
        docs.mapInArrow(_measure_batches, """key bigint, doc_id bigint, source string, n_words bigint,
            word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
            lines array<struct<line: bigint, words: bigint, places: array<int>>>""")
        .withColumn("row", F.monotonically_increasing_id()))
    lines = measures.select("row", "source", F.inline("lines"))
    sizes = measures.groupBy("source").agg(F.count("*").alias("n_docs"))
    frequent = (lines.groupBy("source", "line").agg(F.count("*").alias("n_with"))
                .filter(F.col("n_with") > min_docs)
                .join(sizes, "source")
                .filter(F.col("n_with") > max_share * F.col("n_docs"))
                .select("source", "line"))
    lost = (lines.join(frequent, ["source", "line"])
            .groupBy("row").agg(F.sum("words").alias("n_frequent_words"),
                                F.flatten(F.collect_list("places")).alias("places")))
    base_failed = ((F.col("n_words") < 10)
                   | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    judged = (measures.drop("lines").join(lost, "row", "left")
              .withColumn("n_frequent_words", F.coalesce("n_frequent_words", F.lit(0)))
              .withColumn("base_failed", base_failed)
              .withColumn("kept", ~F.col("base_failed")
                          & (F.col("n_words") - F.col("n_frequent_words")
                             >= min_left * F.col("n_words")))
              .drop("row", "doc_id", "source"))
    # Rows with one key are equal, and so is what was found for them.
    text_lines = F.split("text", "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(text_lines) - 1), "places")
    return (docs.drop("source").join(judged.dropDuplicates(["key"]), "key")
            .withColumn("text", F.when(F.col("places").isNull(), F.col("text")).otherwise(
                F.array_join(F.transform(left, lambda i: F.get(text_lines, i)), "\n")))
            .select("doc_id", *[c for c in judged.columns if c not in ("key", "places")], "text"))


def line_frequency_rules(spark: SparkSession, tables: str) -> DataFrame:
    """The line rules over all documents, with the texts they leave."""
    return line_rules(read(spark, tables, "documents"))
