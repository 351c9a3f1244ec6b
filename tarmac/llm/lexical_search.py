"""Ranked lexical search turned around: the queries are indexed, not the corpus.

The terms of all search items form a small inverted index, which goes to every
task.  Each document's term counts are streamed through it once, which scores the
document for every item that shares a term, and each task keeps a heap of the best
documents per item.  Only the heaps leave the tasks; merging them gives the answer.

Scores are whole numbers: a rare term weighs more, repeats of a term count less and
less, and long documents need more of them (the weighting known as BM25).
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tarmac.llm.common import read
from tarmac.session import new_run_dir

# A term is a run of ASCII letters, digits and bytes of other characters.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
              for b in range(256))
PIECE = 1 << 20
CELLS = 2 << 20
NO_ID = -(1 << 63)


def term_counts(text: bytes) -> Counter:
    """How often each term occurs in a UTF-8 text; only A-Z are lower-cased."""
    folded, counts, start = text.translate(_FOLD), Counter(), 0
    while start < len(folded):
        end = folded.find(b" ", start + PIECE)
        end = len(folded) if end < 0 else end
        counts.update(folded[start:end].split())
        start = end
    return counts


class ItemIndex:
    """An inverted index over search items: for each term, the items that hold it
    and how often."""

    def __init__(self, items: list[tuple]):
        self.ids = [item_id for item_id, _ in items]
        held: dict[bytes, list[tuple[int, int]]] = {}
        for i, (_, text) in enumerate(items):
            for term, n in term_counts(text.encode()).items():
                held.setdefault(term, []).append((i, n))
        self.terms = {term: t for t, term in enumerate(held)}
        self.bounds = np.cumsum([0, *map(len, held.values())])
        flat = [posting for postings in held.values() for posting in postings]
        self.items, self.repeats = np.array(flat, np.int64).reshape(-1, 2).T.copy()

    def weigh(self, holding: dict[int, int], n_docs: int) -> np.ndarray:
        """The weight of each posting when ``holding[t]`` documents hold term t."""
        rare = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(t, 0) + 1)))
                         for t in range(len(self.terms))], np.int64)
        return np.repeat(rare, np.diff(self.bounds)) * self.repeats


def count_terms(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Per row of ``docs``: doc_id, ``n`` (its terms, repeats included), and the
    numbers and counts of those among ``terms``."""
    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, bounds, numbers, counts = [], [0], [], []
            for text in batch.column(1):
                held = term_counts(text.as_py() or b"")
                n.append(held.total())
                for term in held.keys() & terms.keys():
                    numbers.append(terms[term])
                    counts.append(held[term])
                bounds.append(len(numbers))
            lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))
                     for values, kind in ((numbers, pa.int32()), (counts, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), *lists],
                                             ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        tasks, "doc_id bigint, n bigint, terms array<int>, counts array<bigint>")


class BestDocuments:
    """A heap of the best documents of every item."""

    def __init__(self, index: ItemIndex, weights: np.ndarray, n_docs: int, n_terms: int, k: int):
        self.index, self.weights, self.n_docs, self.n_terms, self.k = index, weights, n_docs, n_terms, k
        self.heaps: list[list[tuple[int, int]]] = [[] for _ in index.ids]
        self.least = np.ones(len(index.ids), np.int64)  # a lower score changes nothing

    def add(self, doc_ids: list, n: np.ndarray, bounds: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        """Score documents of ``n`` terms; document d has terms[bounds[d]:bounds[d + 1]]."""
        items, starts = len(self.heaps), self.index.bounds
        of = np.repeat(np.arange(len(n)), np.diff(bounds))
        length = 75 + 25 * n * self.n_docs // self.n_terms
        share = 1_000_000_000 * counts // (1000 * counts + 12 * length[of])
        held = starts[terms + 1] - starts[terms]
        at = np.arange(held.sum()) + np.repeat(starts[terms] - np.cumsum(held) + held, held)
        scores = np.zeros(len(n) * items, np.int64)
        np.add.at(scores, np.repeat(of * items, held) + self.index.items[at], np.repeat(share, held) * self.weights[at])
        scores = scores.reshape(len(n), items)
        for d, i in zip(*map(np.ndarray.tolist, np.nonzero(scores >= self.least))):
            heap = self.heaps[i]
            entry = int(scores[d, i]), NO_ID if doc_ids[d] is None else -doc_ids[d]
            if len(heap) < self.k:
                heapq.heappush(heap, entry)
            elif entry > heap[0]:
                heapq.heapreplace(heap, entry)
            if len(heap) == self.k:
                self.least[i] = heap[0][0]


def _search_block(docs: DataFrame, items: list[tuple], id_field, k: int) -> DataFrame:
    spark, index = docs.sparkSession, ItemIndex(items)
    path = new_run_dir(spark, "term-counts")
    count_terms(docs, index.terms).write.parquet(path)
    counted = spark.read.parquet(path)
    n_docs, n_terms = counted.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    holding = {r[0]: r[1] for r in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect()}
    weights = index.weigh(holding, n_docs)
    id_type = to_arrow_type(id_field.dataType)

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(index, weights, n_docs, n_terms, k)
        step = max(1, CELLS // max(1, len(index.items)))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                rows = batch.slice(start, step)
                terms, counts = rows.column(2), rows.column(3)
                bounds = np.asarray(terms.offsets)
                best.add(rows.column(0).to_pylist(), np.asarray(rows.column(1)), bounds - bounds[0],
                         np.asarray(terms.flatten()), np.asarray(counts.flatten()))
        found = [(index.ids[i], None if d == NO_ID else -d, s) for i, heap in enumerate(best.heaps) for s, d in heap]
        columns = list(zip(*found)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (id_type, pa.int64(), pa.int64()))],
                                         ["item_id", "doc_id", "score"])

    return counted.mapInArrow(tasks, f"item_id {id_field.dataType.simpleString()}, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, k: int = 20, block_bytes: int = 8 << 20) -> DataFrame:
    """The ``k`` best documents of every item: item_id, rank, doc_id, score.

    ``docs`` (doc_id, text) may be of any size.  ``items`` (item_id, text) are taken
    in blocks of about ``block_bytes`` of text, each of which reads the documents
    once.  Only scores above 0 count; equal scores go by ascending doc_id, a null id
    last.  Null and empty texts hold no terms.  A repeated row of ``docs`` is a
    document of its own; repeated rows of ``items`` are one item, and so are all
    texts of one item_id.  Other columns are ignored.
    """
    items = (items.select("item_id", "text").filter("text is not null").distinct()
             .groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_list("text")), "\n").alias("text")))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found = size // block_bytes + 1, None
    for b in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).collect()
        part = _search_block(docs, [tuple(r) for r in block], items.schema["item_id"], k)
        found = part if found is None else found.unionByName(part)
    # Heaps of neighbouring tasks are merged first, so that no task gets those of all.
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    some = Window.partitionBy("item_id", "part").orderBy(*order)
    merged = (found.withColumn("part", F.floor(F.spark_partition_id() / 64))
              .withColumn("rank", F.row_number().over(some)).filter(F.col("rank") <= k))
    return (merged.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
            .filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """For every benchmark item, the 20 documents that match its words best."""
    return search(read(spark, tables, "documents"), read(spark, tables, "benchmark"))
