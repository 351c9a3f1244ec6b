"""How two tokenizers cut the same texts: which of their tokens overlap.

Every text is cut by a byte-level tokenizer (A) and by a piece tokenizer (B) that puts a
space before it.  Where tokens of both end together, the text falls into groups, for
example two A tokens against three B tokens.  Within a batch, the tokens of both sides
are laid out by document and byte, and ``merge_asof`` finds for each token the other
side's token that covers its first byte; both directions together give all overlaps.

Counted over a corpus, the overlaps are a dictionary from one vocabulary to the other.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.common import broadcast_if_small, read
from tarmac.session import new_run_dir

# How a text is split before the byte-level tokenizer merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# No token of either side reaches over a single space that a word follows.
_CUT = re.compile(r"(?<! ) (?=\S)")
_ODD = re.compile(r" (?:\s|\Z)")
# Words of these characters are split alike whatever the version of the Unicode tables.
_KNOWN = re.compile(r"[\t\n\r -~À-ÖØ-öø-ſ]*")

MAX_WORDS = 300_000
BATCH_BYTES = 1 << 20


class WordTokens:
    """The tokens of both sides for every word met so far, kept in flat arrays."""

    def __init__(self, byte_json: str, byte_ranks: bytes, piece_model: bytes):
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.slow = Tokenizer.from_str(byte_json)
        self.slow.encode_special_tokens = True
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, byte_ranks.splitlines())}
        self.fast = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.bytes_a = [b""] * self.slow.get_vocab_size()
        for token, rank in ranks.items():
            self.bytes_a[rank] = token
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.bytes_b = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.lengths = [np.array([len(t) for t in side], np.int64) for side in (self.bytes_a, self.bytes_b)]
        # The ids as text: after another token of the side, and as the first of a group.
        digits = 1 + len(str(max(map(len, self.lengths))))
        self.written = [np.array([[f"{mark}{i}" for i in range(len(side))] for mark in marks], f"S{digits}")
                        for side, marks in ((self.bytes_a, ",;"), (self.bytes_b, ",|"))]
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.differs: set[int] = set()  # words that a side doesn't give back
        self.ids, self.bounds = (array("i"), array("i")), (array("q", [0]), array("q", [0]))

    def add(self, words: set[str]) -> None:
        """Cut the words that are new.  A word is what follows a space."""
        if len(self.number) > MAX_WORDS:
            self.forget()
        new = list(words.difference(self.number))
        for word, b in zip(new, self.pieces.encode(new, num_threads=1) if new else []):
            text = " " + word
            a = self.fast.encode_ordinary(text) if _KNOWN.fullmatch(word) else self.slow.encode(text, add_special_tokens=False).ids
            if any(b"".join(map(table.__getitem__, ids)) != text.encode() for table, ids in ((self.bytes_a, a), (self.bytes_b, b))):
                self.differs.add(len(self.number))
            self.number[word] = len(self.number)
            for side, ids in enumerate((a, b)):
                self.ids[side].extend(ids)
                self.bounds[side].append(len(self.ids[side]))

    def tokens(self, side: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a row of words, and where each word's begin."""
        bounds = np.frombuffer(self.bounds[side], np.int64)
        n = bounds[words + 1] - bounds[words]
        starts = np.append(0, np.cumsum(n))
        at = np.arange(starts[-1]) + np.repeat(bounds[words] - starts[:-1], n)
        return np.frombuffer(self.ids[side], np.int32)[at].astype(np.int64) if len(at) else np.zeros(0, np.int64), starts


@functools.lru_cache(maxsize=2)
def word_tokens(byte_json: str, byte_ranks: bytes, piece_model: bytes) -> WordTokens:
    """The table of these tokenizers, kept while a worker lives."""
    return WordTokens(byte_json, byte_ranks, piece_model)


def words_of(text: str) -> list[str]:
    """A text cut before single spaces; what is left out is the space before each word."""
    full = " " + text
    if not _ODD.search(full):
        return full.split(" ")[1:]
    words = _CUT.split(full)
    return words[1:] if not words[0] else [words[0][1:], *words[1:]]


def covering(at: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each position, the last of ``others`` that begins there or before."""
    found = pd.merge_asof(pd.DataFrame({"at": at}), pd.DataFrame({"at": others, "other": np.arange(len(others))}), on="at")
    return found["other"].to_numpy(np.int64)


def align(texts: list[str], table: WordTokens) -> dict[str, list | np.ndarray | pa.Array]:
    """Columns n_a, n_b, n_groups, n_links, groups and links for a batch of texts."""
    words = [words_of(t) if t else [] for t in texts]
    table.add(set(chain.from_iterable(words)))
    numbers = [np.fromiter(map(table.number.__getitem__, w), np.int64, len(w)) for w in words]
    if table.differs:
        numbers = [w[:0] if table.differs.intersection(w.tolist()) else w for w in numbers]
    flat, docs = np.concatenate([*numbers, np.zeros(0, np.int64)]), np.append(0, np.cumsum([len(w) for w in numbers]))
    ids, starts, bounds, of = [], [], [], []
    for side in (0, 1):
        own, by_word = table.tokens(side, flat)
        lengths = table.lengths[side][own]
        bounds.append(by_word[docs])
        of.append(np.repeat(np.arange(len(texts)), np.diff(bounds[-1])))
        # The document comes first in the key, so no token covers another document's.
        ids.append(own)
        starts.append((of[-1] << 40) + np.cumsum(lengths) - lengths)
    b_at_a, a_at_b = covering(starts[0], starts[1]), covering(starts[1], starts[0])
    first = starts[1][b_at_a] == starts[0], starts[0][a_at_b] == starts[1]  # where a group begins
    later = ~first[1]  # the other overlaps were found from the A side
    link_a, link_b = np.append(ids[0], ids[0][a_at_b[later]]), np.append(ids[1][b_at_a], ids[1][later])
    link_doc = np.append(of[0], of[1][later])

    # Written out: the A tokens of a group, then its B tokens.
    begins = [np.append(np.flatnonzero(f), len(f)) for f in first]
    group = [np.cumsum(f) - 1 for f in first]
    written = np.zeros(len(ids[0]) + len(ids[1]), table.written[0].dtype)
    written[np.arange(len(ids[0])) + begins[1][group[0]]] = table.written[0][first[0].astype(int), ids[0]]
    written[np.arange(len(ids[1])) + begins[0][group[1] + 1]] = table.written[1][first[1].astype(int), ids[1]]
    ends = bounds[0] + bounds[1]
    groups = [written[a:b].tobytes().translate(None, b"\0")[1:].decode() for a, b in zip(ends[:-1], ends[1:])]

    size_a, size_b = map(len, table.lengths)
    links, times = np.unique((link_doc * size_a + link_a) * size_b + link_b, return_counts=True)
    held = np.searchsorted(links, np.arange(len(texts) + 1) * size_a * size_b)
    pairs = pa.StructArray.from_arrays(
        [pa.array(c.astype(np.int32)) for c in (links // size_b % size_a, links % size_b, times)], ["a", "b", "n"])
    return {"n_a": np.diff(bounds[0]), "n_b": np.diff(bounds[1]),
            "n_groups": np.bincount(of[0][first[0]], minlength=len(texts)), "n_links": np.bincount(link_doc, minlength=len(texts)),
            "groups": groups, "links": pa.ListArray.from_arrays(pa.array(held.astype(np.int32)), pairs)}


def _batches(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Stretches of rows with at most about BATCH_BYTES of text."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text.as_buffer() or b"") if text.is_valid else 0
        if size > BATCH_BYTES:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def align_tokenizers(docs: DataFrame, byte_json: str, byte_ranks: bytes, piece_model: bytes) -> DataFrame:
    """How both tokenizers cut each row's text: ``doc_id, n_a, n_b, n_groups, n_links``,
    the ``groups`` as text (``a1,a2|b1;a3|b2,b3``, ids in order) and ``links``, the
    distinct overlapping pairs with how often each occurs.

    The byte-level tokenizer comes as its JSON file and as ranks, the other as its
    model file.  Null and empty texts have no tokens, nor have texts that a tokenizer
    does not give back byte by byte, such as those with the character U+2581.  Special
    strings are plain text.  Repeated rows each give a row; other columns are ignored.
    """
    schema = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
              "links array<struct<a:int,b:int,n:int>>")

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_tokens(byte_json, byte_ranks, piece_model)
        for batch in batches:
            for start, end in _batches(batch.column(1)):
                rows = batch.slice(start, end - start)
                found = align([t or "" for t in rows.column(1).to_pylist()], table)
                yield pa.RecordBatch.from_arrays([rows.column(0), *map(pa.array, found.values())], ["doc_id", *found])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(tasks, schema)


def link_counts(links: DataFrame) -> DataFrame:
    """``a, b, docs, best`` for rows of links: how many documents hold a pair, and
    whether no other pair of the same ``a`` is in more of them."""
    counts = links.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("docs"))
    return counts.withColumn("best", F.col("docs") == F.max("docs").over(Window.partitionBy("a")))


def tokenizer_alignment(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents cut by both tokenizers, with how common their overlaps are in the corpus.

    ``n_best`` counts the links that are their A token's most common, ``count_sum`` adds up
    in how many documents each link's pair occurs.
    """
    def file(name: str) -> bytes:
        with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), "rb") as f:
            return f.read()

    run = new_run_dir(spark, "alignment")
    aligned = align_tokenizers(read(spark, tables, "documents"), file("byte_bpe_50k.json").decode(),
                               file("byte_bpe_50k.tiktoken"), file("piece_bpe_32k.model"))
    (aligned.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", "n_links",
                    F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"), "links")
     .write.option("compression", "zstd").parquet(f"{run}/documents"))
    stored = spark.read.parquet(f"{run}/documents")
    link_counts(stored).write.parquet(f"{run}/pairs")
    pairs = broadcast_if_small(spark.read.parquet(f"{run}/pairs"), 128 << 20)
    sums = (stored.select("row", F.inline("links")).join(pairs, ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("docs")).alias("count_sum")))
    return stored.drop("links").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256")
