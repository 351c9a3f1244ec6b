"""Near copies: documents whose runs of five words overlap by 80 % or more.

Texts with the same runs are one from the start.  MinHash values in bands bring
likely pairs together.  Within a group of likely pairs, the values of two texts
are compared some at a time.  After each step the posterior probability that
their overlap reaches the threshold is known, and pairs for which it has become
tiny are dropped; the overlap of the rest is counted exactly.

Only counts and one link per text leave a task.  A large group is split into
parts, and each pair of parts is compared in a task of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import cut_lineage, read
from tarmac.llm.components import components
from tarmac.llm.hashing import CASELESS, PrefixHashes, mix, text_bytes, word_bounds

BANDS, ROWS = 32, 5
STEP = 32
PART = 1024   # texts of one group that a task compares with each other
_numbers = np.random.default_rng(8)
_FACTORS = (_numbers.integers(0, 1 << 31, BANDS * ROWS) * 2 + 1).astype(np.uint32)[:, None]
_SHIFTS = _numbers.integers(0, 1 << 32, BANDS * ROWS).astype(np.uint32)[:, None]


def shingle_sets(texts: pa.Array | pa.ChunkedArray, words: int) -> list[np.ndarray]:
    """The distinct hashes of every run of ``words`` words of each text, without
    regard to the case of A-Z.  A shorter text is one run, one without words none."""
    buffer, bounds = text_bytes(texts)
    start, end = word_bounds(buffer, bounds)
    hashes = mix(PrefixHashes(buffer, CASELESS).of(start, end))
    first = np.searchsorted(start, bounds)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        own = hashes[a:b]
        n = max(1, len(own) - words + 1) if len(own) else 0
        runs = np.zeros(n, np.uint64)
        for k in range(min(words, len(own))):
            runs = runs * np.uint64(0x9E3779B97F4A7C15) + own[k:k + n]
        sets.append(np.unique(mix(runs)))
    return sets


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    low = (shingles >> np.uint64(20)).astype(np.uint32)
    return np.min([(low[k:k + 2048] * _FACTORS + _SHIFTS).min(axis=1) for k in range(0, len(low), 2048)], axis=0)


def fewest_matches(n: int, threshold: float, tolerance: float) -> int:
    """The fewest of ``n`` equal MinHash values with which the overlap reaches the
    threshold with a probability of ``tolerance`` or more, all overlaps being
    equally likely at first."""
    total = 0.0
    for matches in range(n + 1):
        total += math.comb(n + 1, matches) * threshold ** matches * (1 - threshold) ** (n + 1 - matches)
        if total >= tolerance:
            return matches
    return n


def _sign(words: int):
    powers = np.array([0x9E3779B97F4A7C15 ** k % (1 << 64) for k in range(ROWS)], np.uint64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                keys, bands = [], []
                for shingles in shingle_sets(rows.column(1), words):
                    keys.append(int(mix(np.array([shingles.sum() + np.uint64(len(shingles))]))[0].view(np.int64)) if len(shingles) else None)
                    if len(shingles):
                        values = min_hashes(shingles).astype(np.uint64).reshape(BANDS, ROWS) + np.uint64(1)
                        band = mix((values * powers).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                        bands.append(band.view(np.int64).tolist())
                    else:
                        bands.append([])
                yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(2), pa.array(keys, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
                                                 ["doc_id", "text_hash", "node", "bands"])
    return sign


_LINKS = pa.schema([("node", pa.int64()), ("root", pa.int64()), ("links", pa.int64()), ("final", pa.bool_())])


def _compare(words: int, threshold: float, tolerance: float):
    needed = [(n, fewest_matches(n, threshold, tolerance)) for n in range(STEP, BANDS * ROWS + 1, STEP)]

    def one_group(nodes: np.ndarray, part: np.ndarray, sets: list[np.ndarray], between: bool) -> tuple[np.ndarray, np.ndarray]:
        """For every text its number of links, and a text it is connected with."""
        n = len(nodes)
        links, root = np.zeros(n, np.int64), np.arange(n)
        values = np.array([min_hashes(s) for s in sets])
        size = np.array([len(s) for s in sets])
        begin = np.cumsum(size) - size
        known, which = np.unique(np.concatenate(sets), return_inverse=True)
        marked = np.zeros(len(known), bool)
        for i in range(n):
            likely = np.arange(i + 1, n)
            if between:
                likely = likely[part[likely] != part[i]]
            likely = likely[np.minimum(size[likely], size[i]) >= threshold * np.maximum(size[likely], size[i])]
            matches = np.zeros(len(likely), np.int64)
            for upto, least in needed:
                if not len(likely):
                    break
                matches += (values[likely, upto - STEP:upto] == values[i, upto - STEP:upto]).sum(axis=1)
                likely, matches = likely[matches >= least], matches[matches >= least]
            if not len(likely):
                continue
            own = which[begin[i]:begin[i] + size[i]]
            marked[own] = True
            of = np.repeat(np.arange(len(likely)), size[likely])
            inside = np.arange(len(of)) - np.repeat(np.cumsum(size[likely]) - size[likely], size[likely])
            both = np.bincount(of, marked[which[begin[likely][of] + inside]], len(likely))
            marked[own] = False
            near = likely[both >= threshold * (size[i] + size[likely] - both) - 1e-9]
            links[near] += 1
            links[i] += len(near)
            joined = np.unique(root[np.append(near, i)])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
        return links, root

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("group", "ascending"), ("node", "ascending")])
        sets = shingle_sets(rows["text"], words)
        group, nodes, part = (rows[c].to_numpy() for c in ("group", "node", "part"))
        between, split = rows["between"].to_numpy(), rows["split"].to_numpy()
        out = []
        cuts = np.append(np.flatnonzero(np.append(True, group[1:] != group[:-1])), len(group)).tolist()
        for a, b in zip(cuts[:-1], cuts[1:]):
            links, root = one_group(nodes[a:b], part[a:b], sets[a:b], bool(between[a]))
            out.append(pa.table([nodes[a:b], nodes[a:b][root], links, ~split[a:b]], schema=_LINKS))
        return pa.concat_tables(out)
    return compare


def _row_name(text_hash) -> Column:
    """Names a row by its id and text, as an id may come with several texts."""
    return F.xxhash64("doc_id", text_hash)


def _classes(docs: DataFrame, threshold: float, words: int, tolerance: float) -> DataFrame:
    """What ``near_copies`` finds, with the name of each row and a number for its class."""
    signed = cut_lineage(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
                         .mapInArrow(_sign(words), "doc_id bigint, text_hash bigint, node bigint, bands array<bigint>"))
    # The text that stands for all with equal runs is named by id and hash, as an id may come with several texts.
    first = F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash")))
    texts = (signed.filter("node is not null").groupBy("node").agg(first.alias("first"), F.count("*").alias("n_copies"))
             .select("node", F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("text_hash"), "n_copies"))
    in_band = signed.select("node", F.explode("bands").alias("band")).distinct()
    hubs = (in_band.groupBy("band").agg(F.min("node").alias("hub"), F.max("node").alias("other"))
            .filter("hub < other").select("band", "hub"))
    grouped = components(in_band.join(hubs, "band").select(F.col("node").alias("a"), F.col("hub").alias("b")))
    grouped = grouped.union(grouped.select("root", "root").distinct())

    # Which part of its group a text is in, and the pairs of parts it takes part in.
    sizes = grouped.groupBy("root").agg(F.count("*").alias("n"))
    n_parts = F.ceil(F.col("n") / PART).cast("int")
    low, high = F.least("part", "with"), F.greatest("part", "with")
    placed = (grouped.join(sizes, "root").withColumn("part", F.pmod(F.xxhash64("node"), n_parts).cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), n_parts - 1)))
              .select("node", F.when(n_parts > 1, F.xxhash64("root", low, high)).otherwise(F.col("root")).alias("group"),
                      "part", (F.col("part") != F.col("with")).alias("between"), (n_parts > 1).alias("split"),
                      # Small groups share a task.
                      F.when(F.col("n") > PART // 8, F.xxhash64("root", low, high)).otherwise(F.pmod("root", F.lit(1024))).alias("task")))
    # A part meets itself in a group of its own and every other part in another.
    held = texts.join(placed, "node").select("first_id", "text_hash", "node", "group", "part", "between", "split", "task")
    found = cut_lineage(docs.select(F.col("doc_id").alias("first_id"), "text", F.xxhash64("text").alias("text_hash"))
                        .join(held, ["first_id", "text_hash"]).drop("text_hash")
                        .dropDuplicates(["first_id", "node", "group"])
                        .groupBy("task").applyInArrow(_compare(words, threshold, tolerance),
                                                      "node bigint, root bigint, links bigint, final boolean"))
    across = components(found.filter("not final").select(F.col("node").alias("a"), F.col("root").alias("b")))
    roots = found.filter("final").select("node", "root").union(across)
    links = found.groupBy("node").agg(F.sum("links").alias("n_links"))
    classes = (texts.join(links, "node", "left").join(roots, "node", "left")
               .select("node", "first_id", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                       F.coalesce("root", "node").alias("root")))
    first = classes.groupBy("root").agg(F.min("first_id").alias("class_id"))
    return (signed.select("doc_id", "node", _row_name("text_hash").alias("name"))
            .join(classes.join(first, "root").drop("first_id"), "node", "left")
            .select("name", F.coalesce("root", "name").alias("class"), "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("n_copies", F.lit(1)).cast("bigint").alias("n_copies")))


def near_copies(docs: DataFrame, threshold: float = 0.8, words: int = 5, tolerance: float = 1e-5) -> DataFrame:
    """Per row of ``docs``: doc_id, class_id, n_links, n_copies.

    Documents in one class are connected by pairs whose sets of ``words``-word
    runs have a Jaccard similarity of ``threshold`` or more; class_id is the
    smallest doc_id among them.  n_links counts the other texts that are similar to
    this one, texts with equal runs counting once; n_copies counts the rows with
    equal runs.  Null texts and those without words are alone in their class.
    A row without an id joins the class of a text that it equals; a text that only
    such rows have is compared with nothing.
    """
    return _classes(docs, threshold, words, tolerance).drop("name", "class")


def one_of_each(docs: DataFrame, threshold: float = 0.8, words: int = 5) -> DataFrame:
    """The rows of ``docs`` without near copies: of each class one row with the
    smallest doc_id stays, or one without an id if no other is there.  Equal rows
    are copies too, also without words."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "name"))["name"]
    kept = _classes(docs, threshold, words, 1e-5).groupBy("class").agg(first.alias("_name")).select("_name")
    return (docs.withColumn("_name", _row_name(F.xxhash64("text"))).join(kept, "_name", "left_semi")
            .dropDuplicates(["_name"]).select(docs.columns))


def near_copy_classes(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near copies that each document is in."""
    return near_copies(read(spark, tables, "documents"))
