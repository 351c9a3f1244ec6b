"""Removing passages that an earlier document already holds.

Two documents share a passage when a window of ``length`` bytes stands in both.
Sorting every suffix of a corpus would find all of them; most suffixes have no
partner, though, so the sort is given only those that can:

1. Each window names a seed, the stretch of ``SEED`` bytes in it with the lowest
   hash.  Equal windows name equal seeds, and neighbouring windows mostly share
   one.  Blocks of documents report their seeds; seeds of one document are out.
2. For each seed that is left, a block sends the text around it, once however
   many of its documents hold that text.  The suffixes there are merge-sorted.
   Two suffixes are compared by a binary search for their common extension over
   prefix hashes, and neighbours that seem to share a window are compared byte
   by byte.  The earliest document of every shared window follows.
3. Each block looks its windows up and cuts what an earlier document holds.

A seed with very many different surroundings would gather them in one task; its windows
are dealt one by one instead, and a block sends equal windows once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import in_blocks, read
from tarmac.llm.hashing import PrefixHashes, mix, text_bytes

SEED = 24
NO_ID = np.iinfo(np.int64).max


class Block:
    """The texts of one block in a fixed order, with their hashes."""

    def __init__(self, rows: pa.Table, length: int):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.bytes, self.bounds = text_bytes(self.rows["text"])
        self.ids = self.rows["doc_id"].combine_chunks().fill_null(NO_ID).to_numpy(zero_copy_only=False)
        self.hashes = PrefixHashes(self.bytes)
        self.length = length
        sizes = np.diff(self.bounds)
        self.doc = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        starts = np.arange(max(0, len(self.bytes) - length + 1))
        # Whether a whole window of one document starts here.
        self.whole = starts + length <= self.bounds[1:][self.doc[:len(starts)]]

    def stretches(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Names stretches of text by content and length."""
        return self.hashes.of(start, end) + (end - start).astype(np.uint64)

    def seeds(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs of windows that name one seed: its hash, the first window's
        start and the last one's end."""
        lowest = mix(self.hashes.windows(SEED))
        span, width = self.length - SEED + 1, 1
        while width * 2 <= span:
            lowest = np.minimum(lowest[:-width], lowest[width:])
            width *= 2
        if width < span:
            lowest = np.minimum(lowest[:len(lowest) - (span - width)], lowest[span - width:])
        at = np.flatnonzero(self.whole)
        lowest, doc = lowest[at], self.doc[at]
        new = np.ones(len(at), bool)
        new[1:] = (lowest[1:] != lowest[:-1]) | (doc[1:] != doc[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at))[:len(first)] - 1
        return lowest[first], at[first], at[last] + self.length


def _places(seeds: np.ndarray, n_buckets: int) -> np.ndarray:
    """Bucket and 32 more bits of each seed's hash; a wrong match costs only work."""
    return ((seeds >> np.uint64(32)) % np.uint64(n_buckets) << np.uint64(32)) | (seeds & np.uint64(0xFFFFFFFF))


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that brings equal keys together, and where each key begins in it."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    return order, np.flatnonzero(new)


# --- 1: seeds that more than one document holds

def _report_seeds(length: int, n_buckets: int):
    def report(key: tuple, rows: pa.Table) -> pa.Table:
        block = Block(rows, length)
        seeds, start, end = block.seeds()
        places, stretch = _places(seeds, n_buckets), block.stretches(start, end)
        order = np.lexsort((stretch, places))
        places, stretch, ids = places[order], stretch[order], block.ids[block.doc[start]][order]
        new = np.ones(len(order), bool)
        new[1:] = places[1:] != places[:-1]
        first = np.flatnonzero(new)
        new[1:] |= stretch[1:] != stretch[:-1]
        if len(first):
            texts = np.minimum(np.add.reduceat(new.astype(np.int64), first), 127)
            several = np.minimum.reduceat(ids, first) < np.maximum.reduceat(ids, first)
        else:
            texts, several = first, first.astype(bool)
        places = places[first]
        cuts = np.searchsorted(places, np.arange(n_buckets + 1, dtype=np.uint64) << np.uint64(32))
        # Distinct stretches around the seed, and in the top bit whether documents share it here.
        low, held = places.astype(np.uint32), (texts + 128 * several).astype(np.uint8)
        full = [b for b in range(n_buckets) if cuts[b] < cuts[b + 1]]
        return pa.table({
            "bucket": pa.array(full, pa.int32()), "block": pa.array([key[0].as_py()] * len(full), pa.int32()),
            "seeds": pa.array([low[cuts[b]:cuts[b + 1]].tobytes() for b in full], pa.binary()),
            "held": pa.array([held[cuts[b]:cuts[b + 1]].tobytes() for b in full], pa.binary())})
    return report


def _shared_seeds(crowded: int):
    return lambda key, rows: _tell_shared(key, rows, crowded)


def _tell_shared(key: tuple, rows: pa.Table, crowded: int) -> pa.Table:
    """Tells every block which of its seeds other documents hold too."""
    parts = [np.frombuffer(s.as_py(), np.uint32) for s in rows["seeds"]]
    held = np.concatenate([np.frombuffer(d.as_py(), np.uint8) for d in rows["held"]])
    seeds, which, blocks = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    shared = ((blocks > 1) | (np.bincount(which, held >> 7, len(seeds)) > 0))[which]
    # Copies of one text are one stretch in each block, and no crowd.
    many = (np.bincount(which, held & 127, len(seeds)) > crowded + blocks)[which]
    out, at = [], 0
    for block, part in zip(rows["block"].to_pylist(), parts):
        own, crowd = shared[at:at + len(part)], many[at:at + len(part)]
        at += len(part)
        if own.any():
            out.append({"_block": block, "bucket": key[0].as_py(), "seeds": part[own].tobytes(),
                        "crowded": crowd[own].astype(np.uint8).tobytes()})
    return pa.Table.from_pylist(out, _SHARED)


_SHARED = pa.schema([("_block", pa.int32()), ("bucket", pa.int32()), ("seeds", pa.binary()), ("crowded", pa.binary())])


# --- 2: the earliest document of every shared window

# What is sent of each stretch, besides its bytes.
_PIECE = np.dtype([("seed", "u8"), ("first_id", "i8"), ("last_id", "i8"), ("at", "i4"), ("size", "i4")])
_PIECES = pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("pieces", pa.binary()), ("bytes", pa.binary())])


def _send_pieces(length: int, n_buckets: int):
    def send(key: tuple, rows: pa.Table, shared: pa.Table) -> pa.Table:
        if not rows.num_rows or not shared.num_rows:
            return _PIECES.empty_table()
        block = Block(rows, length)
        seeds, start, end = block.seeds()
        places = _places(seeds, n_buckets)
        known = np.concatenate([np.frombuffer(s.as_py(), np.uint32).astype(np.uint64) | np.uint64(b << 32)
                                for b, s in zip(shared["bucket"].to_pylist(), shared["seeds"])])
        crowded = np.concatenate([np.frombuffer(c.as_py(), np.uint8) for c in shared["crowded"]])
        order = np.argsort(known)
        known, crowded = known[order], crowded[order].astype(bool)
        found = np.minimum(np.searchsorted(known, places), len(known) - 1)
        held = known[found] == places
        alone = held & ~crowded[found]
        out = [_pieces(block, places[alone], start[alone], end[alone], key, n_buckets)]
        # Windows of crowded seeds, one by one.
        many = held & crowded[found]
        n = end[many] - start[many] - length + 1
        at = np.repeat(start[many] - np.cumsum(n) + n, n) + np.arange(n.sum())
        out.append(_pieces(block, mix(block.hashes.of(at, at + length)), at, at + length, key, n_buckets))
        return pa.concat_tables(out)
    return send


def _pieces(block: Block, seed, start, end, key: tuple, n_buckets: int) -> pa.Table:
    """Each distinct stretch once, with its first and last document, packed by bucket."""
    order, first = _groups(block.stretches(start, end))
    if not len(order):
        return _PIECES.empty_table()
    ids = block.ids[block.doc[start]][order]
    one = order[first]
    pieces = np.empty(len(one), _PIECE)
    pieces["seed"], pieces["at"], pieces["size"] = seed[one], start[one], end[one] - start[one]
    pieces["first_id"], pieces["last_id"] = np.minimum.reduceat(ids, first), np.maximum.reduceat(ids, first)
    bucket = (mix(pieces["seed"]) % np.uint64(n_buckets * 4)).astype(np.int32)
    order = np.lexsort((pieces["at"], bucket))
    pieces, bucket = pieces[order], bucket[order]
    whole, pack = block.bytes.tobytes(), zstandard.ZstdCompressor(level=3).compress
    out = []
    cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])).tolist() + [len(bucket)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        part = pieces[a:b]
        text = b"".join([whole[at:at + n] for at, n in zip(part["at"].tolist(), part["size"].tolist())])
        columns = b"".join(part[name].tobytes() for name in _PIECE.names)
        out.append({"bucket": int(bucket[a]), "block": key[0].as_py(), "pieces": pack(columns), "bytes": pack(text)})
    return pa.Table.from_pylist(out, _PIECES)


def _unpack(columns: bytes) -> np.ndarray:
    columns = zstandard.decompress(columns)
    pieces, at = np.empty(len(columns) // _PIECE.itemsize, _PIECE), 0
    for name in _PIECE.names:
        n = len(pieces) * _PIECE[name].itemsize
        pieces[name] = np.frombuffer(columns[at:at + n], _PIECE[name])
        at += n
    return pieces


def common_extension(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """How many of their first ``length`` bytes suffixes a and b share, by a
    binary search over the hashes of their prefixes."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), length)
    while (open_ := low < high).any():
        middle = (low + high + 1) >> 1
        same = hashes.of(a, a + middle) == hashes.of(b, b + middle)
        low = np.where(open_ & same, middle, low)
        high = np.where(open_ & ~same, middle - 1, high)
    return low


def sort_suffixes(buffer: np.ndarray, hashes: PrefixHashes, at: np.ndarray, group: np.ndarray,
                  length: int) -> np.ndarray:
    """The order of the suffixes ``at`` by group, then by their first ``length`` bytes.

    A merge sort of all groups side by side: runs of 1, 2, 4 ... suffixes are
    merged by finding every suffix's rank in the neighbouring run.
    """
    order = np.argsort(group, kind="stable")
    _, first, size = np.unique(group[order], return_index=True, return_counts=True)
    begin, many = np.repeat(first, size), np.repeat(size, size)
    place = np.arange(len(at)) - begin
    width = 1
    while width < (size.max() if len(size) else 0):
        run = place // width
        low = begin + (run ^ 1) * width                  # the neighbouring run
        moving = np.flatnonzero(low < begin + many)
        low = low[moving]
        high = np.minimum(low + width, (begin + many)[moving])
        start, own, left = low.copy(), at[order[moving]], (run[moving] & 1) == 0
        active = np.arange(len(moving))
        while len(active):
            middle = (low[active] + high[active]) >> 1
            a, b = at[order[middle]], own[active]
            n = common_extension(hashes, a, b, length)
            tie = n == length
            n = np.minimum(n, length - 1)
            before = np.where(tie, ~left[active], buffer[a + n] < buffer[b + n])
            low[active] = np.where(before, middle + 1, low[active])
            high[active] = np.where(before, high[active], middle)
            active = active[low[active] < high[active]]
        target = np.arange(len(at))
        target[moving] = (begin[moving] + (run[moving] >> 1) * 2 * width
                          + place[moving] - run[moving] * width + low - start)
        merged = np.empty_like(order)
        merged[target] = order
        order, width = merged, width * 2
    return order


def earliest(buffer: np.ndarray, hashes: PrefixHashes, at: np.ndarray, group: np.ndarray,
             ids: np.ndarray, length: int) -> np.ndarray:
    """For each window the lowest of ``ids`` among the equal windows of its group."""
    order = sort_suffixes(buffer, hashes, at, group, length)
    here, group = at[order], group[order]
    new = np.ones(len(at), bool)
    near = np.flatnonzero(group[1:] == group[:-1])
    near = near[common_extension(hashes, here[near], here[near + 1], length) == length]
    windows = np.lib.stride_tricks.sliding_window_view(buffer, length)
    for part in np.array_split(near, len(near) // 100_000 + 1):
        # Equal hashes of different bytes would part here.
        new[part[(windows[here[part]] == windows[here[part + 1]]).all(axis=1)] + 1] = False
    first = np.flatnonzero(new)
    least = np.minimum.reduceat(ids[order], first)
    out = np.empty(len(at), np.int64)
    out[order] = np.repeat(least, np.diff(np.append(first, len(at))))
    return out


_HELD = pa.schema([("_block", pa.int32()), ("at", pa.int32()), ("n", pa.int32()), ("first_id", pa.int64())])


def _equal_pieces(buffer: np.ndarray, hashes: PrefixHashes, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One piece of each content, and for every piece which of these it equals."""
    size = np.diff(bounds)
    _, one, which = np.unique(hashes.of(bounds[:-1], bounds[1:]) + size.astype(np.uint64), return_index=True, return_inverse=True)
    other = np.repeat(bounds[one[which]] - bounds[:-1], size) + np.arange(len(buffer)) if (size[one[which]] == size).all() else None
    if other is None or (buffer[other] != buffer).any():  # equal hashes of different bytes
        return np.arange(len(size)), np.arange(len(size))
    return one, which


def _sort_pieces(length: int):
    def sort(rows: pa.Table) -> pa.Table:
        parts = [_unpack(p.as_py()) for p in rows["pieces"]]
        pieces, blocks = np.concatenate(parts), np.repeat(rows["block"].to_numpy(), [len(p) for p in parts])
        buffer = np.frombuffer(b"".join(zstandard.decompress(b.as_py()) for b in rows["bytes"]), np.uint8)
        bounds = np.append(0, np.cumsum(pieces["size"], dtype=np.int64))
        hashes = PrefixHashes(buffer)
        # A passage that many blocks hold is sorted once.
        one, which = _equal_pieces(buffer, hashes, bounds)
        members = np.argsort(which, kind="stable")
        begin = np.searchsorted(which[members], np.arange(len(one) + 1))
        first_id = np.minimum.reduceat(pieces["first_id"][members], begin[:-1])
        last_id = np.maximum.reduceat(pieces["last_id"][members], begin[:-1])
        n = pieces["size"][one].astype(np.int64) - length + 1
        piece = np.repeat(np.arange(len(n)), n)
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        at = bounds[one[piece]] + inside
        # Suffixes are dealt by their seed and first bytes before they are sorted.
        group = pieces["seed"][one[piece]] ^ mix(hashes.of(at, at + 8))
        least = earliest(buffer, hashes, at, group, first_id[piece], length)
        useful = np.flatnonzero(least < last_id[piece])
        if not len(useful):
            return _HELD.empty_table()
        piece, inside, least = piece[useful], inside[useful], least[useful]
        new = np.ones(len(useful), bool)
        new[1:] = (piece[1:] != piece[:-1]) | (inside[1:] != inside[:-1] + 1) | (least[1:] != least[:-1])
        first = np.flatnonzero(new)
        # Every piece of that content gets the runs found.
        times = np.diff(begin)[piece[first]]
        run = np.repeat(np.arange(len(first)), times)
        member = members[np.arange(len(run)) + np.repeat(begin[piece[first]] - np.cumsum(times) + times, times)]
        held = least[first][run] < pieces["last_id"][member]
        run, member = run[held], member[held]
        return pa.table({
            "_block": blocks[member], "at": (pieces["at"][member] + inside[first][run]).astype(np.int32),
            "n": np.diff(np.append(first, len(useful)))[run].astype(np.int32), "first_id": least[first][run]}, _HELD)
    return sort


# --- 3: cutting

def _cut(length: int, schema: pa.Schema):
    def cut(key: tuple, rows: pa.Table, held: pa.Table) -> pa.Table:
        if not rows.num_rows:
            return schema.empty_table()
        block = Block(rows, length)
        change = np.zeros(len(block.bytes) + 1, np.int32)
        if held.num_rows:
            n = held["n"].to_numpy()
            known = np.repeat(held["at"].to_numpy() - np.cumsum(n) + n, n) + np.arange(n.sum())
            least = np.repeat(held["first_id"].to_numpy(), n)
            hashes = mix(block.hashes.windows(length))
            order = np.argsort(hashes[known])
            known, least = known[order], least[order]
            sorted_ = hashes[known]
            likely = np.zeros(1 << 22, bool)
            likely[sorted_ >> np.uint64(42)] = True
            at = np.flatnonzero(likely[hashes >> np.uint64(42)] & block.whole)
            found = np.minimum(np.searchsorted(sorted_, hashes[at]), len(sorted_) - 1)
            at, found = (x[(sorted_[found] == hashes[at]) & (least[found] < block.ids[block.doc[at]])] for x in (at, found))
            np.add.at(change, at, 1)
            np.add.at(change, at + length, -1)
        gone = np.cumsum(change[:-1]) > 0
        edge = np.ones(len(gone), bool)
        edge[1:] = gone[1:] != gone[:-1]
        edge[block.bounds[:-1][np.diff(block.bounds) > 0]] = True
        start = np.flatnonzero(edge)
        end = np.append(start[1:], len(gone))[:len(start)]
        start, end = start[gone[start]], end[gone[start]]
        by_doc = np.searchsorted(start, block.bounds)
        kept, removed = [], []
        for d, (a, b) in enumerate(zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist())):
            own = slice(by_doc[d], by_doc[d + 1])
            kept.append(block.bytes[a:b][~gone[a:b]].tobytes() if own.start < own.stop else block.bytes[a:b].tobytes())
            removed.append([{"start": int(s) - a, "end": int(e) - a} for s, e in zip(start[own], end[own])])
        columns = {f.name: block.rows[f.name] for f in schema if f.name not in ("kept", "removed")}
        return pa.table(columns | {"kept": pa.array(kept, pa.binary()),
                                   "removed": pa.array(removed, schema.field("removed").type)}).cast(schema)
    return cut


def keep_first_passages(docs: DataFrame, length: int = 50, crowded: int = 1000) -> DataFrame:
    """The rows of ``docs`` with ``kept``, the UTF-8 bytes left of the text, and
    ``removed``, the byte ranges [start, end) that were cut.

    A byte is cut when a window of ``length`` bytes over it also stands in a
    document with a smaller id; windows are those of the given texts.  A null
    text is empty.  Rows with equal ids, or without an id, take nothing from
    each other; a row without an id comes after all others.  Columns named
    ``kept`` or ``removed`` are replaced.  A seed with more than ``crowded``
    different surroundings has its windows dealt one by one, which changes no result.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    docs = docs.drop("kept", "removed")
    out = StructType.fromDDL("kept binary, removed array<struct<start: bigint, end: bigint>>")
    schema = StructType(docs.schema.fields + out.fields)
    blocked, n_blocks = in_blocks(docs, 2 << 20)
    n_buckets = max(48, n_blocks // 8)
    by_block = blocked.groupBy("_block")
    shared = (by_block.applyInArrow(_report_seeds(length, n_buckets),
                                    "bucket int, block int, seeds binary, held binary")
              .groupBy("bucket").applyInArrow(_shared_seeds(crowded), "_block int, bucket int, seeds binary, crowded binary"))
    held = (by_block.cogroup(shared.groupBy("_block"))
            .applyInArrow(_send_pieces(length, n_buckets), "bucket int, block int, pieces binary, bytes binary")
            .groupBy("bucket").applyInArrow(_sort_pieces(length), "_block int, at int, n int, first_id bigint"))
    return by_block.cogroup(held.groupBy("_block")).applyInArrow(_cut(length, to_arrow_schema(schema)), schema)


def cut_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """The rows of ``docs`` with only the kept part of each text.

    A character cut in part goes.  A row whose whole text is held earlier stays,
    with an empty text; an untouched text, null included, stays as it is.
    ``n_chars`` is counted anew where the column exists.
    """
    # Bytes of characters cut in part are replaced with U+FFFD and taken out with it.
    left = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    cut = keep_first_passages(docs, length).withColumn("text", F.when(F.size("removed") > 0, left).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cut = cut.withColumn("n_chars", F.when(F.size("removed") > 0, F.length("text").cast(kind)).otherwise(F.col("n_chars")))
    return cut.select([c for c in docs.columns if c not in ("kept", "removed")])


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without 50-byte passages of earlier ones."""
    cut = keep_first_passages(read(spark, tables, "documents").select("doc_id", "text"))
    return cut.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
