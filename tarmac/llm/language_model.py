"""Probabilities of texts under a small causal self-attention model.

The model reads subword ids.  Each position attends to those before it in its
window and predicts the class of the next subword, and the class its members in
proportion to their counts.  A long text is cut into windows that overlap, and
each subword is scored once, in the window that gives it the most context.

The model learns from every window of the training texts.  Tasks train copies of
it on the windows they hold, and the copies' changes are averaged after each round.

A word's probability mixes the model's with the word's share of all training
words.  The model's is that of the word's subwords and of no further one, given
that a word begins; words that training texts lack divide one small share by it.
So the probabilities of all words that may come next add up to 1 at most.  Words are counted over the whole corpus: blocks of documents report
their words' counts, and get back the corpus's counts of the words they hold.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import cut_lineage, fold, in_blocks, read
from tarmac.llm.hashing import CASELESS, PrefixHashes, mix, text_bytes, word_bounds

# How the tokenizer splits a text before it looks up byte pairs.  Line feeds stand alone, as
# they part the words here, some of which begin with white space beyond ASCII.
PATTERN = r"""\n|'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|[^\S\n]+(?!\S)|[^\S\n]+"""
WINDOW, OVERLAP = 32, 8
WIDTH, CLASSES = 16, 64
COLUMNS = 200                    # common subwords whose followers tell the classes
BATCH = 256                      # windows in a training step
CACHED = 64                      # windows whose numbers fit in a processor's cache together
TASK_WINDOWS = 50_000            # fewer are not worth a copy of the model
# Which eighths of the windows a round learns from, and how fast.
ROUNDS = (((0,), 0.01), ((1,), 0.01), ((2, 3), 0.01), ((4, 5), 0.005), ((6, 7), 0.002))
END_OF_TEXT = np.uint64(1)       # stands for the end among word hashes
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
LOG2_E = float(np.log2(np.e))
REMEMBERED = 4_000_000           # subwords of words that a process keeps
_encodings: dict[int, object] = {}
_remembered: dict[int, tuple[np.ndarray, ...]] = {}


class Subwords:
    """Subword ids of words, each as it stands after a space."""

    def __init__(self, ranks: bytes):
        self.ranks = ranks
        self.n_ids = ranks.count(b"\n") + 2  # one more for the end of a text
        self.end = self.n_ids - 1
        # Subwords that begin a word, or end the text, as opposed to those that go on with a word.
        self.begins = np.zeros(self.n_ids, bool)
        self.begins[self.end] = True
        for line in ranks.splitlines():
            if line:
                subword, number = line.split()
                self.begins[int(number)] = base64.b64decode(subword).startswith(b" ")

    def of(self, buffer: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and where each word's begin."""
        key = hash(self.ranks)
        if key not in _encodings:
            import tiktoken
            pairs = (line.split() for line in self.ranks.splitlines() if line)
            _encodings[key] = tiktoken.Encoding("words", pat_str=PATTERN, special_tokens={},
                                                mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})
        whole = _LOWER[buffer].tobytes()
        text = b"\n ".join([b"", *(whole[a:b] for a, b in zip(start.tolist(), end.tolist()))]).decode("utf-8", "replace")
        encoding = _encodings[key]
        ids = encoding.encode_to_numpy(text, disallowed_special=()).astype(np.int32)
        line = encoding.encode_ordinary("\n")[0]
        breaks = np.flatnonzero(ids == line)
        return ids[ids != line], breaks - np.arange(len(breaks))

    def recall(self, words: np.ndarray, buffer: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """Subword ids, and where those of each word begin and how many they are.  ``words`` are the
        words' hashes in order; only words that this process does not remember are split."""
        key = hash(self.ranks)
        none = np.zeros(0, np.int64)
        known, first, size, ids = _remembered.get(key, (none.astype(np.uint64), none, none, none.astype(np.int32)))
        at = np.searchsorted(known, words)
        new = np.flatnonzero(np.append(known, np.uint64(0))[at] != words)
        if len(new):
            more, begin = self.of(buffer, start[new], end[new])
            if len(known) and len(ids) + len(more) > REMEMBERED:
                del _remembered[key]
                return self.recall(words, buffer, start, end)
            place = at[new]
            known = np.insert(known, place, words[new])
            first = np.insert(first, place, begin + len(ids))
            size = np.insert(size, place, np.diff(np.append(begin, len(more))))
            ids = np.concatenate([ids, more])
            _remembered[key] = known, first, size, ids
            at = np.searchsorted(known, words)
        return ids, first[at], size[at]


class Texts:
    """The words of many texts and the corpus's name for each."""

    def __init__(self, texts: pa.ChunkedArray):
        self.bytes, bounds = text_bytes(texts)
        start, end = word_bounds(self.bytes, bounds)
        self.hashes = mix(PrefixHashes(self.bytes, CASELESS).of(start, end)) | np.uint64(2)
        self.first = np.searchsorted(start, bounds)
        self.doc = np.repeat(np.arange(len(texts)), np.diff(self.first))
        self.words, at, self.word = np.unique(self.hashes, return_index=True, return_inverse=True)
        self.start, self.end = start[at], end[at]

    def subwords(self, splitter: Subwords) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All texts' subword ids, each text's end included, with the number of
        the word that each belongs to (-1: the end) and where the texts begin."""
        ids, first, size = splitter.recall(self.words, self.bytes, self.start, self.end)
        n = size[self.word]
        before = np.cumsum(n) - n
        out = ids[np.repeat(first[self.word] - before, n) + np.arange(n.sum())]
        of = np.repeat(np.arange(len(self.word)), n)
        ends = np.append(before, n.sum())[self.first[1:]]
        begin = np.append(0, ends[:-1]) + np.arange(len(ends))
        return np.insert(out, ends, splitter.end), np.insert(of, ends, -1), begin


def _powers(x: np.ndarray, allowed: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """2 ** x, or 0 where ``allowed`` is 0, and its sums along the last axis; both are divided
    by the same where they are too large or small."""
    one = np.ones(x.shape[-1], x.dtype)
    total = lambda y: (y.reshape(-1, len(one)) @ one).reshape(*x.shape[:-1], 1)
    with np.errstate(over="ignore", invalid="ignore"):
        y = np.exp2(x)
        if allowed is not None:
            y *= allowed
        sums = total(y)
    if not (sums.min() > 1e-20 and sums.max() < 1e20):  # beyond what single precision holds well
        x = x if allowed is None else np.where(allowed, x, -np.inf)
        y = np.exp2(x - x.max(axis=-1, keepdims=True))
        sums = total(y)
    return y, sums


def _softmax(x: np.ndarray, allowed: np.ndarray | None = None) -> np.ndarray:
    y, sums = _powers(x * LOG2_E, allowed)
    y /= sums
    return y


class AttentionModel:
    """One layer of masked self-attention over learned subword vectors."""

    def __init__(self, n_ids: int, seed: int = 1):
        r = np.random.default_rng(seed)
        normal = lambda *shape: (r.standard_normal(shape) * 0.2).astype(np.float32)
        self.p = {"ids": normal(n_ids, WIDTH), "query": normal(WIDTH, WIDTH), "key": normal(WIDTH, WIDTH),
                  "value": normal(WIDTH, WIDTH), "near": np.zeros(WINDOW, np.float32),
                  "direct": normal(WIDTH, CLASSES), "out": normal(WIDTH, CLASSES), "bias": np.zeros(CLASSES, np.float32)}
        i = np.arange(WINDOW)
        self.distance = np.abs(i[:, None] - i[None, :])
        self.earlier = (i[:, None] >= i[None, :]).astype(np.float32)

    def _joined(self) -> tuple[np.ndarray, np.ndarray]:
        """The weights by which vectors attend to each other, and those from a position's own
        vector, the attended ones and the bias to the classes."""
        p = self.p
        return (p["query"] @ p["key"].T * np.float32(WIDTH ** -0.5),
                np.concatenate([p["direct"], p["value"] @ p["out"], p["bias"][None]]))

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """The weights by which vectors attend to each other, and those from what a position sees to the classes."""
        p = self.p
        return (p["query"] @ p["key"].T * np.float32(WIDTH ** -0.5),
                np.concatenate([p["direct"], p["value"] @ p["out"], p["bias"][None]]))

    def see(self, x: np.ndarray, since: int, attend: np.ndarray) -> dict[str, np.ndarray]:
        """What each position of the windows ``x`` from ``since`` on sees: its own vector, the attended ones and 1."""
        e = np.take(self.p["ids"], x, axis=0)
        across = np.ones((len(x), WIDTH + 1, WINDOW), e.dtype)
        across[:, :WIDTH] = e.transpose(0, 2, 1)
        q = e[:, since:] @ attend
        a = q @ across[:, :WIDTH]
        a += self.p["near"][self.distance[since:]]
        a = _softmax(a, self.earlier[since:])
        seen = np.ones((*a.shape[:2], 2 * WIDTH + 1), e.dtype)
        seen[..., :WIDTH] = e[:, since:]
        np.matmul(a, e, out=seen[..., WIDTH:-1])
        return {"e": e, "across": across, "q": q, "a": a, "seen": seen}

    def forward(self, x: np.ndarray, since: int = 0) -> dict[str, np.ndarray]:
        """Class probabilities after each position of the windows ``x`` from ``since`` on."""
        attend, classify = self.joined()
        f = self.see(x, since, attend)
        return f | {"y": _softmax(f["seen"] @ classify)}

    def gradients(self, x: np.ndarray, wanted: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        p, (attend, classify) = self.p, self.joined()
        d_attend, d_classify, d_near = np.zeros_like(attend), np.zeros_like(classify), np.zeros((WINDOW, WINDOW), attend.dtype)
        by_place = np.empty((*x.shape, WIDTH), attend.dtype)
        to_query, to_own = np.ascontiguousarray(attend.T), np.ascontiguousarray(classify[:WIDTH].T)
        to_attended = np.append(classify[WIDTH:-1], np.zeros_like(classify[:1]), axis=0).T.copy()
        sum_up = np.ones(WIDTH, attend.dtype)
        for here, since in parts(counts):
            f = self.forward(x[here], since)
            e, a, d = f["e"], f["a"], f["y"]
            d.reshape(-1)[np.arange(0, d.size, CLASSES) + wanted[here, since:].ravel()] -= 1
            short = np.flatnonzero(counts[here, -1] == 0)
            d[short] *= counts[here[short], since:, None]
            d_classify += (f["seen"].transpose(0, 2, 1) @ d).sum(0)
            # What is attended to, and one more number that keeps the sum of the shares.
            dh = d @ to_attended
            dh[..., -1] = -((dh[..., :-1] * f["seen"][..., WIDTH:-1]) @ sum_up)
            ds = dh @ f["across"]
            ds *= a
            dq = ds @ e
            de = a.transpose(0, 2, 1) @ dh[..., :-1]
            de += ds.transpose(0, 2, 1) @ f["q"]
            own = d @ to_own
            own += dq @ to_query
            de[:, since:] += own
            by_place[here] = de
            d_attend += (e[:, since:].transpose(0, 2, 1) @ dq).sum(0)
            d_near[since:] += ds.sum(0)
        n = max(1, int(counts.sum()))
        by_place /= n
        d_attend *= WIDTH ** -0.5 / n
        d_classify /= n
        d_value = d_classify[WIDTH:-1]
        total = {
            "ids": np.zeros_like(p["ids"]), "query": d_attend @ p["key"], "key": d_attend.T @ p["query"],
            "value": d_value @ p["out"].T, "near": np.bincount(self.distance.ravel(), d_near.ravel() / n, WINDOW).astype(attend.dtype),
            "direct": d_classify[:WIDTH], "out": p["value"].T @ d_value, "bias": d_classify[-1]}
        subwords = x.ravel().astype(np.min_scalar_type(len(p["ids"])))  # short numbers are sorted faster
        order = np.argsort(subwords, kind="stable")
        subwords = subwords[order]
        start = np.flatnonzero(np.append(True, subwords[1:] != subwords[:-1]))
        # Two numbers at a time, as a complex one.
        pairs = np.take(by_place.reshape(-1, WIDTH), order, axis=0).view(np.result_type(attend, np.complex64))
        total["ids"][subwords[start]] = np.add.reduceat(pairs, start).view(attend.dtype)
        return total

    def train(self, batches: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]], rate: float) -> None:
        """Adam, one step for each batch of windows.  Subwords that no batch had yet do not change."""
        first, second = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        met = np.zeros(len(self.p["ids"]), bool)
        for step, batch in enumerate(batches, 1):
            met[batch[0]] = True
            spread = (1 - 0.99 ** step) ** 0.5
            for k, g in self.gradients(*batch).items():
                at = np.flatnonzero(met) if k == "ids" else slice(None)
                g, a, b = g[at], first[k][at], second[k][at]
                a += 0.1 * (g - a)
                b += 0.01 * (g * g - b)
                first[k][at], second[k][at] = a, b
                size = np.sqrt(b)
                size += 1e-8 * spread
                change = a / size
                change *= rate * spread / (1 - 0.9 ** step)
                self.p[k][at] -= change


def windows(begin: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions that each window predicts, and which of them count: all of a
    text's first window, and those past the overlap of the others."""
    size = np.diff(np.append(begin, total))
    n = np.maximum(1, -(-(size - OVERLAP) // (WINDOW - OVERLAP)))
    text = np.repeat(np.arange(len(size)), n)
    k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    at = (begin[text] + k * (WINDOW - OVERLAP))[:, None] + np.arange(WINDOW)
    last = (begin + size)[text][:, None]
    counts = (at < last) & ((k == 0)[:, None] | (np.arange(WINDOW) >= OVERLAP))
    return np.minimum(at, last - 1), counts


def parts(counts: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Few windows at a time, and their first position that counts: it is the same in all of them."""
    whole = counts[:, 0] != 0
    for since, which in ((0, whole), (OVERLAP, ~whole)):
        which = np.flatnonzero(which)
        for at in range(0, len(which), CACHED):
            yield which[at:at + CACHED], since


# --- sums over all training texts

Chunks = Iterable[tuple[np.ndarray, np.ndarray]]   # subword ids of some texts, and where each text begins


def _store_subwords(splitter: Subwords):
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                ids, _, begin = Texts(batch.column(0).slice(at, 512)).subwords(splitter)
                yield pa.RecordBatch.from_pydict({"ids": [zstandard.compress(ids.astype(np.int32).tobytes())],
                                                  "begin": [begin.astype(np.int64).tobytes()]})
    return store


def _summed(stored: DataFrame, measure: Callable[[Chunks], np.ndarray], size: int, parts: int = 16) -> np.ndarray:
    """The sum over all tasks of the ``size`` numbers that ``measure`` makes of a task's
    texts.  Each of ``parts`` stretches of them is added up in a task of its own."""
    pack = lambda x: zstandard.compress(x.astype(np.float32).tobytes(), 1)
    unpack = lambda x: np.frombuffer(zstandard.decompress(x), np.float32)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = ((np.frombuffer(zstandard.decompress(i.as_py()), np.int32), np.frombuffer(b.as_py(), np.int64))
                  for batch in batches for i, b in zip(batch.column("ids"), batch.column("begin")))
        for k, part in enumerate(np.array_split(measure(chunks), parts)):
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([pack(part)], pa.binary())], ["part", "sums"])

    def add(key: tuple, rows: pa.Table) -> pa.Table:
        total = 0.0
        for part in rows["sums"]:
            total = total + unpack(part.as_py()).astype(np.float64)
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "sums": pa.array([pack(total)], pa.binary())})

    found = stored.mapInArrow(each, "part int, sums binary").groupBy("part").applyInArrow(add, "part int, sums binary").collect()
    return np.concatenate([unpack(r.sums) for r in sorted(found, key=lambda r: r.part)]) if found else np.zeros(size, np.float32)


class LanguageModel:
    """The attention model with its subword classes."""

    def __init__(self, splitter: Subwords):
        self.splitter, self.attention = splitter, AttentionModel(splitter.n_ids)
        self.classes = np.zeros(splitter.n_ids, np.int64)
        self.within = np.zeros(splitter.n_ids)

    def _inputs(self, ids: np.ndarray, begin: np.ndarray) -> np.ndarray:
        before = np.append(self.splitter.end, ids[:-1])
        before[begin] = self.splitter.end
        return before

    def _count(self, chunks: Chunks) -> np.ndarray:
        return sum((np.bincount(ids, minlength=self.splitter.n_ids) for ids, _ in chunks), np.zeros(self.splitter.n_ids))

    def _count_follows(self, column: np.ndarray) -> Callable[[Chunks], np.ndarray]:
        def count(chunks: Chunks) -> np.ndarray:
            total = np.zeros(self.splitter.n_ids * (COLUMNS + 1), np.float32)
            for ids, begin in chunks:
                pairs, n = np.unique(ids.astype(np.int64) * (COLUMNS + 1) + column[self._inputs(ids, begin)], return_counts=True)
                total[pairs] += n
            return total
        return count

    def _batches(self, chunks: Chunks, eighths: tuple[int, ...], repeats: int, used: np.ndarray):
        """The windows of some eighths in random order; ``used`` counts their subwords."""
        r = np.random.default_rng(2)
        chunks = list(chunks) if repeats > 1 else chunks
        for _ in range(repeats):
            for ids, begin in chunks:
                before = self._inputs(ids, begin)
                at, counts = windows(begin, len(ids))
                mine = r.permutation(np.flatnonzero(np.isin(np.arange(len(at)) % 8, eighths)))
                for some in np.array_split(mine, -(-len(mine) // BATCH)) if len(mine) else []:
                    x = before[at[some]]
                    used += np.bincount(x.ravel(), minlength=len(used))
                    yield x, self.classes[ids[at[some]]], counts[some]

    def _train_copy(self, eighths: tuple[int, ...], rate: float, repeats: int) -> Callable[[Chunks], np.ndarray]:
        """Changes of the weights, times the subwords that they were learned from, and the number of those."""
        def train(chunks: Chunks) -> np.ndarray:
            old, used = {k: v.copy() for k, v in self.attention.p.items()}, np.zeros(self.splitter.n_ids)
            self.attention.train(self._batches(chunks, eighths, repeats, used), rate)
            change = {k: (v - old[k]) * (used[:, None] if k == "ids" else used.sum()) for k, v in self.attention.p.items()}
            self.attention.p = old
            return np.concatenate([used, *(c.ravel() for c in change.values())])
        return train

    def learn(self, stored: DataFrame, steps: int) -> None:
        """Learn from all texts in ``stored``.  Few texts are repeated until they make ``steps`` steps."""
        n_ids = self.splitter.n_ids
        seen = _summed(stored, self._count, n_ids).astype(np.float64)
        # Subwords that follow alike ones share a class.
        common = np.argsort(-seen, kind="stable")[:COLUMNS]
        column = np.full(n_ids, COLUMNS)
        column[common] = np.arange(COLUMNS)
        follows = _summed(stored, self._count_follows(column), n_ids * (COLUMNS + 1)).reshape(n_ids, COLUMNS + 1)
        share = follows.sum(0, dtype=np.float64).astype(np.float32) / np.float32(max(1, seen.sum())) + 1e-6
        follows = np.sqrt((follows + 5 * share) / (follows.sum(1, keepdims=True) + 5 * share.sum()))
        centres = follows[common[:CLASSES]]
        often = np.argsort(-seen, kind="stable")[:8000]
        for _ in range(12):
            near = np.argmax(follows[often] @ centres.T, axis=1)
            for c in np.unique(near):
                centres[c] = np.average(follows[often[near == c]], axis=0, weights=seen[often[near == c]] + 1e-3)
                centres[c] /= np.linalg.norm(centres[c])
        self.classes = np.argmax(follows @ centres.T, axis=1)
        smooth = seen + 0.05
        self.within = np.log10(smooth / np.bincount(self.classes, smooth, CLASSES)[self.classes])
        n_windows = seen.sum() / (WINDOW - OVERLAP)
        if not n_windows:
            return
        repeats = max(1, round(steps * BATCH / n_windows))
        held = stored.coalesce(max(1, int(n_windows // TASK_WINDOWS)))
        p = self.attention.p
        for eighths, rate in ROUNDS:
            sums = _summed(held, self._train_copy(eighths, rate, repeats), n_ids + sum(v.size for v in p.values()))
            used, at = sums[:n_ids], n_ids
            for k, v in p.items():
                by = used[:, None] if k == "ids" else used.sum()
                v += sums[at:at + v.size].reshape(v.shape) / np.maximum(1, by)
                at += v.size

    def score(self, ids: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probabilities, given the subwords before it in its text, of each
        subword and of any that begins a word or ends the text."""
        before, out, fresh = self._inputs(ids, begin), np.zeros(len(ids)), np.zeros(len(ids))
        begins = np.bincount(self.classes, 10 ** self.within * self.splitter.begins, CLASSES).astype(np.float32)
        at, counts = windows(begin, len(ids))
        attend, classify = self.attention.joined()
        classify *= LOG2_E
        wanted = self.classes[ids]
        for here, since in parts(counts):
            y, sums = _powers(self.attention.see(before[at[here]], since, attend)["seen"] @ classify)
            use = np.flatnonzero(counts[here, since:])
            place, sums = at[here, since:].ravel()[use], sums.ravel()[use]
            out[place] = y.ravel()[use * CLASSES + wanted[place]] / sums
            fresh[place] = (y.reshape(-1, CLASSES) @ begins)[use] / sums
        return np.log10(np.maximum(out, 1e-30)) + self.within[ids], np.log10(np.clip(fresh, 1e-30, 1))


def word_scores(each: np.ndarray, fresh: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """log10 probabilities of all words, and of the texts' ends, as the next word: ``each`` and
    ``fresh`` are those of ``LanguageModel.score``, ``word`` numbers each subword's word (-1: the end)."""
    first = np.flatnonzero((word < 0) | (word != np.append(-2, word[:-1])))
    chosen = np.add.reduceat(each, first) - fresh[first]
    ends = word[first] < 0
    # A word is over where the next one begins; after an end, nothing comes.
    over = np.append(fresh[first[1:]], 0.0)
    return (chosen + over)[~ends], chosen[ends]


# --- corpus counts of words

def _deal(words: np.ndarray, n_buckets: int) -> list[tuple[int, np.ndarray]]:
    """Each bucket with the places of its words, which are the same for the same words."""
    bucket = (words >> np.uint64(20)) % np.uint64(n_buckets)
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
    return [(b, order[cuts[b]:cuts[b + 1]]) for b in range(n_buckets) if cuts[b] < cuts[b + 1]]


def _report_words(n_buckets: int):
    def report(key: tuple, rows: pa.Table) -> pa.Table:
        texts = Texts(rows["text"])
        learned = rows["_learned"].to_numpy().astype(np.float64)
        counts = np.bincount(texts.word, learned[texts.doc], len(texts.words)).astype(np.int64)
        words = np.append(texts.words, END_OF_TEXT)
        counts = np.append(counts, int(learned.sum()))
        dealt = _deal(words, n_buckets)
        return pa.table({"bucket": pa.array([b for b, _ in dealt], pa.int32()),
                         "block": pa.array([key[0].as_py()] * len(dealt), pa.int32()),
                         "words": pa.array([words[at].tobytes() for _, at in dealt], pa.binary()),
                         "counts": pa.array([zstandard.compress(counts[at].tobytes()) for _, at in dealt], pa.binary())})
    return report


def _add_up(key: tuple, rows: pa.Table) -> pa.Table:
    """The corpus's counts of each block's words, in their order; the first row has this bucket's totals."""
    parts = [np.frombuffer(w.as_py(), np.uint64) for w in rows["words"]]
    counts = np.concatenate([np.frombuffer(zstandard.decompress(c.as_py()), np.int64) for c in rows["counts"]])
    words, which = np.unique(np.concatenate(parts), return_inverse=True)
    total = np.bincount(which, counts, len(words)).astype(np.int64)
    each = np.split(total[which], np.cumsum([len(p) for p in parts])[:-1])
    blocks = rows["block"].to_pylist()
    n = len(blocks)
    return pa.table({"_block": pa.array(blocks, pa.int32()), "bucket": pa.array([key[0].as_py()] * n, pa.int32()),
                     "counts": pa.array([zstandard.compress(e.tobytes()) for e in each], pa.binary()),
                     "n": pa.array([int(total.sum())] + [0] * (n - 1), pa.int64()),
                     "distinct": pa.array([int((total > 0).sum())] + [0] * (n - 1), pa.int64())})


def _score(model: LanguageModel, n: int, distinct: int, n_buckets: int, word_shares: tuple[float, ...]):
    def score(key: tuple, rows: pa.Table, known: pa.Table) -> pa.Table:
        texts = Texts(rows["text"])
        told = {b: np.frombuffer(zstandard.decompress(c.as_py()), np.int64)
                for b, c in zip(known["bucket"].to_pylist(), known["counts"])}
        counts = np.zeros(len(texts.words) + 1, np.int64)
        for bucket, at in _deal(np.append(texts.words, END_OF_TEXT), n_buckets):
            counts[at] = told[bucket]
        count, end = counts[texts.word], counts[-1]
        share = lambda c: np.log10((c + 1) / (n + distinct + 1))
        # Unknown words have one share together, which the model deals out.
        own_share = lambda attention, c: share(c) + np.where(c > 0, 0, attention)
        by_doc = lambda x: np.bincount(texts.doc, x, len(rows))
        ids, word, begin = texts.subwords(model.splitter)
        by_word, by_end = word_scores(*model.score(ids, begin), word)
        mixed = lambda attention, c, word_share: np.logaddexp(np.log(10) * attention + np.log(1 - word_share),
                                                              np.log(10) * own_share(attention, c) + np.log(word_share))
        # Each text is as likely as it is on average over the ways to mix.
        ways = [by_doc(mixed(by_word, count, s)) + mixed(by_end, end, s) for s in word_shares]
        return pa.table({
            "doc_id": rows["doc_id"], "n_tokens": pa.array(np.diff(texts.first) + 1, pa.int64()),
            "n_known": pa.array(by_doc(count > 0).astype(np.int64) + int(end > 0)),
            "base_score": pa.array(by_doc(share(count)) + share(end)),
            "score": pa.array((np.logaddexp.reduce(ways) - np.log(len(ways))) / np.log(10))})
    return score


def score_texts(docs: DataFrame, learned: Column, ranks: bytes, steps: int = 400,
                word_shares: tuple[float, ...] = (0.05, 0.2, 0.4, 0.6, 0.8)) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, n_known, train_tokens, base_score, score.

    Words are counted in all rows for which ``learned`` holds, and the attention
    model is trained on the whole texts of all of them.  ``ranks`` is the content of a
    tokenizer's rank file.  Scores are log10 probabilities of the whole text with
    its end, averaged over mixtures that give the word counts each of ``word_shares``
    of the weight; ``base_score`` is that of the smoothed word counts alone.  A null
    text is empty and scores its end only; a null id stays null.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learned, F.lit(False)).alias("_learned"))
    model = LanguageModel(Subwords(ranks))
    model.learn(cut_lineage(docs.filter("_learned").select("text")
                            .mapInArrow(_store_subwords(model.splitter), "ids binary, begin binary")), steps)

    blocked, n_blocks = in_blocks(docs)
    n_buckets = max(48, n_blocks // 8)
    by_block = blocked.groupBy("_block")
    known = cut_lineage(by_block.applyInArrow(_report_words(n_buckets), "bucket int, block int, words binary, counts binary")
                        .groupBy("bucket").applyInArrow(_add_up, "_block int, bucket int, counts binary, n bigint, distinct bigint"))
    n, distinct = (x or 0 for x in known.agg(F.sum("n"), F.sum("distinct")).first())
    return (by_block.cogroup(known.groupBy("_block"))
            .applyInArrow(_score(model, n, distinct, n_buckets, word_shares),
                          "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double")
            .withColumn("train_tokens", F.lit(n).cast("bigint")))


def text_probabilities(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Log probabilities of all documents, learned outside one fold of seven."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    held_out = fold(F.col("doc_id"), 7) == 2
    return (score_texts(read(spark, tables, "documents"), ~held_out, ranks)
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))
