"""Toxicity from a learned lexicon, its misspellings and their context.

The lexicon is learned from labelled documents: words that toxic ones use far
more often than clean ones.  It is kept as a trie and intersected with
Levenshtein automata, so a word one edit away from a term is found too.  The
intersection is turned into states on demand and remembered, and most words
leave the trie after a few letters.

A term weighs what its toxic and clean uses in the sample say.  Weights are
summed over windows of neighbouring words, apart for terms inside quotation
marks: a text that reports an insult differs from one that throws it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.common import fold, read
from tarmac.llm.labelled import Logistic, labelled_sample

_TOKEN = re.compile(r"\w+")
_QUOTE = re.compile(r'"[^"\n]{1,400}"|“[^”\n]{1,400}”|„[^“”\n]{1,400}[“”]|«[^»\n]{1,400}»')
MAX_CACHED = 400_000


class Lexicon:
    """A trie of terms, searched for words within one edit of a term.

    Terms of fewer than ``fuzzy_from`` letters must match exactly.
    """

    def __init__(self, terms: list[str], fuzzy_from: int = 5):
        self.terms, self.fuzzy_from = terms, fuzzy_from
        self.children: list[dict[str, int]] = [{}]
        self.term_at: dict[int, int] = {}
        for t, term in enumerate(terms):
            node = 0
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                node = self.children[node][c]
            self.term_at[node] = t
        self._forget()

    def _forget(self) -> None:
        self.ids: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.words: dict[str, tuple[int, int] | None] = {}
        self.start = self._state({0: 0})

    def _state(self, reached: dict[int, int]) -> int:
        """The number of a set of (trie node, edits), with skipped letters added."""
        for node in [n for n, edits in reached.items() if edits == 0]:
            for child in self.children[node].values():
                reached.setdefault(child, 1)
        key = frozenset(reached.items())
        if key not in self.ids:
            self.ids[key] = len(self.sets)
            self.sets.append(key)
            self.moves.append({})
        return self.ids[key]

    def _move(self, state: int, c: str) -> int:
        reached: dict[int, int] = {}
        for node, edits in self.sets[state]:
            children = self.children[node]
            if c in children:
                reached[children[c]] = min(edits, reached.get(children[c], 1))
            if edits == 0:
                reached.setdefault(node, 1)          # a letter too many
                for child in children.values():      # another letter
                    reached.setdefault(child, 1)
        self.moves[state][c] = self._state(reached)
        return self.moves[state][c]

    def _search(self, word: str) -> tuple[int, int] | None:
        state = self.start
        for c in word:
            state = self.moves[state].get(c, -1) if c in self.moves[state] else self._move(state, c)
            if not self.sets[state]:
                return None
        found = [(edits, self.term_at[node]) for node, edits in self.sets[state] if node in self.term_at]
        found = [(e, t) for e, t in found if e == 0 or len(self.terms[t]) >= self.fuzzy_from]
        return min(found)[::-1] if found else None

    def find(self, words: set[str]) -> dict[str, tuple[int, int]]:
        """The words that match, each with its term's number and the edits."""
        if len(self.words) > MAX_CACHED or len(self.sets) > MAX_CACHED:
            self._forget()
        for word in words.difference(self.words):
            self.words[word] = self._search(word)
        return {w: hit for w in words if (hit := self.words[w])}


def features(text: str, lexicon: Lexicon, weights: dict[tuple[int, int], float], window: int) -> tuple:
    """The heaviest window of terms used, of terms quoted, and all weight per term."""
    text = text.lower()
    found = lexicon.find(set(_TOKEN.findall(text)))
    found = {w: weights.get(hit, 0.0) for w, hit in found.items() if weights.get(hit, 0.0)}
    if not found:
        return 0.0, 0.0, 0.0
    quotes = [m.span() for m in _QUOTE.finditer(text)]
    hits = [(i, found[m[0]], any(a <= m.start() < b for a, b in quotes))
            for i, m in enumerate(_TOKEN.finditer(text)) if m[0] in found]
    heaviest = [0.0, 0.0]
    for quoted in (False, True):
        own = [(i, w) for i, w, q in hits if q == quoted]
        total, first = 0.0, 0
        for i, w in own:
            total += w
            while own[first][0] <= i - window:
                total -= own[first][1]
                first += 1
            heaviest[quoted] = max(heaviest[quoted], total)
    return math.log1p(max(0.0, heaviest[0])), math.log1p(max(0.0, heaviest[1])), max(w for _, w, _ in hits)


class ToxicityModel:
    def __init__(self, lexicon: list[str], weights: dict, logistic: Logistic | None, window: int):
        self.terms, self.weights, self.logistic, self.window = lexicon, weights, logistic, window

    def apply(self, docs: DataFrame, result: str) -> DataFrame:
        """doc_id, label where there is one, and ``hits`` (terms and edits),
        ``features`` or ``score`` of each text."""
        model, extra = self, [c for c in docs.columns if c not in ("text",)]
        schema = {"hits": "hits array<bigint>", "features": "features array<double>", "score": "score double"}[result]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lexicon = Lexicon(model.terms)
            for batch in batches:
                texts = [t or "" for t in batch.column("text").to_pylist()]
                if result == "hits":
                    out = pa.array([sorted({t * 2 + e for t, e in lexicon.find(set(_TOKEN.findall(t_.lower()))).values()})
                                    for t_ in texts], pa.list_(pa.int64()))
                else:
                    x = [features(t, lexicon, model.weights, model.window) for t in texts]
                    out = (pa.array(x, pa.list_(pa.float64())) if result == "features"
                           else pa.array(model.logistic.score(np.array(x).reshape(-1, 3))))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in extra), out], [*extra, result])

        kept = docs.select(*extra, "text")
        kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "text")
        return kept.mapInArrow(run, f"{kinds}, {schema}")


def _log_odds(toxic, clean, n_toxic: int, n_clean: int):
    return math.log((toxic + 0.1) / (n_toxic + 1)) - math.log((clean + 0.1) / (n_clean + 1))


def learn_toxicity(sample: DataFrame, min_docs: int = 4, min_share: float = 0.015,
                   window: int = 12, min_odds: float = 3.0) -> ToxicityModel:
    """A model from ``sample`` rows (doc_id, text, label 1 for toxic).

    Terms are words of at least ``min_docs`` toxic texts and ``min_share`` of
    them, used there more than e**``min_odds`` times as often as in clean ones.
    Without toxic or clean rows, every text gets one neutral score.
    """
    n = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    counts = (sample.select("label", F.explode(F.array_distinct(
                  F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}_]+"), F.lit(0)))).alias("word"))
              .groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
              .filter(F.col("toxic") >= max(min_docs, min_share * toxic))
              .filter(F.log((F.col("toxic") + 0.1) / (toxic + 1)) - F.log((F.col("clean") + 0.1) / (clean + 1)) >= min_odds))
    model = ToxicityModel(sorted(r["word"] for r in counts.select("word").collect() if len(r["word"]) > 2), {}, None, window)
    # A misspelling weighs less than its term, unless the sample shows its own use.
    uses = (model.apply(sample, "hits").select("label", F.explode("hits").alias("hit"))
            .groupBy("hit").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).collect())
    for r in uses:
        model.weights[divmod(r["hit"], 2)] = _log_odds(r["toxic"], r["n"] - r["toxic"], toxic, clean)
    for term in range(len(model.terms)):
        model.weights.setdefault((term, 1), 0.7 * model.weights.get((term, 0), 0.0))
    model.weights = {hit: odds for hit, odds in model.weights.items() if odds > 1}
    rows = model.apply(sample, "features").select("label", "features").collect()
    model.logistic = Logistic(np.array([r["features"] for r in rows]).reshape(-1, 3), np.array([r["label"] for r in rows]))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: toxic) of every row.  Null and empty
    texts hold no term and score accordingly; repeated rows score alike."""
    return model.apply(docs.select("doc_id", "text"), "score")


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``, unchanged."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(model.terms)
        for batch in batches:
            x = [features(t or "", lexicon, model.weights, model.window) for t in batch.column("text").to_pylist()]
            yield batch.filter(pa.array(model.logistic.score(np.array(x).reshape(-1, 3)) < limit))

    return docs.mapInArrow(run, docs.schema)


def toxicity_scores(spark: SparkSession, tables: str, max_sample: int = 50_000) -> DataFrame:
    """Toxicity of all documents, learned outside one fold of five; at most
    about ``max_sample`` labelled documents are learned from."""
    docs = read(spark, tables, "documents")
    sample = labelled_sample(docs, read(spark, tables, "labels"), "toxic", fold(F.col("doc_id"), 5) != 0, max_sample)
    return score_toxicity(docs, learn_toxicity(sample)).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
