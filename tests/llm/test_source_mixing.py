"""Mixtures: weights, budget and order."""

import math
from collections import Counter, defaultdict

from tarmac.llm.source_mixing import mix_sources


def table(spark, sizes, words=5):
    rows = [(i * 1000 + k, " ".join(["w"] * words), s) for i, (s, n) in enumerate(sizes.items()) for k in range(n)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string"), len(rows) * words


def test_entropy_target_and_budget(spark):
    docs, tokens = table(spark, {"a": 700, "b": 200, "c": 100})
    rows = mix_sources(docs, entropy_share=0.9, max_repeats=None, block_tokens=500).collect()
    by = Counter(r.source for r in rows)
    total = sum(by.values())
    entropy = -sum(n / total * math.log(n / total) for n in by.values())
    assert abs(entropy - 0.9 * math.log(3)) < 0.01
    assert abs(5 * total - tokens) <= 15
    # A source's copies differ by at most one, and later copies lie in later blocks.
    copies = defaultdict(list)
    for r in rows:
        copies[r.doc_id].append((r.copy, r.block))
    for c in copies.values():
        assert sorted(c) == [(i + 1, b) for i, (_, b) in enumerate(sorted(c))]
    for s in "abc":
        counts = {len(copies[r.doc_id]) for r in rows if r.source == s}
        assert max(counts) - min(counts) <= 1
    # Every block holds the mixture, and its places are 1..n.
    blocks = defaultdict(list)
    for r in rows:
        blocks[r.block].append(r)
    assert len(blocks) == 10
    for b in blocks.values():
        assert sorted(r.place for r in b) == list(range(1, len(b) + 1))
        assert 0.25 < sum(r.source == "a" for r in b) / len(b) < 0.85


def test_repetition_limit(spark):
    docs, _ = table(spark, {"a": 900, "b": 10})
    rows = mix_sources(docs, entropy_share=1.0, max_repeats=3).collect()
    assert max(r.copy for r in rows if r.source == "b") == 3
    assert sum(r.source == "b" for r in rows) in (29, 30)


def test_odd_rows(spark):
    rows = [(1, None, "a", 7), (2, "", "a", 7), (3, "x y", None, 7), (3, "x y", None, 7), (None, "z", "b", 7)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, block int")
    out = mix_sources(docs, entropy_share=None, max_repeats=None)
    assert out.columns == ["doc_id", "text", "source", "copy", "block", "place"]
    assert Counter(r.text for r in out.collect()) == {"x y": 2, "z": 1}
    assert mix_sources(docs.limit(0)).count() == 0


def test_columns_named_like_those_of_the_job(spark):
    names = ["repeats", "full", "copies", "last_at", "left", "slice", "tokens", "_tokens", "_at"]
    docs, _ = table(spark, {"a": 7, "b": 3})
    rows = docs.selectExpr("*", *[f"doc_id as `{n}`" for n in names])
    out = mix_sources(rows, entropy_share=None, max_repeats=None).collect()
    assert len(out) == 10 and all(r[n] == r.doc_id for r in out for n in names)
