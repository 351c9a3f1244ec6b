"""Ranked search against a plain scoring of every document for every item."""

import math
import os
import random
import re
from collections import Counter

from tarmac.llm.lexical_search import benchmark_search, search, term_counts

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(docs, items, k=20):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs, length = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = set()
    for item_id, text in items.items():
        scored = []
        for doc_id, c in counted:
            score = 0
            for t in terms(text):
                if c[t]:
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                    m = 100 - 25 + (25 * c.total() * n_docs) // length
                    score += w * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        out |= {(item_id, rank, doc_id, -s) for rank, (s, _, doc_id) in enumerate(sorted(scored)[:k], 1)}
    return out


def test_equals_plain_scoring(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["the", "The", "Éa", "x1", "ab", "cd", "ß", "q%d" % rng.randrange(40)])  # made-up words
    text = lambda n: "".join(word() + rng.choice([" ", ", ", "-", "\n"]) for _ in range(n))
    docs = [(i, text(rng.choice([0, 1, 5, 60]))) for i in range(150)]
    docs += [(None, "ab cd q1"), (200, None), (201, ""), (202, "..."), docs[3], docs[3], (3, "cd cd"), (203, text(30_000))]
    docs += [(300 + i, "q1 q2 same") for i in range(30)]
    items = [(1, "ab q1"), (2, "the the x1"), (3, None), (4, ""), (5, "nowhere"), (6, "q1 q2 same"), (6, "q1 q2 same"),
             (None, "cd"), (7, text(40)), (8, "Éa ß")]
    table = spark.createDataFrame([(*d, "made up", 0) for d in docs], "doc_id long, text string, rank string, score int").repartition(5)
    wanted = spark.createDataFrame([(*i, 1) for i in items], "item_id int, text string, part int")
    want = expected(docs, {i: t for i, t in items})
    for block_bytes in (8 << 20, 40):
        got = search(table, wanted, block_bytes=block_bytes)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert {tuple(r) for r in got.collect()} == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([("a", "b")], "item_id string, text string")
    assert search(docs, items).collect() == []
    assert search(items.selectExpr("1L as doc_id", "text"), items.limit(0)).collect() == []


def test_long_texts_are_counted_in_pieces():
    text = b"Ab cd " * 600_000
    assert term_counts(text) == {b"ab": 600_000, b"cd": 600_000}
    assert term_counts(b"x" * 3_000_000) == {b"x" * 3_000_000: 1}


def test_benchmark_search(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    items = {r["item_id"]: r["text"] for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()}
    assert {tuple(r) for r in benchmark_search(spark, tables).collect()} == expected(docs, items)
