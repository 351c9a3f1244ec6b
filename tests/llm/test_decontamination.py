"""Benchmark passages against a search that compares every position."""

import random
import re

from tarmac.llm.decontamination import (
    TERM, benchmark_windows, find_passages, near_matches, phrase_matches, store_postings, without_benchmark)


def terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(TERM, lower)


def occurrences(text, items, length):
    """Every (start, phrase, items) found by comparing all positions."""
    words, found = terms(text), set()
    for phrase, ids in items.items():
        for s in range(len(words) - len(phrase) + 1):
            if tuple(words[s:s + len(phrase)]) == phrase:
                found.add((s, phrase, tuple(sorted(ids))))
    return found


def windows(benchmark, length):
    out = {}
    for item, text in benchmark:
        w = terms(text)
        for s in range(max(1, len(w) - length + 1) if w else 0):
            out.setdefault(tuple(w[s:s + length]), set()).add(str(item))
    return out


def test_equals_exhaustive_search(spark):
    rng = random.Random(3)
    word = lambda: rng.choice(["the", "of", "Ré", "x1", "ab", "cd", "É"])  # made-up words
    text = lambda n: " ".join(word() + rng.choice(["", ",", "."]) for _ in range(n))
    benchmark = [(i, text(rng.choice([1, 2, 3, 5, 8]))) for i in range(12)] + [
        (20, None), (21, ""), (22, "..."), (None, "ab cd ab"), (3, "the of the of the"), (3, "the of the of the")]
    docs = [(i, text(rng.choice([0, 1, 4, 30, 200])), "s") for i in range(40)]
    docs += [(None, "the of x1 ab", "s"), (5, None, "s"), (6, "", "s"), docs[3], docs[3], (3, "ab cd", "s")]
    found = find_passages(spark.createDataFrame(docs, "doc_id bigint, text string, matches string"),
                          spark.createDataFrame(benchmark, "item_id bigint, text string"), length=4)
    items = windows([b for b in benchmark if b[0] is not None], 4)
    no_id = windows([b for b in benchmark if b[0] is None], 4)
    items |= {p: items.get(p, set()) for p in no_id}  # items without an id name nothing
    rows = found.collect()
    assert len(rows) == len(docs)
    key = lambda r: str(r)
    got = sorted(((r.doc_id, r.text, r.n_words, sorted((m.start, tuple(m.phrase), tuple(sorted(m["items"])))
                                                        for m in r.matches)) for r in rows), key=key)
    want = sorted(((i, t, len(terms(t)), sorted(occurrences(t, items, 4))) for i, t, _ in docs), key=key)
    assert got == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id bigint, text string")
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert [r.matches for r in find_passages(docs, none).collect()] == [[]]
    assert find_passages(docs.limit(0), none).count() == 0
    assert benchmark_windows(none, 10).count() == 0


def test_proximity_in_any_order(spark):
    docs = spark.createDataFrame([(1, "alpha q q beta q gamma q"), (2, "gamma beta alpha"),
                                  (3, "alpha " + "q " * 40 + "beta gamma")], "doc_id bigint, text string")
    bench = spark.createDataFrame([(9, "alpha beta gamma")], "item_id bigint, text string")
    assert {r.doc_id for r in near_matches(store_postings(docs), bench).collect()} == {1, 2}


def test_proximity_wherever_the_terms_stand(spark):
    place = lambda at: " ".join({at: "alpha", at + gap: "beta"}.get(i, "q") for i in range(60))
    rows = []
    for gap in (1, 11, 19, 20):
        rows += [(100 * gap + at, place(at)) for at in range(25)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    bench = spark.createDataFrame([(9, "beta alpha")], "item_id bigint, text string")
    found = {(r.doc_id, r["at"]) for r in near_matches(store_postings(docs), bench, span=20).collect()}
    assert found == {(100 * gap + at, at) for gap in (1, 11, 19) for at in range(25)}


def test_places_are_sent_once_for_all_windows(spark):
    docs = spark.createDataFrame([(1, "alpha q beta")], "doc_id bigint, text string")
    bench = spark.createDataFrame([(9, "alpha beta"), (10, "beta alpha q")], "item_id bigint, text string")
    plan = near_matches(store_postings(docs), bench)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(key#\w+, \d", plan)
    assert not re.search(r"hashpartitioning\(key#\w+, [a-z]", plan)


def test_columns_named_like_those_of_the_job(spark):
    names = ["key", "likely", "terms", "window", "start"]
    docs = spark.createDataFrame([(1, "a b c d"), (2, None)], "doc_id long, text string").selectExpr(
        "*", *[f"doc_id as `{n}`" for n in names])
    found = find_passages(docs, spark.createDataFrame([(1, "b c")], "item_id long, text string"))
    assert sorted((r.key, r.likely, r.terms, r.n_words, len(r.matches)) for r in found.collect()) == [(1, 1, 1, 4, 1), (2, 2, 2, 0, 0)]


def test_searches_share_one_index(spark, scratch):
    docs = spark.createDataFrame([(1, "One two three four", 7), (2, "two three", 7), (3, None, 7)], "doc_id long, text string, key int")
    store_postings(docs, f"{scratch}/postings")
    postings = spark.read.parquet(f"{scratch}/postings")
    for text, starts in (("two three", [0, 1]), ("three four", [2]), ("four three", []), ("two five", [])):
        bench = spark.createDataFrame([(1, text)], "item_id long, text string")
        assert sorted(r.start for r in phrase_matches(postings, bench).collect()) == starts
    bench = spark.createDataFrame([(1, "three four")], "item_id long, text string")
    assert sorted(r.doc_id for r in without_benchmark(docs, bench).collect()) == [2, 3]
    assert without_benchmark(docs, bench).columns == docs.columns
