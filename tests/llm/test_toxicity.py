"""The lexicon search against edit distances, and scores of made-up texts."""

import random

from tarmac.llm.toxicity import Lexicon, learn_toxicity, score_toxicity


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_search_equals_edit_distances():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abé") for _ in range(rng.randrange(1, 8)))
    terms = sorted({word() for _ in range(30)})
    words = {word() for _ in range(400)}
    found = Lexicon(terms, fuzzy_from=4).find(words)
    for w in words:
        near = [min(distance(w, t), 1) for t in terms if w == t or len(t) >= 4 and distance(w, t) <= 1]
        assert (w in found) == bool(near)
        if near:
            assert found[w][1] == min(near)


def corpus():
    """Plain words; toxic rows hold a made-up insult."""
    rng = random.Random(6)
    text = lambda n: [f"w{rng.randrange(60)}" for _ in range(n)]
    rows = []
    for i in range(300):
        words = text(40)
        if i % 5 == 0:
            words[7] = "snurfle" if i % 2 else "grobbit"
        if i % 15 == 1:
            words[5] = '"snurfle"'  # reported, not thrown
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    return rows


def test_scores(spark):
    rows = corpus()
    model = learn_toxicity(spark.createDataFrame(rows, "doc_id bigint, text string, label int"), min_odds=0.5)
    new = [(1, "w1 w2 grobit w3", 0), (2, "w1 w2 w3", 0), (3, None, 0), (4, "", 0), (None, "you grobbit", 0), (2, "w1 w2 w3", 0),
           (5, 'w1 "snurfle" w2 w3', 0)]
    found = score_toxicity(spark.createDataFrame(new, "doc_id bigint, text string, score int"), model).collect()
    assert len(found) == len(new)
    score = {r.doc_id: r.score for r in found}
    assert score[1] > 0.5 and score[None] > 0.5
    assert max(score[2], score[3], score[4], score[5]) < 0.5


def test_no_labels(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string, label int")
    docs = spark.createDataFrame([(1, "a")], "doc_id bigint, text string")
    assert 0 <= score_toxicity(docs, learn_toxicity(none)).first().score <= 1
    assert score_toxicity(docs.limit(0), learn_toxicity(none)).count() == 0
