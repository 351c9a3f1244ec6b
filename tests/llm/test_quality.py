"""Quality scores of texts made up for the test."""

import random

from tarmac.llm.quality import learn_quality, score_quality


def rows(n, seed):
    rng = random.Random(seed)
    good = lambda: " ".join(rng.choice(["the", "river", "ran", "over", "old", "stones", "and", "shone"]) for _ in range(80))
    bad = lambda: " ".join(rng.choice(["WIN!!", "$$$", "cl1ck", "h3re", "%%%", "N0W!!"]) for _ in range(80))
    return [(i, good() if i % 2 else bad(), i % 2) for i in range(n)]


def test_held_out_accuracy(spark):
    model = learn_quality(spark.createDataFrame(rows(300, 1), "doc_id bigint, text string, label int"))
    new = rows(100, 2)
    odd = [(500, None, 0), (501, "", 0), (None, new[1][1], 0), (1, new[1][1], 0)]
    found = score_quality(spark.createDataFrame(new + odd, "doc_id bigint, text string, score int"), model).collect()
    assert len(found) == 104 and all(0 <= r.score <= 1 for r in found)
    right = [(r.score >= 0.5) == (r.doc_id % 2 == 1) for r in found if r.doc_id is not None and r.doc_id < 500]
    assert sum(right) / len(right) > 0.97


def test_few_or_no_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    for n in (0, 1, 2):
        model = learn_quality(spark.createDataFrame(rows(n, 1), "doc_id bigint, text string, label int"))
        assert 0 <= score_quality(docs, model).first().score <= 1
    assert score_quality(docs.limit(0), model).count() == 0
