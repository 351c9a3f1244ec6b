"""The corpus pipeline on a small table made up for the test."""

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, scratch):
    rng = random.Random(12)
    text = lambda n: " ".join(rng.choice("bcdfgh") + str(rng.randrange(900)) for _ in range(n))
    rows = [(i, text(60), "en", f"s{i % 3}", 0, i) for i in range(240)]
    change = lambda i, t: rows.__setitem__(i, (i, t, *rows[i][2:]))
    for i in range(0, 60, 2):
        change(i, rows[i][1] + " snurfle")                       # an insult made up for the test
    change(101, rows[71][1] + " more")                           # a near copy
    passage, leak = text(20), text(12)
    change(111, rows[111][1] + " " + passage)
    change(121, passage + " " + rows[121][1])
    change(131, rows[131][1] + " " + leak + " x")
    rows += [(500, None, None, None, None, 1), (501, "", "en", "s1", 0, 1), (None, text(30), "en", None, 0, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, links int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 60 and i % 2 == 0)) for i in range(200)],
                          "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, leak), (2, None)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")

    texts = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = stage(spark, docs, scratch)
        assert docs.columns == before.columns
        docs.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        texts.append({r.doc_id: r.text for r in docs.collect()})
    toxic, near, cut, clean = texts
    ids = {r[0] for r in rows}
    assert set(toxic) == ids - set(range(0, 60, 2))
    assert set(near) == set(toxic) - {101}
    assert set(cut) == set(near) and cut[121] == near[121][len(passage):] and cut[111] == near[111]
    assert set(clean) == set(cut) - {131}
    mixed = corpus_pipeline.run(spark, scratch)
    # Large sources are read in part to make room for small ones.
    ids = {r.doc_id for r in mixed.select("doc_id").distinct().collect()}
    assert ids <= set(clean) - {500, 501} and len(ids) > 0.9 * len(clean)
