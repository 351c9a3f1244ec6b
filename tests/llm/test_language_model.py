"""Text probabilities: word counts against plain ones, the model on held-out texts."""

import base64
import collections
import itertools
import math
import os
import random
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarmac.llm import language_model
from tarmac.llm.language_model import AttentionModel, LanguageModel, Subwords, Texts, _softmax, score_texts, windows, word_scores


@pytest.fixture(scope="module")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return f.read()


def test_each_subword_counts_once():
    begin = np.array([0, 1, 9, 50])
    at, counts = windows(begin, 300)
    assert sorted(at[counts].tolist()) == list(range(300))


def test_gradients():
    model = AttentionModel(20)
    model.p = {k: v.astype(np.float64) for k, v in model.p.items()}
    r = np.random.default_rng(1)
    x, y, use = r.integers(0, 20, (3, 32)), r.integers(0, 64, (3, 32)), np.ones((3, 32))
    loss = lambda: -np.log(np.take_along_axis(model.forward(x)["y"], y[..., None], -1)).mean()
    g = model.gradients(x, y, use)
    for name, place in (("ids", (x[0, 0], 3)), ("key", (2, 5)), ("query", (1, 1)), ("value", (4, 4)), ("near", (2,)), ("out", (3, 9))):
        kept = model.p[name][place]
        model.p[name][place] = kept + 1e-4
        up = loss()
        model.p[name][place] = kept - 1e-4
        assert abs((up - loss()) / 2e-4 - g[name][place]) < 1e-5
        model.p[name][place] = kept


def test_positions_that_do_not_count_are_left_out():
    model, r = AttentionModel(20), np.random.default_rng(2)
    x, y = r.integers(0, 20, (3, 32)), r.integers(0, 64, (3, 32))
    assert np.allclose(model.forward(x, 8)["y"], model.forward(x)["y"][:, 8:], atol=1e-6)
    # The gradients of windows together are those of each, in proportion to the positions that count.
    counts = np.ones((3, 32), bool)
    counts[1:, :8] = counts[2, 20:] = False
    each = [model.gradients(x[i:i + 1], y[i:i + 1], counts[i:i + 1]) for i in range(3)]
    for name, g in model.gradients(x, y, counts).items():
        assert np.allclose(g, sum(e[name] * n for e, n in zip(each, (32, 24, 12))) / 68, atol=1e-6)
    other = y.copy()
    other[~counts] = 0
    assert all(np.array_equal(a, b) for a, b in zip(model.gradients(x, y, counts).values(), model.gradients(x, other, counts).values()))


def test_words_are_split_once(ranks, monkeypatch):
    monkeypatch.setattr(language_model, "_remembered", {})
    splitter, split = Subwords(ranks), []
    monkeypatch.setattr(splitter, "of", lambda b, start, end: split.append(len(start)) or Subwords.of(splitter, b, start, end))
    first, second = (Texts(pa.chunked_array([t])) for t in (["walk home", "Walk alone"], ["home", "we walk", "", None]))
    want = [a.tolist() for a in second.subwords(splitter)]
    first.subwords(splitter)
    assert [a.tolist() for a in second.subwords(splitter)] == want
    assert split == [3, 1]
    # With room for few words, they are split again and come out the same.
    monkeypatch.setattr(language_model, "REMEMBERED", 1)
    Texts(pa.chunked_array([["entirely new"]])).subwords(splitter)
    assert [a.tolist() for a in second.subwords(splitter)] == want


def test_steps_leave_subwords_alone_that_no_batch_had():
    # Made-up batches: one step costs as much as the subwords met, not as the whole vocabulary.
    model, r = AttentionModel(1_000_000), np.random.default_rng(1)
    old = model.p["ids"].copy()
    batches = [(r.integers(0, 50, (8, 32)), r.integers(0, 64, (8, 32)), np.ones((8, 32), bool)) for _ in range(30)]
    start = time.process_time()
    model.train(batches, 0.01)
    assert time.process_time() - start < 2
    assert np.array_equal(model.p["ids"][50:], old[50:])
    assert (model.p["ids"][:50] != old[:50]).all()


def test_softmax_of_any_numbers():
    x = np.array([[0, 1, -1e9], [500, 501, 400], [-500, -501, -1e9]], np.float32)
    want = np.exp(x.astype(float) - x.max(axis=1, keepdims=True))
    assert np.allclose(_softmax(x), want / want.sum(axis=1, keepdims=True), atol=1e-6)
    allowed = np.array([[1, 0, 1], [1, 0, 1], [0, 1, 1]], np.float32)
    want *= allowed
    assert np.allclose(_softmax(x, allowed), want / want.sum(axis=1, keepdims=True), atol=1e-6)


def test_scores(spark, ranks):
    rng = random.Random(3)
    text = lambda: " ".join(f"{a} {a}{rng.choice(['ing', 'ed'])}" for a in rng.choices(["walk", "Talk", "jump", "é"], k=20)) + f" r{rng.random()}"
    rows = [(i, text(), "x") for i in range(300)] + [(900, None, "x"), (901, "", "x"), (None, "walk", "x"), (5, "again", "x"), (902, "<|endoftext|>", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score string")
    found = score_texts(docs, F.col("doc_id") % 5 != 2, ranks, steps=60).collect()
    words = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "").split() + [None]
    counts = collections.Counter(w for i, t, _ in rows if i is not None and i % 5 != 2 for w in words(t))
    n, v = sum(counts.values()), len(counts)
    want = sorted(((i, len(words(t)), sum(counts[w] > 0 for w in words(t)), n,
                    round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words(t)), 6)) for i, t, _ in rows), key=str)
    assert sorted(((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found), key=str) == want
    new = [r for r in found if r.doc_id is not None and r.doc_id < 300 and r.doc_id % 5 == 2]
    assert sum(r.score for r in new) > sum(r.base_score for r in new)
    assert all(r.score < 0 for r in found)


def test_learns_from_the_ends_of_long_texts(spark, ranks):
    rows = [(i, "so " * 1500 + "walk home " * 200) for i in range(20)] + [(100, "walk home " * 20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = score_texts(docs, F.col("doc_id") < 100, ranks, steps=60).filter("doc_id = 100").first()
    assert found.score > found.base_score + 5


def test_no_rows(spark, ranks):
    assert score_texts(spark.createDataFrame([], "doc_id bigint, text string"), F.lit(True), ranks, steps=1).count() == 0


def test_probabilities_of_the_next_word_add_up_to_one_at_most():
    # A made-up tokenizer of single bytes: with few letters, all short words can be listed.
    ranks = b"\n".join(base64.b64encode(bytes([b])) + b" %d" % b for b in range(256)) + b"\n" + base64.b64encode(b" a") + b" 256\n"
    model = LanguageModel(Subwords(ranks))
    r = np.random.default_rng(3)
    model.classes = r.integers(0, 64, model.splitter.n_ids)
    likely = np.full(model.splitter.n_ids, 1e-9)
    likely[[ord("a"), ord("b"), ord(" "), 256, model.splitter.end]] = 1
    model.within = np.log10(likely / np.bincount(model.classes, likely, 64)[model.classes])
    # Words end soon, so that longer ones than those below hardly count.
    model.attention.p["bias"][:] = -8
    model.attention.p["bias"][model.classes[likely == 1]] = 8
    model.attention.p["bias"][model.classes[[256, model.splitter.end]]] = 10
    words = ["".join(w) for n in range(1, 11) for w in itertools.product("ab", repeat=n)]
    texts = Texts(pa.chunked_array([[f"ab {w}" for w in words] + ["ab"]]))
    ids, word, begin = texts.subwords(model.splitter)
    by_word, by_end = word_scores(*model.score(ids, begin), word)
    total = (10 ** by_word[1:-1:2]).sum() + 10 ** by_end[-1]
    assert 0.8 < total <= 1 + 1e-5


def test_words_that_begin_with_wide_spaces(ranks):
    texts = Texts(pa.chunked_array([["one \u3000two \u00a0 \u2003\n\u3000 three\u00a0 x", "", None]]))
    ids, word, begin = texts.subwords(Subwords(ranks))
    splitter = Subwords(ranks)
    assert sorted(set(word.tolist())) == [-1, *range(len(texts.word))]
    assert all(splitter.begins[ids[np.flatnonzero(word == w)[0]]] for w in range(len(texts.word)))
    assert begin.tolist() == [0, len(ids) - 2, len(ids) - 1]
