"""Cut passages against a search that compares every window."""

import random

from tarmac.llm.passages import keep_first_passages


def plain(rows, length):
    """(id, text, kept) with every window looked up in a table of first documents."""
    key = lambda i: float("inf") if i is None else i
    first = {}
    for i, t in rows:
        b = (t or "").encode()
        for s in range(len(b) - length + 1):
            w = b[s:s + length]
            first[w] = min(first.get(w, key(i)), key(i))
    out = []
    for i, t in rows:
        b = (t or "").encode()
        gone = {p for s in range(len(b) - length + 1) if first[b[s:s + length]] < key(i) for p in range(s, s + length)}
        out.append((i, t, bytes(c for p, c in enumerate(b) if p not in gone)))
    return sorted(out, key=str)


def made_up(seed):
    rng = random.Random(seed)
    words = ["ab", "é", "the", "of", "zx", "日本", "q" * 9]
    text = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", str(rng.random())[:5]]) for _ in range(n))
    shared = [text(30) for _ in range(6)] + ["ha" * 200]
    rows = [(i * 3 % 101, " ".join(rng.choice(shared)[rng.randrange(40):] if rng.random() < .4 else text(8)
                                   for _ in range(rng.randrange(6)))) for i in range(80)]
    return rows + [(500, None), (501, ""), (502, "short"), rows[5], (None, rows[6][1]), (None, rows[6][1]), (7, rows[8][1])]


def test_equals_plain_search(spark):
    rows = made_up(1)
    out = keep_first_passages(spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, kept string"))
    assert out.columns == ["doc_id", "text", "kept", "removed"]
    found = out.collect()
    assert sorted(((r.doc_id, r.text, bytes(r.kept)) for r in found), key=str) == plain(rows, 50)
    for r in found:
        b = (r.text or "").encode()
        assert all(r.removed[k].end < r.removed[k + 1].start for k in range(len(r.removed) - 1))
        for span in reversed(r.removed):
            b = b[:span.start] + b[span.end:]
        assert b == bytes(r.kept)


def test_seeds_in_many_documents(spark):
    rows = made_up(2)
    found = keep_first_passages(spark.createDataFrame(rows, "doc_id bigint, text string"), crowded=2).collect()
    assert sorted(((r.doc_id, r.text, bytes(r.kept)) for r in found), key=str) == plain(rows, 50)


def test_no_rows(spark):
    assert keep_first_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
