"""Near copies against a comparison of all pairs."""

import random

from tarmac.llm import near_copies as module
from tarmac.llm.components import components
from tarmac.llm.near_copies import near_copies, one_of_each


def runs(text):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else None


def plain(rows):
    """Per id the smallest id of its class, its links and copies."""
    sets = [runs(t) for _, t in rows]
    distinct = sorted({s for s in sets if s}, key=str)
    near = {s: [o for o in distinct if o != s and len(s & o) >= 0.8 * len(s | o)] for s in distinct}
    out = []
    for (i, _), s in zip(rows, sets):
        if not s:
            out.append((i, i, 0, 1))
            continue
        seen, todo = {s}, [s]
        while todo:
            new = [o for o in near[todo.pop()] if o not in seen]
            seen.update(new)
            todo += new
        out.append((i, min(j for (j, _), o in zip(rows, sets) if o in seen and j is not None), len(near[s]), sets.count(s)))
    return sorted(out, key=str)


def made_up():
    rng = random.Random(9)
    text = lambda n: [rng.choice("abcdefgh") + str(rng.randrange(50)) for _ in range(n)]
    rows = []
    for base in (text(60) for _ in range(8)):
        for _ in range(12):
            own = list(base)
            for _ in range(rng.randrange(4)):
                own[rng.randrange(60)] = "edit" + str(rng.randrange(9))
            rows.append((len(rows) + 1, " ".join(own)))
    rows += [(200, None), (201, ""), (202, "one two"), (203, "One  two"), (204, " ".join(text(9000))), (None, rows[3][1])]
    # An id that comes with a second text, which is the first of its kind.
    rows += [(1, "second " + rows[40][1])]
    return rows + [rows[0], rows[7]]


def test_equals_all_pairs(spark, monkeypatch):
    rows = made_up()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id bigint, text string, n_links int")
    for part in (1024, 5):
        monkeypatch.setattr(module, "PART", part)  # groups split into parts must give the same
        assert sorted((tuple(r) for r in near_copies(docs).collect()), key=str) == plain(rows)


def test_one_of_each_tells_texts_of_one_id_apart(spark):
    text = lambda c: " ".join(f"{c}{k}" for k in range(40))
    rows = [(1, text("a")), (2, text("a") + " more"), (2, text("b")), (3, text("c")), (3, text("c")),
            (None, text("a")), (None, text("d")), (None, text("d")), (4, None), (5, "")]
    found = one_of_each(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    want = [rows[0], rows[2], rows[3], rows[6], rows[8], rows[9]]
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_no_rows(spark):
    assert near_copies(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (95, 100), (7, 7), (50, 50)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {95: 90, 100: 90}
