"""Line rules against a plain count over small texts."""

import re

from tarmac.llm.line_frequency import line_rules, measure, repeated_words


def plain_repeats(words):
    runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
    return len(covered)


def test_repeated_words():
    for text in ["", "a", "a b c d e", "a b c d e a b c d e", "a " * 30, "x y z a b c d e q a b c d e f g",
                 "a a a a a", "a a a a a a"]:
        assert repeated_words(text.split()) == plain_repeats(text.split())


def test_measures():
    m = measure("Ab c#\n\nAb c#\n \x0b\nab  C#\n x $")
    assert (m["n_words"], m["word_chars"], m["n_symbols"], m["n_dup_lines"]) == (8, 15, 4, 1)  # one word ends in a no-break space
    assert sorted(x["words"] for x in m["lines"]) == [2, 6]


def test_frequent_lines_are_counted_per_source(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(12)).translate(str.maketrans("0123456789", "abcdefghij"))
    notice = "this very same notice stands in many documents of the source today"
    rows = [(i, own(i) + "\n" + notice, "a") for i in range(30)]            # keeps half of its words
    rows += [(100 + i, notice + f" {i}", "a") for i in range(5)]            # only numbers differ
    rows += [(200 + i, notice, "b") for i in range(5)]                      # rare in its source
    rows += [(300, None, None), (301, "", "b"), (None, own(99), None), (200, notice, "b")]
    found = line_rules(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), min_docs=10).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    assert all(by_id[i].kept and by_id[i].n_frequent_words == 12 for i in range(30))
    assert all(by_id[200 + i].kept for i in range(5))
    assert by_id[300].base_failed and not by_id[301].kept and by_id[None].kept
    # "notice 3" is not the frequent line itself, but the five share their form.
    assert all(by_id[100 + i].kept for i in range(5))


def test_depleted_documents_are_rejected(spark):
    notice = "this very same notice stands in many documents of the source today"
    rows = [(i, notice, "a") for i in range(30)] + [(99, re.sub("notice", "letter", notice), "a")]
    found = line_rules(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert {r.doc_id for r in found if r.kept} == {99}


def test_texts_lose_their_frequent_lines(spark):
    notice = "Notice {} stands in many documents"
    own = lambda i: f"\nown {'a' * (i + 1)}\n\nown {'b' * (i + 1)}\n"
    rows = [(i, own(i).replace("\n\n", f"\n{notice.format(i)}\n\n{notice.format(7)}\n"), "a") for i in range(30)]
    rows += [rows[0], (50, notice.format(1), "b"), (51, None, "a"), (52, notice.format(2), "a"), (None, "x\n", "a")]
    found = line_rules(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    want = [(i, own(i)) for i in [0, *range(30)]]
    want += [(50, notice.format(1)), (51, None), (52, ""), (None, "x\n")]
    assert sorted(((r.doc_id, r.text) for r in found), key=str) == sorted(want, key=str)


def test_no_rows(spark):
    assert line_rules(spark.createDataFrame([], "doc_id bigint, text string, source string")).count() == 0
