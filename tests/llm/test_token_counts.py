"""Token counts against the tokenizer's own encoding of whole texts."""

import os

import pytest

from tarmac.llm.token_counts import count_tokens

# Made up for the test: scripts, spaces, digits and special strings a splitter may get wrong.
TEXTS = [
    None, "", " ", "\n\n\n", "a", "Hello world", "  two  spaces\t\ttab \n line \r\n end  ",
    "it's we'll they'd I'm 'S don''t", "1234 56,78 a1b2", "<|endoftext|>", "x<|endoftext|> y <|endoftext|>",
    "<|endoftext", "Où été où ça ñandú größe ﬁn", "日本語の文章 と英語", "🙂🙂 ok 👨‍👩‍👧", "a b c\u0085d\x1ce",
    "ª º ² ½ µ ·", "word " * 3000, "x" * 5000, "«quoted» “text” – it’s…", "ʰ ǆ ſt İi ́e", " \n a\n \n", "﻿\x00 null",
]


@pytest.fixture(scope="module")
def tokenizer_json():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def test_counts_equal_those_of_whole_encodings(spark, tokenizer_json):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(tokenizer_json)
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(4, "a", "x"), (None, "a b", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string")
    found = sorted(count_tokens(docs, tokenizer_json).collect(), key=str)
    wanted = []
    for i, t, _ in rows:
        n = len(whole.encode(t or "", add_special_tokens=False).ids)
        wanted.append((i, len((t or "").encode()), n, n > 512))
    assert sorted(map(tuple, found), key=str) == sorted(wanted, key=str)


def test_no_rows(spark, tokenizer_json):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert count_tokens(docs, tokenizer_json).count() == 0
