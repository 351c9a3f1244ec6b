"""Aligned tokens against both tokenizers' own output, compared pair by pair."""

import hashlib
import os
import random
from collections import Counter

import pytest

from tarmac.llm.token_alignment import tokenizer_alignment

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokenizers():
    import sentencepiece
    from tokenizers import Tokenizer
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))


def cut(text, tokenizers):
    """(id, first byte, end) of all tokens of both sides; nothing if the bytes differ."""
    a, b = tokenizers
    if not text:
        return [], []
    whole = " " + text
    # Byte-level tokens write the bytes as characters, in the order of this table.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(c): c for c in plain} | {chr(256 + i): c for i, c in enumerate(c for c in range(256) if c not in plain)}
    ids = a.encode(whole, add_special_tokens=False).ids
    sides = [[(i, bytes(table[c] for c in a.id_to_token(i))) for i in ids],
             [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode())
              for i in b.encode(text) for p in [b.id_to_piece(i)]]]
    if any(b"".join(t for _, t in side) != whole.encode() for side in sides):
        return [], []
    out = []
    for side in sides:
        at, spans = 0, []
        for i, t in side:
            spans.append((i, at, at + len(t)))
            at += len(t)
        out.append(spans)
    return out


def expected(docs, tokenizers):
    cuts = [cut(text, tokenizers) for _, text in docs]
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] if len(a) < 3000 else None for a, b in cuts]
    held = Counter(pair for pairs in links for pair in set(pairs))
    most = Counter()
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    rows = []
    for (doc_id, _), (a, b), pairs in zip(docs, cuts, links):
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [",".join(str(i) for i, s, e in a if x < e <= y) + "|" + ",".join(str(i) for i, s, e in b if x < e <= y)
                  for x, y in zip([0, *ends], ends)]
        rows.append((doc_id, len(a), len(b), len(groups), len(pairs), sum(held[p] == most[p[0]] for p in pairs),
                     sum(held[p] for p in pairs), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    return Counter(rows)


def test_equals_pairwise_comparison(spark, tokenizers, scratch):
    rng = random.Random(6)
    bits = ["the ", "Étude", " ", "  ", "\n", "\t", "antidisestablishment", "1234567", "<|endoftext|>", "<s>", "'s", "👍🏽",
            "ﬁ", "　", "中文", "\x00", "\x1c", "ß-", "é"]  # made-up texts
    docs = [(i, "".join(rng.choice(bits) for _ in range(rng.choice([1, 3, 20, 80])))) for i in range(120)]
    docs += [(None, "no id"), (200, None), (201, ""), (202, " "), (203, "a ▁ b"), (204, "▁"), docs[3], docs[3], (3, "other")]
    spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, row int, links string").repartition(3).write.parquet(
        f"{scratch}/documents.parquet")
    assert Counter(map(tuple, tokenizer_alignment(spark, scratch, FOLDER).collect())) == expected(docs, tokenizers)


def test_long_text_and_no_rows(spark, tokenizers, scratch):
    text = "word other " * 150_000  # made up
    spark.createDataFrame([(1, text)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    row = tokenizer_alignment(spark, scratch).first()
    a, b = cut("word other " * 10, tokenizers)
    assert row["n_a"] > 150_000 * (len(a) - 3) / 10 and row["count_sum"] == row["n_links"]
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/none/documents.parquet")
    assert tokenizer_alignment(spark, f"{scratch}/none").collect() == []


def test_sample_documents(spark, tokenizers):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    got = {r["doc_id"]: r for r in tokenizer_alignment(spark, tables).collect()}
    assert len(got) == len(docs)
    for doc_id, text in docs:
        a, b = cut(text, tokenizers)
        assert (got[doc_id]["n_a"], got[doc_id]["n_b"]) == (len(a), len(b))
        assert got[doc_id]["n_groups"] == len({e for *_, e in a} & {e for *_, e in b})
