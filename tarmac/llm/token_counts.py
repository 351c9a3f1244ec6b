"""Token counts of whole texts without building their token ids.

A byte-level BPE tokenizer splits a text into pre-tokens and then every
pre-token into pieces, on its own.  So a text's count is the sum, over its
distinct pre-tokens, of how often each occurs times how many pieces it has.
Each task asks the tokenizer for the pieces of a pre-token once, keeps the
number in a bounded table, and joins the table to the pre-token frequencies of
every document it reads.  Nothing is shuffled and no ids are kept.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.common import read

# Letters of the Latin blocks; a text of these, ASCII and common punctuation is
# split by one regular expression.  Any other text is split by the tokenizer
# itself, so its Unicode tables decide.
_LATIN = "A-Za-zÀ-ÖØ-öø-ſ"
_PLAIN = re.compile(f"[\\t\\n\\r -~¡-©«-±´¶-¸»¿-ſ‐-‧€]*")
_SPLIT = re.compile(
    f"'(?:s|t|re|ve|m|ll|d)| ?[{_LATIN}]+| ?[0-9]+| ?[^\\s{_LATIN}0-9]+|\\s+(?!\\S)|\\s+")

MAX_CACHED = 400_000


class PieceCounter:
    """Counts tokens with a table of pieces per distinct pre-token."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.pieces: dict[str, int] = {}
        specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, specials))) if specials else None

    def _pre_tokens(self, text: str) -> list[str]:
        if _PLAIN.fullmatch(text):
            return _SPLIT.findall(text)
        pre = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return [text[a:b] for _, (a, b) in pre]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text, special strings counting as the library does."""
        found, extra = [], []
        for text in texts:
            special = len(self.special.findall(text)) if self.special else 0
            parts = self.special.split(text) if special else [text]
            frequency = Counter()
            for part in parts:
                frequency.update(self._pre_tokens(part))
            found.append(frequency)
            extra.append(special)
        if len(self.pieces) > MAX_CACHED:
            self.pieces.clear()
        new = list(set().union(*found).difference(self.pieces)) if found else []
        for token, e in zip(new, self.tokenizer.encode_batch(new, add_special_tokens=False)):
            self.pieces[token] = len(e.ids)
        pieces = self.pieces
        return [special + sum(n * pieces[t] for t, n in frequency.items())
                for frequency, special in zip(found, extra)]


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 512) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_tokens, over_limit.

    ``tokenizer_json`` is the text of a byte-level BPE tokenizer file.  A null
    text counts as empty (0 bytes, 0 tokens); repeated rows each give a row;
    a null id stays null.  Other columns are ignored.
    """
    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(tokenizer_json)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                texts = [t or "" for t in rows.column(1).to_pylist()]
                tokens = counter.count(texts)
                yield pa.RecordBatch.from_arrays([
                    rows.column(0),
                    pa.array([len(t.encode()) for t in texts], pa.int64()),
                    pa.array(tokens, pa.int64()),
                    pa.array([n > limit for n in tokens], pa.bool_()),
                ], ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select("doc_id", "text").mapInArrow(
        tasks, "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean")


def token_counts(spark: SparkSession, tables: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents; more than 512 tokens is over the limit."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as f:
        tokenizer_json = f.read()
    return count_tokens(read(spark, tables, "documents"), tokenizer_json)
