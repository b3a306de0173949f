"""Sub-word token counts of documents, worked out once for each distinct pre-token."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roadpulse.llm.tables import saved
from roadpulse.llm.token_values import sum_values, token_counts

#: The tokenizer's white space; Python's also has four control characters.
_SPACE, _OTHER = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
#: White space before a blank: only there does a pre-token reach across a blank.
_RUN = re.compile(_SPACE + " ")
_PAIR = re.compile(_SPACE + _SPACE)
_MARKS = frozenset(".,;:!?")
_CHUNK = re.compile(f"{_SPACE}*{_OTHER}+|{_SPACE}+")
#: Most chunks begin with a blank, which is left out; the others begin with this byte, which no text has.
_WHOLE = b"\xff"


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


class PreTokens:
    """Cuts texts as a byte-level tokenizer does before it looks for pieces.

    Such a tokenizer never joins what stands before a single blank with what
    follows, so a text is cut at its blanks and each distinct chunk is split
    into pre-tokens once.  Strings of special tokens are cut out first.
    """

    def __init__(self, definition: str):
        self.definition, self.tokenizer = definition, _tokenizer(definition)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None

    def __reduce__(self) -> tuple:
        return PreTokens, (self.definition,)

    def chunks(self, text: str) -> list[bytes]:
        if self.special and self.special.search(text):
            return [c for part in self.special.split(text) if part
                    for c in ([_WHOLE + part.encode()] if self.special.fullmatch(part) else self._cut(part))]
        return self._cut(text)

    @staticmethod
    def _cut(text: str) -> list[bytes]:
        if _RUN.search(text):
            return [c[1:].encode() if c[0] == " " else _WHOLE + c.encode() for c in _CHUNK.findall(text)]
        found = text.encode().split(b" ")
        found[:1] = [_WHOLE + found[0]] * bool(found[0])
        return found

    def tokens(self, chunk: bytes) -> list[bytes]:
        text = chunk[1:].decode() if chunk[:1] == _WHOLE else " " + chunk.decode()
        if self.special and self.special.fullmatch(text):
            return [text.encode()]
        if "\n" in text and not _PAIR.search(text):  # a single line end is a pre-token
            first, *rest = text.split("\n")
            return self._split(first) + [x for part in rest for x in (b"\n", *self._split(part))]
        return self._split(text)

    def _split(self, text: str) -> list[bytes]:
        """The plain cases, a word with or without a blank before and a mark behind it, need no call of the tokenizer."""
        word = text[1:] if text[:1] == " " else text
        if word.isalpha():
            return [text.encode()]
        if word[-1:] in _MARKS and word[:-1].isalpha():
            return [text[:-1].encode(), word[-1:].encode()]
        return [text[a:b].encode() for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def count_tokens(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 1024) -> DataFrame:
    """``(id, n_bytes, n_tokens, over_limit)`` for every row, as the tokenizer counts the whole text.

    ``tokenizer_json`` is the path of a byte-level BPE tokenizer of the
    ``tokenizers`` library, read once where the job starts.  No begin or end
    tokens are added; strings of special tokens inside a text count as those.
    Each distinct pre-token is encoded once and its number of pieces joined to
    the documents' pre-token frequencies; no token ids are kept.  Null counts as
    an empty text, which has no tokens.  Other columns are ignored.
    """
    with open(tokenizer_json, encoding="utf-8") as f:
        definition = f.read()
    splitter = PreTokens(definition)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = splitter.tokenizer.encode_batch_fast([x.decode() for x in batch.column(0).to_pylist()], add_special_tokens=False)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([len(x.ids) for x in found], pa.int64())],
                                             names=["token", "n", "n_tokens"])

    values = saved(token_counts(docs.withColumn("learn", F.lit(False)), splitter).select("token", "n")
                   .mapInArrow(pieces, "token binary, n long, n_tokens long"), "pre-tokens")
    return (sum_values(docs, splitter, values, ["n_tokens"])
            .select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
