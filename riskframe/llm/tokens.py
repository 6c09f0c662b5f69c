"""Token ids of whole documents, made by a public tokenizer's file."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from riskframe.llm.common import written

#: Words whose ids a Python worker remembers.
REMEMBERED = 800_000
#: Latin letters whose lower case and normal form are the same in every library.
LETTERS = "a-zA-ZÀ-ÖØ-öø-įı-ſ"
ASCII_SPACE = re.compile("[\t-\r ]+")
PLAIN = re.compile(f"[\t-\r -~×÷{LETTERS}]*")
PRINTABLE = re.compile("[ -~]*")
#: The letter that stands for a space in byte-level vocabularies.
BYTE_SPACE = "Ġ"
#: A place before a space and after another character; no piece reaches across it.
WORD_START = re.compile(r"(?<=\S)(?= \S)")


class _Memo(dict):
    """Remembers a function's results and forgets them all when there are too many."""

    def __init__(self, make, limit: int = REMEMBERED):
        super().__init__()
        self.make, self.limit = make, limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        self[key] = value = self.make(key)
        return value


class WordTokenizer:
    """A tokenizer of words, as packed ids, several times faster than encoding whole texts.

    It holds for tokenizer files that split texts at white space, drop it and
    treat each word on its own. Then a text's ids are those of its words in a
    row, and frequent words are looked up. ``definition`` is the JSON text of
    the file. ``dtype`` is the smallest unsigned type for its ids.
    """

    def __init__(self, definition: str):
        self._load(definition)
        steps = json.loads(definition)["pre_tokenizer"].get("pretokenizers", [{}])
        if steps[0].get("type") != "Split" or steps[0].get("behavior") != "Removed" or not steps[0].get("invert"):
            raise ValueError("this tokenizer does not split texts into separate words")
        # over plain texts, the file's character classes are these
        pattern = steps[0]["pattern"]["Regex"].replace(r"\p{L}", LETTERS).replace(r"\p{N}", "0-9")
        self.pieces = re.compile(pattern)

    def _load(self, definition: str) -> None:
        self.whole = Tokenizer.from_str(definition)
        self.to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.dtype = np.dtype(np.uint16 if self.whole.get_vocab_size() <= 1 << 16 else np.uint32)
        self.known = _Memo(self._piece)

    def _pack(self, ids: list[int]) -> bytes:
        return array("H" if self.dtype.itemsize == 2 else "I", ids).tobytes()

    def _piece(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = self.to_bytes.pre_tokenize_str(piece)[0][0]
        return self._pack([t.id for t in self.whole.model.tokenize(piece)])

    def ids(self, text: str | None) -> bytes:
        """The packed ids of a text; none for null.

        Plain texts are split here; words with other characters, or with what
        may be a special token, go to the tokenizer as they are.
        """
        text = text or ""
        if PLAIN.fullmatch(text) and "<|" not in text:
            return b"".join(map(self.known.__getitem__, self.pieces.findall(text.lower())))
        return b"".join([
            self.ids(word) if PLAIN.fullmatch(word) and "<|" not in word
            else self._pack(self.whole.encode(word, add_special_tokens=False).ids) for word in ASCII_SPACE.split(text)])


class ByteTokenizer(WordTokenizer):
    """The same for tokenizer files that keep white space and work on bytes.

    They split a text into pieces, most of them a word with the space before
    it, and treat each piece on its own.
    """

    def __init__(self, definition: str):
        self._load(definition)
        self.pieces = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{LETTERS}]+| ?[0-9]+| ?[^\s{LETTERS}0-9]+|\s+(?!\S)|\s+")

    def _piece(self, piece: str) -> bytes:
        if PRINTABLE.fullmatch(piece):
            piece = piece.replace(" ", BYTE_SPACE)
        else:
            piece = self.to_bytes.pre_tokenize_str(piece)[0][0]
        return self._pack([t.id for t in self.whole.model.tokenize(piece)])

    def ids(self, text: str | None) -> bytes:
        """The packed ids of a text; none for null. Words that are not plain go to the tokenizer as they are."""
        text = text or ""
        if PLAIN.fullmatch(text) and "<|" not in text:
            return b"".join(map(self.known.__getitem__, self.pieces.findall(text)))
        return b"".join([
            b"".join(map(self.known.__getitem__, self.pieces.findall(word))) if PLAIN.fullmatch(word) and "<|" not in word
            else self._pack(self.whole.encode(word, add_special_tokens=False).ids) for word in WORD_START.split(text)])


def tokenizer_of(definition: str) -> WordTokenizer:
    """The fitting class for a tokenizer file's JSON text."""
    kind = json.loads(definition)["pre_tokenizer"]
    return (ByteTokenizer if kind["type"] == "ByteLevel" and kind["use_regex"] else WordTokenizer)(definition)


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker; its memory of words lasts from task to task."""
    return tokenizer_of(definition)


def tokenized(docs: DataFrame, tokenizer_file: str, end_id: int) -> tuple[DataFrame, np.dtype]:
    """Documents as token ids, in a table in the shared folder, and the type of the packed ids.

    Columns: doc_id, part (the task that wrote the row), start (ids that this
    task wrote before), n_tokens and ids (packed). Each document ends with
    ``end_id``; a null text has only that. The driver reads the tokenizer file
    and sends it along, so executors need no copy.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    dtype = tokenizer_of(definition).dtype
    end = np.array([end_id], dtype=dtype).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, total = word_tokenizer(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [tokenizer.ids(text.as_py()) + end for text in batch.column(1)]
            n = np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)) // dtype.itemsize
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(np.full(len(n), part, dtype=np.int32)), pa.array(total + np.cumsum(n) - n),
                pa.array(n), pa.array(ids, type=pa.binary())], names=["doc_id", "part", "start", "n_tokens", "ids"])
            total += int(n.sum())

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(encode, "doc_id long, part int, start long, n_tokens long, ids binary")
    return written(rows, "tokens"), dtype
