"""Token ids of whole texts, reusing the ids of words already seen.

For tokenizers that lower-case the text and drop white space: no token spans a space, so the ids of
a text are those of its words in order. Every id comes from the ``tokenizers`` library; repeated
words are looked up instead of encoded again.
"""

from __future__ import annotations

import re
import struct
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

#: Bytes a cache may hold before it starts anew.
CACHE_BYTES = 64 << 20
#: What an entry takes besides its word and ids.
ENTRY_BYTES = 110
#: Plain letters, then marks: to the tokenizer, the letters are one piece and all the marks another.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#*$%&]*)")
ACCENTED = [chr(c) for c in range(0xDF, 0x100) if c != 0xF7]


class _Cache(dict):
    """Ids by piece of text, up to ``CACHE_BYTES`` of both."""

    held = 0

    def keep(self, text: str, ids: bytes) -> bytes:
        size = ENTRY_BYTES + sys.getsizeof(text) + sys.getsizeof(ids)
        if self.held + size > CACHE_BYTES:
            self.clear()
            self.held = 0
        if size <= CACHE_BYTES // 64:
            self[text] = ids
            self.held += size
        return ids


class _Words(_Cache):
    """Ids of each word as little-endian 32-bit integers, filled on first use."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer, self.pieces = tokenizer, _Cache()
        # How the vocabulary spells the bytes of accented letters.
        spell = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = str.maketrans({c: spell(c)[0][0] for c in ACCENTED})

    def __missing__(self, word: str) -> bytes:
        plain = PLAIN.fullmatch(word)
        if plain:
            letters, mark = plain.groups()
            ids = self.piece(letters.lower()) + (self.piece(mark) if mark else b"")
        else:
            ids = _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return self.keep(word, ids)

    def piece(self, text: str) -> bytes:
        ids = self.pieces.get(text)
        if ids is None:
            spelt = text if text.isascii() else text.translate(self.spelling)
            ids = self.pieces.keep(text, _packed([t.id for t in self.tokenizer.model.tokenize(spelt)]))
        return ids


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes whole texts exactly as ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words = _Words(self.tokenizer)
        probe = "One  two,\nTHREE café Süß!?** 5%"
        if self.packed(probe) != _packed(self.tokenizer.encode(probe, add_special_tokens=False).ids):
            raise ValueError("the tokenizer must lower-case the text and drop white space")

    def packed(self, text: str | None) -> bytes:
        """Ids as little-endian 32-bit integers, one after another."""
        if not text:
            return b""
        words = text.replace("\n", " ").replace("\t", " ").split(" ")
        return b"".join(map(self.words.__getitem__, filter(None, words)))

    def ids(self, text: str | None) -> np.ndarray:
        return np.frombuffer(self.packed(text), "<u4")


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of this Python process; tasks that follow on it find its words known."""
    return TextEncoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content, to be sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def rows(batches: Iterator[pa.RecordBatch], *names: str) -> Iterator[tuple]:
    """Rows of Arrow batches, in slices that keep few Python strings alive at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            yield from zip(*(part.column(part.schema.get_field_index(n)).to_pylist() for n in names))


class Rows:
    """Collects output rows and hands them on as Arrow batches of bounded length."""

    def __init__(self, schema: pa.Schema, size: int = 5_000) -> None:
        self.schema, self.size, self.kept = schema, size, []

    def add(self, *row: object) -> Iterator[pa.RecordBatch]:
        self.kept.append(row)
        if len(self.kept) >= self.size:
            yield from self.rest()

    def rest(self) -> Iterator[pa.RecordBatch]:
        if self.kept:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*self.kept), self.schema)]
            self.kept = []
            yield pa.RecordBatch.from_arrays(columns, schema=self.schema)
