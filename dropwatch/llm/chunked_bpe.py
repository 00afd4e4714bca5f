"""Byte-pair encoding of a corpus that encodes shared content once.

A rolling hash cuts every text where its last ``LOOKBACK`` bytes say so. Equal content is therefore cut
alike wherever it stands, and passages that documents share become equal chunks. Each chunk that may
occur in several places is encoded once for the whole corpus; the ids travel to the documents. All
other text is encoded where it is read.

A cut may fall inside a word. So a chunk keeps the ids between its first and its last space, and the
text before and after them. Where two chunks meet, the text between the nearest spaces on both sides is
encoded again; if a chunk has no space, the stretch grows over the next one. Since no token of the
tokenizers in question spans a space, the ids then agree exactly with those of the whole text.

Cases: a null or empty text has no ids. Null ids of documents are allowed, and rows that repeat an id
are encoded each. An empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwatch.llm.bits import among, is_set, send_keys, words_of
from dropwatch.llm.hashing import BLOCK, hashed, map_blocks, mixed, signed
from dropwatch.llm.staging import stage, texts
from dropwatch.llm.tokens import TextEncoder, encoder

LOOKBACK = 32
#: Chunks have about this many bytes; a power of two.
CHUNK = 2048
#: Bits that tell which documents have shared chunks (1 MB).
DOCUMENT_BITS = 1 << 23
CODE = "struct<nth: int, before: string, ids: binary, after: string>"


def chunks(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, start, end and two hashes of every chunk of the texts that end at ``ends``."""
    found = [np.empty(0, "i8")]
    for at in range(LOOKBACK, len(data), BLOCK):
        places = np.arange(at, min(at + BLOCK, len(data)))
        found.append(places[hashed(data, places - LOOKBACK, places, 0) & np.uint64(CHUNK - 1) == 0])
    cut = np.concatenate(found)
    cut = cut[(data[cut] & 0xC0) != 0x80]  # never inside a character
    begin = np.r_[0, ends[:-1]]
    # No cut depends on the text before.
    cut = cut[cut - begin[np.searchsorted(ends, cut, "right")] >= LOOKBACK] if len(cut) else cut
    text = np.searchsorted(ends, cut, "right")
    # One cut for a run of equal bytes.
    cut = cut[np.r_[True, (np.diff(cut) > 2 * LOOKBACK) | (np.diff(text) > 0)][: len(cut)]]
    start = np.unique(np.r_[begin[ends > begin], cut]).astype("i8")
    row = np.searchsorted(ends, start, "right")
    end = np.minimum(np.r_[start[1:], len(data)], ends[row]) if len(start) else start
    size = (end - start).astype("u8")
    return row, start, end, mixed(hashed(data, start, end, 0) + size), mixed(hashed(data, start, end, 1) + size)


def encode_chunk(encode: TextEncoder, text: str) -> tuple[str, bytes | None, str]:
    """The text before the first space, the ids up to the last one, and the text after it; no ids without a space."""
    inner = re.search(r"[ \n\t].*[ \n\t]|[ \n\t]", text, re.DOTALL)
    if not inner:
        return text, None, ""
    return text[: inner.start()], encode.packed(inner[0]), text[inner.end() :]


def join_chunks(encode: TextEncoder, parts: Iterator[tuple[str, bytes | None, str]]) -> bytes:
    """Ids of the whole text, with the text around each join encoded again."""
    ids, open_text = [], ""
    for before, inner, after in parts:
        open_text += before
        if inner is not None:
            ids += [encode.packed(open_text), inner]
            open_text = after
    return b"".join([*ids, encode.packed(open_text)])


def _shared_codes(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``id, version, codes``: the encoded shared chunks of each document that has some."""

    def keys(rows: pa.RecordBatch, data: np.ndarray, ends: np.ndarray) -> dict[str, pa.Array]:
        return {"key": signed(chunks(data, ends)[3])}

    repeated = send_keys(map_blocks(docs, keys, "key long").groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))

    def shared(rows: pa.RecordBatch, data: np.ndarray, ends: np.ndarray) -> dict[str, pa.Array]:
        row, start, end, key, check = chunks(data, ends)
        nth = np.arange(len(row)) - np.searchsorted(row, row)
        kept = among(repeated.value, key)
        row, start, end, key, check, nth = (x[kept] for x in (row, start, end, key, check, nth))
        first = np.zeros(len(key), bool)
        first[np.unique(key, return_index=True)[1]] = True  # one copy of the text from each block
        text = [data[a:b].tobytes().decode() if one else None for a, b, one in zip(start, end, first)]
        return {
            "id": rows.column(0).take(pa.array(row)), "version": rows.column(1).take(pa.array(row)),
            "nth": pa.array(nth.astype("i4")), "key": signed(key), "check": signed(check), "text": pa.array(text, pa.string()),
        }

    id_type = docs.schema["id"].dataType.simpleString()
    found = stage(map_blocks(docs, shared, f"id {id_type}, version int, nth int, key long, check long, text string"), "shared-chunks")

    def encode_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(tokenizer_json), zstandard.ZstdCompressor(3)
        for batch in batches:
            made = [encode_chunk(encode, text) for text in batch.column(2).to_pylist()]
            yield pa.record_batch({
                "key": batch.column(0), "check": batch.column(1), "before": pa.array([m[0] for m in made], pa.string()),
                "ids": pa.array([None if m[1] is None else packer.compress(m[1]) for m in made], pa.binary()),
                "after": pa.array([m[2] for m in made], pa.string()),
            })

    once = found.where("text is not null").groupBy("key", "check").agg(F.first("text").alias("text"))
    codes = stage(once.mapInArrow(encode_all, "key long, check long, before string, ids binary, after string"), "chunk-codes")
    return found.drop("text").join(codes, ["key", "check"]).groupBy("id", "version").agg(
        F.collect_list(F.struct("nth", "before", "ids", "after")).alias("codes")
    )


def encode(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids, decoded`` per row: the token ids of the whole text, and the text that they decode to."""
    plain = texts(docs, id_col, text_col).select("id", F.hash("text").alias("version"), "text")
    codes = stage(_shared_codes(plain, tokenizer_json), "document-codes")
    slot = F.pmod(F.xxhash64("id", "version"), F.lit(DOCUMENT_BITS))
    marked = stage(words_of(codes.select(slot.alias("slot")), DOCUMENT_BITS), "documents-with-shared-chunks")
    maybe = is_set(marked.scalar(), slot)
    given = codes.select(F.col("id").alias("of"), F.col("version").alias("of_version"), "codes")
    joined = plain.where(maybe).join(given, F.col("id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")), "left")
    # Documents without shared chunks are encoded where they are read.
    apart = plain.where(~maybe).select("id", "text", F.lit(None).cast(f"array<{CODE}>").alias("codes"))
    every = joined.select("id", "text", F.col("codes").cast(f"array<{CODE}>").alias("codes")).unionByName(apart)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, unpacker = encoder(tokenizer_json), zstandard.ZstdDecompressor()

        def parts(text: str, codes: list[dict]) -> Iterator[tuple[str, bytes | None, str]]:
            content, known = text.encode(), {c["nth"]: c for c in codes}
            _, start, end, _, _ = chunks(np.frombuffer(content, "u1"), np.array([len(content)]))
            for nth, (a, b) in enumerate(zip(start, end)):
                code = known.get(nth)
                if code is None:
                    yield encode_chunk(encode, content[a:b].decode())
                else:
                    yield code["before"], None if code["ids"] is None else unpacker.decompress(code["ids"]), code["after"]

        for batch in batches:
            for at in range(0, batch.num_rows, 128):
                part = batch.slice(at, 128)
                ids = [
                    np.frombuffer(join_chunks(encode, parts(text, codes)) if codes else encode.packed(text), "<u4").astype("i4")
                    for text, codes in zip(part.column(1).to_pylist(), part.column(2).to_pylist())
                ]
                decoded = encode.tokenizer.decode_batch([x.tolist() for x in ids], skip_special_tokens=False)
                offsets = np.cumsum([0, *map(len, ids)]).astype("i4")
                yield pa.record_batch({
                    "id": part.column(0), "ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))),
                    "decoded": pa.array(decoded, pa.string()),
                })

    return every.mapInArrow(whole, f"id {plain.schema['id'].dataType.simpleString()}, ids array<int>, decoded string")
