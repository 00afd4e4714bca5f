"""Token-id files that open one short document at a time.

Documents are written in id order, each compressed by itself against one shared zstandard dictionary,
which is trained on serialized id arrays. A shard file is::

    magic (8 bytes) | SHA-256 of the dictionary (32) | compressed documents | index | index length (8)

The index holds three 64-bit integers per document: its id, where its bytes start and its number of
token ids. So a reader fetches a single document with a few short reads. Shards get a fresh name at each attempt, and
only those of finished tasks are listed in the returned table: a task that is run again leaves at
most an unlisted file.

Cases: ids are integers. A null or empty text holds only the end id. Null ids come first. Rows that repeat an id are
written one after the other. An empty table gives no shard. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropwatch.llm.staging import stage, texts
from dropwatch.llm.tokens import Rows, encoder, rows
from dropwatch.session import new_state_dir

MAGIC = b"TOKSHRD1"
HEADER = len(MAGIC) + 32
#: Stands for a null document id in the index.
NO_ID = -(1 << 63)
#: Documents whose ids train the dictionary: those with the smallest hash of their id, from the whole table.
DICTIONARY_DOCS = 2_000
DICTIONARY_BYTES = 64 << 10

SHARDS = pa.schema([("file", pa.string()), ("part", pa.int64()), ("docs", pa.int64()), ("tokens", pa.int64()), ("bytes", pa.int64())])
READ = pa.schema([("id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


def train_dictionary(docs: DataFrame, tokenizer_json: str, end_id: int) -> bytes:
    """Dictionary for the ids of ``docs``; empty when there is too little text to train one."""

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_json), struct.pack("<I", end_id)
        samples = [encode.packed(text) + end for (text,) in rows(batches, "text")]
        try:
            made = zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
        except zstandard.ZstdError:
            made = b""
        yield pa.record_batch([pa.array([made], pa.binary())], ["dictionary"])

    # Twice the rows that are needed pass the hash, so the sort stays small however many documents there are.
    share = 2 * DICTIONARY_DOCS / max(docs.count(), 2 * DICTIONARY_DOCS)
    drawn = docs.where(F.pmod(F.xxhash64("id"), F.lit(1 << 32)) < int(share * (1 << 32)))
    sample = drawn.orderBy(F.xxhash64("id"), "id").limit(DICTIONARY_DOCS)
    made = sample.select("text").coalesce(1).mapInArrow(train, "dictionary binary").first()
    return bytes(made[0]) if made else b""


def write_shards(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the ids of every text, each followed by ``end_id``, and return the table of shards.

    Columns: ``file, part, docs, tokens, bytes, start``; ``start`` counts the ids of earlier shards.
    """
    docs = texts(docs, id_col, text_col)
    dictionary = train_dictionary(docs, tokenizer_json, end_id)
    digest = hashlib.sha256(dictionary).digest()
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    with store.open_output_stream(f"{root}/{digest.hex()}.dictionary") as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(tokenizer_json), struct.pack("<I", end_id)
        packer = zstandard.ZstdCompressor(3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        store, root = fs.FileSystem.from_uri(folder)
        part, name = TaskContext.get().partitionId(), f"{root}/{uuid.uuid4().hex}.tokens"
        out, at, index = None, HEADER, []
        for doc_id, text in rows(batches, "id", "text"):
            if out is None:
                out = store.open_output_stream(name)
                out.write(MAGIC + digest)
            ids = encode.packed(text) + end
            index.append((NO_ID if doc_id is None else doc_id, at, len(ids) // 4))
            at += out.write(packer.compress(ids))
        if out is None:
            return
        places = np.array(index, "<i8")
        out.write(places.tobytes() + struct.pack("<q", places.nbytes))
        out.close()
        yield pa.RecordBatch.from_pylist([{"file": name, "part": part, "docs": len(index), "tokens": int(places[:, 2].sum()), "bytes": at}], SHARDS)

    ordered = docs.repartitionByRange("id").sortWithinPartitions("id")
    shards = stage(ordered.mapInArrow(write, "file string, part long, docs long, tokens long, bytes long"), "token-shards")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row a shard, not a document
    return shards.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _dictionary(store: fs.FileSystem, root: str, digest: bytes) -> zstandard.ZstdDecompressor:
    with store.open_input_stream(f"{root}/{digest.hex()}.dictionary") as file:
        content = file.read()
    if hashlib.sha256(content).digest() != digest:
        raise ValueError("the dictionary doesn't match the shard")
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content) if content else None)


def read_document(file: str, position: int, folder: str) -> np.ndarray:
    """The ids of the document at ``position`` of a shard, read without its neighbours."""
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_file(file) as shard:
        size = shard.size()
        length = struct.unpack("<q", shard.read_at(8, size - 8))[0]
        start = size - 8 - length
        entries = np.frombuffer(shard.read_at(min(48, length - 24 * position), start + 24 * position), "<i8")
        at, end = int(entries[1]), int(entries[4]) if len(entries) > 3 else start
        unpack = _dictionary(store, root, shard.read_at(32, len(MAGIC)))
        return np.frombuffer(unpack.decompress(shard.read_at(end - at, at)), "<u4")


def read_shards(shards: DataFrame, folder: str) -> DataFrame:
    """Read every listed shard back: ``id, start, n_tokens, ids_crc32`` per document."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, unpackers = Rows(READ), {}
        for file, start in rows(batches, "file", "start"):
            with store.open_input_file(file) as shard:
                size = shard.size()
                length = struct.unpack("<q", shard.read_at(8, size - 8))[0]
                places = np.frombuffer(shard.read_at(length, size - 8 - length), "<i8").reshape(-1, 3)
                digest = shard.read_at(32, len(MAGIC))
                if digest not in unpackers:
                    unpackers[digest] = _dictionary(store, root, digest)
                ends = [*places[1:, 1].tolist(), size - 8 - length]
                shard.seek(HEADER)
                for (doc_id, at, n_tokens), end in zip(places.tolist(), ends):
                    packed = unpackers[digest].decompress(shard.read(end - at))
                    if len(packed) != 4 * n_tokens:
                        raise ValueError(f"{file}: the index doesn't match the document at byte {at}")
                    yield from out.add(None if doc_id == NO_ID else doc_id, start, n_tokens, zlib.crc32(packed))
                    start += n_tokens
        yield from out.rest()

    spread = shards.select("file", "start").repartition(max(1, shards.count()))
    return spread.mapInArrow(read, "id long, start long, n_tokens long, ids_crc32 long")


def new_shard_folder(docs: DataFrame) -> str:
    """A fresh folder for shards in the cluster's shared storage."""
    return new_state_dir(docs.sparkSession, "token-files")
