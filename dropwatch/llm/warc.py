"""Deterministic sharded WARC archives of web pages.

Pages are range-sorted by id. The ranges come from exact sums of bytes, not from a sample. Each range is
written as gzip members, one a record, with a new file when the compressed size passes ``max_bytes``.
Record ids, digests and dates depend on the rows alone, so the same table gives the same files and bytes
on any cluster. Of pages with one payload of at least
``revisit_bytes`` bytes, that with the largest id is stored and the others become revisit records.

Files are written under temporary names. The staged manifest lists those of finished tasks; only they
get their final names, so a task that is run again leaves at most an unlisted temporary file.

Cases: ids are integers. A null html is an empty payload, a null url is left out. Rows that repeat an
id are all stored; with equal large payloads they count as the stored record. A page without an id is
never referred to. An empty table gives no file. Other columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwatch.llm.staging import stage
from dropwatch.llm.tokens import Rows, rows
from dropwatch.session import new_state_dir

MANIFEST = pa.schema([("written", pa.string()), ("file", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())])
RECORDS = pa.schema([("id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])
#: Profile of a revisit record whose payload is the same as that of an earlier capture (WARC 1.1).
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "<urn:x-page:%s>"
#: A range of pages has at least this many bytes, and more where there would be too many ranges.
RANGE_BYTES = 32 << 20
MOST_RANGES = 1 << 14
#: Blocks of ids whose bytes are summed up in one pass.
ID_BLOCKS = 1 << 16
#: Characters that an address may not hold, and that would break a header line.
NOT_IN_ADDRESS = re.compile(r"[\x00-\x20\x7f-\xa0\u2028\u2029]")


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def address(url: str) -> str:
    """The address with white space and control characters percent-encoded."""
    return NOT_IN_ADDRESS.sub(lambda c: quote(c[0]), url)


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member. A revisit keeps the HTTP header, but not the payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", RECORD_ID % ("none" if page_id is None else page_id)),
        ("WARC-Date", date),
        *([("WARC-Target-URI", address(url))] if url else []),
        *([("WARC-Refers-To", RECORD_ID % refers_to), ("WARC-Profile", SAME_PAYLOAD)] if refers_to is not None else []),
        ("WARC-Payload-Digest", _digest(payload)),
        ("WARC-Block-Digest", _digest(block)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def revisits(pages: DataFrame, revisit_bytes: int) -> DataFrame:
    """``id, digest, refers_to`` of each page whose payload is stored under a larger id."""
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    digests = stage(pages.select("id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("n"))
                    .where(F.col("n") >= revisit_bytes), "page-digests")
    groups = digests.groupBy("digest").agg(F.max("id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    stored = stage(groups.select("digest", "refers_to"), "stored-pages")
    return digests.join(stored, "digest").where("id < refers_to").select("id", "digest", "refers_to")


def range_starts(pages: DataFrame) -> np.ndarray:
    """First ids of all ranges but the first, so that ranges have about equal bytes.

    Bytes are summed up over blocks of ids. A block that is too large for one range is divided again.
    """
    sized = stage(pages.where("id is not null").select("id", (F.coalesce(F.octet_length("html"), F.lit(0)) + 500).cast("long").alias("n")), "page-sizes")
    low, high, total = sized.agg(F.min("id"), F.max("id"), F.sum("n")).first()
    if not total:
        return np.empty(0, "i8")
    wanted = max(RANGE_BYTES, total // MOST_RANGES)
    blocks, open_blocks = [], [(low, high)]
    while open_blocks:
        # Each open block is cut into equal parts, as fine as the bound on all parts together allows.
        parts = ID_BLOCKS // len(open_blocks)
        first, last, width = (np.array(x, "i8") for x in zip(*((a, b, (b - a) // parts + 1) for a, b in open_blocks)))

        @F.pandas_udf("long")
        def block(ids: pd.Series) -> pd.Series:
            at = np.searchsorted(first, ids, "right") - 1
            inside = (at >= 0) & (ids.to_numpy() <= last[at])
            start = first[at] + (ids.to_numpy() - first[at]) // width[at] * width[at]
            return pd.Series(pd.array(start, "Int64")).where(inside)

        found = sized.groupBy(block("id").alias("block")).agg(F.sum("n").alias("n")).where("block is not null").toArrow()
        starts, sizes = found["block"].to_numpy(), found["n"].to_numpy()
        at = np.searchsorted(first, starts, "right") - 1
        ends = starts + np.minimum(width[at] - 1, last[at] - starts)
        large = (sizes > wanted) & (ends > starts)
        blocks += zip(starts[~large].tolist(), sizes[~large].tolist())
        open_blocks = sorted(zip(starts[large].tolist(), ends[large].tolist()))
    bounds, held = [], 0
    for start, size in sorted(blocks):
        if held and held + size > wanted:
            bounds.append(start)
            held = 0
        held += size
    return np.array(bounds, "i8")


def write_archives(pages: DataFrame, folder: str, max_bytes: int = 256 << 20, revisit_bytes: int = 1000,
                   date: str = "2025-01-01T00:00:00Z", id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write all pages to ``folder`` and return the manifest: ``file, records, bytes``."""
    pages = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    # A page's revisit notice travels through the same range sort and arrives just before the page.
    notices = revisits(pages, revisit_bytes).select("id", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("url"), F.col("digest").alias("html"), "refers_to")
    both = notices.unionByName(pages.select("id", F.lit(1).alias("kind"), "url", "html", F.lit(None).cast("long").alias("refers_to")))

    bounds = range_starts(pages)

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids, "right").astype("i4"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        part, roll, out, made, size = 0, 0, None, 0, 0
        noticed, found = None, {}

        def close() -> Iterator[pa.RecordBatch]:
            out.close()
            yield pa.RecordBatch.from_pylist([{"written": name, "file": f"{root}/pages-{part:05d}-{roll:05d}.warc.gz", "records": made, "bytes": size}], MANIFEST)

        for of, page_id, kind, url, html, refers_to in rows(batches, "part", "id", "kind", "url", "html", "refers_to"):
            if of != part:
                if out is not None:
                    yield from close()
                part, roll, out = of, 0, None
            if kind == 0:
                noticed, found = page_id, {**(found if noticed == page_id else {}), html: refers_to}
                continue
            payload = (html or "").encode()
            refers_to = found.get(hashlib.sha1(payload).hexdigest()) if found and page_id == noticed else None
            if out is None:
                name, made, size = f"{root}/.{uuid.uuid4().hex}.tmp", 0, 0
                out = store.open_output_stream(name, compression=None)
            size += out.write(record(page_id, url, payload, refers_to, date))
            made += 1
            if size >= max_bytes:
                yield from close()
                out, roll = None, roll + 1
        if out is not None:
            yield from close()

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for written, file in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                # A second attempt finds the file in place already.
                if store.get_file_info(written).type != fs.FileType.NotFound:
                    store.move(written, file)
            yield batch.select(["file", "records", "bytes"])

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    # Pages without an id come first. Rows that repeat an id are ordered by content, so that nothing is left to chance.
    placed = both.withColumn("part", F.when(F.col("id").isNull(), 0).otherwise(range_of(F.coalesce("id", F.lit(0)))))
    ordered = placed.repartitionById(len(bounds) + 1, "part").sortWithinPartitions("id", "kind", "url", "html")
    manifest = stage(ordered.mapInArrow(write, "written string, file string, records long, bytes long"), "archive-manifest")
    return stage(manifest.mapInArrow(publish, "file string, records long, bytes long"), "archives")


def read_records(stream: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a gzip-compressed archive, one member at a time."""
    rest = b""
    while rest or (rest := stream.read(1 << 20)):
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not rest and not (rest := stream.read(1 << 20)):
                raise ValueError("the archive ends inside a record")
            parts.append(member.decompress(rest))
            rest = member.unused_data
        head, _, block = b"".join(parts).partition(b"\r\n\r\n")
        lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines[1:])
        yield fields, block[: int(fields["Content-Length"])]


def _page(record_id: str | None) -> int | None:
    number = (record_id or "none>").rpartition(":")[2].rstrip(">")
    return None if number == "none" else int(number)


def read_archives(manifest: DataFrame, folder: str) -> DataFrame:
    """Every record of the listed files, digests checked: ``id, payload_bytes, payload_digest, record_type, refers_to, url``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        out = Rows(RECORDS)
        for (file,) in rows(batches, "file"):
            with store.open_input_stream(file, compression=None) as stream:
                for fields, block in read_records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    if _digest(block) != fields["WARC-Block-Digest"]:
                        raise ValueError(f"{file}: {fields['WARC-Record-ID']} is damaged")
                    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    length = int(http.rpartition(b"Content-Length: ")[2])
                    yield from out.add(_page(fields["WARC-Record-ID"]), length, digest, fields["WARC-Type"], _page(fields.get("WARC-Refers-To")), fields.get("WARC-Target-URI"))
        yield from out.rest()

    spread = manifest.select("file").repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, "id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string")


def new_archive_folder(pages: DataFrame) -> str:
    """A fresh folder for archives in the cluster's shared storage."""
    return new_state_dir(pages.sparkSession, "archives")
